"""Compact document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. The hash's top bits choose one of 128 bins and each bin keeps
its smallest hash. An empty bin copies a bin that holds something, the one that a hash of both bins'
numbers puts first: the same choice in every document with the same filled bins, and an independent
one per empty bin. Eight low-order bits of each bin are packed as hexadecimal digits. Two equal bins
may agree by chance once in 256, which the estimate of likeness corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuewise.llm.common import bind
from cuewise.sources.storage import kept

BINS = 128
BITS = 8
SHINGLE_WORDS = 5
#: Documents whose ids share this quotient are handled together; ids are unique, so groups are bounded.
ID_SPAN = 1024


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as 256 hexadecimal digits; null and empty texts share one."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")

    def shingle_hashes(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(parts, i + step) for step in range(SHINGLE_WORDS)]))

    shift = 64 - BINS.bit_length() + 1
    bin_of = lambda value: F.shiftrightunsigned(value, shift)

    def smallest(ordered: Column) -> Column:
        """The first hash of each bin; hashes that share their top bits stand together."""
        return F.filter(ordered, lambda value, i: (i == 0) | (bin_of(value) != bin_of(F.get(ordered, i - 1))))

    def filled(mins: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(mins, bin_of), mins)
        borrowed = lambda number: F.array_min(F.transform(mins, lambda value: F.struct(
            F.xxhash64(number, bin_of(value)).alias("order"), value.alias("value"))))["value"]
        return bind(by_bin, lambda known: F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
            lambda number: F.coalesce(F.try_element_at(known, number), borrowed(number))))

    packed = lambda values: F.array_join(F.transform(values, lambda value: F.lpad(
        F.lower(F.hex(value.bitwiseAND(F.lit((1 << BITS) - 1)))), BITS // 4, "0")), "")
    return bind(words, lambda parts: bind(F.sort_array(shingle_hashes(parts)), lambda ordered: bind(
        smallest(ordered), lambda mins: packed(filled(mins)))))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1."""
    digits = BITS // 4
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(
        one, i * digits + 1, F.lit(digits)) == F.substring(other, i * digits + 1, F.lit(digits))))
    chance = 2.0 ** -BITS
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next(docs: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Each row with ``next_<value>`` of the row with the next larger key, the first after the last.

    Keys must be unique. Rows meet their neighbour in groups of nearby keys. Each group's first row
    is also sent to the group before it, which is found from the keys alone.
    """
    group = F.floor(F.col(key) / ID_SPAN)
    firsts = docs.groupBy(group.alias("_group")).agg(F.min(key).alias(key))
    # One row per group, numbered in parts so that no task orders them all.
    parts = Window.partitionBy(F.floor(F.col("_group") / ID_SPAN)).orderBy("_group")
    heads = firsts.withColumn("_to", F.lag("_group").over(parts)).withColumn("_part", F.floor(F.col("_group") / ID_SPAN))
    ends = heads.groupBy("_part").agg(F.max("_group").alias("_last"))
    whole = Window.orderBy("_part")  # a millionth of the rows
    ends = ends.withColumn("_before", F.lag("_last").over(whole)).crossJoin(
        ends.agg(F.max("_last").alias("_end"))).select("_part", F.coalesce("_before", "_end").alias("_before"))
    # Stored, so that the join is planned by their true size: few first rows don't make it shuffle all rows.
    heads = kept(heads.join(ends, "_part").select(key, F.coalesce("_to", "_before").alias("_to")), "group-heads")
    groups = F.when(F.col("_to").isNull(), F.array(group)).otherwise(F.array(group, "_to"))
    rows = docs.join(heads, key, "left").select(*docs.columns, F.posexplode(groups).alias("_copy", "_group"))
    order = Window.partitionBy("_group").orderBy("_copy", key)
    return (rows.select("*", *[F.lead(name).over(order).alias(f"next_{name}") for name in values])
            .where(F.col("_copy") == 0).drop("_copy", "_group"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of its edited text and of the next document.

    The edited text has its last half (rounded down, in characters) replaced by as much of the start of
    the next document in ascending doc_id. Null texts count as empty. A single document follows itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    marked = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                         edited.alias("edited"))
    return (marked.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                          "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))

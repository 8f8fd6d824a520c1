"""Exact Jaccard similarity join of documents over five-word shingles, for groups of near duplicates.

Two documents link when they share at least three quarters of all shingles that either has. That is at
least ``needed(n, m)`` shingles for sets of n and m.

* Small sets are joined by fixed-size subsets: both list their subsets of ``needed(n, m)`` shingles, and
  any two sets with an equal subset link. Nothing has to be compared.
* Large sets are joined by inverted lists. With all shingles in one order, two linked sets share one
  among the first few of each, so only those are listed. Shingles that many documents have come last.
* The boundary between small and large is where listing subsets starts to cost more than scanning lists.

Documents with equal sets are one document from the start. Of the others, all in an inverted list are
first compared with its most typical document. That joins a group of copies with as many comparisons
as it has members. Only pairs from lists whose documents are then still in different groups are
compared one by one, so that no link between groups is lost.

Before two sets are compared, small sketches of them rule out most pairs that don't link. So only the texts
of the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import WHITE_SPACE, chunks, discard, distinct, shingles, stored, word_hashes
from cuewise.llm.components import component_labels
from cuewise.sources.storage import skip_unmatched

#: Sets up to this size may be joined by subsets; beyond it they are too many to consider.
MOST_SUBSETS = 9
#: Shingles in at least so many documents are ordered last; the most frequent so many of them are known to all tasks.
FREQUENT, KNOWN_FREQUENT = 50, 1 << 20
#: Size of the filter that keeps texts that nothing is compared with out of shuffles.
FILTER_BITS = 1 << 25
#: Bits of a shingle's hash, beside those of its slice, by which its documents are counted.
COUNTED_BITS = 20


def needed(n: int, m: int) -> int:
    """Shingles that sets of n and m must share: s / (n + m - s) >= 3 / 4."""
    return -(-3 * (n + m) // 7)


def _needed(n: Column, m: Column) -> Column:
    return F.ceil(3 * (n + m) / 7)


def _partners(n: int) -> range:
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def _shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*shingles(*word_hashes(text, WHITE_SPACE)))


def _sketches(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """About one bit for each shingle of a set: whether an odd number of its hashes end in the bit's number."""
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    at = (ends - bits)[row] + (hashes & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(at, minlength=ends[-1]) & 1 == 1, bitorder="little")
    return [odd[end - size : end].tobytes() for size, end in zip(bits // 8, ends // 8, strict=True)]


def least_apart(one: bytes, other: bytes) -> int:
    """How many shingles two sets don't share, at least, by their sketches."""
    short, long = (np.frombuffer(sketch, np.uint8) for sketch in sorted((one, other), key=len))
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def shingle_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set in two numbers, its sketch, and the set itself if it is small."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            row, hashes = _shingle_sets(batch["text"])
            sizes = np.bincount(row, minlength=batch.num_rows)
            ends = np.cumsum(sizes)
            running = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
            crossed = np.concatenate([[np.uint64(0)], np.cumsum((hashes >> np.uint64(7)) * (hashes | np.uint64(1)), dtype=np.uint64)])
            digests = [(sums[ends] - sums[ends - sizes]).view(np.int64) for sums in (running, crossed)]
            small = [hashes[end - size : end].view(np.int64) if 0 < size <= 4 * MOST_SUBSETS // 3 else None
                     for size, end in zip(sizes, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *map(pa.array, digests),
                                              pa.array(_sketches(row, hashes, sizes), pa.binary()), pa.array(small, pa.list_(pa.int64()))],
                                             ["doc_id", "n", "d1", "d2", "sketch", "small"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, d1 long, d2 long, sketch binary, small array<long>")


def _frequent_shingles(docs: DataFrame, slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hash prefixes that many documents have, and how frequent each is, as a rank."""
    bits = slice_bits + COUNTED_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            _, hashes = _shingle_sets(batch["text"])
            if not len(hashes):
                continue
            keys, times = np.unique(hashes >> np.uint64(64 - bits), return_counts=True)
            own = (keys >> np.uint64(COUNTED_BITS)).astype(np.int32)
            slices, begins = np.unique(own, return_index=True)
            steps = np.diff(keys, prepend=np.uint64(0)).astype("<u4")
            steps[begins] = keys[begins] & np.uint64((1 << COUNTED_BITS) - 1)
            ends = [*begins[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices), pa.array([steps[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()),
                 pa.array([times[a:b].astype("<u4").tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())],
                names=["slice", "steps", "times"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for steps, times in zip(table["steps"].to_pylist(), table["times"].to_pylist(), strict=True):
            total[np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.int64)] += np.frombuffer(times, "<u4")
        found = np.flatnonzero(total >= FREQUENT)
        return pa.table({"key": (key[0].as_py() << COUNTED_BITS) + found, "n": total[found]})

    found = (docs.select("text").mapInArrow(count, "slice int, steps binary, times binary")
             .groupBy("slice").applyInArrow(add, "key long, n long").orderBy(F.desc("n"), "key").limit(KNOWN_FREQUENT))
    found = stored(found, "frequent-shingles").toPandas()
    order = np.argsort(found["key"].to_numpy(np.int64))
    return found["key"].to_numpy(np.int64)[order].astype(np.uint64), (len(found) - order).astype(np.uint64)


def _postings(docs: DataFrame, slice_bits: int) -> tuple[DataFrame, DataFrame]:
    """(shingle, doc_id, place) of each set's first shingles, if another document lists the same one.

    The second table is the stored one that the first is read from.

    Rare shingles travel packed by slices of their hashes. Frequent ones are rows from the start, so that no
    task gathers all documents of one.
    """
    frequent, ranks = _frequent_shingles(docs, slice_bits)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, ranks))
    top = np.uint64(1 << 63)

    def list_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks = shared.value
        for number, batch in enumerate(chunks(batches)):
            row, hashes = _shingle_sets(batch["text"])
            if not len(hashes):
                continue
            order_by = hashes >> np.uint64(1)
            common = np.zeros(len(hashes), bool)
            if len(keys):
                wanted = hashes >> np.uint64(64 - slice_bits - COUNTED_BITS)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                common = keys[at] == wanted
                order_by[common] = top | (ranks[at[common]] << np.uint64(40)) | (hashes[common] >> np.uint64(24))
            order = np.lexsort((order_by, row))
            sizes = np.bincount(row, minlength=batch.num_rows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes - -(-3 * sizes // 4))[row]
            order, place, row = order[first], place[first], row[first]
            hashes, common = hashes[order], common[order]
            doc = batch["doc_id"].to_numpy()[row]
            own = np.where(common, -1 - (number % 64), (hashes >> np.uint64(64 - slice_bits)).astype(np.int64))
            by = np.lexsort((hashes, own))
            slices, begins = np.unique(own[by], return_index=True)
            ends = [*begins[1:], len(by)]
            pack = lambda values: pa.array([values[by[a:b]].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pack(hashes), pack(doc), pack(place.astype("<u4"))],
                                             names=["slice", "hashes", "docs", "places"])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["hashes"], "<i8")), pa.array(np.frombuffer(row["docs"], "<i8")),
                     pa.array(np.frombuffer(row["places"], "<u4").astype(np.int32))], names=["shingle", "doc_id", "place"])

    def keep_shared(table: pa.Table) -> pa.Table:
        hashes, docs, places = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                                for name, kind in (("hashes", "<i8"), ("docs", "<i8"), ("places", "<u4")))
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        kept = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        return pa.table({"shingle": hashes[kept], "doc_id": docs[kept], "place": places[kept].astype(np.int32)})

    schema = "shingle long, doc_id long, place int"
    packed = docs.select("doc_id", "text").mapInArrow(list_first, "slice int, hashes binary, docs binary, places binary")
    packed = stored(packed, "packed-postings")
    rare = packed.where("slice >= 0").groupBy("slice").applyInArrow(keep_shared, schema)
    return rare.unionByName(packed.where("slice < 0").mapInArrow(unpack, schema)), packed


def _boundary(sizes: DataFrame, lists: DataFrame) -> int:
    """The set size up to which listing subsets costs less than scanning inverted lists."""
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("length"))
    scanned = {row["n"]: row["cost"] for row in lists.where(F.col("n") <= MOST_SUBSETS).join(lengths, "shingle")
               .groupBy("n").agg(F.sum("length").alias("cost")).collect()}
    docs = {row["n"]: row["count"] for row in sizes.where(F.col("n") <= MOST_SUBSETS).groupBy("n").count().collect()}
    listed = {n: docs.get(n, 0) * sum(comb(n, needed(n, m)) for m in _partners(n)) for n in range(1, MOST_SUBSETS + 1)}
    cost = lambda last: sum(listed[n] if n <= last else scanned.get(n, 0) for n in range(1, MOST_SUBSETS + 1))
    return min(range(MOST_SUBSETS, -1, -1), key=cost)


def _subset_links(sizes: DataFrame, boundary: int) -> DataFrame:
    """Links between sets of which at least one has no more than ``boundary`` shingles."""

    def subsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, found = row["n"], []
                for m in _partners(n):
                    if min(n, m) <= boundary and needed(n, m) <= min(n, m):
                        found += [(min(n, m), max(n, m), list(one)) for one in combinations(sorted(row["small"]), needed(n, m))]
                if found:
                    low, high, chosen = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_id"]] * len(found)), pa.array([n] * len(found)), pa.array(low), pa.array(high),
                         pa.array(chosen, pa.list_(pa.int64()))], names=["doc_id", "n", "low", "high", "subset"])

    listed = (sizes.where(F.col("n") <= 4 * boundary // 3).select("doc_id", "n", "small")
              .mapInArrow(subsets, "doc_id long, n long, low long, high long, subset array<long>")
              .withColumn("subset", F.sha2(F.array_join("subset", ","), 256)))
    key = ["low", "high", "subset"]
    firsts = listed.groupBy(*key).agg(F.min("doc_id").alias("b"), F.min("n").alias("least"), F.max("n").alias("most"))
    both = firsts.where((F.col("least") == F.col("low")) & (F.col("most") == F.col("high")))
    return listed.join(both, key).where(F.col("doc_id") != F.col("b")).select(F.col("doc_id").alias("a"), "b").distinct()


def _alike(sizes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The (a, b) pairs without most of those that don't link, by their sketches."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [least_apart(one, other) <= n + m - 2 * needed(n, m)
                     for n, m, one, other in zip(*(batch[name].to_pylist() for name in ("n", "m", "one", "other")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(sizes.select(F.col("doc_id").alias("a"), "n", F.col("sketch").alias("one")), "a")
            .join(sizes.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("other")), "b")
            .mapInArrow(compare, "a long, b long").distinct())


def _linked(docs: DataFrame, sizes: DataFrame, compared: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs that do link, stored."""
    pairs = stored(_alike(sizes, compared), "alike-pairs")
    ids = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared-documents")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            row, hashes = _shingle_sets(batch["text"])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                names=["doc_id", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                one, other = np.frombuffer(one.as_buffer(), "<u8"), np.frombuffer(other.as_buffer(), "<u8")
                joined = np.sort(np.concatenate([one, other]))
                alike.append(int((joined[1:] == joined[:-1]).sum()) >= needed(len(one), len(other)))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with skip_unmatched(docs.sparkSession, FILTER_BITS):
        # The condition holds for every id; Spark only filters by tables that have one.
        kept = stored(docs.select("doc_id", "text").join(ids.where(F.col("doc_id") >= -(1 << 63)), "doc_id", "left_semi")
                      .mapInArrow(sets, "doc_id long, shingles binary"), "shingle-sets")
    links = stored(pairs.join(kept.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
                   .join(kept.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
                   .select("a", "b", "one", "other").mapInArrow(compare, "a long, b long"), "links")
    discard(pairs, ids, kept)
    return links


def _possible(n: Column, place: Column, m: Column, other_place: Column) -> Column:
    """Whether sets that share the shingles at these places, and none before, can link."""
    least = _needed(n, m)
    return (place <= n - least) & (other_place <= m - least)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Takes doc_id and text and ignores other columns. Words are separated by white space and A-Z count as
    a-z. A text of fewer than five words is one shingle. Null, empty and blank texts have none and link
    with nothing. Repeated rows each get their document's group.
    """
    slice_bits = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    sizes = stored(shingle_sizes(docs), "shingle-sizes")
    equal = ["n", "d1", "d2"]
    first = sizes.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    copies = stored(sizes.where("n > 0").select("doc_id", *equal).join(first, equal)
                    .select("doc_id", "first", "n").dropDuplicates(["doc_id"]), "equal-sets")
    originals = copies.where(F.col("doc_id") == F.col("first")).select("doc_id", "n")
    postings, packed = _postings(docs, slice_bits)
    lists = stored(postings.join(originals, "doc_id"), "inverted-lists")
    discard(packed)

    boundary = _boundary(originals, lists)
    small = _subset_links(sizes.join(originals.select("doc_id"), "doc_id", "left_semi"), boundary)
    large = lists.where(F.col("n") > boundary)
    typical = large.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "n")).alias("hub"))
    compared = stored(
        large.join(typical, "shingle").where(F.col("doc_id") != F.col("hub.doc_id"))
        .where(_possible(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")))
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct(), "pairs")
    links = stored(_linked(docs, sizes, compared).unionByName(small), "links")
    labels = component_labels(links)

    grouped = large.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id"))
    largest = (grouped.groupBy("shingle", "label").agg(F.count("*").alias("size"))
               .groupBy("shingle").agg(F.max(F.struct("size", "label")).alias("most"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("most.label").alias("largest")))
    mixed = stored(grouped.join(largest, "shingle"), "mixed-lists")
    discard(lists)
    rest = mixed.where(F.col("label") != F.col("largest")).alias("x").join(mixed.alias("y"), "shingle").where(
        (F.col("x.label") != F.col("y.label"))
        & _possible(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place")))
    pairs = stored(rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                   .distinct().join(compared, ["a", "b"], "left_anti"), "pairs")
    discard(mixed)
    if not pairs.isEmpty():
        more = _linked(docs, sizes, pairs)
        if not more.isEmpty():
            labels = component_labels(links.unionByName(more))
    groups = copies.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", F.coalesce("label", "first").alias("component_id"))
    return (sizes.select("doc_id", F.col("n").alias("n_shingles")).join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller doc_id's group, with all their columns."""
    dropped = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti")

"""Drop lines that repeat an earlier line of the corpus exactly or with up to a tenth of the words changed.

Equal lines meet by a hash. Lines that are close but not equal meet by hashed keys:

* Lines of 10 to 18 words may differ by one word. Each lists its deletion neighbourhood: itself and every
  variant with one word deleted. Any two lines one word apart have one of these in common.
* Longer lines may differ by k words, so they would have far too many variants. But k changes break 2k word
  pairs at most, so two such lines share one of the 2k + 1 rarest of each. Only these are listed.

Of the lines with one key, all are first compared with the earliest. Only lines that are no copies of it are
compared with the others, so a group of copies takes as many comparisons as it has members. Sketches, larger
ones for long lines, rule out most chance pairs, and the edit distance of the whole lines decides about the rest.

A line also goes if it is close to an earlier line that was itself dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import WHITE_SPACE, chunks, discard, mix, stored, word_hashes
from cuewise.sources.storage import skip_unmatched

#: Shorter lines are left alone: prose repeats them by chance.
LEAST_WORDS = 3
#: Lines from this length on may differ by a word, a tenth of them at most.
LEAST_WORDS_NEAR = 10
#: Lines up to this length list their deletion neighbourhood, and lines from it on their rarest word pairs.
MOST_WORDS_DELETED = 18
#: Lines from this length on also have the larger sketch: with so many changes allowed, 64 bits tell little.
LEAST_WORDS_WIDE = 80
WIDE_MARKS = ["wide1", "wide2", "wide3"]
SKETCH = ["n", "mark", *WIDE_MARKS]
#: Words are counted by so many bits of their hashes, to tell rare from frequent ones.
COUNTED_BITS = 18
COUNT_SLICES = 64
#: Text bytes whose words and keys are in memory at once: they take many times the room of the text.
KEYED_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of every word; lower-case and upper-case letters are equal."""
    return word_hashes(pc.utf8_lower(lines), WHITE_SPACE)


def _word_weights(docs: DataFrame) -> np.ndarray:
    """For each value of a word hash's first bits, the logarithm of how often such words occur."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in chunks(batches):
            _, hashes = _words(batch["text"])
            total += np.bincount((hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_SLICES), pa.int32()), pa.array([part.tobytes() for part in np.split(total, COUNT_SLICES)])],
            names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(one, np.int64) for one in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()])})

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    total = b"".join(bytes(row["counts"]) for row in sorted(rows, key=lambda row: row["slice"]))
    return np.log2(1.0 + (np.frombuffer(total, np.int64) if total else np.zeros(1 << COUNTED_BITS)))


def _deletion_keys(row: np.ndarray, words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of each line and of its variants with one word deleted, for lines of the lengths that list them."""
    place = np.arange(len(row)) - np.repeat(begins, sizes)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(MOST_WORDS_DELETED, _BASE)]))
    listed = np.flatnonzero((sizes >= LEAST_WORDS_NEAR) & (sizes <= MOST_WORDS_DELETED))
    at = np.clip(place, 0, MOST_WORDS_DELETED)
    # Sums of the words before a deleted one, and of those after it moved one place ahead.
    before = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[at], dtype=np.uint64)])
    after = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[np.maximum(at - 1, 0)], dtype=np.uint64)])
    own = mix((before[begins + sizes] - before[begins])[listed] ^ mix(sizes[listed].astype(np.uint64)))
    deleted = np.flatnonzero(np.isin(sizes, sizes[listed])[row])
    line = row[deleted]
    variants = (before[deleted] - before[begins[line]]) + (after[(begins + sizes)[line]] - after[deleted + 1])
    return np.concatenate([listed, line]), np.concatenate([own, mix(variants ^ mix(sizes[line].astype(np.uint64) - np.uint64(1)))])


def _rare_keys(row: np.ndarray, words: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the rarest different word pairs of each long line."""
    pair = np.flatnonzero((row[1:] == row[:-1]) & (sizes[row[1:]] >= MOST_WORDS_DELETED))
    weight = weights[(words >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)]
    rank = (8 * (weight[pair] + weight[pair + 1])).astype(np.uint64)
    keys = (rank << np.uint64(53)) | (mix(words[pair] ^ mix(words[pair + 1])) >> np.uint64(11))
    line = row[pair]
    order = np.lexsort((keys, line))
    line, keys = line[order], keys[order]
    new = np.concatenate([[True], (line[1:] != line[:-1]) | (keys[1:] != keys[:-1])])[: len(line)]
    line, keys = line[new], keys[new]
    first = np.arange(len(line)) - np.searchsorted(line, line) <= 2 * (sizes[line] // 9)
    return line[first], keys[first]


def line_keys(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, line, n, h1, h2, sketches and keys of every line that may be dropped.

    ``line`` counts from 0 and ``n`` is its number of words. Equal lines have equal ``h1`` and ``h2``. A changed word
    flips two bits of ``mark`` at most, and two of all wide marks, which only long lines have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def list_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=KEYED_BYTES):
            split = pc.split_pattern(batch["text"], "\n")
            doc, lines = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
            row, words = _words(lines)
            if not len(row):
                continue
            sizes = np.bincount(row, minlength=len(lines))
            begins = np.cumsum(sizes) - sizes
            filled = np.flatnonzero(sizes)
            sums = lambda values, how=np.add: how.reduceat(values, begins[filled])
            place = (np.arange(len(row)) - begins[row]).astype(np.uint64)
            line, keys = map(np.concatenate, zip(_deletion_keys(row, words, begins, sizes), _rare_keys(row, words, sizes, shared.value), strict=True))
            by = np.argsort(line, kind="stable")
            kept = sizes[filled] >= LEAST_WORDS
            at = filled[kept]
            ends = np.cumsum(np.bincount(line, minlength=len(lines))[at])
            bits, part = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(3)
            wide = [pa.array(sums(np.where(part == i, bits, np.uint64(0)), np.bitwise_xor)[kept].view(np.int64),
                             mask=sizes[at] < LEAST_WORDS_WIDE) for i in range(1, 4)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc[at])), pa.array((at - np.searchsorted(doc, doc[at])).astype(np.int32)),
                 pa.array(sizes[at].astype(np.int32)),
                 pa.array(sums(mix(words + place * _BASE))[kept].view(np.int64)),
                 pa.array(sums(mix(words ^ mix(place + np.uint64(1))))[kept].view(np.int64)),
                 pa.array(sums(bits, np.bitwise_xor)[kept].view(np.int64)), *wide,
                 pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(keys[by].view(np.int64)))],
                names=["doc_id", "line", "n", "h1", "h2", "mark", *WIDE_MARKS, "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        list_keys, "doc_id long, line int, n int, h1 long, h2 long, mark long, wide1 long, wide2 long, wide3 long, keys array<long>")


def few_words_apart(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the edit distance of two word lists is a tenth of the longer one's words at most."""
    most, apart = max(len(one), len(other)) // 10, len(other) - len(one)
    if abs(apart) > most:
        return False
    _, codes = np.unique(np.concatenate([one, other]), return_inverse=True)
    surplus = np.bincount(codes[: len(one)], minlength=len(codes)) - np.bincount(codes[len(one) :], minlength=len(codes))
    if max(surplus.clip(0).sum(), (-surplus).clip(0).sum()) > most:
        return False

    def follow(i: int, j: int) -> int:
        """The place in ``one`` up to which both agree from i and j on."""
        step = 32
        while i < len(one) and j < len(other):
            size = min(step, len(one) - i, len(other) - j)
            differs = one[i : i + size] != other[j : j + size]
            first = int(differs.argmax())
            if differs[first]:
                return i + first
            i, j, step = i + size, j + size, 4 * step
        return i

    # How far in ``one`` each shift between the lists gets with so many changes.
    reached = {0: follow(0, 0)}
    for changes in range(1, most + 1):
        if reached.get(apart, -1) >= len(one):
            return True
        before, reached = reached, {}
        for shift in range(max(-changes, apart - most + changes), min(changes, apart + most - changes) + 1):
            i = max(before.get(shift, -2) + 1, before.get(shift - 1, -2), before.get(shift + 1, -2) + 1)
            i = min(i, len(one), len(other) - shift)
            if i >= 0 and i + shift >= 0:
                reached[shift] = follow(i, i + shift)
    return reached.get(apart, -1) >= len(one)


def _verified(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ids of the later lines of those (earlier, later) pairs that are close."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            split = pc.split_pattern(batch["text"], "\n")
            begins = split.offsets.to_numpy()
            wanted = batch["wanted"].to_pylist()
            chosen = [(one["id"], begins[i] + one["line"]) for i, ones in enumerate(wanted) for one in ones
                      if begins[i] + one["line"] < begins[i + 1]]
            ids, at = zip(*chosen, strict=True) if chosen else ((), ())
            row, words = _words(split.values.take(pa.array(at, pa.int64())))
            ends = np.searchsorted(row, np.arange(len(at) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
                [words[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], names=["id", "words"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [few_words_apart(*(np.frombuffer(words.as_buffer(), "<u8") for words in both))
                     for both in zip(batch["one"], batch["other"], strict=True)]
            yield batch.select(["later"]).filter(pa.array(close, pa.bool_()))

    ids = pairs.select(F.col("earlier").alias("id")).union(pairs.select("later")).distinct()
    wanted = stored(firsts.select("id", "doc_id", "line").join(ids, "id").groupBy("doc_id").agg(
        F.collect_list(F.struct("id", "line")).alias("wanted")), "wanted-lines")
    with skip_unmatched(docs.sparkSession):
        lines = stored(docs.select("doc_id", "text").join(wanted.where("size(wanted) > 0"), "doc_id").select("text", "wanted")
                       .mapInArrow(hashes, "id long, words binary").dropDuplicates(["id"]), "near-lines")
    # The later lines come first, as many pairs may have the same earlier one.
    found = stored(pairs.join(lines.select(F.col("id").alias("later"), F.col("words").alias("other")), "later")
                   .join(lines.select(F.col("id").alias("earlier"), F.col("words").alias("one")), "earlier")
                   .select("later", "one", "other").mapInArrow(compare, "later long").distinct(), "near-repeats")
    discard(wanted, lines)
    return found


def _near_repeats(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doc_id, line) of the distinct lines that are up to a tenth of their words apart from an earlier one."""
    place = ["doc_id", "line", "h1", "h2"]
    # Most keys belong to a single line. So keys travel with an id only, once for both the counts and the join.
    listed = lines.select(*place, "keys").join(firsts.select(*place, "id"), place).select(F.explode("keys").alias("key"), "id").repartition("key")
    first = listed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("members")).where(
        "first < last").drop("last")
    keyed = stored(listed.join(first.hint("shuffle_hash"), "key"), "shared-keys")
    shared = stored(keyed.join(firsts.select("id", *SKETCH), "id"), "shared-keys")
    discard(keyed)
    most = F.floor(F.greatest("one.n", "other.n") / 10)
    flipped = lambda name: F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"other.{name}")))
    alike = ((F.col("one.id") < F.col("other.id")) & (F.abs(F.col("one.n") - F.col("other.n")) <= most) & (flipped("mark") <= 2 * most)
             & (F.coalesce(flipped("wide1") + flipped("wide2") + flipped("wide3"), F.lit(0)) <= 2 * most))

    def pairs_of(earlier: DataFrame, later: DataFrame) -> DataFrame:
        return earlier.alias("one").join(later.alias("other"), "key").where(alike).select(
            F.col("one.id").alias("earlier"), F.col("other.id").alias("later")).distinct()

    copies = stored(pairs_of(shared.where("id = first"), shared.where("id > first")), "line-pairs")
    found = _verified(docs, firsts, copies)
    # Two lines with a key of their own have been compared by now.
    shared_by_more = shared.where("members > 2")
    open_lines = shared_by_more.where("id > first").join(found.withColumnRenamed("later", "id"), "id", "left_anti")
    rest = stored(pairs_of(shared_by_more, open_lines).join(copies, ["earlier", "later"], "left_anti"), "line-pairs")
    discard(shared)
    near = found.union(_verified(docs, firsts, rest)).withColumnRenamed("later", "id")
    return firsts.select("id", "doc_id", "line").join(near, "id", "left_semi").select("doc_id", "line")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents and columns, with repeated lines taken out of ``text``.

    ``dropped_lines`` counts them (it replaces a column of that name) and ``n_chars``, if there is one, is
    counted anew. Lines of one or two words always stay. A document that only has repeated lines keeps its row and
    gets an empty text. Null and empty texts stay as they are. Rows that share a doc_id count as one document and
    lose the same lines.
    """
    lines = stored(line_keys(docs, _word_weights(docs)), "line-keys")
    # Ids ascend in the order of documents and lines.
    firsts = stored(lines.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line", *SKETCH)).alias("first"))
                    .select("h1", "h2", "first.*").orderBy("doc_id", "line").withColumn("id", F.monotonically_increasing_id()), "first-lines")
    repeats = lines.select("doc_id", "line").join(firsts.select("doc_id", "line"), ["doc_id", "line"], "left_anti")
    dropped = stored(repeats.union(_near_repeats(docs, lines, firsts)).groupBy("doc_id")
                     .agg(F.collect_set("line").alias("_dropped")), "repeated-lines")
    discard(lines, firsts)
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)
    result = (docs.drop("dropped_lines", "_dropped").join(dropped, "doc_id", "left")
              .withColumns({"text": text, "dropped_lines": F.coalesce(F.size("_dropped"), F.lit(0))}))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[name for name in docs.columns if name not in ("dropped_lines", "_dropped")], "dropped_lines")

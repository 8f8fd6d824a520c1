"""Find benchmark items in whole documents, exact or slightly edited.

Documents are read in windows as long as the item that they may hold. A window can only be similar to
an item if both share a shingle, so windows start where a shared shingle puts the item's start. A
window's SimHash fingerprint is looked up in a multi-index: fingerprints within the radius differ in
few bits in at least one of eight blocks, and the index lists all such block values. Candidates are
verified by the exact similarity of their weighted shingles: shared over total occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import NON_ALPHANUMERIC, chunks, shingles, stored, word_hashes

SIMILARITY = 0.75
#: Differing fingerprint bits up to which a window is a candidate. Sets with a similarity of 0.75 differ in 11 on average.
RADIUS = 23
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 5000


def simhash(owner: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """A 64-bit SimHash for each owner from 0 to ``count`` of its shingle hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    votes = np.zeros((count, 64), np.int32)
    np.add.at(votes, owner, bits)
    return np.packbits(votes > 0, axis=1).copy().view("<u8")[:, 0]


class BenchmarkIndex:
    """Items by shingle, by fingerprint block, and with their shingles for verification."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        rows, words = word_hashes(pa.array(texts, pa.string()), NON_ALPHANUMERIC)
        self.owner, self.hashes = shingles(rows, words)
        self.item_ids = np.array(item_ids, np.int64)
        self.sizes = np.bincount(self.owner, minlength=len(item_ids))
        self.begins = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(self.hashes, kind="stable")
        self.keys, self.key_owner = self.hashes[order], self.owner[order]
        self.key_place = (np.arange(len(order)) - self.begins[self.owner])[order]
        self.fingerprints = simhash(self.owner, self.hashes, len(item_ids))
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= RADIUS // 8
        blocks = self.fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)
        self.block_items = [near[:, blocks[:, i]] for i in range(8)]  # block value x item

    def search(self, row: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """(row, item, first shingle, shingles, similarity) of each matching window of shingled texts."""
        low, high = np.searchsorted(self.keys, hashes), np.searchsorted(self.keys, hashes, side="right")
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        at = np.repeat(hit, times)
        key = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item = self.key_owner[key]
        text_begin = np.searchsorted(row, row[at])
        start = np.maximum(at - self.key_place[key], text_begin)
        windows = np.unique(np.stack([item, start, row[at]], 1), axis=0)
        if not len(windows):
            return []
        item, start, text = windows.T
        size = np.minimum(self.sizes[item], np.searchsorted(row, text, side="right") - start)
        found = []
        for part in np.array_split(np.arange(len(item)), len(item) // 5000 + 1):
            owner = np.repeat(np.arange(len(part)), size[part])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(size[part]) - size[part], size[part]) + start[part][owner]
            prints = simhash(owner, hashes[place], len(part))
            blocks = prints.astype("<u8").view(np.uint8).reshape(-1, 8)
            listed = np.zeros(len(part), bool)
            for i, table in enumerate(self.block_items):
                listed |= table[blocks[:, i], item[part]]
            near = listed & (np.bitwise_count(prints ^ self.fingerprints[item[part]]) <= RADIUS)
            for one in part[near]:
                alike = self.similarity(hashes[start[one] : start[one] + size[one]], item[one])
                if alike >= SIMILARITY:
                    found.append((int(text[one]), int(item[one]), int(start[one]), int(size[one]), alike))
        return found

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
        own = self.hashes[self.begins[item] : self.begins[item] + self.sizes[item]]
        values, codes = np.unique(np.concatenate([window, own]), return_inverse=True)
        one = np.bincount(codes[: len(window)], minlength=len(values))
        other = np.bincount(codes[len(window) :], minlength=len(values))
        return float(np.minimum(one, other).sum() / np.maximum(one, other).sum())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, similarity, first_word, n_windows.

    ``similarity`` and ``first_word`` (counted from 0) are those of the most similar window. Null and empty
    texts match nothing, as do items without words. An item of fewer than five words matches documents
    of just those words. Repeated items are each reported.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def passes() -> Iterator[BenchmarkIndex]:
        ids, items = [], []
        for row in benchmark.select("item_id", "text").toLocalIterator():
            ids.append(row["item_id"])
            items.append(row["text"])
            if len(ids) == ITEMS_AT_ONCE:
                yield BenchmarkIndex(ids, items)
                ids, items = [], []
        if ids:
            yield BenchmarkIndex(ids, items)

    found = spark.createDataFrame([], schema)
    for index in passes():
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                row, hashes = shingles(*word_hashes(batch["text"], NON_ALPHANUMERIC))
                matches = shared.value.search(row, hashes)
                if matches:
                    text, item, start, _, alike = map(np.array, zip(*matches, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(text)), pa.array(shared.value.item_ids[item]),
                         pa.array(start - np.searchsorted(row, text)), pa.array(alike)],
                        names=["doc_id", "item_id", "first_word", "similarity"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    best = F.max_by("first_word", F.struct("similarity", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), best.alias("first_word"), F.count("*").alias("n_windows"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    matches = stored(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "benchmark-matches")
    return docs.join(matches, "doc_id", "left_anti")

"""Helpers shared by the training-data operators: stored intermediate tables and Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuewise.sources.storage import fresh_dir

#: Text bytes handled at once inside a Python task; bounds its memory, not the data.
CHUNK_BYTES = 4 << 20


#: The folders that this process has written, by table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Makes Spark remove a job's shuffle files as soon as the job has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared file system and read it back.

    Later steps read files instead of recomputing, so a lost executor costs only its own tasks. What was
    shuffled to write them is removed at once.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what :func:`stored` has written for these tables, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    return values * np.uint64(0xD6E8FEB86659FD93)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, reading eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    rest, at, left = np.arange(len(starts)), starts, lengths
    while len(rest):
        unused = (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)
        word = (windows[at] << unused) >> unused
        hashes[rest] = mix(hashes[rest] ^ word)
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return hashes


def word_hashes(text: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word of a text column, A-Z folded to a-z; null counts as empty.

    ``separators`` marks the byte values that stand between words.
    """
    joined = [(value or "").encode("utf-8", "surrogatepass") for value in text.to_pylist()]
    sizes = np.fromiter(map(len, joined), np.int64, len(joined))
    data = np.frombuffer(b"\n".join(joined), np.uint8)
    inside = ~separators[data]
    first_bytes = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    inside[first_bytes[1:] - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    rows = np.searchsorted(first_bytes, starts, side="right") - 1
    return rows, hash_spans(folded, starts, ends - starts)


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true for the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes_in((0x20, 0x20), (0x09, 0x0D))
#: All of ASCII except digits and letters.
NON_ALPHANUMERIC = bytes_in((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def shingles(rows: np.ndarray, words: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a row with fewer words gives one of them all."""
    if not len(rows):
        return rows, words
    begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    counts = np.diff(np.append(begins, len(rows)))
    left = np.repeat(begins + counts, counts) - np.arange(len(rows))
    whole = (left >= size) | (np.arange(len(rows)) == np.repeat(begins, counts))
    at = np.flatnonzero(whole)
    hashes = mix(np.minimum(left[at], size).astype(np.uint64))
    for step in range(size):
        present = left[at] > step
        hashes[present] = mix(hashes[present] ^ words[at[present] + step]) + np.uint64(step)
    return rows[at], hashes


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs, ordered by row and value."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]

"""Pack tokenised documents into training sequences of a fixed length with little waste.

The plan is made from a histogram of piece lengths, not from the pieces: best-fit-decreasing
places whole runs of equally long pieces at once, so planning costs the same for a thousand or a
trillion documents. Each piece then takes the planned slot that has its rank within its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuewise.llm.common import chunks, stored
from cuewise.llm.tokens import END_ID, encoder

PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, nth long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` ids; the first may be shorter.

    ``nth`` numbers the pieces of one length within ``part``, the task that cut them.
    """
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                        ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("nth", pa.int64())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        encode = encoder(tokenizer_path).encode
        for batch in chunks(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode(text) + END_ID
                total = len(ids) // 4
                start, end = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    length = end - start
                    rows.append((part, doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * end]), seen[length]))
                    seen[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for all pieces: (length, first rank, last rank, sequence of the first, offset).

    Ranks within one entry take consecutive sequences at the same offset. Longer pieces go
    first, each into the fullest sequence that still has room.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids -> runs (first sequence, count)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = min((size for size, runs in room.items() if runs and size >= length), default=None)
            if free is None:
                free, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = room[free].pop()
            each = min(free // length, left)  # pieces that one of these sequences takes
            used = min(count, left // each)
            if used < count:
                room[free].append((first + used, count - used))
            for nth in range(each):
                slots.append((length, rank, rank + used - 1, first, capacity - free + nth * length))
                rank += used
            left -= each * used
            if free > each * length:
                room[free - each * length].append((first, used))
    return slots


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with the training sequence and the offset each one takes.

    Takes doc_id and text and ignores other columns. Null text counts as empty: one end id.
    Repeated rows are packed as often as they come. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, capacity), "token-pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(histogram, capacity),
                                 "length long, low long, high long, sequence long, offset long")
    rank = F.col("nth") + F.col("before")
    # The plan's size depends on the capacity alone, so it can always be broadcast.
    return (pieces.join(before, ["part", "length"]).withColumn("rank", rank)
            .join(F.broadcast(plan), ["length"]).where(F.col("rank").between(F.col("low"), F.col("high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))

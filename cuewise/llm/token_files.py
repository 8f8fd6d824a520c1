"""Binary token-id files: one compressed frame per document behind a shared dictionary.

A data set is a folder of Parquet files, written in ascending doc_id order. Each row is a block:

* ``shard``, ``block``: place of the block; shards and their blocks ascend in doc_id
* ``first_doc``, ``last_doc``: range of its documents, for finding one without reading the rest
* ``first_token``: ids of the shard before the block
* ``doc_ids``, ``n_tokens``, ``frame_ends``: the offset index, one entry per document
* ``dictionary_sha256``: the dictionary that its frames need
* ``frames``: the documents' Zstandard frames, end to end

A frame holds one document's ids as little-endian unsigned integers of two or four bytes. The
subfolder ``dictionary`` keeps the dictionary with its hash and the width of an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cuewise.llm.common import chunks
from cuewise.llm.tokens import END_ID, encoder

BLOCK_BYTES = 2 << 20
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("frame_ends", pa.list_(pa.int64())), ("dictionary_sha256", pa.string()), ("frames", pa.binary())])
BLOCKS_SQL = ("shard int, block int, first_doc long, last_doc long, first_token long, doc_ids array<long>, "
              "n_tokens array<long>, frame_ends array<long>, dictionary_sha256 string, frames binary")


def train_dictionary(docs: DataFrame, tokenizer_path: str, sample_docs: int = 1000,
                     dictionary_bytes: int = 64 << 10) -> tuple[bytes, int]:
    """A dictionary trained on the serialized ids of about ``sample_docs`` documents, and the id width.

    The documents are drawn by a hash of doc_id. With too few ids to train on, the dictionary is empty.
    """
    encode = encoder(tokenizer_path)
    width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
    share = sample_docs / max(docs.count(), 1)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = drawn.select(F.xxhash64("doc_id").alias("draw"), "text").orderBy("draw").limit(2 * sample_docs)
    samples = [np.frombuffer(encode.encode(row["text"]) + END_ID, "<u4").astype(f"<u{width}").tobytes()
               for row in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes(), width
    except zstandard.ZstdError:
        return b"", width


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, shards: int | None = None) -> None:
    """Encode every document, add an end id, and write the ids below ``path``, which must be new.

    Takes doc_id and text and ignores other columns. Null text counts as empty: one end id.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data, width = train_dictionary(docs, tokenizer_path)
    digest = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([Row(sha256=digest, width=width, data=bytearray(data))],
                          "sha256 string, width int, data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shares = [(n + 1) / shards for n in range(shards - 1)] or [1.0]
    bounds = np.array(docs.select(F.percentile_approx("doc_id", shares, 20 * shards)).head()[0] or [0], np.int64)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        pack = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(data)).compress
        for batch in chunks(batches):
            ids = [encode(text) + END_ID for text in batch["text"].to_pylist()]
            frames = [pack(np.frombuffer(one, "<u4").astype(f"<u{width}").tobytes()) for one in ids]
            shard = np.minimum(np.searchsorted(bounds, batch["doc_id"].to_numpy()), shards - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch["doc_id"], pa.array([len(one) // 4 for one in ids], pa.int64()),
                 pa.array(frames, pa.binary())], names=["shard", "doc_id", "n_tokens", "frame"])

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, written = None, 0, 0
        for batch in chunks(batches, "frame", BLOCK_BYTES):
            for own in np.unique(batch["shard"].to_numpy()):
                part = batch.filter(pa.array(batch["shard"].to_numpy() == own))
                if own != shard:
                    shard, number, written = own, 0, 0
                docs_in, tokens = part["doc_id"].to_pylist(), part["n_tokens"].to_pylist()
                frames = part["frame"].to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(
                    (own, number, docs_in[0], docs_in[-1], written, docs_in, tokens,
                     np.cumsum([len(one) for one in frames]), digest, b"".join(frames)), BLOCKS.types, strict=True)],
                    schema=BLOCKS)
                number, written = number + 1, written + sum(tokens)

    (docs.select("doc_id", "text").mapInArrow(compress, "shard int, doc_id long, n_tokens long, frame binary")
     .repartitionById(shards, "shard").sortWithinPartitions("shard", "doc_id")
     .mapInArrow(block, BLOCKS_SQL).write.parquet(f"{path}/blocks"))


def _stored_dictionary(spark: SparkSession, path: str) -> Row:
    return spark.read.parquet(f"{path}/dictionary").head()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    kept = _stored_dictionary(spark, path)
    data, width, digest = bytes(kept["data"]), kept["width"], kept["sha256"]
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = (blocks.groupBy("shard").agg(F.max(F.col("first_token") + F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda total, one: total + one)).alias("n")).orderBy("shard").collect())
    offsets, before = {}, 0  # one entry per shard
    for row in totals:
        offsets[row["shard"]] = before
        before += row["n"]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=_dictionary(data)).decompress
        for batch in batches:
            for at in range(batch.num_rows):  # one block at a time
                row = batch.slice(at, 1).to_pylist()[0]
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"block {row['shard']}/{row['block']} needs dictionary {row['dictionary_sha256']}")
                begins = [0, *row["frame_ends"]]
                ids = [np.frombuffer(expand(row["frames"][low:high]), f"<u{width}").astype("<u4").tobytes()
                       for low, high in zip(begins, begins[1:], strict=False)]
                starts = np.cumsum([offsets[row["shard"]] + row["first_token"], *row["n_tokens"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([len(one) // 4 for one in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of each document with this id, expanding no other frame of its block."""
    kept = _stored_dictionary(spark, path)
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(kept["data"]))).decompress
    found = (spark.read.parquet(f"{path}/blocks").where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
             .select(F.explode(F.arrays_zip("doc_ids", "frame_ends", F.expr(
                 "transform(frame_ends, (e, i) -> if(i = 0, 0L, frame_ends[i - 1]))").alias("begins"))).alias("at"), "frames")
             .where(F.col("at.doc_ids") == doc_id)
             .select(F.expr("substring(frames, int(at.begins) + 1, int(at.frame_ends - at.begins))").alias("frame")))
    return [np.frombuffer(expand(bytes(row["frame"])), f"<u{kept['width']}").tolist() for row in found.toLocalIterator()]

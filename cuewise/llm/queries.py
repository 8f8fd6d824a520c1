"""The training-data operators as queries over a folder of tables, each over all of its rows.

Every function takes (spark, folder), where ``folder`` holds ``<table>.parquet``. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuewise.llm import (decontamination, fingerprints, html_text, jaccard_join, language_id, licenses, line_dedup,
                         packing, token_files, toxicity, word_model)
from cuewise.sources.storage import fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document by a checksum of its id is kept from training, to test on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in each document: counts, span, labels and a score."""
    return licenses.license_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token pieces and their places in training sequences of 2048 ids."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by shared five-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one, and how many it lost."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and report each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path())

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.as_buffer()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited version and to the next document."""
    return fingerprints.fingerprint_report(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model that has seen no held-out label."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item that it holds."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by models that have seen no held-out document."""
    docs = _table(spark, folder, "documents")
    models, limits = language_id.train_language_models(docs.where(~held_out()))
    return language_id.identify_language(docs, models, limits).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "accepted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability, by a model of nine tenths of all documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = word_model.train_word_model(docs.where(~held_out), fresh_dir(spark, "word-model"))
    return word_model.score_texts(docs, model).withColumn("held_out", held_out)

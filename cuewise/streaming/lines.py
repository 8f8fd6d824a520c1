"""Streaming ingest of delivered utterance records: newest version per line id.

Delivered record files land in a folder as they arrive (Parquet files of
``(file_path, arrived_at, value)``). A Structured Streaming query picks them up in arrival
order and, per micro-batch:

* writes the batch's invalid records, with reasons, to ``<state>/quarantine/batch_id=N``;
* writes, per line id, the batch's newest valid version to ``<state>/versions/batch_id=N``.

Both writes overwrite their batch folder, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch id from the checkpoint) replaces its own output and
nothing is counted twice. The current table is the newest version per line id over all
batch outputs: ``max`` of (arrived_at, text, speaker_id, speaker_name, movie_id, file_path).
That maximum does not depend on batch order, so a file that lands days late still replaces
older versions, and a re-delivered copy changes nothing. No watermark is set: no file is
ever dropped for lateness. ``compact_lines`` folds the batch outputs into one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cuewise.functions import contains_phrase
from cuewise.operators.corpus import DEFAULT_PHRASE
from cuewise.operators.ingest import LINE_TIEBREAK
from cuewise.sources.records import quarantine, scan_lines

RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
#: Bytes of delivered files that one batch takes.
BATCH_BYTES = 256 << 20
CURRENT_COLUMNS = ["line_id", "speaker_id", "movie_id", "speaker_name", "text", "arrived_at"]


def _newest_per_line(lines: DataFrame) -> DataFrame:
    best = F.max(F.struct("arrived_at", *LINE_TIEBREAK)).alias("b")
    return lines.groupBy("line_id").agg(best).select(
        "line_id", "b.arrived_at", *[f"b.{c}" for c in LINE_TIEBREAK])


def start_line_ingest(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                      *, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream. With ``available_now`` it processes what has landed and stops.

    A batch takes files up to ``BATCH_BYTES``, so many small files don't cost a batch each, or
    ``files_per_batch`` files if that is given.
    """
    state = state_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch, "utterances").write.mode("overwrite").parquet(
            f"{state}/quarantine/batch_id={batch_id}")
        _newest_per_line(scan_lines(batch)).write.mode("overwrite").parquet(
            f"{state}/versions/batch_id={batch_id}")

    stream = (spark.readStream.schema(RECORD_SCHEMA)
              .option(*(("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)))
              .parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per line id: its newest delivered version so far."""
    versions = spark.read.parquet(f"{state_dir.rstrip('/')}/versions")
    return _newest_per_line(versions.drop("batch_id")).select(*CURRENT_COLUMNS)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine").drop("batch_id")


def trigger_counts(current: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Per movie of the current lines: line ids and line ids whose text holds the phrase.

    Computed from the current versions, so a corrected text replaces the old one in both
    counts and a count can go down as deliveries arrive.
    """
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(contains_phrase("text", phrase)).cast("long").alias("n_trigger"))


def compact_lines(spark: SparkSession, state_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current table as one snapshot (for readers that want a plain table)."""
    current = current_lines(spark, state_dir)
    current.write.mode("overwrite").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)

"""Corpus tables as the training-set builder receives them.

A corpus folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``utterances(line_id, speaker_id, movie_id, speaker_name, text)`` - one row per spoken line.
* ``dialogues(speaker1_id, speaker2_id, movie_id, line_ids_raw)`` - one row per dialogue, with
  its bracketed list of quoted line ids in spoken order. A dialogue has no id of its own.
* ``speakers(speaker_id, speaker_name, movie_id, title, gender, credit_pos)`` - characters.
* ``line_records``, ``dialogue_records``, ``speaker_records(file_path, arrived_at, value)`` -
  raw delivered files, one row per text line.

Only the named columns are selected, so Parquet scans read just what a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

UTTERANCE_COLUMNS = ["line_id", "speaker_id", "movie_id", "speaker_name", "text"]
DIALOGUE_COLUMNS = ["speaker1_id", "speaker2_id", "movie_id", "line_ids_raw"]
SPEAKER_COLUMNS = ["speaker_id", "speaker_name", "movie_id", "title", "gender", "credit_pos"]
RECORD_COLUMNS = ["file_path", "arrived_at", "value"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Corpus:
    """The three corpus tables a build reads."""

    utterances: DataFrame
    dialogues: DataFrame
    speakers: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Corpus":
        return cls(
            utterances=read_table(spark, folder, "utterances").select(*UTTERANCE_COLUMNS),
            dialogues=read_table(spark, folder, "dialogues").select(*DIALOGUE_COLUMNS),
            speakers=read_table(spark, folder, "speakers").select(*SPEAKER_COLUMNS),
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, utterances: str, dialogues: str, speakers: str
    ) -> "Corpus":
        return cls(
            utterances=spark.read.parquet(utterances).select(*UTTERANCE_COLUMNS),
            dialogues=spark.read.parquet(dialogues).select(*DIALOGUE_COLUMNS),
            speakers=spark.read.parquet(speakers),
        )


@dataclass(frozen=True)
class Deliveries:
    """The three raw record tables of a delivery."""

    line_records: DataFrame
    dialogue_records: DataFrame
    speaker_records: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Deliveries":
        return cls(
            line_records=read_table(spark, folder, "line_records").select(*RECORD_COLUMNS),
            dialogue_records=read_table(spark, folder, "dialogue_records").select(*RECORD_COLUMNS),
            speaker_records=read_table(spark, folder, "speaker_records").select(*RECORD_COLUMNS),
        )

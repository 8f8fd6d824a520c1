"""Raw delivered corpus records: cleaning, splitting, validation and typed scans.

A delivered file is a text file with one record per line; a record table has one row per
line: ``(file_path, arrived_at, value)``. Records hold the fields of an utterance (5), a
dialogue (4) or a speaker (5, plus a credit position) joined by ' +++$+++ ' in most files and
by '@' in the rest.

Rules, applied per record with column expressions only:

* cleaning removes one leading U+FEFF and one trailing carriage return;
* the record is split on ' +++$+++ ' if it contains that text, else on '@', fields are not
  trimmed, and trailing empty fields are dropped (so an empty text field disappears);
* validity: utterances need at least 4 fields and an id 'L' + ASCII digits; dialogues at
  least 4 fields and a bracketed fourth field; speakers at least 5 fields and an id 'u' +
  ASCII digits. An '@' inside an utterance's text in an '@' file cuts the text there.

Invalid records get the first failing reason: 'blank', 'too_few_fields', 'bad_id' or
'bad_list'. :func:`read_delivered_text` reads real text files into the same record shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_DELIMITER = " +++$+++ "
SHORT_DELIMITER = "@"
SOURCES = ("utterances", "dialogues", "speakers")
REQUIRED_FIELDS = {"utterances": 4, "dialogues": 4, "speakers": 5}
ID_PATTERNS = {"utterances": r"^L[0-9]+\z", "speakers": r"^u[0-9]+\z"}


def clean_value(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(value.startswith("\ufeff"), value.substr(F.lit(2), F.length(value))).otherwise(value)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def record_delimiter(cleaned: Column) -> Column:
    return F.when(cleaned.contains(LONG_DELIMITER), F.lit(LONG_DELIMITER)).otherwise(F.lit(SHORT_DELIMITER))


def split_fields(cleaned: Column) -> Column:
    """Split on the record's delimiter and drop trailing empty fields."""
    parts = F.when(cleaned.contains(LONG_DELIMITER),
                   F.split(cleaned, r"\Q" + LONG_DELIMITER + r"\E", -1)).otherwise(
                       F.split(cleaned, SHORT_DELIMITER, -1))
    first_filled_from_end = F.array_position(F.transform(F.reverse(parts), lambda x: x != ""), True)
    kept = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - first_filled_from_end + 1)
    return F.slice(parts, 1, kept)


def _reason(source: str, cleaned: Column, fields: Column) -> Column:
    blank = cleaned.rlike(r"(?U)^\s*\z")
    too_few = F.size(fields) < REQUIRED_FIELDS[source]
    reason = F.when(blank, F.lit("blank")).when(too_few, F.lit("too_few_fields"))
    if source in ID_PATTERNS:
        reason = reason.when(~F.get(fields, 0).rlike(ID_PATTERNS[source]), F.lit("bad_id"))
    if source == "dialogues":
        fourth = F.get(fields, 3)
        reason = reason.when(~(fourth.startswith("[") & fourth.endswith("]")), F.lit("bad_list"))
    return reason


def parse_records(records: DataFrame, source: str) -> DataFrame:
    """Records with ``source``, ``cleaned``, ``delimiter``, ``fields`` and ``reason``
    (null for a valid record). Nothing is dropped."""
    if source not in SOURCES:
        raise ValueError(f"source must be one of {SOURCES}")
    cleaned = clean_value(F.col("value"))
    return (records
            .withColumn("source", F.lit(source))
            .withColumn("cleaned", cleaned)
            .withColumn("delimiter", record_delimiter(F.col("cleaned")))
            .withColumn("fields", split_fields(F.col("cleaned")))
            .withColumn("reason", _reason(source, F.col("cleaned"), F.col("fields"))))


def _valid(records: DataFrame, source: str) -> DataFrame:
    return parse_records(records, source).where(F.col("reason").isNull())


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def scan_lines(line_records: DataFrame, keep_cleaned: bool = False) -> DataFrame:
    """Valid utterance records as typed rows; text is field 5 or '' when absent."""
    extra = ["cleaned"] if keep_cleaned else []
    return _valid(line_records, "utterances").select(
        _field(0).alias("line_id"), _field(1).alias("speaker_id"), _field(2).alias("movie_id"),
        _field(3).alias("speaker_name"), F.coalesce(_field(4), F.lit("")).alias("text"),
        "file_path", "arrived_at", *extra)


def scan_dialogues(dialogue_records: DataFrame, keep_cleaned: bool = False) -> DataFrame:
    """Valid dialogue records: speaker pair, movie and raw id list."""
    extra = ["cleaned"] if keep_cleaned else []
    return _valid(dialogue_records, "dialogues").select(
        _field(0).alias("speaker1_id"), _field(1).alias("speaker2_id"), _field(2).alias("movie_id"),
        _field(3).alias("line_ids_raw"), "file_path", "arrived_at", *extra)


def scan_speakers(speaker_records: DataFrame, keep_cleaned: bool = False) -> DataFrame:
    """Valid speaker records; gender as written, credit_pos null when absent."""
    extra = ["cleaned"] if keep_cleaned else []
    return _valid(speaker_records, "speakers").select(
        _field(0).alias("speaker_id"), _field(1).alias("speaker_name"), _field(2).alias("movie_id"),
        _field(3).alias("title"), _field(4).alias("gender"), _field(5).alias("credit_pos"),
        "file_path", "arrived_at", *extra)


def quarantine(records: DataFrame, source: str) -> DataFrame:
    """Every invalid record with its first failing reason; the original value is kept."""
    return parse_records(records, source).where(F.col("reason").isNotNull()).select(
        "source", "file_path", "arrived_at", "value", "reason")


def read_delivered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files as records: one row per line with its file and arrival.

    The arrival time is the file's modification time. Line ends are split on '\\n' only, so
    a carriage return before it stays in the record and is removed by the cleaning rule.
    """
    df = spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value")

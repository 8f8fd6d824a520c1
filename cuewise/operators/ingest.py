"""Merging deliveries into the corpus and accounting for delivered files.

Newest-wins merges are aggregations (``max`` of a struct led by the arrival time), so a line
id corrected many times, or a record delivered many times, is combined map-side before any
shuffle and never gathered into one task. Copies of one record are counted with a
pre-aggregation per (value, file) before any ordering of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuewise.sources.records import (
    parse_records, quarantine, scan_dialogues, scan_lines, scan_speakers,
)
from cuewise.sources.storage import kept
from cuewise.sources.tables import DIALOGUE_COLUMNS, SPEAKER_COLUMNS, UTTERANCE_COLUMNS, Deliveries

LINE_TIEBREAK = ["text", "speaker_id", "speaker_name", "movie_id", "file_path"]
#: Bits of the map that tells which line ids are surely not delivered. It is sent to all tasks.
DELIVERED_BITS = 1 << 26


def latest_lines(line_records: DataFrame) -> DataFrame:
    """Per line id, the valid record with the latest arrival; ties go to the greatest text,
    then speaker_id, speaker_name, movie_id and file path (code-point order)."""
    lines = scan_lines(line_records)
    best = F.max(F.struct("arrived_at", *LINE_TIEBREAK)).alias("b")
    return lines.groupBy("line_id").agg(best).select(
        "line_id", "b.speaker_id", "b.movie_id", "b.speaker_name", "b.text", "b.arrived_at",
        "b.file_path")


def latest_speakers(speaker_records: DataFrame) -> DataFrame:
    """Per speaker id, the valid record with the latest arrival; ties go to the greatest
    cleaned record text."""
    spk = scan_speakers(speaker_records, keep_cleaned=True)
    best = F.max(F.struct("arrived_at", "cleaned", *SPEAKER_COLUMNS[1:])).alias("b")
    return spk.groupBy("speaker_id").agg(best).select(
        "speaker_id", *[f"b.{c}" for c in SPEAKER_COLUMNS[1:]], "b.arrived_at")


def delivered_dialogues(dialogue_records: DataFrame) -> DataFrame:
    """Distinct valid delivered dialogues."""
    return scan_dialogues(dialogue_records).select(*DIALOGUE_COLUMNS).distinct()


def split_by_delivery(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose line id is surely not among ``ids``, and the others.

    Each id has one bit of a map of fixed size, so rows are told apart where they are read.
    """
    slot = F.pmod(F.xxhash64("line_id"), F.lit(DELIVERED_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.col("_bits").substr((F.floor(place / 8) + 1).cast("int"), F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left")
    maybe = F.coalesce(found, F.lit(False))
    return marked.where(~maybe).select(*rows.columns), marked.where(maybe).select(*rows.columns)


def upsert_utterances(utterances: DataFrame, line_records: DataFrame) -> DataFrame:
    """Delivered line versions replace every utterance row of their line id; the newest
    version wins. Line ids without a valid record stay as they were, repeats included.

    Most utterances are not delivered anew, and these are not shuffled.
    """
    latest = latest_lines(line_records).select(*UTTERANCE_COLUMNS)
    ids = kept(scan_lines(line_records).select("line_id").distinct(), "delivered-line-ids")
    others, maybe_delivered = split_by_delivery(utterances.select(*UTTERANCE_COLUMNS), ids)
    return latest.unionByName(others).unionByName(maybe_delivered.join(ids, "line_id", "left_anti"))


def upsert_speakers(speakers: DataFrame, speaker_records: DataFrame) -> DataFrame:
    """Delivered speaker records replace their speaker id's rows; the newest record wins."""
    latest = latest_speakers(speaker_records).select(*SPEAKER_COLUMNS)
    untouched = speakers.select(*SPEAKER_COLUMNS).join(
        latest.select("speaker_id"), "speaker_id", "left_anti")
    return latest.unionByName(untouched)


def append_dialogues(dialogues: DataFrame, dialogue_records: DataFrame) -> DataFrame:
    """All dialogue rows unchanged plus each distinct delivered dialogue not yet held.

    Comparison is exact on the four fields; a null in the table never equals a record.
    """
    new = delivered_dialogues(dialogue_records).join(
        dialogues.select(*DIALOGUE_COLUMNS), DIALOGUE_COLUMNS, "left_anti")
    return dialogues.select(*DIALOGUE_COLUMNS).unionByName(new)


def _all_parsed(deliveries: Deliveries) -> DataFrame:
    return (parse_records(deliveries.line_records, "utterances")
            .unionByName(parse_records(deliveries.dialogue_records, "dialogues"))
            .unionByName(parse_records(deliveries.speaker_records, "speakers")))


def all_quarantined(deliveries: Deliveries) -> DataFrame:
    """Invalid records of all three record tables, with reasons."""
    return (quarantine(deliveries.line_records, "utterances")
            .unionByName(quarantine(deliveries.dialogue_records, "dialogues"))
            .unionByName(quarantine(deliveries.speaker_records, "speakers")))


def _copies_per_file(parsed: DataFrame) -> DataFrame:
    """Valid records pre-aggregated per (source, cleaned value, file), with whether the file
    holds the value's first delivery (earliest arrival, then file path)."""
    per_file = parsed.where(F.col("reason").isNull()).groupBy(
        "source", "cleaned", "file_path", "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("source", "cleaned").orderBy("arrived_at", "file_path")
    return per_file.withColumn("is_first", F.row_number().over(w) == 1)


def delivery_file_report(deliveries: Deliveries) -> DataFrame:
    """Per delivered file: source, arrival, delimiter, records, rejected and repeats.

    A repeat is a valid record whose cleaned value was already delivered earlier (by arrival
    time, then file path), or earlier in the same file.
    """
    parsed = _all_parsed(deliveries)
    per_file = parsed.groupBy("file_path").agg(
        F.first("source").alias("source"),
        F.min("arrived_at").alias("arrived_at"),
        F.bool_or(F.col("cleaned").contains(" +++$+++ ")).alias("_long"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
    )
    repeats = _copies_per_file(parsed).groupBy("file_path").agg(
        F.sum(F.col("copies") - F.when(F.col("is_first"), 1).otherwise(0)).alias("n_repeats"))
    out = per_file.join(repeats, "file_path", "left")
    return out.select(
        "file_path", "source", "arrived_at",
        F.when(F.col("_long"), F.lit(" +++$+++ ")).otherwise(F.lit("@")).alias("delimiter"),
        F.col("n_records").cast("long"), F.col("n_rejected").cast("long"),
        F.coalesce(F.col("n_repeats"), F.lit(0)).cast("long").alias("n_repeats"))


def ingest_outcomes(deliveries: Deliveries) -> DataFrame:
    """Per source and outcome ('parsed', 'repeat', 'rejected') the number of records.

    'parsed' counts distinct cleaned values among valid records, 'repeat' the other valid
    ones; the three outcomes of a source add up to its record count.
    """
    parsed = _all_parsed(deliveries)
    per_value = parsed.groupBy("source", "cleaned", F.col("reason").isNull().alias("valid")).agg(
        F.count(F.lit(1)).alias("copies"))
    per_source = per_value.groupBy("source").agg(
        F.sum(F.when(~F.col("valid"), F.col("copies")).otherwise(0)).alias("rejected"),
        F.count_if(F.col("valid")).alias("parsed"),
        F.sum(F.when(F.col("valid"), F.col("copies") - 1).otherwise(0)).alias("repeat"),
    )
    sources = parsed.sparkSession.createDataFrame(
        [("utterances",), ("dialogues",), ("speakers",)], "source string")
    full = sources.join(per_source, "source", "left")
    return full.select(
        "source",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"),
                                     F.coalesce(F.col(o), F.lit(0)).cast("long").alias("n"))
                            for o in ("parsed", "repeat", "rejected")])).alias("o"),
    ).select("source", "o.outcome", "o.n")


def first_deliveries(records: DataFrame, source: str) -> DataFrame:
    """One row per distinct valid cleaned record, with its first file and arrival."""
    scan = {"utterances": scan_lines, "dialogues": scan_dialogues, "speakers": scan_speakers}[source]
    rows = scan(records, keep_cleaned=True)
    fields = [c for c in rows.columns if c not in ("cleaned", "file_path", "arrived_at")]
    best = F.min(F.struct("arrived_at", "file_path", *fields)).alias("b")
    return rows.groupBy("cleaned").agg(best).select(
        *[f"b.{c}" for c in fields], "b.file_path", "b.arrived_at")

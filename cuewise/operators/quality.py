"""Data-quality checks over the three corpus tables, run before a build.

Every check is an aggregation (distinct rows, anti-joins, counts), so each scales with
partial aggregation and none gathers a group into one task. "Rows compare by all columns,
nulls equal" is what ``GROUP BY`` / ``distinct`` already do.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.operators.corpus import id_pieces, pair_key
from cuewise.sources.tables import Corpus

log = logging.getLogger(__name__)

QUALITY_CHECKS = [
    "utterance_repeats", "conflicting_line_ids", "null_text", "dialogue_repeats", "empty_lists",
    "dangling_ids", "orphan_lines", "shared_ids", "unknown_speakers", "speaker_repeats",
    "conflicting_speaker_ids", "odd_genders",
]
PLAIN_GENDERS = ["m", "f", "?"]


def listed_ids_per_row(dialogues: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """(dialogue columns, line_id): each non-empty listed id once per dialogue row."""
    src = dialogues.distinct() if distinct_rows else dialogues
    ids = F.array_distinct(F.filter(id_pieces("line_ids_raw"), lambda x: x != ""))
    return src.select("*", F.explode(ids).alias("line_id"))


def _digested(utterances: DataFrame) -> DataFrame:
    """Utterances with a digest in place of each text, for comparing rows; null stays null."""
    return utterances.withColumn("text", F.sha2("text", 256))


def _repeats(df: DataFrame) -> DataFrame:
    """Per distinct row its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def conflicting_versions(df: DataFrame, key: str, value: str, value_alias: str) -> DataFrame:
    """Keys stored as two or more distinct rows: n_rows, n_versions, distinct ``value`` count
    (null counted as a value)."""
    versions = _repeats(df)
    out = versions.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.count_distinct(F.struct(value)).cast("long").alias(value_alias),
    )
    return out.where(F.col("n_versions") >= 2)


def conflicting_line_versions(utterances: DataFrame) -> DataFrame:
    return conflicting_versions(_digested(utterances), "line_id", "text", "n_texts")


def conflicting_speakers(speakers: DataFrame) -> DataFrame:
    return conflicting_versions(speakers, "speaker_id", "gender", "n_genders")


def dangling_line_ids(dialogues: DataFrame, utterances: DataFrame) -> DataFrame:
    """Listed ids no utterance holds, with the number of dialogue rows listing them."""
    listed = listed_ids_per_row(dialogues).groupBy("line_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_dialogues"))
    return listed.join(utterances.select("line_id"), "line_id", "left_anti")


def orphan_lines(dialogues: DataFrame, utterances: DataFrame) -> DataFrame:
    """Utterance line ids no dialogue lists: smallest movie and number of rows."""
    lines = utterances.groupBy("line_id").agg(
        F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).cast("long").alias("n_rows"))
    listed = listed_ids_per_row(dialogues).select("line_id")
    return lines.join(listed, "line_id", "left_anti")


def unknown_speakers(dialogues: DataFrame, speakers: DataFrame) -> DataFrame:
    """Speaker ids named by dialogues with no speaker row, and the dialogue rows naming them."""
    named = dialogues.select(F.explode(F.array_distinct(F.array("speaker1_id", "speaker2_id")))
                             .alias("speaker_id"))
    counts = named.groupBy("speaker_id").agg(F.count(F.lit(1)).cast("long").alias("n_dialogues"))
    return counts.join(speakers.select("speaker_id"), "speaker_id", "left_anti")


def shared_line_ids(dialogues: DataFrame) -> DataFrame:
    """Listed ids appearing in two or more distinct dialogue rows, and their distinct pairs."""
    listed = listed_ids_per_row(dialogues, distinct_rows=True).withColumn("pair_key", pair_key())
    out = listed.groupBy("line_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_dialogues"),
        F.count_distinct("pair_key").cast("long").alias("n_pairs"))
    return out.where(F.col("n_dialogues") >= 2)


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(check).alias("check"), "n")


def _table_checks(versions: DataFrame, repeats_check: str, flag: F.Column, flag_check: str,
                  key: str, conflicts_check: str) -> DataFrame:
    """Three checks from one table's distinct rows with their copy counts: extra copies,
    rows (copies included) matching ``flag``, and keys stored as two or more distinct rows."""
    copies = versions.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum(F.when(flag, F.col("_copies"))), F.lit(0)).cast("long").alias("b"),
    ).select(F.expr(f"stack(2, '{repeats_check}', a, '{flag_check}', b)").alias("check", "n"))
    conflicts = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") >= 2)
    return copies.unionByName(_count(conflicts, conflicts_check))


def corpus_quality_report(corpus: Corpus) -> DataFrame:
    """One count per check, zero counts included.

    Each table is grouped once into its distinct rows with copy counts, and that one
    aggregation feeds the table's repeat, flag and conflict checks; listed and stored line
    ids meet in one full outer join that counts both dangling ids and orphan lines.
    """
    u, d, s = corpus.utterances, corpus.dialogues, corpus.speakers
    non_empty = F.size(F.filter(id_pieces("line_ids_raw"), lambda x: x != ""))
    utterance_checks = _table_checks(_repeats(_digested(u)), "utterance_repeats", F.col("text").isNull(),
                                     "null_text", "line_id", "conflicting_line_ids")
    speaker_checks = _table_checks(
        _repeats(s), "speaker_repeats", ~F.coalesce(F.col("gender").isin(PLAIN_GENDERS), F.lit(False)),
        "odd_genders", "speaker_id", "conflicting_speaker_ids")
    dialogue_checks = _repeats(d).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("a"),
        F.coalesce(F.sum(F.when(F.col("line_ids_raw").isNull() | (non_empty == 0), F.col("_copies"))),
                   F.lit(0)).cast("long").alias("b"),
    ).select(F.expr("stack(2, 'dialogue_repeats', a, 'empty_lists', b)").alias("check", "n"))
    listed = listed_ids_per_row(d).select("line_id").distinct().withColumn("_listed", F.lit(True))
    stored = u.select("line_id").distinct().withColumn("_stored", F.lit(True))
    both = listed.join(stored, "line_id", "full_outer").agg(
        F.count_if(F.col("_stored").isNull()).cast("long").alias("a"),
        F.count_if(F.col("_listed").isNull() & F.col("line_id").isNotNull()).cast("long").alias("b"),
        F.count_if(F.col("_listed").isNull() & F.col("line_id").isNull()).cast("long").alias("c"),
    ).select(F.expr("stack(2, 'dangling_ids', a, 'orphan_lines', b + least(c, 1))").alias("check", "n"))
    parts = [
        utterance_checks, dialogue_checks, both,
        _count(shared_line_ids(d), "shared_ids"),
        _count(unknown_speakers(d, s), "unknown_speakers"),
        speaker_checks,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Twelve rows: put them in the listed order in one partition, without a range shuffle.
    order = F.array_position(F.array(*[F.lit(c) for c in QUALITY_CHECKS]), F.col("check"))
    return out.coalesce(1).sortWithinPartitions(order).select("check", "n")


def enforce_thresholds(report: DataFrame, thresholds: dict[str, int], mode: str = "fail") -> list[str]:
    """Compare a quality report with per-check maximum counts.

    The report has one row per check, so collecting it is bounded. Returns the messages of
    crossed thresholds; raises ``ValueError`` in ``mode='fail'``, logs in ``mode='warn'``.
    """
    counts = {r["check"]: r["n"] for r in report.collect()}
    crossed = [f"{c}: {counts.get(c, 0)} > {limit}" for c, limit in sorted(thresholds.items())
               if counts.get(c, 0) > limit]
    if crossed and mode == "fail":
        raise ValueError("corpus quality thresholds crossed: " + "; ".join(crossed))
    for msg in crossed:
        log.warning("corpus quality threshold crossed: %s", msg)
    return crossed

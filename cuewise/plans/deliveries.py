"""Jobs over delivered raw corpus files: ingest, merge into the corpus, rebuild.

Every job writes its outputs with overwrite mode to folders it is given, so rerunning a job
after a failure replaces partial output with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuewise.operators.ingest import (
    all_quarantined, append_dialogues, delivered_dialogues, first_deliveries, ingest_outcomes,
    latest_lines, latest_speakers, upsert_speakers, upsert_utterances,
)
from cuewise.plans.dataset import build_examples, write_examples_dataset
from cuewise.sources.records import read_delivered_text, scan_dialogues, scan_lines, scan_speakers
from cuewise.sources.storage import kept
from cuewise.sources.tables import (
    DIALOGUE_COLUMNS, SPEAKER_COLUMNS, UTTERANCE_COLUMNS, Corpus, Deliveries,
)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet (replacing the folder) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_corpus_records(spark: SparkSession, deliveries: Deliveries, output_dir: str) -> DataFrame:
    """Parse all delivered files: write one row per distinct valid record for each table,
    the rejected records with reasons, and the outcome counts; return the counts."""
    out = output_dir.rstrip("/")
    write_table(first_deliveries(deliveries.line_records, "utterances"), f"{out}/utterances")
    write_table(first_deliveries(deliveries.dialogue_records, "dialogues"), f"{out}/dialogues")
    write_table(first_deliveries(deliveries.speaker_records, "speakers"), f"{out}/speakers")
    write_table(all_quarantined(deliveries), f"{out}/rejected")
    return write_table(ingest_outcomes(deliveries), f"{out}/outcomes")


def merge_delivery(spark: SparkSession, corpus: Corpus, deliveries: Deliveries,
                   output_dir: str) -> Corpus:
    """Write the corpus with the delivery merged in: newest line versions and speaker
    records win, new dialogues are appended once. Returns the written tables."""
    out = output_dir.rstrip("/")
    return Corpus(
        utterances=write_table(upsert_utterances(corpus.utterances, deliveries.line_records),
                               f"{out}/utterances"),
        dialogues=write_table(append_dialogues(corpus.dialogues, deliveries.dialogue_records),
                              f"{out}/dialogues"),
        speakers=write_table(upsert_speakers(corpus.speakers, deliveries.speaker_records),
                             f"{out}/speakers"),
    )


def refresh_dataset(spark: SparkSession, corpus: Corpus, deliveries: Deliveries, corpus_out: str,
                    dataset_out: str, **build_options) -> DataFrame:
    """Merge a delivery into the corpus, then rebuild the training set CSV from it."""
    merged = merge_delivery(spark, corpus, deliveries, corpus_out)
    return write_examples_dataset(spark, build_examples(merged, **build_options), dataset_out)


CHANGE_COLUMNS = [
    "pair_key", "change", "label_before", "label_after", "evidence_before", "evidence_after",
    "context_ids_before", "context_ids_after", "context_text_before", "context_text_after",
]


def compare_examples(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pair whose example differs between two example sets, how it changed.

    ``change`` is the first that applies: 'new' (only after), 'removed' (only before),
    'relabelled' (the label flipped), 'context_changed' (context ids or text differ) or
    'evidence_changed' (only the trigger evidence differs). Unchanged pairs are left out.
    Both sides hold one row per pair, so this is one full outer join on the pair key.
    """
    fields = ["label", "evidence", "context_ids", "context_text"]
    b = before.select("pair_key", *[F.col(c).alias(f"{c}_before") for c in fields],
                      F.lit(True).alias("_in_before"))
    a = after.select("pair_key", *[F.col(c).alias(f"{c}_after") for c in fields],
                     F.lit(True).alias("_in_after"))
    both = b.join(a, "pair_key", "full_outer")

    def differs(c: str) -> F.Column:
        return ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))

    change = (F.when(F.col("_in_before").isNull(), F.lit("new"))
              .when(F.col("_in_after").isNull(), F.lit("removed"))
              .when(differs("label"), F.lit("relabelled"))
              .when(differs("context_ids") | differs("context_text"), F.lit("context_changed"))
              .when(differs("evidence"), F.lit("evidence_changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*CHANGE_COLUMNS)


def example_changes_after_refresh(spark: SparkSession, corpus: Corpus, deliveries: Deliveries,
                                  corpus_out: str, **build_options) -> DataFrame:
    """Merge a delivery into the corpus (written to ``corpus_out``) and report, per pair,
    how its example changed, to review a refresh before retraining on it."""
    merged = merge_delivery(spark, corpus, deliveries, corpus_out)
    return compare_examples(build_examples(corpus, **build_options),
                            build_examples(merged, **build_options))


def corpus_from_deliveries(deliveries: Deliveries) -> Corpus:
    """The corpus as the delivered files alone define it: newest valid version per line id
    and per speaker id, distinct valid dialogues."""
    return Corpus(
        utterances=kept(latest_lines(deliveries.line_records).select(*UTTERANCE_COLUMNS), "utterances"),
        dialogues=kept(delivered_dialogues(deliveries.dialogue_records).select(*DIALOGUE_COLUMNS), "dialogues"),
        speakers=kept(latest_speakers(deliveries.speaker_records).select(*SPEAKER_COLUMNS), "speakers"),
    )


def build_dataset_from_files(spark: SparkSession, deliveries: Deliveries, dataset_out: str,
                             quarantine_out: str, **build_options) -> DataFrame:
    """Whole job from raw delivered files: quarantine invalid records, build the corpus,
    write the balanced training set as one CSV file and return it."""
    write_table(all_quarantined(deliveries), quarantine_out)
    corpus = corpus_from_deliveries(deliveries)
    return write_examples_dataset(spark, build_examples(corpus, **build_options), dataset_out)



def build_dataset_from_paths(spark: SparkSession, lines_path: str, dialogues_path: str, speakers_path: str,
                             dataset_out: str, quarantine_out: str, **build_options) -> DataFrame:
    """Whole job from three raw text files, or folders of them: write the balanced training set
    as one CSV file, replacing ``dataset_out``, and return its rows.

    Invalid records go to ``quarantine_out`` with their reasons. Repeated records stay, since
    nothing tells which is newer.
    """
    raw = Deliveries(*(read_delivered_text(spark, path) for path in (lines_path, dialogues_path, speakers_path)))
    write_table(all_quarantined(raw), quarantine_out)
    corpus = Corpus(
        utterances=kept(scan_lines(raw.line_records).select(*UTTERANCE_COLUMNS), "utterances"),
        dialogues=kept(scan_dialogues(raw.dialogue_records).select(*DIALOGUE_COLUMNS), "dialogues"),
        speakers=kept(scan_speakers(raw.speaker_records).select(*SPEAKER_COLUMNS), "speakers"),
    )
    return write_examples_dataset(spark, build_examples(corpus, **build_options), dataset_out)

"""One function per named query, each taking ``(spark, folder)``.

``folder`` holds the corpus tables as ``<name>.parquet`` (see :mod:`cuewise.sources.tables`).
Queries that write (CSV training sets, merged tables) put their output in a new folder under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
All queries use the defaults of the original job: phrase 'i love you', gender code 'fm',
five earlier lines of context, seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuewise.functions import contains_phrase
from cuewise.operators import corpus as ops
from cuewise.operators import ingest, leakage, overlaps, phrase_signals, profiles, quality, replies, summaries
from cuewise.operators.learning import top_unigrams as top_words
from cuewise.operators.learning import unigram_features as word_features
from cuewise.operators.learning import (
    class_priors, evaluate_scores, score_naive_bayes, train_naive_bayes,
)
from cuewise.operators.sampling import class_counts as count_classes
from cuewise.operators.sampling import downsample_negatives as downsample
from cuewise.operators.sampling import train_validation_split as split_rows
from cuewise.operators.sequences import (
    SequenceSpec, anchored_rows, label_groups, ordinal_spec, positions, sequence_examples, summaries as seq_summaries,
)
from cuewise.plans import dataset as ds
from cuewise.plans import deliveries as dl
from cuewise.plans import learning as ml
from cuewise.plans import predictions as pr
from cuewise.sources import records as rec
from cuewise.sources import csv_sink
from cuewise.sources.storage import fresh_dir
from cuewise.sources.tables import Corpus, Deliveries, read_table, table_path

PHRASE_SWEEP = ["i love you", "love you", "i love"]


def _corpus(spark: SparkSession, folder: str) -> Corpus:
    return Corpus.from_folder(spark, folder)


def _fm_turns(spark: SparkSession, folder: str) -> DataFrame:
    c = _corpus(spark, folder)
    return ops.pair_turns(c.utterances, c.dialogues, c.speakers,
                          gender_code_filter=ops.DEFAULT_GENDER_CODE)


def _fm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows without their text, for operators that don't read it."""
    return ds.pair_lines(_corpus(spark, folder))


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return ds.build_examples(_corpus(spark, folder))


def _dataset(spark: SparkSession, folder: str) -> DataFrame:
    return ds.build_dataset(_corpus(spark, folder))


# ---- corpus operators -------------------------------------------------------------------

def explode_line_ids(spark, folder):
    return ops.explode_line_ids(read_table(spark, folder, "dialogues"))


def line_ordinal(spark, folder):
    return ops.line_ordinals(read_table(spark, folder, "dialogues"))


def speaker_genders(spark, folder):
    return ops.speaker_genders(read_table(spark, folder, "speakers"))


def gender_pair(spark, folder):
    c = _corpus(spark, folder)
    return ops.dialogue_gender_pairs(c.dialogues, c.speakers)


def flag_phrase(spark, folder):
    u = read_table(spark, folder, "utterances")
    return u.select("line_id", contains_phrase("text", ops.DEFAULT_PHRASE).alias("is_trigger"))


def pair_key(spark, folder):
    d = read_table(spark, folder, "dialogues").select("movie_id", "speaker1_id", "speaker2_id").distinct()
    return d.withColumn("pair_key", ops.pair_key())


def join_line_text(spark, folder):
    c = _corpus(spark, folder)
    return ops.join_line_text(c.dialogues, c.utterances)


def merge_duplicate_lines(spark, folder):
    c = _corpus(spark, folder)
    return ops.merge_duplicate_lines(ops.join_line_text(c.dialogues, c.utterances))


def join_first_gender(spark, folder):
    c = _corpus(spark, folder)
    merged = ops.merge_duplicate_lines(ops.join_line_text(c.dialogues, c.utterances)).drop("n_members")
    return ops.join_gender(merged, ops.speaker_genders(c.speakers), 1).select(
        "line_no", "movie_id", "speaker1_id", "speaker2_id", "line_ids", "text", "gender1")


def join_second_gender(spark, folder):
    c = _corpus(spark, folder)
    merged = ops.merge_duplicate_lines(ops.join_line_text(c.dialogues, c.utterances)).drop("n_members")
    g = ops.speaker_genders(c.speakers)
    return ops.join_gender(ops.join_gender(merged, g, 1), g, 2).select(
        "line_no", "movie_id", "speaker1_id", "speaker2_id", "line_ids", "text", "gender1", "gender2")


def pair_turns(spark, folder):
    c = _corpus(spark, folder)
    return ops.pair_turns(c.utterances, c.dialogues, c.speakers)


def filter_gender_pair(spark, folder):
    return _fm_turns(spark, folder).select(*ops.PAIR_TURN_COLUMNS)


def assemble_dialogues(spark, folder):
    c = _corpus(spark, folder)
    return ops.assemble_dialogues(c.dialogues, c.utterances)


# ---- per-pair sequence operators --------------------------------------------------------

def order_in_pair(spark, folder):
    return positions(_fm_lines(spark, folder), ordinal_spec()).select(
        "pair_key", "pos", "line_no", "line_ids")


def first_trigger(spark, folder):
    return seq_summaries(_fm_lines(spark, folder), ordinal_spec())


def label_pairs(spark, folder):
    return label_groups(_fm_lines(spark, folder), ["pair_key"], F.col("is_trigger"))


def drop_opening_trigger(spark, folder):
    s = seq_summaries(_fm_lines(spark, folder), ordinal_spec())
    return s.where(F.col("first_pos").isNull() | (F.col("first_pos") > 1)).select(
        "pair_key", F.col("first_pos").isNotNull().alias("label"))


def _anchor_rows(spark, folder):
    rows = anchored_rows(_fm_lines(spark, folder), ordinal_spec())
    return rows.where(F.col("pos") == F.col("anchor_pos"))


def positive_anchor(spark, folder):
    return _anchor_rows(spark, folder).where(F.col("label")).select(
        "pair_key", "anchor_pos", F.col("line_no").alias("anchor_line_no"),
        F.col("line_ids").alias("anchor_line_ids"))


def random_anchor(spark, folder):
    return _anchor_rows(spark, folder).where(~F.col("label")).select(
        "pair_key", "n_lines", "anchor_pos", F.col("line_no").alias("anchor_line_no"))


def context_window(spark, folder):
    rows = anchored_rows(_fm_lines(spark, folder), ordinal_spec())
    context = ops.add_line_text(rows.where(F.col("in_context")), read_table(spark, folder, "utterances"))
    return context.select("pair_key", "pos", "line_ids", "text")


def trigger_evidence(spark, folder):
    return _examples(spark, folder).select("pair_key", "evidence")


def concat_context(spark, folder):
    return _examples(spark, folder).select("pair_key", "context_ids", "context_text", "context_len")


def build_examples(spark, folder):
    return _examples(spark, folder)


def normalized_gender_dataset(spark, folder):
    return ds.build_examples(_corpus(spark, folder), normalize_gender=True)


def class_counts(spark, folder):
    return count_classes(_examples(spark, folder))


def downsample_negatives(spark, folder):
    return downsample(_examples(spark, folder))


def format_dataset(spark, folder):
    return ds.format_dataset(_examples(spark, folder))


def context_length_counts(spark, folder):
    ex = _examples(spark, folder)
    return ex.groupBy("label", "context_len").agg(F.count(F.lit(1)).cast("long").alias("n"))


def first_trigger_position_counts(spark, folder):
    s = seq_summaries(_fm_lines(spark, folder), ordinal_spec())
    return (s.where(F.col("first_pos").isNotNull()).groupBy("first_pos")
            .agg(F.count(F.lit(1)).cast("long").alias("n_pairs")))


def phrase_sweep_counts(spark, folder):
    return profiles.phrase_sweep_counts(_fm_turns(spark, folder), PHRASE_SWEEP)


# ---- whole training-set jobs -------------------------------------------------------------

def build_dataset(spark, folder):
    return ds.build_dataset_job(
        spark, table_path(folder, "utterances"), table_path(folder, "dialogues"),
        table_path(folder, "speakers"), fresh_dir(spark, "build_dataset"))


def build_dialogue_dataset(spark, folder):
    ex = ds.build_examples(_corpus(spark, folder), unit="dialogue", lookback=4)
    return ds.write_examples_dataset(spark, ex, fresh_dir(spark, "build_dialogue_dataset"))


def pair_context_overlap(spark, folder):
    """Examples of the dialogue-unit training set (five-dialogue contexts, split as the
    learning job splits) whose context lines another pair's example also uses."""
    examples = ml.materialize(spark, ds.build_examples(_corpus(spark, folder), unit="dialogue", lookback=4))
    return leakage.context_line_sharing(split_rows(downsample(examples)))


def write_dataset_csv(spark, folder):
    out = fresh_dir(spark, "write_dataset_csv")
    csv_sink.write_dataset_csv(_dataset(spark, folder), out)
    return csv_sink.read_dataset_csv(spark, out)


def events_pre_trigger_context(spark, folder):
    """Per user, up to six events before the first purchase above 200, or ending at a
    repeatable random event: the example logic applied to an event stream at volume."""
    events = read_table(spark, folder, "events").where(F.col("user_id").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ("ts", "event_id", "event_type", "value")]
    # Chunks are minutes since the epoch: a very active user's events are numbered in many
    # small windows instead of one; events without a time come first, by event id. A time
    # without zone is counted from its own fields, so no zone or clock change reorders it.
    if isinstance(events.schema["ts"].dataType, T.TimestampNTZType):
        minute = (F.datediff(F.to_date(F.col("ts")), F.lit("1970-01-01")) * 1440
                  + F.hour(F.col("ts")) * 60 + F.minute(F.col("ts")))
    else:
        minute = F.floor(F.unix_seconds(F.col("ts")) / F.lit(60))
    spec = SequenceSpec(
        key=["user_id"], order=order,
        chunk=F.coalesce(minute, F.lit(-(1 << 62)) + F.floor(F.col("event_id") / 1024)).cast("long"),
        trigger=F.coalesce((F.col("event_type") == "purchase") & (F.col("value") > 200), F.lit(False)),
    )
    evidence = F.format_string("(%d) %s", F.col("event_id"), F.coalesce(F.col("event_type"), F.lit("")))
    return sequence_examples(events, spec, unit_id=F.col("event_id").cast("string"),
                             unit_text=F.col("event_type"), evidence=evidence)


# ---- data-quality checks and profiles ---------------------------------------------------

def corpus_quality_report(spark, folder):
    return quality.corpus_quality_report(_corpus(spark, folder))


def dangling_line_ids(spark, folder):
    c = _corpus(spark, folder)
    return quality.dangling_line_ids(c.dialogues, c.utterances)


def orphan_lines(spark, folder):
    c = _corpus(spark, folder)
    return quality.orphan_lines(c.dialogues, c.utterances)


def unknown_speakers(spark, folder):
    c = _corpus(spark, folder)
    return quality.unknown_speakers(c.dialogues, c.speakers)


def conflicting_speakers(spark, folder):
    return quality.conflicting_speakers(read_table(spark, folder, "speakers"))


def conflicting_line_versions(spark, folder):
    return quality.conflicting_line_versions(read_table(spark, folder, "utterances"))


def shared_line_ids(spark, folder):
    return quality.shared_line_ids(read_table(spark, folder, "dialogues"))


def overlapping_dialogue_groups(spark, folder):
    return overlaps.overlapping_dialogue_groups(spark, read_table(spark, folder, "dialogues"))


def movie_profile(spark, folder):
    return profiles.movie_profile(_corpus(spark, folder))


def speaker_activity(spark, folder):
    c = _corpus(spark, folder)
    return profiles.speaker_activity(c.utterances, c.dialogues)


def trigger_lines_by_movie(spark, folder):
    return profiles.trigger_lines_by_movie(read_table(spark, folder, "utterances"))


def gender_pair_counts(spark, folder):
    return profiles.gender_pair_counts(pair_turns(spark, folder))


def top_pairs_by_lines(spark, folder):
    return profiles.top_pairs_by_lines(pair_turns(spark, folder))


def declaration_replies(spark, folder):
    c = _corpus(spark, folder)
    return replies.declaration_replies(c.utterances, c.dialogues, c.speakers)


def time_to_phrase(spark, folder):
    return phrase_signals.time_to_phrase(first_trigger(spark, folder))


def telling_words(spark, folder):
    return phrase_signals.telling_words(_examples(spark, folder))


def approx_top_unigrams(spark, folder):
    return summaries.frequent_words(read_table(spark, folder, "utterances"))


def line_length_quantiles(spark, folder):
    return summaries.line_length_quantiles(read_table(spark, folder, "utterances"))


def approx_distinct_pairs_by_movie(spark, folder):
    return summaries.distinct_pairs_by_movie(read_table(spark, folder, "dialogues"))


# ---- delivered records --------------------------------------------------------------------

def _deliveries(spark, folder) -> Deliveries:
    return Deliveries.from_folder(spark, folder)


def _set_aside(spark, records, source):
    """Write the invalid records of a scan with their reasons; the scan returns the valid ones."""
    dl.write_table(rec.quarantine(records, source), fresh_dir(spark, f"quarantine/{source}"))
    return records


def scan_lines(spark, folder):
    return rec.scan_lines(_set_aside(spark, _deliveries(spark, folder).line_records, "utterances"))


def scan_dialogues(spark, folder):
    return rec.scan_dialogues(_set_aside(spark, _deliveries(spark, folder).dialogue_records, "dialogues"))


def scan_speakers(spark, folder):
    return rec.scan_speakers(_set_aside(spark, _deliveries(spark, folder).speaker_records, "speakers"))


def quarantine_records(spark, folder):
    return ingest.all_quarantined(_deliveries(spark, folder))


def delivery_file_report(spark, folder):
    return ingest.delivery_file_report(_deliveries(spark, folder))


def ingest_corpus_records(spark, folder):
    return dl.ingest_corpus_records(spark, _deliveries(spark, folder), fresh_dir(spark, "ingest"))


def upsert_utterances(spark, folder):
    merged = ingest.upsert_utterances(read_table(spark, folder, "utterances"),
                                      _deliveries(spark, folder).line_records)
    return dl.write_table(merged, fresh_dir(spark, "utterances"))


def upsert_speakers(spark, folder):
    merged = ingest.upsert_speakers(read_table(spark, folder, "speakers"),
                                    _deliveries(spark, folder).speaker_records)
    return dl.write_table(merged, fresh_dir(spark, "speakers"))


def append_dialogues(spark, folder):
    merged = ingest.append_dialogues(read_table(spark, folder, "dialogues"),
                                     _deliveries(spark, folder).dialogue_records)
    return dl.write_table(merged, fresh_dir(spark, "dialogues"))


def refresh_dataset(spark, folder):
    return dl.refresh_dataset(spark, _corpus(spark, folder), _deliveries(spark, folder),
                              fresh_dir(spark, "corpus"), fresh_dir(spark, "refresh_dataset"))


def example_changes_after_refresh(spark, folder):
    return dl.example_changes_after_refresh(spark, _corpus(spark, folder), _deliveries(spark, folder),
                                            fresh_dir(spark, "corpus"))


def build_dataset_from_files(spark, folder):
    return dl.build_dataset_from_files(spark, _deliveries(spark, folder),
                                       fresh_dir(spark, "dataset_from_files"),
                                       fresh_dir(spark, "quarantine"))


# ---- learning -----------------------------------------------------------------------------

def _split(spark, folder):
    return split_rows(ml.materialize(spark, _dataset(spark, folder)))


def train_validation_split(spark, folder):
    return split_rows(_dataset(spark, folder)).select("pair_key", "target", "split")


def top_unigrams(spark, folder):
    s = _split(spark, folder)
    return top_words(s.where(F.col("split") == "train"))


def unigram_features(spark, folder):
    s = _split(spark, folder)
    return word_features(s, top_words(s.where(F.col("split") == "train")))


def train_classifier(spark, folder):
    return ml.run_classifier(spark, ml.materialize(spark, _dataset(spark, folder))).model


def score_examples(spark, folder):
    return ml.run_classifier(spark, ml.materialize(spark, _dataset(spark, folder))).scores


def evaluate_classifier(spark, folder):
    return ml.run_classifier(spark, ml.materialize(spark, _dataset(spark, folder))).metrics(spark)


def train_trigger_classifier(spark, folder):
    return ml.train_trigger_classifier(spark, _dataset(spark, folder),
                                       model_dir=fresh_dir(spark, "trigger_classifier"))


def _trigger_model(spark, folder, lines=None):
    dataset = ds.build_dataset(_corpus(spark, folder), lines=lines)
    return ml.fit_trigger_model(spark, ml.materialize(spark, dataset), fresh_dir(spark, "trigger_model"))


def predict_next_trigger(spark, folder):
    lines = _fm_lines(spark, folder)
    return pr.predict_next_trigger(_corpus(spark, folder), _trigger_model(spark, folder, lines), lines=lines)


def replay_predictions(spark, folder):
    lines = _fm_lines(spark, folder)
    return pr.replay_predictions(_corpus(spark, folder), _trigger_model(spark, folder, lines), lines=lines)


def compare_refreshed_model(spark, folder):
    """The model of the present corpus and the one after a delivery, on examples of the new corpus."""
    new = refresh_dataset(spark, folder)
    return pr.compare_models(spark, new, {
        "old": _trigger_model(spark, folder), "new": ml.fit_trigger_model(spark, new, fresh_dir(spark, "trigger_model"))})


def train_logistic_classifier(spark, folder):
    return ml.train_logistic_classifier(spark, _dataset(spark, folder))


def vocabulary_size_comparison(spark, folder):
    return ml.vocabulary_size_comparison(spark, _dataset(spark, folder))


def cross_validate_classifier(spark, folder):
    return ml.cross_validate(spark, _dataset(spark, folder))


def document_quality_classifier(spark, folder):
    """The same unigram naive Bayes job on documents, predicting the quality label."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(F.col("quality").isNotNull())
    rows = docs.join(labels.select("doc_id", "quality"), "doc_id", "inner").select(
        F.col("doc_id").cast("string").alias("doc_key"),
        F.when(F.col("quality") == 1, F.lit("pre_love")).otherwise(F.lit("neutral")).alias("target"),
        F.col("text"))
    rows = split_rows(ml.materialize(spark, rows), key="doc_key")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "validation")
    vocab = top_words(train, 100, "text")
    features = word_features(rows, vocab, "doc_key", "text")
    model = train_naive_bayes(train, features, vocab, "doc_key")
    priors = class_priors(spark, train)
    scores = score_naive_bayes(spark, test, features, model, priors, "doc_key")
    return evaluate_scores(spark, scores)

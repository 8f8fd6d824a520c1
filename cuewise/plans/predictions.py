"""The trigger classifier in use: live predictions, a replay of past ones, and old against new models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuewise.functions import uniform_draw
from cuewise.operators.corpus import add_line_text
from cuewise.operators.learning import METRIC_COLUMNS, evaluate_scores
from cuewise.operators.sampling import train_validation_split
from cuewise.operators.sequences import (
    DEFAULT_CHUNK_SPAN, DEFAULT_LOOKBACK, anchored_rows, collapse_context, ordinal_spec, positions, trailing_sums,
)
from cuewise.plans.dataset import pair_lines
from cuewise.plans.learning import (
    DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, TriggerModel, materialize,
)
from cuewise.sources.tables import Corpus


def predict_next_trigger(corpus: Corpus, model: TriggerModel, *, lookback: int = DEFAULT_LOOKBACK,
                         span: int = DEFAULT_CHUNK_SPAN, lines: DataFrame | None = None, **pairs: str) -> DataFrame:
    """For every pair that has not said the phrase, whether its latest lines point to it.

    One row per pair: pair_key, context_ids (newest first), context_len, score, prediction. Pairs that
    training left out are predicted too, and nothing is drawn at random. A job that has the corpus's
    ``pair_lines`` already passes them as ``lines``.
    """
    latest = anchored_rows(pair_lines(corpus, **pairs) if lines is None else lines, ordinal_spec(span=span), lookback=lookback, last_rows=True)
    contexts = collapse_context(add_line_text(latest, corpus.utterances), ["pair_key"], F.col("line_ids"), F.col("text"), F.lit(""))
    return model.with_prediction(contexts, "context_text").select("pair_key", "context_ids", "context_len", "score", "prediction")


def replay_predictions(corpus: Corpus, model: TriggerModel, *, lookback: int = DEFAULT_LOOKBACK,
                       train_fraction: float = DEFAULT_TRAIN_FRACTION, seed: int = DEFAULT_SEED,
                       span: int = DEFAULT_CHUNK_SPAN, lines: DataFrame | None = None, **pairs: str) -> DataFrame:
    """How scores develop line by line in pairs that the model was not fitted on.

    Every line before a pair's first trigger is scored with up to ``lookback`` lines before it. One row per
    distance: lines_ahead (1 just before the phrase, 0 in pairs that never say it), n_contexts, n_alarms (scores
    above 0) and mean_score. A line's words are weighed once, and contexts are sums over lines. ``lines`` is as
    in :func:`predict_next_trigger`.
    """
    lines = (pair_lines(corpus, **pairs) if lines is None else lines).where(uniform_draw("split", "pair_key", seed) >= train_fraction)
    before = positions(lines, ordinal_spec(span=span), ("first_pos",)).where("first_pos is null or pos < first_pos")
    weighed = model.with_evidence(add_line_text(before, corpus.utterances), "text").select("pair_key", "pos", "first_pos", "score")
    scored = trailing_sums(weighed, "pair_key", "score", lookback + 1, span).withColumn("score", F.col("score") + model.prior())
    return scored.groupBy(F.coalesce(F.col("first_pos") - F.col("pos"), F.lit(0)).cast("long").alias("lines_ahead")).agg(
        F.count("*").alias("n_contexts"), F.count_if(F.col("score") > 0).alias("n_alarms"), F.avg("score").alias("mean_score"))


def compare_models(spark: SparkSession, dataset: DataFrame, models: dict[str, TriggerModel], *,
                   train_fraction: float = DEFAULT_TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Metrics of each model, by name, on the same validation examples of ``dataset``.

    The split depends on the pair alone, so no model fitted on the training part of an earlier data set has
    seen these pairs. Without examples, each model still has a row.
    """
    split = train_validation_split(dataset, train_fraction=train_fraction, seed=seed)
    held_out = materialize(spark, split.where(F.col("split") == "validation").select("pair_key", "target", "context_text"))
    rows = None
    for name, model in models.items():
        row = evaluate_scores(spark, model.with_prediction(held_out, "context_text")).select(F.lit(name).alias("model"), *METRIC_COLUMNS)
        rows = row if rows is None else rows.unionByName(row)
    return rows

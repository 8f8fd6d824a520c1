"""Unigram features and a two-class text classifier over a training set.

* ``top_unigrams``: the k most frequent words of the training text (ties by word).
* ``unigram_features``: per-example counts of vocabulary words, in long form
  ``(key, term, count)``; the vocabulary side of the join is broadcast because its size is
  the parameter k, not the data.
* ``train_naive_bayes``: multinomial naive Bayes with add-one smoothing in closed form,
  computed with aggregations: for class c with n_c of n training rows
  ``log_prior = ln((n_c + 1) / (n + 2))`` and for term t
  ``log_likelihood = ln((n_ct + 1) / (tokens_c + k))``.
* ``score_naive_bayes``: score = log-odds of the positive class; predict positive if > 0.
* ``evaluate_scores``: confusion counts, ratios and ROC AUC. The AUC ranks by the raw score
  (never a saturated probability) with Spark ML's distributed evaluator, whose trapezoids
  over distinct scores count ties one half.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuewise.functions import tokens

POSITIVE = "pre_love"
NEGATIVE = "neutral"
CLASSES = [POSITIVE, NEGATIVE]
METRIC_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("tp", T.LongType()),
    T.StructField("fp", T.LongType()), T.StructField("tn", T.LongType()),
    T.StructField("fn", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("auc", T.DoubleType()),
])
METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]
SCORE_DIGITS = 9


def top_unigrams(train: DataFrame, k: int = 100, text: str = "context_text") -> DataFrame:
    """(term, n, rank) for the k most frequent words; rank by n desc, then term."""
    counts = (train.select(F.explode(tokens(text)).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("n")))
    return top_terms(counts, k)


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """(term, n, rank) for the k terms of ``(term, n)`` with the largest n, ties by term.

    A top-k: each partition keeps its best k before the merge, and only those k rows are
    ranked in one window.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def unigram_features(rows: DataFrame, vocabulary: DataFrame, key: str = "pair_key",
                     text: str = "context_text") -> DataFrame:
    """(key, term, count) for every vocabulary term occurring in a row's text."""
    words = rows.select(key, F.explode(tokens(text)).alias("term"))
    vocab = F.broadcast(vocabulary.select("term"))
    return (words.join(vocab, "term", "left_semi")
            .groupBy(key, "term").agg(F.count(F.lit(1)).cast("long").alias("count")))


def train_naive_bayes(train: DataFrame, features: DataFrame, vocabulary: DataFrame,
                      key: str = "pair_key", target: str = "target") -> DataFrame:
    """(class, term, log_prior, log_likelihood) for both classes and every vocabulary term."""
    k = vocabulary.select(F.count(F.lit(1))).scalar().cast("double")
    labelled = features.join(train.select(key, F.col(target).alias("class")), key, "inner")
    n_ct = labelled.groupBy("class", "term").agg(F.sum("count").alias("n_ct"))
    tokens_c = labelled.groupBy("class").agg(F.sum("count").alias("tokens_c"))
    n_c = train.groupBy(F.col(target).alias("class")).agg(F.count(F.lit(1)).alias("n_c"))
    n = train.select(F.count(F.lit(1))).scalar().cast("double")
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    model = (grid.join(n_ct, ["class", "term"], "left")
             .join(F.broadcast(tokens_c), "class", "left")
             .join(F.broadcast(n_c), "class", "left"))
    return model.select(
        "class", "term",
        F.log((F.coalesce(F.col("n_c"), F.lit(0)) + 1) / (n + 2)).alias("log_prior"),
        F.log((F.coalesce(F.col("n_ct"), F.lit(0)) + 1)
              / (F.coalesce(F.col("tokens_c"), F.lit(0)) + k)).alias("log_likelihood"),
    )


def class_priors(spark: SparkSession, train: DataFrame, target: str = "target") -> DataFrame:
    """One row per class with its log prior, both classes present even when empty."""
    n = train.select(F.count(F.lit(1))).scalar().cast("double")
    n_c = train.groupBy(F.col(target).alias("class")).agg(F.count(F.lit(1)).alias("n_c"))
    classes = spark.createDataFrame([(c,) for c in CLASSES], "class string")
    return classes.join(n_c, "class", "left").select(
        "class", F.log((F.coalesce(F.col("n_c"), F.lit(0)) + 1) / (n + 2)).alias("log_prior"))


def score_naive_bayes(spark: SparkSession, rows: DataFrame, features: DataFrame, model: DataFrame,
                      priors: DataFrame, key: str = "pair_key", target: str = "target") -> DataFrame:
    """(key, target, score, prediction): log-odds of the positive class from the counts."""
    weights = (model.groupBy("term").agg(
        (F.max(F.when(F.col("class") == POSITIVE, F.col("log_likelihood")))
         - F.max(F.when(F.col("class") == NEGATIVE, F.col("log_likelihood")))).alias("w")))
    prior_diff = priors.select(
        (F.max(F.when(F.col("class") == POSITIVE, F.col("log_prior")))
         - F.max(F.when(F.col("class") == NEGATIVE, F.col("log_prior"))))).scalar()
    evidence = (features.join(F.broadcast(weights), "term", "inner")
                .groupBy(key).agg(F.sum(F.col("count") * F.col("w")).alias("s")))
    scored = rows.select(key, target).join(evidence, key, "left")
    score = prior_diff + F.coalesce(F.col("s"), F.lit(0.0))
    return scored.select(
        key, target, score.alias("score"),
        F.when(score > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("prediction"))


def _ratio(a: int, b: int) -> float | None:
    return None if b == 0 else a / b


def evaluate_scores(spark: SparkSession, scored: DataFrame, target: str = "target") -> DataFrame:
    """One row: n, confusion counts, accuracy, precision, recall, f1 and ROC AUC.

    Ratios are null when their denominator is 0, AUC when a class is absent. Scores are
    rounded to nine places for ranking so that equal feature counts tie exactly.
    """
    pos = F.col(target) == POSITIVE
    pred = F.col("prediction") == POSITIVE
    c = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"), F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(pos & ~pred).alias("fn")).first()
    n, tp, fp, tn, fn = (int(c[x]) for x in ("n", "tp", "fp", "tn", "fn"))
    auc = None
    if tp + fn > 0 and fp + tn > 0:
        ranked = scored.select(F.round("score", SCORE_DIGITS).alias("rawPrediction"),
                               F.when(pos, 1.0).otherwise(0.0).alias("label"))
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(ranked))
        if math.isnan(auc):
            auc = None
    row = (n, tp, fp, tn, fn, _ratio(tp + tn, n), _ratio(tp, tp + fp), _ratio(tp, tp + fn),
           _ratio(2 * tp, 2 * tp + fp + fn), auc)
    return spark.createDataFrame([row], METRIC_SCHEMA)

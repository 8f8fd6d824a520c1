"""The learning job: training set to split, vocabulary, features, model, scores, metrics.

The training set is materialised once (checkpointed to the session's checkpoint folder) and
every later step reads that copy, so the corpus is not rebuilt for each of them. The
vocabulary comes from training rows only; evidence and the class are never features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuewise.functions import tokens
from cuewise.operators.learning import (
    CLASSES, METRIC_COLUMNS, NEGATIVE, POSITIVE, class_priors, evaluate_scores, score_naive_bayes,
    top_terms, top_unigrams, train_naive_bayes, unigram_features,
)
from cuewise.operators.sampling import assign_folds, train_validation_split
from cuewise.sources.storage import ensure_checkpoint_dir

DEFAULT_K = 100
DEFAULT_TRAIN_FRACTION = 0.8
DEFAULT_SEED = 42


@dataclass
class TriggerModel:
    """A fitted classifier: its vocabulary, its parameters per class and term, and both class priors."""

    vocabulary: DataFrame
    parameters: DataFrame
    priors: DataFrame

    def save(self, path: str) -> "TriggerModel":
        """Write the model below ``path``, replacing an older one there, and return it read back."""
        for name in ("vocabulary", "parameters", "priors"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")
        return TriggerModel.load(self.vocabulary.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TriggerModel":
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "parameters", "priors")])

    def _difference(self, column: str) -> Column:
        value = lambda name: F.max(F.when(F.col("class") == name, F.col(column)))
        return value(POSITIVE) - value(NEGATIVE)

    def prior(self) -> Column:
        """The score of a text without any known term."""
        return self.priors.select(self._difference("log_prior")).scalar()

    def with_evidence(self, rows: DataFrame, text: str, name: str = "score") -> DataFrame:
        """Rows with what the words of ``text`` add to the score, as column ``name``.

        The vocabulary is small, so each row looks its words up by itself.
        """
        weights = self.parameters.groupBy("term").agg(self._difference("log_likelihood").alias("weight"))
        known = weights.select(F.map_from_entries(F.collect_list(F.struct("term", "weight")))).scalar()
        found = F.aggregate(tokens(text), F.lit(0.0), lambda total, word: total + F.coalesce(
            F.try_element_at("_weights", word), F.lit(0.0)))
        return rows.withColumn("_weights", known).withColumn(name, found).drop("_weights")

    def with_prediction(self, rows: DataFrame, text: str) -> DataFrame:
        """Rows with their ``score`` and ``prediction``."""
        return self.with_evidence(rows, text).withColumn("score", F.col("score") + self.prior()).withColumn(
            "prediction", F.when(F.col("score") > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)))


def fit_trigger_model(spark: SparkSession, dataset: DataFrame, path: str, *, k: int = DEFAULT_K,
                      train_fraction: float = DEFAULT_TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> TriggerModel:
    """Fit the classifier on the training part of ``dataset`` and keep it at ``path``."""
    split = train_validation_split(dataset, train_fraction=train_fraction, seed=seed)
    train = materialize(spark, split.where(F.col("split") == "train"))
    vocabulary = top_unigrams(train, k)
    parameters = train_naive_bayes(train, unigram_features(train, vocabulary), vocabulary)
    return TriggerModel(vocabulary, parameters, class_priors(spark, train)).save(path)


@dataclass
class ClassifierRun:
    split: DataFrame
    vocabulary: DataFrame
    features: DataFrame
    model: DataFrame
    scores: DataFrame

    def metrics(self, spark: SparkSession) -> DataFrame:
        return evaluate_scores(spark, self.scores)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame under the session's checkpoint folder and return the copy."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def fit_and_score(spark: SparkSession, train: DataFrame, test: DataFrame, *, k: int = DEFAULT_K,
                  key: str = "pair_key", text: str = "context_text",
                  target: str = "target") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Vocabulary and naive Bayes model from ``train``; scores of ``test``."""
    vocab = top_unigrams(train, k, text)
    both = train.select(key, text).unionByName(test.select(key, text))
    features = unigram_features(both, vocab, key, text)
    model = train_naive_bayes(train, features, vocab, key, target)
    priors = class_priors(spark, train, target)
    scores = score_naive_bayes(spark, test, features, model, priors, key, target)
    return vocab, features, model, scores


def run_classifier(spark: SparkSession, dataset: DataFrame, *, k: int = DEFAULT_K,
                   train_fraction: float = DEFAULT_TRAIN_FRACTION, seed: int = DEFAULT_SEED,
                   key: str = "pair_key", text: str = "context_text") -> ClassifierRun:
    """Split, vocabulary from training rows, features of all rows, model, validation scores."""
    split = train_validation_split(dataset, key=key, train_fraction=train_fraction, seed=seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "validation")
    vocab = top_unigrams(train, k, text)
    features = unigram_features(split, vocab, key, text)
    model = train_naive_bayes(train, features, vocab, key)
    priors = class_priors(spark, train)
    scores = materialize(spark, score_naive_bayes(spark, test, features, model, priors, key))
    return ClassifierRun(split, vocab, features, model, scores)


def train_trigger_classifier(spark: SparkSession, dataset: DataFrame, *, k: int = DEFAULT_K,
                             train_fraction: float = DEFAULT_TRAIN_FRACTION,
                             seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Whole learning job; returns the validation metrics row. With ``model_dir`` the
    fitted parameters and vocabulary are written there as Parquet."""
    run = run_classifier(spark, materialize(spark, dataset), k=k,
                         train_fraction=train_fraction, seed=seed)
    if model_dir is not None:
        run.model.write.mode("overwrite").parquet(f"{model_dir}/naive_bayes")
        run.vocabulary.write.mode("overwrite").parquet(f"{model_dir}/vocabulary")
    return run.metrics(spark)


def vocabulary_size_comparison(spark: SparkSession, dataset: DataFrame,
                               sizes: tuple[int, ...] = (100, 500), seed: int = DEFAULT_SEED,
                               key: str = "pair_key", text: str = "context_text") -> DataFrame:
    """Validation metrics of the same job for each vocabulary size.

    The split and the per-example word counts are computed once and materialised; every
    size then takes its vocabulary (a top-k of the training counts) and its features from
    those counts, so the text is tokenised once whatever the number of sizes.
    """
    split = materialize(spark, train_validation_split(dataset, key=key, seed=seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "validation")
    counts = materialize(spark, split.select(key, "split", F.explode(tokens(text)).alias("term"))
                         .groupBy(key, "split", "term").agg(F.count(F.lit(1)).cast("long").alias("count")))
    train_totals = (counts.where(F.col("split") == "train").groupBy("term")
                    .agg(F.sum("count").cast("long").alias("n")))
    out = None
    for k in sizes:
        vocab = top_terms(train_totals, k)
        features = counts.join(F.broadcast(vocab.select("term")), "term", "left_semi").select(key, "term", "count")
        model = train_naive_bayes(train, features, vocab, key)
        scores = materialize(spark, score_naive_bayes(spark, test, features, model, class_priors(spark, train), key))
        m = evaluate_scores(spark, scores).select(F.lit(k).cast("long").alias("k"), *METRIC_COLUMNS)
        out = m if out is None else out.unionByName(m)
    return out


def cross_validate(spark: SparkSession, dataset: DataFrame, *, folds: int = 5, k: int = DEFAULT_K,
                   seed: int = DEFAULT_SEED, key: str = "pair_key") -> DataFrame:
    """Per fold: vocabulary and model from the other folds, metrics on the fold's rows.

    All folds are scored in one pass (``cross_validate_scores``); only the metrics, over the
    materialised scores, are computed fold by fold. ``present`` holds at most ``folds`` values.
    """
    with_folds = materialize(spark, assign_folds(dataset, key=key, k=folds, seed=seed))
    present = sorted(r["fold"] for r in with_folds.select("fold").distinct().collect())
    scores = materialize(spark, cross_validate_scores(spark, with_folds, present, k=k, key=key))
    out = None
    for f in present:
        m = evaluate_scores(spark, scores.where(F.col("fold") == f)).select(
            F.lit(f).cast("long").alias("fold"), *METRIC_COLUMNS)
        out = m if out is None else out.unionByName(m)
    if out is None:
        schema = "fold bigint, " + ", ".join(
            f"{c} {'bigint' if c in ('n', 'tp', 'fp', 'tn', 'fn') else 'double'}" for c in METRIC_COLUMNS)
        out = spark.createDataFrame([], schema)
    return out


CANDIDATE_BUCKETS = 64


def _top_k_per_fold(counts: DataFrame, k: int) -> DataFrame:
    """(fold, term, m) -> the k terms with the largest m per fold, ties by term.

    Exact and distributed: the k best of each (fold, term bucket) first, in many small
    windows, then the k best of those at most k * CANDIDATE_BUCKETS rows per fold.
    """
    order = [F.col("m").desc(), F.col("term").asc()]
    bucket = F.pmod(F.xxhash64("term"), F.lit(CANDIDATE_BUCKETS))
    local = Window.partitionBy("fold", bucket).orderBy(*order)
    best = counts.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    ranked = best.withColumn("_r", F.row_number().over(Window.partitionBy("fold").orderBy(*order)))
    return ranked.where(F.col("_r") <= k).drop("_r")


def cross_validate_scores(spark: SparkSession, with_folds: DataFrame, folds: list[int], *,
                          k: int = DEFAULT_K, key: str = "pair_key", text: str = "context_text",
                          target: str = "target") -> DataFrame:
    """(fold, key, target, score, prediction) for every example, each scored by the naive
    Bayes model whose vocabulary and counts come from all the other folds.

    One pass for all folds: per-example term counts are computed once, and a fold's
    training counts are the totals minus that fold's own counts (per term, per class and
    term, per class of example), so no fold's training rows are re-read or copied.
    """
    fold_list = F.explode(F.array(*[F.lit(f).cast("long") for f in folds])).alias("fold")
    tc = (with_folds.select(key, F.col("fold").cast("long").alias("fold"), F.col(target).alias("class"),
                            F.explode(tokens(text)).alias("term"))
          .groupBy(key, "fold", "class", "term").agg(F.count(F.lit(1)).alias("count")))
    own_ct = tc.groupBy("fold", "class", "term").agg(F.sum("count").alias("own"))
    all_ct = own_ct.groupBy("class", "term").agg(F.sum("own").alias("all"))
    own_t = own_ct.groupBy("fold", "term").agg(F.sum("own").alias("own"))
    all_t = own_t.groupBy("term").agg(F.sum("own").alias("all"))
    # Training count of a term for fold g: its total minus its count in g (kept when > 0).
    train_t = (all_t.select("term", "all", fold_list).join(own_t, ["fold", "term"], "left")
               .select("fold", "term", (F.col("all") - F.coalesce(F.col("own"), F.lit(0))).alias("m"))
               .where(F.col("m") > 0))
    vocab = _top_k_per_fold(train_t, k).select("fold", "term")
    kv = vocab.groupBy("fold").agg(F.count(F.lit(1)).cast("double").alias("kv"))
    grid = vocab.select("fold", "term", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class"))
    n_ct = (grid.join(all_ct, ["class", "term"], "left").join(own_ct, ["fold", "class", "term"], "left")
            .select("fold", "class", "term",
                    (F.coalesce(F.col("all"), F.lit(0)) - F.coalesce(F.col("own"), F.lit(0))).alias("n_ct")))
    tokens_c = n_ct.groupBy("fold", "class").agg(F.sum("n_ct").alias("tokens_c"))
    likelihood = (n_ct.join(tokens_c, ["fold", "class"]).join(F.broadcast(kv), "fold")
                  .select("fold", "class", "term",
                          F.log((F.col("n_ct") + 1) / (F.col("tokens_c") + F.col("kv"))).alias("ll")))
    weights = likelihood.groupBy("fold", "term").agg(
        (F.max(F.when(F.col("class") == POSITIVE, F.col("ll")))
         - F.max(F.when(F.col("class") != POSITIVE, F.col("ll")))).alias("w"))
    # Priors per fold from example counts: n_c = N_c - N_gc, n = N - N_g (a few rows).
    own_n = with_folds.groupBy(F.col("fold").cast("long").alias("fold"), F.col(target).alias("class")).agg(
        F.count(F.lit(1)).alias("own_n"))
    fc = spark.createDataFrame([(int(f), c) for f in folds for c in CLASSES], "fold long, class string")
    n_all = own_n.select(F.sum("own_n")).scalar()
    n_fold = own_n.groupBy("fold").agg(F.sum("own_n").alias("n_fold"))
    all_n = own_n.groupBy("class").agg(F.sum("own_n").alias("all_n"))
    priors = (fc.join(all_n, "class", "left").join(own_n, ["fold", "class"], "left")
              .join(n_fold, "fold", "left")
              .select("fold", "class", F.log(
                  (F.coalesce(F.col("all_n"), F.lit(0)) - F.coalesce(F.col("own_n"), F.lit(0)) + 1)
                  / (n_all - F.coalesce(F.col("n_fold"), F.lit(0)) + 2)).alias("lp")))
    prior_diff = priors.groupBy("fold").agg(
        (F.max(F.when(F.col("class") == POSITIVE, F.col("lp")))
         - F.max(F.when(F.col("class") != POSITIVE, F.col("lp")))).alias("prior_diff"))
    evidence = (tc.join(weights, ["fold", "term"], "inner")
                .groupBy(key, "fold").agg(F.sum(F.col("count") * F.col("w")).alias("s")))
    rows = with_folds.select(key, F.col("fold").cast("long").alias("fold"), target)
    scored = rows.join(F.broadcast(prior_diff), "fold").join(evidence, [key, "fold"], "left")
    score = F.col("prior_diff") + F.coalesce(F.col("s"), F.lit(0.0))
    return scored.select(
        "fold", key, target, score.alias("score"),
        F.when(score > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("prediction"))


def train_logistic_classifier(spark: SparkSession, dataset: DataFrame, *, k: int = DEFAULT_K,
                              reg_param: float = 0.01, seed: int = DEFAULT_SEED,
                              key: str = "pair_key", text: str = "context_text") -> DataFrame:
    """Regularised logistic regression on the same vocabulary counts; validation metrics.

    The vocabulary (k terms, a bounded list) is brought to the driver to build the count
    vectorizer; the fit itself is Spark ML's distributed optimiser.
    """
    split = train_validation_split(materialize(spark, dataset), key=key, seed=seed)
    train = split.where(F.col("split") == "train")
    vocab = [r["term"] for r in top_unigrams(train, k, text).orderBy("rank").collect()]
    vec = CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="features")
    prepared = vec.transform(split.withColumn("words", tokens(text))).withColumn(
        "label", F.when(F.col("target") == POSITIVE, 1.0).otherwise(0.0))
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=100,
                            featuresCol="features", labelCol="label")
    model = lr.fit(prepared.where(F.col("split") == "train"))
    scored = model.transform(prepared.where(F.col("split") == "validation"))
    scores = scored.select(key, "target", vector_to_array("rawPrediction").alias("r"))
    scores = scores.select(key, "target", (F.col("r")[1] - F.col("r")[0]).alias("score"))
    scores = scores.withColumn(
        "prediction", F.when(F.col("score") > 0, F.lit(POSITIVE)).otherwise(F.lit("neutral")))
    return evaluate_scores(spark, scores).select(F.lit("logistic_regression").alias("model"),
                                                 F.lit(reg_param).alias("reg_param"), *METRIC_COLUMNS)

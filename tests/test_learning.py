"""A signal planted in made-up contexts is learned; the closed form matches by hand."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cuewise.operators.learning import evaluate_scores, train_naive_bayes, unigram_features
from cuewise.operators.sampling import assign_folds
from cuewise.plans.dataset import build_dataset
from cuewise.plans.learning import (
    cross_validate, cross_validate_scores, fit_and_score, materialize, run_classifier,
    train_logistic_classifier,
)
from cuewise.sources.tables import Corpus


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up contexts: positives tend to mention roses, negatives stones.
    rnd = random.Random(3)
    filler = ["the", "a", "night", "door", "said", "then", "we", "go"]
    rows = []
    for i in range(400):
        pos = i % 2 == 0
        cue = "rose" if pos else "stone"
        words = [rnd.choice(filler) for _ in range(8)] + ([cue] if rnd.random() < 0.9 else [])
        rnd.shuffle(words)
        rows.append(("pre_love" if pos else "neutral", f"m1-u{i}-v{i}", "", f"L{i}", " ".join(words)))
    return spark.createDataFrame(rows, "target string, pair_key string, evidence string, context_ids string, context_text string")


def test_naive_bayes_learns_planted_signal(spark, planted):
    run = run_classifier(spark, planted)
    m = run.metrics(spark).first()
    assert m.n > 40 and m.auc > 0.9 and m.accuracy > 0.85
    vocab = {r.term for r in run.vocabulary.collect()}
    assert {"rose", "stone"} <= vocab


def test_logistic_regression_learns_planted_signal(spark, planted):
    m = train_logistic_classifier(spark, planted).first()
    assert m.auc > 0.9


def test_cross_validation_folds(spark, planted):
    folds = cross_validate(spark, planted).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n for r in folds) == 400
    assert all(r.auc > 0.85 for r in folds)


def test_closed_form_by_hand(spark):
    train = spark.createDataFrame([("a", "pre_love", "x x y"), ("b", "neutral", "y"), ("c", "neutral", "z")],
                                  "pair_key string, target string, context_text string")
    vocab = spark.createDataFrame([("x",), ("y",)], "term string")
    feats = unigram_features(train, vocab)
    model = {(r["class"], r.term): (r.log_prior, r.log_likelihood)
             for r in train_naive_bayes(train, feats, vocab).collect()}
    # pre_love: 1 of 3 rows, counts x=2, y=1 (3 tokens); neutral: 2 rows, y=1 (1 token); k=2.
    assert model[("pre_love", "x")] == pytest.approx((math.log(2 / 5), math.log(3 / 5)))
    assert model[("neutral", "x")] == pytest.approx((math.log(3 / 5), math.log(1 / 3)))
    assert model[("neutral", "y")] == pytest.approx((math.log(3 / 5), math.log(2 / 3)))


def test_auc_ties_count_half(spark):
    scored = spark.createDataFrame(
        [("a", "pre_love", 1.0, "pre_love"), ("b", "neutral", 1.0, "pre_love"),
         ("c", "pre_love", 2.0, "pre_love"), ("d", "neutral", -1.0, "neutral")],
        "pair_key string, target string, score double, prediction string")
    m = evaluate_scores(spark, scored).first()
    # positive pairs vs negatives: (1 vs 1) tie 0.5, (1 vs -1) 1, (2 vs 1) 1, (2 vs -1) 1 -> 3.5 / 4
    assert m.auc == pytest.approx(0.875)
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 1, 0)
    one_class = evaluate_scores(spark, scored.where(F.col("target") == "pre_love")).first()
    assert one_class.auc is None and one_class.precision == 1.0


def test_one_pass_fold_scores_equal_fold_by_fold_models(spark, data_dir):
    # Made-up rows for the test: empty and null texts, repeated words, and a fold with one
    # class only; added to a built training set so that every fold has real text too.
    extra = spark.createDataFrame([
        ("neutral", "x-1", "", "", ""), ("neutral", "x-2", "", "", None),
        ("pre_love", "x-3", "", "", "ok ok ok"), ("neutral", "x-4", "", "", "ok"),
    ], "target string, pair_key string, evidence string, context_ids string, context_text string")
    base = build_dataset(Corpus.from_folder(spark, os.path.join(data_dir, "sf0.01")))
    with_folds = materialize(spark, assign_folds(base.unionByName(extra), k=5, seed=7)
                             .unionByName(extra.withColumn("fold", F.lit(5).cast("long"))
                                          .withColumn("pair_key", F.concat("pair_key", F.lit("-b")))
                                          .where(F.col("target") == "neutral")))
    folds = sorted(r.fold for r in with_folds.select("fold").distinct().collect())
    one_pass = {(r.fold, r.pair_key): (r.score, r.prediction)
                for r in cross_validate_scores(spark, with_folds, folds, k=20).collect()}
    for f in folds:
        _, _, _, scores = fit_and_score(spark, with_folds.where(F.col("fold") != f),
                                        with_folds.where(F.col("fold") == f), k=20)
        for r in scores.collect():
            score, prediction = one_pass.pop((f, r.pair_key))
            assert abs(score - r.score) < 1e-9 and prediction == r.prediction
    assert not one_pass

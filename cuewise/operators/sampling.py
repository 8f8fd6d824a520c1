"""Class counts, repeatable negative downsampling and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.functions import uniform_draw

DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.8


def class_counts(examples: DataFrame, label: str = "label") -> DataFrame:
    """One row per label present with its number of examples (partial then final count)."""
    return examples.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def downsample_negatives(examples: DataFrame, *, key: str = "pair_key", label: str = "label",
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every positive and each negative whose draw u('keep', key) < p / q.

    p and q are the class sizes, computed as scalar subqueries, so the keep rate is a
    constant folded into one filter and the examples are never collected. If q = 0 or
    p >= q everything is kept; if p = 0 the result is empty. Negatives balance positives in
    expectation, not exactly, and which ones stay depends only on their key and the seed.
    """
    p = examples.select(F.count_if(F.col(label))).scalar()
    q = examples.select(F.count_if(~F.col(label))).scalar()
    keep = (F.col(label) | (p >= q)
            | (uniform_draw("keep", key, seed) < F.try_divide(p.cast("double"), q.cast("double"))))
    return examples.where(keep)


def train_validation_split(df: DataFrame, *, key: str = "pair_key",
                           train_fraction: float = DEFAULT_TRAIN_FRACTION,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: 'train' when u('split', key) < train_fraction, else 'validation'."""
    return df.withColumn(
        "split",
        F.when(uniform_draw("split", key, seed) < F.lit(train_fraction), F.lit("train"))
        .otherwise(F.lit("validation")))


def assign_folds(df: DataFrame, *, key: str = "pair_key", k: int = 5,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` = floor(u('fold', key) * k), from 0 to k - 1."""
    return df.withColumn("fold", F.floor(uniform_draw("fold", key, seed) * F.lit(k)).cast("long"))

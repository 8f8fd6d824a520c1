"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is whether a text has a four-letter run inside a word. Its value is the log ratio of how
often toxic and clean labelled texts have it, so runs that tell nothing weigh nothing, however long a
text is. A logistic regression then weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cuewise.llm.common import chunks, distinct
from cuewise.llm.letter_grams import letter_words

GRAM = 4
BUCKETS = 1 << 18
#: Labelled documents of each class that the classifier is fitted on at most (about; drawn by hash).
FITTED_DOCS = 2500
STEPS = 150
PENALTY = 1e-3


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, feature) pairs of a text column."""
    words = letter_words(text)
    row, word = distinct(words.row, words.word)
    whole = words.place + 1 >= GRAM
    grams = (words.gram_hashes(GRAM)[-1][whole] >> np.uint64(20)).astype(np.int64) % BUCKETS
    counts = np.bincount(words.owner[whole], minlength=words.distinct)
    begins = np.cumsum(counts) - counts
    each = counts[word]
    step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    pairs = np.unique(np.repeat(row, each) * BUCKETS + grams[np.repeat(begins[word], each) + step])
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """A weight per feature and a constant; the score is the logistic function of their sum."""

    weights: np.ndarray
    constant: float

    def scores(self, text: pa.Array) -> np.ndarray:
        row, feature = features(text)
        total = np.bincount(row, self.weights[feature], len(text)) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Fit on distinct (row, feature) pairs in order of row; ``prior`` is the share of toxic texts among all labelled ones."""
    seen = np.bincount(feature, minlength=BUCKETS)
    bad = np.bincount(feature, toxic[row], BUCKETS)
    ratio = np.log((bad + 1) / (bad + 1).sum()) - np.log((seen - bad + 1) / (seen - bad + 1).sum())
    ratio[seen < 2] = 0
    # The pairs once by text and once by feature, so that both sums run over neighbours.
    told = ratio[feature] != 0
    row, feature = row[told].astype(np.intp), feature[told].astype(np.intp)
    texts, text_begins = np.unique(row, return_index=True)
    used, code = np.unique(feature, return_inverse=True)
    by_feature = np.argsort(code, kind="stable")
    row_of, feature_begins = row[by_feature], np.searchsorted(code[by_feature], np.arange(len(used)))
    ratio = ratio[used]

    def totals(weights: np.ndarray) -> np.ndarray:
        found = np.zeros(len(toxic))
        found[texts] = np.add.reduceat((weights * ratio)[code], text_begins)
        return found

    def slopes(errors: np.ndarray) -> np.ndarray:
        return np.add.reduceat(errors[row_of], feature_begins) * ratio / len(toxic)

    steepest = np.abs(ratio)  # by power iteration, for the longest safe step
    for _ in range(12):
        steepest = slopes(totals(steepest / max(np.linalg.norm(steepest), 1e-12)))
    step = 1 / (0.3 * np.linalg.norm(steepest) + PENALTY + 0.25)
    weights = before = np.zeros(len(used))
    constant = constant_before = 0.0
    for number in range(STEPS):  # accelerated gradient descent
        push = number / (number + 3)
        ahead, constant_ahead = weights + push * (weights - before), constant + push * (constant - constant_before)
        errors = 1 / (1 + np.exp(-np.clip(totals(ahead) + constant_ahead, -500, 500))) - toxic
        before, weights = weights, ahead - step * (slopes(errors) + PENALTY * ahead)
        constant_before, constant = constant, constant_ahead - step * errors.mean()
    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    prior = np.clip(prior, 1e-6, 1 - 1e-6)
    constant += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    scaled = np.zeros(BUCKETS, np.float32)
    scaled[used] = weights * ratio
    return ToxicityModel(scaled, float(constant))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the texts of labelled documents; rows without a toxic label are left out.

    Without documents of both classes, the model scores every text with the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1.0, 0), counts.get(0.0, 0)
    prior = n_toxic / max(n_toxic + n_clean, 1)
    constant = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), constant)
    share = F.when(F.col("toxic") == 1, FITTED_DOCS / n_toxic).otherwise(FITTED_DOCS / n_clean)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            row, feature = features(batch["text"])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            own = [feature[low:high].astype("<u4").tobytes() for low, high in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), batch["toxic"]], names=["features", "toxic"])

    def fit_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(row, toxic) for batch in batches
                 for row, toxic in zip(batch["features"].to_pylist(), batch["toxic"].to_pylist(), strict=True)]
        if table:
            sizes = [len(own) // 4 for own, _ in table]
            model = fit(np.repeat(np.arange(len(table)), sizes), np.frombuffer(b"".join(own for own, _ in table), "<u4"),
                        np.array([toxic for _, toxic in table]), prior)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.constant])],
                                             names=["weights", "constant"])

    # FITTED_DOCS bounds what this one task reads.
    fitted = (texts.mapInArrow(extract, "features binary, toxic double").repartition(1)
              .mapInArrow(fit_all, "weights binary, constant double").collect())
    if not fitted:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), constant)
    return ToxicityModel(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["constant"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` with ``toxicity``, from 0 to 1; null texts are scored like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch["text"]))],
                                             names=[*batch.schema.names, "toxicity"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))

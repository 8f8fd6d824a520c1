"""Language identification with interpolated Kneser-Ney character models, one per language.

The models are fitted on a bounded number of documents per language and kept as sorted arrays of
n-gram hashes with one column of probabilities per language. A text gets the language whose model
needs the fewest bits per character. It is marked as not accepted when even that model needs more
than nearly all texts of its own language did on documents that the models had not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import chunks, stored
from cuewise.llm.letter_grams import Words, letter_words

ORDER = 4
#: Documents per language that the models are fitted on, and those after them that calibrate the rejection.
FITTED_DOCS, CALIBRATION_DOCS = 1500, 300
REJECTED_SHARE = 0.005
DISCOUNT = 0.75


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted hash is in the sorted keys, and where."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


@dataclass
class LanguageModels:
    """Per order, sorted n-gram hashes with log2 probabilities, and sorted context hashes with log2 backoff weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float

    def word_bits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each distinct word, and the word's number of predicted characters."""
        hashes = words.gram_hashes(ORDER)
        at = np.flatnonzero(words.place > 0)
        bits = np.zeros((len(at), len(self.languages)), np.float32)
        todo = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            fits = words.place[at[todo]] + 1 >= order
            here = todo[fits]
            found, where = _find(self.grams[order - 1][0], hashes[order - 1][at[here]])
            bits[here[found]] -= self.grams[order - 1][1][where[found]]
            missed = here[~found]
            if order > 1:
                known, where = _find(self.contexts[order - 1][0], hashes[order - 2][at[missed] - 1])
                bits[missed[known]] -= self.contexts[order - 1][1][where[known]]
            else:
                bits[missed] -= self.unseen
            todo = np.concatenate([todo[~fits], missed])
        owner = words.owner[at]
        total = np.zeros((words.distinct, len(self.languages)))
        for i in range(len(self.languages)):
            total[:, i] = np.bincount(owner, bits[:, i], words.distinct)
        return total, np.bincount(owner, minlength=words.distinct)

    def text_bits(self, text: pa.Array) -> np.ndarray:
        """Bits per character for each text and language; not a number where a text has no letter."""
        words = letter_words(text)
        bits, sizes = self.word_bits(words)
        total = np.bincount(words.row, sizes[words.word], len(text))
        found = np.zeros((len(text), len(self.languages)))
        with np.errstate(invalid="ignore", divide="ignore"):
            for i in range(len(self.languages)):
                found[:, i] = np.bincount(words.row, bits[words.word, i], len(text)) / total
        return found


def _kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Models from n-gram counts with columns lang, size, gram, suffix, context, n."""
    tables = {ORDER: counts[counts["size"] == ORDER]}
    for order in range(ORDER - 1, 0, -1):
        above = tables[order + 1]  # lower orders count the distinct characters before an n-gram
        below = above.groupby(["lang", "suffix"], as_index=False).size().rename(columns={"suffix": "gram", "size": "n"})
        links = counts[counts["size"] == order].drop_duplicates("gram")[["gram", "suffix", "context"]]
        below = below.merge(links, on="gram")
        starts = counts[(counts["size"] == order) & counts["starts"]]
        tables[order] = pd.concat([below, starts])[["lang", "gram", "suffix", "context", "n"]].groupby(
            ["lang", "gram", "suffix", "context"], as_index=False)["n"].sum()
    grams, contexts, lower = [], [], None
    characters = max(tables[1]["gram"].nunique(), 1) + 1
    for order in range(1, ORDER + 1):
        table = tables[order]
        by_context = table.groupby(["lang", "context"])["n"].agg(["sum", "size"]).reset_index()
        context_keys = np.unique(table["context"].to_numpy(np.uint64))
        weights = np.ones((len(context_keys), len(languages)))
        column = by_context["lang"].map(languages.index).to_numpy(int)
        weights[np.searchsorted(context_keys, by_context["context"].to_numpy(np.uint64)), column] = (
            DISCOUNT * by_context["size"] / by_context["sum"])
        links = table.drop_duplicates("gram").sort_values("gram")
        keys = links["gram"].to_numpy(np.uint64)
        own = table.merge(by_context, on=["lang", "context"])
        chance = np.zeros((len(keys), len(languages)))
        chance[np.searchsorted(keys, own["gram"].to_numpy(np.uint64)), own["lang"].map(languages.index).to_numpy(int)] = (
            (own["n"] - DISCOUNT).clip(lower=0) / own["sum"])
        at_context = weights[np.searchsorted(context_keys, links["context"].to_numpy(np.uint64))]
        if lower is None:
            chance += at_context / characters
        else:
            found, where = _find(lower[0], links["suffix"].to_numpy(np.uint64))
            chance += at_context * np.where(found[:, None], lower[1][where], 1 / characters)
        lower = (keys, chance)
        grams.append((keys, np.log2(chance).astype(np.float32)))
        contexts.append((context_keys, np.log2(weights).astype(np.float32)))
    return LanguageModels(languages, grams, contexts, float(-np.log2(characters)))


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every n-gram by language, with the hashes of its suffix and its context."""
    for batch in chunks(batches):
        langs, codes = np.unique(np.array(batch["lang"].to_pylist()), return_inverse=True)
        words = letter_words(batch["text"])
        hashes = words.gram_hashes(ORDER)
        for number, lang in enumerate(langs):
            times = np.bincount(words.word[codes[words.row] == number], minlength=words.distinct)
            for size in range(1, ORDER + 1):
                at = np.flatnonzero((words.place > 0) & (words.place + 1 >= size) & (times[words.owner] > 0))
                gram = hashes[size - 1][at]
                keys, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
                n = np.bincount(inverse, times[words.owner[at]], len(keys)).astype(np.int64)
                ends = at[first]
                none = np.zeros(len(ends), np.uint64)
                suffix, context = (hashes[size - 2][ends], hashes[size - 2][ends - 1]) if size > 1 else (none, none)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(keys)), pa.array(np.full(len(keys), size, np.int32)),
                     *[pa.array(values.view(np.int64)) for values in (keys, suffix, context)],
                     pa.array(words.place[ends] + 1 == size), pa.array(n)],
                    names=["lang", "size", "gram", "suffix", "context", "starts", "n"])


def train_language_models(labelled: DataFrame) -> tuple[LanguageModels, np.ndarray]:
    """Models and rejection limits in bits per character, from the text and lang of bounded samples.

    Rows without text or lang are left out. Languages with few documents use all of them.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    totals = known.groupBy("lang").agg(F.count("*").alias("total"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) * F.col("total")
    drawn = known.join(F.broadcast(totals), "lang").withColumn("draw", draw).where(
        F.col("draw") < FITTED_DOCS + CALIBRATION_DOCS).select("text", "lang", "draw")
    drawn = stored(drawn, "language-sample")
    counts = (drawn.where(F.col("draw") < FITTED_DOCS)
              .mapInArrow(_count_grams, "lang string, size int, gram long, suffix long, context long, starts boolean, n long")
              .groupBy("lang", "size", "gram", "suffix", "context", "starts").agg(F.sum("n").alias("n")).toPandas())
    for name in ("gram", "suffix", "context"):
        counts[name] = counts[name].to_numpy(np.int64).view(np.uint64)
    languages = sorted(counts["lang"].unique())
    models = _kneser_ney(counts, languages)
    if not languages:
        return models, np.zeros(0)
    shared = spark.sparkContext.broadcast(models)

    def own_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bits = shared.value.text_bits(batch["text"])
            column = [languages.index(lang) if lang in languages else 0 for lang in batch["lang"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits[np.arange(len(bits)), column])], ["lang", "bits"])

    limits = {row["lang"]: row["most"] for row in (
        drawn.where((F.col("draw") >= FITTED_DOCS) | (F.col("draw") < CALIBRATION_DOCS)).mapInArrow(own_bits, "lang string, bits double")
        .where(~F.isnan("bits")).groupBy("lang").agg(F.percentile_approx("bits", 1 - REJECTED_SHARE, 10000).alias("most")).collect())}
    return models, np.array([limits.get(lang, np.inf) for lang in languages])


def identify_language(docs: DataFrame, models: LanguageModels, limits: np.ndarray) -> DataFrame:
    """doc_id, lang_pred, score, bits and accepted for every document.

    ``lang_pred`` is ``und`` and ``score`` 0 where the text is null or has no letter, or nothing was
    learned. ``score`` weighs the languages by their bits over 20 characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, limits))
    names = ["doc_id", "lang_pred", "score", "bits", "accepted"]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, limits = shared.value
        languages = np.array([*models.languages, "und"])
        for batch in chunks(batches):
            bits = np.concatenate([models.text_bits(batch["text"]), np.full((batch.num_rows, 1), np.nan)], 1)
            readable = ~np.isnan(bits[:, 0])
            costs = np.where(np.isnan(bits), np.inf, bits)
            best = np.where(readable, costs.argmin(1), len(languages) - 1)
            least = np.where(readable, costs.min(1), 0.0)
            weights = np.exp2(-20 * (costs - least[:, None])).sum(1)
            score = np.where(readable, 1 / np.maximum(weights, 1), 0.0)
            accepted = readable & (least <= np.append(limits, 0.0)[best])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages[best]), pa.array(score),
                                              pa.array(np.where(readable, least, np.nan)), pa.array(accepted)], names)

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, bits double, accepted boolean")

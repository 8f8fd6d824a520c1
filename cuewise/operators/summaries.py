"""Corpus-wide summaries for sizing and vocabulary work, in one pass over the text.

* Frequent words: exact counts by a map-side-combined aggregation; the vocabulary of a
  language is small next to the corpus, so the shuffle carries one partial count per word
  and partition. Returning all words above a share threshold needs the total token count,
  a scalar subquery over the same counts.
* Length quantiles: ``percentile_approx`` merges per-partition quantile summaries, so a hot
  movie is summarised without sorting its rows; accuracy 10000 keeps ranks within n/10000.
* Distinct pairs and speakers per movie: counted exactly with a two-level aggregation
  (distinct (movie, item) first, then a count per movie), which both stays within any
  relative error bound and is exact for small counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.functions import tokens
from cuewise.operators.corpus import pair_key

QUANTILE_ACCURACY = 10000


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(term, n) over the text of every row, repeats included."""
    words = df.select(F.explode(tokens(text)).alias("term"))
    return words.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("n"))


def frequent_words(df: DataFrame, min_share: float = 0.001, text: str = "text") -> DataFrame:
    """Terms whose count is at least ``min_share`` of all tokens, with their count."""
    counts = word_counts(df, text)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n").cast("double") >= total.cast("double") * F.lit(min_share)) \
        .select("term", F.col("n").alias("n_est"))


def line_length_quantiles(utterances: DataFrame) -> DataFrame:
    """Per movie: line count, approximate q50/q90/q99 of text length and the exact maximum."""
    length = F.coalesce(F.length("text"), F.lit(0))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = utterances.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"), q.alias("q"),
        F.max(length).cast("long").alias("max_len"))
    return out.select("movie_id", "n_lines", F.col("q")[0].cast("long").alias("q50"),
                      F.col("q")[1].cast("long").alias("q90"), F.col("q")[2].cast("long").alias("q99"),
                      "max_len")


def distinct_pairs_by_movie(dialogues: DataFrame) -> DataFrame:
    """Per movie: distinct unordered speaker pairs and distinct speakers in either column."""
    pairs = (dialogues.select("movie_id", pair_key().alias("pk")).distinct()
             .groupBy("movie_id").agg(F.count(F.lit(1)).cast("long").alias("pairs_est")))
    speakers = (dialogues.select("movie_id", F.explode(F.array("speaker1_id", "speaker2_id")).alias("s"))
                .distinct().groupBy("movie_id").agg(F.count(F.lit(1)).cast("long").alias("speakers_est")))
    return pairs.join(speakers, "movie_id", "inner").select("movie_id", "pairs_est", "speakers_est")

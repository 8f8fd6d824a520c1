"""Corpus and working-table profiles: per movie, per speaker, per gender code, per phrase.

Distinct counts are written as two-level aggregations (first per (group, item), then per
group), which Spark combines map-side; a hot movie or speaker never lands in one task with
its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuewise.functions import contains_phrase
from cuewise.operators.corpus import DEFAULT_PHRASE, pair_key
from cuewise.sources.tables import Corpus


def _lines_per_movie(utterances: DataFrame, phrase: str) -> DataFrame:
    per_line = utterances.groupBy("movie_id", "line_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(contains_phrase("text", phrase)).alias("trig"))
    return per_line.groupBy("movie_id").agg(
        F.sum("rows").cast("long").alias("n_utterances"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if("trig").cast("long").alias("n_trigger_lines"))


def trigger_lines_by_movie(utterances: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Per movie: distinct lines, distinct lines holding the phrase, and their share."""
    per = _lines_per_movie(utterances, phrase)
    return per.select("movie_id", "n_lines", F.col("n_trigger_lines").alias("n_trigger"),
                      (F.col("n_trigger_lines") / F.col("n_lines")).cast("double").alias("share"))


def movie_profile(corpus: Corpus, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Per movie found in any table: lines, trigger lines, dialogues, pairs, speakers, title."""
    lines = _lines_per_movie(corpus.utterances, phrase)
    pairs = corpus.dialogues.withColumn("pk", pair_key())
    per_pair = pairs.groupBy("movie_id", "pk").agg(F.count(F.lit(1)).alias("rows"))
    dialogues = per_pair.groupBy("movie_id").agg(
        F.sum("rows").cast("long").alias("n_dialogues"),
        F.count(F.lit(1)).cast("long").alias("n_pairs"))
    per_speaker = corpus.speakers.groupBy("movie_id", "speaker_id").agg(F.min("title").alias("title"))
    speakers = per_speaker.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_speakers"), F.min("title").alias("title"))
    out = lines.join(dialogues, "movie_id", "full_outer").join(speakers, "movie_id", "full_outer")
    counts = ["n_utterances", "n_lines", "n_trigger_lines", "n_dialogues", "n_pairs", "n_speakers"]
    return out.select("movie_id", "title", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                            for c in counts])


def speaker_activity(utterances: DataFrame, dialogues: DataFrame,
                     phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Per speaker in utterances or dialogues: lines, trigger lines, dialogues, partners."""
    per_line = utterances.groupBy("speaker_id", "line_id").agg(
        F.bool_or(contains_phrase("text", phrase)).alias("trig"))
    lines = per_line.groupBy("speaker_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if("trig").cast("long").alias("n_trigger_lines"))
    named = dialogues.select(
        F.explode(F.array_distinct(F.array("speaker1_id", "speaker2_id"))).alias("speaker_id"),
        "speaker1_id", "speaker2_id")
    named = named.withColumn(
        "partner", F.when(F.col("speaker1_id") == F.col("speaker_id"), F.col("speaker2_id"))
        .otherwise(F.col("speaker1_id")))
    n_dialogues = named.groupBy("speaker_id").agg(F.count(F.lit(1)).cast("long").alias("n_dialogues"))
    partners = (named.where(F.col("partner") != F.col("speaker_id"))
                .select("speaker_id", "partner").distinct()
                .groupBy("speaker_id").agg(F.count(F.lit(1)).cast("long").alias("n_partners")))
    out = lines.join(n_dialogues, "speaker_id", "full_outer").join(partners, "speaker_id", "left")
    counts = ["n_lines", "n_trigger_lines", "n_dialogues", "n_partners"]
    return out.select("speaker_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def gender_pair_counts(turns: DataFrame) -> DataFrame:
    """Per gender code of the working table: rows, distinct pairs and trigger rows."""
    per_pair = turns.groupBy("gender_pair", "pair_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_trigger").alias("trig"))
    return per_pair.groupBy("gender_pair").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        F.sum("trig").cast("long").alias("n_trigger_rows"))


def top_pairs_by_lines(turns: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs with the most working-table rows; ties by pair key.

    The ranking is a top-k (each partition keeps its best k before the merge), so it never
    sorts the whole pair table in one place.
    """
    counts = turns.groupBy("pair_key").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("pair_key").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("pair_key").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def phrase_sweep_counts(fm_turns: DataFrame, phrases: list[str]) -> DataFrame:
    """For each phrase: pairs whose first trigger is at position 2 or later, pairs with no
    trigger, and pairs whose first row is a trigger.

    One aggregation per pair serves all phrases: a pair drops when its first row (smallest
    ordinal; rows with equal ordinals are alike) holds the phrase, and is positive when any
    other row does. Per pair it keeps the smallest ordinal and, per phrase, the smallest
    ordinal of a row holding it; the pair drops when the two are equal. Both are long
    minima, so the aggregation is hash-based and combines map-side.
    """
    aggs = [F.min("line_no").alias("first_no")]
    for i, p in enumerate(phrases):
        aggs.append(F.min(F.when(contains_phrase("text", p), F.col("line_no"))).alias(f"hit_{i}"))
    per_pair = fm_turns.groupBy("pair_key").agg(*aggs)
    totals = []
    for i, p in enumerate(phrases):
        hit = F.col(f"hit_{i}")
        dropped = F.coalesce(hit == F.col("first_no"), F.lit(False))
        totals += [
            F.count_if(hit.isNotNull() & ~dropped).alias(f"pos_{i}"),
            F.count_if(hit.isNull()).alias(f"neg_{i}"),
            F.count_if(dropped).alias(f"drop_{i}"),
        ]
    summed = per_pair.agg(*totals)
    rows = [F.struct(F.lit(p).alias("phrase"), F.col(f"pos_{i}").cast("long").alias("n_positive"),
                     F.col(f"neg_{i}").cast("long").alias("n_negative"),
                     F.col(f"drop_{i}").cast("long").alias("n_dropped"))
            for i, p in enumerate(phrases)]
    return summed.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

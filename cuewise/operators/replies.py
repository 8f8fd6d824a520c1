"""Who says the phrase first in a pair, and whether the other one says it back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.functions import contains_phrase, line_ordinal
from cuewise.operators.corpus import (
    DEFAULT_GENDER_CODE, DEFAULT_PHRASE, dialogue_gender_pairs, explode_line_ids, pair_key,
)


def declaration_replies(utterances: DataFrame, dialogues: DataFrame, speakers: DataFrame, *,
                        phrase: str = DEFAULT_PHRASE, gender_code: str = DEFAULT_GENDER_CODE) -> DataFrame:
    """One row per pair in which one of the two says the phrase.

    A declaration is a line of the pair that one of its speakers says with the phrase. ``first_*`` tell the
    earliest one; ``first_gender`` is null if the speaker is stored with different genders. ``reply_line_id``
    is the other speaker's next declaration with a greater ordinal and ``reply_gap`` counts the pair's ordinals
    from the first one's up to it; both are null without a reply. Repeated rows change nothing.

    Only declarations, which are few, are compared with each other. All lines of a pair are read only to
    count a gap, and their text never leaves the scan.
    """
    coded = dialogue_gender_pairs(dialogues, speakers).where(F.col("gender_pair") == gender_code)
    pairs = dialogues.join(coded, ["speaker1_id", "speaker2_id"], "left_semi")
    listed = (explode_line_ids(pairs).withColumn("line_no", line_ordinal("line_id")).where(F.col("line_no").isNotNull())
              .select(pair_key().alias("pair_key"), "speaker1_id", "speaker2_id", "line_id", "line_no"))
    said = utterances.where(contains_phrase("text", phrase)).select("line_id", "speaker_id").distinct()
    declared = (listed.join(said, "line_id").where(F.col("speaker_id").isin(F.col("speaker1_id"), F.col("speaker2_id")))
                .select("pair_key", F.struct("line_no", "line_id", "speaker_id").alias("said")).distinct())
    first = declared.groupBy("pair_key").agg(F.min("said").alias("first"), F.count("*").alias("n_declarations"))
    answers = (F.col("said.speaker_id") != F.col("first.speaker_id")) & (F.col("said.line_no") > F.col("first.line_no"))
    replies = declared.join(first, "pair_key").groupBy("pair_key", "first", "n_declarations").agg(
        F.min(F.when(answers, F.col("said"))).alias("reply"))
    between = (listed.join(replies.where("reply is not null").select("pair_key", "first", "reply"), "pair_key")
               .where((F.col("line_no") > F.col("first.line_no")) & (F.col("line_no") <= F.col("reply.line_no")))
               .join(utterances.select("line_id"), "line_id", "left_semi").select("pair_key", "line_no").distinct())
    gaps = between.groupBy("pair_key").agg(F.count("*").alias("reply_gap"))
    gender = speakers.groupBy(F.col("speaker_id").alias("first_speaker_id")).agg(F.when(
        F.count_distinct(F.struct("gender")) == 1, F.max("gender")).alias("first_gender"))
    return (replies.join(gaps, "pair_key", "left").withColumn("first_speaker_id", F.col("first.speaker_id"))
            .join(gender, "first_speaker_id", "left")
            .select("pair_key", F.col("first.line_id").alias("first_line_id"), "first_speaker_id", "first_gender",
                    F.col("reply.line_id").alias("reply_line_id"), "reply_gap", "n_declarations"))

"""Corpus operators: from the three corpus tables to the per-pair working table.

The working table (``pair_turns``) has one row per dialogue line, after merging lines that
share an ordinal, with both speakers' genders, an order-free gender code, a trigger flag and
the pair key. Everything here is plain DataFrame code: explode, equi-joins and one grouping.

Shuffles, in order: the line-id join (both sides on ``line_id``), the ordinal merge (on
``line_no``) and the two speaker joins, which Spark turns into broadcasts when the speaker
table is small and into skew-split sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuewise.functions import contains_phrase, line_ordinal
from cuewise.sources.storage import joined_as_dealt, kept, skip_unmatched

DEFAULT_PHRASE = "i love you"
DEFAULT_GENDER_CODE = "fm"
UNKNOWN_GENDER = "?"
#: Size of the filter that keeps the text of unneeded lines out of shuffles.
FILTER_BITS = 1 << 25

PAIR_TURN_COLUMNS = [
    "pair_key", "movie_id", "speaker1_id", "speaker2_id", "line_ids", "line_no", "text",
    "gender1", "gender2", "gender_pair", "is_trigger",
]


def id_pieces(line_ids_raw: Column | str) -> Column:
    """The raw id list with brackets, single quotes and spaces deleted, split on commas."""
    raw = F.col(line_ids_raw) if isinstance(line_ids_raw, str) else line_ids_raw
    return F.split(F.translate(raw, "[]' ", ""), ",", -1)


def explode_line_ids(dialogues: DataFrame, keep_raw: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed piece of every dialogue row, repeated dialogue rows included.

    Pieces are kept as they are, empty ones too ('[]' gives one empty id); a null list gives
    no row. ``item_pos`` is the piece's place in its list, from 1. ``also`` names further columns to keep.
    """
    extra = [*also, "line_ids_raw"] if keep_raw else [*also]
    return dialogues.select(
        "speaker1_id", "speaker2_id", "movie_id", *extra,
        F.posexplode(id_pieces("line_ids_raw")).alias("item_pos", "line_id"),
    ).select(
        "speaker1_id", "speaker2_id", "movie_id", *extra, "line_id",
        (F.col("item_pos") + 1).cast("long").alias("item_pos"),
    )


def listed_ids(dialogues: DataFrame) -> DataFrame:
    """The non-empty listed ids, one row per listing (dialogue rows keep their columns)."""
    return explode_line_ids(dialogues, keep_raw=True).where(F.col("line_id") != "")


def line_ordinals(dialogues: DataFrame) -> DataFrame:
    """One row per distinct listed line id with its numeric ordinal; invalid 'L...' ids left out."""
    ids = explode_line_ids(dialogues).select("line_id").distinct()
    return ids.select("line_id", line_ordinal("line_id").alias("line_no")).where(
        F.col("line_no").isNotNull()
    )


def _with_valid_ordinal(df: DataFrame, on_malformed: str) -> DataFrame:
    df = df.withColumn("line_no", line_ordinal("line_id"))
    if on_malformed == "fail":
        return df.withColumn(
            "line_no",
            F.when(F.col("line_no").isNull(),
                   F.raise_error(F.concat(F.lit("malformed line id: "), F.col("line_id"))))
            .otherwise(F.col("line_no")),
        )
    if on_malformed == "drop":
        return df.where(F.col("line_no").isNotNull())
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def join_line_text(dialogues: DataFrame, utterances: DataFrame,
                   on_malformed: str = "drop") -> DataFrame:
    """Attach each listed line's text by an inner join on the exact line id.

    Ids with no utterance and utterances no dialogue lists drop out; repeated rows on either
    side multiply. Null text becomes ''. Only the utterance's id and text are read.
    """
    listed = explode_line_ids(dialogues).drop("item_pos")
    texts = utterances.select("line_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    joined = listed.join(texts, "line_id", "inner")
    joined = _with_valid_ordinal(joined, on_malformed)
    return joined.select("speaker1_id", "speaker2_id", "movie_id", "line_id", "line_no", "text")


def merge_duplicate_lines(turns: DataFrame) -> DataFrame:
    """Merge rows sharing a line ordinal, across all movies, into one row.

    Members are ordered by (movie_id, speaker1_id, speaker2_id, line_id, text); ids and texts
    are joined with ','; movie and speakers come from the first member. A line listed by two
    dialogues thus becomes 'L7,L7' with doubled text, credited to the smaller dialogue.

    On clean data every group has one member, so members are first counted per ordinal with
    a window over the rows' one shuffle on ``line_no``; single rows pass through as they are
    and only ordinals with two or more members are collected and joined, on the same
    partitioning.
    """
    counted = turns.withColumn(
        "n_members", F.count(F.lit(1)).over(Window.partitionBy("line_no")).cast("long"))
    single = counted.where(F.col("n_members") == 1).select(
        "line_no", "movie_id", "speaker1_id", "speaker2_id",
        F.col("line_id").alias("line_ids"), "text", "n_members",
    )
    return single.unionByName(_merge_members(counted.where(F.col("n_members") > 1)))


def _merge_members(turns: DataFrame) -> DataFrame:
    """One row per ordinal with all its members joined, as :func:`merge_duplicate_lines` says."""
    members = F.sort_array(F.collect_list(F.struct(
        "movie_id", "speaker1_id", "speaker2_id", "line_id", "text")))
    first = F.col("m")[0]
    return turns.groupBy("line_no").agg(members.alias("m")).select(
        "line_no",
        first["movie_id"].alias("movie_id"),
        first["speaker1_id"].alias("speaker1_id"),
        first["speaker2_id"].alias("speaker2_id"),
        F.array_join(F.col("m.line_id"), ",").alias("line_ids"),
        F.array_join(F.col("m.text"), ",").alias("text"),
        F.size("m").cast("long").alias("n_members"),
    )


def flag_lines(dialogues: DataFrame, utterances: DataFrame, speakers: DataFrame, gender_code_filter: str,
               phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """The merged lines of pairs with the given gender code: pair_key, line_no, line_ids, merged_text, is_trigger.

    Genders are joined to speaker pairs before their lines are listed, and the phrase is looked for where
    utterances are read. So the text of a line that stands alone stays behind; ``merged_text`` is null for it
    and :func:`add_line_text` fetches it for the rows that need it. Merged lines are searched as a whole, since a
    phrase can span a join.
    """
    speaker_pair = ["speaker1_id", "speaker2_id"]
    # A speaker listed twice doubles the pair's lines.
    coded = credit_pairs(dialogues.select(*speaker_pair, F.lit("").alias("movie_id")).distinct(), speakers,
                         gender_code_filter).groupBy(*speaker_pair).agg(F.count(F.lit(1)).alias("_copies"))
    listed = explode_line_ids(dialogues.join(coded, speaker_pair, "left"), also=("_copies",)).drop("item_pos")
    hits = utterances.select("line_id", contains_phrase(F.coalesce("text", F.lit("")), phrase).alias("is_trigger"))
    listed, hits = (_with_valid_ordinal(side, "drop").repartition("line_no") for side in (listed, hits))
    # Both sides are dealt by ordinal, so lines that share one are counted where they were joined.
    with joined_as_dealt(utterances.sparkSession):
        counted = listed.join(hits, ["line_no", "line_id"]).withColumn(
            "_members", F.count(F.lit(1)).over(Window.partitionBy("line_no")))
        found = kept(counted.where("_members > 1 or _copies is not null"), "listed-lines")
    single = found.where("_members = 1 and _copies is not null").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    merged = credit_pairs(_merge_members(_add_versions(found.where("_members > 1"), utterances)), speakers, gender_code_filter)
    return single.select(
        pair_key().alias("pair_key"), "line_no", F.col("line_id").alias("line_ids"), F.lit(None).cast("string").alias("merged_text"), "is_trigger",
    ).unionByName(merged.select(
        "pair_key", "line_no", "line_ids", F.col("text").alias("merged_text"), contains_phrase("text", phrase).alias("is_trigger")))


def _add_versions(matched: DataFrame, utterances: DataFrame) -> DataFrame:
    """Matches of listed lines and utterances with the utterances' text, each match once."""
    listings = matched.groupBy("line_no", "line_id", "movie_id", "speaker1_id", "speaker2_id").agg(F.count(F.lit(1)).alias("_matches"))
    texts = utterances.select("line_id", F.coalesce("text", F.lit("")).alias("text")).join(matched, "line_id", "left_semi")
    versions = texts.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("line_id")))
    # Equal listings were grouped; every one of them matches all versions of its line.
    return listings.join(versions, "line_id").withColumn(
        "_listing", F.explode(F.sequence(F.lit(1), (F.col("_matches") / F.col("_versions")).cast("long"))))


def add_line_text(rows: DataFrame, utterances: DataFrame) -> DataFrame:
    """Rows that come from :func:`flag_lines` with their ``text``.

    A line that was not merged has exactly one utterance, so no row is repeated. The rows are stored first, so
    that only the utterances they need are shuffled.
    """
    rows = kept(rows, "lines-without-text").where(F.length("line_ids") >= 0)
    texts = utterances.select("line_id", "text")
    alone = (F.col("line_ids") == F.col("line_id")) & F.col("merged_text").isNull()
    with skip_unmatched(utterances.sparkSession, FILTER_BITS):
        return kept(rows.join(texts, alone, "left").withColumn("text", F.coalesce("merged_text", "text", F.lit("")))
                    .drop("line_id", "merged_text"), "lines-with-text")


def speaker_genders(speakers: DataFrame) -> DataFrame:
    """Speakers projected to (speaker_id, gender), repeated rows kept, gender as stored."""
    return speakers.select("speaker_id", "gender")


def normalize_genders(speakers: DataFrame) -> DataFrame:
    """Genders trimmed of surrounding white space and lower-cased, so 'F' and ' f' are 'f'."""
    stripped = F.regexp_replace("gender", r"(?U)^\s+|\s+\z", "")
    return speakers.withColumn("gender", F.lower(stripped))


def join_gender(df: DataFrame, genders: DataFrame, side: int) -> DataFrame:
    """Attach speaker ``side``'s gender by an inner join on its id; the movie is not compared.

    Unknown speakers drop the row, a speaker listed twice doubles it. Null gender is '?'.
    """
    g = genders.select(
        F.col("speaker_id").alias(f"speaker{side}_id"),
        F.coalesce(F.col("gender"), F.lit(UNKNOWN_GENDER)).alias(f"gender{side}"),
    )
    return df.join(g, f"speaker{side}_id", "inner")


def gender_code(gender1: Column | str = "gender1", gender2: Column | str = "gender2") -> Column:
    """Order-free code of two genders with the unknown '?' last: ('m','f') -> 'fm',
    ('?','f') -> 'f?'. Values are compared as written: no trimming or case folding."""
    g1 = F.coalesce(F.col(gender1) if isinstance(gender1, str) else gender1, F.lit(UNKNOWN_GENDER))
    g2 = F.coalesce(F.col(gender2) if isinstance(gender2, str) else gender2, F.lit(UNKNOWN_GENDER))
    return (
        F.when(g2 == UNKNOWN_GENDER, F.concat(g1, g2))
        .when(g1 == UNKNOWN_GENDER, F.concat(g2, g1))
        .otherwise(F.concat(F.least(g1, g2), F.greatest(g1, g2)))
    )


def pair_key(movie_id: str = "movie_id", s1: str = "speaker1_id", s2: str = "speaker2_id") -> Column:
    """'movie-smaller-larger' speaker key, comparing ids as strings ('u10' before 'u2')."""
    return F.concat_ws("-", F.col(movie_id), F.least(F.col(s1), F.col(s2)),
                       F.greatest(F.col(s1), F.col(s2)))


def genders_for_code(speakers: DataFrame, code: str) -> DataFrame:
    """Speaker genders that can take part in ``code``, an exact pre-filter for the joins.

    A code is the concatenation of the two genders (null as '?') in some order, so each of
    them is a prefix or a suffix of the code. Filtering before the two joins keeps every row
    the code filter would keep and drops the rest early.
    """
    g = F.coalesce(F.col("gender"), F.lit(UNKNOWN_GENDER))
    pieces = sorted({code[:i] for i in range(len(code) + 1)} | {code[i:] for i in range(len(code) + 1)})
    return speaker_genders(speakers).where(g.isin(pieces))


def pair_turns(utterances: DataFrame, dialogues: DataFrame, speakers: DataFrame, *,
               phrase: str = DEFAULT_PHRASE, gender_code_filter: str | None = None,
               on_malformed: str = "drop") -> DataFrame:
    """The working table: merged dialogue lines with genders, gender code, trigger flag, key.

    With ``gender_code_filter`` only rows with exactly that code are returned, and the
    speaker table is pre-filtered to genders that can form it.
    """
    merged = merge_duplicate_lines(join_line_text(dialogues, utterances, on_malformed))
    rows = credit_pairs(merged, speakers, gender_code_filter)
    return rows.withColumn("is_trigger", contains_phrase("text", phrase)).select(*PAIR_TURN_COLUMNS)


def credit_pairs(lines: DataFrame, speakers: DataFrame, gender_code_filter: str | None = None) -> DataFrame:
    """Lines with both speakers' genders, their gender code and the pair key."""
    genders = (speaker_genders(speakers) if gender_code_filter is None
               else genders_for_code(speakers, gender_code_filter))
    rows = join_gender(join_gender(lines, genders, 1), genders, 2)
    rows = rows.withColumn("pair_key", pair_key()).withColumn("gender_pair", gender_code())
    if gender_code_filter is not None:
        rows = rows.where(F.col("gender_pair") == gender_code_filter)
    return rows


def filter_gender_pair(turns: DataFrame, code: str = DEFAULT_GENDER_CODE) -> DataFrame:
    """Rows of the working table whose gender code is exactly ``code``."""
    return turns.where(F.col("gender_pair") == code)


def dialogue_gender_pairs(dialogues: DataFrame, speakers: DataFrame) -> DataFrame:
    """Gender code of each distinct speaker pair of the dialogue table, one row per
    combination of matching speaker rows."""
    pairs = dialogues.select("speaker1_id", "speaker2_id").distinct()
    genders = speaker_genders(speakers)
    rows = join_gender(join_gender(pairs, genders, 1), genders, 2)
    return rows.select("speaker1_id", "speaker2_id", "gender1", "gender2",
                       gender_code().alias("gender_pair"))


def assemble_dialogues(dialogues: DataFrame, utterances: DataFrame) -> DataFrame:
    """One row per distinct dialogue with its matched lines' ids and texts in list order.

    Each listed id joins every utterance with that id (a repeated utterance repeats the line,
    ordered by text; unmatched ids drop out); ids and texts are joined with ','. ``unit_no`` is
    the smallest ordinal of the matched ids and ``n_lines`` the number of matched lines.
    A dialogue with no matched id vanishes. The grouping is per dialogue, so each group is
    bounded by the length of one dialogue's own id list.
    """
    distinct = dialogues.where(F.col("line_ids_raw").isNotNull()).distinct()
    listed = explode_line_ids(distinct, keep_raw=True)
    texts = utterances.select("line_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    joined = listed.join(texts, "line_id", "inner").withColumn("line_no", line_ordinal("line_id"))
    keys = ["speaker1_id", "speaker2_id", "movie_id", "line_ids_raw"]
    grouped = joined.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("item_pos", "text", "line_id"))).alias("m"),
        F.min("line_no").alias("unit_no"),
    )
    return grouped.select(
        *keys,
        F.array_join(F.col("m.line_id"), ",").alias("unit_ids"),
        F.array_join(F.col("m.text"), ",").alias("unit_text"),
        F.col("unit_no").cast("long").alias("unit_no"),
        F.size("m").cast("long").alias("n_lines"),
    )


def dialogue_turns(utterances: DataFrame, dialogues: DataFrame, speakers: DataFrame, *,
                   phrase: str = DEFAULT_PHRASE, gender_code_filter: str | None = None) -> DataFrame:
    """Working table with whole dialogues as units instead of merged lines.

    A unit is one distinct dialogue row; its ids and texts are joined with ',' and its
    ordinal is its smallest line ordinal. Equal ordinals are not merged. Columns are those
    of ``pair_turns``.
    """
    units = assemble_dialogues(dialogues, utterances)
    genders = (speaker_genders(speakers) if gender_code_filter is None
               else genders_for_code(speakers, gender_code_filter))
    rows = join_gender(join_gender(units, genders, 1), genders, 2)
    rows = rows.select(
        pair_key().alias("pair_key"), "movie_id", "speaker1_id", "speaker2_id",
        F.col("unit_ids").alias("line_ids"), F.col("unit_no").alias("line_no"),
        F.col("unit_text").alias("text"), "gender1", "gender2",
        gender_code().alias("gender_pair"),
        contains_phrase("unit_text", phrase).alias("is_trigger"),
    )
    if gender_code_filter is not None:
        rows = rows.where(F.col("gender_pair") == gender_code_filter)
    return rows

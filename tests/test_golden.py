"""The hand-worked golden corpus, its edge cases and invariance to partitioning."""

import pytest
from pyspark.sql import functions as F

import golden
from cuewise.operators import corpus as ops
from cuewise.operators.sampling import downsample_negatives
from cuewise.plans.dataset import build_dataset, build_examples, format_dataset
from cuewise.sources.tables import Corpus


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus(*golden.frames(spark))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_examples(corpus):
    got = rows(format_dataset(build_examples(corpus)))
    assert got == sorted(golden.EXPECTED_EXAMPLES)


def test_golden_sample(corpus):
    kept = {r.pair_key for r in build_dataset(corpus).collect()}
    positives = {r[1] for r in golden.EXPECTED_EXAMPLES if r[0] == "pre_love"}
    assert kept == positives | golden.KEPT_NEGATIVES


def test_golden_row_counts(corpus):
    u, d, s = corpus.utterances, corpus.dialogues, corpus.speakers
    assert ops.explode_line_ids(d).count() == 34
    merged = ops.merge_duplicate_lines(ops.join_line_text(d, u))
    assert merged.count() == 33
    g = ops.speaker_genders(s)
    assert ops.join_gender(ops.join_gender(merged, g, 1), g, 2).count() == 32
    assert ops.pair_turns(u, d, s, gender_code_filter="fm").count() == 29
    assert build_examples(corpus).count() == 6
    assert build_dataset(corpus).count() == 4


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partitioning_does_not_change_results(corpus, parts):
    moved = Corpus(corpus.utterances.repartition(parts), corpus.dialogues.repartition(parts),
                   corpus.speakers.repartition(parts))
    assert rows(build_dataset(moved)) == rows(build_dataset(corpus))


def test_speaker_order_does_not_change_results(corpus):
    swapped = corpus.dialogues.select(
        F.col("speaker2_id").alias("speaker1_id"), F.col("speaker1_id").alias("speaker2_id"),
        "movie_id", "line_ids_raw")
    other = Corpus(corpus.utterances, swapped, corpus.speakers)
    assert rows(build_examples(other)) == rows(build_examples(corpus))


def _mini(spark, lines, dialogues, speakers):
    u = spark.createDataFrame(lines, "line_id string, speaker_id string, movie_id string, speaker_name string, text string")
    d = spark.createDataFrame(dialogues, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    s = spark.createDataFrame(speakers, "speaker_id string, speaker_name string, movie_id string, title string, gender string, credit_pos string")
    return u, d, s


SPK = [("u1", "A", "m1", "t", "f", "1"), ("u2", "B", "m1", "t", "m", "2"), ("u3", "C", "m1", "t", "m", "3")]


def test_line_listed_twice_is_merged_into_smaller_dialogue(spark):
    u, d, s = _mini(spark, [("L7", "u1", "m1", "A", "hi")],
                    [("u1", "u2", "m1", "['L7']"), ("u1", "u3", "m1", "['L7']")], SPK)
    merged = ops.merge_duplicate_lines(ops.join_line_text(d, u)).collect()
    assert [(r.line_ids, r.text, r.speaker2_id, r.n_members) for r in merged] == [("L7,L7", "hi,hi", "u2", 2)]


def test_ids_without_prefix_share_ordinal_zero(spark):
    u, d, s = _mini(spark, [("X1", "u1", "m1", "A", "a"), ("X2", "u2", "m1", "B", "b")],
                    [("u1", "u2", "m1", "['X1', 'X2']")], SPK)
    merged = ops.merge_duplicate_lines(ops.join_line_text(d, u)).collect()
    assert [(r.line_no, r.line_ids, r.text) for r in merged] == [(0, "X1,X2", "a,b")]


def test_empty_list_gives_one_empty_id_that_joins_nothing(spark):
    u, d, s = _mini(spark, [("L1", "u1", "m1", "A", "a")], [("u1", "u2", "m1", "[]"), ("u1", "u2", "m1", None)], SPK)
    assert [r.line_id for r in ops.explode_line_ids(d).collect()] == [""]
    assert ops.join_line_text(d, u).count() == 0


def test_malformed_ordinal_dropped_or_failed(spark):
    u, d, s = _mini(spark, [("Lx", "u1", "m1", "A", "a"), ("L2", "u1", "m1", "A", "b")],
                    [("u1", "u2", "m1", "['Lx', 'L2']")], SPK)
    assert [r.line_id for r in ops.join_line_text(d, u).collect()] == ["L2"]
    with pytest.raises(Exception):
        ops.join_line_text(d, u, on_malformed="fail").collect()


def test_repeated_speaker_doubles_rows(spark):
    u, d, s = _mini(spark, [("L1", "u1", "m1", "A", "a")], [("u1", "u2", "m1", "['L1']")], SPK + [SPK[0]])
    assert ops.pair_turns(u, d, s).count() == 2


def test_gender_codes(spark):
    df = spark.createDataFrame([("m", "f"), ("?", "f"), ("F", "m"), ("f", "?"), (None, "m"), ("f", "f")],
                               "gender1 string, gender2 string")
    got = [r.c for r in df.select(ops.gender_code().alias("c")).collect()]
    assert got == ["fm", "f?", "Fm", "f?", "m?", "ff"]


def test_gender_prefilter_is_exact(spark):
    genders = ["f", "m", "F", "?", None, "fm", "", " f"]
    sp = spark.createDataFrame([(f"u{i}", "n", "m1", "t", g, "1") for i, g in enumerate(genders)],
                               "speaker_id string, speaker_name string, movie_id string, title string, gender string, credit_pos string")
    kept = {r.gender for r in ops.genders_for_code(sp, "fm").collect()}
    assert kept == {"f", "m", "fm", ""}


def _examples_for(spark, labels):
    data = [(f"m1-u{i}-u{i + 1}", lab, "", "", "", 1) for i, lab in enumerate(labels)]
    return spark.createDataFrame(data, "pair_key string, label boolean, evidence string, context_ids string, context_text string, context_len bigint")


def test_downsample_keeps_all_when_positives_dominate(spark):
    ex = _examples_for(spark, [True, True, True, False])
    assert downsample_negatives(ex).count() == 4


def test_downsample_only_positives_and_only_negatives(spark):
    assert downsample_negatives(_examples_for(spark, [True, True])).count() == 2
    assert downsample_negatives(_examples_for(spark, [False, False, False])).count() == 0

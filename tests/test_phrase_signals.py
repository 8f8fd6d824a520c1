"""The survival curve and the ranking of words on small made-up rows."""

import math

import pytest

from cuewise.operators.phrase_signals import telling_words, time_to_phrase

PAIRS = "first_pos long, n_lines long"


def test_silent_pairs_count_until_their_last_line(spark):
    pairs = spark.createDataFrame([(2, 9), (2, 3), (None, 2), (None, 3), (4, 4), (None, 9)], PAIRS)
    rows = [tuple(row) for row in time_to_phrase(pairs).orderBy("pos").collect()]
    assert [row[:3] for row in rows] == [(2, 2, 6), (4, 1, 2)]
    assert [row[3] for row in rows] == pytest.approx([4 / 6, 4 / 6 * 1 / 2])


def test_without_silent_pairs_it_is_the_plain_share(spark):
    rows = time_to_phrase(spark.createDataFrame([(1, 1), (3, 5), (3, 3), (7, 8)], PAIRS)).orderBy("pos").collect()
    assert [row["share_silent"] for row in rows] == pytest.approx([3 / 4, 1 / 4, 0])


def test_no_declaration_gives_no_rows(spark):
    assert time_to_phrase(spark.createDataFrame([(None, 4)], PAIRS)).count() == 0
    assert time_to_phrase(spark.createDataFrame([], PAIRS)).count() == 0


def examples(spark, rows):
    return spark.createDataFrame(rows, "context_text string, label boolean")


def test_planted_words_come_first_and_frequent_neutral_ones_do_not(spark):
    rows = [("the heart and the moon", True)] * 20 + [("the gun and the car", False)] * 30 + [(None, True), ("", False)]
    found = {row["term"]: row for row in telling_words(examples(spark, rows)).collect()}
    ranked = sorted(found, key=lambda term: found[term]["rank"])
    assert ranked[:2] == ["heart", "moon"] and ranked[-2:] == ["car", "gun"]
    assert sorted(row["rank"] for row in found.values()) == list(range(1, 7))
    # Of 250 words, 100 stand before the phrase; "heart" is there 20 times and nowhere else.
    odds = math.log(40 / (100 + 250 - 40)) - math.log(20 / (150 + 250 - 20))
    assert found["heart"]["log_odds"] == pytest.approx(odds, abs=1e-6)
    assert found["heart"]["z"] == pytest.approx(odds / math.sqrt(1 / 40 + 1 / 20), abs=1e-6)


def test_one_word_has_no_odds(spark):
    assert [tuple(row) for row in telling_words(examples(spark, [("Go go", True)])).collect()] == [("go", 2, 0, None, None, 1)]
    assert telling_words(examples(spark, [])).count() == 0

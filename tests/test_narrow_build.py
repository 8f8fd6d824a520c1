"""The build leaves text behind until it is needed, and checks before a build. All rows are made up."""

import pytest
from pyspark.sql import functions as F

import golden
from cuewise.operators.quality import conflicting_line_versions, enforce_thresholds
from cuewise.operators.corpus import pair_turns
from cuewise.operators.sequences import pair_examples
from cuewise.operators import corpus as corpus_operators
from cuewise.plans import deliveries
from cuewise.plans.dataset import EXAMPLE_COLUMNS, build_examples, pair_lines
from cuewise.sources.tables import Corpus
from cuewise.streaming.lines import compact_lines, current_lines, start_line_ingest


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_phrase_is_found_across_merged_lines(spark):
    utterances = spark.createDataFrame(
        [("L1", "well"), ("L2", "i love"), ("L2", "you"), ("L3", None)], "line_id string, text string")
    dialogues = spark.createDataFrame(
        [("u1", "u2", "m1", "['L1', 'L2', 'L3']")],
        "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    speakers = spark.createDataFrame([("u1", "f"), ("u2", "m")], "speaker_id string, gender string")
    row = build_examples(Corpus(utterances, dialogues, speakers), phrase="love,you").head()
    assert tuple(row) == ("m1-u1-u2", True, "(2) i love,you", "L1", "well", 1)


def test_examples_equal_those_from_rows_with_text(spark):
    u, d, s = golden.frames(spark)
    u, d = u.unionByName(u.limit(5)), d.unionByName(d.limit(2))  # repeated utterances and dialogues
    carried = pair_examples(pair_turns(u, d, s, gender_code_filter="fm")).select(*EXAMPLE_COLUMNS)
    assert rows(build_examples(Corpus(u, d, s))) == rows(carried)


def test_lines_equal_those_of_the_working_table(spark):
    """Made-up lines that share ordinals, come twice, lack a valid ordinal, or belong to repeated speakers."""
    utterances = spark.createDataFrame(
        [("L1", "a"), ("L2", "b"), ("L2", "b"), ("L2", None), ("L07", "c"), ("L7", "I love you"), ("x", "d"), ("", "e"), (None, "f"),
         ("L9x", "g"), ("L8", "I love you")], "line_id string, text string")
    lists = [("u1", "u2", "['L1', 'L2', 'L7']"), ("u1", "u2", "['L1', 'L2', 'L7']"), ("u2", "u3", "['L07', 'L9x', 'L8']"),
             ("u1", "u3", "['L2', 'x']"), ("u3", "u2", "[]"), ("u4", "u5", "['L8', 'L404']"), ("u2", None, "['L1']"), ("u2", "u3", "['L8']")]
    dialogues = spark.createDataFrame([(one, other, "m1", ids) for one, other, ids in lists],
                                      "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    speakers = spark.createDataFrame([("u1", "f"), ("u2", "m"), ("u2", "f"), ("u3", "m"), ("u3", "m"), ("u4", None)],
                                     "speaker_id string, gender string")
    for some in (dialogues, dialogues.limit(1), dialogues.where("speaker2_id = 'u3'")):
        turns = pair_turns(utterances, some, speakers, gender_code_filter="fm")
        found = corpus_operators.add_line_text(pair_lines(Corpus(utterances, some, speakers)), utterances)
        columns = ["pair_key", "line_no", "line_ids", "text", "is_trigger"]
        assert rows(found.select(*columns)) == rows(turns.select(*columns)) != []


def test_lines_are_counted_where_they_were_joined(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(corpus_operators, "kept", noted)
    pair_lines(Corpus(*golden.frames(spark)))
    assert plans["listed-lines"].count("Exchange hashpartitioning(line_") == 2


def test_later_steps_read_no_utterances_again(spark, data_dir):
    corpus = Corpus.from_folder(spark, f"{data_dir}/sf0.001")
    for table in (pair_lines(corpus), build_examples(corpus)):
        assert not [name for name in table.inputFiles() if "utterances.parquet" in name]


def test_raw_text_is_parsed_once(spark, tmp_path, monkeypatch):
    (tmp_path / "lines").write_text("L1@u1@m1@A@well\nL2@u2@m1@B@i love you\n")
    (tmp_path / "dialogues").write_text("u1@u2@m1@['L1', 'L2']\n")
    (tmp_path / "speakers").write_text("u1@A@m1@T@f@1\nu2@B@m1@T@m@2\n")
    built = []
    monkeypatch.setattr(deliveries, "build_examples", lambda corpus: built.append(corpus) or build_examples(corpus))
    paths = [str(tmp_path / name) for name in ("lines", "dialogues", "speakers", "dataset", "quarantine")]
    rows_out = deliveries.build_dataset_from_paths(spark, *paths).collect()
    assert [tuple(row) for row in rows_out] == [("pre_love", "m1-u1-u2", "(2) i love you", "L1", "well")]
    for table in (built[0].utterances, built[0].dialogues, built[0].speakers):
        assert not [name for name in table.inputFiles() if str(tmp_path) in name]


def test_thresholds_fail_or_warn(spark, caplog):
    report = spark.createDataFrame([("null_text", 3), ("dangling_ids", 0)], "check string, n long")
    limits = {"null_text": 2, "dangling_ids": 0}
    with pytest.raises(ValueError, match="null_text: 3 > 2"):
        enforce_thresholds(report, limits)
    assert enforce_thresholds(report, limits, mode="warn") == ["null_text: 3 > 2"]
    assert "null_text: 3 > 2" in caplog.text
    assert enforce_thresholds(report, {"null_text": 3}) == []


def test_versions_differ_by_text_and_null(spark):
    lines = spark.createDataFrame([("L1", "a"), ("L1", "a"), ("L2", "a"), ("L2", None), ("L2", "")],
                                  "line_id string, text string")
    assert rows(conflicting_line_versions(lines)) == [("L2", 3, 3, 3)]


def test_snapshot_holds_the_current_lines(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame([("f1", "L1@u1@m1@A@first"), ("f1", "L2@u2@m1@B@second")], "file_path string, value string").select(
        "file_path", F.lit("2026-03-01").cast("timestamp").alias("arrived_at"), "value").write.parquet(landing)
    start_line_ingest(spark, landing, state, str(tmp_path / "checkpoint")).awaitTermination()
    snapshot = compact_lines(spark, state, str(tmp_path / "snapshot"))
    assert snapshot.count() == 2 and rows(snapshot) == rows(current_lines(spark, state))

"""The job from raw text paths, and inputs at the edge of what is valid. All rows are made up."""

import pytest
from pyspark.sql import functions as F

import golden
from cuewise.functions import line_ordinal
from cuewise.operators import corpus as ops
from cuewise.operators.overlaps import overlapping_dialogue_groups
from cuewise.plans import queries
from cuewise.plans.dataset import build_dataset
from cuewise.plans.deliveries import build_dataset_from_paths
from cuewise.sources.records import scan_lines
from cuewise.sources.tables import Corpus


def test_training_set_from_text_paths(spark, tmp_path):
    lines = [line.split("@")[:5] for line in golden.LINES.splitlines()]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a.txt").write_bytes("\r\n".join(" +++$+++ ".join(line) for line in lines[::2]).encode())
    (tmp_path / "lines/b.txt").write_text("\n".join(" +++$+++ ".join(line) for line in [*lines[1::2], ["Lx1", "u1"]]))
    (tmp_path / "dialogues.txt").write_text(golden.DIALOGUES)
    (tmp_path / "speakers.txt").write_text(golden.SPEAKERS)
    paths = [str(tmp_path / name) for name in ("lines", "dialogues.txt", "speakers.txt", "dataset", "rejected")]
    expected = build_dataset(Corpus(*golden.frames(spark)))
    for _ in range(2):  # the output is replaced
        found = build_dataset_from_paths(spark, *paths)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert [row["value"] for row in spark.read.parquet(paths[-1]).collect()] == ["Lx1 +++$+++ u1"]


def test_ordinals_that_do_not_fit_are_reported(spark):
    ids = spark.createDataFrame([("L7",), ("L" + "0" * 30 + "8",), ("L" + "9" * 30,)], "line_id string")
    fitting = ids.where(F.length("line_id") != 31).select(line_ordinal("line_id").alias("n"))
    assert [row["n"] for row in fitting.collect()] == [7, 8]
    with pytest.raises(Exception, match="L9999"):
        ids.select(line_ordinal("line_id")).collect()


def test_genders_lose_all_white_space_around_them(spark):
    speakers = spark.createDataFrame([("a", "\tf"), ("b", "F\n"), ("c", "m "), ("d", None)], "speaker_id string, gender string")
    assert [row["gender"] for row in ops.normalize_genders(speakers).orderBy("speaker_id").collect()] == ["f", "f", "m", None]


def test_group_is_named_by_a_valid_line_id(spark):
    rows = [("u1", "u2", "m1", "['Lx', 'L5']"), ("u1", "u3", "m1", "['L5', 'L6']")]
    dialogues = spark.createDataFrame(rows, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    assert {row["group_line_id"] for row in overlapping_dialogue_groups(spark, dialogues).collect()} == {"L5"}


def test_scans_keep_what_they_reject(spark, monkeypatch, tmp_path, data_dir):
    monkeypatch.setattr(queries, "fresh_dir", lambda _, name: str(tmp_path / name))
    folder = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{folder}/line_records.parquet")
    valid = queries.scan_lines(spark, folder).count()
    rejected = spark.read.parquet(str(tmp_path / "quarantine/utterances"))
    assert valid == scan_lines(records).count() and valid + rejected.count() == records.count()
    assert rejected.where("reason IS NULL").count() == 0


def test_events_without_time_are_numbered_by_id(spark, tmp_path):
    events = spark.range(5000).select(
        F.col("id").alias("event_id"), F.lit(None).cast("timestamp").alias("ts"), F.lit(1).alias("user_id"),
        F.when(F.col("id") == 3000, "purchase").otherwise("view").alias("event_type"), F.lit(300.0).alias("value"))
    events.write.parquet(str(tmp_path / "events.parquet"))
    row = queries.events_pre_trigger_context(spark, str(tmp_path)).head()
    assert row["context_ids"] == " | ".join(str(i) for i in range(2999, 2993, -1))

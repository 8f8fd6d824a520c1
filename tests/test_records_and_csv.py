"""Raw record parsing, quarantine reasons, and the CSV round trip."""

import datetime as dt

from cuewise.operators.ingest import split_by_delivery
from cuewise.sources.csv_sink import read_dataset_csv, write_dataset_csv
from cuewise.sources.records import quarantine, scan_dialogues, scan_lines, scan_speakers
from cuewise.sources.tables import DIALOGUE_COLUMNS

import golden

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def records(spark, values, path="landing/2026-03-01/batch-0/utterances.txt"):
    return spark.createDataFrame([(path, T0, v) for v in values],
                                 "file_path string, arrived_at timestamp, value string")


def test_cleaning_and_both_delimiters(spark):
    recs = records(spark, [
        "﻿L1 +++$+++ u1 +++$+++ m1 +++$+++ ANA +++$+++ Hi @ there\r",
        "L2@u2@m1@BEN@mail ana@example.org now",
        "L3@u1@m1@ANA@",
        "L4@u1@m1@@",
    ])
    got = sorted((r.line_id, r.speaker_name, r.text) for r in scan_lines(recs).collect())
    assert got == [("L1", "ANA", "Hi @ there"), ("L2", "BEN", "mail ana"), ("L3", "ANA", "")]


def test_quarantine_reasons(spark):
    recs = records(spark, ["", "   \t", "L1@u1", "Lx123@u1@m1@A@t", "L9@u1@m1@A@ok"])
    got = sorted((r.value, r.reason) for r in quarantine(recs, "utterances").collect())
    assert got == [("", "blank"), ("   \t", "blank"), ("L1@u1", "too_few_fields"),
                   ("Lx123@u1@m1@A@t", "bad_id")]
    drecs = records(spark, ["u1@u2@m1@['L1']", "u1@u2@m1@L1", "u1@u2@m1"])
    assert sorted(r.reason for r in quarantine(drecs, "dialogues").collect()) == ["bad_list", "too_few_fields"]
    assert scan_dialogues(drecs).count() == 1
    srecs = records(spark, ["u1@ANA@m1@t@f@1", "u2@BEN@m1@t@ m", "x3@C@m1@t@f", "u4@D@m1@t"])
    spk = sorted((r.speaker_id, r.gender, r.credit_pos) for r in scan_speakers(srecs).collect())
    assert spk == [("u1", "f", "1"), ("u2", " m", None)]
    assert sorted(r.reason for r in quarantine(srecs, "speakers").collect()) == ["bad_id", "too_few_fields"]


def test_golden_files_with_long_delimiter(spark):
    long = [line.replace("@", " +++$+++ ", 4) for line in golden.LINES.splitlines()]
    got = {r.line_id: r.text for r in scan_lines(records(spark, long)).collect()}
    assert got["L97"] == "Write to ana@example.org"
    short = {r.line_id: r.text for r in scan_lines(records(spark, golden.LINES.splitlines())).collect()}
    assert short["L97"] == "Write to ana"
    assert {k: v for k, v in got.items() if k != "L97"} == {k: v for k, v in short.items() if k != "L97"}
    dial = [line.replace("@", " +++$+++ ") for line in golden.DIALOGUES.splitlines()]
    assert scan_dialogues(records(spark, dial)).select(*DIALOGUE_COLUMNS).count() == 12


def test_csv_round_trip(spark, tmp_path):
    rows = [
        ("pre_love", "m1-u1-u2", "(7) a, b", "L7,L7", 'says "hi" | '),
        ("neutral", "m1-u3-u4", "", "L8", "  padded  "),
        ("neutral", "m1-u5-u6", "", "L9", "two\nlines"),
        ("neutral", "m1-u7-u8", "", "", ""),
    ]
    df = spark.createDataFrame(rows, "target string, pair_key string, evidence string, context_ids string, context_text string")
    out = str(tmp_path / "dataset")
    write_dataset_csv(df, out)
    files = [p for p in (tmp_path / "dataset").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    text = files[0].read_text(encoding="utf-8")
    assert text.splitlines()[0] == "target,pair_key,evidence,context_ids,context_text"
    assert '"L7,L7"' in text and '""hi""' in text and ',"",' in text
    back = sorted(tuple(r) for r in read_dataset_csv(spark, out).collect())
    assert back == sorted(rows)


def test_csv_parallel_files_round_trip(spark, tmp_path):
    rows = [("neutral", f"m1-u{i}-v{i}", "", f"L{i}", f"line {i}, said") for i in range(40)]
    df = spark.createDataFrame(rows, "target string, pair_key string, evidence string, context_ids string, context_text string")
    out = str(tmp_path / "dataset")
    write_dataset_csv(df.repartition(4), out, single_file=False)
    files = [p for p in (tmp_path / "dataset").iterdir() if p.name.endswith(".csv")]
    assert len(files) > 1
    back = sorted(tuple(r) for r in read_dataset_csv(spark, out).collect())
    assert back == sorted(rows)


def test_only_lines_that_may_be_delivered_are_joined(spark):
    rows = spark.range(20000).selectExpr("concat('L', id) AS line_id", "id").unionByName(
        spark.sql("SELECT CAST(NULL AS STRING) AS line_id, -1L AS id"))
    others, maybe = split_by_delivery(rows, rows.where("id % 10 = 0").select("line_id"))
    found = {row["id"] for row in maybe.collect()}
    assert found >= set(range(0, 20000, 10)) and len(found) < 2100
    assert sorted(row["id"] for row in others.collect()) == sorted({-1, *range(20000)} - found)

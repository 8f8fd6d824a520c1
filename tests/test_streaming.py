"""Streaming jobs on a small landing folder: the final state equals the batch result,
also across a stop and a restart from the checkpoint."""

import datetime as dt

import golden
from cuewise.plans.dataset import build_examples
from cuewise.streaming.lines import current_lines, start_line_ingest, trigger_counts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_files_share_a_batch(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i in range(4):
        spark.createDataFrame([(f"f{i}", dt.datetime(2026, 3, 1), f"L{i}@u1@m1@A@text")],
                              "file_path string, arrived_at timestamp, value string").coalesce(1).write.parquet(f"{landing}/{i}")
    start_line_ingest(spark, f"{landing}/*", state, str(tmp_path / "ckpt")).awaitTermination()
    assert current_lines(spark, state).count() == 4
    assert len(list((tmp_path / "state" / "versions").glob("batch_id=*"))) == 1


def test_line_ingest_keeps_newest_version_and_late_files(spark, tmp_path):
    t = dt.datetime(2026, 3, 1)
    files = [
        ("f1", t, ["L1@u1@m1@A@first", "L2@u2@m1@B@i love you", "bad"]),
        ("f3", t + dt.timedelta(days=3), ["L2@u2@m1@B@no longer"]),
        ("f2", t + dt.timedelta(days=1), ["L1@u1@m1@A@I LOVE YOU", "L1@u1@m1@A@I LOVE YOU"]),
    ]
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, (path, at, values) in enumerate(files):
        df = spark.createDataFrame([(path, at, v) for v in values], "file_path string, arrived_at timestamp, value string")
        df.coalesce(1).write.parquet(f"{landing}/{i}")
        if i in (0, 2):
            start_line_ingest(spark, f"{landing}/*", state, ckpt).awaitTermination()
    cur = {r.line_id: r.text for r in current_lines(spark, state).collect()}
    assert cur == {"L1": "I LOVE YOU", "L2": "no longer"}
    counts = rows(trigger_counts(current_lines(spark, state)))
    assert counts == [("m1", 2, 1)]
    assert spark.read.parquet(f"{state}/quarantine").count() == 1

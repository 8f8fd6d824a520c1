"""The per-pair change report of a refresh, against a plain Python diff."""

import os
import random

from cuewise.plans.dataset import EXAMPLE_COLUMNS, build_examples
from cuewise.plans.deliveries import (
    CHANGE_COLUMNS, compare_examples, example_changes_after_refresh, merge_delivery,
)
from cuewise.sources.tables import Corpus, Deliveries

EXAMPLE_SCHEMA = ("pair_key string, label boolean, evidence string, context_ids string, "
                  "context_text string, context_len bigint")


def python_changes(before, after):
    """The report computed by hand from two lists of example rows."""
    b = {r["pair_key"]: r for r in before}
    a = {r["pair_key"]: r for r in after}
    out = {}
    for key in set(b) | set(a):
        x, y = b.get(key), a.get(key)
        if x is None:
            change = "new"
        elif y is None:
            change = "removed"
        elif x["label"] != y["label"]:
            change = "relabelled"
        elif (x["context_ids"], x["context_text"]) != (y["context_ids"], y["context_text"]):
            change = "context_changed"
        elif x["evidence"] != y["evidence"]:
            change = "evidence_changed"
        else:
            continue
        out[key] = change
    return out


def test_compare_examples_cases(spark):
    # Made-up examples for the test: one pair per kind of change, plus unchanged ones.
    before = [
        ("m1-a-b", True, "(3) i love you", "L2 | L1", "x | y", 2),
        ("m1-c-d", False, "", "L9", "same", 1),
        ("m1-e-f", False, "", "L5", "old text", 1),
        ("m1-g-h", True, "(8) I love you", "L7", "z", 1),
        ("m1-i-j", False, None, "L4", None, 1),
        ("m2-k-l", False, "", "L11", "gone", 1),
    ]
    after = [
        ("m1-a-b", False, "", "L2 | L1", "x | y", 2),
        ("m1-c-d", False, "", "L9", "same", 1),
        ("m1-e-f", False, "", "L5", "new text", 1),
        ("m1-g-h", True, "(8) i LOVE you", "L7", "z", 1),
        ("m1-i-j", False, None, "L4", None, 1),
        ("m3-m-n", True, "(1) i love you", "", "", 0),
    ]
    b = spark.createDataFrame(before, EXAMPLE_SCHEMA)
    a = spark.createDataFrame(after, EXAMPLE_SCHEMA)
    got = compare_examples(b, a)
    assert got.columns == CHANGE_COLUMNS
    rows = {r.pair_key: r for r in got.collect()}
    assert {k: r.change for k, r in rows.items()} == {
        "m1-a-b": "relabelled", "m1-e-f": "context_changed", "m1-g-h": "evidence_changed",
        "m2-k-l": "removed", "m3-m-n": "new",
    }
    assert rows["m2-k-l"].label_after is None and rows["m2-k-l"].context_ids_before == "L11"
    assert rows["m3-m-n"].label_before is None and rows["m3-m-n"].label_after is True


def test_changes_after_refresh_match_python_diff(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    corpus = Corpus.from_folder(spark, folder)
    deliveries = Deliveries.from_folder(spark, folder)
    got = {r.pair_key: r.change for r in example_changes_after_refresh(
        spark, corpus, deliveries, str(tmp_path / "merged")).collect()}
    merged = merge_delivery(spark, corpus, deliveries, str(tmp_path / "merged_again"))
    before = [r.asDict() for r in build_examples(corpus).select(*EXAMPLE_COLUMNS).collect()]
    after = [r.asDict() for r in build_examples(merged).select(*EXAMPLE_COLUMNS).collect()]
    assert got == python_changes(before, after)
    assert {"new", "removed", "relabelled", "context_changed"} <= set(got.values())


def test_compare_examples_random_sets(spark):
    # Made-up example sets for the test, drawn from a few values so that pairs collide.
    rnd = random.Random(11)
    fields = {"label": [True, False], "evidence": ["", "(1) i love you", None],
              "context_ids": ["L1", "L2 | L1", None], "context_text": ["a", "a | b", None]}
    for _ in range(4):
        sets = []
        for _ in range(2):
            keys = rnd.sample([f"m1-u{i}-v{i}" for i in range(12)], rnd.randint(0, 12))
            sets.append([(k, *[rnd.choice(v) for v in fields.values()], 1) for k in keys])
        before, after = (spark.createDataFrame(rows, EXAMPLE_SCHEMA) for rows in sets)
        got = {r.pair_key: r.change for r in compare_examples(before, after).collect()}
        as_dicts = [[dict(zip(["pair_key", *fields, "context_len"], row)) for row in rows] for rows in sets]
        assert got == python_changes(*as_dicts)
        assert compare_examples(before, before).count() == 0

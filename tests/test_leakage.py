"""Context lines shared between pairs' examples, against a plain Python count."""

import os
import random

from cuewise.operators.leakage import SHARING_COLUMNS, context_line_sharing
from cuewise.operators.sampling import train_validation_split
from cuewise.plans.dataset import build_examples
from cuewise.sources.tables import Corpus


def python_sharing(rows):
    """(pair_key, split, context_ids) rows -> expected report, by hand."""
    ids = {}
    for key, split, ctx in rows:
        units = (ctx or "").split(" | ")
        ids[key] = (split, {i for u in units for i in u.split(",") if i})
    users = {}
    for key, (split, s) in ids.items():
        for i in s:
            users.setdefault(i, []).append(split)
    out = {}
    for key, (split, s) in ids.items():
        shared = [i for i in s if len(users[i]) >= 2]
        cross = [i for i in s if len(set(users[i])) == 2]
        if shared:
            out[key] = (split, len(s), len(shared), len(cross))
    return out


def test_sharing_by_hand(spark):
    # Made-up contexts for the test: merged units, repeated ids, empty and null contexts.
    rows = [
        ("p1", "train", "L3,L4 | L1,L2"),
        ("p2", "validation", "L4 | L9"),
        ("p3", "train", "L9,L9 | L10"),
        ("p4", "train", ""),
        ("p5", "validation", None),
        ("p6", "validation", "L20 | L20"),
        ("p7", "train", "L10"),
    ]
    df = spark.createDataFrame(rows, "pair_key string, split string, context_ids string")
    got = context_line_sharing(df)
    assert got.columns == SHARING_COLUMNS
    assert {r.pair_key: (r.split, r.n_context_lines, r.n_shared_lines, r.n_cross_split_lines)
            for r in got.collect()} == python_sharing(rows)
    assert python_sharing(rows) == {
        "p1": ("train", 4, 1, 1), "p2": ("validation", 2, 2, 2),
        "p3": ("train", 2, 2, 1), "p7": ("train", 1, 1, 0),
    }


def test_sharing_on_dialogue_units(spark, data_dir):
    corpus = Corpus.from_folder(spark, os.path.join(data_dir, "odd"))
    ex = train_validation_split(build_examples(corpus, unit="dialogue", lookback=4))
    rows = [(r.pair_key, r.split, r.context_ids) for r in ex.select("pair_key", "split", "context_ids").collect()]
    got = {r.pair_key: (r.split, r.n_context_lines, r.n_shared_lines, r.n_cross_split_lines)
           for r in context_line_sharing(ex).collect()}
    assert got == python_sharing(rows)
    assert got and any(v[3] > 0 for v in got.values())


def test_sharing_random_contexts(spark):
    # Made-up contexts for the test, drawn from a few ids so that lines are shared often.
    rnd = random.Random(5)
    ids = [f"L{i}" for i in range(8)] + ["X1"]
    for _ in range(4):
        rows = []
        for p in range(rnd.randint(1, 10)):
            units = [",".join(rnd.sample(ids, rnd.randint(1, 2))) for _ in range(rnd.randint(0, 3))]
            ctx = None if rnd.random() < 0.1 else " | ".join(units)
            rows.append((f"p{p}", rnd.choice(["train", "validation"]), ctx))
        df = spark.createDataFrame(rows, "pair_key string, split string, context_ids string")
        got = {r.pair_key: (r.split, r.n_context_lines, r.n_shared_lines, r.n_cross_split_lines)
               for r in context_line_sharing(df).collect()}
        assert got == python_sharing(rows)

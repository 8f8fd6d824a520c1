"""Sequence operators: chunked numbering equals whole-group numbering, and example properties."""

import pytest
from pyspark.sql import functions as F

from cuewise.functions import uniform_draw
from cuewise.operators.sequences import ordinal_spec, pair_examples, positions, summaries


def turns(spark, n_pairs=6, lines=40, seed=7):
    import random
    rnd = random.Random(seed)
    data = []
    for p in range(n_pairs):
        nos = sorted(rnd.sample(range(1, 400), lines - p * 5))
        for no in nos:
            trig = rnd.random() < 0.04 * (p % 3)
            data.append((f"m1-u{p}-v{p}", f"L{no}", no, f"text {no}", trig))
    # a pair whose first line is a trigger, and a one-line pair
    data += [("m1-a-b", "L1", 1, "x", True), ("m1-a-b", "L2", 2, "y", False), ("m1-c-d", "L5", 5, "z", False)]
    # rows with equal ordinals are alike (repeated speakers)
    data += [("m1-e-f", "L3", 3, "w", False)] * 2 + [("m1-e-f", "L4", 4, "k", True)]
    return spark.createDataFrame(data, "pair_key string, line_ids string, line_no bigint, text string, is_trigger boolean")


def brute_force(rows, lookback=5, seed=42, spark=None):
    """Whole-group reference: sort each pair in Python and cut the context by hand."""
    import hashlib
    groups = {}
    for r in rows:
        groups.setdefault(r.pair_key, []).append(r)
    out = {}
    for key, g in groups.items():
        g = sorted(g, key=lambda r: r.line_no)
        first = next((i + 1 for i, r in enumerate(g) if r.is_trigger), None)
        if first == 1:
            continue
        if first is not None:
            anchor = first - 1
        else:
            u = int(hashlib.md5(f"anchor:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32
            anchor = int(u * len(g)) + 1
        ctx = [g[p - 1] for p in range(max(1, anchor - lookback), anchor + 1)][::-1]
        ev = f"({g[first - 1].line_no}) {g[first - 1].text}" if first else ""
        out[key] = (first is not None, ev, " | ".join(r.line_ids for r in ctx),
                    " | ".join(r.text for r in ctx), len(ctx))
    return out


@pytest.mark.parametrize("span", [1, 2, 7, 1 << 14])
def test_examples_match_whole_group_reference(spark, span):
    df = turns(spark)
    spec_rows = df.collect()
    import cuewise.operators.sequences as seq
    spec = seq.ordinal_spec(span=span)
    got = seq.sequence_examples(df, spec, unit_id=F.col("line_ids"), unit_text=F.col("text"),
                                evidence=F.format_string("(%d) %s", F.col("line_no"), F.col("text")))
    got = {r.pair_key: (r.label, r.evidence, r.context_ids, r.context_text, r.context_len) for r in got.collect()}
    assert got == brute_force(spec_rows)


@pytest.mark.parametrize("span", [1, 3, 1 << 14])
def test_positions_and_summaries_are_chunk_independent(spark, span):
    df = turns(spark)
    pos = positions(df, ordinal_spec(span=span))
    ref = {}
    for r in df.collect():
        ref.setdefault(r.pair_key, []).append(r.line_no)
    got = {}
    for r in pos.collect():
        got.setdefault(r.pair_key, []).append((r.pos, r.line_no))
    for k, nos in ref.items():
        assert [no for _, no in sorted(got[k])] == sorted(nos)
        assert sorted(p for p, _ in got[k]) == list(range(1, len(nos) + 1))
    s = {r.pair_key: (r.n_lines, r.first_pos) for r in summaries(df, ordinal_spec(span=span)).collect()}
    assert s["m1-a-b"] == (2, 1) and s["m1-c-d"] == (1, None) and s["m1-e-f"] == (3, 3)


def test_example_properties(spark):
    df = turns(spark, n_pairs=12, lines=60)
    ex = pair_examples(df, lookback=5)
    by_pair = ex.groupBy("pair_key").count().where("count > 1").count()
    assert by_pair == 0
    lens = [r.context_len for r in ex.collect()]
    assert all(1 <= n <= 6 for n in lens)
    trig = {(r.pair_key, r.line_ids) for r in df.where("is_trigger").collect()}
    for r in ex.where("label").collect():
        assert not {(r.pair_key, i) for i in r.context_ids.split(" | ")} & trig


def test_draws_are_uniform_and_repeatable(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    u = keys.select(uniform_draw("anchor", "k").alias("u"))
    stats = u.agg(F.avg("u").alias("m"), F.min("u").alias("lo"), F.max("u").alias("hi"),
                  F.count_if(F.col("u") < 0.25).alias("q1")).first()
    assert abs(stats.m - 0.5) < 0.01 and stats.lo >= 0 and stats.hi < 1
    assert abs(stats.q1 / 20000 - 0.25) < 0.015
    again = keys.repartition(7).select(uniform_draw("anchor", "k").alias("u")).agg(F.sum("u")).first()[0]
    assert abs(again - u.agg(F.sum("u")).first()[0]) < 1e-9


def test_plan_has_no_python_and_chunked_window(spark):
    df = turns(spark)
    plan = pair_examples(df)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "_chunk" in plan

"""Dialogue overlap groups against a union-find, and the approximate summaries' bounds."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from cuewise.functions import line_ordinal
from cuewise.operators.overlaps import overlapping_dialogue_groups
from cuewise.operators.summaries import frequent_words, line_length_quantiles, word_counts
from cuewise.sources.tables import read_table


def union_find_groups(rows):
    """Connected components of dialogue rows linked by shared non-empty ids, by hand."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    nodes = set()
    for r in rows:
        if r.line_ids_raw is None:
            continue
        node = ("d", r.speaker1_id, r.speaker2_id, r.movie_id, r.line_ids_raw)
        nodes.add(node)
        for i in r.line_ids_raw.translate({ord(c): None for c in "[]' "}).split(","):
            if i:
                nodes.add(("i", i))
                union(node, ("i", i))
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return comps


def _ordinal(i):
    if not i.startswith("L"):
        return 0
    d = i[1:]
    return int(d) if d.isdigit() and d.isascii() else (1 << 63) - 1


def test_overlap_groups_match_union_find(spark):
    rows = [
        ("u1", "u2", "m1", "['L1', 'L2']"), ("u3", "u4", "m1", "['L2', 'L3']"),
        ("u5", "u6", "m1", "['L3']"), ("u7", "u8", "m1", "['L9']"), ("u9", "u1", "m1", "[]"),
        ("u2", "u1", "m1", "['L20','L21']"), ("u2", "u1", "m1", "['L21']"), ("u1", "u2", "m1", "['L1', 'L2']"),
        ("u1", "u2", "m1", None),
    ]
    d = spark.createDataFrame(rows, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    got = {(r.speaker1_id, r.speaker2_id, r.line_ids_raw): (r.group_line_id, r.group_size)
           for r in overlapping_dialogue_groups(spark, d).collect()}
    assert got == {
        ("u1", "u2", "['L1', 'L2']"): ("L1", 3), ("u3", "u4", "['L2', 'L3']"): ("L1", 3),
        ("u5", "u6", "['L3']"): ("L1", 3),
        ("u2", "u1", "['L20','L21']"): ("L20", 2), ("u2", "u1", "['L21']"): ("L20", 2),
    }


def test_overlap_groups_long_chain(spark):
    # Made-up chain of 70 scenes, each sharing one id with the next, plus a branch and a
    # scene that shares nothing; the smallest id sits at the far end of the chain.
    n = 70
    rows = [("a", "b", "m1", f"['L{1000 - i}', 'L{999 - i}']") for i in range(n)]
    rows += [("c", "d", "m1", "['L990', 'X7']"), ("e", "f", "m2", "['L5']")]
    d = spark.createDataFrame(rows, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
    got = {r.line_ids_raw: (r.group_line_id, r.group_size)
           for r in overlapping_dialogue_groups(spark, d).collect()}
    expected = {raw: ("X7", n + 1) for _, _, _, raw in rows[:-1]}
    assert got == expected


def test_overlap_groups_on_corpus(spark, data_dir):
    d = read_table(spark, os.path.join(data_dir, "odd"), "dialogues")
    comps = union_find_groups(d.collect())
    expected = {}
    for members in comps.values():
        dialogues = [m for m in members if m[0] == "d"]
        ids = [m[1] for m in members if m[0] == "i"]
        if len(dialogues) < 2:
            continue
        smallest = min(ids, key=lambda i: (_ordinal(i), i))
        for m in dialogues:
            expected[m[1:]] = (smallest, len(dialogues))
    got = {(r.speaker1_id, r.speaker2_id, r.movie_id, r.line_ids_raw): (r.group_line_id, r.group_size)
           for r in overlapping_dialogue_groups(spark, d).collect()}
    assert got == expected
    assert expected


def test_length_quantiles_within_rank_bounds(spark, data_dir):
    u = read_table(spark, os.path.join(data_dir, "sf0.01"), "utterances")
    got = {r.movie_id: r for r in line_length_quantiles(u).collect()}
    lengths = {}
    for r in u.select("movie_id", F.coalesce(F.length("text"), F.lit(0)).alias("n")).collect():
        lengths.setdefault(r.movie_id, []).append(r.n)
    for movie, ls in lengths.items():
        arr = np.sort(np.array(ls))
        n = len(arr)
        row = got[movie]
        assert row.n_lines == n and row.max_len == arr.max()
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo = np.searchsorted(arr, v, side="left")
            hi = np.searchsorted(arr, v, side="right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_words_threshold(spark, data_dir):
    u = read_table(spark, os.path.join(data_dir, "sf0.01"), "utterances")
    counts = {r.term: r.n for r in word_counts(u).collect()}
    total = sum(counts.values())
    got = {r.term: r.n_est for r in frequent_words(u).collect()}
    assert all(counts[t] >= 0.0005 * total and abs(counts[t] - n) <= 0.0001 * total for t, n in got.items())
    assert {t for t, n in counts.items() if n >= 0.001 * total} <= set(got)


def test_overlap_groups_random_against_union_find(spark):
    # Made-up dialogues for the test: few ids, so chains, stars and repeated rows are common.
    rnd = random.Random(9)
    pool = [f"L{i}" for i in range(30)] + ["X1", "Lx"]
    for _ in range(3):
        rows = []
        for j in range(rnd.randint(5, 25)):
            ids = rnd.sample(pool, rnd.randint(0, 3))
            raw = None if rnd.random() < 0.05 else "[" + ", ".join(f"'{i}'" for i in ids) + "]"
            rows.append((f"u{j % 4}", f"v{j % 3}", "m1", raw))
        rows += rnd.sample(rows, 2)
        d = spark.createDataFrame(rows, "speaker1_id string, speaker2_id string, movie_id string, line_ids_raw string")
        expected = {}
        for members in union_find_groups(d.collect()).values():
            dialogues = [m for m in members if m[0] == "d"]
            if len(dialogues) >= 2:
                smallest = min((m[1] for m in members if m[0] == "i"), key=lambda i: (_ordinal(i), i))
                for m in dialogues:
                    expected[m[1:]] = (smallest, len(dialogues))
        got = {(r.speaker1_id, r.speaker2_id, r.movie_id, r.line_ids_raw): (r.group_line_id, r.group_size)
               for r in overlapping_dialogue_groups(spark, d).collect()}
        assert got == expected

"""Merkle proofs against a plain tree over lists."""

import hashlib

from pyspark.sql import functions as F

from cuewise.llm.merkle import folded, leaf_digest, merkle_proofs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        first = i // 8 * 8
        found.append(("".join(level[first:i]), "".join(level[i + 1 : first + 8])))
        i //= 8
    return found


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 1, "a": 8, "b": 9, "c": 65, "é": 600}  # one leaf, full runs, one more than that, and two blocks
    rows = [(group, i * 7 if i else None, f"{group}{i}") for group, size in sizes.items() for i in range(size)]
    rows += [("a", 7, "a1")] * 2  # repeated rows
    df = spark.createDataFrame(rows, "lang string, id long, path string").withColumn("leaf", leaf_digest("lang", "id", "path"))
    expected, trees = [], {}
    for group in sizes:
        own = [(i, sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row]))
               for row in rows if row[0] == group for i in [-1 if row[1] is None else row[1]]]
        trees[group] = tree([leaf for _, leaf in sorted(own)])
    top = tree([levels[-1][0] for levels in trees.values()])
    for place, (group, levels) in enumerate(trees.items()):
        for i, leaf in enumerate(levels[0]):
            expected.append((group or "", leaf, levels[-1][0], top[-1][0], siblings(levels, i) + siblings(top, place)))
    found = merkle_proofs(df, "lang", "id").withColumn("folded", folded(F.col("leaf"), F.col("path"))).collect()
    assert all(row["folded"] == row["root"] for row in found)
    assert sorted((row["lang"] or "", row["leaf"], row["subroot"], row["root"], [tuple(step) for step in row["path"]])
                  for row in found) == sorted(expected)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = spark.range(20).select("id", F.lit("x").alias("lang"), leaf_digest("id").alias("leaf"))
    found = merkle_proofs(df, "lang", "id").withColumn("other", folded(leaf_digest(F.lit("z")), F.col("path")))
    assert found.where(F.col("other") == F.col("root")).count() == 0


def test_manifest_of_nothing(spark):
    df = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle_proofs(df, "lang", "id").count() == 0

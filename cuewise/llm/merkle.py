"""Merkle manifest of a data set: one digest for all rows, and a proof for each row.

Rows are leaves of one tree per group, in a given order. Every eight consecutive nodes become one, until a
single node, the group's subroot, is left. The subroots form the top tree in the same way.

A node's place is its rank, written in base eight. Ranks are cut into blocks of 512. Within a block the
digits are grouped away one after another, so each parent holds its children as nested structs, and one
shuffle by block serves all three levels. A block's own digest is a leaf of the next, 512 times smaller
tree. On the way back, each block gets the path above it once, and a transform over its nested structs
with one explode gives all of its rows their proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuewise.llm.common import stored

WIDTH, DIGITS = 8, 3
BLOCK = WIDTH**DIGITS


def digest(*parts: Column) -> Column:
    """The lowercase hexadecimal SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of some values: each as its UTF-8 byte count, a colon and the value, or ``-`` if it is null."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to when it is combined with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their ``rank`` in their group, from 0, and the group's ``size``.

    Sorted partitions count their own rows. Only those counts, a few per partition, are summed up in order.
    """
    sort = ["group", *order]
    placed = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    counts = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(group).alias("size"))
    return placed.join(starts, ["group", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes: its digest and the nodes below it as nested structs.

    Takes group, size (of the whole level), rank, digest and item. A level with a single node is the end of
    its group's tree, so its digest is passed on as it is.
    """
    digits = [f"digit{depth}" for depth in range(DIGITS)]
    rows = nodes.select(
        "group", "size", F.floor(F.col("rank") / BLOCK).alias("block"), "digest", "item",
        *[F.pmod(F.floor(F.col("rank") / WIDTH**depth), F.lit(WIDTH)).cast("int").alias(name) for depth, name in enumerate(digits)])
    rows = rows.repartition("group", "block")
    for depth, digit in enumerate(digits):
        joined = F.array_join("item.digest", "")
        rows = rows.groupBy("group", "size", "block", *digits[depth + 1 :]).agg(
            F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "item"))).alias("item")).withColumn(
            "digest", F.when(F.col("size") > WIDTH**depth, F.sha2(joined, 256)).otherwise(joined))
    return rows


def _unrolled(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks that have the ``path`` above them, each with its whole path."""

    def nodes(children: Column, depth: int, path: Column) -> Column:
        digests = children["digest"]

        def below(child: Column, i: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, 1, i), "").alias("left"),
                            F.array_join(F.slice(digests, i + 2, WIDTH), "").alias("right"))
            whole = F.when(F.col("size") > WIDTH**depth, F.concat(F.array(step), path)).otherwise(path)
            if depth:
                return nodes(child["item"], depth - 1, whole)
            return F.array(F.struct(child["digit"].alias("digit"), child["digest"].alias("digest"), child["item"].alias("item"),
                                    whole.alias("path")))

        return F.flatten(F.transform(children, below))

    return blocks.select("group", "block", "root", "subroot", F.posexplode(nodes(F.col("item"), DIGITS - 1, F.col("path"))).alias("i", "node")).select(
        "group", (F.col("block") * BLOCK + F.col("i")).alias("rank"), "root", "subroot", "node.digest", "node.item", "node.path")


def _proved(leaves: DataFrame, order: list[str], top: bool) -> DataFrame:
    nodes = _ranked(leaves, order)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while True:
        blocks = stored(_rolled_up(nodes), "merkle-blocks")
        levels.append(blocks)
        if largest <= BLOCK:
            break
        largest = -(-largest // BLOCK)
        nodes = blocks.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "digest",
                              F.lit(None).cast("boolean").alias("item"))
    groups = levels[-1].select("group", "digest")
    if top:
        above = groups.select("group", F.lit(0).cast("long").alias("block"), F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"),
                              F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    else:
        subroots = groups.select(F.struct(F.lit(True)).alias("group"), "digest", F.struct("group").alias("item"), F.col("group").alias("place"))
        above = stored(_proved(subroots, ["place"], True), "merkle-top").select(
            F.col("item.group").alias("group"), F.lit(0).cast("long").alias("block"), "root", F.col("digest").alias("subroot"), "path")
    for blocks in reversed(levels):
        nodes = _unrolled(blocks.drop("digest").join(above, ["group", "block"]))
        above = nodes.select("group", F.col("rank").alias("block"), "root", "subroot", "path")
    return nodes


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All rows and columns, with ``subroot``, ``root`` and ``path``, the siblings from the leaf up to the root.

    ``leaf`` holds each row's digest. Groups are ordered by value, with null first, and rows of a group by
    ``order``, with null first, and then by their leaf, so repeated rows are leaves of their own and the root
    does not depend on how the rows are stored. Each entry of ``path`` holds the digests to the ``left`` and
    to the ``right`` in one run of nodes; both are empty for a node that stands alone in its run. An empty
    table gives an empty result. Columns named subroot, root or path are replaced.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "path")]
    leaves = rows.select(F.struct(F.col(group).alias("value")).alias("group"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                         F.struct(*kept).alias("item"))
    return _proved(stored(leaves, "merkle-leaves"), ["place", "digest"], False).select("item.*", "subroot", "root", "path")

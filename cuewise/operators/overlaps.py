"""Groups of dialogues chained together by shared line ids (connected components).

Nodes are distinct dialogue rows, linked when they list a common non-empty id. Only ids
listed by two or more distinct dialogues can link anything, so the graph is first cut down
to those shared ids and the dialogues touching them; every other dialogue is alone in its
group and never reported. On that subgraph components are found by min-label propagation
with pointer jumping: every shared id starts with itself as label, ordered by (ordinal, id);
each round a dialogue takes the smallest label of its ids, each id the smallest label of
its dialogues, and then the label of its label. Jumping roughly halves the distance a label
still has to travel, so a long chain of overlapping scenes needs about log2(length) rounds
instead of one round per link. Every round is aggregations that combine map-side, and its
labels are checkpointed to the session's checkpoint folder to cut lineage.

The reported label of a group is the smallest of all ids its dialogues list, shared or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuewise.functions import line_ordinal
from cuewise.operators.quality import listed_ids_per_row
from cuewise.sources.storage import ensure_checkpoint_dir

DIALOGUE_KEY = ["speaker1_id", "speaker2_id", "movie_id", "line_ids_raw"]


def _label(line_id: str = "line_id") -> F.Column:
    """Sort key of a line id; ids without a valid ordinal come last."""
    return F.struct(F.coalesce(line_ordinal(line_id), F.lit((1 << 63) - 1)).alias("no"), F.col(line_id).alias("id"))


def _propagate(edges: DataFrame) -> DataFrame:
    """(did, label): the smallest shared-id label of each dialogue's component.

    ``edges`` holds (did, line_id) for shared ids only and is already checkpointed.
    """
    labels = edges.select("line_id").distinct().withColumn("label", _label())
    while True:
        dia = edges.join(labels, "line_id").groupBy("did").agg(F.min("label").alias("label"))
        hop = (edges.join(dia, "did").groupBy("line_id").agg(F.min("label").alias("label")))
        via = hop.select(F.col("line_id").alias("_via"), F.col("label").alias("_via_label"))
        jumped = (hop.join(via, hop["label.id"] == via["_via"], "left")
                  .select("line_id", F.least("label", F.coalesce("_via_label", "label")).alias("label"))
                  ).checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "line_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return edges.join(labels, "line_id").groupBy("did").agg(F.min("label").alias("label"))


def overlapping_dialogue_groups(spark: SparkSession, dialogues: DataFrame) -> DataFrame:
    """One row per dialogue in a group of two or more: its columns, the group's smallest
    line id (by ordinal, then id) and the group's size."""
    ensure_checkpoint_dir(spark)
    all_edges = listed_ids_per_row(dialogues.where(F.col("line_ids_raw").isNotNull()),
                                   distinct_rows=True).select(*DIALOGUE_KEY, "line_id")
    shared = (all_edges.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_dialogues"))
              .where(F.col("n_dialogues") >= 2).select("line_id"))
    # Dialogues touching a shared id get a compact numeric id, fixed by the checkpoint.
    members = (all_edges.join(shared, "line_id", "left_semi").select(*DIALOGUE_KEY).distinct()
               .withColumn("did", F.monotonically_increasing_id())).checkpoint(eager=True)
    edges = all_edges.join(members, DIALOGUE_KEY).select("did", "line_id").checkpoint(eager=True)
    component = _propagate(edges.join(shared, "line_id", "left_semi"))
    sizes = component.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    smallest = (edges.withColumn("id_label", _label()).join(component, "did")
                .groupBy("label").agg(F.min("id_label").alias("group_label")))
    groups = sizes.where(F.col("group_size") >= 2).join(smallest, "label")
    out = members.join(component, "did").join(groups, "label")
    return out.select(*DIALOGUE_KEY, F.col("group_label.id").alias("group_line_id"), "group_size")

"""Connected components of a link table, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.llm.common import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (columns a, b): the smallest id that links reach from it.

    Each round an id takes the smallest label next to it and then that label's own label, so long chains
    shrink by about half a round. Rounds are stored, and end when no label changes.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("id"), F.least("a", "near").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        own = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("label").alias("far"))
        moved = stored(own.join(further, "label").select("id", "old", F.least("label", "far").alias("label")), "labels")
        labels = moved.drop("old")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels

"""Training-set checks: context lines that more than one pair's example uses.

With whole dialogues as units, a line listed by two dialogues of different pairs lands in
both pairs' contexts; if one pair is in training and the other in validation, the model is
validated on text it was trained on. The check counts, per example, its distinct context
line ids, those that another pair's example also uses, and those used on both sides of the
split. It is aggregations only: per line the number of pairs and the splits seen (combined
map-side, so a line used by very many pairs is no problem), then a join back on the line id
and a count per pair. No pair of examples is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuewise.operators.sequences import CONTEXT_SEPARATOR

SHARING_COLUMNS = ["pair_key", "split", "n_context_lines", "n_shared_lines", "n_cross_split_lines"]


def context_line_ids(examples: DataFrame, key: str = "pair_key", split: str = "split") -> DataFrame:
    """(key, split, line_id): each distinct non-empty line id of each example's context.

    Context units are separated by ' | ' and a unit holds one or more ids joined by ','.
    """
    # split() takes a regular expression; \Q...\E matches the separator literally.
    literal = "\\Q" + CONTEXT_SEPARATOR + "\\E"
    units = F.split(F.coalesce(F.col("context_ids"), F.lit("")), F.lit(literal), -1)
    ids = F.flatten(F.transform(units, lambda u: F.split(u, F.lit(","), -1)))
    ids = F.array_distinct(F.filter(ids, lambda x: x != ""))
    return examples.select(key, split, F.explode(ids).alias("line_id"))


def context_line_sharing(examples: DataFrame, key: str = "pair_key", split: str = "split") -> DataFrame:
    """Per example with at least one context line that another pair's example uses:
    n_context_lines, n_shared_lines and n_cross_split_lines (shared lines that examples
    on both sides of the split use). ``examples`` holds one row per pair."""
    rows = context_line_ids(examples, key, split)
    per_line = rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_n_pairs"),
        (F.min(split) != F.max(split)).alias("_cross"),
    )
    joined = rows.join(per_line, "line_id", "inner")
    out = joined.groupBy(key, split).agg(
        F.count(F.lit(1)).cast("long").alias("n_context_lines"),
        F.count_if(F.col("_n_pairs") >= 2).cast("long").alias("n_shared_lines"),
        F.count_if(F.col("_cross")).cast("long").alias("n_cross_split_lines"),
    )
    return out.where(F.col("n_shared_lines") > 0).select(
        F.col(key).alias("pair_key"), F.col(split).alias("split"),
        "n_context_lines", "n_shared_lines", "n_cross_split_lines")

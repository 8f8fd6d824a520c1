"""Per-group sequence logic: order, first trigger, anchors, context windows.

A *group* (a speaker pair, a user) is a sequence of rows in a fixed order. The operators
number each group's rows (``pos`` from 1), find the first trigger row, pick an anchor (the
row before the first trigger, or a repeatable uniform draw when there is none), keep the
anchor and up to ``lookback`` earlier rows, and collapse them newest first.

Scale design. A single group may hold a large share of all rows (one hot pair), so nothing
here partitions by the group alone over its full rows. Rows are first cut into *chunks*
along the order (``floor(line_no / span)`` for ordinals), and the window that numbers rows
runs over ``(group, chunk)``, whose size is bounded by the chunk span. A much smaller table
of per-chunk counts then gives every chunk its offset within the group (a running sum over
chunk rows), the group's length and its first trigger. Only the few chunks that hold an
anchor's context or the first trigger are joined back and numbered, so the sort of full rows
covers only those chunks, and the final per-group collapse sees at most ``lookback + 2`` rows
per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuewise.functions import uniform_draw

DEFAULT_LOOKBACK = 5
DEFAULT_SEED = 42
DEFAULT_CHUNK_SPAN = 1 << 14
CONTEXT_SEPARATOR = " | "


@dataclass(frozen=True)
class SequenceSpec:
    """How rows form ordered groups.

    key:     grouping columns (non-null).
    order:   sort expressions; rows equal in all of them must be interchangeable.
    chunk:   non-null long expression, non-decreasing along ``order``; rows with equal
             order values must share a chunk. Bounds the size of a numbering window.
    trigger: boolean expression marking trigger rows.
    """

    key: list[str]
    order: list[Column]
    chunk: Column
    trigger: Column
    key_text: Column | None = field(default=None)

    def draw_key(self) -> Column:
        if self.key_text is not None:
            return self.key_text
        if len(self.key) == 1:
            return F.col(self.key[0]).cast("string")
        return F.concat_ws("-", *[F.col(k).cast("string") for k in self.key])


def ordinal_spec(key: str = "pair_key", order_col: str = "line_no", trigger: str = "is_trigger",
                 tiebreak: list[str] | None = None,
                 span: int = DEFAULT_CHUNK_SPAN) -> SequenceSpec:
    """Groups ordered by a numeric ordinal column, chunked by ``span`` ordinals."""
    order = [F.col(order_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in (tiebreak or [])]
    chunk = F.coalesce(F.floor(F.col(order_col) / F.lit(span)), F.lit(-(1 << 62))).cast("long")
    return SequenceSpec(key=[key], order=order, chunk=chunk, trigger=F.col(trigger))


def _local_numbering(rows: DataFrame, spec: SequenceSpec) -> DataFrame:
    w = Window.partitionBy(*spec.key, "_chunk").orderBy(*spec.order)
    return (rows.withColumn("_chunk", spec.chunk)
            .withColumn("_trig", F.coalesce(spec.trigger, F.lit(False)))
            .withColumn("_lpos", F.row_number().over(w).cast("long")))


def _chunk_table(local: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Per (group, chunk): size, offset in the group, and group-wide length and first trigger."""
    chunks = local.groupBy(*spec.key, "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.min(F.when(F.col("_trig"), F.col("_lpos"))).alias("_cfirst"),
        F.count_if(F.col("_trig")).alias("_ctrig"),
    )
    ordered = Window.partitionBy(*spec.key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*spec.key)
    return (chunks
            .withColumn("_offset", F.coalesce(F.sum("_cn").over(ordered), F.lit(0)).cast("long"))
            .withColumn("n_lines", F.sum("_cn").over(whole).cast("long"))
            .withColumn("first_pos", F.min(F.col("_offset") + F.col("_cfirst")).over(whole).cast("long"))
            .withColumn("n_triggers", F.sum("_ctrig").over(whole).cast("long")))


def positions(rows: DataFrame, spec: SequenceSpec, also: tuple[str, ...] = ()) -> DataFrame:
    """Every row with ``pos``, its 1-based place in its group's order.

    ``also`` names what to add about the whole group: n_lines, first_pos or n_triggers.
    """
    chunks = _chunk_table(_local_numbering(rows, spec), spec).select(*spec.key, "_chunk", "_offset", *also)
    out = _number_after_join(rows, chunks, spec)
    return out.withColumn("pos", F.col("_offset") + F.col("_lpos")).drop(
        "_chunk", "_trig", "_lpos", "_offset")


def _number_after_join(rows: DataFrame, chunks: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Join rows to the chunks they belong to, then number them within their chunk.

    The join keeps whole chunks, so the numbering equals the one over all rows; the window
    runs on the join's (group, chunk) partitioning and sorts only the chunks kept.
    """
    tagged = (rows.withColumn("_chunk", spec.chunk)
              .withColumn("_trig", F.coalesce(spec.trigger, F.lit(False))))
    joined = tagged.join(chunks, [*spec.key, "_chunk"], "inner")
    w = Window.partitionBy(*spec.key, "_chunk").orderBy(*spec.order)
    return joined.withColumn("_lpos", F.row_number().over(w).cast("long"))


def summaries(rows: DataFrame, spec: SequenceSpec) -> DataFrame:
    """One row per group: n_lines, first_pos (null without trigger) and n_triggers."""
    chunks = _chunk_table(_local_numbering(rows, spec), spec)
    return chunks.where(F.col("_offset") == 0).select(*spec.key, "n_lines", "first_pos", "n_triggers")


def _anchor_expr(spec: SequenceSpec, seed: int) -> Column:
    draw = F.floor(uniform_draw("anchor", spec.draw_key(), seed) * F.col("n_lines")) + 1
    return F.when(F.col("first_pos").isNotNull(), F.col("first_pos") - 1).otherwise(draw).cast("long")


def anchored_rows(rows: DataFrame, spec: SequenceSpec, *, lookback: int = DEFAULT_LOOKBACK,
                  seed: int = DEFAULT_SEED, last_rows: bool = False) -> DataFrame:
    """Rows of kept groups that lie in the anchor's context or are the first trigger.

    Groups whose first row is a trigger are dropped. With ``last_rows``, only groups without a
    trigger are kept and their last row is the anchor. Adds ``pos``, ``label``,
    ``anchor_pos``, ``first_pos``, ``n_lines``, ``in_context`` and ``is_first_trigger``.
    """
    local = _local_numbering(rows, spec)
    chunks = (_chunk_table(local, spec)
              .where(F.col("first_pos").isNull() | (F.lit(not last_rows) & (F.col("first_pos") > 1)))
              .withColumn("anchor_pos", F.col("n_lines") if last_rows else _anchor_expr(spec, seed)))
    lo = F.col("_offset") + 1
    hi = F.col("_offset") + F.col("_cn")
    needed = chunks.where(
        ((lo <= F.col("anchor_pos")) & (hi >= F.col("anchor_pos") - lookback))
        | (F.col("first_pos").between(lo, hi))
    ).select(*spec.key, "_chunk", "_offset", "anchor_pos", "first_pos", "n_lines")
    joined = _number_after_join(rows, needed, spec)
    pos = F.col("_offset") + F.col("_lpos")
    joined = (joined.withColumn("pos", pos)
              .withColumn("in_context", F.col("pos").between(F.col("anchor_pos") - lookback,
                                                             F.col("anchor_pos")))
              .withColumn("is_first_trigger", F.coalesce(F.col("pos") == F.col("first_pos"),
                                                          F.lit(False)))
              .where(F.col("in_context") | F.col("is_first_trigger"))
              .withColumn("label", F.col("first_pos").isNotNull()))
    return joined.drop("_chunk", "_trig", "_lpos", "_offset")


def collapse_context(anchored: DataFrame, key: list[str], unit_id: Column, unit_text: Column,
                     evidence: Column) -> DataFrame:
    """One row per group: label, evidence of the first trigger, context newest first.

    Each group holds at most ``lookback + 2`` rows here, so the collapse is bounded.
    """
    ctx = F.when(F.col("in_context"), F.struct(
        F.col("pos").alias("pos"), unit_id.alias("uid"), F.coalesce(unit_text, F.lit("")).alias("utext")))
    grouped = anchored.groupBy(*key).agg(
        F.first("label").alias("label"),
        F.max(F.when(F.col("is_first_trigger"), evidence)).alias("evidence"),
        F.sort_array(F.collect_list(ctx), asc=False).alias("ctx"),
    )
    return grouped.select(
        *key, "label",
        F.coalesce(F.col("evidence"), F.lit("")).alias("evidence"),
        F.array_join(F.col("ctx.uid"), CONTEXT_SEPARATOR).alias("context_ids"),
        F.array_join(F.col("ctx.utext"), CONTEXT_SEPARATOR).alias("context_text"),
        F.size("ctx").cast("long").alias("context_len"),
    )


def sequence_examples(rows: DataFrame, spec: SequenceSpec, *, unit_id: Column, unit_text: Column,
                      evidence: Column, lookback: int = DEFAULT_LOOKBACK,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """One example per kept group: key, label, evidence, context_ids, context_text, context_len."""
    anchored = anchored_rows(rows, spec, lookback=lookback, seed=seed)
    return collapse_context(anchored, spec.key, unit_id, unit_text, evidence)


def pair_examples(fm_turns: DataFrame, *, lookback: int = DEFAULT_LOOKBACK, seed: int = DEFAULT_SEED,
                  tiebreak: list[str] | None = None,
                  add_text: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Examples from working-table rows: one per pair, keyed by ``pair_key``.

    Rows may come without ``text``; ``add_text`` then adds it to the few rows that examples hold.
    """
    anchored = anchored_rows(fm_turns, ordinal_spec(tiebreak=tiebreak), lookback=lookback, seed=seed)
    if add_text is not None:
        anchored = add_text(anchored)
    evidence = F.format_string("(%d) %s", F.col("line_no"), F.col("text"))
    return collapse_context(anchored, ["pair_key"], F.col("line_ids"), F.col("text"), evidence)


def trailing_sums(rows: DataFrame, key: str, value: str, length: int, span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Every row with ``value`` summed over itself and up to ``length - 1`` rows before it by ``pos``.

    A long group is cut into spans of positions. The last rows before a span are copied into it, so
    each span is summed by itself.
    """
    own = F.floor(F.col("pos") / span)
    ahead = F.floor((F.col("pos") + length - 1) / span)
    window = Window.partitionBy(key, "_span").orderBy("pos").rangeBetween(1 - length, 0)
    return (rows.withColumn("_span", F.explode(F.sequence(own, ahead)))
            .withColumn(value, F.sum(value).over(window)).where(F.col("_span") == own).drop("_span"))


def label_groups(rows: DataFrame, key: list[str], trigger: Column) -> DataFrame:
    """label = any trigger row in the group (groups whose first row triggers included)."""
    return rows.groupBy(*key).agg(F.bool_or(F.coalesce(trigger, F.lit(False))).alias("label"))

"""What leads up to the phrase: how long pairs stay silent, and which words set their lines apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuewise.functions import tokens
from cuewise.sources.storage import ensure_checkpoint_dir


def time_to_phrase(pairs: DataFrame) -> DataFrame:
    """Survival curve over positions: the estimated share of pairs still silent after each.

    Takes ``first_pos`` (null for silent pairs) and ``n_lines``, one row per pair. A silent pair is observed up to
    its last line and then cut off, so it counts as at risk until there. One row per position at which a pair first
    says the phrase; none if no pair does.

    The windows run over different positions only. N lines have at most sqrt(2 N) of them, as a pair that ends at
    position p has p lines.
    """
    ends = pairs.groupBy(F.coalesce("first_pos", "n_lines").alias("pos")).agg(
        F.count("first_pos").alias("n_said"), F.count(F.lit(1)).alias("n_ended"))
    later = Window.orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risks = ends.withColumn("n_at_risk", F.sum("n_ended").over(later)).where("n_said > 0")
    # Only the last position can silence all that are left.
    silent = F.when(F.col("n_said") == F.col("n_at_risk"), 0.0).otherwise(
        F.exp(F.sum(F.log1p(-F.col("n_said") / F.col("n_at_risk"))).over(earlier)))
    return risks.select("pos", "n_said", "n_at_risk", silent.alias("share_silent"))


def telling_words(examples: DataFrame, text: str = "context_text", label: str = "label") -> DataFrame:
    """Every word by how strongly it speaks for a true label, as weighted log-odds.

    Takes a text and a boolean label per row. The use in both classes is the prior, which draws rare words towards
    no difference. ``z`` is the log-odds over its standard deviation; both have six decimals and are null if there
    is only one word. ``rank`` counts from 1 by falling ``z``, then by word.

    Ranks come from a distributed sort: each partition's rows follow those of the partitions before it.
    """
    spark = examples.sparkSession
    counts = (examples.select(F.explode(tokens(text)).alias("term"), F.col(label).alias("pre")).groupBy("term")
              .agg(F.count_if("pre").alias("n_pre"), F.count_if(~F.col("pre")).alias("n_neutral")))
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("n_pre").alias("pre"), F.sum("n_neutral").alias("neutral")).head()
    pre, neutral = total["pre"] or 0, total["neutral"] or 0
    prior = F.col("n_pre") + F.col("n_neutral")

    def log_odds(n: Column, of: int) -> Column:
        return F.ln((n + prior) / (F.lit(of + pre + neutral) - n - prior))

    difference = log_odds(F.col("n_pre"), pre) - log_odds(F.col("n_neutral"), neutral)
    deviation = F.sqrt(1 / (F.col("n_pre") + prior) + 1 / (F.col("n_neutral") + prior))
    several = prior < pre + neutral
    # Adding 0 turns a negative zero into a plain one.
    rounded = lambda value: F.when(several, F.round(value, 6) + 0.0)
    ordered = (counts.select("term", "n_pre", "n_neutral", rounded(difference).alias("log_odds"),
                             rounded(difference / deviation).alias("z"))
               .orderBy(F.desc("z"), "term").withColumn("place", F.monotonically_increasing_id()).checkpoint())
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (ordered.withColumn("part", part).join(starts, "part")
            .select("term", "n_pre", "n_neutral", "log_odds", "z", (F.col("start") + within + 1).alias("rank")))

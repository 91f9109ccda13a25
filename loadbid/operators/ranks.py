"""Exact order statistics per group without gathering a group in one task.

The value at an ascending rank is found by refinement. Level one counts the
group's rows per coarse bucket and keeps running counts over the buckets (one
window row per occupied bucket); the bucket holding the rank, and the rank
inside it, follow. Each further level does the same with finer buckets over
the rows of the bucket found, and the last level buckets by the exact value,
whose bucket is the answer. No level orders raw rows, so a hot group costs a
few histogram passes; the work per group is bounded by occupied buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _bucket(width: float | None):
    return F.col("_v") if width is None else F.floor(F.col("_v") / F.lit(width)).cast("long")


def value_at_rank(
    rows: DataFrame, keys: list[str], value: str, targets: DataFrame,
    widths: tuple[float, ...] = (), row_limit: int = 2_000_000, exact_rows: int = 1_000_000,
) -> DataFrame:
    """Value of ascending 1-based rank `rank` for each (keys, label) target.

    rows: keys + value (no nulls). targets: keys + label + rank.
    widths: bucket widths, coarse to fine; an exact level always follows, and
    finer widths are skipped once every bucket found holds at most
    `exact_rows` rows, the most the exact level then orders per group.
    Returns keys + label + value.
    """
    cand = rows.select(*keys, F.col(value).alias("_v"))
    levels = list(widths) + [None]
    hit = None
    n_hit = 0
    i = 0
    while i < len(levels):
        width = levels[i]
        if i == 0:
            src = cand.withColumn("_b", _bucket(width))
            hist = src.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
            order = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            cum = hist.withColumn("_cum", F.sum("_cnt").over(order)).join(
                targets.select(*keys, "label", F.col("rank").alias("_r")), keys
            )
        else:
            prev = hit.select(*keys, "label", F.col("_b").alias("_pb"), "_r")
            src = cand.withColumn("_pb", _bucket(levels[i - 1]))
            # One row per group and label: broadcast when that count allows.
            side = F.broadcast(prev) if n_hit <= row_limit else prev
            src = src.join(side, keys + ["_pb"]).withColumn("_b", _bucket(width))
            hist = src.groupBy(*keys, "label", "_r", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
            order = Window.partitionBy(*keys, "label").orderBy("_b").rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            cum = hist.withColumn("_cum", F.sum("_cnt").over(order))
        found = cum.where((F.col("_cum") - F.col("_cnt") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))).select(
            *keys, "label", "_b", (F.col("_r") - (F.col("_cum") - F.col("_cnt"))).alias("_r"), "_cnt"
        )
        if width is not None:
            # The hit buckets are small (one per group and label) and feed the
            # next level twice, so they are materialized once per level.
            found = found.cache()
            n_hit, largest = found.agg(F.count(F.lit(1)), F.max("_cnt")).first()
            if hit is not None:
                hit.unpersist()
            if (largest or 0) <= exact_rows:
                levels = levels[: i + 1] + [None]
        hit = found
        i += 1
    return hit.select(*keys, "label", F.col("_b").alias(value))

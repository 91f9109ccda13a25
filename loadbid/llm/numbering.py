"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_BITS = 33  # monotonically_increasing_id keeps the place within a partition in its low bits


def global_row_numbers(rows: DataFrame, *order: str | Column, name: str = "row_number") -> DataFrame:
    """`rows` with their place, from 0, in the given order.

    The rows are dealt into ranges and sorted there; one count for each range
    then shifts the local numbers. Rows equal in all of `order` are numbered in any
    order, so give enough columns to tell different rows apart. Needs a
    checkpoint directory: the ranges must not change between the two steps.
    """
    placed = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
        .withColumn("_range", F.shiftright("_place", _ID_BITS))
        .withColumn("_place", F.col("_place").bitwiseAND((1 << _ID_BITS) - 1))
    )
    counts = placed.groupBy("_range").count().collect()  # one row for each range
    starts, total = [], 0
    for part, count in sorted(counts):
        starts.append((part, total))
        total += count
    shifts = rows.sparkSession.createDataFrame(starts, "_range long, _start long")
    return placed.join(F.broadcast(shifts), "_range").select(
        *rows.columns, (F.col("_start") + F.col("_place")).alias(name))

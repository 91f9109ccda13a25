"""Joins to dimension tables with a checked broadcast.

A dimension side is broadcast only after counting it against a row limit;
beyond that limit the join stays a shuffle join, and adaptive execution splits
skewed partitions of the fact side. The count reads only the (projected,
filtered) dimension, never the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(dim: DataFrame, row_limit: int) -> bool:
    return dim.limit(row_limit + 1).count() <= row_limit


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", row_limit: int = 2_000_000) -> DataFrame:
    if fits_broadcast(dim, row_limit):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)

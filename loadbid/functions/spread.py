"""Price spread between day-ahead and real-time prices, and the bid factor it selects.

spread = da / rt - 1. A missing real-time price gives no spread; a zero
real-time price gives +/- infinity by the sign of the day-ahead price (no
spread when both are zero); a missing day-ahead price with a real-time price
gives spread 0, because the day-ahead side is carried forward from the
real-time one. The CASE is evaluated lazily, so no division by zero happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbid.settings import BidSettings

_INF = float("inf")


def price_spread(da: Column, rt: Column) -> Column:
    return (
        F.when(rt.isNull(), F.lit(None).cast("double"))
        .when(rt == 0, F.when(da > 0, F.lit(_INF)).when(da < 0, F.lit(-_INF)))
        .when(da.isNull(), F.lit(0.0))
        .otherwise(da / rt - F.lit(1.0))
    )


def bid_factor(spread: Column, settings: BidSettings) -> Column:
    """cheap factor when spread <= -t, dear factor when spread >= t, else neutral (null too)."""
    t = settings.spread_threshold
    return (
        F.when(spread <= -t, F.lit(settings.cheap_factor))
        .when(spread >= t, F.lit(settings.dear_factor))
        .otherwise(F.lit(settings.neutral_factor))
    )


def spread_breach(spread: Column, settings: BidSettings) -> Column:
    """True when either threshold is met; false when the spread is missing."""
    t = settings.spread_threshold
    return F.coalesce((spread <= -t) | (spread >= t), F.lit(False))


def spread_tier(spread: Column, settings: BidSettings) -> Column:
    t = settings.spread_threshold
    return F.when(spread <= -t, F.lit("cheap")).when(spread >= t, F.lit("dear")).otherwise(F.lit("neutral"))

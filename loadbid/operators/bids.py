"""Price-adjusted bids and everything derived from one day's bids.

bid_mwh = baseline_mwh * factor(spread(da, rt)), with prices attached by zone
and hour (a keyed left join: an hour without prices keeps its bid at the
neutral factor). Bids are not rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.functions.calendar import request_date_text
from loadbid.functions.rounding import round_report
from loadbid.functions.spread import bid_factor, price_spread
from loadbid.operators.forecast import forecast_days
from loadbid.operators.joins import join_dimension
from loadbid.operators.prices import price_profile_days
from loadbid.settings import BidSettings

CLOSING_HOUR = 23


def bids_for_days(
    readings: DataFrame, registry: DataFrame, prices: DataFrame,
    first_day: dt.date, last_day: dt.date, settings: BidSettings,
) -> DataFrame:
    """Bids for every delivery day in [first_day, last_day], in one plan."""
    forecast = forecast_days(readings, registry, first_day, last_day, settings)
    profile = price_profile_days(prices, registry, first_day, last_day, settings).select(
        "bid_date", "zone", "hour", "da_price", "rt_price"
    )
    # The price profile has at most one row per day, zone and hour; it is
    # broadcast only when that bound is small enough.
    priced = join_dimension(forecast, profile, ["bid_date", "zone", "hour"], "left", settings.broadcast_row_limit)
    factor = bid_factor(price_spread(F.col("da_price"), F.col("rt_price")), settings)
    return priced.select(
        "zone", "element", "weekday", "hour", "baseline_mwh", "bid_date",
        (F.col("baseline_mwh") * factor).alias("bid_mwh"),
    )


def day_ahead_bids(
    readings: DataFrame, registry: DataFrame, prices: DataFrame, bid_date: dt.date, settings: BidSettings
) -> DataFrame:
    """Columns: zone, element, weekday, hour, baseline_mwh, bid_date, bid_mwh."""
    return bids_for_days(readings, registry, prices, bid_date, bid_date, settings)


def bid_step():
    """The hourly record of a submission: bid quantity, market hour 1-24, fixed fields."""
    zero = F.lit(0).cast("int")
    return F.struct(
        F.col("bid_mwh").cast("double").alias("demandaFijaMw"),
        (F.col("hour") + 1).cast("int").alias("hora"),
        F.lit(1).cast("int").alias("idSubInt"),
        zero.alias("oiMw01"), zero.alias("oiPrecio01"),
        zero.alias("oiMw02"), zero.alias("oiPrecio02"),
        zero.alias("oiMw03"), zero.alias("oiPrecio03"),
    )


def bid_curves(bids: DataFrame) -> DataFrame:
    """One row per element with its steps in hour order.

    A group holds at most one row per clock hour, so collecting it is bounded
    (24 records).
    """
    keyed = bids.select("bid_date", "zone", "element", "hour", bid_step().alias("step"))
    return keyed.groupBy("bid_date", "zone", "element").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("hour"), F.col("step")))),
            lambda x: x["step"],
        ).alias("steps"),
        F.count(F.lit(1)).alias("n_steps"),
        F.bool_or(F.col("hour") == CLOSING_HOUR).alias("has_closing_hour"),
    ).select("bid_date", "zone", "element", "steps", "n_steps", "has_closing_hour")


def bid_json(steps):
    return F.to_json(F.struct(steps.alias("ofertaEconomica")))


def request_xml(curves: DataFrame, settings: BidSettings):
    body = F.struct(
        F.lit(settings.participant).alias("clvParticipante"),
        request_date_text(F.col("bid_date")).alias("fechaInicial"),
        request_date_text(F.col("bid_date")).alias("fechaFinal"),
        F.col("element").alias("clvCarga"),
        F.lit(settings.system).alias("clvSistema"),
        F.col("bid_json").alias("jsonOE"),
    )
    return F.to_xml(body, {"rowTag": "enviarOfertaCompraEnergia"})


def bid_submissions(bids: DataFrame, settings: BidSettings) -> DataFrame:
    """One request per element that bids for clock hour 23; others are withheld."""
    curves = bid_curves(bids).where(F.col("has_closing_hour"))
    with_json = curves.withColumn("bid_json", bid_json(F.col("steps")))
    return with_json.select(
        *[F.col(f.name) for f in schemas.OUTBOX.fields if f.name != "request_xml"],
        request_xml(with_json, settings).alias("request_xml"),
    )


def withheld_elements(bids: DataFrame) -> DataFrame:
    per_element = bids.groupBy("bid_date", "zone", "element").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max("hour").cast("int").alias("last_hour"),
        F.sum("bid_mwh").alias("bid_mwh"),
        F.bool_or(F.col("hour") == CLOSING_HOUR).alias("has_closing_hour"),
    )
    return per_element.where(~F.col("has_closing_hour")).drop("has_closing_hour")


def zone_report(bids: DataFrame) -> DataFrame:
    """Per delivery day and zone: rounded sums and the day's rounded total on every row.

    Zone sums are rounded to 3 places; the day total sums the rounded zone
    bids and rounds to 2 places. The total is a per-day aggregate joined back
    on bid_date.
    """
    zones = bids.groupBy("bid_date", "zone").agg(
        round_report(F.sum("baseline_mwh"), 3).alias("baseline_mwh"),
        round_report(F.sum("bid_mwh"), 3).alias("bid_mwh"),
    )
    totals = zones.groupBy("bid_date").agg(round_report(F.sum("bid_mwh"), 2).alias("total_mwh"))
    return zones.join(totals, "bid_date").select("bid_date", "zone", "baseline_mwh", "bid_mwh", "total_mwh")


def as_history_rows(bids: DataFrame) -> DataFrame:
    """Bids typed as the history's columns (quantities as float)."""
    return bids.select(
        F.col("bid_date").cast("date"), "zone", "element",
        F.col("weekday").cast("int"), F.col("hour").cast("int"),
        F.col("baseline_mwh").cast("float"), F.col("bid_mwh").cast("float"),
    )


def archive_preview(bids: DataFrame, n: int = 30) -> DataFrame:
    """The first n history rows in zone, element and hour order, numbered."""
    order = [F.col("zone").asc(), F.col("element").asc(), F.col("hour").asc()]
    head = as_history_rows(bids).orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *schemas.HISTORY_COLUMNS)

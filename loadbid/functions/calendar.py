"""Calendar of a delivery day: run date, lookback bounds, price days and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbid.settings import BidSettings

# Spanish month names, January to December, used in report date labels.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def weekday_number(day: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(day).cast("int")


def request_date_text(day: Column) -> Column:
    """A date as dd/MM/yyyy, the form submission requests use."""
    return F.date_format(day, "dd/MM/yyyy")


def spanish_date_label(day: Column) -> Column:
    """Unpadded day, Spanish month name and year, as in 5-Enero-2024."""
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat_ws(
        "-",
        F.dayofmonth(day).cast("string"),
        F.element_at(months, F.month(day)),
        F.date_format(day, "yyyy"),
    )


def calendar_columns(bid_date: Column, settings: BidSettings) -> list[Column]:
    """Run date, lookback bounds, the two price days, weekday and labels of D."""
    lags = sorted(settings.price_lags, reverse=True)
    return [
        F.date_sub(bid_date, settings.lead_days).alias("run_date"),
        F.date_sub(bid_date, settings.lookback_days).alias("lookback_start"),
        F.date_sub(bid_date, 1).alias("lookback_end"),
        F.date_sub(bid_date, lags[0]).alias("price_day_1"),
        F.date_sub(bid_date, lags[-1]).alias("price_day_2"),
        weekday_number(bid_date).alias("weekday"),
        request_date_text(bid_date).alias("date_text"),
        spanish_date_label(bid_date).alias("label"),
    ]

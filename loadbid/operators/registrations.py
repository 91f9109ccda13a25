"""Service-point registrations over time, from dated copies of the registry.

A registration holds from the date of its copy until the point's next one. If a copy
names a point more than once, the smallest row counts, nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbid.operators.joins import join_dimension
from loadbid.operators.load import bid_registry, valid_readings
from loadbid.settings import BidSettings

POINT_DATE = ["client_id", "valid_from"]
FIRST_DATE, LAST_DATE = "0001-01-01", "9999-12-31"


def nulls_last(*columns: str) -> Column:
    """A sort key over `columns` in which nulls are the greatest values."""
    return F.struct(*(part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def registration_ranges(snapshots: DataFrame) -> DataFrame:
    """`(client_id, zone, element, client, meter, valid_from, valid_until)`: who a point was, up to but without valid_until."""
    fields = ["element", "zone", "client", "meter"]
    chosen = snapshots.groupBy(*POINT_DATE).agg(F.min(nulls_last(*fields)).alias("_row"))
    following = F.lead("valid_from").over(Window.partitionBy("client_id").orderBy("valid_from"))  # a row for each copy
    return chosen.select(
        "client_id", *(F.col("_row")[c].alias(c) for c in ["zone", "element", "client", "meter"]),
        "valid_from", F.coalesce(following, F.lit(LAST_DATE).cast("date")).alias("valid_until"))


def element_load_restatement(
    readings: DataFrame, registry: DataFrame, snapshots: DataFrame, settings: BidSettings,
) -> DataFrame:
    """Daily MWh per zone and element, by the registration of each reading's date and by today's registry.

    Readings are summed per point and day first. Both registrations then come from one join, today's being
    valid on every date. A side without load is null.
    """
    daily = valid_readings(readings).groupBy("client_id", "read_date").agg(
        F.sum(F.coalesce("kwh", F.lit(0.0))).alias("kwh"))
    today = registry.withColumns({
        "valid_from": F.lit(FIRST_DATE).cast("date"), "valid_until": F.lit(LAST_DATE).cast("date"), "dated": F.lit(False)})
    known = registration_ranges(snapshots).withColumn("dated", F.lit(True)).unionByName(today)
    known = bid_registry(known, settings).select(
        F.col("client_id").alias("point"), "zone", "element", "loss_factor", "valid_from", "valid_until", "dated")
    holds = (F.col("client_id") == F.col("point")) & (F.col("read_date") >= F.col("valid_from")) & (
        F.col("read_date") < F.col("valid_until"))
    rows = join_dimension(daily, known, holds, "inner", settings.broadcast_row_limit)
    mwh = F.col("kwh") * F.col("loss_factor") / 1000.0
    return rows.groupBy("zone", "element", "read_date").agg(
        F.sum(F.when(F.col("dated"), mwh)).alias("valid_mwh"), F.sum(F.when(~F.col("dated"), mwh)).alias("current_mwh"))


def element_reassignment_history(snapshots: DataFrame) -> DataFrame:
    """Spells of equal (element, zone) of each point, in order of time; a return starts a new spell.

    Columns: client_id, spell_no, element, zone, valid_from, valid_to (null for the last spell), n_snapshots and
    conflicting: whether a copy named several pairs.
    """
    pair = nulls_last("element", "zone")
    dates = snapshots.groupBy(*POINT_DATE).agg(F.min(pair).alias("pair"), F.max(pair).alias("other"))
    in_time = Window.partitionBy("client_id").orderBy("valid_from")
    before = F.lag("pair").over(in_time)
    numbered = dates.withColumn("moved", (before.isNull() | (before != F.col("pair"))).cast("int")).withColumn(
        "spell_no", F.sum("moved").over(in_time).cast("int"))
    spells = numbered.groupBy("client_id", "spell_no").agg(
        F.min("pair").alias("pair"), F.min("valid_from").alias("valid_from"), F.count(F.lit(1)).alias("n_snapshots"),
        F.bool_or(F.col("pair") != F.col("other")).alias("conflicting"))
    return spells.select(
        "client_id", "spell_no", F.col("pair.element").alias("element"), F.col("pair.zone").alias("zone"), "valid_from",
        F.date_sub(F.lead("valid_from").over(Window.partitionBy("client_id").orderBy("spell_no")), 1).alias("valid_to"),
        "n_snapshots", "conflicting")

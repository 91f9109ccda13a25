"""The journal of archived bids: every write to the archive, with the run that made it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbid.functions.calendar import weekday_number
from loadbid.operators.prices import market_means, valid_prices

BID = ["bid_date", "zone", "element", "hour"]


def bid_revision_trail(journal: DataFrame) -> DataFrame:
    """Every version of each archived bid in archive order, with what it changed.

    Exact copies count once. A withdrawn bid is null and equals only null. A window partition holds the versions of one bid.
    """
    in_order = Window.partitionBy(*BID).orderBy("archived_at", "run_id", "archived_by", "baseline_mwh", "bid_mwh")
    versions = journal.distinct().withColumns({
        "version_no": F.row_number().over(in_order),
        "prev_bid_mwh": F.lag(F.col("bid_mwh").cast("double")).over(in_order),
    }).withColumns({"baseline_mwh": F.col("baseline_mwh").cast("double"), "bid_mwh": F.col("bid_mwh").cast("double")})
    return versions.select(
        *BID, "version_no", "run_id", "archived_at", "archived_by", "baseline_mwh", "bid_mwh", "prev_bid_mwh",
        (F.col("bid_mwh") - F.col("prev_bid_mwh")).alias("change_mwh"),
        ((F.col("version_no") > 1) & ~F.col("bid_mwh").eqNullSafe(F.col("prev_bid_mwh"))).alias("changed"))


def bid_revision_value(journal: DataFrame, prices: DataFrame) -> DataFrame:
    """What each user's revisions of bids saved or cost, per delivery date.

    Energy that is not bid is bought at the real-time price, so a revision moves the cost by its change times the
    gap between both prices. Revisions without both prices are only counted (`n_unpriced`). A withdrawn bid is 0 MWh,
    and user names differ only by more than case.
    """
    change = F.coalesce("bid_mwh", F.lit(0.0)) - F.coalesce("prev_bid_mwh", F.lit(0.0))
    revisions = bid_revision_trail(journal).where("changed").select(
        F.lower("archived_by").alias("archived_by"), "bid_date", "zone", "hour", change.alias("change"))
    gaps = market_means(valid_prices(prices), ["price_date", "zone", "hour"]).select(
        F.col("price_date").alias("bid_date"), "zone", "hour", (F.col("da_price") - F.col("rt_price")).alias("gap"))
    return revisions.join(gaps, ["bid_date", "zone", "hour"], "left").groupBy("archived_by", "bid_date").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.sum(F.greatest("change", F.lit(0.0))).alias("raised_mwh"),
        F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("lowered_mwh"),
        F.coalesce(F.sum(F.col("change") * F.col("gap")), F.lit(0.0)).alias("cost_change"),
        F.count_if(F.col("gap").isNull()).alias("n_unpriced"))


def _journal_and_history(journal: DataFrame, history: DataFrame) -> DataFrame:
    """The last version of each journaled bid beside what the history holds of it; one row per bid found in either."""
    version = F.struct("archived_at", "run_id", "archived_by", "baseline_mwh", "bid_mwh")
    last = journal.groupBy(*BID).agg(F.max(version).alias("last")).select(
        *BID, F.lit(True).alias("journaled"), "last.baseline_mwh", "last.bid_mwh")
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
    held = copies.groupBy(*BID).agg(
        F.min("weekday").alias("weekday"), F.sum("copies").alias("n_history_rows"),
        F.avg(F.col("bid_mwh").cast("double")).alias("history_mwh"),
        F.min("bid_mwh").alias("least_mwh"), F.max("bid_mwh").alias("most_mwh"))
    return last.join(held, BID, "full")


def history_audit(journal: DataFrame, history: DataFrame) -> DataFrame:
    """What an appended history says of each bid, against the bid in force.

    status is the first that applies: unjournaled, withdrawn, missing, wrong (a history row has another quantity),
    repeated (the right quantity on several rows) or right.
    """
    wrong = (F.col("least_mwh") != F.col("bid_mwh")) | (F.col("most_mwh") != F.col("bid_mwh"))
    status = (
        F.when(F.col("journaled").isNull(), "unjournaled").when(F.col("bid_mwh").isNull(), "withdrawn")
        .when(F.col("n_history_rows").isNull(), "missing").when(wrong, "wrong")
        .when(F.col("n_history_rows") > 1, "repeated").otherwise("right"))
    return _journal_and_history(journal, history).select(
        *BID, F.col("bid_mwh").cast("double").alias("in_force_mwh"), "history_mwh",
        F.coalesce("n_history_rows", F.lit(0)).cast("long").alias("n_history_rows"), status.alias("status"))


def rebuilt_history(journal: DataFrame, history: DataFrame) -> DataFrame:
    """History rows with each bid in force once. The weekday of the profile comes from the old history, else from the date."""
    weekday = F.coalesce("weekday", weekday_number(F.col("bid_date"))).cast("int")
    return _journal_and_history(journal, history).where("journaled and bid_mwh is not null").withColumn(
        "weekday", weekday).select(*history.columns)

"""Reporting sessions of each service point, split at silences over three hours.

The result depends only on the set of reading timestamps, not on arrival
order, so it is computed over the readings the stream ingest has committed.
Time is cut into blocks of whole clock hours, no longer than the silence that
ends a session, so readings of one block always share a session. A partial
aggregate reduces each block to its first and last reading before the shuffle,
and the per-point window that finds the gaps holds one row per block: bounded
by the time span, however many rows a hot meter sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbid.functions.times import wall_clock_micros


def reading_blocks(clean_readings: DataFrame, gap_hours: float) -> DataFrame:
    """First and last reading and number of rows of each service point and block of time.

    Silences under an hour have no block of whole hours; each timestamp is then one of its own.
    """
    ts = F.col("read_ts")
    hours = F.unix_date(ts.cast("date")) * F.lit(24) + F.hour(ts)
    block = F.floor(hours / F.lit(int(gap_hours))) if gap_hours >= 1 else ts
    return clean_readings.groupBy("client_id", block.alias("block")).agg(
        F.min("read_ts").alias("first_ts"), F.max("read_ts").alias("last_ts"), F.count(F.lit(1)).alias("cnt")
    )


def meter_outage_sessions(clean_readings: DataFrame, gap_hours: float = 3.0) -> DataFrame:
    blocks = reading_blocks(clean_readings, gap_hours)
    w = Window.partitionBy("client_id").orderBy("first_ts")
    gap = wall_clock_micros(F.col("first_ts")) - F.lag(wall_clock_micros(F.col("last_ts"))).over(w)
    starts = blocks.withColumn(
        "new_session", F.when(gap.isNull() | (gap > F.lit(int(gap_hours * 3600 * 1_000_000))), 1).otherwise(0)
    ).withColumn("session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = starts.groupBy("client_id", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("cnt").cast("long").alias("n_rows"),
    )
    ws = Window.partitionBy("client_id").orderBy("session_start")
    return sessions.select(
        "client_id", "session_start", "session_end", "n_rows",
        (
            (wall_clock_micros(F.col("session_start")) - F.lag(wall_clock_micros(F.col("session_end"))).over(ws))
            / F.lit(3.6e9)
        ).alias("gap_before_hours"),
    )

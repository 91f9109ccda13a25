"""Day-ahead electricity purchase bidding on Spark.

Meter readings are rolled up to hourly load per meter, client, load element
and zone; a delivery day is forecast from same-weekday history; the forecast
is scaled on the spread between day-ahead and real-time zonal prices; and the
resulting bids are published as a snapshot, submission requests, a zone report
and an append-only history. Every step is a DataFrame transformation built
from native Spark expressions.
"""

from loadbid.settings import BidSettings

__all__ = ["BidSettings"]

"""A small hand-checked data set: two zones, three elements, every tricky rule once.

All rows are invented for the tests.
"""

import datetime as dt

from loadbid import schemas
from loadbid.settings import BidSettings

D = dt.date(2024, 1, 22)
SETTINGS = BidSettings(excluded_clients=("EXCLUDED",), loss_factors=(("LOSSY", 0.98),))

CLIENTS = [
    (1, "NORTH", "N1", "ALPHA", "M1"),
    (2, "NORTH", "N1", "ALPHA", "M2"),
    (3, "NORTH", "N1", "LOSSY", "M3"),
    (4, "NORTH", "N1", "EXCLUDED", "M4"),
    (5, "NORTH", "N2", "BETA", "M5"),
    (6, "SOUTH", "U1", "GAMMA", "M6"),
    (7, "SOUTH", "U1", "GAMMA", None),
]


def _r(cid, day, time, kwh):
    return (cid, dt.date.fromisoformat(day), time, kwh, None, dt.datetime(2024, 1, 25))


READINGS = [
    _r(1, "2024-01-08", "00:05:00", 400.0),
    _r(1, "2024-01-08", "00:55:00", 600.0),
    _r(2, "2024-01-08", "00:05:00", 1000.0),
    _r(3, "2024-01-08", "00:05:00", 1000.0),
    _r(4, "2024-01-08", "00:05:00", 9999.0),
    _r(1, "2024-01-15", "00:05:00", 1020.0),
    _r(1, "2024-01-16", "00:05:00", 7777.0),
    _r(1, "2024-01-01", "00:05:00", 8888.0),
    _r(1, "2024-01-22", "00:05:00", 6666.0),
    _r(1, "2024-01-15", "23:30:00", 500.0),
    _r(5, "2024-01-15", "00:10:00", 3000.0),
    _r(6, "2024-01-15", "24:00:00", 1000.0),
    _r(7, "2024-01-15", "00:10:00", 5555.0),
    _r(99, "2024-01-15", "00:10:00", 4444.0),
    _r(6, "2024-01-08", "01:10:00", None),
    _r(6, "2024-01-15", "01:10:00", 2000.0),
    _r(6, "2024-01-15", "02:10:00", 1000.0),
    _r(6, "2024-01-15", "03:10:00", 1000.0),
    _r(6, "2024-01-15", "23:10:00", 1000.0),
]


def _p(zone, day, he, market, price):
    return (zone, dt.date.fromisoformat(day), he, market, price)


PRICES = [
    _p("NORTH", "2024-01-08", 1, "mda", 60.0),
    _p("NORTH", "2024-01-15", 1, "mda", 80.0),
    _p("NORTH", "2024-01-10", 1, "mda", 9999.0),
    _p("NORTH", "2024-01-15", 1, "mtr", 100.0),
    _p("NORTH", "2024-01-15", 24, "mda", 130.0),
    _p("NORTH", "2024-01-15", 24, "mtr", 100.0),
    _p("SOUTH", "2024-01-15", 1, "mda", 105.0),
    _p("SOUTH", "2024-01-15", 1, "mtr", 100.0),
    _p("SOUTH", "2024-01-15", 2, "mda", 50.0),
    _p("SOUTH", "2024-01-15", 2, "mtr", 0.0),
    _p("SOUTH", "2024-01-15", 3, "mtr", 100.0),
    _p("SOUTH", "2024-01-15", 4, "mda", 100.0),
    _p("SOUTH", "2024-01-15", 24, "mda", 50.0),
    _p("SOUTH", "2024-01-15", 24, "mtr", -100.0),
    _p("WEST", "2024-01-15", 1, "mda", 10.0),
]

# (zone, element, hour) -> (baseline_mwh, bid_mwh)
EXPECTED_BIDS = {
    ("NORTH", "N1", 0): (2.0, 2.4),
    ("NORTH", "N1", 23): (0.5, 0.3),
    ("NORTH", "N2", 0): (3.0, 3.6),
    ("SOUTH", "U1", 0): (1.0, 0.9),
    ("SOUTH", "U1", 1): (1.0, 0.6),
    ("SOUTH", "U1", 2): (1.0, 0.9),
    ("SOUTH", "U1", 3): (1.0, 0.9),
    ("SOUTH", "U1", 23): (1.0, 1.2),
}


def frames(spark):
    return (
        spark.createDataFrame(READINGS, schemas.READINGS),
        spark.createDataFrame(CLIENTS, schemas.REGISTRY),
        spark.createDataFrame(PRICES, schemas.PRICES),
    )

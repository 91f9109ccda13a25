"""Anomaly scores on a few invented meters."""

import datetime as dt
import math

from loadbid import schemas
from loadbid.operators.anomaly import reading_anomaly_scores
from loadbid.settings import BidSettings


def test_faults_stand_out_from_a_meters_own_history(spark):
    kwh = {
        1: [10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 10000.0, 11.0],  # the seventh day is a unit error
        2: [5.0, 5.0, 5.0, 5.0, 6.0],  # flat but for its last day
        3: [0.0, 0.0, 0.0, 0.0],
        4: [1.0, 900.0],  # too short a history to judge
    }
    day = dt.date(2026, 11, 1)
    loaded = dt.datetime(2026, 11, 20)
    readings = spark.createDataFrame([
        (point, day + dt.timedelta(days=k), "07:15:00", value, None, loaded)
        for point, values in kwh.items() for k, value in enumerate(values)], schemas.READINGS)
    registry = spark.createDataFrame([(point, "Z", "E", "C", f"M{point}") for point in kwh], schemas.REGISTRY)
    rows = reading_anomaly_scores(readings, registry, BidSettings()).collect()

    assert len(rows) == sum(map(len, kwh.values()))
    assert {(r["client_id"], r["read_date"].day) for r in rows if r["is_anomaly"]} == {(1, 7), (2, 5)}
    scores = {(r["client_id"], r["read_date"].day): r["score"] for r in rows}
    assert scores[2, 5] == math.inf and scores[2, 1] == 0.0 and scores[3, 1] == 0.0
    # Median 10.25 and median deviation 0.75: the fault doesn't inflate the scale that it is judged by.
    assert math.isclose(scores[1, 1], -0.25 / (1.4826 * 0.75))

"""The pandas-style reports on a small hand-worked example, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

NAN = float("nan")


def test_zone_fare_anomalies_use_calendar_months(spark):
    from meterlake.operators import analytics

    def trip(zone, y, m, fare):
        return (dt.datetime(y, m, 10), zone, fare)

    rows = [trip(1, 2025, 1, 10.0), trip(1, 2025, 2, 10.0), trip(1, 2025, 3, 30.0), trip(1, 2025, 7, 1.0)]
    rows += [trip(2, 2025, 1, 10.0), trip(2, 2025, 2, 4.0), trip(2, 2025, 2, NAN)]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, PULocationID int, fare_amount double")
    got = {(r.PULocationID, r.month): (r.fare, r.baseline, r.baseline_months) for r in analytics.zone_fare_anomalies(trips).collect()}
    # Zone 1, March: 30 against the mean of January and February (10); July has
    # no month within the three before it, so it has no baseline.
    assert got == {(1, "2025-03"): (30.0, 10.0, 2), (2, "2025-02"): (4.0, 10.0, 1)}

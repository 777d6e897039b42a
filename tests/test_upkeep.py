"""Stored totals that follow added and replaced months."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlake.functions.columns import exact_sum, folder_of, month_key
from meterlake.operators import analytics, dimensions, sketches
from meterlake.plans import upkeep
from meterlake.plans.layers import Warehouse
from meterlake.sources import tables
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def current(spark):
    return dimensions.current_from_copies(tables.zone_lookup(spark, data_dir("sf0.001"))).select("location_id", "borough").cache()


@pytest.mark.parametrize("updates", [["2025-07", "2030-01", "2025-08"], ["2025-08", "2025-07", "2025-07", "2030-01"]])
def test_totals_equal_a_fresh_computation(spark, current, updates):
    trips = tables.trip_records(spark, data_dir("sf0.001"))
    folder = folder_of("source_path")
    new = {  # a month without half of its trips, one emptied and one added
        "2025-07": trips.where((folder == "2025-07") & (F.col("PULocationID") % 2 == 0)),
        "2025-08": trips.where("false"),
        "2030-01": trips.where(folder == "2025-09"),
    }
    wh = Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), f"totals-{len(updates)}"))
    upkeep.store_totals(trips, current, wh)
    for month in updates:
        stored = upkeep.update_month(month, new[month], current, wh)
    standing = trips.where(~folder.isin(list(new))).union(new["2025-07"]).union(new["2030-01"])
    assert sorted(rows_of(stored), key=str) == sorted(rows_of(analytics.borough_month_totals(standing, current)), key=str)


def test_any_span_of_months_is_answered_from_the_summaries(spark):
    root = data_dir("sf0.01")
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    trips = tables.trip_records(spark, root).select(month_key("tpep_pickup_datetime").alias("month"), "PULocationID", "DOLocationID", fare.alias("fare")).cache()
    months = sorted(r.month for r in trips.select("month").distinct().collect())
    got = {(r.first_month, r.last_month): r for r in upkeep.run_any_period_report(spark, root).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for first, last in [(months[0], months[-1]), (months[3], months[3]), (months[2], months[8])]:
        row, span = got[first, last], trips.where(F.col("month").between(first, last))
        below, above, fares = span.agg(F.count_if(F.col("fare") < row.median_fare), F.count_if(F.col("fare") > row.median_fare), F.count("fare")).first()
        assert max(below, above) <= 0.51 * fares
        routes = span.select("PULocationID", "DOLocationID").distinct().count()
        assert abs(row.routes - routes) <= 0.05 * routes
        assert (row.trips, row.fare) == span.agg(F.count(F.lit(1)), exact_sum("fare")).first()


def test_span_without_any_fare_has_no_median(spark):
    row = (dt.datetime(2026, 1, 5), 1, 2, None)
    trips = spark.createDataFrame([row, row], "tpep_pickup_datetime timestamp, PULocationID int, DOLocationID int, fare_amount double")
    assert [tuple(r) for r in sketches.span_report(sketches.month_summaries(trips)).collect()] == [("2026-01", "2026-01", 2, 0.0, 1, None)]

"""Quality checks and sketches against brute-force answers on small built rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.operators import quality, sketches
from meterlake.plans import analytics
from meterlake.schemas import TRIP_SCHEMA
from meterlake.sources import tables
from tests.conftest import data_dir

NAN = float("nan")


def _trip(spark, rows):
    """Trips from (fare, extra, source) triples; other columns fixed or NULL."""
    full = []
    for fare, extra, src in rows:
        r = [None] * 20
        r[0], r[1], r[7], r[8], r[10], r[11] = 1, dt.datetime(2025, 6, 1), 5, 6, fare, extra
        full.append(tuple(r) + (src,))
    schema = StructType([StructField(f.name, f.dataType, True) for f in TRIP_SCHEMA.fields])
    schema = schema.add("source_path", "string")
    return spark.createDataFrame(full, schema)


def _bits(v):
    if v is None:
        return None
    return "nan" if math.isnan(v) else (v, math.copysign(1.0, v))


def test_duplicates_are_bit_exact_repeats(spark):
    rows = [
        (1.0, 0.0, "a"),
        (1.0, 0.0, "a"),
        (1.0, -0.0, "a"),
        (1.0, -0.0, "a"),
        (NAN, None, "a"),
        (NAN, None, "a"),
        (1.0, 0.0, "b"),
        (None, None, "a"),
    ]
    trips = _trip(spark, rows)
    brute = Counter((_bits(f), _bits(e), s) for f, e, s in rows)
    expected = sorted(c for c in brute.values() if c >= 2)
    got = quality.duplicate_groups(trips).collect()
    assert sorted(r.copies for r in got) == expected
    deduped = quality.dedup_rows(trips)
    assert deduped.count() == len(brute)
    signs = sorted(math.copysign(1.0, r.extra) for r in deduped.where("extra = 0").collect())
    assert signs == [-1.0, 1.0, 1.0]
    assert quality.dedup_rows(deduped).count() == deduped.count()


def test_approx_distinct_within_five_percent(spark):
    trips = tables.trip_records(spark, data_dir("sf0.01"))
    approx = {r.month: (r.pu_zones, r.do_zones) for r in sketches.approx_distinct_zones(trips).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in trips.groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM"))
        .agg(F.countDistinct("PULocationID"), F.countDistinct("DOLocationID"))
        .collect()
    }
    for month, (pu, do) in exact.items():
        assert abs(approx[month][0] - pu) <= 0.05 * pu and abs(approx[month][1] - do) <= 0.05 * do


def test_approx_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = analytics.run_approx_fare_quantiles(spark, root).collect()
    trips = tables.trip_records(spark, root).where("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
    current = analytics._current(spark, root).selectExpr("location_id", "borough")
    fares = trips.join(current, trips.PULocationID == current.location_id, "left").select("borough", "fare_amount")
    by = {}
    for r in fares.collect():
        by.setdefault(r.borough, []).append(r.fare_amount)
    for r in got:
        values = np.sort(np.array(by[r.borough]))
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_match_brute_force(spark):
    trips = tables.trip_records(spark, data_dir("sf0.01"))
    counts = Counter((r.PULocationID, r.DOLocationID) for r in trips.select("PULocationID", "DOLocationID").collect())
    total = sum(counts.values())
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in sketches.heavy_hitter_routes(trips).collect()}
    assert len(got) <= 20
    for route, c in counts.items():
        if c > 0.01 * total:
            assert route in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * total and counts[route] >= 0.005 * total


def test_duration_median_is_exact(spark):
    trips = tables.trip_records(spark, data_dir("sf0.001"))
    got = {r.PULocationID: r.median_minutes for r in sketches.duration_by_zone(trips).collect()}
    by = {}
    for r in trips.collect():
        if r.tpep_dropoff_datetime > r.tpep_pickup_datetime:
            micros = (r.tpep_dropoff_datetime - r.tpep_pickup_datetime) // dt.timedelta(microseconds=1)
            by.setdefault(r.PULocationID, []).append(micros)
    for zone, values in by.items():
        assert got[zone] == float(np.median(np.array(values, dtype=np.float64))) / 60_000_000


def test_exact_medians_refine_large_groups(spark):
    # Small band and bucket sizes force several refinement rounds, including
    # a group of repeated values and a group with an even count.
    rows = [("a", v) for v in range(0, 10_000, 3)] + [("b", 7)] * 500 + [("c", v * v) for v in range(1001)]
    rows += [("d", 5), ("d", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in sketches.exact_medians(df, "g", "v", buckets=4, max_band=10).collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    assert got == {g: float(np.median(np.array(vs, dtype=np.float64))) for g, vs in by.items()}


def test_exact_medians_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 4), ("x", 2)], "g string, v long")
    got = {r.g: r.median for r in sketches.exact_medians(df, "g", "v", buckets=2, max_band=1).collect()}
    assert got == {None: 2.5, "x": 2.0}


def test_exact_medians_on_extreme_values(spark):
    big = 2**62
    rows = [("w", v) for v in (-big, -5, 0, 3, big, big - 1, 17)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sketches.exact_medians(df, "g", "v", buckets=8, max_band=2).collect()
    assert [(r.g, r.median) for r in got] == [("w", 3.0)]


def test_whole_rows_are_shuffled_only_where_a_hash_repeats(spark):
    trips = _trip(spark, [(5.0, 0.0, "a"), (5.0, 0.0, "a"), (5.0, -0.0, "a"), (NAN, 0.0, "a"), (NAN, 0.0, "a"), (None, 0.0, "b"), (None, 0.0, "b"), (7.0, 0.0, "b")])
    few, all_rows = quality.dedup_rows(trips), quality.dedup_rows(trips, most_repeated=0)
    found = [sorted(str(tuple(r)) for r in rows.collect()) for rows in (few, all_rows)]
    assert found[0] == found[1] and len(found[0]) == 5

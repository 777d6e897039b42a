"""The versioned zone dimension: merge cases, laws, replay, keys and as-of joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.operators import dimensions
from meterlake.operators.sequence import consecutive_ids
from meterlake.schemas import ZONE_DIM_SCHEMA
from meterlake.sources import tables
from tests.conftest import data_dir

T_EARLY, T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)


def _dim(spark, rows):
    full = [(k, f"b{h}", f"z{h}", "s", start, h, start, end, cur) for k, h, start, end, cur in rows]
    return spark.createDataFrame(full, ZONE_DIM_SCHEMA)


def _source(spark, rows):
    return spark.createDataFrame(
        [(k, f"b{h}", f"z{h}", "s", h) for k, h in rows],
        "location_id int, borough string, zone string, service_zone string, row_hash string",
    )


def _state(df):
    return sorted((r.location_id, r.row_hash, r.start_date, r.end_date, r.is_current) for r in df.collect())


def test_merge_cases(spark):
    before = _dim(
        spark,
        [(1, "a", T0, None, True), (2, "old", T_EARLY, T0, False), (2, "b", T0, None, True), (3, "c", T0, None, True)],
    )
    source = _source(spark, [(1, "a"), (2, "b2"), (4, "d")])
    after = dimensions.merge_copy(before, source, T1)
    assert _state(after) == [
        (1, "a", T0, None, True),
        (2, "b", T0, T1, False),
        (2, "b2", T1, None, True),
        (2, "old", T_EARLY, T0, False),
        (3, "c", T0, None, True),
        (4, "d", T1, None, True),
    ]
    again = dimensions.merge_copy(after, source, T1)
    assert _state(again) == _state(after)


def _sequential_merge(spark, lookup):
    accepted, _ = dimensions.split_source(lookup)
    dim = spark.createDataFrame([], ZONE_DIM_SCHEMA)
    for (snap,) in lookup.select("snapshot_at").distinct().orderBy("snapshot_at").collect():
        source = accepted.where(F.col("snapshot_at") == F.lit(snap)).drop("snapshot_at")
        dim = spark.createDataFrame(dimensions.merge_copy(dim, source, snap).collect(), ZONE_DIM_SCHEMA)
    return dim


def test_replay_equals_copy_by_copy_merge(spark):
    lookup = tables.zone_lookup(spark, data_dir("sf0.001"))
    accepted, _ = dimensions.split_source(lookup)
    replayed = dimensions.replay_dimension(accepted)
    merged = _sequential_merge(spark, lookup)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, merged.collect()))


def test_dimension_laws(spark):
    lookup = tables.zone_lookup(spark, data_dir("odd"))
    accepted, _ = dimensions.split_source(lookup)
    dim = dimensions.replay_dimension(accepted)
    assert dim.where("is_current").groupBy("location_id").count().where("count > 1").count() == 0
    w = Window.partitionBy("location_id").orderBy("start_date")
    overlaps = dim.withColumn("next_start", F.lead("start_date").over(w)).where(
        F.col("next_start").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("next_start")))
    )
    assert overlaps.count() == 0
    copies = [r[0] for r in lookup.select("snapshot_at").distinct().collect()]
    last = max(copies)
    source = accepted.where(F.col("snapshot_at") == F.lit(last)).drop("snapshot_at")
    assert _state(dimensions.merge_copy(dim, source, last)) == _state(dim)


def test_rejects_bad_ids_and_conflicts(spark):
    snap = dt.datetime(2026, 1, 1)
    lookup = spark.createDataFrame(
        [
            ("1", "Queens", "A", "x", snap, 2),
            ("1", "queens ", "A", "x", snap, 3),
            ("2", "Bronx", "B", "x", snap, 4),
            ("2", "Bronx", "Other", "x", snap, 5),
            ("1O9", "Bronx", "C", "x", snap, 6),
            (None, None, None, None, snap, 7),
        ],
        "LocationID string, Borough string, Zone string, service_zone string, snapshot_at timestamp, file_line long",
    )
    accepted, rejected = dimensions.split_source(lookup)
    assert sorted((r.file_line, r.reason) for r in rejected.collect()) == [
        (4, "conflict"),
        (5, "conflict"),
        (6, "bad_id"),
        (7, "bad_id"),
    ]
    assert [(r.location_id, r.borough) for r in accepted.collect()] == [(1, "Queens")]


def test_consecutive_ids_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("v"))
    numbered = consecutive_ids(df, ["k", "v"], "sk", partitions=7)
    expected = df.withColumn("sk", F.row_number().over(Window.orderBy("k", "v")))
    assert sorted(map(tuple, numbered.select("k", "v", "sk").collect())) == sorted(map(tuple, expected.collect()))


def test_as_of_join_picks_the_valid_version(spark):
    dim = _dim(spark, [(1, "a", T_EARLY, T0, False), (1, "b", T0, None, True)])
    trips = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1)), (1, dt.datetime(2024, 6, 1)), (1, T0), (2, T1), (None, T1)],
        "PULocationID int, tpep_pickup_datetime timestamp",
    )
    got = dimensions.attach_version_at(trips, dim, "PULocationID", "tpep_pickup_datetime", ["zone"])
    assert sorted((r.tpep_pickup_datetime, r.PULocationID is None, r.zone) for r in got.collect()) == [
        (dt.datetime(2023, 1, 1), False, None),
        (dt.datetime(2024, 6, 1), False, "za"),
        (T0, False, "zb"),
        (T1, False, None),
        (T1, True, None),
    ]

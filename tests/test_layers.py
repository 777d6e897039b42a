"""Sinks and layer jobs: write modes, registration, rerun safety."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlake.operators import dimensions, layers
from meterlake.plans import layers as jobs
from meterlake.schemas import BRONZE_TRIP_COLUMNS, SILVER_TRIP_SCHEMA
from meterlake.sources import sinks, tables
from tests.conftest import data_dir


def _kv(spark, rows):
    return spark.createDataFrame(rows, "year string, month string, v long")


def test_dynamic_overwrite_keeps_other_partitions(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    sinks.replace_table(_kv(spark, [("2025", "06", 1), ("2025", "07", 2)]), path, ["year", "month"])
    sinks.overwrite_partitions(_kv(spark, [("2025", "07", 3), ("2025", "08", 4)]), path, ["year", "month"])
    got = spark.read.schema("v long, year string, month string").parquet(path)
    assert sorted(map(tuple, got.collect())) == [(1, "2025", "06"), (3, "2025", "07"), (4, "2025", "08")]


def test_replace_and_append(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    sinks.append_rows(_kv(spark, [("2025", "06", 1)]), path)
    sinks.append_rows(_kv(spark, [("2025", "06", 1)]), path)
    assert spark.read.parquet(path).count() == 2
    sinks.replace_table(_kv(spark, [("2025", "06", 5)]), path)
    assert [r.v for r in spark.read.parquet(path).collect()] == [5]


def test_layer_files_are_compressed_with_zstd(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    sinks.append_rows(_kv(spark, [("2025", "06", 1)]), path)
    assert {name.split(".", 1)[1] for name in os.listdir(path) if name.startswith("part-")} == {"zstd.parquet"}


def test_bronze_rows_are_written_without_a_shuffle(spark, tmp_root, monkeypatch):
    written, replace = [], sinks.replace_table
    monkeypatch.setattr(sinks, "replace_table", lambda df, *a, **k: (written.append(df), replace(df, *a, **k)))
    raw = spark.createDataFrame([(1, f"trips/2026-0{m}/a.parquet") for m in (1, 2)], "VendorID int, source_path string")
    bronze = jobs.load_bronze_trips(raw, jobs.Warehouse(tmp_root), dt.datetime(2026, 12, 15))
    assert sorted(r.month for r in bronze.collect()) == ["01", "02"]
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()


def test_registered_table_sees_later_writes(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    sinks.replace_table(_kv(spark, [("2025", "06", 1)]), path, ["year", "month"], table="testdb.kv")
    assert spark.sql("SELECT count(*) FROM testdb.kv").first()[0] == 1
    sinks.append_rows(_kv(spark, [("2025", "07", 2)]), path, ["year", "month"], table="testdb.kv")
    assert spark.sql("SELECT count(*) FROM testdb.kv").first()[0] == 2
    month = spark.sql("SELECT month FROM testdb.kv WHERE v = 1").first()[0]
    assert month == "06"


def test_bronze_keeps_every_row_and_takes_year_month_from_the_folder(spark):
    raw = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 3), "trips/2026-13/a.parquet"), (1, dt.datetime(2026, 1, 3), "trips/2026-13/a.parquet")],
        "vendorid int, TPEP_PICKUP_DATETIME timestamp, source_path string",
    )
    bronze = layers.bronze_trips(raw, dt.datetime(2026, 12, 15))
    assert bronze.columns == BRONZE_TRIP_COLUMNS
    rows = bronze.collect()
    assert len(rows) == 2 and {(r.year, r.month, r.VendorID) for r in rows} == {("2026", "13", 1)}
    assert rows[0].fare_amount is None


@pytest.mark.parametrize("verify", ["stamp", "checksum"])
def test_silver_refresh_recovers_from_a_stopped_run(spark, verify):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), f"silver-recovery-{verify}"))
    bronze = jobs.load_bronze_trips(tables.trip_records(spark, data_dir("sf0.001")), wh)
    expected = sorted(map(tuple, layers.silver_trips(bronze).collect()))
    # A stopped run: one partition written only in part, another not at all.
    full = layers.silver_trips(bronze)
    part = full.where("year = '2025' AND month = '07'").limit(5)
    rest = full.where("NOT (year = '2025' AND month IN ('07', '08'))")
    sinks.append_rows(rest.unionByName(part), wh.path("silver.trips"), ["year", "month"])
    jobs.refresh_silver_trips(bronze, wh, verify)
    after = sinks.read_stored(spark, wh.path("silver.trips"), SILVER_TRIP_SCHEMA)
    assert sorted(map(tuple, after.collect())) == expected
    stamp = _mtimes(spark, wh.path("silver.trips"))
    jobs.refresh_silver_trips(bronze, wh, verify)
    assert _mtimes(spark, wh.path("silver.trips")) == stamp


def test_silver_refresh_follows_a_reloaded_bronze_month(spark):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), "silver-follows-reload"))
    raw = tables.trip_records(spark, data_dir("sf0.001"))
    bronze = jobs.load_bronze_trips(raw, wh, dt.datetime(2026, 1, 1))
    jobs.refresh_silver_trips(bronze, wh)
    bronze = jobs.reload_bronze_month(raw, wh, "2025-11", dt.datetime(2026, 2, 1))
    silver = jobs.refresh_silver_trips(bronze, wh)
    stamps = {(r.year, r.month, r.ingestion_date) for r in silver.select("year", "month", "ingestion_date").distinct().collect()}
    assert ("2025", "11", dt.datetime(2026, 2, 1)) in stamps and ("2025", "11", dt.datetime(2026, 1, 1)) not in stamps
    assert silver.count() == raw.count()


def _mtimes(spark, path):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "modificationTime")
    return sorted(map(tuple, files.collect()))


def test_reload_month_touches_one_partition(spark):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), "reload"))
    raw = tables.trip_records(spark, data_dir("sf0.001"))
    earlier, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    jobs.load_bronze_trips(raw, wh, earlier)
    out = jobs.reload_bronze_month(raw, wh, "2025-11", later)
    stamps = {(r.year, r.month, r.ingestion_date) for r in out.select("year", "month", "ingestion_date").distinct().collect()}
    assert ("2025", "11", later) in stamps
    assert all(d == earlier for y, mo, d in stamps if (y, mo) != ("2025", "11"))
    assert out.count() == raw.count()


def test_merge_job_builds_then_merges_new_copies_and_reruns_as_no_op(spark):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), "merge-rerun"))
    lookup = tables.zone_lookup(spark, data_dir("sf0.001"))
    copies = sorted(r[0] for r in lookup.select("snapshot_at").distinct().collect())
    jobs.merge_zone_copies(lookup.where(F.col("snapshot_at") <= F.lit(copies[2])), wh)
    merged = sorted(map(tuple, jobs.merge_zone_copies(lookup, wh).collect()), key=str)
    accepted, _ = dimensions.split_source(lookup)
    replayed = sorted(map(tuple, dimensions.replay_dimension(accepted).collect()), key=str)
    assert merged == replayed and len(merged) > 0
    versions = sinks.committed_versions(spark, wh.path("silver.zone"))
    assert len(versions) >= 2
    again = sorted(map(tuple, jobs.merge_zone_copies(lookup, wh).collect()), key=str)
    assert again == merged and sinks.committed_versions(spark, wh.path("silver.zone")) == versions


@pytest.mark.parametrize("order", [[4, 3, 2, 1, 0], [2, 0, 4, 1, 3, 2]])
def test_zone_copies_may_arrive_in_any_order(spark, order):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), f"merge-order-{order[0]}"))
    lookup = tables.zone_lookup(spark, data_dir("sf0.001"))
    copies = sorted(r[0] for r in lookup.select("snapshot_at").distinct().collect())
    for place in order:
        merged = jobs.merge_zone_copies(lookup.where(F.col("snapshot_at") == F.lit(copies[place])), wh)
    accepted, rejected = dimensions.split_source(lookup)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, dimensions.replay_dimension(accepted).collect()), key=str)
    assert sorted(map(tuple, jobs.zone_rejects(spark, wh).collect()), key=str) == sorted(map(tuple, rejected.collect()), key=str)


def test_gold_fact_keeps_every_silver_row(spark):
    root = data_dir("sf0.001")
    fact = jobs.run_gold_fact_trips(spark, root)
    assert fact.count() == tables.trip_records(spark, root).count()
    keyed = fact.where(F.col("zone_sk").isNotNull())
    assert keyed.select("PULocationID", "zone_sk").distinct().groupBy("PULocationID").count().where("count > 1").count() == 0


def test_fact_ordered_by_zone_opens_few_files(spark):
    root = data_dir("sf0.01")
    lookups = jobs.run_gold_fact_layout(spark, root)
    trips, read, total, files = lookups.agg(F.sum("trips"), F.sum("files_read"), F.sum("files_total"), F.max("files_total")).first()
    assert trips == tables.trip_records(spark, root).count()
    assert files <= 200 and read < total / 10
    assert lookups.where("files_read < 1").count() == 0


def test_held_month_is_kept_apart_until_it_passes(spark):
    wh = jobs.Warehouse(os.path.join(spark.sparkContext.getCheckpointDir(), "held-month"))
    rows = [(1, 1, 1, 1, dt.datetime(2026, month, 3), f"trips/2026-{month:02d}/a.parquet") for month in (1, 2) for _ in range(20)]
    late = [(1, 1, 1, 1, dt.datetime(2026, 1, 3), "trips/2026-02/a.parquet")] * 2
    schema = "VendorID int, RatecodeID bigint, PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp, source_path string"

    def run(trips):
        return {r.folder: (r.released, r.silver_rows) for r in jobs.release_checked_months(spark.createDataFrame(trips, schema), wh).collect()}

    assert run(rows + late) == {"2026-01": (True, 20), "2026-02": (False, 0)}
    held = spark.table("quarantine.trip_months")
    assert {(r.folder, r.failed) for r in held.collect()} == {("2026-02", "outside")} and held.count() == 22
    assert run(rows + late[:1]) == {"2026-01": (True, 20), "2026-02": (True, 21)}
    assert spark.table("quarantine.trip_months").count() == 0


def test_later_writes_are_visible_through_the_name_after_a_refresh(spark, tmp_root):
    path = os.path.join(tmp_root, "t2")
    sinks.replace_table(_kv(spark, [("2025", "06", 1)]), path, ["year", "month"], table="testdb.kv2")
    sinks.append_rows(_kv(spark, [("2025", "09", 2)]), path, ["year", "month"])
    sinks.refresh_table(spark, "testdb.kv2", partitioned=True)
    assert spark.sql("SELECT count(*) FROM testdb.kv2").first()[0] == 2
    sinks.register_table(spark, "testdb.kv2", path, _kv(spark, []).schema, ["year", "month"])
    assert spark.sql("SELECT count(*) FROM testdb.kv2").first()[0] == 2


def test_partition_audit_statuses(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    cols = "year string, month string, ingestion_date timestamp"
    bronze = spark.createDataFrame(
        [("2025", "06", t1), ("2025", "06", t1), ("2025", "07", t1), ("2025", "08", t1), ("2025", "09", t1), ("2025", "10", t2)],
        cols,
    )
    silver = spark.createDataFrame(
        [("2025", "06", t1), ("2025", "06", t1), ("2025", "08", t1), ("2025", "08", t1), ("2025", "10", t1), ("2024", "01", t1)],
        cols,
    )
    got = {(r.year, r.month): (r.bronze_rows, r.silver_rows, r.status) for r in layers.audit_partitions(bronze, silver).collect()}
    assert got == {
        ("2025", "06"): (2, 2, "complete"),
        ("2025", "07"): (1, 0, "missing"),
        ("2025", "08"): (1, 2, "excess"),
        ("2025", "09"): (1, 0, "missing"),
        ("2025", "10"): (1, 1, "stale"),
        ("2024", "01"): (0, 1, "orphan"),
    }
    partial = layers.audit_partitions(bronze, silver.where("month = '06'").limit(1))
    assert {r.status for r in partial.where("month = '06'").collect()} == {"partial"}

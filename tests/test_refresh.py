"""Scheduled runs that know only the landing area and the stored tables."""

from __future__ import annotations

import datetime as dt
import os

from meterlake.plans import layers, refresh
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources import tables
from tests.conftest import data_dir


def _files(spark, path):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "modificationTime")
    return set(map(tuple, found.collect()))


def test_runs_without_names_carry_new_months_through_and_leave_the_rest(spark):
    root = os.path.join(spark.sparkContext.getCheckpointDir(), "scheduled")
    trips = tables.trip_records(spark, data_dir("sf0.001"))
    for month in ("2025-06", "2025-07"):
        rows = trips.where(f"source_path like 'trips/{month}/%'").select(*TRIP_COLUMNS)
        rows.write.parquet(f"{root}/publisher/trip-data/tripdata_{month}.parquet")
    sizes = [trips.where(f"source_path like 'trips/{m}/%'").count() for m in ("2025-06", "2025-07")]
    catalog = spark.createDataFrame(
        [("2025-06", dt.datetime(2025, 7, 1)), ("2025-07", dt.datetime(2025, 8, 5))], "month string, published_at timestamp"
    )
    warehouse = layers.Warehouse(f"{root}/warehouse")

    def run(as_of=None):
        for name in refresh.LAYER_TABLES:  # as a new process finds the catalog
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        lookup = tables.zone_lookup(spark, data_dir("sf0.001"))
        counts = refresh.scheduled_refresh(spark, lookup, catalog, root, f"{root}/landing", warehouse, as_of=as_of)
        return dict(map(tuple, counts.collect()))

    first = run(dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc))
    assert [first[t] for t in ("bronze.trips", "silver.trips", "gold.fact_trips")] == [sizes[0]] * 3
    june = _files(spark, warehouse.path("silver.trips"))
    second = run()
    assert [second[t] for t in ("bronze.trips", "silver.trips", "gold.fact_trips")] == [sum(sizes)] * 3
    stored = _files(spark, warehouse.path("silver.trips"))
    assert june < stored
    assert run() == second and _files(spark, warehouse.path("silver.trips")) == stored


def test_republished_month_is_replaced_alone_and_once(spark):
    root = os.path.join(spark.sparkContext.getCheckpointDir(), "republished")
    warehouse, landing = layers.Warehouse(f"{root}/warehouse"), f"{root}/landing"
    trips = tables.trip_records(spark, data_dir("sf0.001"))
    for month in ("2025-06", "2025-07"):
        trips.where(f"source_path like 'trips/{month}/%'").select(*TRIP_COLUMNS).write.parquet(f"{landing}/trips/{month}")
    dimension = layers.merge_zone_copies(tables.zone_lookup(spark, data_dir("sf0.001")), warehouse)
    refresh.carry_through(spark, landing, dimension, warehouse, dt.datetime(2026, 1, 1))
    stored = {t: _files(spark, warehouse.path(t)) for t in ("bronze.trips", "silver.trips", "gold.fact_trips")}

    # The new release leaves out ten rows and holds three others twice more.
    old = spark.read.parquet(f"{landing}/trips/2025-07").orderBy("tpep_pickup_datetime", "fare_amount", "trip_distance")
    kept = old.offset(10)
    kept.union(kept.limit(3)).union(kept.limit(3)).write.parquet(f"{root}/publisher/trip-data/tripdata_2025-07.parquet")
    released = [("2025-06", dt.datetime(2025, 7, 1)), ("2025-07", dt.datetime.now())]
    catalog = spark.createDataFrame(released, "month string, published_at timestamp")

    def run():
        return refresh.replace_republished_months(spark, catalog, root, landing, warehouse)

    before = old.count()
    (change,) = run().collect()
    assert (change.month, change.old_rows, change.new_rows, change.removed, change.added) == ("2025-07", before, before - 4, 10, 6)
    june = trips.where("source_path like 'trips/2025-06/%'").count()
    for table, files in stored.items():
        now = _files(spark, warehouse.path(table))
        assert {f for f in files if "month=06" in f[0]} == {f for f in now if "month=06" in f[0]}
        assert not {f for f in files if "month=07" in f[0]} & now
        assert spark.table(table).count() == june + before - 4

    assert run().count() == 0
    assert _files(spark, warehouse.path("gold.fact_trips")) == now


def test_command_line_run_stores_its_counts(spark):
    root = os.path.join(spark.sparkContext.getCheckpointDir(), "command-line")
    spark.createDataFrame([], "month string, published_at timestamp").write.parquet(f"{root}/months")
    refresh.main([
        f"--lookup={data_dir('sf0.001')}/zone_lookup.parquet", f"--catalog={root}/months", f"--publisher={root}",
        f"--landing={root}/landing", f"--warehouse={root}/warehouse", "--as-of=2025-07-01",
    ])
    runs = spark.read.parquet(f"{root}/warehouse/audit/refresh_runs").collect()
    assert {r.table_name: r.row_count > 0 for r in runs} == {t: t.endswith("zone") for t in refresh.LAYER_TABLES}

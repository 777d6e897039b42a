"""Scheduled work on the whole lakehouse.

``scheduled_refresh`` lands new months and carries them through every layer.  It works
from the landing area and the stored tables alone, so each run can be a process of its
own; ``python -m meterlake.plans.refresh --help`` runs it from a scheduler.
``replace_republished_months`` does the same for landed months that the publisher has
replaced since.  ``full_refresh`` takes the trip rows from its caller instead and
rebuilds bronze from them.

A step that raises stops the run.  A stopped or repeated run leaves nothing half done for
good: the next one finds what is missing or older than its source, and a run that finds
nothing new leaves every table as it was.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import ingestion
from meterlake.operators.quality import month_changes
from meterlake.plans import ingestion as ingestion_plan
from meterlake.plans import layers
from meterlake.plans.layers import Warehouse
from meterlake.schemas import MONTH_CHANGE_SCHEMA, REFRESH_RUN_SCHEMA
from meterlake.session import use_utc
from meterlake.sources import sinks
from meterlake.sources.landing import list_files
from meterlake.sources.trips import read_trip_files
from meterlake.sources.zones import latest_copy

LAYER_TABLES = ["bronze.trips", "bronze.zone", "silver.trips", "silver.zone", "gold.fact_trips"]


def full_refresh(
    spark: SparkSession,
    raw_trips: DataFrame,
    lookup: DataFrame,
    listing: DataFrame | None,
    catalog: DataFrame,
    publisher_root: str,
    landing_root: str,
    wh: Warehouse,
    n: int = ingestion_plan.BATCH,
    as_of=None,
) -> DataFrame:
    """Run every step and return (table_name, row_count) per layer table.

    ``as_of`` is the run's clock and load stamp (default: now); reruns that
    must leave tables identical pass the same value.
    """
    as_of = ingestion_plan.run_clock(as_of)
    current = ingestion_plan.current_listing(spark, listing, landing_root)
    ingestion_plan.ingest_next_months(spark, current, catalog, publisher_root, landing_root, n, as_of=as_of).collect()
    bronze = layers.load_bronze_trips(raw_trips, wh, as_of)
    layers.load_bronze_zone(lookup, wh, as_of)
    silver = layers.refresh_silver_trips(bronze, wh)
    dimension = layers.merge_zone_copies(lookup, wh)
    layers.build_gold_fact(silver, dimension, wh)
    return layers.registered_counts(spark, LAYER_TABLES)


def scheduled_refresh(
    spark: SparkSession,
    lookup: DataFrame,
    catalog: DataFrame,
    publisher_root: str,
    landing_root: str,
    wh: Warehouse,
    n: int = ingestion_plan.BATCH,
    as_of=None,
) -> DataFrame:
    """Land up to ``n`` missing months and carry them through every layer.

    Reads the trips from the landing area after ingestion, and loads only months
    that are new or were replaced.  Of the zone lookup, the latest copy up to
    ``as_of`` (default: now) is loaded and merged.  Registers all five tables and
    returns (table_name, row_count) for each.
    """
    as_of = ingestion_plan.run_clock(as_of)
    ingestion_plan.ingest_next_months(spark, list_files(spark, landing_root), catalog, publisher_root, landing_root, n, as_of=as_of)
    copy = latest_copy(lookup.where(F.col("snapshot_at") <= F.lit(as_of).cast("timestamp")))
    layers.load_bronze_zone(copy, wh, as_of)
    carry_through(spark, landing_root, layers.merge_zone_copies(copy, wh), wh, as_of)
    return layers.registered_counts(spark, LAYER_TABLES)


def carry_through(spark: SparkSession, landing_root: str, dimension: DataFrame, wh: Warehouse, as_of=None) -> None:
    """Bring the trip tables of all layers up to date with the landing area, month by month."""
    bronze = layers.load_landed_months(spark, landing_root, wh, as_of)
    layers.refresh_gold_fact(layers.refresh_silver_trips(bronze, wh), dimension, wh)


def replace_republished_months(
    spark: SparkSession, catalog: DataFrame, publisher_root: str, landing_root: str, wh: Warehouse, as_of=None
) -> DataFrame:
    """Replace landed months that the publisher has released anew, in the landing area and in every layer.

    Returns one row per month replaced by this run: the release, the rows before and
    after, how many of them differ and by how much the fares changed.  The latest such
    row of each month stays in ``audit.month_changes``.  Other months keep their files.
    ``as_of`` (default: now) must differ from the load time of the months it replaces.
    """
    as_of = ingestion_plan.run_clock(as_of)
    due = ingestion.republished_months(list_files(spark, landing_root), catalog, as_of)
    months = due.orderBy("month").collect()  # one row per month
    report = wh.path("audit.month_changes")
    if months:
        paths = {r["month"]: r for r in ingestion.month_paths(due).collect()}
        source = {month: f"{publisher_root.rstrip('/')}/{r['source_path']}" for month, r in paths.items()}

        def rows(path_of) -> DataFrame:
            return reduce(DataFrame.union, (read_trip_files(spark, path_of(m)).withColumn("month", F.lit(m)) for m in source))

        changes = month_changes(rows(lambda m: f"{landing_root.rstrip('/')}/trips/{m}"), rows(source.get))
        stamped = spark.createDataFrame(months, "month string, published_at timestamp").join(changes, "month")
        sinks.overwrite_partitions(stamped.select(*MONTH_CHANGE_SCHEMA.names).coalesce(1), report, ["month"], table="audit.month_changes")
        landing = ingestion.Landing(spark, landing_root)
        for month in source:
            landing.land(source[month], paths[month]["landing_path"])
    carry_through(spark, landing_root, layers.current_dimension(spark, wh), wh, as_of)
    if not months:
        return spark.createDataFrame([], MONTH_CHANGE_SCHEMA)
    return sinks.read_stored(spark, report, MONTH_CHANGE_SCHEMA).where(F.col("month").isin([r["month"] for r in months]))


def main(args: list[str] | None = None) -> None:
    """One scheduled run from the command line; its table counts are added to ``audit.refresh_runs``."""
    parser = argparse.ArgumentParser(description="Land new months and carry them through every layer.")
    for name, text in {
        "lookup": "Parquet table of the zone lookup copies",
        "catalog": "Parquet table of the publisher's months",
        "publisher": "folder that holds the publisher's files",
        "landing": "landing area",
        "warehouse": "folder of the layer tables",
    }.items():
        parser.add_argument(f"--{name}", required=True, help=text)
    parser.add_argument("--months", type=int, default=ingestion_plan.BATCH, help="most months to attempt")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="the run's clock in UTC (default: now)")
    given = parser.parse_args(args)
    as_of = ingestion_plan.run_clock(given.as_of and given.as_of.replace(tzinfo=timezone.utc))
    spark = use_utc(SparkSession.builder.appName("scheduled-refresh").getOrCreate())
    wh = Warehouse(given.warehouse)
    lookup, catalog = spark.read.parquet(given.lookup), spark.read.parquet(given.catalog)
    counts = scheduled_refresh(spark, lookup, catalog, given.publisher, given.landing, wh, given.months, as_of)
    rows = counts.withColumn("as_of", F.lit(as_of).cast("timestamp")).select(*REFRESH_RUN_SCHEMA.names)
    sinks.append_rows(rows.coalesce(1), wh.path("audit.refresh_runs"))


if __name__ == "__main__":
    main()

"""Reports from stored sums and sketches instead of all trips.

Borough and month totals follow added and replaced months.  The trips of each landing folder are stored as exact partial sums per pickup zone and
month, one partition a folder.  A month that arrives or is replaced rewrites its own
partition from its own rows; the totals are then added up from the partial sums, a few
hundred rows a folder.  So updates may come in any order and be repeated, and totals
follow the boroughs that the zones have now.

Reports on any span of months merge one stored summary per month.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.columns import folder_of
from meterlake.operators import analytics, dimensions, sketches
from meterlake.plans.layers import Warehouse
from meterlake.plans.sql import folder_sql, money_sql, month_sql, zone_dim_sql
from meterlake.schemas import SOURCE_PATH
from meterlake.session import new_run_folder
from meterlake.sources import sinks, tables

AS_OF = datetime(2027, 1, 12, tzinfo=timezone.utc)
PARTIALS, TOTALS = "report.zone_month_partials", "report.borough_month_totals"


def store_totals(trips: DataFrame, current: DataFrame, wh: Warehouse) -> DataFrame:
    """Store partial sums and totals of all trips, which carry their ``source_path``."""
    partials = analytics.zone_month_partials(trips.withColumn("folder", folder_of(SOURCE_PATH)), "folder")
    sinks.replace_table(partials.hint("rebalance", "folder"), wh.path(PARTIALS), ["folder"], table=PARTIALS)
    return _store_sums(current, wh)


def update_month(month: str, trips: DataFrame, current: DataFrame, wh: Warehouse) -> DataFrame:
    """Let ``trips`` take the place of all trips of the landing folder ``month`` in the stored totals."""
    partials = analytics.zone_month_partials(trips)
    # A row that counts nothing makes sure that a month left without trips is replaced, too.
    nothing = partials.sparkSession.createDataFrame([(None, None, 0, 0, 0)], partials.schema)
    stamped = partials.union(nothing).withColumn("folder", F.lit(month))
    sinks.overwrite_partitions(stamped.coalesce(1), wh.path(PARTIALS), ["folder"], table=PARTIALS)
    return _store_sums(current, wh)


def _store_sums(current: DataFrame, wh: Warehouse) -> DataFrame:
    spark = current.sparkSession
    partials = spark.table(PARTIALS).where("n > 0")
    totals = analytics.in_currency(analytics.add_up_boroughs(partials, current))
    sinks.replace_table(totals.coalesce(1), wh.path(TOTALS), table=TOTALS)
    return sinks.read_stored(spark, wh.path(TOTALS), totals.schema)


def run_report_totals_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Stored borough and month totals after every month that the publisher added or replaced."""
    wh = Warehouse(new_run_folder(spark, "totals-upkeep"))
    current = dimensions.current_from_copies(tables.zone_lookup(spark, root)).select("location_id", "borough").checkpoint()
    released = tables.publisher_trips(spark, root).where(F.col("published_at") <= F.lit(AS_OF).cast("timestamp"))
    totals = store_totals(tables.trip_records(spark, root), current, wh)
    newest = released.groupBy("month").agg(F.max("published_at").alias("published_at")).orderBy("month")
    for month, published_at in newest.collect():  # one row per month
        trips = released.where((F.col("month") == month) & (F.col("published_at") == F.lit(published_at))).drop("month")
        totals = update_month(month, trips, current, wh)
    return totals


def run_any_period_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fare, routes and median fare of every span of months, from one stored summary per month."""
    path = Warehouse(new_run_folder(spark, "month-summaries")).path("report.month_summaries")
    summaries = sketches.month_summaries(tables.trip_records(spark, root))
    sinks.replace_table(summaries.coalesce(1), path, table="report.month_summaries")
    return sketches.span_report(sinks.read_stored(spark, path, summaries.schema))


REPORT_TOTALS_UPKEEP_SQL = f"""
WITH {zone_dim_sql()},
newest AS (
    SELECT month, max(published_at) AS published_at FROM publisher_trips
    WHERE published_at <= '2027-01-12 00:00:00+00'::TIMESTAMPTZ GROUP BY month
),
trips AS (
    SELECT PULocationID, tpep_pickup_datetime, fare_amount, trip_distance FROM trip_records
    WHERE {folder_sql('source_path')} NOT IN (SELECT month FROM newest)
    UNION ALL
    SELECT PULocationID, tpep_pickup_datetime, fare_amount, trip_distance FROM publisher_trips JOIN newest USING (month, published_at)
)
SELECT z.borough, {month_sql('t.tpep_pickup_datetime')} AS month, count(*)::BIGINT AS trips,
       {money_sql('t.fare_amount')} AS fare, {money_sql('t.trip_distance')} AS distance
FROM trips t LEFT JOIN (SELECT * FROM zone_dim WHERE is_current) z ON t.PULocationID = z.location_id
GROUP BY 1, 2
"""

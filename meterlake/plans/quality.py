"""Schema, fingerprint and data-quality views of the raw trip rows and the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import dimensions, layers, quality
from meterlake.plans.layers import Warehouse
from meterlake.plans.sql import (
    TRIP_COLUMN_LIST,
    ZONE_DIM_CTE,
    clean_sql,
    fingerprint_sql,
    folder_sql,
    month_sql,
)
from meterlake.schemas import SOURCE_PATH, ZONE_NAME_COLUMNS
from meterlake.session import new_run_folder, shared_root
from meterlake.sources import sinks, tables
from meterlake.sources.trips import conform
from meterlake.sources.zones import latest_copy


def run_trips_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows under the declared 20-column schema, matched ignoring case."""
    return conform(tables.trip_records(spark, root))


def run_folder_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Trips per landing folder with the year and month text split from it."""
    return quality.folder_counts(tables.trip_records(spark, root))


def run_zone_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed, title-cased names of the latest lookup copy."""
    latest = latest_copy(tables.zone_lookup(spark, root))
    return dimensions.clean_names(latest).select("file_line", *ZONE_NAME_COLUMNS)


def run_trip_row_hash(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 fingerprint of each trip row's 20 columns."""
    hashed = layers.trip_hash(tables.trip_records(spark, root))
    return hashed.select(SOURCE_PATH, "PULocationID", "tpep_pickup_datetime", "row_hash")


def run_trips_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows violating the declared non-null fields, quarantined whole and apart from bronze."""
    rows = layers.null_violations(tables.trip_records(spark, root))
    path = Warehouse(new_run_folder(spark, "null-violations")).path("quarantine.trip_null_violations")
    sinks.replace_table(rows.hint("rebalance"), path, table="quarantine.trip_null_violations")
    return sinks.read_stored(spark, path, rows.schema).select(SOURCE_PATH, "tpep_pickup_datetime", "violated")


def run_late_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips per (landing folder, pickup month) where the two differ."""
    return quality.late_trips(tables.trip_records(spark, root))


def run_duplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Groups of exactly repeated trip rows with their number of copies."""
    return quality.duplicate_groups(tables.trip_records(spark, root))


def run_trips_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows with exact repeats collapsed to one."""
    return quality.dedup_rows(tables.trip_records(spark, root))


def run_dropoff_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff ids with no current zone version, counted by role."""
    accepted, _ = dimensions.split_source(tables.zone_lookup(spark, root))
    shared_root(spark)
    current = dimensions.current_versions(dimensions.replay_dimension(accepted)).checkpoint()
    return quality.unmatched_ids_by_role(tables.trip_records(spark, root), current)


def run_fare_quality_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder, counts of suspicious trip values."""
    return quality.suspicious_values(tables.trip_records(spark, root))


def run_zone_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed or changed between consecutive lookup copies."""
    accepted, rejected = dimensions.split_source(tables.zone_lookup(spark, root))
    return dimensions.snapshot_changes(accepted, rejected)


# --- result SQL: the same results stated in DuckDB SQL, for tests ---

TRIPS_DECLARED_SCHEMA_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trip_records"

FOLDER_PARTITIONS_SQL = f"""
WITH f AS (SELECT {folder_sql('source_path')} AS folder FROM trip_records)
SELECT folder, substr(folder, 1, 4) AS year, substr(folder, 6, 2) AS month, count(*)::BIGINT AS trips
FROM f GROUP BY 1, 2, 3
"""

ZONE_CLEAN_TEXT_SQL = f"""
SELECT file_line, {clean_sql('Borough')} AS Borough, {clean_sql('Zone')} AS Zone, {clean_sql('service_zone')} AS service_zone
FROM zone_lookup WHERE snapshot_at = (SELECT max(snapshot_at) FROM zone_lookup)
"""

TRIP_ROW_HASH_SQL = f"""
SELECT source_path, PULocationID, tpep_pickup_datetime, {fingerprint_sql()} AS row_hash FROM trip_records
"""

TRIPS_NULL_VIOLATIONS_SQL = """
SELECT source_path, tpep_pickup_datetime,
       concat_ws(',', CASE WHEN VendorID IS NULL THEN 'VendorID' END, CASE WHEN RatecodeID IS NULL THEN 'RatecodeID' END,
                 CASE WHEN PULocationID IS NULL THEN 'PULocationID' END,
                 CASE WHEN DOLocationID IS NULL THEN 'DOLocationID' END) AS violated
FROM trip_records
WHERE VendorID IS NULL OR RatecodeID IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL
"""

LATE_TRIPS_SQL = f"""
SELECT {folder_sql('source_path')} AS folder, {month_sql('tpep_pickup_datetime')} AS pickup_month, count(*)::BIGINT AS trips
FROM trip_records GROUP BY 1, 2 HAVING folder <> pickup_month
"""

DUPLICATE_TRIPS_SQL = f"""
WITH h AS (SELECT *, {fingerprint_sql()} AS row_hash FROM trip_records)
SELECT row_hash, source_path, tpep_pickup_datetime, count(*)::BIGINT AS copies
FROM h GROUP BY {TRIP_COLUMN_LIST}, source_path, row_hash HAVING count(*) >= 2
"""

TRIPS_DEDUP_SQL = f"""
WITH h AS (SELECT *, {fingerprint_sql()} AS row_hash FROM trip_records)
SELECT {TRIP_COLUMN_LIST}, source_path FROM h GROUP BY {TRIP_COLUMN_LIST}, source_path, row_hash
"""

DROPOFF_ORPHANS_SQL = f"""
WITH {ZONE_DIM_CTE}, cur AS (SELECT location_id FROM zone_dim WHERE is_current),
roles AS (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM trip_records
    UNION ALL SELECT 'dropoff', DOLocationID FROM trip_records
)
SELECT role, location_id, count(*)::BIGINT AS trips FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.location_id = r.location_id)
GROUP BY 1, 2
"""

FARE_QUALITY_BY_MONTH_SQL = f"""
SELECT {folder_sql('source_path')} AS folder, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE fare_amount IS NULL)::BIGINT AS null_fare,
       count(*) FILTER (WHERE isnan(fare_amount))::BIGINT AS nan_fare,
       count(*) FILTER (WHERE fare_amount < 0)::BIGINT AS negative_fare,
       count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance,
       count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime)::BIGINT AS bad_duration,
       count(*) FILTER (WHERE passenger_count IS NULL)::BIGINT AS null_block
FROM trip_records GROUP BY 1
"""

ZONE_SNAPSHOT_DIFF_SQL = f"""
WITH {ZONE_DIM_CTE},
copies AS (SELECT DISTINCT snapshot_at FROM zone_lookup),
pairs AS (
    SELECT * FROM (SELECT snapshot_at AS later, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier FROM copies)
    WHERE earlier IS NOT NULL
),
newv AS (SELECT p.later, a.id, a.h FROM pairs p JOIN accepted a ON a.snapshot_at = p.later),
oldv AS (SELECT p.later, a.id, a.h FROM pairs p JOIN accepted a ON a.snapshot_at = p.earlier),
cmp AS (
    SELECT coalesce(n.later, o.later) AS later, coalesce(n.id, o.id) AS id,
           CASE WHEN o.h IS NULL THEN 'added' WHEN n.h IS NULL THEN 'removed' WHEN o.h <> n.h THEN 'changed' END AS change
    FROM newv n FULL OUTER JOIN oldv o ON n.later = o.later AND n.id = o.id
),
skip AS (
    SELECT p.later, c.id FROM pairs p JOIN conflicts c ON c.snapshot_at = p.later
    UNION SELECT p.later, c.id FROM pairs p JOIN conflicts c ON c.snapshot_at = p.earlier
)
SELECT later AS snapshot_at, id AS location_id, change FROM cmp
WHERE change IS NOT NULL AND NOT EXISTS (SELECT 1 FROM skip s WHERE s.later = cmp.later AND s.id = cmp.id)
"""

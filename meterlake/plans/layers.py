"""Layer jobs: bronze, silver and gold tables in a warehouse folder.

A warehouse is a folder with one sub-folder per ``layer/table``.  Jobs write
through the sinks and register the tables under ``layer.table`` names.
Trip tables are partitioned by the landing folder's year and month.  The
tasks that read the rows also write them, each with a file per month it
meets, so no trip row is shuffled on its way into a layer.

The zone dimension is rewritten as a whole on every change, so each change
is written to a new version folder; a version counts only once its write
committed, and the newest committed version is the table.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.columns import folder_of
from meterlake.operators import dimensions, layers
from meterlake.operators.ingestion import LANDED_FILE_PATTERN
from meterlake.operators.joins import broadcast_checked
from meterlake.operators.quality import folder_checks, row_changes
from meterlake.operators.sequence import consecutive_ids
from meterlake.plans.sql import ZONE_DIM_CTE, bronze_sql, clean_sql, fingerprint_sql, folder_sql, id_sql, month_sql, zone_dim_sql
from meterlake.schemas import (
    BRONZE_TRIP_SCHEMA,
    BRONZE_ZONE_SCHEMA,
    FACT_TRIP_SCHEMA,
    SILVER_TRIP_HASHED,
    SILVER_TRIP_SCHEMA,
    SOURCE_PATH,
    ZONE_COPY_SCHEMA,
    ZONE_DIM_COLUMNS,
    ZONE_DIM_SCHEMA,
    ZONE_REJECT_SCHEMA,
)
from meterlake.session import new_run_folder, use_utc
from meterlake.sources import sinks, tables
from meterlake.sources.landing import list_files
from meterlake.sources.trips import read_trip_files
from meterlake.sources.zones import latest_copy

# Load time used by the runnable examples, so reruns give identical tables.
# Jobs called without ``as_of`` stamp rows with the time of the run.
AS_OF = datetime(2026, 12, 15, tzinfo=timezone.utc)
PARTITIONS = ["year", "month"]


class Warehouse:
    """Folder layout of the layer tables: ``<root>/<layer>/<table>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"


# --- bronze ------------------------------------------------------------------


def load_bronze_trips(raw: DataFrame, wh: Warehouse, as_of=None) -> DataFrame:
    """Replace ``bronze.trips`` with every raw trip row, typed and partitioned."""
    spark = raw.sparkSession
    rows = layers.bronze_trips(raw, as_of)
    sinks.replace_table(rows, wh.path("bronze.trips"), PARTITIONS, table="bronze.trips")
    return sinks.read_stored(spark, wh.path("bronze.trips"), BRONZE_TRIP_SCHEMA)


def reload_bronze_month(raw: DataFrame, wh: Warehouse, folder: str, as_of=None) -> DataFrame:
    """Rebuild one landing folder's partition of ``bronze.trips``; others stay as they are."""
    spark = raw.sparkSession
    rows = layers.bronze_trips(raw.where(folder_of(SOURCE_PATH) == folder), as_of)
    sinks.overwrite_partitions(rows, wh.path("bronze.trips"), PARTITIONS)
    if spark.catalog.tableExists("bronze.trips"):
        sinks.refresh_table(spark, "bronze.trips", partitioned=True)
    return sinks.read_stored(spark, wh.path("bronze.trips"), BRONZE_TRIP_SCHEMA)


def _written_months(spark: SparkSession, path: str, pick) -> DataFrame:
    """When the files of each month of a stored trip table were written: ``month`` and, by ``pick``, ``written_at``."""
    month = F.concat_ws("-", *(F.regexp_extract("path", f"(?:^|/){c}=([^/]+)/", 1) for c in PARTITIONS))
    return list_files(spark, path).groupBy(month.alias("month")).agg(pick("modified_at").alias("written_at"))


def load_landed_months(spark: SparkSession, landing_root: str, wh: Warehouse, as_of=None) -> DataFrame:
    """Bring ``bronze.trips`` up to date with the landing area.

    Loads each landed month that bronze lacks, or whose newest file was written
    after the month was last loaded; all others keep their files and stamps.
    Both times come from the file listings, so no run's clock matters.
    """
    path = wh.path("bronze.trips")
    loaded = _written_months(spark, path, F.min)
    month = F.regexp_extract("path", LANDED_FILE_PATTERN, 1)
    landed = list_files(spark, landing_root).where(month != "").groupBy(month.alias("month")).agg(F.max("modified_at").alias("landed_at"))
    due = landed.join(loaded, "month", "left").where("written_at is null or landed_at > written_at")
    folders = [f"{landing_root.rstrip('/')}/trips/{r['month']}" for r in due.orderBy("month").collect()]  # one row per month
    if folders:
        rows = layers.bronze_trips(read_trip_files(spark, folders), as_of)
        sinks.overwrite_partitions(rows, path, PARTITIONS)
    elif not sinks.path_exists(spark, path):
        sinks.replace_table(spark.createDataFrame([], BRONZE_TRIP_SCHEMA), path, PARTITIONS)
    sinks.register_table(spark, "bronze.trips", path, BRONZE_TRIP_SCHEMA, PARTITIONS)
    return sinks.read_stored(spark, path, BRONZE_TRIP_SCHEMA)


def load_bronze_zone(lookup: DataFrame, wh: Warehouse, as_of=None) -> DataFrame:
    """Replace ``bronze.zone`` with the typed lines of the latest lookup copy."""
    spark = lookup.sparkSession
    rows = layers.bronze_zone(latest_copy(lookup), as_of)
    sinks.replace_table(rows.hint("rebalance"), wh.path("bronze.zone"), table="bronze.zone")
    return sinks.read_stored(spark, wh.path("bronze.zone"), BRONZE_ZONE_SCHEMA)


# --- silver ------------------------------------------------------------------


def append_silver_trips(bronze: DataFrame, wh: Warehouse) -> DataFrame:
    """Append fingerprinted bronze rows to ``silver.trips`` (created on first write)."""
    spark = bronze.sparkSession
    rows = layers.silver_trips(bronze)
    sinks.append_rows(rows, wh.path("silver.trips"), PARTITIONS, table="silver.trips")
    return sinks.read_stored(spark, wh.path("silver.trips"), SILVER_TRIP_SCHEMA)


def refresh_silver_trips(bronze: DataFrame, wh: Warehouse, verify: str = "stamp") -> DataFrame:
    """Rerun-safe silver load: rewrite only partitions silver lacks or holds partially.

    A partition is complete when its row count and load-stamp range (and,
    with ``verify="checksum"``, a checksum of every hashed column) equal
    bronze's.  Incomplete partitions, such as those a stopped run left, or
    partitions bronze has reloaded since, are replaced whole through a
    dynamic partition overwrite, so after any sequence of runs silver holds
    each bronze row exactly as often as bronze does.
    """
    spark = bronze.sparkSession
    path = wh.path("silver.trips")
    want = layers.partition_fingerprints(bronze, verify)
    exists = sinks.path_exists(spark, path)
    if exists:
        have = layers.partition_fingerprints(sinks.read_stored(spark, path, SILVER_TRIP_SCHEMA), verify)
        if not have.join(want, [have[c].eqNullSafe(want[c]) for c in PARTITIONS], "left_anti").isEmpty():
            # Bronze has dropped a partition: only replacing the table drops it here.
            sinks.replace_table(layers.silver_trips(bronze), path, PARTITIONS, table="silver.trips")
            return sinks.read_stored(spark, path, SILVER_TRIP_SCHEMA)
        keys = [c for c in want.columns if c not in PARTITIONS]
        same = F.lit(True)
        for c in keys:
            same = same & want[c].eqNullSafe(have[c])
        cond = want["year"].eqNullSafe(have["year"]) & want["month"].eqNullSafe(have["month"]) & same
        stale = want.join(have, cond, "left_anti")
    else:
        stale = want
    stale = stale.select(*PARTITIONS)
    if not exists or not stale.isEmpty():
        rows = layers.silver_trips(bronze.join(broadcast_checked(stale), PARTITIONS, "left_semi"))
        sinks.overwrite_partitions(rows, path, PARTITIONS)
    sinks.register_table(spark, "silver.trips", path, SILVER_TRIP_SCHEMA, PARTITIONS)
    return sinks.read_stored(spark, path, SILVER_TRIP_SCHEMA)


def first_load_silver_zone(bronze_zone: DataFrame, wh: Warehouse, as_of=None) -> DataFrame:
    """Replace ``silver.zone`` with one open version per bronze line."""
    spark = bronze_zone.sparkSession
    rows = dimensions.first_load(bronze_zone, as_of)
    path = sinks.next_version(spark, wh.path("silver.zone"))
    sinks.replace_table(rows.hint("rebalance"), path, table="silver.zone")
    return sinks.read_stored(spark, path, ZONE_DIM_SCHEMA)


def current_dimension(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The newest committed version of ``silver.zone`` (empty if none)."""
    versions = sinks.committed_versions(spark, wh.path("silver.zone"))
    if not versions:
        return spark.createDataFrame([], ZONE_DIM_SCHEMA)
    return sinks.read_stored(spark, versions[-1], ZONE_DIM_SCHEMA)


def merge_zone_copies(lookup: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge lookup copies into ``silver.zone``, in whatever order they arrive.

    The accepted lines of every copy are kept in ``silver.zone_copies``, the rejected
    ones with their reason in ``quarantine.zone_rejects``, both by copy.  The dimension
    follows from all copies that have arrived, so a late one splits, moves or leaves the
    versions around it, and one that arrives again changes nothing.  A dimension that
    changed is written to a new version folder in one step.
    """
    spark = use_utc(lookup.sparkSession)
    accepted, rejected = dimensions.split_source(lookup)
    for rows, table in ((accepted, "silver.zone_copies"), (rejected, "quarantine.zone_rejects")):
        stamped = rows.withColumn("copy", F.date_format("snapshot_at", "yyyy-MM-dd'T'HHmmss.SSSSSS"))
        sinks.overwrite_partitions(stamped.coalesce(1), wh.path(table), ["copy"], table=table)
    copies = sinks.read_stored(spark, wh.path("silver.zone_copies"), ZONE_COPY_SCHEMA)
    built = dimensions.replay_dimension(copies).select(*ZONE_DIM_COLUMNS)
    versions = sinks.committed_versions(spark, wh.path("silver.zone"))
    if versions:
        changes = row_changes(sinks.read_stored(spark, versions[-1], ZONE_DIM_SCHEMA), built, ZONE_DIM_COLUMNS)
        if changes.where("old_copies <> new_copies").isEmpty():
            sinks.register_table(spark, "silver.zone", versions[-1], ZONE_DIM_SCHEMA)
            return current_dimension(spark, wh)
    path = sinks.next_version(spark, wh.path("silver.zone"))
    sinks.replace_table(built.coalesce(1), path, table="silver.zone")
    return sinks.read_stored(spark, path, ZONE_DIM_SCHEMA)


def zone_rejects(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The quarantined lookup lines."""
    return sinks.read_stored(spark, wh.path("quarantine.zone_rejects"), ZONE_REJECT_SCHEMA)


# --- gold --------------------------------------------------------------------


def with_surrogate_keys(dimension: DataFrame) -> DataFrame:
    """Number versions 1..n by location_id, then start_date, as ``zone_sk``."""
    return consecutive_ids(dimension, ["location_id", "start_date"], "zone_sk")


def build_gold_fact(silver: DataFrame, dimension: DataFrame, wh: Warehouse) -> DataFrame:
    """Replace ``gold.fact_trips``: every silver trip with its pickup zone's current version."""
    spark = silver.sparkSession
    fact = layers.fact_trips(silver, with_surrogate_keys(dimension))
    sinks.replace_table(fact, wh.path("gold.fact_trips"), PARTITIONS, table="gold.fact_trips")
    return sinks.read_stored(spark, wh.path("gold.fact_trips"), FACT_TRIP_SCHEMA)


def store_fact_by_zone(fact: DataFrame, wh: Warehouse, rows_per_file: int = 5_000_000, least_files: int = 100) -> DataFrame:
    """Store the fact as ``gold.fact_trips_by_zone``, ordered by pickup zone and time across its files.

    Each file then covers a short range of zones, or of a busy zone's time, so that the
    files' own statistics rule out nearly all of them for one zone and week.
    """
    spark = fact.sparkSession
    order, path = ["PULocationID", "tpep_pickup_datetime"], wh.path("gold.fact_trips_by_zone")
    files = max(fact.count() // rows_per_file, least_files)
    sinks.replace_table(fact.repartitionByRange(files, *order).sortWithinPartitions(*order), path, table="gold.fact_trips_by_zone")
    return spark.read.schema(FACT_TRIP_SCHEMA).parquet(path)


def release_checked_months(raw: DataFrame, wh: Warehouse, as_of=None) -> DataFrame:
    """Let the landing folders that pass their checks into ``silver.trips`` and hold back the others whole.

    The checks run before any row is written.  Held folders go to
    ``quarantine.trip_months`` with the check they failed.  Returns one row per folder
    with its counts, whether it was released and its rows now in silver.
    """
    spark = raw.sparkSession
    checks = folder_checks(raw).checkpoint()
    bronze = layers.bronze_trips(raw, as_of).withColumn("folder", F.concat_ws("-", *PARTITIONS))
    held = checks.where("not released").select("folder", F.when(F.col("outside") >= F.col("null_violations"), "outside").otherwise("null_violations").alias("failed"))
    held_rows = bronze.join(broadcast_checked(held), "folder")
    sinks.replace_table(held_rows.hint("rebalance", *PARTITIONS), wh.path("quarantine.trip_months"), PARTITIONS, table="quarantine.trip_months")
    released = bronze.join(broadcast_checked(checks.where("released").select("folder")), "folder", "left_semi").drop("folder")
    silver = refresh_silver_trips(released, wh)
    stored = silver.groupBy(F.concat_ws("-", *PARTITIONS).alias("folder")).agg(F.count(F.lit(1)).alias("silver_rows"))
    return checks.join(stored, "folder", "left").withColumn("silver_rows", F.coalesce("silver_rows", F.lit(0)))


def refresh_gold_fact(silver: DataFrame, dimension: DataFrame, wh: Warehouse) -> DataFrame:
    """Bring ``gold.fact_trips`` up to date with silver and the dimension.

    Only months whose silver files are newer than their gold files are written anew.  The
    whole table is rebuilt if the dimension has changed since or silver lost a month.
    """
    spark = silver.sparkSession
    path = wh.path("gold.fact_trips")
    gold = _written_months(spark, path, F.min).withColumnRenamed("written_at", "gold_at")
    months = _written_months(spark, wh.path("silver.trips"), F.max).join(gold, "month", "full_outer").collect()  # one row per month
    version = sinks.committed_versions(spark, wh.path("silver.zone"))[-1]
    changed_at = list_files(spark, version).agg(F.max("modified_at")).first()[0]
    built = [m["gold_at"] for m in months if m["gold_at"]]
    if not built or min(built) < changed_at or any(m["written_at"] is None for m in months):
        return build_gold_fact(silver, dimension, wh)
    stale = [m["month"] for m in months if m["gold_at"] is None or m["gold_at"] < m["written_at"]]
    if stale:
        rows = silver.where(F.concat_ws("-", *PARTITIONS).isin(stale))
        sinks.overwrite_partitions(layers.fact_trips(rows, with_surrogate_keys(dimension)), path, PARTITIONS)
    sinks.register_table(spark, "gold.fact_trips", path, FACT_TRIP_SCHEMA, PARTITIONS)
    return sinks.read_stored(spark, path, FACT_TRIP_SCHEMA)


# --- runnable jobs over a folder of input tables -----------------------------


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, name))


def run_bronze_trips(spark: SparkSession, root: str) -> DataFrame:
    """Landed trip rows to ``bronze.trips``, partitioned by landing folder."""
    return load_bronze_trips(tables.trip_records(spark, root), _warehouse(spark, "bronze-trips"), AS_OF)


def run_bronze_zone(spark: SparkSession, root: str) -> DataFrame:
    """Latest lookup copy to ``bronze.zone``."""
    return load_bronze_zone(tables.zone_lookup(spark, root), _warehouse(spark, "bronze-zone"), AS_OF)


def run_silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """Bronze trips fingerprinted and appended to ``silver.trips``."""
    wh = _warehouse(spark, "silver-trips")
    bronze = load_bronze_trips(tables.trip_records(spark, root), wh, AS_OF)
    return append_silver_trips(bronze, wh)


def run_silver_trips_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Rerun-safe silver load, run twice; the second run finds nothing to do."""
    wh = _warehouse(spark, "silver-incremental")
    bronze = load_bronze_trips(tables.trip_records(spark, root), wh, AS_OF)
    refresh_silver_trips(bronze, wh)
    silver = refresh_silver_trips(bronze, wh)
    return silver.select("year", "month", "row_hash", "tpep_pickup_datetime", "PULocationID", "fare_amount")


def run_silver_zone(spark: SparkSession, root: str) -> DataFrame:
    """First load of the zone dimension from ``bronze.zone``."""
    wh = _warehouse(spark, "silver-zone")
    bronze = load_bronze_zone(tables.zone_lookup(spark, root), wh, AS_OF)
    return first_load_silver_zone(bronze, wh, AS_OF)


def run_zone_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """The versioned zone dimension after merging every lookup copy in time order."""
    return merge_zone_copies(tables.zone_lookup(spark, root), _warehouse(spark, "zone-scd2"))


def run_zone_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lookup lines quarantined by the dimension merge."""
    wh = _warehouse(spark, "zone-rejects")
    merge_zone_copies(tables.zone_lookup(spark, root), wh)
    return zone_rejects(spark, wh)


def run_zone_late_copies(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension after each of several runs, when every other lookup copy arrives late.

    Copies arrive one per run: the first, third and so on in time order, then those in
    between.  Each run knows only the stored tables and the copy that arrives.
    """
    wh = _warehouse(spark, "zone-late")
    lookup = tables.zone_lookup(spark, root)
    times = [r[0] for r in lookup.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]  # one per copy
    runs = []
    for run, at in enumerate(times[::2] + times[1::2], 1):
        merged = merge_zone_copies(lookup.where(F.col("snapshot_at") == F.lit(at)), wh)
        runs.append(merged.drop("ingestion_date").select(F.lit(run).alias("run"), "*"))
    return reduce(DataFrame.union, runs)


def run_zone_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys 1..n over the dimension's versions."""
    dim = run_zone_scd2_merge(spark, root)
    return with_surrogate_keys(dim).select("location_id", "start_date", "zone_sk")


def run_current_zones(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each zone."""
    return dimensions.current_versions(run_zone_scd2_merge(spark, root))


def run_gold_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact: silver trips with their pickup zone's current version and key."""
    wh = _warehouse(spark, "gold-fact")
    raw = tables.trip_records(spark, root)
    silver = layers.silver_trips(layers.bronze_trips(raw, AS_OF))
    accepted, _ = dimensions.split_source(tables.zone_lookup(spark, root))
    dim = dimensions.replay_dimension(accepted).checkpoint()
    return build_gold_fact(silver, dim, wh)


def run_gold_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    """Files that a lookup of one pickup zone in one week opens in the fact table ordered by zone."""
    return layers.zone_week_lookups(store_fact_by_zone(run_gold_fact_trips(spark, root), _warehouse(spark, "fact-layout")))


def run_checked_month_release(spark: SparkSession, root: str) -> DataFrame:
    """Landing folders with their checks, and the rows let into silver."""
    return release_checked_months(tables.trip_records(spark, root), _warehouse(spark, "checked-release"), AS_OF)


# Stamp of the bronze table a month reload starts from.
EARLIER_LOAD = datetime(2026, 11, 15, tzinfo=timezone.utc)
RELOAD_FOLDER = "2025-11"


def run_reload_month(spark: SparkSession, root: str) -> DataFrame:
    """Reload landing folder 2025-11 into a bronze table loaded a month earlier."""
    wh = _warehouse(spark, "reload-month")
    raw = tables.trip_records(spark, root)
    load_bronze_trips(raw, wh, EARLIER_LOAD)
    reload_bronze_month(raw, wh, RELOAD_FOLDER, AS_OF)
    out = reload_bronze_month(raw, wh, RELOAD_FOLDER, AS_OF)
    return out.select("year", "month", "ingestion_date", "tpep_pickup_datetime", "PULocationID", "fare_amount")


def run_silver_partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of a silver table loaded once from bronze, partition by partition."""
    wh = _warehouse(spark, "silver-audit")
    bronze = load_bronze_trips(tables.trip_records(spark, root), wh, AS_OF)
    silver = append_silver_trips(bronze, wh)
    return layers.audit_partitions(bronze, silver)


def run_register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the four layer tables by name over their folders and count each."""
    wh = _warehouse(spark, "register-tables")
    bronze = load_bronze_trips(tables.trip_records(spark, root), wh, AS_OF)
    bronze_zone = load_bronze_zone(tables.zone_lookup(spark, root), wh, AS_OF)
    append_silver_trips(bronze, wh)
    first_load_silver_zone(bronze_zone, wh, AS_OF)
    return registered_counts(spark, ["bronze.trips", "bronze.zone", "silver.trips", "silver.zone"])


def registered_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each named table, as SQL over the name returns it."""
    parts = [spark.table(name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- result SQL: the same results stated in DuckDB SQL, for tests ---

_BRONZE = bronze_sql("2026-12-15 00:00:00+00")
_SILVER = f"SELECT *, {fingerprint_sql(['year', 'month'])} AS row_hash FROM ({_BRONZE})"
_LATEST = "SELECT * FROM zone_lookup WHERE snapshot_at = (SELECT max(snapshot_at) FROM zone_lookup)"
_BRONZE_ZONE = (
    f"SELECT {id_sql('LocationID')} AS LocationID, nullif(Borough, '') AS Borough, nullif(Zone, '') AS Zone, "
    f"nullif(service_zone, '') AS service_zone, '2026-12-15 00:00:00+00'::TIMESTAMPTZ AS ingestion_date FROM ({_LATEST})"
)
_DIM_COLS = "location_id, borough, zone, service_zone, ingestion_date, row_hash, start_date, end_date, is_current"

BRONZE_TRIPS_SQL = f"SELECT * EXCLUDE (source_path) FROM ({_BRONZE})"

BRONZE_ZONE_SQL = _BRONZE_ZONE

SILVER_TRIPS_SQL = f"SELECT * EXCLUDE (source_path) FROM ({_SILVER})"

SILVER_TRIPS_INCREMENTAL_SQL = (
    f"SELECT year, month, row_hash, tpep_pickup_datetime, PULocationID, fare_amount FROM ({_SILVER})"
)

SILVER_ZONE_SQL = f"""
WITH c AS (
    SELECT LocationID, {clean_sql('Borough')} AS borough, {clean_sql('Zone')} AS zone,
           {clean_sql('service_zone')} AS service_zone, ingestion_date FROM ({_BRONZE_ZONE})
)
SELECT LocationID AS location_id, borough, zone, service_zone, ingestion_date,
       sha256(concat_ws('||', CAST(LocationID AS VARCHAR), borough, zone, service_zone)) AS row_hash,
       '2026-12-15 00:00:00+00'::TIMESTAMPTZ AS start_date, NULL::TIMESTAMPTZ AS end_date, true AS is_current
FROM c
"""

ZONE_SCD2_MERGE_SQL = f"WITH {ZONE_DIM_CTE} SELECT {_DIM_COLS} FROM zone_dim"

CURRENT_ZONES_SQL = f"WITH {ZONE_DIM_CTE} SELECT {_DIM_COLS} FROM zone_dim WHERE is_current"

ZONE_SURROGATE_KEYS_SQL = f"""
WITH {ZONE_DIM_CTE}
SELECT location_id, start_date, row_number() OVER (ORDER BY location_id, start_date)::BIGINT AS zone_sk FROM zone_dim
"""

# Copies arrive in the order 1, 3, 5, 2, 4; each run sees those that have arrived.
_ARRIVED = ["(1)", "(1, 3)", "(1, 3, 5)", "(1, 2, 3, 5)", "(1, 2, 3, 4, 5)"]
ZONE_LATE_COPIES_SQL = " UNION ALL ".join(
    f"""
SELECT {run} AS run, location_id, borough, zone, service_zone, row_hash, start_date, end_date, is_current FROM (
    WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_at) AS copy FROM zone_lookup),
    {zone_dim_sql(f"(SELECT * FROM ranked WHERE copy IN {ranks})")} SELECT * FROM zone_dim
)"""
    for run, ranks in enumerate(_ARRIVED, 1)
)

ZONE_REJECTS_SQL = f"""
WITH {ZONE_DIM_CTE}
SELECT snapshot_at, file_line, raw_id AS LocationID, 'bad_id' AS reason FROM typed WHERE id IS NULL
UNION ALL
SELECT x.snapshot_at, x.file_line, x.raw_id, 'conflict' FROM hashed x
JOIN conflicts c ON c.snapshot_at = x.snapshot_at AND c.id = x.id
"""

GOLD_FACT_TRIPS_SQL = f"""
WITH {ZONE_DIM_CTE},
keyed AS (SELECT *, row_number() OVER (ORDER BY location_id, start_date)::BIGINT AS zone_sk FROM zone_dim),
silver AS ({_SILVER})
SELECT s.row_hash, s.tpep_pickup_datetime, s.PULocationID, s.fare_amount, s.trip_distance, s.year, s.month,
       k.zone_sk, k.borough, k.zone, k.service_zone
FROM silver s LEFT JOIN (SELECT * FROM keyed WHERE is_current) k ON s.PULocationID = k.location_id
"""

RELOAD_MONTH_SQL = f"""
SELECT year, month,
       CASE WHEN {folder_sql('source_path')} = '2025-11' THEN ingestion_date
            ELSE '2026-11-15 00:00:00+00'::TIMESTAMPTZ END AS ingestion_date,
       tpep_pickup_datetime, PULocationID, fare_amount
FROM ({_BRONZE})
"""

SILVER_PARTITION_AUDIT_SQL = f"""
SELECT year, month, count(*)::BIGINT AS bronze_rows, count(*)::BIGINT AS silver_rows, 'complete' AS status
FROM ({_BRONZE}) GROUP BY year, month
"""

REGISTER_TABLES_SQL = f"""
SELECT 'bronze.trips' AS table_name, count(*)::BIGINT AS row_count FROM trip_records
UNION ALL SELECT 'bronze.zone', count(*) FROM ({_LATEST})
UNION ALL SELECT 'silver.trips', count(*) FROM trip_records
UNION ALL SELECT 'silver.zone', count(*) FROM ({_LATEST})
"""

CHECKED_MONTH_RELEASE_SQL = f"""
SELECT *, outside * 20 <= row_count AND null_violations * 20 <= row_count AS released,
       CASE WHEN outside * 20 <= row_count AND null_violations * 20 <= row_count THEN row_count ELSE 0 END AS silver_rows
FROM (
    SELECT {folder_sql('source_path')} AS folder, count(*)::BIGINT AS row_count,
           count(*) FILTER ({month_sql('tpep_pickup_datetime')} <> {folder_sql('source_path')})::BIGINT AS outside,
           count(*) FILTER (VendorID IS NULL OR RatecodeID IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL)::BIGINT AS null_violations
    FROM trip_records GROUP BY 1
)
"""

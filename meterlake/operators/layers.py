"""Row transforms of the bronze, silver and gold layers.

* bronze trips: the declared 20 columns, plus ``year``/``month`` text from
  the landing folder and the load stamp.  No row is dropped or changed.
* bronze zone: the latest lookup copy, typed, stamped.
* silver trips: bronze plus a change-detection fingerprint.
* gold fact: silver trips with their pickup zone's current version and its
  surrogate key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import row_fingerprint
from meterlake.operators.joins import broadcast_checked
from meterlake.schemas import (
    BRONZE_TRIP_COLUMNS,
    BRONZE_ZONE_COLUMNS,
    SILVER_TRIP_COLUMNS,
    SILVER_TRIP_HASHED,
    SOURCE_PATH,
    TRIP_COLUMNS,
    TRIP_NOT_NULL,
)
from meterlake.sources.trips import conform, with_folder_partitions
from meterlake.sources.zones import typed_lines


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def bronze_trips(raw: DataFrame, as_of: datetime | Column | None = None, path_column: str = SOURCE_PATH) -> DataFrame:
    """Typed trip rows partitioned by landing folder and stamped with the load time.

    ``raw`` carries the file each row came from in ``path_column``;
    ``as_of`` defaults to the query's current time.
    """
    stamp = F.current_timestamp() if as_of is None else _ts(as_of)
    typed = conform(raw, keep=[path_column])
    return with_folder_partitions(typed, path_column).withColumn("ingestion_date", stamp).select(*BRONZE_TRIP_COLUMNS)


def bronze_zone(latest_lines: DataFrame, as_of: datetime | Column | None = None) -> DataFrame:
    """Typed lines of the latest lookup copy with the load stamp; all lines kept."""
    stamp = F.current_timestamp() if as_of is None else _ts(as_of)
    return typed_lines(latest_lines).withColumn("ingestion_date", stamp).select(*BRONZE_ZONE_COLUMNS)


def silver_trips(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus row_hash over the 20 trip columns, year and month.

    The load stamp is not hashed, so reloading the same file gives the same
    hashes.  Equal rows get equal hashes; all are kept.
    """
    return bronze.withColumn("row_hash", row_fingerprint(SILVER_TRIP_HASHED)).select(*SILVER_TRIP_COLUMNS)


def trip_hash(trips: DataFrame) -> DataFrame:
    """row_hash over the 20 trip columns in table order."""
    return trips.withColumn("row_hash", row_fingerprint(TRIP_COLUMNS))


def fact_trips(silver: DataFrame, dimension_with_keys: DataFrame) -> DataFrame:
    """Silver trips with the pickup zone's current version and its surrogate key.

    One row per silver row: each id has one current version, so none is lost
    or multiplied; orphans and NULL ids get NULL zone columns.
    """
    current = dimension_with_keys.where(F.col("is_current")).select(
        F.col("location_id").alias("__zid"), "zone_sk", "borough", "zone", "service_zone"
    )
    joined = silver.join(broadcast_checked(current), silver["PULocationID"] == F.col("__zid"), "left")
    return joined.select(
        "row_hash",
        "tpep_pickup_datetime",
        "PULocationID",
        "fare_amount",
        "trip_distance",
        "year",
        "month",
        "zone_sk",
        "borough",
        "zone",
        "service_zone",
    )


def null_violations(trips: DataFrame, fields: list[str] = TRIP_NOT_NULL) -> DataFrame:
    """Rows where a declared non-null field is NULL, naming the fields violated.

    ``violated`` lists the NULL fields in declared order, joined with ','.
    """
    names = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    any_null = F.lit(False)
    for f in fields:
        any_null = any_null | F.col(f).isNull()
    return trips.where(any_null).withColumn("violated", names)


PARTITIONS = ["year", "month"]


def partition_fingerprints(df: DataFrame, verify: str = "stamp") -> DataFrame:
    """Per (year, month) partition: row count and a content fingerprint.

    ``stamp`` takes the range of load stamps (one small column; a partition
    reloaded in bronze carries a new stamp).  ``checksum`` adds an
    order-free sum of a 64-bit hash over every fingerprinted column.
    """
    parts = [
        F.count(F.lit(1)).alias("__rows"),
        F.min("ingestion_date").alias("__lo"),
        F.max("ingestion_date").alias("__hi"),
    ]
    if verify == "checksum":
        parts.append(F.sum(F.xxhash64(*SILVER_TRIP_HASHED).cast("decimal(38,0)")).alias("__sum"))
    elif verify != "stamp":
        raise ValueError(f"unknown verify mode {verify!r}")
    return df.groupBy(*PARTITIONS).agg(*parts)


def audit_partitions(bronze: DataFrame, silver: DataFrame, verify: str = "stamp") -> DataFrame:
    """Compare silver with bronze partition by partition.

    Returns year, month, bronze_rows, silver_rows and status: ``complete``
    (same rows and fingerprint), ``missing`` (not in silver), ``partial``
    (fewer rows, as a stopped load leaves), ``excess`` (more rows, as a
    repeated append leaves), ``stale`` (same count, other content) or
    ``orphan`` (in silver only).
    """
    want = partition_fingerprints(bronze, verify)
    have = partition_fingerprints(silver, verify)
    keys = [c for c in want.columns if c not in PARTITIONS]
    b = want.select(*PARTITIONS, *[F.col(c).alias("b" + c) for c in keys])
    s = have.select(*[F.col(c).alias("s_" + c) for c in PARTITIONS], *[F.col(c).alias("s" + c) for c in keys])
    cond = b["year"].eqNullSafe(s["s_year"]) & b["month"].eqNullSafe(s["s_month"])
    both = b.join(s, cond, "full_outer")
    same = F.lit(True)
    for c in keys:
        same = same & F.col("b" + c).eqNullSafe(F.col("s" + c))
    status = (
        F.when(F.col("s__rows").isNull(), "missing")
        .when(F.col("b__rows").isNull(), "orphan")
        .when(same, "complete")
        .when(F.col("s__rows") < F.col("b__rows"), "partial")
        .when(F.col("s__rows") > F.col("b__rows"), "excess")
        .otherwise("stale")
    )
    return both.select(
        F.coalesce("year", "s_year").alias("year"),
        F.coalesce("month", "s_month").alias("month"),
        F.coalesce("b__rows", F.lit(0)).alias("bronze_rows"),
        F.coalesce("s__rows", F.lit(0)).alias("silver_rows"),
        status.alias("status"),
    )


def zone_week_lookups(fact: DataFrame) -> DataFrame:
    """How many of the stored fact table's files a lookup of one pickup zone in one week must open.

    A file is ruled out if the range of its zone ids or of its pickup times misses the
    lookup.  One row per zone and week (by its Monday) with trips.  Files meet lookups by
    zone id, so that only the few files around a zone are compared with its weeks.
    """
    week = F.to_date(F.date_trunc("week", "tpep_pickup_datetime"))
    lookups = fact.groupBy("PULocationID", week.alias("week")).agg(F.count(F.lit(1)).alias("trips"))
    files = fact.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("PULocationID").alias("low"), F.max("PULocationID").alias("high"),
        F.min("tpep_pickup_datetime").alias("first"), F.max("tpep_pickup_datetime").alias("last"),
    )
    files = files.checkpoint()
    ranges = files.select(F.explode(F.sequence("low", "high")).alias("id"), "first", "last")
    week_start = F.col("week").cast("timestamp")
    overlap = (F.col("id") == F.col("PULocationID")) & (F.col("last") >= week_start) & (F.col("first") < week_start + F.expr("interval 7 days"))
    opened = lookups.join(ranges, overlap).groupBy("PULocationID", "week", "trips").agg(F.count(F.lit(1)).alias("files_read"))
    return opened.withColumn("files_total", F.lit(files.count()).cast("bigint"))

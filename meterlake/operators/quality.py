"""Data-quality checks on trip rows and the zone lookup.

Each check returns the offending rows or per-group counts, so results can
be quarantined apart from the layer tables or charted on a dashboard.
Counting checks aggregate map-side before any shuffle, so a folder or a
group of repeated rows holding a large share of all rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import folder_of, money_units, month_key, row_fingerprint, units_total
from meterlake.operators.joins import BROADCAST_MAX_ROWS, broadcast_checked
from meterlake.schemas import SOURCE_PATH, TRIP_COLUMNS, TRIP_NOT_NULL

ROW_IDENTITY = TRIP_COLUMNS + [SOURCE_PATH]
ENDS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def identity_keys(df: DataFrame, columns: list[str] = ROW_IDENTITY) -> list:
    """Grouping keys under which two rows are equal only if they are exact repeats.

    Grouping already treats NULL as equal to NULL and NaN as equal to NaN,
    but it also folds -0.0 into 0.0, whose text forms (and fingerprints)
    differ.  Each double column therefore gets a companion key marking a
    negative zero; the string cast runs only on zero values.
    """
    keys = [F.col(c) for c in columns]
    for field in df.schema.fields:
        if field.name in columns and field.dataType.typeName() == "double":
            c = F.col(field.name)
            keys.append(F.when(c == 0, c.cast("string") == "-0.0").alias(f"__negzero_{field.name}"))
    return keys


def _restore_negative_zeros(df: DataFrame) -> DataFrame:
    """Put back the -0.0 values that grouping normalized, then drop the flags."""
    flags = [c for c in df.columns if c.startswith("__negzero_")]
    restored = {
        f[len("__negzero_"):]: F.when(F.col(f), F.lit(-0.0)).otherwise(F.col(f[len("__negzero_"):])) for f in flags
    }
    return df.withColumns(restored).drop(*flags)


def folder_counts(trips: DataFrame) -> DataFrame:
    """Trips per landing folder with the folder's year and month text."""
    folder = folder_of(SOURCE_PATH)
    return trips.groupBy(
        folder.alias("folder"), F.substring(folder, 1, 4).alias("year"), F.substring(folder, 6, 2).alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))


def late_trips(trips: DataFrame) -> DataFrame:
    """Trips per (folder, pickup month) where the two differ."""
    counted = trips.groupBy(
        folder_of(SOURCE_PATH).alias("folder"), month_key("tpep_pickup_datetime").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return counted.where(F.col("folder") != F.col("pickup_month"))


def duplicate_groups(trips: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every trip column and the source path.

    NULL equals NULL and NaN equals NaN, as in grouping.  Reports the
    group's fingerprint, source path, pickup time and number of copies.
    """
    keys = identity_keys(trips)
    groups = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return _restore_negative_zeros(groups).select(
        row_fingerprint(TRIP_COLUMNS).alias("row_hash"), SOURCE_PATH, "tpep_pickup_datetime", "copies"
    )


def _distinct_rows(rows: DataFrame) -> DataFrame:
    flagged = rows.select(*ROW_IDENTITY, *identity_keys(rows)[len(ROW_IDENTITY):])
    return _restore_negative_zeros(flagged.dropDuplicates(flagged.columns)).select(*ROW_IDENTITY)


def dedup_rows(trips: DataFrame, most_repeated: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each distinct row (trip columns and source path) once; repeats are bit-exact.

    Exact repeats share a 64-bit hash, so only the hashes of all rows are shuffled, and
    whole rows only where a hash occurs more than once.  If more than ``most_repeated``
    hashes do, all rows are shuffled.
    """
    rows = trips.select(*ROW_IDENTITY)
    hashed = rows.withColumn("__hash", F.xxhash64(*ROW_IDENTITY))
    counts = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("__hash").checkpoint()
    if repeated.count() > most_repeated:
        return _distinct_rows(rows)
    single = hashed.join(F.broadcast(repeated), "__hash", "left_anti").select(*ROW_IDENTITY)
    return single.union(_distinct_rows(hashed.join(F.broadcast(repeated), "__hash", "left_semi")))


def unmatched_ids_by_role(trips: DataFrame, current: DataFrame) -> DataFrame:
    """(role, id, trips) for pickup and dropoff ids that are NULL or have no current version.

    Trips are first counted per id and role; only those counts meet the
    dimension.
    """
    both = F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).alias("location_id")) for role, c in ENDS.items()))
    roles = trips.select(F.inline(both)).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    ids = broadcast_checked(current.select(F.col("location_id").alias("__id")).distinct())
    unmatched = roles.join(ids, roles["location_id"] == ids["__id"], "left_anti")
    return unmatched.select("role", "location_id", "trips")


def suspicious_values(trips: DataFrame) -> DataFrame:
    """Per landing folder: counts of rows with suspicious values."""

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    fare = F.col("fare_amount")
    return trips.groupBy(folder_of(SOURCE_PATH).alias("folder")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(fare.isNull()).alias("null_fare"),
        count_if(F.isnan(fare)).alias("nan_fare"),
        count_if(fare < 0).alias("negative_fare"),
        count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        count_if(F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")).alias("bad_duration"),
        count_if(F.col("passenger_count").isNull()).alias("null_block"),
    )


def row_changes(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``columns`` with ``old_copies`` and ``new_copies``, repeated rows counted.

    Rows are equal as in grouping: NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    sides = old.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new")).union(
        new.select(*columns, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    return sides.groupBy(*columns).agg(F.sum("__old").alias("old_copies"), F.sum("__new").alias("new_copies"))


def month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ``month``: rows before and after, rows left over on either side when equal ones are paired, and the fare change."""
    more = F.col("new_copies") - F.col("old_copies")
    return (
        row_changes(old, new, ["month", *TRIP_COLUMNS])
        .groupBy("month")
        .agg(
            F.sum("old_copies").alias("old_rows"),
            F.sum("new_copies").alias("new_rows"),
            F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
            F.sum(F.greatest(more, F.lit(0))).alias("added"),
            units_total(F.sum(more * money_units("fare_amount"))).alias("fare_change"),
        )
    )


def folder_checks(trips: DataFrame, most_percent: int = 5) -> DataFrame:
    """Per landing folder, whether its trips may be released: few from other months and few without a declared field.

    ``outside`` counts rows whose pickup month is not the folder's, ``null_violations``
    rows without a declared non-null field; each may be ``most_percent`` of the rows.
    """
    folder, month = folder_of(SOURCE_PATH), month_key("tpep_pickup_datetime")
    missing = F.lit(False)
    for name in TRIP_NOT_NULL:
        missing |= F.col(name).isNull()
    counts = trips.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.coalesce(month == folder, F.lit(False))).alias("outside"),
        F.count_if(missing).alias("null_violations"),
    )
    worst = F.greatest("outside", "null_violations")
    return counts.withColumn("released", worst * 100 <= F.col("row_count") * most_percent)

"""The versioned zone dimension (slowly changing dimension, type 2).

Each dated copy of the zone lookup is a source.  Its lines are cleaned
(trimmed, title-cased) and fingerprinted; lines that cannot enter the
dimension are set aside with a reason:

* ``bad_id``   - the id is missing or not ASCII digits (optionally space-padded);
* ``conflict`` - the copy holds the id on lines with different fingerprints.

Merging a copy at time t compares each source id with its current version:
a new id opens a version, a changed fingerprint closes the current version
(end t) and opens a successor (start t), an equal fingerprint changes
nothing.  Ids absent from a copy stay open.  Merging the same copy twice
changes nothing, and an id never has two overlapping versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.functions.columns import clean_name, parse_location_id, row_fingerprint
from meterlake.operators.joins import broadcast_checked
from meterlake.schemas import ZONE_DIM_COLUMNS, ZONE_NAME_COLUMNS

RENAMES = {"LocationID": "location_id", "Borough": "borough", "Zone": "zone"}


def _ts(value: datetime | Column | None) -> Column:
    """A timestamp column: the value given, or the query's current time for None."""
    if value is None:
        return F.current_timestamp()
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def clean_names(df: DataFrame) -> DataFrame:
    """Trim and title-case Borough, Zone and service_zone."""
    return df.withColumns({c: clean_name(c) for c in ZONE_NAME_COLUMNS})


def with_zone_hash(df: DataFrame) -> DataFrame:
    """Add row_hash over the id and the three (cleaned) names, in that order."""
    return df.withColumn("row_hash", row_fingerprint(["LocationID", *ZONE_NAME_COLUMNS]))


def first_load(bronze_zone: DataFrame, as_of: datetime | Column | None = None) -> DataFrame:
    """The dimension's first load: one open version per bronze line.

    Names are cleaned, each line is fingerprinted, opened at ``as_of`` and
    the columns are renamed to the dimension's names.
    """
    hashed = with_zone_hash(clean_names(bronze_zone))
    opened = hashed.withColumns(
        {"start_date": _ts(as_of), "end_date": F.lit(None).cast("timestamp"), "is_current": F.lit(True)}
    )
    return opened.withColumnsRenamed(RENAMES).select(*ZONE_DIM_COLUMNS)


def split_source(lines: DataFrame, copy_col: str = "snapshot_at") -> tuple[DataFrame, DataFrame]:
    """Split raw lookup lines into (accepted, rejected), per copy.

    Empty names are read as NULL, as in the bronze zone table.
    ``accepted`` has one row per (copy, id): the cleaned names and hash,
    identical cleaned repeats counted once.  ``rejected`` lists the lines
    set aside: copy, file_line, the id as text and the reason.
    """
    typed = lines.withColumn("__id", parse_location_id("LocationID")).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ZONE_NAME_COLUMNS})
    hashed = with_zone_hash(clean_names(typed.withColumn("LocationID", F.col("__id"))))
    usable = hashed.where(F.col("__id").isNotNull())
    per_id = usable.groupBy(copy_col, "__id").agg(F.countDistinct("row_hash").alias("__hashes"))
    conflicted = per_id.where(F.col("__hashes") > 1).select(copy_col, "__id")
    accepted = (
        usable.join(conflicted, [copy_col, "__id"], "left_anti")
        .groupBy(copy_col, "__id", "row_hash")
        .agg(F.max(F.struct(*ZONE_NAME_COLUMNS)).alias("__names"))
        .select(
            copy_col,
            F.col("__id").alias("location_id"),
            F.col("__names.Borough").alias("borough"),
            F.col("__names.Zone").alias("zone"),
            F.col("__names.service_zone").alias("service_zone"),
            "row_hash",
        )
    )
    raw = lines.select(copy_col, "file_line", "LocationID", parse_location_id("LocationID").alias("__id"))
    bad = raw.where(F.col("__id").isNull()).select(copy_col, "file_line", "LocationID", F.lit("bad_id").alias("reason"))
    conflict = raw.join(conflicted, [copy_col, "__id"], "left_semi").select(
        copy_col, "file_line", "LocationID", F.lit("conflict").alias("reason")
    )
    return accepted, bad.unionByName(conflict)


def merge_copy(dimension: DataFrame, source: DataFrame, at: datetime | Column) -> DataFrame:
    """Apply one copy's accepted lines to the dimension at time ``at``.

    ``source`` has one row per location_id with borough, zone, service_zone
    and row_hash.  Returns the whole new dimension: history unchanged,
    changed current versions closed at ``at``, successors and new ids opened.
    """
    at = _ts(at)
    current = dimension.where(F.col("is_current"))
    history = dimension.where(~F.col("is_current"))
    fresh = source.join(
        current.select("location_id", "row_hash"), ["location_id", "row_hash"], "left_anti"
    )
    fresh_ids = broadcast_checked(fresh.select("location_id"))
    closed = current.join(fresh_ids, "location_id", "left_semi").withColumns(
        {"end_date": at, "is_current": F.lit(False)}
    )
    kept = current.join(fresh_ids, "location_id", "left_anti")
    opened = fresh.select(
        "location_id",
        "borough",
        "zone",
        "service_zone",
        at.alias("ingestion_date"),
        "row_hash",
        at.alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    cols = ZONE_DIM_COLUMNS
    return history.select(*cols).unionByName(closed.select(*cols)).unionByName(kept.select(*cols)).unionByName(
        opened.select(*cols)
    )


def current_versions(dimension: DataFrame) -> DataFrame:
    """The current version of each id."""
    return dimension.where(F.col("is_current"))


def versions_as_of(dimension: DataFrame, t: datetime | Column) -> DataFrame:
    """The versions valid at instant ``t``: start <= t < end (open end counts)."""
    t = _ts(t)
    valid = (F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    return dimension.where(valid)


def attach_version_at(
    trips: DataFrame, dimension: DataFrame, key: str, ts: str, columns: list[str]
) -> DataFrame:
    """Point-in-time left join: each trip gets the version valid at its ``ts``.

    Versions of an id do not overlap, so at most one matches; trips before
    an id's first version, or with no version, get NULLs.  The dimension is
    broadcast (after a size check) and the range test runs as a filter on
    the hash-join matches, so hot ids cause no skew.
    """
    dim = dimension.select(
        F.col("location_id").alias("__vid"),
        F.col("start_date").alias("__vstart"),
        F.col("end_date").alias("__vend"),
        *columns,
    )
    cond = (
        (trips[key] == F.col("__vid"))
        & (F.col("__vstart") <= trips[ts])
        & (F.col("__vend").isNull() | (F.col("__vend") > trips[ts]))
    )
    return trips.join(broadcast_checked(dim), cond, "left").drop("__vid", "__vend").withColumnRenamed(
        "__vstart", "start_date"
    )


def snapshot_changes(accepted: DataFrame, rejected: DataFrame, copy_col: str = "snapshot_at") -> DataFrame:
    """Ids added, removed or changed between consecutive copies.

    Each copy is compared with the copy just before it; ids rejected in
    either copy are left out of that comparison.  Returns (copy time of the
    later copy, location_id, change).
    """
    copies = accepted.select(copy_col).unionByName(rejected.select(copy_col)).distinct()
    order = Window.orderBy(copy_col)
    pairs = copies.select(F.col(copy_col).alias("later"), F.lag(copy_col).over(order).alias("earlier")).where(
        F.col("earlier").isNotNull()
    )
    bad = rejected.select(copy_col, parse_location_id("LocationID").alias("location_id")).where(
        F.col("location_id").isNotNull()
    )
    new = accepted.select(F.col(copy_col).alias("later"), "location_id", F.col("row_hash").alias("new_hash"))
    old = accepted.select(F.col(copy_col).alias("earlier"), "location_id", F.col("row_hash").alias("old_hash"))
    new = new.join(pairs, "later")
    old = old.join(pairs, "earlier")
    both = new.join(old, ["later", "earlier", "location_id"], "full_outer")
    change = (
        F.when(F.col("old_hash").isNull(), "added")
        .when(F.col("new_hash").isNull(), "removed")
        .when(F.col("old_hash") != F.col("new_hash"), "changed")
    )
    diffs = both.withColumn("change", change).where(F.col("change").isNotNull())
    skip_later = bad.select(F.col(copy_col).alias("later"), "location_id")
    skip_earlier = bad.join(pairs, bad[copy_col] == pairs["earlier"]).select("later", "location_id")
    diffs = diffs.join(skip_later, ["later", "location_id"], "left_anti").join(
        skip_earlier, ["later", "location_id"], "left_anti"
    )
    return diffs.select(F.col("later").alias(copy_col), "location_id", "change")


def replay_dimension(accepted: DataFrame, copy_col: str = "snapshot_at") -> DataFrame:
    """The dimension that merging every copy in time order produces, in one pass.

    A version starts at each copy where an id's accepted hash differs from
    its previous accepted hash and ends where the id's next version starts.
    Gives the same rows as applying ``merge_copy`` copy by copy, without
    writing intermediate versions; windows are partitioned by id.
    """
    by_id = Window.partitionBy("location_id").orderBy(copy_col)
    starts = accepted.withColumn("__prev", F.lag("row_hash").over(by_id)).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col("row_hash"))
    )
    versions = starts.withColumn("end_date", F.lead(copy_col).over(by_id))
    return versions.select(
        "location_id",
        "borough",
        "zone",
        "service_zone",
        F.col(copy_col).alias("ingestion_date"),
        "row_hash",
        F.col(copy_col).alias("start_date"),
        "end_date",
        F.col("end_date").isNull().alias("is_current"),
    )


def current_from_copies(lookup: DataFrame) -> DataFrame:
    """Current version of each zone, straight from the raw lookup copies."""
    accepted, _ = split_source(lookup)
    return current_versions(replay_dimension(accepted))

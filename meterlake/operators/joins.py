"""Joins of trips to zone lookups and dimensions.

Trips are the big side; zone lookups and the zone dimension hold a few
hundred ids per copy.  A lookup is broadcast only after counting it against
a bound, so a lookup that grew unexpectedly falls back to a shuffled join
instead of exhausting executor memory.  Broadcast joins also keep hot pickup
zones from piling up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count runs once, on the small side only.  Above the bound no hint
    is given and Spark plans a shuffled join (adaptive execution may still
    broadcast it from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich_pickup(trips: DataFrame, lookup: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Left join of trips to lookup lines on ``key = LocationID``.

    A trip matching k lines appears k times; a trip with no match or a NULL
    key appears once with NULL lookup columns.
    """
    return trips.join(broadcast_checked(lookup), trips[key] == lookup["LocationID"], "left")


def orphans(trips: DataFrame, lookup: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Trips whose ``key`` is NULL or matches no ``LocationID``; trip columns only."""
    ids = lookup.select("LocationID").where(F.col("LocationID").isNotNull()).distinct()
    return trips.join(broadcast_checked(ids), trips[key] == ids["LocationID"], "left_anti")


def attach_current(
    trips: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: list[str],
    prefix: str = "",
) -> DataFrame:
    """Left join trips to the dimension's current versions on ``key = location_id``.

    Each id has one current version, so no trip is lost or multiplied.
    ``columns`` of the dimension are attached, renamed with ``prefix``.
    """
    current = dimension.where(F.col("is_current")).select(
        F.col("location_id").alias("__dim_id"), *[F.col(c).alias(prefix + c) for c in columns]
    )
    joined = trips.join(broadcast_checked(current), trips[key] == F.col("__dim_id"), "left")
    return joined.drop("__dim_id")

"""Approximate and exact distribution summaries.

Approximate aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) are mergeable sketches: each task builds one per group and only
the sketches are shuffled, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.functions.columns import money_units, month_key, nan_to_null, units_total
from meterlake.operators.joins import broadcast_checked
from meterlake.session import shared_root

MICROS_PER_MINUTE = 60_000_000


def approx_distinct_zones(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup and dropoff ids per pickup month.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps each
    estimate well inside 5% of the exact count.  Sketches ignore row order
    and repeated rows.
    """
    return trips.groupBy(month_key("tpep_pickup_datetime").alias("month")).agg(
        F.approx_count_distinct("PULocationID", rsd).alias("pu_zones"),
        F.approx_count_distinct("DOLocationID", rsd).alias("do_zones"),
    )


def approx_fare_quantiles(trips: DataFrame, current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup borough, with the exact count.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size.
    """
    fares = trips.where(nan_to_null("fare_amount").isNotNull()).select("PULocationID", "fare_amount")
    zones = broadcast_checked(current.select(F.col("location_id").alias("__id"), "borough"))
    joined = fares.join(zones, fares["PULocationID"] == zones["__id"], "left")
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("__q"))
    return agg.select("borough", "trips", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_routes(trips: DataFrame, k: int = 20, min_share: float = 0.0075) -> DataFrame:
    """The most frequent (pickup, dropoff) routes with their trip counts.

    Routes are bounded by the number of zone-id pairs, so counting them is
    one map-side-combined aggregation and the counts are exact.  Routes
    below ``min_share`` of all trips are left out; at most ``k`` are kept.
    """
    shared_root(trips.sparkSession)
    routes = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips")).checkpoint()
    total = routes.agg(F.sum("est_trips")).first()[0] or 0
    heavy = routes.where(F.col("est_trips") >= total * min_share)
    return heavy.orderBy(F.col("est_trips").desc(), "PULocationID", "DOLocationID").limit(k)


def trip_durations(trips: DataFrame) -> DataFrame:
    """(PULocationID, duration in whole microseconds) for trips with positive duration."""
    micros = F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")
    return trips.select("PULocationID", micros.alias("micros")).where(F.col("micros") > 0)


def duration_by_zone(trips: DataFrame) -> DataFrame:
    """Count, mean, median and maximum trip minutes per pickup zone.

    Durations stay integral microseconds until the end, so the sum is exact
    and the median of an even count is the exact midpoint.  The median is
    found by range refinement (``exact_medians``), so a hot pickup zone is
    never gathered into one task.
    """
    d = trip_durations(trips)
    agg = d.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("micros").cast("decimal(38,0)")).alias("__sum"),
        F.max("micros").alias("__max"),
    )
    medians = exact_medians(d, "PULocationID", "micros")
    joined = agg.join(medians, agg["PULocationID"].eqNullSafe(medians["PULocationID"]), "left").drop(medians["PULocationID"])
    return joined.select(
        agg["PULocationID"],
        "trips",
        (F.col("__sum").cast("double") / (F.col("trips") * MICROS_PER_MINUTE)).alias("avg_minutes"),
        (F.col("median") / MICROS_PER_MINUTE).alias("median_minutes"),
        (F.col("__max") / MICROS_PER_MINUTE).alias("max_minutes"),
    )


def exact_medians(
    df: DataFrame, group: str, value: str, buckets: int = 4096, max_band: int = 100_000, max_rounds: int = 40
) -> DataFrame:
    """Exact median of an integer column per group, with bounded work per task.

    No group's values are ever gathered in one place.  Each group has one
    or two target ranks (the middle one or two).  A round narrows every
    unresolved target's value range: the rows still in range are counted
    per (group, target, bucket) of ``buckets`` equal-width buckets, which
    Spark combines map-side, and the bucket holding the target rank becomes
    the new range.  A target is resolved when its range holds one distinct
    value, or at most ``max_band`` rows, which are then ranked exactly.
    Rounds scan the input again; the range shrinks by up to ``buckets``
    times per round.  Returns (group, median) with the median as a double,
    the mean of the two middle values for an even count.
    """
    shared_root(df.sparkSession)
    base = df.select(F.col(group).alias("__g"), F.col(value).cast("long").alias("__v")).where(F.col("__v").isNotNull())

    def in_range(targets: DataFrame) -> DataFrame:
        """Rows of ``base`` inside each target's current range (NULL groups included)."""
        t = broadcast_checked(targets.withColumnRenamed("__g", "__tg"))
        joined = base.join(t, base["__g"].eqNullSafe(t["__tg"])).drop("__tg")
        return joined.where((F.col("__v") >= F.col("lo")) & (F.col("__v") <= F.col("hi")))

    stats = base.groupBy("__g").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__v").alias("lo"), F.max("__v").alias("hi")
    )
    ranks = F.array_distinct(
        F.array(F.floor((F.col("__n") - 1) / 2).cast("long"), F.ceil((F.col("__n") - 1) / 2).cast("long"))
    )
    targets = stats.select(
        "__g", F.explode(ranks).alias("__k"), "lo", "hi", F.lit(0).cast("long").alias("below"), F.col("__n").alias("rows")
    ).checkpoint()
    for _ in range(max_rounds):
        open_ = targets.where((F.col("rows") > max_band) & (F.col("lo") < F.col("hi")))
        if open_.isEmpty():
            break
        done = targets.where((F.col("rows") <= max_band) | (F.col("lo") >= F.col("hi")))
        width = F.col("hi").cast("double") - F.col("lo").cast("double") + 1
        inside = in_range(open_)
        # Doubles cannot overflow here; the new range is taken from the actual
        # smallest and largest value in the chosen bucket, so rounding only
        # moves bucket edges, never loses a row.
        offset = F.col("__v").cast("double") - F.col("lo").cast("double")
        bucket = F.least(F.floor(offset * buckets / width), F.lit(buckets - 1)).cast("long")
        hist = inside.groupBy("__g", "__k", "below", bucket.alias("__b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("__v").alias("bmin"), F.max("__v").alias("bmax")
        )
        upto = F.sum("c").over(
            Window.partitionBy("__g", "__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
        )
        placed = hist.withColumn("__upto", F.col("below") + upto)
        chosen = placed.where((F.col("__upto") - F.col("c") <= F.col("__k")) & (F.col("__k") < F.col("__upto"))).select(
            "__g",
            "__k",
            F.col("bmin").alias("lo"),
            F.col("bmax").alias("hi"),
            (F.col("__upto") - F.col("c")).alias("below"),
            F.col("c").alias("rows"),
        )
        targets = done.unionByName(chosen).checkpoint()
    single = targets.where(F.col("lo") >= F.col("hi")).select("__g", "__k", F.col("lo").alias("__value"))
    banded = targets.where(F.col("lo") < F.col("hi"))
    band_rows = in_range(banded)
    ranked = band_rows.withColumn(
        "__r", F.row_number().over(Window.partitionBy("__g", "__k").orderBy("__v")) - 1 + F.col("below")
    )
    picked = ranked.where(F.col("__r") == F.col("__k")).select("__g", "__k", F.col("__v").alias("__value"))
    values = single.unionByName(picked)
    return values.groupBy(F.col("__g").alias(group)).agg(
        (F.sum(F.col("__value").cast("double")) / F.count(F.lit(1))).alias("median")
    )


def month_summaries(trips: DataFrame) -> DataFrame:
    """One row per pickup month: exact trips and fare, and mergeable sketches of the routes and the fares.

    A route sketch takes 16 KB (standard error below 1 %); a fare sketch a few KB (rank
    error below 0.5 %), whatever the number of trips.
    """
    fare = nan_to_null("fare_amount")
    route = F.shiftleft(F.coalesce("PULocationID", F.lit(-1)).cast("bigint"), 32) + F.coalesce("DOLocationID", F.lit(-1))
    return trips.groupBy(month_key("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(money_units("fare_amount")).alias("fare_units"),
        F.count(fare).alias("fares"),
        F.hll_sketch_agg(route, 14).alias("routes"),
        F.kll_sketch_agg_double(fare, 800).alias("fare_sketch"),
    )


def span_report(summaries: DataFrame) -> DataFrame:
    """Trips, fare, routes served and median fare of every span of months, from ``month_summaries`` alone."""
    months = F.array(*(F.lit(r["month"]) for r in summaries.select("month").collect()))  # one per month
    spans = summaries.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    merged = spans.groupBy("first_month", "last_month").agg(
        F.sum("trips").alias("trips"),
        units_total(F.sum("fare_units")).alias("fare"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        F.sum("fares").alias("fares"),
        F.kll_merge_agg_double(F.when(F.col("fares") > 0, F.col("fare_sketch"))).alias("fare_sketch"),
    )
    median = F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_double("fare_sketch", F.lit(0.5)))
    return merged.select("first_month", "last_month", "trips", "fare", "routes", median.alias("median_fare"))

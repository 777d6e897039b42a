"""Trip analytics by zone, borough, month, hour, code and route.

Joined reports aggregate first and join after: trips are reduced to exact
partial sums per zone id (and month or hour), combined map-side, and only
those partials meet the zone dimension.  The partials are bounded by the
number of zone ids times months, whatever the number of trips, and a hot
zone collapses into one partial row per task before the shuffle.

Money sums skip NULL and NaN, are summed exactly in whole cents and returned as the
nearest double (see ``meterlake.functions.exact_sum``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.functions.columns import exact_sum, folder_of, money_units, month_key, units_total
from meterlake.operators.dimensions import attach_version_at
from meterlake.operators.joins import broadcast_checked
from meterlake.schemas import MONEY_COLUMNS, SOURCE_PATH


def _cents_sum(c: str):
    """Partial sum of a money column in whole cents."""
    return F.sum(money_units(c))


def _money(c):
    """A sum of cents as currency."""
    return units_total(c)


def _count():
    return F.count(F.lit(1))


def _zone_attr(current: DataFrame, attrs: dict[str, str], key_alias: str) -> DataFrame:
    """Current versions as (key_alias, renamed attributes), broadcast after a size check."""
    cols = [F.col("location_id").alias(key_alias)] + [F.col(src).alias(dst) for src, dst in attrs.items()]
    return broadcast_checked(current.select(*cols))


def od_borough_matrix(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Trips and fare per (pickup borough, dropoff borough), NULL a value on either side."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(_count().alias("n"), _cents_sum("fare_amount").alias("f"))
    pu = _zone_attr(current, {"borough": "pu_borough"}, "__pu")
    do = _zone_attr(current, {"borough": "do_borough"}, "__do")
    joined = pairs.join(pu, pairs["PULocationID"] == pu["__pu"], "left").join(
        do, pairs["DOLocationID"] == do["__do"], "left"
    )
    return joined.groupBy("pu_borough", "do_borough").agg(
        F.sum("n").alias("trips"), _money(F.sum("f")).alias("fare")
    )


def zone_month_partials(trips: DataFrame, *keys: str) -> DataFrame:
    """Exact partials per (``keys``, pickup zone id, pickup month): rows ``n``, fare ``f`` and distance ``d`` in units."""
    return trips.groupBy(*keys, "PULocationID", month_key("tpep_pickup_datetime").alias("month")).agg(
        _count().alias("n"), _cents_sum("fare_amount").alias("f"), _cents_sum("trip_distance").alias("d")
    )


def borough_month_partials(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Exact partials in cents per (pickup borough, pickup month)."""
    return add_up_boroughs(zone_month_partials(trips), current)


def add_up_boroughs(partial: DataFrame, current: DataFrame) -> DataFrame:
    """Zone and month partials added up by the zones' current boroughs."""
    zones = _zone_attr(current, {"borough": "borough"}, "__id")
    joined = partial.join(zones, partial["PULocationID"] == zones["__id"], "left")
    return joined.groupBy("borough", "month").agg(
        F.sum("n").alias("trips"), F.sum("f").alias("fare_cents"), F.sum("d").alias("distance_cents")
    )


def borough_month_totals(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Trips, fare and distance per pickup borough and pickup month."""
    return in_currency(borough_month_partials(trips, current))


def in_currency(p: DataFrame) -> DataFrame:
    """Borough and month partials with their sums as money and miles."""
    return p.select(
        "borough", "month", "trips", _money(F.col("fare_cents")).alias("fare"), _money(F.col("distance_cents")).alias("distance")
    )


def running_fare_by_borough(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Each (borough, month) fare and the borough's cumulative fare up to that month.

    The running sum adds exact monthly sums in cents, so it does not depend
    on the order floating-point additions happen in.  The window is
    partitioned by borough over the small monthly table.
    """
    p = borough_month_partials(trips, current).withColumn("fare_cents", F.coalesce("fare_cents", F.lit(0)))
    w = Window.partitionBy("borough").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return p.select(
        "borough",
        "month",
        _money(F.col("fare_cents")).alias("fare"),
        _money(F.sum("fare_cents").over(w)).alias("running_fare"),
    )


def zone_month_totals(trips: DataFrame) -> DataFrame:
    """Trips, fare and tips per (pickup zone id, pickup month)."""
    return trips.groupBy("PULocationID", month_key("tpep_pickup_datetime").alias("month")).agg(
        _count().alias("trips"), exact_sum("fare_amount").alias("fare"), exact_sum("tip_amount").alias("tips")
    )


def top_zones_by_fare(zone_months: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest fare in each month, with zone names.

    Ranked by fare descending, ties broken by id ascending.  The ranking
    window runs per month over per-zone totals, never over trips.
    """
    w = Window.partitionBy("month").orderBy(F.col("fare").desc(), F.col("PULocationID").asc())
    ranked = zone_months.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    zones = _zone_attr(current, {"zone": "zone"}, "__id")
    joined = ranked.join(zones, ranked["PULocationID"] == zones["__id"], "left")
    return joined.select("month", F.col("rank").cast("int").alias("rank"), "PULocationID", "zone", "fare")


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips and mean passenger count per (pickup zone id, UTC hour of day)."""
    return trips.groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("hour")).agg(
        _count().alias("trips"), F.avg("passenger_count").alias("avg_passengers")
    )


def payment_type_share(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Per (month, payment type): label, trips, share of the month's trips, fare."""
    counted = trips.groupBy(month_key("tpep_pickup_datetime").alias("month"), "payment_type").agg(
        _count().alias("trips"), exact_sum("fare_amount").alias("fare")
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    shared = counted.withColumn("trip_share", F.col("trips") / month_total)
    labelled = attach_labels(shared, codes, "payment_type")
    return labelled.select("month", "payment_type", "label", "trips", "trip_share", "fare")


def code_labels(codes: DataFrame, code_set: str) -> DataFrame:
    """(code, trimmed label) of one code set, one row per code."""
    return (
        codes.where(F.col("code_set") == code_set)
        .groupBy("code")
        .agg(F.min(F.trim("label")).alias("label"))
    )


def attach_labels(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Left join the trimmed label of ``column``'s code set; NULL when unlisted."""
    labels = broadcast_checked(code_labels(codes, column).withColumnRenamed("code", "__code"))
    return df.join(labels, df[column] == labels["__code"], "left").drop("__code")


def revenue_components(trips: DataFrame) -> DataFrame:
    """Per pickup month, the exact sum of each of the ten money columns."""
    return trips.groupBy(month_key("tpep_pickup_datetime").alias("month")).agg(
        *[exact_sum(c).alias(c) for c in MONEY_COLUMNS]
    )


def tip_rate_by_borough(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Card trips with a positive fare: count and tip/fare ratio per pickup borough."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount"))
    partial = card.groupBy("PULocationID").agg(
        _count().alias("n"), _cents_sum("tip_amount").alias("t"), _cents_sum("fare_amount").alias("f")
    )
    zones = _zone_attr(current, {"borough": "borough"}, "__id")
    joined = partial.join(zones, partial["PULocationID"] == zones["__id"], "left")
    agg = joined.groupBy("borough").agg(F.sum("n").alias("trips"), F.sum("t").alias("t"), F.sum("f").alias("f"))
    return agg.select(
        "borough", "trips", F.when(F.col("f") != 0, _money(F.col("t")) / _money(F.col("f"))).alias("tip_rate")
    )


def vendor_folder_counts(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips per (landing folder, vendor) with the vendor's label."""
    counted = trips.groupBy(folder_of(SOURCE_PATH).alias("folder"), "VendorID").agg(_count().alias("trips"))
    return attach_labels(counted, codes, "VendorID").select("folder", "VendorID", "label", "trips")


def rate_code_totals(trips: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips and fare per tariff code with its label; unknown and NULL codes kept."""
    counted = trips.groupBy("RatecodeID").agg(_count().alias("trips"), exact_sum("fare_amount").alias("fare"))
    return attach_labels(counted, codes, "RatecodeID").select("RatecodeID", "label", "trips", "fare")


def zone_rollup_totals(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Fare by (borough, zone) with borough subtotals and a grand total.

    ``level`` tells the three levels apart, so a NULL borough or zone from
    orphans stays distinct from a subtotal row.
    """
    partial = trips.groupBy("PULocationID").agg(_count().alias("n"), _cents_sum("fare_amount").alias("f"))
    zones = _zone_attr(current, {"borough": "borough", "zone": "zone"}, "__id")
    joined = partial.join(zones, partial["PULocationID"] == zones["__id"], "left")
    rolled = joined.rollup("borough", "zone").agg(
        F.sum("n").alias("trips"), _money(F.sum("f")).alias("fare"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, "zone").when(F.col("__g") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "fare")


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each month's fare total against the calendar month just before it.

    A self-join on the previous month's key (rather than a lag) leaves
    ``prev_total`` NULL when the previous calendar month has no row.
    """
    prev_key = F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), -1), "yyyy-MM")
    cur = monthly.select("year_month", "Total_Fare_Amount", prev_key.alias("__prev"))
    prev = monthly.select(F.col("year_month").alias("__prev"), F.col("Total_Fare_Amount").alias("prev_total"))
    joined = cur.join(prev, "__prev", "left")
    change = F.when(F.col("prev_total") != 0, (F.col("Total_Fare_Amount") - F.col("prev_total")) / F.col("prev_total"))
    return joined.select("year_month", "Total_Fare_Amount", "prev_total", change.alias("change"))


def zone_rank_in_borough(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Zones with a current version ranked by trip count within their borough (gaps after ties)."""
    counted = trips.groupBy("PULocationID").agg(_count().alias("trips"))
    zones = _zone_attr(current, {"location_id": "location_id", "borough": "borough"}, "__id")
    joined = counted.join(zones, counted["PULocationID"] == zones["__id"], "inner")
    w = Window.partitionBy("borough").orderBy(F.col("trips").desc())
    return joined.select("borough", "location_id", "trips", F.rank().over(w).cast("int").alias("rank"))


def datetime_dimension(trips: DataFrame) -> DataFrame:
    """One row per UTC pickup hour that occurs, with calendar attributes and trips."""
    hours = trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")).agg(
        _count().alias("trips")
    ).where(F.col("hour_start").isNotNull())
    weekday = (F.weekday("hour_start") + 1).cast("int")
    return hours.select(
        "hour_start",
        F.to_date("hour_start").alias("date"),
        F.year("hour_start").alias("year"),
        F.month("hour_start").alias("month"),
        F.dayofmonth("hour_start").alias("day"),
        F.hour("hour_start").alias("hour"),
        weekday.alias("weekday"),
        (weekday >= 6).alias("is_weekend"),
        "trips",
    )


def code_dimensions(trips: DataFrame, codes: DataFrame, code_sets: list[str]) -> DataFrame:
    """Every (code set, code) listed or seen in trips, with label and whether trips use it.

    Trip codes are gathered in one pass: each row contributes one
    (set, code) pair per coded column, and the pairs are de-duplicated
    map-side before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("code_set"), F.col(s).cast("long").alias("code")) for s in code_sets])
    seen = (
        trips.select(F.inline(pairs))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("in_trips", F.lit(True))
    )
    listed = (
        codes.where(F.col("code_set").isin(code_sets))
        .groupBy("code_set", "code")
        .agg(F.min(F.trim("label")).alias("label"))
    )
    both = listed.join(seen, ["code_set", "code"], "full_outer")
    return both.select("code_set", "code", "label", F.coalesce("in_trips", F.lit(False)).alias("in_trips"))


def trips_by_zone_version(trips: DataFrame, keyed_dimension: DataFrame) -> DataFrame:
    """Trips and fare per zone version that was valid at each trip's pickup.

    Each trip is matched to its pickup zone's version by pickup time (a
    broadcast point-in-time join, so trips are not shuffled for it), then
    counted per version.  Trips with no valid version are left out.
    ``keyed_dimension`` carries ``zone_sk``.
    """
    picked = trips.select("PULocationID", "tpep_pickup_datetime", "fare_amount")
    joined = attach_version_at(picked, keyed_dimension, "PULocationID", "tpep_pickup_datetime", ["zone_sk", "zone"])
    matched = joined.where(F.col("start_date").isNotNull())
    return matched.groupBy(F.col("PULocationID").alias("location_id"), "start_date", "zone_sk", "zone").agg(
        _count().alias("trips"), exact_sum("fare_amount").alias("fare")
    )


def zone_fare_anomalies(trips: DataFrame, lookback: int = 3, factor: float = 2.0) -> DataFrame:
    """Zone-months whose fare total departs from the zone's recent months.

    The baseline is the mean fare total of the zone's months among the
    ``lookback`` calendar months before (months without trips do not
    count).  A month is reported when fare / baseline is at least
    ``factor`` or at most 1 / ``factor``.  Runs on exact per-(zone, month)
    sums in cents; the window covers one zone's months, never its trips.
    """
    partial = trips.groupBy("PULocationID", month_key("tpep_pickup_datetime").alias("month")).agg(
        _cents_sum("fare_amount").alias("__cents")
    ).where(F.col("month").isNotNull())
    index = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    w = Window.partitionBy("PULocationID").orderBy("__m").rangeBetween(-lookback, -1)
    indexed = partial.withColumn("__cents", F.coalesce("__cents", F.lit(0))).withColumn("__m", index)
    with_base = indexed.select(
        "PULocationID",
        "month",
        _money(F.col("__cents")).alias("fare"),
        F.sum("__cents").over(w).alias("__base_cents"),
        F.count(F.lit(1)).over(w).alias("__base_months"),
    ).where(F.col("__base_months") > 0)
    baseline = _money(F.col("__base_cents")) / F.col("__base_months")
    scored = with_base.select(
        "PULocationID", "month", "fare", baseline.alias("baseline"), F.col("__base_months").alias("baseline_months")
    ).withColumn("ratio", F.when(F.col("baseline") != 0, F.col("fare") / F.col("baseline")))
    return scored.where((F.col("ratio") >= factor) | (F.col("ratio") <= 1 / factor))


def route_month_share(trips: DataFrame) -> DataFrame:
    """Each route's trips and share of its pickup zone's trips, per pickup month.

    Trips are first counted per (pickup, dropoff, month), combined map-side;
    the share's window then runs over one pickup zone's routes in a month.
    """
    routes = trips.groupBy("PULocationID", "DOLocationID", month_key("tpep_pickup_datetime").alias("month")).agg(
        _count().alias("trips")
    )
    zone_total = F.sum("trips").over(Window.partitionBy("PULocationID", "month"))
    return routes.withColumn("share", F.col("trips") / zone_total)

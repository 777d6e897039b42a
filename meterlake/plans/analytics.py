"""Analytics reports over the trip rows, the zone dimension and the code list.

The zone dimension used here is derived from the lookup copies in one
declarative pass (``replay_dimension``), which yields the same versions as
the merge job without writing anything.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import analytics, dimensions, reports, sketches
from meterlake.operators.sequence import consecutive_ids
from meterlake.plans import reports as reports_plan
from meterlake.plans.sql import ZONE_DIM_CTE, folder_sql, money_sql, month_sql
from meterlake.schemas import CODE_SETS, MONEY_COLUMNS
from meterlake.session import shared_root
from meterlake.sources import tables, zones

# Instant the dimension is shown at by the history example.
HISTORY_AT = datetime(2025, 10, 15, tzinfo=timezone.utc)


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return tables.trip_records(spark, root)


def _dimension(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, materialized once in the checkpoint folder.

    It is a few hundred rows but a multi-stage plan; checkpointing it lets
    the size check and every join read the small stored result instead of
    recomputing the plan, and cuts its lineage.
    """
    shared_root(spark)
    accepted, _ = dimensions.split_source(tables.zone_lookup(spark, root))
    return dimensions.replay_dimension(accepted).checkpoint()


def _current(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.current_versions(_dimension(spark, root))


def run_od_borough_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fare between each pickup and dropoff borough."""
    return analytics.od_borough_matrix(_trips(spark, root), _current(spark, root))


def run_borough_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fare and distance per pickup borough and month."""
    return analytics.borough_month_totals(_trips(spark, root), _current(spark, root))


def run_zone_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fare and tips per pickup zone id and month."""
    return analytics.zone_month_totals(_trips(spark, root))


def run_top_zones_by_fare(spark: SparkSession, root: str) -> DataFrame:
    """The ten pickup zones with the highest fare in each month."""
    return analytics.top_zones_by_fare(analytics.zone_month_totals(_trips(spark, root)), _current(spark, root))


def run_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean passengers per pickup zone and hour of day."""
    return analytics.hourly_pickups(_trips(spark, root))


def run_trip_duration_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median and maximum trip minutes per pickup zone."""
    return sketches.duration_by_zone(_trips(spark, root))


def run_payment_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips and fare per payment type and month, labelled."""
    return analytics.payment_type_share(_trips(spark, root), tables.trip_codes(spark, root))


def run_revenue_components(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of each money column."""
    return analytics.revenue_components(_trips(spark, root))


def run_tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tip/fare ratio of card trips per pickup borough."""
    return analytics.tip_rate_by_borough(_trips(spark, root), _current(spark, root))


def run_vendor_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per vendor and landing folder, labelled."""
    return analytics.vendor_folder_counts(_trips(spark, root), tables.trip_codes(spark, root))


def run_rate_code_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fare per tariff code, labelled."""
    return analytics.rate_code_totals(_trips(spark, root), tables.trip_codes(spark, root))


def run_zone_rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fare by borough and zone with subtotals and a grand total."""
    return analytics.zone_rollup_totals(_trips(spark, root), _current(spark, root))


def run_month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Each month's fare total against the previous calendar month."""
    trips = _trips(spark, root)
    lookup = zones.pickup_lookup(tables.zone_lookup(spark, root))
    return analytics.month_over_month(reports.monthly_totals(trips, lookup))


def run_running_fare_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative fare per pickup borough across months."""
    return analytics.running_fare_by_borough(_trips(spark, root), _current(spark, root))


def run_zone_rank_in_borough(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones ranked by trips within their borough."""
    return analytics.zone_rank_in_borough(_trips(spark, root), _current(spark, root))


def run_zone_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension as it stood on 2025-10-15 00:00 UTC."""
    dim = dimensions.versions_as_of(_dimension(spark, root), HISTORY_AT)
    return dim.select("location_id", "borough", "zone", "service_zone", "row_hash")


def run_trips_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each trip with the zone version valid at its pickup time."""
    trips = _trips(spark, root).select("source_path", "tpep_pickup_datetime", "PULocationID", "fare_amount")
    joined = dimensions.attach_version_at(
        trips, _dimension(spark, root), "PULocationID", "tpep_pickup_datetime", ["borough", "zone"]
    )
    return joined.select(
        "source_path", "tpep_pickup_datetime", "PULocationID", "fare_amount", "borough", "zone", "start_date"
    )


def run_zone_version_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fare per zone version valid at pickup time, with its surrogate key."""
    keyed = consecutive_ids(_dimension(spark, root), ["location_id", "start_date"], "zone_sk")
    return analytics.trips_by_zone_version(_trips(spark, root), keyed)


def run_zone_fare_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Zone-months whose fare total is at least twice, or at most half, the zone's recent mean."""
    return analytics.zone_fare_anomalies(_trips(spark, root))


def run_route_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Each route's share of its pickup zone's trips per month."""
    return analytics.route_month_share(_trips(spark, root))


def run_gold_dim_datetime(spark: SparkSession, root: str) -> DataFrame:
    """One row per pickup hour with calendar attributes."""
    return analytics.datetime_dimension(_trips(spark, root))


def run_gold_code_dims(spark: SparkSession, root: str) -> DataFrame:
    """Vendor, tariff and payment codes seen in trips or listed, with labels."""
    return analytics.code_dimensions(_trips(spark, root), tables.trip_codes(spark, root), CODE_SETS)


def run_approx_distinct_zones_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pickup and dropoff zones per month."""
    return sketches.approx_distinct_zones(_trips(spark, root))


def run_approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare quantiles per pickup borough."""
    return sketches.approx_fare_quantiles(_trips(spark, root), _current(spark, root))


def run_heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent pickup-to-dropoff routes."""
    return sketches.heavy_hitter_routes(_trips(spark, root))


# --- result SQL: the same results stated in DuckDB SQL, for tests ---

_M = month_sql("tpep_pickup_datetime")
_CUR = f"WITH {ZONE_DIM_CTE}, cur AS (SELECT * FROM zone_dim WHERE is_current)"

OD_BOROUGH_MATRIX_SQL = f"""
{_CUR}
SELECT p.borough AS pu_borough, d.borough AS do_borough, count(*)::BIGINT AS trips, {money_sql('t.fare_amount')} AS fare
FROM trip_records t LEFT JOIN cur p ON t.PULocationID = p.location_id LEFT JOIN cur d ON t.DOLocationID = d.location_id
GROUP BY 1, 2
"""

BOROUGH_MONTH_TOTALS_SQL = f"""
{_CUR}
SELECT p.borough, {_M} AS month, count(*)::BIGINT AS trips, {money_sql('t.fare_amount')} AS fare,
       {money_sql('t.trip_distance')} AS distance
FROM trip_records t LEFT JOIN cur p ON t.PULocationID = p.location_id
GROUP BY 1, 2
"""

ZONE_MONTH_TOTALS_SQL = f"""
SELECT PULocationID, {_M} AS month, count(*)::BIGINT AS trips, {money_sql('fare_amount')} AS fare,
       {money_sql('tip_amount')} AS tips
FROM trip_records GROUP BY 1, 2
"""

TOP_ZONES_BY_FARE_SQL = f"""
{_CUR},
zm AS ({ZONE_MONTH_TOTALS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY fare DESC, PULocationID ASC) AS rank FROM zm)
SELECT month, rank::INTEGER AS rank, PULocationID, c.zone, fare
FROM ranked LEFT JOIN cur c ON ranked.PULocationID = c.location_id WHERE rank <= 10
"""

HOURLY_PICKUPS_SQL = """
SELECT PULocationID, hour(tpep_pickup_datetime AT TIME ZONE 'UTC')::INTEGER AS hour, count(*)::BIGINT AS trips,
       avg(passenger_count) AS avg_passengers
FROM trip_records GROUP BY 1, 2
"""

TRIP_DURATION_BY_ZONE_SQL = """
WITH d AS (
    SELECT PULocationID, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros
    FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT PULocationID, count(*)::BIGINT AS trips,
       sum(micros::HUGEINT)::DOUBLE / (count(*) * 60000000) AS avg_minutes,
       quantile_cont(micros, 0.5) / 60000000 AS median_minutes,
       max(micros) / 60000000 AS max_minutes
FROM d GROUP BY 1
"""

_LABELS = "(SELECT code_set, code, min(trim(label)) AS label FROM trip_codes GROUP BY 1, 2)"

PAYMENT_TYPE_SHARE_SQL = f"""
WITH c AS (
    SELECT {_M} AS month, payment_type, count(*)::BIGINT AS trips, {money_sql('fare_amount')} AS fare
    FROM trip_records GROUP BY 1, 2
)
SELECT month, payment_type, l.label, trips, trips::DOUBLE / sum(trips) OVER (PARTITION BY month) AS trip_share, fare
FROM c LEFT JOIN {_LABELS} l ON l.code_set = 'payment_type' AND l.code = c.payment_type
"""

REVENUE_COMPONENTS_SQL = f"""
SELECT {_M} AS month, {', '.join(f'{money_sql(c)} AS {c}' for c in MONEY_COLUMNS)}
FROM trip_records GROUP BY 1
"""

TIP_RATE_BY_BOROUGH_SQL = f"""
{_CUR}
SELECT p.borough, count(*)::BIGINT AS trips, {money_sql('t.tip_amount')} / sum(t.fare_amount::DECIMAL(18,2))::DOUBLE AS tip_rate
FROM trip_records t LEFT JOIN cur p ON t.PULocationID = p.location_id
WHERE t.payment_type = 1 AND t.fare_amount > 0 AND NOT isnan(t.fare_amount)
GROUP BY 1
"""

VENDOR_MONTH_COUNTS_SQL = f"""
WITH c AS (SELECT {folder_sql('source_path')} AS folder, VendorID, count(*)::BIGINT AS trips FROM trip_records GROUP BY 1, 2)
SELECT folder, VendorID, l.label, trips
FROM c LEFT JOIN {_LABELS} l ON l.code_set = 'VendorID' AND l.code = c.VendorID
"""

RATE_CODE_TOTALS_SQL = f"""
WITH c AS (SELECT RatecodeID, count(*)::BIGINT AS trips, {money_sql('fare_amount')} AS fare FROM trip_records GROUP BY 1)
SELECT RatecodeID, l.label, trips, fare
FROM c LEFT JOIN {_LABELS} l ON l.code_set = 'RatecodeID' AND l.code = c.RatecodeID
"""

ZONE_ROLLUP_TOTALS_SQL = f"""
{_CUR}
SELECT CASE grouping(p.borough, p.zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       p.borough, p.zone, count(*)::BIGINT AS trips, {money_sql('t.fare_amount')} AS fare
FROM trip_records t LEFT JOIN cur p ON t.PULocationID = p.location_id
GROUP BY ROLLUP (p.borough, p.zone)
"""

RUNNING_FARE_BY_BOROUGH_SQL = f"""
{_CUR},
bm AS (
    SELECT p.borough, {_M} AS month,
           coalesce(sum((CASE WHEN isnan(t.fare_amount) THEN NULL ELSE t.fare_amount END)::DECIMAL(18,2)), 0) AS f
    FROM trip_records t LEFT JOIN cur p ON t.PULocationID = p.location_id GROUP BY 1, 2
)
SELECT borough, month, f::DOUBLE AS fare,
       (sum(f) OVER (PARTITION BY borough ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS running_fare
FROM bm
"""

ZONE_RANK_IN_BOROUGH_SQL = f"""
{_CUR},
c AS (SELECT PULocationID, count(*)::BIGINT AS trips FROM trip_records GROUP BY 1)
SELECT p.borough, p.location_id, c.trips, (rank() OVER (PARTITION BY p.borough ORDER BY c.trips DESC))::INTEGER AS rank
FROM c JOIN cur p ON c.PULocationID = p.location_id
"""

ZONE_HISTORY_AS_OF_SQL = f"""
WITH {ZONE_DIM_CTE}
SELECT location_id, borough, zone, service_zone, row_hash FROM zone_dim
WHERE start_date <= '2025-10-15 00:00:00+00'::TIMESTAMPTZ
  AND (end_date IS NULL OR end_date > '2025-10-15 00:00:00+00'::TIMESTAMPTZ)
"""

TRIPS_ZONE_AS_OF_SQL = f"""
WITH {ZONE_DIM_CTE}
SELECT t.source_path, t.tpep_pickup_datetime, t.PULocationID, t.fare_amount, v.borough, v.zone, v.start_date
FROM trip_records t LEFT JOIN zone_dim v
  ON t.PULocationID = v.location_id AND v.start_date <= t.tpep_pickup_datetime
 AND (v.end_date IS NULL OR v.end_date > t.tpep_pickup_datetime)
"""

GOLD_DIM_DATETIME_SQL = """
WITH h AS (
    SELECT date_trunc('hour', tpep_pickup_datetime AT TIME ZONE 'UTC') AS hs, count(*)::BIGINT AS trips
    FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT timezone('UTC', hs) AS hour_start, hs::DATE AS date, year(hs)::INTEGER AS year, month(hs)::INTEGER AS month,
       day(hs)::INTEGER AS day, hour(hs)::INTEGER AS hour, isodow(hs)::INTEGER AS weekday,
       isodow(hs) >= 6 AS is_weekend, trips
FROM h
"""

GOLD_CODE_DIMS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT 'VendorID' AS code_set, VendorID::BIGINT AS code FROM trip_records WHERE VendorID IS NOT NULL
    UNION SELECT DISTINCT 'RatecodeID', RatecodeID FROM trip_records WHERE RatecodeID IS NOT NULL
    UNION SELECT DISTINCT 'payment_type', payment_type FROM trip_records WHERE payment_type IS NOT NULL
),
listed AS (SELECT * FROM {_LABELS} WHERE code_set IN ('VendorID', 'RatecodeID', 'payment_type'))
SELECT coalesce(l.code_set, s.code_set) AS code_set, coalesce(l.code, s.code) AS code, l.label,
       s.code IS NOT NULL AS in_trips
FROM listed l FULL OUTER JOIN seen s ON l.code_set = s.code_set AND l.code = s.code
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS ({reports_plan.MONTHLY_TOTALS_SQL})
SELECT a.year_month, a.Total_Fare_Amount, b.Total_Fare_Amount AS prev_total,
       CASE WHEN b.Total_Fare_Amount <> 0 THEN (a.Total_Fare_Amount - b.Total_Fare_Amount) / b.Total_Fare_Amount END AS change
FROM m a LEFT JOIN m b
  ON b.year_month = strftime(strptime(a.year_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

ZONE_VERSION_TRIPS_SQL = f"""
WITH {ZONE_DIM_CTE},
keyed AS (SELECT *, row_number() OVER (ORDER BY location_id, start_date)::BIGINT AS zone_sk FROM zone_dim)
SELECT v.location_id, v.start_date, v.zone_sk, v.zone, count(*)::BIGINT AS trips, {money_sql('t.fare_amount')} AS fare
FROM trip_records t JOIN keyed v
  ON t.PULocationID = v.location_id AND v.start_date <= t.tpep_pickup_datetime
 AND (v.end_date IS NULL OR v.end_date > t.tpep_pickup_datetime)
GROUP BY 1, 2, 3, 4
"""

ZONE_FARE_ANOMALIES_SQL = f"""
WITH p AS (
    SELECT PULocationID, {_M} AS month,
           coalesce(sum(round((CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) * 100)::BIGINT), 0) AS cents
    FROM trip_records GROUP BY 1, 2 HAVING month IS NOT NULL
),
i AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m FROM p),
w AS (
    SELECT PULocationID, month, cents,
           sum(cents) OVER (PARTITION BY PULocationID ORDER BY m RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS base_cents,
           count(*) OVER (PARTITION BY PULocationID ORDER BY m RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS base_months
    FROM i
),
s AS (
    SELECT PULocationID, month, (cents::DECIMAL(38,0) / 100)::DOUBLE AS fare,
           (base_cents::DECIMAL(38,0) / 100)::DOUBLE / base_months AS baseline, base_months AS baseline_months
    FROM w WHERE base_months > 0
)
SELECT *, CASE WHEN baseline <> 0 THEN fare / baseline END AS ratio FROM s
WHERE CASE WHEN baseline <> 0 THEN fare / baseline END >= 2.0 OR CASE WHEN baseline <> 0 THEN fare / baseline END <= 0.5
"""

ROUTE_MONTH_SHARE_SQL = f"""
WITH r AS (SELECT PULocationID, DOLocationID, {_M} AS month, count(*)::BIGINT AS trips FROM trip_records GROUP BY 1, 2, 3)
SELECT *, trips::DOUBLE / sum(trips) OVER (PARTITION BY PULocationID, month) AS share FROM r
"""

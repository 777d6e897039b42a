"""SQL fragments shared by the result queries of the reports.

The result queries restate what a report returns in DuckDB's dialect,
over views named after the input tables, so a test can compare the Spark
plan with an independent engine.  Timestamps are UTC instants; DuckDB
renders them in UTC through ``AT TIME ZONE 'UTC'``.
"""

from __future__ import annotations

# Placeholder words that count as missing, as one SQL list.
NA_LIST = "('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A')"


def month_sql(ts: str) -> str:
    """'YYYY-MM' of a UTC instant."""
    return f"strftime({ts} AT TIME ZONE 'UTC', '%Y-%m')"


def money_sql(c: str) -> str:
    """Exact sum skipping NULL and NaN, 0.0 when nothing remains."""
    return f"coalesce(sum((CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::DECIMAL(18,2)), 0)::DOUBLE"


def folder_sql(path: str) -> str:
    """Path segment directly above the file name."""
    return f"regexp_extract({path}, '([^/]+)/[^/]+$', 1)"


def id_sql(text: str) -> str:
    """Zone id text to int: digits, optionally space-padded, else NULL."""
    return f"CASE WHEN regexp_full_match({text}, ' *[0-9]+ *') THEN TRY_CAST(trim({text}, ' ') AS INTEGER) END"


def clean_sql(c: str) -> str:
    """Trim spaces and title-case each space-separated word; NULL stays NULL."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '),"
        f"lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


# Latest lookup copy with int ids and placeholder words as NULL.
PICKUP_LOOKUP_CTE = f"""
latest AS (
    SELECT * FROM zone_lookup WHERE snapshot_at = (SELECT max(snapshot_at) FROM zone_lookup)
),
lines AS (
    SELECT {id_sql('LocationID')} AS LocationID,
           CASE WHEN Borough IN {NA_LIST} THEN NULL ELSE Borough END AS Borough,
           CASE WHEN Zone IN {NA_LIST} THEN NULL ELSE Zone END AS Zone,
           CASE WHEN service_zone IN {NA_LIST} THEN NULL ELSE service_zone END AS service_zone
    FROM latest
)"""


def double_text_sql(c: str) -> str:
    """A double's text form as fingerprints use it (values below 1e7 and from 1e-3)."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' "
        f"WHEN {c} = 0 AND signbit({c}) THEN '-0.0' ELSE CAST({c} AS VARCHAR) END"
    )


def ts_text_sql(c: str) -> str:
    """A UTC instant as 'yyyy-MM-dd HH:mm:ss[.fraction]'."""
    return f"CAST({c} AT TIME ZONE 'UTC' AS VARCHAR)"


TRIP_TEXT_KINDS = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "ts"),
    ("tpep_dropoff_datetime", "ts"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "text"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]


def fingerprint_sql(extra: list[str] = ()) -> str:
    """sha256 over the 20 trip columns' text forms (then ``extra`` text columns), NULLs skipped."""
    parts = []
    for name, kind in TRIP_TEXT_KINDS:
        if kind == "double":
            parts.append(double_text_sql(name))
        elif kind == "ts":
            parts.append(ts_text_sql(name))
        else:
            parts.append(f"CAST({name} AS VARCHAR)")
    parts.extend(extra)
    return f"sha256(concat_ws('||', {', '.join(parts)}))"


TRIP_COLUMN_LIST = ", ".join(name for name, _ in TRIP_TEXT_KINDS)


def bronze_sql(stamp: str) -> str:
    """Bronze trip rows: declared columns, folder year/month, a load stamp literal."""
    folder = folder_sql("source_path")
    return (
        f"SELECT {TRIP_COLUMN_LIST}, substr({folder}, 1, 4) AS year, substr({folder}, 6, 2) AS month, "
        f"'{stamp}'::TIMESTAMPTZ AS ingestion_date, source_path FROM trip_records"
    )


def zone_dim_sql(lookup: str = "zone_lookup") -> str:
    """CTEs that end in ``zone_dim``, the dimension after merging every copy in ``lookup``.

    Lines are cleaned, hashed and freed of conflicts per copy.  A version starts wherever
    an id's hash differs from its previous accepted hash, and ends where the next starts.
    """
    return f"""
typed AS (
    SELECT snapshot_at, file_line, LocationID AS raw_id, {id_sql('LocationID')} AS id,
           {clean_sql('Borough')} AS b, {clean_sql('Zone')} AS z, {clean_sql('service_zone')} AS s
    FROM (SELECT * REPLACE (nullif(Borough, '') AS Borough, nullif(Zone, '') AS Zone, nullif(service_zone, '') AS service_zone) FROM {lookup})
),
hashed AS (
    SELECT *, sha256(concat_ws('||', CAST(id AS VARCHAR), b, z, s)) AS h FROM typed WHERE id IS NOT NULL
),
conflicts AS (
    SELECT snapshot_at, id FROM hashed GROUP BY snapshot_at, id HAVING count(DISTINCT h) > 1
),
accepted AS (
    SELECT DISTINCT snapshot_at, id, h, b, z, s FROM hashed x
    WHERE NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.snapshot_at = x.snapshot_at AND c.id = x.id)
),
seq AS (
    SELECT *, lag(h) OVER (PARTITION BY id ORDER BY snapshot_at) AS prev_h FROM accepted
),
starts AS (SELECT * FROM seq WHERE prev_h IS NULL OR prev_h <> h),
dim AS (
    SELECT id AS location_id, b AS borough, z AS zone, s AS service_zone, snapshot_at AS ingestion_date,
           h AS row_hash, snapshot_at AS start_date,
           lead(snapshot_at) OVER (PARTITION BY id ORDER BY snapshot_at) AS end_date
    FROM starts
),
zone_dim AS (
    SELECT *, end_date IS NULL AS is_current FROM dim
)"""


ZONE_DIM_CTE = zone_dim_sql()

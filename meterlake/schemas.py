"""Declared schemas and column groups of the trip and zone tables.

Column order matters: row fingerprints join the columns' text forms in this
order, so reordering a schema changes every hash.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 20 trip columns as published, with their declared types.  The meter
# vendor, tariff and both zone ids are declared non-nullable; file reads do
# not enforce that, so it is checked separately (see quality checks).
TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType(), False),
        StructField("tpep_pickup_datetime", TimestampType(), True),
        StructField("tpep_dropoff_datetime", TimestampType(), True),
        StructField("passenger_count", LongType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("RatecodeID", LongType(), False),
        StructField("store_and_fwd_flag", StringType(), True),
        StructField("PULocationID", IntegerType(), False),
        StructField("DOLocationID", IntegerType(), False),
        StructField("payment_type", LongType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("extra", DoubleType(), True),
        StructField("mta_tax", DoubleType(), True),
        StructField("tip_amount", DoubleType(), True),
        StructField("tolls_amount", DoubleType(), True),
        StructField("improvement_surcharge", DoubleType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("congestion_surcharge", DoubleType(), True),
        StructField("airport_fee", DoubleType(), True),
        StructField("cbd_congestion_fee", DoubleType(), True),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Fields the published schema declares non-nullable, in declared order.
TRIP_NOT_NULL = [f.name for f in TRIP_SCHEMA.fields if not f.nullable]

# The ten money columns, in table order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Column carrying the landing file a trip row was read from.
SOURCE_PATH = "source_path"

# The zone lookup CSV's four columns as declared.
ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType(), False),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

ZONE_NAME_COLUMNS = ["Borough", "Zone", "service_zone"]

BRONZE_TRIP_COLUMNS = TRIP_COLUMNS + ["year", "month", "ingestion_date"]
SILVER_TRIP_COLUMNS = BRONZE_TRIP_COLUMNS + ["row_hash"]
# Columns fingerprinted in silver trips: everything but the load stamp.
SILVER_TRIP_HASHED = TRIP_COLUMNS + ["year", "month"]

BRONZE_ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone", "ingestion_date"]

# The versioned zone dimension (slowly changing, type 2).
ZONE_DIM_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType(), True),
        StructField("borough", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("service_zone", StringType(), True),
        StructField("ingestion_date", TimestampType(), True),
        StructField("row_hash", StringType(), True),
        StructField("start_date", TimestampType(), True),
        StructField("end_date", TimestampType(), True),
        StructField("is_current", BooleanType(), True),
    ]
)
ZONE_DIM_COLUMNS = [f.name for f in ZONE_DIM_SCHEMA.fields]

# Placeholder words a type-inferring CSV reader turns into missing values,
# matched exactly (case and spaces included).
NA_TOKENS = ["", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A"]

# Code sets of the trip code lookup, named after the trip columns they label.
CODE_SETS = ["VendorID", "RatecodeID", "payment_type"]

BRONZE_TRIP_SCHEMA = StructType(
    TRIP_SCHEMA.fields
    + [
        StructField("year", StringType(), True),
        StructField("month", StringType(), True),
        StructField("ingestion_date", TimestampType(), True),
    ]
)
SILVER_TRIP_SCHEMA = StructType(BRONZE_TRIP_SCHEMA.fields + [StructField("row_hash", StringType(), True)])
BRONZE_ZONE_SCHEMA = StructType(ZONE_SCHEMA.fields + [StructField("ingestion_date", TimestampType(), True)])
FACT_TRIP_SCHEMA = StructType(
    [
        StructField("row_hash", StringType(), True),
        StructField("tpep_pickup_datetime", TimestampType(), True),
        StructField("PULocationID", IntegerType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("year", StringType(), True),
        StructField("month", StringType(), True),
        StructField("zone_sk", LongType(), True),
        StructField("borough", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)
ZONE_REJECT_SCHEMA = StructType(
    [
        StructField("snapshot_at", TimestampType(), True),
        StructField("file_line", LongType(), True),
        StructField("LocationID", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)
# What a replaced month changed, and what each scheduled run left behind.
MONTH_CHANGE_SCHEMA = StructType(
    [
        StructField("month", StringType(), True),
        StructField("published_at", TimestampType(), True),
        StructField("old_rows", LongType(), True),
        StructField("new_rows", LongType(), True),
        StructField("removed", LongType(), True),
        StructField("added", LongType(), True),
        StructField("fare_change", DoubleType(), True),
    ]
)
REFRESH_RUN_SCHEMA = StructType(
    [
        StructField("as_of", TimestampType(), True),
        StructField("table_name", StringType(), True),
        StructField("row_count", LongType(), True),
    ]
)
# One accepted line per zone and lookup copy.
ZONE_COPY_SCHEMA = StructType(
    [
        StructField("snapshot_at", TimestampType(), True),
        StructField("location_id", IntegerType(), True),
        StructField("borough", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("service_zone", StringType(), True),
        StructField("row_hash", StringType(), True),
    ]
)

"""Readers: zone CSVs, landed trip files, drifting month layouts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.trips import conform, read_month_files, read_trip_files, stack_by_name, with_folder_partitions

# Made-up lookup lines: a placeholder borough, a malformed id, an empty name.
CSV = """LocationID,Borough,Zone,service_zone
1,EWR,Newark Airport,EWR
2,N/A,Jamaica Bay,Boro Zone
1O9,Queens,Juniper Hill,Boro Zone
4,,Alphabet City,Yellow Zone
"""


def _csv(tmp_root):
    path = os.path.join(tmp_root, "zone_lookup.csv")
    with open(path, "w") as f:
        f.write(CSV)
    return path


def test_landed_files_read_under_the_declared_schema(spark, tmp_root):
    folder = os.path.join(tmp_root, "trips", "2025-07")
    df = spark.createDataFrame(
        [(2, dt.datetime(2025, 7, 1, 8), 3.5, 12.0, 99, 4)],
        "vendorid int, TPEP_PICKUP_DATETIME timestamp, trip_distance double, Fare_Amount double, extra_col int, payment_type int",
    )
    df.coalesce(1).write.parquet(folder)
    read = read_trip_files(spark, os.path.join(tmp_root, "trips", "*", "*.parquet"))
    assert read.columns == TRIP_COLUMNS + ["source_path"]
    row = with_folder_partitions(read).first()
    assert (row.VendorID, row.fare_amount, row.passenger_count, row.year, row.month) == (2, 12.0, None, "2025", "07")
    # An int32 column widens to the declared bigint.
    assert row.payment_type == 4


def test_conform_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([(1, 2.0)], "PULOCATIONID int, fare_amount double")
    row = conform(df).first()
    assert row.PULocationID == 1 and row.fare_amount == 2.0 and row.VendorID is None


def test_drifting_layouts_stack_by_name(spark, tmp_root):
    a = spark.createDataFrame([(1, 1.5)], "VendorID int, Airport_fee double")
    b = spark.createDataFrame([(2, 2, 7)], "vendorid long, passenger_count int, cbd int")
    stacked = stack_by_name([a, b])
    assert stacked.dtypes == [("VendorID", "bigint"), ("Airport_fee", "double"), ("passenger_count", "int"), ("cbd", "int")]
    assert sorted(map(tuple, stacked.collect()), key=str) == [(1, 1.5, None, None), (2, None, 2, 7)]
    pa, pb = os.path.join(tmp_root, "a.parquet"), os.path.join(tmp_root, "b.parquet")
    a.write.parquet(pa)
    b.write.parquet(pb)
    assert read_month_files(spark, [pa, pb]).orderBy("VendorID").select(F.col("VendorID")).collect()[1][0] == 2

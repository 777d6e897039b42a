"""Incremental ingestion: listing, spine, missing months, batch limit and landing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meterlake.operators import ingestion
from meterlake.sources.landing import list_files, under_prefix

AS_OF = dt.datetime(2025, 12, 15)


def _listing(spark, paths):
    return spark.createDataFrame([(p, 1, dt.datetime(2025, 1, 1)) for p in paths], "path string, size_bytes long, modified_at timestamp")


def _months(spark, months):
    return spark.createDataFrame([(m,) for m in months], "month string")


def _values(df):
    return [r[0] for r in df.collect()]


def m(month):
    return f"trips/{month}/tripdata.parquet"


@pytest.mark.parametrize(
    "paths, expected",
    [
        (["trips/_SUCCESS", "zones/2025-06/zones.csv"], []),
        (["trips/2024-02/part-1.parquet", "trips/2024-02/part-0.parquet", "trips/2023-11/part-0.parquet"], ["2023-11", "2024-02"]),
        (
            [
                "Trips/2025-09/a.parquet",
                "trips/2025-7/a.parquet",
                "trips/2025-10/_temporary/0/p.parquet",
                "trips/2025-11/a.parquet.tmp",
                "trips/2025-12/.a.parquet.crc",
                "trips/2026-13/a.parquet",
                m("2026-01"),
                "trips/2026-01/b.parquet",
            ],
            ["2026-01", "2026-13"],
        ),
    ],
)
def test_landed_months(spark, paths, expected):
    assert _values(ingestion.landed_months(_listing(spark, paths))) == expected


@pytest.mark.parametrize(
    "start, as_of, expected",
    [
        ("2023-11", dt.datetime(2024, 2, 29), ["2023-11", "2023-12", "2024-01", "2024-02"]),
        ("2024-02", dt.datetime(2024, 2, 1), ["2024-02"]),
        ("2024-03", dt.datetime(2024, 2, 29), []),
    ],
)
def test_month_spine(spark, start, as_of, expected):
    assert _values(ingestion.month_spine(spark, start, as_of)) == expected


@pytest.mark.parametrize(
    "target, landed, expected",
    [
        (["2023-11", "2023-12", "2024-01", "2024-02"], ["2024-01", "2023-11"], ["2023-12", "2024-02"]),
        ([], ["2024-01"], []),
        (["2024-02"], ["2026-13", "2024-02", "2024-02"], []),
    ],
)
def test_missing_months(spark, target, landed, expected):
    assert _values(ingestion.missing_months(_months(spark, target), _months(spark, landed))) == expected


def test_batch_limit(spark):
    missing = _months(spark, ["2025-09", "2025-06", "2025-08", "2025-07"])
    assert _values(ingestion.next_missing_months(missing, 2)) == ["2025-06", "2025-07"]
    assert _values(ingestion.next_missing_months(missing, 0)) == []


def test_month_paths(spark):
    got = ingestion.month_paths(_months(spark, ["2025-06"])).first()
    assert tuple(got) == ("2025-06", "publisher/trip-data/tripdata_2025-06.parquet", "trips/2025-06/tripdata.parquet")


def _publisher(spark, root, months):
    # Made-up monthly files standing in for the publisher's.
    for i, month in enumerate(months):
        spark.createDataFrame([(i, month)], "n long, m string").coalesce(1).write.parquet(
            os.path.join(root, "publisher", "trip-data", f"tripdata_{month}.parquet")
        )


def _catalog(spark, months):
    return spark.createDataFrame(
        [(mo, f"publisher/trip-data/tripdata_{mo}.parquet", 1, dt.datetime(2025, 1, 1)) for mo in months],
        "month string, file_url string, size_bytes long, published_at timestamp",
    )


@pytest.mark.parametrize("one_file", [False, True])
def test_landing_into_an_existing_folder(spark, tmp_root, one_file):
    _publisher(spark, tmp_root, ["2025-06"])
    source = os.path.join(tmp_root, "publisher", "trip-data", "tripdata_2025-06.parquet")
    # A leftover partial upload already sits in the month folder.
    folder = os.path.join(tmp_root, "trips", "2025-06")
    os.makedirs(folder)
    open(os.path.join(folder, "tripdata.parquet.tmp"), "w").close()
    ingestion.Landing(spark, tmp_root, one_file=one_file).land(source, m("2025-06"))
    assert [tuple(r) for r in spark.read.parquet(folder if not one_file else os.path.join(tmp_root, m("2025-06"))).collect()] == [(0, "2025-06")]


def test_landed_month_is_replaced_and_its_old_files_kept(spark, tmp_root):
    _publisher(spark, tmp_root, ["2025-06", "2025-07"])
    source = os.path.join(tmp_root, "publisher", "trip-data")
    for release in ("2025-06", "2025-07"):
        ingestion.Landing(spark, tmp_root).land(f"{source}/tripdata_{release}.parquet", m("2025-06"))
    assert [r.m for r in spark.read.parquet(os.path.join(tmp_root, "trips", "2025-06")).collect()] == ["2025-07"]
    (aside,) = os.listdir(os.path.join(tmp_root, "trips", "_replaced"))
    assert [r.m for r in spark.read.parquet(os.path.join(tmp_root, "trips", "_replaced", aside)).collect()] == ["2025-06"]
    assert _values(ingestion.landed_months(list_files(spark, tmp_root))) == ["2025-06"]


def test_listing_of_an_absent_folder_is_empty(spark, tmp_root):
    assert list_files(spark, os.path.join(tmp_root, "absent")).count() == 0


def test_inventory_prefix_is_case_sensitive(spark):
    listing = _listing(spark, ["trips/a", "Trips/b", "trips/2025-06/_SUCCESS", "zones/x"])
    assert sorted(_values(under_prefix(listing, "trips/"))) == ["trips/2025-06/_SUCCESS", "trips/a"]
    assert under_prefix(listing, "nothing/").count() == 0


def test_month_spine_counts_months_in_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        as_of = dt.datetime(2026, 12, 1, 2, tzinfo=dt.timezone.utc)
        assert _values(ingestion.month_spine(spark, "2026-11", as_of)) == ["2026-11", "2026-12"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

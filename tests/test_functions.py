"""Column helpers: cleaning, ids, placeholders, fingerprints, sums, formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.functions import (
    clean_name,
    exact_sum,
    folder_of,
    format_amount,
    month_key,
    na_to_null,
    parse_location_id,
    row_fingerprint,
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_name_title_cases_space_separated_words(spark):
    values = [
        "EWR",
        "N/A",
        "JFK Airport",
        "Allerton/Pelham Gardens",
        "Bedford-Stuyvesant",
        "QX AIRFIELD",
        "  padded  ",
        "\ttab kept",
        "",
        None,
        "éLAN ville",
    ]
    assert _one_col(spark, values, clean_name) == [
        "Ewr",
        "N/a",
        "Jfk Airport",
        "Allerton/pelham Gardens",
        "Bedford-stuyvesant",
        "Qx Airfield",
        "Padded",
        "\ttab Kept",
        "",
        None,
        "Élan Ville",
    ]


def test_clean_name_is_idempotent(spark):
    values = ["  Alder Park/East ", "Cobalt Flats-Upper", "a  b", "x\ty"]
    once = _one_col(spark, values, clean_name)
    assert _one_col(spark, once, clean_name) == once


def test_parse_location_id(spark):
    values = ["12", " 12 ", "007", "1O9", None, "", "12a", "\t12", "-3", "99999999999"]
    assert _one_col(spark, values, parse_location_id) == [12, 12, 7, None, None, None, None, None, None, None]


def test_na_tokens_match_exactly(spark):
    values = ["N/A", "n/a", "NA", "", "NULL", "null", "None", "NaN", "nan", "#N/A", "Unknown", " N/A", "na"]
    got = _one_col(spark, values, na_to_null)
    assert got[:10] == [None] * 10
    assert got[10:] == ["Unknown", " N/A", "na"]


def test_zone_fingerprints_match_known_digests(spark):
    df = spark.createDataFrame(
        [(1, "Ewr", "Newark Airport", "Ewr"), (2, "Queens", "Jamaica Bay", "Boro Zone"), (87, "Kingsport", "Grand Airfield", "Airports")],
        "id int, b string, z string, s string",
    )
    got = [r[0] for r in df.select(row_fingerprint(["id", "b", "z", "s"])).collect()]
    assert got == [
        "71d344d274e19b154395c68ee72f200274f83d2852f541db80e8b42c1f722a5a",
        "8e40ab7683d797150f9e300892db0d7e5a2eed02bf61806aaea08f0b28fa9310",
        "c741479fc74f6681a6557a3057f239d4ccb4a67e490bde58704a6296a020f392",
    ]


def test_fingerprint_skips_nulls_so_shifted_nulls_collide(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    got = {r[0] for r in df.select(row_fingerprint(["x", "y", "z"])).collect()}
    assert len(got) == 1


def test_fingerprint_text_forms_of_doubles_and_timestamps(spark):
    ts = dt.datetime(2025, 6, 1, 0, 30, 0, 120000)
    df = spark.createDataFrame([(1e7, 0.0001, -0.0, float("nan"), 2.5, ts)], "a double, b double, c double, d double, e double, t timestamp")
    text = df.select(F.concat_ws("||", *[F.col(c).cast("string") for c in df.columns])).first()[0]
    assert text == "1.0E7||1.0E-4||-0.0||NaN||2.5||2025-06-01 00:30:00.12"


def test_exact_sum_skips_null_and_nan_and_is_exact(spark):
    df = spark.createDataFrame(
        [("a", 0.1), ("a", 0.2), ("a", float("nan")), ("a", None), ("b", None), ("b", float("nan"))], "k string, v double"
    )
    got = dict(df.groupBy("k").agg(exact_sum("v")).collect())
    assert got == {"a": 0.3, "b": 0.0}


def test_format_amount(spark):
    values = [1234567.891, 0.0, -1234.5, 999.995, 12.0]
    assert _one_col(spark, values, format_amount, "double") == ["1,234,567.89", "0.00", "-1,234.50", "1,000.00", "12.00"]


def test_month_key_and_folder(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 6, 30, 23, 59, 59), "trips/2025-07/x.parquet"), (None, "x.parquet")], "t timestamp, p string"
    )
    assert [tuple(r) for r in df.select(month_key("t"), folder_of("p")).collect()] == [("2025-06", "2025-07"), (None, "")]


def test_folder_matches_the_path_pattern_on_edge_cases(spark):
    paths = ["trips/2025-07/x.parquet", "x.parquet", "a//b", "trips/2025-07/", "/x", "a/b/c/d.parquet", "", None, "s3://b/k/f"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(folder_of("p").alias("f"), F.regexp_extract("p", r"([^/]+)/[^/]+$", 1).alias("r")).collect()
    assert [r.f for r in got] == [r.r for r in got]

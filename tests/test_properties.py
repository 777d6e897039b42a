"""Property tests on generated rows: exact sums, folder extraction, cleaning, sequence numbers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.functions import clean_name, exact_sum, folder_of
from meterlake.operators.sequence import consecutive_ids

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cents = st.integers(min_value=-10**9, max_value=10**9)
money = st.one_of(st.none(), st.just(float("nan")), cents.map(lambda c: c / 100))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), money), max_size=60))
def test_exact_sum_equals_decimal_sum(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_sum("v")).collect()}
    expected = {}
    for k, v in rows:
        expected.setdefault(k, Decimal(0))
        if v is not None and v == v:
            expected[k] += Decimal(repr(v))
    assert got == {k: float(total) for k, total in expected.items()}


segment = st.text(alphabet="ab-/_.", max_size=6)


@SETTINGS
@given(st.lists(segment, min_size=1, max_size=25))
def test_folder_equals_the_path_pattern(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(folder_of("p").alias("f"), F.regexp_extract("p", r"([^/]+)/[^/]+$", 1).alias("r")).collect()
    assert all(r.f == r.r for r in rows)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBc \tÉé/-", max_size=10)), min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_name("v").alias("v"))
    twice = once.select(clean_name("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


@SETTINGS
@given(st.sets(st.integers(min_value=-1000, max_value=1000), max_size=80), st.integers(min_value=1, max_value=9))
def test_sequence_numbers_follow_the_order(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: r.sk for r in consecutive_ids(df, ["k"], "sk", partitions=partitions).collect()}
    expected = {r.k: r.sk for r in df.withColumn("sk", F.row_number().over(Window.orderBy("k"))).collect()}
    assert got == expected

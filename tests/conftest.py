"""Shared fixtures: a local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meterlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meterlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_root(tmp_path):
    return str(tmp_path)


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 and math.copysign(1.0, v) < 0:
            return "-0.0"
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(v) for v in r) for r in cur.fetchall()]


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, root: str, sql: str):
    """The DataFrame equals the SQL's result as a multiset of rows, with the same columns."""
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)

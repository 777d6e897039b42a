"""Input tables stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows as read from the landed files, with their ``source_path``."""
    return read_table(spark, root, "trip_records")


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every dated copy of the zone lookup CSV."""
    return read_table(spark, root, "zone_lookup")


def trip_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing listing: one row per object, path relative to the landing root."""
    return read_table(spark, root, "trip_files")


def source_months(spark: SparkSession, root: str) -> DataFrame:
    """The publisher's catalog of monthly files."""
    return read_table(spark, root, "source_months")


def trip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the coded trip columns."""
    return read_table(spark, root, "trip_codes")


def publisher_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows of the publisher's releases that were never landed, by month and release."""
    return read_table(spark, root, "publisher_trips")

"""Incremental ingestion: find the months the landing area lacks and land them.

The landing listing is the only state.  A month is landed when a data file
sits directly in its ``trips/YYYY-MM/`` folder.  Targets run from a start
month to the month of ``as_of``; the missing ones, oldest first, are the
next batch.  Planning is a DataFrame query, and only the at most ``n``
chosen month keys reach the driver; executors move the data.

Landing a month writes the copy into a hidden staging folder and then
renames the finished copy into place, so a month becomes visible in the
listing only once its copy is complete; a stopped run leaves it missing
and the next run attempts it again.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.operators.joins import broadcast_checked
from meterlake.session import use_utc

logger = logging.getLogger(__name__)

# Landing layout of one month's data file; the month is the first group.
LANDED_FILE_PATTERN = r"^trips/(\d{4}-\d{2})/[^/]+\.parquet$"
# Where the publisher serves a month, and where it lands.
SOURCE_TEMPLATE = "publisher/trip-data/tripdata_{month}.parquet"
LANDING_TEMPLATE = "trips/{month}/tripdata.parquet"

OUTCOME_SCHEMA = StructType([StructField("month", StringType(), False), StructField("status", StringType(), False)])


def landed_months(listing: DataFrame, pattern: str = LANDED_FILE_PATTERN) -> DataFrame:
    """Distinct months with a data file in the landing layout, ascending.

    The whole root-relative path must match ``pattern`` (case-sensitive);
    the month is its first group.  The pattern checks only the digit shape,
    so a folder such as 2026-13 counts.
    """
    month = F.regexp_extract(F.col("path"), pattern, 1)
    return listing.where(F.col("path").rlike(pattern)).select(month.alias("month")).distinct().orderBy("month")


def month_spine(spark: SparkSession, start: str, as_of: datetime | Column) -> DataFrame:
    """Every month from ``start`` ('YYYY-MM') to the month of ``as_of``, ascending.

    Empty when ``start`` lies after ``as_of``'s month.
    """
    use_utc(spark)
    end = F.trunc(as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp"), "month")
    first = F.to_date(F.lit(f"{start}-01"))
    months = F.when(first <= end, F.sequence(first, end, F.expr("interval 1 month")))
    return spark.range(1).select(F.explode(months).alias("m")).select(F.date_format("m", "yyyy-MM").alias("month"))


def missing_months(targets: DataFrame, landed: DataFrame) -> DataFrame:
    """Target months not yet landed, in target order; extra landed months are ignored."""
    return targets.join(broadcast_checked(landed.select("month")), "month", "left_anti").orderBy("month")


def next_missing_months(missing: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` oldest missing months (a top-k: the batch one run attempts)."""
    return missing.orderBy("month").limit(max(n, 0))


def month_paths(
    months: DataFrame, source_template: str = SOURCE_TEMPLATE, landing_template: str = LANDING_TEMPLATE
) -> DataFrame:
    """Each month's publisher path and landing path, from ``{month}`` templates."""

    def fill(template: str) -> Column:
        return F.replace(F.lit(template), F.lit("{month}"), F.col("month"))

    return months.select("month", fill(source_template).alias("source_path"), fill(landing_template).alias("landing_path"))


def available_months(catalog: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Months the publisher has released by ``as_of`` (republished months once)."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return catalog.where(F.col("published_at") <= at).select("month").distinct()


def republished_months(listing: DataFrame, catalog: DataFrame, as_of: datetime | Column, pattern: str = LANDED_FILE_PATTERN) -> DataFrame:
    """Landed months (month, published_at) with a release newer than every one of their landed files."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    released = catalog.where(F.col("published_at") <= at).groupBy("month").agg(F.max("published_at").alias("published_at"))
    month = F.regexp_extract("path", pattern, 1)
    landed = listing.where(month != "").groupBy(month.alias("month")).agg(F.max("modified_at").alias("landed_at"))
    return released.join(landed, "month").where("published_at > landed_at").select("month", "published_at")


class Landing:
    """A landing area on any Hadoop-compatible file system.

    A month is copied by Spark into a hidden staging folder and made visible
    in one rename.  By default the copy is written in parallel and the whole
    staged folder is renamed to ``trips/<month>/``, which is atomic on file
    systems with atomic folder renames.  A month folder that exists already,
    such as an earlier release, first moves aside to ``trips/_replaced/``; a
    run stopped in between leaves the month missing, and the next ingestion
    lands it.  With ``one_file=True`` (for object stores, where only
    single-object renames are atomic) the copy is written as one file and
    that file is renamed to the landing path, which must be free.
    """

    def __init__(self, spark: SparkSession, root: str, one_file: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.one_file = one_file
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def land(self, source: str, landing_path: str) -> None:
        """Copy the Parquet data at ``source`` to ``landing_path`` under the root."""
        staging = self._Path(f"{self.root}/trips/_staging/{uuid.uuid4().hex}")
        target = self._Path(f"{self.root}/{landing_path}")
        folder = target.getParent()
        rows = self.spark.read.parquet(source)
        if not self.one_file:
            rows.write.mode("errorifexists").parquet(staging.toString())
            self._fs.mkdirs(folder.getParent())
            if self._fs.exists(folder):
                aside = self._Path(f"{self.root}/trips/_replaced/{folder.getName()}-{uuid.uuid4().hex}")
                self._fs.mkdirs(aside.getParent())
                if not self._fs.rename(folder, aside):
                    raise RuntimeError(f"could not move {folder.toString()} aside")
            if not self._fs.rename(staging, folder):
                raise RuntimeError(f"could not move {source} into {folder.toString()}")
            return
        rows.coalesce(1).write.mode("errorifexists").parquet(staging.toString())
        parts = [s.getPath() for s in self._fs.listStatus(staging) if s.getPath().getName().endswith(".parquet")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one staged file for {source}, found {len(parts)}")
        self._fs.mkdirs(folder)
        if self._fs.exists(target):
            raise RuntimeError(f"{landing_path} already exists")
        if not self._fs.rename(parts[0], target):
            raise RuntimeError(f"could not move {source} into {landing_path}")
        self._fs.delete(staging, True)


def land_months(
    spark: SparkSession,
    attempts: DataFrame,
    available: DataFrame,
    publisher_root: str,
    landing: Landing,
) -> DataFrame:
    """Land each attempted month; return (month, 'success' | 'failure') per attempt.

    ``attempts`` holds month, source_path and landing_path (at most the
    batch size, collected to the driver).  A month fails when the publisher
    has not released it or the copy raises; failures never stop later months.
    """
    plan = attempts.join(available.withColumn("__ok", F.lit(True)), "month", "left").orderBy("month")
    outcomes = []
    for row in plan.collect():
        status = "failure"
        if row["__ok"]:
            try:
                landing.land(f"{publisher_root.rstrip('/')}/{row['source_path']}", row["landing_path"])
                status = "success"
            except Exception:
                logger.exception("could not land %s", row["month"])
        outcomes.append((row["month"], status))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)

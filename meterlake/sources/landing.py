"""The landing area as a table of objects.

On storage, ``list_files`` lists a folder tree with Spark's ``binaryFile``
source, selecting only path, length and modification time so no file body
is read.  Spark's file index hides names starting with '.' or '_' (checksums,
markers, uncommitted output), which is what a listing of data files wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("size_bytes", LongType(), True),
        StructField("modified_at", TimestampType(), True),
    ]
)


def _qualified(spark: SparkSession, root: str) -> str | None:
    """The fully qualified form of ``root`` as Spark reports paths, or None if absent."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return fs.makeQualified(path).toString().rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified the way Spark reports file paths (scheme included)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString().rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Objects under ``root`` with paths relative to it; empty if ``root`` is absent."""
    qualified = _qualified(spark, root)
    if qualified is None:
        return spark.createDataFrame([], LISTING_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = qualified + "/"
    relative = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    return files.select(
        relative.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def under_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects whose path starts with ``prefix`` (case-sensitive), as (path, length).

    Every object counts, markers and temporary files included; a prefix
    that matches nothing gives an empty result.
    """
    return listing.where(F.col("path").startswith(prefix)).select(
        "path", F.col("size_bytes").alias("length")
    )

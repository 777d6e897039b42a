"""Gap-free row numbers 1..n in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned and sorted on the order keys, each
partition numbers its rows locally, and each partition's offset is the
number of rows in all partitions before it.  The offsets need only one
count per partition, so the numbering itself stays spread over all tasks.

The numbered rows are checkpointed before offsets are computed, so both
passes see the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.session import shared_root


def consecutive_ids(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n following ``order`` ascending (keys should be unique)."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    local = local.withColumn("__idx", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    frozen = local.checkpoint(eager=True)
    counts = frozen.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__pid",
        (F.sum("__rows").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    numbered = frozen.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col("__idx") + 1).drop(
        "__pid", "__mid", "__idx", "__off"
    )

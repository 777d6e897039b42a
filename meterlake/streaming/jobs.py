"""Streaming jobs over a landing folder of trip files.

Trip files are read with the file source, which records every file it has
taken in the checkpoint: a file seen before a stop is never read again, and
one not yet committed is read after the restart.

Aggregates are written in update mode through ``write_updates``: each
micro-batch's changed groups land in their own ``batch_id`` partition,
overwritten if the batch is replayed, so the sink is idempotent.  Readers
take the newest value per key (``read_latest``).  This keeps every batch's
write proportional to what changed, not to the size of the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.functions.columns import folder_of, money_units, month_key, nan_to_null, units_total
from meterlake.operators import layers
from meterlake.operators.joins import broadcast_checked
from meterlake.operators.quality import ROW_IDENTITY
from meterlake.schemas import SOURCE_PATH, TRIP_SCHEMA
from meterlake.session import use_utc
from meterlake.sources import sinks
from meterlake.sources.landing import qualified_path


# Tasks that look up a batch's files; by default Spark starts one for every file.
LISTING_TASKS = 32

DOUBLES = {f.name for f in TRIP_SCHEMA if f.dataType.typeName() == "double"}

# State of one row per month needs few partitions; each costs a task and a state file in every batch.
MONTH_PARTITIONS = 4


def trip_file_stream(
    spark: SparkSession,
    landing_glob: str,
    landing_root: str | None = None,
    schema: StructType = TRIP_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Trip rows of landing files matching ``landing_glob`` as they arrive, with their file path.

    A glob of month folders is listed folder by folder; one of files costs a look at every
    file for each batch.  With ``landing_root`` the path is relative to it, as in the landing listing.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(landing_glob)
    path = F.col("_metadata.file_path")
    if landing_root is not None:
        prefix = qualified_path(spark, landing_root) + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return rows.select(*schema.fieldNames(), path.alias(SOURCE_PATH))


def bronze_stream(trips: DataFrame) -> DataFrame:
    """Bronze rows of a trip stream: folder year/month, stamped with the batch start time."""
    return layers.bronze_trips(trips, as_of=None)


def start_bronze_append(bronze: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream to the bronze table, partitioned by year and month, exactly once.

    Files are added beside those of batch loads, so one read of the folder finds
    both.  A batch that is run again after a stop adds only what is still missing,
    on any number of cores.
    """
    stream = uuid.uuid5(uuid.NAMESPACE_URL, qualified_path(bronze.sparkSession, checkpoint)).hex[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.add_files_once(batch, table_path, ["year", "month"], f"stream-{stream}-{batch_id}")

    writer = bronze.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_updates(path: str):
    """A ``foreachBatch`` function storing each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest stored value of every key written by ``write_updates``."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def start_updates(
    agg: DataFrame, path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Run an aggregate stream in update mode into an upsert log at ``path``.

    ``state_partitions`` is the number of partitions of a new stream's state (default: the
    session's shuffle partitions); a restarted stream keeps the number it began with.
    """
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_updates(path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    conf = agg.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()  # the stream takes a copy of the settings
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def monthly_totals_stream(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Running monthly fare report over a trip stream joined to a static lookup.

    Rows arriving late for a month update that month; nothing is dropped.
    The state holds one row per month.
    """
    lines = broadcast_checked(lookup.select("LocationID"))
    joined = trips.join(lines, trips["PULocationID"] == lines["LocationID"], "left")
    return (
        joined.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(month_key("tpep_pickup_datetime").alias("year_month"))
        .agg(
            F.sum(money_units("fare_amount")).alias("fare_cents"),
            F.sum(money_units("trip_distance")).alias("dist_cents"),
            F.count(nan_to_null("fare_amount")).alias("Count_Records"),
        )
    )


def finish_monthly_totals(latest: DataFrame) -> DataFrame:
    """Report columns of the stored monthly state, newest month first."""
    return latest.select(
        "year_month",
        units_total("fare_cents").alias("Total_Fare_Amount"),
        units_total("dist_cents").alias("Total_Trip_Distance"),
        F.col("Count_Records").cast("long").alias("Count_Records"),
    ).orderBy(F.col("year_month").desc())


def row_digest(columns: Sequence[str]) -> Column:
    """128-bit digest of the exact values of trip columns, as two 64-bit hashes ``__a`` and ``__b``.

    Spark's hash passes over NULLs and takes -0.0 for 0.0.  Which columns are NULL or a
    negative zero is therefore hashed too, so two rows share a digest only if they are
    exact repeats (up to a collision of all 128 bits).
    """
    marked = [F.col(c).isNull() for c in columns]
    marked += [(F.col(c) == 0) & (F.col(c).cast("string") == "-0.0") for c in columns if c in DOUBLES]
    marks = F.lit(0).cast("bigint")
    for bit, condition in enumerate(marked):
        marks = marks.bitwiseOR(F.when(condition, F.lit(1 << bit).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return F.struct(F.xxhash64(marks, *columns).alias("__a"), F.xxhash64(*reversed(columns), marks).alias("__b"))


def dedup_stream(trips: DataFrame) -> DataFrame:
    """First sightings of each exact trip row (trip columns and source path).

    Seen rows are kept as state in the checkpoint, so repeats arriving in
    later batches, or after a restart, are dropped as well.  The state holds
    one 16-byte digest per distinct row instead of the row itself.
    """
    keyed = trips.select(*ROW_IDENTITY).withColumn("__digest", row_digest(ROW_IDENTITY)).select(*ROW_IDENTITY, "__digest.*")
    return keyed.dropDuplicates(["__a", "__b"]).drop("__a", "__b")


def start_append(df: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once."""
    writer = df.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_pickups_stream(trips: DataFrame, lateness: str = "62 days") -> DataFrame:
    """Pickups per zone and hour; trips later than ``lateness`` are dropped.

    The watermark trails the latest trip seen by ``lateness``.  As files hold a month
    each, the default leaves room for a whole month's file and a month's delay.  A
    pickup dated after its folder's month counts in its own hour, but moves the clock
    no further than that month's end.  ``clock_hour`` is the hour by that clock;
    ``finish_hourly_pickups`` sums over it.
    """
    month_start = F.try_to_timestamp(F.concat(folder_of(SOURCE_PATH), F.lit("-01")), F.lit("yyyy-MM-dd"))
    month_end = month_start + F.expr("interval 1 month") - F.expr("interval 1 second")
    timed = trips.where(F.col("tpep_pickup_datetime").isNotNull()).withColumn("clock", F.least("tpep_pickup_datetime", month_end))
    hour = F.date_trunc("hour", "tpep_pickup_datetime").alias("hour_start")
    counts = timed.withWatermark("clock", lateness).groupBy(F.window("clock", "1 hour").alias("w"), hour, "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(F.col("w.start").alias("clock_hour"), "hour_start", (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_end"), "PULocationID", "trips")


HOURLY_KEYS = ["clock_hour", "hour_start", "hour_end", "PULocationID"]


def finish_hourly_pickups(latest: DataFrame) -> DataFrame:
    """Trips per zone and hour of the stored counts."""
    return latest.groupBy(HOURLY_KEYS[1:]).agg(F.sum("trips").alias("trips"))

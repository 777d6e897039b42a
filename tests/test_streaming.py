"""Streaming jobs on small made-up landing files, with restarts between batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType
from meterlake.schemas import BRONZE_TRIP_SCHEMA, TRIP_SCHEMA
from meterlake.sources import sinks
from meterlake.streaming import jobs

NULLABLE_TRIPS = StructType([StructField(f.name, f.dataType, True) for f in TRIP_SCHEMA.fields])
WITH_PATH = StructType(NULLABLE_TRIPS.fields + [StructField("source_path", StringType(), True)])


def _rows(spark, rows, with_path=False):
    """Trip rows from (pickup, zone, fare[, source_path]) tuples."""
    full = []
    for r in rows:
        t = [None] * 20
        t[0], t[1], t[2], t[7], t[8], t[10], t[4] = 1, r[0], r[0] + dt.timedelta(minutes=9), r[1], r[1], r[2], 1.5
        full.append(tuple(t) + ((r[3],) if with_path else ()))
    schema = WITH_PATH if with_path else NULLABLE_TRIPS
    return spark.createDataFrame(full, schema)


def _land(spark, landing, rel, df):
    staged = os.path.join(landing, "_staged", rel)
    df.coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    target = os.path.join(landing, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(os.path.join(staged, part), target)


def _run(query):
    query.awaitTermination()


def test_a_stream_of_month_folders_takes_their_parquet_files(spark, tmp_root):
    landing, out, cp = (os.path.join(tmp_root, x) for x in ("landing", "out", "cp"))
    _land(spark, landing, "trips/2025-06/a.parquet", _rows(spark, [(dt.datetime(2025, 6, 3, 10), 1, 5.0)]))
    with open(os.path.join(landing, "trips", "2025-06", "notes.txt"), "w") as notes:
        notes.write("not a trip file")
    _run(jobs.start_append(jobs.trip_file_stream(spark, os.path.join(landing, "trips", "*"), landing), out, cp))
    assert [r.source_path for r in spark.read.parquet(out).collect()] == ["trips/2025-06/a.parquet"]


def test_bronze_stream_appends_each_file_once_across_restarts(spark, tmp_root):
    landing, out, cp = (os.path.join(tmp_root, x) for x in ("landing", "bronze", "cp"))
    glob = os.path.join(landing, "trips", "*", "*.parquet")
    june = dt.datetime(2025, 6, 3, 10)
    _land(spark, landing, "trips/2025-06/a.parquet", _rows(spark, [(june, 1, 5.0), (june, 1, 5.0)]))
    _land(spark, landing, "trips/2025-07/b.parquet", _rows(spark, [(june, 2, 6.0)]))

    def build():
        return jobs.bronze_stream(jobs.trip_file_stream(spark, glob, landing, files_per_batch=1))

    _run(jobs.start_bronze_append(build(), out, cp))
    _land(spark, landing, "trips/2026-13/c.parquet", _rows(spark, [(june, 3, 7.0)]))
    _run(jobs.start_bronze_append(build(), out, cp))
    _run(jobs.start_bronze_append(build(), out, cp))
    got = sinks.read_stored(spark, out, BRONZE_TRIP_SCHEMA)
    assert sorted((r.year, r.month, r.PULocationID) for r in got.collect()) == [
        ("2025", "06", 1),
        ("2025", "06", 1),
        ("2025", "07", 2),
        ("2026", "13", 3),
    ]
    sinks.append_rows(got, out, ["year", "month"])  # a batch load into the same table
    _land(spark, landing, "trips/2025-07/d.parquet", _rows(spark, [(june, 4, 8.0)]))
    _run(jobs.start_bronze_append(build(), out, cp))
    assert sinks.read_stored(spark, out, BRONZE_TRIP_SCHEMA).count() == 9


class _StopsAfterOneFile:
    """A file system whose second rename fails, as when a run is stopped there."""

    def __init__(self, fs):
        self.fs, self.renamed = fs, 0

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def rename(self, source, target):
        self.renamed += 1
        if self.renamed > 1:
            raise InterruptedError
        return self.fs.rename(source, target)


def test_a_stopped_write_is_completed_with_other_splits(spark, tmp_root, monkeypatch):
    out, real = os.path.join(tmp_root, "out"), sinks._fs
    rows = spark.range(60).selectExpr("id", "cast(id % 3 as string) month")

    def stopping(session, path):
        fs, where = real(session, path)
        return _StopsAfterOneFile(fs), where

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_fs", stopping)
        with pytest.raises(InterruptedError):
            sinks.add_files_once(rows.repartition(2, "id"), out, ["month"], "batch-0")
    for splits in (5, 1):
        sinks.add_files_once(rows.repartition(splits, "id"), out, ["month"], "batch-0")
        assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(60))


def test_digest_tells_microseconds_apart(spark):
    times = [(dt.datetime(2025, 6, 3, 10, 0, 0, micros),) for micros in (123001, 123002)]
    digests = spark.createDataFrame(times, "t timestamp").select(jobs.row_digest(["t"]))
    assert digests.distinct().count() == 2


def test_digest_tells_nulls_and_negative_zeros_apart(spark):
    rows = [(None, 1.0), (1.0, None), (0.0, 1.0), (-0.0, 1.0), (float("nan"), 1.0), (float("nan"), 1.0)]
    digests = spark.createDataFrame(rows, "congestion_surcharge double, airport_fee double").select(jobs.row_digest(["congestion_surcharge", "airport_fee"]))
    assert digests.distinct().count() == 5


def test_monthly_state_keeps_to_few_partitions(spark, tmp_root):
    landing, out, cp = (os.path.join(tmp_root, x) for x in ("landing", "out", "cp"))
    _land(spark, landing, "trips/2025-06/a.parquet", _rows(spark, [(dt.datetime(2025, 6, 3, 10), 1, 1.0)]))
    totals = jobs.monthly_totals_stream(jobs.trip_file_stream(spark, os.path.join(landing, "trips", "*")), spark.createDataFrame([(1,)], "LocationID int"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _run(jobs.start_updates(totals, out, cp, state_partitions=3))
    assert len([d for d in os.listdir(os.path.join(cp, "state", "0")) if d.isdigit()]) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert jobs.read_latest(spark, out, ["year_month"]).first()["Count_Records"] == 1


def test_a_date_after_the_files_month_does_not_make_later_trips_late(spark, tmp_root):
    landing, out, cp = (os.path.join(tmp_root, x) for x in ("landing", "out", "cp"))
    glob = os.path.join(landing, "trips", "*", "*.parquet")
    june, july = dt.datetime(2025, 6, 3, 10), dt.datetime(2025, 7, 3, 10)
    for rel, rows in (("trips/2025-06/a.parquet", [(june, 1, 1.0), (dt.datetime(2031, 1, 1), 1, 1.0)]), ("trips/2025-07/b.parquet", [(july, 1, 1.0), (june, 1, 1.0)])):
        _land(spark, landing, rel, _rows(spark, rows))
        _run(jobs.start_updates(jobs.hourly_pickups_stream(jobs.trip_file_stream(spark, glob, landing)), out, cp))
    got = jobs.finish_hourly_pickups(jobs.read_latest(spark, out, jobs.HOURLY_KEYS)).collect()
    assert sorted((r.hour_start.year, r.hour_start.month, r.trips) for r in got) == [(2025, 6, 2), (2025, 7, 1), (2031, 1, 1)]


def _path_stream(spark, folder):
    """A stream of files that carry source_path as a column."""
    return spark.readStream.schema(WITH_PATH).option("maxFilesPerTrigger", 1).parquet(folder)


def test_dedup_stream_drops_repeats_from_later_batches(spark, tmp_root):
    src, out, cp = (os.path.join(tmp_root, x) for x in ("src", "out", "cp"))
    t = dt.datetime(2025, 6, 3, 10)
    first = [(t, 1, 5.0, "trips/2025-06/a.parquet"), (t, 1, 5.0, "trips/2025-06/a.parquet"), (t, 2, -0.0, "trips/2025-06/a.parquet")]
    second = [(t, 1, 5.0, "trips/2025-06/a.parquet"), (t, 2, 0.0, "trips/2025-06/a.parquet"), (t, 3, 1.0, "trips/2025-06/a.parquet")]
    _rows(spark, first, True).coalesce(1).write.mode("append").parquet(src)
    _run(jobs.start_append(jobs.dedup_stream(_path_stream(spark, src)), out, cp))
    _rows(spark, second, True).coalesce(1).write.mode("append").parquet(src)
    _run(jobs.start_append(jobs.dedup_stream(_path_stream(spark, src)), out, cp))
    got = sorted((r.PULocationID, r.fare_amount, str(r.fare_amount)) for r in spark.read.parquet(out).collect())
    assert got == [(1, 5.0, "5.0"), (2, -0.0, "-0.0"), (2, 0.0, "0.0"), (3, 1.0, "1.0")]


def test_hourly_stream_drops_rows_behind_the_watermark(spark, tmp_root):
    landing, out, cp = (os.path.join(tmp_root, x) for x in ("landing", "out", "cp"))
    glob = os.path.join(landing, "trips", "*", "*.parquet")
    day = dt.datetime(2025, 6, 3)
    batches = [
        ("trips/2025-06/a.parquet", [(day.replace(hour=10), 1, 1.0), (day.replace(hour=12, minute=30), 1, 1.0)]),
        ("trips/2025-06/b.parquet", [(day.replace(hour=9), 1, 1.0), (day.replace(hour=11), 1, 1.0)]),
    ]
    for rel, rows in batches:
        _land(spark, landing, rel, _rows(spark, rows))
        stream = jobs.hourly_pickups_stream(jobs.trip_file_stream(spark, glob, landing), lateness="2 hours")
        _run(jobs.start_updates(stream, out, cp))
    got = jobs.read_latest(spark, out, ["hour_start", "hour_end", "PULocationID"])
    assert sorted((r.hour_start.hour, r.trips) for r in got.collect()) == [(10, 1), (11, 1), (12, 1)]

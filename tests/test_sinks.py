"""Partitioned writes of rows that come in any order."""

from __future__ import annotations

from meterlake.sources import sinks


def test_rows_of_many_partitions_are_written_without_sorting_them(spark, tmp_root):
    before = spark.conf.get(sinks.OPEN_PARTITIONS_KEY, None)
    rows = spark.range(400).selectExpr("id", "cast(id % 40 as int) as part").coalesce(1)
    with sinks.open_partitions(spark):
        assert int(spark.conf.get(sinks.OPEN_PARTITIONS_KEY)) == sinks.OPEN_PARTITIONS
    for write in (sinks.replace_table, sinks.append_rows, sinks.overwrite_partitions):
        write(rows, f"{tmp_root}/{write.__name__}", ["part"])
        stored = spark.read.parquet(f"{tmp_root}/{write.__name__}")
        assert sorted((r.id, r.part) for r in stored.collect()) == [(i, i % 40) for i in range(400)]
    assert spark.conf.get(sinks.OPEN_PARTITIONS_KEY, None) == before

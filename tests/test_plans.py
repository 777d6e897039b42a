"""Physical plan checks: no Python in the hot path, pruned scans, broadcasts, partial aggregation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from meterlake.plans import analytics
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _trip_scan_schema(text: str) -> str:
    schemas = re.findall(r"trip_records\.parquet\]\n(?:[^\n]*\n)*?ReadSchema: (struct<[^\n]*>)", text)
    assert schemas
    return schemas[0]


def test_zone_month_totals_aggregate_partially_before_the_shuffle(spark):
    text = plan_text(analytics.run_zone_month_totals(spark, data_dir("sf0.001")))
    assert "partial_count" in text and "partial_sum" in text


def test_as_of_join_broadcasts_versions(spark):
    text = plan_text(analytics.run_trips_zone_as_of(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["od_borough_matrix", "zone_version_trips", "tip_rate_by_borough", "zone_rollup_totals"])
def test_trips_meet_zones_only_through_broadcasts(spark, name):
    text = plan_text(getattr(analytics, f"run_{name}")(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_gold_fact_join_is_broadcast(spark):
    from meterlake.operators import dimensions, layers as ops
    from meterlake.plans.layers import with_surrogate_keys
    from meterlake.sources import tables

    root = data_dir("sf0.001")
    silver = ops.silver_trips(ops.bronze_trips(tables.trip_records(spark, root)))
    accepted, _ = dimensions.split_source(tables.zone_lookup(spark, root))
    fact = ops.fact_trips(silver, with_surrogate_keys(dimensions.replay_dimension(accepted)))
    text = plan_text(fact)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_silver_rerun_check_reads_only_partition_columns_and_the_stamp(spark, tmp_root):
    from meterlake.operators import layers as ops
    from meterlake.plans import layers as jobs
    from meterlake.schemas import SILVER_TRIP_SCHEMA
    from meterlake.sources import sinks, tables

    wh = jobs.Warehouse(tmp_root)
    bronze = jobs.load_bronze_trips(tables.trip_records(spark, data_dir("sf0.001")), wh)
    jobs.refresh_silver_trips(bronze, wh)
    silver = sinks.read_stored(spark, wh.path("silver.trips"), SILVER_TRIP_SCHEMA)
    text = plan_text(ops.partition_fingerprints(silver))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)[0]
    assert set(re.findall(r"(\w+):", schema[len("struct<"):])) == {"ingestion_date"}

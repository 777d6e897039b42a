"""Overdue months, as the landing listing arrives bit by bit with restarts in between."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlake.sources.landing import LISTING_SCHEMA
from meterlake.streaming import alerts, jobs


def test_deadline_over_a_year_end():
    due = dt.datetime.fromtimestamp(alerts.deadline_ms("2025-12", 60) / 1000, dt.timezone.utc)
    assert due == dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("pieces", [1, 4])
def test_each_overdue_month_is_alerted_once_when_its_deadline_passes(spark, tmp_root, pieces):
    entries = [  # due on 2025-08-30, 2025-09-30 and 2025-10-30
        ("trips/2025-06/a.parquet.tmp", dt.datetime(2025, 7, 2)),
        ("trips/2025-06/a.parquet", dt.datetime(2025, 8, 30)),
        ("zones/a.csv", dt.datetime(2025, 10, 1)),
        ("trips/2025-07/late.parquet", dt.datetime(2025, 10, 2)),
        ("zones/b.csv", dt.datetime(2025, 10, 29)),
        ("zones/c.csv", dt.datetime(2025, 11, 1)),
    ]
    size = -(-len(entries) // pieces)
    parts = [entries[i : i + size] for i in range(0, len(entries), size)]
    exports = [alerts.watch_list(spark, "2025-06", dt.datetime(2025, 8, 1))]
    exports += [spark.createDataFrame([(path, 1, at) for path, at in part], LISTING_SCHEMA) for part in parts]
    seen = []
    for export in exports:
        export.coalesce(1).write.mode("append").parquet(f"{tmp_root}/listing")
        found = alerts.overdue_months(alerts.listing_stream(spark, f"{tmp_root}/listing"))
        jobs.start_append(found, f"{tmp_root}/alerts", f"{tmp_root}/checkpoint").awaitTermination()
        seen.append(sorted(r.month for r in spark.read.schema("month string, deadline timestamp").parquet(f"{tmp_root}/alerts").collect()))
    assert seen[-1] == ["2025-07", "2025-08"]
    if pieces == 4:
        assert seen == [[], [], ["2025-07"], ["2025-07", "2025-08"]]

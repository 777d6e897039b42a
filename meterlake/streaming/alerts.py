"""Alerts for months whose trip file is overdue, from the landing listing as a stream.

The listing arrives in the order in which files were written; its newest time is the
clock.  A month is watched from its entry in ``watch_list`` on.  Its state is a timer set
to the deadline, so the alert comes when the clock passes it, whether or not anything
ever lands for that month.  Timers and what has arrived live in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterlake.operators.ingestion import LANDED_FILE_PATTERN, month_spine
from meterlake.sources.landing import LISTING_SCHEMA

WATCHED = "_watched"
DAYS_ALLOWED = 60


def watch_list(spark: SparkSession, start: str, end: datetime) -> DataFrame:
    """Listing entries, dated to the start of ``start``, that put the months from then to that of ``end`` under watch."""
    path = F.concat(F.lit("trips/"), F.col("month"), F.lit(f"/{WATCHED}"))
    return month_spine(spark, start, end).select(path.alias("path"), F.lit(0).cast("bigint").alias("size_bytes"), F.to_timestamp(F.lit(start), "yyyy-MM").alias("modified_at"))


def deadline_ms(month: str, days: int) -> int:
    """When a month's file is due: ``days`` after the first of the following month, in ms since 1970."""
    year, number = map(int, month.split("-"))
    first = datetime(year + number // 12, number % 12 + 1, 1, tzinfo=timezone.utc)
    return int((first + timedelta(days=days)).timestamp() * 1000)


def overdue_months(listing: DataFrame, days: int = DAYS_ALLOWED) -> DataFrame:
    """``month`` and ``deadline`` of each watched month without a data file by then, once, as a stream.

    ``listing`` is a stream of landing entries in the order of ``modified_at``; the clock
    stays a second behind it, so that entries of one instant may arrive apart.  A file
    written at the deadline itself is in time; one that comes later takes no alert back.
    """

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (month,) = key
        watched, settled = state.get if state.exists else (False, False)
        if not month or settled:
            return
        due = deadline_ms(month, days)
        clock = state.getCurrentWatermarkMs()
        for batch in filter(len, batches):
            watched |= bool((~batch["landed"]).any())
            settled |= bool((batch["at"][batch["landed"]] <= due).any())
            clock = max(clock, int(batch["at"].max()))
        overdue = watched and not settled and (state.hasTimedOut or clock > due)
        state.update((watched, settled or overdue))
        if overdue:
            yield pd.DataFrame({"month": [month], "deadline": [pd.Timestamp(due, unit="ms")]})
        elif watched and not settled:
            state.setTimeoutTimestamp(due)

    month = F.coalesce(F.nullif(F.regexp_extract("path", LANDED_FILE_PATTERN, 1), F.lit("")), F.regexp_extract("path", f"^trips/([0-9-]+)/{WATCHED}$", 1))
    entries = listing.withWatermark("modified_at", "1 second").select(
        month.alias("month"), "modified_at", F.unix_millis("modified_at").alias("at"), (~F.col("path").endswith(WATCHED)).alias("landed")
    )
    return entries.groupBy("month").applyInPandasWithState(
        follow, "month string, deadline timestamp", "watched boolean, settled boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Exports of the landing listing as they arrive in ``folder``, one at a time."""
    return spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

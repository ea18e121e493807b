"""Visits per site and hour from a live feed, with state only for hours that are still open.

An event-time watermark closes an hour once the feed has moved far enough past it. Its streaming
state is dropped then. Visits that come later are not lost: the same query passes them on as
additions to the hour's stored count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from weblex.functions.logline import event_time_utc
from weblex.operators.visits import parse_visits
from weblex.streaming.feed import start_query
from weblex.streaming.sinks import append_change, read_changes

# How far the feed must have moved past an hour before its state is dropped.
CLOSING_DELAY = "2 hours"
HOUR_MS = 3_600_000
# Stands for the hour of visits whose raw time is not a real time. It never closes.
NO_HOUR = 1 << 40

CHANGES_SCHEMA = "site string, hour_number bigint, open_visits bigint, late_visits bigint"


def visit_hours(feed: DataFrame, line_col: str = "value", arrived_col: str = "arrived_at") -> DataFrame:
    """``site, hour_number, seen_at``: the hour since 1970 of each visit's own time, and the time
    that moves the watermark on.

    That time is never later than the arrival, so a line dated far ahead cannot close all hours.
    """
    visits = parse_visits(feed, line_col=line_col, keep=("site", arrived_col))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def seconds(time):
        return F.timestamp_diff("SECOND", epoch, time)

    event = event_time_utc("ts_raw")
    return visits.select(
        "site",
        F.coalesce(F.floor(seconds(event) / 3600), F.lit(NO_HOUR)).alias("hour_number"),
        F.timestamp_seconds(seconds(F.least(event, F.col(arrived_col)))).alias("seen_at"),
    )


def _partial_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Visits by site and hour, and a row without visits that carries the latest time.

    Spark drops rows whose time is behind the watermark before they reach the state. The counts
    therefore carry no time, and late visits get through.
    """
    for frame in frames:
        counts = frame.groupby(["site", "hour_number"], dropna=False).size().reset_index(name="visits")
        latest = {"site": [None], "hour_number": [NO_HOUR], "visits": [0], "seen_at": [frame["seen_at"].max()]}
        yield counts.assign(seen_at=pd.Series(pd.NaT, counts.index, frame["seen_at"].dtype))
        yield pd.DataFrame(latest)


def _count_hour(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One hour of one site: its running count while it is open, additions once it is closed."""
    if state.hasTimedOut:
        state.remove()
        return
    site, hour_number = key
    added = sum(int(frame["visits"].sum()) for frame in frames)
    if not added:
        return
    end_ms = (int(hour_number) + 1) * HOUR_MS
    closed = end_ms <= state.getCurrentWatermarkMs()
    if closed and not state.exists:
        count, late = None, added
    else:
        count, late = added + (state.get[0] if state.exists else 0), 0
        if closed:
            state.remove()
        else:
            state.update((count,))
            state.setTimeoutTimestamp(end_ms)
    yield pd.DataFrame(
        {
            "site": [site],
            "hour_number": [int(hour_number)],
            "open_visits": pd.array([count], dtype="Int64"),
            "late_visits": [late],
        }
    )


def hourly_changes(feed: DataFrame, closing_delay: str = CLOSING_DELAY) -> DataFrame:
    """What each micro-batch changes: an hour's new count while it is open (``open_visits``), or
    visits to add to a closed one (``late_visits``).

    Tasks add up their visits by site and hour before the shuffle, so the busiest hour is only a
    few rows from each.
    """
    counted = (
        visit_hours(feed)
        .mapInPandas(_partial_counts, "site string, hour_number bigint, visits bigint, seen_at timestamp")
        .withWatermark("seen_at", closing_delay)
    )
    return counted.groupBy("site", "hour_number").applyInPandasWithState(
        _count_hour, CHANGES_SCHEMA, "visits bigint", "update", GroupStateTimeout.EventTimeTimeout
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per site and hour. A running count only grows, so the largest is the latest."""
    return changes.groupBy("site", "hour_number").agg(
        F.max("open_visits").alias("open_visits"), F.sum("late_visits").alias("late_visits")
    )


def keep_hourly_site_visits(
    feed: DataFrame, out_dir: str, closing_delay: str = CLOSING_DELAY, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``read_hourly_site_visits`` current from a feed with ``site``, ``value`` and
    ``arrived_at``. Run it again with the same ``out_dir`` to go on where it stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_change(batch, f"{out_dir}/hourly_site_visits", batch_id, CHANGES_SCHEMA, merge_changes)

    writer = (
        hourly_changes(feed, closing_delay)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/hourly_site_visits")
    )
    return start_query(writer, trigger)


def read_hourly_site_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """``site, hour, visits`` as of the last micro-batch; ``hour`` is null for visits without a
    real time."""
    hours = merge_changes(read_changes(spark, f"{out_dir}/hourly_site_visits", CHANGES_SCHEMA))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return hours.select(
        "site",
        F.when(F.col("hour_number") != NO_HOUR, F.timestamp_add("HOUR", F.col("hour_number"), epoch)).alias("hour"),
        (F.coalesce("open_visits", F.lit(0)) + F.col("late_visits")).alias("visits"),
    )

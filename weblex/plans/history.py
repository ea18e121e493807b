"""Visits of all sources in one table, and every user's visits day by day.

A day is stored as its own changes only: one row for each user with visits on it. So applying a
day costs as much as that day, whatever the number of users known so far. Totals as of any day are
sums over the days up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblex.functions.logline import event_time_utc
from weblex.operators.audience import event_time_sql, user_visits
from weblex.operators.visits import parse_visits, union_visits, visits_sql
from weblex.session import new_run_dir, store_table
from weblex.sources.tables import read_table
from weblex.streaming.sinks import append_batch, complete_batches, read_batches

DAY_SCHEMA = "user_id string, day date, visits bigint"


def apply_day(lines: DataFrame, day: dt.date, store_dir: str) -> bool:
    """Store the visits per user of the log ``lines`` received on ``day``.

    Days may come in any order. A day that is stored already is left as it is (returns False), and
    one cut short by a failure is stored anew.
    """
    number = day.toordinal()
    if number in complete_batches(lines.sparkSession, store_dir):
        return False
    counts = user_visits(parse_visits(lines)).select("user_id", F.lit(day).alias("day"), "visits")
    append_batch(counts, store_dir, number)
    return True


def user_totals(spark: SparkSession, store_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """``user_id, visits``: every user's visits up to and including ``as_of``, by default all."""
    days = read_batches(spark, store_dir, DAY_SCHEMA)
    if as_of:
        days = days.where(F.col("day") <= F.lit(as_of))
    return days.groupBy("user_id").agg(F.sum("visits").alias("visits"))


def user_visit_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """``user_id, day, visits, total_visits`` for each user and day with visits."""
    upto = Window.partitionBy("user_id").orderBy("day")
    return read_batches(spark, store_dir, DAY_SCHEMA).select(
        "user_id", "day", "visits", F.sum("visits").over(upto).alias("total_visits")
    )


def all_source_visits(sources: dict[str, DataFrame]) -> DataFrame:
    """The visits of several tables of log lines, by table name, with every row kept.

    Each table has ``line_id`` and ``line``, and ``site`` and ``server`` if it knows them.
    """
    nothing = F.lit(None).cast("string")
    visits = []
    for name, lines in sources.items():
        unknown = {c: nothing for c in ("site", "server") if c not in lines.columns}
        visits.append(
            parse_visits(lines.withColumns(unknown) if unknown else lines).select(
                F.lit(name).alias("source"), "line_id", "site", "server",
                event_time_utc("ts_raw").alias("visited_at"), "ip", "user_id", "url",
            )
        )
    return union_visits(*visits)


def run_all_source_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of the collected logs and both live feeds, stored as one table."""
    feeds = {
        name: read_table(spark, data_dir, name).withColumnsRenamed({"seq": "line_id", "value": "line"})
        for name in ("feed_lines", "site_feed_lines")
    }
    visits = all_source_visits({"access_lines": read_table(spark, data_dir, "access_lines"), **feeds})
    return store_table(visits, f"{new_run_dir(spark, 'all-source-visits')}/visits")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------------------

_ALL_LINES = """(
  SELECT 'access_lines' AS source, line_id, site, server, line FROM access_lines
  UNION ALL SELECT 'feed_lines', seq, NULL, NULL, value FROM feed_lines
  UNION ALL SELECT 'site_feed_lines', seq, site, server, value FROM site_feed_lines)"""

ALL_SOURCE_VISITS_SQL = f"""
SELECT source, line_id, site, server, {event_time_sql()} AS visited_at, ip, user_id, url
FROM ({visits_sql(table=_ALL_LINES, keep="source, line_id, site, server")})
"""

USER_VISIT_HISTORY_SQL = f"""
SELECT user_id, day, visits, sum(visits) OVER (PARTITION BY user_id ORDER BY day)::BIGINT AS total_visits
FROM (SELECT user_id, received_at::DATE AS day, count(*)::BIGINT AS visits
      FROM ({visits_sql(keep="received_at")}) GROUP BY ALL)
"""

"""Exact audience counts over visits: per site, per server, per user, overlap and top users.

Every aggregation here is a hash aggregate with a map-side partial step, so a user who
holds a large share of all visits collapses to one row per task before the shuffle.
Distinct users are counted by first grouping on ``(site, user_id)`` and then counting rows,
which keeps the shuffled data proportional to the number of distinct users, not visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblex.functions.logline import (
    LATE_AFTER_MICROS,
    MAX_OFFSET_MINUTES,
    event_time_utc,
    is_valid_line,
    visit_user,
)
from weblex.operators.frames import preview
from weblex.operators.visits import classified_lines_sql, visits_sql
from weblex.session import checked_broadcast


# --------------------------------------------------------------------------- line summary


def line_user_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Compact one-pass summary of raw lines.

    One row per ``(site, server, user_id)`` among visits, plus one row per ``(site, server)``
    with ``user_id`` null for lines that are not visits. ``raw_lines`` and ``valid_lines``
    count the rows behind each summary row. Everything the audience report needs
    (raw/valid/visit counts per source and distinct users per site) follows from this table,
    so the raw lines are scanned once.
    """
    return lines.groupBy(
        "site", "server", visit_user(line_col).alias("user_id")
    ).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(is_valid_line(line_col)).alias("valid_lines"),
    )


def line_user_summary_once(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """As ``line_user_summary``, with the copies of a line (rows sharing ``line_id``) counted
    once.

    Only ``line_id``, the user and the validity flag are shuffled to group the copies, never
    the raw line text; copies are identical, so any one of them stands for the line.
    """
    per_line = lines.groupBy("site", "server", "line_id").agg(
        F.max(visit_user(line_col)).alias("user_id"),
        F.max(is_valid_line(line_col)).alias("valid"),
    )
    return per_line.groupBy("site", "server", "user_id").agg(
        F.count(F.lit(1)).alias("raw_lines"), F.count_if("valid").alias("valid_lines")
    )


def source_counts(summary: DataFrame) -> DataFrame:
    """``(site, server, raw_lines, valid_lines, visits)`` from a line summary."""
    return summary.groupBy("site", "server").agg(
        F.sum("raw_lines").alias("raw_lines"),
        F.sum("valid_lines").alias("valid_lines"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("raw_lines")).otherwise(0)).alias("visits"),
    )


def line_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(site, server, raw_lines, valid_lines, visits)`` straight from raw lines: one hash
    aggregate whose partial step leaves a row per source and task before the shuffle."""
    return lines.groupBy("site", "server").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(is_valid_line(line_col)).alias("valid_lines"),
        F.count(visit_user(line_col)).alias("visits"),
    )


def source_line_counts(summary: DataFrame, sources: DataFrame, counted: bool = False) -> DataFrame:
    """Raw, valid and parsed line counts for every listed source; zeros for sources without
    lines. Rows of unlisted ``(site, server)`` pairs are left out.

    ``summary`` is a ``line_user_summary``, or with ``counted`` already ``line_counts``.
    """
    counts = summary if counted else source_counts(summary)
    listed = checked_broadcast(sources.select("source_id", "site", "server"))
    joined = listed.join(counts, on=["site", "server"], how="left")
    return joined.select(
        "source_id",
        "site",
        "server",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_lines", "valid_lines", "visits")],
    )


def site_audience_report(summary: DataFrame, sites: DataFrame) -> DataFrame:
    """Lines, visits and distinct users per site, plus a row with site null for all sites.

    ``sites`` lists sites to report even when they have no lines (they get zeros).
    """
    per_site_lines = summary.groupBy("site").agg(
        F.sum("raw_lines").alias("raw_lines"),
        F.sum("valid_lines").alias("valid_lines"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("raw_lines")).otherwise(0)).alias("visits"),
    )
    # rollup gives per-site and all-site distinct users from the deduplicated (site, user) rows.
    site_users = (
        summary.where(F.col("user_id").isNotNull())
        .select("site", "user_id")
        .distinct()
        .rollup("site")
        .agg(F.count_distinct("user_id").alias("users"), F.grouping("site").alias("_all"))
    )
    all_sites = sites.select("site").union(per_site_lines.select("site")).distinct()
    per_site = (
        all_sites.join(per_site_lines, "site", "left")
        .join(site_users.where(~F.col("_all").cast("boolean")).drop("_all"), "site", "left")
        .select(
            "site",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_lines", "valid_lines", "visits", "users")],
        )
    )
    overall_users = site_users.where(F.col("_all").cast("boolean")).select("users")
    overall = per_site.agg(
        F.sum("raw_lines").alias("raw_lines"),
        F.sum("valid_lines").alias("valid_lines"),
        F.sum("visits").alias("visits"),
    ).select(
        F.lit(None).cast("string").alias("site"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_lines", "valid_lines", "visits")],
        F.coalesce(overall_users.scalar(), F.lit(0)).cast("bigint").alias("users"),
    )
    return per_site.unionByName(overall)


# --------------------------------------------------------------------------- visit counts


def site_user_visits(visits: DataFrame) -> DataFrame:
    """Visits per ``(site, user_id)``."""
    return visits.groupBy("site", "user_id").agg(F.count(F.lit(1)).alias("visits"))


def user_visits(visits: DataFrame) -> DataFrame:
    """Visits per user over all sites and servers."""
    return visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))


def server_visit_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Visits and distinct users per ``(site, server)``; servers whose lines all fail get 0/0."""
    summary = line_user_summary(lines, line_col)
    return summary.groupBy("site", "server").agg(
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("raw_lines")).otherwise(0)).cast("bigint").alias("visits"),
        # one summary row per distinct user of the server
        F.count("user_id").cast("bigint").alias("users"),
    )


def audience_overlap(visits: DataFrame, site_a: str = "com", site_b: str = "tv") -> DataFrame:
    """Users only on ``site_a``, only on ``site_b`` and on both. Other sites are ignored."""
    per_user = (
        visits.where(F.col("site").isin(site_a, site_b))
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("site") == site_a).alias("on_a"),
            F.bool_or(F.col("site") == site_b).alias("on_b"),
        )
    )
    counts = per_user.agg(
        F.count_if(F.col("on_a") & ~F.col("on_b")).alias("only_a"),
        F.count_if(~F.col("on_a") & F.col("on_b")).alias("only_b"),
        F.count_if(F.col("on_a") & F.col("on_b")).alias("in_both"),
    )
    return counts.select(
        F.lit(site_a).alias("site_a"),
        F.lit(site_b).alias("site_b"),
        *[F.col(c).cast("bigint").alias(c) for c in ("only_a", "only_b", "in_both")],
    )


def shared_users(visits: DataFrame, site_a: str = "com", site_b: str = "tv") -> DataFrame:
    """Users with visits on both sites, with their visits on each."""
    return (
        visits.where(F.col("site").isin(site_a, site_b))
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("site") == site_a).cast("bigint").alias("a_visits"),
            F.count_if(F.col("site") == site_b).cast("bigint").alias("b_visits"),
        )
        .where((F.col("a_visits") > 0) & (F.col("b_visits") > 0))
    )


def user_site_membership(visits: DataFrame) -> DataFrame:
    """Per user: sorted distinct sites visited and total visits.

    Grouping on ``(user_id, site)`` first bounds each user's list by the number of sites.
    """
    per_site = visits.groupBy("user_id", "site").agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("user_id").agg(
        F.array_sort(F.collect_list("site")).alias("sites"),
        F.sum("n").cast("bigint").alias("visits"),
    )


def top_site_users(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most visits per site, ranked 1..k (ties by user_id ascending).

    A ``row_number() <= k`` filter lets Spark keep only each task's local top ``k`` per site
    before the shuffle (window group limit), so a site's full user list never meets in one task.
    """
    per_user = site_user_visits(visits)
    w = Window.partitionBy("site").orderBy(F.col("visits").desc(), F.col("user_id").asc())
    return (
        per_user.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("site", F.col("rank").cast("int").alias("rank"), "user_id", F.col("visits").cast("bigint").alias("visits"))
    )


def top_users(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most visits over all sites, ranked 1..k (ties by user_id ascending)."""
    order = [F.col("visits").desc(), F.col("user_id").asc()]
    # Only the k rows of the preview are numbered in one task.
    return preview(user_visits(visits), order, k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "user_id",
        F.col("visits").cast("bigint").alias("visits"),
    )


# --------------------------------------------------------------------------- time and copies


def visit_arrival_delays(visits: DataFrame, late_after_micros: int = LATE_AFTER_MICROS) -> DataFrame:
    """Per ``(site, server)``: how long after their own time the visits were stored.

    ``visits`` must carry ``received_at`` (UTC). ``timed_visits`` counts visits whose raw time
    is a real time; ``late_visits`` those stored more than ``late_after_micros`` after it;
    ``early_visits`` those stored before it (a clock or offset problem on the server);
    ``max_delay_seconds`` the longest delay.
    """
    delay = F.timestamp_diff("MICROSECOND", event_time_utc("ts_raw"), F.col("received_at"))
    return visits.select("site", "server", delay.alias("_delay")).groupBy("site", "server").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"),
        F.count("_delay").cast("bigint").alias("timed_visits"),
        F.count_if(F.col("_delay") > late_after_micros).cast("bigint").alias("late_visits"),
        F.count_if(F.col("_delay") < 0).cast("bigint").alias("early_visits"),
        (F.max("_delay") / 1e6).alias("max_delay_seconds"),
    )


def hourly_site_visits(visits: DataFrame) -> DataFrame:
    """Visits and distinct users per site and UTC hour of the visit's own time.

    Visits whose raw time is not a real time fall under ``hour`` null. Distinct users come
    from grouping on ``(site, hour, user_id)`` first, so a heavy user is one row per task
    and hour before the shuffle.
    """
    event = event_time_utc("ts_raw")
    hour = F.timestamp_add("SECOND", -(F.minute(event) * 60 + F.second(event)), event)
    per_user = visits.groupBy("site", hour.alias("hour"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("site", "hour").agg(
        F.sum("n").cast("bigint").alias("visits"), F.count(F.lit(1)).cast("bigint").alias("users")
    )


def daily_site_audience(visits: DataFrame) -> DataFrame:
    """Per site and UTC day of the visits' own time: visits, active users, and new users
    (those whose first visit on the site with a real time falls on that day).

    Visits whose raw time is not a real time fall under ``day`` null; they count as visits
    and users there, and never make a user new. Visits are first reduced to one row per
    (site, day, user); the first day of each (site, user) comes from that table, so both
    sides of the join on user are already aggregated, and a heavy user is a handful of rows.
    """
    per_day = visits.groupBy("site", F.to_date(event_time_utc("ts_raw")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = per_day.where(F.col("day").isNotNull()).groupBy("site", "user_id").agg(F.min("day").alias("first_day"))
    return per_day.join(first, ["site", "user_id"], "left").groupBy("site", "day").agg(
        F.sum("n").cast("bigint").alias("visits"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_users"),
    )


def source_line_copies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per ``(site, server)``: stored rows, distinct lines (by ``line_id``) and re-shipped
    copies, with visits counted per row and once per line.

    Rows sharing a ``line_id`` are copies of one line. The first aggregate groups by line id
    (a shuffle spread evenly by the id's hash); the second is one row per source.
    """
    per_line = lines.groupBy("site", "server", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(visit_user(line_col).isNotNull()).alias("is_visit")
    )
    return per_line.groupBy("site", "server").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.sum(F.col("n") - 1).cast("bigint").alias("copies"),
        F.sum(F.when(F.col("is_visit"), F.col("n")).otherwise(0)).cast("bigint").alias("visits"),
        F.count_if(F.col("is_visit")).cast("bigint").alias("distinct_visits"),
    )


def server_offset_check(visits: DataFrame, sources: DataFrame) -> DataFrame:
    """Per listed source: visits, and visits whose written UTC offset (the last six characters
    of ``ts_raw``) differs from the source's listed ``utc_offset``.

    A server logging in the wrong zone shifts every time derived from its lines. Visits are
    counted per ``(site, server, offset)`` first, a handful of rows per source, and only that
    small table meets the source list. Sources without visits report zeros.
    """
    per_offset = visits.groupBy("site", "server", F.substring("ts_raw", 20, 6).alias("offset")).agg(
        F.count(F.lit(1)).alias("n")
    )
    listed = checked_broadcast(sources.select("source_id", "site", "server", "utc_offset"))
    joined = listed.join(per_offset, ["site", "server"], "left")
    return joined.groupBy("source_id", "site", "server", "utc_offset").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.sum(F.when(F.col("offset") != F.col("utc_offset"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("offset_mismatches"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, used by the tests as an independent check.
# ---------------------------------------------------------------------------------------

_VISITS = visits_sql()

SITE_USER_VISITS_SQL = f"""
SELECT site, user_id, count(*)::BIGINT AS visits FROM ({_VISITS}) GROUP BY site, user_id
"""

USER_VISITS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS visits FROM ({_VISITS}) GROUP BY user_id
"""

SERVER_VISIT_SUMMARY_SQL = f"""
SELECT site, server, count(*) FILTER (WHERE parsed)::BIGINT AS visits,
       count(DISTINCT CASE WHEN parsed THEN substr(f[3], 2) END)::BIGINT AS users
FROM ({classified_lines_sql()}) GROUP BY site, server
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH u AS (
  SELECT user_id, bool_or(site = 'com') AS a, bool_or(site = 'tv') AS b
  FROM ({_VISITS}) WHERE site IN ('com', 'tv') GROUP BY user_id)
SELECT 'com' AS site_a, 'tv' AS site_b,
       count(*) FILTER (WHERE a AND NOT b)::BIGINT AS only_a,
       count(*) FILTER (WHERE b AND NOT a)::BIGINT AS only_b,
       count(*) FILTER (WHERE a AND b)::BIGINT AS in_both
FROM u
"""

SHARED_USERS_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE site = 'com')::BIGINT AS a_visits,
       count(*) FILTER (WHERE site = 'tv')::BIGINT AS b_visits
FROM ({_VISITS}) GROUP BY user_id
HAVING count(*) FILTER (WHERE site = 'com') > 0 AND count(*) FILTER (WHERE site = 'tv') > 0
"""

USER_SITE_MEMBERSHIP_SQL = f"""
SELECT user_id, list_sort(list_distinct(list(site))) AS sites, count(*)::BIGINT AS visits
FROM ({_VISITS}) GROUP BY user_id
"""

TOP_SITE_USERS_SQL = f"""
SELECT site, rank::INTEGER AS rank, user_id, visits FROM (
  SELECT site, user_id, visits,
         row_number() OVER (PARTITION BY site ORDER BY visits DESC, user_id ASC) AS rank
  FROM (SELECT site, user_id, count(*)::BIGINT AS visits FROM ({_VISITS}) GROUP BY site, user_id))
WHERE rank <= 20
"""

TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY visits DESC, user_id ASC)::INTEGER AS rank, user_id, visits
FROM (SELECT user_id, count(*)::BIGINT AS visits FROM ({_VISITS}) GROUP BY user_id)
ORDER BY visits DESC, user_id ASC LIMIT 20
"""

SOURCE_LINE_COUNTS_SQL = f"""
WITH c AS (
  SELECT site, server, count(*) AS raw_lines, count(*) FILTER (WHERE ok) AS valid_lines,
         count(*) FILTER (WHERE parsed) AS visits
  FROM ({classified_lines_sql()}) GROUP BY site, server)
SELECT s.source_id, s.site, s.server, coalesce(c.raw_lines, 0)::BIGINT AS raw_lines,
       coalesce(c.valid_lines, 0)::BIGINT AS valid_lines, coalesce(c.visits, 0)::BIGINT AS visits
FROM log_sources s LEFT JOIN c ON s.site = c.site AND s.server = c.server
"""

def site_audience_report_sql(table: str = "access_lines") -> str:
    """DuckDB query of the site report over ``table`` (rows shaped like ``access_lines``)."""
    return f"""
WITH c AS (
  SELECT site, ok, CASE WHEN parsed THEN substr(f[3], 2) END AS user_id
  FROM ({classified_lines_sql(table)})),
p AS (
  SELECT site, count(*) AS raw_lines, count(*) FILTER (WHERE ok) AS valid_lines,
         count(user_id) AS visits, count(DISTINCT user_id) AS users
  FROM c GROUP BY site),
s AS (SELECT site FROM log_sources UNION SELECT site FROM access_lines)
SELECT s.site, coalesce(raw_lines, 0)::BIGINT AS raw_lines, coalesce(valid_lines, 0)::BIGINT AS valid_lines,
       coalesce(visits, 0)::BIGINT AS visits, coalesce(users, 0)::BIGINT AS users
FROM s LEFT JOIN p ON s.site = p.site
UNION ALL
SELECT NULL, count(*)::BIGINT, (count(*) FILTER (WHERE ok))::BIGINT, count(user_id)::BIGINT,
       count(DISTINCT user_id)::BIGINT
FROM c
"""


SITE_AUDIENCE_REPORT_SQL = site_audience_report_sql()

DEDUPLICATED_SITE_AUDIENCE_REPORT_SQL = site_audience_report_sql(
    "(SELECT * FROM access_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1)"
)


def event_time_sql(ts_raw: str = "ts_raw") -> str:
    """DuckDB expression: the visit's own time in UTC, null when not a real time."""
    return f"""(CASE WHEN substr({ts_raw}, 18, 2)::INT < 60 AND substr({ts_raw}, 24, 2)::INT < 60
                  AND substr({ts_raw}, 21, 2)::INT * 60 + substr({ts_raw}, 24, 2)::INT <= {MAX_OFFSET_MINUTES}
             THEN try_strptime(substr({ts_raw}, 1, 19), '%Y-%m-%dT%H:%M:%S')
                  - to_minutes((CASE WHEN substr({ts_raw}, 20, 1) = '-' THEN -1 ELSE 1 END)
                               * (substr({ts_raw}, 21, 2)::INT * 60 + substr({ts_raw}, 24, 2)::INT)) END)"""


VISIT_ARRIVAL_DELAYS_SQL = f"""
WITH v AS (
  SELECT site, server, epoch_us(received_at) - epoch_us({event_time_sql()}) AS delay
  FROM ({visits_sql(keep="line_id, site, server, received_at")}))
SELECT site, server, count(*)::BIGINT AS visits, count(delay)::BIGINT AS timed_visits,
       (count(*) FILTER (WHERE delay > {LATE_AFTER_MICROS}))::BIGINT AS late_visits,
       (count(*) FILTER (WHERE delay < 0))::BIGINT AS early_visits,
       max(delay) / 1e6 AS max_delay_seconds
FROM v GROUP BY site, server
"""

HOURLY_SITE_VISITS_SQL = f"""
SELECT site, date_trunc('hour', {event_time_sql()}) AS hour, count(*)::BIGINT AS visits,
       count(DISTINCT user_id)::BIGINT AS users
FROM ({_VISITS}) GROUP BY ALL
"""

SOURCE_LINE_COPIES_SQL = f"""
WITH l AS (
  SELECT site, server, line_id, count(*) AS n, bool_or(parsed) AS is_visit
  FROM ({classified_lines_sql()}) GROUP BY site, server, line_id)
SELECT site, server, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_lines, sum(n - 1)::BIGINT AS copies,
       sum(CASE WHEN is_visit THEN n ELSE 0 END)::BIGINT AS visits,
       (count(*) FILTER (WHERE is_visit))::BIGINT AS distinct_visits
FROM l GROUP BY site, server
"""

SERVER_OFFSET_CHECK_SQL = f"""
WITH v AS (SELECT site, server, substr(ts_raw, 20, 6) AS off FROM ({_VISITS}))
SELECT s.source_id, s.site, s.server, s.utc_offset, count(v.off)::BIGINT AS visits,
       (count(*) FILTER (WHERE v.off <> s.utc_offset))::BIGINT AS offset_mismatches
FROM log_sources s LEFT JOIN v ON v.site = s.site AND v.server = s.server
GROUP BY s.source_id, s.site, s.server, s.utc_offset
"""

DAILY_SITE_AUDIENCE_SQL = f"""
WITH d AS (
  SELECT site, CAST({event_time_sql()} AS DATE) AS day, user_id, count(*) AS n
  FROM ({_VISITS}) GROUP BY ALL),
f AS (SELECT site, user_id, min(day) AS first_day FROM d WHERE day IS NOT NULL GROUP BY site, user_id)
SELECT d.site, d.day, sum(n)::BIGINT AS visits, count(*)::BIGINT AS users,
       (count(*) FILTER (WHERE d.day = f.first_day))::BIGINT AS new_users
FROM d LEFT JOIN f ON d.site = f.site AND d.user_id = f.user_id
GROUP BY d.site, d.day
"""

"""How users come and go: sessions of activity, returns on later days, the pages they see and how
they move between them, and hours in which a log source saw nobody.

A user with a large share of all visits is first reduced to one row per half hour, or to the days
seen, by partial aggregates. So no task sorts more of a user than the time that the logs cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.functions.logline import event_time_utc
from weblex.operators.audience import event_time_sql
from weblex.operators.visits import visits_sql

SESSION_GAP_MINUTES = 30


def timed_visits(visits: DataFrame) -> DataFrame:
    """``user_id, site, url, visited_at`` (UTC) of the visits whose raw time is a real time."""
    keep = [c for c in ("line_id", "user_id", "site", "url") if c in visits.columns]
    timed = visits.select(*keep, event_time_utc("ts_raw").alias("visited_at"))
    return timed.where(F.col("visited_at").isNotNull())


def time_slot(minutes: int) -> Column:
    """The number of the slot of so many minutes since 1970 that ``visited_at`` falls in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, F.col("visited_at")) / (minutes * 60))


def page_of(url: str) -> Column:
    """The URL before its first question mark."""
    return F.substring_index(url, "?", 1)


def user_sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``user_id, started_at, ended_at, visits, sites``: each user's visits over all sites, cut
    where ``gap_minutes`` or more pass without a visit.

    Two visits in the same slot of ``gap_minutes`` are always closer than that, so they belong to
    one session. Visits are therefore added up by user and slot before any sort, and sessions are
    built from the slots' first and last visits.
    """
    slots = (
        timed_visits(visits)
        .groupBy("user_id", time_slot(gap_minutes).alias("slot"))
        .agg(
            F.min("visited_at").alias("first"),
            F.max("visited_at").alias("last"),
            F.count(F.lit(1)).alias("visits"),
            F.collect_set("site").alias("sites"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.timestamp_diff("SECOND", F.lag("last").over(in_order), F.col("first"))
    starts = F.when(idle < gap_minutes * 60, 0).otherwise(1)
    return (
        slots.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("visits").cast("bigint").alias("visits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("sites")))).alias("sites"),
        )
        .drop("session")
    )


def audience_retention(visits: DataFrame) -> DataFrame:
    """``first_day, days_later, cohort_users, users, retention``: of the users first seen on a UTC
    day, on any site, those who visit again exactly so many days later.

    Users are reduced to the set of their days, which is also all that is shuffled.
    """
    days = timed_visits(visits).groupBy("user_id").agg(
        F.collect_set(F.col("visited_at").cast("date")).alias("days")
    )
    returns = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = returns.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users")
    )
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).select(
        "first_day",
        "days_later",
        "cohort_users",
        "users",
        (F.col("users") / F.col("cohort_users")).alias("retention"),
    )


def page_audience(visits: DataFrame) -> DataFrame:
    """``site, page, visits, users``: a page is the URL before its first question mark.

    Visits are added up by user first, so distinct users are counted without sets.
    """
    per_user = visits.groupBy("site", page_of("url").alias("page"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("site", "page").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("users")
    )


def page_transitions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``from_site, from_page, to_site, to_page, moves``: how often users go from one page to the
    next within a session, over all sites.

    A session adds a move from null to its first page and one from its last page to null. Copies
    of a line (equal ``line_id``) are one visit. The empty user id is left out, as many people
    share it. Visits at the same time are ordered by ``line_id``.

    Visits in one slot of ``gap_minutes`` belong to one session, so moves inside a slot are found
    slot by slot. Only a slot's first and last visit take part in ordering all of a user's time.
    """
    stop = F.struct("visited_at", "line_id", "site", page_of("url").alias("page"))
    stops = (
        timed_visits(visits)
        .where(F.col("user_id") != "")
        .select("user_id", time_slot(gap_minutes).alias("slot"), stop.alias("stop"))
        # Copies, neighbours and a slot's ends are all found in this one partitioning.
        .repartition("user_id", "slot")
        .distinct()
    )
    in_slot = Window.partitionBy("user_id", "slot").orderBy("stop")
    within = stops.select(F.lag("stop").over(in_slot).alias("from"), F.col("stop").alias("to"))

    slots = stops.groupBy("user_id", "slot").agg(F.min("stop").alias("first"), F.max("stop").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before, after = F.lag("last").over(in_order), F.lead("first").over(in_order)

    def same_session(earlier: Column, later: Column) -> Column:
        return F.timestamp_diff("SECOND", earlier["visited_at"], later["visited_at"]) < gap_minutes * 60

    entry = F.struct(
        F.when(same_session(before, F.col("first")), before).alias("from"), F.col("first").alias("to")
    )
    leave = F.struct(F.col("last").alias("from"), F.when(F.lit(False), F.col("last")).alias("to"))
    goes_on = F.coalesce(same_session(F.col("last"), after), F.lit(False))
    between = slots.select(F.when(goes_on, F.array(entry)).otherwise(F.array(entry, leave)).alias("moves"))

    moves = within.where(F.col("from").isNotNull()).union(between.select(F.inline("moves")))
    return moves.groupBy(
        F.col("from.site").alias("from_site"),
        F.col("from.page").alias("from_page"),
        F.col("to.site").alias("to_site"),
        F.col("to.page").alias("to_page"),
    ).agg(F.count(F.lit(1)).alias("moves"))


def source_silent_periods(visits: DataFrame, sources: DataFrame) -> DataFrame:
    """``source_id, site, server, silent_from, silent_until, hours``: the longest runs of UTC hours
    without a visit of a listed source, between the first and the last hour of all visits.

    Visits are reduced to the hours seen, which is all that a task sorts of a source.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    number = F.floor(F.timestamp_diff("SECOND", epoch, event_time_utc("ts_raw")) / 3600)
    seen = visits.select("site", "server", number.alias("hour")).where("hour IS NOT NULL").distinct()
    period = seen.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    listed = sources.select("source_id", "site", "server").crossJoin(F.broadcast(period))
    # An hour after the period ends the last silence.
    ends = listed.withColumn("hour", F.col("last") + 1)
    hours = listed.join(seen, ["site", "server"]).select(ends.columns).union(ends)
    before = F.lag("hour").over(Window.partitionBy("source_id").orderBy("hour"))
    silent = hours.withColumn("from", F.coalesce(before + 1, "first")).where(F.col("hour") > F.col("from"))
    return silent.select(
        "source_id",
        "site",
        "server",
        F.timestamp_add("HOUR", F.col("from"), epoch).alias("silent_from"),
        F.timestamp_add("HOUR", F.col("hour"), epoch).alias("silent_until"),
        (F.col("hour") - F.col("from")).alias("hours"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the same results from every single visit.
# ---------------------------------------------------------------------------------------

_TIMED_VISITS = f"""
SELECT * FROM (SELECT line_id, user_id, site, url, {event_time_sql()} AS visited_at FROM ({visits_sql()}))
WHERE visited_at IS NOT NULL
"""

USER_SESSIONS_SQL = f"""
WITH v AS ({_TIMED_VISITS}),
s AS (SELECT *, CASE WHEN visited_at - lag(visited_at) OVER w < INTERVAL {SESSION_GAP_MINUTES} MINUTE
                     THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visited_at)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY visited_at RANGE UNBOUNDED PRECEDING) AS session
      FROM s)
SELECT user_id, min(visited_at) AS started_at, max(visited_at) AS ended_at, count(*)::BIGINT AS visits,
       list_sort(list(DISTINCT site)) AS sites
FROM n GROUP BY user_id, session
"""

AUDIENCE_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, visited_at::DATE AS day FROM ({_TIMED_VISITS})),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, any_value(cohort_users)::BIGINT AS cohort_users,
       count(*)::BIGINT AS users, count(*) / any_value(cohort_users) AS retention
FROM f JOIN c USING (first_day) GROUP BY first_day, day
"""

PAGE_AUDIENCE_SQL = f"""
SELECT site, string_split(url, '?')[1] AS page, count(*)::BIGINT AS visits, count(DISTINCT user_id)::BIGINT AS users
FROM ({visits_sql()}) GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, visited_at, line_id, site, string_split(url, '?')[1] AS page
           FROM ({_TIMED_VISITS}) WHERE user_id <> ''),
s AS (SELECT *, coalesce(visited_at - lag(visited_at) OVER w >= INTERVAL {SESSION_GAP_MINUTES} MINUTE, true)::INT AS starts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY visited_at, line_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY visited_at, line_id) AS session FROM s),
m AS (SELECT site, page, lag(site) OVER w AS before_site, lag(page) OVER w AS before_page,
             lead(line_id) OVER w IS NULL AS is_last
      FROM n WINDOW w AS (PARTITION BY user_id, session ORDER BY visited_at, line_id))
SELECT from_site, from_page, to_site, to_page, count(*)::BIGINT AS moves
FROM (SELECT before_site AS from_site, before_page AS from_page, site AS to_site, page AS to_page FROM m
      UNION ALL SELECT site, page, NULL, NULL FROM m WHERE is_last)
GROUP BY ALL
"""

SOURCE_SILENT_PERIODS_SQL = f"""
WITH v AS (SELECT site, server, date_trunc('hour', {event_time_sql()}) AS hour FROM ({visits_sql()})),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM v),
quiet AS (
  SELECT source_id, site, server, h.hour FROM log_sources s CROSS JOIN h
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.site = s.site AND v.server = s.server AND v.hour = h.hour)),
runs AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY source_id ORDER BY hour) AS run FROM quiet)
SELECT source_id, site, server, min(hour) AS silent_from, max(hour) + INTERVAL 1 HOUR AS silent_until,
       count(*)::BIGINT AS hours
FROM runs GROUP BY source_id, site, server, run
"""

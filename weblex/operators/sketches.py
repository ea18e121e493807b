"""Approximate audience figures from mergeable sketches.

Each sketch is built map-side (one partial sketch per task and group), merged in the
shuffle, and can be merged again across sites, days or clusters without revisiting visits:

* distinct users: HyperLogLog (``hll_sketch_agg``), relative error about 1.04 / sqrt(2^lgK);
* audience overlap: Theta sketches with set intersection and difference;
* quantiles of visits per user: KLL sketches over the per-user counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblex.functions.logline import event_time_utc
from weblex.session import checked_broadcast, collect_bounded

# HLL with 2^16 registers: about 0.4% relative standard error.
HLL_LG_K = 16
# Theta sketches retain up to 2^16 hashes; exact below that many distinct users.
THETA_LG_NOM_ENTRIES = 16
# KLL accuracy parameter; rank error well under 1% at k = 2000.
KLL_K = 2000
HEAVY_USER_SHARE = 0.01


def sketch_key(user_id: str = "user_id"):
    """The user id with a fixed prefix: sketches skip empty strings, but the empty id is a
    user. The prefix keeps the mapping one-to-one and never empty."""
    return F.concat(F.lit("u"), F.col(user_id))


def approx_site_distinct_users(visits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per site, plus a row with site null for all sites.

    The all-site figure merges the per-site sketches; visits are not read twice.
    """
    per_site = visits.groupBy("site").agg(F.hll_sketch_agg(sketch_key(), lg_k).alias("sketch"))
    overall = per_site.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("site"), "sketch"
    )
    return per_site.unionByName(overall).select(
        "site", F.hll_sketch_estimate("sketch").cast("double").alias("users_estimate")
    )


def approx_audience_overlap(
    visits: DataFrame, site_a: str = "com", site_b: str = "tv", lg_nom_entries: int = THETA_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimated users only on ``site_a``, only on ``site_b`` and on both, from one Theta
    sketch per site combined with set difference and intersection."""
    sketches = (
        visits.where(F.col("site").isin(site_a, site_b))
        .groupBy("site")
        .agg(F.theta_sketch_agg(sketch_key(), lg_nom_entries).alias("sketch"))
    )
    pivot = sketches.agg(
        F.max(F.when(F.col("site") == site_a, F.col("sketch"))).alias("a"),
        F.max(F.when(F.col("site") == site_b, F.col("sketch"))).alias("b"),
    )

    def estimate(expr):
        return F.greatest(F.coalesce(F.theta_sketch_estimate(expr).cast("double"), F.lit(0.0)), F.lit(0.0))

    a, b = F.col("a"), F.col("b")
    only_a = F.when(b.isNull(), estimate(a)).otherwise(estimate(F.theta_difference(a, b)))
    only_b = F.when(a.isNull(), estimate(b)).otherwise(estimate(F.theta_difference(b, a)))
    both = F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(estimate(F.theta_intersection(a, b)))
    return pivot.select(
        F.lit(site_a).alias("site_a"),
        F.lit(site_b).alias("site_b"),
        F.coalesce(only_a, F.lit(0.0)).alias("only_a"),
        F.coalesce(only_b, F.lit(0.0)).alias("only_b"),
        F.coalesce(both, F.lit(0.0)).alias("in_both"),
    )


def approx_user_visit_quantiles(
    per_user_visits: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), k: int = KLL_K
) -> DataFrame:
    """``q, visits``: quantiles of visits per user from one KLL sketch of the per-user counts."""
    sketch = per_user_visits.agg(F.kll_sketch_agg_bigint(F.col("visits").cast("bigint"), k).alias("sketch"))
    # The rank argument must be a literal: one column per quantile, then unpivot.
    per_q = sketch.select(
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))).alias(f"q{i}") for i, q in enumerate(quantiles)]
    )
    entries = ", ".join(f"CAST({float(q)!r} AS DOUBLE), q{i}" for i, q in enumerate(quantiles))
    return per_q.selectExpr(f"stack({len(quantiles)}, {entries}) AS (q, visits)").select(
        "q", F.col("visits").cast("bigint")
    )


def approx_heavy_users(visits: DataFrame, share: float = HEAVY_USER_SHARE) -> DataFrame:
    """Users with at least ``share`` of all visits, with their exact share.

    Two passes, neither of which shuffles one row per user:

    1. ``freqItems`` keeps at most ``2 / share`` counters per partition and merges them. It
       returns every user above half of ``share``, plus possibly some others, and never
       more than ``2 / share`` candidates.
    2. Only the candidates are counted exactly: a size-checked broadcast join, then a hash
       aggregate that combines map-side, so even a user with a third of all visits is one
       row per task. The total is a scalar subquery.
    """
    support = share / 2
    (row,) = collect_bounded(visits.select("user_id").stat.freqItems(["user_id"], support), 1, "frequent-item rows")
    candidates = visits.sparkSession.createDataFrame(
        [(u,) for u in sorted({u for u in row[0] if u is not None})], "user_id string"
    )
    limit = int(2 / share) + 1
    counts = visits.select("user_id").join(checked_broadcast(candidates, limit), "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits")
    )
    total = visits.agg(F.count(F.lit(1)).cast("double").alias("total"))
    return counts.select("user_id", (F.col("visits") / total.scalar()).alias("share")).where(F.col("share") >= share)


# Days in a rolling active-user window, the day itself included.
ACTIVE_WINDOW_DAYS = 7


def daily_user_sketches(visits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``site, day, sketch``: one HyperLogLog sketch of the users of each site and UTC day.

    Stored once, these sketches answer distinct-user questions over any range of days by
    merging, without reading the visits again. Visits whose raw time is not a real time
    have no day and are left out of the daily sketches.
    """
    day = F.to_date(event_time_utc("ts_raw"))
    return (
        visits.select("site", day.alias("day"), "user_id")
        .where(F.col("day").isNotNull())
        .groupBy("site", "day")
        .agg(F.hll_sketch_agg(sketch_key(), lg_k).alias("sketch"))
    )


def rolling_active_users(sketches: DataFrame, days: int = ACTIVE_WINDOW_DAYS) -> DataFrame:
    """``site, day, users_estimate``: estimated distinct users of each site over the ``days``
    days ending on each day with visits, merged from ``daily_user_sketches``.

    The window runs over one row per site and day, so it stays small however many visits
    the days hold.
    """
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    frame = Window.partitionBy("site").orderBy(ordinal).rangeBetween(-(days - 1), 0)
    return sketches.select(
        "site",
        "day",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame)).cast("double").alias("users_estimate"),
    )

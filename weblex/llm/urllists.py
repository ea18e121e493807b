"""Block lists as they were when each page was fetched.

Dated list entries become intervals in which a host was listed. Every capture then meets the
entries for its host, and for the domains above it, that were active on the day of its fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL; empty for anything else."""
    return F.coalesce(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def host_domains(host: Column) -> Column:
    """The host and each domain above it that still has two labels."""
    parts = F.split(host, r"\.")
    return F.when(F.size(parts) < 2, F.array(host)).otherwise(
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."),
        )
    )


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals from ``list``, ``host``, ``dated`` (date) and ``listed`` (boolean) entries.

    Returns ``list``, ``host``, ``valid_from`` and ``valid_until``, the first day without the
    listing, null while it lasts. If entries of one day disagree, the host is listed. Entries
    with a null or without a host are left out. Each day counts once, so a host has at most one row a day however
    many entries name it.
    """
    days = (
        entries.select("list", F.lower("host").alias("host"), "dated", "listed")
        .dropna()
        .where("host != ''")
        .groupBy("list", "host", "dated")
        .agg(F.max("listed").alias("listed"))
    )
    timeline = Window.partitionBy("list", "host").orderBy("dated")
    return (
        days.withColumn("before", F.lag("listed").over(timeline))
        .where("before is null or before != listed")
        .withColumn("valid_until", F.lead("dated").over(timeline))
        .where("listed")
        .select("list", "host", F.col("dated").alias("valid_from"), "valid_until")
    )


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Lists that held each capture's host, or a domain above it, on the day of its fetch.

    ``captures`` has ``page_id``, ``url`` and ``fetched_on`` (date). Returns them with ``host``,
    ``lists`` (sorted names) and ``blocked``. A capture without a host or a date is on no list.
    Repeated captures give one row; other columns are left out.

    Intervals are cut at months, and captures join them by domain and month. So neither a busy
    host nor a long history makes one task compare all of its captures with all of its entries.
    """
    month = F.trunc("fetched_on", "month")
    captures = captures.select("page_id", "url", "fetched_on").distinct()
    span = captures.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    intervals = (
        listed_intervals(entries)
        .withColumn("start", F.greatest(F.trunc("valid_from", "month"), F.lit(span["first"])))
        .withColumn("end", F.least(F.trunc("valid_until", "month"), F.lit(span["last"])))
        .where("start <= end")
        .select(
            "list",
            "valid_from",
            "valid_until",
            F.col("host").alias("domain"),
            F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"),
        )
    )
    host = url_host(F.col("url"))
    looked_up = captures.select("*", month.alias("month"), F.explode(host_domains(host)).alias("domain"))
    active = (
        (looked_up["domain"] == intervals["domain"])
        & (looked_up["month"] == intervals["month"])
        & (F.col("fetched_on") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("fetched_on") < F.col("valid_until")))
    )
    return (
        looked_up.join(intervals, active, "left")
        .groupBy("page_id", "url", "fetched_on")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"))
        .select(
            "page_id", "url", "fetched_on", host.alias("host"), "lists",
            (F.size("lists") > 0).alias("blocked"),
        )
    )

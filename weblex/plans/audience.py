"""Batch audience jobs over the collected access-log rows.

Each ``run_*`` function takes a SparkSession and the folder holding the input tables and
returns the result as a DataFrame. Jobs that store tables write them under a fresh folder
inside the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import audience as A
from weblex.operators import journeys as J
from weblex.operators import sketches as S
from weblex.operators.visits import VISIT_COLUMNS, classify_lines, parse_visits, valid_lines
from weblex.session import new_run_dir, store_table, store_tables
from weblex.sources.logs import read_log_folders
from weblex.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_visits(_lines(spark, data_dir))


# ------------------------------------------------------------------- whole audience report


def site_audience_report_job(lines: DataFrame, sources: DataFrame, out_dir: str) -> DataFrame:
    """Whole batch report: lines, visits and distinct users per site and over all sites.

    Steps, each stored as a table under ``out_dir``:

    1. ``line_summary``  – one scan of the raw lines, aggregated map-side to one row per
       ``(site, server, user)`` (non-visits under a null user);
    2. from that summary, written side by side: ``source_counts`` (raw, valid and parsed
       lines per listed source), ``site_user_visits`` (partitioned by site) and
       ``user_visits``, and ``report``, the per-site and all-site report, which is returned.
    """
    summary = store_table(A.line_user_summary(lines), f"{out_dir}/line_summary")
    visits = summary.where(F.col("user_id").isNotNull())
    per_site_user = visits.groupBy("site", "user_id").agg(F.sum("raw_lines").cast("bigint").alias("visits"))
    per_user = visits.groupBy("user_id").agg(F.sum("raw_lines").cast("bigint").alias("visits"))
    stored = store_tables({
        f"{out_dir}/source_counts": A.source_line_counts(summary, sources),
        f"{out_dir}/site_user_visits": (per_site_user, ["site"]),
        f"{out_dir}/user_visits": per_user,
        f"{out_dir}/report": A.site_audience_report(summary, sources),
    })
    return stored[f"{out_dir}/report"]


def site_audience_report_from_folders(
    spark: SparkSession, sources: DataFrame, root: str, out_dir: str
) -> DataFrame:
    """The whole report straight from raw log folders: each listed source's folder under
    ``root`` is read as text, tagged with its site and server, and reported as above."""
    return site_audience_report_job(read_log_folders(spark, sources, root), sources, out_dir)


def run_site_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_audience_report_job(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "log_sources"),
        new_run_dir(spark, "site-audience-report"),
    )


def run_source_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = A.line_counts(_lines(spark, data_dir))
    return A.source_line_counts(counts, read_table(spark, data_dir, "log_sources"), counted=True)


# ------------------------------------------------------------------- validation and parsing


def run_valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(_lines(spark, data_dir))


def parse_visits_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse valid lines into visits and store them as a table partitioned by site."""
    return store_table(parse_visits(lines), f"{out_dir}/visits", partition_by=["site"])


def run_parse_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_visits_job(_lines(spark, data_dir), new_run_dir(spark, "parse-visits"))


def quarantine_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Split rows into stored visits and a stored quarantine of rejected rows with reasons.

    Each row is classified and written once, to ``classified``, whose two partitions are the
    visits (``accepted=true``) and the quarantine. ``source_report`` counts the rows read,
    accepted and rejected per source from that table. Returns the quarantine.
    """
    rows = classify_lines(lines).withColumn("accepted", F.col("reason").isNull())
    rows = store_table(rows, f"{out_dir}/classified", partition_by=["accepted"])
    report = rows.groupBy("site", "server").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    store_table(report, f"{out_dir}/source_report")
    return rows.where(~F.col("accepted")).select("line_id", "site", "server", "line", "reason")


def stored_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits that ``quarantine_job`` stored under ``out_dir``."""
    rows = spark.read.parquet(f"{out_dir}/classified").where(F.col("accepted").cast("boolean"))
    return rows.select("line_id", "site", "server", *VISIT_COLUMNS)


def run_quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_job(_lines(spark, data_dir), new_run_dir(spark, "quarantine"))


# ------------------------------------------------------------------- visit counts


def run_server_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.server_visit_summary(_lines(spark, data_dir))


def run_site_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.site_user_visits(_visits(spark, data_dir)).select(
        "site", "user_id", F.col("visits").cast("bigint")
    )


def run_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_visits(_visits(spark, data_dir)).select("user_id", F.col("visits").cast("bigint"))


def run_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audience_overlap(_visits(spark, data_dir), "com", "tv")


def run_shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shared_users(_visits(spark, data_dir), "com", "tv")


def run_user_site_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_site_membership(_visits(spark, data_dir))


def run_top_site_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_site_users(_visits(spark, data_dir), k=20)


def run_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most visits over all sites."""
    return A.top_users(_visits(spark, data_dir), k=20)


# ------------------------------------------------------------------- approximate figures


def run_approx_site_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_site_distinct_users(_visits(spark, data_dir))


def run_approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_audience_overlap(_visits(spark, data_dir), "com", "tv")


def run_approx_user_visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_user_visit_quantiles(A.user_visits(_visits(spark, data_dir)))


def run_approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_heavy_users(_visits(spark, data_dir))


# ------------------------------------------------------------------- time and copies


def run_visit_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = parse_visits(_lines(spark, data_dir), keep=("line_id", "site", "server", "received_at"))
    return A.visit_arrival_delays(visits)


def run_hourly_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_site_visits(_visits(spark, data_dir))


def run_daily_site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_site_audience(_visits(spark, data_dir))


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits over all sites, grouped into sessions cut by half an hour of inactivity."""
    return J.user_sessions(_visits(spark, data_dir))


def run_audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the day of their first visit, and how many of them return on each later day."""
    return J.audience_retention(_visits(spark, data_dir))


def run_page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct users of every page of each site."""
    return J.page_audience(_visits(spark, data_dir))


def run_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to page within sessions, with the pages where sessions begin and end."""
    return J.page_transitions(_visits(spark, data_dir))


def run_source_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a listed log source recorded no visit."""
    return J.source_silent_periods(_visits(spark, data_dir), read_table(spark, data_dir, "log_sources"))


def run_source_line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.source_line_copies(_lines(spark, data_dir))


def run_server_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.server_offset_check(_visits(spark, data_dir), read_table(spark, data_dir, "log_sources"))


def run_deduplicated_site_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site report with re-shipped copies of a line counted once."""
    summary = A.line_user_summary_once(_lines(spark, data_dir))
    return A.site_audience_report(summary, read_table(spark, data_dir, "log_sources"))


def run_rolling_active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 7-day active users per site and day, from stored daily sketches."""
    out_dir = new_run_dir(spark, "rolling-active-users")
    sketches = store_table(S.daily_user_sketches(_visits(spark, data_dir)), f"{out_dir}/daily_user_sketches")
    return S.rolling_active_users(sketches)

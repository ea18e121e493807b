"""Streaming jobs: each one runs a query and keeps its result table under ``out_dir``.

By default a job processes the input available now and returns; call it again after more
input arrives to continue from the checkpoint. Pass ``trigger={"processingTime": "1 minute"}``
to keep it running on a live feed instead (the running query is returned). ``read_*``
functions return the current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weblex.streaming import feed as S


def keep_user_visit_counts(
    lines: DataFrame, out_dir: str, line_col: str = "value", trigger: dict | None = None
) -> StreamingQuery:
    """Per-user visit totals from any stream with one text column per line."""
    return S.run_complete_snapshots(
        S.user_visit_counts(lines, line_col), f"{out_dir}/user_visits", f"{out_dir}/_checkpoints/user_visits",
        trigger=trigger,
    )


def read_user_visit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/user_visits", "user_id string, visits bigint").select(
        "user_id", "visits"
    )


def keep_dedup_user_visit_counts(
    feed: DataFrame, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-user visit totals counting each feed position (``seq``) once."""
    return S.run_complete_snapshots(
        S.dedup_user_visit_counts(feed),
        f"{out_dir}/user_visits_dedup",
        f"{out_dir}/_checkpoints/user_visits_dedup",
        trigger=trigger,
    )


def read_dedup_user_visit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/user_visits_dedup", "user_id string, visits bigint").select(
        "user_id", "visits"
    )


def divert_quarantine(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append feed rows that are not visits, with their reason, to the quarantine table."""
    return S.run_append(
        S.quarantined_lines(feed), f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", trigger=trigger
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select("seq", "arrived_at", "value", "reason")


def keep_line_quality(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals of lines, valid lines, visits and distinct users, one row per batch."""
    return S.run_complete_snapshots(
        S.line_quality_by_user(feed),
        f"{out_dir}/line_quality",
        f"{out_dir}/_checkpoints/line_quality",
        finish=S.line_quality_totals,
        trigger=trigger,
    )


def read_line_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/line_quality").select("lines", "valid_lines", "visits", "users")


def keep_line_quality_estimate(feed: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running line totals with an estimated distinct-user count; the state is one row."""
    return S.run_complete_snapshots(
        S.line_quality_estimate(feed),
        f"{out_dir}/line_quality_estimate",
        f"{out_dir}/_checkpoints/line_quality_estimate",
        finish=S.finish_line_quality_estimate,
        trigger=trigger,
    )


def read_line_quality_estimate(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/line_quality_estimate").select(
        "lines", "valid_lines", "visits", "users_estimate"
    )


def keep_hourly_visits(lines: DataFrame, out_dir: str, line_col: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Visits per UTC hour of their own time, from any stream with one text column per line."""
    return S.run_complete_snapshots(
        S.hourly_visits(lines, line_col), f"{out_dir}/hourly_visits", f"{out_dir}/_checkpoints/hourly_visits",
        trigger=trigger,
    )


def read_hourly_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/hourly_visits", "hour timestamp_ntz, visits bigint").select(
        "hour", "visits"
    )


def keep_word_counts(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Every word's total over a stream of text lines, as ``stream_lines`` reads them."""
    return S.run_complete_snapshots(
        S.word_counts(lines), f"{out_dir}/word_counts", f"{out_dir}/_checkpoints/word_counts", trigger=trigger
    )


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(spark, f"{out_dir}/word_counts", "word string, occurrences bigint").select(
        "word", "occurrences"
    )


def keep_site_user_visits(rows: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-site, per-user visit totals from a stream of collected log rows."""
    return S.run_complete_snapshots(
        S.site_user_visit_counts(rows), f"{out_dir}/site_user_visits", f"{out_dir}/_checkpoints/site_user_visits",
        trigger=trigger,
    )


def read_site_user_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    return S.read_latest_snapshot(
        spark, f"{out_dir}/site_user_visits", "site string, user_id string, visits bigint"
    ).select("site", "user_id", "visits")

"""Incremental jobs: landed log files into a visits table, and daily per-user totals.

``ingest_landed_logs`` is a Structured Streaming query run with an ``availableNow`` trigger:
each run picks up the files landed since the last run, and the query's checkpoint records
which files were processed, so a stop or crash at any point neither loses nor repeats a file.
Every micro-batch appends its visits and its quarantine as one attempt of that batch
(``weblex.streaming.sinks``); readers count one attempt per batch, so a batch re-run after a
failure is neither lost nor doubled, and no file is ever removed.

``merge_daily_user_visits`` folds one day's per-user visit counts into a totals table keyed
by user. Each merge writes a new version of the table into a folder of its own and then records the
day, the version and that folder in a log; a day already in the log is skipped, so re-running
a day changes nothing. Versions are never overwritten: a merge cut short before its log entry
leaves an unreferenced folder, and the re-run writes a fresh one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblex.operators.audience import user_visits
from weblex.operators.frames import cached
from weblex.operators.visits import parse_visits, quarantine_lines
from weblex.session import collect_bounded
from weblex.sources.logs import read_log_stream
from weblex.streaming.feed import start_query
from weblex.streaming.sinks import append_batch, read_batches

VISIT_TABLE_COLUMNS = ["site", "server", "ts_raw", "ip", "user_id", "url"]
VISITS_SCHEMA = "site string, server string, ts_raw string, ip string, user_id string, url string"
QUARANTINE_SCHEMA = "site string, server string, line string, reason string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as error:  # a table that was never written
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise


def ingest_landed_logs(
    spark: SparkSession,
    sources: DataFrame,
    root: str,
    out_dir: str,
    files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Process every file landed in the listed source folders since the previous run.

    Appends visits to ``<out_dir>/visits`` and rejected lines to ``<out_dir>/quarantine``;
    progress is kept in ``<out_dir>/_checkpoint``. By default the call returns once the
    landed files are processed; a processing-time ``trigger`` keeps the query running.
    """
    lines = read_log_stream(spark, sources, root, files_per_trigger=files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            append_batch(parse_visits(rows, keep=("site", "server")), f"{out_dir}/visits", batch_id)
            append_batch(quarantine_lines(rows, keep=("site", "server")), f"{out_dir}/quarantine", batch_id)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return start_query(writer, trigger)


def read_ingested_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/visits", VISITS_SCHEMA).select(*VISIT_TABLE_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).select(
        "site", "server", "line", "reason"
    )


# --------------------------------------------------------------------------- daily totals

APPLIED_SCHEMA = "batch_date string, version bigint, folder string"
TOTALS_SCHEMA = "user_id string, visits bigint"
# Most applied days the log may hold before it is compacted (one row per day).
MAX_APPLIED_DAYS = 1_000_000


def _applied(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read_or_empty(spark, f"{store_dir}/applied", APPLIED_SCHEMA)


def current_version(spark: SparkSession, store_dir: str) -> int:
    (row,) = collect_bounded(_applied(spark, store_dir).agg(F.max("version").alias("v")), 1, "versions")
    return int(row["v"] or 0)


def read_totals(spark: SparkSession, store_dir: str, version: int | None = None) -> DataFrame:
    version = current_version(spark, store_dir) if version is None else version
    if version == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    (entry,) = collect_bounded(
        _applied(spark, store_dir).where(F.col("version") == version).select("folder"), 1, "versions"
    )
    return spark.read.parquet(entry["folder"]).select("user_id", "visits")


def merge_daily_user_visits(spark: SparkSession, store_dir: str, batch_date: str, lines: DataFrame) -> bool:
    """Merge one day's per-user visits (from raw ``lines``) into the totals table.

    A new user is inserted, a known user gets the day's count added (a full outer join on
    user id, one row per user on each side). Returns False, changing nothing, when the day
    was applied before.
    """
    applied = _applied(spark, store_dir)
    if collect_bounded(applied.where(F.col("batch_date") == batch_date), MAX_APPLIED_DAYS, "applied days"):
        return False
    version = current_version(spark, store_dir)
    day = user_visits(parse_visits(lines)).withColumnRenamed("visits", "day_visits")
    merged = read_totals(spark, store_dir, version).join(day, "user_id", "full_outer").select(
        "user_id",
        (F.coalesce(F.col("visits"), F.lit(0)) + F.coalesce(F.col("day_visits"), F.lit(0))).cast("bigint").alias("visits"),
    )
    # The new version is written before the day is logged: a crash in between leaves the log
    # unchanged, and the re-run writes another fresh folder.
    folder = f"{store_dir}/totals/version={version + 1}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(folder)
    spark.createDataFrame([(batch_date, version + 1, folder)], APPLIED_SCHEMA).write.mode("append").parquet(
        f"{store_dir}/applied"
    )
    return True

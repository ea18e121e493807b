"""Structured Streaming audience counts over a live feed of log lines.

The operators take any DataFrame, batch or streaming, with one text column per line, so the
batch and streaming answers come from the same expressions. The runners start a query with
a checkpoint (state and progress survive stops and executor loss). By default the trigger
is ``availableNow``: everything available is processed, in as many micro-batches as the
source allows, and the query stops; running again resumes from the checkpoint. A
processing-time trigger keeps the query running on a live feed instead.

Sinks:

* complete-mode results are written after every micro-batch as a snapshot of that batch
  (``weblex.streaming.sinks``); a re-run batch adds a second attempt instead of replacing the
  first, and readers take one complete attempt of the newest batch. Old snapshots are kept; how long
  to retain them is up to the table's owner;
* append-mode results go to a Parquet file sink, whose metadata log makes the output
  exactly-once.

State for per-user counts grows with the number of users, and state for seen feed
positions with the feed. Use the RocksDB state store provider
for large state (``spark.sql.streaming.stateStore.providerClass``). The line-quality
estimate keeps a single row of state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblex.functions.logline import event_time_utc, is_valid_line, rejection_reason, visit_user
from weblex.operators.visits import parse_visits
from weblex.sources.logs import MAX_FILE_AGE
from weblex.streaming.sinks import append_batch, read_latest_batch

# --------------------------------------------------------------------------- operators


def user_visit_counts(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``user_id, visits``: visits per user among lines that parse."""
    visits = parse_visits(lines, line_col=line_col, keep=())
    return visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))


def dedup_user_visit_counts(feed: DataFrame, key_col: str = "seq", line_col: str = "value") -> DataFrame:
    """As ``user_visit_counts``, counting each feed position once: later rows with a position
    already seen (in this or any earlier micro-batch, or before a restart) are dropped.

    Every position ever seen stays in the state, so a first delivery counts however late it is.
    """
    return user_visit_counts(feed.dropDuplicates([key_col]), line_col)


def quarantined_lines(feed: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ("seq", "arrived_at")) -> DataFrame:
    """Feed rows that are not visits, with reason ``invalid`` or ``unparsed``."""
    return feed.select(*keep, line_col, rejection_reason(line_col).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def line_quality_by_user(feed: DataFrame, line_col: str = "value") -> DataFrame:
    """Running counts keyed by user: ``user_id`` (null for non-visits), ``lines``,
    ``valid_lines`` and ``visits``. State is one row per user, spread over the state store
    partitions by user id; the one-row totals follow with ``line_quality_totals``."""
    return feed.groupBy(visit_user(line_col).alias("user_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_valid_line(line_col)).alias("valid_lines"),
    )


def line_quality_totals(by_user: DataFrame) -> DataFrame:
    """One row: lines, valid lines, visits and distinct users from ``line_quality_by_user``."""
    is_user = F.col("user_id").isNotNull()
    return by_user.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum(F.when(is_user, F.col("lines"))), F.lit(0)).cast("bigint").alias("visits"),
        F.count_if(is_user).cast("bigint").alias("users"),
    )


def line_quality_estimate(feed: DataFrame, line_col: str = "value", lg_k: int = 16) -> DataFrame:
    """One row: exact lines, valid lines and visits, and the estimated number of distinct
    users from a HyperLogLog sketch (relative error about 1.04 / sqrt(2^lg_k)).

    The streaming state is this single row (the sketch is a few tens of kilobytes), however
    many users the feed brings. The exact count needs state per user, as in
    ``line_quality_by_user``.
    """
    user = visit_user(line_col)
    return feed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_valid_line(line_col)).alias("valid_lines"),
        F.count(user).alias("visits"),
        # Prefixed so the empty user id, which sketches would skip, still counts.
        F.hll_sketch_agg(F.concat(F.lit("u"), user), lg_k).alias("sketch"),
    )


def finish_line_quality_estimate(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("lines").cast("bigint"),
        F.col("valid_lines").cast("bigint"),
        F.col("visits").cast("bigint"),
        F.coalesce(F.hll_sketch_estimate("sketch").cast("double"), F.lit(0.0)).alias("users_estimate"),
    )


def hourly_visits(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``hour, visits``: visits per UTC hour of the visits' own time.

    The state is one row per hour, so it grows by 24 rows a day whatever the traffic, and
    no watermark is needed: a line arriving days late still lands in its own hour. Visits
    whose raw time is not a real time fall under ``hour`` null; ``window()`` would drop
    them, so the hour is cut from the time directly.
    """
    visits = parse_visits(lines, line_col=line_col, keep=())
    event = event_time_utc("ts_raw")
    hour = F.timestamp_add("SECOND", -(F.minute(event) * 60 + F.second(event)), event)
    return visits.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).cast("bigint").alias("visits"))


def word_counts(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``word, occurrences`` over lines of text. A word is a run of characters without space, tab
    or line end; case, punctuation and Unicode form are part of it."""
    words = lines.select(F.explode(F.split(line_col, "[ \\t\\r\\n]+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def site_user_visit_counts(rows: DataFrame, line_col: str = "line") -> DataFrame:
    """``site, user_id, visits`` from collected log rows."""
    visits = parse_visits(rows, line_col=line_col, keep=("site",))
    return visits.groupBy("site", "user_id").agg(F.count(F.lit(1)).alias("visits"))


# --------------------------------------------------------------------------- runners


# Default trigger: process everything available now, in as many micro-batches as the source
# allows, then stop. Pass e.g. {"processingTime": "1 minute"} to keep a query running on a
# live feed.
CATCH_UP = {"availableNow": True}


def start_query(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start the query; wait for it when it stops by itself (a catch-up run)."""
    trigger = trigger or CATCH_UP
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def run_complete_snapshots(
    result: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a complete-mode aggregation, writing the whole result (optionally reduced by
    ``finish``) after every micro-batch. With the default trigger the call returns once the
    available input is consumed; with a processing-time trigger it returns the running query."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        append_batch(finish(batch) if finish else batch, table_dir, batch_id)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(writer, trigger)


def read_latest_snapshot(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The newest snapshot written by ``run_complete_snapshots`` (empty with ``schema`` when
    every result so far had no rows)."""
    return read_latest_batch(spark, table_dir, schema)


def run_append(result: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch's rows to a Parquet table, exactly once (the file sink's log)."""
    writer = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(writer, trigger)


def stream_lines(spark: SparkSession, source_format: str = "socket", **options: str) -> DataFrame:
    """A stream of text lines, one ``value`` column per line, from any line source.

    ``socket`` with ``host`` and ``port`` reads a plain TCP feed (for trials only: it keeps no
    offsets, so it cannot replay after a failure); ``text`` with ``path`` reads files landing
    in a folder and is replayable, which makes it the source for production jobs; ``kafka``
    works the same way once its value is cast to a string.
    """
    if source_format == "text":
        options = {"maxFileAge": MAX_FILE_AGE} | options
    stream = spark.readStream.format(source_format).options(**options).load()
    if "value" not in stream.columns:
        raise ValueError(f"the {source_format} source gives no value column")
    return stream.select(F.col("value").cast("string").alias("value"))


def write_complete(
    result: DataFrame, sink_format: str = "console", checkpoint_dir: str | None = None, **options: str
) -> StreamingQuery:
    """Start a complete-mode query that re-emits the whole result on every trigger.

    The caller decides how long it runs: ``awaitTermination()`` blocks until it stops,
    ``stop()`` ends it. Give a ``checkpoint_dir`` in the shared folder so a restarted query
    resumes from its saved state.
    """
    writer = result.writeStream.outputMode("complete").format(sink_format).options(**options)
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()


def read_feed_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder of feed rows as a stream, oldest file first, ``files_per_trigger``
    files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(folder)
    )

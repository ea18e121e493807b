"""Which positions of a live feed have arrived: lost lines show as gaps, redelivered ones as copies.

Arrived positions are kept as runs of consecutive numbers. Runs found at different times merge
into the same result in any order, so each micro-batch only stores the runs of its own rows, and
a batch that arrives late or after a restart needs no memory of single positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblex.streaming.feed import start_query
from weblex.streaming.sinks import append_change, read_changes

RUNS_SCHEMA = "first_seq bigint, last_seq bigint, lines bigint"
# Runs are merged in blocks of 2^20 positions, each in one task.
BLOCK_BITS = 20


def position_runs(feed: DataFrame, key_col: str = "seq", block_bits: int = BLOCK_BITS) -> DataFrame:
    """``first_seq, last_seq, lines``: the runs of consecutive positions among the feed's rows."""
    counts = feed.groupBy(F.col(key_col).alias("first_seq")).agg(F.count(F.lit(1)).alias("lines"))
    return merge_runs(counts.select("first_seq", F.col("first_seq").alias("last_seq"), "lines"), block_bits)


def merge_runs(runs: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Join runs that overlap or touch into the longest ones; their ``lines`` add up.

    Runs are cut at the edges of blocks and merged block by block. Then only the pieces that reach
    an edge, at most two for each block, are put in one order to join them across blocks.
    """
    size = 1 << block_bits
    block = F.explode(F.sequence(F.shiftright("first_seq", block_bits), F.shiftright("last_seq", block_bits)))
    start = F.col("block") * size
    first, last = F.greatest("first_seq", start), F.least("last_seq", start + (size - 1))
    # A run's first piece also carries the lines beyond one for each position.
    copies = F.col("lines") - (F.col("last_seq") - F.col("first_seq") + 1)
    pieces = runs.select("*", block.alias("block")).select(
        "block",
        first.alias("first_seq"),
        last.alias("last_seq"),
        (last - first + 1 + F.when(first == F.col("first_seq"), copies).otherwise(0)).alias("lines"),
    )
    merged = _join_touching(pieces, ["block"])
    at_edge = (F.col("first_seq") == start) | (F.col("last_seq") == start + (size - 1))
    across = _join_touching(merged.where(at_edge).withColumn("block", F.lit(0)), ["block"])
    return merged.where(~at_edge).union(across).drop("block")


def _join_touching(runs: DataFrame, keys: list[str]) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("first_seq")
    reached = F.max("last_seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_seq") - 1 <= reached, 0).otherwise(1)
    numbered = runs.withColumn("begins", begins).withColumn(
        "run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "run").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.sum("lines").alias("lines")
    ).drop("run")


def keep_feed_runs(
    feed: DataFrame, out_dir: str, key_col: str = "seq", trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``read_feed_runs`` current from a feed with a position in ``key_col``. Run it again with
    the same ``out_dir`` to go on where it stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_change(position_runs(batch, key_col), f"{out_dir}/feed_runs", batch_id, RUNS_SCHEMA, merge_runs)

    writer = (
        feed.select(key_col)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/feed_runs")
    )
    return start_query(writer, trigger)


def read_feed_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``first_seq, last_seq, redelivered`` as of the last micro-batch: the longest runs of
    positions that have all arrived, and the lines in each beyond the first of a position."""
    runs = merge_runs(read_changes(spark, f"{out_dir}/feed_runs", RUNS_SCHEMA))
    positions = F.col("last_seq") - F.col("first_seq") + 1
    return runs.select("first_seq", "last_seq", (F.col("lines") - positions).alias("redelivered"))

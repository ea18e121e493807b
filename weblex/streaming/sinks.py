"""Tables written batch by batch from ``foreachBatch``, exactly once, without deleting files.

A micro-batch can run more than once: after a failure, the query re-runs its last batch from
the checkpoint. Every run of a batch writes its rows to a folder of its own,
``batch_id=<N>/attempt=<id>``, where Spark leaves a ``_SUCCESS`` file once all rows are in place.
Readers open one folder with such a file per batch, so a write cut short is never read, a batch
run again is never counted twice, and nothing written earlier is overwritten or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as one attempt of micro-batch ``batch_id`` of the table at ``table_dir``."""
    (
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .mode("errorifexists")
        .parquet(f"{table_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    )


def complete_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of one complete attempt for each batch that has any.

    Lists folder names only, through Hadoop's file system, so any store that Spark writes to works.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    table = hadoop.Path(table_dir)
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(table):
        return {}
    # The table's own name may hold characters that have a meaning in patterns.
    escaped = re.sub(r"([\\*?\[\]{},])", r"\\\1", table_dir)
    marks = files.globStatus(hadoop.Path(f"{escaped}/batch_id=*/attempt=*/_SUCCESS"))
    found = {}
    for mark in marks or []:
        folder = mark.getPath().getParent()
        batch_id = int(folder.getParent().getName().removeprefix("batch_id="))
        found[batch_id] = min(found.get(batch_id, folder.toString()), folder.toString())
    return found


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows of the table, each batch counted once; an empty table if nothing was written."""
    folders = complete_batches(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders.values())


def read_latest_batch(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest complete batch, as complete-mode snapshots need; no other is opened.

    With ``schema``, a table that no batch has written to yet reads as empty.
    """
    folders = complete_batches(spark, table_dir)
    if folders:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(folders[max(folders)])
    if schema is None:
        raise FileNotFoundError(f"no batch has been written to {table_dir}")
    return spark.createDataFrame([], schema)


# Micro-batches after which the changes so far are merged into one table.
MERGE_EVERY = 50


def append_change(
    df: DataFrame,
    table_dir: str,
    batch_id: int,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    merge_every: int = MERGE_EVERY,
) -> None:
    """Store what micro-batch ``batch_id`` changes, so that a write is as large as its changes.

    Every ``merge_every`` batches, ``merge`` joins all changes so far into one table, and readers
    open that and the later changes only. It must give the same when applied to its own result
    and further changes.
    """
    append_batch(df, f"{table_dir}/changes", batch_id)
    if (batch_id + 1) % merge_every == 0:
        merged = merge(read_changes(df.sparkSession, table_dir, schema))
        append_batch(merged, f"{table_dir}/merged", batch_id)


def read_changes(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The last merged table and all changes since, for the reader to merge."""
    merged = complete_batches(spark, f"{table_dir}/merged")
    last = max(merged, default=-1)
    changes = complete_batches(spark, f"{table_dir}/changes")
    folders = [folder for batch_id, folder in changes.items() if batch_id > last]
    if merged:
        folders.append(merged[last])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)

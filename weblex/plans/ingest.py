"""Ingest jobs: raw log folders and labeled-post CSV exports into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblex.session import store_table
from weblex.sources.csv import read_labeled_csv
from weblex.sources.logs import read_log_folders


def ingest_access_logs(spark: SparkSession, sources: DataFrame, root: str, out_dir: str) -> DataFrame:
    """Read the folder of every listed source (an empty one included), tag each line with the
    source's site and server, and store a table partitioned by site and server."""
    lines = read_log_folders(spark, sources, root)
    return store_table(lines, f"{out_dir}/access_lines", partition_by=["site", "server"])


def ingest_labeled_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a labeled-post CSV export with its declared schema and store it as a table."""
    return store_table(read_labeled_csv(spark, path), f"{out_dir}/posts")

"""Readers for the stored input tables, with their schemas declared rather than inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

SITE_FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LOG_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("server", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("utc_offset", T.StringType()),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "site_feed_lines": SITE_FEED_LINES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "log_sources": LOG_SOURCES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so a file written with other types
    fails fast instead of changing the meaning of a query.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

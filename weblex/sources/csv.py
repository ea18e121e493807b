"""Labeled-post CSV exports: quoted, multi-line fields and a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weblex.sources.tables import POSTS_SCHEMA


def read_labeled_csv(
    spark: SparkSession, path: str, schema: StructType = POSTS_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header row and the declared ``schema`` (nothing is inferred).

    Fields may be quoted with ``"`` and hold commas, doubled quotes and line breaks; leading
    and trailing spaces are kept. ``multi_line`` lets quoted fields span lines, which makes
    each file a single split; turn it off for exports known to hold no line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_labeled_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV in the same dialect: header, ``"`` quoting with doubled quotes,
    null as an empty unquoted field, spaces kept, ``\\n`` line ends. Fails if ``path`` exists."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )

"""Validation and parsing of raw log lines into visits, and the quarantine of the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.functions.logline import (
    VALID_LINE_PATTERN,
    fields_parse,
    is_valid_line,
    rejection_reason,
    split_fields,
    visit_columns,
)
from weblex.operators.frames import union_all

VISIT_COLUMNS = ["ts_raw", "ip", "user_id", "url"]


def valid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep rows whose line has the expected start; all columns are kept unchanged."""
    return lines.where(is_valid_line(line_col))


def parse_visits(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id", "site", "server")
) -> DataFrame:
    """One visit per valid line that parses, with the ``keep`` columns copied.

    Repeated rows stay repeated: a line shipped twice is two visits.
    """
    keep = [c for c in keep if c in lines.columns]
    return (
        lines.where(is_valid_line(line_col))
        .select(*keep, split_fields(line_col).alias("_fields"))
        .where(fields_parse("_fields"))
        .select(*keep, *visit_columns("_fields"))
    )


def quarantine_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id", "site", "server"),
) -> DataFrame:
    """Rows that are not visits, each with the reason: ``invalid`` or ``unparsed``."""
    keep = [c for c in keep if c in lines.columns and c != line_col]
    return (
        lines.select(*keep, line_col, rejection_reason(line_col).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def classify_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id", "site", "server"),
) -> DataFrame:
    """Every row once, with ``reason`` (null for a visit, else ``invalid`` or ``unparsed``),
    the visit columns (null unless a visit) and the raw line (null for a visit).

    One pass decides each row's fate, so a job that stores both the visits and the
    quarantine validates and splits every line only once.
    """
    keep = [c for c in keep if c in lines.columns and c != line_col]
    reason = rejection_reason(line_col)
    fields = split_fields(line_col)
    return lines.select(
        *keep,
        reason.alias("reason"),
        *[F.when(reason.isNull(), c).alias(name) for c, name in zip(visit_columns(fields), VISIT_COLUMNS)],
        F.when(reason.isNotNull(), F.col(line_col)).alias(line_col),
    )


def union_visits(*visits: DataFrame) -> DataFrame:
    """Concatenate visits of several servers or sites, keeping duplicates (``UNION ALL``)."""
    return union_all(*visits)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, used by the tests as an independent check.
# ---------------------------------------------------------------------------------------


def classified_lines_sql(table: str = "access_lines", line_col: str = "line") -> str:
    """DuckDB subquery adding ``ok`` (valid), ``f`` (pieces) and ``parsed`` to each row."""
    return f"""
SELECT *, coalesce(ok AND len(f) >= 4 AND length(f[3]) > 0 AND length(f[4]) > 0, false) AS parsed
FROM (SELECT t.*, regexp_matches({line_col}, '{VALID_LINE_PATTERN}') AS ok,
             string_split({line_col}, ']') AS f
      FROM {table} t)
"""


def visits_sql(table: str = "access_lines", line_col: str = "line", keep: str = "line_id, site, server") -> str:
    """DuckDB query for parsed visits (pieces are 1-based there)."""
    return f"""
SELECT {keep}, substr(f[1], 1, 25) AS ts_raw, substr(f[2], 2) AS ip,
       substr(f[3], 2) AS user_id, substr(f[4], 2) AS url
FROM ({classified_lines_sql(table, line_col)})
WHERE parsed
"""


VALID_LOG_LINES_SQL = f"""
SELECT line_id, site, server, received_at, line
FROM access_lines
WHERE regexp_matches(line, '{VALID_LINE_PATTERN}')
"""

PARSE_VISITS_SQL = visits_sql()

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT line_id, site, server, line, CASE WHEN NOT ok THEN 'invalid' ELSE 'unparsed' END AS reason
FROM ({classified_lines_sql()})
WHERE NOT parsed
"""

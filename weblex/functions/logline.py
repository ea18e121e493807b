"""Column expressions for access-log lines.

A well-formed line reads ``<yyyy-MM-ddTHH:mm:ss+hh:mm>[<1-5 digits>][<IPv4>][<user>][<url>]``.
Validation checks only the shape of the start of the line; parsing then splits the line at
every ``]`` and takes the first four pieces by position. Everything here is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape a line must start with: timestamp with a '+' offset, a bracketed 1-5 digit number
# and a bracketed dotted quad. Only ASCII digits count; values are not range-checked.
VALID_LINE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+[0-9]{2}:[0-9]{2}"
    r"\[[0-9]{1,5}\]\[[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\]"
)

# Length of the raw timestamp kept from the first piece, offset included.
TIMESTAMP_WIDTH = 25

REASON_INVALID = "invalid"
REASON_UNPARSED = "unparsed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_line(line: Column | str) -> Column:
    """True when the line starts with the expected timestamp, number and IPv4 shape."""
    return F.coalesce(_col(line).rlike(VALID_LINE_PATTERN), F.lit(False))


def split_fields(line: Column | str) -> Column:
    """Split a line at every ``]``, keeping empty pieces (trailing ones included)."""
    return F.split(_col(line), r"\]", -1)


def fields_parse(fields: Column | str) -> Column:
    """True when pieces 2 and 3 (user and URL) exist and are non-empty."""
    fields = _col(fields)
    return F.coalesce(
        (F.length(F.get(fields, 2)) > 0) & (F.length(F.get(fields, 3)) > 0), F.lit(False)
    )


def _drop_first_char(piece: Column) -> Column:
    return F.substr(piece, F.lit(2))


def visit_columns(fields: Column | str) -> list[Column]:
    """``ts_raw, ip, user_id, url`` taken from the split pieces.

    Piece 0 keeps its first 25 characters; pieces 1-3 lose their first character, whatever
    it is (normally the ``[`` that opened the field).
    """
    fields = _col(fields)
    return [
        F.substring(F.get(fields, 0), 1, TIMESTAMP_WIDTH).alias("ts_raw"),
        _drop_first_char(F.get(fields, 1)).alias("ip"),
        _drop_first_char(F.get(fields, 2)).alias("user_id"),
        _drop_first_char(F.get(fields, 3)).alias("url"),
    ]


def visit_user(line: Column | str) -> Column:
    """The visit's user id, or null when the line is not a visit."""
    fields = split_fields(line)
    return F.when(is_valid_line(line) & fields_parse(fields), _drop_first_char(F.get(fields, 2)))


def rejection_reason(line: Column | str) -> Column:
    """``'invalid'`` for a line failing validation, ``'unparsed'`` for a valid line that does
    not parse, null for a visit."""
    return F.when(~is_valid_line(line), F.lit(REASON_INVALID)).when(
        ~fields_parse(split_fields(line)), F.lit(REASON_UNPARSED)
    )


# Largest UTC offset that a time may be written with, in minutes: 18 hours.
MAX_OFFSET_MINUTES = 18 * 60

# Delay after which a stored visit counts as late: one hour, in microseconds.
LATE_AFTER_MICROS = 3_600_000_000


def event_time_utc(ts_raw: Column | str) -> Column:
    """The visit's own time as a UTC ``timestamp_ntz``, from a raw ``yyyy-MM-ddTHH:mm:ss+hh:mm``.

    Null when the text is not a real time (month 13, day 31 of April, second 60, offset +19:00, ...): the
    shape check lets such lines through, and they keep counting as visits. No session time
    zone is involved: the local wall clock is built as ``timestamp_ntz`` and the written
    offset is subtracted.
    """
    ts = _col(ts_raw)

    def part(start: int, length: int) -> Column:
        return F.substring(ts, start, length).cast("int")

    second = part(18, 2)
    local = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second)
    sign = F.when(F.substring(ts, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = part(21, 2) * 60 + part(24, 2)
    readable = (second < 60) & (part(24, 2) < 60) & (offset_minutes <= MAX_OFFSET_MINUTES)
    return F.when(readable, F.timestamp_add("MINUTE", -sign * offset_minutes, local))

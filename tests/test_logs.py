"""Hand-made log lines: the validity shape, positional parsing, the quarantine and helpers."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weblex.functions.logline import event_time_utc
from weblex.operators.frames import cached, preview, union_all
from weblex.operators.visits import classify_lines, parse_visits, quarantine_lines, union_visits, valid_lines
from weblex.sources.tables import ACCESS_LINES_SCHEMA

GOOD = "2026-03-04T09:15:02+08:00[512][10.4.7.9][miravo_x1][/p/Ab3dE9k]"

# (line, valid, parsed (ts_raw, ip, user_id, url) or None); made-up lines for the test.
LINE_CASES = [
    (GOOD, True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "miravo_x1", "/p/Ab3dE9k")),
    ("2026-13-04T09:15:02+08:00[1][999.4.7.9][u][/a]", True, ("2026-13-04T09:15:02+08:00", "999.4.7.9", "u", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][][/a]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][u][/a][extra]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "u", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][u][/trunc", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "u", "/trunc")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][u][/a]b]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "u", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9]xuser][/a]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "user", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][ Bob ][/a]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", " Bob ", "/a")),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9][u]", True, None),
    ("2026-03-04T09:15:02+08:00[1][10.4.7.9]][/a]", True, None),
    ("2026-03-04T09:15:02+08:00[12345][10.4.7.9][u][/a]", True, ("2026-03-04T09:15:02+08:00", "10.4.7.9", "u", "/a")),
    ("2026-03-04T09:15:02+08:00[123456][10.4.7.9][u][/a]", False, None),
    ("2026-03-04T09:15:02-05:00[1][10.4.7.9][u][/a]", False, None),
    ("2026-03-04T09:15:02Z[1][10.4.7.9][u][/a]", False, None),
    ("2026-03-04T09:15:02.123+08:00[1][10.4.7.9][u][/a]", False, None),
    ("2026-03-04T09:15:02+08:00[1][2001:db8::1][u][/a]", False, None),
    (" 2026-03-04T09:15:02+08:00[1][10.4.7.9][u][/a]", False, None),
    ("", False, None),
    ("shipper: reconnecting", False, None),
    ("٢٠٢٦-03-04T09:15:02+08:00[1][10.4.7.9][u][/a]", False, None),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, "com", "server1", None, line) for i, (line, _, _) in enumerate(LINE_CASES)]
    return spark.createDataFrame(rows, ACCESS_LINES_SCHEMA)


def test_validity_shape(lines):
    got = {r["line_id"] for r in valid_lines(lines).collect()}
    assert got == {i for i, (_, ok, _) in enumerate(LINE_CASES) if ok}


def test_positional_parsing(lines):
    got = {r["line_id"]: (r["ts_raw"], r["ip"], r["user_id"], r["url"]) for r in parse_visits(lines).collect()}
    assert got == {i: v for i, (_, _, v) in enumerate(LINE_CASES) if v is not None}


def test_quarantine_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in quarantine_lines(lines).collect()}
    want = {i: ("invalid" if not ok else "unparsed") for i, (_, ok, v) in enumerate(LINE_CASES) if v is None}
    assert got == want


def test_classified_rows_account_for_every_row_once(lines):
    classified = classify_lines(lines).collect()
    assert sorted(r["line_id"] for r in classified) == list(range(len(LINE_CASES)))
    for r in classified:
        _, _, visit = LINE_CASES[r["line_id"]]
        if r["reason"] is None:
            assert (r["ts_raw"], r["ip"], r["user_id"], r["url"]) == visit and r["line"] is None
        else:
            assert visit is None and r["user_id"] is None and r["line"] == LINE_CASES[r["line_id"]][0]


def test_unions_keep_duplicates(spark, lines):
    visits = parse_visits(lines)
    n = visits.count()
    tv = visits.withColumn("site", F.lit("tv"))
    both = union_visits(union_all(visits, visits), tv)
    assert both.count() == 3 * n
    assert both.where(F.col("site") == "tv").count() == n


def test_preview_is_ordered_and_bounded(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id"))
    rows = preview(df, [F.col("k").desc(), "id"], n=5).collect()
    assert [(r["k"], r["id"]) for r in rows] == [(6, 6), (6, 13), (6, 20), (6, 27), (6, 34)]


def test_cached_gives_the_same_rows(lines):
    with cached(parse_visits(lines)) as kept:
        assert kept.is_cached
        first = sorted(map(tuple, kept.collect()))
        assert first == sorted(map(tuple, parse_visits(lines).collect()))
    assert not kept.is_cached


def test_event_time_is_utc_and_null_when_unreal(spark):
    raw = [
        ("2026-03-04T09:15:02+08:00", dt.datetime(2026, 3, 4, 1, 15, 2)),
        ("2026-03-01T02:00:00+08:00", dt.datetime(2026, 2, 28, 18, 0, 0)),
        ("2026-03-04T09:15:02+00:00", dt.datetime(2026, 3, 4, 9, 15, 2)),
        ("2026-13-04T09:15:02+08:00", None),
        ("2026-04-31T09:15:02+08:00", None),
        ("2026-03-04T09:15:60+08:00", None),
        ("2026-03-04T25:15:02+08:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in raw], "ts_raw string")
    got = [r["u"] for r in df.select(event_time_utc("ts_raw").alias("u")).collect()]
    assert got == [want for _, want in raw]


# Plain-Python statement of the format: the validity shape and the positional split.
_SHAPE = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+[0-9]{2}:[0-9]{2}"
    r"\[[0-9]{1,5}\]\[[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\]"
)


def _brute_parse(line: str):
    if not _SHAPE.match(line):
        return "invalid"
    pieces = line.split("]")
    if len(pieces) < 4 or not pieces[2] or not pieces[3]:
        return "unparsed"
    return (pieces[0][:25], pieces[1][1:], pieces[2][1:], pieces[3][1:])


_PIECES = st.sampled_from([
    "2026", "-", "03", "T", ":", "+", "08", "00", "[", "]", "1", "12345", "123456", "10.4.7.9", "999",
    ".", "u", "Ü", "ß", " ", "", "/a", "-05:00", "Z", ".5", "::1", "[]", "]]", "x",
])


@st.composite
def _lines(draw):
    if draw(st.booleans()):  # a well-formed start, so the fields after it get exercised
        start = draw(st.sampled_from(["2026-03-04T09:15:02+08:00[1][10.4.7.9]",
                                      "2026-13-44T29:75:62+00:00[12345][999.0.0.999]"]))
    else:
        date = draw(st.sampled_from(["2026-03-04", "2026-13-04", "2026-3-04", "٢٠٢٦-03-04"]))
        clock = draw(st.sampled_from(["09:15:02", "09:15:02.5", "9:15:02"]))
        offset = draw(st.sampled_from(["+08:00", "+00:00", "-05:00", "Z", ""]))
        number = draw(st.sampled_from(["[1]", "[12345]", "[123456]", "[]", "1]"]))
        ip = draw(st.sampled_from(["[10.4.7.9]", "[999.1.1.1]", "[2001:db8::1]", "[1.2.3]"]))
        start = date + "T" + clock + offset + number + ip
    rest = "".join(draw(st.lists(_PIECES, max_size=8)))
    line = start + rest
    if draw(st.booleans()):
        cut = draw(st.integers(0, len(line)))
        line = line[:cut] + draw(_PIECES) + line[cut:]
    return line


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_lines(), min_size=1, max_size=40))
def test_spark_parsing_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, "com", "s1", None, x) for i, x in enumerate(lines)], ACCESS_LINES_SCHEMA)
    got = {}
    for r in classify_lines(df).collect():
        got[r["line_id"]] = r["reason"] or (r["ts_raw"], r["ip"], r["user_id"], r["url"])
    assert got == {i: _brute_parse(x) for i, x in enumerate(lines)}

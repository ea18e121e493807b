"""Sessions and retention against DuckDB over single visits, and their rules on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches
from weblex.operators import journeys as J
from weblex.operators.visits import parse_visits
from weblex.plans import audience, history


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_same_as_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches(audience.run_user_sessions(spark, folder), J.USER_SESSIONS_SQL, folder)
    assert_matches(audience.run_audience_retention(spark, folder), J.AUDIENCE_RETENTION_SQL, folder)
    assert_matches(audience.run_page_audience(spark, folder), J.PAGE_AUDIENCE_SQL, folder)
    assert_matches(audience.run_page_transitions(spark, folder), J.PAGE_TRANSITIONS_SQL, folder)
    assert_matches(audience.run_source_silent_periods(spark, folder), J.SOURCE_SILENT_PERIODS_SQL, folder)
    assert_matches(history.run_all_source_visits(spark, folder), history.ALL_SOURCE_VISITS_SQL, folder)


def _visits(spark, rows):
    """Made-up visits: (site, time, user)."""
    lines = [(i, site, "server1", f"{time}[1][10.0.0.1][{user}][/a]") for i, (site, time, user) in enumerate(rows)]
    return parse_visits(spark.createDataFrame(lines, "line_id long, site string, server string, line string"))


def test_a_gap_of_exactly_half_an_hour_starts_a_session(spark):
    found = J.user_sessions(_visits(spark, [
        ("tv", "2026-03-04T10:20:00+00:00", "ana"),
        ("com", "2026-03-04T18:49:59+08:00", "ana"),  # 10:49:59 UTC
        ("com", "2026-03-04T10:49:59+00:00", "ana"),
        ("com", "2026-03-04T11:19:59+00:00", "ana"),  # exactly 30 minutes later
        ("com", "2026-03-04T10:20:00+00:00", "Ana"),
        ("com", "2026-03-04T10:20:00+00:00", ""),
        ("com", "2026-13-04T10:20:00+00:00", "ana"),  # no real time
        ("com", "2026-03-04T10:20:00+18:01", "ana"),  # no real offset
    ])).collect()
    day = dt.datetime(2026, 3, 4)

    def at(hour, minute, second=0):
        return day.replace(hour=hour, minute=minute, second=second)

    assert sorted(map(tuple, found)) == [
        ("", at(10, 20), at(10, 20), 1, ["com"]),
        ("Ana", at(10, 20), at(10, 20), 1, ["com"]),
        ("ana", at(10, 20), at(10, 49, 59), 3, ["com", "tv"]),
        ("ana", at(11, 19, 59), at(11, 19, 59), 1, ["com"]),
    ]


def test_moves_between_pages_stay_within_a_session(spark):
    # Made-up visits: (line id, site, time, user, URL); the first line was shipped twice.
    rows = [
        (2, "com", "10:29:00", "ana", "/a?x=1"), (2, "com", "10:29:00", "ana", "/a?x=1"),
        (1, "com", "10:31:00", "ana", "/b"), (3, "tv", "10:31:00", "ana", "/b"),
        (4, "tv", "11:01:00", "ana", "/a"), (5, "com", "10:30:00", "", "/a"),
    ]
    lines = [(i, site, f"2026-03-04T{time}+00:00[1][10.0.0.1][{user}][{url}]") for i, site, time, user, url in rows]
    visits = parse_visits(spark.createDataFrame(lines, "line_id long, site string, line string"))
    assert {tuple(row) for row in J.page_transitions(visits).collect()} == {
        (None, None, "com", "/a", 1), ("com", "/a", "com", "/b", 1), ("com", "/b", "tv", "/b", 1),
        ("tv", "/b", None, None, 1), (None, None, "tv", "/a", 1), ("tv", "/a", None, None, 1),
    }
    assert J.page_transitions(visits.limit(0)).count() == 0


def test_retention_counts_users_once_a_day(spark):
    found = J.audience_retention(_visits(spark, [
        ("com", "2026-03-04T10:00:00+00:00", "ana"),
        ("tv", "2026-03-04T11:00:00+00:00", "ana"),
        ("tv", "2026-03-07T11:00:00+00:00", "ana"),
        ("com", "2026-03-05T01:00:00+08:00", "bo"),  # still the 4th in UTC
        ("com", "2026-03-05T10:00:00+00:00", "cy"),
    ])).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2026, 3, 4), 0, 2, 2, 1.0),
        (dt.date(2026, 3, 4), 3, 2, 1, 0.5),
        (dt.date(2026, 3, 5), 0, 1, 1, 1.0),
    ]


def test_days_are_applied_once_in_any_order(spark, scratch):
    # Made-up lines, the later day first, and one day once more with other lines.
    applied = []
    for day, users in ((5, ["ana", "bo"]), (4, ["ana", "ana", ""]), (5, ["ana"])):
        lines = [(f"2026-03-04T10:00:00+00:00[1][10.0.0.1][{user}][/a]",) for user in users]
        lines = spark.createDataFrame(lines, "line string")
        applied.append(history.apply_day(lines, dt.date(2026, 3, day), f"{scratch}/days"))
    assert applied == [True, True, False]
    found = history.user_visit_history(spark, f"{scratch}/days").collect()
    assert sorted(map(tuple, found)) == [
        ("", dt.date(2026, 3, 4), 1, 1), ("ana", dt.date(2026, 3, 4), 2, 2),
        ("ana", dt.date(2026, 3, 5), 1, 3), ("bo", dt.date(2026, 3, 5), 1, 1),
    ]
    early = history.user_totals(spark, f"{scratch}/days", dt.date(2026, 3, 4)).collect()
    assert sorted(map(tuple, early)) == [("", 1), ("ana", 2)]

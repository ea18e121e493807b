"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weblex.functions.logline import event_time_utc
from weblex.operators import audience as A
from weblex.operators import sketches as S
from weblex.operators.visits import parse_visits
from weblex.plans import audience as P
from weblex.sources.tables import read_table


@pytest.fixture(params=["sf01", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_users_within_five_percent(spark, data_dir):
    exact = {r["site"]: r["users"] for r in P.run_site_audience_report(spark, data_dir).collect() if r["users"] > 0}
    est = {r["site"]: r["users_estimate"] for r in P.run_approx_site_distinct_users(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for site, users in exact.items():
        assert abs(est[site] - users) <= 0.05 * users


def test_repeated_rows_do_not_move_distinct_estimate(spark, sf001):
    visits = parse_visits(read_table(spark, sf001, "access_lines"))
    once = {r["site"]: r["users_estimate"] for r in S.approx_site_distinct_users(visits).collect()}
    twice = {r["site"]: r["users_estimate"] for r in S.approx_site_distinct_users(visits.unionByName(visits)).collect()}
    assert once == twice


def test_overlap_within_ten_percent(spark, data_dir):
    exact = P.run_audience_overlap(spark, data_dir).first()
    est = P.run_approx_audience_overlap(spark, data_dir).first()
    for c in ("only_a", "only_b", "in_both"):
        assert est[c] >= 0
        assert abs(est[c] - exact[c]) <= 0.10 * exact[c]


def test_quantiles_within_one_point_of_rank(spark, data_dir):
    counts = sorted(r["visits"] for r in P.run_user_visits(spark, data_dir).collect())
    n = len(counts)
    rows = sorted(P.run_approx_user_visit_quantiles(spark, data_dir).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    previous = None
    for r in rows:
        v = r["visits"]
        at_most = sum(1 for c in counts if c <= v) / n
        below = sum(1 for c in counts if c < v) / n
        assert below <= r["q"] + 0.01 and at_most >= r["q"] - 0.01
        assert previous is None or v >= previous
        previous = v


def test_heavy_users_bounds(spark, data_dir):
    visits = parse_visits(read_table(spark, data_dir, "access_lines"))
    per_user = {r["user_id"]: r["visits"] for r in A.user_visits(visits).collect()}
    total = sum(per_user.values())
    got = {r["user_id"]: r["share"] for r in P.run_approx_heavy_users(spark, data_dir).collect()}
    for user, v in per_user.items():
        if v >= 0.01 * total:
            assert user in got
        if v < 0.005 * total:
            assert user not in got
    for user, share in got.items():
        assert abs(share - per_user[user] / total) <= 0.001


def test_rolling_active_users_within_five_percent(spark, data_dir):
    visits = parse_visits(read_table(spark, data_dir, "access_lines"))
    days = visits.select(
        "site", F.to_date(event_time_utc("ts_raw")).alias("day"), "user_id"
    ).where("day IS NOT NULL").distinct().collect()
    by_site_day: dict = {}
    for r in days:
        by_site_day.setdefault((r["site"], r["day"]), set()).add(r["user_id"])
    est = P.run_rolling_active_users_estimate(spark, data_dir).collect()
    assert {(r["site"], r["day"]) for r in est} == set(by_site_day)
    for r in est:
        exact = set()
        for back in range(7):
            exact |= by_site_day.get((r["site"], r["day"] - dt.timedelta(days=back)), set())
        assert abs(r["users_estimate"] - len(exact)) <= 0.05 * len(exact)


def test_heavy_users_with_one_dominant_user(spark):
    # Made-up visits: one user with a third of all visits, one at exactly 1%, one just
    # under, and 1,000 light users.
    rows = [("hot",)] * 2000 + [("edge",)] * 60 + [("under",)] * 55 + [(f"u{i}",) for i in range(1000)]
    rows += [("",)] * (6000 - len(rows))
    visits = spark.createDataFrame(rows, "user_id string").repartition(7)
    got = {r["user_id"]: r["share"] for r in S.approx_heavy_users(visits).collect()}
    assert set(got) == {"hot", "edge", ""}
    assert got["hot"] == pytest.approx(2000 / 6000) and got["edge"] == pytest.approx(0.01)

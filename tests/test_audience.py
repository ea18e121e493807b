"""Log queries against DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, spark_rows
from weblex.functions.logline import event_time_utc
from weblex.operators import audience as A
from weblex.operators import visits as V
from weblex.plans import audience as P
from weblex.sources.tables import read_table

CASES = [
    (P.run_valid_log_lines, V.VALID_LOG_LINES_SQL),
    (P.run_parse_visits, V.PARSE_VISITS_SQL),
    (P.run_quarantine_invalid_lines, V.QUARANTINE_INVALID_LINES_SQL),
    (P.run_site_user_visits, A.SITE_USER_VISITS_SQL),
    (P.run_user_visits, A.USER_VISITS_SQL),
    (P.run_server_visit_summary, A.SERVER_VISIT_SUMMARY_SQL),
    (P.run_audience_overlap, A.AUDIENCE_OVERLAP_SQL),
    (P.run_shared_users, A.SHARED_USERS_SQL),
    (P.run_user_site_membership, A.USER_SITE_MEMBERSHIP_SQL),
    (P.run_top_site_users, A.TOP_SITE_USERS_SQL),
    (P.run_top_users, A.TOP_USERS_SQL),
    (P.run_source_line_counts, A.SOURCE_LINE_COUNTS_SQL),
    (P.run_site_audience_report, A.SITE_AUDIENCE_REPORT_SQL),
    (P.run_visit_arrival_delays, A.VISIT_ARRIVAL_DELAYS_SQL),
    (P.run_hourly_site_visits, A.HOURLY_SITE_VISITS_SQL),
    (P.run_daily_site_audience, A.DAILY_SITE_AUDIENCE_SQL),
    (P.run_source_line_copies, A.SOURCE_LINE_COPIES_SQL),
    (P.run_server_offset_check, A.SERVER_OFFSET_CHECK_SQL),
    (P.run_deduplicated_site_audience_report, A.DEDUPLICATED_SITE_AUDIENCE_REPORT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(run(spark, data_dir), sql, data_dir)


def test_report_laws(spark, sf01):
    report = {r["site"]: r for r in P.run_site_audience_report(spark, sf01).collect()}
    total = report.pop(None)
    for r in report.values():
        assert r["raw_lines"] >= r["valid_lines"] >= r["visits"] >= r["users"]
    assert total["raw_lines"] == sum(r["raw_lines"] for r in report.values())
    assert total["visits"] == sum(r["visits"] for r in report.values())
    assert max(r["users"] for r in report.values()) <= total["users"] <= sum(r["users"] for r in report.values())
    overlap = P.run_audience_overlap(spark, sf01).first()
    assert overlap["only_a"] + overlap["in_both"] == report["com"]["users"]
    assert overlap["only_b"] + overlap["in_both"] == report["tv"]["users"]
    assert P.run_shared_users(spark, sf01).count() == overlap["in_both"]


def test_report_doubles_with_repeated_rows(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    sources = read_table(spark, sf001, "log_sources")
    once = {r["site"]: r for r in A.site_audience_report(A.line_user_summary(lines), sources).collect()}
    twice = {
        r["site"]: r
        for r in A.site_audience_report(A.line_user_summary(lines.unionByName(lines)), sources).collect()
    }
    for site, r in once.items():
        for c in ("raw_lines", "valid_lines", "visits"):
            assert twice[site][c] == 2 * r[c]
        assert twice[site]["users"] == r["users"]


def test_overlap_swaps_with_parameters(spark, sf01):
    visits = V.parse_visits(read_table(spark, sf01, "access_lines"))
    ab = A.audience_overlap(visits, "com", "tv").first()
    ba = A.audience_overlap(visits, "tv", "com").first()
    assert (ab["only_a"], ab["only_b"], ab["in_both"]) == (ba["only_b"], ba["only_a"], ba["in_both"])


def test_top_users_do_not_depend_on_partitioning(spark, sf01):
    visits = V.parse_visits(read_table(spark, sf01, "access_lines"))
    a = spark_rows(A.top_site_users(visits.repartition(1), 20))
    b = spark_rows(A.top_site_users(visits.repartition(13), 20))
    assert a == b


def test_copies_and_hours_agree_with_the_report(spark, sf01):
    report = {r["site"]: r for r in P.run_site_audience_report(spark, sf01).collect()}
    copies = P.run_source_line_copies(spark, sf01).collect()
    for site in ("com", "tv"):
        mine = [r for r in copies if r["site"] == site]
        assert sum(r["rows"] for r in mine) == report[site]["raw_lines"]
        assert sum(r["visits"] for r in mine) == report[site]["visits"]
        assert all(r["rows"] == r["distinct_lines"] + r["copies"] for r in mine)
        assert all(r["distinct_visits"] <= r["visits"] for r in mine)
    hours = P.run_hourly_site_visits(spark, sf01).collect()
    for site in ("com", "tv"):
        assert sum(r["visits"] for r in hours if r["site"] == site) == report[site]["visits"]


def test_deduplicated_report_ignores_repeated_rows(spark, sf001):
    lines = read_table(spark, sf001, "access_lines")
    sources = read_table(spark, sf001, "log_sources")
    once = spark_rows(A.site_audience_report(A.line_user_summary_once(lines), sources))
    twice = spark_rows(A.site_audience_report(A.line_user_summary_once(lines.unionByName(lines)), sources))
    assert once == twice


def test_each_user_is_new_once_per_site(spark, sf01):
    daily = P.run_daily_site_audience(spark, sf01).collect()
    visits = V.parse_visits(read_table(spark, sf01, "access_lines"))
    timed = visits.where(event_time_utc("ts_raw").isNotNull()).groupBy("site").agg(
        F.count_distinct("user_id").alias("n")
    )
    for r in timed.collect():
        assert sum(d["new_users"] for d in daily if d["site"] == r["site"]) == r["n"]
    total = {r["site"]: r["visits"] for r in P.run_site_audience_report(spark, sf01).collect() if r["site"]}
    for site, n in total.items():
        assert sum(d["visits"] for d in daily if d["site"] == site) == n


def test_quarantine_job_tables_account_for_every_row(spark, odd, scratch):
    lines = read_table(spark, odd, "access_lines")
    rejected = P.quarantine_job(lines, f"{scratch}/q")
    visits = P.stored_visits(spark, f"{scratch}/q")
    report = {(r["site"], r["server"]): r for r in spark.read.parquet(f"{scratch}/q/source_report").collect()}
    counts = {(r["site"], r["server"]): r for r in A.line_counts(lines).collect()}
    assert set(report) == set(counts)
    for key, r in report.items():
        assert r["rows_read"] == r["accepted"] + r["rejected"] == counts[key]["raw_lines"]
        assert r["accepted"] == counts[key]["visits"]
    assert visits.count() + rejected.count() == lines.count()
    assert sorted(visits.select("site").distinct().toPandas()["site"]) == sorted({k[0] for k, r in counts.items() if r["visits"]})

"""Readers and incremental jobs over small files written by the tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from weblex.plans.audience import site_audience_report_from_folders
from weblex.plans.incremental import (
    ingest_landed_logs,
    merge_daily_user_visits,
    read_ingested_quarantine,
    read_ingested_visits,
    read_totals,
)
from weblex.session import store_table
from weblex.sources.csv import read_labeled_csv, write_labeled_csv
from weblex.sources.logs import read_log_folders, read_log_stream
from weblex.sources.tables import LOG_SOURCES_SCHEMA, POSTS_SCHEMA
from weblex.streaming.jobs import keep_site_user_visits, read_site_user_visits

# Made-up export rows for the test: quotes, commas, line breaks, tabs, spaces, U+FFFD, a
# 64-bit id and nulls.
POSTS = [
    (9_223_372_036_854_775_807, "love", "ana", 'She said "hi", then left'),
    (2, "worry", None, "line one\nline two\r\nline three"),
    (3, None, "bo", "\ttabbed  and  spaced "),
    (4, "empty", "cy", "ba�d bytes, 日本語"),
    (5, "fun", "dee", None),
]

# Made-up log lines for the test.
LINE_A = "2026-03-04T09:15:02+08:00[1][10.0.0.1][ana][/a]"
LINE_B = "2026-03-04T09:16:02+08:00[2][10.0.0.2][bo][/b]"
LINE_BAD = "2026-03-04T09:17:02-05:00[3][10.0.0.3][cy][/c]"

SOURCES = [
    (1, "com", "server1", "access/com/server1.log", "+08:00"),
    (2, "com", "server2", "access/com/server2.log", "+08:00"),
    (3, "tv", "server1", "access/tv/server1.log", "+08:00"),
]


def _write(path: str, lines: list[str], stamp: int = 1_700_000_000) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_csv_round_trip_keeps_every_value(spark, scratch):
    posts = spark.createDataFrame(POSTS, POSTS_SCHEMA)
    write_labeled_csv(posts.repartition(2), f"{scratch}/export")
    back = read_labeled_csv(spark, f"{scratch}/export")
    assert sorted(back.collect(), key=lambda r: r["tweet_id"]) == sorted(posts.collect(), key=lambda r: r["tweet_id"])


def test_csv_written_by_hand(spark, scratch):
    path = f"{scratch}/posts.csv"
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write('tweet_id,sentiment,author,content\n'
                     '1,love,ana,"a ""quoted"", multi\nline text"\n'
                     '2,,bo, leading space\n')
    rows = read_labeled_csv(spark, path).orderBy("tweet_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "love", "ana", 'a "quoted", multi\nline text'),
        (2, None, "bo", " leading space"),
    ]


def test_log_folders_are_tagged_by_source(spark, scratch):
    root = f"{scratch}/raw"
    _write(f"{root}/access/com/server1.log/part-0.txt", [LINE_A, "", LINE_A])
    _write(f"{root}/access/com/server2.log/part-0.txt", [LINE_B])
    os.makedirs(f"{root}/access/tv/server1.log")  # a retired server: empty folder
    sources = spark.createDataFrame(SOURCES, LOG_SOURCES_SCHEMA)
    rows = sorted(map(tuple, read_log_folders(spark, sources, root).collect()))
    assert rows == [("com", "server1", ""), ("com", "server1", LINE_A), ("com", "server1", LINE_A),
                    ("com", "server2", LINE_B)]


def test_landed_logs_are_processed_once_across_runs(spark, scratch):
    root, out = f"{scratch}/raw", f"{scratch}/out"
    for _, _, _, path, _ in SOURCES:
        os.makedirs(f"{root}/{path}")
    sources = spark.createDataFrame(SOURCES, LOG_SOURCES_SCHEMA)
    _write(f"{root}/access/com/server1.log/day1.txt", [LINE_A, LINE_BAD], 1_700_000_001)
    ingest_landed_logs(spark, sources, root, out)
    ingest_landed_logs(spark, sources, root, out)  # nothing new: nothing added
    _write(f"{root}/access/tv/server1.log/day2.txt", [LINE_B, LINE_A], 1_700_000_002)
    ingest_landed_logs(spark, sources, root, out)
    visits = sorted((r["site"], r["user_id"]) for r in read_ingested_visits(spark, out).collect())
    assert visits == [("com", "ana"), ("tv", "ana"), ("tv", "bo")]
    rejected = [(r["site"], r["reason"]) for r in read_ingested_quarantine(spark, out).collect()]
    assert rejected == [("com", "invalid")]


def test_daily_merge_is_rerunnable(spark, scratch):
    store = f"{scratch}/totals"
    day1 = spark.createDataFrame([(1, "com", "server1", None, LINE_A), (2, "com", "server1", None, LINE_A)],
                                 "line_id long, site string, server string, received_at timestamp_ntz, line string")
    day2 = day1.withColumn("line", F.lit(LINE_B))
    assert merge_daily_user_visits(spark, store, "2026-03-04", day1)
    assert not merge_daily_user_visits(spark, store, "2026-03-04", day1)
    assert merge_daily_user_visits(spark, store, "2026-03-05", day2)
    assert not merge_daily_user_visits(spark, store, "2026-03-05", day2)
    assert sorted(map(tuple, read_totals(spark, store).collect())) == [("ana", 2), ("bo", 2)]


def test_report_from_raw_folders(spark, scratch):
    root = f"{scratch}/raw"
    _write(f"{root}/access/com/server1.log/part-0.txt", [LINE_A, "", LINE_A, LINE_BAD])
    _write(f"{root}/access/com/server2.log/part-0.txt", [LINE_B])
    os.makedirs(f"{root}/access/tv/server1.log")
    sources = spark.createDataFrame(SOURCES, LOG_SOURCES_SCHEMA)
    report = site_audience_report_from_folders(spark, sources, root, f"{scratch}/out")
    rows = {r["site"]: tuple(r)[1:] for r in report.collect()}
    assert rows == {"com": (5, 3, 3, 2), "tv": (0, 0, 0, 0), None: (5, 3, 3, 2)}


def test_site_counts_stream_from_landed_folders(spark, scratch):
    root, out = f"{scratch}/raw", f"{scratch}/out"
    for _, _, _, path, _ in SOURCES:
        os.makedirs(f"{root}/{path}")
    sources = spark.createDataFrame(SOURCES, LOG_SOURCES_SCHEMA)
    _write(f"{root}/access/com/server1.log/day1.txt", [LINE_A, LINE_A, LINE_BAD], 1_700_000_001)
    keep_site_user_visits(read_log_stream(spark, sources, root), out)
    _write(f"{root}/access/tv/server1.log/day2.txt", [LINE_A, LINE_B], 1_700_000_002)
    keep_site_user_visits(read_log_stream(spark, sources, root), out)
    got = sorted(map(tuple, read_site_user_visits(spark, out).collect()))
    assert got == [("com", "ana", 2), ("tv", "ana", 1), ("tv", "bo", 1)]


def test_landed_files_survive_age_order_and_missing_folders(spark, scratch):
    """One checkpoint reads old files, a reordered list, a new source and one without a folder."""
    schema = "source_id int, site string, server string, path string"
    rows = [(1, "007", "s1", "a/one"), (2, "tv", "s1", "b/two"), (3, "m", "s1", "gone")]

    def land(path: str, name: str, days_old: int) -> None:
        os.makedirs(f"{scratch}/raw/{path}", exist_ok=True)
        file = f"{scratch}/raw/{path}/{name}"
        with open(file, "w") as out:
            out.write(f"{name}\n")
        past = time.time() - days_old * 86400
        os.utime(file, (past, past))

    def run(listed: list) -> None:
        lines = read_log_stream(spark, spark.createDataFrame(listed, schema), f"{scratch}/raw")
        query = (
            lines.writeStream.format("parquet")
            .option("checkpointLocation", f"{scratch}/state")
            .trigger(availableNow=True)
            .start(f"{scratch}/out")
        )
        query.awaitTermination()

    land("a/one", "new.txt", 0)
    run(rows[:1])
    land("a/one", "old.txt", 30)
    land("b/two", "late.txt", 9)
    run(rows[::-1])
    found = spark.read.parquet(f"{scratch}/out").collect()
    expected = [("007", "s1", "new.txt"), ("007", "s1", "old.txt"), ("tv", "s1", "late.txt")]
    assert sorted((r.site, r.server, r.line) for r in found) == expected
    listed = spark.createDataFrame(rows, schema)
    assert read_log_folders(spark, listed, f"{scratch}/raw").count() == 3
    assert read_log_folders(spark, listed, f"{scratch}/nothing").count() == 0


def test_stored_tables_keep_types_and_emptiness(spark, scratch):
    rows = spark.createDataFrame([("007", 1)], "site string, n int")
    assert store_table(rows, f"{scratch}/some", ["site"]).collect() == rows.collect()
    assert store_table(rows.limit(0), f"{scratch}/none", ["site"]).count() == 0


def test_partitioned_table_keeps_empty_texts(spark, scratch):
    rows = [("", 1), (None, 2), ("tv", 3)]
    stored = store_table(spark.createDataFrame(rows, "site string, n int"), f"{scratch}/table", ["site"])
    assert sorted(map(tuple, stored.collect()), key=lambda row: row[1]) == rows

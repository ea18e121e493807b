"""Streaming counts equal the batch counts across micro-batches and after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from weblex.session import store_table
from weblex.streaming import feed as S
from weblex.streaming import jobs
from weblex.streaming.sinks import append_batch, read_batches, read_latest_batch

# Made-up feed lines for the test: visits, a repeated line, an empty user and rejects.
LINES = [
    "2026-03-04T09:15:02+08:00[1][10.0.0.1][ana][/a]",
    "2026-03-04T09:15:03+08:00[2][10.0.0.2][Ana][/b]",
    "2026-03-04T09:15:03+08:00[2][10.0.0.2][Ana][/b]",
    "2026-03-04T09:15:04+08:00[3][10.0.0.3][][/c]",
    "2026-03-04T09:15:05-05:00[4][10.0.0.4][ana][/d]",
    "",
    "2026-03-04T09:15:06+08:00[5][10.0.0.5][bo]",
    "2026-03-04T09:15:07+00:00[6][10.0.0.6][ana][/e]",
]


def _land(folder: str, start: int, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, line in enumerate(lines, start=start):
        path = os.path.join(folder, f"{i:04d}.txt")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(line + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _expected(spark) -> list[tuple]:
    batch = spark.createDataFrame([(line,) for line in LINES], "value string")
    return sorted(map(tuple, S.user_visit_counts(batch).collect()))


def test_user_counts_survive_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(landing, 0, LINES[:4])
    jobs.keep_user_visit_counts(S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="1"), out)
    _land(landing, 4, LINES[4:])
    jobs.keep_user_visit_counts(S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="1"), out)
    got = sorted(map(tuple, jobs.read_user_visit_counts(spark, out).collect()))
    assert got == _expected(spark) == [("", 1), ("Ana", 2), ("ana", 2)]
    snapshots = spark.read.parquet(f"{out}/user_visits").select("batch_id").distinct().count()
    assert snapshots == len(LINES)


def test_line_quality_totals(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(landing, 0, LINES)
    feed = S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="3")
    jobs.keep_line_quality(feed, out)
    (row,) = jobs.read_line_quality(spark, out).collect()
    assert (row["lines"], row["valid_lines"], row["visits"], row["users"]) == (8, 6, 5, 3)


def test_write_complete_to_memory(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, 0, LINES)
    counts = S.user_visit_counts(S.stream_lines(spark, "text", path=landing))
    query = write_complete_once(counts, f"{scratch}/ckpt")
    try:
        got = sorted(map(tuple, spark.table("user_visit_counts_test").collect()))
    finally:
        query.stop()
    assert got == _expected(spark)


def write_complete_once(counts, checkpoint_dir):
    query = S.write_complete(counts, "memory", checkpoint_dir, queryName="user_visit_counts_test")
    query.processAllAvailable()
    return query


def test_dedup_counts_each_position_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [(i, LINES[i]) for i in range(len(LINES))] + [(1, LINES[1]), (2, LINES[2])]
    df = spark.createDataFrame(rows, "seq long, value string").withColumn(
        "arrived_at", F.lit(None).cast("timestamp_ntz")
    )
    df.repartition(3).write.parquet(landing)
    schema = "seq long, arrived_at timestamp_ntz, value string"
    jobs.keep_dedup_user_visit_counts(S.read_feed_stream(spark, landing, schema), out)
    got = sorted(map(tuple, jobs.read_dedup_user_visit_counts(spark, out).collect()))
    assert got == _expected(spark)


def test_rerun_batches_are_counted_once(spark, scratch):
    table = f"{scratch}/table"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    second = spark.createDataFrame([("a", 5)], "k string, v long")
    append_batch(first, table, 0)
    append_batch(first, table, 0)  # the same batch run again after a failure
    append_batch(second, table, 1)
    append_batch(second, table, 1)
    rows = sorted(map(tuple, read_batches(spark, table, "k string, v long").collect()))
    assert rows == [("a", 1), ("a", 5), ("b", 2)]
    assert sorted(map(tuple, read_latest_batch(spark, table).collect())) == [("a", 5)]
    assert read_batches(spark, f"{scratch}/missing", "k string, v long").count() == 0


def test_stored_tables_never_replace_data(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    store_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        store_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_processing_time_trigger_keeps_running(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(landing, 0, LINES[:4])
    query = jobs.keep_user_visit_counts(
        S.stream_lines(spark, "text", path=landing), out, trigger={"processingTime": "1 second"}
    )
    try:
        assert query.isActive
        query.processAllAvailable()
        _land(landing, 4, LINES[4:])
        query.processAllAvailable()
        got = sorted(map(tuple, jobs.read_user_visit_counts(spark, out).collect()))
    finally:
        query.stop()
    assert got == _expected(spark)


def test_line_quality_estimate_has_exact_totals(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(landing, 0, LINES[:3])
    jobs.keep_line_quality_estimate(S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="1"), out)
    _land(landing, 3, LINES[3:])
    jobs.keep_line_quality_estimate(S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="2"), out)
    (row,) = jobs.read_line_quality_estimate(spark, out).collect()
    assert (row["lines"], row["valid_lines"], row["visits"]) == (8, 6, 5)
    assert row["users_estimate"] == pytest.approx(3, abs=0.05)


def test_late_first_delivery_counts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    start = dt.datetime(2026, 3, 4)
    rows = [(i, start + dt.timedelta(hours=i), LINES[0]) for i in range(60)]
    schema = "seq long, arrived_at timestamp_ntz, value string"
    # The first position is delivered last, and once more; its file is old as well.
    for i, chunk in enumerate([rows[1:], [rows[0], rows[0], rows[7]]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{landing}/part={i}")
        for name in os.listdir(f"{landing}/part={i}") if i else []:
            os.utime(f"{landing}/part={i}/{name}", (1_600_000_000, 1_600_000_000))
        jobs.keep_dedup_user_visit_counts(S.read_feed_stream(spark, f"{landing}/*", schema), out)
    assert [row["visits"] for row in jobs.read_dedup_user_visit_counts(spark, out).collect()] == [60]


def test_feed_without_visits_reads_as_empty(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(landing, 0, [LINES[4], LINES[5], LINES[6]])  # an invalid, a blank and an unparsed line
    jobs.keep_user_visit_counts(S.stream_lines(spark, "text", path=landing), out)
    assert jobs.read_user_visit_counts(spark, out).count() == 0


def test_hourly_visits_keep_late_and_unreal_times(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up lines: two hours, then a line for the first hour arriving after a restart, and
    # a month-13 time that only the shape check accepts.
    _land(landing, 0, ["2026-03-04T09:15:02+08:00[1][10.0.0.1][ana][/a]",
                       "2026-03-04T10:15:02+08:00[1][10.0.0.1][bo][/a]"])
    jobs.keep_hourly_visits(S.stream_lines(spark, "text", path=landing), out)
    _land(landing, 2, ["2026-03-04T09:59:59+08:00[1][10.0.0.1][cy][/a]",
                       "2026-13-04T09:15:02+08:00[1][10.0.0.1][dee][/a]"])
    jobs.keep_hourly_visits(S.stream_lines(spark, "text", path=landing), out)
    got = sorted(map(tuple, jobs.read_hourly_visits(spark, out).collect()), key=str)
    assert got == sorted([(dt.datetime(2026, 3, 4, 1), 2), (dt.datetime(2026, 3, 4, 2), 1), (None, 1)], key=str)


def test_partly_written_attempts_are_not_read(spark, scratch):
    table, schema = f"{scratch}/table", "k string, v long"
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema)
    append_batch(rows, table, 0)
    # Attempts cut short, made up for the test: one of the same batch, one of a newer batch.
    for folder in (f"{table}/batch_id=0/attempt=0000", f"{table}/batch_id=1/attempt=0000"):
        rows.limit(1).write.parquet(folder)
        os.remove(f"{folder}/_SUCCESS")
    expected = [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(map(tuple, read_batches(spark, table, schema).collect())) == expected
    assert sorted(map(tuple, read_latest_batch(spark, table).collect())) == expected
    append_batch(rows.limit(0), table, 2)
    assert read_latest_batch(spark, table).count() == 0


def test_word_counts_survive_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up text: punctuation and no-break spaces belong to words, tabs and line ends do not.
    texts = ["So so, so", "", "  a\tb\r", "a\u00a0b so", "\u00e9 e\u0301"]
    for start, part in ((0, texts[:3]), (3, texts[3:])):
        _land(landing, start, part)
        jobs.keep_word_counts(S.stream_lines(spark, "text", path=landing, maxFilesPerTrigger="1"), out)
    assert dict(map(tuple, jobs.read_word_counts(spark, out).collect())) == {
        "So": 1, "so,": 1, "so": 2, "a": 1, "b": 1, "a\u00a0b": 1, "\u00e9": 1, "e\u0301": 1,
    }

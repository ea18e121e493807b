"""Hourly site visits from a feed: equal to the batch count, with state for open hours only."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from weblex.sources.logs import MAX_FILE_AGE
from weblex.streaming.hours import keep_hourly_site_visits, read_hourly_site_visits

SCHEMA = "seq long, site string, server string, arrived_at timestamp_ntz, value string"


def _line(day, hour, minute=0, offset="+00:00"):
    return f"2026-03-{day:02d}T{hour:02d}:{minute:02d}:00{offset}[1][10.0.0.1][ana][/a]"


# Made-up feed: (site, arrival day and hour, line), in order of arrival.
ROUNDS = [
    [("com", 4, 1, _line(4, 1)), ("com", 4, 1, _line(4, 1, 59)), ("tv", 4, 1, _line(4, 1)), ("com", 4, 1, "noise")],
    [("com", 4, 2, _line(4, 2)), ("com", 4, 2, _line(13, 2).replace("03-13", "13-13"))],
    # Dated years ahead: counts in its own hour and closes no other.
    [("com", 4, 3, _line(4, 3).replace("2026", "2096")), ("com", 4, 3, _line(4, 2, 30))],
    [("com", 4, 12, _line(4, 12)), ("tv", 4, 12, _line(4, 20, 0, "+08:00"))],
    # Hours late, after their hour was closed, once known and once new.
    [("com", 5, 1, _line(4, 1, 5)), ("com", 5, 1, _line(4, 1, 6)), ("m", 5, 1, _line(4, 1))],
    [("com", 5, 2, _line(4, 1, 7)), ("com", 5, 2, _line(5, 2))],
]


def _land(spark, rows, folder, number):
    data = spark.createDataFrame([(0, site, "s", f"2026-03-{d:02d} {h:02d}:00:00", line) for site, d, h, line in rows],
                                 "seq long, site string, server string, arrived_at string, value string")
    data = data.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    data.coalesce(1).write.parquet(f"{folder}/round={number}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option(
        "maxFileAge", MAX_FILE_AGE).parquet(f"{folder}/*")


def test_late_visits_count_in_their_closed_hour(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    state_rows = []
    for number, rows in enumerate(ROUNDS):
        _land(spark, rows, landing, number)
        # Every round restarts the query from its checkpoint.
        query = keep_hourly_site_visits(_stream(spark, landing), out)
        state_rows.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = {(r.site, r.hour and r.hour.strftime("%Y-%m-%d %H")): r.visits
             for r in read_hourly_site_visits(spark, out).collect()}
    assert found == {
        ("com", "2026-03-04 01"): 5, ("tv", "2026-03-04 01"): 1, ("m", "2026-03-04 01"): 1,
        ("com", "2026-03-04 02"): 2, ("com", None): 1, ("com", "2096-03-04 03"): 1,
        ("com", "2026-03-04 12"): 1, ("tv", "2026-03-04 12"): 1, ("com", "2026-03-05 02"): 1,
    }
    # Open at the end: the newest hour, the one far ahead, and visits without a time.
    assert state_rows[-1] == 3 and max(state_rows) > 3


def test_same_result_in_one_batch_and_merged_often(spark, scratch, monkeypatch):
    monkeypatch.setattr("weblex.streaming.sinks.append_change.__defaults__", (2,))
    counts = []
    for name, batches in (("one", [sum(ROUNDS, [])]), ("many", ROUNDS)):
        for number, rows in enumerate(batches):
            _land(spark, rows, f"{scratch}/{name}", number)
        keep_hourly_site_visits(_stream(spark, f"{scratch}/{name}"), f"{scratch}/{name}-out")
        counts.append(Counter(map(tuple, read_hourly_site_visits(spark, f"{scratch}/{name}-out").collect())))
    assert counts[0] == counts[1] and sum(row[2] for row in counts[0]) == 14

"""Runs of arrived feed positions: equal to plain counting in any order, over restarts and blocks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from weblex.sources.logs import MAX_FILE_AGE
from weblex.streaming.gaps import keep_feed_runs, merge_runs, position_runs, read_feed_runs


def plain_runs(positions):
    """``(first, last, lines)`` of every longest run, one position at a time."""
    counts, runs = Counter(positions), []
    for position in sorted(counts):
        if runs and runs[-1][1] == position - 1:
            runs[-1][1:] = [position, runs[-1][2] + counts[position]]
        else:
            runs.append([position, position, counts[position]])
    return [tuple(run) for run in runs]


@pytest.mark.parametrize("block_bits", [1, 3, 20])
def test_merged_parts_equal_plain_counting(spark, block_bits):
    pick = random.Random(5)
    positions = [pick.randrange(-60, 200) for _ in range(300)] + [7] * 50 + list(range(300, 340))
    pick.shuffle(positions)
    parts = [
        position_runs(spark.createDataFrame([(p,) for p in positions[i::3]], "seq long"), block_bits=block_bits)
        for i in range(3)
    ]
    merged = merge_runs(merge_runs(parts[0].union(parts[1]), block_bits).union(parts[2]), block_bits)
    assert sorted(map(tuple, merged.collect())) == plain_runs(positions)


def test_late_and_repeated_positions_over_restarts(spark, scratch):
    for number, positions in enumerate([[5, 7], [6, 6], [9]]):
        rows = spark.createDataFrame([(p, "any text") for p in positions], "seq long, value string")
        rows.coalesce(1).write.parquet(f"{scratch}/landing/round={number}")
        feed = spark.readStream.schema(rows.schema).option("maxFileAge", MAX_FILE_AGE).parquet(f"{scratch}/landing/*")
        keep_feed_runs(feed, f"{scratch}/out")
        if number == 0:
            assert read_feed_runs(spark, f"{scratch}/out").count() == 2
    assert sorted(map(tuple, read_feed_runs(spark, f"{scratch}/out").collect())) == [(5, 7, 1), (9, 9, 0)]


def test_no_feed_rows_give_no_runs(spark):
    assert position_runs(spark.createDataFrame([], "seq long")).count() == 0

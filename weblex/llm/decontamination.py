"""Benchmark passages in training documents, found even when their parts were reordered.

Running Karp-Rabin hashes of five words are the seeds: documents and benchmark items join on
them. Greedy string tiling then marks the longest match of each document with an item, again
and again, without using a word twice. An item is leaked when the tiles cover enough of it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.words import gram_hashes, word_ids

LEAST_MATCH = 5
LEAST_COVERAGE = 0.5
# A fixed-size filter of seed hashes goes to every task, whatever the benchmark's size. It only
# saves work: what passes is joined exactly.
FILTER_BITS = 1 << 24

_WORD = re.compile(r"[^\W_]+")
SEEDS = "array<struct<position: int, seed: bigint>>"


def seed_hashes(text: str | None) -> np.ndarray:
    """Hash of every ``LEAST_MATCH`` consecutive lower-cased words of letters and digits."""
    return gram_hashes(word_ids(_WORD.findall((text or "").lower())), LEAST_MATCH).view(np.int64)


def greedy_tiles(pairs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Tiles (document position, item position, length) from matching seed positions.

    The longest match of unmarked words comes first, of equal ones the earliest.
    """
    runs: list[list[int]] = []
    for shift, at in sorted({(i - j, j) for i, j in pairs}):
        if runs and runs[-1][0] == shift and runs[-1][1] + runs[-1][2] == at:
            runs[-1][2] += 1
        else:
            runs.append([shift, at, 1])
    heap = [(-(n + LEAST_MATCH - 1), at + shift, at) for shift, at, n in runs]
    heapq.heapify(heap)
    tiles, used_here, used_there = [], set(), set()
    while heap:
        size, here, there = heapq.heappop(heap)
        free = [
            k for k in range(-size) if here + k not in used_here and there + k not in used_there
        ]
        if len(free) == -size:
            tiles.append((here, there, -size))
            used_here.update(range(here, here - size))
            used_there.update(range(there, there - size))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else ():
            if len(part) >= LEAST_MATCH:
                heapq.heappush(heap, (-len(part), here + int(part[0]), there + int(part[0])))
    return tiles


def _covered(matches: pd.Series) -> pd.Series:
    return matches.map(
        lambda found: sum(
            n for _, _, n in greedy_tiles([(x["position"], x["item_position"]) for x in found])
        )
    )


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``item_words``, ``item_position`` and ``seed`` of every seed of the items."""

    @F.pandas_udf(f"struct<words: int, seeds: {SEEDS}>")
    def seeds(texts: pd.Series) -> pd.DataFrame:
        found = [seed_hashes(text) for text in texts]
        return pd.DataFrame(
            {
                "words": [len(x) + LEAST_MATCH - 1 for x in found],
                "seeds": [list(enumerate(x.tolist())) for x in found],
            }
        )

    found = benchmark.select("item_id", seeds("text").alias("found"))
    return found.select("item_id", "found.words", F.inline("found.seeds")).toDF(
        "item_id", "item_words", "item_position", "seed"
    )


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bits of all seeds, gathered as at most ``FILTER_BITS / 64`` words."""
    place = F.pmod("seed", F.lit(FILTER_BITS))
    words = (
        seeds.select((place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .toPandas()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: one row for each document and leaked item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, ``covered_words`` and
    ``coverage``, the covered share of the item, at least ``LEAST_COVERAGE``.

    Null texts and those of fewer than ``LEAST_MATCH`` words match nothing. Repeated rows of
    either table count once. Other columns are left out.
    """
    seeds = benchmark_seeds(benchmark).distinct()
    bits = documents.sparkSession.sparkContext.broadcast(np.packbits(_seed_filter(seeds)))

    @F.pandas_udf(SEEDS)
    def likely(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = np.unpackbits(bits.value).view(bool)
        for texts in batches:
            found = []
            for text in texts:
                hashes = seed_hashes(text)
                places = np.flatnonzero(known[hashes & (FILTER_BITS - 1)])
                found.append(list(zip(places.tolist(), hashes[places].tolist())))
            yield pd.Series(found, dtype=object)

    # Spark copies a deterministic function into every filter on its result and runs it again there.
    likely = likely.asNondeterministic()
    hits = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), likely("text").alias("seeds")
    ).select("doc_id", "text_hash", F.inline("seeds"))
    matches = (
        hits.join(seeds, "seed")
        .groupBy("doc_id", "text_hash", "item_id", "item_words")
        .agg(F.collect_set(F.struct("position", "item_position")).alias("matches"))
    )
    covered = F.pandas_udf(_covered, "int").asNondeterministic()("matches")
    return (
        matches.withColumn("covered_words", covered)
        .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
        .where(F.col("coverage") >= LEAST_COVERAGE)
        .drop("matches")
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that hold a benchmark item; other rows and columns stay."""
    leaks = find_leaks(documents, benchmark).select(F.struct("doc_id", "text_hash").alias("leak"))
    # The left side goes under one name, so that no column of the documents is taken for the other.
    own = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("leak.doc_id")) & (
        F.xxhash64("document.text") == F.col("leak.text_hash")
    )
    return own.join(leaks, same, "left_anti").select("document.*")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it covers."""
    leaks = find_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
    return leaks.drop("text_hash")

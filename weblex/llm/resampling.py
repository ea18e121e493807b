"""Importance resampling: draw the documents whose word runs look most like a target's.

Texts are reduced to counts of hashed runs of words. A bucket gains weight where it is more
frequent in the target than in the corpus. Gumbel noise, fixed by seed and document, turns the
mean weight into a score whose highest values are a weighted sample without replacement.

Each text is scanned once: separators become single spaces, and one regular expression with
overlapping matches gives all runs. Their buckets are stored, so that weights need no second scan.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import methodcaller

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblex.llm.words import ASCII_LOWER
from weblex.session import collect_bounded, new_run_dir, store_table

LONGEST_RUN = 2
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Scores are whole thousandths of sums of logarithms, so there are few different ones however
# many documents there are.
MAX_SCORES = 1_000_000

# ASCII without digits and letters separates words.
_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def run_pattern(length: int) -> regex.Pattern:
    """Matches a space and the run of ``length`` words after it. The groups are this run and all
    shorter ones that start at the same word."""
    runs = "([^ ]++)"
    for _ in range(length - 1):
        runs = f"({runs} [^ ]++)"
    return regex.compile(f" {runs}(?= )".encode())


def bucket_type(buckets: int) -> np.dtype:
    """The smallest integers that can number all buckets; they are stored for every run."""
    return np.min_scalar_type(buckets - 1)


class RunScanner:
    """Hashes all runs of up to ``longest`` words of a text into ``buckets`` buckets."""

    def __init__(self, longest: int = LONGEST_RUN, buckets: int = BUCKETS):
        self.patterns = [(length, run_pattern(length)) for length in range(longest, 0, -1)]
        self.buckets = buckets
        self.type = bucket_type(buckets)

    @staticmethod
    def words(text: str | None) -> bytes:
        """The words of a text, A-Z lower-cased, with one space before each and one at the end."""
        words = _SEPARATORS.sub(b" ", (text or "").encode("utf-8").translate(ASCII_LOWER)).strip(b" ")
        return b" " + words + b" " if words else b" "

    def runs(self, words: bytes) -> Iterator[bytes]:
        """Every run of words, repeats included."""
        found = []
        for length, pattern in self.patterns:
            matches = pattern.finditer(words, overlapped=True)
            found.append(chain.from_iterable(map(methodcaller("groups"), matches)))
            # The last words start no run of this length, only shorter ones.
            words = b" ".join([b"", *words[:-1].rsplit(b" ", length - 1)[1:], b""])
        return chain.from_iterable(found)

    def scan(self, text: str | None) -> tuple[int, int, bytes]:
        """Number of words, number of runs, and the bucket of every run."""
        words = self.words(text)
        hashes = np.fromiter(map(zlib.crc32, self.runs(words)), np.uint32)
        runs = (hashes % np.uint32(self.buckets)).astype(self.type)
        return words.count(b" ") - 1, len(runs), runs.tobytes()


def hashed_runs(texts: DataFrame, keep: tuple[str, ...], longest: int, buckets: int) -> DataFrame:
    """The columns in ``keep``, ``n_words``, ``n_features`` and ``runs``, the buckets of all word
    runs of a text."""

    @F.pandas_udf("n_words bigint, n_features bigint, runs binary")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = RunScanner(longest, buckets)
        for batch in batches:
            yield pd.DataFrame(map(scanner.scan, batch), columns=["n_words", "n_features", "runs"])

    return texts.select(*keep, scan("text").alias("found")).select(*keep, "found.*")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; every task adds up its own before the shuffle."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for frame in frames:
            runs = np.frombuffer(b"".join(frame["runs"]), bucket_type(buckets))
            totals += np.bincount(runs, minlength=buckets)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "n": totals[held]})

    partial = hashed.select("runs").mapInPandas(count, "bucket bigint, n bigint")
    merged = partial.groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in collect_bounded(merged, max_rows=buckets, what="buckets"):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent a bucket is in the target."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def mean_gain(runs, gains: np.ndarray):
    """A column of mean gains over ``runs``, rounded down; 0 without runs."""

    @F.pandas_udf("bigint")
    def mean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [np.frombuffer(blob, bucket_type(len(gains))) for blob in batch]
            yield pd.Series([int(gains[r].sum()) // len(r) if len(r) else 0 for r in found], dtype="int64")

    return mean(runs)


def gumbel_noise(doc_id: str, seed: int):
    """Thousandths of standard Gumbel noise, the same for the same seed and id."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col(doc_id).cast("string"))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / F.lit(4294967296.0)))).cast("bigint")


def rank_highest(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` of eligible rows with the highest ``score``, ties by
    ``doc_id``; null for all others.

    Rows are ranked among those of the same score and shifted by the number of higher ones, so
    no task sorts more than the rows of some scores. ``scored`` is a stored table.
    """
    counts = collect_bounded(
        scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n")), MAX_SCORES, "scores"
    )
    quota = percent * sum(row.n for row in counts) // 100
    higher, offsets = 0, []
    for row in sorted(counts, key=lambda row: -row.score):
        if higher >= quota:
            break
        offsets.append((row.score, higher))
        higher += row.n
    least = offsets[-1][0] if offsets else None
    in_reach = F.coalesce(eligible & (F.col("score") >= F.lit(least)), F.lit(False))
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    offsets = scored.sparkSession.createDataFrame(offsets, "score bigint, higher bigint")
    ranked = (
        scored.where(in_reach)
        .withColumn("place", F.row_number().over(order))
        .join(F.broadcast(offsets), "score")
        .withColumn("rank", F.col("higher") + F.col("place"))
        .withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
        .select(*scored.columns, "rank")
    )
    return ranked.unionByName(scored.where(~in_reach).withColumn("rank", F.lit(None).cast("bigint")))


def resample(
    documents: DataFrame,
    target: DataFrame,
    out_dir: str,
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words by importance.

    Returns every row of ``documents`` (``doc_id``, ``text``) as ``doc_id``, ``n_features`` (its
    runs of up to ``longest`` words), ``weight``, ``score`` and ``rank``, which is null for those
    not drawn. Both tables' texts may be null or empty and then have no words. Repeated rows get
    the same score and ranks of their own. Other columns are left out. An empty target gives all
    buckets a chance by their rarity in the corpus alone.
    """
    hashed = store_table(hashed_runs(documents, ("doc_id",), longest, buckets), f"{out_dir}/runs")
    gains = bucket_gains(
        bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target, (), longest, buckets), buckets)
    )
    weighted = hashed.select(
        "doc_id",
        "n_words",
        "n_features",
        mean_gain(F.col("runs"), gains).alias("weight"),
    )
    scored = weighted.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    scored = store_table(scored, f"{out_dir}/scores")
    ranked = rank_highest(scored, F.col("n_words") >= least_words, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def run_benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resample(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        new_run_dir(spark, "benchmark-like-sample"),
    )

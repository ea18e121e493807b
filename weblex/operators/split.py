"""Seeded shuffle order, an exact ordered train/test split and dense indexes, without a
single-partition global sort.

Rows are ordered by an MD5 key. Because MD5 spreads keys evenly, the first hex digits of the
key cut the rows into buckets of near-equal size whatever the skew of the data. Per-bucket
counts (one small aggregate) give every bucket its offset in the global order, so ranks can
be computed bucket by bucket in parallel.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.session import checked_broadcast, collect_bounded, shared_dir, store_table

DEFAULT_SEED = 42
# Target number of rows per hash bucket: what one task ranks in one sorted window.
ROWS_PER_BUCKET = 1_000_000


def shuffle_key(*columns: str, seed: int = DEFAULT_SEED) -> Column:
    """Lowercase hex MD5 of the text ``'<seed>:<doc_id>:<pos>'``, or of the seed and ``columns``."""
    columns = columns or ("doc_id", "pos")
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns]))


def bucket_digits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of the key prefix, so that buckets hold about ``rows_per_bucket`` rows."""
    if n_rows <= rows_per_bucket:
        return 1
    return min(8, max(1, math.ceil(math.log(n_rows / rows_per_bucket, 16))))


# Hex digits added per refinement level of the split: at most 16**4 buckets are counted
# (and collected) at a time.
SPLIT_LEVEL_DIGITS = 4


def _bucket_counts(scope: DataFrame, digits: int) -> list[tuple[str, int]]:
    """Rows per ``digits``-long key prefix, in key order (at most 16**4 entries)."""
    rows = collect_bounded(
        scope.groupBy(F.substring("shuffle_key", 1, digits).alias("bucket")).agg(F.count(F.lit(1)).alias("n")),
        max_rows=16**SPLIT_LEVEL_DIGITS,
        what="bucket counts",
    )
    return sorted((r["bucket"], int(r["n"])) for r in rows)


def _locate(counts: list[tuple[str, int]], cut: int, before: int) -> tuple[str, int, int]:
    """The bucket holding the cut-th row: (prefix, rows before it, rows in it)."""
    for bucket, n in counts:
        if before + n >= cut:
            return bucket, before, n
        before += n
    raise ValueError("cut lies beyond the counted rows")


def _find_cut(keyed: DataFrame, counts, cut: int, rows_per_bucket: int) -> tuple[str, int, int]:
    """As ``_locate``, refined while the bucket holds more than ``rows_per_bucket`` rows."""
    digits = SPLIT_LEVEL_DIGITS
    prefix, before, size = _locate(counts, cut, 0)
    while size > rows_per_bucket and digits < 32:
        digits = min(32, digits + SPLIT_LEVEL_DIGITS)
        scope = keyed.where(F.substring("shuffle_key", 1, len(prefix)) == prefix)
        prefix, before, size = _locate(_bucket_counts(scope, digits), cut, before)
    return prefix, before, size


def split_train_test(
    samples: DataFrame,
    train_num: int = 3,
    train_den: int = 4,
    seed: int = DEFAULT_SEED,
    order_cols: tuple[str, ...] = ("doc_id", "pos"),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``shuffle_key`` and ``is_train``: the first ``floor(N*num/den)`` rows in
    ``(shuffle_key, doc_id, pos)`` order are training rows, the rest test rows.

    Rows are bucketed by key prefix. One aggregate counts the rows per 4-hex-digit prefix
    (at most 65,536 counts), which also gives N; the bucket holding the cut is refined with
    4 more digits, one aggregate over that bucket's rows per level, while it holds more than
    ``rows_per_bucket`` rows. Only that final bucket is ranked row by row (one task); every
    other bucket lies wholly before or after the cut. ``samples`` should be a stored table,
    as it is read more than once.
    """
    keyed = samples.withColumn("shuffle_key", shuffle_key(*order_cols, seed=seed))
    counts = _bucket_counts(keyed, SPLIT_LEVEL_DIGITS)
    n_rows = sum(n for _, n in counts)
    cut = (n_rows * train_num) // train_den
    if cut == 0:
        return keyed.withColumn("is_train", F.lit(False))
    if cut == n_rows:
        return keyed.withColumn("is_train", F.lit(True))

    prefix, before, size = _find_cut(keyed, counts, cut, rows_per_bucket)
    bucket = F.substring("shuffle_key", 1, len(prefix))
    outside = keyed.where(bucket != prefix).withColumn("is_train", bucket < prefix)
    inside = keyed.where(bucket == prefix)
    if size > rows_per_bucket:
        # Refined down to one full key and still large: one sample repeated many times.
        inside = _number_copies(inside, before).withColumn("is_train", F.col("_place") <= cut).drop("_place")
    else:
        order = [F.col("shuffle_key")] + [F.col(c) for c in order_cols]
        rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
        inside = inside.withColumn("is_train", (F.lit(before) + rank) <= cut)
    return outside.unionByName(inside)


def assign_folds(
    samples: DataFrame,
    folds: int,
    seed: int = DEFAULT_SEED,
    order_cols: tuple[str, ...] = ("doc_id", "pos"),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``shuffle_key`` and ``fold``: the order of ``split_train_test`` cut into ``folds`` parts,
    fold f holding places ``floor(f*N/folds)`` up to ``floor((f+1)*N/folds)``, counted from 0.

    Only the few buckets that hold a cut are ranked; all other rows follow from their key.
    """
    keyed = samples.withColumn("shuffle_key", shuffle_key(*order_cols, seed=seed))
    counts = _bucket_counts(keyed, SPLIT_LEVEL_DIGITS)
    n_rows = sum(n for _, n in counts)
    if not n_rows:
        return keyed.withColumn("fold", F.lit(0))
    cuts = [f * n_rows // folds for f in range(1, folds)]
    found = [_find_cut(keyed, counts, cut, rows_per_bucket) for cut in cuts]
    key = F.col("shuffle_key")

    def number_of(conditions) -> Column:
        return reduce(operator.add, [c.cast("int") for c in conditions], F.lit(0))

    def in_bucket(prefix: str) -> Column:
        return F.substring(key, 1, len(prefix)) == prefix

    buckets = {prefix: (before, size) for prefix, before, size in found}
    bucket = F.coalesce(*[F.when(in_bucket(prefix), F.lit(prefix)) for prefix in buckets], F.lit(None))
    parts = [
        keyed.where(bucket.isNull()).withColumn(
            "fold", number_of(F.substring(key, 1, len(prefix)) > prefix for prefix, _, _ in found)
        )
    ]
    ranked = {prefix: before for prefix, (before, size) in buckets.items() if size <= rows_per_bucket}
    placed = [_number_copies(keyed.where(in_bucket(prefix)), buckets[prefix][0]) for prefix in buckets if prefix not in ranked]
    if ranked:
        before = F.create_map(*[F.lit(x) for pair in ranked.items() for x in pair])
        order = Window.partitionBy("_bucket").orderBy(key, *order_cols)
        inside = keyed.withColumn("_bucket", bucket).where(F.col("_bucket").isin(*ranked))
        place = F.element_at(before, F.col("_bucket")) + F.row_number().over(order)
        placed.append(inside.withColumn("_place", place).drop("_bucket"))
    parts += [p.withColumn("fold", number_of(F.col("_place") > cut for cut in cuts)).drop("_place") for p in placed]
    return reduce(DataFrame.unionByName, parts)


def _number_copies(copies: DataFrame, before: int) -> DataFrame:
    """Add ``_place``, numbers from ``before + 1`` on, to ``copies`` without sorting them.

    All rows share one shuffle key, so they are copies of one sample and interchangeable.
    They are stored once (a reliable checkpoint in the shared folder, so both passes below
    see the same partitions) and counted per partition, which gives each partition its first
    number. No task holds more than its own partition.
    """
    spark = copies.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    kept = copies.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    per_part = collect_bounded(
        kept.groupBy("_part").agg(F.count(F.lit(1)).alias("n")), max_rows=1_000_000, what="partitions"
    )
    firsts, first = [], before + 1
    for r in sorted(per_part, key=lambda r: r["_part"]):
        firsts.append((int(r["_part"]), first))
        first += int(r["n"])
    first_places = spark.createDataFrame(firsts, "_part int, _first long")
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local_pos = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        kept.join(checked_broadcast(first_places), "_part")
        .withColumn("_place", F.col("_first") + local_pos)
        .drop("_part", "_pos", "_first")
    )


def dense_index(
    df: DataFrame, key_col: str, index_col: str = "index", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Give each row of ``df`` (distinct on ``key_col``) an index 0..n-1 in (hash, key) order.

    Buckets are ranked in parallel (window partitioned by bucket); bucket offsets come from a
    small count table joined back after a size check.
    """
    n_rows = df.count()
    digits = bucket_digits(n_rows, rows_per_bucket)
    keyed = df.withColumn("_bucket", F.substring(F.md5(F.col(key_col).cast("string")), 1, digits))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key_col))
    return (
        keyed.join(checked_broadcast(offsets), "_bucket")
        .withColumn(index_col, (F.col("_before") + rank - 1).cast("int"))
        .drop("_bucket", "_before")
    )


def ordered_index(df: DataFrame, key_col: str, index_col: str, table_dir: str) -> DataFrame:
    """Number the distinct values of ``key_col`` from 0 in ascending code-point order.

    Values are stored in ranges, one for each partition, and each range is numbered by itself
    after the counts of those before it.
    """
    ranges = df.select(key_col).distinct().repartitionByRange(key_col)
    stored = store_table(ranges.withColumn("_range", F.spark_partition_id()), table_dir)
    counts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key_col))
    return stored.join(checked_broadcast(offsets), "_range").select(
        key_col, (F.col("_before") + place - 1).cast("int").alias(index_col)
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the same split by a plain global row_number.
# ---------------------------------------------------------------------------------------


# The training rows among ``n`` rows, by their place ``rn`` from 1 on.
TRAIN_ROWS_SQL = "rn <= (n * 3) // 4"


def split_sql(samples_sql: str) -> str:
    return f"""
WITH s AS (SELECT *, md5('42:' || doc_id || ':' || pos) AS shuffle_key FROM ({samples_sql})),
r AS (SELECT *, row_number() OVER (ORDER BY shuffle_key, doc_id, pos) AS rn, count(*) OVER () AS n FROM s)
SELECT doc_id, pos, word, label, shuffle_key, {TRAIN_ROWS_SQL} AS is_train FROM r
"""

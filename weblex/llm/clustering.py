"""Centroid clustering of integer vectors, with an exact search that looks at coarse features first.

A Walsh-Hadamard transform keeps distances but for a constant factor, and gathers what sets
vectors apart in its first, slowly changing coefficients. The squared differences are added up
from coarse to fine. A centroid whose sum already exceeds the whole distance of another one can
only get worse, so it is dropped. All values are integers, so distances and means are exact and
the result depends neither on the order of the rows nor on the partitions.

Each round reads the stored vectors once; a task returns one sum for each centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.session import collect_bounded, new_run_dir, store_table

COMPONENTS = 64
CENTROIDS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
# Ends of the blocks of coefficients compared one after the other.
LEVELS = (1, 2, 4, 8, 16, 32)
# Components from this size on are computed as unbounded integers.
LARGE_COMPONENT = 1 << 20
# Pairs of vector and centroid compared at once, which bounds memory.
PAIRS_AT_ONCE = 200_000
LARGEST_LONG = (1 << 63) - 1


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, whose length is a power of two, by sums and differences only."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.concatenate(
            [pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2
        ).reshape(count, width)
        half *= 2
    return rows


def coarse_to_fine(width: int) -> np.ndarray:
    """Positions of the coefficients by how often their pattern changes its sign."""
    patterns = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort(np.count_nonzero(np.diff(patterns, axis=0), axis=0), kind="stable")


def exact(rows: np.ndarray) -> np.ndarray:
    """``rows`` as 64-bit integers if all results fit them, else as unbounded ones."""
    small = rows.size == 0 or max(abs(int(rows.max())), abs(int(rows.min()))) < LARGE_COMPONENT
    return rows if small else rows.astype(object)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smallest of equally near ones) and the
    squared distance to it."""
    count, width = vectors.shape
    step = max(1, PAIRS_AT_ONCE // len(centroids))
    both = exact(np.concatenate([vectors, centroids]))
    order = coarse_to_fine(width)
    finest = walsh_hadamard(both)[:, order]
    found = [_search(finest[at : min(at + step, count)], finest[count:]) for at in range(0, count, step)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    numbers, sums = map(np.concatenate, zip(*found))
    return numbers, sums // width


def _search(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest`` over coefficients from coarse to fine, with sums in place of distances."""
    count, width = vectors.shape
    rows = np.repeat(np.arange(count), len(centroids))
    numbers = np.tile(np.arange(len(centroids)), count)
    sums = np.zeros(len(rows), vectors.dtype)
    limit, start = None, 0
    for end in (*[level for level in LEVELS if level < width], width):
        gaps = vectors[rows, start:end] - centroids[numbers, start:end]
        sums = sums + (gaps * gaps).sum(axis=1)
        if limit is None:
            # The whole distance to the centroid that is nearest so far.
            likely = sums.reshape(count, -1).argmin(axis=1)
            gaps = vectors - centroids[likely]
            limit = (gaps * gaps).sum(axis=1)
        kept = (sums <= limit[rows]).astype(bool)
        rows, numbers, sums, start = rows[kept], numbers[kept], sums[kept], end
    # What is left of a vector stands together, by ascending number of the centroid.
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    least = np.minimum.reduceat(sums, first)
    best = np.flatnonzero((sums == least[rows]).astype(bool))
    best = best[np.flatnonzero(np.diff(rows[best], prepend=-1))]
    return numbers[best], sums[best]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("components").flatten()).reshape(batch.num_rows, -1)


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, components``: the ``embedding`` times ``scale``, rounded down to integers.

    Leaves out vectors that are null, of another length, or with a null or non-finite component.
    """
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("components"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """Vectors with the smallest hashes of seed and id, in that order; of equal ids, the smallest."""
    key = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(key.alias("key"), "components").orderBy("key", "components").limit(count)
    return np.array([row.components for row in rows.collect()], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more component counts the vectors.
        width = centroids.shape[1] + 1
        totals = np.zeros((len(centroids), width), dtype=object)
        for batch in batches:
            rows = _matrix(batch)
            numbers, _ = nearest(rows, centroids)
            rows = np.column_stack([exact(rows), np.ones(len(rows), np.int64)])
            for number in np.unique(numbers):
                totals[number] += rows[numbers == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(centroids)), width), pa.int32()),
                pa.array(np.tile(np.arange(width), len(centroids)), pa.int32()),
                pa.array([str(total) for total in totals.ravel()]),
            ],
            names=["number", "component", "total"],
        )

    sums = vectors.select("components").mapInArrow(add_up, "number int, component int, total string")
    merged = sums.groupBy("number", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for row in collect_bounded(merged, max_rows=totals.size, what="sums of components"):
        totals[row.number, row.component] = int(row.total)
    moved = centroids.copy()
    for number, (*total, count) in enumerate(totals):
        if count:
            moved[number] = [value // count for value in total]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: the nearest centroid and the squared distance to it.

    A distance too large for a long is given as the largest long.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = nearest(_matrix(batch), centroids)
            distances = np.minimum(distances, LARGEST_LONG).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(distances)],
                names=["vec_id", "cluster", "distance"],
            )

    return vectors.mapInArrow(search, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame,
    out_dir: str,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) around ``centroids`` moving centres.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units of 1/scale), the sums of
    distances ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``, a digest of the
    centre's components. ``components`` must be a power of two; see ``integer_vectors`` for the
    vectors left out. Repeated rows are clustered each time, and other columns are left out. With
    fewer vectors than centroids, each is a centroid; without any, the result has no rows.
    """
    vectors = store_table(integer_vectors(vectors, components, scale), f"{out_dir}/vectors")
    centres = first_centroids(vectors, centroids, seed)
    if not len(centres):
        centres = np.zeros((1, components), np.int64)
    for _ in range(rounds):
        centres = moved_centroids(vectors, centres)
    assigned = store_table(assign(vectors, centres), f"{out_dir}/assigned")
    distance = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = collect_bounded(
        assigned.groupBy("cluster").agg(distance.alias("inertia")), max_rows=centroids, what="clusters"
    )
    total = sum(int(row.inertia) for row in sums)
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    clusters = assigned.sparkSession.createDataFrame(
        [
            (row.cluster, min(int(row.inertia), LARGEST_LONG), min(total, LARGEST_LONG), digests[row.cluster])
            for row in sums
        ],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(clusters), "cluster").select(*columns)


def run_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, out of eight."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cluster_vectors(vectors, new_run_dir(spark, "vector-clusters"))

"""General DataFrame helpers used across the jobs: concatenation, keeping a result for reuse,
and a bounded, ordered preview of a result."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

# Rows shown by a preview, as an interactive ``show()`` would.
PREVIEW_ROWS = 20


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping every row (``UNION ALL``).

    One helper serves both levels of the log layout: a site's servers and then the sites.
    Duplicates are kept on purpose: a line shipped twice is two visits.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.unionByName, frames)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for reuse by several actions inside the ``with`` block, then release it.

    Blocks that do not fit in memory spill to the executors' local disks, and a block lost
    with its executor is recomputed from the lineage, so the cache never changes results.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order_by`` order.

    The fixed ordering makes the preview deterministic; Spark plans it as a top-k
    (``TakeOrderedAndProject``), so each task keeps only its own first ``n`` rows.
    """
    return df.orderBy(*order_by).limit(n)

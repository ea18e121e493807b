"""Exact folds and cross-validated accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from weblex.operators.split import assign_folds, shuffle_key, split_train_test
from weblex.plans.validation import CROSS_VALIDATED_ACCURACY_SQL, run_cross_validated_accuracy


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_same_as_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches(run_cross_validated_accuracy(spark, folder), CROSS_VALIDATED_ACCURACY_SQL, folder)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 20, 1])
@pytest.mark.parametrize("rows", [0, 1, 3, 402])
def test_folds_cut_one_order_exactly(spark, rows, rows_per_bucket):
    # One sample in three is a copy of the first.
    samples = spark.createDataFrame([(0 if i % 3 == 0 else i, 0) for i in range(rows)], "doc_id long, pos int")
    found = assign_folds(samples, 4, rows_per_bucket=rows_per_bucket).collect()
    expected = sorted(r.shuffle_key for r in samples.select(shuffle_key().alias("shuffle_key")).collect())
    got = [r.shuffle_key for r in sorted(found, key=lambda r: (r.fold, r.shuffle_key))]
    assert got == expected
    assert [sum(r.fold == f for r in found) for f in range(4)] == [(f + 1) * rows // 4 - f * rows // 4 for f in range(4)]
    train = split_train_test(samples, rows_per_bucket=rows_per_bucket)
    assert train.where(F.col("is_train")).count() == 3 * rows // 4

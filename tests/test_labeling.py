"""Whole posts labeled by their words, held-out posts and encoded samples."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from weblex.plans import labeling as L


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_same_as_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches(L.run_label_posts(spark, folder), L.LABEL_POSTS_SQL, folder)
    assert_matches(L.run_post_classifier_benchmark(spark, folder), L.POST_CLASSIFIER_BENCHMARK_SQL, folder)
    assert_matches(L.run_encoded_word_samples(spark, folder), L.ENCODED_WORD_SAMPLES_SQL, folder)


def test_long_posts_and_posts_without_words(spark, scratch):
    # Made-up posts; the last ones have no label, no words, or far too many for plain products.
    rows = [(i, "love", "happy day") for i in range(9)] + [(20 + i, "hate", "awful day") for i in range(9)]
    rows += [(50, None, "awful " * 5_000), (51, "empty", None), (51, "empty", None), (52, None, "the zebra")]
    posts = spark.createDataFrame([(i, s, "ann", c) for i, s, c in rows], "tweet_id long, sentiment string, author string, content string")
    stop_words = spark.createDataFrame([("the",)], "word string")
    found = L.label_posts(posts, stop_words, f"{scratch}/some").collect()
    assert len(found) == len(rows)
    assert all(0 < row.posterior <= 1 for row in found)
    (long_one,) = [row for row in found if row.doc_id == 50]
    assert (long_one.prediction, long_one.known_words) == ("hate", 5_000)
    assert {row.known_words for row in found if row.doc_id > 50} == {0}
    unlabeled = posts.where("sentiment IS NULL")
    assert {(r.prediction, r.posterior) for r in L.label_posts(unlabeled, stop_words, f"{scratch}/none").collect()} == {(None, None)}

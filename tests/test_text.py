"""Text queries against DuckDB reference SQL, plus hand-made token cases and split laws."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duckdb_result
from weblex.operators import samples as S
from weblex.operators.split import dense_index, split_train_test
from weblex.operators.wordmodels import encode_features
from weblex.plans import text as P
from weblex.sources.tables import POSTS_SCHEMA, STOP_WORDS_SCHEMA, read_table

CASES = [
    (P.run_profile_posts, S.PROFILE_POSTS_SQL),
    (P.run_post_tokens, S.POST_TOKENS_SQL),
    (P.run_word_samples, S.WORD_SAMPLES_SQL),
    (P.run_train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.run_label_sample_counts, P.LABEL_SAMPLE_COUNTS_SQL),
    (P.run_known_labels, P.KNOWN_LABELS_SQL),
    (P.run_label_word_counts, P.LABEL_WORD_COUNTS_SQL),
    (P.run_unseen_word_rate, P.UNSEEN_WORD_RATE_SQL),
    (P.run_majority_label_baseline, P.MAJORITY_LABEL_BASELINE_SQL),
    (P.run_naive_bayes_model, P.NAIVE_BAYES_MODEL_SQL),
    (P.run_naive_bayes_predictions, P.NAIVE_BAYES_PREDICTIONS_SQL),
    (P.run_decision_tree_model, P.DECISION_TREE_MODEL_SQL),
    (P.run_decision_tree_predictions, P.DECISION_TREE_PREDICTIONS_SQL),
    (P.run_bernoulli_nb_model, P.BERNOULLI_NB_MODEL_SQL),
    (P.run_bernoulli_nb_predictions, P.BERNOULLI_NB_PREDICTIONS_SQL),
    (P.run_svm_pair_intercepts, P.SVM_PAIR_INTERCEPTS_SQL),
    (P.run_svm_predictions, P.SVM_PREDICTIONS_SQL),
    (P.run_informative_words, P.INFORMATIVE_WORDS_SQL),
    (P.run_top_label_words, P.TOP_LABEL_WORDS_SQL),
    (P.run_model_accuracy, P.MODEL_ACCURACY_SQL),
    (P.run_model_confusion_matrix, P.MODEL_CONFUSION_MATRIX_SQL),
    (P.run_label_precision_recall, P.LABEL_PRECISION_RECALL_SQL),
    (P.run_emotion_word_classifier_benchmark, P.EMOTION_WORD_CLASSIFIER_BENCHMARK_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(run(spark, data_dir), sql, data_dir)


TOKEN_CASES = [
    ("The cat and THE Cat", ["The", "cat", "and", "THE", "Cat"], ["cat", "cat"]),
    ("I don't LOVE it...", ["I", "do", "n't", "LOVE", "it", "..."], ["n't", "love", "..."]),
    ("we'll see http://x.example/a1", ["we", "'ll", "see", "http", "//x.example/a1"], ["'ll", "see", "http", "//x.example/a1"]),
    ("@bob_1 well-known café!", ["bob_1", "well-known", "café"], ["bob_1", "well-known", "café"]),
    ("ba�d", ["bad"], ["bad"]),
    ("", [], []),
]


@pytest.mark.parametrize("text, tokens, words", TOKEN_CASES)
def test_tokens_and_words(spark, text, tokens, words):
    posts = spark.createDataFrame([(1, "love", "a", text)], POSTS_SCHEMA)
    stop = spark.createDataFrame([("the",), ("and",), ("it",), ("we",)], STOP_WORDS_SCHEMA)
    got_tokens = [r["token"] for r in S.post_tokens(posts).orderBy("pos").collect()]
    got_words = [r["word"] for r in S.word_samples(posts, stop).orderBy("pos").collect()]
    assert got_tokens == tokens
    assert got_words == words


def test_placeholder_and_null_rows_give_no_samples(spark):
    posts = spark.createDataFrame(
        [(1, "empty", "a", "lovely words"), (2, None, "a", "lovely words"), (3, "love", "a", None),
         (4, "Empty", "a", "lovely words"), (4, "Empty", "a", "lovely words")],
        POSTS_SCHEMA,
    )
    stop = spark.createDataFrame([], STOP_WORDS_SCHEMA)
    rows = S.word_samples(posts, stop).collect()
    # 'Empty' is not the placeholder (case-sensitive); the repeated post gives repeated samples.
    assert sorted((r["doc_id"], r["word"]) for r in rows) == [(4, "lovely"), (4, "lovely"), (4, "words"), (4, "words")]


def test_split_is_exact_and_independent_of_partitioning(spark, sf01):
    samples = P.word_samples(*P._inputs(spark, sf01)).cache()
    n = samples.count()
    a = split_train_test(samples.repartition(3), rows_per_bucket=5)
    b = split_train_test(samples.repartition(11))
    assert a.where("is_train").count() == (3 * n) // 4
    key = ["doc_id", "pos", "word", "label", "shuffle_key", "is_train"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    samples.unpersist()


def test_vocabulary_indexes_are_dense(spark, sf01):
    vocab = P.run_word_feature_vocabulary(spark, sf01)
    rows = vocab.collect()
    assert sorted(r["feature_index"] for r in rows) == list(range(len(rows)))
    expected = duckdb_result(f"SELECT DISTINCT word FROM ({P.TRAIN_TEST_SPLIT_SQL}) WHERE is_train", sf01)
    assert sorted(r["word"] for r in rows) == sorted(expected["word"])


def test_profile_types(spark, sf01):
    rows = {r["column_name"]: r for r in P.run_profile_posts(spark, sf01).collect()}
    assert rows["tweet_id"]["data_type"] == "bigint"
    assert rows["content"]["data_type"] == "string"


def test_confusion_matrix_adds_up_to_accuracy(spark, sf001):
    matrix = P.run_model_confusion_matrix(spark, sf001).collect()
    accuracy = {r["model"]: r for r in P.run_model_accuracy(spark, sf001).collect() if r["split"] == "test"}
    for model, row in accuracy.items():
        cells = [r for r in matrix if r["model"] == model]
        assert sum(r["samples"] for r in cells) == row["total"]
        assert sum(r["samples"] for r in cells if r["label"] == r["prediction"]) == row["correct"]


def test_encoded_features_follow_the_vocabulary(spark, sf001):
    split = P.run_train_test_split(spark, sf001)
    vocab = dense_index(split.where("is_train").select("word").distinct(), "word", "feature_index")
    encoded = encode_features(split, vocab)
    assert encoded.count() == split.count()
    assert encoded.where("is_train AND feature_index IS NULL").count() == 0
    unseen = P.run_unseen_word_rate(spark, sf001).first()["unseen_samples"]
    assert encoded.where("NOT is_train AND feature_index IS NULL").count() == unseen


def test_benchmark_does_not_depend_on_partitioning(spark, sf001, scratch):
    posts, stop = P._inputs(spark, sf001)
    one = P.emotion_word_classifier_benchmark(posts.coalesce(1), stop, f"{scratch}/one")
    many = P.emotion_word_classifier_benchmark(posts.repartition(7, "author").sortWithinPartitions("content"), stop,
                                               f"{scratch}/many")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    for r in one.collect():
        assert 0.0 <= r["accuracy"] <= 1.0


def test_split_of_a_heavily_repeated_sample_is_exact(spark):
    # One made-up sample repeated 3,000 times among 1,000 distinct ones.
    rows = [(1, 0, "love", "love")] * 3000 + [(i, 1, f"w{i}", "fun") for i in range(2, 1002)]
    samples = spark.createDataFrame(rows, "doc_id long, pos int, word string, label string").repartition(5)
    exact = split_train_test(samples)
    small = split_train_test(samples, rows_per_bucket=50)
    n = len(rows)
    assert exact.where("is_train").count() == small.where("is_train").count() == (3 * n) // 4
    key = ["doc_id", "pos", "word", "label", "shuffle_key", "is_train"]
    assert sorted(map(tuple, exact.select(*key).collect())) == sorted(map(tuple, small.select(*key).collect()))


@pytest.mark.parametrize("posts", [[], [(1, "fun", "ana", "sunshine")]])
def test_accuracy_without_training_rows(spark, sf001, scratch, posts):
    read_table(spark, sf001, "stop_words").write.parquet(f"{scratch}/stop_words.parquet")
    spark.createDataFrame(posts, POSTS_SCHEMA).write.parquet(f"{scratch}/posts.parquet")
    rows = P.run_model_accuracy(spark, scratch).collect()
    assert len(rows) == 8
    assert all(row["accuracy"] is None for row in rows if not row["total"])

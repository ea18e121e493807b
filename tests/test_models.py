"""The four word classifiers on small random corpora, against plain-Python brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from weblex.operators import wordmodels as M

LABELS = ["anger", "fun", "love", "worry"]
WORDS = ["sun", "rain", "happy", "sad", "cat", "dog", "tea", "n't"]


def corpus(seed: int):
    rng = random.Random(seed)
    train = [(rng.choice(LABELS[: 2 + seed % 3]), rng.choice(WORDS[:6])) for _ in range(40 + 10 * seed)]
    test = [(rng.choice(LABELS), rng.choice(WORDS)) for _ in range(30)]
    return train, test


def brute_force(train, test_words):
    counts: dict[tuple[str, str], int] = {}
    for c, w in train:
        counts[(c, w)] = counts.get((c, w), 0) + 1
    labels = sorted({c for c, _ in train})
    vocab = sorted({w for _, w in train})
    n_c = {c: sum(v for (cc, _), v in counts.items() if cc == c) for c in labels}
    n, k, v = len(train), len(labels), len(vocab)

    def n_cw(c, w):
        return counts.get((c, w), 0)

    def argmax(values, prefer_last=True):
        return max(labels, key=lambda c: (round(values[c], 9), c if prefer_last else -labels.index(c)))

    out = {}
    for w in test_words:
        nb = {c: (n_c[c] + 0.5) / (n + 0.5 * k) * (n_cw(c, w) + 0.5) / (n_c[c] + 0.5 * v) for c in labels}
        total = sum(nb.values())
        nb = {c: s / total for c, s in nb.items()}

        if w in vocab:
            dt = max(labels, key=lambda c: (n_cw(c, w), c))
        else:
            dt = max(labels, key=lambda c: (n_c[c], c))

        def t(c, x):
            return (n_cw(c, x) + 1) / (n_c[c] + 2)

        score = {}
        for c in labels:
            s = math.log(n_c[c] / n) + sum(math.log(1 - t(c, x)) for x in vocab)
            if w in vocab:
                s += math.log(t(c, w) / (1 - t(c, w)))
            score[c] = s
        top = max(score.values())
        z = sum(math.exp(s - top) for s in score.values())
        bnb = {c: math.exp(s - top) / z for c, s in score.items()}

        c_prime = 1.0 - math.exp(-2.0 / v)
        votes = {c: 0 for c in labels}
        for i, p in enumerate(labels):
            for q in labels[i + 1:]:
                b = brute_intercept([n_cw(p, x) - n_cw(q, x) for x in vocab], c_prime)
                f = min(max(b + c_prime * (n_cw(p, w) - n_cw(q, w)), -1.0), 1.0)
                votes[p if f > 0 else q] += 1
        svm = max(labels, key=lambda c: (votes[c], -labels.index(c)))
        out[w] = (argmax(nb), nb[argmax(nb)], dt, argmax(bnb), bnb[argmax(bnb)], svm)
    return out


def brute_intercept(d, c_prime):
    """Root of sum clip(c' d, -1 - b, 1 - b) on [-1, 1] found between breakpoints."""
    x = [c_prime * di for di in d]

    def s(b):
        return sum(min(max(xi, -1 - b), 1 - b) for xi in x)

    points = sorted({-1.0, 1.0, *[p for xi in x for p in (-1 - xi, 1 - xi) if -1 <= p <= 1]})
    zeros = [p for p in points if abs(s(p)) < 1e-12]
    if zeros:
        return (min(zeros) + max(zeros)) / 2
    for lo, hi in zip(points, points[1:]):
        if s(lo) > 0 > s(hi):
            return lo + (hi - lo) * s(lo) / (s(lo) - s(hi))
    return 1.0 if s(1.0) > 0 else -1.0


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_models_match_brute_force(spark, seed):
    train, test = corpus(seed)
    train_df = spark.createDataFrame(train, "label string, word string")
    test_df = spark.createDataFrame(test, "label string, word string")
    counts = M.label_word_counts(train_df)
    word_maps = M.word_count_maps(counts)
    stats = M.label_stats(counts)
    absent = M.bernoulli_absent_sums(counts, stats)
    intercepts = M.collect_intercepts(M.svm_pair_intercepts(word_maps, stats))
    words = M.words_with_maps(test_df, word_maps)
    df = M.with_count_vector(words, stats)
    df = M.add_naive_bayes(df, stats)
    df = M.add_decision_tree(df, stats)
    df = M.add_bernoulli_nb(df, stats, absent)
    df = M.add_svm(df, stats, intercepts, M.svm_c_prime(stats))
    cols = ["naive_bayes", "naive_bayes_posterior", "decision_tree", "bernoulli_nb", "bernoulli_nb_posterior", "svm"]
    got = {r["word"]: tuple(r[c] for c in cols) for r in df.collect()}
    want = brute_force(train, sorted({w for _, w in test}))
    assert set(got) == set(want)
    for w, row in want.items():
        g = got[w]
        assert (g[0], g[2], g[3], g[5]) == (row[0], row[2], row[3], row[5]), w
        assert g[1] == pytest.approx(row[1], abs=1e-12) and g[4] == pytest.approx(row[4], abs=1e-12)


@pytest.mark.parametrize("c_prime", [0.01, 0.2, 0.7, 3.0])
def test_intercepts_match_breakpoint_search(spark, c_prime):
    rng = np.random.default_rng(int(c_prime * 100))
    problems = {f"p{i:02d}": rng.integers(-6, 7, size=rng.integers(1, 12)) for i in range(25)}
    # Flat at zero: the root is the midpoint of the flat interval.
    problems["p90"] = np.array([1, -1, 2, -2])
    problems["p91"] = np.array([-3, -1])
    problems["p92"] = np.array([4, 1])
    rows = []
    for p, d in problems.items():
        values, counts = np.unique(d[d != 0], return_counts=True)
        rows += [(p, "q", int(v), int(n)) for v, n in zip(values, counts)]
    histogram = spark.createDataFrame(rows, "label_p string, label_q string, d long, words long")
    pairs = spark.createDataFrame([(p, "q") for p in [*problems, "p99"]], "label_p string, label_q string")
    got = {r["label_p"]: r["intercept"] for r in M.solve_pair_intercepts(histogram, pairs, c_prime).collect()}
    assert got.pop("p99") == 0.0
    for p, d in problems.items():
        assert got[p] == pytest.approx(brute_intercept(list(d), c_prime), abs=1e-9), (p, list(d))


def test_decision_tree_model_ties_and_fallback(spark):
    # 'sun' is tied between the two labels: the alphabetically last one wins.
    train = [("love", "happy")] * 3 + [("love", "sun"), ("worry", "sun"), ("worry", "rain"), ("worry", "rain")]
    counts = M.label_word_counts(spark.createDataFrame(train, "label string, word string"))
    stats = M.label_stats(counts)
    leaves = {r["word"]: r["leaf_label"] for r in M.decision_tree_model(counts, stats).collect()}
    assert leaves == {"happy": "love", "sun": "worry", "rain": "worry", None: "love"}


def test_informative_words_leave_out_single_label_words(spark):
    train = [("love", "happy")] * 5 + [("worry", "happy"), ("worry", "rain"), ("love", "sun")]
    counts = M.label_word_counts(spark.createDataFrame(train, "label string, word string"))
    rows = M.informative_words(counts, M.label_stats(counts), k=10).collect()
    assert [(r["rank"], r["word"], r["top_label"], r["bottom_label"]) for r in rows] == [(1, "happy", "love", "worry")]
    # P(happy|love) = 5.5 / (6 + 1.5), P(happy|worry) = 1.5 / (2 + 1.5)
    assert rows[0]["ratio"] == pytest.approx((5.5 / 7.5) / (1.5 / 3.5))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_naive_bayes_matches_mllib(spark, seed):
    train, test = corpus(seed)
    vocab = sorted({w for _, w in train})
    labels = sorted({c for c, _ in train})
    index = {w: i for i, w in enumerate(vocab)}
    rows = [(float(labels.index(c)), Vectors.sparse(len(vocab), [index[w]], [1.0])) for c, w in train]
    mllib = NaiveBayes(modelType="multinomial", smoothing=0.5).fit(
        spark.createDataFrame(rows, ["label", "features"])
    )
    counts = M.label_word_counts(spark.createDataFrame(train, "label string, word string"))
    stats = M.label_stats(counts)
    seen = spark.createDataFrame([(w,) for w in vocab], "word string")
    ours = {r["word"]: r for r in M.naive_bayes_predict(M.words_with_maps(seen, M.word_count_maps(counts)), stats).collect()}
    probe = spark.createDataFrame([(w, Vectors.sparse(len(vocab), [index[w]], [1.0])) for w in vocab], ["word", "features"])
    for r in mllib.transform(probe).collect():
        probability = r["probability"].toArray()
        assert ours[r["word"]]["posterior"] == pytest.approx(probability[labels.index(ours[r["word"]]["prediction"])], abs=1e-9)
        assert ours[r["word"]]["posterior"] == pytest.approx(max(probability), abs=1e-9)

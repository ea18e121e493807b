"""Four classifiers over a single categorical feature, the word, built from one count table.

With one feature per sample, every model is a function of ``n(c, w)``: the number of
training samples with label ``c`` and word ``w``. That table is a distributed aggregate.
From it come:

* per-label statistics ``n(c)``, ``N``, ``K`` and the vocabulary size ``V``; these are
  bounded by the label domain and travel to the tasks as literals;
* ``word_count_maps``: one row per training word with its ``label -> n`` map (at most ``K``
  entries), the input of every per-word prediction.

Each model predicts once per distinct word; samples then get their prediction by an
equi-join on ``word`` (broadcast or skew-split by AQE at run time), and words never seen in
training get the model's fallback prediction.

Score ties are broken by a label's position in code-point order, so argmax results do not
depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.session import collect_bounded

NB_SMOOTHING = 0.5
BERNOULLI_ALPHA = 1.0
SVM_C = 1.0
# Most labels a model accepts; label lists and pair lists are shipped to every task.
MAX_LABELS = 1_000
DECIMALS = 9

MODEL_NAMES = ("naive_bayes", "decision_tree", "bernoulli_nb", "svm")


# --------------------------------------------------------------------------- count table


def label_word_counts(train: DataFrame) -> DataFrame:
    """``label, word, n``: training samples per label and word."""
    return train.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))


@dataclass(frozen=True)
class LabelStats:
    """Per-label totals of the count table; small by construction (one entry per label)."""

    labels: tuple[str, ...]  # in code-point order
    totals: dict[str, int]  # n(c)
    n_total: int  # N
    vocab_size: int  # V

    @property
    def k(self) -> int:
        return len(self.labels)

    def majority_label(self) -> str | None:
        """Label with the largest n(c); ties go to the alphabetically last label."""
        if not self.labels:
            return None
        return max(self.labels, key=lambda c: (self.totals[c], c))


def label_stats(counts: DataFrame, word_maps: DataFrame | None = None) -> LabelStats:
    """Per-label totals, N and the vocabulary size V of a count table.

    ``word_maps`` (one row per training word, as stored by the jobs) gives V by counting its
    rows, which needs no shuffle; without it, V is a distinct count over the count table.
    """
    rows = collect_bounded(
        counts.groupBy("label").agg(F.sum("n").alias("n_c")), max_rows=MAX_LABELS, what="labels"
    )
    totals = {r["label"]: int(r["n_c"]) for r in rows}
    vocab = (word_maps if word_maps is not None else counts.select("word").distinct()).count()
    return LabelStats(tuple(sorted(totals)), totals, sum(totals.values()), vocab)


def word_count_maps(counts: DataFrame) -> DataFrame:
    """``word, n_by_label``: one row per training word with its label -> count map."""
    return counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("n_by_label")
    )


def _count(m: Column, label: str) -> Column:
    """n(label, w) from a word's count map; 0 when absent or for unseen words."""
    return F.coalesce(F.try_element_at(m, F.lit(label)), F.lit(0)).cast("double")


def _doubles(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _ints(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def _labels(stats: "LabelStats") -> Column:
    return F.array(*[F.lit(c) for c in stats.labels])


# Columns added by ``with_count_vector``: the word's counts in label order, and whether the
# word occurs in training at all.
COUNTS = "_n"
SEEN = "_seen"


def with_count_vector(word_maps: DataFrame, stats: "LabelStats", map_col: str = "n_by_label") -> DataFrame:
    """Add ``_n`` (array of n(c, w) in label order, zeros for an unseen word) and ``_seen``.

    Every model below reads these two columns, so each count is looked up once per word.
    """
    m = F.col(map_col)
    return word_maps.withColumn(COUNTS, F.array(*[_count(m, c) for c in stats.labels])).withColumn(
        SEEN, m.isNotNull()
    )


def _pick(values: Column, stats: "LabelStats", prefer_last: bool, rounded: bool = True) -> Column:
    """struct(key, tie, label, extra) of the label with the largest value; ``extra`` is the
    unrounded value. Ties go to the alphabetically last label if ``prefer_last``, else the
    first."""
    labels = _labels(stats)

    def entry(x, i):
        key = F.round(x, DECIMALS) if rounded else x
        tie = i if prefer_last else -i
        return F.struct(key.alias("key"), tie.alias("tie"), F.get(labels, i).alias("label"), x.alias("extra"))

    return F.array_max(F.transform(values, entry))


def _finish(df: DataFrame, best: str, name: str, posterior: bool, temps: list[str]) -> DataFrame:
    df = df.withColumn(name, F.col(f"{best}.label"))
    if posterior:
        df = df.withColumn(f"{name}_posterior", F.col(f"{best}.extra"))
    return df.drop(best, *temps)


# --------------------------------------------------------------------------- naive Bayes


def nb_prior(stats: LabelStats, label: str, alpha: float = NB_SMOOTHING) -> float:
    return (stats.totals[label] + alpha) / (stats.n_total + alpha * stats.k)


def naive_bayes_model(word_maps: DataFrame, stats: LabelStats, alpha: float = NB_SMOOTHING) -> DataFrame:
    """``label, word, prior, likelihood`` for every training label and word (K x V rows)."""
    per_label = word_maps.select(
        "word", "n_by_label", F.explode(_labels(stats)).alias("label")
    )
    prior = F.create_map(*[x for c in stats.labels for x in (F.lit(c), F.lit(nb_prior(stats, c, alpha)))])
    total = F.create_map(*[x for c in stats.labels for x in (F.lit(c), F.lit(float(stats.totals[c])))])
    n = F.coalesce(F.try_element_at("n_by_label", F.col("label")), F.lit(0)).cast("double")
    return per_label.select(
        "label",
        "word",
        F.try_element_at(prior, F.col("label")).alias("prior"),
        ((n + alpha) / (F.try_element_at(total, F.col("label")) + alpha * stats.vocab_size)).alias("likelihood"),
    )


def add_naive_bayes(df: DataFrame, stats: LabelStats, name: str = "naive_bayes", alpha: float = NB_SMOOTHING) -> DataFrame:
    """Add ``<name>`` (prediction) and ``<name>_posterior`` to rows carrying ``_n``.

    score(c) = P(c) P(w|c); the posterior is score(c) over the sum of scores.
    """
    prior = _doubles([nb_prior(stats, c, alpha) for c in stats.labels])
    denom = _doubles([stats.totals[c] + alpha * stats.vocab_size for c in stats.labels])
    df = df.withColumn("_nb_s", F.transform(COUNTS, lambda x, i: F.get(prior, i) * (x + alpha) / F.get(denom, i)))
    df = df.withColumn("_nb_t", F.aggregate("_nb_s", F.lit(0.0), lambda a, x: a + x))
    df = df.withColumn("_nb_p", F.transform("_nb_s", lambda x: x / F.col("_nb_t")))
    df = df.withColumn("_nb_best", _pick(F.col("_nb_p"), stats, prefer_last=True))
    return _finish(df, "_nb_best", name, True, ["_nb_s", "_nb_t", "_nb_p"])


def naive_bayes_predict(word_maps: DataFrame, stats: LabelStats, alpha: float = NB_SMOOTHING) -> DataFrame:
    """``word, prediction, posterior`` for each row of ``word_maps`` (null map = unseen word)."""
    df = add_naive_bayes(with_count_vector(word_maps, stats), stats, "prediction", alpha)
    return df.select("word", "prediction", F.col("prediction_posterior").alias("posterior"))


# --------------------------------------------------------------------------- decision tree


def decision_tree_model(counts: DataFrame, stats: LabelStats) -> DataFrame:
    """``word, leaf_label``: each training word's most frequent label (ties: alphabetically
    last), plus a row with word null holding the fallback for unseen words."""
    leaves = counts.groupBy("word").agg(F.max(F.struct("n", "label")).alias("best")).select(
        "word", F.col("best.label").alias("leaf_label")
    )
    fallback = counts.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("word"), F.lit(stats.majority_label()).alias("leaf_label")
    )
    return leaves.unionByName(fallback)


def add_decision_tree(df: DataFrame, stats: LabelStats, name: str = "decision_tree") -> DataFrame:
    """Add the leaf label: the word's most frequent label, or the majority label for an unseen
    word. Same tie rule as ``decision_tree_model``."""
    best = _pick(F.col(COUNTS), stats, prefer_last=True, rounded=False)
    return df.withColumn(
        name, F.when(F.col(SEEN), best["label"]).otherwise(F.lit(stats.majority_label()))
    )


def decision_tree_predict(word_maps: DataFrame, stats: LabelStats) -> DataFrame:
    df = add_decision_tree(with_count_vector(word_maps, stats), stats, "prediction")
    return df.select("word", "prediction")


# --------------------------------------------------------------------------- Bernoulli NB


def bernoulli_absent_sums(counts: DataFrame, stats: LabelStats, alpha: float = BERNOULLI_ALPHA) -> dict[str, float]:
    """Per label, the sum over all training words v of ln(1 - theta(c, v)).

    Words a label never saw all share theta = alpha / (n(c) + 2 alpha), so only the words
    it did see are summed individually; the rest are counted.
    """
    total = F.create_map(*[x for c in stats.labels for x in (F.lit(c), F.lit(float(stats.totals[c])))])
    n_c = F.try_element_at(total, F.col("label"))
    one_minus_theta = F.lit(1.0) - (F.col("n") + alpha) / (n_c + 2 * alpha)
    rows = collect_bounded(
        counts.groupBy("label").agg(
            F.sum(F.log(one_minus_theta)).alias("seen"), F.count(F.lit(1)).alias("v_c")
        ),
        max_rows=MAX_LABELS,
        what="labels",
    )
    sums = {}
    for r in rows:
        c = r["label"]
        unseen_theta = alpha / (stats.totals[c] + 2 * alpha)
        sums[c] = float(r["seen"]) + (stats.vocab_size - int(r["v_c"])) * math.log1p(-unseen_theta)
    return sums


def bernoulli_nb_model(
    word_maps: DataFrame, stats: LabelStats, absent: dict[str, float], alpha: float = BERNOULLI_ALPHA
) -> DataFrame:
    """``label, word, theta, log_prior, absent_sum`` for every training label and word."""
    def lit_map(values):
        return F.create_map(*[x for c in stats.labels for x in (F.lit(c), F.lit(float(values[c])))])

    total = lit_map(stats.totals)
    log_prior = lit_map({c: math.log(stats.totals[c] / stats.n_total) for c in stats.labels})
    absent_sum = lit_map(absent)
    per_label = word_maps.select("word", "n_by_label", F.explode(_labels(stats)).alias("label"))
    n = F.coalesce(F.try_element_at("n_by_label", F.col("label")), F.lit(0)).cast("double")
    return per_label.select(
        "label",
        "word",
        ((n + alpha) / (F.try_element_at(total, F.col("label")) + 2 * alpha)).alias("theta"),
        F.try_element_at(log_prior, F.col("label")).alias("log_prior"),
        F.try_element_at(absent_sum, F.col("label")).alias("absent_sum"),
    )


def add_bernoulli_nb(
    df: DataFrame, stats: LabelStats, absent: dict[str, float], name: str = "bernoulli_nb",
    alpha: float = BERNOULLI_ALPHA,
) -> DataFrame:
    """Add the Bernoulli naive Bayes prediction and posterior to rows carrying ``_n``.

    score(c) = ln(n(c)/N) + absent_sum(c) + ln(theta / (1 - theta)) for a seen word, with
    theta = (n(c, w) + alpha) / (n(c) + 2 alpha); posteriors are a softmax of the scores.
    """
    base = _doubles([math.log(stats.totals[c] / stats.n_total) + absent[c] for c in stats.labels])
    denom = _doubles([stats.totals[c] + 2 * alpha for c in stats.labels])

    def score(x, i):
        odds = F.log((x + alpha) / (F.get(denom, i) - x - alpha))
        return F.get(base, i) + F.when(F.col(SEEN), odds).otherwise(F.lit(0.0))

    df = df.withColumn("_bnb_s", F.transform(COUNTS, score))
    df = df.withColumn("_bnb_m", F.array_max("_bnb_s"))
    df = df.withColumn("_bnb_e", F.transform("_bnb_s", lambda x: F.exp(x - F.col("_bnb_m"))))
    df = df.withColumn("_bnb_t", F.aggregate("_bnb_e", F.lit(0.0), lambda a, x: a + x))
    df = df.withColumn("_bnb_p", F.transform("_bnb_e", lambda x: x / F.col("_bnb_t")))
    df = df.withColumn("_bnb_best", _pick(F.col("_bnb_p"), stats, prefer_last=True))
    return _finish(df, "_bnb_best", name, True, ["_bnb_s", "_bnb_m", "_bnb_e", "_bnb_t", "_bnb_p"])


def bernoulli_nb_predict(
    word_maps: DataFrame, stats: LabelStats, absent: dict[str, float], alpha: float = BERNOULLI_ALPHA
) -> DataFrame:
    """``word, prediction, posterior`` under Bernoulli naive Bayes (null map = unseen word)."""
    df = add_bernoulli_nb(with_count_vector(word_maps, stats), stats, absent, "prediction", alpha)
    return df.select("word", "prediction", F.col("prediction_posterior").alias("posterior"))


# --------------------------------------------------------------------------- RBF SVM

# With one-hot inputs the RBF kernel is 1 for equal words and exp(-2 gamma) otherwise, so
# each one-vs-one machine reduces to a linear problem separable by word: with
# C' = C (1 - exp(-2 gamma)) and d(w) = n(p, w) - n(q, w), the intercept b solves
#     sum_w clip(C' d(w), -1 - b, 1 - b) = 0  on [-1, 1],
# and the decision value of word w is clip(b + C' d(w), -1, 1).


def svm_c_prime(stats: LabelStats, c: float = SVM_C, gamma: float | None = None) -> float:
    gamma = 1.0 / max(1, stats.vocab_size) if gamma is None else gamma
    return c * (1.0 - math.exp(-2.0 * gamma))


def label_pairs(stats: LabelStats) -> list[tuple[str, str]]:
    return [(p, q) for i, p in enumerate(stats.labels) for q in stats.labels[i + 1:]]


def _pair_indexes(stats: LabelStats) -> tuple[list[int], list[int]]:
    k = stats.k
    ps = [i for i in range(k) for _ in range(i + 1, k)]
    qs = [j for i in range(k) for j in range(i + 1, k)]
    return ps, qs


def svm_difference_histogram(word_maps: DataFrame, stats: LabelStats) -> DataFrame:
    """``label_p, label_q, d, words``: how many training words have each non-zero count
    difference d(w) = n(p, w) - n(q, w), per label pair.

    Words with d = 0 never move the intercept equation and are not emitted. A word emits at
    most one row per label pair, a number fixed by the label domain.
    """
    ps, qs = _pair_indexes(stats)
    if not ps:
        schema = "label_p string, label_q string, d long, words long"
        return word_maps.sparkSession.createDataFrame([], schema)
    p_idx, q_idx = _ints(ps), _ints(qs)
    n = F.col(COUNTS)

    def entry(k):
        p, q = F.get(p_idx, k), F.get(q_idx, k)
        return F.struct(p.alias("p"), q.alias("q"), (F.get(n, p) - F.get(n, q)).cast("long").alias("d"))

    entries = F.transform(F.sequence(F.lit(0), F.lit(len(ps) - 1)), entry)
    labels = _labels(stats)
    return (
        with_count_vector(word_maps, stats)
        .select(F.explode(F.filter(entries, lambda e: e["d"] != 0)).alias("e"))
        .groupBy("e.p", "e.q", "e.d")
        .agg(F.count(F.lit(1)).alias("words"))
        .select(F.get(labels, F.col("p")).alias("label_p"), F.get(labels, F.col("q")).alias("label_q"), "d", "words")
    )


def solve_pair_intercepts(histogram: DataFrame, pairs: DataFrame, c_prime: float) -> DataFrame:
    """``label_p, label_q, intercept``: for each pair, the root b in [-1, 1] of
    ``S(b) = sum words * clip(c' d, -1 - b, 1 - b)`` over its histogram rows ``(d, words)``.

    ``S`` is continuous, piecewise linear and never rises. A term is clipped at its low bound
    while ``b < -1 - c'd`` and at its high bound once ``b > 1 - c'd``. Each term contributes
    those two breakpoints; one window per pair, ordered by breakpoint, keeps running totals
    of the clipped words and of ``words * d``. Those totals are exact integers, and they give
    ``S`` at every breakpoint. The root lies on the segment where ``S`` changes sign, found
    with ``lead`` and solved by linear interpolation. ``S`` is flat (no term clipped) only
    between ``-1 - c' d_min`` and ``1 - c' d_max``; if it is zero there, the root is the
    midpoint of that interval within [-1, 1]. A pair whose histogram is empty has ``S = 0``
    everywhere and gets 0.

    Every step is a built-in aggregate or window; a pair's rows meet in one window
    partition, and that window holds two rows per distinct count difference.
    """
    key = ["label_p", "label_q"]
    c = F.lit(float(c_prime))
    zero = F.lit(0).cast("long")
    words, md = F.col("words").cast("long"), (F.col("words") * F.col("d")).cast("long")
    low = histogram.select(*key, (F.lit(-1.0) - c * F.col("d")).alias("b"),
                           words.alias("low_n"), md.alias("low_md"), zero.alias("high_n"), zero.alias("high_md"))
    high = histogram.select(*key, (F.lit(1.0) - c * F.col("d")).alias("b"),
                            zero.alias("low_n"), zero.alias("low_md"), words.alias("high_n"), md.alias("high_md"))
    ends = pairs.select(*key, F.explode(F.array(F.lit(-1.0), F.lit(1.0))).alias("b"),
                        zero.alias("low_n"), zero.alias("low_md"), zero.alias("high_n"), zero.alias("high_md"))

    upto = Window.partitionBy(*key).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*key)
    b = F.col("b")
    # Terms still clipped low (breakpoint -1 - c'd above b) and already clipped high.
    low_n = F.sum("low_n").over(whole) - F.sum("low_n").over(upto)
    low_md = F.sum("low_md").over(whole) - F.sum("low_md").over(upto)
    high_n, high_md = F.sum("high_n").over(upto), F.sum("high_md").over(upto)
    free_md = F.sum("low_md").over(whole) - low_md - high_md
    value = -(F.lit(1.0) + b) * low_n + (F.lit(1.0) - b) * high_n + c * free_md
    points = low.unionByName(high).unionByName(ends).select(*key, "b", value.alias("s"))

    order = Window.partitionBy(*key).orderBy("b")
    segments = points.where(b.between(-1.0, 1.0)).select(
        *key, "b", "s", F.lead("b").over(order).alias("b2"), F.lead("s").over(order).alias("s2")
    )
    crossing = (
        segments.where((F.col("s") > 0) & (F.col("s2") <= 0))
        .groupBy(*key)
        .agg(F.min(F.struct("b", "s", "b2", "s2")).alias("g"))
        .select(*key, (F.col("g.b") + F.col("g.s") * (F.col("g.b2") - F.col("g.b")) / (F.col("g.s") - F.col("g.s2")))
                .alias("crossing_root"))
    )
    flat = histogram.groupBy(*key).agg(
        F.sum(md).alias("md"),
        (F.lit(-1.0) - c * F.min("d")).alias("lo"),
        (F.lit(1.0) - c * F.max("d")).alias("hi"),
    ).select(
        *key,
        F.when((F.col("md") == 0) & (F.col("lo") <= F.col("hi")),
               (F.greatest("lo", F.lit(-1.0)) + F.least("hi", F.lit(1.0))) / 2).alias("flat_root"),
        F.lit(True).alias("has_terms"),
    )
    return pairs.join(flat, key, "left").join(crossing, key, "left").select(
        *key,
        F.coalesce(
            "flat_root",
            "crossing_root",
            # S(-1) = 0 with no positive term: S < 0 on (-1, 1], so the root is -1.
            F.when(F.col("has_terms"), F.lit(-1.0)),
            F.lit(0.0),
        ).alias("intercept"),
    )


def svm_pair_intercepts(word_maps: DataFrame, stats: LabelStats, c: float = SVM_C, gamma: float | None = None) -> DataFrame:
    """``label_p, label_q, intercept`` for every pair of training labels p < q."""
    spark = word_maps.sparkSession
    pairs = spark.createDataFrame(label_pairs(stats), "label_p string, label_q string")
    return solve_pair_intercepts(svm_difference_histogram(word_maps, stats), pairs, svm_c_prime(stats, c, gamma))


def collect_intercepts(intercepts: DataFrame) -> dict[tuple[str, str], float]:
    rows = collect_bounded(intercepts, max_rows=MAX_LABELS * MAX_LABELS, what="label pairs")
    return {(r["label_p"], r["label_q"]): float(r["intercept"]) for r in rows}


def add_svm(
    df: DataFrame, stats: LabelStats, intercepts: dict[tuple[str, str], float], c_prime: float, name: str = "svm"
) -> DataFrame:
    """Add the one-vs-one majority vote (ties: alphabetically first label) to rows with ``_n``."""
    ps, qs = _pair_indexes(stats)
    if not ps:
        return df.withColumn(name, F.lit(stats.labels[0] if stats.labels else None).cast("string"))
    p_idx, q_idx = _ints(ps), _ints(qs)
    b = _doubles([intercepts[(stats.labels[p], stats.labels[q])] for p, q in zip(ps, qs)])
    n = F.col(COUNTS)

    def winner(k):
        p, q = F.get(p_idx, k), F.get(q_idx, k)
        f = F.get(b, k) + F.lit(c_prime) * (F.get(n, p) - F.get(n, q))
        f = F.least(F.greatest(f, F.lit(-1.0)), F.lit(1.0))
        return F.when(f > 0, p).otherwise(q)

    df = df.withColumn("_svm_w", F.transform(F.sequence(F.lit(0), F.lit(len(ps) - 1)), winner))
    votes = F.transform(
        F.sequence(F.lit(0), F.lit(stats.k - 1)),
        lambda c: F.size(F.filter(F.col("_svm_w"), lambda w: w == c)).cast("double"),
    )
    df = df.withColumn("_svm_best", _pick(votes, stats, prefer_last=False, rounded=False))
    return _finish(df, "_svm_best", name, False, ["_svm_w"])


def svm_predict(word_maps: DataFrame, stats: LabelStats, intercepts: dict[tuple[str, str], float], c_prime: float) -> DataFrame:
    """``word, prediction`` by one-vs-one majority vote."""
    df = add_svm(with_count_vector(word_maps, stats), stats, intercepts, c_prime, "prediction")
    return df.select("word", "prediction")


# --------------------------------------------------------------------------- one-hot encoding


def encode_features(samples: DataFrame, vocabulary: DataFrame, index_col: str = "feature_index") -> DataFrame:
    """Add the one-hot feature index of each sample's word, null for a word outside the
    training vocabulary.

    Each sample has exactly one feature, so its one-hot vector is fully described by the
    position of its single 1; ``vocabulary`` (``word, feature_index``) comes from
    ``dense_index`` over the training words, which assigns indexes in parallel with no cap on
    the vocabulary size. The lookup is an equi-join that AQE broadcasts when the vocabulary
    is small and shuffles otherwise.
    """
    return samples.join(vocabulary.select("word", index_col), "word", "left").select(*samples.columns, index_col)


# --------------------------------------------------------------------------- applying models


def strip_labels(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """The rows a model is asked to label: ``label`` removed, the row key and word kept."""
    return rows.drop(label_col)


def words_with_maps(rows: DataFrame, word_maps: DataFrame) -> DataFrame:
    """Distinct words of ``rows`` with their training count maps (null for unseen words).

    Predictions are made from the word alone, never from the row's label.
    """
    return strip_labels(rows).select("word").distinct().join(word_maps, "word", "left")


def attach_predictions(rows: DataFrame, per_word: DataFrame) -> DataFrame:
    """Give every sample its word's prediction columns (an equi-join on word)."""
    return rows.join(per_word, "word", "inner")


# --------------------------------------------------------------------------- reports


def informative_words(counts: DataFrame, stats: LabelStats, k: int = 10, alpha: float = NB_SMOOTHING) -> DataFrame:
    """The ``k`` words whose naive Bayes likelihood varies most across the labels they occur in.

    ``rank, word, top_label, bottom_label, ratio``; words seen under a single label are left
    out. The top-k is a global ``TakeOrderedAndProject`` (each task keeps its local top k).
    """
    total = F.create_map(*[x for c in stats.labels for x in (F.lit(c), F.lit(float(stats.totals[c])))])
    p = (F.col("n") + alpha) / (F.try_element_at(total, F.col("label")) + alpha * stats.vocab_size)
    per_word = (
        counts.select("word", "label", p.alias("p"))
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.max(F.struct("p", "label")).alias("top"),
            F.min(F.struct("p", "label")).alias("bottom"),
        )
        .where(F.col("labels") >= 2)
        .select(
            "word",
            F.col("top.label").alias("top_label"),
            F.col("bottom.label").alias("bottom_label"),
            (F.col("top.p") / F.col("bottom.p")).alias("ratio"),
        )
    )
    order = [F.round("ratio", DECIMALS).desc(), F.col("word").asc()]
    top = per_word.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "word",
        "top_label",
        "bottom_label",
        "ratio",
    )


def top_label_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``label, rank, word, n``: each label's ``k`` most frequent training words, ties by word.

    A ``row_number() <= k`` filter lets each task keep only its local top ``k`` per label
    before the shuffle, so a label's whole vocabulary never meets in one task.
    """
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "word", F.col("n").cast("bigint"))
    )


def accuracy_by_split(predictions: DataFrame, models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    """``model, split, correct, total, accuracy`` from samples carrying ``is_train``, ``label``
    and one ``<model>`` prediction column per model. One aggregation pass; always two rows per
    model, with accuracy null when a split is empty."""
    aggs = []
    for model in models:
        ok = F.col(model) == F.col("label")
        for split, flag in (("train", F.col("is_train")), ("test", ~F.col("is_train"))):
            aggs.append(F.count_if(flag & ok).alias(f"{model}__{split}__correct"))
            aggs.append(F.count_if(flag).alias(f"{model}__{split}__total"))
    counts = predictions.agg(*aggs)
    entries = ", ".join(
        f"'{m}', '{s}', {m}__{s}__correct, {m}__{s}__total" for m in models for s in ("train", "test")
    )
    return counts.selectExpr(f"stack({2 * len(models)}, {entries}) AS (model, split, correct, total)").select(
        "model",
        "split",
        F.col("correct").cast("bigint"),
        F.col("total").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")).alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame, models: tuple[str, ...] = MODEL_NAMES) -> DataFrame:
    """``model, label, prediction, samples``: how often each true label got each prediction.

    The model columns are unpivoted with ``stack`` and counted in one hash aggregate; the
    partial aggregate leaves at most models x labels x labels rows per task before the shuffle.
    """
    entries = ", ".join(f"'{m}', {m}" for m in models)
    unpivoted = predictions.selectExpr("label", f"stack({len(models)}, {entries}) AS (model, prediction)")
    return unpivoted.groupBy("model", "label", "prediction").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples")
    )


def label_precision_recall(matrix: DataFrame) -> DataFrame:
    """``model, label, true_positives, predicted, actual, precision, recall, f1`` per model and
    label, from a ``confusion_matrix``.

    A label counts if it occurs as a true label or as a prediction. ``predicted`` and
    ``actual`` are the label's column and row totals; a ratio with a zero denominator is
    null. The matrix holds at most models x labels x labels rows, so this is a small
    aggregate.
    """
    as_label = matrix.select("model", F.col("label"), F.col("samples").alias("actual_n"),
                             F.lit(0).cast("bigint").alias("predicted_n"),
                             F.when(F.col("label") == F.col("prediction"), F.col("samples")).otherwise(0).alias("tp"))
    as_prediction = matrix.select("model", F.col("prediction").alias("label"), F.lit(0).cast("bigint").alias("actual_n"),
                                  F.col("samples").alias("predicted_n"), F.lit(0).cast("bigint").alias("tp"))
    totals = as_label.unionByName(as_prediction).groupBy("model", "label").agg(
        F.sum("tp").cast("bigint").alias("true_positives"),
        F.sum("predicted_n").cast("bigint").alias("predicted"),
        F.sum("actual_n").cast("bigint").alias("actual"),
    )
    precision = F.try_divide(F.col("true_positives").cast("double"), F.col("predicted").cast("double"))
    recall = F.try_divide(F.col("true_positives").cast("double"), F.col("actual").cast("double"))
    with_ratios = totals.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_ratios.select("*", F.when(F.col("true_positives") > 0, f1).otherwise(
        F.when(F.col("precision").isNotNull() & F.col("recall").isNotNull(), F.lit(0.0))).alias("f1"))

"""Text jobs: labeled posts -> word samples -> exact seeded split -> four word classifiers.

Each ``run_*`` function takes a SparkSession and the folder holding ``posts`` and
``stop_words`` and returns its result. The samples, the split and the count table are
stored as tables under a fresh run folder in the shared folder (``spark.checkpoint.dir``),
which cuts the lineage between the stages and lets every model start from stored data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import wordmodels as M
from weblex.operators.samples import WORD_SAMPLES_SQL, post_tokens, profile_table, word_samples
from weblex.operators.split import dense_index, split_sql, split_train_test
from weblex.session import new_run_dir, store_table, store_tables
from weblex.sources.tables import read_table

SAMPLE_COLUMNS = ["doc_id", "pos", "word", "label"]


def prepare_split(posts: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Store the word samples and their train/test split; return the stored split."""
    samples = store_table(word_samples(posts, stop_words), f"{out_dir}/word_samples")
    return store_table(split_train_test(samples), f"{out_dir}/split")


@dataclass
class FittedCounts:
    """The stored split and the count table every model is built from."""

    out_dir: str
    split: DataFrame
    counts: DataFrame
    word_maps: DataFrame
    stats: M.LabelStats

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.split.where(~F.col("is_train"))


def fit_counts(split: DataFrame, out_dir: str) -> FittedCounts:
    counts = store_table(M.label_word_counts(split.where(F.col("is_train"))), f"{out_dir}/label_word_counts")
    word_maps = store_table(M.word_count_maps(counts), f"{out_dir}/word_count_maps")
    return FittedCounts(out_dir, split, counts, word_maps, M.label_stats(counts, word_maps))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _posts(spark, data_dir), read_table(spark, data_dir, "stop_words")


def _split(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    out_dir = new_run_dir(spark, job)
    return prepare_split(*_inputs(spark, data_dir), out_dir), out_dir


def _fitted(spark: SparkSession, data_dir: str, job: str) -> FittedCounts:
    split, out_dir = _split(spark, data_dir, job)
    return fit_counts(split, out_dir)


# --------------------------------------------------------------------------- preparation


def run_profile_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(read_table(spark, data_dir, "posts"))


def run_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_tokens(_posts(spark, data_dir))


def run_word_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_samples(*_inputs(spark, data_dir))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir, "train-test-split")
    return split.select(*SAMPLE_COLUMNS, "shuffle_key", "is_train")


def run_label_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir, "label-sample-counts")
    return split.groupBy("label").agg(
        F.count_if(F.col("is_train")).cast("bigint").alias("train_samples"),
        F.count_if(~F.col("is_train")).cast("bigint").alias("test_samples"),
    )


def run_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir, "known-labels")
    return split.where(F.col("is_train")).select("label").distinct()


def run_label_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(spark, data_dir, "label-word-counts").counts.select("label", "word", F.col("n").cast("bigint"))


def run_word_feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot feature index per training word (0..V-1), assigned in parallel by hash bucket."""
    split, out_dir = _split(spark, data_dir, "word-feature-vocabulary")
    words = store_table(split.where(F.col("is_train")).select("word").distinct(), f"{out_dir}/vocabulary_words")
    return dense_index(words, "word", "feature_index").select("word", "feature_index")


def unseen_word_rate(split: DataFrame) -> DataFrame:
    """Test samples, those whose word never occurs in training, and their share."""
    train_words = split.where(F.col("is_train")).select("word").distinct().withColumn("_seen", F.lit(True))
    test = split.where(~F.col("is_train")).join(train_words, "word", "left")
    return test.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_samples"),
        F.count_if(F.col("_seen").isNull()).cast("bigint").alias("unseen_samples"),
    ).select(
        "test_samples",
        "unseen_samples",
        F.try_divide(F.col("unseen_samples").cast("double"), F.col("test_samples").cast("double")).alias("unseen_share"),
    )


def run_unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    split, _ = _split(spark, data_dir, "unseen-word-rate")
    return unseen_word_rate(split)


# --------------------------------------------------------------------------- models


def _predictions(fitted: FittedCounts, rows: DataFrame, per_word: DataFrame, with_posterior: bool) -> DataFrame:
    cols = [*SAMPLE_COLUMNS, "prediction"] + (["posterior"] if with_posterior else [])
    return M.attach_predictions(rows, per_word).select(*cols)


def run_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "naive-bayes-model")
    return M.naive_bayes_model(fitted.word_maps, fitted.stats)


def run_naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "naive-bayes-predictions")
    per_word = M.naive_bayes_predict(M.words_with_maps(fitted.test, fitted.word_maps), fitted.stats)
    return _predictions(fitted, fitted.test, per_word, True)


def run_decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "decision-tree-model")
    return M.decision_tree_model(fitted.counts, fitted.stats)


def run_decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "decision-tree-predictions")
    per_word = M.decision_tree_predict(M.words_with_maps(fitted.test, fitted.word_maps), fitted.stats)
    return _predictions(fitted, fitted.test, per_word, False)


def run_bernoulli_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "bernoulli-nb-model")
    absent = M.bernoulli_absent_sums(fitted.counts, fitted.stats)
    return M.bernoulli_nb_model(fitted.word_maps, fitted.stats, absent)


def run_bernoulli_nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "bernoulli-nb-predictions")
    absent = M.bernoulli_absent_sums(fitted.counts, fitted.stats)
    per_word = M.bernoulli_nb_predict(M.words_with_maps(fitted.test, fitted.word_maps), fitted.stats, absent)
    return _predictions(fitted, fitted.test, per_word, True)


def run_svm_pair_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "svm-pair-intercepts")
    return M.svm_pair_intercepts(fitted.word_maps, fitted.stats)


def run_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "svm-predictions")
    intercepts = M.collect_intercepts(M.svm_pair_intercepts(fitted.word_maps, fitted.stats))
    per_word = M.svm_predict(
        M.words_with_maps(fitted.test, fitted.word_maps), fitted.stats, intercepts, M.svm_c_prime(fitted.stats)
    )
    return _predictions(fitted, fitted.test, per_word, False)


def run_top_label_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent training words of every label."""
    return M.top_label_words(_fitted(spark, data_dir, "top-label-words").counts, k=10)


def run_informative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = _fitted(spark, data_dir, "informative-words")
    return M.informative_words(fitted.counts, fitted.stats, k=10)


def majority_label_baseline(fitted: FittedCounts) -> DataFrame:
    label = fitted.stats.majority_label()
    return fitted.test.agg(
        F.count_if(F.col("label") == F.lit(label)).cast("bigint").alias("correct"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).select(
        F.lit(label).cast("string").alias("label"),
        "correct",
        "total",
        F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")).alias("accuracy"),
    )


def run_majority_label_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return majority_label_baseline(_fitted(spark, data_dir, "majority-label-baseline"))


# --------------------------------------------------------------------------- all models at once


def with_all_models(word_maps: DataFrame, fitted: FittedCounts) -> tuple[DataFrame, dict, dict]:
    """Add the four models' predictions (and the two posteriors) to per-word rows.

    Returns the frame, the SVM intercepts and the Bernoulli absent-word sums.
    """
    stats = fitted.stats
    # Two small, independent aggregates over the stored count tables, run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        absent = pool.submit(M.bernoulli_absent_sums, fitted.counts, stats)
        intercepts = pool.submit(
            lambda: M.collect_intercepts(M.svm_pair_intercepts(fitted.word_maps, stats))
        )
        absent, intercepts = absent.result(), intercepts.result()
    df = M.with_count_vector(word_maps, stats)
    df = M.add_naive_bayes(df, stats)
    df = M.add_decision_tree(df, stats)
    df = M.add_bernoulli_nb(df, stats, absent)
    df = M.add_svm(df, stats, intercepts, M.svm_c_prime(stats))
    cols = ["naive_bayes", "naive_bayes_posterior", "decision_tree", "bernoulli_nb", "bernoulli_nb_posterior", "svm"]
    return df.select("word", *cols), intercepts, absent


def model_accuracy(fitted: FittedCounts) -> DataFrame:
    """Correct, total and accuracy of every model on the training and the test rows.

    The four models are evaluated once per distinct word, joined to the samples once, and
    scored in a single aggregation.
    """
    per_word, _, _ = with_all_models(M.words_with_maps(fitted.split, fitted.word_maps), fitted)
    scored = M.attach_predictions(fitted.split, per_word)
    return M.accuracy_by_split(scored)


def run_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_accuracy(_fitted(spark, data_dir, "model-accuracy"))


def model_confusion_matrix(fitted: FittedCounts) -> DataFrame:
    """Per model, test samples by true label and predicted label (only pairs that occur)."""
    per_word, _, _ = with_all_models(M.words_with_maps(fitted.test, fitted.word_maps), fitted)
    return M.confusion_matrix(M.attach_predictions(fitted.test, per_word))


def run_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_confusion_matrix(_fitted(spark, data_dir, "model-confusion-matrix"))


def run_label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classifier and label: precision, recall and F1 on the held-out samples."""
    return M.label_precision_recall(model_confusion_matrix(_fitted(spark, data_dir, "label-precision-recall")))


def emotion_word_classifier_benchmark(posts: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Whole text job. Stores, under ``out_dir``: the word samples and the split, the count
    table, each model's parameters, the per-model test predictions, the most informative
    words and the accuracy table. Returns the test accuracy of each model."""
    split = prepare_split(posts, stop_words, out_dir)
    fitted = fit_counts(split, out_dir)
    stats = fitted.stats
    per_word, intercepts, absent = with_all_models(M.words_with_maps(split, fitted.word_maps), fitted)

    spark = posts.sparkSession
    svm = spark.createDataFrame(
        [(p, q, b) for (p, q), b in sorted(intercepts.items())], "label_p string, label_q string, intercept double"
    )
    # Model parameters, the informative words and the per-word predictions do not depend on
    # one another: they are written side by side.
    stored = store_tables({
        f"{out_dir}/model_naive_bayes": M.naive_bayes_model(fitted.word_maps, stats),
        f"{out_dir}/model_decision_tree": M.decision_tree_model(fitted.counts, stats),
        f"{out_dir}/model_bernoulli_nb": M.bernoulli_nb_model(fitted.word_maps, stats, absent),
        f"{out_dir}/model_svm_intercepts": svm,
        f"{out_dir}/informative_words": M.informative_words(fitted.counts, stats, k=10),
        f"{out_dir}/word_predictions": per_word,
    })
    per_word = stored[f"{out_dir}/word_predictions"]
    scored = M.attach_predictions(split, per_word)
    test = scored.where(~F.col("is_train"))
    outputs = {}
    for model in M.MODEL_NAMES:
        extra = [F.col(f"{model}_posterior").alias("posterior")] if f"{model}_posterior" in per_word.columns else []
        outputs[f"{out_dir}/test_predictions_{model}"] = test.select(
            *SAMPLE_COLUMNS, F.col(model).alias("prediction"), *extra
        )
    outputs[f"{out_dir}/model_accuracy"] = M.accuracy_by_split(scored)
    accuracy = store_tables(outputs)[f"{out_dir}/model_accuracy"]
    return accuracy.where(F.col("split") == "test").select("model", "correct", "total", "accuracy")


def run_emotion_word_classifier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return emotion_word_classifier_benchmark(
        *_inputs(spark, data_dir), new_run_dir(spark, "emotion-word-classifier-benchmark")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results, used by the tests as an independent check.
# The models are computed there by brute force over the full label x word table, and the
# SVM intercepts by evaluating the piecewise-linear equation at its breakpoints.
# ---------------------------------------------------------------------------------------

TRAIN_TEST_SPLIT_SQL = split_sql(WORD_SAMPLES_SQL)

_COUNTS_CTES = f"""
split AS ({TRAIN_TEST_SPLIT_SQL}),
cnt AS (SELECT label, word, count(*) AS n FROM split WHERE is_train GROUP BY label, word),
lab AS (SELECT label, sum(n) AS nc FROM cnt GROUP BY label),
vocab AS (SELECT DISTINCT word FROM cnt),
g AS (SELECT sum(nc) AS big_n, count(*) AS k, (SELECT count(*) FROM vocab) AS v FROM lab),
maj AS (SELECT label FROM lab ORDER BY nc DESC, label DESC LIMIT 1),
test AS (SELECT * FROM split WHERE NOT is_train)
"""

LABEL_SAMPLE_COUNTS_SQL = f"""
WITH {_COUNTS_CTES}
SELECT label, (count(*) FILTER (WHERE is_train))::BIGINT AS train_samples,
       (count(*) FILTER (WHERE NOT is_train))::BIGINT AS test_samples
FROM split GROUP BY label
"""

KNOWN_LABELS_SQL = f"WITH {_COUNTS_CTES} SELECT label FROM lab"

LABEL_WORD_COUNTS_SQL = f"WITH {_COUNTS_CTES} SELECT label, word, n::BIGINT AS n FROM cnt"

UNSEEN_WORD_RATE_SQL = f"""
WITH {_COUNTS_CTES}
SELECT count(*)::BIGINT AS test_samples,
       (count(*) FILTER (WHERE word NOT IN (SELECT word FROM vocab)))::BIGINT AS unseen_samples,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE word NOT IN (SELECT word FROM vocab)))::DOUBLE / count(*) END AS unseen_share
FROM test
"""

MAJORITY_LABEL_BASELINE_SQL = f"""
WITH {_COUNTS_CTES}
SELECT (SELECT label FROM maj) AS label,
       (count(*) FILTER (WHERE label = (SELECT label FROM maj)))::BIGINT AS correct,
       count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = (SELECT label FROM maj)))::DOUBLE / count(*) END AS accuracy
FROM test
"""

_FULL_TABLE = """
full_t AS (
  SELECT l.label, w.word, l.nc, coalesce(c.n, 0) AS n
  FROM lab l CROSS JOIN vocab w LEFT JOIN cnt c ON c.label = l.label AND c.word = w.word)
"""

NAIVE_BAYES_MODEL_SQL = f"""
WITH {_COUNTS_CTES}, {_FULL_TABLE}
SELECT label, word, (nc + 0.5) / (g.big_n + 0.5 * g.k) AS prior, (n + 0.5) / (nc + 0.5 * g.v) AS likelihood
FROM full_t, g
"""

BERNOULLI_NB_MODEL_SQL = f"""
WITH {_COUNTS_CTES}, {_FULL_TABLE}
SELECT label, word, (n + 1.0) / (nc + 2) AS theta, ln(nc / g.big_n) AS log_prior,
       sum(ln(1 - (n + 1.0) / (nc + 2))) OVER (PARTITION BY label) AS absent_sum
FROM full_t, g
"""

DECISION_TREE_MODEL_SQL = f"""
WITH {_COUNTS_CTES}
SELECT word, label AS leaf_label FROM (
  SELECT word, label, row_number() OVER (PARTITION BY word ORDER BY n DESC, label DESC) AS rn FROM cnt)
WHERE rn = 1
UNION ALL SELECT NULL, (SELECT label FROM maj)
"""

# Per test word and label: the word's count (0 if unseen) and whether training saw the word.
_TEST_WORD_LABELS = """
tw AS (SELECT DISTINCT word FROM test),
twl AS (
  SELECT tw.word, l.label, l.nc, coalesce(c.n, 0) AS n, tw.word IN (SELECT word FROM vocab) AS seen
  FROM tw CROSS JOIN lab l LEFT JOIN cnt c ON c.word = tw.word AND c.label = l.label)
"""

_NB_BEST = """
nb_s AS (SELECT word, label, ((nc + 0.5) / (g.big_n + 0.5 * g.k)) * ((n + 0.5) / (nc + 0.5 * g.v)) AS s FROM twl, g),
nb_p AS (SELECT word, label, s / sum(s) OVER (PARTITION BY word) AS p FROM nb_s),
nb AS (SELECT word, label AS prediction, p AS posterior FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(p, 9) DESC, label DESC) AS rn FROM nb_p) WHERE rn = 1)
"""

NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH {_COUNTS_CTES}, {_TEST_WORD_LABELS}, {_NB_BEST}
SELECT t.doc_id, t.pos, t.word, t.label, nb.prediction, nb.posterior FROM test t JOIN nb USING (word)
"""

_ABSENT = f"""
{_FULL_TABLE},
absent AS (SELECT label, sum(ln(1 - (n + 1.0) / (nc + 2))) AS a FROM full_t GROUP BY label)
"""

_BNB_BEST = """
bnb_s AS (
  SELECT twl.word, twl.label,
         ln(twl.nc / g.big_n) + absent.a
           + CASE WHEN seen THEN ln(((n + 1.0) / (twl.nc + 2)) / (1 - (n + 1.0) / (twl.nc + 2))) ELSE 0 END AS s
  FROM twl JOIN absent USING (label), g),
bnb_e AS (SELECT word, label, exp(s - max(s) OVER (PARTITION BY word)) AS e FROM bnb_s),
bnb_p AS (SELECT word, label, e / sum(e) OVER (PARTITION BY word) AS p FROM bnb_e),
bnb AS (SELECT word, label AS prediction, p AS posterior FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(p, 9) DESC, label DESC) AS rn FROM bnb_p) WHERE rn = 1)
"""

BERNOULLI_NB_PREDICTIONS_SQL = f"""
WITH {_COUNTS_CTES}, {_ABSENT}, {_TEST_WORD_LABELS}, {_BNB_BEST}
SELECT t.doc_id, t.pos, t.word, t.label, bnb.prediction, bnb.posterior FROM test t JOIN bnb USING (word)
"""

_TREE_BEST = """
leaf AS (SELECT word, label AS leaf_label FROM (
  SELECT word, label, row_number() OVER (PARTITION BY word ORDER BY n DESC, label DESC) AS rn FROM cnt) WHERE rn = 1)
"""

DECISION_TREE_PREDICTIONS_SQL = f"""
WITH {_COUNTS_CTES}, {_TREE_BEST}
SELECT t.doc_id, t.pos, t.word, t.label, coalesce(leaf.leaf_label, (SELECT label FROM maj)) AS prediction
FROM test t LEFT JOIN leaf USING (word)
"""

# SVM: S(b) = sum_w clip(C' d(w), -1 - b, 1 - b) is piecewise linear between the breakpoints
# -1 - C'd and 1 - C'd; evaluate it there, then take the midpoint of the zero breakpoints or
# interpolate across the sign change.
_SVM_INTERCEPTS = """
pairs AS (SELECT a.label AS p, b.label AS q FROM lab a JOIN lab b ON a.label < b.label),
hist AS (
  SELECT pairs.p, pairs.q, fp.n - fq.n AS d, count(*) AS m
  FROM pairs JOIN full_t fp ON fp.label = pairs.p JOIN full_t fq ON fq.label = pairs.q AND fq.word = fp.word
  WHERE fp.n <> fq.n GROUP BY ALL),
cp AS (SELECT 1 - exp(-2.0 / v) AS c FROM g),
bp AS (
  SELECT DISTINCT p, q, b FROM (
    SELECT p, q, unnest([-1 - c * d, 1 - c * d]) AS b FROM hist, cp
    UNION ALL SELECT p, q, -1.0 FROM pairs UNION ALL SELECT p, q, 1.0 FROM pairs)
  WHERE b BETWEEN -1 AND 1),
sv AS (
  SELECT bp.p, bp.q, bp.b, coalesce(sum(hist.m * least(greatest(cp.c * hist.d, -1 - bp.b), 1 - bp.b)), 0) AS s
  FROM bp CROSS JOIN cp LEFT JOIN hist ON hist.p = bp.p AND hist.q = bp.q GROUP BY bp.p, bp.q, bp.b),
zero AS (SELECT p, q, (min(b) + max(b)) / 2 AS root FROM sv WHERE abs(s) <= 1e-9 GROUP BY p, q),
seg AS (SELECT p, q, b, s, lead(b) OVER w AS b2, lead(s) OVER w AS s2 FROM sv WINDOW w AS (PARTITION BY p, q ORDER BY b)),
crossing AS (SELECT p, q, min(b - s * (b2 - b) / (s2 - s)) AS root FROM seg WHERE s > 1e-9 AND s2 < -1e-9 GROUP BY p, q),
intercepts AS (
  SELECT pairs.p AS label_p, pairs.q AS label_q, coalesce(zero.root, crossing.root) AS intercept
  FROM pairs LEFT JOIN zero USING (p, q) LEFT JOIN crossing USING (p, q))
"""

SVM_PAIR_INTERCEPTS_SQL = f"WITH {_COUNTS_CTES}, {_FULL_TABLE}, {_SVM_INTERCEPTS} SELECT label_p, label_q, intercept FROM intercepts"

_SVM_BEST = """
votes AS (
  SELECT tw.word, CASE WHEN least(greatest(i.intercept + cp.c * (coalesce(cp_.n, 0) - coalesce(cq_.n, 0)), -1), 1) > 0
                       THEN i.label_p ELSE i.label_q END AS winner
  FROM tw CROSS JOIN intercepts i CROSS JOIN cp
  LEFT JOIN cnt cp_ ON cp_.word = tw.word AND cp_.label = i.label_p
  LEFT JOIN cnt cq_ ON cq_.word = tw.word AND cq_.label = i.label_q),
tally AS (
  SELECT tw.word, lab.label, count(votes.winner) AS n
  FROM tw CROSS JOIN lab LEFT JOIN votes ON votes.word = tw.word AND votes.winner = lab.label GROUP BY ALL),
svm AS (SELECT word, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, label ASC) AS rn FROM tally) WHERE rn = 1)
"""

SVM_PREDICTIONS_SQL = f"""
WITH {_COUNTS_CTES}, {_FULL_TABLE}, {_SVM_INTERCEPTS}, tw AS (SELECT DISTINCT word FROM test), {_SVM_BEST}
SELECT t.doc_id, t.pos, t.word, t.label, svm.prediction FROM test t JOIN svm USING (word)
"""

INFORMATIVE_WORDS_SQL = f"""
WITH {_COUNTS_CTES},
pw AS (SELECT word, label, (n + 0.5) / (nc + 0.5 * g.v) AS p FROM cnt JOIN lab USING (label), g),
agg AS (
  SELECT word, count(*) AS labels, arg_max(label, (p, label)) AS top_label, arg_min(label, (p, label)) AS bottom_label,
         max(p) / min(p) AS ratio
  FROM pw GROUP BY word HAVING count(*) >= 2)
SELECT (row_number() OVER (ORDER BY round(ratio, 9) DESC, word ASC))::INTEGER AS rank, word, top_label, bottom_label, ratio
FROM agg ORDER BY round(ratio, 9) DESC, word ASC LIMIT 10
"""

# Every model scored on both splits: predictions per distinct word of the whole split.
MODEL_ACCURACY_SQL = f"""
WITH {_COUNTS_CTES}, {_ABSENT}, {_SVM_INTERCEPTS},
tw AS (SELECT DISTINCT word FROM split),
twl AS (
  SELECT tw.word, l.label, l.nc, coalesce(c.n, 0) AS n, tw.word IN (SELECT word FROM vocab) AS seen
  FROM tw CROSS JOIN lab l LEFT JOIN cnt c ON c.word = tw.word AND c.label = l.label),
{_NB_BEST}, {_BNB_BEST}, {_TREE_BEST}, {_SVM_BEST},
scored AS (
  SELECT s.is_train, s.label, nb.prediction AS naive_bayes,
         coalesce(leaf.leaf_label, (SELECT label FROM maj)) AS decision_tree,
         bnb.prediction AS bernoulli_nb, svm.prediction AS svm
  FROM split s JOIN nb USING (word) JOIN bnb USING (word) JOIN svm USING (word) LEFT JOIN leaf USING (word)),
long AS (
  SELECT 'naive_bayes' AS model, is_train, naive_bayes = label AS ok FROM scored
  UNION ALL SELECT 'decision_tree', is_train, decision_tree = label FROM scored
  UNION ALL SELECT 'bernoulli_nb', is_train, bernoulli_nb = label FROM scored
  UNION ALL SELECT 'svm', is_train, svm = label FROM scored),
grid AS (SELECT * FROM (VALUES ('naive_bayes'), ('decision_tree'), ('bernoulli_nb'), ('svm')) m(model),
                       (VALUES ('train', true), ('test', false)) s(split, flag))
SELECT grid.model, grid.split, (count(long.ok) FILTER (WHERE long.ok))::BIGINT AS correct,
       count(long.ok)::BIGINT AS total,
       CASE WHEN count(long.ok) = 0 THEN NULL
            ELSE (count(long.ok) FILTER (WHERE long.ok))::DOUBLE / count(long.ok) END AS accuracy
FROM grid LEFT JOIN long ON long.model = grid.model AND long.is_train = grid.flag
GROUP BY grid.model, grid.split
"""

EMOTION_WORD_CLASSIFIER_BENCHMARK_SQL = f"""
SELECT model, correct, total, accuracy FROM ({MODEL_ACCURACY_SQL}) WHERE split = 'test'
"""

MODEL_CONFUSION_MATRIX_SQL = f"""
WITH {_COUNTS_CTES}, {_ABSENT}, {_SVM_INTERCEPTS}, {_TEST_WORD_LABELS},
{_NB_BEST}, {_BNB_BEST}, {_TREE_BEST}, {_SVM_BEST},
scored AS (
  SELECT t.label, nb.prediction AS naive_bayes,
         coalesce(leaf.leaf_label, (SELECT label FROM maj)) AS decision_tree,
         bnb.prediction AS bernoulli_nb, svm.prediction AS svm
  FROM test t JOIN nb USING (word) JOIN bnb USING (word) JOIN svm USING (word) LEFT JOIN leaf USING (word)),
long AS (
  SELECT 'naive_bayes' AS model, label, naive_bayes AS prediction FROM scored
  UNION ALL SELECT 'decision_tree', label, decision_tree FROM scored
  UNION ALL SELECT 'bernoulli_nb', label, bernoulli_nb FROM scored
  UNION ALL SELECT 'svm', label, svm FROM scored)
SELECT model, label, prediction, count(*)::BIGINT AS samples FROM long GROUP BY model, label, prediction
"""

LABEL_PRECISION_RECALL_SQL = f"""
WITH m AS ({MODEL_CONFUSION_MATRIX_SQL}),
t AS (
  SELECT model, label, sum(CASE WHEN label = prediction THEN samples ELSE 0 END) AS tp,
         sum(samples) AS actual, 0 AS predicted FROM m GROUP BY model, label
  UNION ALL
  SELECT model, prediction, 0, 0, sum(samples) FROM m GROUP BY model, prediction),
g AS (
  SELECT model, label, sum(tp)::BIGINT AS true_positives, sum(predicted)::BIGINT AS predicted,
         sum(actual)::BIGINT AS actual FROM t GROUP BY model, label),
r AS (
  SELECT *, CASE WHEN predicted = 0 THEN NULL ELSE true_positives::DOUBLE / predicted END AS precision,
            CASE WHEN actual = 0 THEN NULL ELSE true_positives::DOUBLE / actual END AS recall FROM g)
SELECT model, label, true_positives, predicted, actual, precision, recall,
       CASE WHEN true_positives > 0 THEN 2 * precision * recall / (precision + recall)
            WHEN precision IS NOT NULL AND recall IS NOT NULL THEN 0.0 END AS f1
FROM r
"""

TOP_LABEL_WORDS_SQL = f"""
WITH {_COUNTS_CTES}
SELECT label, rank::INTEGER AS rank, word, n::BIGINT AS n FROM (
  SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word ASC) AS rank FROM cnt)
WHERE rank <= 10
"""

"""Whole posts: labeled by all of their words, and encoded for training other models.

The naive Bayes model over single words is stored as one row of log likelihoods for each word.
A post's score for a label is the sum of its words' log likelihoods and the label's log prior, so
it never underflows, however long the post. Posts are labeled from the stored model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import wordmodels as M
from weblex.operators.samples import PLACEHOLDER_LABEL, WORD_SAMPLES_SQL, tokens_sql, word_samples
from weblex.operators.split import ordered_index, split_sql, split_train_test
from weblex.plans.text import fit_counts, prepare_split
from weblex.session import checked_broadcast, collect_bounded, new_run_dir, store_table, store_tables
from weblex.sources.tables import read_table

# --------------------------------------------------------------------------- the stored model


def store_text_model(train: DataFrame, out_dir: str) -> str:
    """Train naive Bayes on word samples (``label``, ``word``) and store it; returns its folder."""
    fitted = fit_counts(train.withColumn("is_train", F.lit(True)), out_dir)
    stats, alpha = fitted.stats, M.NB_SMOOTHING
    scores = [
        F.ln((F.get(M.COUNTS, i) + alpha) / (stats.totals[label] + alpha * stats.vocab_size))
        for i, label in enumerate(stats.labels)
    ]
    words = M.with_count_vector(fitted.word_maps, stats).select(
        "word", F.array(*scores).cast("array<double>").alias("log_likelihoods")
    )
    labels = [(i, label, math.log(M.nb_prior(stats, label))) for i, label in enumerate(stats.labels)]
    labels = train.sparkSession.createDataFrame(labels, "place int, label string, log_prior double")
    store_tables({f"{out_dir}/model/words": words, f"{out_dir}/model/labels": labels.coalesce(1)})
    return f"{out_dir}/model"


def label_texts(posts: DataFrame, stop_words: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Add ``known_words``, ``prediction`` and ``posterior`` to posts (``tweet_id``, ``sentiment``,
    ``content``), from the model stored in ``model_dir``.

    Every row is labeled, repeats included, whatever its own label. Words that the model doesn't
    know are ignored; without known words the priors decide. A model without labels gives nulls.
    """
    spark = posts.sparkSession
    labels = collect_bounded(spark.read.parquet(f"{model_dir}/labels"), M.MAX_LABELS, "labels")
    labels.sort(key=lambda row: row.place)
    # Stored, so that each row keeps its number.
    rows = store_table(
        posts.select("tweet_id", "sentiment", "content", F.monotonically_increasing_id().alias("row")),
        f"{out_dir}/numbered_posts",
    )
    words = word_samples(
        rows.select("row", "content", F.lit("any").alias("label")), stop_words, "row", "label", "content"
    )
    sums = [F.sum(F.get("log_likelihoods", F.lit(i))).alias(f"score_{i}") for i in range(len(labels))]
    scored = (
        words.join(spark.read.parquet(f"{model_dir}/words"), "word")
        .groupBy(F.col("doc_id").alias("row"))
        .agg(F.count(F.lit(1)).alias("known"), *sums)
    )
    found = rows.join(scored, "row", "left")
    kept = ["tweet_id", "sentiment", F.coalesce("known", F.lit(0)).cast("bigint").alias("known_words")]
    if not labels:
        nothing = F.lit(None)
        return found.select(*kept, nothing.cast("string").alias("prediction"), nothing.cast("double").alias("posterior"))
    scores = F.array(*[F.lit(r.log_prior) + F.coalesce(f"score_{i}", F.lit(0.0)) for i, r in enumerate(labels)])
    names = F.array(*[F.lit(row.label) for row in labels])
    found = found.select(*kept, scores.alias("scores"))
    found = found.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    found = found.withColumn("total", F.aggregate("odds", F.lit(0.0), lambda a, x: a + x))

    def entry(odds, i):
        posterior = odds / F.col("total")
        return F.struct(F.round(posterior, M.DECIMALS).alias("rounded"), F.get(names, i).alias("label"), posterior.alias("p"))

    # The highest rounded posterior; of equal ones, the alphabetically last label.
    found = found.withColumn("best", F.array_max(F.transform("odds", entry)))
    return found.select(
        "tweet_id", "sentiment", "known_words",
        F.col("best.label").alias("prediction"), F.col("best.p").alias("posterior"),
    )


def label_posts(posts: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Train on the labeled posts, store the model, and store every post with its most probable
    label as ``doc_id, sentiment, known_words, prediction, posterior``."""
    split = prepare_split(posts, stop_words, out_dir)
    model = store_text_model(split.where(F.col("is_train")), f"{out_dir}/training")
    labeled = label_texts(posts, stop_words, model, out_dir).withColumnRenamed("tweet_id", "doc_id")
    return store_table(labeled, f"{out_dir}/labeled_posts")


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "stop_words")


def run_label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post, unlabeled ones included, with its most probable emotion."""
    return label_posts(*_inputs(spark, data_dir), new_run_dir(spark, "label-posts"))


# --------------------------------------------------------------------------- held-out posts


def post_classifier_benchmark(posts: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """``label, posts, predicted, correct, recall`` over held-out posts, and all of them under a
    null label. Three quarters of the labeled posts train; copies of a post count once, so none is
    on both sides."""
    labeled = posts.where(F.col("sentiment").isNotNull() & (F.col("sentiment") != PLACEHOLDER_LABEL))
    labeled = store_table(labeled.dropDuplicates(["tweet_id"]), f"{out_dir}/labeled")
    split = store_table(split_train_test(labeled, order_cols=("tweet_id",)), f"{out_dir}/split")
    train = store_table(word_samples(split.where(F.col("is_train")), stop_words), f"{out_dir}/word_samples")
    model = store_text_model(train, f"{out_dir}/training")
    found = label_texts(split.where(~F.col("is_train")), stop_words, model, out_dir)
    pairs = found.groupBy("sentiment", "prediction").agg(F.count(F.lit(1)).alias("n"))
    right = F.when(F.col("sentiment") == F.col("prediction"), F.col("n")).otherwise(0)
    none = F.lit(0).cast("bigint")
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("sentiment").alias("label"), F.col("n").alias("posts"), none.alias("predicted"), right.alias("correct")),
                F.struct(F.col("prediction").alias("label"), none.alias("posts"), F.col("n").alias("predicted"), none.alias("correct")),
            )
        ).alias("side")
    ).select("side.*").where(F.col("label").isNotNull())
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("posts", "predicted", "correct")]
    per_label = sides.groupBy("label").agg(*sums)
    overall = per_label.agg(*sums).select(F.lit(None).cast("string").alias("label"), "posts", "predicted", "correct")
    return per_label.unionByName(overall).withColumn(
        "recall", F.try_divide(F.col("correct").cast("double"), F.col("posts").cast("double"))
    )


def run_post_classifier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well whole posts never seen in training are labeled."""
    return post_classifier_benchmark(*_inputs(spark, data_dir), new_run_dir(spark, "post-classifier-benchmark"))


# --------------------------------------------------------------------------- encoded samples


def encoded_word_samples(posts: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """``doc_id, pos, is_train, label_index, features`` of every word sample.

    ``features`` lists the positions that are 1 in the sample's one-hot vector. Labels and words
    are numbered from the training rows alone, and both numberings are stored beside the samples,
    so that later samples can be encoded alike.
    """
    split = prepare_split(posts, stop_words, out_dir)
    train = split.where(F.col("is_train"))
    numbered = store_tables({
        f"{out_dir}/labels": ordered_index(train, "label", "label_index", f"{out_dir}/label_ranges"),
        f"{out_dir}/words": ordered_index(train, "word", "feature_index", f"{out_dir}/word_ranges"),
    })
    labels, words = numbered[f"{out_dir}/labels"], numbered[f"{out_dir}/words"]
    encoded = M.encode_features(split, words).join(checked_broadcast(labels), "label", "left")
    features = F.when(F.col("feature_index").isNull(), F.array().cast("array<int>")).otherwise(F.array("feature_index"))
    return store_table(
        encoded.select("doc_id", "pos", "is_train", "label_index", features.alias("features")), f"{out_dir}/encoded"
    )


def run_encoded_word_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All word samples as numbered labels and one-hot features."""
    return encoded_word_samples(*_inputs(spark, data_dir), new_run_dir(spark, "encoded-word-samples"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): likelihoods looked up for every word of every post.
# ---------------------------------------------------------------------------------------


def _labeling_sql(train: str, posts: str) -> str:
    """CTEs ending in ``best``: the prediction of each row of ``posts`` (``row``, ``tweet_id``,
    ``sentiment``), trained on the samples ``train`` (``label``, ``word``)."""
    tokens = tokens_sql("content IS NOT NULL").replace("tweet_id AS doc_id", "row AS doc_id").replace(
        "FROM posts", "FROM numbered"
    )
    return f"""
train AS ({train}),
cnt AS (SELECT label, word, count(*) AS n FROM train GROUP BY ALL),
lab AS (SELECT label, sum(n) AS nc FROM cnt GROUP BY label),
g AS (SELECT sum(nc) AS big_n, count(*) AS k, (SELECT count(DISTINCT word) FROM cnt) AS v FROM lab),
numbered AS ({posts}),
words AS (
  SELECT doc_id AS row, lower(token) AS word FROM ({tokens})
  WHERE length(token) >= 3 AND lower(token) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    AND lower(token) IN (SELECT word FROM cnt)),
known AS (SELECT row, count(*) AS known FROM words GROUP BY row),
sums AS (
  SELECT w.row, l.label, sum(ln((coalesce(c.n, 0) + 0.5) / (l.nc + 0.5 * g.v))) AS s
  FROM words w CROSS JOIN lab l CROSS JOIN g LEFT JOIN cnt c ON c.word = w.word AND c.label = l.label GROUP BY ALL),
scores AS (
  SELECT p.row, l.label, ln((l.nc + 0.5) / (g.big_n + 0.5 * g.k)) + coalesce(s.s, 0) AS s
  FROM numbered p CROSS JOIN lab l CROSS JOIN g LEFT JOIN sums s ON s.row = p.row AND s.label = l.label),
odds AS (SELECT row, label, exp(s - max(s) OVER (PARTITION BY row)) AS o FROM scores),
shares AS (SELECT row, label, o / sum(o) OVER (PARTITION BY row) AS p FROM odds),
best AS (
  SELECT n.row, n.tweet_id, n.sentiment, coalesce(k.known, 0) AS known_words, b.label AS prediction, b.p AS posterior
  FROM numbered n LEFT JOIN known k USING (row) LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY row ORDER BY round(p, 9) DESC, label DESC) AS rn FROM shares) b
  ON b.row = n.row AND b.rn = 1)
"""


_SPLIT = split_sql(WORD_SAMPLES_SQL)

LABEL_POSTS_SQL = f"""
WITH {_labeling_sql(f"SELECT label, word FROM ({_SPLIT}) WHERE is_train", "SELECT *, row_number() OVER () AS row FROM posts")}
SELECT tweet_id AS doc_id, sentiment, known_words::BIGINT AS known_words, prediction, posterior FROM best
"""

_HELD_OUT_POSTS = """
SELECT *, rn <= (m * 3) // 4 AS is_train FROM (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || tweet_id), tweet_id) AS rn, count(*) OVER () AS m
  FROM (SELECT DISTINCT * FROM posts WHERE sentiment <> 'empty'))
"""
_TRAINING_SAMPLES = f"""
SELECT label, word FROM ({WORD_SAMPLES_SQL.replace("FROM posts", f"FROM (SELECT * FROM ({_HELD_OUT_POSTS}) WHERE is_train)")})
"""

POST_CLASSIFIER_BENCHMARK_SQL = f"""
WITH {_labeling_sql(_TRAINING_SAMPLES, f"SELECT *, tweet_id AS row FROM ({_HELD_OUT_POSTS}) WHERE NOT is_train")},
sides AS (
  SELECT sentiment AS label, 1 AS posts, 0 AS predicted, (sentiment = prediction)::INT AS correct FROM best
  UNION ALL SELECT prediction, 0, 1, 0 FROM best WHERE prediction IS NOT NULL)
SELECT label, coalesce(sum(posts), 0)::BIGINT AS posts, coalesce(sum(predicted), 0)::BIGINT AS predicted,
       coalesce(sum(correct), 0)::BIGINT AS correct, sum(correct) / nullif(sum(posts), 0) AS recall
FROM sides GROUP BY GROUPING SETS ((label), ())
"""

ENCODED_WORD_SAMPLES_SQL = f"""
WITH s AS ({_SPLIT}),
l AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS i FROM (SELECT DISTINCT label FROM s WHERE is_train)),
w AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS i FROM (SELECT DISTINCT word FROM s WHERE is_train))
SELECT doc_id, pos, is_train, l.i::INTEGER AS label_index,
       CASE WHEN w.i IS NULL THEN [] ELSE [w.i::INTEGER] END AS features
FROM s LEFT JOIN l USING (label) LEFT JOIN w USING (word)
"""

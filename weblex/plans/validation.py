"""Cross-validation of the word classifiers: every part of the samples is predicted once.

The samples are scanned once, for the table of how often each label and word occur in each fold.
The counts that a fold's models are trained on are all counts less its own, and its samples are
scored by the same table, so no model reads the samples again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import wordmodels as M
from weblex.operators.samples import word_samples
from weblex.operators.split import TRAIN_ROWS_SQL, assign_folds
from weblex.plans.text import MODEL_ACCURACY_SQL, FittedCounts, with_all_models
from weblex.session import new_run_dir, store_table
from weblex.sources.tables import read_table

FOLDS = 4


def score_fold(counts: DataFrame, fold: int, out_dir: str) -> list[tuple]:
    """``(model, fold, correct, total)`` of each model, trained on all other folds.

    ``counts`` is the stored table ``fold, label, word, n``.
    """
    train = store_table(
        counts.where(F.col("fold") != fold).groupBy("label", "word").agg(F.sum("n").alias("n")),
        f"{out_dir}/fold-{fold}/label_word_counts",
    )
    word_maps = store_table(M.word_count_maps(train), f"{out_dir}/fold-{fold}/word_count_maps")
    held_out = counts.where(F.col("fold") == fold).select("label", "word", "n")
    fitted = FittedCounts(out_dir, held_out, train, word_maps, M.label_stats(train, word_maps))
    if not fitted.stats.labels:
        total = held_out.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        return [(model, fold, 0, total) for model in M.MODEL_NAMES]
    per_word, _, _ = with_all_models(M.words_with_maps(held_out, word_maps), fitted)
    correct = [
        F.coalesce(F.sum(F.when(F.col(model) == F.col("label"), F.col("n"))), F.lit(0)).alias(model)
        for model in M.MODEL_NAMES
    ]
    row = M.attach_predictions(held_out, per_word).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *correct).first()
    return [(model, fold, row[model], row["n"]) for model in M.MODEL_NAMES]


def cross_validated_accuracy(samples: DataFrame, out_dir: str, folds: int = FOLDS) -> DataFrame:
    """``model, fold, correct, total, accuracy``: each model on every fold, trained on the others,
    and on all folds together with ``fold`` null.

    ``samples`` is a stored table of word samples. Folds are scored side by side.
    """
    counts = store_table(
        assign_folds(samples, folds).groupBy("fold", "label", "word").agg(F.count(F.lit(1)).alias("n")),
        f"{out_dir}/fold_counts",
    )
    with ThreadPoolExecutor(max_workers=folds) as pool:
        scored = [row for rows in pool.map(lambda f: score_fold(counts, f, out_dir), range(folds)) for row in rows]
    for model in M.MODEL_NAMES:
        own = [row for row in scored if row[0] == model and row[1] is not None]
        scored.append((model, None, sum(row[2] for row in own), sum(row[3] for row in own)))
    table = samples.sparkSession.createDataFrame(scored, "model string, fold int, correct bigint, total bigint")
    return table.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")))


def run_cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four classifiers' accuracy on every quarter of the word samples in turn."""
    out_dir = new_run_dir(spark, "cross-validated-accuracy")
    samples = word_samples(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "stop_words"))
    return cross_validated_accuracy(store_table(samples, f"{out_dir}/word_samples"), out_dir)


# Reference SQL (DuckDB): the accuracy on test rows, with each fold as the test rows in turn.
_FOLD_SQL = " UNION ALL ".join(
    "SELECT model, {f} AS fold, correct, total FROM ({accuracy}) WHERE split = 'test'".format(
        f=f,
        accuracy=MODEL_ACCURACY_SQL.replace(
            TRAIN_ROWS_SQL, f"NOT (rn > {f} * n // {FOLDS} AND rn <= {f + 1} * n // {FOLDS})"
        ),
    )
    for f in range(FOLDS)
)

CROSS_VALIDATED_ACCURACY_SQL = f"""
SELECT model, fold::INTEGER AS fold, sum(correct)::BIGINT AS correct, sum(total)::BIGINT AS total,
       sum(correct) / nullif(sum(total), 0) AS accuracy
FROM ({_FOLD_SQL}) GROUP BY GROUPING SETS ((model, fold), (model))
"""

"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes what the one before it kept and was written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm import bpe, decontamination, jaccard, language, privacy
from weblex.session import new_run_dir, store_table

# Below this share of one language, a text is a mixture that no language part can use.
LEAST_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; leave out texts without letters or a main language.

    If no document has a language to learn from, all stay as they are.
    """
    model = language.fit_languages(docs)
    if not model[0]:
        return docs
    # The row goes under one name, so that no column of it is taken for the prediction.
    found = docs.select(
        F.struct(*docs.columns).alias("document"),
        language.predict_language(F.col("text"), model).alias("found"),
    )
    kept = found.where(
        (F.col("found.lang_pred") != language.UNDETERMINED)
        & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    )
    return kept.select(
        *[F.col("found.lang_pred" if name == "lang" else f"document.{name}").alias(name) for name in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.remove_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and words that reveal it; ``n_chars`` follows the new text."""
    masked = privacy.sanitise_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(spark))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each keeps; returns the last table."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs

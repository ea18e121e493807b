"""Text quality scores from labelled neighbours.

Each text becomes a vector of word-form counts: the shape of every word, its ending, and how
often words repeat. A truncated singular value decomposition of a labelled sample gives the
latent semantic space. Every document is compared with all labelled vectors in blocks of exact
cosine products, and its nearest neighbours vote with weights that grow with similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.language import held_out
from weblex.llm.words import Memo

# Most labelled documents of each label that the space and the neighbours are taken from. This
# bounds what is collected and broadcast.
SAMPLE_PER_LABEL = 2500
FEATURES = 1024
DIMENSIONS = 48
NEIGHBOURS = 25
SHARPNESS = 12
BLOCK_ROWS = 512
GOOD_SCORE = 0.7

_RUNS = re.compile(r"(.)\1+", re.DOTALL)
# The first features count words that repeat the one before, the one two before, or any earlier.
_REPEATS = 3


def _word_features(word: str) -> tuple[int, int]:
    shape = "".join(
        "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word
    )
    parts = (_RUNS.sub(r"\1\1", shape), f"~{word[-3:]}")
    return tuple(_REPEATS + xxhash.xxh3_64_intdigest(x) % (FEATURES - _REPEATS) for x in parts)


class Vectorizer:
    """Feature counts of texts, scaled by length."""

    def __init__(self):
        self.features = Memo(_word_features)

    def vector(self, text: str | None) -> np.ndarray:
        """Square roots of feature frequencies; zeros for a null text or one without words."""
        words = (text or "").split()
        if not words:
            return np.zeros(FEATURES, np.float32)
        pairs = np.array(list(map(self.features.__getitem__, words)), np.int64)
        counts = np.bincount(pairs.ravel(), minlength=FEATURES).astype(np.float32)
        counts[0] = sum(map(str.__eq__, words[1:], words))
        counts[1] = sum(map(str.__eq__, words[2:], words))
        counts[2] = len(words) - len(set(words))
        return np.sqrt(counts / len(words))


@dataclass
class NeighbourModel:
    """Feature weights, latent directions, and the labelled vectors with what each vote weighs."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    votes: np.ndarray

    def project(self, features: np.ndarray) -> np.ndarray:
        latent = (features * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Share of votes for label 1 among the nearest labelled vectors; 0.5 without any."""
        if not len(self.vectors):
            return np.full(len(features), 0.5)
        near = self.project(features) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        # All that are as near as the last neighbour vote too, so ties don't hang on their order.
        last = np.partition(near, -k, axis=1)[:, -k]
        rows, best = np.nonzero(near >= last[:, None])
        weight = np.clip(near[rows, best], 1e-3, 1) ** SHARPNESS * self.votes[best]
        total = np.bincount(rows, weight, len(near))
        return np.clip(np.bincount(rows, weight * self.good[best], len(near)) / total, 0, 1)


def fit_quality(
    documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL
) -> NeighbourModel:
    """Build the space and its labelled vectors from ``doc_id`` and ``text`` of documents and
    ``doc_id`` and ``quality`` (0 or 1) of labels.

    At most ``per_label`` ids of each label are chosen by their hash, before any text is read, so
    only these few are joined to the documents. Repeated rows of either table count once. A null
    label or id teaches nothing; a null text counts as empty. Without labels every score is 0.5.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
    sizes = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    drawn = [
        labels.where(F.col("quality") == label)
        .groupBy("doc_id")
        .agg(F.first("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_label)
        for label in (0, 1)
    ]
    chosen = documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    chosen = chosen.dropDuplicates(["doc_id", "quality"])

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectorizer = Vectorizer()
        for frame in frames:
            yield pd.DataFrame(
                {
                    "quality": frame["quality"],
                    "vector": [vectorizer.vector(text).tobytes() for text in frame["text"]],
                }
            )

    found = chosen.mapInPandas(vectors, "quality int, vector binary").toPandas()
    found = found.sort_values(["quality", "vector"])
    matrix = np.frombuffer(b"".join(found["vector"]), np.float32).reshape(-1, FEATURES)
    good = found["quality"].to_numpy(dtype=np.float64)
    weights = np.log((len(matrix) + 1) / ((matrix > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    # The right singular vectors are the eigenvectors of this small square matrix.
    scaled = (matrix * weights).astype(np.float64)
    _, axes = np.linalg.eigh(scaled.T @ scaled)
    directions = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    taken = np.array([max(1, (good == label).sum()) for label in (0, 1)])
    shares = np.array([sizes.get(label, 0) for label in (0, 1)]) / taken
    model = NeighbourModel(weights, directions, matrix[:0, :DIMENSIONS], good, good)
    model.vectors = model.project(matrix)
    # Each vote stands for as many labelled documents as its sample was taken from.
    model.votes = np.sqrt(shares)[good.astype(np.int64)]
    return model


def quality_score(text: Column, model: NeighbourModel) -> Column:
    """Likeness to texts of label 1, from 0 to 1; a null text counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vectorizer = Vectorizer()
        for texts in batches:
            blocks = [
                shared.value.score(
                    np.stack([vectorizer.vector(text) for text in texts[i : i + BLOCK_ROWS]])
                )
                for i in range(0, len(texts), BLOCK_ROWS)
            ]
            yield pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return score(text)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    labels = labels.where(~held_out(F.col("doc_id")))
    model = fit_quality(documents, labels)
    return documents.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", F.expr(f"int(score >= {GOOD_SCORE})"))

"""Language identification for documents that may mix languages.

Letter trigrams give every word a likelihood in each known language. Expectation-maximisation
then estimates the share of each language in a document. The set of languages is the one with
the best likelihood after a penalty for each further language (the Bayesian information
criterion), so a few borrowed words don't make a document multilingual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.words import mix

UNDETERMINED = "und"
# Documents per language that the trigram counts are learned from, as an expected number.
TRAINING_DOCUMENTS = 2000
GRAM_BUCKETS = 1 << 15
SMOOTHING = 0.5
EM_STEPS = 12
LEAST_SHARE = 0.02
KNOWN_WORDS = 800_000
CHUNK_CHARACTERS = 2_000_000

PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<string>, shares array<double>"
)

# Also matches signs such as fractions, which count as numbers but aren't digits.
_LIKE_LETTERS = re.compile(r"[^\W\d_]+")
_LETTERS = regex.compile(r"\p{L}+")


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    text = (text or "").lower()
    words = _LIKE_LETTERS.findall(text)
    return words if not words or "".join(words).isalpha() else _LETTERS.findall(text)


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all words, and where each word's begin.

    Words are framed by a border sign. The bucket after a word's last one is -1: it would
    join two words.
    """
    points = np.frombuffer(f"_{'_'.join(words)}_".encode("utf-32-le"), "<u4").astype(np.uint64)
    codes = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
    buckets = (mix(codes) % np.uint64(GRAM_BUCKETS)).astype(np.int64)
    buckets[points[1:-1] == ord("_")] = -1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return buckets, np.cumsum(lengths + 1) - lengths - 1


def estimate_mixture(scores: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages of a document and their shares, from the log-likelihoods of its different words
    (words x languages) and how many times each occurs.

    Ties go to the language that comes first.
    """
    n, count = times.sum(), scores.shape[1]
    top = scores.max(axis=1)
    weights = np.exp(scores - top[:, None])

    def fit(members: np.ndarray) -> tuple[np.ndarray, float]:
        part = weights[:, members]
        shares = np.full(len(members), 1 / len(members))
        for _ in range(EM_STEPS):
            joint = part * shares
            shares = times @ (joint / np.maximum(joint.sum(axis=1), 1e-300)[:, None]) / n
        return shares, float(times @ np.log(np.maximum(part @ shares, 1e-300)))

    single = times @ (scores - top[:, None])
    best = np.array([int(single.argmax())])
    shares, value = np.ones(1), float(single.max())
    penalty = 0.5 * np.log(n + 1) + 2
    # No mixture is likelier than the best language of each word, whose sum is 0 here.
    if count > 1 and -value > penalty:
        full, _ = fit(np.arange(count))
        order = np.argsort(-full, kind="stable")
        for size in range(2, int((full >= LEAST_SHARE).sum()) + 1):
            found, likelihood = fit(order[:size])
            if likelihood - (size - 1) * penalty > value:
                best, shares = order[:size], found
                value = likelihood - (size - 1) * penalty
    order = np.argsort(-shares, kind="stable")
    return best[order], shares[order]


class LanguageScorer:
    """Per-word log-likelihoods, kept for words that were seen before."""

    def __init__(self, languages: list[str], likelihoods: np.ndarray):
        self.languages = languages
        # One more row for buckets that join two words.
        self.table = np.vstack([likelihoods, np.zeros((1, len(languages)), np.float32)])
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)), np.float32)

    def _learn(self, words: set[str]) -> None:
        if len(self.rows) > KNOWN_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = [word for word in words if word not in self.rows]
        if new:
            buckets, starts = word_grams(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            found = np.add.reduceat(self.table[buckets], starts, axis=0)
            self.scores = np.vstack([self.scores, found])

    def predict(self, texts: list[str | None]) -> Iterator[tuple]:
        """(language, score, languages, shares) of each text."""
        for texts in _chunks(texts):
            words = [letter_words(text) for text in texts]
            self._learn(set().union(*words))
            for found in words:
                if not found or not self.languages:
                    yield UNDETERMINED, 0.0, [], []
                    continue
                rows = np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))
                rows, times = np.unique(rows, return_counts=True)
                best, shares = estimate_mixture(self.scores[rows].astype(np.float64), times)
                names = [self.languages[i] for i in best]
                # One more word without a language keeps very short texts below certainty.
                score = float(shares[0]) * len(found) / (len(found) + 1)
                yield names[0], score, names, shares.tolist()


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= CHUNK_CHARACTERS:
            yield part
            part, held = [], 0
    if part:
        yield part


def fit_languages(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS):
    """Learn trigram likelihoods from ``text`` and ``lang``; returns (languages, likelihoods).

    About ``documents_per_language`` documents of each language are read, chosen by a hash of
    their text. Rows with a null text or language teach nothing; without any others the model
    knows no language. The result has one row per trigram bucket, whatever the input.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((GRAM_BUCKETS, 0), np.float32)
    rates = F.create_map(
        *[F.lit(x) for name in languages for x in (name, documents_per_language / sizes[name])]
    )
    chosen = labelled.where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000
    )

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, text in zip(frame["lang"], frame["text"]):
                if words := letter_words(text):
                    buckets = word_grams(words)[0]
                    total = totals.setdefault(language, np.zeros(GRAM_BUCKETS, np.int64))
                    total += np.bincount(buckets[buckets >= 0], minlength=GRAM_BUCKETS)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "bucket": used, "n": total[used]})

    counted = chosen.mapInPandas(count, "lang string, bucket int, n bigint")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((GRAM_BUCKETS, len(languages)), SMOOTHING)
    places = found["lang"].map(languages.index).to_numpy(dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=np.int64), places] += found["n"].to_numpy(dtype=float)
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict_language(text: Column, model) -> Column:
    """Struct of ``lang_pred``, ``score``, ``languages`` and ``shares`` for a text column.

    ``lang_pred`` has the largest share; it is ``und``, with score 0, for a text that is null
    or has no letter.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(*shared.value)
        for texts in batches:
            rows = list(scorer.predict(texts.tolist()))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "shares"])

    # Spark copies a deterministic function into every filter on its result and runs it again there.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        predict_language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", "found.*")

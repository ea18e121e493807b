"""Importance resampling against a plain computation in one process."""

import hashlib
import math
import re
import zlib
from collections import Counter

from weblex.llm.resampling import RunScanner, resample, run_benchmark_like_sample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_runs(text, longest=2):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(documents, target, percent=25, least_words=20):
    """doc_id -> (n_features, weight, score, rank)"""
    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(map(bucket, plain_runs(text)[1]))
    for text in target:
        wanted.update(map(bucket, plain_runs(text)[1]))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    rows, eligible = {}, []
    for doc_id, text in documents:
        words, runs = plain_runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in map(bucket, runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(runs), weight, score, None]
        if len(words) >= least_words:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def as_rows(found):
    return {row.doc_id: [row.n_features, row.weight, row.score, row.rank] for row in found.collect()}


def test_small_tables(spark, sf001):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert as_rows(run_benchmark_like_sample(spark, sf001)) == plain_sample(documents, target)


def test_odd_texts_and_empty_tables(spark, scratch):
    texts = [None, "", " -- ", "one", "Été été 12a", "a b c " * 50, "a b c " * 50, "x " * 20, "\x00a\x7fb\n" * 30]
    documents = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, 9) for i, t in documents], "doc_id long, text string, score int")
    target = spark.createDataFrame([("a b",), (None,)], "text string")
    assert as_rows(resample(table, target, f"{scratch}/a", percent=60)) == plain_sample(documents, ["a b", None], 60)
    assert as_rows(resample(table, target.limit(0), f"{scratch}/b")) == plain_sample(documents, [])
    assert resample(table.limit(0), target, f"{scratch}/c").collect() == []
    same = table.where("doc_id = 5").union(table.where("doc_id = 5")).union(table.where("doc_id = 5"))
    assert sorted(r.rank for r in resample(same, target, f"{scratch}/d", percent=100).collect()) == [1, 2, 3]


def test_longer_runs():
    scanner = RunScanner(longest=4)
    for text in ("", "a", "a b", "a b c", "a b c d e f a b"):
        assert Counter(r.decode() for r in scanner.runs(scanner.words(text))) == Counter(plain_runs(text, 4)[1])

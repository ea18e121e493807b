"""Personal data in documents, and the words that would still give it away.

Addresses and numbers are found by their form. Masking them isn't enough if a word of the same
document occurs almost only with one of them. So the corpus tells how much information a word
carries about an entity: their pointwise mutual information as a share of the entity's own
information content. Words above one threshold are generalised, words above a higher one are
removed, wherever they stand in a document that holds the entity. A word beside the entity counts
at once. One that only stands somewhere in the same documents may be there by chance, so it
counts by how many of them there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.words import word_ids
from weblex.session import new_run_dir, store_table

KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.85
COUNTED_WORDS = 4_000_000
# A word within so many characters of an entity stands beside it.
BESIDE = 30

SPAN = "struct<kind: string, start: int, end: int>"
FINDINGS = f"struct<spans: array<{SPAN}>, entities: array<bigint>>"
REVEALING = "array<struct<term: bigint, kind: string>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """An address around each @; scanning from there keeps long texts linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[Span]:
    """Every four parts in turn of dotted numbers, if none is over 255."""
    for run in _DOTTED.finditer(text):
        start, parts = run.start(), run.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in four):
                yield "ip", start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str | None) -> list[Span]:
    """Emails, IPv4 addresses, payment cards and phone numbers: (kind, start, end).

    Offsets count code points. Spans of one kind don't overlap; those of different kinds may.
    """
    text = text or ""
    spans = list(_emails(text))
    spans += _addresses(text)
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for found in pattern.finditer(text) if kind == "card" or "+" in text else ():
            digits = re.sub("[^0-9]", "", found.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *found.span()))
    return spans


def free_words(text: str, spans: list) -> list[tuple[int, int]]:
    """Start and end of each word that no span touches."""
    taken, at, free = sorted((span["start"], span["end"]) for span in spans), 0, []
    for word in _TERM.finditer(text):
        while at < len(taken) and taken[at][1] <= word.start():
            at += 1
        if at == len(taken) or taken[at][0] >= word.end():
            free.append(word.span())
    return free


def term_hashes(words: list[str]) -> np.ndarray:
    """Hashes of the words in lower case, in order."""
    return word_ids("\n".join(words).lower().split("\n") if words else []).view(np.int64)


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text)
        entities = {text[start:end].lower() for _, start, end in spans}
        rows.append((spans, word_ids(list(entities)).view(np.int64)))
    return pd.DataFrame(rows, columns=["spans", "entities"])


def _free_terms(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The different words of each text outside its spans, and whether one stands beside a span."""
    found = []
    for text, taken in zip(texts, spans):
        places = np.array(free_words(text, taken), np.int64).reshape(-1, 2)
        borders = np.array(sorted((span["start"], span["end"]) for span in taken), np.int64)
        # The next span after each word, and the furthest end of those before it.
        after = np.searchsorted(borders[:, 0], places[:, 0])
        starts = np.append(borders[:, 0], len(text) + 2 * BESIDE)[after]
        ends = np.append(-2 * BESIDE, np.maximum.accumulate(borders[:, 1]))[after]
        beside = (starts - places[:, 1] <= BESIDE) | (places[:, 0] - ends <= BESIDE)
        terms, which = np.unique(term_hashes([text[a:b] for a, b in places]), return_inverse=True)
        found.append(list(zip(terms.tolist(), (np.bincount(which, beside, len(terms)) > 0).tolist())))
    return pd.Series(found, dtype=object)


def _term_spans(texts: pd.Series, spans: pd.Series, revealing: pd.Series) -> pd.Series:
    """Every place of the revealing words of each text."""
    marked = []
    for text, taken, terms in zip(texts, spans, revealing):
        if text is None or terms is None:
            marked.append([])
            continue
        kinds = {term["term"]: term["kind"] for term in terms}
        free = free_words(text, taken)
        hashes = term_hashes([text[a:b] for a, b in free]).tolist()
        marked.append([(kinds[x], *place) for x, place in zip(hashes, free) if x in kinds])
    return pd.Series(marked, dtype=object)


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Number of documents that hold each word: ``term``, ``n``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for text in frame["text"]:
                held.append(np.unique(term_hashes(_TERM.findall(text or ""))))
                size += len(held[-1])
                if size >= COUNTED_WORDS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        terms, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"term": terms, "n": n})

    counts = documents.select("text").mapInPandas(count, "term bigint, n bigint")
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def _entity_groups(private: DataFrame) -> DataFrame:
    """Entities of each row: ``row``, ``entities``, and ``n_entity``, the rows that hold them.

    Entities of exactly the same rows reveal the same, so they count as one.
    """
    held = private.select("row", F.explode("entities").alias("entity"))
    rows = held.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("of_rows"),
    )
    return (
        held.join(rows, "entity")
        .select("row", F.xxhash64("n_entity", "of_rows").alias("entities"), "n_entity")
        .distinct()
    )


def revealing_terms(found: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Words that reveal an entity of the same row: ``row`` and ``revealing`` (term, kind)."""
    total = F.lit(found.count())
    private = found.where(F.size("spans") > 0)
    free = F.pandas_udf(_free_terms, "array<struct<term: bigint, beside: boolean>>")
    terms = private.select("row", F.inline(free("text", "spans")))

    def reveals(n_both: Column, least: float | Column) -> Column:
        """Whether a word in ``n`` rows, ``n_both`` of them with the entity, tells so much of it."""
        shared = F.log(total * n_both / (F.col("n_entity") * F.col("n")))
        return shared >= least * F.log(total / F.col("n_entity"))

    # Words too common to reveal the entity even if all its rows held them are left out here.
    pairs = (
        terms.join(term_frequencies(documents), "term")
        .join(_entity_groups(private).where(F.col("n_entity") < total), "row")
        .where(reveals(F.least("n", "n_entity"), GENERALISE_FROM))
    )
    pairs = store_table(pairs, f"{folder}/pairs")
    scored = pairs.groupBy("entities", "term", "n_entity", "n").agg(
        F.count("*").alias("n_both"), F.max("beside").alias("beside")
    )
    # Few joint documents are weak evidence, unless the word stands beside the entity.
    rarer = F.least("n", "n_entity")
    trust = F.when(F.col("beside"), 1.0).otherwise(
        F.col("n_both") / (F.col("n_both") + 1) * rarer / (rarer + 1)
    )
    kept = scored.where(reveals(F.col("n_both"), GENERALISE_FROM / trust)).select(
        "entities", "term", reveals(F.col("n_both"), REMOVE_FROM / trust).alias("remove")
    )
    kind = F.when(F.max("remove"), "removed").otherwise("generalised")
    return (
        pairs.select("row", "entities", "term")
        .join(kept, ["entities", "term"])
        .groupBy("row", "term")
        .agg(kind.alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("term", "kind")).cast(REVEALING).alias("revealing"))
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data and of revealing words in each document.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash`` and
    ``spans``, an array of (kind, start, end) in code points, ordered by kind as in ``KINDS``
    and then by start. A null or empty text has none. A repeated row gives a row each time.
    Other columns are left out.
    """
    folder = new_run_dir(documents.sparkSession, "personal-data")
    documents = documents.select("doc_id", "text")
    scan = F.pandas_udf(_scan, FINDINGS)
    found = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), scan("text").alias("found")
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_hash",
        "found.*",
        F.when(F.size("found.spans") > 0, F.col("text")).alias("text"),
    )
    found = store_table(found, f"{folder}/found")
    # Spark copies a deterministic function into every filter on its result and runs it again there.
    mark = F.pandas_udf(_term_spans, f"array<{SPAN}>").asNondeterministic()
    order = F.array(*map(F.lit, KINDS))
    spans = F.concat("spans", mark("text", "spans", "revealing"))
    keyed = F.transform(
        spans, lambda x: F.struct(F.array_position(order, x.kind), x.start, x.end, x.kind)
    )
    ordered = F.transform(
        F.array_sort(keyed), lambda x: F.struct(x.kind.alias("kind"), x.start, x.end)
    )
    return found.join(revealing_terms(found, documents, folder), "row", "left").select(
        "doc_id", "text_hash", ordered.cast(f"array<{SPAN}>").alias("spans")
    )


def mask_text(text: str | None, spans: list) -> str | None:
    """Put the kind of each span in its place; overlapping spans become one, by the first."""
    if not text or not len(spans):
        return text
    out, done = [], 0
    for start, _, kind in sorted((s["start"], -s["end"], s["kind"]) for s in spans):
        end = -_
        if start >= done:
            out += [text[done:start], "" if kind == "removed" else f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise_documents(documents: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind, and revealing words treated alike.

    All rows and columns stay; only ``text`` changes.
    """
    found = find_personal_data(documents).where(F.size("spans") > 0).distinct()
    # Columns are taken from their tables, as the documents may have others of the same names.
    text, spans = documents["text"], found["spans"]
    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(text) == found["text_hash"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask_text(*row) for row in zip(texts, spans)], dtype=object)

    changed = F.when(spans.isNull(), text).otherwise(
        mask(text, F.coalesce(spans, F.expr(f"cast(array() as array<{SPAN}>)")))
    )
    return documents.join(found, same, "left").select(
        *[changed.alias(name) if name == "text" else documents[name] for name in documents.columns]
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = KINDS[:4]

    def listed(spans):
        parts = F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end))
        return F.array_join(parts, ",")

    return found.select(
        "doc_id",
        *[
            F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
            for kind in base
        ],
        F.sha2(listed(F.filter("spans", lambda x: x.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

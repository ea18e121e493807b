"""License notices in files, found through a positional index of rare words.

Each notice has a key phrase that a file must hold. The index has two postings lists: where the
rarest and the second rarest word of each key phrase stand in it. A file looks up its own words
in both; a notice and place that both lists agree on is a candidate, and the whole key phrase
decides. Both words are part of the phrase, so no phrase is missed, and which words are rarest
in the corpus only decides how many places are looked at, never the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that are reported wherever their words stand together.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Label, words of the notice, and the phrase in them that a file must hold.
TEMPLATES = [
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free"
     " software foundation either version 3 of the license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("artistic-2.0", "under the terms of the artistic license 2 0", "artistic license 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"
     " are permitted", "source and binary forms"),
    ("bsl-1.0", "distributed under the boost software license version 1 0",
     "boost software license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to this work",
     "waived all copyright and related or neighboring rights"),
    ("cddl-1.0", "subject to the terms of the common development and distribution license",
     "common development and distribution license"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0",
     "eclipse public license 2"),
    ("eupl-1.2", "licensed under the european union public licence version 1 2",
     "european union public licence"),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or"
     " without fee is hereby granted", "permission to use copy modify and or distribute"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free"
     " software foundation", "gnu lesser general public license"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this"
     " software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2"),
    ("ofl-1.1", "licensed under the sil open font license version 1 1", "sil open font license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event"
     " will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, runs of digits, letters and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def with_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``words`` of each document; exploding one array splits each text once."""
    return documents.select("doc_id", F.explode(F.array(split_words(F.col("text")))).alias("words"))


def word_frequencies(files: DataFrame) -> dict[str, int]:
    """Files that hold each key phrase word, over all files; at most one row for each such word."""
    known = sorted({word for _, _, phrase in TEMPLATES for word in phrase.split()})
    held = files.select(
        F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word")
    )
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def _literal(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{word}'" for word in words) + ")"


def postings(frequencies: dict[str, int]) -> list[dict[str, list[tuple[int, int]]]]:
    """Two postings lists: word to the notices it finds and its place in their key phrase.

    The first holds the key phrase word of highest inverse document frequency, the second the next.
    """
    lists: list[dict[str, list[tuple[int, int]]]] = [{}, {}]
    for notice, (_, _, phrase) in enumerate(TEMPLATES):
        key = phrase.split()
        rarest = sorted(dict.fromkeys(key), key=lambda word: frequencies.get(word, 0))
        for found_by, word in zip(lists, rarest):
            # Of a word that the phrase repeats, one place is enough.
            found_by.setdefault(word, []).append((notice, key.index(word)))
    return lists


def _looked_up(found_by: dict[str, list[tuple[int, int]]]) -> str:
    """Notices and the places where their key phrases would start, by one postings list."""
    entries = ", ".join(
        f"'{word}', array("
        + ", ".join(f"named_struct('notice', {n}, 'at', {at})" for n, at in places)
        + ")"
        for word, places in found_by.items()
    )
    return (
        f"flatten(transform(filter(sequence(0, size(words) - 1),"
        f" i -> array_contains({_literal(list(found_by))}, words[i])),"
        f" i -> transform(map({entries})[words[i]],"
        f" p -> named_struct('notice', p.notice, 'start', i - p.at))))"
    )


def candidate_places(lists: list[dict[str, list[tuple[int, int]]]]) -> Column:
    """Notices and starts on which both postings lists agree for a file's ``words``."""
    held = " and ".join(f"arrays_overlap(words, {_literal(list(one))})" for one in lists)
    both = ", ".join(map(_looked_up, lists))
    return F.expr(
        f"case when {held} then array_intersect({both})"
        f" else cast(array() as array<struct<notice: int, start: int>>) end"
    )


def _notice_table() -> str:
    """All notices as one SQL array: label, words, key phrase and its place in the notice."""
    rows = []
    for label, notice, phrase in TEMPLATES:
        words, key = notice.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows.append(
            f"named_struct('label', '{label}', 'words', {_literal(words)},"
            f" 'phrase', {_literal(key)}, 'at', {at})"
        )
    return f"array({', '.join(rows)})"


def phrase_starts(phrase: str, rare: str) -> Column:
    """Places where the words of a phrase stand together, looked up by its word ``rare``."""
    words = phrase.split()
    offset = words.index(rare)
    return F.expr(
        f"case when array_contains(words, '{rare}') then"
        f" filter(transform(filter(sequence(0, size(words) - 1), i -> words[i] = '{rare}'),"
        f" i -> i - {offset}), i -> i >= 0"
        f" and slice(words, greatest(i, 0) + 1, {len(words)}) = {_literal(words)})"
        f" else cast(array() as array<int>) end"
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License phrases and notices of each document.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``places``
    (word positions of all phrases, from 0), ``phrase_labels``, ``labels`` (phrases and notices)
    and ``score``: the best share of a notice's words in place, at least half for a phrase, or
    0. A null or empty text has no words. Repeated rows give a row each; other columns are left
    out.
    """
    files = with_words(documents)
    table = _notice_table()
    found = files.select(
        "doc_id",
        "words",
        *[
            phrase_starts(phrase, phrase.split()[-1] if label != "cc-by" else "cc").alias(f"p_{i}")
            for i, (label, phrase) in enumerate(PHRASES.items())
        ],
        candidate_places(postings(word_frequencies(files))).alias("candidates"),
    )
    # The key phrase decides; the share of the notice's other words in place is the score.
    notices = F.expr(
        f"transform(filter(candidates, c -> c.start >= 0 and slice(words, greatest(c.start, 0) + 1,"
        f" size({table}[c.notice].phrase)) = {table}[c.notice].phrase),"
        f" c -> named_struct('label', {table}[c.notice].label, 'share',"
        f" size(filter({table}[c.notice].words, (word, i) ->"
        f" get(words, c.start - {table}[c.notice].at + i) = word))"
        f" / cast(size({table}[c.notice].words) as double)))"
    )
    phrase_labels = ", ".join(
        f"if(size(p_{i}) > 0, '{label}', null)" for i, label in enumerate(PHRASES)
    )
    places = ", ".join(f"p_{i}" for i in range(len(PHRASES)))
    return found.select(
        "doc_id",
        F.expr("cast(size(words) as bigint)").alias("n_words"),
        F.expr(f"concat({places})").alias("places"),
        F.expr(f"array_sort(array_compact(array({phrase_labels})))").alias("phrase_labels"),
        notices.alias("notices"),
    ).select(
        "doc_id",
        "n_words",
        "places",
        "phrase_labels",
        F.expr("array_sort(array_union(phrase_labels, notices.label))").alias("labels"),
        F.expr(
            "greatest(coalesce(array_max(notices.share), 0D), if(size(places) > 0, 0.5D, 0D))"
        ).alias("score"),
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("cast(size(places) as bigint)").alias("n_base"),
        F.expr("cast(array_min(places) as bigint)").alias("first_word"),
        F.expr("cast(array_max(places) as bigint)").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )

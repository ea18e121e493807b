"""Duplicates, leaks, personal data, licenses, fingerprints and URL lists on small made-up rows."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weblex.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    privacy,
    quality,
    spotsigs,
    urllists,
)
from weblex.llm.words import shingle_set

SCHEMA = "doc_id bigint, text string, text_hash string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def frame(spark, texts: list):
    """Documents numbered from 1, with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, 1)], SCHEMA)


def groups_by_brute_force(texts: list) -> dict[int, int]:
    sets = [set(shingle_set(text).tolist()) for text in texts]
    groups = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                groups = [groups[j] if g == groups[i] else g for g in groups]
    return {i + 1: groups.index(g) + 1 for i, g in enumerate(groups)}


def test_near_duplicates_among_many_copies_of_a_missing_text(spark):
    """All differ from one text in a word, and are similar only where those words are close."""
    draw, base, texts = random.Random(8), words(0, 60), []
    for number in range(240):
        copy = list(base)
        copy[draw.choice([*range(8, 15), *range(19, 26), *range(31, 38), *range(43, 50)])] = f"new{number}"
        texts.append(" ".join(copy))
    expected = groups_by_brute_force(texts)
    assert len(set(expected.values())) == 4
    found = jaccard.group_near_duplicates(frame(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in found} == expected


def test_blocks_of_a_crowded_key_miss_no_link_between_groups():
    base, rows = words(0, 60), []
    for number in range(80):
        copy = list(base)
        copy[number % 50] = f"new{number}"
        copy += words(number, number % 12)
        elements = shingle_set(" ".join(copy))
        parity = jaccard.parity_bits(elements)
        rows.append((0, number, number % 3, len(elements), parity, set(elements.tolist())))
    block = pd.DataFrame(rows, columns=["own", "set_id", "label", "n_shingles", "parity", "elements"])
    pairs = jaccard.pairs_across_groups(block.drop(columns="elements"))
    own = block["elements"].tolist()
    linked = {
        (i, j)
        for j in range(80)
        for i in range(j)
        if i % 3 != j % 3 and 100 * len(own[i] & own[j]) >= 75 * len(own[i] | own[j])
    }
    assert linked and linked <= set(pairs.itertuples(index=False, name=None))


def test_near_duplicate_groups_match_brute_force(spark):
    draw, texts = random.Random(5), [None, "", "one", "One", "a b", "!"]
    for seed in range(12):
        base = words(seed, draw.choice([6, 9, 20, 60, 300]))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 12)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    expected = groups_by_brute_force(texts)
    found = jaccard.group_near_duplicates(frame(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in found} == expected
    kept = jaccard.remove_near_duplicates(frame(spark, texts))
    assert {row.doc_id for row in kept.collect()} == set(expected.values())


def test_one_row_stays_of_near_duplicates_without_ids_or_repeated(spark):
    a, b, c = (words(seed, 60) for seed in range(3))
    near = [" ".join([*text, "end"]) for text in (a, b, c)]
    a, b, c = map(" ".join, (a, b, c))
    rows = [(None, a), (None, a), (None, near[0])]
    rows += [(None, b), (7, near[1]), (7, near[1]), (9, b)]
    rows += [(3, c), (3, near[2]), (3, c), (None, None), (None, None), (4, "")]
    kept = jaccard.remove_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    kept = [tuple(row) for row in kept.collect()]
    assert len(kept) == 6
    assert sum(row in [(None, a), (None, near[0])] for row in kept) == 1
    assert kept.count((7, near[1])) == 1
    assert sum(row in [(3, c), (3, near[2])] for row in kept) == 1
    assert kept.count((None, None)) == 2 and kept.count((4, "")) == 1


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 50, 900])
def test_similar_sets_share_a_key(size):
    draw = np.random.default_rng(size)
    for _ in range(40):
        full = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        part = np.sort(full[: -(-size * 3 // 4)])
        keys = [set(jaccard.segment_keys(x).tolist()) for x in (np.sort(full), part)]
        assert keys[0] & keys[1]
        assert jaccard.least_difference(*map(jaccard.parity_bits, (full, part))) <= size - len(part)


def test_reordered_benchmark_passages_are_leaks(spark):
    item, other = words(1, 40), words(2, 40)
    moved = item[20:] + ["and"] + item[:20]
    docs = frame(spark, [" ".join(words(3, 30) + moved), " ".join(other[:10]), None, "", "a b"])
    tests = spark.createDataFrame(
        [(1, " ".join(item).upper()), (2, " ".join(other)), (3, None)], "item_id int, text string"
    )
    rows = decontamination.find_leaks(docs.union(docs), tests).collect()
    assert [(r.doc_id, r.item_id, r.covered_words) for r in rows] == [(1, 1, 40)]
    assert {r.doc_id for r in decontamination.remove_leaks(docs, tests).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(docs, tests.limit(0)).count() == 0


def test_personal_data_is_masked_and_revealing_words_too(spark):
    # Names, addresses and numbers are made up.
    texts = [
        f"{' '.join(words(i, 9))} kowalewski jan.k@example.com {' '.join(words(i + 50, 9))}"
        for i in range(5)
    ] + [" ".join(words(i, 20)) for i in range(100, 160)]
    texts += ["Call +1 (555) 010-9999 or 10.0.0.256 or 10.0.0.1", None, ""]
    # Elsewhere "call" is an ordinary word, so it tells nothing about the number.
    texts += [f"call {' '.join(words(i, 20))}" for i in range(200, 220)]
    kept = privacy.sanitise_documents(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "text_hash"]
    masked = {row.doc_id: row.text for row in kept.collect()}
    assert all("kowalewski" not in masked[i] and "[EMAIL]" in masked[i] for i in range(1, 6))
    assert [masked[i] for i in range(6, 66)] == texts[5:65]
    assert masked[66] == "Call [PHONE] or 10.0.0.256 or [IP]"
    assert masked[67] is None and masked[68] == ""
    assert len(privacy.find_spans("4111 1111 1111 1111 4111 1111 1111 1112")) == 0
    assert privacy.find_spans("4111-1111-1111-1111") == [("card", 0, 19)]


def test_words_that_reveal_an_address_are_masked_in_its_whole_document(spark):
    # The name and the address are made up; both occur in one document only.
    common = "this is a plain long sentence which many other documents also hold"
    text = f"Nowicka wrote this. {common} {common} Ask nowicka at ola.n@example.com"
    texts = [text, *[f"{common} wrote ask {' '.join(words(i, 9))}" for i in range(60)]]
    masked = {r.doc_id: r.text for r in privacy.sanitise_documents(frame(spark, texts)).collect()}
    assert masked[1] == f" wrote this. {common} {common} Ask  at [EMAIL]"
    assert [masked[i] for i in range(2, 62)] == texts[1:]


def test_license_phrases_and_notices(spark):
    texts = [
        "All rights reserved. Licensed under CC BY-NC 4.0.",
        "Released under the MIT License",
        "license mit the under released",
        None,
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert rows[1].labels == ["cc-by", "cc-by-nc-4.0", "reserved"]
    assert sorted(rows[1].places) == [0, 5]
    assert (rows[2].labels, rows[2].phrase_labels, rows[2].score) == (["mit"], [], 1.0)
    assert (rows[3].labels, rows[4].labels, rows[4].n_words) == ([], [], 0)


def test_the_key_phrase_of_a_notice_decides_whatever_other_files_hold(spark):
    text = "Licensed under the MIT License"
    for others in ([], ["released"] * 3, ["mit license"] * 3, ["under the license"] * 3):
        rows = licenses.scan_licenses(frame(spark, [text, *others])).collect()
        found = {r.doc_id: (r.labels, r.score) for r in rows}
        assert found.pop(1) == (["mit"], 0.8)
        assert all(labels == [] for labels, _ in found.values())
    short = licenses.scan_licenses(frame(spark, ["The MIT license", "a mit license"])).collect()
    assert {r.doc_id: r.labels for r in short} == {1: ["mit"], 2: []}


def test_edited_copies_take_the_start_of_the_next_document(spark):
    texts = ["the cat sat on the mat", "of mice and men", None, "of mice and men"]
    rows = {r.doc_id: r for r in spotsigs.compare_with_next(frame(spark, texts)).collect()}
    assert rows[1].edited == "the cat sat" + "of mice and"
    assert rows[2].edited == "of mice " and rows[3].edited == ""
    assert rows[4].edited == "of mice " + "the cat"
    assert rows[2].signature == rows[4].signature != rows[1].signature
    assert rows[3].next_signature == rows[4].signature


def test_near_copies_are_alike_in_any_script_and_without_anchors(spark):
    plain = [*words(1, 40), *words(2, 40)]
    greek, han = (
        [word.translate({97 + i: first + i for i in range(10)}) for word in plain]
        for first in (0x3B1, 0x4E00)
    )
    texts = []
    for text, joint in ((plain, " "), (greek, " "), (han, "")):
        texts += [joint.join(text), joint.join([*text[:40], *text[41:]])]
    rows = spotsigs.compare_with_next(frame(spark, texts))
    alike = rows.select("doc_id", spotsigs.likeness(F.col("signature"), F.col("next_signature")))
    near = dict(alike.collect())
    assert min(near[1], near[3], near[5]) > 0.7 and max(near[2], near[4]) == 0
    bare = spotsigs.with_signature(frame(spark, texts[:2]), "text", "found", [])
    a, b = (set(row.found) for row in bare.collect())
    assert len(a & b) > 0.7 * len(a | b)


def test_each_text_is_signed_once_for_itself_and_the_document_before(spark):
    rows = [(None, "the cat sat on the mat"), (1, None), (1, None), (2, "of mice"), (2, "of mice and men"), (3, "")]
    compared = spotsigs.compare_with_next(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = compared.collect()
    assert sorted(str(row.doc_id) for row in found) == ["1", "1", "2", "2", "3", "None"]
    (first,) = (row for row in found if row.doc_id is None)
    (last,) = (row for row in found if row.doc_id == 3)
    (empty, again) = (row for row in found if row.doc_id == 1)
    assert empty == again and empty.signature == last.signature == first.next_signature
    assert last.next_signature == first.signature
    assert empty.next_signature in [row.signature for row in found if row.doc_id == 2]
    plan = compared._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert any("ReusedExchange" in line and "signature#" in line for line in plan.splitlines())


def test_unspaced_characters_are_words_and_lie_in_the_range_looked_up_first(spark):
    assert spotsigs.UNSPACED.startswith(r"[\x{E00}-\x{10FFFF}&&")
    below = "".join(map(chr, range(1, 0xE00)))
    # Made-up text: Thai, Han (one from a supplementary plane) and Hiragana among Latin and Cyrillic.
    mixed = "Ab\u0e01\u0e02 \u044f\u4e00\U00020000c\u3042 \u2019 d"
    rows = spark.createDataFrame([(below,), (mixed,), (None,), ("",)], "text string")
    found = rows.select(
        F.col("text").rlike(spotsigs.UNSPACED_SCRIPTS), spotsigs.split_words(F.col("text"))
    ).collect()
    assert found[0][0] is False
    assert found[1][1] == ["ab", "\u0e01", "\u0e02", "\u044f", "\u4e00", "\U00020000", "c", "\u3042", "d"]
    assert found[2][1] == found[3][1] == [""]


def test_captures_meet_the_entries_of_their_day(spark):
    day = datetime.date
    entries = [
        ("ads", "Example.com", day(2025, 1, 10), True),
        ("ads", "example.com", day(2025, 3, 5), False),
        ("spam", "a.example.com", day(2025, 2, 1), True),
        ("spam", None, day(2025, 2, 1), True),
        ("spam", "", day(2025, 2, 1), True),
    ]
    captures = [
        (1, "https://a.example.com/x", day(2025, 1, 9)),
        (2, "https://a.example.com/x", day(2025, 1, 10)),
        (3, "https://a.example.com/x", day(2025, 2, 20)),
        (4, "https://a.example.com/x", day(2025, 3, 5)),
        (5, None, day(2025, 3, 5)),
        (7, "no host", day(2025, 3, 5)),
        (6, "https://a.example.com/x", None),
    ]
    found = urllists.check_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_on date"),
        spark.createDataFrame(entries, "list string, host string, dated date, listed boolean"),
    )
    lists = {row.page_id: row.lists for row in found.collect()}
    assert lists == {1: [], 2: ["ads"], 3: ["ads", "spam"], 4: ["spam"], 5: [], 6: [], 7: []}


def test_mixed_and_unknown_languages(spark):
    rows = [("x", "abba abab baba bab abba"), ("y", "cddc cdcd dcdc dcd cddc")] * 10
    model = language.fit_languages(spark.createDataFrame(rows + [(None, "q")], "lang string, text string"))
    scorer = language.LanguageScorer(*model)
    both = "abba abab baba bab " * 9 + "cddc cdcd dcdc " * 9
    found = list(scorer.predict(["ABBA baba", both, None, "12 !", "dcdc", "\u00bd \u00b2", "abba\u00bd"]))
    assert [row[0] for row in found] == ["x", "x", "und", "und", "y", "und", "x"]
    assert found[1][2] == ["x", "y"] and 0.5 < found[1][3][0] < 0.65
    empty = language.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert next(language.LanguageScorer(*empty).predict(["abba"]))[0] == "und"


def test_rare_words_stay_unless_they_stand_beside_an_address(spark):
    # The name and the address are made up.
    far = " ".join(words(900, 40))
    text = f"{far} written by Zielony at ola.n@example.com and sent"
    texts = [text, *[f"written by and sent {' '.join(words(i, 9))}" for i in range(60)]]
    masked = {r.doc_id: r.text for r in privacy.sanitise_documents(frame(spark, texts)).collect()}
    assert masked[1].startswith(far[:150]) and "Zielony" not in masked[1] and "[EMAIL]" in masked[1]


def test_stages_keep_columns_that_share_their_names(spark):
    names = ["found", "spans", "text_hash", "found_doc", "of_doc", "of_hash", "leak", "leak_doc", "document"]
    text = " ".join(words(1, 30))
    rows = [(1, text, "x", *names), (2, text, "x", *names), (3, f"{text} a@example.com 10.0.0.1", None, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    tests = spark.createDataFrame([(1, " ".join(words(5, 30)))], "item_id int, text string")
    for stage in (
        lambda docs: corpus_pipeline.identify_languages(spark, docs, ""),
        jaccard.remove_near_duplicates,
        lambda docs: decontamination.remove_leaks(docs, tests),
        privacy.sanitise_documents,
    ):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert all(list(row)[3:] == names for row in kept.collect()) and kept.count() >= 1


def test_documents_stay_when_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert [tuple(row) for row in kept.collect()] == [(1, "some text", None)]


def test_quality_of_held_out_texts(spark):
    good = [(" ".join(words(i, 60)) + ".", 1) for i in range(80)]
    bad = [(" ".join(w.upper() + "!!" for w in words(i, 60)), 0) for i in range(80)]
    known = [(i, text, label) for i, (text, label) in enumerate(good[:40] + bad[:40])] + [(None, None, None)]
    known = spark.createDataFrame(known, "doc_id int, text string, quality int")
    # Repeated rows and labels change nothing.
    model = quality.fit_quality(known.select("doc_id", "text").union(known.select("doc_id", "text")), known.union(known))
    assert len(model.vectors) == 80
    assert len(quality.fit_quality(known, known.select("doc_id", "quality"), per_label=7).vectors) == 14
    texts = [text for text, _ in good[40:] + bad[40:]] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    scores = dict(rows.select("i", quality.quality_score(rows.text, model)).collect())
    assert all(scores[i] >= 0.7 for i in range(40)) and all(scores[i] < 0.3 for i in range(40, 80))
    assert scores[80] == scores[81]


def test_license_index_equals_plain_search(spark):
    rng = random.Random(5)
    pieces = [part for _, notice, phrase in licenses.TEMPLATES for part in (notice, phrase)]
    texts = [None, "", "license", *pieces, " ".join(pieces), " ".join(pieces) * 20]
    for _ in range(150):
        # Made-up files: whole notices, notices cut anywhere, and loose words of them.
        words = " ".join(rng.choices(pieces, k=rng.randint(1, 4))).split()
        cut = rng.randint(0, 6)
        texts.append(" ".join(words[cut : len(words) - rng.randint(0, 6)]) + rng.choice(["", ".", " the"]))
    expected = []
    for text in texts:
        words, labels, score = (text or "").replace(".", " ").split(), set(), 0.0
        for label, phrase in licenses.PHRASES.items():
            if f" {phrase} " in f" {' '.join(words)} ":
                labels.add(label)
                score = max(score, 0.5)
        for label, notice, phrase in licenses.TEMPLATES:
            notice, phrase = notice.split(), phrase.split()
            at = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
            for start in range(len(words)):
                if words[start : start + len(phrase)] == phrase:
                    labels.add(label)
                    places = [(start - at + i, word) for i, word in enumerate(notice)]
                    same = sum(0 <= i < len(words) and words[i] == word for i, word in places)
                    score = max(score, same / len(notice))
        expected.append((sorted(labels), score))
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    found = [(rows[i].labels, rows[i].score) for i in sorted(rows)]
    assert found == expected

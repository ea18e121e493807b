"""BPE encoding against the reference library, streaming decoding, and packing round trips."""

import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from weblex.llm import bpe, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
with open(PATH, "rb") as file:
    RANKS = bpe.parse_ranks(file.read())
LIBRARY = tiktoken.Encoding(
    "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ENCODER = bpe.TextEncoder(RANKS)
ODD = ["", " ", "\n\n a  b", "it's  the\x1c end ", "Straße 中文 😀", "<|endoftext|>", "a" * 5000]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aeinrst'THE 0\n\té中😀.,-", max_size=60) | st.text(max_size=30))
def test_same_ids_as_the_library(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == LIBRARY.encode_ordinary(text)


def test_odd_texts_and_a_full_state_table():
    small = bpe.MergeTransducer(RANKS, max_states=3)
    for text in ODD:
        assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == LIBRARY.encode_ordinary(text)
    for piece in (" anticipations", "zzzzqa", "unforgettable"):
        ids = np.frombuffer(small.encode(piece.encode()), "<u4").tolist()
        assert ids == LIBRARY.encode_ordinary(piece)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aeinrst'TH 0\n\t\x1c\xa0é中😀.,-", max_size=30), max_size=6))
def test_texts_encoded_together_have_the_ids_of_each(texts):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in ENCODER.encode_all(texts)]
    assert found == [LIBRARY.encode_ordinary(text or "") for text in texts]


def test_each_distinct_word_is_read_once_for_all_texts(monkeypatch):
    read, encode_pieces = [], bpe.MergeTransducer.encode_pieces
    monkeypatch.setattr(
        bpe.MergeTransducer, "encode_pieces", lambda self, data, sizes: read.append(data) or encode_pieces(self, data, sizes)
    )
    ENCODER.encode_all(["One edouen, two edouen,"] * 50 + ["Two edouen, one"])
    assert len(read) == 1 and read[0].count(b"edouen") == 1


def test_long_words_are_joined_from_parts():
    letters = random.Random(5)
    words = ["".join(letters.choices("abcdefghij", k=size)) for size in (256, 512, 513, 769, 20_000)]
    small = bpe.MergeTransducer(RANKS, max_states=500)
    for word in [*words, "ab" * 3_001, "a" * 2_999, "-" * 1_999, "ha" * 700 + "!" * 700]:
        assert np.frombuffer(ENCODER.encode(word), "<u4").tolist() == LIBRARY.encode_ordinary(word)
    for word in words:
        assert np.frombuffer(small.encode(word.encode()), "<u4").tolist() == LIBRARY.encode_ordinary(word)


def test_streaming_decoder_never_cuts_a_character():
    tokens = bpe._token_list(RANKS)
    for text in ODD:
        decoder = bpe.StreamingDecoder(tokens)
        parts = [decoder.feed([i]) for i in LIBRARY.encode_ordinary(text)]
        assert "".join(parts) + decoder.finish() == text
        assert "�" not in "".join(parts)


def test_long_texts_decode_in_chunks():
    text = "Straße 中文 😀 " * 3_000
    assert bpe.decode_ids(ENCODER.encode(text), bpe._token_list(RANKS)) == text


def test_documents_round_trip(spark):
    rows = [(1, "Some text", 7), (1, "Some text", 7), (2, None, 8), (None, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    vocabulary = bpe.read_vocabulary(spark, PATH)
    encoded = bpe.encode_documents(docs, vocabulary, decoded="found")
    assert encoded.columns == ["doc_id", "text", "token_ids", "n_tokens", "found"]
    assert sorted((r.n_tokens, r.found) for r in encoded.collect()) == [
        (0, ""), (0, ""), (2, "Some text"), (2, "Some text"),
    ]
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_tightest_sequence_is_found():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    tree = packing.CapacityTree(10)
    for capacity in (9, 4, 7):
        tree.add(capacity, capacity)
    assert tree.take(5) == (7, 7) and tree.take(5) == (9, 9) and tree.take(5) is None


def test_packing_loses_nothing(spark):
    texts = ["word " * 300, "Short.", None, "", "Another text, of middling length.", "x<|endoftext|>" * 9, "ab" * 20_000] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.pack_documents(
        docs.coalesce(1), bpe.read_vocabulary(spark, PATH), length=64, window_tokens=500
    ).collect()
    parts: dict = {}
    for row in rows:
        ids, positions = (np.frombuffer(x, "<u4") for x in (row.token_ids, row.position_ids))
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens:] == 50256).all()
        for k, doc_id in enumerate(row.doc_ids):
            start, end = row.cu_seqlens[k], row.cu_seqlens[k + 1]
            assert positions[start:end].tolist() == list(range(end - start))
            parts.setdefault(doc_id, {})[row.doc_offsets[k]] = ids[start:end].tolist()
    for i, text in enumerate(texts):
        found = [x for _, part in sorted(parts.get(i, {}).items()) for x in part]
        assert found == LIBRARY.encode_ordinary(text or "")

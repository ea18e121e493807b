"""Tree-wise BPE against the tokenizers library on whole texts."""

import hashlib
import os
import random

import pytest
import tokenizers

from weblex.llm.treebpe import TOKENIZER_FILE, TreeEncoder, encode_documents, read_tokenizer, run_tree_token_digests

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
ALPHABETS = ["ab", "aehinorst ", " \n\t x", "'sdtmlvre x", "été œ", "日本語 の", "<|endoftext|> '", "0123 456", "👍🏽a \r\n"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return TreeEncoder(file.read())


def whole_ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_joined_parts_equal_the_whole_text(library, encoder):
    chance = random.Random(5)
    for _ in range(400):
        letters = chance.choice(ALPHABETS)
        pieces = [*letters, "<|endoftext|>", "'re", "   ", letters]
        text = "".join(chance.choices(pieces, k=chance.randint(1, 1500)))
        size = chance.randint(1, 700)
        parts = [text[i : i + size] for i in range(0, len(text), size)]
        ids = encoder.join_all(parts, [encoder.encode(part) for part in parts])
        assert ids.tolist() == whole_ids(library, text), (letters, size)
        assert encoder.decode(ids) == text


def test_documents_keep_rows_and_columns(spark, library):
    # Texts invented for the test: without spaces, with a special token, repeated, empty and null.
    long_word = "".join(random.Random(1).choices("aeinrst", k=9_000))
    texts = [long_word, "a <|endoftext|> b " * 400, "short", "", None, "short", " " * 5_000, long_word]
    rows = [(i, text, "own", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, n_tokens int")
    found = encode_documents(docs, read_tokenizer(spark), part_chars=1_000, decoded="again")
    assert found.columns == ["doc_id", "text", "found", "token_ids", "n_tokens", "again"]
    got = {row.doc_id: row for row in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].text == text and got[i].found == "own" and got[i].again == (text or "")
        assert got[i].token_ids == whole_ids(library, text or "")
        assert got[i].n_tokens == len(got[i].token_ids)
    assert encode_documents(docs.limit(0), read_tokenizer(spark)).count() == 0


def test_digests_of_the_small_tables(spark, sf001, library):
    found = {row.doc_id: row for row in run_tree_token_digests(spark, sf001).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids, got = whole_ids(library, row.text or ""), found.pop(row.doc_id)
        assert got.n_tokens == len(ids)
        assert got.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert not found

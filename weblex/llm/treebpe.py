"""Byte-level BPE encoding of long texts as a tree of parts.

A long text is cut into parts that Spark encodes in parallel. Neighbouring parts are then joined
pair by pair. The cut may have split a token, so a window around it is encoded again and grows
until it holds, on each side, a token that the part's own encoding has at the same place. From
there on both agree: whether two tokens may stand side by side depends on these two alone, and
where a piece of text begins depends only on the few characters around it. So the ids are exactly
those of the whole text, also where it has no space to cut at.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.bpe import SPLIT_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"
PART_CHARS = 32_768
ROWS_AT_ONCE = 500
# Bytes on each side of a cut that are encoded again at first.
FIRST_REACH = 256
# Bytes around a place that can decide whether a piece begins there, besides a special token:
# an apostrophe with two letters, the characters next to them, and a space.
CONTEXT_BYTES = 20


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the tokens of a vocabulary file.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TreeEncoder:
    """Encodes parts of a text and joins the encodings of neighbouring parts."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a byte-level BPE tokenizer whose merges have
        ascending ids. Its special tokens are recognised inside texts."""
        loaded = json.loads(definition)
        alphabet, model = byte_alphabet(), loaded["model"]
        special = {token["content"]: token["id"] for token in loaded["added_tokens"]}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"][token] for token in merged]
        if ids != sorted(ids):
            raise ValueError("the merges of this vocabulary are not in the order of their ids")
        ranks = {
            bytes(map(alphabet.__getitem__, token)): number
            for token, number in model["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding(
            "tree", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self.sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, number in ranks.items():
            self.sizes[number] = len(token)
        for token, number in special.items():
            self.sizes[number] = len(token.encode("utf-8"))
        self.context = CONTEXT_BYTES + max((len(token.encode("utf-8")) for token in special), default=0)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids) -> str:
        """The text of ``ids``; a replacement character for bytes that are none."""
        return self.encoding.decode_bytes(list(ids)).decode("utf-8", errors="replace")

    def join_all(self, parts: list[str], ids: list[np.ndarray]) -> np.ndarray:
        """Ids of the text made of ``parts``, given the ids of each."""
        nodes = [(part.encode("utf-8"), part_ids) for part, part_ids in zip(parts, ids)]
        while len(nodes) > 1:
            pairs = [self.join(*nodes[i : i + 2]) for i in range(0, len(nodes) - 1, 2)]
            nodes = pairs + nodes[2 * len(pairs) :]
        return nodes[0][1]

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]):
        """Text and ids of two neighbouring parts, each given as its UTF-8 text and its ids."""
        (left_data, left_ids), (right_data, right_ids) = left, right
        data, cut = left_data + right_data, len(left_data)
        left_at, right_at = self._places(left_ids, 0), self._places(right_ids, cut)
        reach = FIRST_REACH
        while True:
            low, high = _character_start(data, cut - reach), _character_start(data, cut + reach)
            ids = self.encode(data[low:high].decode("utf-8"))
            at = self._places(ids, low)
            # A window that takes in the whole part needs no token to agree on.
            before = (0, 0) if low == 0 else self._agreed(
                left_at, left_ids, at, ids, low + self.context, cut - self.context
            )
            after = (len(ids), len(right_ids)) if high == len(data) else self._agreed(
                at, ids, right_at, right_ids, cut + self.context, high - self.context
            )
            if before and after:
                kept = left_ids[: before[0]], ids[before[1] : after[0]], right_ids[after[1] :]
                return data, np.concatenate(kept)
            reach *= 2

    def _places(self, ids: np.ndarray, first: int) -> np.ndarray:
        """Where each token starts, and at last where the text ends."""
        return first + np.concatenate([[0], np.cumsum(self.sizes[ids])])

    @staticmethod
    def _agreed(at, ids, other_at, other_ids, first: int, last: int) -> tuple[int, int] | None:
        """Positions in both of a token that they have at the same place, within first and last."""
        low, high = np.searchsorted(at, first), np.searchsorted(at, last, "right") - 1
        _, ours, theirs = np.intersect1d(
            at[low : max(low, high)], other_at[:-1], assume_unique=True, return_indices=True
        )
        same = np.flatnonzero(ids[low + ours] == other_ids[theirs])
        return (int(low + ours[same[0]]), int(theirs[same[0]])) if len(same) else None


def _character_start(data: bytes, at: int) -> int:
    """The last place at or before ``at`` where a character starts, within the text."""
    at = min(max(at, 0), len(data))
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def read_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's definition, sent once to every executor; a few MB whatever the corpus.

    ``path`` defaults to the 50,000-token JSON file in the folder named by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_parts(text: Column, tokenizer) -> Column:
    """Token ids of each text by itself."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TreeEncoder(tokenizer.value)
        for texts in batches:
            yield texts.map(encoder.encode)

    return encode(text)


def encode_texts(parts: Column, ids: Column, tokenizer) -> Column:
    """``token_ids`` of each text and ``decoded``, the text that they decode to.

    ``parts`` holds the parts of a text and ``ids`` their token ids; without ids, the first part
    is the whole text. Both results come from one pass, so a task keeps one Python worker busy.
    """

    @F.pandas_udf("token_ids array<int>, decoded string")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = TreeEncoder(tokenizer.value)
        for all_parts, all_ids in batches:
            # Small results leave the worker before the next ones are made.
            for start in range(0, len(all_parts), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                found = [
                    encoder.join_all(list(texts), list(known)) if len(known) else encoder.encode(texts[0])
                    for texts, known in zip(all_parts[rows], all_ids[rows])
                ]
                yield pd.DataFrame({"token_ids": found, "decoded": [encoder.decode(one) for one in found]})

    return encode(parts, ids)


def encode_documents(
    documents: DataFrame, tokenizer, part_chars: int = PART_CHARS, decoded: str | None = None
) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``n_tokens`` to documents; both replace columns so named.

    ``decoded`` names one more column for the text that the ids decode to, special tokens
    included. A null text has no tokens, as an empty one. All rows, repeated ones included, and
    all other columns stay. Only texts longer than ``part_chars`` characters are cut into parts
    and shuffled, so a very long text is spread over tasks.
    """
    documents = documents.drop("token_ids", "n_tokens", decoded or "token_ids")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > part_chars
    no_ids = F.array().cast("array<array<int>>")
    short = documents.where(~is_long).select(
        *[F.col(f"`{name}`") for name in documents.columns],
        encode_texts(F.array(F.coalesce("text", F.lit(""))), no_ids, tokenizer).alias("found"),
    )
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    # Numbered before the explode, so that all parts of a document carry its number.
    numbered = documents.where(is_long).select(
        "text",
        F.struct(*others or [F.lit(None)]).alias("others"),
        F.monotonically_increasing_id().alias("document"),
    )
    cut = numbered.select(
        "document",
        "others",
        F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{part_chars}}}"), F.lit(0))).alias(
            "number", "part"
        ),
    )
    encoded = cut.repartition("document", "number").withColumn("ids", encode_parts(F.col("part"), tokenizer))
    whole = encoded.groupBy("document").agg(
        F.first("others").alias("others"),
        F.sort_array(F.collect_list(F.struct("number", "part", "ids"))).alias("parts"),
    )
    joined = whole.select(
        *[
            F.array_join("parts.part", "").alias("text") if name == "text" else F.col("others")[name].alias(name)
            for name in documents.columns
        ],
        encode_texts(F.col("parts.part"), F.col("parts.ids"), tokenizer).alias("found"),
    )
    result = [F.col("found.token_ids").alias("token_ids"), F.size("found.token_ids").cast("bigint").alias("n_tokens")]
    if decoded:
        result.append(F.col("found.decoded").alias(decoded))
    # The last column is the one just added, also where a document has another of that name.
    names = [f"column{i}" for i in range(len(documents.columns))] + ["found"]
    both = short.toDF(*names).unionByName(joined.toDF(*names))
    return both.select(*[F.col(a).alias(b) for a, b in zip(names, documents.columns)], *result)


def run_tree_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, read_tokenizer(spark), decoded="decoded")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

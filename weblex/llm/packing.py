"""Packing token ids into fixed-length training sequences.

Best-fit decreasing: the longest segments go first, each into the fullest sequence that still
has room. A segment tree over remaining capacities finds that sequence in logarithmic time.
Documents longer than a sequence are split; their parts keep their offsets, so nothing is lost.
Each task packs windows of a bounded number of tokens, so memory doesn't depend on the input,
nothing is shuffled, and a task that is run again packs the same rows in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from weblex.llm.bpe import SPLIT_PATTERN, parse_ranks, read_vocabulary

SEQUENCE_LENGTH = 2048
WINDOW_TOKENS = 8_000_000

PACKED_SCHEMA = (
    "token_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, n_tokens int"
)


class CapacityTree:
    """Open sequences by remaining capacity; finds the smallest capacity that is enough."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, capacity: int, number: int) -> None:
        self.bins[capacity].append(number)
        node = capacity + self.size
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (capacity, number) of the tightest fit, or None."""
        counts, node = self.counts, needed + self.size
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not counts[node]:
                node += 1
        capacity = node - self.size
        while node:
            counts[node] -= 1
            node >>= 1
        return capacity, self.bins[capacity].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the segments in each sequence; no length may exceed ``capacity``."""
    tree, packed = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            room, number = capacity, len(packed)
            packed.append([])
        else:
            room, number = found
        packed[number].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], number)
    return packed


def pack_window(documents: list[tuple], length: int, pad_id: int) -> pd.DataFrame:
    """Packed sequences of (doc id, token ids) pairs; see ``pack_documents``."""
    segments = [
        (doc_id, start, ids[start : start + length])
        for doc_id, ids in documents
        for start in range(0, len(ids), length)
    ]
    rows = []
    for members in best_fit_decreasing([len(ids) for _, _, ids in segments], length):
        parts = [segments[i] for i in members]
        sizes = [len(ids) for _, _, ids in parts]
        matrix = np.full(length, pad_id, "<u4")
        matrix[: sum(sizes)] = np.concatenate([ids for _, _, ids in parts])
        positions = np.zeros(length, "<u4")
        positions[: sum(sizes)] = np.concatenate([np.arange(size) for size in sizes])
        rows.append(
            (
                matrix.tobytes(),
                positions.tobytes(),
                np.cumsum([0, *sizes]).tolist(),
                [doc_id for doc_id, _, _ in parts],
                [start for _, start, _ in parts],
                sum(sizes),
            )
        )
    return pd.DataFrame(rows, columns=[name.split()[0] for name in PACKED_SCHEMA.split(", ")])


def pack_documents(
    documents: DataFrame,
    vocabulary,
    length: int = SEQUENCE_LENGTH,
    pad_id: int | None = None,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Encode documents (``doc_id``, ``text``) and pack them into sequences of ``length`` ids.

    Returns one row per sequence: ``token_ids`` and ``position_ids`` are rows of the id and
    position matrices (``length`` little-endian unsigned 32-bit integers; positions restart
    with each segment), ``cu_seqlens`` the cumulative segment lengths from 0, ``doc_ids`` and
    ``doc_offsets`` where each segment comes from, and ``n_tokens`` the ids before padding
    (``pad_id``, by default the first id that the vocabulary leaves free).

    Null and empty texts have no tokens and so no segment. Repeated rows are packed each time.
    A null ``doc_id`` stays null. Other columns are left out. No rows give no sequences.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(vocabulary.value)
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        pad = pad_id if pad_id is not None else len(ranks)
        window, held = [], 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoding.encode_to_numpy(text or "", disallowed_special=())
                window.append((None if pd.isna(doc_id) else int(doc_id), ids))
                held += len(ids)
                if held >= window_tokens:
                    yield pack_window(window, length, pad)
                    window, held = [], 0
        if held:
            yield pack_window(window, length, pad)

    return documents.select("doc_id", "text").mapInPandas(pack, PACKED_SCHEMA)


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, read_vocabulary(spark))

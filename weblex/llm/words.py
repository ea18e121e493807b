"""Word and shingle hashing shared by the text operators, vectorized with numpy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Entries in each half of a per-worker memo, which bounds its memory.
MEMO_ENTRIES = 225_000
# Longer keys are computed each time instead of being kept.
MEMO_KEY_LENGTH = 64

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Memo(dict):
    """A dictionary that computes missing entries and keeps those used lately.

    When ``MEMO_ENTRIES`` are held they become the older half, which only gives back what is
    asked for again; so no more than twice as many are ever kept.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older = {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def word_ids(words: list) -> np.ndarray:
    """64-bit hashes of words, in order."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that any of their bits can choose a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; empty when there are fewer words."""
    count = len(ids) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * _STEP + ids[i : i + count]
    return mix(total)


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text: A-Z lower-cased, words cut at ASCII white space.

    A text with fewer words than ``length`` has its whole word sequence as its only shingle;
    a null text or one without words has none.
    """
    words = (text or "").encode("utf-8").translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(gram_hashes(word_ids(words), min(length, len(words))))

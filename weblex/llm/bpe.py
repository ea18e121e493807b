"""Byte-level BPE encoding and decoding of documents.

The merge ranks of a vocabulary are compiled, as far as texts need it, into a deterministic
finite-state transducer that reads bytes and emits token ids. A prefix of a piece has one
encoding, and that encoding is the one of a shorter prefix plus one token. So the transducer's
state holds the prefixes that some vocabulary token could still continue, each with its last
token, and emits the last token of what was read. A second pass, from the end of a piece to its
start, keeps the tokens that make up the whole piece. Many pieces are read side by side, one
byte of each at a time. States and transitions are made when first used and dropped when there
are too many, so memory stays bounded whatever the corpus.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# A state takes 4 bytes for each different byte that texts hold.
MAX_STATES = 200_000
# Characters of texts encoded together, and ids decoded at a time.
CHARS_AT_ONCE = 1_500_000
IDS_AT_ONCE = 4096
NEVER = 1 << 40
UNKNOWN = -2

# A single space between two other characters always begins a new piece.
_FREE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BOUND_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in data.splitlines() if line.strip())
    }


class MergeTransducer:
    """Encodes pieces of text as repeated lowest-rank merges would."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = _token_list(ranks)
        self.lengths = np.array([len(token) for token in self.tokens])
        # Long pieces are read in parts that overlap by this, twice the longest token.
        self.part = 2 * int(self.lengths.max())
        self._build_trie()
        self._build_merges()
        self.max_states = max_states
        self._reset()

    def _build_trie(self) -> None:
        """The tokens as a trie: child nodes by node * 256 + byte, and the token at each node."""
        children: dict[int, int] = {}
        ends = {}
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            ends[node] = rank
        self.children = _SortedMap(children)
        self.token_at = np.full(len(children) + 1, -1)
        self.token_at[list(ends)] = list(ends.values())
        self.has_more = np.zeros(len(children) + 1, bool)
        self.has_more[self.children.keys >> 8] = True

    def _build_merges(self) -> None:
        """Ranks of all pairs of tokens that merge, by left * 2^32 + right."""
        merges, rank_of = {}, self.ranks.get
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left = rank_of(token[:cut])
                right = rank_of(token[cut:]) if left is not None else None
                if right is not None:
                    merges[left << 32 | right] = rank
        self.merges = _SortedMap(merges)
        # The two tokens that each one was merged from, and its rank; -1 for a single byte.
        self.halves = np.full((len(self.tokens), 2), -1)
        self.merged_at = np.full(len(self.tokens), UNKNOWN)

    def _reset(self) -> None:
        # Each live prefix: the trie node of what was read since, and its last token.
        start = np.array([0, -1], np.int32).tobytes()
        self.states = [start]
        self.numbers = {start: 0}
        # By byte * max_states + state: the next state, 0 if not made yet. Bytes that never occur
        # leave their part of the table untouched, which then takes no memory.
        self.moves = np.zeros(self.max_states * 256, np.int32)
        # By state: the token emitted.
        self.emits = np.zeros(self.max_states, np.int32)

    def encode(self, piece: bytes) -> bytes:
        """Token ids of ``piece`` as little-endian 32-bit integers."""
        found = self.encode_pieces(piece, np.array([len(piece)]))
        return found[found >= 0].astype("<u4").tobytes()

    def encode_pieces(self, data: bytes, sizes: np.ndarray) -> np.ndarray:
        """For each byte of ``data``, the token that ends there, or -1.

        ``sizes`` are the lengths of the pieces that lie in ``data`` one after the other.
        """
        values = np.frombuffer(data, np.uint8)
        starts = np.cumsum(sizes) - sizes
        latest = np.zeros(len(values), np.int32)
        long = sizes > 2 * self.part
        for start, size in zip(starts[long].tolist(), sizes[long].tolist()):
            latest[start : start + size] = self._read_long(values[start : start + size])
        self._read_all(values, starts[~long], sizes[~long], latest)
        found = np.full(len(values), -1, np.int32)
        starts = starts[sizes > 0]
        at = starts + sizes[sizes > 0] - 1
        while len(at):
            found[at] = latest[at]
            at = at - self.lengths[latest[at]]
            left = at >= starts
            at, starts = at[left], starts[left]
        return found

    def _read_long(self, values: np.ndarray) -> np.ndarray:
        """The token emitted after each byte of a long piece, read in overlapping parts at once.

        What comes next depends on the tokens emitted over the length of the longest token only.
        So where two parts agree for that long, the later one goes on as the whole piece would.
        """
        part = self.part
        starts = np.arange(0, len(values) - part, part)
        parts = np.concatenate([values[start : start + 2 * part] for start in starts])
        sizes = np.minimum(2 * part, len(values) - starts)
        latest = np.zeros(len(parts), np.int32)
        self._read_all(parts, 2 * starts, sizes, latest)
        shared = np.arange(part // 2, part)
        if (latest[2 * starts[:-1, None] + part + shared] == latest[2 * starts[1:, None] + shared]).all():
            return np.concatenate([latest[:part], *[latest[2 * start + part : 2 * start + 2 * part] for start in starts]])
        latest = np.zeros(len(values), np.int32)
        self._read_all(values, np.array([0]), np.array([len(values)]), latest)
        return latest

    def _read_all(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, latest: np.ndarray) -> None:
        # Longest first, so that those with bytes left always stand in front. As many at once
        # as leave room for one new state each.
        order = np.argsort(-sizes, kind="stable")
        room = (self.max_states - 1) // 2
        for first in range(0, len(order), room):
            group = order[first : first + room]
            self._read(values, starts[group], sizes[group], latest)

    def _read(self, values: np.ndarray, at: np.ndarray, sizes: np.ndarray, latest: np.ndarray) -> None:
        """Read pieces from the start state, noting the token emitted after each byte."""
        state = np.zeros(len(at), np.int64)
        for step in range(sizes[0]):
            count = np.searchsorted(-sizes, -step)
            place = at[:count] + step
            state = self._next(state[:count], values[place])
            latest[place] = self.emits[state]

    def _next(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        row = byte.astype(np.int64) * self.max_states
        move = row + state
        after = self.moves[move]
        new = np.flatnonzero(after == 0)
        if len(new):
            if len(self.states) + len(new) > self.max_states:
                new, move = slice(None), row + self._keep_only(state)
            made, which = np.unique(move[new], return_inverse=True)
            after[new] = self._advance(made)[which]
        return after.astype(np.int64)

    def _keep_only(self, state: np.ndarray) -> np.ndarray:
        """Drop all other states and all transitions; returns the new numbers of these."""
        used, which = np.unique(state, return_inverse=True)
        kept = [(self.states[number], self.emits[number]) for number in used]
        self._reset()
        return np.array([self._number(*one) for one in kept])[which]

    def _number(self, prefixes: bytes, token: int) -> int:
        number = self.numbers.get(prefixes)
        if number is None:
            number = self.numbers[prefixes] = len(self.states)
            self.states.append(prefixes)
            self.emits[number] = token
        return number

    def _advance(self, moves: np.ndarray) -> np.ndarray:
        """Make the transitions of distinct ``moves`` (byte * max_states + state); returns their ends."""
        byte, state = np.divmod(moves, self.max_states)
        states = [self.states[number] for number in state.tolist()]
        node, last = np.frombuffer(b"".join(states), np.int32).reshape(-1, 2).T.astype(np.int64)
        owner = np.repeat(np.arange(len(moves)), [len(prefixes) // 8 for prefixes in states])
        node = self.children.get(node << 8 | byte[owner], 0)
        going = node > 0
        owner, node, last = owner[going], node[going], last[going]
        ends = np.flatnonzero(self.token_at[node] >= 0)
        ends = ends[self._may_follow(last[ends], self.token_at[node[ends]])]
        latest = np.full(len(moves), -1)
        # The longest token comes first, and of several values the last one written stays.
        latest[owner[ends[::-1]]] = self.token_at[node[ends[::-1]]]
        if latest.min() < 0:
            raise ValueError(f"the vocabulary has no token for byte {byte[latest.argmin()]}")
        live = self.has_more[node]
        owner = np.concatenate([owner[live], np.arange(len(moves))])
        prefixes = np.zeros((len(owner), 2), np.int32)
        prefixes[: -len(moves), 0] = node[live]
        prefixes[:, 1] = np.concatenate([last[live], latest])
        packed = prefixes[np.argsort(owner, kind="stable")].tobytes()
        bounds = pairwise([0, *(8 * np.cumsum(np.bincount(owner))).tolist()])
        after = np.array([
            self._number(packed[start:end], token) for (start, end), token in zip(bounds, latest.tolist())
        ])
        self.moves[moves] = after
        return after

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between two tokens; always after no token (-1).

        It doesn't if a part at the end of the left one and a part at the start of the right
        one existed at the same time and their own merge ranks before those that took them.
        Of equal ranks the leftmost merge comes first. Such parts are met by undoing the merges
        of both tokens, the latest first.
        """
        follows = np.ones(len(left), bool)
        at = np.flatnonzero(left >= 0)
        left, right = left[at], right[at]
        self._split_all(np.concatenate([left, right]))
        left_end, right_end = np.full(len(at), NEVER), np.full(len(at), NEVER)
        while len(at):
            rank = self.merges.get(left << 32 | right, NEVER)
            crossed = (rank < left_end) & (rank <= right_end)
            follows[at[crossed]] = False
            left_rank, right_rank = self.merged_at[left], self.merged_at[right]
            on = ~crossed & (np.maximum(left_rank, right_rank) >= 0)
            undo = left_rank > right_rank
            left_end, right_end = np.where(undo, left_rank, left_end)[on], np.where(undo, right_end, right_rank)[on]
            left, right = np.where(undo, self.halves[left, 1], left)[on], np.where(undo, right, self.halves[right, 0])[on]
            at = at[on]
        return follows

    def _split_all(self, tokens: np.ndarray) -> None:
        """Find the halves of these tokens, of their halves, and so on."""
        todo = np.unique(tokens[self.merged_at[tokens] == UNKNOWN]).tolist()
        while todo:
            token = todo.pop()
            if self.merged_at[token] == UNKNOWN:
                halves = self._split(token)
                self.merged_at[token] = token if halves else -1
                if halves:
                    self.halves[token] = halves
                    todo.extend(halves)

    def _split(self, token: int) -> tuple[int, ...] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            at = min(
                range(len(parts) - 1),
                key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER),
            )
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        known = len(parts) == 2 and all(part in self.ranks for part in parts)
        return tuple(self.ranks[part] for part in parts) if known else None


class _SortedMap:
    """Whole numbers by whole number, looked up many at a time."""

    def __init__(self, items: dict[int, int]):
        keys = np.fromiter(items, np.int64, len(items))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.fromiter(items.values(), np.int64, len(items))[order]

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


class TextEncoder:
    """Encodes texts run by run, a run reaching from one free space to the next.

    A piece never crosses a free space and runs repeat, so each distinct run of the texts that
    are encoded together is split into pieces and read by the transducer once.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = MergeTransducer(ranks)
        self.pieces = regex.compile(pattern).findall

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers; none for null."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as ``encode`` gives them."""
        split = [
            _FREE_SPACE.split(text) if _BOUND_SPACE.search(text) else text.split(" ")
            for text in (text or "" for text in texts)
        ]
        # Only the first run of a text has no space before it.
        first = [runs.pop(0) for runs in split]
        later = list(set().union(*split))
        ids = self._encode_runs(first, later)
        known = dict(zip(later, ids[len(first) :]))
        return [head + b"".join(map(known.__getitem__, runs)) for head, runs in zip(ids, split)]

    def _encode_runs(self, first: list[str], later: list[str]) -> list[bytes]:
        spaced = " ".join(["", *later])
        pieces = [*chain.from_iterable(map(self.pieces, first)), *self.pieces(spaced)]
        data = ("".join(first) + spaced).encode()
        # Where each character starts in the bytes, and the end.
        places = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        found = self.transducer.encode_pieces(data, np.diff(places[_ends(pieces)]))
        ends = _ends(first + later)
        ends[len(first) + 1 :] += np.arange(1, len(later) + 1)
        ids = found[found >= 0].astype("<u4").tobytes()
        counts = np.append(0, np.cumsum(found >= 0))[places[ends]]
        return [ids[start:end] for start, end in pairwise((4 * counts).tolist())]


def _ends(texts: list[str]) -> np.ndarray:
    """0, and where each text ends when they stand one after the other."""
    return np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))


class StreamingDecoder:
    """Turns token ids into text chunk by chunk, never cutting a character.

    The state is the number of continuation bytes that the last character still lacks.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rest = b""

    def feed(self, ids) -> str:
        """Text that is complete after these ids; bytes of an open character are kept back."""
        data = self.rest + b"".join([self.tokens[i] for i in ids])
        cut = len(data) - self._open_bytes(data)
        self.rest = data[cut:]
        return data[:cut].decode("utf-8", errors="replace")

    def finish(self) -> str:
        """What is left at the end: a replacement character for an unfinished one."""
        rest, self.rest = self.rest, b""
        return rest.decode("utf-8", errors="replace")

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte < 0x80:
                return 0
            if byte >= 0xC0:
                length = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if back < length else 0
        return 0


def _token_list(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def read_vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary file, sent once to every executor; a few MB whatever the corpus.

    ``path`` defaults to the 50,000-token file in the folder named by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, in groups that end once they hold ``CHARS_AT_ONCE`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= CHARS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_texts(text: Column, vocabulary) -> Column:
    """``token_ids`` of a text column, as little-endian unsigned 32-bit integers in one binary,
    and ``decoded``, the text that they give when read in chunks.

    Encoder and decoder live as long as their task, so idle workers hold no tables.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(vocabulary.value)
        encoder, tokens = TextEncoder(ranks), _token_list(ranks)
        for batch in batches:
            for texts in _groups(batch):
                ids = encoder.encode_all(texts)
                yield pd.DataFrame({"token_ids": ids, "decoded": [decode_ids(one, tokens) for one in ids]})

    return encode(text)


def decode_ids(ids: bytes, tokens: list[bytes]) -> str:
    """Text of token ids as ``encode_texts`` writes them, decoded chunk by chunk."""
    decoder, numbers = StreamingDecoder(tokens), np.frombuffer(ids, "<u4")
    chunks = [
        decoder.feed(numbers[start : start + IDS_AT_ONCE].tolist())
        for start in range(0, len(numbers), IDS_AT_ONCE)
    ]
    return "".join(chunks) + decoder.finish()


def encode_documents(documents: DataFrame, vocabulary, decoded: str | None = None) -> DataFrame:
    """Add ``token_ids`` (binary) and ``n_tokens`` to documents; both replace columns so named.

    ``decoded`` names one more column for the text that the ids decode to. Null and empty texts
    have no tokens. Rows, repeated ones included, and other columns stay.
    """
    added = {"token_ids", "n_tokens", decoded}
    found = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"),
        encode_texts(F.col("text"), vocabulary).alias("found"),
    )
    result = [F.col("found.token_ids"), F.expr("octet_length(found.token_ids) div 4").alias("n_tokens")]
    if decoded:
        result.append(F.col("found.decoded").alias(decoded))
    kept = [F.col("document")[name].alias(name) for name in documents.columns if name not in added]
    return found.select(*kept, *result)


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = read_vocabulary(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, vocabulary, decoded="decoded")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

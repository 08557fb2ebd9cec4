"""Byte-level BPE encoding and decoding with a transducer built from the merge ranks.

The transducer reads bytes and emits tokens as soon as no later byte can
change them. Its states are made on first use: a state is the string of bytes
read but not yet settled, with the token boundaries that its prefixes have.
A boundary is settled when every way to go on passes through it, that is, when
all places where a token that reaches past the last byte could start have it
on their path. Tokens are short, so the unsettled string is short as well.

Texts are cut by the tokenizer's split pattern, and each piece is encoded on
its own. Decoding feeds the tokens' bytes in slices to an incremental UTF-8
decoder, which holds back the bytes of an unfinished character.

Null texts count as empty: no tokens.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The public split pattern of the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: States kept at most by one task, and pieces remembered at a time (twice as many in all); both are made again when needed.
MOST_STATES = 100_000
MOST_PIECES = 150_000
#: Characters of the longest piece that is remembered.
LONGEST_PIECE = 64
DECODE_SLICE = 1 << 16


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: one token per line, in base64, with its rank."""
    rows = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in rows if r[0].strip())}


NEVER = 1 << 60


def edges(ranks: dict[bytes, int], token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
    """The first and the last part of ``token`` while it is merged from bytes, each with the rank of the merge that takes it up."""
    parts = [token[i : i + 1] for i in range(len(token))]
    first, last = [], []
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if at == 0:
            first.append((parts[0], rank))
        if at == len(parts) - 2:
            last.append((parts[-1], rank))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [*first, (token, NEVER)], [*last, (token, NEVER)]


class State:
    """Unsettled bytes; ``back[p]`` is where the last token of the first ``p`` bytes starts."""

    __slots__ = ("pending", "back", "next", "rest")

    def __init__(self, pending: bytes, back: tuple[int, ...], rest: tuple[int, ...]):
        self.pending, self.back, self.rest = pending, back, rest
        self.next: dict[int, tuple[State, tuple[int, ...]]] = {}


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {token[:i] for token in ranks for i in range(1, len(token))}
        self.longest = max(map(len, ranks), default=0)
        self.edges: dict[bytes, tuple] = {}
        self._clear()

    def _clear(self) -> None:
        self.states: dict[bytes, State] = {}
        self.begin = self._state(b"", (0,))

    def _state(self, pending: bytes, back: tuple[int, ...]) -> State:
        state = self.states.get(pending)
        if state is None:
            rest = self._path(pending, back, 0, len(pending))
            state = self.states[pending] = State(pending, back, rest)
        return state

    def _path(self, data: bytes, back: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
        """Ids of the tokens between two boundaries of which the first is on the second's path."""
        ids = []
        while end > start:
            ids.append(self.ranks[data[back[end] : end]])
            end = back[end]
        return tuple(reversed(ids))

    def _edges(self, token: bytes) -> tuple:
        found = self.edges.get(token)
        if found is None:
            found = self.edges[token] = edges(self.ranks, token)
        return found

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens are encoded as themselves.

        Merges go by rank. So the parts at the border join if their own merge
        comes before those that take them up within their tokens (at equal rank
        the leftmost comes first).
        """
        ends, starts, i, j = self._edges(left)[1], self._edges(right)[0], 0, 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.ranks.get(a + b, NEVER)
            if rank < a_until and rank <= b_until and rank != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _last_token(self, data: bytes, back: tuple[int, ...]) -> int:
        """Where the last token of ``data`` starts: it is the one that stays apart from the last token before it."""
        size = len(data)
        for start in range(max(0, size - self.longest), size):
            token = data[start:]
            if token in self.ranks and (not start or self._stay_apart(data[back[start] : start], token)):
                return start
        raise ValueError("the vocabulary lacks single bytes")

    def _settled(self, data: bytes, back: tuple[int, ...]) -> int:
        """The last boundary on the path to every place where a token that reaches past ``data`` could start."""
        common = len(data)
        for p in range(1, len(data)):
            if data[p:] in self.starts:
                # Paths only go back, so the place where two of them meet is their last common boundary.
                while common != p:
                    if common > p:
                        common = back[common]
                    else:
                        p = back[p]
        return common

    def _extend(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        data = state.pending + bytes((byte,))
        size = len(data)
        back = (*state.back, self._last_token(data, state.back))
        cut = 0 if data in self.starts else self._settled(data, back)
        step = self._state(data[cut:], tuple(max(0, b - cut) for b in back[cut:])), self._path(data, back, 0, cut)
        state.next[byte] = step
        return step

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(self.states) > MOST_STATES:
            self._clear()
        state, ids = self.begin, []
        for byte in data:
            step = state.next.get(byte) or self._extend(state, byte)
            state = step[0]
            if step[1]:
                ids.extend(step[1])
        ids.extend(state.rest)
        return ids


class Pieces(dict):
    """Ids of pieces of text as 32-bit numbers in bytes, encoded when they are first asked for.

    When it is full, the entries move to ``older``, from where those that are
    asked for again come back; so frequent pieces are never encoded twice in a row.
    """

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode("utf-8"))).tobytes()
        if len(piece) < LONGEST_PIECE:
            if len(self) >= MOST_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes whole texts; made once per task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.split = regex.compile(pattern)
        self.pieces = Pieces(Transducer(ranks))
        size = max(ranks.values(), default=-1) + 1
        self.tokens, self.written = [b""] * size, [str(i) for i in range(size)]
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split.findall(text or ""))), np.int32)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of the tokens, in slices that never split a character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), DECODE_SLICE):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[i : i + DECODE_SLICE].tolist())))
        yield decoder.decode(b"", final=True)

    def digests(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, and hashes of the ids as decimal text and of the text decoded from them."""
        ids = self.encode(text)
        decoded = sha256()
        for part in self.decode(ids):
            decoded.update(part.encode("utf-8"))
        return len(ids), sha256(" ".join(map(self.written.__getitem__, ids.tolist())).encode()).hexdigest(), decoded.hexdigest()


_codecs: dict[tuple[str, str], Codec] = {}


def _codec(vocabulary: str, shared: Broadcast, pattern: str) -> Codec:
    """The worker's codec, kept from task to task with the states it has made."""
    key = (vocabulary, pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(shared.value, pattern)
    return _codecs[key]


def _per_text(ranks: dict[bytes, int], pattern: str, make: Callable[[Codec, str | None], tuple], schema: str) -> Callable:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)  # the vocabulary: a fixed, small size
    vocabulary = sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary, shared, pattern)
        names = [x.split()[0] for x in schema.split(", ")]
        for texts in batches:
            yield pd.DataFrame([make(codec, t) for t in texts], columns=names)

    return apply


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``."""

    def make(codec: Codec, value: str | None) -> tuple:
        ids = codec.encode(value)
        return len(ids), ids

    coded = docs.withColumn("_coded", _per_text(ranks, pattern, make, "n_tokens bigint, token_ids array<int>")(F.col(text)))
    return coded.withColumns({c: F.col("_coded")[c] for c in ("n_tokens", "token_ids")}).drop("_coded")


def round_trip(ranks: dict[bytes, int], text: Column, pattern: str = SPLIT) -> Column:
    """Encode and decode every text: n_tokens, and hashes of the ids (as decimal text) and of the decoded bytes."""
    return _per_text(ranks, pattern, Codec.digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(text)

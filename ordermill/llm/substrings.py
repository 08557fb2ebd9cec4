"""Removal of repeated passages, found by recompression.

Every document is rewritten in rounds: the first names runs of one word, the
next ones name pairs of neighbours. Names are hashes of what they stand for,
and whether two neighbours pair depends on their own names only, so all tasks
name equal passages alike, but for symbols that reach over a passage's edge.
Each symbol knows the stretch of words that decided it.

A symbol that occurs once in the whole corpus proves that no window around
its stretch is repeated. The windows that no such symbol rules out are compared
exactly: each one but the first of its kind is a repeat, and its words go.

Positions count words; the order of documents is that of their ids, null
first. Null texts have no words. Rows that repeat an id are the same document
and don't make each other repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import saved, word_count
from ordermill.llm.packed import Filter, deal, filter_of, joined, mixed, ranges_for, runs, split_words, window_hashes, word_hashes

PAIR_ROUNDS = 4
#: The filter of shared symbols: a fixed 16 MB. When it fills up, more windows are compared.
FILTER_BITS = 27
NO_ID = -(1 << 63)


def symbols(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols for windows of ``size`` words, and the stretch [low, high) of words that decided each.

    Stretches are a third of a window at least: shorter ones are often shared without a repeated window.
    """
    starts = runs(hashes)
    begin, end = starts[:-1], starts[1:]
    length = end - begin
    names = np.where(length > 1, mixed(hashes[begin] + length.astype(np.uint64)), hashes[begin])
    # A run (or single word) ends where another word begins, so one word more on both sides decided it.
    low, high = begin - 1, end + 1
    new, found = length > 1, []
    for turn in range(PAIR_ROUNDS + 1):
        # At the text's ends a symbol was also decided by the end, which no window holds.
        use = new & (low >= 0) & (high <= len(hashes)) & (high - low <= size) & (high - low >= size // 3)
        found.append((names[use], low[use], high[use]))
        if turn == PAIR_ROUNDS:
            break
        left = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(names), bool)
        joins[:-1] = left[:-1] & ~left[1:]
        second = np.roll(joins, 1)
        alone = ~joins & ~second
        # What stayed alone was decided by the neighbour that it could have joined.
        after, before = np.minimum(np.arange(len(names)) + 1, len(names) - 1), np.maximum(np.arange(len(names)) - 1, 0)
        other = np.where(left, after, before)
        low = np.where(joins, np.minimum(low, low[after]), np.where(alone, np.minimum(low, low[other]), low))
        high = np.where(joins, np.maximum(high, high[after]), np.where(alone, np.maximum(high, high[other]), high))
        names = np.where(joins, mixed(names * np.uint64(3) + mixed(names[after])), names)
        names, low, high, new = (x[~second] for x in (names, low, high, joins))
    names, low, high = map(np.concatenate, zip(*found, strict=True))
    return names, low, high


def open_windows(hashes: np.ndarray, size: int, shared: Filter) -> np.ndarray:
    """Starts of the windows that hold no stretch of a symbol that is unique in the corpus."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    names, low, high = symbols(hashes, size)
    unique = ~shared.has(names)
    first, last = np.maximum(high[unique] - size, 0), np.minimum(low[unique], n - 1)
    use = first <= last
    ruled_out = np.bincount(first[use], minlength=n + 1) - np.bincount(last[use] + 1, minlength=n + 1)
    return np.flatnonzero(np.cumsum(ruled_out)[:n] == 0)


def _shared_symbols(docs: DataFrame, size: int, ranges: int) -> Filter:
    """Symbols that occur more than once."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [symbols(word_hashes(split_words(t)), size)[0] for t in batch["text"]]
            names, n = np.unique(np.concatenate(found), return_counts=True)
            yield deal(names, ranges, several=(n > 1).astype(np.uint8))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        names, several = joined(rows["keys"], np.uint64), joined(rows["several"], np.uint8)
        once = np.sort(names)
        again = once[1:][once[1:] == once[:-1]]
        return pd.DataFrame({"name": np.unique(np.r_[again, names[several == 1]]).view(np.int64)})

    sent = docs.select("text").mapInPandas(send, "part int, keys binary, several binary")
    return filter_of(sent.groupBy("part").applyInPandas(find, "name bigint"), FILTER_BITS)


def repeated_spans(docs: DataFrame, size: int = 20) -> DataFrame:
    """_id, spans: word ranges covered by windows that start earlier as well (``docs`` has _id and text)."""
    spark = docs.sparkSession
    ranges = ranges_for(spark, docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0)
    shared = spark.sparkContext.broadcast(_shared_symbols(docs, size, ranges))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for doc, text in zip(batch["_id"], batch["text"], strict=True):
                hashes = word_hashes(split_words(text))
                at = open_windows(hashes, size, shared.value)
                if len(at):
                    keys.append(window_hashes(hashes, size)[at])
                    ids.append(np.full(len(at), doc, np.int64))
                    starts.append(at.astype(np.int32))
            keys, ids, starts = np.concatenate(keys), np.concatenate(ids), np.concatenate(starts)
            first, later = _first_of_kind(keys, ids, starts)
            yield deal(keys[first], ranges, ids=ids[first], starts=starts[first]).assign(known=False)
            # Windows with an earlier copy in the same batch are repeats already.
            yield from _by_document(ids[later], starts[later], ranges)

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["known"]
        new = rows[~known]
        ids, starts = joined(new["ids"], np.int64), joined(new["starts"], np.int32)
        _, later = _first_of_kind(joined(new["keys"], np.uint64), ids, starts)
        out = [rows[known], *_by_document(ids[later], starts[later], ranges)]
        return pd.concat(out)[["part", "ids", "starts"]]

    def cover(rows: pd.DataFrame) -> pd.DataFrame:
        ids, starts = joined(rows["ids"], np.int64), joined(rows["starts"], np.int32)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + size)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(ids)] - 1
        docs_at = runs(ids[first])
        spans = np.c_[starts[first], starts[last] + size].astype(np.int32)
        return pd.DataFrame(
            {"_id": ids[first][docs_at[:-1]], "spans": [spans[a:b].ravel() for a, b in zip(docs_at[:-1], docs_at[1:], strict=True)]}
        )

    packed = "part int, ids binary, starts binary"
    sent = docs.select("_id", "text").mapInPandas(send, "part int, keys binary, ids binary, starts binary, known boolean")
    repeats = sent.groupBy("part").applyInPandas(find, packed)
    return repeats.groupBy("part").applyInPandas(cover, "_id bigint, spans array<int>")


def _first_of_kind(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each key's first occurrence (in key order) and of all later ones."""
    order = np.lexsort((starts, ids, keys))
    k, i, s = keys[order], ids[order], starts[order]
    first = np.ones(len(k), bool)
    first[1:] = k[1:] != k[:-1]
    # The same place twice (a repeated row) is no repeat of itself.
    begin = np.maximum.accumulate(np.where(first, np.arange(len(k)), 0))
    same = (i == i[begin]) & (s == s[begin])
    return order[first], order[~same]


def _by_document(ids: np.ndarray, starts: np.ndarray, ranges: int) -> Iterator[pd.DataFrame]:
    if len(ids):
        to = mixed(ids.view(np.uint64))
        order = np.argsort(to, kind="stable")
        yield deal(to[order], ranges, ids=ids[order], starts=starts[order]).assign(known=True)


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space)."""
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), "text")
    spans = saved(repeated_spans(docs, size), "repeated_spans")

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_sha256 string")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, span in zip(texts, spans, strict=True):
            words = split_words(text)
            kept, at = [], 0
            for a, b in np.reshape([] if span is None else span, (-1, 2)).astype(int).tolist():
                kept += words[at:a]
                at = b
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    # The spans grow with the corpus, so they are merged with the texts, never broadcast.
    cleaned = docs.join(spans.hint("merge"), "_id", "left").select("doc_id", remove("text", "spans").alias("r"))
    return cleaned.select("doc_id", "r.n_words", "r.n_removed", "r.kept_sha256")

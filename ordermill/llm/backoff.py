"""A Katz backoff model of a corpus, and the log probability of every text under it.

With c a count and c* its Good-Turing discounted value, the probability of a
word w after the words h, where h' is h without its first word, is

    P(w | h) = c*(h, w) / c(h)        if h and w were seen together in training,
               a(h) P(w | h')         otherwise,
    P(w)     = c*(w) / N              for a known word; an unknown word gets the rest,

where a(h) makes the probabilities after h sum to exactly 1. Histories that
were never seen leave the choice to h'. Counts over five keep 99.9 % so that
every history leaves something for unseen words.

Every history ends in the word before w. So all tokens after one word hold all
counts that P needs for them, besides those of single words, and are worked on
together: each task sends its tokens, packed, to the part of the word before.
A word that fills several parts is split by the word before it; each of its
parts also gets the word's pairs, counted over all of them.

The most frequent words (``COMMON`` at most) are known to every task and stand
as small numbers, which pack well. Tokens that are other words get their counts
by a join.

Tokens are words (A-Z lower-cased) and one end per text. Null texts hold just
the end. Rows that repeat an id are scored as one document, the sum of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import saved
from ordermill.llm.packed import joined, mixed, pack, runs, split_words, word_hashes

ORDER = 3
DISCOUNTED = 5
KEPT = 0.999
#: Stand for the end of a text and for what is before its first word; hashes of words are larger.
END, START = -1, -2
NO_ID = -(1 << 63)
COMMON = 1 << 19
#: Tokens of one part, about.
PART_TOKENS = 1 << 19
#: Tokens that a task packs at a time, about.
TOKENS_AT_ONCE = 1 << 20
#: What a row of a part is: a token, one after a split word, or a pair of a split word with its count (and its copies in further parts).
TOKEN, AFTER_SPLIT, PAIR, PAIR_COPY = range(4)
KINDS = {"doc": np.int64, "times": np.int64, "n": np.int64, "kind": np.uint8}
PACKED = "part int, words binary, " + ", ".join(f"{c} binary" for c in KINDS)


@dataclass(frozen=True)
class Discount:
    """Factor for counts 1 to 5; higher ones keep ``KEPT``."""

    factors: tuple[float, ...]

    @classmethod
    def good_turing(cls, seen: list[int]) -> Discount:
        """From the numbers of types seen 1, 2, ... 6 times; too little data gives (c - 0.5) / c."""
        k, plain = DISCOUNTED, tuple((r - 0.5) / r for r in range(1, DISCOUNTED + 1))
        if min(seen) <= 0 or (common := (k + 1) * seen[k] / seen[0]) >= 1:
            return cls(plain)
        factors = tuple(((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) for r in range(1, k + 1))
        return cls(factors if all(0 < f < 1 for f in factors) else plain)

    def value(self, counts: np.ndarray) -> np.ndarray:
        factors = np.array([0.0, *self.factors, KEPT])
        return counts * factors[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


@dataclass(frozen=True)
class Vocabulary:
    """Counts of single words; those of the common ones by their number (most frequent first)."""

    tokens: int
    types: int
    discount: Discount
    unknown: float
    complete: bool
    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    first_part: np.ndarray
    parts_of: np.ndarray
    parts: int

    def number(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the common words; others stay hashes."""
        codes, different = pd.factorize(words)
        at = np.minimum(np.searchsorted(self.hashes, different), len(self.hashes) - 1)
        return np.where(self.hashes[at] == different, self.numbers[at], different)[codes]

    def part(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part of every token (a row of ``words``), and whether the word before it is split."""
        before, split_by = words[:, -2], words[:, -3 if words.shape[1] > 2 else -1]
        common = before < COMMON
        known = np.where(common, before, 0)
        spread = mixed(np.where(common, split_by, before).view(np.uint64))
        pieces = np.where(common, self.parts_of[known], self.parts - self.first_part[-1])
        first = np.where(common, self.first_part[known], self.first_part[-1])
        return first + (spread % pieces.astype(np.uint64)).astype(np.int64), common & (pieces > 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discount.value(counts) / max(self.tokens, 1), self.unknown)


def _tokens(batch: pd.DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts with the words before it, and the place of its text."""
    texts = [(word_hashes(split_words(t, lower=True)) >> np.uint64(2)).astype(np.int64) + (1 << 62) for t in batch["text"]]
    line = np.concatenate([part for t in texts for part in (np.full(order - 1, START), t, [END])] or [np.zeros(0)]).astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(line, order) if len(line) >= order else np.zeros((0, order), np.int64)
    return windows[windows[:, -1] != START], np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])


def _some(batches: Iterator[pd.DataFrame], size: int = 100) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.iloc[at : at + size]


def _together(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches joined to larger ones."""
    found, size = [], 0
    for batch in batches:
        found.append(batch)
        size += len(batch)
        if size >= rows:
            yield pd.concat(found, ignore_index=True)
            found, size = [], 0
    if size:
        yield pd.concat(found, ignore_index=True)


def vocabulary(docs: DataFrame, part_tokens: int, common: int) -> tuple[DataFrame, Vocabulary]:
    """All words of the training texts with their counts (word, c), and what every task knows of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_tokens(some, 1)[0][:, 0] for some in _some([batch])]
            counts = pd.Series(np.concatenate(words or [np.zeros(0, np.int64)])).value_counts(sort=False)
            yield pd.DataFrame({"word": counts.index.to_numpy(np.int64), "c": counts.to_numpy(np.int64)})

    counted = docs.where("not held_out").select("text").mapInPandas(count, "word bigint, c bigint")
    words = saved(counted.groupBy("word").agg(F.sum("c").alias("c")), "word_counts")
    ends = words.where(F.col("word") == END).agg(F.coalesce(F.max("c"), F.lit(0))).first()[0]
    times = sorted(((r["c"], r["m"]) for r in words.groupBy("c").agg(F.count(F.lit(1)).alias("m")).collect()), reverse=True)
    n, types = sum(c * m for c, m in times), sum(m for _, m in times)
    # The end is no word, so it is no type among the single words.
    seen = [dict(times).get(r, 0) - (ends == r) for r in range(1, DISCOUNTED + 2)]
    discount = Discount.good_turing(seen)
    kept = sum(m * float(discount.value(np.array([c]))[0]) for c, m in times)

    fits = np.cumsum([m for _, m in times]) <= common - 2
    least = times[np.count_nonzero(fits) - 1][0] if any(fits) else n + 1
    top = words.where((F.col("c") >= least) & (F.col("word") != END)).toPandas()
    hashes = np.r_[top["word"].to_numpy(np.int64), END, START]
    counts = np.r_[top["c"].to_numpy(np.int64), ends, ends]
    order = np.lexsort((hashes, -counts))
    hashes, counts = hashes[order], counts[order]
    # Words that fill several parts have them for themselves; the others share parts.
    several = np.where(counts > part_tokens, -(-counts // part_tokens), 0)
    own = np.cumsum(several) - several
    shared = several.sum() + np.cumsum(np.where(several, 0, counts)) // part_tokens
    first = np.where(several, own, shared)
    rest = shared[-1] + 1
    by_hash = np.argsort(hashes)
    return words, Vocabulary(
        n, types, discount, 1 - kept / max(n, 1), bool(all(fits)), hashes[by_hash], by_hash, counts,
        np.r_[first, rest], np.maximum(several, 1), int(rest + (n - counts.sum() + ends) // part_tokens + 1),
    )


def _pack(part: np.ndarray, words: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per part."""
    order = np.argsort(part, kind="stable")
    starts = runs(part[order])
    cuts = [order[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    rows = {"part": part[order[starts[:-1]]].astype(np.int32), "words": [pack(words[c]) for c in cuts]}
    return pd.DataFrame(rows | {name: [pack(columns[name][c].astype(kind)) for c in cuts] for name, kind in KINDS.items()})


def _token_rows(docs: DataFrame, shared, order: int) -> DataFrame:
    """The tokens whose counts every task knows, packed by part."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, found, size = shared.value, [], 0

        def packed() -> pd.DataFrame:
            words, doc, times = (np.concatenate([f[i] for f in found]) for i in range(3))
            part, split = vocabulary.part(words)
            return _pack(part, words, {"doc": doc, "times": times, "n": np.zeros(len(doc)), "kind": np.where(split, AFTER_SPLIT, TOKEN)})

        for batch in _some(batches):
            words, at = _tokens(batch, order)
            words = vocabulary.number(words.ravel()).reshape(-1, order)
            use = (words[:, -1] < COMMON) | vocabulary.complete
            found.append((words[use], batch["_id"].to_numpy(np.int64)[at[use]], ~batch["held_out"].to_numpy(bool)[at[use]]))
            size += np.count_nonzero(use)
            if size >= TOKENS_AT_ONCE:
                yield packed()
                found, size = [], 0
        if size:
            yield packed()

    return docs.mapInPandas(send, PACKED)


def _counted_rows(docs: DataFrame, words: DataFrame, shared, order: int) -> DataFrame:
    """Tokens that are no common words, and the pairs of split words, with the counts of their last words, packed by part."""
    names = [f"w{i}" for i in range(order)]
    last = names[-1]

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _some(batches):
            found, at = _tokens(batch, order)
            numbers = shared.value.number(found[:, -1])
            use = numbers >= COMMON
            found = shared.value.number(found[use].ravel()).reshape(-1, order)
            held_out = batch["held_out"].to_numpy(bool)[at[use]]
            yield pd.DataFrame(dict(zip(names, found.T, strict=True)) | {"doc": batch["_id"].to_numpy(np.int64)[at[use]], "times": (~held_out).astype(np.int64)})

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([_tokens(some, 2)[0] for some in _some([batch])] or [np.zeros((0, 2), np.int64)])
            found = shared.value.number(found.ravel()).reshape(-1, 2)
            found = found[(found[:, 0] < COMMON) & (shared.value.parts_of[np.where(found[:, 0] < COMMON, found[:, 0], 0)] > 1)]
            yield pd.DataFrame(found, columns=["before", last]).value_counts(sort=False).rename("times").reset_index()

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        for batch in _together(batches, TOKENS_AT_ONCE // 2):
            found, pair = batch[names].to_numpy(np.int64), batch["pair"].to_numpy(bool)
            columns = {"doc": batch["doc"].to_numpy(), "times": batch["times"].to_numpy(), "n": np.where(found[:, -1] < COMMON, 0, batch["n"])}
            own, pairs = ({name: c[use] for name, c in columns.items()} for use in (~pair, pair))
            part, split = vocabulary.part(found[~pair])
            yield _pack(part, found[~pair], own | {"kind": np.where(split, AFTER_SPLIT, TOKEN)})
            if pair.any():  # to all parts of the split word
                first, words = vocabulary.first_part[found[pair, -2]], np.unique(found[pair, -2])
                yield _pack(first, found[pair], pairs | {"kind": np.full(len(first), PAIR)})
                copies = _pack(first, found[pair], pairs | {"kind": np.full(len(first), PAIR_COPY)})
                further = vocabulary.parts_of[words] - 1
                copies = copies.loc[copies.index.repeat(further)]
                yield copies.assign(part=copies["part"] + 1 + copies.groupby("part").cumcount())

    schema = ", ".join(f"{c} bigint" for c in (*names, "doc", "times"))
    tokens = docs.mapInPandas(rare, schema).withColumn("pair", F.lit(False))
    if shared.value.parts_of.max() > 1:
        counted = docs.where("not held_out").mapInPandas(pairs, f"before bigint, {last} bigint, times bigint")
        counted = counted.groupBy("before", last).agg(F.sum("times").alias("times"))
        filled = [F.lit(0).cast("bigint").alias(c) for c in names[:-2]]
        tokens = tokens.union(counted.select(*filled, F.col("before").alias(names[-2]), last, F.lit(0).cast("bigint"), "times", F.lit(True)))
    known = words.select(F.col("word").alias(last), F.col("c").alias("n"))
    return tokens.join(known, last, "left").withColumn("n", F.coalesce("n", F.lit(0))).mapInPandas(send, PACKED)


def _unpacked(rows: pd.DataFrame, order: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    return joined(rows["words"], np.int64, order), {name: joined(rows[name], kind) for name, kind in KINDS.items()}


def _levels(words: np.ndarray, kind: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For sequences of 2, 3, ... words: each row's history and sequence, and each sequence's history and count.

    ``words`` are in the order of ``_by_history``.
    """
    order = words.shape[1]
    last, different = pd.factorize(words[:, -1])
    fresh = np.zeros(len(words), bool)
    for k in range(2, order + 1):
        fresh[1:] |= words[1:, order - k] != words[:-1, order - k]
        history = np.cumsum(fresh)
        sequence, keys = pd.factorize(history * len(different) + last)
        counted = np.where(kind == AFTER_SPLIT, 0, times) if k == 2 else np.where(kind >= PAIR, 0, times)
        yield history, sequence, keys // max(len(different), 1), np.bincount(sequence, counted, len(keys))


def _by_history(words: np.ndarray) -> np.ndarray:
    """Order that keeps equal histories together, from the word before the last to the first one, then equal last words."""
    key, size = np.zeros(len(words), np.int64), 1
    for column in (*reversed(range(words.shape[1] - 1)), -1):
        codes, different = pd.factorize(words[:, column])
        if size * len(different) >= 1 << 62:
            key, kept = pd.factorize(key, sort=True)
            size = len(kept)
        key = key * len(different) + codes
        size *= max(len(different), 1)
    return np.argsort(key)


def parts(rows: DataFrame, order: int) -> DataFrame:
    """One sorted row per part, with ``seen``: how many sequences of 2, 3, ... words occur 1 to 6 times."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        words, columns = _unpacked(group, order)
        by = _by_history(words)
        words, columns = words[by], {name: c[by] for name, c in columns.items()}
        times = np.where(columns["kind"] == PAIR_COPY, 0, columns["times"])
        seen = [np.bincount(np.minimum(c, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1:-1] for *_, c in _levels(words, columns["kind"], times)]
        merged = _pack(np.full(len(words), group["part"].iloc[0]), words, columns)
        return merged.assign(seen=[np.concatenate(seen)])

    return rows.groupBy("part").applyInPandas(merge, PACKED + ", seen array<bigint>")


def score(merged: DataFrame, shared, discounts: list[Discount], order: int) -> DataFrame:
    """_id, n_tokens, n_known, base (sum of log(c + 0.1)) and score of every document."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        for part in _some(batches, 1):
            words, columns = _unpacked(part, order)
            last = words[:, -1]
            n = np.where(last < COMMON, vocabulary.counts[np.where(last < COMMON, last, 0)], columns["n"])
            now = vocabulary.probability(n)
            for discount, (history, sequence, before, c) in zip(discounts, _levels(words, columns["kind"], columns["times"]), strict=False):
                lower = np.empty(len(c))
                lower[sequence] = now
                kept, size = discount.value(c), int(history[-1]) + 1
                total = np.bincount(before, c, size)
                left = (total - np.bincount(before, kept, size)) / np.maximum(total, 1)
                weight = np.where(total > 0, left / np.maximum(1 - np.bincount(before, lower * (c > 0), size), 1e-300), 1.0)
                now = np.where(c > 0, kept / np.maximum(total, 1)[before], weight[before] * lower)[sequence]
            token = columns["kind"] < PAIR
            doc, ids = pd.factorize(columns["doc"][token])
            sums = {"n_tokens": np.ones(len(doc)), "n_known": n[token] > 0, "base": np.log10(n[token] + 0.1), "score": np.log10(now[token])}
            yield pd.DataFrame({"_id": ids} | {name: np.bincount(doc, x, len(ids)) for name, x in sums.items()}).astype({"n_tokens": int, "n_known": int})

    summed = merged.mapInPandas(add_up, "_id bigint, n_tokens bigint, n_known bigint, base double, score double")
    return summed.groupBy("_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])


def score_texts(docs: DataFrame, order: int = ORDER, part_tokens: int = PART_TOKENS, common: int = COMMON) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id, text and held_out; texts that are not held out train
    the model. base_score is the plain unigram model with 0.1 added to counts.
    ``part_tokens`` and ``common`` (at most ``COMMON``) bound what a task holds
    and do not change the result.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), "text", "held_out")
    words, known = vocabulary(docs, part_tokens, common)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    width = max(order, 2)
    rows = _token_rows(docs, shared, width)
    if not known.complete or known.parts_of.max() > 1:
        rows = rows.union(_counted_rows(docs, words, shared, width))
    merged = saved(parts(rows, width), "token_parts")
    seen = merged.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    seen = np.array([n for _, n in sorted(map(tuple, seen))] or [0] * (width - 1) * (DISCOUNTED + 1)).reshape(width - 1, -1)
    discounts = [Discount.good_turing(s.tolist()) for s in seen]
    return score(merged, shared, discounts[: order - 1], width).select(
        F.when(F.col("_id") != NO_ID, F.col("_id")).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(known.tokens + 0.1 * (known.types + 1)))).alias("base_score"),
        "score",
    )

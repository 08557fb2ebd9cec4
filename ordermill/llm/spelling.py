"""Spelling variants: frequent words one letter apart, and the form each belongs to.

Two words are near if inserting, deleting or replacing one letter turns one into
the other. Near words are found by composing automata: the minimised acceptor of
the vocabulary, a transducer that makes exactly one edit, and the acceptor
again. Until the edit both acceptors read the same letters, after it they read
the same letters again, so the composition's accepted pairs are listed by
walking both acceptors side by side.

One automaton of the whole vocabulary would have to fit into one task. But one
edit leaves either the first or the last half of a word as it was. So words are
dealt by each half, and every task composes the acceptors of the words that
start (or, read backwards, end) with one half, beginning in the state after it.
Such a group is bounded by the number of different other halves, and a task
reads one group after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import saved

#: A run of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULTS_AT_ONCE = 50_000

#: A state of an acceptor: whether a word ends here, and the next state by letter.
State = tuple[bool, dict]


def acceptor(words: list[str]) -> State:
    """Start of the minimal automaton that accepts exactly ``words`` (sorted, all different)."""
    known: dict[tuple, State] = {}
    opened, last = [[False, {}]], ""

    def close(depth: int) -> None:
        while len(opened) > depth + 1:
            final, edges = opened.pop()
            key = (final, *((letter, id(state)) for letter, state in edges.items()))
            opened[-1][1][last[len(opened) - 1]] = known.setdefault(key, (final, edges))

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(same)
        opened += [[False, {}] for _ in word[same:]]
        opened[-1][0] = True
        last = word
    close(0)
    return opened[0][0], opened[0][1]


def common_rests(a: State, b: State, unlike: str = "") -> Iterator[str]:
    """Every rest that both states accept and that doesn't start with ``unlike``."""
    open_pairs = [(a, b, "")]
    while open_pairs:
        (a_ends, a_next), (b_ends, b_next), rest = open_pairs.pop()
        if a_ends and b_ends:
            yield rest
        open_pairs += [(a_next[x], b_next[x], rest + x) for x in a_next if x in b_next and (rest or x != unlike)]


def replaced(words: State) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words that differ in one letter, each pair once."""
    paths = [(words, "")]
    while paths:
        (_, edges), start = paths.pop()
        letters = list(edges)
        for i, x in enumerate(letters):
            for y in letters[:i]:
                for rest in common_rests(edges[x], edges[y]):
                    yield start + x + rest, start + y + rest
            paths.append((edges[x], start + x))


def inserted(shorter: State, longer: State) -> Iterator[tuple[str, str]]:
    """Pairs of a word of ``shorter`` and one of ``longer`` that has one more letter, each pair once.

    In a run of equal letters the last one counts as the inserted one.
    """
    paths = [(shorter, longer, "")]
    while paths:
        a, b, start = paths.pop()
        for x, state in b[1].items():
            for rest in common_rests(a, state, unlike=x):
                yield start + rest, start + x + rest
            if x in a[1]:
                paths.append((a[1][x], state, start + x))


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word, n: runs of letters with A-Z lower-cased, of so many letters and so many occurrences at least.

    Texts without letters, empty and null ones have none.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Counted as they are first, so that only different words are lower-cased.
    counts = found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = counts.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return lower.where(F.col("n") >= least_count)


def _by_halves(counts: DataFrame) -> DataFrame:
    """Each word under both halves, as the shorter or equal word of a pair and as the longer one.

    ``m`` is the length of the pair's shorter word, whose halves are cut at
    ``m div 2``; ``backwards`` is 0 for the first half and 1 for the last.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    sized = counts.select("word", "n", lengths)
    head = F.expr("left(word, m div 2)")
    tail = F.expr("right(word, m - m div 2)")
    return sized.select("m", "word", "n", F.posexplode(F.array(head, tail)).alias("backwards", "half"))


def _near_in_group(m: int, backwards: int, half: str, counts: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Near pairs of words that share ``half``; pairs that share both halves belong to the first."""
    cut, turn = len(half), -1 if backwards else 1
    rests: tuple[list[str], list[str]] = ([], [])
    for word in counts:
        rests[len(word) > m].append(word[::turn][cut:])
    shorter, longer = (acceptor(sorted(side)) for side in rests)
    if len(rests[0]) > 1:
        for a, b in replaced(shorter):
            yield (a[::-1] + half, b[::-1] + half) if backwards else (half + a, half + b)
    if rests[0] and rests[1]:
        for a, b in inserted(shorter, longer):
            if not backwards:
                yield half + a, half + b
            elif a != b[1:]:  # else the first halves are equal as well
                yield a[::-1] + half, b[::-1] + half


def near_words(counts: DataFrame) -> DataFrame:
    """word, n_near, best: how many words are near, and the most frequent one as (-n, word), ties to the first in code-point order."""

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[str, int, int, str]] = []
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("m", "backwards", "half", "word", "n")), strict=True))
        for key, group in groupby(rows, itemgetter(0, 1, 2)):
            sizes = {word: n for *_, word, n in group}
            if len(sizes) == 1:
                continue
            near: dict[str, tuple[int, tuple[int, str]]] = {}
            for pair in _near_in_group(*key, sizes):
                for word, other in (pair, pair[::-1]):
                    entry = (-sizes[other], other)
                    count, first = near.get(word, (0, entry))
                    near[word] = count + 1, min(first, entry)
            found += [(word, count, *first) for word, (count, first) in near.items()]
            if len(found) >= RESULTS_AT_ONCE:
                yield pd.DataFrame(found, columns=["word", "n_near", "below", "form"])
                found = []
        yield pd.DataFrame(found, columns=["word", "n_near", "below", "form"])

    keys = ["m", "backwards", "half"]
    dealt = _by_halves(counts).repartition(*keys).sortWithinPartitions(*keys)
    parts = dealt.mapInPandas(compose, "word string, n_near bigint, below bigint, form string")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("below", "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where following ``form`` from word to word ends, for every word that has a form.

    Each round doubles the steps taken, and a form is always more frequent than its word, so few rounds are needed.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        fresh = links.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved"))
        fresh = saved(fresh, "spelling_roots")
        links = fresh.select("word", "root")
        if fresh.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """word, n, n_near, form, form_n, root for every frequent word of ``docs`` (column text).

    ``form`` is the most frequent near word if that occurs ``factor`` times as
    often as the word at least, else null; ``root`` is reached by following
    forms, and is the word itself if it has none. No texts give no rows.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its word, or forms could go round in circles")
    counts = saved(word_counts(docs, least_letters, least_count), "spelling_words")
    near = counts.join(near_words(counts), "word", "left")
    often = -F.col("best.below") >= factor * F.col("n")
    found = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.below")).alias("form_n"),
    )
    found = saved(found, "spelling_forms")
    ends = roots(found.where(F.col("form").isNotNull()))
    return found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))

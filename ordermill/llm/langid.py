"""Language of texts by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams (1 to 3 characters over
letters, with one blank between words) by falling frequency. A document's own
list is compared with each profile: every n-gram adds the distance between its
two places, or the profile's length if the profile lacks it. The language with
the smallest sum wins, ties going to the first by name.

Texts that are null or have no letter are ``und`` with score 0. Repeated rows
get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
#: Documents per language used at most (about) to make its profile.
SAMPLE = 3_000
#: Characters handled at once, so that memory stays bounded on very long texts.
PIECE = 1 << 20
BLANK = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or a blank for anything but letters."""
    table = np.full(0x110000, BLANK, dtype=np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the different n-grams in a text, and how often each occurs."""
    codes, counts = [], []
    tail = np.array([BLANK], dtype=np.uint64)
    for i in range(0, len(text), PIECE):
        piece = np.frombuffer(text[i : i + PIECE].encode("utf-32-le", "replace"), dtype=np.uint32)
        c = np.concatenate([tail, _letters()[piece]] + ([np.array([BLANK], np.uint64)] if i + PIECE >= len(text) else []))
        keep = np.ones(len(c), bool)
        keep[1:] = (c[1:] != BLANK) | (c[:-1] != BLANK)
        c = c[keep]
        new = min(len(tail), len(c))  # n-grams that end in what was counted before are left out
        pairs = (c[:-1] << np.uint64(21)) | c[1:]
        triples = (pairs[:-1] << np.uint64(21)) | c[2:]
        single = c[new:]
        grams = np.concatenate([single[single != BLANK], pairs[max(0, new - 1) :], triples[max(0, new - 2) :]])
        u, n = np.unique(grams, return_counts=True)
        codes.append(u)
        counts.append(n)
        tail = c[-2:]
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(codes) == 1:
        return codes[0], counts[0]
    u, at = np.unique(np.concatenate(codes), return_inverse=True)
    return u, np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)


def _ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    if len(codes) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        keep = counts >= least
        codes, counts = codes[keep], counts[keep]
    return codes[np.lexsort((codes, -counts))][:PROFILE]


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> dict[str, list[int]]:
    """Profiles per language from documents with text and a known ``lang``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().withColumn("share", F.lit(float(sample)) / F.col("count"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("lang")), F.lit(1 << 40)) / float(1 << 40)
    picked = known.join(sizes, "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                codes, n = ngram_counts(text)
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})

    grams = picked.mapInPandas(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = grams.withColumn("place", place).where(F.col("place") <= PROFILE).select("lang", "place", "code")
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect()):
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def with_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: the profile's very order; 0: nothing in common)."""
    names = sorted(profiles)
    tables = []
    for name in names:
        codes = np.array(profiles[name], dtype=np.uint64)
        order = np.argsort(codes)
        tables.append((codes[order], order))

    def judge(value: str | None) -> tuple[str, float]:
        own = _ranked(*ngram_counts(value or ""))
        if not (own < 1 << 21).any() or not names:  # no single letter
            return "und", 0.0
        places, sums = np.arange(len(own)), []
        for codes, ranks in tables:
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            sums.append(np.where(codes[at] == own, np.minimum(np.abs(ranks[at] - places), PROFILE), PROFILE).sum())
        best = int(np.argmin(sums))
        return names[best], 1.0 - float(sums[best]) / (PROFILE * len(own))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["lang", "score"])

    guessed = docs.withColumn("_guess", predict(F.col(text)))
    return guessed.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")

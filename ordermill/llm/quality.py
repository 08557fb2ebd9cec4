"""Quality of texts by compression.

Two zstandard dictionaries are filled with lines of good and of bad labelled
documents. A text of good quality compresses better with the good dictionary:
the difference of the two compressed sizes, relative to their sum, is turned
into a probability by a logistic curve fitted on other labelled documents.

Texts are compressed whole, in short blocks, so that a long text keeps being
compared with the dictionaries instead of with its own beginning. Null and
empty texts get the curve's neutral value. Labels other than 0 and 1 are
ignored; a document with both labels counts as bad. Without any labelled
document (empty tables) every text gets the neutral score 0.5; if all labels
are the same there is nothing to tell apart, which is an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 512
DICTIONARY_BYTES = 1 << 20
#: Bytes added to both sizes' sum: short texts say little and stay near the neutral value.
SHRINK = 100
#: Labelled documents used at most, per label: for the dictionaries, and as many again for the curve.
SAMPLE = 3_000
#: Lines (or parts of lines of up to ``LINE`` characters) kept from them at most, per label.
LINES = 20_000
LINE = 2_000


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            return zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)

        return [compressor(self.good), compressor(self.bad)]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def difference(self, text: str | None) -> float:
        """Normalised difference of compressed sizes; positive when the good dictionary helps more."""
        data = memoryview((text or "").encode("utf-8", "replace"))
        good, bad = self._compressors
        with_good = with_bad = 0
        for i in range(0, len(data), BLOCK):
            with_good += len(good.compress(data[i : i + BLOCK]))
            with_bad += len(bad.compress(data[i : i + BLOCK]))
        return (with_bad - with_good) / (with_bad + with_good + SHRINK)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * self.difference(text)))))


def _on_texts(function: str, model: QualityModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        call = getattr(model, function)
        for texts in batches:
            yield pd.Series([call(t) for t in texts], dtype="float64")

    return apply(text)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the difference (Newton's method, slightly regularised)."""
    w, rows = np.zeros(2), np.c_[np.ones(len(x)), x]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve(
            (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), rows.T @ (y - p) - 1e-3 * w
        )
        w += np.clip(step, -50, 50)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most about 2 x ``sample`` documents per label, picked by the hash of their ids."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return QualityModel(good=b" " * 8, bad=b" " * 8)
    if len(sizes) < 2:
        raise ValueError("documents labelled good and documents labelled bad are needed")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 40)) / float(1 << 40)
    share = F.when(F.col("label") == 1, min(1.0, 2 * sample / sizes[1])).otherwise(min(1.0, 2 * sample / sizes[0]))
    picked = known.where(draw < share).select("doc_id", "label", (draw < share / 2).alias("for_words"))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    part = F.regexp_extract_all("text", F.lit(f"[^\\n]{{1,{LINE}}}"), F.lit(0))
    lines = texts.where("for_words").select("label", F.explode(part).alias("line")).distinct()
    found = {}
    for label in (0, 1):
        rows = lines.where(F.col("label") == label).orderBy(F.xxhash64("line"), "line").limit(LINES).collect()
        found[label] = [r["line"] for r in rows]
    shared = set(found[0]) & set(found[1])  # what both kinds contain tells nothing
    content = {
        label: "\n".join(x for x in rows if x not in shared).encode()[:DICTIONARY_BYTES] or b" " * 8
        for label, rows in found.items()
    }
    model = QualityModel(good=content[1], bad=content[0])

    measured = texts.where("not for_words").select("label", _on_texts("difference", model, F.col("text")).alias("x"))
    rows = measured.toPandas()
    if rows["label"].nunique() < 2:  # very few labels: the curve has to use the dictionaries' own documents
        rows = texts.select("label", _on_texts("difference", model, F.col("text")).alias("x")).toPandas()
    # The sample is even, the corpus isn't: move the intercept to the corpus's odds.
    drawn = rows["label"].mean()
    odds = np.log(sizes[1] / sizes[0]) - np.log(drawn / (1 - drawn))
    intercept, slope = _fit_curve(rows["x"].to_numpy(), rows["label"].to_numpy(float))
    model.intercept, model.slope = intercept + float(odds), slope
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is of good quality."""
    return _on_texts("score", model, text)

"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if their inner product exceeds a
common height, that is if it lies in the cap around the direction. Vectors at a
small angle pass common filters far more often than others do. The directions
are products of two short random codes, one for each half of a randomly rotated
vector, so all filters that a vector passes are listed from the scores of the
code words, without trying every product. Vectors that share a filter are
compared exactly.

The height is fitted on made-up pairs at the threshold's angle, so that each of
``CODES`` independent codes finds half of them: together about 97 per cent, and
nearly all pairs that are closer. No pair below the threshold is ever linked.

Equal vectors form a class that is compared once. A filter with more classes
than ``BLOCK`` is compared block by block, and a pair counts only under the first
filter it shares, so links are summed per vector and no list of pairs is made.

Vectors that are null, empty, zero or hold null or non-finite components are
linked with nothing. Only vectors of equal length are compared. Rows that
repeat an id count once (the greatest vector), rows without id not at all. No
rows give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import saved
from ordermill.llm.neardup import components, reach

CODES = 5
#: Share of the pairs at the threshold that one code has to find.
FOUND_BY_ONE = 0.5
#: Classes of one filter that a task compares at a time with as many others.
BLOCK = 1_024
#: Fewest and most words of a code; between them, a filter has some dozens of vectors whatever their number.
WORDS = (16, 1_024)
#: Partial sums held at a time while filters are listed.
SUMS_AT_ONCE = 4_000_000


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ProductCode:
    """Filters for vectors of one length; equal arguments give equal filters in every task."""

    def __init__(self, dim: int, words: int, cosine: float, seed: int):
        r = np.random.default_rng((seed, dim))
        self.rotation, _ = np.linalg.qr(r.normal(size=(dim, dim)))
        self.words, self.half = words, (dim + 1) // 2
        self.codes = [directions(r.normal(size=(words, n))) for n in (self.half, dim - self.half) if n]
        x, y = self._pairs(r, dim, cosine)
        low, high = -2.0, 2.0
        for _ in range(12):
            self.height = (low + high) / 2
            shared = np.intersect1d(*(self._numbers(side) for side in (x, y)))
            enough = len(np.unique(shared // words**2)) >= FOUND_BY_ONE * len(x)
            low, high = (self.height, high) if enough else (low, self.height)
        self.height = low

    @staticmethod
    def _pairs(r: np.random.Generator, dim: int, cosine: float, n: int = 400) -> tuple[np.ndarray, np.ndarray]:
        x, y = directions(r.normal(size=(n, dim))), r.normal(size=(n, dim))
        if dim == 1:
            return x, x
        across = directions(y - (x * y).sum(axis=1, keepdims=True) * x)
        return x, cosine * x + np.sqrt(1 - cosine**2) * across

    def _numbers(self, unit: np.ndarray) -> np.ndarray:
        rows, filters = self.passed(unit)
        return rows * self.words**2 + filters

    def passed(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of every filter that the rows of ``unit`` pass."""
        rotated, step = unit @ self.rotation, max(1, SUMS_AT_ONCE // self.words**2)
        first = rotated[:, : self.half] @ self.codes[0].T
        second = rotated[:, self.half :] @ self.codes[1].T if len(self.codes) > 1 else np.zeros((len(unit), 1))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for i in range(0, len(unit), step):
            # Only words that reach the height with the best word of the other half are combined.
            rest = second[i : i + step]
            rows, words = np.nonzero(first[i : i + step] >= self.height - rest.max(axis=1, keepdims=True))
            entry, others = np.nonzero(first[i : i + step][rows, words][:, None] + rest[rows] >= self.height)
            found.append((rows[entry] + i, words[entry] * self.words + others))
        rows, filters = (np.concatenate(x) for x in zip(*found, strict=True))
        return rows, filters


@lru_cache(maxsize=16)
def codes_for(dim: int, words: int, cosine: float) -> list[ProductCode]:
    return [ProductCode(dim, words, cosine, seed) for seed in range(CODES)]


def with_filters(vectors: DataFrame, words: int, cosine: float) -> DataFrame:
    """Add ``filters``: ascending numbers of the filters that the vector ``v`` passes."""

    @F.pandas_udf("array<bigint>")
    def passed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, sizes = np.empty(len(batch), object), batch.map(len).to_numpy()
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                unit = directions(np.stack(batch.to_numpy()[rows]))
                owner, filters = [], []
                for number, code in enumerate(codes_for(int(dim), words, cosine)):
                    own, which = code.passed(unit)
                    owner.append(own)
                    filters.append((int(dim) * CODES + number) * WORDS[1] ** 2 + which)
                owner, filters = np.concatenate(owner), np.concatenate(filters)
                order = np.lexsort((filters, owner))
                cuts = np.searchsorted(owner[order], np.arange(len(rows) + 1))
                for row, (begin, end) in zip(rows, pairwise(cuts), strict=True):
                    found[row] = filters[order[begin:end]]
            yield pd.Series(found)

    return vectors.withColumn("filters", passed("v"))


def _met_before(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Whether each list of ``left`` has a number in common with each of ``right``."""
    lists = left + right
    _, column, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    use = times[column] > 1
    column = (np.cumsum(times > 1) - 1)[column[use]]
    has = np.zeros((len(lists), int((times > 1).sum())), np.float32)
    has[owner[use], column] = 1
    return has[: len(left)] @ has[len(left) :].T > 0


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links that the vectors of one meeting have here first, per vector, and the smallest id they connect it with."""
    ids, sizes, side = rows["vec_id"].to_numpy(), rows["size"].to_numpy(), rows["side"].to_numpy()
    unit, before = directions(np.stack(rows["v"].to_numpy())), rows["before"].to_numpy()
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    near = unit[left] @ unit[right].T >= cosine
    near &= ids[left][:, None] != ids[right]
    left, right, near = left[near.any(axis=1)], right[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    if not near.size:
        return pd.DataFrame({"vec_id": [], "links": [], "lowest": []}).astype("int64")
    near &= ~_met_before(list(before[left]), list(before[right]))
    links = np.zeros(len(ids), np.int64)
    links[left] += near @ sizes[right]
    if (side != 0).any():  # two blocks: each side has its own links; in one block both sides are the same
        links[right] += near.T @ sizes[left]
    one, two = np.nonzero(near)
    known, lowest = reach(ids[left[one]], ids[right[two]])
    used = np.flatnonzero(links)
    return pd.DataFrame({"vec_id": ids[used], "links": links[used], "lowest": lowest[np.searchsorted(known, ids[used])]})


def _meetings(placed: DataFrame) -> DataFrame:
    """A row for every filter of a vector, or for every two blocks of a filter with many vectors.

    ``side`` is -1 and 1 for the two blocks, 0 where a block meets itself; ``before`` has the smaller filters.
    """
    each = placed.select("vec_id", "v", "size", "filters", F.posexplode("filters").alias("place", "filter"))
    counts = placed.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.count(F.lit(1)).alias("n"))
    large = counts.where(F.col("n") > BLOCK).select("filter", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    each = each.join(large, "filter", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    each = each.withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    each = each.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return each.select(
        "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        "vec_id", "v", "size", F.slice("filters", F.lit(1), F.col("place")).alias("before"),
    )


def _meet(met: DataFrame, cosine: float) -> DataFrame:
    """vec_id, links, lowest: from every meeting, which a task reads one after the other."""
    keys = ["filter", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            new = np.r_[True, (batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)]
            starts = [*np.flatnonzero(new), len(batch)]
            found = []
            for begin, end in pairwise(starts):
                part = batch.iloc[begin:end]
                if rest and (rest[0][keys].iloc[0] != part[keys].iloc[0]).any():
                    found.append(finish(rest))
                    rest = []
                rest.append(part)
            if found:
                yield pd.concat(found)
        if rest:
            yield finish(rest)

    def finish(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return _links(pd.concat(parts) if len(parts) > 1 else parts[0], cosine)

    dealt = met.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(compare, "vec_id bigint, links bigint, lowest bigint")


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links (other vectors at ``cosine`` or more), component_id (smallest id reachable over links), kept.

    ``vectors`` has vec_id and embedding.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.max("embedding").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = saved(rows.withColumn("v", F.when(usable, F.col("v"))), "near_vectors")
    classes = rows.where(F.col("v").isNotNull()).groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("size"))
    classes = saved(classes, "near_vectors_classes")
    # The number of filters is the square of the words', and follows the number of vectors.
    words = int(np.clip(np.sqrt(classes.count() / 12), *WORDS))
    placed = saved(with_filters(classes, words, cosine), "near_vectors_filters")
    found = saved(_meet(_meetings(placed), cosine), "near_vectors_links")
    linked = components(found.where("lowest < vec_id").select(F.col("lowest").alias("a"), F.col("vec_id").alias("b")).distinct())
    sums = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    heads = classes.join(sums, "vec_id", "left").join(linked.withColumnRenamed("doc_id", "vec_id"), "vec_id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("_links"), F.coalesce("component", "vec_id").alias("_component")
    )
    component = F.coalesce("_component", "vec_id")
    return rows.join(heads, "v", "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )

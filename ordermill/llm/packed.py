"""Word hashes, and exchanging long lists of numbers between tasks in packed form.

A corpus has billions of words, so one row per word or key is costly. Tasks
sort their keys, cut them into ranges of equal width, and send one row of
packed arrays per range; Spark shuffles the rows, and each range is worked on
with array operations. Keys are hashes, so ranges hold about equal numbers of
different keys, and what a task has many times it counts before sending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

#: Keys that one range should hold at most, about.
KEYS_PER_RANGE = 3_000_000

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased on demand."""
    data = (text or "").encode("utf-8", "replace")
    return (data.translate(_LOWER) if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    array = np.empty(len(words), dtype=object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n]
    return mixed(out)


def ranges_for(spark: SparkSession, keys: int) -> int:
    """Ranges for about so many keys: at least one per shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEYS_PER_RANGE + 1)


def pack(column: np.ndarray) -> bytes:
    """An array as compressed bytes, first bytes of all numbers first, which packs small and sorted numbers well."""
    rows = np.ascontiguousarray(column).reshape(len(column), int(np.prod(column.shape[1:])))
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(rows.view(np.uint8).T).tobytes())


def unpack(data: bytes, kind: type, width: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    rows = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize * width, -1).T).view(kind)
    return rows if width > 1 else rows.ravel()


def deal(keys: np.ndarray, ranges: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per range that has keys: part, keys and columns packed. ``keys`` must be sorted."""
    width = (1 << 64) // ranges
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, ranges)], np.uint64))
    edges = [0, *cuts.tolist(), len(keys)]
    parts = [i for i in range(ranges) if edges[i] < edges[i + 1]]
    rows = {"part": np.array(parts, np.int32)}
    for name, column in {"keys": keys, **columns}.items():
        rows[name] = [pack(column[edges[i] : edges[i + 1]]) for i in parts]
    return pd.DataFrame(rows)


def joined(column: pd.Series, kind: type, width: int = 1) -> np.ndarray:
    """The packed arrays of several rows as one (two-dimensional if ``width`` numbers belong together)."""
    empty = np.zeros((0, width) if width > 1 else 0, kind)
    return np.concatenate([unpack(data, kind, width) for data in column] or [empty])


class Filter:
    """A set of 64-bit numbers in a fixed number of bits; it may also say yes to some others."""

    def __init__(self, bits: int, packed: np.ndarray | None = None):
        self.bits = bits
        self.packed = np.zeros(1 << (bits - 3), np.uint8) if packed is None else packed

    def _places(self, numbers: np.ndarray) -> np.ndarray:
        return mixed(numbers.view(np.uint64)) >> np.uint64(64 - self.bits)

    def add(self, numbers: np.ndarray) -> None:
        places = self._places(numbers)
        np.bitwise_or.at(self.packed, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7)).astype(np.uint8))

    def has(self, numbers: np.ndarray) -> np.ndarray:
        places = self._places(numbers)
        return (self.packed[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def filter_of(numbers: DataFrame, bits: int) -> Filter:
    """Filter with every number of a one-column table of bigints; the tasks' filters are merged by 4-KB pages."""
    name, page = numbers.columns[0], 4096

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Filter(bits)
        for batch in batches:
            own.add(batch[name].to_numpy(np.int64))
        pages = own.packed.reshape(-1, min(page, len(own.packed)))
        used = np.flatnonzero(pages.any(axis=1))
        yield pd.DataFrame({"page": used, "bits": [pages[i].tobytes() for i in used]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in rows["bits"]])
        return pd.DataFrame({"page": rows["page"].iloc[:1], "bits": [whole.tobytes()]})

    schema = "page bigint, bits binary"
    merged = Filter(bits)
    pages = merged.packed.reshape(-1, min(page, len(merged.packed)))
    for row in numbers.mapInPandas(mark, schema).groupBy("page").applyInPandas(merge, schema).toLocalIterator():
        pages[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return merged


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, plus the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, len(sorted_keys)]

"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A document's set holds the hashes of its different word shingles. Documents
with equal sets form a class, represented by its smallest id. A signature has
``CHUNKS`` x ``SYMBOLS`` minhashes, cut to 16 bits each. If two signatures
differ in fewer than 2 x ``CHUNKS`` places, then by the pigeonhole principle
some chunk differs in one place at most; so every chunk is indexed once for
each place left out, and such pairs always meet under a common key.

Pairs that meet are confirmed on the full sets, in two steps. First every
document is compared with a few centres (the smallest ids of its keys), which
connects most groups without forming their pairs. Keys that then still hold
documents of different components are open. Their signatures are compared in
full, block by block; documents that are near another component's form
clusters, and within a cluster all full sets are compared, again by blocks. The
first chunk's keys come first: they connect most clusters, and what is in one
cluster already is not connected again under the many other keys. Both
comparisons return connections, one row per document at most, never the pairs.
So every link between signatures that differ in fewer than 2 x ``CHUNKS``
places counts, and nearly every one up to ``FARTHEST``.

Documents without words (or text) have an empty set and are linked with
nothing. Rows that repeat an id count as one document. A null id is never
linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import saved
from ordermill.llm.packed import deal, filter_of, joined, pack, mixed, ranges_for, runs, split_words, window_hashes, word_hashes

CHUNKS = 16
SYMBOLS = 5
PLACES = CHUNKS * SYMBOLS
#: Largest signature distance of pairs whose full sets are compared. Up to 31 a common key is certain, and up to
#: 36 it is missing less than once in 2,000. A similarity of 0.8 gives 16 on average, and more than 36 about once in ten million.
FARTHEST = 36
#: Centres that a document is compared with at first.
CENTRES = 8
#: Documents (and shingles) of a group that one task holds at a time, about; larger groups are cut into blocks.
BLOCK = 1024
BLOCK_SHINGLES = 1_000_000
#: Tasks for open keys, for each range of keys.
PARTS = 8
#: Open keys are compared in these turns (from, to): those of the first chunk, then all others.
TURNS = ((0, SYMBOLS), (SYMBOLS, PLACES))
#: Bits of the filter for open keys and for ids whose texts are needed: a fixed 2 MB.
FILTER_BITS = 24

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, PLACES, dtype=np.uint64)
_SALTS = mixed(_random.integers(0, 1 << 63, PLACES, dtype=np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the different shingles; a shorter text is one shingle."""
    hashes = word_hashes(split_words(text, lower=True))
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(words, len(hashes))))


def signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, (shingles[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (mixed(lowest) >> np.uint64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature one key for each chunk and place left out."""
    chunks = signatures.reshape(-1, CHUNKS, SYMBOLS).astype(np.uint64)
    keys = np.empty(chunks.shape, np.uint64)
    for out in range(SYMBOLS):
        key = np.zeros(chunks.shape[:2], np.uint64)
        for place in range(SYMBOLS):
            if place != out:
                key = (key << np.uint64(16)) | chunks[:, :, place]
        keys[:, :, out] = key
    return mixed(keys.reshape(len(signatures), PLACES) ^ _SALTS)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets, null for empty ones), signature."""

    @F.pandas_udf("n bigint, set_id binary, signature binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text, words)
                rows.append((len(s), blake2b(s.tobytes(), digest_size=16).digest(), signature(s).tobytes()) if len(s) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n", "set_id", "signature"])

    signed = docs.select("doc_id", sign(F.col("text")).alias("s"))
    return signed.select("doc_id", F.col("s.n").alias("n_shingles"), "s.set_id", "s.signature")


def _star(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (in key order) of each key's smallest id, and pairs of it with the key's other ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts = runs(keys)
    centres = np.repeat(ids[starts[:-1]], np.diff(starts))
    pairs = np.unique(np.c_[centres, ids][centres != ids], axis=0)
    return order[starts[:-1]], pairs[:, 0], pairs[:, 1]


def _centre_pairs(classes: DataFrame, ranges: int) -> DataFrame:
    """Each document with the smallest id of each of its keys (first within a task, then over all)."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = index_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, PLACES)).ravel()
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), PLACES)
            firsts, a, b = _star(keys, ids)
            yield deal(keys[firsts], ranges, ids=ids[firsts]).assign(others=None)
            if len(a):  # known pairs go to any range: they only pass through
                part = int(a[0]) % ranges
                yield pd.DataFrame({"part": [part], "keys": [None], "ids": [pack(a)], "others": [pack(b)]})

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["others"].notna()
        _, a, b = _star(joined(rows.loc[~known, "keys"], np.uint64), joined(rows.loc[~known, "ids"], np.int64))
        a = np.r_[a, joined(rows.loc[known, "ids"], np.int64)]
        b = np.r_[b, joined(rows.loc[known, "others"], np.int64)]
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    sent = classes.select("doc_id", "signature").mapInPandas(send, "part int, keys binary, ids binary, others binary")
    met = sent.groupBy("part").applyInPandas(pair, "a bigint, b bigint").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    # In a large group every key can have another centre; the likeliest few are tried, open keys take the rest.
    likeliest = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("n"), "a"))
    return met.withColumn("_place", likeliest).where(F.col("_place") <= CENTRES).select("a", "b")


def _open_members(classes: DataFrame, ranges: int, turn: tuple[int, int]) -> DataFrame:
    """Documents under every key of ``turn`` that holds different components and clusters, with the key's number of documents."""
    labels = ("component", "cluster")
    ends_of = [f"{end}_{label}" for label in labels for end in ("low", "high")]

    def keyed(batch: pd.DataFrame) -> np.ndarray:
        return index_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, PLACES))[:, slice(*turn)].ravel()

    def send_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = keyed(batch)
            order = np.argsort(keys)
            starts = runs(keys[order])
            first, ends = starts[:-1], []
            for label in labels:
                values = np.repeat(batch[label].to_numpy(np.int64), turn[1] - turn[0])[order]
                ends += [np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)]
            yield deal(keys[order][first], ranges, members=np.diff(starts), **dict(zip(ends_of, ends, strict=True)))

    def find_open(rows: pd.DataFrame) -> pd.DataFrame:
        keys = joined(rows["keys"], np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        starts = runs(keys)[:-1]
        column = {name: joined(rows[name], np.int64)[order] for name in ("members", *ends_of)}
        several = np.ones(len(starts), bool)
        for label in labels:
            several &= np.minimum.reduceat(column[f"low_{label}"], starts) < np.maximum.reduceat(column[f"high_{label}"], starts)
        members = np.add.reduceat(column["members"], starts)
        return pd.DataFrame({"key": keys[starts][several].view(np.int64), "members": members[several]})

    source = classes.select("doc_id", *labels, "signature")
    ends = source.mapInPandas(send_ends, "part int, keys binary, members binary, " + ", ".join(f"{e} binary" for e in ends_of))
    opened = saved(ends.groupBy("part").applyInPandas(find_open, "key bigint, members bigint"), "neardup_open")
    shared = classes.sparkSession.sparkContext.broadcast(filter_of(opened.select("key"), FILTER_BITS))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = keyed(batch)
            use = np.flatnonzero(shared.value.has(keys))
            found = batch.iloc[use // (turn[1] - turn[0])].reset_index(drop=True)
            found.insert(0, "key", keys[use].view(np.int64))
            yield found

    schema = "key bigint, doc_id bigint, component bigint, cluster bigint, signature binary"
    return source.mapInPandas(send, schema).join(opened, "key")


def _meetings(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group's documents into blocks, and let every two blocks (and each with itself) meet.

    Adds ``meeting`` and ``side``: -1 and 1 for the two blocks, 0 where a block meets itself.
    """
    members = members.withColumn("_own", F.pmod(F.xxhash64("doc_id"), blocks))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    meeting = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.signum(F.col("_own") - F.col("_other")).cast("int")
    return members.withColumn("meeting", meeting).withColumn("side", side).drop("_own", "_other")


def _sides(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``rows`` of the two blocks of every meeting."""
    meeting, side = rows["meeting"].to_numpy(), rows["side"].to_numpy()
    order = np.lexsort((side, meeting))
    starts = runs(meeting[order])
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        met = order[begin:end]
        yield met[side[met] <= 0], met[side[met] >= 0]


def reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the pairs (a, b), and the smallest one that the pairs connect it with."""
    ids, places = np.unique(np.r_[a, b], return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    lowest = np.arange(len(ids))
    while True:
        least = np.minimum(lowest[x], lowest[y])
        fresh = lowest.copy()
        np.minimum.at(fresh, x, least)
        np.minimum.at(fresh, y, least)
        fresh = fresh[fresh]
        if np.array_equal(fresh, lowest):
            return ids, ids[lowest]
        lowest = fresh


def _connected(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The pairs' connections with one row per document at most, instead of the pairs."""
    a, b = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.int64)]) for i in (0, 1))
    ids, lowest = reach(a, b)
    return pd.DataFrame({"a": lowest, "b": ids})[ids != lowest]


def _near_clusters(classes: DataFrame, ranges: int) -> DataFrame:
    """doc_id, cluster: documents connected by signatures within ``FARTHEST`` of another component's."""
    links, labelled = None, classes.withColumn("cluster", F.col("doc_id"))
    for turn in TURNS:
        found = _near_links(labelled, ranges, turn)
        links = found if links is None else links.union(found)
        clusters = components(links).withColumnRenamed("component", "cluster")
        labelled = classes.join(clusters, "doc_id", "left").withColumn("cluster", F.coalesce("cluster", "doc_id"))
    return clusters


def _near_links(classes: DataFrame, ranges: int, turn: tuple[int, int]) -> DataFrame:
    """Connections (a, b) between documents of different components and clusters that are near under a key of ``turn``."""

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        signed = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, PLACES)
        ids, parts, clusters = (rows[name].to_numpy() for name in ("doc_id", "component", "cluster"))
        pairs = []
        for left, right in _sides(rows):
            for i in range(0, len(left), 64):
                some = left[i : i + 64]
                distance = np.count_nonzero(signed[some, None] != signed[right], axis=2)
                apart = (parts[some, None] != parts[right]) & (clusters[some, None] != clusters[right])
                one, two = np.nonzero((distance <= FARTHEST) & apart)
                if len(one) > len(some) + len(right):  # keep connections only, so that pairs never pile up
                    found = _connected([(ids[some[one]], ids[right[two]])])
                    pairs.append((found["a"].to_numpy(), found["b"].to_numpy()))
                elif len(one):
                    pairs.append((ids[some[one]], ids[right[two]]))
        return _connected(pairs)

    met = _meetings(_open_members(classes, ranges, turn), "key", F.ceil(F.col("members") / BLOCK))
    met = met.select("meeting", "side", "doc_id", "component", "cluster", "signature")
    part = F.pmod("meeting", F.lit(ranges * PARTS)).alias("part")
    return saved(met.groupBy(part).applyInPandas(near, "a bigint, b bigint").distinct(), "neardup_near")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``left`` shares with each set of ``right``."""
    sets = left + right
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(members, return_inverse=True, return_counts=True)
    # What one set has alone is shared with none; the others become columns of a 0/1 matrix, some at a time.
    column, owner = (np.cumsum(times > 1) - 1)[column][times[column] > 1], owner[times[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        low, high = np.searchsorted(column, (begin, begin + 1024))
        has = np.zeros((len(sets), int(column[high - 1]) + 1 - begin), np.float32)
        has[owner[low:high], column[low:high] - begin] = 1
        counts += has[: len(left)] @ has[len(left) :].T
    return counts.astype(np.int64)


def _links_in_clusters(clusters: DataFrame, classes: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links between different components, from comparing the full sets of each cluster's documents."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts, ids, parts = rows["text"].to_numpy(), rows["doc_id"].to_numpy(), rows["component"].to_numpy()
        pairs = []
        for left, right in _sides(rows):
            if not len(left) or not len(right):
                continue
            x, y = ([shingle_set(text, words) for text in texts[side]] for side in (left, right))
            common = shared_counts(x, y)
            either = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - common
            one, two = np.nonzero((100 * common >= threshold * either) & (parts[left, None] != parts[right]))
            pairs.append((ids[left[one]], ids[right[two]]))
        return _connected(pairs)

    members = saved(clusters.join(classes.select("doc_id", "component", "n_shingles"), "doc_id"), "neardup_clusters")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"), F.sum("n_shingles").alias("_shingles"))
    blocks = F.ceil(F.greatest(F.col("_n") / BLOCK, F.col("_shingles") / BLOCK_SHINGLES))
    met = _meetings(members.join(sizes.select("cluster", blocks.alias("_blocks")), "cluster"), "cluster", F.col("_blocks"))
    met = met.select("meeting", "side", "doc_id", "component").join(_texts_of(docs, members.select("doc_id")), "doc_id")
    spark = classes.sparkSession
    shingles = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // BLOCK_SHINGLES + 1)
    found = met.groupBy(F.pmod("meeting", F.lit(parts)).alias("part")).applyInPandas(compare, "a bigint, b bigint")
    return saved(found.distinct(), "neardup_late_links")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids``, and of some others."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(ids, FILTER_BITS))

    @F.pandas_udf("boolean")
    def is_needed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.has(batch.to_numpy(np.int64)))

    return docs.where("doc_id is not null").select("doc_id", "text").where(is_needed("doc_id"))


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Pairs near enough by signature whose full sets have ``100 * shared >= threshold * all``."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [np.count_nonzero(np.frombuffer(x, np.uint16) != np.frombuffer(y, np.uint16)) <= FARTHEST for x, y in zip(a, b, strict=True)],
            dtype=bool,
        )

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = shingles(x), shingles(y)
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= threshold * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    def sides(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"_{side}")), side)
        return rows

    sizes = classes.select("doc_id", F.struct("n_shingles", "signature").alias("s"))
    # A similarity of t needs sizes within a factor of t.
    fitting = 100 * F.least("_a.n_shingles", "_b.n_shingles") >= threshold * F.greatest("_a.n_shingles", "_b.n_shingles")
    close = sides(pairs, sizes, "s").where(fitting).where(near("_a.signature", "_b.signature")).select("a", "b")
    close = saved(close, "neardup_pairs")
    texts = _texts_of(docs, close.select(F.explode(F.array("a", "b")).alias("id")))
    return saved(sides(close, texts, "text").where(alike("_a", "_b")).select("a", "b").distinct(), "neardup_links")


def components(links: DataFrame) -> DataFrame:
    """doc_id, component (smallest id reachable) for every id in ``links`` (a, b)."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    labels = saved(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("doc_id"), F.least("a", "m").alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["doc_id"] == near["a"]).select("doc_id", F.least("component", "near").alias("via"), F.col("component").alias("was"))
        jumps = labels.select(F.col("doc_id").alias("via"), F.col("component").alias("jump"))
        fresh = saved(lower.join(jumps, "via").select("doc_id", F.least("via", "jump").alias("component"), "was"), "components")
        changed = fresh.where("component < was").limit(1).count()
        labels = fresh.select("doc_id", "component")
        if not changed:
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id reachable over links), kept."""
    spark = docs.sparkSession
    signed = saved(signatures(docs, words), "neardup_signatures")
    same = signed.where("doc_id is not null and set_id is not null")
    classes = same.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    classes = saved(classes, "neardup_classes")
    ranges = ranges_for(spark, classes.count() * PLACES)
    links = _confirmed(_centre_pairs(classes, ranges), classes, docs, words, threshold)
    found = components(links)
    labelled = classes.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    labelled = saved(labelled, "neardup_labelled")
    late = _links_in_clusters(_near_clusters(labelled, ranges), labelled, docs, words, threshold)
    found = components(links.union(late))
    return _spread(signed, classes, found)


def _spread(signed: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    heads = classes.join(found, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("_component"))
    component: Column = F.coalesce("_component", "doc_id")
    return signed.join(heads, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def keep_one(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """One row of each group of near duplicates, the one of smallest id (null last), and all rows without words.

    Rows count by id and text: those that share only an id are documents of
    their own, and of rows equal in both one stays.
    """
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, threshold).where("n_shingles > 0")
    groups = found.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("_group"), F.count(F.lit(1)).alias("_times"))
    several = groups.groupBy("_group").agg(F.sum("_times").alias("_n")).where("_n > 1").select("_group")
    grouped = saved(groups.join(several, "_group"), "neardup_grouped")
    ids = docs.select(row.alias("_row"), "doc_id").join(grouped, "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = saved(ids.groupBy("_group").agg(F.min_by("_row", order).alias("_row")), "neardup_first")
    repeated = first.join(grouped.where("_times > 1"), ["_group", "_row"]).select("_row")
    # The documents stay together in one column, so that none of theirs can have the name of one made here.
    whole = docs.select(row.alias("_row"), F.struct("*").alias("_doc"))
    single = whole.join(grouped.join(first, "_row", "left_anti").select("_row").union(repeated), "_row", "left_anti")
    one_each = whole.join(repeated, "_row", "left_semi").groupBy("_row").agg(F.first("_doc").alias("_doc"))
    return single.union(one_each).select("_doc.*")

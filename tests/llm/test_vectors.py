"""Vector operators against brute force on made-up vectors, odd ones included."""

import numpy as np
import pytest
from ordermill.llm import blocks, capfilters, covertree, negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<double>, label int, v string, size string, slot int"


def table(spark, vectors, labels=None):
    """Vectors with further columns whose names operators use themselves, and rows that take no part."""
    rows = [(i, v.tolist(), None if labels is None else labels[i], "x", "y", 0) for i, v in enumerate(vectors)]
    wide = len(vectors[0])
    odd = [(9000, None), (9001, [1.0] * (wide - 1) + [None]), (9002, [float("nan")] * wide), (9003, [float("inf")] * wide), (9004, []), (None, [1.0] * wide)]
    return spark.createDataFrame([*rows, *[(i, v, 0, None, None, None) for i, v in odd], rows[5]], SCHEMA)


def test_leaves_hold_many_vectors():
    points = np.random.default_rng(1).normal(size=(4000, 64))
    leaves, open_nodes = [], [covertree.cover_tree(points, np.arange(len(points)))]
    while open_nodes:
        node = open_nodes.pop()
        open_nodes += node.children
        if node.rows is not None:
            leaves.append(node.rows)
            assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
    assert sorted(np.concatenate(leaves)) == list(range(4000))
    assert len(leaves) < 4000 / 60


def test_far_nodes_are_skipped():
    """Clusters far apart: most pairs of leaves are never compared."""
    r = np.random.default_rng(2)
    points = np.repeat(r.normal(size=(16, 64)) * 1000, 600, axis=0).round() + r.integers(-5, 5, size=(9600, 64))
    search = covertree.Search(points.astype(np.int64)[::20], np.arange(9600)[::20], points.astype(np.int64), np.arange(9600), 5)
    compared, compare = [], search._compare
    search._compare = lambda rows, others: compared.append(len(rows) * len(others)) or compare(rows, others)
    search.run()
    assert sum(compared) < 480 * 9600 / 4
    best = np.lexsort((np.broadcast_to(np.arange(9600), (480, 9600)), -(points[::20] @ points.T)))[:, :6]
    for i, row in enumerate(best):
        assert search.found[i].tolist() == [j for j in row if j != 20 * i][:5]


@pytest.mark.parametrize("block", [8192, 100])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    monkeypatch.setattr(blocks, "QUERY_BLOCK", block // 10)
    r = np.random.default_rng(3)
    vectors = np.r_[r.normal(size=(500, 6)) + 0.6, np.ones((30, 6)), np.zeros((3, 6))]
    labels = [None if i % 41 == 0 else int(i % 3) for i in range(len(vectors))]
    whole = blocks.whole_vectors(table(spark, vectors, labels), 16, "label")
    found = negatives.hard_negatives(whole, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    v, expected = np.floor(vectors * 16).astype(int), []
    for a in range(0, len(v), 10):
        scores = v @ v[a]
        order = [i for i in np.lexsort((np.arange(len(v)), -scores)) if i != a and labels[i] is not None and labels[a] is not None]
        for p in [i for i in order if labels[i] == labels[a]][:4]:
            hard = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(hard[:3])]
    assert len(expected) > 200
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.hard_negatives(whole.limit(0), F.lit(True)).count() == 0


def groups(near):
    lowest = list(range(len(near)))
    for i, j in np.argwhere(near):
        low, high = sorted((lowest[i], lowest[j]))
        lowest = [low if x == high else x for x in lowest]
    return lowest


@pytest.mark.parametrize("block", [1024, 16])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(capfilters, "BLOCK", block)
    r = np.random.default_rng(4)
    centres = np.repeat(r.normal(size=(12, 24)), 25, axis=0)
    vectors = np.r_[centres + 0.15 * r.normal(size=centres.shape), r.normal(size=(200, 24)), np.ones((60, 24)), np.zeros((3, 24)), 1e-200 * np.ones((2, 24))]
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    unit = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    rows = {x["vec_id"]: x for x in capfilters.near_vectors(table(spark, vectors)).collect()}
    assert sorted(rows) == [*range(len(vectors)), *range(9000, 9005)]
    assert all(rows[i]["n_links"] == 0 and rows[i]["component_id"] == i and rows[i]["kept"] for i in range(9000, 9005))
    links = np.array([rows[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum() > 8000
    right = [rows[i]["component_id"] == g for i, g in enumerate(groups(near))]
    assert np.mean(right) > 0.98
    assert links[500:560].tolist() == [61] * 60 and links[560:].tolist() == [0, 0, 0, 61, 61]
    assert capfilters.near_vectors(table(spark, vectors).limit(0)).count() == 0

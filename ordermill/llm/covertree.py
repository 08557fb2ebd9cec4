"""Exact top-k search by inner product with two cover trees.

Queries and vectors are dealt into blocks, and each pair of blocks is one task:
it indexes both sides with a cover tree and walks the trees together. For a node
of queries (centre p, radius r) and a node of vectors (centre c, radius s) no
inner product exceeds

    p.c + r|c| + s|p| + rs

so the pair is skipped when that is below the worst k-th score of the node's
queries. The best k per query over all blocks are the exact answer.

Leaves hold some hundred rows and are compared by one matrix product. In many
dimensions unrelated vectors are all about equally far apart; finer leaves would
then prune nothing and cost a step for each pair of vectors.

Components are whole numbers; scores are exact. Ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.blocks import NONE, Products, against_all, best

#: Most rows of a leaf of vectors and of one of queries.
LEAF = 512
QUERY_LEAF = 128
#: Children of a node at most.
FAN_OUT = 16


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    worst: int = NONE

    def __post_init__(self) -> None:
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node:
    """Tree over ``points[rows]``.

    Each next child's centre is the row farthest from those before, until they
    cover the node within half its radius; rows go to the nearest centre.
    Children of a few rows are put together in one leaf around the node's centre.
    """
    away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    node = Node(points[rows[0]], float(away.max()))
    if len(rows) <= leaf or node.radius == 0.0:
        node.rows = rows
        return node
    nearest, own = away, np.zeros(len(rows), np.int64)
    for child in range(1, FAN_OUT):
        if nearest.max() <= node.radius / 2:
            break
        from_next = np.linalg.norm(points[rows] - points[rows[nearest.argmax()]], axis=1)
        own[from_next < nearest] = child
        nearest = np.minimum(nearest, from_next)
    small = np.bincount(own)[own] < leaf // 8
    if small.any():
        node.children.append(Node(node.centre, float(away[small].max()), rows[small]))
    node.children += [cover_tree(points, rows[~small & (own == child)], leaf) for child in np.unique(own[~small])]
    return node


class Search:
    """Best ``k`` vectors for each query of one pair of blocks."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.q, self.q_ids, self.v, self.ids, self.k = queries, query_ids, vectors[order], ids[order], k
        self.products = Products(self.q, self.v)
        self.slack = 1e-9 * self.products.size + 1e-6
        self.score = np.full((len(queries), k), NONE, np.int64)
        self.found = np.full((len(queries), k), -1, np.int64)

    def run(self) -> None:
        queries, vectors = self.q.astype(np.float64), self.v.astype(np.float64)
        self._walk(cover_tree(queries, np.arange(len(queries)), QUERY_LEAF), cover_tree(vectors, np.arange(len(vectors))))

    def _bound(self, a: Node, b: Node) -> float:
        return float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius + self.slack

    def _walk(self, a: Node, b: Node) -> None:
        if self._bound(a, b) < a.worst:
            return
        if a.rows is not None and b.rows is not None:
            self._compare(a.rows, b.rows)
            a.worst = int(self.score[a.rows, -1].min())
        else:  # both sides go down together, each query node first to the vectors likeliest to score high
            for child in a.children or [a]:
                for other in sorted(b.children or [b], key=lambda c: -float(child.centre @ c.centre)):
                    self._walk(child, other)
            if a.children:
                a.worst = min(child.worst for child in a.children)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.products.of(rows, others)
        scores[self.q_ids[rows][:, None] == self.ids[others]] = NONE
        use = scores.max(axis=1) >= self.score[rows, -1]
        rows, scores = rows[use], scores[use]
        if not len(rows):
            return
        row, column = best(scores, self.k)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        fresh, ids = np.full((len(rows), self.k), NONE, np.int64), np.full((len(rows), self.k), -1, np.int64)
        fresh[row, place], ids[row, place] = scores[row, column], self.ids[others[column]]
        scores, ids = np.hstack([self.score[rows], fresh]), np.hstack([self.found[rows], ids])
        first = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.score[rows] = np.take_along_axis(scores, first, 1)
        self.found[rows] = np.take_along_axis(ids, first, 1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best other vectors of every query.

    ``vectors`` has vec_id and v (array of whole numbers).
    """

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        s = Search(
            np.stack(asked["v"].to_numpy()), asked["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()), rows["vec_id"].to_numpy(), k
        )
        s.run()
        used = s.score > NONE
        owners = np.broadcast_to(s.q_ids[:, None], s.score.shape)
        return pd.DataFrame({"query_id": owners[used], "vec_id": s.found[used], "score": s.score[used]})

    found = against_all(vectors.where(is_query), vectors, search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Hard negatives: rows of another label that score almost as high as a positive.

For each anchor the positives are its best-scoring other rows of the same
label. A negative counts for a positive if its score lies between two shares of
the positive's. The positives' upper limits cut the scores below them into
disjoint slots. Every task keeps the best few negatives of each slot, and so
does the merge of the tasks. The window of a positive is its slot and all lower
ones, so merging the slots downwards from its limit answers every window,
though the windows overlap, from one pass over the rows.

Scores are inner products of whole numbers. Higher scores come first, ties go to
the smaller id. Rows without label take no part. An anchor without positives
gives no rows, nor does a positive with a score below zero (its shares exclude
each other) or without negatives. No rows give none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.blocks import NONE, against_all, best, scored
from ordermill.llm.common import saved


def _first(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows per key, numbered from 1."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def positives_of(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """anchor_id, vec_id, score, rank: the ``k`` best other rows of the anchor's label."""

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("vec_id"), []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for some, scores in scored(asked, rows):
            anchors = asked.iloc[some]
            scores = np.where(anchors["label"].to_numpy()[:, None] == labels, scores, NONE)
            row, column = best(scores, k)
            found.append(pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[row], "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(found)

    return _first(against_all(anchors, vectors, search, "anchor_id bigint, vec_id bigint, score bigint"), k, "anchor_id")


def slots_of(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """anchor_id, slot, vec_id, score: the ``k`` best rows of other labels in every slot.

    ``anchors`` has ``limits``, ascending. Slot i holds the scores up to limit i and above the one before.
    """

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("vec_id"), []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        slots = int(asked["limits"].map(len).max())
        for some, scores in scored(asked, rows):
            anchors = asked.iloc[some]
            scores = np.where(anchors["label"].to_numpy()[:, None] != labels, scores, NONE)
            # Anchors with fewer limits repeat the last one, which leaves the further slots empty.
            limits = np.array([[*x, *[x[-1]] * (slots - len(x))] for x in anchors["limits"]])
            for slot in range(slots):
                above = scores > limits[:, slot - 1, None] if slot else True
                inside = np.where(above & (scores <= limits[:, slot, None]), scores, NONE)
                row, column = best(inside, k)
                found.append(pd.DataFrame({
                    "anchor_id": anchors["vec_id"].to_numpy()[row], "slot": slot, "vec_id": ids[column], "score": inside[row, column],
                }))
        return pd.concat(found)

    found = against_all(anchors, vectors, search, "anchor_id bigint, slot bigint, vec_id bigint, score bigint")
    return _first(found, k, "anchor_id", "slot").drop("rank")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and v (array of whole numbers). A negative
    scores ``least`` to ``most`` per cent of its positive, both included.
    """
    vectors = saved(vectors.where(F.col("label").isNotNull()), "hard_negative_vectors")
    anchors = vectors.where(is_anchor)
    limit = F.floor(F.expr(f"{most} * positive_score div 100"))
    known = positives_of(anchors, vectors, positives).where("score >= 0").withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"})
    known = saved(known.drop("rank").withColumn("limit", limit), "hard_negative_positives")
    limits = known.groupBy("anchor_id").agg(F.sort_array(F.collect_set("limit")).alias("limits"))
    cut = saved(anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "hard_negative_limits")
    # An anchor has few slots with few rows each, so all of them fit into one array, best first.
    entry = F.struct((-F.col("score")).alias("below"), "vec_id", "slot")
    ranked = slots_of(cut, vectors, negatives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    own_slot = F.array_position("limits", F.col("limit")) - 1
    window = F.slice(F.filter("found", lambda x: x["slot"] <= F.col("own_slot")), 1, negatives)
    answered = known.join(limits, "anchor_id").join(ranked, "anchor_id").withColumn("own_slot", own_slot)
    rows = answered.select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative"))
    rows = rows.withColumn("negative_score", -F.col("negative.below"))
    return rows.where(F.col("negative_score") * 100 >= F.col("positive_score") * least).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score", "negative_score"
    )

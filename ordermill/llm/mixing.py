"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents stand in a line,
ordered by size so that any stretch of the line is alike; each takes the same
share of the line (its expected copies), one random offset shifts all shares
(the best of a few draws, as single long documents weigh much), and a document is emitted once for every integer boundary inside its share.

Positions in a source come from counts per (source, size band, slice): a
source with a third of all rows is numbered in many tasks.

Null sources are one source of their own; null or empty texts have size 0 and
are never taken when their source has no words. Repeated rows are documents
of their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import saved, word_count
from ordermill.operators.ordering import Key, with_position

#: Slices of each size band; a hot source is numbered in (bands x slices) groups.
SLICES = 64
BANDS_PER_DOUBLING = 4
#: Random offsets tried per source.
OFFSETS = 24


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Targets per source: shares of all words by weight, at most ``most`` times what a source has.

    ``sources`` has one row per source: source, source_size. Weights repeat in
    code-point order of the names, null last. What a capped source can't take
    is shared again by weight among the others until no share is above its cap.
    """
    ranked = with_position(sources, [Key(F.col("source"), nulls_last=True)], "_rank")
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = saved(ranked.select("source", "source_size", w.alias("_weight")), "mix_sources")
    cap = F.col("source_size").cast("double") * most
    unit, capped = 0.0, -1
    while True:
        full = cap <= F.col("_weight") * unit
        row = ranked.agg(
            F.sum("source_size").alias("words"),
            F.count(F.when(full, 1)).alias("capped"),
            F.sum(F.when(full, cap)).alias("taken"),
            F.sum(F.when(~full, F.col("_weight"))).alias("open"),
        ).first()
        if not row["words"] or not row["open"] or row["capped"] == capped:
            break
        capped = row["capped"]
        unit = (row["words"] - (row["taken"] or 0.0)) / row["open"]
    target = F.least(cap, F.col("_weight") * F.lit(unit)) if unit else F.lit(0.0)
    return ranked.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 11
) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, target of its source, copies to take."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _copies(saved(sized, "mix_sizes"), weights, most, seed)


def _copies(sized: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    # A key that is never null, so that the null source joins like any other.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING)
    placed = sized.withColumns(
        {"_source": name, "_band": band, "_slice": F.pmod(F.xxhash64("doc_id", "size"), F.lit(SLICES))}
    )
    cells = placed.groupBy("source", "_source", "_band", "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words")
    )
    totals = cells.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals, weights, most).select(name.alias("_source"), "source_size", "target")
    line = Window.partitionBy("_source").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        "_source", "_band", "_slice", F.coalesce(F.sum("_n").over(line), F.lit(0)).alias("_start")
    ).join(targets, "_source")
    within = Window.partitionBy("_source", "_band", "_slice").orderBy("size", "doc_id")
    numbered = placed.withColumn("_within", F.row_number().over(within)).join(starts, ["_source", "_band", "_slice"])
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    lined = numbered.select(
        "doc_id", "source", "_source", "size", "source_size", "target",
        (F.col("_start") + F.col("_within")).alias("_place"), share.alias("_share"),
    )
    lined = saved(lined, "mix_places")
    offset = _best_offsets(lined, most, seed)
    return lined.join(offset, "_source").select(
        "doc_id", "source", "size", "source_size", "target", _crossed(F.col("_offset"), most).alias("copies")
    )


def _crossed(offset: Column, most: int) -> Column:
    """Integer boundaries inside a document's share of the line, moved by ``offset``."""
    place, share = F.col("_place"), F.col("_share")
    return F.least(F.floor(place * share + offset) - F.floor((place - 1) * share + offset), F.lit(most)).cast("int")


def _best_offsets(lined: DataFrame, most: int, seed: int) -> DataFrame:
    """Per source, the random offset (of ``OFFSETS`` drawn) whose words come nearest to the target."""
    draws = [F.pmod(F.xxhash64("_source", F.lit(seed + i)), F.lit(1 << 30)) / F.lit(float(1 << 30)) for i in range(OFFSETS)]
    sums = [F.sum(_crossed(d, most) * F.col("size")).alias(f"_w{i}") for i, d in enumerate(draws)]
    tried = lined.groupBy("_source").agg(F.first("target").alias("_t"), *sums)
    options = [F.struct(F.abs(F.col(f"_w{i}") - F.col("_t")).alias("miss"), d.alias("offset")) for i, d in enumerate(draws)]
    return tried.select("_source", F.array_min(F.array(*options))["offset"].alias("_offset"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """The mixed corpus: every column of ``docs``, each document as often as the mix takes it."""
    taken = mix(docs, weights, most, seed).where("copies > 0")
    # Rows that share id, source and size are interchangeable: their copies are numbered, not matched by content.
    same = Window.partitionBy("doc_id", "_source", "_size").orderBy(F.lit(1))
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    taken = taken.select("doc_id", key.alias("_source"), F.col("size").alias("_size"), "copies")
    taken = taken.withColumn("_same", F.row_number().over(same)).withColumnRenamed("doc_id", "_id")
    # The documents stay together in one column, so that none of theirs can have the name of one made here.
    left = docs.select("doc_id", key.alias("_source"), word_count(F.col("text")).alias("_size"), F.struct("*").alias("_doc"))
    left = left.withColumn("_same", F.row_number().over(same))
    match = F.col("doc_id").eqNullSafe(F.col("_id"))
    for c in ("_source", "_size", "_same"):
        match = match & (left[c] == taken[c])
    return left.join(taken, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")

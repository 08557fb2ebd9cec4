"""Document fingerprints from closed syncmers over words.

A stretch of ``K`` words is an anchor when the smallest word hash inside it
stands at one of its two edges. Whether a stretch qualifies depends on its own
words only, so texts that share a passage share the passage's anchors wherever
it stands. A fingerprint lists the anchors' hashes in text order; a text of
fewer than ``K`` words has one anchor, its whole word sequence.

Null and empty texts have an empty fingerprint. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.common import WORD
from ordermill.operators.ordering import Key, range_number

K = 5
#: Documents per range when each one is paired with the next by id.
ROWS_PER_RANGE = 2_000
MAX_RANGES = 16_384


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the hashes of the text's anchors, in text order."""
    hashes = F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    docs = docs.withColumn("_h", F.coalesce(hashes, F.array().cast("array<bigint>")))
    h, n = F.col("_h"), F.size("_h")

    def closed(i: Column) -> Column:
        low = F.least(*[F.element_at(h, i + j) for j in range(1, K - 1)])
        first, last = F.element_at(h, i), F.element_at(h, i + (K - 1))
        return (first <= F.least(low, last)) | (last <= F.least(low, first))

    places = F.filter(F.sequence(F.lit(1), F.greatest(n - K + 1, F.lit(1))), closed)
    anchors = F.transform(places, lambda i: F.xxhash64(*[F.element_at(h, i + j) for j in range(K)]))
    short = F.when(n > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    return docs.withColumn(name, F.when(n >= K, anchors).otherwise(short)).drop("_h")


def fingerprint(anchors: Column) -> Column:
    """The anchors as comma-joined hexadecimal text."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.hex(a)), ","))


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a part of both texts' different anchors, 0 to 1; two empty texts are alike."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document by id; the last one gets the first's.

    Ranges of ids are sorted on their own. The first document of each range is
    also sent to the range before it, where it follows the last document.
    """
    docs = docs.withColumn("_range", range_number(docs, [Key(F.col("doc_id"))], ROWS_PER_RANGE, MAX_RANGES))
    heads = docs.groupBy("_range").agg(F.min(F.struct("doc_id")).alias("_head"))
    ranges, whole = Window.orderBy("_range"), Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = F.coalesce(F.lag("_range").over(ranges), F.last("_range").over(whole))
    heads = heads.select("_range", "_head", before.alias("_before"))
    placed = docs.join(F.broadcast(heads), "_range")
    own = F.struct(F.col("_range").alias("to"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("to"), F.lit(True).alias("guest"))
    is_head = F.col("_head.doc_id").eqNullSafe(F.col("doc_id"))
    placed = placed.withColumn("_at", F.explode(F.when(is_head, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.to").orderBy("_at.guest", "doc_id", F.xxhash64("text"))
    return (
        placed.withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("_at.guest"))
        .drop("_range", "_head", "_before", "_at")
    )


def spliced(text: Column, other: Column) -> Column:
    """The text with its last half (rounded down) replaced by as many first characters of the other."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))

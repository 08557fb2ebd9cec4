"""Global positions over ordered rows without funnelling them through one task.

A ``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead, bounds taken once from a sample of the sort keys cut the
order into ranges. Every row finds its range with an expression on its own
sort keys, so numbering the rows and counting them per range always agree,
however Spark partitions, coalesces or repeats either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 250_000
MAX_RANGES = 1024
#: Small tables are cut as well, so that they are sorted in parallel.
LEAST_RANGES = 8
SAMPLE_PER_RANGE = 20


@dataclass(frozen=True)
class Key:
    """One sort key; nulls come first in ascending and last in descending order unless told otherwise."""

    column: Column
    descending: bool = False
    nulls_last: bool | None = None

    @property
    def last(self) -> bool:
        return self.descending if self.nulls_last is None else self.nulls_last

    def sort(self) -> Column:
        if self.descending:
            return self.column.desc_nulls_last() if self.last else self.column.desc_nulls_first()
        return self.column.asc_nulls_last() if self.last else self.column.asc_nulls_first()

    def after(self, value: Column, bound: Column) -> Column:
        """Whether ``value`` sorts strictly after ``bound``."""
        beyond = value < bound if self.descending else value > bound
        one_null = value.isNull() if self.last else bound.isNull()
        return F.when(value.isNull() | bound.isNull(), one_null & ~value.eqNullSafe(bound)).otherwise(beyond)


def keys(*columns: Column | Key) -> list[Key]:
    return [c if isinstance(c, Key) else Key(c) for c in columns]


def range_number(
    df: DataFrame, order: Sequence[Key], rows_per_range: int = ROWS_PER_RANGE, max_ranges: int = MAX_RANGES
) -> Column:
    """An expression on the sort keys: the range 0, 1, ... of the order that a row falls into.

    Only ranges' sizes depend on the sample; any bounds give correct ranges.
    """
    order = list(order)
    names = [f"_k{i}" for i in range(len(order))]
    values = df.select(*[k.column.alias(n) for k, n in zip(order, names, strict=True)])
    rows = values.count()
    ranges = min(max_ranges, max(rows // rows_per_range + 1, min(LEAST_RANGES, rows)))
    if ranges == 1:
        return F.lit(0)
    share = min(1.0, SAMPLE_PER_RANGE * ranges / rows)
    sorts = [Key(F.col(n), k.descending, k.nulls_last).sort() for k, n in zip(order, names, strict=True)]
    sample = values.sample(share, seed=7).orderBy(*sorts).collect()
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    if not bounds:
        return F.lit(0)
    types = [f.dataType for f in values.schema.fields]
    arrays = [F.array(*[F.lit(b[i]).cast(t) for b in bounds]) for i, t in enumerate(types)]

    def reached(place: Column) -> Column:
        """Whether the row sorts at or after the bound at ``place`` (from 1)."""
        result = F.lit(True)
        for k, a in reversed(list(zip(order, arrays, strict=True))):
            bound = F.element_at(a, place)
            result = k.after(k.column, bound) | (k.column.eqNullSafe(bound) & result)
        return result

    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    last = F.lit(len(bounds))
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda low, step: F.when(
            (low + step <= last) & reached(F.least(low + step, last)), low + step
        ).otherwise(low),
    )


def with_position(
    df: DataFrame, order: Sequence[Column | Key], name: str = "position", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (which must be a total order)."""
    order = keys(*order)
    ranged = df.withColumn("_range", range_number(df, order, rows_per_range))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*[k.sort() for k in order]))
    return (
        ranged.withColumn("_local", place)
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def top_rows(df: DataFrame, order: Sequence[Column | Key], n: int, offset: int = 0, name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order`` with their position.

    Planned as a top-k (each partition keeps its best ``offset + n`` rows), so
    nothing but those rows is shuffled; the numbering runs on at most ``n`` rows.
    """
    order = [k.sort() if isinstance(k, Key) else k for k in order]
    page = df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)
    return page.withColumn(
        name, (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("bigint")
    )


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded; the join key is a constant.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )


def counted(df: DataFrame, label: str = "rows") -> DataFrame:
    """Observe the row count of ``df`` (a metric), keeping later filters out of its projections.

    The optimizer does not push filters through an observation. Filters on
    parsed values therefore run on the computed columns instead of being
    rewritten in terms of every intermediate parse expression, which would
    repeat the parse inside the filter for each reference.
    """
    import uuid

    return df.observe(f"{label}_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))

"""Sales figures of any range of dates from small daily summaries.

A summary holds sums, a maximum and a sketch of the day's different products.
All of them can be merged, so a range is answered without reading orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two to this power counters in a sketch: distinct counts err by about 1.6 per cent.
SKETCH_BITS = 12


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row per date of ``created_at``; orders without a time are left out."""
    return sales.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").alias("items"),
        F.max("total_price").alias("highest"),
        F.hll_sketch_agg("product", SKETCH_BITS).alias("products"),
    )


def merged_stats() -> list[Column]:
    """Headline figures of several summaries, 0 where there are none."""
    orders, revenue = F.coalesce(F.sum("orders"), F.lit(0)), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)")
    return [
        orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(F.try_divide(revenue.cast("double"), orders.cast("double")), F.lit(0.0)).alias("average_order_value"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("total_items_sold"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("products")), F.lit(0)).alias("unique_products"),
        F.coalesce(F.max("highest"), F.lit(0)).cast("decimal(28,2)").alias("highest_value_order"),
    ]


def stats_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Headline figures of the dates ``first`` to ``last``, both included, in one row."""
    return summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(*merged_stats())


def rolling_stats(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every date from the first to the last, the figures of the ``days`` days that end with it."""
    span = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    reached = summaries.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    return dates.join(reached, "date", "left").groupBy("date").agg(*merged_stats()).orderBy("date")

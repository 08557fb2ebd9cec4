"""A copy of the order table in key order, for single orders and deep pages.

Each file holds one range of keys, sorted. A small index has every range's bounds
and number of rows. A page is found by adding up the counts, so only the ranges
that it touches are read, however deep it lies. A single key is found by the
files' own statistics and Bloom filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.listing import page_bounds
from ordermill.schema import SALES_COLUMNS

ROWS_PER_RANGE = 1_000_000


def write_by_key(sales: DataFrame, path: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Write ``sales`` to the new folder ``path``: the orders in key order, and the index of their ranges."""
    ranges = sales.count() // rows_per_range + 1
    ordered = sales.repartitionByRange(ranges, "order_id").sortWithinPartitions("order_id")
    ordered.write.option("parquet.bloom.filter.enabled#order_id", "true").parquet(f"{path}/orders")
    stored = sales.sparkSession.read.parquet(f"{path}/orders")
    index = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("order_id").alias("first"), F.max("order_id").alias("last"), F.count(F.lit(1)).alias("orders")
    )
    index.coalesce(1).write.parquet(f"{path}/ranges")


def find_order(spark: SparkSession, path: str, order_id: int) -> DataFrame:
    """The order with this key, or no row."""
    return spark.read.parquet(f"{path}/orders").where(F.col("order_id") == order_id)


def read_page(spark: SparkSession, path: str, page: int | None = None, per_page: int | None = None) -> DataFrame:
    """One page in key order, each order with its position from 1."""
    page, per_page = page_bounds(page, per_page)
    first, last = (page - 1) * per_page + 1, page * per_page
    before = F.coalesce(F.sum("orders").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = spark.read.parquet(f"{path}/ranges").withColumn("before", before)  # one row per million orders
    touched = ranges.where((F.col("before") < last) & (F.col("before") + F.col("orders") >= first))
    span = touched.agg(F.min("first").alias("low"), F.max("last").alias("high"), F.min("before").alias("before")).first()
    orders = spark.read.parquet(f"{path}/orders")
    if span["low"] is None:
        return orders.limit(0).select(F.lit(0).cast("bigint").alias("position"), *SALES_COLUMNS)
    place = F.row_number().over(Window.orderBy("order_id")) + F.lit(span["before"])
    near = orders.where(F.col("order_id").between(span["low"], span["high"])).orderBy("order_id").limit(last - span["before"])
    return near.withColumn("position", place).where(F.col("position") >= first).select("position", *SALES_COLUMNS)

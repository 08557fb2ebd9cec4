"""Larger tables are handled by more tasks, not by larger ones."""

import pytest
from pyspark.sql import functions as F

from ordermill.sources import tables

SPLIT, PARTITIONS = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
JOINED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def large_table(spark, scratch, monkeypatch):
    before = {name: spark.conf.get(name, None) for name in (SPLIT, PARTITIONS, JOINED)}
    monkeypatch.setattr(tables, "TASK_BYTES", 20_000)
    rows = spark.range(100_000).select(F.xxhash64("id").alias("order_id"))
    rows.coalesce(1).write.option("parquet.block.size", 50_000).parquet(f"{scratch}/order_feed.parquet")
    yield scratch
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_reading_is_cut_by_size(spark, large_table):
    assert tables.load(spark, large_table, "order_feed").rdd.getNumPartitions() > 20


def test_shuffles_are_cut_by_size(spark, large_table):
    tables.load(spark, large_table, "order_feed")
    assert int(spark.conf.get(PARTITIONS)) > 20


def test_small_partitions_are_joined_up_to_the_same_size(spark, large_table):
    spark.conf.set(JOINED, "64m")
    tables.load(spark, large_table, "order_feed")
    assert int(spark.conf.get(JOINED).removesuffix("b")) == 20_000

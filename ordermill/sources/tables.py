"""Reading stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import SALES_COLUMNS


#: Parquet bytes that one task should read and handle at most. Order lines grow about thirtyfold when tasks parse and sort them.
TASK_BYTES = 16 << 20
#: Bytes shuffled at once for each stored byte, at most: histories carry whole rows with their places in time.
SHUFFLE_GROWTH = 8


def fit_tasks(spark: SparkSession, path: str) -> None:
    """Have the session cut the table at ``path``, and what is made of it, into tasks of bounded size.

    Otherwise the number of tasks stays as it is set, and each sorts more rows
    the larger the table is. Smaller settings are left as they are, and adaptive
    execution joins partitions that come out small, up to the same size.
    """
    partitions = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for size in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size)) > TASK_BYTES:
            spark.conf.set(size, TASK_BYTES)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    needed = SHUFFLE_GROWTH * files.getContentSummary(folder).getLength() // TASK_BYTES if files.exists(folder) else 0
    if needed > int(spark.conf.get(partitions, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(partitions, needed)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored order table, columns in table order, values unchanged."""
    fit_tasks(spark, path)
    return spark.read.parquet(path).select(*SALES_COLUMNS)


def table_path(folder: str, name: str) -> str:
    """Path of the one-file Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = table_path(folder, name)
    fit_tasks(spark, path)
    return spark.read.parquet(path)

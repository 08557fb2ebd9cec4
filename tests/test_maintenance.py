import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.operators.cleaning import quarantine, repeat_rows


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 25)], "k string, n long")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"a": 7, "b": 1, "c": 25}


def test_quarantine_counts_every_copy(spark):
    rows = [(1, 1, "1", "A", None, "1", "1.00", None)] * 9 + [(1, 2, "1", "A", None, "1", "1.00", None)]
    df = spark.createDataFrame(rows, "batch_id long, line_no long, order_id string, product string, category string, quantity string, price string, created_at string")
    q = quarantine(df)
    assert q.count() == 9 and q.where(F.col("reason") == "duplicate").count() == 9

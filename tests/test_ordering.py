from pyspark.sql import functions as F
from ordermill.operators.ordering import Key, top_rows, with_position


def test_with_position_matches_brute_force(spark):
    # Many partitions and repeated sort values; the order id breaks ties.
    df = spark.range(0, 5000, numPartitions=13).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("v"))
    ranked = with_position(df, [Key(F.col("v"), descending=True), F.col("order_id")])
    got = [r["order_id"] for r in ranked.orderBy("position").collect()]
    expected = [r["order_id"] for r in sorted(df.collect(), key=lambda r: (-r["v"], r["order_id"]))]
    assert got == expected
    assert [r["position"] for r in ranked.orderBy("position").collect()] == list(range(1, 5001))


def test_top_rows_offset(spark):
    df = spark.range(0, 1000, numPartitions=5).withColumnRenamed("id", "order_id")
    page = top_rows(df, [F.col("order_id").desc()], 10, offset=20)
    assert [(r["position"], r["order_id"]) for r in page.orderBy("position").collect()] == [(21 + i, 979 - i) for i in range(10)]


def test_positions_are_complete_over_many_ranges_with_every_column_written(spark, scratch):
    n = 60_000
    df = spark.range(0, n, numPartitions=9).select(
        F.when(F.col("id") % 11 > 0, F.col("id") % 97).alias("v"), F.col("id").alias("order_id"),
        F.repeat(F.col("id").cast("string"), 40).alias("wide"),
    )
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            for k in (Key(F.col("v"), descending=True), Key(F.col("v"), nulls_last=True), Key(F.col("v"))):
                path = f"{scratch}/{adaptive}-{k.descending}-{k.nulls_last}"
                with_position(df, [k, F.col("order_id")], rows_per_range=2_000).write.parquet(path)
                got = spark.read.parquet(path).select("position", "v", "order_id").toPandas().sort_values("position")
                assert list(got["position"]) == list(range(1, n + 1))
                expected = df.drop("wide").orderBy(k.sort(), "order_id").toPandas()
                assert list(got["order_id"]) == list(expected["order_id"])
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")

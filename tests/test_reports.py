
from ordermill.operators import analytics
from ordermill.plans import configurable, jobs
from ordermill.plans.store import VersionedTable
from ordermill.schema import SALES


def test_approx_distinct_within_five_percent(spark, data_dir):
    store = spark.read.parquet(f"{data_dir}/sf0.01/order_store.parquet")
    exact = analytics.sales_stats(store).first()
    approx = analytics.sales_stats(store, exact_distinct=False).first()
    assert abs(approx["unique_products"] - exact["unique_products"]) <= 0.05 * exact["unique_products"]
    for c in ["total_orders", "total_revenue", "average_order_value", "total_items_sold", "highest_value_order"]:
        assert approx[c] == exact[c]


def test_empty_table_reports(spark):
    empty = spark.createDataFrame([], SALES)
    s = analytics.sales_stats(empty).first()
    assert tuple(s) == (0, 0.0, 0.0, 0, 0, 0.0)
    assert analytics.product_analytics(empty).count() == 0
    assert analytics.daily_timeseries(empty).count() == 0
    assert analytics.product_kpis(analytics.product_analytics(empty)).count() == 0
    m = analytics.table_metrics(empty).first()
    assert m["total_records"] == 0 and float(m["total_revenue"]) == 0.0


def test_ties_break_by_product(spark):
    from decimal import Decimal

    rows = [(i, p, None, 1, Decimal("1.00"), Decimal("5.00"), None, None) for i, p in [(1, "b"), (2, "a"), (3, "B")]]
    df = spark.createDataFrame(rows, SALES)
    top = [(r["rank"], r["product"]) for r in analytics.top_products(df, 10).collect()]
    assert top == [(1, "B"), (2, "a"), (3, "b")]
    ranks = [(r["rank"], r["product"]) for r in analytics.product_rank(analytics.product_analytics(df)).orderBy("rank").collect()]
    assert ranks == top


def test_synthetic_dates_when_no_row_has_a_time(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [(1, "a", None, 1, Decimal("1.00"), Decimal("1.00"), None, None), (3, "a", None, 2, Decimal("1.00"), Decimal("2.00"), None, None)]
    got = [tuple(r) for r in analytics.daily_timeseries(spark.createDataFrame(rows, SALES)).collect()]
    assert got == [(dt.date(2024, 1, 2), 1.0, 1, 1), (dt.date(2024, 1, 4), 2.0, 1, 2)]


def test_configurable_run_reports_the_failing_stage(spark, small_dir, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    ok = configurable.run_pipeline(
        spark, configurable.PipelineConfig("feed", "feed_table", f"{small_dir}/order_feed.parquet"), table
    )
    assert ok["status"] == "completed" and ok["records_loaded"] == table.read().count() > 0
    bad = configurable.run_pipeline(
        spark, configurable.PipelineConfig("missing", "feed_table", f"{scratch}/nowhere.parquet"), table
    )
    assert bad["status"] == "failed" and bad["failed_stage"] == "extract" and bad["error"].startswith("extract:")
    wrong = configurable.run_pipeline(
        spark, configurable.PipelineConfig("mode", "feed_table", f"{small_dir}/order_feed.parquet", load_mode="merge"), table
    )
    assert wrong["failed_stage"] == "load" and wrong["records_transformed"] > 0


def test_top_limits(spark, small_dir):
    import pytest

    assert jobs.top_products(spark, small_dir, 50).count() == 10
    assert jobs.top_products(spark, small_dir, 0).count() == 0
    with pytest.raises(ValueError):
        jobs.top_products(spark, small_dir, -1)
    assert jobs.run_history(spark, small_dir, 500).count() <= 50


def test_command_line_lists_jobs():
    from ordermill.__main__ import available_jobs

    found = available_jobs()
    for name in ["run_etl", "cleaned_product_revenue", "read_table", "maintain_order_table", "feed_file_latency"]:
        assert name in found
    assert "query_orders_report" in found and "_store" not in found

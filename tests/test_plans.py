"""Physical-plan checks: the properties that matter at scale, not only the results."""

import re

import pytest

from ordermill.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

READ_ONLY = [
    "cleaned_product_revenue", "quality_report", "dedup_keep_first", "filter_valid", "transform_profiled",
    "parse_timestamps", "check_schema", "profile_missing", "count_duplicates", "profile_violations",
    "quality_profile", "validate_all_errors", "sales_stats", "approx_sales_stats", "product_analytics",
    "daily_timeseries", "table_metrics", "product_kpis", "revenue_share", "product_rank", "percent_of_leader",
    "top_products", "recent_orders", "filter_product", "filter_date_range", "search_orders", "sort_orders",
    "sort_orders_ci", "latest_quality", "run_history", "grade_quality", "sales_overview", "sales_summary",
    "union_batches", "normalize_nulls", "conform_schema", "synthesize_dates", "feed_file_latency",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_the_plan(no_aqe, small_dir, name):
    text = plan(getattr(jobs, name)(no_aqe, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_cleaning_is_one_shuffle_on_the_key(no_aqe, small_dir):
    text = plan(jobs.cleaned_product_revenue(no_aqe, small_dir))
    assert "Join" not in text
    exchanges = re.findall(r"Exchange (\w+)", text)
    assert exchanges.count("hashpartitioning") == 2 and exchanges.count("rangepartitioning") == 1
    assert "partial_min_by" in text


def test_filters_and_pruning_reach_the_scan(no_aqe, small_dir):
    text = plan(jobs.filter_date_range(no_aqe, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", text)
    stats = plan(jobs.sales_stats(no_aqe, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", stats).group(1)
    assert "category" not in schema and "created_at" not in schema


def test_sorted_listing_has_no_window_over_all_rows(no_aqe, small_dir):
    text = plan(jobs.sort_orders(no_aqe, small_dir))
    windows = re.findall(r"Window \[.*\], \[(.*?)\], \[(.*?)\]\s*$", text, flags=re.M)
    assert windows
    for partition, order in windows:
        # A window without a partition may only run over the per-range row counts.
        assert partition.strip() or order.startswith("_range"), (partition, order)
    assert re.search(r"hashpartitioning\(_range", text)

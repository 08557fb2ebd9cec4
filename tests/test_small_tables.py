"""Reports and listings over tables small enough to work out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from ordermill.plans import jobs
from ordermill.schema import RUNS, SALES

DAY = dt.datetime(2024, 1, 1)
FEED = "batch_id bigint, line_no bigint, received_at timestamp_ntz, order_id string, product string, category string, quantity string, price string, created_at string"


@pytest.fixture
def folder(spark, scratch):
    orders = [(9, "Blue MUG", 3, "10.00"), (12, "Lamp", 1, "50.00"), (30, "Lamp", 1, "10.00"), (112, "mugs", 2, "5.00"), (7, "50%_off", 1, "0.00")]
    store = [(key, name, None, n, Decimal(price), n * Decimal(price), DAY, DAY) for key, name, n, price in orders]
    feed = [
        (1, 1, DAY, "1", "A", "C", "2", "1.5", None),
        (1, 2, DAY, "1.0", "B", "C", "0", "1.5", None),  # the same order again, without a quantity above 0
        (2, 1, DAY, "2.5", " ", "C", "1", "x", None),  # a fractional id, a blank product, no price
        (2, 2, DAY, "N/A", "C", "C", None, "3", None),
        (2, 3, DAY, "abc", "NULL", "C", "1", "3", None),
    ]
    runs = [
        ("a", "completed", DAY, DAY, 100, 95, 5, 0.95),
        ("b", "completed", DAY, DAY, 10, 8, 2, 0.7995),
        ("c", "failed", DAY + dt.timedelta(1), None, 10, 0, 0, 0.0),
        ("d", "completed", DAY, None, 1, 1, 0, 0.7994),
    ]
    ledger = [(i, status, "manual", start, end, n, n, valid, valid, bad, score, 1.0, None, []) for i, status, start, end, n, valid, bad, score in runs]
    spark.createDataFrame(store, SALES).write.parquet(f"{scratch}/order_store.parquet")
    spark.createDataFrame(feed, FEED).write.parquet(f"{scratch}/order_feed.parquet")
    spark.createDataFrame([*ledger, ledger[0]], RUNS).write.parquet(f"{scratch}/etl_runs.parquet")
    return scratch


def rows(df):
    return [tuple(r) for r in df.collect()]


def keys(df):
    return sorted(r["order_id"] for r in df.collect())


def test_shares_of_revenue(spark, folder):
    assert sorted(rows(jobs.revenue_share(spark, folder))) == [
        ("50%_off", 0.0, 0.0), ("Blue MUG", 30.0, 30.0), ("Lamp", 60.0, 60.0), ("mugs", 10.0, 10.0),
    ]
    found = sorted(rows(jobs.percent_of_leader(spark, folder)))
    assert [r[:3] for r in found] == [(1, "Lamp", 60.0), (2, "Blue MUG", 30.0), (3, "mugs", 10.0), (4, "50%_off", 0.0)]
    assert [r[3] for r in found] == pytest.approx([100, 50, 100 / 6, 0])


def test_finding_orders(spark, folder):
    assert keys(jobs.filter_product(spark, folder, "mug")) == [9, 112]
    assert keys(jobs.search_orders(spark, folder, "12")) == [12, 112]
    assert keys(jobs.search_orders(spark, folder, "%_")) == [7]
    assert keys(jobs.search_orders(spark, folder, "mug ")) == []
    assert keys(jobs.search_orders(spark, folder, "")) == [7, 9, 12, 30, 112]
    assert rows(jobs.lookup_order(spark, folder, 12)) == [(12, "Lamp", None, 1, Decimal("50.00"), Decimal("50.00"), DAY, DAY)]
    assert rows(jobs.lookup_order(spark, folder, 1)) == []
    assert [r[:2] for r in sorted(rows(jobs.recent_orders(spark, folder)))] == [(1, 112), (2, 30), (3, 12), (4, 9), (5, 7)]


def test_profile_of_the_feed(spark, folder):
    # Ids 1, 1.0 and 2.5 are the orders 1, 1 and 2; the other two lines share the missing id.
    assert rows(jobs.count_duplicates(spark, folder)) == [(2, 2)]
    assert sorted(rows(jobs.profile_missing(spark, folder))) == [("order_id", 2), ("price", 1), ("product", 1), ("quantity", 1)]
    assert sorted(rows(jobs.check_schema(spark, folder))) == [(1, [], True), (2, [], False)]
    assert [r[:2] for r in rows(jobs.filter_valid(spark, folder))] == [(1, 1)]


def test_runs_in_the_ledger(spark, folder):
    assert sorted(rows(jobs.grade_quality(spark, folder))) == [
        ("a", "completed", 95.0, "Excellent"),
        ("b", "completed", 80.0, "Good"),
        ("c", "failed", 0.0, "Needs Attention"),
        ("d", "completed", 79.9, "Needs Attention"),
    ]
    assert [r[0] for r in rows(jobs.run_status(spark, folder, "b"))] == ["b"]
    assert rows(jobs.run_status(spark, folder, "none")) == []
    # Runs a and b ended at the same time, so the greater id is the latest; d has no end and counts as oldest.
    assert rows(jobs.latest_quality(spark, folder))[0][:5] == (10, 8, 2, 0.7995, 80.0)

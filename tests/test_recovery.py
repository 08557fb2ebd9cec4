"""Lost orders and fields, uploads held for their quality, and figures of date ranges, on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from ordermill.operators import mutations, rolling
from ordermill.schema import SALES

FEED = "batch_id long, line_no long, received_at timestamp_ntz, order_id string, product string, category string, quantity string, price string, created_at string"
UPLOADS = "payload_id long, received_at timestamp_ntz, file_name string, format string, content string"


def day(n):
    return dt.datetime(2024, 1, n)


def store(spark, rows):
    """Orders from (id, product, category, created_at, total)."""
    return spark.createDataFrame([(i, p, c, 1, Decimal(t), Decimal(t), at, day(1)) for i, p, c, at, t in rows], SALES)


def test_figures_of_any_range(spark):
    orders = store(spark, [(i, f"p{i % 7}", None, day(1 + i % 3 * 4), i) for i in range(1, 40)] + [(99, "x", None, None, 1000)])
    summaries = rolling.daily_summaries(orders)
    rows = {r["date"].day: r for r in rolling.rolling_stats(summaries, days=3).collect()}
    assert sorted(rows) == list(range(1, 10))
    for last, r in rows.items():
        covered = [i for i in range(1, 40) if last - 2 <= 1 + i % 3 * 4 <= last]
        assert (r["total_orders"], r["total_revenue"], r["total_items_sold"]) == (len(covered), sum(covered), len(covered))
        assert r["unique_products"] == len({i % 7 for i in covered}) and r["highest_value_order"] == max(covered, default=0)
        assert r["average_order_value"] == pytest.approx(sum(covered) / max(1, len(covered)))
    assert rolling.stats_between(summaries, "2024-01-01", "2024-01-05").first()["total_orders"] == 26
    assert rolling.rolling_stats(rolling.daily_summaries(orders.limit(0))).count() == 0


def test_a_patched_price_must_not_round_to_zero(spark):
    patches = spark.createDataFrame(
        [(1, 1, None, None, 0.004, day(2)), (2, 2, None, None, 0.006, day(2))],
        "patch_id long, order_id long, product string, quantity long, price double, requested_at timestamp_ntz",
    )
    patched, _, rejected, _ = mutations.update_records(store(spark, [(1, "A", None, None, 1), (2, "A", None, None, 1)]), patches)
    assert [(r["order_id"], r["price"]) for r in patched.collect()] == [(2, Decimal("0.01"))]
    assert [(r["patch_id"], r["rejected_field"]) for r in rejected.collect()] == [(1, "price")]

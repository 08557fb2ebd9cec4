import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.operators import mutations
from ordermill.schema import SALES

T0 = dt.datetime(2024, 1, 1, 9, 0)
T1 = dt.datetime(2024, 2, 1, 9, 0)


@pytest.fixture()
def table(spark):
    rows = [
        (1, "A", None, 1, Decimal("10.00"), Decimal("10.00"), T0, T0),
        (2, "B", "General", 2, Decimal("5.00"), Decimal("10.00"), T0, T0),
    ]
    return spark.createDataFrame(rows, SALES)


@pytest.fixture()
def batch(spark):
    schema = "seq long, order_id long, product string, category string, quantity long, price decimal(18,2), total_price decimal(28,2), created_at timestamp_ntz, updated_at timestamp_ntz"
    rows = [
        (1, 2, "B2", None, 3, Decimal("5.00"), Decimal("15.00"), None, T1),
        (2, 3, "C", None, 1, Decimal("1.00"), Decimal("1.00"), None, T1),
        (3, 3, "C2", None, 2, Decimal("1.00"), Decimal("2.00"), None, T1),
    ]
    return spark.createDataFrame(rows, schema)


def products(df):
    return {r["order_id"]: r["product"] for r in df.collect()}


def test_append_new_keeps_first_row_per_new_key(table, batch):
    first = mutations.last_per_key(batch, ["seq"], first=True).drop("seq")
    out, report = mutations.append_new(table, first)
    assert products(out) == {1: "A", 2: "B", 3: "C"}
    r = report.first()
    assert (r["rows_loaded"], r["keys_skipped"]) == (1, 1)


def test_upsert_fields_keeps_category_and_created_at(table, batch):
    out, report = mutations.upsert_fields(table, batch, ["seq"])
    rows = {r["order_id"]: r for r in out.collect()}
    assert products(out) == {1: "A", 2: "B2", 3: "C2"}
    assert rows[2]["created_at"] == T0 and rows[2]["category"] == "General" and rows[2]["updated_at"] == T1
    assert rows[1]["updated_at"] == T0
    r = report.first()
    assert (r["keys_loaded"], r["keys_updated"], r["total_rows"]) == (1, 1, 3)


def test_upsert_rows_replaces_whole_rows(table, batch):
    out = mutations.upsert_rows(table, batch.drop("updated_at"), ["seq"], F.lit(T1))
    rows = {r["order_id"]: r for r in out.collect()}
    assert products(out) == {1: "A", 2: "B2", 3: "C2"}
    assert rows[2]["created_at"] is None and rows[2]["category"] is None


def test_update_records_folds_patches(spark, table):
    patches = spark.createDataFrame(
        [
            (1, 1, None, 4, None, T1),
            (2, 1, None, None, 3.0, T1),
            (3, 9, None, None, 1.0, T1),
            (4, 2, "  ", None, None, T1),
            (5, 2, None, None, float("nan"), T1),
        ],
        "patch_id long, order_id long, product string, quantity long, price double, requested_at timestamp_ntz",
    )
    patched, whole, rejected, unknown = mutations.update_records(table, patches)
    rows = {r["order_id"]: r for r in patched.collect()}
    assert set(rows) == {1}
    assert rows[1]["quantity"] == 4 and rows[1]["price"] == Decimal("3.00") and rows[1]["total_price"] == Decimal("12.00")
    assert {r["patch_id"]: r["rejected_field"] for r in rejected.collect()} == {4: "product", 5: "price"}
    assert [r["order_id"] for r in unknown.collect()] == [9]
    assert whole.count() == 2


def test_deletes(spark, table):
    requests = spark.createDataFrame(
        [(1, T1, [2, 2, 9]), (2, T1, []), (3, T1, [2, None])],
        "request_id long, requested_at timestamp_ntz, order_ids array<bigint>",
    )
    remaining, outcome, rejected = mutations.delete_records(table, requests)
    assert products(remaining) == {1: "A"}
    assert {(r["order_id"], r["request_id"], r["outcome"]) for r in outcome.collect()} == {(2, 1, "deleted"), (9, 1, "not_found")}
    assert [r["request_id"] for r in rejected.collect()] == [2]
    remaining, report = mutations.bulk_delete(table, requests)
    assert {(r["request_id"], r["status"], r["deleted"]) for r in report.collect()} == {(1, "done", 1), (2, "rejected", 0), (3, "done", 0)}


def test_insert_records_reports_conflicts(spark, table):
    raw = spark.createDataFrame(
        [(1, 1, "2", "X", "c", "1", "1.00", None, T1), (1, 2, "3", "C", None, "1", "1.005", "2024-01-03", T1), (1, 3, "3", "C2", None, "2", "1.00", None, T1), (1, 4, "x", "D", None, "1", "1.00", None, T1)],
        "batch_id long, line_no long, order_id string, product string, category string, quantity string, price string, created_at string, received_at timestamp_ntz",
    )
    out, outcomes, rejected = mutations.insert_records(table, raw)
    assert products(out) == {1: "A", 2: "B", 3: "C"}
    assert {(r["line_no"], r["outcome"]) for r in outcomes.collect()} == {(1, "conflict"), (2, "inserted"), (3, "conflict")}
    assert [r["error"] for r in rejected.collect()] == ["order_id must be a positive integer"]
    new = [r for r in out.collect() if r["order_id"] == 3][0]
    assert new["price"] == Decimal("1.00") and new["created_at"] == dt.datetime(2024, 1, 3)


def test_inserted_lines_are_shuffled_once_and_copies_count_once(spark, table):
    raw = spark.createDataFrame(
        [(1, 1, "3", "C", None, "1", "1.00", None, T1)] * 3 + [(1, 2, "x", "D", None, "1", "1.00", None, T1)] * 2,
        "batch_id long, line_no long, order_id string, product string, category string, quantity string, price string, created_at string, received_at timestamp_ntz",
    )
    out, outcomes, rejected = mutations.insert_records(table, raw)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    assert products(out) == {1: "A", 2: "B", 3: "C"}
    assert [(r["line_no"], r["outcome"]) for r in outcomes.collect()] == [(1, "inserted")]
    assert [r["line_no"] for r in rejected.collect()] == [2]

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import finite_number, parse_timestamp, round_cents, round_exact, strip, whole_number
from ordermill.functions.dates import iso_text
from ordermill.operators import cleaning

FEED = "batch_id long, line_no long, order_id string, product string, category string, quantity string, price string, created_at string"

# Made-up feed lines covering each cleaning rule (the over-long CSV line of the
# file this mirrors never reaches the table, so it is not here).
DIRTY = [
    (1, 1, "1", "Lamp", "Home", "2", "10.50", "2024-01-01"),
    (1, 2, "2", "  Desk  ", "Home", "1", "99.999", "2024-01-01"),
    (1, 3, "1", "Lamp", "Home", "9", "10.50", "2024-01-02"),
    (1, 4, "3", "Chair", "Home", "0", "20.00", "2024-01-02"),
    (1, 5, "3", "Chair", "Home", "4", "20.00", "2024-01-02"),
    (1, 6, "abc", "Pen", "Office", "1", "1.00", "2024-01-03"),
    (1, 7, "", "Pen", "Office", "1", "1.00", "2024-01-03"),
    (1, 8, "4", "   ", "Office", "1", "1.00", "2024-01-03"),
    (1, 9, "5", "NA", "Office", "1", "1.00", "2024-01-03"),
    (1, 10, "6", "Pen", "Office", "2.7", "1.25", "2024-01-04"),
    (1, 11, "7", "Pen", "Office", "1", "-3", "2024-01-04"),
    (1, 12, "8", "Pen", "Office", "1", "NaN", "2024-01-04"),
    (1, 13, "9", 'Mug, "big"', None, "3", "0.125", "bad-date"),
    (1, 14, "10", "Lamp", "Home", "1", "10.50", None),
    (1, 16, "12", "Pen", "Office", "0.5", "4.00", "2024-01-05"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY, FEED)


def test_clean_rows_follow_the_rules(dirty):
    rows = {r["order_id"]: r for r in cleaning.clean_feed(dirty).collect()}
    assert sorted(rows) == [1, 2, 6, 9, 10, 12]
    assert rows[1]["quantity"] == 2 and rows[1]["total_price"] == Decimal("21.00")
    assert rows[2]["product"] == "Desk" and rows[2]["price"] == Decimal("100.00")
    assert rows[6]["quantity"] == 2 and rows[6]["total_price"] == Decimal("2.50")
    assert rows[9]["price"] == Decimal("0.12") and rows[9]["total_price"] == Decimal("0.36")
    assert rows[9]["category"] is None and rows[9]["created_at"] is None
    assert rows[12]["quantity"] == 0 and rows[12]["total_price"] == Decimal("0.00")


def test_quarantine_and_kept_rows_cover_every_line(dirty, spark):
    # A line delivered three times: one occurrence can be kept, the others are duplicates.
    again = dirty.unionByName(dirty.where("line_no = 1")).unionByName(dirty.where("line_no = 1"))
    rejected = cleaning.quarantine(again)
    kept = cleaning.clean_feed(again)
    assert rejected.count() + kept.count() == again.count()
    reasons = {(r["line_no"], r["reason"]) for r in rejected.collect()}
    assert (1, "duplicate") in reasons and (4, "invalid") in reasons and (5, "duplicate") in reasons


def test_dedup_keep_first_and_last(dirty):
    first = {r["line_no"] for r in cleaning.dedup_keep(dirty, "first").collect()}
    last = {r["line_no"] for r in cleaning.dedup_keep(dirty, "last").collect()}
    assert 1 in first and 3 not in first and 3 in last and 1 not in last
    # Unparseable and empty ids share one key.
    assert 6 in first and 7 not in first and 7 in last


def test_number_rules(spark):
    texts = ["1e3", " 3 ", "+12", "1d", "inf", "NaN", "1e400", "$12.00", "1,234.50", "0.5", "-5", ".5", "1."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["w"]) for r in df.select("t", finite_number(F.col("t")).alias("d"), whole_number(F.col("t")).alias("w")).collect()}
    assert got["1e3"] == (1000.0, Decimal(1000))
    assert got[" 3 "] == (3.0, Decimal(3))
    assert got["+12"][1] == Decimal(12)
    for bad in ["1d", "inf", "NaN", "1e400", "$12.00", "1,234.50"]:
        assert got[bad] == (None, None), bad
    assert got["0.5"] == (0.5, Decimal(0))
    assert got["-5"][1] == Decimal(-5)
    assert got[".5"][0] == 0.5 and got["1."][0] == 1.0


def test_large_ids_stay_exact(spark):
    df = spark.createDataFrame([("9007199254740993",)], "t string")
    assert df.select(whole_number(F.col("t"))).first()[0] == Decimal(9007199254740993)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (1.015,), (0.125,)], "x double")
    got = [(r[0], r[1]) for r in df.select(round_cents(F.col("x")), round_exact(F.col("x"))).collect()]
    assert got == [(2.68, 2.67), (2.66, 2.67), (1.01, 1.01), (0.12, 0.12)]


def test_strip_handles_unicode_space(spark):
    # Tab, no-break space and ideographic space around the name; a zero-width space is not white space.
    df = spark.createDataFrame([("\t\u00a0Lamp\u3000",), ("Lamp",), ("\u200bLamp",)], "t string")
    got = [r[0] for r in df.select(strip(F.col("t"))).collect()]
    assert got == ["Lamp", "Lamp", "\u200bLamp"]


def test_timestamp_shapes(spark):
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11:12.5", "01/03/2024", "2024-02-30", "bad-date", " 2024-01-05 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp(F.col("t")).alias("ts"))
    got = {r["t"]: r["ts"] for r in df.collect()}
    assert got["2024-01-05"] == dt.datetime(2024, 1, 5)
    assert got["2024-01-05T10:11:12.5"] == dt.datetime(2024, 1, 5, 10, 11, 12, 500000)
    assert got["01/03/2024"] == dt.datetime(2024, 1, 3)
    assert got["2024-02-30"] is None and got["bad-date"] is None
    assert got[" 2024-01-05 "] == dt.datetime(2024, 1, 5)
    iso = df.select(iso_text(F.col("ts"))).collect()
    assert iso[0][0] == "2024-01-05T00:00:00" and iso[2][0] == "2024-01-05T10:11:12.500000"


def test_profiled_transform_stamps_only_an_absent_time_column(spark):
    stamp = dt.datetime(2024, 6, 1, 12, 0)
    # Made-up lines without any order-time column.
    df = spark.createDataFrame([(1, 1, "5", " Mug ", "2", "1.005")], "batch_id long, line_no long, order_id string, product string, quantity string, price string")
    r = cleaning.transform_profiled(df, now=F.lit(stamp)).first()
    assert r["created_at"] == stamp and r["product"] == " Mug " and r["total_price"] == 2.01 and r["category"] is None

"""Every query with an exact answer, on Spark and as DuckDB SQL over the same files."""

import pytest

from ordermill.plans import jobs
from ordermill.plans.reference import reference_queries

from oracle import compare, duck

QUERIES = reference_queries()
JOBS = {name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name) for name in QUERIES}
SLOW = {"maintain_order_table", "run_configurable_etl"}


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, small_dir, small_duck, name):
    got = JOBS[name](spark, small_dir).collect()
    ok, msg = compare(got, small_duck.execute(QUERIES[name]).fetchall())
    assert ok, msg


FEED_QUERIES = ["cleaned_product_revenue", "quality_report", "quarantine_invalid_rows", "validate_records", "quality_profile", "ingest_feed_batches"]


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).collect()
    ok, msg = compare(got, duck(odd_dir).execute(QUERIES[name]).fetchall())
    assert ok, msg

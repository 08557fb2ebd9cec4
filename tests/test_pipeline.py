import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.plans import etl
from ordermill.plans.configurable import PipelineConfig, run_pipeline
from ordermill.plans.store import Ledger, VersionedTable


def test_run_etl_publishes_and_logs(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    table, ledger = VersionedTable(spark, f"{scratch}/t"), Ledger(spark, f"{scratch}/l")
    result = etl.run_etl(spark, feed, table, ledger)
    runs = ledger.read().collect()
    assert len(runs) == 1 and runs[0]["status"] == "completed"
    assert runs[0]["records_valid"] == table.read().count() == result.counts["valid_rows"]
    assert runs[0]["records_extracted"] == feed.count()


def test_failed_run_is_logged_and_old_table_stays(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    table, ledger = VersionedTable(spark, f"{scratch}/t"), Ledger(spark, f"{scratch}/l")
    etl.run_etl(spark, feed, table, ledger)
    before = table.current()
    broken = feed.withColumn("price", F.raise_error(F.lit("source unreadable")))
    with pytest.raises(Exception):
        etl.run_etl(spark, broken, table, ledger)
    assert table.current() == before
    statuses = sorted(r["status"] for r in ledger.read().collect())
    assert statuses == ["completed", "failed"]
    failed = [r for r in ledger.read().collect() if r["status"] == "failed"][0]
    assert failed["records_extracted"] == 0 and "source unreadable" in failed["error_message"]


def test_ingest_in_steps_equals_one_step(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    base = f"{small_dir}/order_store.parquet"
    one = VersionedTable(spark, f"{scratch}/one", base=base)
    etl.ingest_feed_batches(spark, feed, one, Ledger(spark, f"{scratch}/l1"))
    steps = VersionedTable(spark, f"{scratch}/steps", base=base)
    ledger = Ledger(spark, f"{scratch}/l2")
    etl.ingest_feed_batches(spark, feed, steps, ledger, files_per_step=1)
    assert sorted(map(tuple, one.read().collect())) == sorted(map(tuple, steps.read().collect()))
    files = feed.select("batch_id").distinct().count()
    assert ledger.read().select("id").distinct().count() == files
    # A rerun finds every file applied and changes nothing.
    etl.ingest_feed_batches(spark, feed, steps, ledger, files_per_step=1)
    assert ledger.read().select("id").distinct().count() == files


def test_seed_only_when_empty(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    full = VersionedTable(spark, f"{scratch}/full", base=f"{small_dir}/order_store.parquet")
    assert etl.seed_if_empty(spark, feed, full, Ledger(spark, f"{scratch}/l")) is None
    empty = VersionedTable(spark, f"{scratch}/empty")
    ledger = Ledger(spark, f"{scratch}/l2")
    assert etl.seed_if_empty(spark, feed, empty, ledger).status == "completed"
    assert ledger.read().first()["triggered_by"] == "startup"


def test_fill_defaults_only_for_absent_columns(spark):
    from ordermill.operators.cleaning import fill_defaults

    df = spark.createDataFrame([(1, None)], "order_id long, category string")
    out = fill_defaults(df, F.lit(dt.datetime(2024, 1, 1)))
    r = out.first()
    assert r["category"] is None and r["created_at"] == dt.datetime(2024, 1, 1)
    assert fill_defaults(spark.createDataFrame([(1,)], "order_id long")).first()["category"] == "General"


def test_write_table_and_record_run(spark, small_dir, scratch):
    from ordermill.plans.store import Ledger, VersionedTable
    from ordermill.sinks.tables import record_run, write_table

    store = spark.read.parquet(f"{small_dir}/order_store.parquet")
    write_table(spark, store, f"{scratch}/t")
    write_table(spark, store.limit(3), f"{scratch}/t")
    assert VersionedTable(spark, f"{scratch}/t").read().count() == 3
    record_run(spark, f"{scratch}/l", "job_20240101000000_abcdef", "failed", "manual", dt.datetime(2024, 1, 1), error="boom")
    r = Ledger(spark, f"{scratch}/l").read().first()
    assert r["status"] == "failed" and r["records_extracted"] == 0 and r["error_message"] == "boom"


def test_ingest_logs_files_that_a_stopped_run_did_not(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    table, ledger = VersionedTable(spark, f"{scratch}/t"), Ledger(spark, f"{scratch}/l")

    class Stopped(Ledger):
        def append(self, rows):
            raise RuntimeError("stopped between publishing and logging")

    with pytest.raises(RuntimeError):
        etl.ingest_feed_batches(spark, feed, table, Stopped(spark, f"{scratch}/l"))
    etl.ingest_feed_batches(spark, feed, table, ledger)
    etl.ingest_feed_batches(spark, feed, table, ledger)
    full = Ledger(spark, f"{scratch}/l2")
    etl.ingest_feed_batches(spark, feed, VersionedTable(spark, f"{scratch}/t2"), full)
    columns = ["id", "records_extracted", "records_valid", "quality_score"]
    assert sorted(ledger.read().select(*columns).collect()) == sorted(full.read().select(*columns).collect())


def test_configured_runs_count_what_they_load(spark, scratch):
    uploads = [(1, "csv", "order_id,product,quantity,price\n7,mug,1,2\n7,cup,3,4\nx,jar,1,1\n8,pan,1,5\n")]
    spark.createDataFrame(uploads, "payload_id long, format string, content string").write.parquet(f"{scratch}/u")
    table = VersionedTable(spark, f"{scratch}/t")
    expected = {"append": (2, "mug"), "upsert": (2, "cup"), "replace": (3, None)}
    for mode, (loaded, product) in expected.items():
        config = PipelineConfig(mode, "csv_uploads", f"{scratch}/u", "profiled", "keep", mode)
        result = run_pipeline(spark, config, table)
        assert (result["error"], result["records_transformed"], result["records_loaded"]) == (None, 4, loaded)
        rows = table.read()
        assert rows.where("order_id is null").isEmpty()
        if product:
            assert rows.where("order_id = 7").first()["product"] == product

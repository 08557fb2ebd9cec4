"""Configured runs read their source once, however many counts and checks they report."""

from pyspark.sql import functions as F

from ordermill.plans import configurable
from ordermill.plans.store import VersionedTable


def test_uploads_are_parsed_once(spark, small_dir, scratch, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(value):
        parsed.add(1)
        return value

    parse = configurable.payload_sources.parse_csv_payloads

    def counting(payloads):
        rows, rejected = parse(payloads)
        return rows.withColumn("order_id", seen("order_id")), rejected

    monkeypatch.setattr(configurable.payload_sources, "parse_csv_payloads", counting)
    config = configurable.PipelineConfig("uploads", "csv_uploads", f"{small_dir}/upload_payloads.parquet", "profiled", "keep", "append")
    result = configurable.run_pipeline(spark, config, VersionedTable(spark, f"{scratch}/orders"))
    assert result["status"] == "completed"
    assert parsed.value == result["records_extracted"] > 0

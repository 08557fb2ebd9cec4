"""A configurable ETL run: choose the source format, the cleaning and the load mode.

Each stage runs in turn; a failing stage does not raise but is reported with
its name, and the counts of the stages that finished are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import now_utc
from ordermill.operators.cleaning import FILE_ORDER, ON_INVALID, clean_feed, transform_profiled
from ordermill.operators.mutations import append_new, last_per_key, upsert_fields
from ordermill.operators.quality import quality_profile
from ordermill.plans.etl import as_text_feed
from ordermill.plans.store import VersionedTable, as_sales
from ordermill.sources import payloads as payload_sources
from ordermill.sources.files import read_csv_raw

SOURCES = ("feed_table", "csv_files", "json_uploads", "csv_uploads")
TRANSFORMS = ("clean", "profiled")
LOAD_MODES = ("replace", "append", "upsert")

RESULT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_stage", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("records_extracted", T.LongType()),
        T.StructField("records_transformed", T.LongType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("quality_score", T.DoubleType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("table_path", T.StringType()),
    ]
)


@dataclass
class PipelineConfig:
    """What to read, how to clean it and how to load it."""

    name: str
    source: str
    path: str
    transform: str = "clean"
    on_invalid: str = "drop"
    load_mode: str = "replace"


def _extract(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    if cfg.source == "feed_table":
        return as_text_feed(spark.read.parquet(cfg.path))
    if cfg.source == "csv_files":
        # Files count in the order of their names.
        return read_csv_raw(spark, cfg.path).withColumnRenamed("source_file", "batch_id")
    payloads = spark.read.parquet(cfg.path)
    if cfg.source == "json_uploads":
        rows, _ = payload_sources.parse_json_payloads(payloads)
    elif cfg.source == "csv_uploads":
        rows, _ = payload_sources.parse_csv_payloads(payloads)
    else:
        raise ValueError(f"source must be one of {SOURCES}, got {cfg.source!r}")
    text = rows.select(
        F.col("payload_id").alias("batch_id"),
        F.col("record_no").alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in ("order_id", "product", "category", "quantity", "price", "created_at")],
    )
    return text


def _transform(raw: DataFrame, cfg: PipelineConfig) -> tuple[DataFrame, float]:
    if cfg.transform == "clean":
        rows = clean_feed(raw, now_utc())
        return rows, None
    if cfg.transform == "profiled":
        if cfg.on_invalid not in ON_INVALID:
            raise ValueError(f"on_invalid must be one of {ON_INVALID}")
        rows = transform_profiled(raw, cfg.on_invalid).withColumn(
            "updated_at", now_utc()
        )
        score = quality_profile(raw, checked=cfg.on_invalid != "unchecked").first()["quality_score"]
        return rows, score
    raise ValueError(f"transform must be one of {TRANSFORMS}, got {cfg.transform!r}")


def run_pipeline(spark: SparkSession, cfg: PipelineConfig, table: VersionedTable) -> dict:
    """Extract, transform and load; returns the stage-labelled result instead of raising.

    Rows without a key are never loaded. Of rows with the same key the first in
    file order is appended, and the last one updates the table; ``replace``
    loads them all. ``records_loaded`` counts the rows that reached the table.
    """
    t0 = time.monotonic()
    out = {f: None for f in RESULT.fieldNames()}
    out.update(name=cfg.name, status="completed")
    stage = "extract"
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        """Counts, profile and load all read these rows; they are parsed once."""
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    try:
        raw = _extract(spark, cfg)
        if cfg.source != "feed_table":
            raw = keep(raw)
        out["records_extracted"] = raw.count()
        stage = "transform"
        rows, score = _transform(raw, cfg)
        rows = keep(rows)
        order = [c for c in FILE_ORDER if c in rows.columns]
        out["records_transformed"] = rows.count()
        out["quality_score"] = score
        stage = "load"
        if cfg.load_mode not in LOAD_MODES:
            raise ValueError(f"load_mode must be one of {LOAD_MODES}, got {cfg.load_mode!r}")
        current, counts = table.read(), Observation()
        rows = rows.where(F.col("order_id").isNotNull())
        if cfg.load_mode == "replace":
            new = as_sales(rows).observe(counts, F.count(F.lit(1)).alias("rows_loaded"))
        elif cfg.load_mode == "append":
            batch = last_per_key(rows, order, first=True) if order else rows
            new, _ = append_new(current, batch, observation=counts)
        else:
            new, _ = upsert_fields(current, rows, order or ["order_id"], observation=counts)
        path = table.publish(new)
        out["table_path"] = path
        loaded = counts.get
        out["records_loaded"] = loaded["rows_loaded"] if "rows_loaded" in loaded else loaded["keys_loaded"] + loaded["keys_updated"]
    except Exception as exc:
        out.update(status="failed", failed_stage=stage, error=f"{stage}: {exc}")
    finally:
        for df in kept:
            df.unpersist()
    out["duration_seconds"] = round(time.monotonic() - t0, 3)
    return out


def results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f] for f in RESULT.fieldNames()) for r in results], RESULT)

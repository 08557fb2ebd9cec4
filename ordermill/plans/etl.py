"""Pipeline runs over the raw order feed.

``run_etl`` is the full refresh: read the feed as text, clean it, publish the
clean rows as the new order table and append one ledger row. The quality
counters are taken with ``DataFrame.observe`` on the tagged lines during the
single write, so the feed is scanned once.

``ingest_feed_batches`` applies delivered files as whole-row upserts. Files
are cleaned each on their own; for every key the row of the latest file that
carries a valid line for it wins. That makes a group of files one set-based
step (a partial ``max_by`` aggregate on the key and an anti-join), and the
table folder's version tag records the last file applied, so a stopped run
resumes at the first file not yet applied.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import time_literal
from ordermill.operators.cleaning import first_lines, normalised_columns
from ordermill.operators.quality import quality_report, report_from_firsts
from ordermill.plans.store import Ledger, VersionedTable, as_sales, new_run_id, run_row, utc_now
from ordermill.schema import RAW_FIELDS, RUN_COLUMNS, SALES_COLUMNS
from ordermill.sources.files import read_csv_raw


@dataclass
class RunResult:
    """Outcome of one pipeline run."""

    run_id: str
    status: str
    table_path: str | None = None
    counts: dict = field(default_factory=dict)
    duration_seconds: float = 0.0
    error: str | None = None


def as_text_feed(feed: DataFrame, order=("batch_id", "line_no", "received_at")) -> DataFrame:
    """The feed with a declared all-text schema for the six order fields (ordering columns kept)."""
    cols = [F.col(c) for c in order if c in feed.columns]
    texts = [
        (F.col(c) if c in feed.columns else F.lit(None)).cast("string").alias(c) for c in RAW_FIELDS
    ]
    return feed.select(*cols, *texts)


def _issues(duplicates: int, dropped: int) -> list[str]:
    out = []
    if duplicates > 0:
        out.append(f"Removed {duplicates} duplicate order_id(s)")
    if dropped > 0:
        out.append(f"Dropped {dropped} row(s) with invalid/missing data")
    return out


def _score(valid: int, total: int, places: int) -> float:
    if total == 0:
        return 0.0
    return round(valid / total, places)


def run_etl(
    spark: SparkSession,
    feed: DataFrame,
    table: VersionedTable,
    ledger: Ledger,
    triggered_by: str = "manual",
    clock: Callable[[], _dt.datetime] = utc_now,
    started: _dt.datetime | None = None,
) -> RunResult:
    """Full refresh of ``table`` from ``feed``; a failure is logged to the ledger and re-raised.

    The old table stays current unless the new version commits. ``started``
    is the run time when the caller has already used it.
    """
    started = started or clock()
    run_id = new_run_id(started)
    t0 = time.monotonic()
    try:
        firsts = first_lines(as_text_feed(feed), normalised_columns(time_literal(started)))
        obs = Observation(f"etl_{run_id}")
        observed = firsts.observe(
            obs,
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total"),
            F.count(F.lit(1)).alias("kept"),
            F.count_if(F.col("is_valid")).alias("valid"),
        )
        path = table.publish(observed.where("is_valid").select(*SALES_COLUMNS))
        m = obs.get
        total, kept, valid = int(m["total"]), int(m["kept"]), int(m["valid"])
        duplicates, invalid = total - kept, total - valid
        duration = round(time.monotonic() - t0, 3)
        counts = {
            "total_rows": total,
            "valid_rows": valid,
            "invalid_rows": invalid,
            "duplicates_removed": duplicates,
            "quality_score": _score(valid, total, 3),
            "quality_percentage": round(valid / total * 100, 1) if total else 0.0,
            "issues": _issues(duplicates, invalid - duplicates),
        }
    except Exception as exc:
        duration = round(time.monotonic() - t0, 3)
        ledger.append(
            run_row(
                spark, run_id, "failed", triggered_by, started, clock(), duration=duration, error=str(exc)
            )
        )
        raise
    # The new table is live from here on, so trouble with the ledger is not logged as a failed run.
    ledger.append(
        run_row(
            spark,
            run_id,
            "completed",
            triggered_by,
            started,
            clock(),
            extracted=total,
            transformed=valid,
            loaded=valid,
            valid=valid,
            invalid=invalid,
            score=counts["quality_score"],
            duration=duration,
            issues=counts["issues"],
        )
    )
    return RunResult(run_id, "completed", path, counts, duration)


def refresh_from_csv_folder(
    spark: SparkSession,
    path: str,
    table: VersionedTable,
    ledger: Ledger,
    file_order: Column | None = None,
    clock: Callable[[], _dt.datetime] = utc_now,
) -> RunResult:
    """Full refresh of ``table`` from a folder of raw CSV files whose headers may differ.

    Files count in ``file_order`` (a column over ``source_file``; default: the
    leading digits of the file name, then the path). Where a header lacks the
    category it is General, and where it lacks the order time it is the run time.
    """
    started = clock()
    absent = {"category": "General", "created_at": started.strftime("%Y-%m-%d %H:%M:%S.%f")}
    lines = read_csv_raw(spark, path, absent)
    name = F.element_at(F.split("source_file", "/"), -1)
    place = file_order if file_order is not None else F.regexp_extract(name, "^([0-9]+)", 1).try_cast("bigint")
    feed = lines.withColumn("batch_id", F.struct(place.alias("place"), "source_file"))
    return run_etl(spark, feed, table, ledger, clock=clock, started=started)


def seed_if_empty(
    spark: SparkSession,
    feed: DataFrame,
    table: VersionedTable,
    ledger: Ledger,
    clock: Callable[[], _dt.datetime] = utc_now,
) -> RunResult | None:
    """Run the full ETL with trigger ``startup`` only when the table has no rows."""
    if not table.read().isEmpty():
        return None
    return run_etl(spark, feed, table, ledger, triggered_by="startup", clock=clock)


def batch_quality_reports(feed: DataFrame, by: str = "batch_id") -> DataFrame:
    """Quality report per delivered file, each file cleaned on its own."""
    return quality_report(as_text_feed(feed), by=[by])


def digits_of(ts: Column) -> Column:
    """YYYYMMDDHHMMSS of a zone-less time."""
    return F.regexp_replace(F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19), "[^0-9]", "")


def file_run_id() -> Column:
    """Run id of a file, from its arrival time and id."""
    return F.concat(
        F.lit("job_"),
        F.coalesce(digits_of(F.col("received_at")), F.lit("00000000000000")),
        F.lit("_"),
        F.lower(F.substring(F.hex(F.xxhash64("batch_id")), -6, 6)),
    )


def ledger_rows_for_files(
    reports: DataFrame, files: DataFrame, started: _dt.datetime, triggered_by: str = "schedule"
) -> DataFrame:
    """Ledger rows (one per file) from per-file reports.

    Run ids are derived from the file's arrival time and id, so a retried
    append produces the same ids and readers count it once.
    """
    first_arrival = files.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    r = reports.join(first_arrival, "batch_id", "left")
    ts = time_literal(started)
    return r.select(
        file_run_id().alias("id"),
        F.lit("completed").alias("status"),
        F.lit(triggered_by).alias("triggered_by"),
        ts.alias("started_at"),
        ts.alias("completed_at"),
        F.col("total_rows").alias("records_extracted"),
        F.col("valid_rows").alias("records_transformed"),
        F.col("valid_rows").alias("records_loaded"),
        F.col("valid_rows").alias("records_valid"),
        F.col("invalid_rows").alias("records_invalid"),
        F.col("quality_score"),
        F.lit(0.0).alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        F.col("issues"),
    ).select(*RUN_COLUMNS)


def latest_row_per_key(cleaned: DataFrame, by: str = "batch_id") -> DataFrame:
    """For each order id the cleaned row of the greatest ``by`` (a partial aggregate)."""
    others = [c for c in cleaned.columns if c not in ("order_id", by)]
    best = cleaned.groupBy("order_id").agg(
        F.max_by(F.struct(*others), F.col(by)).alias("_row")
    )
    return best.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_whole_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace stored rows by key with ``rows`` and insert new keys (no duplicate keys in ``rows``)."""
    kept = current.join(rows.select("order_id"), "order_id", "left_anti")
    return as_sales(kept).unionByName(as_sales(rows))


def _applied_through(tag: str) -> int | None:
    return int(tag[1:]) if tag.startswith("b") and tag[1:].lstrip("-").isdigit() else None


def log_missing_files(feed: DataFrame, ledger: Ledger, started: _dt.datetime) -> None:
    """Append ledger rows for files of ``feed`` that have none: a run may stop after publishing and before logging."""
    arrivals = feed.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    missing = arrivals.withColumn("id", file_run_id()).join(ledger.read().select("id"), "id", "left_anti").drop("id")
    if missing.isEmpty():
        return
    lines = feed.join(missing.select("batch_id"), "batch_id", "left_semi")
    ledger.append(ledger_rows_for_files(batch_quality_reports(lines), missing, started))


def ingest_feed_batches(
    spark: SparkSession,
    feed: DataFrame,
    table: VersionedTable,
    ledger: Ledger,
    files_per_step: int | None = None,
    clock: Callable[[], _dt.datetime] = utc_now,
) -> DataFrame:
    """Apply pending feed files to ``table`` in file order, resuming after the last applied file.

    Each step takes up to ``files_per_step`` pending files (all when None),
    publishes one new table version tagged with its last file, then appends
    one ledger row per file. Rows that a stopped run did not append are made up
    for first. Returns the current table.
    """
    before = table.current()
    applied = _applied_through(before[1]) if before else None
    if applied is not None:
        log_missing_files(feed.where(F.col("batch_id") <= F.lit(applied)), ledger, clock())
    while True:
        cur = table.current()
        done = _applied_through(cur[1]) if cur else None
        pending = feed if done is None else feed.where(F.col("batch_id") > F.lit(done))
        if files_per_step is None:
            last = pending.agg(F.max("batch_id").alias("m")).first()["m"]
        else:
            ids = pending.select("batch_id").distinct().orderBy("batch_id").limit(files_per_step)
            last = ids.agg(F.max("batch_id").alias("m")).first()["m"]
        if last is None:
            return table.read()
        step = pending.where(F.col("batch_id") <= F.lit(last))
        started = clock()
        firsts = first_lines(as_text_feed(step), normalised_columns(F.col("received_at")), within=["batch_id"])
        # Both the table and the per-file reports come from the same first lines;
        # keep them (spilling to disk) for this step instead of parsing twice.
        firsts = firsts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cleaned = firsts.where("is_valid").select("batch_id", *SALES_COLUMNS)
            table.publish(upsert_whole_rows(table.read(), latest_row_per_key(cleaned)), tag=f"b{last}")
            reports = report_from_firsts(firsts, by=["batch_id"])
            arrivals = firsts.select("batch_id", F.col("updated_at").alias("received_at"))
            runs = ledger_rows_for_files(reports, arrivals, started)
            ledger.append(runs.join(ledger.read().select("id"), "id", "left_anti"))
        finally:
            firsts.unpersist()
        if files_per_step is None:
            return table.read()

"""Publishing the order table and recording runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.store import Ledger, VersionedTable, as_sales, run_row


def write_table(spark: SparkSession, rows: DataFrame, root: str, tag: str = "") -> str:
    """Publish ``rows`` as the next version of the order table under ``root`` (full refresh).

    The new version becomes current only once its write has committed; the
    previous one stays readable until then. Returns the version's path.
    """
    return VersionedTable(spark, root).publish(as_sales(rows), tag=tag)


def record_run(
    spark: SparkSession,
    ledger_root: str,
    run_id: str,
    status: str,
    triggered_by: str,
    started_at: _dt.datetime,
    completed_at: _dt.datetime | None = None,
    **counts,
) -> None:
    """Append one row to the run ledger (a failed run carries zero counts and its error)."""
    Ledger(spark, ledger_root).append(run_row(spark, run_id, status, triggered_by, started_at, completed_at, **counts))

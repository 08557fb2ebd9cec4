"""The run ledger: one row per finished pipeline run.

The ledger is append-only; a retried append can leave identical copies of a
row, so every reader first keeps one row per run id (an aggregate that
combines copies map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import round_exact
from ordermill.operators.ordering import attach_row, top_rows
from ordermill.schema import LATEST_QUALITY_COLUMNS, RUN_COLUMNS

HISTORY_DEFAULT = 20
HISTORY_MAX = 50

# Quality grades by percentage: at least 95 is Excellent, at least 80 Good.
GRADE_EXCELLENT = 95.0
GRADE_GOOD = 80.0


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id (copies of a ledger row count once)."""
    return runs.dropDuplicates(["id"])


def run_history(runs: DataFrame, limit: int | None = None) -> DataFrame:
    """Latest runs by start time (then id), newest first; default 20, at most 50."""
    if limit is None:
        n = HISTORY_DEFAULT
    elif limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    else:
        n = min(int(limit), HISTORY_MAX)
    latest = top_rows(distinct_runs(runs), [F.col("started_at").desc(), F.col("id").desc()], n)
    return latest.select(F.col("position").cast("int"), *RUN_COLUMNS)


def run_status(runs: DataFrame, run_id: str) -> DataFrame:
    """The ledger row of one run id (exact match), or no row."""
    return distinct_runs(runs.where(F.col("id") == F.lit(run_id))).select(*RUN_COLUMNS)


def grade_quality(runs: DataFrame) -> DataFrame:
    """Every run with its quality percentage (1 place) and grade."""
    pct = round_exact(F.col("quality_score") * 100.0, 1)
    graded = distinct_runs(runs).withColumn("quality_percentage", pct)
    grade = (
        F.when(F.col("quality_percentage") >= GRADE_EXCELLENT, "Excellent")
        .when(F.col("quality_percentage") >= GRADE_GOOD, "Good")
        .otherwise("Needs Attention")
    )
    return graded.select("id", "status", "quality_percentage", grade.alias("grade"))


def latest_quality(runs: DataFrame, sales: DataFrame) -> DataFrame:
    """Quality of the latest completed run, else of the table itself.

    Latest is by completed_at (a null time counts as oldest), ties to the
    greater id. With no completed run every table row counts as valid: score
    1.0, or 0 when the table is empty. The stored score is reported as is.
    """
    done = runs.where(F.col("status") == "completed")
    order = F.struct(F.col("completed_at").isNotNull(), F.col("completed_at"), F.col("id"))
    pick = done.agg(
        F.max_by(
            F.struct("records_extracted", "records_valid", "records_invalid", "quality_score"), order
        ).alias("_run")
    )
    table = sales.agg(F.count(F.lit(1)).alias("_rows"))
    both = attach_row(pick, table)
    has_run = F.col("_run").isNotNull()
    rows = F.col("_rows")
    score = F.when(has_run, F.col("_run.quality_score")).when(rows > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return both.select(
        F.when(has_run, F.col("_run.records_extracted")).otherwise(rows).cast("bigint").alias("total_rows"),
        F.when(has_run, F.col("_run.records_valid")).otherwise(rows).cast("bigint").alias("valid_rows"),
        F.when(has_run, F.col("_run.records_invalid")).otherwise(F.lit(0)).cast("bigint").alias("invalid_rows"),
        score.alias("quality_score"),
        round_exact(score * 100.0, 1).alias("quality_percentage"),
        F.array().cast("array<string>").alias("issues"),
    ).select(*LATEST_QUALITY_COLUMNS)


def with_latest_quality(one_row: DataFrame, runs: DataFrame, sales: DataFrame) -> DataFrame:
    """A one-row result followed by the latest-quality columns."""
    return attach_row(one_row, latest_quality(runs, sales))


def _ledger_sqls() -> dict[str, str]:
    from ordermill import reference_sql as q

    distinct = "(SELECT DISTINCT ON (id) * FROM {runs})"
    cols = ", ".join(RUN_COLUMNS)
    latest = f"""
WITH done AS (SELECT * FROM {{runs}} WHERE status = 'completed'
              ORDER BY completed_at IS NOT NULL DESC, completed_at DESC, id DESC LIMIT 1),
n AS (SELECT count(*) AS n FROM {{sales}}),
s AS (SELECT CASE WHEN done.id IS NOT NULL THEN done.quality_score WHEN n.n > 0 THEN 1.0 ELSE 0.0 END AS score,
             done.*, n.n FROM n LEFT JOIN done ON true)
SELECT CAST(CASE WHEN id IS NOT NULL THEN records_extracted ELSE n END AS BIGINT) AS total_rows,
       CAST(CASE WHEN id IS NOT NULL THEN records_valid ELSE n END AS BIGINT) AS valid_rows,
       CAST(CASE WHEN id IS NOT NULL THEN records_invalid ELSE 0 END AS BIGINT) AS invalid_rows,
       score AS quality_score, {q.r_exact('score * 100.0', 1)} AS quality_percentage,
       CAST([] AS VARCHAR[]) AS issues
FROM s"""
    return {
        "latest_quality": latest,
        "run_history": f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY started_at DESC, id DESC) AS INTEGER) AS position, {cols}
               FROM {distinct}) WHERE position <= {{limit}}""",
        "run_status": f"""
SELECT {cols} FROM {distinct} WHERE id = (SELECT id FROM {{runs}} ORDER BY started_at DESC, id DESC LIMIT 1)""",
        "grade_quality": f"""
SELECT id, status, pct AS quality_percentage,
       CASE WHEN pct >= {GRADE_EXCELLENT} THEN 'Excellent' WHEN pct >= {GRADE_GOOD} THEN 'Good' ELSE 'Needs Attention' END AS grade
FROM (SELECT id, status, {q.r_exact('quality_score * 100.0', 1)} AS pct FROM {distinct})""",
    }


_SQL = _ledger_sqls()
# Reference SQL (DuckDB) over ``{runs}`` and ``{sales}``: quality of the latest completed run.
LATEST_QUALITY_SQL = _SQL["latest_quality"]
# Reference SQL (DuckDB) over ``{runs}``: the latest ``{limit}`` runs.
RUN_HISTORY_SQL = _SQL["run_history"]
# Reference SQL (DuckDB) over ``{runs}``: the most recently started run.
RUN_STATUS_LATEST_SQL = _SQL["run_status"]
# Reference SQL (DuckDB) over ``{runs}``: grades of every run.
GRADE_QUALITY_SQL = _SQL["grade_quality"]

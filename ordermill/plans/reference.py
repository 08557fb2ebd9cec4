"""Complete DuckDB reference SQL for each query whose result is fully determined.

The SQL reads the input tables as views under their own names
(``order_feed``, ``order_store``, ``etl_runs``, ``order_patches``,
``delete_requests``) and uses the same default parameters as the jobs in
``ordermill.plans.jobs``. Tests run each query on Spark and its SQL on
DuckDB over the same files and compare the rows.
"""

from __future__ import annotations

from ordermill.operators import analytics, cleaning, ledger, listing, mutations, quality, uploads, validation
from ordermill.plans import jobs
from ordermill.reference_sql import expand
from ordermill.sources import payloads

FEED, SALES, RUNS = "order_feed", "order_store", "etl_runs"
PATCHES, REQUESTS = "order_patches", "delete_requests"
JSON_UPLOADS = "(SELECT * FROM upload_payloads WHERE format = 'json')"


def _lit(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def _ts(v) -> str:
    return f"TIMESTAMP '{listing.parse_bound(v).isoformat(sep=' ')}'"


def _report(sales: str = SALES) -> str:
    return "(" + expand(analytics.PRODUCT_ANALYTICS_SQL, sales=sales) + ")"


def _sort_sql(column: str, direction: str, fold_case: bool = False) -> str:
    key = f"lower({column})" if fold_case else column
    d = "ASC" if direction == "asc" else "DESC"
    return f"{key} {d} NULLS LAST" + ("" if column == "order_id" else ", order_id ASC")


def _query_orders_sql() -> str:
    p = jobs.QUERY_DEFAULTS
    filtered = (
        f"SELECT * FROM {SALES} WHERE contains(lower(product), lower({_lit(p['q'].strip())})) "
        f"AND created_at >= {_ts(p['start'])} AND created_at <= {_ts(p['end'])}"
    )
    first = (p["page"] - 1) * p["per_page"] + 1
    return expand(
        listing.QUERY_ORDERS_SQL,
        filtered=filtered,
        order=_sort_sql(p["sort_by"], p["sort_order"]),
        first=str(first),
        last=str(first + p["per_page"] - 1),
    )


def _query_orders_report_sql() -> str:
    p = jobs.QUERY_DEFAULTS
    filtered = (
        f"(SELECT * FROM {SALES} WHERE contains(lower(product), lower({_lit(p['q'].strip())})) "
        f"AND created_at >= {_ts(p['start'])} AND created_at <= {_ts(p['end'])})"
    )
    stats = expand(analytics.SALES_STATS_SQL, sales=filtered)
    meta = (
        f"SELECT CAST({p['page']} AS BIGINT) AS page, CAST({p['per_page']} AS BIGINT) AS per_page, count(*) AS total_records, "
        f"CAST(greatest(1, ceil(count(*) / {p['per_page']})) AS BIGINT) AS total_pages FROM {filtered}"
    )
    latest = expand(ledger.LATEST_QUALITY_SQL, runs=RUNS, sales=SALES)
    return f"SELECT * FROM ({stats}), ({meta}), ({latest})"


def _sales_summary_sql() -> str:
    top = expand(analytics.TOP_PRODUCTS_SQL, sales=SALES, top=str(analytics.TOP_DEFAULT))
    stats = expand(analytics.SALES_STATS_SQL, sales=SALES)
    latest = expand(ledger.LATEST_QUALITY_SQL, runs=RUNS, sales=SALES)
    return f"""
SELECT (SELECT coalesce(list({{'product': product, 'revenue': revenue, 'units': units}} ORDER BY rank), [])
        FROM ({top})) AS top_products, s.*, l.*
FROM ({stats}) s, ({latest}) l"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables."""
    cleaned = "(" + expand(cleaning.CLEANED_FEED_SQL, feed=FEED) + ")"
    page, per_page = 2, 50
    return {
        "cleaned_product_revenue": expand(analytics.PRODUCT_ANALYTICS_SQL, sales=cleaned),
        "quality_report": expand(quality.QUALITY_REPORT_SQL, feed=FEED),
        "batch_quality_reports": expand(quality.BATCH_QUALITY_REPORTS_SQL, feed=FEED),
        "quarantine_invalid_rows": expand(cleaning.QUARANTINE_SQL, feed=FEED),
        "dedup_keep_first": expand(cleaning.DEDUP_KEEP_FIRST_SQL, feed=FEED),
        "dedup_keep_last": expand(cleaning.DEDUP_KEEP_LAST_SQL, feed=FEED),
        "filter_valid": expand(cleaning.FILTER_VALID_SQL, feed=FEED),
        "transform_profiled": expand(cleaning.TRANSFORM_PROFILED_SQL, feed=FEED),
        "parse_timestamps": expand(cleaning.PARSE_TIMESTAMPS_SQL, feed=FEED),
        "check_schema": expand(quality.CHECK_SCHEMA_SQL, feed=FEED),
        "profile_missing": expand(quality.PROFILE_MISSING_SQL, feed=FEED),
        "count_duplicates": expand(quality.COUNT_DUPLICATES_SQL, feed=FEED),
        "profile_violations": expand(quality.PROFILE_VIOLATIONS_SQL, feed=FEED),
        "quality_profile": expand(quality.QUALITY_PROFILE_SQL, feed=FEED),
        "validate_records": expand(validation.VALIDATE_RECORDS_SQL, feed=FEED),
        "validate_all_errors": expand(validation.VALIDATE_ALL_ERRORS_SQL, feed=FEED),
        "sales_stats": expand(analytics.SALES_STATS_SQL, sales=SALES),
        "product_analytics": expand(analytics.PRODUCT_ANALYTICS_SQL, sales=SALES),
        "daily_timeseries": expand(analytics.DAILY_TIMESERIES_SQL, sales=SALES),
        "table_metrics": expand(analytics.TABLE_METRICS_SQL, sales=SALES),
        "product_kpis": expand(analytics.PRODUCT_KPIS_SQL, report=_report()),
        "revenue_share": expand(analytics.REVENUE_SHARE_SQL, report=_report()),
        "product_rank": expand(analytics.PRODUCT_RANK_SQL, report=_report()),
        "percent_of_leader": expand(analytics.PERCENT_OF_LEADER_SQL, sales=SALES),
        "monthly_category_trends": expand(analytics.MONTHLY_CATEGORY_TRENDS_SQL, sales=SALES),
        "top_products": expand(analytics.TOP_PRODUCTS_SQL, sales=SALES, top=str(analytics.TOP_DEFAULT)),
        "recent_orders": expand(listing.RECENT_ORDERS_SQL, sales=SALES),
        "read_table": f"SELECT * FROM {SALES}",
        "filter_product": expand(listing.FILTER_PRODUCT_SQL, sales=SALES, q=_lit("mug")),
        "filter_date_range": expand(
            listing.FILTER_DATE_RANGE_SQL, sales=SALES, start=_ts("2023-03-01"), end=_ts("2023-06-30")
        ),
        "search_orders": expand(listing.SEARCH_ORDERS_SQL, sales=SALES, q=_lit("12")),
        "lookup_order": expand(listing.LOOKUP_FIRST_ORDER_SQL, sales=SALES),
        "sort_orders": expand(listing.SORT_ORDERS_SQL, sales=SALES, order=_sort_sql("price", "desc")),
        "sort_orders_ci": expand(
            listing.SORT_ORDERS_SQL, sales=SALES, order=_sort_sql("product", "asc", fold_case=True)
        ),
        "paginate": expand(
            listing.PAGINATE_SQL, sales=SALES, first=str((page - 1) * per_page + 1), last=str(page * per_page)
        ),
        "query_orders": _query_orders_sql(),
        "latest_quality": expand(ledger.LATEST_QUALITY_SQL, runs=RUNS, sales=SALES),
        "run_history": expand(ledger.RUN_HISTORY_SQL, runs=RUNS, limit=str(ledger.HISTORY_DEFAULT)),
        "run_status": expand(ledger.RUN_STATUS_LATEST_SQL, runs=RUNS),
        "grade_quality": expand(ledger.GRADE_QUALITY_SQL, runs=RUNS),
        "sales_overview": "SELECT * FROM ("
        + expand(analytics.SALES_STATS_SQL, sales=SALES)
        + "), ("
        + expand(ledger.LATEST_QUALITY_SQL, runs=RUNS, sales=SALES)
        + ")",
        "sales_summary": _sales_summary_sql(),
        "seed_if_empty": expand(mutations.SEED_IF_EMPTY_SQL, sales=SALES, feed=FEED),
        "ingest_feed_batches": expand(mutations.INGEST_FEED_BATCHES_SQL, sales=SALES, feed=FEED),
        "append_new": expand(mutations.APPEND_NEW_SQL, sales=SALES, feed=FEED),
        "upsert_fields": expand(mutations.UPSERT_FIELDS_SQL, sales=SALES, feed=FEED),
        "insert_records": expand(mutations.INSERT_RECORDS_SQL, sales=SALES, feed=FEED),
        "union_batches": expand(mutations.UNION_BATCHES_SQL, sales=SALES, feed=FEED),
        "update_records": expand(mutations.UPDATE_RECORDS_SQL, sales=SALES, patches=PATCHES),
        "delete_records": expand(mutations.DELETE_RECORDS_SQL, sales=SALES, requests=REQUESTS),
        "bulk_delete": expand(mutations.BULK_DELETE_SQL, sales=SALES, requests=REQUESTS),
        "normalize_nulls": expand(mutations.NORMALIZE_NULLS_SQL, patches=PATCHES),
        "parse_json_payloads": expand(
            payloads.JSON_ARRAY_RECORDS_SQL, payloads="(SELECT * FROM upload_payloads WHERE format = 'json')"
        ),
        "transform_profile": expand(quality.QUALITY_PROFILE_SQL, feed=FEED),
        "conform_schema": expand(uploads.CONFORM_SCHEMA_SQL, payloads=JSON_UPLOADS),
        "load_json_uploads": expand(uploads.LOAD_JSON_UPLOADS_SQL, payloads=JSON_UPLOADS, sales=SALES),
        "query_orders_report": _query_orders_report_sql(),
        "export_csv": f"SELECT * FROM {SALES}",
        "write_excel": f"SELECT * FROM {SALES}",
        "write_csv": expand(mutations.WRITE_CSV_SQL, sales=SALES, feed=FEED),
        "write_json": expand(mutations.WRITE_JSON_SQL, sales=SALES, feed=FEED),
    }

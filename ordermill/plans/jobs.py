"""One job per query, each a function of (spark, folder).

``folder`` holds the input tables as one Parquet file each
(``order_feed``, ``order_store``, ``order_patches``, ``delete_requests``,
``upload_payloads``, ``etl_runs``, ``product_catalogue``). Jobs that publish
tables write under a new folder inside the shared folder named by
``spark.checkpoint.dir`` and return what they published, read back.
Keyword parameters have the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import (
    analytics, cleaning, gating, history, ledger, listing, maintenance, matching, mutations, preview, quality, recovery, rolling, uploads, validation,
)
from ordermill.operators.ordering import attach_row, counted
from ordermill.operators.validation import strict_checks
from ordermill.plans import configurable, etl
from ordermill.plans.changes import ChangedTable
from ordermill.plans.store import Ledger, VersionedTable, as_sales, new_run_id, run_row, utc_now
from ordermill.schema import RAW_FIELDS
from ordermill.session import job_folder
from ordermill.sinks import excel as excel_sinks
from ordermill.sinks import files as file_sinks
from ordermill.sources import excel as excel_sources
from ordermill.sources import generate as generator
from ordermill.sources import payloads as payload_sources
from ordermill.sources.tables import load, read_table, table_path

FEED_COLUMNS = ["batch_id", "line_no", *RAW_FIELDS]
FEED_WITH_ARRIVAL = ["batch_id", "line_no", "received_at", *RAW_FIELDS]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "order_feed")


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "order_store"))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "etl_runs")


def _workspace(spark: SparkSession, name: str, folder: str, base_table: bool = True):
    root = job_folder(spark, name)
    base = table_path(folder, "order_store") if base_table else None
    return root, VersionedTable(spark, f"{root}/orders", base=base), Ledger(spark, f"{root}/etl_runs")


def _stamp() -> F.Column:
    return F.lit(utc_now()).cast("timestamp_ntz")


def _save_report(df: DataFrame, path: str) -> None:
    """Write a side report (counts, rejects, metadata) next to a job's results."""
    df.write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------- feed cleaning


def cleaned_feed(spark: SparkSession, folder: str, run_time: bool = True) -> DataFrame:
    """The order rows a full refresh builds from the feed.

    updated_at is the run time, or with ``run_time=False`` the arrival time of the line's file.
    """
    stamp = _stamp() if run_time else F.col("received_at")
    return cleaning.clean_feed(etl.as_text_feed(_feed(spark, folder)), stamp)


def cleaned_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Which products earn the most once the raw feed is cleaned."""
    clean = cleaning.clean_feed(
        etl.as_text_feed(_feed(spark, folder)), columns=["product", "quantity", "price", "total_price"]
    )
    return analytics.product_analytics(clean)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report of a full cleaning run over the feed."""
    return quality.quality_report(etl.as_text_feed(_feed(spark, folder)))


def quarantine_invalid_rows(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Every feed line cleaning drops, tagged duplicate or invalid, written to its own table."""
    rows = cleaning.quarantine(_feed(spark, folder).select(*FEED_COLUMNS))
    if not write:
        return rows
    path = f"{job_folder(spark, 'quarantine')}/rejected_lines"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def batch_quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report per delivered file; appends one ledger row per file."""
    feed = _feed(spark, folder)
    reports = etl.batch_quality_reports(feed)
    root = job_folder(spark, "batch_quality_reports")
    path = f"{root}/reports"
    reports.write.parquet(path)
    out = spark.read.parquet(path)
    Ledger(spark, f"{root}/etl_runs").append(etl.ledger_rows_for_files(out, feed, utc_now()))
    return out


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First feed line per parsed order id in file order, columns unchanged."""
    return cleaning.dedup_keep(_feed(spark, folder).select(*FEED_COLUMNS), keep="first")


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Last feed line per parsed order id in file order, columns unchanged."""
    return cleaning.dedup_keep(_feed(spark, folder).select(*FEED_COLUMNS), keep="last")


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines passing the four validity rules, repeats kept."""
    return cleaning.filter_valid(_feed(spark, folder).select(*FEED_COLUMNS))


def transform_profiled(spark: SparkSession, folder: str, on_invalid: str = "drop") -> DataFrame:
    """Alternative cleaning without dedup or stripping."""
    return cleaning.transform_profiled(_feed(spark, folder), on_invalid)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Order-time text of every feed line as timestamp, date and ISO text."""
    return cleaning.parse_timestamps(_feed(spark, folder))


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: missing required columns and whether all ids are whole numbers."""
    return quality.check_schema(_feed(spark, folder))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per required column of the raw feed."""
    return quality.profile_missing(_feed(spark, folder))


def count_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines beyond the first per parsed id, and keys with repeats."""
    return quality.count_duplicates(_feed(spark, folder))


def profile_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines failing each validity rule, per rule and cumulatively."""
    return quality.profile_violations(_feed(spark, folder))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Richer quality profile of the raw feed."""
    return quality.quality_profile(_feed(spark, folder))


def validate_records(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Strict validation of every feed line; accepted and rejected lines go to separate outputs."""
    checked = validation.validate_records(_feed(spark, folder))
    if not write:
        return checked
    root = job_folder(spark, "validate_records")
    outcome = F.when(F.col("error").isNull(), "accepted").otherwise("rejected")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/lines").drop("outcome")


def validate_all_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing field of every feed line under the entry-form rules."""
    return validation.validate_all_errors(_feed(spark, folder))


# ---------------------------------------------------------------- table reports


def sales_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the order table."""
    return analytics.sales_stats(_store(spark, folder))


def approx_sales_stats(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Headline figures with the distinct product count estimated (HyperLogLog++)."""
    return analytics.sales_stats(_store(spark, folder), exact_distinct=False, rsd=rsd)


def product_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product report of the order table."""
    return analytics.product_analytics(_store(spark, folder))


def daily_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, orders and units of the order table."""
    return analytics.daily_timeseries(_store(spark, folder))


def table_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and exact revenue of the order table."""
    return analytics.table_metrics(_store(spark, folder))


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline product figures re-aggregated from the per-product report."""
    return analytics.product_kpis(analytics.product_analytics(_store(spark, folder), ordered=False))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of revenue in percent."""
    return analytics.revenue_share(analytics.product_analytics(_store(spark, folder), ordered=False))


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked 1..n by revenue."""
    return analytics.product_rank(analytics.product_analytics(_store(spark, folder), ordered=False))


def percent_of_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Top five products as a percentage of the leader's revenue."""
    return analytics.percent_of_leader(_store(spark, folder))


def top_products(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Top N products by revenue (default 5, at most 10)."""
    return analytics.top_products(_store(spark, folder), top)


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The six orders with the highest ids."""
    return listing.recent_orders(_store(spark, folder))


def read_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order table as it is."""
    return _store(spark, folder)


def filter_product(spark: SparkSession, folder: str, q: str = "mug") -> DataFrame:
    """Orders whose product contains ``q`` ignoring case (default ``mug``)."""
    return listing.filter_product(_store(spark, folder), q)


def filter_date_range(spark: SparkSession, folder: str, start="2023-03-01", end="2023-06-30") -> DataFrame:
    """Orders within inclusive time bounds (default March to June 2023; the end date means 00:00)."""
    return listing.filter_date_range(_store(spark, folder), start, end)


def search_orders(spark: SparkSession, folder: str, q: str = "12") -> DataFrame:
    """Quick search in id digits or product (default ``12``)."""
    return listing.search_orders(_store(spark, folder), q)


def lookup_order(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """The row of one key; with no key given, the smallest stored key."""
    store = _store(spark, folder)
    if order_id is None:
        order_id = store.agg(F.min("order_id")).first()[0]
        if order_id is None:
            return store.limit(0)
    return listing.lookup_order(store, order_id)


def sort_orders(spark: SparkSession, folder: str, sort_by: str = "price", sort_order: str = "desc") -> DataFrame:
    """Every order with its position in one chosen order (default price, descending)."""
    return listing.sort_orders(_store(spark, folder), sort_by, sort_order)


def sort_orders_ci(spark: SparkSession, folder: str, sort_by: str = "product", sort_order: str = "asc") -> DataFrame:
    """Every order sorted by one column, text compared without case (default product ascending)."""
    return listing.sort_orders(_store(spark, folder), sort_by, sort_order, fold_case=True)


def paginate(spark: SparkSession, folder: str, page: int = 2, per_page: int = 50) -> DataFrame:
    """One page of the table in key order (default page 2 of 50 rows); page metadata is written beside it."""
    store = _store(spark, folder)
    _save_report(listing.page_metadata(store, page, per_page), f"{job_folder(spark, 'paginate')}/metadata")
    return listing.paginate(store, page, per_page)


# Listing parameters used when none are given: product text, time bounds, sort and page.
QUERY_DEFAULTS = {
    "q": "a",
    "start": "2023-06-01",
    "end": "2024-06-01",
    "sort_by": "total_price",
    "sort_order": "desc",
    "page": 1,
    "per_page": 100,
}


def query_orders(spark: SparkSession, folder: str, **params) -> DataFrame:
    """The order listing: rows of the requested page (see QUERY_DEFAULTS).

    Headline stats over all filtered rows, the page metadata and the latest
    run quality are written beside it as one row.
    """
    rows, _, _ = listing.query_orders(_store(spark, folder), **{**QUERY_DEFAULTS, **params})
    _save_report(query_orders_report(spark, folder, **params), f"{job_folder(spark, 'query_orders')}/report")
    return rows


def query_orders_report(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Stats over all filtered rows, page metadata and the latest run quality, in one row."""
    store = _store(spark, folder)
    _, meta, filtered = listing.query_orders(store, **{**QUERY_DEFAULTS, **params})
    stats = analytics.sales_stats(filtered)
    return ledger.with_latest_quality(attach_row(stats, meta), _runs(spark, folder), store)


# ---------------------------------------------------------------- ledger


def latest_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the latest completed run, or of the table itself."""
    return ledger.latest_quality(_runs(spark, folder), _store(spark, folder))


def run_history(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Most recent runs, newest first (default 20, at most 50)."""
    return ledger.run_history(_runs(spark, folder), limit)


def run_status(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One run by id; with no id given, the most recently started run."""
    runs = _runs(spark, folder)
    if run_id is None:
        latest = ledger.run_history(runs, 1).first()
        if latest is None:
            return runs.limit(0)
        run_id = latest["id"]
    return ledger.run_status(runs, run_id)


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every run graded Excellent, Good or Needs Attention."""
    return ledger.grade_quality(_runs(spark, folder))


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with the latest run quality."""
    store = _store(spark, folder)
    return ledger.with_latest_quality(analytics.sales_stats(store), _runs(spark, folder), store)


def sales_summary(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Top products, headline figures and latest run quality in one row."""
    store = _store(spark, folder)
    best = analytics.top_products(store, top)
    packed = best.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "product", "revenue", "units"))),
            lambda s: F.struct(
                s["product"].alias("product"), s["revenue"].alias("revenue"), s["units"].alias("units")
            ),
        ).alias("top_products")
    )
    stats = analytics.sales_stats(store)
    return ledger.with_latest_quality(attach_row(packed, stats), _runs(spark, folder), store)


# ---------------------------------------------------------------- mutations


def _publish(table: VersionedTable, df: DataFrame) -> DataFrame:
    path = table.publish(as_sales(df))
    return table.spark.read.parquet(path)


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the order table from the feed; returns the published table."""
    _, table, runs = _workspace(spark, "run_etl", folder, base_table=False)
    etl.run_etl(spark, _feed(spark, folder), table, runs)
    return table.read()


def preview_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What a full refresh from the feed would insert, change and delete."""
    return preview.preview_refresh(_store(spark, folder), as_sales(cleaned_feed(spark, folder)))


def match_orders_to_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored order with its catalogue product, category and price check."""
    return matching.match_orders_to_catalogue(_store(spark, folder), load(spark, folder, "product_catalogue"))


def monthly_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category, with its change from the month before."""
    return analytics.monthly_category_trends(_store(spark, folder))


def seed_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the order table from the feed only when it is empty; returns the resulting table."""
    _, table, runs = _workspace(spark, "seed_if_empty", folder)
    etl.seed_if_empty(spark, _feed(spark, folder), table, runs)
    return table.read()


def ingest_feed_batches(spark: SparkSession, folder: str, files_per_step: int | None = None) -> DataFrame:
    """Apply every feed file in order as whole-row upserts; returns the final table."""
    _, table, runs = _workspace(spark, "ingest_feed_batches", folder)
    return etl.ingest_feed_batches(spark, _feed(spark, folder), table, runs, files_per_step)


def append_new(spark: SparkSession, folder: str) -> DataFrame:
    """Append cleaned feed orders whose key is new; returns the published table."""
    root, stored, _ = _workspace(spark, "append_new", folder)
    table = ChangedTable(stored, f"{root}/changes")
    obs = Observation("append_new")
    table.put(mutations.new_orders(table.read(), cleaned_feed(spark, folder, run_time=False), observation=obs)[0])
    _save_report(spark.createDataFrame([obs.get]), f"{root}/report")
    return table.read()


def upsert_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid feed lines (last per key) into the table; returns the published table."""
    root, table, _ = _workspace(spark, "upsert_fields", folder)
    feed = etl.as_text_feed(_feed(spark, folder))
    batch = counted(cleaning.parse_lines(feed), "parsed_lines").where(cleaning.is_valid()).select(
        "batch_id", "line_no", *cleaning.normalised_columns(F.col("received_at"))
    )
    obs = Observation("upsert_fields")
    out, _ = mutations.upsert_fields(table.read(), batch, ["batch_id", "line_no"], observation=obs)
    published = _publish(table, out.drop("batch_id", "line_no"))
    _save_report(spark.createDataFrame([obs.get]), f"{root}/report")
    return published


def insert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Insert strictly validated feed records as new orders; returns the published table."""
    root, table, _ = _workspace(spark, "insert_records", folder)
    raw = _feed(spark, folder).select(*FEED_WITH_ARRIVAL)
    # The table, the outcomes and the rejects all come from the same checked
    # lines. Stored, they are small, and each output reads only the columns it needs.
    _save_report(strict_checks(raw), f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    _save_report(mutations.first_inserts(table.read(), checked), f"{root}/inserted")
    out, outcomes, rejected = mutations.insert_records(
        table.read(), raw, checked=checked, fresh=spark.read.parquet(f"{root}/inserted")
    )
    published = _publish(table, out)
    _save_report(outcomes, f"{root}/outcomes")
    _save_report(rejected, f"{root}/rejected")
    return published


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders then validated feed records, stacked by column name."""
    return mutations.union_batches(_store(spark, folder), _feed(spark, folder).select(*FEED_COLUMNS))


def update_records(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the patch table; publishes the patched table and returns the patched rows."""
    root, table, _ = _workspace(spark, "update_records", folder)
    patched, whole, rejected, unknown = mutations.update_records(
        table.read(), load(spark, folder, "order_patches")
    )
    path = table.publish(whole)
    rejected.write.parquet(f"{root}/rejected_patches")
    unknown.write.parquet(f"{root}/unknown_keys")
    keys = spark.read.parquet(path)
    return keys.join(patched.select("order_id"), "order_id", "left_semi")


def delete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delete requested keys; publishes the table and returns the per-key outcome."""
    root, table, _ = _workspace(spark, "delete_records", folder)
    remaining, outcome, rejected = mutations.delete_records(table.read(), load(spark, folder, "delete_requests"))
    outcome.write.parquet(f"{root}/outcomes")
    rejected.write.parquet(f"{root}/rejected_requests")
    table.publish(remaining)
    return spark.read.parquet(f"{root}/outcomes")


def bulk_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply delete requests in order; publishes the table and returns rows removed per request."""
    root, table, _ = _workspace(spark, "bulk_delete", folder)
    remaining, report = mutations.bulk_delete(table.read(), load(spark, folder, "delete_requests"))
    report.write.parquet(f"{root}/requests")
    table.publish(remaining)
    return spark.read.parquet(f"{root}/requests")


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Patch prices with NaN turned into null."""
    patches = load(spark, folder, "order_patches").select("patch_id", "order_id", "price")
    return mutations.normalize_nulls(patches, ["price"])



# ---------------------------------------------------------------- uploads


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "upload_payloads")


def parse_csv_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows (as text) of every CSV upload; uploads with over-long lines yield none and are reported."""
    rows, rejected = payload_sources.parse_csv_payloads(_payloads(spark, folder))
    _save_report(rejected, f"{job_folder(spark, 'parse_csv_payloads')}/rejected")
    return rows


def parse_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows of every JSON-array upload; other formats and unparseable uploads are reported."""
    rows, rejected = payload_sources.parse_json_payloads(_payloads(spark, folder))
    _save_report(rejected, f"{job_folder(spark, 'parse_json_payloads')}/rejected")
    return rows


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """JSON upload records projected onto the table columns with defaults for absent fields."""
    return uploads.conform_schema(_payloads(spark, folder))


def synthesize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """An order date for every CSV upload record, invented from the id when the upload has no dates."""
    return uploads.synthesize_dates(_payloads(spark, folder))


def import_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV uploads into the order table; returns the per-upload report."""
    root, table, _ = _workspace(spark, "import_csv", folder)
    new_table, report = uploads.import_csv(table.read(), _payloads(spark, folder))
    report.write.parquet(f"{root}/report")
    stored = spark.read.parquet(f"{root}/report")
    if stored.where(F.col("status") == "imported").isEmpty():
        return stored
    table.publish(new_table)
    return stored


def hold_low_quality_uploads(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Load the CSV uploads of good quality and set the others aside with their issues; returns a report per upload."""
    root, table, _ = _workspace(spark, "hold_low_quality_uploads", folder)
    new_table, report, held = gating.load_good_uploads(table.read(), _payloads(spark, folder), threshold)
    report.write.parquet(f"{root}/report")
    held.write.parquet(f"{root}/held_uploads")
    table.publish(new_table)
    return spark.read.parquet(f"{root}/report")


def load_json_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON uploads through profiled cleaning and a field upsert; returns the new table."""
    root, table, runs = _workspace(spark, "load_json_uploads", folder)
    started = utc_now()
    new_table, counts, records = uploads.load_json_uploads(table.read(), _payloads(spark, folder))
    path = table.publish(new_table)
    profile = uploads.json_profile(records)
    profile.write.parquet(f"{root}/quality_profile")
    p = spark.read.parquet(f"{root}/quality_profile").first()
    runs.append(
        run_row(
            spark,
            new_run_id(started),
            "completed",
            "upload",
            started,
            utc_now(),
            extracted=p["total_rows"],
            transformed=p["valid_rows"],
            loaded=p["valid_rows"],
            valid=p["valid_rows"],
            invalid=p["invalid_rows"],
            score=p["quality_score"],
            issues=list(p["issues"]),
        )
    )
    counts.write.parquet(f"{root}/counts")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- files


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order table as a CSV folder in key order; returns the folder read back."""
    path = f"{job_folder(spark, 'export_csv')}/orders_csv"
    file_sinks.export_csv(_store(spark, folder), path)
    return file_sinks.read_csv_folder(spark, path)


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-write the order table, then append the cleaned feed (last row per key wins); read back."""
    root = f"{job_folder(spark, 'write_csv')}/orders_csv"
    file_sinks.write_csv(spark, _store(spark, folder), root, "replace")
    path, _stored = file_sinks.write_csv(spark, cleaned_feed(spark, folder, run_time=False), root, "append")
    return file_sinks.read_csv_folder(spark, path)


def write_json(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-write the order table as JSON Lines, then append the cleaned feed; read back."""
    root = f"{job_folder(spark, 'write_json')}/orders_json"
    file_sinks.write_json(_store(spark, folder), root, "replace")
    file_sinks.write_json(cleaned_feed(spark, folder, run_time=False), root, "append")
    return file_sinks.read_json_folder(spark, root)


def write_excel(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Write the order table as workbooks (typed cells) and read them back as the table.

    Without ``partitions`` the write uses one workbook per ``ROWS_PER_WORKBOOK``
    rows, so the number of writing tasks grows with the table.
    """
    path = f"{job_folder(spark, 'write_excel')}/orders_xlsx"
    store = _store(spark, folder)
    if partitions is None:
        partitions = max(1, -(-store.count() // excel_sinks.ROWS_PER_WORKBOOK))
    excel_sinks.write_workbooks(store, path, "order_id", partitions).collect()
    return excel_sources.read_order_workbooks(spark, path)


def generate_sales(spark: SparkSession, folder: str, n: int = 50, seed: int = 7) -> DataFrame:
    """Append ``n`` seeded synthetic orders to the order table; returns the generated rows."""
    root, stored, _ = _workspace(spark, "generate_sales", folder)
    table = ChangedTable(stored, f"{root}/changes")
    rows = generator.generate_sales(spark, table.read(), load(spark, folder, "product_catalogue"), n, seed)
    return spark.read.parquet(table.put(rows)).drop("deleted")


# ---------------------------------------------------------------- maintenance and configurable runs


def _changes(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    """The stored orders and everything that changes them: feed, uploads, patches, delete requests."""
    requests = [load(spark, folder, name) for name in ("order_patches", "delete_requests")]
    return _store(spark, folder), _feed(spark, folder), _payloads(spark, folder), *requests


def order_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every version each order went through, and which file, upload, patch or delete request made it."""
    return history.order_versions(*_changes(spark, folder))


def withdraw_feed_file(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Publish the order table without one feed file (default: the one of lowest quality); returns the orders this changes."""
    root, table, _ = _workspace(spark, "withdraw_feed_file", folder)
    if batch_id is None:
        share = F.col("valid_rows") / F.col("total_rows")
        worst = etl.batch_quality_reports(_feed(spark, folder)).orderBy(share, "batch_id").first()
        batch_id = worst["batch_id"] if worst else -1
    new, changed = history.without_feed_file(*_changes(spark, folder), batch_id)
    changed.write.parquet(f"{root}/changed_orders")
    table.publish(new)
    return spark.read.parquet(f"{root}/changed_orders")


def rescue_lost_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a full refresh loses to an invalid first line, with the later line that restores each."""
    return recovery.rescue_lost_orders(_feed(spark, folder).select(*FEED_COLUMNS))


def backfill_lost_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order table with lost order times and categories filled in; returns where each came from."""
    root, table, _ = _workspace(spark, "backfill_lost_fields", folder)
    filled = recovery.backfill_lost_fields(table.read(), _feed(spark, folder), _payloads(spark, folder))
    filled.write.parquet(f"{root}/filled")
    stored = spark.read.parquet(f"{root}/filled")
    table.publish(as_sales(stored))
    return stored.select("order_id", "category", "category_source", "created_at", "created_at_source")


def rolling_sales_stats(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Headline figures for the ``days`` days up to each date, from daily summaries that are kept."""
    path = f"{job_folder(spark, 'rolling_sales_stats')}/daily_summaries"
    rolling.daily_summaries(_store(spark, folder)).write.parquet(path)
    return rolling.rolling_stats(spark.read.parquet(path), days)


def maintain_order_table(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Fold feed files, CSV uploads, patches and deletes into one order table in time order.

    Publishes a version tagged with the as-of date (all changes when None) and returns it.
    """
    _, table, _ = _workspace(spark, "maintain_order_table", folder)
    import datetime as dt

    day = dt.date.fromisoformat(as_of) if as_of else None
    new = maintenance.maintain(*_changes(spark, folder), day)
    path = table.publish(new, tag=f"d{day.isoformat() if day else 'all'}")
    return spark.read.parquet(path)


def run_configurable_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Three configured runs (feed with full cleaning and replace; JSON uploads profiled with
    upsert; CSV uploads profiled keeping invalid rows with append), one result row each."""
    root, table, _ = _workspace(spark, "run_configurable_etl", folder)
    configs = [
        configurable.PipelineConfig("feed_replace", "feed_table", table_path(folder, "order_feed"), "clean", "drop", "replace"),
        configurable.PipelineConfig("json_upsert", "json_uploads", table_path(folder, "upload_payloads"), "profiled", "drop", "upsert"),
        configurable.PipelineConfig("csv_append", "csv_uploads", table_path(folder, "upload_payloads"), "profiled", "keep", "append"),
    ]
    results = [configurable.run_pipeline(spark, c, table) for c in configs]
    frame = configurable.results_frame(spark, results)
    frame.write.parquet(f"{root}/results")
    return spark.read.parquet(f"{root}/results")


def transform_profile(spark: SparkSession, folder: str, on_invalid: str = "drop") -> DataFrame:
    """The quality profile reported with transform_profiled (score 1.0 when unchecked)."""
    return quality.quality_profile(_feed(spark, folder), checked=on_invalid != "unchecked")


def feed_file_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, how late its orders arrive."""
    return quality.feed_file_latency(_feed(spark, folder))

"""Keyed changes to the order table, each expressed as joins over whole tables.

Every operator takes the current table and a batch of changes and returns the
new table (plus counts or per-key outcomes); publishing it is the caller's
job. Batches are first reduced to one row per key with partial aggregates
(``max_by``/``min`` over the batch order), so a key that receives very many
changes is combined map-side instead of landing whole in one task, and the
joins that follow see unique keys on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions import now_utc, parse_timestamp, round_exact, strip
from ordermill.operators.ordering import with_position
from ordermill.operators.validation import patch_error, strict_checks
from ordermill.plans.store import as_sales
from ordermill.schema import SALES_COLUMNS


def _stamp(updated_at: Column | None) -> Column:
    return (updated_at if updated_at is not None else now_utc()).cast("timestamp_ntz")


def last_per_key(rows: DataFrame, order: Sequence[str], key: str = "order_id", first: bool = False) -> DataFrame:
    """One row per key: the last (or first) by ``order``, other columns kept."""
    others = [c for c in rows.columns if c != key]
    pick = F.min_by if first else F.max_by
    best = rows.groupBy(key).agg(pick(F.struct(*others), F.struct(*order)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def new_orders(
    table: DataFrame, batch: DataFrame, updated_at: Column | None = None, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Batch rows whose key is absent from the table; existing keys are silently skipped.

    ``batch`` holds one row per key; its ``updated_at`` is kept when present,
    else ``updated_at`` is stamped. Returns (new rows, counts with
    rows_loaded and keys_skipped). With ``observation`` the same counts are
    also collected while the new rows are written.
    """
    stored = table.select("order_id", F.lit(True).alias("_stored"))
    tagged = batch.join(stored, "order_id", "left")
    counts = [
        F.count_if(F.col("_stored").isNull()).alias("rows_loaded"),
        F.count_if(F.col("_stored")).alias("keys_skipped"),
    ]
    report = tagged.agg(*counts)
    if observation is not None:
        tagged = tagged.observe(observation, *counts)
    new = tagged.where(F.col("_stored").isNull()).drop("_stored")
    if "updated_at" not in batch.columns or updated_at is not None:
        new = new.withColumn("updated_at", _stamp(updated_at))
    return as_sales(new), report


def append_new(
    table: DataFrame, batch: DataFrame, updated_at: Column | None = None, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """The table with the ``new_orders`` of a batch, and their counts."""
    new, report = new_orders(table, batch, updated_at, observation)
    return as_sales(table).unionByName(new), report


def upsert_fields(
    table: DataFrame,
    batch: DataFrame,
    order: Sequence[str],
    updated_at: Column | None = None,
    observation: Observation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of order rows: the last row per key (by ``order``) wins.

    Matched keys take product, quantity, price and total from the batch and
    keep category and created_at; new keys are inserted whole; other stored
    rows are unchanged. Touched rows take the batch row's ``updated_at`` when
    the batch has one, else ``updated_at``. Returns (new table, counts:
    keys_loaded, keys_updated, total_rows). With ``observation`` the same
    counts are also collected while the new table is written, so a caller
    that writes the table need not compute them a second time.
    """
    latest = last_per_key(batch, order)
    t = table.alias("t")
    b = latest.alias("b")
    joined = t.join(b, F.col("t.order_id") == F.col("b.order_id"), "full_outer")
    in_t, in_b = F.col("t.order_id").isNotNull(), F.col("b.order_id").isNotNull()
    stamp = F.col("b.updated_at") if "updated_at" in batch.columns and updated_at is None else _stamp(updated_at)

    def pick(c: str, from_batch: bool) -> Column:
        if from_batch:
            return F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
        return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))

    out = joined.select(
        F.coalesce(F.col("t.order_id"), F.col("b.order_id")).alias("order_id"),
        pick("product", True).alias("product"),
        pick("category", False).alias("category"),
        pick("quantity", True).alias("quantity"),
        pick("price", True).alias("price"),
        pick("total_price", True).alias("total_price"),
        pick("created_at", False).alias("created_at"),
        F.when(in_b, stamp).otherwise(F.col("t.updated_at")).alias("updated_at"),
        (in_b & ~in_t).alias("_loaded"),
        (in_b & in_t).alias("_updated"),
    )
    counts = [
        F.count_if("_loaded").alias("keys_loaded"),
        F.count_if("_updated").alias("keys_updated"),
        F.count(F.lit(1)).alias("total_rows"),
    ]
    report = out.agg(*counts)
    if observation is not None:
        out = out.observe(observation, *counts)
    return as_sales(out), report


def upsert_rows(table: DataFrame, batch: DataFrame, order: Sequence[str], updated_at: Column | None = None) -> DataFrame:
    """Whole-row insert-or-replace: the last batch row per key replaces the stored row."""
    latest = last_per_key(batch, order).withColumn("updated_at", _stamp(updated_at))
    kept = table.join(latest.select("order_id"), "order_id", "left_anti")
    return as_sales(kept).unionByName(as_sales(latest))


def accepted_lines(raw: DataFrame, order: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """Lines passing the strict preset, with validated values (one row per distinct line)."""
    checked = strict_checks(raw.dropDuplicates(list(order)))
    return checked.where(F.col("error").isNull())


def first_inserts(table: DataFrame, checked: DataFrame, order: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """The first accepted line of each key that the table lacks; ``checked`` comes from ``strict_checks``.

    Copies of a line are equal, so any of them may win.
    """
    fields = ["v_product", "v_quantity", "v_price", "category", "created_at", "received_at"]
    accepted = checked.where(F.col("error").isNull()).select("v_order_id", *order, *[c for c in fields if c in checked.columns])
    stored = table.select(F.col("order_id").alias("v_order_id"))
    return last_per_key(accepted, order, "v_order_id", first=True).join(stored, "v_order_id", "left_anti")


def insert_records(
    table: DataFrame,
    raw: DataFrame,
    order: Sequence[str] = ("batch_id", "line_no"),
    updated_at: Column | None = None,
    checked: DataFrame | None = None,
    fresh: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert strictly validated records as new orders; existing keys are conflicts.

    Per key only the first accepted line (by ``order``) is inserted; later
    ones are conflicts. New rows are stamped with the line's ``received_at``
    when the input has it, else with ``updated_at``. ``checked`` and
    ``fresh`` may pass in ``strict_checks(raw)`` and ``first_inserts`` of it,
    stored by a caller that writes all three results. Returns (new table,
    per-line outcomes, rejected lines with error). Outcomes: ``inserted`` or
    ``conflict``.
    """
    checked = checked if checked is not None else strict_checks(raw)
    fresh = fresh if fresh is not None else first_inserts(table, checked, order)
    rejected = checked.where(F.col("error").isNotNull()).select(*order, *[c for c in raw.columns if c not in order], "error")
    rejected = rejected.dropDuplicates(list(order))
    price = F.col("v_price")
    new_rows = fresh.select(
        F.col("v_order_id").alias("order_id"),
        F.col("v_product").alias("product"),
        F.col("category"),
        F.col("v_quantity").alias("quantity"),
        price.try_cast("decimal(18,2)").alias("price"),
        round_exact(F.col("v_quantity") * price, 2).try_cast("decimal(28,2)").alias("total_price"),
        parse_timestamp(F.col("created_at")).alias("created_at"),
        (
            F.col("received_at").cast("timestamp_ntz")
            if "received_at" in raw.columns and updated_at is None
            else _stamp(updated_at)
        ).alias("updated_at"),
    )
    # Joined on whole line positions, so that a key with many lines is spread out.
    inserted_lines = fresh.select(*order, F.lit("inserted").alias("_outcome"))
    accepted = checked.where(F.col("error").isNull()).select(*order, "v_order_id").dropDuplicates(list(order))
    outcomes = (
        accepted.join(inserted_lines, list(order), "left")
        .select(
            *order,
            F.col("v_order_id").alias("order_id"),
            F.coalesce("_outcome", F.lit("conflict")).alias("outcome"),
        )
    )
    return as_sales(table).unionByName(as_sales(new_rows)), outcomes, rejected


def union_batches(table: DataFrame, raw: DataFrame, order: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """Stored rows (batch 0, seq by order_id) then accepted new records (batch 1, seq by ``order``).

    Columns absent on one side are null; every row of both sides is kept.
    """
    existing = with_position(as_sales(table), [F.col("order_id")], "seq").withColumn(
        "batch", F.lit(0)
    )
    new = with_position(accepted_lines(raw, order), [F.col(c) for c in order], "seq").select(
        F.lit(1).alias("batch"),
        "seq",
        F.col("v_order_id").alias("order_id"),
        F.col("v_product").alias("product"),
        F.col("v_quantity").alias("quantity"),
        F.col("v_price").try_cast("decimal(18,2)").alias("price"),
    )
    stacked = existing.unionByName(new, allowMissingColumns=True)
    return stacked.select(F.col("batch").cast("int"), F.col("seq").cast("bigint"), *SALES_COLUMNS)


def fold_patches(patches: DataFrame, order: str = "patch_id") -> DataFrame:
    """Per order id, each field from the last accepted patch that supplies it.

    Patches that break a rule are left out whole. ``patched`` counts accepted
    patches for the key (an accepted patch may supply no field at all).
    """
    accepted = validate_ok(patches)

    def last_value(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))

    return accepted.groupBy("order_id").agg(
        last_value("product").alias("product"),
        last_value("quantity").alias("quantity"),
        last_value("price").alias("price"),
        F.count(F.lit(1)).alias("patched"),
        F.max("requested_at").alias("requested_at"),
    )


def validate_ok(patches: DataFrame) -> DataFrame:
    return patches.where(patch_error().isNull())


def update_records(
    table: DataFrame, patches: DataFrame, updated_at: Column | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Apply field patches in patch order.

    Returns (patched rows, new whole table, rejected patches with their
    first failing field, accepted patches whose key is unknown). A patched
    row's ``updated_at`` is the time of its last accepted request. Prices are
    rounded to cents by exact value (ties to even); totals are quantity times
    price rounded the same way; category and created_at never change.
    """
    folded = fold_patches(patches)
    t, p = table.alias("t"), folded.alias("p")
    matched = t.join(p, "order_id", "inner")
    new_price = round_exact(F.col("p.price"), 2).try_cast("decimal(18,2)")
    price = F.when(F.col("p.price").isNotNull(), new_price).otherwise(F.col("t.price").cast("decimal(18,2)"))
    qty = F.coalesce(F.col("p.quantity"), F.col("t.quantity"))
    patched = matched.select(
        "order_id",
        F.coalesce(strip(F.col("p.product")), F.col("t.product")).alias("product"),
        F.col("t.category").alias("category"),
        qty.cast("bigint").alias("quantity"),
        price.alias("price"),
        (qty.cast("decimal(19,0)") * price).try_cast("decimal(28,2)").alias("total_price"),
        F.col("t.created_at").alias("created_at"),
        (F.col("p.requested_at") if updated_at is None else _stamp(updated_at))
        .cast("timestamp_ntz")
        .alias("updated_at"),
    )
    untouched = table.join(folded.select("order_id"), "order_id", "left_anti")
    whole = as_sales(untouched).unionByName(as_sales(patched))
    rejected = validate_patches_rejected(patches)
    unknown = validate_ok(patches).join(table.select("order_id"), "order_id", "left_anti")
    return as_sales(patched), whole, rejected, unknown


def validate_patches_rejected(patches: DataFrame) -> DataFrame:
    return patches.withColumn("rejected_field", patch_error()).where(F.col("rejected_field").isNotNull())


def requested_keys(requests: DataFrame) -> DataFrame:
    """(request_id, order_id) for every non-null key of a non-empty request, repeats merged."""
    return (
        requests.where(F.size("order_ids") > 0)
        .select("request_id", F.explode("order_ids").alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .dropDuplicates(["request_id", "order_id"])
    )


def delete_records(table: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete every key named by a non-empty request.

    Returns (new table, per-key outcome rows, rejected empty requests).
    Each distinct key is reported once with the smallest request naming it
    and outcome ``deleted`` or ``not_found``.
    """
    keys = requested_keys(requests).groupBy("order_id").agg(F.min("request_id").alias("request_id"))
    present = table.select("order_id", F.lit(True).alias("_present"))
    outcome = keys.join(present, "order_id", "left").select(
        "order_id",
        "request_id",
        F.when(F.col("_present"), "deleted").otherwise("not_found").alias("outcome"),
    )
    remaining = table.join(keys.select("order_id"), "order_id", "left_anti")
    rejected = requests.where(F.size("order_ids") == 0).select("request_id", "requested_at")
    return as_sales(remaining), outcome, rejected


def bulk_delete(table: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply delete requests in request order; report how many rows each one removed.

    A stored key is credited to the first non-empty request naming it, so a
    key deleted earlier counts 0 later; unknown keys and repeats are ignored.
    Empty requests are ``rejected`` with 0. Returns (new table, per-request rows).
    """
    keys = requested_keys(requests).groupBy("order_id").agg(F.min("request_id").alias("request_id"))
    hits = keys.join(table.select("order_id"), "order_id", "left_semi")
    per_request = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("deleted"))
    report = requests.select("request_id", F.size("order_ids").alias("_n")).join(
        per_request, "request_id", "left"
    ).select(
        "request_id",
        F.when(F.col("_n") == 0, "rejected").otherwise("done").alias("status"),
        F.when(F.col("_n") == 0, F.lit(0)).otherwise(F.coalesce(F.col("deleted"), F.lit(0))).cast("bigint").alias("deleted"),
    )
    remaining = table.join(keys.select("order_id"), "order_id", "left_anti")
    return as_sales(remaining), report


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given double columns; other values unchanged."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})


def _mutation_sqls() -> dict[str, str]:
    from ordermill import reference_sql as q
    from ordermill.operators.cleaning import CLEANED_FEED_SQL, NORMALISED_LINES_SQL, PARSED_FEED_SQL
    from ordermill.operators.validation import STRICT_CHECKED_SQL

    cols = ", ".join(SALES_COLUMNS)
    fields = "order_id, product, category, quantity, price, total_price, created_at"
    normalised = NORMALISED_LINES_SQL.replace("{parsed}", PARSED_FEED_SQL)
    per_file = f"""
SELECT batch_id, received_at, {fields} FROM ({NORMALISED_LINES_SQL.replace('{parsed}', f'''
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, p_key ORDER BY line_no) AS rn
                 FROM ({PARSED_FEED_SQL})) WHERE rn = 1''')})"""
    strip_product = q.strip("f.product")
    return {
        "append_new": f"""
SELECT {cols} FROM {{sales}}
UNION ALL
SELECT {fields}, received_at AS updated_at FROM ({CLEANED_FEED_SQL})
WHERE order_id NOT IN (SELECT order_id FROM {{sales}})""",
        "upsert_fields": f"""
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, line_no DESC) AS rn
                          FROM ({normalised})) WHERE rn = 1)
SELECT coalesce(t.order_id, b.order_id) AS order_id,
       CASE WHEN b.order_id IS NOT NULL THEN b.product ELSE t.product END AS product,
       CASE WHEN t.order_id IS NOT NULL THEN t.category ELSE b.category END AS category,
       CASE WHEN b.order_id IS NOT NULL THEN b.quantity ELSE t.quantity END AS quantity,
       CASE WHEN b.order_id IS NOT NULL THEN b.price ELSE t.price END AS price,
       CASE WHEN b.order_id IS NOT NULL THEN b.total_price ELSE t.total_price END AS total_price,
       CASE WHEN t.order_id IS NOT NULL THEN t.created_at ELSE b.created_at END AS created_at,
       CASE WHEN b.order_id IS NOT NULL THEN b.received_at ELSE t.updated_at END AS updated_at
FROM {{sales}} t FULL OUTER JOIN b ON t.order_id = b.order_id""",
        "ingest_feed_batches": f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS rn
                          FROM ({per_file})) WHERE rn = 1)
SELECT {cols} FROM {{sales}} WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL SELECT {fields}, received_at AS updated_at FROM l""",
        "insert_records": f"""
WITH a AS (SELECT * FROM ({STRICT_CHECKED_SQL}) WHERE error IS NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY v_oid ORDER BY batch_id, line_no) AS rn FROM a)
      WHERE rn = 1 AND v_oid NOT IN (SELECT order_id FROM {{sales}}))
SELECT {cols} FROM {{sales}}
UNION ALL
SELECT CAST(v_oid AS BIGINT), v_prod, category, CAST(v_qty AS BIGINT), CAST(v_price AS DECIMAL(18,2)),
       CAST({q.r_exact('CAST(v_qty AS BIGINT) * v_price', 2)} AS DECIMAL(28,2)), {q.ts('created_at')}, received_at
FROM f""",
        "union_batches": f"""
SELECT 0 AS batch, row_number() OVER (ORDER BY order_id) AS seq, {cols} FROM {{sales}}
UNION ALL
SELECT 1, row_number() OVER (ORDER BY batch_id, line_no), CAST(v_oid AS BIGINT), v_prod, NULL,
       CAST(v_qty AS BIGINT), CAST(v_price AS DECIMAL(18,2)), NULL, NULL, NULL
FROM ({STRICT_CHECKED_SQL}) WHERE error IS NULL""",
        "update_records": f"""
WITH a AS (SELECT * FROM {{patches}}
           WHERE NOT coalesce(product IS NOT NULL AND length({q.strip('product')}) = 0, false)
             AND NOT coalesce(quantity IS NOT NULL AND quantity <= 0, false)
             AND NOT coalesce(price IS NOT NULL AND (isnan(price) OR isinf(price) OR {q.r_exact('price', 2)} <= 0), false)),
f AS (SELECT order_id, arg_max(product, patch_id) FILTER (WHERE product IS NOT NULL) AS product,
             arg_max(quantity, patch_id) FILTER (WHERE quantity IS NOT NULL) AS quantity,
             arg_max(price, patch_id) FILTER (WHERE price IS NOT NULL) AS price,
             max(requested_at) AS requested_at
      FROM a GROUP BY order_id),
j AS (SELECT t.order_id, coalesce({strip_product}, t.product) AS product, t.category,
             coalesce(f.quantity, t.quantity) AS quantity,
             coalesce({q.r_exact('f.price', 2)}, CAST(t.price AS DOUBLE)) AS p,
             t.created_at, f.requested_at
      FROM {{sales}} t JOIN f ON t.order_id = f.order_id)
SELECT order_id, product, category, quantity, CAST(p AS DECIMAL(18,2)) AS price,
       CAST({q.r_exact('quantity * p', 2)} AS DECIMAL(28,2)) AS total_price, created_at, requested_at AS updated_at
FROM j""",
        "delete_records": """
WITH k AS (SELECT DISTINCT request_id, unnest(order_ids) AS order_id FROM {requests} WHERE len(order_ids) > 0),
f AS (SELECT order_id, min(request_id) AS request_id FROM k WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, request_id,
       CASE WHEN order_id IN (SELECT order_id FROM {sales}) THEN 'deleted' ELSE 'not_found' END AS outcome
FROM f""",
        "bulk_delete": """
WITH k AS (SELECT DISTINCT request_id, unnest(order_ids) AS order_id FROM {requests} WHERE len(order_ids) > 0),
f AS (SELECT order_id, min(request_id) AS request_id FROM k WHERE order_id IS NOT NULL GROUP BY order_id),
h AS (SELECT request_id, count(*) AS deleted FROM f WHERE order_id IN (SELECT order_id FROM {sales})
      GROUP BY request_id)
SELECT r.request_id, CASE WHEN len(r.order_ids) = 0 THEN 'rejected' ELSE 'done' END AS status,
       CAST(CASE WHEN len(r.order_ids) = 0 THEN 0 ELSE coalesce(h.deleted, 0) END AS BIGINT) AS deleted
FROM {requests} r LEFT JOIN h ON r.request_id = h.request_id""",
        "normalize_nulls": "SELECT patch_id, order_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM {patches}",
        "write_csv": f"""
SELECT {cols} FROM {{sales}} WHERE order_id NOT IN (SELECT order_id FROM ({CLEANED_FEED_SQL}))
UNION ALL SELECT {fields}, received_at AS updated_at FROM ({CLEANED_FEED_SQL})""",
        "write_json": f"""
SELECT {cols} FROM {{sales}} UNION ALL SELECT {fields}, received_at AS updated_at FROM ({CLEANED_FEED_SQL})""",
        "seed_if_empty": f"""
SELECT {cols} FROM {{sales}}
UNION ALL
SELECT {fields}, NULL AS updated_at FROM ({CLEANED_FEED_SQL}) WHERE NOT EXISTS (SELECT 1 FROM {{sales}})""",
    }


_SQL = _mutation_sqls()
# Reference SQL (DuckDB): ``{sales}`` plus cleaned ``{feed}`` rows with new keys.
APPEND_NEW_SQL = _SQL["append_new"]
# Reference SQL (DuckDB): ``{sales}`` merged with the last valid ``{feed}`` line per key.
UPSERT_FIELDS_SQL = _SQL["upsert_fields"]
# Reference SQL (DuckDB): ``{sales}`` after applying each ``{feed}`` file as whole-row upserts.
INGEST_FEED_BATCHES_SQL = _SQL["ingest_feed_batches"]
# Reference SQL (DuckDB): ``{sales}`` plus strictly validated new ``{feed}`` records.
INSERT_RECORDS_SQL = _SQL["insert_records"]
# Reference SQL (DuckDB): ``{sales}`` stacked over validated ``{feed}`` records.
UNION_BATCHES_SQL = _SQL["union_batches"]
# Reference SQL (DuckDB): orders of ``{sales}`` changed by accepted ``{patches}``.
UPDATE_RECORDS_SQL = _SQL["update_records"]
# Reference SQL (DuckDB): outcome per key named in ``{requests}``.
DELETE_RECORDS_SQL = _SQL["delete_records"]
# Reference SQL (DuckDB): rows removed per request of ``{requests}``.
BULK_DELETE_SQL = _SQL["bulk_delete"]
# Reference SQL (DuckDB): patch prices of ``{patches}`` with NaN as null.
NORMALIZE_NULLS_SQL = _SQL["normalize_nulls"]
# Reference SQL (DuckDB): a CSV folder after replacing with ``{sales}`` and appending cleaned ``{feed}`` rows.
WRITE_CSV_SQL = _SQL["write_csv"]
# Reference SQL (DuckDB): a JSON Lines folder after writing ``{sales}`` and appending cleaned ``{feed}`` rows.
WRITE_JSON_SQL = _SQL["write_json"]
# Reference SQL (DuckDB): ``{sales}``, or the cleaned ``{feed}`` when the table is empty.
SEED_IF_EMPTY_SQL = _SQL["seed_if_empty"]

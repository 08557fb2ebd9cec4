"""Record validation presets.

``validate_records`` is the strict preset used for single inserts and file
imports: it reports the first failing rule per record. ``validate_all_errors``
is the entry-form preset: every failing field with its own message.
``validate_patches`` checks only the fields a patch supplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import round_exact, strip
from ordermill.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, finite_double, number_text
from ordermill.operators.ordering import counted
from ordermill.schema import REQUIRED_FIELDS

PRODUCT_MAX = 200
QUANTITY_MAX = 999_999
PRICE_MAX = 9_999_999
FORM_ID_MAX = 9_999_999
FORM_PRODUCT_MIN = 2

_BIGINT_MAX = 9223372036854775807

# Messages of the strict preset, in check order.
MSG_MISSING = "Missing required field: '{}'"
MSG_ORDER_ID = "order_id must be a positive integer"
MSG_PRODUCT = "product must be a non-empty string (max 200 chars)"
MSG_QUANTITY = "quantity must be an integer between 1 and 999,999"
MSG_PRICE = "price must be a positive number (max 9,999,999)"


def integer_text(c: Column) -> Column:
    """Whole-number text (sign and surrounding white space allowed) as decimal(38,0), else null."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("decimal(38,0)"))


def strict_checks(raw: DataFrame) -> DataFrame:
    """Add the strict-preset parse (``v_`` columns) and ``error`` (first failing rule, null when valid).

    Computed as a chain of projections (stripped text, parsed values, error,
    accepted values) so each intermediate is evaluated once per row.
    """
    df = raw.withColumns(
        {
            "_s_oid": strip(F.col("order_id")),
            "_s_qty": strip(F.col("quantity")),
            "_s_price": strip(F.col("price")),
            "_prod": strip(F.col("product")),
        }
    )
    df = df.withColumns(
        {
            "_oid": F.when(F.col("_s_oid").rlike(INTEGER_PATTERN), F.col("_s_oid").try_cast("decimal(38,0)")),
            "_qty": F.when(F.col("_s_qty").rlike(INTEGER_PATTERN), F.col("_s_qty").try_cast("decimal(38,0)")),
            "_pdbl": finite_double(number_text(F.col("_s_price")).try_cast("double")),
            "_plen": F.length(F.col("_prod")),
        }
    )
    df = df.withColumn("_price", round_exact(F.col("_pdbl"), 2))
    missing = [F.when(F.col(f).isNull(), F.lit(MSG_MISSING.format(f))) for f in REQUIRED_FIELDS]
    price = F.col("_price")
    df = df.withColumn(
        "error",
        F.coalesce(
            *missing,
            F.when(~F.coalesce(F.col("_oid").between(1, _BIGINT_MAX), F.lit(False)), F.lit(MSG_ORDER_ID)),
            F.when(~F.coalesce(F.col("_plen").between(1, PRODUCT_MAX), F.lit(False)), F.lit(MSG_PRODUCT)),
            F.when(~F.coalesce(F.col("_qty").between(1, QUANTITY_MAX), F.lit(False)), F.lit(MSG_QUANTITY)),
            F.when(~F.coalesce((price > 0) & (price <= PRICE_MAX), F.lit(False)), F.lit(MSG_PRICE)),
        ),
    )
    ok = F.col("error").isNull()
    df = df.withColumns(
        {
            "v_order_id": F.when(ok, F.col("_oid").cast("bigint")),
            "v_product": F.when(ok, F.col("_prod")),
            "v_quantity": F.when(ok, F.col("_qty").cast("bigint")),
            "v_price": F.when(ok, price),
        }
    )
    checked = df.drop("_s_oid", "_s_qty", "_s_price", "_prod", "_oid", "_qty", "_pdbl", "_plen", "_price")
    return counted(checked, "checked_lines")


def validate_records(raw: DataFrame, key: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """One row per distinct line: parsed values when accepted, else nulls and the first error.

    Text is used as given (missing-value tokens are ordinary text); a null field is missing.
    """
    lines = raw.dropDuplicates(list(key)) if key else raw
    checked = strict_checks(lines)
    return checked.select(
        *key,
        F.col("v_order_id").alias("order_id"),
        F.col("v_product").alias("product"),
        F.col("v_quantity").alias("quantity"),
        F.col("v_price").alias("price"),
        "error",
    )


def _form_number(c: Column) -> Column:
    """A JavaScript-style number of trimmed decimal/exponent text (overflow gives infinity), else null."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def _is_whole(n: Column) -> Column:
    return (F.abs(n) < float("inf")) & (n == F.floor(n))


def form_errors() -> Column:
    """Map of field -> message for every failing field under the entry-form rules."""
    oid, qty, price = (_form_number(F.col(c)) for c in ("order_id", "quantity", "price"))
    product = strip(F.col("product"))

    def required(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    def positive_int(n: Column) -> Column:
        return F.coalesce(_is_whole(n) & (n > 0), F.lit(False))

    order_msg = (
        F.when(required("order_id"), "Order ID is required")
        .when(~positive_int(oid), "Must be a positive integer")
        .when(oid > FORM_ID_MAX, "Maximum value is 9,999,999")
    )
    product_msg = (
        F.when(F.coalesce(F.length(product) == 0, F.lit(True)), "Product name is required")
        .when(F.length(product) < FORM_PRODUCT_MIN, "Minimum 2 characters")
        .when(F.length(product) > PRODUCT_MAX, "Maximum 200 characters")
    )
    qty_msg = (
        F.when(required("quantity"), "Quantity is required")
        .when(~positive_int(qty), "Must be a positive integer")
        .when(qty > QUANTITY_MAX, "Maximum value is 999,999")
    )
    price_msg = (
        F.when(required("price"), "Price is required")
        .when(~F.coalesce(price > 0, F.lit(False)) | F.isnan(price), "Must be a positive number")
        .when(price > PRICE_MAX, "Maximum value is 9,999,999")
    )
    entries = []
    for name, msg in (
        ("order_id", order_msg),
        ("product", product_msg),
        ("quantity", qty_msg),
        ("price", price_msg),
    ):
        entries += [F.lit(name), msg]
    return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())


def validate_all_errors(raw: DataFrame, key: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """One row per distinct line with ``errors``: field -> message, empty when all fields pass."""
    lines = raw.dropDuplicates(list(key)) if key else raw
    return lines.select(*key, form_errors().alias("errors"))


def patch_error() -> Column:
    """First failing supplied field of a patch (product, quantity, price), null when acceptable.

    A price must be above zero once it is rounded to cents, as it is stored.
    """
    product = strip(F.col("product"))
    price = F.col("price")
    bad_price = F.isnan(price) | (F.abs(price) == float("inf")) | (round_exact(price, 2) <= 0)
    return F.coalesce(
        F.when(F.col("product").isNotNull() & (F.length(product) == 0), F.lit("product")),
        F.when(F.col("quantity").isNotNull() & (F.col("quantity") <= 0), F.lit("quantity")),
        F.when(price.isNotNull() & bad_price, F.lit("price")),
    )


def validate_patches(patches: DataFrame) -> DataFrame:
    """Patches with ``rejected_field``: the first supplied field that breaks its rule, else null."""
    return patches.withColumn("rejected_field", patch_error())


def _validation_sqls() -> dict[str, str]:
    from ordermill import reference_sql as q

    def integer(col: str) -> str:
        t = q.strip(col)
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS DECIMAL(38,0)) END)"

    checked = f"""
SELECT *,
  CASE WHEN order_id IS NULL THEN 'Missing required field: ''order_id'''
       WHEN product IS NULL THEN 'Missing required field: ''product'''
       WHEN quantity IS NULL THEN 'Missing required field: ''quantity'''
       WHEN price IS NULL THEN 'Missing required field: ''price'''
       WHEN NOT coalesce(v_oid BETWEEN 1 AND 9223372036854775807, false) THEN '{MSG_ORDER_ID}'
       WHEN NOT coalesce(length(v_prod) BETWEEN 1 AND {PRODUCT_MAX}, false) THEN '{MSG_PRODUCT}'
       WHEN NOT coalesce(v_qty BETWEEN 1 AND {QUANTITY_MAX}, false) THEN '{MSG_QUANTITY}'
       WHEN NOT coalesce(v_price > 0 AND v_price <= {PRICE_MAX}, false) THEN '{MSG_PRICE}'
  END AS error
FROM (SELECT *, {integer('order_id')} AS v_oid, {q.strip('product')} AS v_prod,
             {integer('quantity')} AS v_qty, {q.r_exact(q.num('price'), 2)} AS v_price
      FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM {{feed}}))"""

    def number(col: str) -> str:
        t = q.strip(col)
        return f"(CASE WHEN regexp_full_match({t}, {q.NUM}) THEN TRY_CAST({t} AS DOUBLE) END)"

    def whole_pos(n: str) -> str:
        return f"coalesce(isfinite({n}) AND {n} = floor({n}) AND {n} > 0, false)"

    oid, qty, price, prod = number("order_id"), number("quantity"), number("price"), q.strip("product")
    errors = f"""
SELECT batch_id, line_no, map_from_entries(list_filter([
  {{'k': 'order_id', 'v': CASE WHEN order_id IS NULL OR order_id = '' THEN 'Order ID is required'
        WHEN NOT {whole_pos(oid)} THEN 'Must be a positive integer'
        WHEN {oid} > {FORM_ID_MAX} THEN 'Maximum value is 9,999,999' END}},
  {{'k': 'product', 'v': CASE WHEN coalesce(length({prod}) = 0, true) THEN 'Product name is required'
        WHEN length({prod}) < {FORM_PRODUCT_MIN} THEN 'Minimum 2 characters'
        WHEN length({prod}) > {PRODUCT_MAX} THEN 'Maximum 200 characters' END}},
  {{'k': 'quantity', 'v': CASE WHEN quantity IS NULL OR quantity = '' THEN 'Quantity is required'
        WHEN NOT {whole_pos(qty)} THEN 'Must be a positive integer'
        WHEN {qty} > {QUANTITY_MAX} THEN 'Maximum value is 999,999' END}},
  {{'k': 'price', 'v': CASE WHEN price IS NULL OR price = '' THEN 'Price is required'
        WHEN NOT coalesce({price} > 0, false) OR isnan({price}) THEN 'Must be a positive number'
        WHEN {price} > {PRICE_MAX} THEN 'Maximum value is 9,999,999' END}}
], lambda e: e.v IS NOT NULL)) AS errors
FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM {{feed}})"""
    return {
        "checked": checked,
        "validate_records": f"""
SELECT batch_id, line_no,
       CASE WHEN error IS NULL THEN CAST(v_oid AS BIGINT) END AS order_id,
       CASE WHEN error IS NULL THEN v_prod END AS product,
       CASE WHEN error IS NULL THEN CAST(v_qty AS BIGINT) END AS quantity,
       CASE WHEN error IS NULL THEN v_price END AS price, error
FROM ({checked})""",
        "validate_all_errors": errors,
    }


_SQL = _validation_sqls()
# Reference SQL (DuckDB): distinct lines of ``{feed}`` with strict-preset parses (v_ columns) and error.
STRICT_CHECKED_SQL = _SQL["checked"]
# Reference SQL (DuckDB): strict validation of each distinct line of ``{feed}``.
VALIDATE_RECORDS_SQL = _SQL["validate_records"]
# Reference SQL (DuckDB): entry-form errors of each distinct line of ``{feed}``.
VALIDATE_ALL_ERRORS_SQL = _SQL["validate_all_errors"]

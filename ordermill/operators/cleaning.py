"""Cleaning of raw order lines: parse, keep the first line per key, validate, normalise.

A raw batch is a DataFrame of text columns (``order_id``, ``product``,
``category``, ``quantity``, ``price``, ``created_at``) plus ordering columns
that give file order, by default ``(batch_id, line_no)``. Rows that agree on
the ordering columns are copies of one delivered line.

The cleaning rule, applied in this order:

1. Text equal to a missing-value token is null; numbers are parsed.
2. Per parsed, truncated ``order_id`` only the first line in file order is
   kept; every line whose id does not parse shares one key. Copies of a line
   beyond the first are duplicates too.
3. A kept line is valid when id, quantity and price are above zero (before
   truncation and rounding) and fit the table types, and the product is not
   blank after stripping.
4. Ids and quantities are truncated, prices rounded to cents, the total is
   quantity times price rounded to cents, the product is stripped.

Scale notes. The first line per key comes from one aggregate on the key:
``min_by`` of the line's values ordered by file position, plus a line
count. Copies of a line are identical, so whichever copy wins gives the same
values, and the aggregate combines rows map-side before the shuffle: a hot
key (for instance the single key shared by every unparseable id) or a line
delivered very many times costs one row per map task, never one task's
worth of raw rows. Only ``quarantine``, which must tag every occurrence,
joins the lines back to the first positions, on the position columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import (
    now_utc,
    na_to_null,
    parse_timestamp,
    round_cents,
    strip,
    to_bigint,
)
from ordermill.functions.dates import timestamp_from_stripped
from ordermill.functions.numbers import cents_decimal, finite_double, number_text, truncate_decimal
from ordermill.operators.ordering import counted
from ordermill.schema import RAW_FIELDS, SALES_COLUMNS

FILE_ORDER = ("batch_id", "line_no")


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add the parsed values of the six text fields under ``p_`` names.

    p_key     decimal(38,0) truncated order id (the dedup key), null if unparseable
    p_id_num  the id before truncation, for the positive check
    p_qty_num, p_qty   quantity before truncation and truncated
    p_price_num        finite double price
    p_product          stripped product, null when missing
    p_category         category, null when missing
    p_created          parsed order time
    p_id_whole         whether the id parses to a whole number

    The parse runs as a chain of projections (tokens, stripped text, pattern
    check, casts, final values) so that each intermediate value is computed
    once per row; Catalyst keeps the chain because collapsing it would
    repeat the non-trivial expressions.
    """
    df = raw
    for values in _parse_steps(tuple(c for c in RAW_FIELDS if c in raw.columns)):
        df = df.withColumns(values)
    return df.drop(*[c for c in df.columns if c.startswith(("_n_", "_s_", "_t_", "_d_", "_x_", "_f_"))])


@cache
def _parse_steps(present: tuple[str, ...]) -> list[dict[str, Column]]:
    """The projections of ``parse_lines``, built once: a stream parses a small table every few seconds."""
    return [
        {f"_n_{c}": (na_to_null(F.col(c)) if c in present else F.lit(None).cast("string")) for c in RAW_FIELDS},
        {
            "_s_id": strip(F.col("_n_order_id")),
            "_s_qty": strip(F.col("_n_quantity")),
            "_s_price": strip(F.col("_n_price")),
            "_s_created": strip(F.col("_n_created_at")),
            "p_product": strip(F.col("_n_product")),
            "p_category": F.col("_n_category"),
        },
        {f"_t_{k}": number_text(F.col(f"_s_{k}")) for k in ("id", "qty", "price")},
        {
            "_d_id": F.col("_t_id").try_cast("double"),
            "_x_id": F.col("_t_id").try_cast("decimal(38,18)"),
            "_d_qty": F.col("_t_qty").try_cast("double"),
            "_x_qty": F.col("_t_qty").try_cast("decimal(38,18)"),
            "_d_price": F.col("_t_price").try_cast("double"),
            "p_created": timestamp_from_stripped(F.col("_s_created")),
        },
        {
            "p_id_num": finite_double(F.col("_d_id")),
            "p_qty_num": finite_double(F.col("_d_qty")),
            "p_price_num": finite_double(F.col("_d_price")),
            "_f_id": truncate_decimal(F.col("_x_id")),
            "_f_qty": truncate_decimal(F.col("_x_qty")),
        },
        {
            "p_key": F.coalesce(F.col("_f_id").cast("decimal(38,0)"), F.col("p_id_num").try_cast("decimal(38,0)")),
            "p_qty": F.coalesce(F.col("_f_qty").cast("decimal(38,0)"), F.col("p_qty_num").try_cast("decimal(38,0)")),
            # Whole-number id: no fractional part (ids beyond the exact range are whole doubles).
            "p_id_whole": F.coalesce(
                F.when(F.col("_x_id").isNotNull(), F.col("_x_id") == F.col("_f_id")),
                F.col("p_id_num").isNotNull(),
            ),
        },
    ]


def rule_checks() -> dict[str, Column]:
    """The four validity rules over parsed columns, in rule order; null counts as failing."""
    price_cents = round_cents(F.col("p_price_num"))
    return {
        "order_id": F.coalesce(
            (F.col("p_id_num") > 0) & to_bigint(F.col("p_key")).isNotNull(), F.lit(False)
        ),
        "product": F.coalesce(F.length(F.col("p_product")) > 0, F.lit(False)),
        "quantity": F.coalesce(
            (F.col("p_qty_num") > 0) & to_bigint(F.col("p_qty")).isNotNull(), F.lit(False)
        ),
        "price": F.coalesce(
            (F.col("p_price_num") > 0) & cents_decimal(price_cents).isNotNull(), F.lit(False)
        ),
    }


def is_valid() -> Column:
    checks = list(rule_checks().values())
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def collapse_copies(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per distinct line, with ``copies`` = how often it was delivered.

    Copies agree on every column, so grouping on all columns gives one row
    per delivered line; as a hash aggregate with a partial step before the
    shuffle, a line delivered very many times is combined map-side.
    """
    return raw.groupBy(*order, *[c for c in raw.columns if c not in order]).agg(
        F.count(F.lit(1)).alias("copies")
    )


def tag_lines(
    raw: DataFrame,
    order: Sequence[str] = FILE_ORDER,
    within: Sequence[str] = (),
    keep: str = "first",
) -> DataFrame:
    """Distinct lines with parsed values, ``copies``, ``is_kept`` and ``is_valid``.

    ``is_kept`` marks the first (or, with keep="last", the last) line per
    parsed order id in ``order``; ``within`` names columns that scope the key,
    such as ``batch_id`` to clean each file on its own.
    """
    order = list(order)
    lines = parse_lines(collapse_copies(raw, order))
    pick = F.min if keep == "first" else F.max
    key = [*within, "p_key"]
    ends = lines.groupBy(*key).agg(pick(F.struct(*order)).alias("_end")).select(
        *[F.col(f"_end.{c}").alias(c) for c in order], F.lit(True).alias("is_kept")
    )
    tagged = lines.join(ends, on=order, how="left")
    return tagged.withColumns(
        {"is_kept": F.coalesce(F.col("is_kept"), F.lit(False)), "is_valid": is_valid()}
    )


def first_lines(
    raw: DataFrame,
    carry: Sequence[Column],
    order: Sequence[str] = FILE_ORDER,
    within: Sequence[str] = (),
    keep: str = "first",
) -> DataFrame:
    """One row per parsed order id (scoped by ``within``): the ``carry`` columns of its first line.

    Also ``is_valid`` (the four rules on that line) and ``lines`` (all lines of
    the key, copies included). ``keep="last"`` takes the last line instead.
    ``carry`` columns are evaluated on each parsed line before the aggregate.
    """
    parsed = parse_lines(raw)
    value = F.struct(*carry, is_valid().alias("is_valid"))
    pick = F.min_by if keep == "first" else F.max_by
    # Group on the key as bigint (sorts on a primitive prefix); keys outside
    # the bigint range stay distinct through a second, almost always null, column.
    narrow = F.col("p_key").try_cast("bigint")
    keyed = parsed.withColumns({"_k": narrow, "_k_wide": F.when(narrow.isNull(), F.col("p_key"))})
    agg = keyed.groupBy(*within, "_k", "_k_wide").agg(
        pick(value, F.struct(*order)).alias("_line"), F.count(F.lit(1)).alias("lines")
    )
    p_key = F.coalesce(F.col("_k").cast("decimal(38,0)"), F.col("_k_wide")).alias("p_key")
    return agg.select(*within, p_key, "_line.*", "lines")


def normalised_fields(updated_at: Column | None = None, extra: Sequence[str] = ()) -> dict[str, Column]:
    """Order-table columns from parsed, valid lines (truncate, round, strip), by name."""
    price = round_cents(F.col("p_price_num"))
    qty = F.col("p_qty").cast("bigint")
    total = round_cents(qty * price)
    fields = {c: F.col(c) for c in extra}
    fields.update(
        {
            "order_id": F.col("p_key").cast("bigint").alias("order_id"),
            "product": F.col("p_product").alias("product"),
            "category": F.col("p_category").alias("category"),
            "quantity": qty.alias("quantity"),
            "price": cents_decimal(price, 18).alias("price"),
            "total_price": cents_decimal(total, 28).alias("total_price"),
            "created_at": F.col("p_created").alias("created_at"),
            "updated_at": (updated_at if updated_at is not None else F.lit(None).cast("timestamp_ntz")).alias(
                "updated_at"
            ),
        }
    )
    return fields


def normalised_columns(updated_at: Column | None = None, extra: Sequence[str] = ()) -> list[Column]:
    """Order-table columns from parsed, valid lines (truncate, round, strip)."""
    return list(normalised_fields(updated_at, extra).values())


def clean_rows(
    tagged: DataFrame, updated_at: Column | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Rows a cleaning run keeps: the first line per key when it is valid, normalised.

    ``extra`` names tagged columns to carry in front (such as ``batch_id``).
    """
    return tagged.where(F.col("is_kept") & F.col("is_valid")).select(
        *normalised_columns(updated_at, extra)
    )


def clean_feed(
    raw: DataFrame,
    updated_at: Column | None = None,
    order: Sequence[str] = FILE_ORDER,
    within: Sequence[str] = (),
    extra: Sequence[str] = (),
    columns: Sequence[str] = SALES_COLUMNS,
) -> DataFrame:
    """The order rows a full-refresh run builds from a raw batch (one shuffle, on the key).

    ``within`` scopes the key (for example per file); ``extra`` names input
    columns to carry in front of the order columns; ``columns`` limits the
    order columns produced (fields inside the aggregate are not pruned by
    the optimizer, so a report that needs fewer columns should say so).
    """
    carried = [e for e in extra if e not in within]
    fields = normalised_fields(updated_at, carried)
    wanted = [col for name, col in fields.items() if name in set(carried) | set(columns)]
    firsts = first_lines(raw, wanted, order, within)
    return firsts.where("is_valid").select(*within, *carried, *[c for c in SALES_COLUMNS if c in columns])


def filter_valid(raw: DataFrame) -> DataFrame:
    """Lines whose id, quantity and price are positive numbers and whose product is not blank.

    No deduplication: repeated lines stay. Output columns are the input columns unchanged.
    """
    return counted(parse_lines(raw), "parsed_lines").where(is_valid()).select(*raw.columns)


def dedup_keep(raw: DataFrame, keep: str = "first", order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First (or last) line per parsed order id in file order, columns unchanged."""
    firsts = first_lines(raw, [F.col(c) for c in raw.columns], order, keep=keep)
    return firsts.select(*raw.columns)


# Lines delivered more often than this are expanded in chunks spread across tasks.
EXPAND_CHUNK = 100_000


def repeat_rows(df: DataFrame, count: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Each row ``count`` times (the column is dropped).

    Counts up to ``chunk`` are expanded in place. Larger counts are first cut
    into chunks of at most ``chunk`` rows, the chunk rows are spread over the
    cluster, and each task expands its own chunks, so one huge count is never
    produced by a single task.
    """
    others = [c for c in df.columns if c != count]
    small = df.where(F.col(count) <= chunk).select(
        *others, F.explode(F.array_repeat(F.lit(0), F.col(count).cast("int"))).alias("_r")
    )
    pieces = df.where(F.col(count) > chunk).select(
        *others, F.col(count), F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / chunk))).alias("_c")
    )
    size = F.least(F.lit(chunk), F.col(count) - F.col("_c") * chunk)
    large = pieces.repartition("_c", *others[:2]).select(
        *others, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_r")
    )
    return small.unionByName(large).drop("_r")


def quarantine(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Every line occurrence that cleaning drops, with reason ``duplicate`` or ``invalid``.

    A line delivered n times yields n rows. The first copy of a kept-but-invalid
    line is ``invalid``; all other occurrences that are not kept are
    ``duplicate``. Occurrences are re-expanded from the copy count.
    """
    tagged = tag_lines(raw, order=order)
    cols = [c for c in raw.columns if c not in order]
    dup = tagged.select(
        *order, F.lit("duplicate").alias("reason"), *cols,
        (F.col("copies") - F.when(F.col("is_kept"), 1).otherwise(0)).alias("_n"),
    )
    inv = tagged.where(F.col("is_kept") & ~F.col("is_valid")).select(
        *order, F.lit("invalid").alias("reason"), *cols, F.lit(1).cast("bigint").alias("_n")
    )
    return repeat_rows(dup.where(F.col("_n") > 0).unionByName(inv), "_n")


def _parsed_feed_sql() -> str:
    from ordermill import reference_sql as q

    n = {c: q.na(c) for c in ("order_id", "product", "category", "quantity", "price", "created_at")}
    return f"""
SELECT f.*,
  {q.whole(n['order_id'])} AS p_key, {q.num(n['order_id'])} AS p_id_num,
  {q.whole(n['quantity'])} AS p_qty, {q.num(n['quantity'])} AS p_qty_num,
  {q.num(n['price'])} AS p_price_num,
  {q.strip(n['product'])} AS p_product, {n['category']} AS p_category,
  {q.ts(n['created_at'])} AS p_created
FROM {{feed}} f"""


def _valid_sql() -> str:
    from ordermill import reference_sql as q

    return f"""(coalesce(p_id_num > 0 AND p_key BETWEEN -9223372036854775808 AND 9223372036854775807, false)
  AND coalesce(length(p_product) > 0, false)
  AND coalesce(p_qty_num > 0 AND p_qty BETWEEN -9223372036854775808 AND 9223372036854775807, false)
  AND coalesce(p_price_num > 0 AND TRY_CAST({q.r2('p_price_num')} AS DECIMAL(18,2)) IS NOT NULL, false))"""


# Reference SQL (DuckDB): the raw feed ``{feed}`` with its text parsed (NA
# tokens are null, numbers and times parsed, product stripped).
PARSED_FEED_SQL = _parsed_feed_sql()

# Reference SQL (DuckDB): the four validity rules as one boolean over PARSED_FEED_SQL columns.
VALID_LINE_SQL = _valid_sql()


def _cleaned_feed_sql() -> str:
    from ordermill import reference_sql as q

    price = q.r2("p_price_num")
    return f"""
SELECT CAST(p_key AS BIGINT) AS order_id, p_product AS product, p_category AS category,
       CAST(p_qty AS BIGINT) AS quantity,
       CAST({price} AS DECIMAL(18,2)) AS price,
       TRY_CAST({q.r2(f'CAST(p_qty AS BIGINT) * {price}')} AS DECIMAL(28,2)) AS total_price,
       p_created AS created_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY p_key ORDER BY batch_id, line_no) AS rn
      FROM ({PARSED_FEED_SQL}))
WHERE rn = 1 AND {VALID_LINE_SQL}"""


# Reference SQL (DuckDB): the rows a full-refresh run keeps from ``{feed}``
# (first line per parsed id, then the validity rules), with the file's
# received_at in place of updated_at.
CLEANED_FEED_SQL = _cleaned_feed_sql()


ON_INVALID = ("drop", "keep", "unchecked")


def transform_profiled(
    raw: DataFrame, on_invalid: str = "drop", order: Sequence[str] = FILE_ORDER, now: Column | None = None
) -> DataFrame:
    """Cleaning without deduplication or stripping.

    ``on_invalid``: ``drop`` keeps only lines passing the four rules; ``keep``
    and ``unchecked`` keep every line. Ids and quantities are truncated, the
    price is the parsed double, the product and category are kept exactly as
    given, the total is quantity times price rounded to cents (numpy style),
    null when an input is null; order times are parsed, and stamped with
    ``now`` (default: the current time) when the input has no order-time column.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    parsed = counted(parse_lines(raw), "parsed_lines")
    if on_invalid == "drop":
        parsed = parsed.where(is_valid())
    qty = to_bigint(F.col("p_qty"))
    return parsed.select(
        *order,
        to_bigint(F.col("p_key")).alias("order_id"),
        *[(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c) for c in ("product", "category")],
        qty.alias("quantity"),
        F.col("p_price_num").alias("price"),
        round_cents(qty * F.col("p_price_num")).alias("total_price"),
        (
            F.col("p_created")
            if "created_at" in raw.columns
            else (now if now is not None else now_utc()).cast("timestamp_ntz")
        ).alias("created_at"),
    )


def parse_timestamps(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Per distinct line: order time as timestamp, calendar date and ISO text (null when unparseable)."""
    from ordermill.functions import iso_text

    ts = parse_timestamp(F.col("created_at"))
    return (
        raw.dropDuplicates(list(order))
        .select(*order, ts.alias("created_ts"))
        .select(*order, "created_ts", F.to_date("created_ts").alias("created_date"), iso_text(F.col("created_ts")).alias("created_iso"))
    )


def _tagged_sql(partition: str = "p_key", direction: str = "") -> str:
    return (
        f"SELECT *, row_number() OVER (PARTITION BY {partition} "
        f"ORDER BY batch_id {direction}, line_no {direction}) AS rn FROM ({PARSED_FEED_SQL})"
    )


_TEXT = "order_id, product, category, quantity, price, created_at"

# Reference SQL (DuckDB): the first line per parsed order id of ``{feed}``, columns unchanged.
DEDUP_KEEP_FIRST_SQL = f"SELECT batch_id, line_no, {_TEXT} FROM ({_tagged_sql()}) WHERE rn = 1"

# Reference SQL (DuckDB): the last line per parsed order id of ``{feed}``, columns unchanged.
DEDUP_KEEP_LAST_SQL = f"SELECT batch_id, line_no, {_TEXT} FROM ({_tagged_sql(direction='DESC')}) WHERE rn = 1"

# Reference SQL (DuckDB): lines of ``{feed}`` passing the four validity rules.
FILTER_VALID_SQL = f"SELECT batch_id, line_no, {_TEXT} FROM ({PARSED_FEED_SQL}) WHERE {VALID_LINE_SQL}"

# Reference SQL (DuckDB): every occurrence of ``{feed}`` that a cleaning run drops, with its reason.
QUARANTINE_SQL = f"""
SELECT batch_id, line_no, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'invalid' END AS reason, {_TEXT}
FROM ({_tagged_sql()}) WHERE rn > 1 OR NOT {VALID_LINE_SQL}"""


def _transform_profiled_sql() -> str:
    from ordermill import reference_sql as q

    qty = "TRY_CAST(p_qty AS BIGINT)"
    return f"""
SELECT batch_id, line_no, TRY_CAST(p_key AS BIGINT) AS order_id, product, category,
       {qty} AS quantity, p_price_num AS price, {q.r2(f'{qty} * p_price_num')} AS total_price,
       p_created AS created_at
FROM ({PARSED_FEED_SQL}) WHERE {VALID_LINE_SQL}"""


# Reference SQL (DuckDB): profiled cleaning of ``{feed}`` that drops invalid lines.
TRANSFORM_PROFILED_SQL = _transform_profiled_sql()


def _parse_timestamps_sql() -> str:
    from ordermill import reference_sql as q

    return f"""
SELECT DISTINCT batch_id, line_no, ts AS created_ts, CAST(ts AS DATE) AS created_date,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN epoch_us(ts) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') END
         AS created_iso
FROM (SELECT batch_id, line_no, {q.ts('created_at')} AS ts FROM {{feed}})"""


# Reference SQL (DuckDB): the order time of each distinct line of ``{feed}`` as timestamp, date and ISO text.
PARSE_TIMESTAMPS_SQL = _parse_timestamps_sql()


def _normalised_lines_sql() -> str:
    from ordermill import reference_sql as q

    price = q.r2("p_price_num")
    return f"""
SELECT batch_id, line_no, received_at, CAST(p_key AS BIGINT) AS order_id, p_product AS product,
       p_category AS category, CAST(p_qty AS BIGINT) AS quantity,
       CAST({price} AS DECIMAL(18,2)) AS price,
       TRY_CAST({q.r2(f'CAST(p_qty AS BIGINT) * {price}')} AS DECIMAL(28,2)) AS total_price,
       p_created AS created_at
FROM ({{parsed}}) WHERE {VALID_LINE_SQL}"""


# Reference SQL (DuckDB): valid lines of parsed input ``{parsed}``, normalised, no deduplication.
NORMALISED_LINES_SQL = _normalised_lines_sql()


DEFAULT_CATEGORY = "General"


def fill_defaults(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``category`` = General and ``created_at`` = ``now`` only when the column is absent.

    Null cells of an existing column are left as they are.
    """
    added = {}
    if "category" not in df.columns:
        added["category"] = F.lit(DEFAULT_CATEGORY)
    if "created_at" not in df.columns:
        added["created_at"] = (now if now is not None else now_utc()).cast("timestamp_ntz")
    return df.withColumns(added) if added else df

"""Sales reports over the keyed order table.

All money sums run on decimals, so results do not depend on partitioning;
they are turned into doubles only for rounding and output. Every report is a
partial aggregate before the shuffle, so a product holding a large share of
the rows costs one row per map task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import round_cents, round_exact
from ordermill.operators.ordering import Key, attach_row, with_position

# First day of synthesized order dates: an order without any time gets this
# date plus its id in days.
SYNTHETIC_DATE_BASE = _dt.date(2024, 1, 1)
TOP_DEFAULT = 5
TOP_MAX = 10


def _money(c: Column) -> Column:
    return c.cast("double")


def sales_stats(sales: DataFrame, exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """Headline figures: orders, revenue, average order, units, distinct products, largest order.

    Money is rounded to 2 places by exact value, ties to even. Empty input gives one row of zeros.
    With ``exact_distinct=False`` the distinct product count is a HyperLogLog++
    estimate with relative standard deviation ``rsd``, which needs no shuffle on product.
    """
    distinct = (
        F.count_distinct("product") if exact_distinct else F.approx_count_distinct("product", rsd)
    )
    agg = sales.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_price").alias("rev"),
        F.sum("quantity").alias("units"),
        distinct.alias("products"),
        F.max("total_price").alias("top"),
    )
    n = F.col("n")
    return agg.select(
        n.alias("total_orders"),
        F.coalesce(round_exact(_money(F.col("rev"))), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(
            round_exact(F.try_divide(_money(F.col("rev")), n.cast("double"))), F.lit(0.0)
        ).alias("average_order_value"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("unique_products"),
        F.coalesce(round_exact(_money(F.col("top"))), F.lit(0.0)).alias("highest_value_order"),
    )


def table_metrics(sales: DataFrame) -> DataFrame:
    """Row count and exact revenue (decimal, cents), 0 when empty."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    )


def product_analytics(sales: DataFrame, ordered: bool = True) -> DataFrame:
    """Per product text: units, revenue, orders, plain mean price, mean order value.

    Money: exact value as a double, times 100, rounded half to even, divided by 100.
    Highest revenue first, then product.
    """
    agg = sales.groupBy("product").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price").alias("_rev"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
    )
    out = agg.select(
        "product",
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        round_cents(_money(F.col("_rev"))).alias("total_revenue"),
        F.col("order_count"),
        round_cents(F.try_divide(_money(F.col("_price_sum")), F.col("_price_n").cast("double"))).alias(
            "avg_price"
        ),
        round_cents(F.try_divide(_money(F.col("_rev")), F.col("order_count").cast("double"))).alias(
            "avg_order_value"
        ),
    )
    return out.orderBy(F.desc("total_revenue"), "product") if ordered else out


def _summed_money(c: str) -> Column:
    """Sum of rounded money as a double; added as decimals, so that it does not depend on the order of rows."""
    return F.sum(F.col(c).cast("decimal(38,2)")).cast("double")


def product_kpis(report: DataFrame) -> DataFrame:
    """Re-aggregate the per-product report: top product, revenue, units, revenue per order.

    No row when the report is empty.
    """
    agg = report.agg(
        F.min_by("product", F.struct(-F.col("total_revenue"), F.col("product"))).alias("top_product"),
        _summed_money("total_revenue").alias("total_revenue"),
        F.sum("total_quantity").alias("total_units"),
        F.sum("order_count").alias("_orders"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).select(
        "top_product",
        "total_revenue",
        F.col("total_units").cast("bigint"),
        F.try_divide(F.col("total_revenue"), F.col("_orders").cast("double")).alias("avg_order_value"),
    )


def revenue_share(report: DataFrame) -> DataFrame:
    """Each product's share of the summed revenue in percent, 1 place (exact value, ties to even)."""
    total = report.agg(_summed_money("total_revenue").alias("_total"))
    joined = attach_row(report, total)
    share = F.when(
        F.col("_total") != 0, round_exact(F.col("total_revenue") / F.col("_total") * 100.0, 1)
    ).otherwise(F.lit(0.0))
    return joined.select("product", "total_revenue", share.alias("share"))


def monthly_category_trends(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per category and month, and the change in revenue from the month before in percent.

    Orders without a time are left out; a null category counts as General.
    The change is null when the month before has no orders or no revenue.
    """
    monthly = (
        sales.where("created_at is not null")
        .groupBy(
            F.coalesce("category", F.lit("General")).alias("category"), F.trunc("created_at", "month").alias("month")
        )
        .agg(
            F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    by_month = Window.partitionBy("category").orderBy("month")
    follows = F.add_months(F.lag("month").over(by_month), 1) == F.col("month")
    before = F.when(follows, F.lag("revenue").over(by_month))
    change = F.try_divide((F.col("revenue") - before).cast("double"), before.cast("double")) * 100.0
    return monthly.withColumn("change_pct", change)


# Reference SQL (DuckDB) over ``{sales}``: monthly revenue per category and its change.
MONTHLY_CATEGORY_TRENDS_SQL = """
WITH m AS (SELECT coalesce(category, 'General') AS category, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units
           FROM {sales} WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT m.*, CAST(m.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) * 100.0 AS change_pct
FROM m LEFT JOIN m p ON p.category = m.category AND p.month = m.month - INTERVAL 1 MONTH"""


def product_rank(report: DataFrame) -> DataFrame:
    """Rank 1..n by revenue, then product by code point; ties get different ranks."""
    ranked = with_position(report, [Key(F.col("total_revenue"), descending=True), F.col("product")], "rank")
    return ranked.select(F.col("rank").cast("int"), "product", "total_revenue")


def _revenue_by_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product").agg(
        F.sum("total_price").alias("_rev"), F.sum("quantity").alias("units")
    )


def clamp_top(top: int | None, default: int = TOP_DEFAULT, maximum: int = TOP_MAX) -> int:
    """Validate a top-N parameter: default when None, at most ``maximum``, negative rejected."""
    if top is None:
        return default
    if top < 0:
        raise ValueError(f"top must not be negative, got {top}")
    return min(int(top), maximum)


def top_products(sales: DataFrame, top: int | None = None) -> DataFrame:
    """The top N products by exact revenue (then product); revenue rounded like product_analytics."""
    n = clamp_top(top)
    by_product = _revenue_by_product(sales)
    order = [F.desc("_rev"), F.asc("product")]
    best = by_product.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product",
        round_cents(_money(F.col("_rev"))).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
    )


def percent_of_leader(sales: DataFrame, n: int = 5) -> DataFrame:
    """The n products with most revenue (unrounded), each as a percentage of the leader's."""
    by_product = _revenue_by_product(sales).withColumn("revenue", _money(F.col("_rev")))
    order = [F.desc("_rev"), F.asc("product")]
    best = by_product.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    leader = F.first("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product",
        "revenue",
        (F.col("revenue") / F.when(leader == 0, F.lit(1.0)).otherwise(leader) * 100.0).alias("pct"),
    )


def daily_timeseries(sales: DataFrame, base: _dt.date = SYNTHETIC_DATE_BASE) -> DataFrame:
    """Revenue, orders and units per calendar date of ``created_at``, oldest first, gaps not filled.

    Rows without a time are dropped, unless no row has a time: then each row
    is dated ``base`` plus its order id in days (null past 9999-12-31).
    """
    flag = sales.agg((F.count("created_at") == 0).alias("_undated"))
    days = F.col("order_id")
    synthetic = F.when(
        days.between(-2_000_000_000, (_dt.date(9999, 12, 31) - base).days),
        F.date_add(F.lit(base), days.cast("int")),
    )
    dated = attach_row(sales, flag).withColumn(
        "date", F.when(F.col("_undated"), synthetic).otherwise(F.to_date("created_at"))
    )
    daily = dated.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("total_price").alias("_rev"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
    )
    return daily.select(
        "date",
        round_cents(_money(F.col("_rev"))).alias("revenue"),
        "orders",
        F.col("quantity").cast("bigint"),
    ).orderBy("date")


# Reference SQL (DuckDB): the per-product report over ``{sales}``.
PRODUCT_ANALYTICS_SQL = """
SELECT product,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round_even(CAST(sum(total_price) AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       count(*) AS order_count,
       round_even(CAST(sum(price) AS DOUBLE) / count(price) * 100, 0) / 100 AS avg_price,
       round_even(CAST(sum(total_price) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_order_value
FROM {sales}
GROUP BY product
ORDER BY total_revenue DESC, product"""


def _analytics_sqls() -> dict[str, str]:
    from ordermill import reference_sql as q

    last_day = (_dt.date(9999, 12, 31) - SYNTHETIC_DATE_BASE).days
    first_day = (_dt.date(1, 1, 1) - SYNTHETIC_DATE_BASE).days
    return {
        "sales_stats": f"""
SELECT count(*) AS total_orders,
       coalesce({q.r_exact('CAST(sum(total_price) AS DOUBLE)')}, 0.0) AS total_revenue,
       coalesce({q.r_exact('CAST(sum(total_price) AS DOUBLE) / count(*)')}, 0.0) AS average_order_value,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_items_sold,
       count(DISTINCT product) AS unique_products,
       coalesce({q.r_exact('CAST(max(total_price) AS DOUBLE)')}, 0.0) AS highest_value_order
FROM {{sales}}""",
        "table_metrics": """
SELECT count(*) AS total_records, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_revenue
FROM {sales}""",
        "daily_timeseries": f"""
WITH flag AS (SELECT count(created_at) = 0 AS undated FROM {{sales}}),
d AS (SELECT s.*, CASE WHEN undated THEN
        (CASE WHEN order_id BETWEEN {first_day} AND {last_day}
              THEN DATE '{SYNTHETIC_DATE_BASE.isoformat()}' + CAST(order_id AS INTEGER) END)
        ELSE CAST(created_at AS DATE) END AS date
      FROM {{sales}} s, flag)
SELECT date, {q.r2('CAST(sum(total_price) AS DOUBLE)')} AS revenue, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM d WHERE date IS NOT NULL GROUP BY date ORDER BY date""",
        "product_kpis": """
SELECT first(product ORDER BY total_revenue DESC, product) AS top_product,
       sum(total_revenue) AS total_revenue, CAST(sum(total_quantity) AS BIGINT) AS total_units,
       sum(total_revenue) / sum(order_count) AS avg_order_value
FROM ({report}) HAVING count(*) > 0""",
        "revenue_share": f"""
SELECT product, total_revenue,
       CASE WHEN total <> 0 THEN {q.r_exact('total_revenue / total * 100.0', 1)} ELSE 0.0 END AS share
FROM ({{report}}) r, (SELECT sum(total_revenue) AS total FROM ({{report}})) t""",
        "product_rank": """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product) AS INTEGER) AS rank, product, total_revenue
FROM ({report})""",
        "percent_of_leader": """
WITH r AS (SELECT product, sum(total_price) AS rev FROM {sales} GROUP BY product ORDER BY rev DESC, product LIMIT 5),
n AS (SELECT CAST(row_number() OVER (ORDER BY rev DESC, product) AS INTEGER) AS rank, product,
             CAST(rev AS DOUBLE) AS revenue FROM r)
SELECT rank, product, revenue,
       revenue / (SELECT CASE WHEN revenue = 0 THEN 1.0 ELSE revenue END FROM n WHERE rank = 1) * 100.0 AS pct
FROM n""",
        "top_products": f"""
WITH r AS (SELECT product, sum(total_price) AS rev, sum(quantity) AS units FROM {{sales}}
           GROUP BY product ORDER BY rev DESC, product LIMIT {{top}})
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product) AS INTEGER) AS rank, product,
       {q.r2('CAST(rev AS DOUBLE)')} AS revenue, CAST(units AS BIGINT) AS units
FROM r""",
    }


_SQL = _analytics_sqls()
# Reference SQL (DuckDB) over ``{sales}``: headline figures.
SALES_STATS_SQL = _SQL["sales_stats"]
# Reference SQL (DuckDB) over ``{sales}``: row count and exact revenue.
TABLE_METRICS_SQL = _SQL["table_metrics"]
# Reference SQL (DuckDB) over ``{sales}``: daily revenue, orders and units.
DAILY_TIMESERIES_SQL = _SQL["daily_timeseries"]
# Reference SQL (DuckDB) over the per-product report ``{report}``: headline product figures.
PRODUCT_KPIS_SQL = _SQL["product_kpis"]
# Reference SQL (DuckDB) over ``{report}``: share of revenue per product.
REVENUE_SHARE_SQL = _SQL["revenue_share"]
# Reference SQL (DuckDB) over ``{report}``: products ranked by revenue.
PRODUCT_RANK_SQL = _SQL["product_rank"]
# Reference SQL (DuckDB) over ``{sales}``: top five as a percentage of the leader.
PERCENT_OF_LEADER_SQL = _SQL["percent_of_leader"]
# Reference SQL (DuckDB) over ``{sales}``: the top ``{top}`` products by revenue.
TOP_PRODUCTS_SQL = _SQL["top_products"]

"""Schemas of the order table, the raw feed, the run ledger and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the keyed order table, in stored order.
SALES_COLUMNS = [
    "order_id",
    "product",
    "category",
    "quantity",
    "price",
    "total_price",
    "created_at",
    "updated_at",
]

SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("total_price", T.DecimalType(28, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# The six order fields as they arrive in a file, all text.
RAW_FIELDS = ["order_id", "product", "category", "quantity", "price", "created_at"]
# Fields every input must carry.
REQUIRED_FIELDS = ["order_id", "product", "quantity", "price"]

RAW_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

RUNS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("triggered_by", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("records_extracted", T.LongType()),
        T.StructField("records_transformed", T.LongType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("records_valid", T.LongType()),
        T.StructField("records_invalid", T.LongType()),
        T.StructField("quality_score", T.DoubleType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("issues", T.ArrayType(T.StringType())),
    ]
)
RUN_COLUMNS = [f.name for f in RUNS.fields]

QUALITY_REPORT_COLUMNS = [
    "total_rows",
    "valid_rows",
    "invalid_rows",
    "duplicates_removed",
    "quality_score",
    "quality_percentage",
    "issues",
]

LATEST_QUALITY_COLUMNS = [
    "total_rows",
    "valid_rows",
    "invalid_rows",
    "quality_score",
    "quality_percentage",
    "issues",
]

STATS_COLUMNS = [
    "total_orders",
    "total_revenue",
    "average_order_value",
    "total_items_sold",
    "unique_products",
    "highest_value_order",
]

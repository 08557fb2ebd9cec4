"""Linking stored orders to the product catalogue despite differing spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import WHITESPACE

GENERAL = "General"


def name_key(name: str | None) -> str | None:
    """A product name without differences of case, spacing, width or composed accents."""
    if name is None:
        return None
    plain = unicodedata.normalize("NFKC", name).lower()
    return re.sub(f"[{re.escape(''.join(WHITESPACE))}]+", " ", plain).strip(" ")


def name_keys(names: Column) -> Column:
    """``name_key`` for a column; Spark has no Unicode normalisation of its own."""

    @F.pandas_udf("string")
    def keys(batch: pd.Series) -> pd.Series:
        return batch.map(name_key)

    return keys(names)


def match_orders_to_catalogue(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per order: its catalogue product, its category, and whether its price is in the product's range.

    Of several catalogue names with the same key, the smallest by code point
    counts. A missing or General category is taken from the catalogue. Orders
    without a match have neither ``catalogue_product`` nor ``price_check``.
    """
    products = (
        catalogue.where("product is not null")
        .groupBy(name_keys(F.col("product")).alias("_key"))
        .agg(F.min_by(F.struct("product", "category", "min_price", "max_price"), "product").alias("_match"))
    )
    matched = sales.withColumn("_key", name_keys(F.col("product"))).join(products, "_key", "left")
    price = F.col("price").cast("double")
    return matched.select(
        "order_id",
        F.col("_match.product").alias("catalogue_product"),
        F.coalesce(F.nullif("category", F.lit(GENERAL)), "_match.category", F.lit(GENERAL)).alias("category"),
        F.when(price < F.col("_match.min_price"), "below")
        .when(price > F.col("_match.max_price"), "above")
        .when(F.col("_match").isNotNull() & price.isNotNull(), "within")
        .alias("price_check"),
    )

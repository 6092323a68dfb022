"""Frequent itemset mining for services that are billed together."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wardledger.functions.text import normalize_text
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.itemsets import find_frequent_itemsets
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint


def frequent_service_bundles(
    spark: SparkSession, data_dir: str, support: float = 0.002, receipts: int = 5
) -> DataFrame:
    """Return all sets of two or more services that frequently appear on the same receipt.

    A set must meet both `support`, the minimum fraction of receipts, and `receipts`, the minimum
    receipt count.
    """
    basket_items = checkpoint(
        filter_not_null(read_lines(spark, data_dir), ["so_bien_lai", "ma_dv"])
        .select(
            col("so_bien_lai").alias("basket"), normalize_text("ma_dv").alias("item")
        )
        .distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(receipts, ceil(basket_count * Fraction(str(support))))
    return find_frequent_itemsets(basket_items, min_count).select(
        col("items").alias("services"),
        size("items").alias("bundle_size"),
        col("baskets").alias("receipts"),
        (col("baskets") / max(basket_count, 1)).alias("support"),
    )

"""Frequent itemset mining by level-wise pattern growth.

MLlib's FP-growth builds a tree of all baskets containing an item in a single task's memory. This
implementation keeps the baskets containing an itemset as DataFrame rows: each step is a count with
map-side aggregation and a join, both of which can spill to disk. Candidate itemsets are only
counted; rows are materialized and shuffled for frequent itemsets alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
)

from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import union_all
from wardledger.workspace import checkpoint, stage, temporary_checkpoints


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Find itemsets of two or more items that occur in at least `min_support_count` baskets.

    `basket_items` must have distinct (`basket`, `item`) rows. The result has the sorted `items` and
    their `baskets` count. Infrequent items are dropped before grouping by basket, so basket size is
    bounded by the number of frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_support_count)
        .select("item")
    )
    itemsets_by_level = []
    with temporary_checkpoints() as temp_checkpoint:
        # Staging gives Spark the actual table size. Otherwise its estimate grows with
        # `basket_items`, and it would shuffle all baskets to join a few hundred rows.
        with stage(frequent_items) as staged_items:
            baskets = temp_checkpoint(
                join_skewed(basket_items, staged_items, ["item"], "left_semi")
                .groupBy("basket")
                .agg(sort_array(collect_list("item")).alias("rest"))
                .select(
                    F.slice("rest", 1, 0).alias("items"),
                    "rest",
                    lit(1).alias("baskets"),
                )
            )
        # Each row represents the baskets that share a frequent itemset and the same suffix.
        projected_baskets = _keep_later_items(_extend_itemsets(baskets))
        while not itemsets_by_level or not projected_baskets.isEmpty():
            counts = (
                _extend_itemsets(projected_baskets)
                .groupBy("items")
                .agg(F.sum("baskets").alias("baskets"))
            )
            itemsets_by_level.append(
                checkpoint(counts.filter(col("baskets") >= min_support_count))
            )
            with stage(_extensions_by_prefix(itemsets_by_level[-1])) as extensions:
                projected_baskets = temp_checkpoint(
                    _merge_basket_counts(
                        _keep_later_items(
                            _extend_itemsets(
                                _prune_remaining_items(projected_baskets, extensions)
                            )
                        )
                    )
                )
    return union_all(itemsets_by_level)


def _extensions_by_prefix(frequent_itemsets: DataFrame) -> DataFrame:
    """Group frequent itemsets by prefix and collect their last items into a sorted array."""
    prefix = F.slice("items", 1, size("items") - 1).alias("items")
    last_items = collect_list(element_at("items", -1))
    return frequent_itemsets.groupBy(prefix).agg(
        sort_array(last_items).alias("endings")
    )


def _prune_remaining_items(
    projected_baskets: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Drop remaining items that are infrequent with the itemset, and hence with any superset."""
    remaining_items = array_intersect(coalesce("endings", array()), "rest")
    joined = join_skewed(projected_baskets, extensions, ["items"], "left")
    return joined.withColumn("rest", remaining_items).drop("endings")


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Emit one row per remaining item, with that item appended to the itemset."""
    exploded = projected_baskets.select(
        "*", posexplode("rest").alias("position", "item")
    )
    return exploded.withColumn("items", array_append("items", col("item")))


def _keep_later_items(extended_itemsets: DataFrame) -> DataFrame:
    """Keep only the items after the one just appended, dropping rows with none left."""
    suffix = F.slice("rest", col("position") + 2, size("rest")).alias("rest")
    return extended_itemsets.filter(col("position") + 1 < size("rest")).select(
        "items", suffix, "baskets"
    )


def _merge_basket_counts(projected_baskets: DataFrame) -> DataFrame:
    return projected_baskets.groupBy("items", "rest").agg(
        F.sum("baskets").alias("baskets")
    )

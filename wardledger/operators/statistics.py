"""Exact statistics for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, spark_partition_id

from wardledger.operators.joins import join_skewed
from wardledger.workspace import checkpoint


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return each group's median of non-null values, averaging the middle two for an even count.

    Spark's built-in `median` collects all of a group's values in one task. Here the values are
    counted and range-partitioned instead. Cumulative row counts identify the partitions that
    contain a middle value, and only those are sorted.
    """
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
    )
    blocks = checkpoint(
        value_counts.repartitionByRange(*keys, column).withColumn(
            "_block", spark_partition_id()
        )
    )
    # True when the rank range (`_before`, `_before + _rows`] contains a middle value.
    contains_median = "2 * _before <= _all AND 2 * (_before + _rows) >= _all"

    group_window = Window.partitionBy(*keys)
    median_blocks = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_block")) - col("_rows"),
        )
        .withColumn("_all", F.sum("_rows").over(group_window))
        .filter(contains_median)
        .drop("_rows")
    )
    block_running_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_block").orderBy(column)
    )
    return (
        join_skewed(blocks, median_blocks, [*keys, "_block"], nulls_equal=True)
        .withColumn("_before", col("_before") + block_running_count - col("_rows"))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(column).alias(alias))
    )

"""Load metrics, computed from the warehouse tables and their quarantine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, isnull, lit

from wardledger.functions.amounts import total_if
from wardledger.operators.admission import BATCH_COLUMN, REASON_COLUMN
from wardledger.operators.sets import union_all
from wardledger.sinks.inserts import HELD_BACK
from wardledger.sinks.parts import PART_COLUMN
from wardledger.sinks.warehouse import Warehouse


def _zero_filled_load_counts(warehouse: Warehouse, groups: DataFrame) -> DataFrame:
    """Return the load counts, padded with an empty row for every table in each of `groups`."""
    labels = explode(lit([table.label for table in warehouse.tables]))
    placeholders = groups.withColumn("table_name", labels)
    return warehouse.movements().unionByName(placeholders, allowMissingColumns=True)


def load_summary(warehouse: Warehouse, load: str | Column) -> DataFrame:
    """Return a load's `inserted`, `rejected` and `held_back` row counts for each table.

    `load` is a load name, or a predicate on `part` that selects several loads. `rows_before` counts
    the rows of all other loads, and `rows_after` counts all rows.
    """
    row_count = col("rows")
    is_inserted = isnull(REASON_COLUMN)
    in_load = col(PART_COLUMN) == load if isinstance(load, str) else load
    return (
        _zero_filled_load_counts(
            warehouse, warehouse.spark.range(1, numPartitions=1).select()
        )
        .groupBy("table_name")
        .agg(
            total_if(is_inserted & ~in_load, row_count).alias("rows_before"),
            total_if(is_inserted & in_load, row_count).alias("inserted"),
            total_if(in_load & (col(REASON_COLUMN) != HELD_BACK), row_count).alias(
                "rejected"
            ),
            total_if(in_load & (col(REASON_COLUMN) == HELD_BACK), row_count).alias(
                "held_back"
            ),
            total_if(is_inserted, row_count).alias("rows_after"),
        )
    )


def rejection_summary(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Count a load's `rejected` rows by table, `rule` and, where applicable, `column_name`.

    A row is counted under every rule it violates; `only_reason` counts rows that violate no other.
    """
    rejected = union_all(
        warehouse.quarantine(table)
        .read_part(load_name)
        .selectExpr(
            f"'{table.label}' AS table_name", f"split({REASON_COLUMN}, ',') AS reasons"
        )
        for table in warehouse.tables
    )
    return (
        rejected.withColumn(REASON_COLUMN, explode("reasons"))
        .groupBy("table_name", REASON_COLUMN)
        .agg(
            count("*").alias("rejected"),
            expr("count_if(size(reasons) = 1) AS only_reason"),
        )
        .selectExpr(
            "table_name",
            f"get(split({REASON_COLUMN}, ':'), 0) AS rule",
            f"get(split({REASON_COLUMN}, ':'), 1) AS column_name",
            "rejected",
            "only_reason",
        )
    )


def batch_summary(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Return `inserted`, `rejected` and `rows_after` per table and `batch_date` in `batches`."""
    row_count = col("rows")
    counts = (
        _zero_filled_load_counts(warehouse, batches.select(BATCH_COLUMN).distinct())
        .groupBy(BATCH_COLUMN, "table_name")
        .agg(
            total_if(isnull(REASON_COLUMN), row_count).alias("inserted"),
            total_if(isnotnull(REASON_COLUMN), row_count).alias("rejected"),
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(BATCH_COLUMN)
    return counts.withColumn(
        "rows_after", F.sum("inserted").over(cumulative_window)
    ).filter(isnotnull(BATCH_COLUMN))

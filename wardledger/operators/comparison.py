"""Compare two sets of related tables whose surrogate keys differ."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, least, lit, when

from wardledger.functions.amounts import total
from wardledger.functions.text import digest
from wardledger.model import Table
from wardledger.operators.joins import lookup_optional
from wardledger.operators.sets import values_to_df, union_all


def compare_tables(
    tables: Sequence[Table],
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the `in_both`, `only_left` and `only_right` row counts for each `table_name`.

    `tables` must list parents first, and `left` and `right` map labels to DataFrames. Rows match
    if their content compares equal and their surrogate foreign keys reference matching rows.
    """
    combined_df = union_all(
        df.selectExpr(f"'{label}' AS table_name", "meaning", f"'{side}' AS side")
        for side, dfs in (("left", left), ("right", right))
        for label, df in _compute_content_hashes(tables, dfs).items()
    )
    counts_df = combined_df.groupBy("table_name", "meaning").agg(
        *[
            count_if(col("side") == side).alias(f"on_{side}")
            for side in ("left", "right")
        ]
    )
    table_names_df = values_to_df(
        combined_df.sparkSession, "table_name", [table.label for table in tables]
    )
    matched_count = least("on_left", "on_right")
    return (
        counts_df.unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            total(matched_count).alias("in_both"),
            total(col("on_left") - matched_count).alias("only_left"),
            total(col("on_right") - matched_count).alias("only_right"),
        )
    )


def _compute_content_hashes(
    tables: Sequence[Table], dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each row's `key` and hash (`meaning`), with parent hashes replacing surrogate keys."""
    surrogate_key_tables = {table.label for table in tables if table.assigned_key}
    content_hashes: dict[str, DataFrame] = {}
    for table in tables:
        df = dfs[table.label]
        for field in table.foreign_keys:
            if field.refers_to in surrogate_key_tables:
                parent_df = content_hashes[field.refers_to]
                df = lookup_optional(
                    df, parent_df, (field.name, "key"), "meaning", "_parent"
                )
                # An orphaned foreign key must hash differently from a null one.
                parent_hash = when(isnotnull(field.name), coalesce("_parent", lit(b"")))
                df = df.withColumn(field.name, parent_hash).drop("_parent")
        content_hashes[table.label] = df.select(
            col(table.key).alias("key"), digest(df, table.content).alias("meaning")
        )
    return content_hashes

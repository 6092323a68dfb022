"""Relational constraint checks. Each returns a DataFrame that reports the violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from wardledger.functions.text import normalize_for_comparison, text_length
from wardledger.operators.cleaning import all_not_null, filter_not_null, project_rename
from wardledger.operators.sets import merge_insert_only


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*normalize_for_comparison(df, columns)).agg(
        count("*").alias("rows")
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate normalized values of `columns`, with their counts in `rows`."""
    return _count_by(df, columns).filter("rows > 1")


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the normalized keys that are duplicated or contain a null, with counts in `rows`."""
    return _count_by(df, keys).filter((col("rows") > 1) | ~all_not_null(keys))


def check_not_null(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Report the columns that contain nulls, overall or grouped by the normalized `per` columns.

    Returns `column_name`, `missing_rows` and the total `rows` in the table or group.
    """
    counts_df = df.groupBy(*normalize_for_comparison(df, per)).agg(
        count("*").alias("rows"),
        *[(count("*") - count(name)).alias(name) for name in columns],
    )
    null_counts_df = counts_df.unpivot(
        [*per, "rows"], list(columns), "column_name", "missing_rows"
    )
    return null_counts_df.filter("missing_rows > 0")


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, on: tuple[str, str]
) -> DataFrame:
    """Return the normalized foreign key values with no parent row, with their counts in `rows`.

    `on` pairs the child's foreign key with the parent's key. Null foreign keys are valid.
    """
    fk_col, pk_col = on
    fk_counts_df = _count_by(filter_not_null(child_df, [fk_col]), [fk_col])
    return merge_insert_only(
        fk_counts_df, project_rename(parent_df, {pk_col: fk_col}), [fk_col]
    )


def check_max_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Report `max_allowed`, the `longest` length and the `too_long` row count per `column_name`."""
    lengths_df = df.select(*[text_length(name).alias(name) for name in limits])
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_allowed"),
            F.max(name).cast("bigint").alias("longest"),
            count_if(col(name) > limit).alias("too_long"),
        )
        for name, limit in limits.items()
    ]
    return lengths_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )

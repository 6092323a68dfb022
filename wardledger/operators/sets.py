"""Deduplication and set operations using normalized text and null-safe equality."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, struct

from wardledger.functions.text import normalize_for_comparison, text_columns
from wardledger.operators.joins import join_skewed

COPIES_COLUMN = "copies"


def values_to_df(spark: SparkSession, column: str, values: Sequence) -> DataFrame:
    """Create one row per value. Union the result in before grouping to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_copies(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into a `copies` count, as a cheap step before expensive work."""
    # The filter stops Catalyst from removing this aggregation when another one follows it.
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias(COPIES_COLUMN))
        .filter(f"{COPIES_COLUMN} > 0")
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove exact duplicates like `count_copies`, but omit the count column."""
    return count_copies(df).drop(COPIES_COLUMN)


def deduplicate_entities(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per distinct combination of `columns` (all columns by default).

    Among rows that are equal after normalization, the smallest is kept unchanged, comparing the
    columns in order by code point. The result is thus independent of input order and partitioning.
    """
    df = df.select(*columns) if columns else df
    string_columns = text_columns(df)
    if not string_columns:
        return df.distinct()
    # Spark uses a sort-based aggregation here, so put text keys last: numbers sort faster.
    group_keys = normalize_for_comparison(
        df, sorted(df.columns, key=lambda name: name in string_columns)
    )
    deduplicated = df.groupBy(*group_keys).agg(
        F.min(struct(*string_columns)).alias("_spelling")
    )
    return deduplicated.select(
        *[
            f"_spelling.{name}" if name in string_columns else name
            for name in df.columns
        ]
    )


def get_most_frequent_versions(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct row with the most `copies` per key, breaking ties by the smallest row."""
    columns = [name for name in counts_df.columns if name != COPIES_COLUMN]
    return (
        counts_df.groupBy(*normalize_for_comparison(counts_df, columns))
        .agg(
            F.sum(COPIES_COLUMN).alias(COPIES_COLUMN),
            F.min(struct(*columns)).alias("_row"),
        )
        .groupBy(*keys)
        .agg(F.min(struct(-col(COPIES_COLUMN), "_row")).alias("_winner"))
        .select("_winner._row.*")
    )


def union_role_values(
    df: DataFrame, columns: Sequence[str], alias: str, per: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the distinct non-null values of `columns` into `alias` in a single scan."""
    values = df.select(*per, explode(array(*columns)).alias(alias))
    return deduplicate_entities(drop_exact_duplicates(values.filter(isnotnull(alias))))


def except_existing(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the `source` rows with no match in `target` on `columns`, using null-safe equality.

    Applied to the output of `deduplicate_entities`, this is equivalent to SQL's EXCEPT.
    """
    existing = target.select(*columns)
    return join_skewed(
        source, existing, columns, "left_anti", folded=True, nulls_equal=True
    )


def merge_insert_only(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-only merge would add: those whose key is not in `target`."""
    return join_skewed(source, target.select(*keys), keys, "left_anti", folded=True)

"""Table profiling: row counts, completeness and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from wardledger.functions.amounts import total_if
from wardledger.functions.text import (
    normalize_for_comparison,
    normalize_text,
    text_columns,
)
from wardledger.operators.sets import values_to_df, union_all


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `rows_count` for each `table_name`, including 0 for empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = values_to_df(spark, "table_name", list(tables)).withColumn(
        "rows", lit(0)
    )
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("rows_count"))
    )


def non_null_profile(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `total_rows` and a `non_null_<column>` count per column, optionally by group."""
    return df.groupBy(*group_by).agg(
        count("*").alias("total_rows"),
        *[count(name).alias(f"non_null_{name}") for name in columns],
    )


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, blanks, exact distinct count, skew and range for each text and numeric column.

    All columns share one scan and one value count. Text is normalized after that count, so
    normalization runs once per distinct raw value rather than once per row.
    """
    string_columns = text_columns(df)

    def build_cell_expr(name: str, data_type: str) -> str:
        # Keep integers as bigint: large ids would lose precision and collide as doubles.
        target_type = (
            "string"
            if name in string_columns
            else "double" if data_type == "double" else "bigint"
        )
        fields = [
            f"CAST({f'`{name}`' if sql_type == target_type else 'NULL'} AS {sql_type}) AS as_{sql_type}"
            for sql_type in ("string", "bigint", "double")
        ]
        return f"struct('{name}' AS column_name, {', '.join(fields)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(build_cell_expr(*column) for column in df.dtypes)}))"
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(
            "column_name",
            normalize_text("as_string").alias("as_string"),
            "as_bigint",
            "as_double",
        )
        .agg(F.sum("count").alias("rows"))
    )
    all_columns = values_to_df(df.sparkSession, "column_name", df.columns)
    row_count = col("rows")
    numeric_value = coalesce("as_double", col("as_bigint").cast("double"))
    is_not_null = isnotnull("as_string") | numeric_value.isNotNull()
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total_if(~is_not_null, row_count).alias("null_rows"),
            total_if(col("as_string") == "", row_count).alias("blank_rows"),
            count_if(is_not_null).alias("distinct_values"),
            zeroifnull(F.max(when(is_not_null, row_count))).alias("top_value_rows"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return normalized values found in at least `min_share` of the rows, with exact counts.

    The first scan finds candidates using Misra-Gries summaries with `2 / min_share` counters, which
    have no false negatives. The second counts only candidates, so the long tail is never shuffled.
    """
    normalized_df = df.select(
        *[value.cast("string") for value in normalize_for_comparison(df, columns)]
    ).toDF(*columns)
    candidates = normalized_df.freqItems(list(columns), min_share / 2).first()
    candidates_df = normalized_df.select(
        *[
            when(col(name).isin(frequent_values), col(name)).alias(name)
            for name, frequent_values in zip(columns, candidates)
        ]
    )
    return (
        candidates_df.unpivot([], list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .filter(col("rows") / df.agg(count("*")).scalar() >= min_share)
    )


def fingerprint(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order and file layout."""
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in df.columns)
    row_hash = f"CAST(xxhash64({hash_args}) AS decimal(28))"
    row_count, hash_sum = df.selectExpr("count(*)", f"sum({row_hash})").first()
    return f"{row_count}.{hash_sum or 0}"

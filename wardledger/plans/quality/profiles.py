"""Row counts and completeness profiles for the staged lines and the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, lag, when

from wardledger.functions.amounts import total_if
from wardledger.functions.text import normalize_text
from wardledger.hospital import (
    EXPORT_COLUMNS,
    LOAD_KEYS,
    SERIAL_DATE_COLUMNS,
    STAFF_ROLES,
    STAFFS,
    TABLES,
)
from wardledger.operators import profiling
from wardledger.operators.cleaning import convert_serial_dates, project_rename
from wardledger.operators.joins import lookup_optional
from wardledger.sources.tables import read_lines, read_table, repartition_scan


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the seven tables.

    Rows with nulls or orphaned foreign keys are included. An empty table has a count of 0.
    """
    tables = {table.label: read_table(spark, data_dir, table) for table in TABLES}
    return profiling.table_row_counts(tables)


def non_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each ID and staff name column that the loads depend on.

    A line missing one of these may never be loaded. Blank strings count as non-null.
    """
    return profiling.non_null_profile(read_lines(spark, data_dir), LOAD_KEYS)


def staging_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a few staged lines with all fields and converted dates for manual inspection."""
    lines = profiling.preview(read_lines(spark, data_dir).select(*EXPORT_COLUMNS), rows)
    return convert_serial_dates(lines, SERIAL_DATE_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality, skew and numeric range of every export field.

    Distinct counts are exact and use normalized text. `top_value_rows` is the frequency of the
    most common value and helps identify hot keys. Timestamps are not parsed.
    """
    return profiling.profile_columns(
        repartition_scan(read_lines(spark, data_dir).select(*EXPORT_COLUMNS))
    )


def batch_completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's non-null rate per batch, alongside its rate in the previous batch.

    A sudden drop means a source has stopped populating the field. Blank strings count as non-null.
    """
    counts = profiling.non_null_profile(
        read_lines(spark, data_dir), EXPORT_COLUMNS, ["batch_date"]
    )
    id_columns = ["batch_date", "total_rows"]
    column_mapping = {name: name for name in id_columns} | {
        f"non_null_{name}": name for name in EXPORT_COLUMNS
    }
    batch_window = Window.partitionBy("column_name").orderBy("batch_date")
    non_null_rate = col("non_null") / col("total_rows")
    return (
        project_rename(counts, column_mapping)
        .unpivot(id_columns, EXPORT_COLUMNS, "column_name", "non_null")
        .select(
            "batch_date",
            "column_name",
            "total_rows",
            "non_null",
            non_null_rate.alias("filled_share"),
            lag(non_null_rate).over(batch_window).alias("previous_share"),
        )
    )


def staff_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with null, matched and unmatched staff names per batch and role.

    Lookups for unmatched lines will miss until `load_staffs` inserts the `unknown_names`.
    """
    name_counts = (
        read_lines(spark, data_dir)
        .unpivot("batch_date", STAFF_ROLES, "role", "name")
        .groupBy("batch_date", "role", "name")
        .count()
    )
    staffs = read_table(spark, data_dir, STAFFS)
    line_count = col("count")
    is_unmatched = isnotnull("name") & isnull("staff_id")
    return (
        lookup_optional(
            name_counts, staffs, ("name", "staff_name"), "staff_id", "staff_id"
        )
        .groupBy("batch_date", "role")
        .agg(
            total_if(isnull("name"), line_count).alias("null_lines"),
            total_if(isnotnull("staff_id"), line_count).alias("matched_lines"),
            total_if(is_unmatched, line_count).alias("unknown_lines"),
            count_distinct(when(is_unmatched, normalize_text("name"))).alias(
                "unknown_names"
            ),
        )
    )

"""Jobs that compare staged lines with the data already in the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardledger.hospital import (
    BILL_KEY,
    CHARGE_KEY,
    CHARGE_DEFAULTS,
    CHARGE_REQUIRED_COLUMNS,
    MEASURES,
    PATIENTS,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    VISITS,
)
from wardledger.model import Table
from wardledger.operators.cleaning import (
    fill_defaults,
    filter_not_null,
    normalize_text_columns,
)
from wardledger.operators.joins import join_skewed, scope_to_batch
from wardledger.operators.ordered import assign_surrogate_keys
from wardledger.operators.sets import union_all
from wardledger.sources.tables import read_lines, read_table


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load progress of each staged receipt, to detect interrupted loads.

    `progress` identifies the first incomplete step: `no_receipt`, `no_visits`, `no_charges`, or
    `partial` if only some charges are stored. It is `complete` when all of the receipt's distinct
    charges are stored.
    """
    charge_columns = ["so_bien_lai", "ma_dv", *MEASURES]
    lines = filter_not_null(read_lines(spark, data_dir), ["so_bien_lai"])
    details = read_table(spark, data_dir, SERVICE_DETAILS).selectExpr(
        *charge_columns, "false AS staged"
    )
    all_charges = lines.selectExpr(*charge_columns, "true AS staged").union(details)
    coverage = (
        normalize_text_columns(fill_defaults(all_charges, CHARGE_DEFAULTS))
        .groupBy(*charge_columns)
        .agg(bool_or("staged").alias("staged"), bool_or(~col("staged")).alias("stored"))
        .filter("staged")
        .groupBy("so_bien_lai")
        .agg(
            count("ma_dv").alias("charges"),
            count_if(isnotnull("ma_dv") & col("stored")).alias("stored_charges"),
        )
    )
    visit_counts = read_table(spark, data_dir, VISITS).groupBy("so_bien_lai").count()
    receipts = read_table(spark, data_dir, RECEIPTS).selectExpr(
        "so_bien_lai", "true AS found"
    )
    progress = (
        when(isnull("found"), "no_receipt")
        .when(isnull("count"), "no_visits")
        .when(col("stored_charges") == col("charges"), "complete")
        .when(col("stored_charges") == 0, "no_charges")
        .otherwise("partial")
    )
    return (
        coverage.join(visit_counts, "so_bien_lai", "left")
        .join(receipts, "so_bien_lai", "left")
        .withColumns({"visits": zeroifnull("count"), "progress": progress})
        .drop("count", "found")
    )


def scope_details_to_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored charges whose visit matches a staged patient and receipt.

    A load can affect only these rows, so only they need to be compared with the batch or restored
    on rollback.
    """
    details, visits = (
        read_table(spark, data_dir, table) for table in (SERVICE_DETAILS, VISITS)
    )
    return scope_to_batch(
        details, visits, read_lines(spark, data_dir), "visit_id", BILL_KEY
    )


def assign_repeatable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the staged charges.

    Keys start after the stored maximum and follow the sort order of the charge columns, nulls
    first, so they do not depend on the file layout.
    """
    lines = filter_not_null(
        read_lines(spark, data_dir), CHARGE_REQUIRED_COLUMNS
    ).select(*CHARGE_KEY)
    charges = normalize_text_columns(fill_defaults(lines, CHARGE_DEFAULTS)).distinct()
    max_id = (
        read_table(spark, data_dir, SERVICE_DETAILS).agg(F.max("detail_id")).first()[0]
    )
    return assign_surrogate_keys(charges, "new_id", CHARGE_KEY, start=(max_id or 0) + 1)


def unapplied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported changes to stored patients and services, which loads never apply.

    There is one row per key, column and new value, with its line count and first and last batch.
    Text is normalized, and the comparison is null-safe.
    """
    lines = read_lines(spark, data_dir)

    def pair_attribute_values(table: Table) -> DataFrame:
        def to_string_array(alias: str) -> Column:
            return array(
                *[col(name).cast("string") for name in table.attributes]
            ).alias(alias)

        versions = (
            filter_not_null(lines, [table.key])
            .groupBy(*table.columns)
            .agg(
                count("*").alias("lines"),
                F.min("batch_date").alias("first_batch"),
                F.max("batch_date").alias("last_batch"),
            )
        )
        stored = normalize_text_columns(read_table(spark, data_dir, table)).select(
            table.key, to_string_array("stored")
        )
        value_pairs = arrays_zip(
            lit(table.attributes), "stored", to_string_array("new")
        )
        return join_skewed(
            normalize_text_columns(versions), stored, [table.key]
        ).select(
            lit(table.label).alias("table_name"),
            col(table.key).cast("string").alias("key_value"),
            inline(value_pairs).alias("column_name", "stored_value", "new_value"),
            "lines",
            "first_batch",
            "last_batch",
        )

    return (
        union_all(pair_attribute_values(table) for table in (PATIENTS, SERVICES))
        .filter("new_value IS DISTINCT FROM stored_value")
        .groupBy("table_name", "key_value", "column_name", "stored_value", "new_value")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )

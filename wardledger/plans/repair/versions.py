"""Reconciliation of services and receipts that were exported in multiple versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from wardledger.functions.text import normalize_text
from wardledger.functions.times import parse_timestamp
from wardledger.operators.cleaning import filter_not_null, normalize_text_columns
from wardledger.plans.loading.candidates import RECEIPT_FIELDS, parse_receipt_times
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_lines
from wardledger.workspace import resolve_output_folder


def service_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each service's sale price history as an SCD Type 2 table; `valid_to` is exclusive.

    The daily price is the most frequent one, with ties broken by highest price. Lines are
    aggregated by day first, so each window partition has at most one row per date.
    """
    daily_prices = (
        filter_not_null(read_lines(spark, data_dir), ["ma_dv", "gia_ban"])
        .withColumn("valid_from", to_date(parse_timestamp("ngay_thu")))
        .groupBy(normalize_text("ma_dv").alias("ma_dv"), "valid_from", "gia_ban")
        .agg(count("valid_from").alias("lines"))
        .filter("lines > 0")
        .groupBy("ma_dv", "valid_from")
        .agg(max_by("gia_ban", struct("lines", "gia_ban")).alias("gia_ban"))
    )
    service_window = Window.partitionBy("ma_dv").orderBy("valid_from")
    history = (
        daily_prices.withColumn("price_before", lag("gia_ban").over(service_window))
        .filter("gia_ban IS DISTINCT FROM price_before")
        .select(
            "ma_dv",
            row_number().over(service_window).alias("version_no"),
            "gia_ban",
            "valid_from",
            lead("valid_from").over(service_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )
    return write_table(history, resolve_output_folder(spark, output, "prices"))


def consolidate_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row for each receipt with conflicting lines, ready for a corrected load.

    Each column takes its most frequent non-null value, with ties broken by smallest value.
    """
    key_column, *value_columns = RECEIPT_FIELDS
    lines = filter_not_null(read_lines(spark, data_dir), [key_column])
    raw_versions = lines.groupBy(*RECEIPT_FIELDS).count()
    versions = (
        normalize_text_columns(parse_receipt_times(raw_versions))
        .groupBy(*RECEIPT_FIELDS)
        .agg(F.sum("count").alias("lines"))
    )
    # Each grouping set counts one value column; the other value columns are null in its rows.
    value_counts = versions.groupingSets(
        [[key_column, name] for name in value_columns], *RECEIPT_FIELDS
    ).agg(F.sum("lines").alias("votes"), count("*").alias("versions"))
    mode_exprs = [
        min_by(name, when(isnotnull(name), struct(-col("votes"), name))).alias(name)
        for name in value_columns
    ]
    receipts = (
        value_counts.groupBy(key_column)
        .agg(
            expr(f"sum(versions) DIV {len(value_columns)}").alias("versions"),
            *mode_exprs,
        )
        .filter("versions > 1")
    )
    return write_table(receipts, resolve_output_folder(spark, output, "receipts"))

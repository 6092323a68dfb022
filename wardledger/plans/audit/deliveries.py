"""Reports on duplicate and late-arriving lines in the exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, months_between

from wardledger.functions.amounts import total
from wardledger.functions.text import digest
from wardledger.functions.times import truncate_to_month, parse_timestamp
from wardledger.hospital import CHARGE_DEFAULTS, EXPORT_COLUMNS
from wardledger.operators.cleaning import fill_defaults
from wardledger.sources.tables import read_lines, repartition_scan


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's duplicate lines, by the same or earlier batch they first appeared in.

    Lines are duplicates if all fields compare equal, with a missing waiver treated as 0. One line
    from the earliest batch is the original; `repeated_amount` is the total amount of the others.
    """
    lines = fill_defaults(
        repartition_scan(read_lines(spark, data_dir)), CHARGE_DEFAULTS
    )
    line_hash = digest(lines, EXPORT_COLUMNS).alias("line")
    line_counts = lines.groupBy(
        line_hash, "thuc_thu", col("batch_date").alias("repeat_batch")
    ).count()
    # Duplicates are already aggregated, so each window partition has one row per batch.
    first_batch = F.min("repeat_batch").over(Window.partitionBy("line"))
    return (
        line_counts.withColumn("first_batch", first_batch)
        .withColumn("repeats", expr("count - if(repeat_batch = first_batch, 1, 0)"))
        .filter("repeats > 0")
        .groupBy("first_batch", "repeat_batch")
        .agg(
            F.sum("repeats").alias("repeats"),
            count("*").alias("distinct_lines"),
            total(expr("thuc_thu * repeats")).alias("repeated_amount"),
        )
    )


def late_line_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving or resent lines restate each payment month's collections.

    `months_after` is 1 for an on-time export. Resent lines are counted on every delivery, and
    lines without a parseable payment time are excluded.
    """
    monthly_totals = (
        read_lines(spark, data_dir)
        .withColumn("paid_month", truncate_to_month(parse_timestamp("ngay_thu")))
        .groupBy("paid_month", "batch_date")
        .agg(count("paid_month").alias("lines"), total("thuc_thu").alias("collected"))
        .filter("lines > 0")
    )
    cumulative_window = Window.partitionBy("paid_month").orderBy("batch_date")
    return monthly_totals.select(
        "paid_month",
        "batch_date",
        months_between(truncate_to_month("batch_date"), "paid_month")
        .cast("int")
        .alias("months_after"),
        "lines",
        "collected",
        F.sum("collected").over(cumulative_window).alias("collected_to_date"),
    )

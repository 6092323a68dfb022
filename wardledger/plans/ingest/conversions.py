"""Per-line reports of the load's timestamp conversions alongside their source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wardledger.functions.times import serial_time, parse_timestamp
from wardledger.sources.tables import read_lines


def convert_serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's admission and discharge times as both serial dates and timestamps.

    A serial date counts days from 1899-12-30. Dates outside the years 1753 to 9999 become null.
    """
    return read_lines(spark, data_dir).select(
        "so_bien_lai",
        "ngay_vao",
        "ngay_ra",
        serial_time("ngay_vao").alias("admitted_at"),
        serial_time("ngay_ra").alias("discharged_at"),
    )


def parse_payment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's payment time and label it `iso`, `day_first`, `missing` or `unreadable`.

    Loads reject receipts with an unparseable payment time; this identifies the offending values.
    """
    time_format = (
        when(isnull("ngay_thu"), "missing")
        .when(isnull("paid_at"), "unreadable")
        .when(col("ngay_thu").contains("/"), "day_first")
        .otherwise("iso")
    )
    return (
        read_lines(spark, data_dir)
        .select("so_bien_lai", "ngay_thu", parse_timestamp("ngay_thu").alias("paid_at"))
        .withColumn("form", time_format)
    )

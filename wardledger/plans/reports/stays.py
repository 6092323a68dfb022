"""Reports on inpatient stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from wardledger.functions.amounts import total_if
from wardledger.functions.text import normalize_text_or_null
from wardledger.functions.times import seconds_between
from wardledger.hospital import (
    BILL_KEY,
    DIAGNOSIS,
    MAX_STAY_DAYS,
    RECEIPTS,
    MIN_STAY_DAYS,
    VISITS,
)
from wardledger.operators.joins import join_skewed
from wardledger.operators.ordered import add_running_values
from wardledger.operators.statistics import exact_median
from wardledger.sources.tables import read_table
from wardledger.workspace import checkpoint

SECONDS_PER_DAY = 86_400


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read receipts spanning one full day to one year, with the length of stay in `days`."""
    seconds = seconds_between(col("ngay_vao"), col("ngay_ra"))
    days = (seconds.cast("double") / SECONDS_PER_DAY).alias("days")
    return (
        read_table(spark, data_dir, RECEIPTS)
        .select("so_bien_lai", "ngay_vao", "ngay_ra", days)
        .filter(col("days").between(MIN_STAY_DAYS, MAX_STAY_DAYS))
    )


def length_of_stay_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay count and mean, exact median and maximum duration per primary diagnosis code.

    A stay is counted once per distinct code across its visits. Blank codes are excluded.
    """
    visits = read_table(spark, data_dir, VISITS).select("visit_id", "so_bien_lai")
    stay_visits = join_skewed(visits, read_stays(spark, data_dir), ["so_bien_lai"])
    diagnosis_codes = (
        read_table(spark, data_dir, DIAGNOSIS)
        .select("visit_id", normalize_text_or_null("ma_icd").alias("ma_icd"))
        .filter(isnotnull("ma_icd"))
    )
    stays = checkpoint(
        join_skewed(diagnosis_codes, stay_visits, ["visit_id"])
        .select("ma_icd", "so_bien_lai", "days")
        .distinct()
    )
    stay_stats = stays.groupBy("ma_icd").agg(
        count("*").alias("stays"),
        avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    return stay_stats.join(
        exact_median(stays, ["ma_icd"], "days", "median_days"), "ma_icd"
    ).select("ma_icd", "stays", "mean_days", "median_days", "max_days")


def readmissions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find the patient's next admission after each stay and flag those within `within_days` days.

    This is a single-pass as-of join: admission and discharge events are scanned together in
    reverse chronological order, and each discharge is matched to the last admission seen.
    """
    bill_keys = read_table(spark, data_dir, VISITS).select(*BILL_KEY)
    stays = join_skewed(
        bill_keys, read_stays(spark, data_dir), ["so_bien_lai"]
    ).distinct()
    is_discharge = col("leaving")
    events = stays.withColumn("leaving", explode(lit([False, True]))).select(
        *BILL_KEY,
        is_discharge,
        when(is_discharge, col("ngay_ra")).otherwise(col("ngay_vao")).alias("at"),
        when(~is_discharge, struct("so_bien_lai", "ngay_vao")).alias("admission"),
    )
    # On equal timestamps the reverse scan sees discharges first, so only strictly later admissions match.
    with_next_admission = add_running_values(
        events,
        ["ma_bn"],
        ["at", "leaving", "so_bien_lai"],
        previous={"next": "admission"},
        descending=True,
    )
    days_to_next = datediff("next.ngay_vao", "at")
    return with_next_admission.filter(is_discharge).select(
        "ma_bn",
        "so_bien_lai",
        col("at").alias("ngay_ra"),
        col("next.so_bien_lai").alias("next_so_bien_lai"),
        days_to_next.alias("days_to_next"),
        coalesce(days_to_next <= within_days, lit(False)).alias("readmitted"),
    )


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions, discharges and overnight occupancy, including days with no activity.

    Stays are pre-aggregated by admission and discharge date, so the exploded row count depends
    on the date range rather than the number of stays.
    """
    stay_intervals = (
        read_stays(spark, data_dir)
        .groupBy(to_date("ngay_vao").alias("first"), to_date("ngay_ra").alias("last"))
        .count()
    )
    stay_days = stay_intervals.withColumn(
        "census_date", explode(sequence("first", "last"))
    )
    date_spine = stay_intervals.agg(
        sequence(F.min("first"), F.max("last")).alias("days")
    ).select(explode("days").alias("census_date"))
    census_date = col("census_date")
    stay_count = col("count")
    return (
        stay_days.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("census_date")
        .agg(
            total_if(census_date == col("first"), stay_count).alias("admissions"),
            total_if(census_date == col("last"), stay_count).alias("discharges"),
            total_if(census_date < col("last"), stay_count).alias("occupied"),
        )
    )

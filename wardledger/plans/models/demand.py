"""Daily receipt volume forecasts per department.

Each forecast is a linear trend multiplied by a day-of-week seasonal factor. Both are fitted from
exponentially weighted sums. Days without receipts contribute nothing to those sums, so the time
series never need to be zero-filled, regardless of the date range.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from wardledger.functions.text import normalize_text
from wardledger.functions.times import parse_timestamp
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.sets import drop_exact_duplicates
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint

DEPARTMENT_COLUMN = "khoa_phong_chi_dinh"
DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 90
# Regularizes the trend: a slope fitted on about this many days is shrunk by half.
TREND_PRIOR_DAYS = 60
# Receipt count at which department and hospital-wide weekly seasonality get equal weight.
WEEKDAY_PRIOR_RECEIPTS = 200


def forecast_department_load(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return actual and forecast daily receipts per department, holding out the last `days`."""
    lines = filter_not_null(
        read_lines(spark, data_dir), ["so_bien_lai", DEPARTMENT_COLUMN]
    )
    daily_loads = checkpoint(
        drop_exact_duplicates(
            lines.select("so_bien_lai", DEPARTMENT_COLUMN, "ngay_thu")
        )
        .groupBy(
            normalize_text(DEPARTMENT_COLUMN).alias(DEPARTMENT_COLUMN),
            unix_date(to_date(parse_timestamp("ngay_thu"))).alias("day"),
        )
        .agg(count_distinct("so_bien_lai").alias("load"))
    )
    first_day, last_day = daily_loads.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    cutoff = last_day - days
    history = daily_loads.filter(col("day") <= cutoff).withColumn(
        "age", cutoff - col("day")
    )
    return (
        forecast(history, max(cutoff - first_day + 1, 1), days)
        .withColumn("day", cutoff + col("ahead"))
        .join(daily_loads, [DEPARTMENT_COLUMN, "day"], "left")
        .select(
            DEPARTMENT_COLUMN,
            date_from_unix_date("day").alias("paid_on"),
            zeroifnull("load").alias("actual_receipts"),
            col("forecast").alias("forecast_receipts"),
        )
    )


def forecast(history: DataFrame, history_days: int, days: int) -> DataFrame:
    """Return each department's `forecast` for 1 to `days` days `ahead`.

    `history` spans `history_days` and holds each department's `load` only for days with receipts.
    The last day of that period has `age` 0.
    """
    ages = np.arange(history_days)
    weights = 0.5 ** (ages / HALF_LIFE_DAYS)
    total_weight = float(weights.sum())
    mean_age = float(np.average(ages, weights=weights))
    regularized_variance = (
        float(np.average((ages - mean_age) ** 2, weights=weights))
        + TREND_PRIOR_DAYS**2 / 12
    )
    weekday_shares = (
        np.bincount(ages % DAYS_PER_WEEK, weights, DAYS_PER_WEEK) / total_weight
    ).tolist()

    age = col("age")
    weighted_load = col("load") * 0.5 ** (age / HALF_LIFE_DAYS)
    weekday_loads = [
        F.sum(when(age % DAYS_PER_WEEK == day, weighted_load).otherwise(0))
        for day in range(DAYS_PER_WEEK)
    ]
    hospital_shares = history.agg(
        *[try_divide(load, F.sum(weighted_load)) for load in weekday_loads]
    ).first()
    prior_factors = [
        observed / expected if expected and observed is not None else 1.0
        for observed, expected in zip(hospital_shares, weekday_shares)
    ]
    seasonal_factors = [
        (load + WEEKDAY_PRIOR_RECEIPTS * prior)
        / (F.sum(weighted_load) * share + WEEKDAY_PRIOR_RECEIPTS)
        for load, prior, share in zip(weekday_loads, prior_factors, weekday_shares)
    ]
    models = history.groupBy(DEPARTMENT_COLUMN).agg(
        (F.sum(weighted_load) / total_weight).alias("level"),
        (
            F.sum(weighted_load * (mean_age - age))
            / total_weight
            / regularized_variance
        ).alias("growth"),
        array(*seasonal_factors).alias("factors"),
    )

    horizon = col("ahead")
    trend = greatest(col("level") + col("growth") * (mean_age + horizon), lit(0.0))
    return models.withColumn("ahead", explode(sequence(lit(1), lit(days)))).select(
        DEPARTMENT_COLUMN,
        horizon,
        (trend * get("factors", pmod(-horizon, DAYS_PER_WEEK))).alias("forecast"),
    )

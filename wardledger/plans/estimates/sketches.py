"""Estimates from mergeable sketches, which keep shuffle size independent of the line count."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    percentile_approx,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from wardledger.functions.text import normalize_for_comparison, normalize_text
from wardledger.functions.times import parse_timestamp
from wardledger.hospital import (
    LOAD_KEYS,
    STAFF_ROLES,
    VISIT_KEY,
    VISIT_REQUIRED_COLUMNS,
)
from wardledger.operators.cleaning import (
    all_not_null,
    filter_not_null,
    normalize_text_columns,
)
from wardledger.operators.profiling import find_heavy_hitters
from wardledger.sources.tables import read_lines

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
HLL_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each entity type, per batch and cumulatively.

    Use this to size a load before running it. A single scan builds one sketch per batch and entity
    type, and merging them gives the cumulative counts, accurate to within a few percent.
    """

    def build_sketch(
        columns: list[str], required_columns: list[str] | None = None
    ) -> Column:
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        key_hash = xxhash64(*columns, *[isnull(name) for name in columns])
        return hll_sketch_agg(
            when(all_not_null(required_columns or columns), key_hash), HLL_BITS
        )

    entity_sketches = {
        "Patients": build_sketch(["ma_bn"]),
        "Receipts": build_sketch(["so_bien_lai"]),
        "Services": build_sketch(["ma_dv"]),
        "Visits": build_sketch(VISIT_KEY, VISIT_REQUIRED_COLUMNS),
        "Staffs": reduce(hll_union, [build_sketch([role]) for role in STAFF_ROLES]),
    }
    cumulative_window = Window.partitionBy("entity").orderBy("batch_date")
    return (
        normalize_text_columns(
            read_lines(spark, data_dir).select(
                "batch_date", "ma_dv", "nguoi_thu", *VISIT_KEY
            )
        )
        .groupBy("batch_date")
        .agg(*[sketch.alias(entity) for entity, sketch in entity_sketches.items()])
        .unpivot("batch_date", list(entity_sketches), "entity", "sketch")
        .select(
            "batch_date",
            "entity",
            hll_sketch_estimate("sketch").alias("in_batch"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "to_date"
            ),
        )
    )


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and estimated rolling 30-day patient count per department and day.

    Daily distinct counts are not additive, but their sketches can be merged, so each line is read
    once instead of thirty times.
    """
    department = "khoa_phong_chi_dinh"
    rolling_window = (
        Window.partitionBy(department)
        .orderBy(unix_date("paid_on"))
        .rangeBetween(-29, 0)
    )
    patient_count = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return (
        filter_not_null(read_lines(spark, data_dir), ["ma_bn"])
        .withColumn("paid_on", to_date(parse_timestamp("ngay_thu")))
        .groupBy(normalize_text(department).alias(department), "paid_on")
        .agg(
            count("paid_on").alias("lines"),
            hll_sketch_agg("ma_bn", HLL_BITS).alias("sketch"),
        )
        .filter("lines > 0")
        .select(department, "paid_on", "lines", patient_count.alias("patients_30d"))
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the amount billed, by fee group and payer.

    Each estimate is an actual amount from the group, close to the exact rank. Refunds are included.
    """
    group_columns = ["nhom_vien_phi", "doi_tuong"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lines = filter_not_null(read_lines(spark, data_dir), ["so_tien"])
    estimates = percentile_approx(
        "so_tien", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return lines.groupBy(*normalize_for_comparison(lines, group_columns)).agg(
        count("*").alias("lines"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def heavy_join_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys: ids and staff names that appear on at least `share` of all lines.

    A sketch finds the candidates; their `estimated_rows` are then counted exactly.
    """
    heavy_hitters = find_heavy_hitters(read_lines(spark, data_dir), LOAD_KEYS, share)
    return heavy_hitters.toDF("column_name", "key_value", "estimated_rows")

"""Reconciliation of line counts and amounts between the export and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, struct, when

from wardledger.functions.amounts import total, total_if
from wardledger.functions.text import normalize_for_comparison
from wardledger.hospital import (
    BILL_KEY,
    CHARGE_KEY,
    CHARGE_DEFAULTS,
    CHARGE_REQUIRED_COLUMNS,
    SERVICE_DETAILS,
    VISIT_KEY,
    VISIT_REQUIRED_COLUMNS,
    VISITS,
)
from wardledger.operators.cleaning import (
    all_not_null,
    fill_defaults,
    filter_not_null,
    normalize_text_columns,
)
from wardledger.operators.flags import flag_rows
from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import drop_exact_duplicates
from wardledger.plans.reports.charges import join_details_to_visits
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_lines, read_table
from wardledger.workspace import resolve_output_folder


def line_disposition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Total the lines and amounts by batch and disposition, and write out the lines not `kept`.

    Dropped lines are labeled `no_patient`, `no_receipt`, `no_service` or `no_visit`. Among
    duplicates of a charge, one from the earliest batch is `kept` and the others are `collapsed`.
    """
    lines = read_lines(spark, data_dir, position="line")
    charge_lines = fill_defaults(
        filter_not_null(lines, CHARGE_REQUIRED_COLUMNS), CHARGE_DEFAULTS
    )
    bills_with_visits = (
        filter_not_null(lines, VISIT_REQUIRED_COLUMNS).select(*BILL_KEY).distinct()
    )
    lines_without_staff = charge_lines.filter(
        ~all_not_null(VISIT_REQUIRED_COLUMNS)
    ).select(*BILL_KEY, "line")
    lines_without_visit = join_skewed(
        lines_without_staff, bills_with_visits, BILL_KEY, "left_anti"
    )
    # Aggregate to find the first line; a window would put all duplicates of a charge in one task.
    first_lines = (
        charge_lines.groupBy(*normalize_for_comparison(charge_lines, CHARGE_KEY))
        .agg(F.min(struct("batch_date", "line")).alias("first"))
        .select("first.line")
    )

    disposition = (
        when(isnull("ma_bn"), "no_patient")
        .when(isnull("so_bien_lai"), "no_receipt")
        .when(isnull("ma_dv"), "no_service")
        .when(col("unvisited"), "no_visit")
        .when(col("first"), "kept")
        .otherwise("collapsed")
    )
    flags = {"unvisited": lines_without_visit, "first": first_lines}
    flagged_lines = flag_rows(lines, ["line.file", "line.row_index"], flags)
    classified_lines = flagged_lines.withColumn("fate", disposition).drop(
        "line", *flags
    )
    excluded_lines = write_table(
        classified_lines.filter("fate != 'kept'"),
        resolve_output_folder(spark, output, "not-kept"),
    )
    return (
        excluded_lines.unionByName(classified_lines.filter("fate = 'kept'"))
        .groupBy("batch_date", "fate")
        .agg(count("*").alias("lines"), total("thuc_thu").alias("collected"))
    )


def reconcile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each receipt's exported amount with its amount after normalization.

    `normalized = staged - lost - collapsed + multiplied`: lines without a service or a visit are
    dropped, identical lines are deduplicated into one charge, and each charge fans out to every
    visit.
    """
    lines = fill_defaults(read_lines(spark, data_dir), CHARGE_DEFAULTS)
    visit_counts = (
        normalize_text_columns(
            drop_exact_duplicates(
                filter_not_null(lines, VISIT_REQUIRED_COLUMNS).select(*VISIT_KEY)
            )
        )
        .distinct()
        .groupBy(*BILL_KEY)
        .agg(count("*").alias("visits"))
    )
    amount = col("thuc_thu")
    line_count = col("count")
    has_service = isnotnull("ma_dv")
    bill_totals = (
        lines.groupBy(*normalize_for_comparison(lines, CHARGE_KEY))
        .count()
        .groupBy(*BILL_KEY)
        .agg(
            total(amount * line_count).alias("all_lines"),
            total_if(~has_service, amount * line_count).alias("without_service"),
            total_if(has_service, amount * (line_count - 1)).alias("repeats"),
            total_if(has_service, amount).alias("charges"),
        )
    )
    has_visit = isnotnull("visits")
    lost_amount = when(has_visit, col("without_service")).otherwise(col("all_lines"))
    return (
        bill_totals.join(visit_counts, BILL_KEY, "left")
        .groupBy("so_bien_lai")
        .agg(
            total("all_lines").alias("staged"),
            total(lost_amount).alias("lost"),
            total_if(has_visit, col("repeats")).alias("collapsed"),
            total(expr("charges * (visits - 1)")).alias("multiplied"),
            total(expr("charges * visits")).alias("normalized"),
        )
    )


def visit_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overstated collections on receipts with multiple visits for one patient.

    `stored_total` sums every detail row, while `charge_total` sums each distinct charge once.
    """
    visits = read_table(spark, data_dir, VISITS)
    multi_visit_bills = (
        visits.groupBy(*BILL_KEY).agg(count("*").alias("visits")).filter("visits > 1")
    )
    details = read_table(spark, data_dir, SERVICE_DETAILS).drop("so_bien_lai")
    charges = (
        join_details_to_visits(
            details,
            join_skewed(visits, multi_visit_bills, BILL_KEY, "left_semi"),
            "so_bien_lai",
        )
        .groupBy(*CHARGE_KEY)
        .agg(count("*").alias("copies"))
    )
    return (
        charges.unionByName(multi_visit_bills, allowMissingColumns=True)
        .groupBy("ma_bn", "so_bien_lai")
        .agg(
            F.max("visits").alias("visits"),
            total("copies").alias("detail_rows"),
            count("copies").alias("charges"),
            total(expr("thuc_thu * copies")).alias("stored_total"),
            total("thuc_thu").alias("charge_total"),
        )
        .withColumn("overstated", expr("stored_total - charge_total"))
    )

"""Constraint checks for staged lines and existing warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    to_date,
    when,
)

from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_text
from wardledger.hospital import (
    EXPORT_FIELDS,
    MEASURES,
    PATIENTS,
    RECEIPTS,
    SERVICES,
    STAFF_ROLES,
    STAFFS,
    TABLE_BY_LABEL,
    TABLES,
)
from wardledger.model import Field, Table, length_limits
from wardledger.operators.cleaning import (
    filter_not_null,
    normalize_text_columns,
    parse_datetimes,
)
from wardledger.operators.constraints import (
    check_foreign_key,
    check_max_length,
    check_not_null,
)
from wardledger.operators.sets import (
    deduplicate_entities,
    drop_exact_duplicates,
    except_existing,
    merge_insert_only,
    union_all,
)
from wardledger.plans.loading import candidates
from wardledger.sources.tables import read_lines, read_table

# Sentinel serial dates for "unknown", such as 0 or 60, convert to timestamps before this one.
MIN_VALID_TIMESTAMP = "1901-01-01"


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service, patient and receipt primary keys that a load would duplicate.

    `new_versions` counts a key's distinct rows that are not yet stored. Existing patients and
    receipts take precedence and never conflict; existing services conflict if any column changes.
    """
    lines = read_lines(spark, data_dir).drop("batch_date")
    receipt_lines = filter_not_null(lines, ["so_bien_lai", "nguoi_thu"]).select(
        *candidates.RECEIPT_FIELDS
    )
    candidates_by_table = {
        SERVICES: candidates.service_candidates(lines),
        PATIENTS: candidates.patient_candidates(lines),
        RECEIPTS: deduplicate_entities(
            candidates.parse_receipt_times(drop_exact_duplicates(receipt_lines))
        ),
    }

    def find_conflicts(table: Table, versions: DataFrame) -> DataFrame:
        existing = read_table(spark, data_dir, table)
        if table.stored_key_wins:
            new_rows = merge_insert_only(versions, existing, [table.key])
        else:
            new_rows = except_existing(versions, existing, table.columns)
        existing_keys = existing.selectExpr(table.key, "true AS stored")
        return (
            normalize_text_columns(
                new_rows.selectExpr(table.key, "false AS stored").union(existing_keys)
            )
            .groupBy(table.key)
            .agg(count_if("stored").alias("stored_rows"), count("*").alias("rows"))
            .filter("rows > 1")
            .select(
                lit(table.label).alias("table_name"),
                col(table.key).cast("string").alias("key_value"),
                "stored_rows",
                expr("rows - stored_rows").alias("new_versions"),
            )
        )

    return union_all(
        find_conflicts(table, versions)
        for table, versions in candidates_by_table.items()
    )


def check_unique_staff_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff names with multiple spellings that normalize to the same value.

    The spellings differ only in case or trailing spaces. `mentions` counts their occurrences in
    the staged lines, and `staff_id` is null for a name that is not yet stored.
    """
    name_counts = (
        read_lines(spark, data_dir)
        .select(explode(array(*STAFF_ROLES)).alias("staff_name"))
        .filter(isnotnull("staff_name"))
        .groupBy("staff_name")
        .count()
    )
    return (
        name_counts.unionByName(
            read_table(spark, data_dir, STAFFS), allowMissingColumns=True
        )
        .groupBy(normalize_text("staff_name").alias("name"))
        .agg(
            sort_array(collect_set("staff_name")).alias("spellings"),
            total("count").alias("mentions"),
            F.min("staff_id").alias("staff_id"),
        )
        .filter(size("spellings") > 1)
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new patients, services and receipts that have lines missing a required value.

    The required values are patient name, service name, cashier and a parseable payment timestamp.
    `missing_lines` counts the affected lines out of the key's `total_lines`.
    """
    lines = parse_datetimes(read_lines(spark, data_dir), "ngay_thu")
    required_columns = {
        PATIENTS: ["ho_va_ten"],
        SERVICES: ["ten_dich_vu"],
        RECEIPTS: ["ngay_thu", "nguoi_thu"],
    }

    def find_missing_values(table: Table, columns: list[str]) -> DataFrame:
        null_counts = check_not_null(
            filter_not_null(lines, [table.key]), columns, per=[table.key]
        )
        return merge_insert_only(
            null_counts, read_table(spark, data_dir, table), [table.key]
        ).select(
            lit(table.label).alias("table_name"),
            "column_name",
            col(table.key).cast("string").alias("key_value"),
            col("missing_rows").alias("missing_lines"),
            col("rows").alias("total_lines"),
        )

    return union_all(
        find_missing_values(table, columns)
        for table, columns in required_columns.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned values across the nine foreign keys; empty if referential integrity holds.

    `child_rows` counts the rows that contain the value. Null foreign keys are valid.
    """
    tables = {table.label: read_table(spark, data_dir, table) for table in TABLES}

    def find_orphans(table: Table, field: Field) -> DataFrame:
        join_keys = (field.name, TABLE_BY_LABEL[field.refers_to].key)
        return check_foreign_key(
            tables[table.label], tables[field.refers_to], join_keys
        ).selectExpr(
            f"'{table.label}' AS table_name",
            f"'{field.name}' AS column_name",
            f"'{field.refers_to}' AS parent_table",
            f"string({field.name}) AS missing_value",
            "rows AS child_rows",
        )

    return union_all(
        find_orphans(table, field) for table in TABLES for field in table.foreign_keys
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text field's maximum length and the number of lines exceeding its limit.

    Lengths are in code points, excluding trailing spaces. Loads reject rows over the limit.
    """
    return check_max_length(read_lines(spark, data_dir), length_limits(EXPORT_FIELDS))


def check_line_amounts(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Return lines where billed != quantity * price or collected != billed - waived.

    A line is reported if either absolute difference is at least `tolerance`. A null waiver is
    treated as 0; any other null amount makes the corresponding difference null.
    """
    return (
        read_lines(spark, data_dir)
        .selectExpr(
            "batch_date",
            "so_bien_lai",
            "ma_bn",
            "ma_dv",
            "gia_ban",
            *MEASURES,
            "so_tien - so_luong * gia_ban AS billed_gap",
            "thuc_thu - (so_tien - coalesce(mien_giam, 0)) AS collected_gap",
        )
        .filter(greatest(F.abs("billed_gap"), F.abs("collected_gap")) >= tolerance)
    )


def check_receipt_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored receipts with placeholder or out-of-order timestamps.

    The result has one row per receipt and failed check. Payment and admission are compared by
    date, since payment timestamps often have no time component.
    """
    checks = {
        "placeholder": expr(
            f"least(ngay_vao, ngay_ra) < TIMESTAMP_NTZ '{MIN_VALID_TIMESTAMP}'"
        ),
        "discharged_before_admission": col("ngay_ra") < col("ngay_vao"),
        "paid_before_admission": to_date("ngay_thu") < to_date("ngay_vao"),
    }
    failed_check = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return (
        read_table(spark, data_dir, RECEIPTS)
        .select(
            "so_bien_lai",
            failed_check.alias("problem"),
            "ngay_thu",
            "ngay_vao",
            "ngay_ra",
        )
        .filter(isnotnull("problem"))
    )

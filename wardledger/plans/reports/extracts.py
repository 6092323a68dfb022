"""Warehouse extracts for downstream tools: a denormalized table and a sampled warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_text
from wardledger.hospital import (
    DIAGNOSIS,
    PATIENTS,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    STAFFS,
    TABLES,
    VISIT_ROLES,
    VISITS,
)
from wardledger.model import Table
from wardledger.operators.joins import join_skewed, lookup_optional
from wardledger.session import run_concurrently
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_table
from wardledger.workspace import resolve_output_folder


def join_tables(
    spark: SparkSession, data_dir: str, visit_attributes: DataFrame
) -> DataFrame:
    """Left join each detail row to its parent rows and staff names; missing parents yield nulls.

    `visit_attributes` supplies extra columns, with at most one row per `visit_id`. Patients and
    staff names are joined to visits and receipts first, so the details, by far the largest table,
    are shuffled only once by visit and once by receipt.
    """
    tables = {
        table: read_table(spark, data_dir, table)
        for table in TABLES
        if table != DIAGNOSIS
    }

    def add_staff_names(df: DataFrame, roles: list[str]) -> DataFrame:
        for role in roles:
            df = lookup_optional(
                df, tables[STAFFS], (f"{role}_id", "staff_id"), "staff_name", role
            )
        return df

    visits = join_skewed(
        tables[VISITS].drop("so_bien_lai"), tables[PATIENTS], ["ma_bn"], "left"
    )
    visits = add_staff_names(visits, VISIT_ROLES).join(
        visit_attributes, "visit_id", "full"
    )
    receipts = add_staff_names(tables[RECEIPTS], ["nguoi_thu"])
    details = join_skewed(tables[SERVICE_DETAILS], receipts, ["so_bien_lai"], "left")
    details = join_skewed(details, visits, ["visit_id"], "left")
    return join_skewed(details, tables[SERVICES], ["ma_dv"], "left", folded=True)


def denormalize_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seven tables as one wide table with a row per detail.

    Each visit's diagnoses are aggregated into the `icd_codes` array to avoid join fan-out.
    """
    codes_by_visit = (
        read_table(spark, data_dir, DIAGNOSIS)
        .groupBy("visit_id")
        .agg(sort_array(collect_set(normalize_text("ma_icd"))).alias("icd_codes"))
    )
    denormalized = join_tables(spark, data_dir, codes_by_visit).select(
        *SERVICE_DETAILS.columns,
        "ma_bn",
        "ho_va_ten",
        "nam_sinh",
        "khoa_phong_chi_dinh",
        "doi_tuong",
        *VISIT_ROLES,
        "ngay_thu",
        "ngay_vao",
        "ngay_ra",
        "nguoi_thu",
        "ten_dich_vu",
        "nhom_vien_phi",
        "gia_ban",
        coalesce("icd_codes", array()).alias("icd_codes"),
    )
    return write_table(denormalized, resolve_output_folder(spark, output, "wide"))


def sample_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a sample of patients with their child rows and all rows those reference.

    Sampling is deterministic, based on a hash of the patient ID. The output is a folder of seven
    tables that the other jobs can read. Returns row counts for each sampled patient.
    """
    folder = resolve_output_folder(spark, output, "sample")

    def write_sample(table: Table, df: DataFrame) -> DataFrame:
        return write_table(df, folder / f"{table.name}.parquet")

    def write_matching_rows(
        table: Table, join_key: str, values: DataFrame
    ) -> DataFrame:
        """Semi-join the table to `values` on `join_key` and write the result."""
        df = read_table(spark, data_dir, table)
        keys_df = values.toDF(join_key)
        return write_sample(
            table, join_skewed(df, keys_df, [join_key], "left_semi", folded=True)
        )

    hash_fraction = shiftrightunsigned(xxhash64("ma_bn"), 11) / 2**53
    patients = write_sample(
        PATIENTS, read_table(spark, data_dir, PATIENTS).filter(hash_fraction < fraction)
    )
    visits = write_matching_rows(VISITS, "ma_bn", patients.select("ma_bn"))
    diagnoses, details, receipts = run_concurrently(
        spark,
        lambda: write_matching_rows(DIAGNOSIS, "visit_id", visits.select("visit_id")),
        lambda: write_matching_rows(
            SERVICE_DETAILS, "visit_id", visits.select("visit_id")
        ),
        lambda: write_matching_rows(
            RECEIPTS, "so_bien_lai", visits.select("so_bien_lai").distinct()
        ),
    )
    visit_staff_ids = visits.select(
        explode(array(*[f"{role}_id" for role in VISIT_ROLES]))
    )
    staff_ids = visit_staff_ids.union(receipts.select("nguoi_thu_id"))
    run_concurrently(
        spark,
        lambda: write_matching_rows(
            SERVICES, "ma_dv", details.select("ma_dv").distinct()
        ),
        lambda: write_matching_rows(STAFFS, "staff_id", staff_ids.distinct()),
    )
    return _count_rows_per_patient(patients, visits, diagnoses, details)


def _count_rows_per_patient(
    patients: DataFrame, visits: DataFrame, diagnoses: DataFrame, details: DataFrame
) -> DataFrame:
    counts_by_visit = (
        diagnoses.selectExpr("visit_id", "false AS is_detail")
        .union(details.selectExpr("visit_id", "true"))
        .groupBy("visit_id")
        .agg(
            count_if(~col("is_detail")).alias("diagnoses"),
            count_if("is_detail").alias("details"),
        )
    )
    return (
        visits.join(counts_by_visit, "visit_id", "left")
        .unionByName(patients.select("ma_bn"), allowMissingColumns=True)
        .groupBy("ma_bn")
        .agg(
            count("visit_id").alias("visits"),
            total("diagnoses").alias("diagnoses"),
            total("details").alias("details"),
        )
    )

"""Load one table at a time into a writable copy, resolving references against the stored tables.

Each job returns the inserted rows. Rejected rows go to the copy's quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardledger.hospital import (
    DIAGNOSIS,
    PATIENTS,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    STAFFS,
    VISITS,
)
from wardledger.model import Table
from wardledger.operators.admission import BATCH_COLUMN
from wardledger.plans.loading import candidates
from wardledger.plans.loading.load import new_load_name
from wardledger.plans.loading.provisioning import create_writable_copy
from wardledger.sinks.inserts import insert_candidates
from wardledger.sources.tables import read_lines, read_table


def _read_as_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir).drop(BATCH_COLUMN)


def _insert(
    df: DataFrame,
    table: Table,
    data_dir: str,
    output: str | None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    warehouse = create_writable_copy(df.sparkSession, data_dir, output, [table])
    load_name = new_load_name()
    insert_candidates(warehouse, table, df, load_name, parents=parents)
    return warehouse.rows(table).read_part(load_name).select(*table.columns)


def load_staffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new names from the four staff role columns and assign them ids.

    Names that match after normalization are one person, stored under the lexicographically
    smallest spelling.
    """
    df = candidates.staff_candidates(_read_as_single_batch(spark, data_dir))
    return _insert(df, STAFFS, data_dir, output)


def load_services(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new services. A changed price is a conflicting version of its code and is rejected."""
    df = candidates.service_candidates(_read_as_single_batch(spark, data_dir))
    return _insert(df, SERVICES, data_dir, output)


def load_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new patients whose lines are consistent. Existing patients are never updated.

    If a new id has conflicting versions, all are rejected, as the correct one cannot be determined.
    """
    df = candidates.patient_candidates(_read_as_single_batch(spark, data_dir))
    return _insert(df, PATIENTS, data_dir, output)


def load_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new receipts that have a known cashier and consistent lines, parsing their times.

    Different representations of the same timestamp do not conflict. A receipt without a parseable
    payment time is rejected.
    """
    staffs = read_table(spark, data_dir, STAFFS)
    df = candidates.receipt_candidates(_read_as_single_batch(spark, data_dir), staffs)
    return _insert(df, RECEIPTS, data_dir, output)


def load_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new visits with known staff, without checking the patient and receipt foreign keys.

    A visit is a distinct combination of patient, receipt, three staff, department and payer. The
    ordering doctor and receptionist must be known; an unknown performing doctor is left null.
    """
    staffs = read_table(spark, data_dir, STAFFS)
    df = candidates.visit_candidates(_read_as_single_batch(spark, data_dir), staffs)
    return _insert(df, VISITS, data_dir, output)


def load_diagnosis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new diagnoses for existing visits.

    Each line joins to every visit of its patient and receipt. A diagnosis is inserted even if all
    five of its fields are null.
    """
    visits = read_table(spark, data_dir, VISITS)
    df = candidates.diagnosis_candidates(_read_as_single_batch(spark, data_dir), visits)
    return _insert(df, DIAGNOSIS, data_dir, output)


def load_service_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new charges for existing visits and services.

    A null waiver defaults to 0. Lines are deduplicated, and each joins to every visit of its
    patient and receipt.
    """
    visits = read_table(spark, data_dir, VISITS)
    df = candidates.detail_candidates(_read_as_single_batch(spark, data_dir), visits)
    parents = {SERVICES.label: read_table(spark, data_dir, SERVICES)}
    return _insert(df, SERVICE_DETAILS, data_dir, output, parents)

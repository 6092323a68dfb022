"""Jobs that load `billing_lines` into all seven tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, zeroifnull

from wardledger.hospital import DIAGNOSIS, MEASURES, STAFF_ROLES, VISITS
from wardledger.model import Table
from wardledger.operators.cleaning import normalize_text_columns
from wardledger.operators.profiling import table_row_counts
from wardledger.operators.sets import union_all
from wardledger.plans.loading.load import LoadOptions, load_lines, new_load_name
from wardledger.plans.loading.provisioning import open_warehouse, create_writable_copy
from wardledger.plans.loading.summaries import (
    batch_summary,
    load_summary,
    rejection_summary,
)
from wardledger.plans.reports.extracts import join_tables
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_lines


class LoadStopped(Exception):
    """Raised to deliberately interrupt a load."""


def _load_into_copy(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    options: LoadOptions = LoadOptions(),
) -> tuple[Warehouse, str]:
    warehouse = create_writable_copy(spark, data_dir, output)
    load_name = new_load_name()
    load_lines(warehouse, read_lines(spark, data_dir), load_name, options)
    return warehouse, load_name


def load_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lines as one batch into a copy of the stored tables and summarize the changes.

    Existing rows are skipped, and rows that fail validation are quarantined. The load is
    idempotent: a second run with the same `output` inserts nothing.
    """
    return load_summary(*_load_into_copy(spark, data_dir, output)).drop("held_back")


def load_majority_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lines, resolving each key conflict in favor of the most frequent version.

    The default load rejects a new patient with two addresses, along with all their visits and
    charges; this load accepts the patient. Ties go to the version that sorts first, and existing
    rows still take precedence.
    """
    load_result = _load_into_copy(
        spark, data_dir, output, LoadOptions(majority_wins=True)
    )
    return load_summary(*load_result).drop("held_back")


def load_rejection_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the lines and count rejected rows by table and rule, to help prioritize fixes."""
    return rejection_summary(*_load_into_copy(spark, data_dir, output))


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load in strict mode, where a single violation rejects a table's entire insert.

    Later tables still load against the rows actually stored, so rejections cascade to child tables.
    """
    load_result = _load_into_copy(spark, data_dir, output, LoadOptions(strict=True))
    return load_summary(*load_result).selectExpr(
        "table_name",
        "inserted + rejected + held_back AS pending",
        "rejected AS violations",
        "if(rejected > 0, 'refused', 'loaded') AS status",
        "inserted",
        "rows_after",
    )


def backfill_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse in one pass, as if each batch had been loaded on arrival."""
    warehouse = open_warehouse(spark, output)
    lines = read_lines(spark, data_dir)
    load_lines(warehouse, lines, new_load_name(), LoadOptions(by_batch=True))
    return batch_summary(warehouse, lines)


def normalize_staged_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the lines into a new warehouse and return each charge joined on its foreign keys.

    Text columns are normalized. `diagnoses` is the number of diagnosis rows for the charge's visit.
    """
    warehouse = open_warehouse(spark, output)
    load_lines(warehouse, read_lines(spark, data_dir), new_load_name())
    diagnosis_counts = (
        warehouse.read(DIAGNOSIS).groupBy("visit_id").agg(count("*").alias("diagnoses"))
    )
    charges = join_tables(spark, warehouse.data_dir, diagnosis_counts).select(
        "detail_id",
        "visit_id",
        "ma_bn",
        "ho_va_ten",
        "so_bien_lai",
        "ngay_thu",
        *STAFF_ROLES,
        "khoa_phong_chi_dinh",
        "doi_tuong",
        "ma_dv",
        "gia_ban",
        *MEASURES,
        zeroifnull("diagnoses").alias("diagnoses"),
    )
    return normalize_text_columns(charges)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt, resume and rerun a load, counting rows after each run.

    The first run is interrupted after its visits are written but before they are published. Each
    run reopens the warehouse and relies only on the on-disk state and the input lines, which the
    load is named after.
    """

    def interrupt_at_visits(table: Table) -> None:
        if table == VISITS:
            raise LoadStopped

    location = create_writable_copy(spark, data_dir, output).location
    row_counts = [_get_table_sizes(Warehouse(spark, location), 0)]
    for run_no, before_publish in enumerate([interrupt_at_visits, None, None], start=1):
        warehouse = Warehouse(spark, location)
        options = LoadOptions(before_publish=before_publish)
        with suppress(LoadStopped):
            load_lines(warehouse, read_lines(spark, data_dir), "billing_lines", options)
        row_counts.append(_get_table_sizes(warehouse, run_no))

    rows_before = lag("rows_after").over(
        Window.partitionBy("table_name").orderBy("run_no")
    )
    inserted = (col("rows_after") - rows_before).alias("inserted")
    run_summary = union_all(row_counts).select(
        "run_no", "table_name", inserted, "rows_after"
    )
    return run_summary.filter("run_no > 0")


def _get_table_sizes(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Return each table's row count, based on the currently published files."""
    counts = table_row_counts(
        {table.label: warehouse.read(table) for table in warehouse.tables}
    )
    return counts.selectExpr(
        f"{run_no} AS run_no", "table_name", "rows_count AS rows_after"
    )

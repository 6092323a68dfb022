"""End-to-end pipeline from a folder of raw export files to the seven validated tables."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.folders import Folder
from wardledger.hospital import EXPORT_COLUMNS, LOAD_KEYS
from wardledger.operators.profiling import fingerprint, non_null_profile, preview
from wardledger.plans.ingest.staging import (
    OUTCOME_COLUMN,
    STAGED,
    StagingArea,
    parse_exports,
)
from wardledger.plans.loading.load import LoadOptions, load_lines, new_load_name
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.plans.loading.summaries import load_summary
from wardledger.session import run_concurrently
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.archive import unpack_archive
from wardledger.sources.files import many_small_files, read_files
from wardledger.sources.tables import read_archive
from wardledger.workspace import resolve_output_folder, create_scratch_folder, stage


@dataclass(frozen=True)
class NormalizationResult:
    """The result of `normalize_folder`.

    `counts` holds each table's total and rejected row counts, `preview` a sample of ten staged
    lines, and `profile` the non-null count of each id and staff name column; the last two are also
    saved in the warehouse. `set_aside` holds the quarantined files and records.
    """

    warehouse: Warehouse
    counts: DataFrame
    preview: DataFrame
    profile: DataFrame
    set_aside: StagingArea


def normalize_folder(
    spark: SparkSession,
    exports_dir: str,
    location: str,
    load_name: str | None = None,
    options: LoadOptions = LoadOptions(),
    encoding: str = "UTF-16",
    numbered: bool = False,
) -> NormalizationResult:
    """Load the files in `exports_dir` as one batch into the warehouse at `location`.

    The warehouse is created if it does not exist. Bad files, bad records and rejected rows are
    quarantined and do not fail the run. Files are parsed once, into a staging table that is
    released at the end. See `load_lines` and `read_files` for the other arguments.
    """
    load_name = load_name or new_load_name()
    files = read_files(Folder(spark, exports_dir), numbered)
    warehouse = open_warehouse(spark, location)
    quarantine = StagingArea(warehouse.folder / "quarantine" / "exports")
    with ExitStack() as stack:
        with many_small_files(spark):
            parsed = stack.enter_context(stage(parse_exports(files, encoding)))
        lines = parsed.filter(col(OUTCOME_COLUMN) == STAGED).select(*EXPORT_COLUMNS)
        rejected = parsed.filter(col(OUTCOME_COLUMN) != STAGED)
        warehouse.claim(
            load_name, "files", fingerprint(rejected.drop("file_id", "path"))
        )
        sample, profile, *_ = run_concurrently(
            spark,
            lambda: warehouse.record("preview", preview(lines), load_name),
            lambda: warehouse.record(
                "profile", non_null_profile(lines, LOAD_KEYS), load_name
            ),
            lambda: quarantine.add(rejected, load_name),
            lambda: load_lines(warehouse, lines, load_name, options),
        )
    counts = load_summary(warehouse, load_name).selectExpr(
        "table_name", "rows_after AS rows_count", "rejected"
    )
    return NormalizationResult(warehouse, counts, sample, profile, quarantine)


def normalize_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the archived export files and return each table's total and rejected row counts.

    Runs the full `normalize_folder` pipeline on files restored from the `export_files` table.
    """
    location = resolve_output_folder(spark, output, "warehouse").path
    with create_scratch_folder(spark, "exports") as exports_folder:
        unpack_archive(read_archive(spark, data_dir), exports_folder)
        return normalize_folder(
            spark, exports_folder.path, location, numbered=True
        ).counts

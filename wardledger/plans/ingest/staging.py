"""Parsing of export files into staged lines, with bad files and records quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    expr,
    isnotnull,
    isnull,
    regexp_extract,
    size,
    to_json,
    when,
)

from wardledger.folders import Folder
from wardledger.functions.amounts import total_if
from wardledger.hospital import EXPORT_COLUMNS, EXPORT_FIELDS, SERIAL_DATE_COLUMNS
from wardledger.operators.admission import BATCH_COLUMN
from wardledger.operators.cleaning import convert_serial_dates
from wardledger.sinks.parts import AppendTable
from wardledger.sources.archive import unpack_archive
from wardledger.sources.documents import explode_json_records, read_documents
from wardledger.sources.files import many_small_files, read_files
from wardledger.sources.records import extract_typed_fields
from wardledger.sources.tables import read_archive
from wardledger.workspace import resolve_output_folder, create_scratch_folder

OUTCOME_COLUMN = "outcome"
STAGED = "staged"
BAD_RECORD = "bad_record"
BAD_FILE = "bad_file"
NO_RECORDS = "no_records"

_STAGED_FIELDS = ", ".join(
    f"{field.name} {'timestamp_ntz' if field.name in SERIAL_DATE_COLUMNS else field.data_type}"
    for field in EXPORT_FIELDS
)
_SCHEMA = (
    f"file_id bigint, path string, record_no bigint, {_STAGED_FIELDS}, "
    f"reason string, bad_values string, {OUTCOME_COLUMN} string"
)


def parse_exports(files: DataFrame, encoding: str = "UTF-16") -> DataFrame:
    """Parse files into one row per record, or per file without records, each with an `outcome`.

    A record with invalid numbers is a `bad_record` and lists them in `bad_values`. A file that is
    unreadable, or has null content because it is `hidden`, is a `bad_file`. Both have a `reason`.
    No shuffle is required.
    """
    documents = read_documents(files.withColumn("hidden", isnull("content")), encoding)
    documents = documents.withColumn("reason", expr("if(hidden, 'hidden', reason)"))
    records = explode_json_records(documents, "file_id", "path", "reason")
    typed_records = convert_serial_dates(
        extract_typed_fields(records, EXPORT_FIELDS), SERIAL_DATE_COLUMNS
    )
    has_bad_numbers = size("bad_numbers") > 0
    outcome = (
        when(isnotnull("reason"), BAD_FILE)
        .when(isnull("record_no"), NO_RECORDS)
        .when(has_bad_numbers, BAD_RECORD)
        .otherwise(STAGED)
    )
    return typed_records.select(
        "file_id",
        "path",
        "record_no",
        *EXPORT_COLUMNS,
        when(has_bad_numbers, "bad_number").otherwise(col("reason")).alias("reason"),
        when(has_bad_numbers, to_json("bad_numbers")).alias("bad_values"),
        outcome.alias(OUTCOME_COLUMN),
    )


class StagingArea:
    """The staging table and its quarantine, stored as partitions of one folder.

    Both are written in a single pass over the files and published with a single rename.
    """

    def __init__(self, folder: Folder) -> None:
        self._parts = AppendTable(folder, _SCHEMA)

    def add(self, parsed: DataFrame, part_name: str) -> None:
        """Append rows from `parse_exports` as the part `part_name`, unless it already exists."""
        self._parts.append(parsed, part_name, partition_by=[OUTCOME_COLUMN])

    def _read(self, outcome: str, *columns: str, part: str | None = None) -> DataFrame:
        df = self._parts.read_part(part) if part else self._parts.read()
        return df.filter(col(OUTCOME_COLUMN) == outcome).select("file_id", *columns)

    def lines(self, part: str | None = None, dated: bool = False) -> DataFrame:
        """Return the staged lines of one part or all parts, with their file id and record number.

        If `dated` is set, add `batch_date` from each source file's `batch_date=<day>` folder.
        """
        lines = self._read(STAGED, "path", "record_no", *EXPORT_COLUMNS, part=part)
        batch_date = regexp_extract("path", f"/{BATCH_COLUMN}=([^/]+)/", 1).cast("date")
        return (lines.withColumn(BATCH_COLUMN, batch_date) if dated else lines).drop(
            "path"
        )

    def files_without_records(self) -> DataFrame:
        """Return the `path` of each file that is unreadable or contains no records."""
        return (
            self._parts.read()
            .filter(col(OUTCOME_COLUMN).isin(BAD_FILE, NO_RECORDS))
            .select("path")
        )

    def bad_files(self) -> DataFrame:
        """Return the unreadable files with their failure reasons."""
        return self._read(BAD_FILE, "path", "reason")

    def bad_records(self) -> DataFrame:
        """Return the quarantined records with their invalid numeric values."""
        return self._read(BAD_RECORD, "path", "record_no", "reason", "bad_values")

    def reasons(self) -> DataFrame:
        """Count the quarantined files and records by reason."""
        return (
            self._parts.read()
            .filter(isnotnull("reason"))
            .groupBy(OUTCOME_COLUMN, "reason")
            .count()
        )

    def files(self) -> DataFrame:
        """Return each file's accepted flag, staged and dropped counts, and amount collected."""
        is_staged = col(OUTCOME_COLUMN) == STAGED
        return (
            self._parts.read()
            .groupBy("file_id")
            .agg(
                every(col(OUTCOME_COLUMN) != BAD_FILE).alias("accepted"),
                count_if(is_staged).alias("staged"),
                count_if(col(OUTCOME_COLUMN) == BAD_RECORD).alias("dropped"),
                total_if(is_staged, col("thuc_thu")).alias("collected"),
            )
        )


def stage_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the archived export files and return the staging table.

    Each record becomes a line with its `file_id`, a 1-based `record_no` and the typed export
    fields; duplicates are kept. Unreadable files and records with invalid numbers are quarantined
    alongside the table, so one bad delivery does not block the others.
    """
    staging = StagingArea(resolve_output_folder(spark, output, "staging"))
    with create_scratch_folder(spark, "exports") as export_folder, many_small_files(
        spark
    ):
        unpack_archive(read_archive(spark, data_dir), export_folder)
        staging.add(
            parse_exports(read_files(export_folder, numbered=True)), "export_files"
        )
    return staging.lines()

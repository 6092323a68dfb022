"""Reports on export files before they are staged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnull,
    length,
    lit,
    map_from_arrays,
    min_by,
    sha2,
    struct,
    try_element_at,
    when,
)

from wardledger.hospital import EXPORT_FIELDS
from wardledger.operators.joins import join_skewed
from wardledger.sinks.parts import write_table
from wardledger.sources.documents import explode_json_records, read_documents
from wardledger.sources.records import find_value_problems, list_keys
from wardledger.sources.tables import read_archive, repartition_scan
from wardledger.workspace import checkpoint, resolve_output_folder


def _read_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(
        repartition_scan(
            read_archive(spark, data_dir).select("file_id", "content"), run=1
        )
    )


def repair_export_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair each file's JSON brackets and report its status, size, checksum and record count.

    Valid documents are written to the `outcome=repaired` partition; the other files are listed
    with their failure reason under `outcome=quarantined`.
    """
    is_valid = isnull("reason")
    documents = _read_archived_documents(spark, data_dir).select(
        "file_id",
        "status",
        length("document").cast("bigint").alias("n_chars"),
        sha2("document", 256).alias("sha256"),
        array_size("records").cast("bigint").alias("records"),
        when(is_valid, col("document")).alias("document"),
        "reason",
        when(is_valid, "repaired").otherwise("quarantined").alias("outcome"),
    )
    written = write_table(
        documents, resolve_output_folder(spark, output, "documents"), ["outcome"]
    )
    return written.select("file_id", "status", "n_chars", "sha256", "records")


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte-identical duplicates of earlier files, each with the id of the first delivery.

    Files are compared by SHA-256, so their content is never shuffled.
    """
    files = read_archive(spark, data_dir).select(
        "file_id",
        "received_at",
        sha2("content", 256).alias("sha256"),
        length("content").cast("bigint").alias("n_bytes"),
    )
    files = checkpoint(files)
    originals = (
        files.groupBy("sha256")
        .agg(
            min_by("file_id", struct("received_at", "file_id")).alias(
                "original_file_id"
            ),
            count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
    )
    return (
        join_skewed(files, originals, ["sha256"])
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "n_bytes", "deliveries")
    )


def export_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in the readable files to detect schema drift.

    `column_name` is null for keys that staging ignores.
    """
    records = explode_json_records(_read_archived_documents(spark, data_dir), "file_id")
    counts_per_file = (
        list_keys(records, "file_id")
        .groupBy("json_key", "json_type", "file_id")
        .count()
    )
    key_counts = counts_per_file.groupBy("json_key", "json_type").agg(
        F.sum("count").alias("records"), count("*").alias("files")
    )
    key_to_column = map_from_arrays(
        lit([field.json_key for field in EXPORT_FIELDS]),
        lit([field.name for field in EXPORT_FIELDS]),
    )
    column_name = try_element_at(key_to_column, col("json_key")).alias("column_name")
    return key_counts.select("json_key", "json_type", column_name, "records", "files")


def export_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid value (`not_scalar`, `bad_number` or `too_long`) with its location.

    Staging reads non-scalars as null, drops records with invalid numbers and truncates overlong
    values. Missing keys and nulls are not errors, and unreadable files are skipped.
    """
    records = explode_json_records(_read_archived_documents(spark, data_dir), "file_id")
    return find_value_problems(records, EXPORT_FIELDS, "file_id", "record_no")

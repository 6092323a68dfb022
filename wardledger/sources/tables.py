"""Readers for the jobs' input tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from wardledger.folders import Folder
from wardledger.hospital import EXPORT_COLUMNS, EXPORT_FIELDS
from wardledger.model import Table, to_ddl_schema

LINES_SCHEMA = f"{to_ddl_schema(EXPORT_FIELDS)}, batch_date date"
ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, content binary"
)

# By default, a file stream ignores files more than a week older than the newest one.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(schema).parquet(path)
    _require_columns(spark, path, df.columns)
    return df


def _require_columns(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Raise if the table is missing a column, which Spark would otherwise read as all null."""
    try:
        actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing := [name for name in columns if name not in actual_columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def read_lines(
    spark: SparkSession, data_dir: str, position: str | None = None
) -> DataFrame:
    """Read `billing_lines`: typed but uncleaned export records, with their export's arrival date.

    Lines have no primary key. `position` names an extra column identifying each by file and row.
    """
    lines_df = _read(spark, data_dir, "billing_lines", LINES_SCHEMA)
    position_expr = f"struct(_metadata.row_index, xxhash64(_metadata.file_path) AS file) AS {position}"
    return lines_df.selectExpr(
        *EXPORT_COLUMNS, "batch_date", *([position_expr] if position else [])
    )


def stream_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly added files of `billing_lines`.

    A multi-file batch lands in a single micro-batch if its `batch_date=<day>` folder is moved into
    the table atomically and `files_per_batch` is not set.
    """
    table_dir = Folder(spark, data_dir) / "billing_lines.parquet"
    reader = spark.readStream.schema(LINES_SCHEMA).options(**ALL_FILES_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only as a glob pattern.
    pattern = (
        table_dir.path
        if table_dir.exists()
        else f"{data_dir}/{{billing_lines.parquet}}"
    )
    lines_df = reader.parquet(pattern)
    _require_columns(spark, table_dir.path, lines_df.columns)
    return lines_df


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `export_files`: the raw bytes of every delivered file, one row per delivery."""
    return _read(spark, data_dir, "export_files", ARCHIVE_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a warehouse or from a copy of one."""
    return _read(spark, data_dir, table.name, table.schema).selectExpr(*table.columns)


def repartition_scan(scan_df: DataFrame, run: int = 1024) -> DataFrame:
    """Repartition a scan with too few row groups across all cores before expensive per-row work.

    Rows move in chunks of `run` consecutive rows, so a receipt's lines stay together for partial
    aggregation. A large input already has enough parallelism and is returned unchanged. A job to
    count non-empty partitions runs only when the number of splits is close to the number of cores.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    nonempty_partitions_df = scan_df.select(spark_partition_id()).distinct()
    if num_splits > 2 * num_cores or (
        num_splits > num_cores / 2 and nonempty_partitions_df.count() > num_cores / 2
    ):
        return scan_df
    # Scan order is deterministic, so a retried task assigns rows to the same partitions.
    return scan_df.repartition(
        num_cores, expr(f"monotonically_increasing_id() DIV {run}")
    )

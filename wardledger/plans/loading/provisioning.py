"""Create the hospital warehouse and import existing tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from wardledger.hospital import TABLES
from wardledger.model import Table
from wardledger.operators.sets import union_all
from wardledger.session import map_concurrently
from wardledger.sinks.catalog import register_tables
from wardledger.sinks.warehouse import Warehouse, create_warehouse
from wardledger.sources.tables import read_table
from wardledger.workspace import checkpoint, resolve_output_folder

# Name of the part that holds the rows imported from a pre-existing table.
IMPORT_PART_NAME = "imported"


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open or create the hospital warehouse at `location`; by default, create a new one."""
    return create_warehouse(
        spark, TABLES, resolve_output_folder(spark, location, "warehouse").path
    )


def import_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table] = TABLES
) -> None:
    """Idempotently import tables from `data_dir`, preserving ids and skipping validation."""

    def import_table(table: Table) -> None:
        warehouse.append_rows(
            read_table(warehouse.spark, data_dir, table), table, IMPORT_PART_NAME
        )

    map_concurrently(warehouse.spark, import_table, tables)


def create_writable_copy(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    tables: Sequence[Table] = TABLES,
) -> Warehouse:
    """Return a warehouse seeded with the tables in `data_dir`."""
    warehouse = open_warehouse(spark, location)
    import_tables(warehouse, data_dir, tables)
    return warehouse


def provision_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the warehouse lifecycle in a temporary database: create, load, create again, reset.

    Returns each column's catalog metadata after the reset, with its non-null count after the
    second create (which preserves all data) and its table's row count after the reset (zero).
    """
    location = resolve_output_folder(spark, None, "warehouse").path
    database = f"wardledger_{uuid4().hex}"

    def provision(reset: bool = False) -> Warehouse:
        warehouse = create_warehouse(spark, TABLES, location, reset)
        register_tables(warehouse, database, replace=reset)
        return warehouse

    try:
        import_tables(provision(), data_dir)
        provision()
        before_reset = checkpoint(_describe_catalog(spark, database))
        provision(reset=True)
        after_reset = checkpoint(_describe_catalog(spark, database))
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

    join_keys = ["table_name", "column_name"]
    retained_counts = before_reset.select(
        *join_keys, col("filled").alias("values_kept")
    )
    return after_reset.join(retained_counts, join_keys).select(
        *join_keys,
        "position",
        "data_type",
        "required",
        "refers_to",
        "values_kept",
        col("rows").alias("rows_after_reset"),
    )


def _describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return each column's type, constraints, non-null count (`filled`) and row count (`rows`)."""

    def describe_table(label: str) -> DataFrame:
        df = spark.table(f"{database}.{label}")
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata["required"]).alias("required"),
                lit(field.metadata.get("refers_to")).cast("string").alias("refers_to"),
                count(field.name).alias("filled"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        table_stats = df.agg(
            count("*").alias("rows"), array(*column_stats).alias("columns")
        )
        return table_stats.select(
            lit(label).alias("table_name"), "rows", inline("columns")
        )

    return union_all(describe_table(table.label) for table in TABLES)

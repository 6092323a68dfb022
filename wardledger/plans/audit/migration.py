"""Data comparison between two warehouses, such as a legacy one and its replacement."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.hospital import TABLES
from wardledger.operators.comparison import compare_tables
from wardledger.plans.loading.load import LoadOptions, load_lines, new_load_name
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.sources.tables import read_lines, read_table


def compare_warehouses(spark: SparkSession, left_dir: str, right_dir: str) -> DataFrame:
    """Count each table's `in_both`, `only_left` and `only_right` rows, ignoring surrogate keys."""
    left_tables, right_tables = (
        {table.label: read_table(spark, folder, table) for table in TABLES}
        for folder in (left_dir, right_dir)
    )
    return compare_tables(TABLES, left_tables, right_tables)


def compare_with_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the staged lines and count differences from the stored one.

    `only_stored` rows would be lost by switching to the rebuild, and `only_rebuilt` rows were never
    loaded. Surrogate keys differ between the two, so they are resolved to natural keys first.
    """
    rebuilt = open_warehouse(spark, output)
    load_lines(
        rebuilt,
        read_lines(spark, data_dir),
        new_load_name(),
        LoadOptions(by_batch=True),
    )
    return compare_warehouses(spark, data_dir, rebuilt.data_dir).withColumnsRenamed(
        {"only_left": "only_stored", "only_right": "only_rebuilt"}
    )

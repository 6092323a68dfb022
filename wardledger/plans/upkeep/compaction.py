"""Compaction of the small files left by repeated loads into fewer large, sorted files."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    pmod,
    when,
    xxhash64,
)

from wardledger.functions.amounts import total
from wardledger.model import Table
from wardledger.operators.sets import union_all
from wardledger.plans.loading.load import new_load_name
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.session import map_concurrently
from wardledger.sinks.parts import PART_COLUMN
from wardledger.sinks.warehouse import Warehouse, publish_next_generation
from wardledger.sources.tables import read_table

TARGET_FILE_BYTES = 128 << 20


def compact(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> Warehouse:
    """Rewrite all rows into files of about `file_bytes` and publish them as the next generation.

    Each table is range-partitioned by its lookup column so that later loads can skip most files.
    The replaced files are retired along with their generation.
    """

    def repartition_and_sort(table: Table) -> DataFrame:
        append_table = warehouse.rows(table)
        num_files = max(ceil(append_table.folder.size() / file_bytes), 1)
        partitioned_df = (
            append_table.read()
            .drop(PART_COLUMN)
            .repartitionByRange(num_files, table.lookup)
        )
        return partitioned_df.sortWithinPartitions(table.lookup)

    compacted_tables = {
        table: repartition_and_sort(table) for table in warehouse.tables
    }
    return publish_next_generation(
        warehouse, compacted_tables, f"compacted-{new_load_name()}"
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, appends: int = 8
) -> DataFrame:
    """Populate a warehouse in several appends, compact it, and compare the two generations.

    `changed_rows` counts rows present in only one generation. `lookup_values` sums the lookup
    column's per-file distinct counts, so it equals the table's distinct count if no files overlap.
    """
    before = open_warehouse(spark, output)

    def populate_table(table: Table) -> None:
        df = read_table(spark, data_dir, table)
        bucket = pmod(xxhash64(table.key), appends)
        for bucket_id in range(appends):
            before.append_rows(
                df.filter(bucket == bucket_id), table, f"append-{bucket_id}"
            )

    map_concurrently(spark, populate_table, before.tables)
    after = compact(before)
    return union_all(
        map_concurrently(
            spark,
            lambda table: _summarize_compaction(table, before, after),
            after.tables,
        )
    )


def _summarize_compaction(
    table: Table, before: Warehouse, after: Warehouse
) -> DataFrame:
    before_df, after_df = (
        warehouse.read(table).withColumns(
            {"side": lit(side), "file": input_file_name()}
        )
        for warehouse, side in ((before, -1), (after, 1))
    )
    combined_df = before_df.unionByName(after_df)
    file_stats = combined_df.groupBy("side", "file").agg(
        count("*").alias("rows"), count_distinct(table.lookup).alias("values")
    )
    row_diffs = combined_df.groupBy(*table.columns).agg(
        F.abs(F.sum("side")).alias("changed")
    )
    is_compacted = col("side") == 1
    return file_stats.unionByName(
        row_diffs.select("changed"), allowMissingColumns=True
    ).select(
        lit(table.label).alias("table_name"),
        total(when(is_compacted, col("rows"))).alias("rows_count"),
        total(when(is_compacted, col("values"))).alias("lookup_values"),
        total("changed").alias("changed_rows"),
        count_if(~is_compacted).alias("files_before"),
        count_if(is_compacted).alias("files_after"),
    )

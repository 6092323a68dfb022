"""Data-driven validation of how the flat export is normalized into tables."""

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger.hospital import EXPORT_COLUMNS, PATIENTS, SERVICE_DETAILS, VISITS
from wardledger.model import Table
from wardledger.operators.decomposition import split_table, collect_key_evidence
from wardledger.operators.dependencies import measure_dependencies, find_minimal_keys
from wardledger.session import map_concurrently
from wardledger.sources.tables import read_lines, read_table, repartition_scan

CANDIDATE_KEYS = ["ma_bn", "so_the", "so_bien_lai", "ma_dv", "loai_vien_phi", "ma_icd"]


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies from each candidate key to every other export field.

    A field belongs in a table only if the table's key determines it. See `measure_dependencies`
    for the metrics.
    """
    lines = repartition_scan(read_lines(spark, data_dir).select(*EXPORT_COLUMNS))
    return measure_dependencies(lines, CANDIDATE_KEYS)


def propose_normal_form(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Infer tables, keys and foreign keys from the staged lines, returning one row per column.

    A column's `role` is `key`, `reference` or `attribute`. `agreement` is the fraction of repeated
    key values whose lines agree on the column; dirty data needs a `threshold` below 1. Columns not
    determined by any key remain in the `lines` table.
    """
    lines = read_lines(spark, data_dir).select(*EXPORT_COLUMNS)
    return _rows_to_df(
        spark,
        split_table("lines", EXPORT_COLUMNS, *collect_key_evidence(lines), threshold),
        "table_name string, column_name string, role string, refers_to string, "
        "agreement double, table_rows bigint",
    )


def discover_minimal_keys(
    spark: SparkSession, data_dir: str, percent: int = 95
) -> DataFrame:
    """Find the minimal approximate keys of each large table, excluding its primary key column.

    A column set qualifies if its distinct count is at least `percent` of the table's row count.
    """

    def find_approximate_keys(table: Table) -> list[tuple]:
        df = read_table(spark, data_dir, table).select(*table.attributes)
        row_count = df.count()
        keys = (
            find_minimal_keys(repartition_scan(df), ceil(row_count * percent / 100))
            if row_count
            else {}
        )
        return [
            (table.label, ",".join(sorted(key)), len(key), n, row_count)
            for key, n in keys.items()
        ]

    keys_per_table = map_concurrently(
        spark, find_approximate_keys, [PATIENTS, VISITS, SERVICE_DETAILS]
    )
    return _rows_to_df(
        spark,
        [key for keys in keys_per_table for key in keys],
        "table_name string, key_columns string, key_size int, "
        "distinct_values bigint, total_rows bigint",
    )


def _rows_to_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    names = StructType.fromDDL(schema).names
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)

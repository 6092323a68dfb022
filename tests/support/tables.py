"""Read and write Parquet input tables as lists of dictionaries."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.plain_values import fold, written_time
from wardledger.hospital import TABLES
from wardledger.sources.tables import ARCHIVE_SCHEMA, LINES_SCHEMA

SCHEMAS = {
    "billing_lines": LINES_SCHEMA,
    "export_files": ARCHIVE_SCHEMA,
    **{table.name: table.schema for table in TABLES},
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the schema of `table_name`. Missing values are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def read_folded_lines(data_dir: str) -> list[dict]:
    """Read the billing lines, normalize their strings and add the payment date as `paid_on`."""
    lines = []
    for line in read_rows(data_dir, "billing_lines"):
        paid_at = written_time(line["ngay_thu"])
        lines.append(
            {name: fold(line[name]) for name in line}
            | {"paid_on": paid_at and paid_at.date()}
        )
    return lines

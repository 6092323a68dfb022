"""Reading a written warehouse back and comparing it with the plain one."""

from tests.support.plain_load import PlainWarehouse, resolve_surrogate_keys
from wardledger.hospital import TABLES
from wardledger.sinks.warehouse import Warehouse


def read_warehouse_rows(warehouse: Warehouse) -> dict[str, list[dict]]:
    """The rows of every table, by label."""
    return {
        t.label: [row.asDict() for row in warehouse.read(t).collect()] for t in TABLES
    }


def assert_same_tables(
    warehouse: Warehouse, plain: PlainWarehouse, started_from: str | None = None
) -> None:
    """The tables mean the same, earlier rows are untouched, and new ids follow without a gap."""
    written = read_warehouse_rows(warehouse)
    earlier = PlainWarehouse(started_from).rows
    assert resolve_surrogate_keys(written) == resolve_surrogate_keys(plain.rows)
    for table in TABLES:
        by_key = {row[table.key]: row for row in written[table.label]}
        assert all(by_key[row[table.key]] == row for row in earlier[table.label])
        if table.assigned_key:
            assert by_key.keys() == {row[table.key] for row in plain.rows[table.label]}

"""Tests for compaction, warehouse merges and batch rollback against a pure-Python reference."""

from collections import defaultdict

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.plain_load import (
    PlainWarehouse,
    group_by_batch,
    resolve_surrogate_keys,
)
from tests.support.plain_values import fold, normalize_values
from tests.support.tables import read_rows
from tests.support.warehouses import read_warehouse_rows
from wardledger.hospital import SERVICES, STAFFS, TABLES
from wardledger.plans.upkeep.compaction import compact, compact_warehouse
from wardledger.plans.upkeep.merging import merge_warehouses
from wardledger.plans.upkeep.withdrawal import withdraw_batch
from wardledger.sinks.inserts import insert_candidates
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_table


def reference_merge(data_dir: str) -> tuple[PlainWarehouse, list[tuple]]:
    """Return the merged warehouse and a (table, key, outcome, stored ID) row per imported key."""
    reference = PlainWarehouse(data_dir)
    id_mappings = {}
    report = []
    for table in TABLES:
        versions, valid_rows = defaultdict(set), {}
        for row in read_rows(data_dir, table.name.replace("stored", "imported")):
            versions[fold(row[table.key])].add(
                normalize_values(map(row.get, table.columns))
            )
        versions.pop(None, None)
        for key, (values, *conflicts) in versions.items():
            row = dict(zip(table.columns, values))
            fk_fields = [
                f
                for f in table.foreign_keys
                if f.refers_to in id_mappings and row[f.name] is not None
            ]
            remapped = {
                field.name: id_mappings[field.refers_to].get(row[field.name])
                for field in fk_fields
            }
            if not conflicts and None not in remapped.values():
                valid_rows[key] = row | remapped

        existing_keys = {row[table.key] for row in reference.rows[table.label]}
        reference.insert(table, list(valid_rows.values()))
        join_keys = [table.key] if table.stored_key_wins else table.content
        rows_desc = sorted(
            reference.rows[table.label], key=lambda row: row[table.key], reverse=True
        )
        min_keys = {
            normalize_values(map(row.get, join_keys)): row[table.key]
            for row in rows_desc
        }
        key_mapping = {
            key: min_keys.get(normalize_values(map(row.get, join_keys)))
            for key, row in valid_rows.items()
        }
        if table.assigned_key:
            id_mappings[table.label] = key_mapping
        for key in versions:
            match = key_mapping.get(key)
            outcome = (
                "rejected"
                if match is None
                else "skipped" if match in existing_keys else "inserted"
            )
            stored_id = match if table.assigned_key and outcome == "skipped" else None
            report.append((table.label, str(key), outcome, stored_id))
    return reference, report


def test_warehouse_merge_remaps_surrogate_keys(spark, sample_dir, tmp_path):
    reference, expected = reference_merge(sample_dir)
    report = merge_warehouses(spark, sample_dir, str(tmp_path)).collect()
    assert_rows_equal([row[:4] for row in report], expected)

    warehouse = Warehouse(spark, str(tmp_path))
    assert resolve_surrogate_keys(
        read_warehouse_rows(warehouse)
    ) == resolve_surrogate_keys(reference.rows)
    for table in TABLES:
        table_report = [row for row in report if row.table_name == table.label]
        inserted = reference.rows[table.label][len(read_rows(sample_dir, table.name)) :]
        new_ids = {row[table.key] for row in inserted if table.assigned_key}
        assert {row.new_id for row in table_report} - {None} == new_ids
        rejected = spark.read.parquet(
            f"{warehouse.data_dir}/reports/rejected_{table.name}"
        ).collect()
        assert all(row.reason for row in rejected)
        assert {str(fold(row[0])) for row in rejected if row[0] is not None} == {
            row.key_value for row in table_report if row.outcome == "rejected"
        }


def test_rollback_matches_loading_only_remaining_batches(spark, odd_dir, tmp_path):
    batches = group_by_batch(read_rows(odd_dir, "billing_lines"))
    first_date = min(batches)
    full_load = PlainWarehouse()
    partial_load = PlainWarehouse()
    for day, lines in batches.items():
        full_load.load(lines)
        partial_load.load([] if day == first_date else lines)
    old = resolve_surrogate_keys(full_load.rows)
    new = resolve_surrogate_keys(partial_load.rows)

    counts = withdraw_batch(
        spark, odd_dir, str(tmp_path), first_date.isoformat()
    ).collect()

    diffs = {
        name: [old[name], old[name] - new[name], new[name] - old[name], new[name]]
        for name in old
    }
    assert_rows_equal(
        counts, [(name, *[rows.total() for rows in diffs[name]]) for name in diffs]
    )
    assert any(row.added for row in counts) and any(row.removed for row in counts)
    after = read_warehouse_rows(Warehouse(spark, str(tmp_path)))
    before = {
        t.label: read_table(spark, f"{tmp_path}/generation=1", t).collect()
        for t in TABLES
    }
    assert resolve_surrogate_keys(after) == new
    for table in (table for table in TABLES if table.assigned_key):
        before_by_key = {row[table.key]: row.asDict() for row in before[table.label]}
        retained = [
            row for row in after[table.label] if row[table.key] <= max(before_by_key)
        ]
        assert all(row == before_by_key[row[table.key]] for row in retained)
        assert len(retained) == (old[table.label] & new[table.label]).total()


def test_compaction_preserves_rows_and_id_sequence(spark, odd_dir, tmp_path):
    report_df = compact_warehouse(spark, odd_dir, str(tmp_path), appends=3)
    stored = {table: read_rows(odd_dir, table.name) for table in TABLES}
    assert_rows_equal(
        report_df.drop("files_before"),
        [
            (t.label, len(rows), len({row[t.lookup] for row in rows}), 0, 1)
            for t, rows in stored.items()
        ],
    )

    warehouse = compact(Warehouse(spark, str(tmp_path)), file_bytes=1000)
    service_files = (
        warehouse.read(SERVICES)
        .selectExpr("ma_dv", "input_file_name() AS file")
        .collect()
    )
    files_in_key_order = [row.file for row in sorted(service_files)]
    assert (
        files_in_key_order == sorted(files_in_key_order)
        and len(set(files_in_key_order)) > 1
    )
    assert warehouse.rows(STAFFS).has("append-0")
    insert_candidates(
        warehouse, STAFFS, spark.sql("SELECT 'newcomer' AS staff_name"), "later"
    )
    (inserted_row,) = warehouse.rows(STAFFS).read_part("later").collect()
    assert inserted_row.staff_id == max(row["staff_id"] for row in stored[STAFFS]) + 1


@pytest.mark.parametrize("job", [compact_warehouse, withdraw_batch])
def test_empty_tables_report_zero_counts(spark, empty_dir, job):
    report = job(spark, empty_dir).collect()
    assert len(report) == len(TABLES) and not any(any(row[1:]) for row in report)

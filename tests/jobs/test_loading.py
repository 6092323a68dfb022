"""The seven-table loads, against a row-by-row load in plain Python."""

from collections import Counter

import pytest

from tests.support import plain_exports
from tests.support.compare import assert_rows_equal
from tests.support.plain_load import (
    PlainWarehouse,
    group_by_batch,
    resolve_surrogate_keys,
)
from tests.support.plain_values import normalize_values
from tests.support.runs import run_all
from tests.support.tables import read_rows
from tests.support.warehouses import assert_same_tables, read_warehouse_rows
from wardledger.hospital import MEASURES, TABLES, VISIT_ROLES
from wardledger.plans.audit.migration import compare_with_rebuild
from wardledger.plans.loading.all_tables import (
    backfill_batches,
    load_all_or_nothing,
    load_incremental,
    load_majority_versions,
    load_rejection_reasons,
    normalize_staged_lines,
    resume_interrupted_load,
)
from wardledger.plans.loading.normalize import normalize_export
from wardledger.plans.loading.provisioning import provision_warehouse
from wardledger.sinks.warehouse import Warehouse
from wardledger.streaming.loads import stream_incremental_load

LOAD_JOBS = [
    compare_with_rebuild,
    stream_incremental_load,
    backfill_batches,
    normalize_export,
    normalize_staged_lines,
    load_incremental,
    load_majority_versions,
    load_all_or_nothing,
]


@pytest.fixture(scope="module")
def loads(spark, data_dir, tmp_path_factory):
    """What each load returned, and the warehouse that it left."""
    folder = tmp_path_factory.mktemp("loads")

    def run(job) -> tuple[list, Warehouse]:
        location = str(folder / job.__name__)
        return job(spark, data_dir, location).collect(), Warehouse(spark, location)

    return run_all(run, LOAD_JOBS)


def get_row_counts(plain: PlainWarehouse) -> dict[str, int]:
    return {label: len(rows) for label, rows in plain.rows.items()}


def test_exports_are_normalized_into_seven_tables(loads, data_dir):
    records = plain_exports.enumerate_records(read_rows(data_dir, "export_files"))
    lines = [
        line for *_, record in records if (line := plain_exports.staged_line(record))
    ]
    plain = PlainWarehouse()
    counts = plain.load(lines)

    report, warehouse = loads[normalize_export].result()

    assert_rows_equal(
        report,
        [
            (label, size, counts[label]["rejected"])
            for label, size in get_row_counts(plain).items()
        ],
    )
    assert_same_tables(warehouse, plain)


@pytest.mark.parametrize("job", [load_incremental, load_majority_versions])
def test_incremental_load_adds_only_new_valid_rows(loads, data_dir, job):
    plain = PlainWarehouse(data_dir, majority=job is load_majority_versions)
    before = get_row_counts(plain)
    counts = plain.load(read_rows(data_dir, "billing_lines"))

    report, warehouse = loads[job].result()

    assert_rows_equal(
        report,
        [
            (
                label,
                before[label],
                counts[label]["inserted"],
                counts[label]["rejected"],
                size,
            )
            for label, size in get_row_counts(plain).items()
        ],
    )
    assert_same_tables(warehouse, plain, data_dir)


def test_rejection_reasons_count_the_quarantine(spark, odd_dir, tmp_path):
    report = load_rejection_reasons(spark, odd_dir, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    every = Counter()
    only = Counter()
    for table in TABLES:
        for row in warehouse.quarantine(table).read().collect():
            rules = [
                (table.label, *rule.split(":"), None)[:3]
                for rule in row.reason.split(",")
            ]
            every.update(rules)
            only.update(rules if len(rules) == 1 else [])
    assert len({rule for _, rule, _ in every}) == 5
    assert_rows_equal(report, [(*rule, every[rule], only[rule]) for rule in every])


def test_strict_load_refuses_whole_tables(loads, data_dir):
    plain = PlainWarehouse(data_dir)
    counts = plain.load(read_rows(data_dir, "billing_lines"), strict=True)

    report, warehouse = loads[load_all_or_nothing].result()

    assert_rows_equal(
        report,
        [
            (
                label,
                count["pending"],
                count["rejected"],
                "refused" if count["rejected"] else "loaded",
                count["inserted"],
                len(plain.rows[label]),
            )
            for label, count in counts.items()
        ],
    )
    assert_same_tables(warehouse, plain, data_dir)


def test_backfill_equals_loading_batch_by_batch(loads, data_dir):
    plain = PlainWarehouse()
    expected = [
        (day, label, count["inserted"], count["rejected"], len(plain.rows[label]))
        for day, lines in group_by_batch(read_rows(data_dir, "billing_lines")).items()
        for label, count in plain.load(lines).items()
    ]

    report, warehouse = loads[backfill_batches].result()

    assert_rows_equal(report, expected)
    assert_same_tables(warehouse, plain)
    for table in TABLES:
        if table.assigned_key:
            rows = (
                warehouse.rows(table).read().select(table.key, "batch_date").collect()
            )
            days = [day for _, day in sorted(rows)]
            assert days == sorted(days)


def test_a_rebuild_is_compared_without_regard_to_ids(loads, data_dir):
    plain = PlainWarehouse()
    for lines in group_by_batch(read_rows(data_dir, "billing_lines")).values():
        plain.load(lines)
    stored = resolve_surrogate_keys(PlainWarehouse(data_dir).rows)
    rebuilt = resolve_surrogate_keys(plain.rows)

    report, _ = loads[compare_with_rebuild].result()

    assert_rows_equal(
        report,
        [
            (label, (old & new).total(), (old - new).total(), (new - old).total())
            for label, old, new in zip(stored, stored.values(), rebuilt.values())
        ],
    )


def test_streamed_load_equals_loading_batch_by_batch(loads, data_dir):
    plain = PlainWarehouse(data_dir)
    before = get_row_counts(plain)
    totals = {table.label: Counter() for table in TABLES}
    for lines in group_by_batch(read_rows(data_dir, "billing_lines")).values():
        for label, count in plain.load(lines).items():
            totals[label] += count

    report, warehouse = loads[stream_incremental_load].result()

    assert_rows_equal(
        report,
        [
            (
                label,
                before[label],
                totals[label]["inserted"],
                totals[label]["rejected"],
                size,
            )
            for label, size in get_row_counts(plain).items()
        ],
    )
    assert_same_tables(warehouse, plain, data_dir)


def test_stopped_load_is_finished_by_running_it_again(spark, odd_dir, tmp_path):
    plain = PlainWarehouse(odd_dir)
    before = get_row_counts(plain)
    counts = plain.load(read_rows(odd_dir, "billing_lines"))
    finished_in = dict(zip(before, [1, 1, 1, 1, 2, 2, 2]))

    assert_rows_equal(
        resume_interrupted_load(spark, odd_dir, str(tmp_path)),
        [
            (
                run,
                label,
                size - before[label] if run == finished_in[label] else 0,
                size if run >= finished_in[label] else before[label],
            )
            for run in (1, 2, 3)
            for label, size in get_row_counts(plain).items()
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_tables(warehouse, plain, odd_dir)
    for table in TABLES:
        assert (
            warehouse.quarantine(table).read().count()
            == counts[table.label]["rejected"]
        )


def test_charges_are_read_back_through_their_keys(loads, data_dir):
    charges, warehouse = loads[normalize_staged_lines].result()

    plain = PlainWarehouse()
    plain.load(read_rows(data_dir, "billing_lines"))
    assert_same_tables(warehouse, plain)

    written = read_warehouse_rows(warehouse)
    by_key = {
        t.label: {normalize_values([row[t.key]]): row for row in written[t.label]}
        for t in TABLES
    }
    names = {row["staff_id"]: row["staff_name"] for row in written["Staffs"]}
    diagnoses = Counter(row["visit_id"] for row in written["Diagnosis"])

    def followed(detail: dict) -> tuple:
        visit = by_key["Visits"][(detail["visit_id"],)]
        receipt = by_key["Receipts"][(detail["so_bien_lai"],)]
        return (
            detail["detail_id"],
            visit["visit_id"],
            visit["ma_bn"],
            by_key["Patients"][(visit["ma_bn"],)]["ho_va_ten"],
            receipt["so_bien_lai"],
            receipt["ngay_thu"],
            names[receipt["nguoi_thu_id"]],
            *[names.get(visit[f"{role}_id"]) for role in VISIT_ROLES],
            visit["khoa_phong_chi_dinh"],
            visit["doi_tuong"],
            detail["ma_dv"],
            by_key["Services"][normalize_values([detail["ma_dv"]])]["gia_ban"],
            *[detail[name] for name in MEASURES],
            diagnoses[visit["visit_id"]],
        )

    assert_rows_equal(
        charges,
        [normalize_values(followed(detail)) for detail in written["ServiceDetails"]],
    )


def test_provisioning_keeps_rows_until_a_reset(spark, odd_dir):
    stored = {table: read_rows(odd_dir, table.name) for table in TABLES}
    expected = [
        (
            table.label,
            field.name,
            position,
            field.data_type,
            field.required,
            field.refers_to,
            sum(row[field.name] is not None for row in rows),
            0,
        )
        for table, rows in stored.items()
        for position, field in enumerate(table.fields, start=1)
    ]

    described = provision_warehouse(spark, odd_dir).collect()

    assert_rows_equal(described, expected)
    assert len(described) == 46
    assert sum(column.required for column in described) == 18
    assert sum(column.refers_to is not None for column in described) == 9

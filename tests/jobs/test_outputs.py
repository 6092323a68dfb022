"""Tests for job side outputs and constraint checks on stored tables."""

import random
from datetime import date, datetime

from tests.support.compare import assert_rows_equal
from tests.support.reads import ShuffleBytesTracker
from tests.support.tables import read_rows, write_tables
from wardledger.hospital import RECEIPTS, VISITS
from wardledger.plans.audit.reconciliation import line_disposition
from wardledger.plans.matching.aliases import merge_staff_aliases
from wardledger.plans.quality.rules import check_warehouse_rules
from wardledger.plans.repair.patients import upsert_patients


def test_dropped_lines_are_written_with_disposition(spark, odd_dir, tmp_path):
    output = str(tmp_path / "lines")
    expected_df = (
        line_disposition(spark, odd_dir, output)
        .filter("fate != 'kept'")
        .drop("collected")
    )
    assert_rows_equal(
        spark.read.parquet(output).groupBy("batch_date", "fate").count(),
        expected_df.collect(),
    )


def test_line_disposition_does_not_shuffle_full_rows(spark, no_broadcasts, tmp_path):
    rng, day = random.Random(1), date(2023, 2, 1)
    charge = {
        "ma_bn": 1,
        "ma_dv": "A",
        "thuc_thu": 1.0,
        "nguoi_tiep_nhan": "r",
        "batch_date": day,
    }
    # Use random synthetic addresses so that compression cannot hide a full-row shuffle.
    lines = [
        charge
        | {
            "so_bien_lai": n,
            "bac_si_chi_dinh": doctor,
            "dia_chi": rng.randbytes(999).hex(),
        }
        for n, doctor in [*[(n, "d") for n in range(2000)], (0, None), (2000, None)]
    ]
    data_dir = write_tables(tmp_path, billing_lines=lines)
    output = str(tmp_path / "lines")

    with ShuffleBytesTracker(spark) as shuffle_bytes:
        dispositions = line_disposition(spark, data_dir, output).collect()

    counts = {"kept": 2000, "collapsed": 1, "no_visit": 1}
    assert_rows_equal(
        dispositions,
        [(day, disposition, n, float(n)) for disposition, n in counts.items()],
    )
    assert_rows_equal(
        spark.read.parquet(output).select("dia_chi", "fate"),
        [(lines[-2]["dia_chi"], "collapsed"), (lines[-1]["dia_chi"], "no_visit")],
    )
    assert shuffle_bytes.count < 300 * len(lines)


def test_staff_merge_remaps_all_foreign_keys(spark, odd_dir, tmp_path):
    merges = merge_staff_aliases(spark, odd_dir, str(tmp_path)).collect()
    survivor_ids = {row.staff_id: row.survivor_id for row in merges}

    written_ids = [row["staff_id"] for row in read_rows(str(tmp_path), "stored_staffs")]
    assert (
        sorted(written_ids)
        == sorted(set(survivor_ids.values()))
        != sorted(survivor_ids)
    )
    for table in (RECEIPTS, VISITS):
        staff_columns = [
            field.name for field in table.fields if field.refers_to == "Staffs"
        ]
        expected = [
            row
            | {name: survivor_ids.get(row[name], row[name]) for name in staff_columns}
            for row in read_rows(odd_dir, table.name)
        ]
        actual = read_rows(str(tmp_path), table.name)
        assert_rows_equal(map(dict.values, actual), map(dict.values, expected))


def test_patient_upsert_is_idempotent(spark, tmp_path):
    lines = [
        {"ma_bn": patient_id, "ho_va_ten": name, "batch_date": date(2023, 2, 1)}
        for patient_id, name in [(1, "Mới"), (2, "Hai"), (3, None)]
    ]
    stored = [{"ma_bn": 1, "ho_va_ten": "Cũ"}]
    data_dir = write_tables(
        tmp_path / "tables", billing_lines=lines, stored_patients=stored
    )
    output = tmp_path / "output"
    columns = ["ma_bn", "ho_va_ten", "action"]

    first_df, second_df = (
        upsert_patients(spark, data_dir, str(output)) for _ in range(2)
    )

    assert_rows_equal(
        first_df.select(*columns), [(1, "Mới", "updated"), (2, "Hai", "inserted")]
    )
    assert_rows_equal(
        second_df.select(*columns), [(1, "Mới", "unchanged"), (2, "Hai", "unchanged")]
    )
    quarantine_df = spark.read.parquet(str(output / "quarantine" / "part=1"))
    assert_rows_equal(
        quarantine_df.select("ma_bn", "reason"), [(3, "missing:ho_va_ten")]
    )


def test_audit_detects_every_constraint_violation_type(spark, tmp_path):
    # These synthetic tables deliberately violate their constraints.
    staff = [(1, "An"), (1, "an "), (None, "x" * 256), (3, None), (4, None)]
    data_dir = write_tables(
        tmp_path,
        stored_staffs=[{"staff_id": key, "staff_name": name} for key, name in staff],
        stored_receipts=[
            {"so_bien_lai": 1, "ngay_thu": datetime(2023, 1, 5), "nguoi_thu_id": 2}
        ],
    )

    assert_rows_equal(
        check_warehouse_rules(spark, data_dir),
        [
            ("Staffs", "staff_id", "primary_key", 3),
            ("Staffs", "staff_name", "unique", 2),
            ("Staffs", "staff_name", "required", 2),
            ("Staffs", "staff_name", "max_length", 1),
            ("Receipts", "nguoi_thu_id", "foreign_key", 1),
        ],
    )

"""Tests that a batch rollback recomputes affected receipts and leaves the rest untouched."""

import random
from datetime import date

from tests.support.plain_load import (
    PlainWarehouse,
    group_by_batch,
    resolve_surrogate_keys,
)
from tests.support.reads import ShuffleBytesTracker, RowsRead
from tests.support.tables import read_rows, write_tables
from tests.support.warehouses import read_warehouse_rows
from wardledger.hospital import SERVICE_DETAILS
from wardledger.plans.loading.load import load_lines
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.plans.upkeep.withdrawal import (
    BY_BATCH_OPTIONS,
    roll_back_batch,
    withdraw_batch,
)
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_lines

WRONG, LATER = date(2023, 2, 1), date(2023, 3, 1)


def make_line(receipt_id: int, day: date, **fields: object) -> dict:
    """Build a valid billing line with synthetic names, applying `fields` as overrides."""
    patient = {"ma_bn": 1, "ho_va_ten": "An"}
    service = {"ma_dv": "A", "ten_dich_vu": "Exam"}
    staff = {"nguoi_thu": "Binh", "bac_si_chi_dinh": "Chi", "nguoi_tiep_nhan": "Dung"}
    payment = {
        "so_bien_lai": receipt_id,
        "ngay_thu": "2023-01-05 10:00:00",
        "batch_date": day,
    }
    return patient | service | staff | payment | fields


def test_rollback_recomputes_only_affected_receipts(spark, no_broadcasts, tmp_path):
    rng = random.Random(1)
    # After the rollback, patient 2 and service B have two conflicting versions and are rejected.
    lines = [
        make_line(1, WRONG, ma_bn=2, ma_dv="B"),
        *[make_line(n, LATER, ma_bn=2, nam_sinh=n) for n in (2, 3)],
        *[make_line(n, LATER, ma_dv="b ", gia_ban=n) for n in (4, 5)],
        *[make_line(6, day) for day in (WRONG, LATER)],
        # Use random synthetic diagnoses so that compression cannot hide the shuffle volume.
        *[
            make_line(n, LATER, chuan_doan=rng.randbytes(120).hex())
            for n in range(7, 3000)
        ],
    ]
    data_dir = write_tables(tmp_path, billing_lines=lines)
    location = str(tmp_path / "warehouse")
    warehouse = open_warehouse(spark, location)
    staged_df = read_lines(spark, data_dir)
    expected = PlainWarehouse()
    expected.load(group_by_batch(read_rows(data_dir, "billing_lines"))[LATER])

    with ShuffleBytesTracker(spark) as load_shuffle:
        load_lines(warehouse, staged_df, "all", BY_BATCH_OPTIONS)
    with ShuffleBytesTracker(spark) as rollback_shuffle:
        counts = roll_back_batch(warehouse, staged_df, WRONG).collect()

    actual = Warehouse(spark, location)
    assert resolve_surrogate_keys(
        read_warehouse_rows(actual)
    ) == resolve_surrogate_keys(expected.rows)
    removed = {row.table_name: row.removed for row in counts}
    assert (removed["Receipts"], removed["Visits"], removed["ServiceDetails"]) == (
        1,
        3,
        5,
    )
    assert rollback_shuffle.count < load_shuffle.count / 4
    assert not any(
        row.removed or row.added
        for row in roll_back_batch(actual, staged_df, WRONG).collect()
    )


def test_rollback_handles_edge_cases_with_bounded_scan_count(spark, tmp_path):
    num_duplicates = 20_000
    # The bad batch blocks a later version of patient 2. Null keys do not mark rows as affected.
    lines = [
        make_line(1, WRONG, ma_bn=2, nam_sinh=1950, bac_si_thuc_hien="Em"),
        make_line(2, LATER, ma_bn=2, nam_sinh=1960, bac_si_thuc_hien="EM "),
        *[make_line(None, day) for day in (WRONG, LATER)],
        *[
            make_line(3, day, ma_bn=None, ma_dv=None, nguoi_thu=None)
            for day in (WRONG, LATER)
        ],
        *[{"batch_date": day} for day in (WRONG, LATER)],
        *[make_line(4, LATER)] * num_duplicates,
    ]
    data_dir = write_tables(tmp_path, billing_lines=lines)
    location = str(tmp_path / "warehouse")
    expected = PlainWarehouse()
    expected.load(group_by_batch(read_rows(data_dir, "billing_lines"))[LATER])

    with RowsRead(spark) as rows_read:
        withdraw_batch(spark, data_dir, location, WRONG.isoformat()).collect()

    actual = Warehouse(spark, location)
    assert resolve_surrogate_keys(
        read_warehouse_rows(actual)
    ) == resolve_surrogate_keys(expected.rows)
    assert actual.last_id(SERVICE_DETAILS) == 3
    # Scans: the fingerprint and seven tables, then three shared tables, affected keys and lines.
    assert rows_read.count // num_duplicates <= 8 + 5

"""Test single-table loads and financial reports on synthetic rows with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.reads import RowsRead
from tests.support.runs import run_all
from tests.support.tables import write_tables
from wardledger.hospital import PATIENTS, RECEIPTS, SERVICE_DETAILS, TABLES
from wardledger.jobs import JOBS
from wardledger.operators.joins import build_range_filter
from wardledger.plans.loading.load import load_lines
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.sinks.inserts import insert_candidates
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_lines

TOO_LONG_TEXT = "x" * 256
JANUARY = datetime(2023, 1, 31, 9)
FEBRUARY = datetime(2023, 2, 2, 9)
MARCH = datetime(2023, 3, 1)
# Receipt 10 has two visits, and its charge of 100 is stored under both.
STORED_ROWS = {
    "Staffs": [(7, "An")],
    "Services": [("A", "scan", None, "image", "tests", 1, 2, 100)],
    "Patients": [(1, "Binh")],
    "Receipts": [(10, JANUARY, 7), (11, FEBRUARY, 7)],
    "Visits": [
        (3, 1, 10, 7, None, 7, "eye"),
        (4, 1, 10, 7, None, 7, "ear"),
        (5, 1, 11, 7, None, 7),
    ],
    "Diagnosis": [(20, 5, "flu")],
    "ServiceDetails": [
        (30, 3, "A", 10, 1.0, 100.0, 80.0, 20.0),
        (31, 4, "a ", 10, 1.0, 100.0, 80.0, 20.0),
        (32, 5, "A", 11, 2.0, 200.0, 200.0, 0.0),
    ],
}
BASE_LINE = {
    **dict(zip(TABLES[1].columns, STORED_ROWS["Services"][0])),
    **dict.fromkeys(["nguoi_thu", "bac_si_chi_dinh", "nguoi_tiep_nhan"], "AN "),
    **dict(
        ma_bn=1,
        ho_va_ten="Renamed",
        so_bien_lai=11,
        chuan_doan="FLU",
        ngay_thu="1/3/2023",
    ),
    **dict(so_luong=2.0, so_tien=200.0, thuc_thu=200.0, batch_date=date(2023, 4, 1)),
}
# Per table: (valid overrides, expected new row, invalid overrides, expected rejection reason).
LOAD_CASES = {
    "Staffs": (
        {"nguoi_thu": "Chi"},
        (8, "Chi"),
        {"nguoi_thu": TOO_LONG_TEXT},
        "too_long:staff_name",
    ),
    "Services": (
        {"ma_dv": "B"},
        ("B", *STORED_ROWS["Services"][0][1:]),
        {"gia_ban": 5},
        "key_stored",
    ),
    "Patients": (
        {"ma_bn": 2},
        (2, "Renamed"),
        {"ma_bn": 3, "ho_va_ten": None},
        "missing:ho_va_ten",
    ),
    "Receipts": (
        {"so_bien_lai": 12},
        (12, MARCH, 7),
        {"so_bien_lai": 13, "ngay_thu": "31/2/2023"},
        "missing:ngay_thu",
    ),
    "Visits": (
        {"ma_bn": 2},
        (6, 2, 11, 7, None, 7),
        {"doi_tuong": TOO_LONG_TEXT},
        "too_long:doi_tuong",
    ),
    "Diagnosis": (
        {"ma_icd": "J1"},
        (21, 5, "FLU", "J1"),
        {"xu_tri": TOO_LONG_TEXT},
        "too_long:xu_tri",
    ),
    "ServiceDetails": (
        {"thuc_thu": None},
        (33, 5, "A", 11, 2.0, 200.0, None, 0.0),
        {"ma_dv": "unknown"},
        "no_parent:ma_dv",
    ),
}
EXPECTED_REPORTS = {
    "revenue_rollup": [(0, None, None, None, 2, 300.0, 20.0, 280.0)]
    + [
        (depth, date(2023, month, 1), *groups, 1, *amounts)
        for month, amounts in [(1, (100.0, 20.0, 80.0)), (2, (200.0, 0.0, 200.0))]
        for depth, groups in enumerate(
            [(None, None), ("tests", None), ("tests", "image")], 1
        )
    ],
    "department_payer_revenue": [
        ("eye", None, 1, 50.0, 10.0, 40.0),
        ("ear", None, 1, 50.0, 10.0, 40.0),
        (None, None, 1, 200.0, 0.0, 200.0),
    ],
    "cashier_daily_close": [
        (7, JANUARY.date(), "An", 1, 80.0, 80.0),
        (7, FEBRUARY.date(), "An", 1, 200.0, 200.0),
    ],
    "patient_statements": [
        (1, 10, JANUARY, 1, None, 80.0, 80.0),
        (1, 11, FEBRUARY, 2, 2, 200.0, 280.0),
    ],
}


def write_case(base_dir, *overrides: dict) -> str:
    stored = {
        t.name: [dict(zip(t.columns, row)) for row in STORED_ROWS[t.label]]
        for t in TABLES
    }
    return write_tables(
        base_dir,
        billing_lines=[BASE_LINE | override for override in overrides],
        **stored,
    )


def pad_rows(table, rows):
    return [(*row, *[None] * (len(table.columns) - len(row))) for row in rows]


@pytest.fixture(scope="module")
def loaded_twice(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_load_twice(table):
        valid, _, invalid, _ = LOAD_CASES[table.label]
        data_dir = write_case(base_dir / table.name, {}, valid, valid, invalid)
        job = JOBS[table.name.replace("stored", "load")]
        output_dir = f"{base_dir}/{table.label}"
        return [
            job(spark, data_dir, output_dir).collect() for _ in range(2)
        ], Warehouse(spark, output_dir)

    return run_all(run_load_twice, TABLES)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.label)
def test_load_inserts_valid_row_once_and_quarantines_invalid_row(loaded_twice, table):
    (first_run, second_run), warehouse = loaded_twice[table].result()
    _, new_row, _, reason = LOAD_CASES[table.label]
    assert_rows_equal(first_run, pad_rows(table, [new_row]))
    assert second_run == []
    assert_rows_equal(
        warehouse.read(table), pad_rows(table, [*STORED_ROWS[table.label], new_row])
    )
    assert_rows_equal(
        warehouse.quarantine(table).read().select("reason"), [(reason,)] * 2
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_financial_report_does_not_double_count_charges(spark, tmp_path, name):
    assert_rows_equal(JOBS[name](spark, write_case(tmp_path)), EXPECTED_REPORTS[name])


def test_load_name_reuse_requires_same_input_and_quarantine_reports_rejected_staff(
    spark, tmp_path
):
    lines_df = read_lines(
        spark, write_case(tmp_path, {"nguoi_thu": TOO_LONG_TEXT}, {"ma_bn": 2})
    )
    warehouse = open_warehouse(spark)
    for _ in range(2):
        load_lines(warehouse, lines_df.filter("ma_bn = 1"), "september")
    with pytest.raises(ValueError, match="had other lines"):
        load_lines(warehouse, lines_df, "september")
    assert warehouse.read(PATIENTS).count() == 1
    assert_rows_equal(
        warehouse.quarantine(RECEIPTS)
        .read()
        .select("nguoi_thu_id", "reason", "detail"),
        [(None, "no_parent:nguoi_thu_id", f'{{"nguoi_thu":"{TOO_LONG_TEXT}"}}')],
    )


def test_missing_input_column_raises(spark, odd_dir, tmp_path):
    lines_df = read_lines(spark, odd_dir).withColumnRenamed("thuc_thu", "paid")
    lines_df.write.parquet(str(tmp_path / "billing_lines.parquet"))
    for name in ("reconcile_collections", "stream_daily_collections"):
        with pytest.raises(ValueError, match="no column thuc_thu"):
            JOBS[name](spark, str(tmp_path))


def test_small_batch_with_outlier_receipt_avoids_full_table_scan(spark):
    def build_charges_df(ids_df):
        columns = ["id AS visit_id", "'A' AS ma_dv", "id AS so_bien_lai"]
        return ids_df.selectExpr(
            *columns, *[f"1D AS {name}" for name in SERVICE_DETAILS.columns[4:]]
        )

    warehouse = open_warehouse(spark)
    history_size = 1_000_000
    permuted_ids_df = spark.range(history_size, numPartitions=2).selectExpr(
        f"id * 7919 % {history_size} AS id"
    )
    insert_candidates(
        warehouse, SERVICE_DETAILS, build_charges_df(permuted_ids_df), "history"
    )
    batch_df = build_charges_df(
        spark.range(history_size - 10, history_size + 10).union(spark.range(5, 6))
    )
    with RowsRead(spark) as rows_read:
        range_filter = build_range_filter(batch_df, "so_bien_lai")
        insert_candidates(
            warehouse, SERVICE_DETAILS, batch_df, "batch", scope=range_filter
        )

    inserted = warehouse.rows(SERVICE_DETAILS).read_part("batch").collect()
    assert sorted(row.detail_id for row in inserted) == list(
        range(history_size + 1, history_size + 11)
    )
    assert 0 < rows_read.count < history_size / 10

"""Tests that load nine synthetic billing lines, with results that can be verified by hand."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows_equal
from tests.support.warehouses import read_warehouse_rows
from wardledger.hospital import PATIENTS, SERVICE_DETAILS, STAFF_ROLES, TABLES
from wardledger.plans.loading.load import LoadOptions, load_lines
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.plans.loading.summaries import load_summary, rejection_summary
from wardledger.plans.quality.rules import check_warehouse_rules
from wardledger.sources.tables import LINES_SCHEMA

COLUMNS = [
    "ma_bn",
    "so_bien_lai",
    *STAFF_ROLES,
    "ma_dv",
    "thuc_thu",
    "mien_giam",
    "ma_icd",
]
LINES = [
    (1, 100, "An", "Bình", "Chi", "Dung", "DV1", 100.0, None, "J00"),
    (1, 100, "An", "Bình", "Chi", "Dung", "DV1", 100.0, 0.0, "J00"),  # duplicate charge
    (1, 100, "An", "Bình", None, "Dung", "DV2", 200.0, 10.0, "J00"),  # a second visit
    (
        1,
        100,
        "An",
        None,
        "Chi",
        "Dung",
        "DV3",
        50.0,
        0.0,
        "J00",
    ),  # no visit; joins to both visits above
    (
        2,
        101,
        "AN",
        "An",
        None,
        "Dung",
        "DV1",
        100.0,
        0.0,
        None,
    ),  # one person in two roles
    (
        3,
        102,
        "An",
        None,
        "Em",
        "Dung",
        "DV2",
        200.0,
        0.0,
        "K29",
    ),  # no matching visit; charge dropped
    (
        None,
        103,
        "An",
        "Bình",
        "Chi",
        "Dung",
        "DV4",
        70.0,
        0.0,
        "I10",
    ),  # receipt and service only
    (
        4,
        104,
        "An",
        "Bình",
        "Chi",
        "Dung",
        None,
        30.0,
        0.0,
        "I10",
    ),  # a visit without a charge
    (5, None, "An", "Bình", "Chi", "Dung", "DV1", 100.0, 0.0, "J00"),  # patient only
]


def build_lines_df(spark, overrides: dict[int, dict] | None = None) -> DataFrame:
    """Build a DataFrame from `LINES`, applying field `overrides` keyed by row index."""
    rows = [
        dict(zip(COLUMNS, line), ho_va_ten=f"BN {line[0]}", ten_dich_vu=line[6])
        | {"ngay_thu": "2023-01-05T08:30:00", "batch_date": date(2023, 2, 1)}
        | (overrides or {}).get(index, {})
        for index, line in enumerate(LINES)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).checkpoint()


def get_inserted_counts(warehouse, load_name: str) -> list[int]:
    counts = dict(
        load_summary(warehouse, load_name).select("table_name", "inserted").collect()
    )
    return [counts[table.label] for table in TABLES]


def test_initial_load_inserts_rows_and_reload_does_not_update_them(spark):
    warehouse = open_warehouse(spark)
    load_lines(warehouse, build_lines_df(spark), "first")
    assert get_inserted_counts(warehouse, "first") == [5, 4, 5, 5, 4, 4, 7]
    assert warehouse.read(SERVICE_DETAILS).groupBy().sum("thuc_thu").first()[0] == 800

    load_lines(
        warehouse,
        build_lines_df(spark, {3: {"gia_ban": 9}, 8: {"dia_chi": "Mới"}}),
        "again",
    )
    assert get_inserted_counts(warehouse, "again") == [0] * 7
    assert warehouse.read(PATIENTS).filter("dia_chi IS NOT NULL").isEmpty()
    assert_rows_equal(
        rejection_summary(warehouse, "again"), [("Services", "key_stored", None, 1, 1)]
    )


def test_invalid_rows_are_quarantined_and_corrected_load_completes(spark):
    invalid_overrides = {
        0: {"gia_ban": 9},
        3: {"ten_dich_vu": None, "dvt": "x" * 256},
        2: {"dia_chi": "Mới"},
        4: {"nguoi_thu": None},
        5: {"ngay_thu": "soon"},
    }
    warehouse = open_warehouse(spark)

    load_lines(warehouse, build_lines_df(spark, invalid_overrides), "faulty")

    assert_rows_equal(
        rejection_summary(warehouse, "faulty"),
        [
            ("Services", "key_repeated", None, 2, 2),
            ("Services", "missing", "ten_dich_vu", 1, 0),
            ("Services", "too_long", "dvt", 1, 0),
            ("Patients", "key_repeated", None, 2, 2),
            ("Receipts", "missing", "ngay_thu", 1, 1),
            ("Visits", "no_parent", "ma_bn", 2, 2),
            ("Visits", "no_parent", "so_bien_lai", 1, 1),
        ],
    )
    assert check_warehouse_rules(spark, warehouse.data_dir).isEmpty()
    load_lines(warehouse, build_lines_df(spark), "corrected")
    assert [warehouse.read(table).count() for table in TABLES] == [5, 4, 5, 5, 4, 4, 7]


def test_repeatable_ids_are_independent_of_partitioning(spark):
    lines_df, results = build_lines_df(spark), []
    for input_df in (lines_df, lines_df.union(lines_df).repartition(5)):
        warehouse = open_warehouse(spark)
        load_lines(warehouse, input_df, "only", LoadOptions(repeatable_ids=True))
        results.append(
            [sorted(map(str, rows)) for rows in read_warehouse_rows(warehouse).values()]
        )
    assert results[0] == results[1]


def test_failed_insert_raises_and_skips_dependent_tables(spark):
    def fail_at_patients(table) -> None:
        if table == PATIENTS:
            raise OSError("disk full")

    warehouse = open_warehouse(spark)
    options = LoadOptions(before_publish=fail_at_patients)
    with pytest.raises(OSError, match="disk full"):
        load_lines(warehouse, build_lines_df(spark), "only", options)
    assert get_inserted_counts(warehouse, "only") == [5, 4, 0, 5, 0, 0, 0]

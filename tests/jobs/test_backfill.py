"""Tests for backfill shuffle volume and handling of edge-case keys."""

import random
from datetime import date

from tests.jobs.test_withdrawal import make_line
from tests.support.compare import assert_rows_equal
from tests.support.reads import ShuffleBytesTracker
from tests.support.tables import write_tables
from wardledger.hospital import PATIENTS, SERVICES
from wardledger.plans.loading.load import LoadOptions, load_tables
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_lines

JAN, FEB, MAR = (date(2023, month, 1) for month in (1, 2, 3))


def run_backfill(spark, base_dir, lines: list[dict]) -> Warehouse:
    staged_df = read_lines(spark, write_tables(base_dir, billing_lines=lines))
    warehouse = open_warehouse(spark, str(base_dir / "warehouse"))
    load_tables(
        warehouse, [PATIENTS, SERVICES], staged_df, "all", LoadOptions(by_batch=True)
    )
    return warehouse


def test_backfill_shuffles_patient_text_at_most_three_times(
    spark, no_broadcasts, tmp_path
):
    rng = random.Random(1)
    fields = ["ho_va_ten", "dia_chi", "so_the"]
    # Synthetic patients with random text, so compression does not hide the shuffle volume.
    lines = [
        make_line(
            n,
            JAN,
            ma_bn=n,
            **{name: rng.randbytes(120).hex().upper() for name in fields},
        )
        for n in range(2000)
    ]
    with ShuffleBytesTracker(spark) as shuffle_bytes:
        warehouse = run_backfill(spark, tmp_path, [*lines, make_line(1, JAN, ma_bn=1)])

    assert warehouse.read(PATIENTS).count() == len(lines) - 1
    assert shuffle_bytes.count < 3.5 * sum(
        len(row[name]) for row in lines for name in fields
    )


def test_backfill_handles_null_duplicate_and_late_keys_per_batch(
    spark, no_broadcasts, tmp_path
):
    # All names are synthetic.
    input_rows = [
        *[(1, name, JAN) for name in ("An", "An", "an ", None)],
        *[(1, name, FEB) for name in ("binh", "Binh")],
        *[(1, name, MAR) for name in ("BINH", "Chi")],
        (2, None, JAN),
        (2, "", MAR),
        *[(3, name, None) for name in ("Dung", "Em")],
        (None, "Giang", JAN),
    ]
    lines = [
        make_line(
            1, day, ma_bn=key, ho_va_ten=name, ma_dv=key and f"S{key}", ten_dich_vu=name
        )
        for key, name, day in input_rows
    ]
    warehouse = run_backfill(spark, tmp_path, [*lines, {"batch_date": JAN}])

    accepted = [(1, "Binh", FEB), (2, "", MAR), (3, "Dung", None), (3, "Em", None)]
    rejected = [
        (1, "An", JAN, "key_repeated"),
        (1, None, JAN, "key_repeated,missing:{}"),
        (2, None, JAN, "missing:{}"),
    ]
    conflicting_row = (1, "Chi", MAR, "key_stored,key_repeated")
    for table, make_key, quarantined in [
        (PATIENTS, int, rejected),
        (SERVICES, "S{}".format, [*rejected, conflicting_row]),
    ]:
        columns = [*table.columns[:2], "batch_date"]
        assert_rows_equal(
            warehouse.rows(table).read().select(*columns),
            [(make_key(key), name, day) for key, name, day in accepted],
        )
        assert_rows_equal(
            warehouse.quarantine(table).read().select(*columns, "reason"),
            [
                (make_key(key), name, day, reason.format(columns[1]))
                for key, name, day, reason in quarantined
            ],
        )

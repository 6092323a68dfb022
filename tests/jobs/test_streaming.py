"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import plain_exports
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.odd_tables import encode_utf16
from tests.support.plain_load import PlainWarehouse, group_by_batch
from tests.support.reads import RowsRead
from tests.support.tables import SCHEMAS, read_rows, write_rows, write_tables
from tests.support.warehouses import assert_same_tables
from wardledger.definitions import load_sql_definition
from wardledger.folders import Folder
from wardledger.jobs import JOBS
from wardledger.sinks.parts import AppendTable
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import stream_lines
from wardledger.streaming.conflicts import KeyConflictDetector
from wardledger.streaming.exports import ExportWatcher, watch_export_feed
from wardledger.streaming.loads import stream_incremental_load


@pytest.fixture
def arriving(odd_dir, tmp_path) -> Path:
    """Copy the edge-case tables, leaving the billing lines directory empty for streaming input."""
    data_dir = tmp_path / "tables"
    for name in SCHEMAS.keys() - {"billing_lines"}:
        write_rows(data_dir / f"{name}.parquet", name, read_rows(odd_dir, name))
    (data_dir / "billing_lines.parquet").mkdir()
    return data_dir


def write_input_file(data_dir: Path, name: object, lines: list[dict]) -> Path:
    path = data_dir / "billing_lines.parquet" / f"{name}.parquet"
    write_rows(path, "billing_lines", lines)
    return path


def crash_after_a_write(run_stream) -> None:
    """Run a stream, injecting a failure after it publishes a part but before it commits offsets."""
    original_publish = AppendTable.publish

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise OSError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost the cluster"
    ):
        patch.setattr(AppendTable, "publish", publish_then_fail)
        run_stream()


@pytest.mark.parametrize(
    "name",
    [
        "stream_new_charges",
        "stream_key_conflicts",
        "stream_daily_collections",
        "stream_cashier_shifts",
    ],
)
def test_stream_matches_sql_after_late_data_restarts_and_crash(
    spark, odd_dir, arriving, tmp_path, name
):
    def run_stream():
        return JOBS[name](spark, str(arriving), str(tmp_path / "output"))

    first, second, third, fourth = group_by_batch(
        read_rows(odd_dir, "billing_lines")
    ).values()
    write_input_file(arriving, "newest", fourth)
    run_stream()
    write_input_file(arriving, "middle", second + third)
    crash_after_a_write(run_stream)
    os.utime(write_input_file(arriving, "years old", first), (0, 0))

    assert_matches_sql(run_stream(), odd_dir, load_sql_definition(name))


def test_incremental_load_recovers_from_crash(spark, odd_dir, arriving, tmp_path):
    def run_stream():
        return stream_incremental_load(
            spark, str(arriving), str(tmp_path / "warehouse")
        )

    reference = PlainWarehouse(odd_dir)
    expected_rejected = 0
    for index, lines in enumerate(
        group_by_batch(read_rows(odd_dir, "billing_lines")).values()
    ):
        expected_rejected += sum(
            counts["rejected"] for counts in reference.load(lines).values()
        )
        write_input_file(arriving, index, lines)
        if index == 1:
            run_stream()
    crash_after_a_write(run_stream)

    assert sum(row.rejected for row in run_stream().collect()) == expected_rejected
    assert_same_tables(
        Warehouse(spark, str(tmp_path / "warehouse")), reference, odd_dir
    )


def test_stream_reads_input_partitioned_by_batch_date(spark, odd_dir, tmp_path):
    lines_df = spark.read.parquet(f"{odd_dir}/billing_lines.parquet")
    lines_df.write.parquet(
        str(tmp_path / "billing_lines.parquet"), partitionBy="batch_date"
    )
    name = "stream_key_conflicts"
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)), odd_dir, load_sql_definition(name)
    )


def test_detects_edge_case_and_skewed_key_conflicts_without_per_key_udf(
    spark, tmp_path, capsys
):
    detector = KeyConflictDetector(Folder(spark, str(tmp_path / "output")))
    jan, feb, mar = (date(2023, month, 1) for month in (1, 2, 3))

    def make_patient(key: int | None, name: str | None, day: date | None) -> dict:
        return {"ma_bn": key, "ho_va_ten": name, "batch_date": day}

    # The patient names are synthetic.
    on_time = [
        *[make_patient(1, "An", day) for day in (feb, feb, mar)],
        make_patient(2, None, mar) | {"ma_dv": "A", "gia_ban": 1},
        *[make_patient(None, name, jan) for name in ("An", "Binh", None)],
        *[make_patient(3, f"visitor {n}", mar) for n in range(500)],
        make_patient(4, "Chi", feb),
    ]
    late = [
        make_patient(1, "AN ", jan),
        make_patient(1, "Binh", mar),
        make_patient(2, "", jan),
        make_patient(None, None, feb) | {"ma_dv": "a ", "gia_ban": None},
        *[make_patient(3, "visitor 7", day) for day in (jan, feb)],
        make_patient(4, "chi ", jan),
        make_patient(4, "Dung", None),
    ]
    for index, lines in enumerate([[], on_time, late, on_time]):
        write_input_file(tmp_path, index, lines)
        query = detector.follow(stream_lines(spark, str(tmp_path)))
        query.awaitTermination()

    patients = [
        ("Patients", key, n, jan, mar) for key, n in [("1", 2), ("2", 2), ("3", 500)]
    ]
    assert_rows_equal(detector.read(), [*patients, ("Services", "a", 2, feb, mar)])
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "FlatMapGroupsInPandas" not in plan
    assert plan.rindex("sha2") < plan.index("MapInArrow")


def test_each_file_is_staged_once_across_restarts(spark, tmp_path):
    watcher = ExportWatcher(Folder(spark, str(tmp_path / "output")), numbered=True)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_files(**files: bytes) -> None:
        for name, content in files.items():
            (inbox / f"delivery-{name[1:]}.json").write_bytes(content)
        watcher.watch(Folder(spark, str(inbox)), files_per_batch=2).awaitTermination()

    # The files are synthetic, and some are deliberately malformed.
    valid_content = encode_utf16('{"Thực thu": 5}, {"Thực thu": "five"}')
    ingest_files(f1=valid_content, f2=b"", f3=b"[]")
    crash_after_a_write(lambda: ingest_files(f4=valid_content))
    ingest_files(f5=b"")

    rejected = [(file_id, False, 0, 0, 0.0) for file_id in (2, 3, 5)]
    assert_rows_equal(
        watcher.staging.files(), [(1, True, 1, 1, 5.0), (4, True, 1, 1, 5.0), *rejected]
    )


@pytest.mark.parametrize(
    "name",
    ["stream_key_conflicts", "stream_daily_collections", "stream_cashier_shifts"],
)
def test_micro_batch_io_does_not_grow_with_history(spark, tmp_path, name):
    output = tmp_path / "output"
    io_counts = []
    previous_total = 0
    for index in range(10):
        day = date(2023, 1, 1) + timedelta(days=index)
        date_fields = {"batch_date": day, "ngay_thu": f"{day} 09:00:00"}
        lines = [
            {
                "ma_bn": 100 * index + n // 2,
                "ho_va_ten": f"name {n}",
                "nguoi_thu": f"cashier {n}",
            }
            for n in range(40)
        ]
        write_input_file(tmp_path, index, [date_fields | line for line in lines])
        with RowsRead(spark) as rows_read:
            JOBS[name](spark, str(tmp_path), str(output))
        total_rows = sum(
            pq.read_metadata(file).num_rows for file in output.rglob("part-*.parquet")
        )
        io_counts.append((rows_read.count, total_rows - previous_total))
        previous_total = total_rows
    assert len(set(io_counts[1:])) == 1 and min(io_counts[-1]) > 0


def test_export_feed_loads_weekly_batches_with_feed_settings(
    spark, sample_dir, tmp_path
):
    files, lines_by_week = read_rows(sample_dir, "export_files"), defaultdict(list)
    files = [
        file
        for file in files
        if plain_exports.parse_records(file["content"]) is not None
    ]
    for index, file in enumerate(files):
        week_start = file["received_at"].date() - timedelta(
            days=file["received_at"].weekday()
        )
        lines_by_week[week_start] += filter(
            None,
            map(
                plain_exports.staged_line, plain_exports.parse_records(file["content"])
            ),
        )
        # Re-encode some files so that they load only if the encoding is detected.
        if index % 3:
            encoding = "utf-8" if index % 2 else "utf-8-sig"
            file["content"] = file["content"].decode("utf-16").encode(encoding)
    month_first = encode_utf16(
        '{"Số biên lai": 1, "Người thu": "An", "Ngày thu": " 9/25/2023 7:05"}'
    )
    files.append(files[-1] | {"file_id": -1, "content": month_first})
    lines_by_week[week_start].append(
        plain_exports.staged_line(
            {"Số biên lai": 1, "Người thu": "An", "Ngày thu": "2023-09-25"}
        )
    )
    reference, expected = PlainWarehouse(), []
    for week_start in sorted(lines_by_week):
        for label, counts in reference.load(lines_by_week[week_start]).items():
            expected.append(
                (
                    week_start,
                    label,
                    counts["inserted"],
                    counts["rejected"],
                    len(reference.rows[label]),
                )
            )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    data_dir = write_tables(tmp_path / "tables", export_files=files)
    for _ in range(2):
        assert_rows_equal(
            watch_export_feed(spark, data_dir, str(tmp_path / "output")), expected
        )
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints

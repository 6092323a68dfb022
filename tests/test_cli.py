"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tests.support.odd_tables import encode_utf16
from wardledger import cli
from wardledger.jobs import JOBS

# A synthetic export with one complete record.
EXPORT_JSON = """{"Mã BN": 1, "Họ và tên": "Một", "Số biên lai": 7, "Ngày thu": "05.01.2023",
    "Người thu": "An", "Bác sĩ chỉ định": "Bình", "Người tiếp nhận": "AN",
    "Mã DV": "DV1", "Tên dịch vụ": "Khám"}"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command and return its stdout, with spaces removed to ignore table padding."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "tháng 1"
    export_dir.mkdir()
    (export_dir / "viện phí #1.json").write_bytes(encode_utf16(EXPORT_JSON))
    (export_dir / "trống 100%.json").touch()
    return export_dir


def test_jobs_lists_every_job(run):
    output = run("jobs")
    assert all(name in output for name in JOBS)


def test_normalize_then_report_then_reset(run, exports, tmp_path):
    warehouse = tmp_path / "warehouse"
    output = run("normalize", exports, warehouse, "--time-format=dd.MM.yyyy")

    assert "|ServiceDetails|1|0|" in output
    assert "|Staffs|2|" in run("run", "table_row_counts", warehouse / "generation=1")
    assert "|Staffs|2|" in run("create", warehouse)
    assert "|Staffs|0|" in run("create", warehouse, "--reset")


def test_load_into_imported_tables(run, odd_dir, tmp_path):
    assert "|Staffs|10|" in run("create", tmp_path, "--take-in", odd_dir)
    assert "|Staffs|too_long|staff_name|" in run(
        "load", odd_dir, tmp_path, "--name", "first"
    )
    assert "|Staffs|10|0|" in run("compare", odd_dir, tmp_path / "generation=1")


def test_watch_stages_new_files(run, exports, tmp_path):
    output = run("watch", exports, tmp_path / "watched")
    assert "|true|1|0|" in output and "|false|0|0|" in output


def test_watch_loads_into_warehouse(run, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    inbox.mkdir()
    for receipt_number in (7, 8):
        export = EXPORT_JSON.replace("05.01.2023", "5/1/2023").replace(
            ": 7,", f": {receipt_number},"
        )
        (inbox / f"{receipt_number}.json").write_bytes(encode_utf16(export))
        run("watch", inbox, tmp_path / "watched", "--warehouse", warehouse)

    output = run("run", "table_row_counts", warehouse / "generation=1")
    assert "|Patients|1|" in output and "|ServiceDetails|2|" in output


def test_run_passes_job_parameters(run, odd_dir):
    output = run("run", "top_services", odd_dir, "--set", "places=1")
    assert "|thuốc|1|" in output and "|thuốc|2|" not in output
    with pytest.raises(SystemExit, match="are: places"):
        run("run", "top_services", odd_dir, "--set", "rank=1")


def test_run_saves_result_as_parquet(spark, run, odd_dir, tmp_path):
    run("run", "table_row_counts", odd_dir, "--save", tmp_path / "sizes")
    assert spark.read.parquet(str(tmp_path / "sizes")).count() == 7


def test_run_rejects_output_option_for_read_only_job(run, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="writes no tables"):
        run("run", "table_row_counts", odd_dir, "--output", tmp_path)


def test_watch_with_load_options_then_maintenance_commands(run, tmp_path, empty_dir):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "one.json").write_text(EXPORT_JSON, encoding="utf-8")
    warehouse = tmp_path / "warehouse"
    load_args = ["--encoding", "auto", "--time-format", "dd.MM.yyyy"]
    run(
        "watch",
        tmp_path / "inbox",
        tmp_path / "watched",
        "--warehouse",
        warehouse,
        *load_args,
    )
    assert "generation=2" in run("compact", warehouse)
    assert "|ServiceDetails|skipped|1|" in run(
        "merge", warehouse / "generation=1", warehouse
    )
    assert "|ServiceDetails|1|1|0|0|" in run(
        "withdraw", empty_dir, warehouse, "2023-01-05"
    )

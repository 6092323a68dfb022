"""Tests for physical plan properties that cannot be verified from results alone."""

import re

import pytest
from pyspark.sql import DataFrame

from wardledger.hospital import SERVICE_DETAILS
from wardledger.jobs import JOBS
from wardledger.operators.joins import build_range_filter
from wardledger.plans.loading.candidates import patient_candidates
from wardledger.sources.tables import read_lines, read_table, repartition_scan


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["convert_serial_dates", "parse_payment_times", "check_line_amounts"]
)
def test_row_level_jobs_use_no_shuffle_or_python_udf(spark, odd_dir, plan_of, name):
    assert not re.search("Exchange|Python", plan_of(JOBS[name](spark, odd_dir)))


@pytest.mark.parametrize("name", ["export_key_census", "export_field_errors"])
def test_export_json_is_parsed_once(spark, odd_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, odd_dir)).count("from_json(") == 1


def test_candidates_prune_columns_and_aggregate_before_sort(spark, odd_dir, plan_of):
    plan = plan_of(patient_candidates(read_lines(spark, odd_dir)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)

    assert "PushedFilters: [IsNotNull(ma_bn)]" in plan
    assert "so_tien" not in plan
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def test_receipt_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    range_filter = build_range_filter(read_lines(spark, sample_dir), "so_bien_lai")
    plan = plan_of(read_table(spark, sample_dir, SERVICE_DETAILS).filter(range_filter))
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(so_bien_lai", plan)


@pytest.mark.parametrize(("splits", "is_dealt"), [(1, True), (10_000, False)])
def test_repartitions_only_small_scans_without_triggering_job(spark, splits, is_dealt):
    raises_if_run = spark.range(10_000, numPartitions=splits).filter(
        "assert_true(id < 0) IS NULL"
    )
    assert (repartition_scan(raises_if_run) is not raises_if_run) == is_dealt


def test_top_services_applies_group_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["top_services"](spark, odd_dir))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)

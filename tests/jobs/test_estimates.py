"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tests.support.compare import assert_rows_equal
from tests.support.tables import read_folded_lines
from wardledger.hospital import (
    LOAD_KEYS,
    STAFF_ROLES,
    VISIT_KEY,
    VISIT_REQUIRED_COLUMNS,
)
from wardledger.plans.estimates.sketches import (
    approx_charge_quantiles,
    approx_entity_counts,
    approx_rolling_patients,
    heavy_join_keys,
)


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_entity_counts_are_within_five_percent(spark, data_dir):
    distinct_keys = defaultdict(set)
    for line in read_folded_lines(data_dir):
        is_visit = None not in map(line.get, VISIT_REQUIRED_COLUMNS)
        for entity, keys in {
            "Patients": [line["ma_bn"]],
            "Receipts": [line["so_bien_lai"]],
            "Services": [line["ma_dv"]],
            "Staffs": [line[role] for role in STAFF_ROLES],
            "Visits": [tuple(map(line.get, VISIT_KEY))] if is_visit else [],
        }.items():
            distinct_keys[line["batch_date"], entity] |= set(keys) - {None}

    rows = approx_entity_counts(spark, data_dir).collect()

    assert_rows_equal([row[:2] for row in rows], distinct_keys)
    for batch_date, entity, batch_estimate, cumulative_estimate in rows:
        keys_to_date = [
            keys
            for (day, label), keys in distinct_keys.items()
            if label == entity and day <= batch_date
        ]
        assert_close(batch_estimate, len(distinct_keys[batch_date, entity]))
        assert_close(cumulative_estimate, len(set().union(*keys_to_date)))


def test_rolling_patient_counts_are_within_five_percent(spark, data_dir):
    daily_patients = defaultdict(list)
    for line in read_folded_lines(data_dir):
        if line["ma_bn"] is not None and line["paid_on"]:
            daily_patients[line["khoa_phong_chi_dinh"], line["paid_on"]].append(
                line["ma_bn"]
            )

    rows = approx_rolling_patients(spark, data_dir).collect()

    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(ids)) for key, ids in daily_patients.items()],
    )
    for department, day, _, estimate in rows:
        window = [
            daily_patients.get((department, day - timedelta(lag)), [])
            for lag in range(30)
        ]
        assert_close(estimate, len(set().union(*window)))


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = defaultdict(list)
    for line in read_folded_lines(data_dir):
        if line["so_tien"] is not None:
            amounts[line["nhom_vien_phi"], line["doi_tuong"]].append(line["so_tien"])

    rows = approx_charge_quantiles(spark, data_dir).collect()

    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(group)) for key, group in amounts.items()],
    )
    for group, payer, size, *estimates in rows:
        sorted_amounts = sorted(amounts[group, payer])
        tolerance = 0.005 * size + 1
        assert estimates == sorted(estimates)
        for quantile, value in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_heavy_join_keys_returns_keys_in_at_least_one_percent_of_lines(spark, data_dir):
    lines = read_folded_lines(data_dir)
    key_counts = Counter(
        (column, line[column]) for line in lines for column in LOAD_KEYS
    )

    assert_rows_equal(
        heavy_join_keys(spark, data_dir),
        [
            (column, str(value), row_count)
            for (column, value), row_count in key_counts.items()
            if value is not None and 100 * row_count >= len(lines)
        ],
    )

"""Tests for the ML models, evaluated on held-out rows."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import read_folded_lines, read_rows, write_tables
from wardledger.plans.models.anomalies import score_billing_anomalies
from wardledger.plans.models.coding import classify_fee_groups, suggest_icd_codes
from wardledger.plans.models.demand import forecast_department_load
from wardledger.plans.models.segments import segment_patients
from wardledger.plans.models.stay_length import predict_length_of_stay

BATCH = {"batch_date": date(2023, 2, 1)}


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request) -> tuple[str, bool]:
    """Return an input directory and whether it has enough data to measure accuracy."""
    return request.getfixturevalue(f"{request.param}_dir"), request.param == "large"


def test_icd_suggestions_meet_accuracy_threshold(spark, tables):
    data_dir, has_enough_data = tables
    cases = {
        (line["so_bien_lai"], line["chuan_doan"], line["ma_icd"] or None)
        for line in read_folded_lines(data_dir)
        if line["so_bien_lai"] is not None and line["chuan_doan"]
    }
    train_cases = {case for case in cases if case[2] and case[0] % 5}
    train_codes = {code for *_, code in train_cases}

    rows = suggest_icd_codes(spark, data_dir).collect()

    assert_rows_equal([row[:3] for row in rows], cases - train_cases)
    assert all(
        row.suggested_icd in train_codes and 0 <= row.confidence <= 1 for row in rows
    )
    assert len({(row.chuan_doan, row.suggested_icd) for row in rows}) == len(
        {r[1] for r in rows}
    )
    if has_enough_data:
        assert (
            fmean(
                row.suggested_icd == row.ma_icd
                for row in rows
                if row.ma_icd in train_codes
            )
            > 0.95
        )


def test_fee_group_classifier_meets_accuracy_threshold(spark, tables):
    data_dir, has_enough_data = tables
    groups = defaultdict(set)
    for line in read_folded_lines(data_dir):
        if line["ma_dv"] is not None and line["ten_dich_vu"] is not None:
            groups[line["ma_dv"]] |= {line["nhom_vien_phi"]} - {None}
    services = [
        (code, min(labels, default=None), code.endswith(("0", "5")))
        for code, labels in groups.items()
    ]
    train_groups = {group for _, group, held_out in services if not held_out} - {None}

    rows = classify_fee_groups(spark, data_dir).collect()

    assert_rows_equal([row[:3] for row in rows], services)
    assert all(row.predicted_group in train_groups for row in rows)
    if has_enough_data:
        test_rows = [
            row for row in rows if row.held_out and row.nhom_vien_phi is not None
        ]
        assert (
            fmean(row.predicted_group == row.nhom_vien_phi for row in test_rows) > 0.9
        )


def test_length_of_stay_model_outperforms_median_baseline(spark, tables):
    data_dir, has_enough_data = tables
    stay_days = {}
    for line in read_folded_lines(data_dir):
        receipt_id, admitted, discharged = (
            line["so_bien_lai"],
            line["ngay_vao"],
            line["ngay_ra"],
        )
        if (
            None not in (receipt_id, admitted, discharged)
            and 1 <= discharged - admitted <= 365
        ):
            stay_days[receipt_id] = min(
                discharged - admitted, stay_days.get(receipt_id, 365)
            )

    rows = predict_length_of_stay(spark, data_dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [stay for stay in stay_days.items() if stay[0] % 5 == 0],
    )
    assert all(row.predicted_days > 0 for row in rows)
    if has_enough_data:
        median_days = median(
            days for receipt_id, days in stay_days.items() if receipt_id % 5
        )
        mae = fmean(abs(row.predicted_days - row.actual_days) for row in rows)
        assert mae < 0.65 * fmean(abs(median_days - row.actual_days) for row in rows)


def test_models_predict_null_without_training_data(spark, tmp_path):
    line = {
        "so_bien_lai": 5,
        "ma_dv": "A5",
        "ten_dich_vu": "Khám",
        "nhom_vien_phi": "Khám",
    }
    stay = {
        "chuan_doan": "Ho",
        "ma_icd": "R05",
        "ngay_vao": 45000.0,
        "ngay_ra": 45002.0,
    }
    data_dir = write_tables(tmp_path, billing_lines=[line | stay | BATCH])

    assert_rows_equal(
        suggest_icd_codes(spark, data_dir), [(5, "ho", "r05", None, None)]
    )
    assert_rows_equal(
        classify_fee_groups(spark, data_dir), [("a5", "khám", True, None)]
    )
    assert_rows_equal(predict_length_of_stay(spark, data_dir), [(5, 2.0, None)])


@pytest.mark.parametrize("days", [1.0, 3.0])
def test_length_of_stay_model_predicts_constant_training_label(spark, tmp_path, days):
    stay = {"ngay_vao": 45000.0, "ngay_ra": 45000.0 + days} | BATCH
    lines = [stay | {"so_bien_lai": receipt_id} for receipt_id in (1, 2, 5)]

    predictions_df = predict_length_of_stay(
        spark, write_tables(tmp_path, billing_lines=lines)
    )

    assert_rows_equal(predictions_df, [(5, days, days)])


def test_segments_are_compact_with_correct_centroid_distances(spark, tables):
    data_dir, has_enough_data = tables
    group_counts = defaultdict(Counter)
    for line in read_folded_lines(data_dir):
        if line["ma_bn"] is not None and line["nhom_vien_phi"] is not None:
            group_counts[line["ma_bn"]][line["nhom_vien_phi"]] += 1

    rows = segment_patients(spark, data_dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(key, counts.total()) for key, counts in group_counts.items()],
    )
    if not rows:
        return
    groups = sorted(set().union(*group_counts.values()))
    features = np.array(
        [[group_counts[row.ma_bn][name] / row.lines for name in groups] for row in rows]
    )
    segments, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [features[labels == index].mean(axis=0) for index in range(len(segments))]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(segments) <= set(range(6))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    if has_enough_data:
        assert len(segments) == 6
        assert np.mean(assigned_distances <= distances.min(axis=1)) > 0.98
        assert np.sum(assigned_distances**2) < 0.4 * np.sum(
            (features - features.mean(axis=0)) ** 2
        )


def test_forecast_outperforms_mean_baseline(spark, tables):
    data_dir, has_enough_data = tables
    receipts = {
        (line["khoa_phong_chi_dinh"], line["paid_on"], line["so_bien_lai"])
        for line in read_folded_lines(data_dir)
    }
    daily_counts = Counter(receipt[:2] for receipt in receipts if None not in receipt)
    days = sorted(day for _, day in daily_counts) or [date(2023, 1, 1)]
    test_days = [days[-1] - timedelta(offset) for offset in range(28)]
    train_totals = Counter(
        name for name, day in daily_counts.elements() if day < test_days[-1]
    )

    rows = forecast_department_load(spark, data_dir).collect()

    expected = [
        (name, day, daily_counts[name, day])
        for name in train_totals
        for day in test_days
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(row.forecast_receipts >= 0 for row in rows)
    if has_enough_data:
        num_train_days = (test_days[-1] - days[0]).days
        mse = fmean((forecast - actual) ** 2 for *_, actual, forecast in rows)
        baseline_mse = fmean(
            (train_totals[name] / num_train_days - actual) ** 2
            for name, _, actual, _ in rows
        )
        assert mse**0.5 < 0.7 * baseline_mse**0.5


def test_every_receipt_gets_one_audit_rank(spark, data_dir):
    lines = read_rows(data_dir, "billing_lines")
    receipt_ids = {
        line["so_bien_lai"] for line in lines if line["ma_dv"] is not None
    } - {None}

    rows = sorted(score_billing_anomalies(spark, data_dir).collect())

    assert sorted(row.so_bien_lai for row in rows) == sorted(receipt_ids)
    assert [row.audit_rank for row in rows] == list(range(1, len(rows) + 1))
    assert all(
        first.score >= second.score >= 0 for first, second in zip(rows, rows[1:])
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = Random(0)
    services = {"J00": "SIRO", "S52": "BOT"}
    lines = [
        {
            "so_bien_lai": receipt_id,
            "ma_icd": code,
            "ma_dv": services[code],
            "doi_tuong": "Thu phí",
            "so_luong": rng.choice([1.0, 2.0, 2.0]),
            "so_tien": 100.0,
            "mien_giam": rng.choice([None, 0.0, 5.0]),
        }
        | BATCH
        for receipt_id, code in enumerate(["J00", "S52"] * 200)
    ]
    lines[10]["ma_dv"], lines[20]["so_luong"], lines[30]["mien_giam"] = (
        "BOT",
        200.0,
        100.0,
    )

    ranked_df = score_billing_anomalies(
        spark, write_tables(tmp_path, billing_lines=lines)
    )

    assert_rows_equal(
        ranked_df.filter("audit_rank <= 3").select("so_bien_lai", "reason"),
        [(10, "service"), (20, "quantity"), (30, "waiver")],
    )


def test_patient_with_many_fee_groups_does_not_dominate_segmentation(spark, tmp_path):
    lines = [{"ma_bn": 0, "nhom_vien_phi": f"own {n % 40}"} for n in range(8000)]
    lines += [{"ma_bn": n, "nhom_vien_phi": f"other {n % 5}"} for n in range(1, 601)]
    rows = segment_patients(
        spark, write_tables(tmp_path, billing_lines=lines)
    ).collect()
    assert len({row.segment for row in rows}) == 6
    assert max(row.distance for row in rows) < 1e-6


def test_extreme_waivers_and_zeros_rank_first(spark, tmp_path):
    base_line = {"ma_dv": "a", "so_luong": 1.0, "so_tien": 100.0, "mien_giam": 0.0}
    outliers = [
        {"mien_giam": 1e8},
        {"so_tien": 0.0, "mien_giam": 500.0},
        {"so_luong": 0.0},
    ]
    overrides = [
        *outliers,
        {"mien_giam": 200.0},
        *[{"mien_giam": n % 20.0} for n in range(400)],
    ]
    lines = [
        base_line | override | {"so_bien_lai": n}
        for n, override in enumerate(overrides)
    ]
    ranked = sorted(
        score_billing_anomalies(
            spark, write_tables(tmp_path, billing_lines=lines)
        ).collect()
    )
    assert {row.so_bien_lai for row in ranked[:3]} == {0, 1, 2} and ranked[
        3
    ].so_bien_lai == 3


def test_length_of_stay_model_uses_all_departments(spark, tmp_path):
    lines = [
        {
            "so_bien_lai": n,
            "ngay_vao": 0.0,
            "ngay_ra": days,
            "khoa_phong_chi_dinh": department,
        }
        for n, (ward, days) in enumerate([("surgery", 20.0), ("maternity", 2.0)] * 200)
        for department in ("admissions", ward)
    ]
    rows = predict_length_of_stay(
        spark, write_tables(tmp_path, billing_lines=lines)
    ).collect()
    assert [row.predicted_days for row in rows] == pytest.approx(
        [r.actual_days for r in rows], 0.2
    )

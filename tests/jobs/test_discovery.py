"""Test pattern discovery jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.plain_values import (
    fold,
    normalize_values,
    char_trigrams,
    normalize_spelling,
)
from tests.support.tables import read_folded_lines, read_rows, write_tables
from wardledger.hospital import (
    EXPORT_COLUMNS,
    MEASURES,
    PATIENTS,
    SERVICE_DETAILS,
    TABLES,
    VISIT_ROLES,
    VISITS,
)
from wardledger.plans.matching.identities import similar_patients
from wardledger.plans.quality.design import discover_minimal_keys, propose_normal_form
from wardledger.plans.reports.bundles import frequent_service_bundles
from wardledger.plans.reports.extracts import sample_warehouse
from wardledger.plans.reports.staff import referral_rank


def test_minimal_keys_match_brute_force_search(spark, data_dir):
    expected = []
    for table in (PATIENTS, VISITS, SERVICE_DETAILS):
        rows, keys = read_rows(data_dir, table.name), []
        for size in range(1, 8):
            for columns in combinations(sorted(table.attributes), size):
                if not rows or any(key < set(columns) for key in keys):
                    continue
                distinct_count = len(
                    {normalize_values(map(row.get, columns)) for row in rows}
                )
                if 100 * distinct_count >= 95 * len(rows):
                    keys.append(set(columns))
                    expected.append(
                        (
                            table.label,
                            ",".join(columns),
                            size,
                            distinct_count,
                            len(rows),
                        )
                    )

    assert_rows_equal(discover_minimal_keys(spark, data_dir), expected)


def test_bundles_match_receipt_set_intersections(spark, data_dir):
    receipts_by_service = defaultdict(set)
    for line in read_folded_lines(data_dir):
        if line["so_bien_lai"] is not None and line["ma_dv"] is not None:
            receipts_by_service[line["ma_dv"]].add(line["so_bien_lai"])
    all_receipts = set().union(*receipts_by_service.values())

    def extend_bundle(bundle: list[str], receipts: set[int], candidates: list[str]):
        shared = {code: receipts & receipts_by_service[code] for code in candidates}
        frequent_codes = [
            code
            for code in candidates
            if 500 * len(shared[code]) >= max(2500, len(all_receipts))
        ]
        for index, code in enumerate(frequent_codes, start=1):
            yield [*bundle, code], len(shared[code])
            yield from extend_bundle(
                [*bundle, code], shared[code], frequent_codes[index:]
            )

    assert_rows_equal(
        frequent_service_bundles(spark, data_dir),
        [
            (bundle, len(bundle), receipt_count, receipt_count / len(all_receipts))
            for bundle, receipt_count in extend_bundle(
                [], all_receipts, sorted(receipts_by_service)
            )
            if len(bundle) > 1
        ],
    )


def test_bundles_have_no_size_limit(spark, tmp_path):
    lines = [
        {"so_bien_lai": receipt_no, "ma_dv": code, "batch_date": date(2023, 2, 1)}
        for receipt_no in range(5)
        for code in "ABCDEFG"
    ]

    bundles_df = frequent_service_bundles(
        spark, write_tables(tmp_path, billing_lines=lines)
    )

    subsets = [
        list(codes) for size in range(2, 8) for codes in combinations("abcdefg", size)
    ]
    assert_rows_equal(bundles_df, [(codes, len(codes), 5, 1.0) for codes in subsets])


def test_similar_patients_has_exact_scores_and_high_recall(spark, data_dir):
    records = read_rows(data_dir, "stored_patients") + read_rows(
        data_dir, "billing_lines"
    )
    identities = {(row["ma_bn"], row["ho_va_ten"], row["dia_chi"]) for row in records}
    texts = {
        (row[0], normalize_spelling(" ".join(row[1:])))
        for row in identities
        if None not in row
    }
    trigrams = [(key, char_trigrams(text)) for key, text in sorted(texts)]
    best_scores = {}
    for (left_id, left), (right_id, right) in combinations(trigrams, 2):
        jaccard = len(left & right) / max(len(left | right), 1)
        if left_id != right_id and jaccard >= 0.8:
            best_scores[left_id, right_id] = max(
                jaccard, best_scores.get((left_id, right_id), 0)
            )

    rows = similar_patients(spark, data_dir).collect()

    matched_pairs = {row[:2] for row in rows}
    assert_rows_equal(rows, [(*pair, best_scores[pair]) for pair in matched_pairs])
    assert len(matched_pairs) >= int(0.98 * len(best_scores))


def test_referral_scores_match_exact_pagerank(spark, data_dir):
    pairs = [
        (visit["bac_si_chi_dinh_id"], visit["bac_si_thuc_hien_id"])
        for visit in read_rows(data_dir, "stored_visits")
    ]
    edges = Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])
    index = {
        doctor: i for i, doctor in enumerate({node for edge in edges for node in edge})
    }
    size = max(len(index), 1)
    weights = np.zeros((size, size))
    for (source, target), weight in edges.items():
        weights[index[target], index[source]] = weight
    transitions = np.where(weights.any(axis=0), weights, 1)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions / transitions.sum(axis=0),
        [0.15 / size] * size,
    )
    staff_names = {
        row["staff_id"]: row["staff_name"]
        for row in read_rows(data_dir, "stored_staffs")
    }

    rows = referral_rank(spark, data_dir).collect()

    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (doctor, staff_names.get(doctor), int(weights[i].sum()))
            for doctor, i in index.items()
        ],
    )
    assert sum(abs(row.score - scores[index[row.staff_id]]) for row in rows) < 1e-8


def test_proposed_schema_includes_each_column_once(spark, data_dir):
    rows = propose_normal_form(spark, data_dir).collect()

    assert sorted(row.column_name for row in rows if row.role != "key") == sorted(
        EXPORT_COLUMNS
    )
    keyed_tables = {row.table_name for row in rows if row.role == "key"}
    assert {row.refers_to for row in rows if row.role == "reference"} == keyed_tables


def test_proposed_schema_identifies_patients_receipts_and_services(spark, sample_dir):
    tables = defaultdict(set)
    for row in propose_normal_form(spark, sample_dir).collect():
        tables[row.table_name].add(row.column_name)

    assert tables["by_ma_bn"] == set(PATIENTS.columns)
    assert tables["by_so_bien_lai"] >= {
        "ma_bn",
        "ngay_thu",
        "nguoi_thu",
        "ngay_vao",
        "ngay_ra",
    }
    assert tables["by_ma_dv"] >= {
        "ten_dich_vu",
        "dvt",
        "loai_vien_phi",
        "gia_goc",
        "gia_ban",
    }
    assert tables["by_loai_vien_phi"] == {"loai_vien_phi", "nhom_vien_phi"}
    assert tables["lines"] >= {"so_bien_lai", "ma_dv", *MEASURES}


def test_sample_contains_ten_percent_of_patients_and_related_rows(
    spark, data_dir, tmp_path
):
    rows = sample_warehouse(spark, data_dir, str(tmp_path)).collect()

    stored = {table.label: read_rows(data_dir, table.name) for table in TABLES}
    expected = {}

    def add_expected_rows(label: str, column: str, values: list) -> list[dict]:
        keys = set(map(fold, values))
        expected[label] = [row for row in stored[label] if fold(row[column]) in keys]
        return expected[label]

    sampled_ids = [row.ma_bn for row in rows]
    add_expected_rows("Patients", "ma_bn", sampled_ids)
    visits = add_expected_rows("Visits", "ma_bn", sampled_ids)
    patient_by_visit = {visit["visit_id"]: visit["ma_bn"] for visit in visits}
    diagnoses = add_expected_rows("Diagnosis", "visit_id", list(patient_by_visit))
    details = add_expected_rows("ServiceDetails", "visit_id", list(patient_by_visit))
    receipts = add_expected_rows(
        "Receipts", "so_bien_lai", [row["so_bien_lai"] for row in visits]
    )
    add_expected_rows("Services", "ma_dv", [detail["ma_dv"] for detail in details])
    staff_ids = [visit[f"{role}_id"] for visit in visits for role in VISIT_ROLES]
    add_expected_rows(
        "Staffs",
        "staff_id",
        staff_ids + [receipt["nguoi_thu_id"] for receipt in receipts],
    )

    for table in TABLES:
        actual = read_rows(str(tmp_path), table.name)
        assert_rows_equal(
            map(dict.values, actual), map(dict.values, expected[table.label])
        )
    counts = [
        Counter(patient_by_visit[row["visit_id"]] for row in table_rows)
        for table_rows in (visits, diagnoses, details)
    ]
    assert_rows_equal(
        rows, [(key, *[count[key] for count in counts]) for key in set(sampled_ids)]
    )
    patient_count = len(stored["Patients"])
    assert len(sampled_ids) == pytest.approx(
        patient_count / 10, abs=1.5 * patient_count**0.5
    )
    assert_rows_equal(sample_warehouse(spark, data_dir), rows)

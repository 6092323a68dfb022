"""Tests for text statistics against reference counts and for boosted trees on held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    make_low_quality_text,
    prose,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm.boosting import fit_forest
from wardledger.llm.jobs import judge_document_quality, read_corpus_table
from wardledger.llm.quality_rules import (
    drop_low_quality,
    judge_quality,
    train_quality_rules,
)
from wardledger.llm.samples import collect_labelled_features
from wardledger.llm.text_statistics import compute_text_statistics

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_FRAGMENTS = [
    "a b c d ",
    "a ",
    "é# ",
    "<|>",
    "\n",
    "\r\n",
    " ",
    "\u00a0",
    "\x1c",
    "a\n",
]


def plain_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def build_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        (n, make_low_quality_text(n, 80) if n % 5 == 0 else prose(n, 30 + n))
        for n in range(200)
    ]
    labels_df = build_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(200)])
    return train_quality_rules(
        with_conflicting_columns(build_documents_df(spark, rows)),
        with_conflicting_columns(labels_df),
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
@settings(deadline=None)
def test_statistics_match_reference_counts(texts):
    statistics = compute_text_statistics(pa.array(texts))
    assert list(zip(*map(statistics.get, COUNT_COLUMNS), strict=True)) == list(
        map(plain_counts, texts)
    )


def test_monotonic_constraints_hold_despite_contradicting_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    feature_effects = np.sin(9 * features[:, :2]) + 3 * features[:, :2]
    targets = (
        feature_effects[:, 0] - feature_effects[:, 1] + np.sin(9 * features[:, 2]) > 0
    ).astype(float)
    forest = fit_forest(features, targets, [1, -1, 0])

    def compute_probability_deltas(feature_index):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probabilities(grid).reshape(50, 100))

    assert (
        compute_probability_deltas(0).min() >= -1e-12
        and compute_probability_deltas(1).max() <= 1e-12
    )
    assert compute_probability_deltas(2).min() < 0 < compute_probability_deltas(2).max()
    assert np.mean((forest.probabilities(features) > 0.5) == targets) > 0.75


def test_drops_only_low_quality_documents_on_unseen_data(spark, rules):
    rows = [
        (n, make_low_quality_text(n, 50) if n < 1020 else prose(n, 70))
        for n in range(1000, 1060)
    ]
    docs_df = with_conflicting_columns(build_documents_df(spark, rows))
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1020, 1060)
    )


def test_edge_case_rows_and_base_rule_thresholds(spark, rules):
    def make_repetitive_text(n_filler_words):
        return " ".join([*"abcdefghi", *map(str, range(n_filler_words)), *"abcdefghi"])

    boundary_rows = [
        (20, prose(9, 19)),
        (21, prose(9, 20)),
        (22, make_repetitive_text(41)),
        (23, make_repetitive_text(42)),
    ]
    result = judge_quality(
        with_conflicting_columns(
            build_documents_df(spark, EDGE_CASE_ROWS + boundary_rows)
        ),
        rules,
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == EDGE_CASE_ROWS + boundary_rows
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        for row in result
    )
    assert [row.base_failed for row in result[-4:]] == [True, False, True, False]
    assert all(row.base_failed and not row.kept for row in result[:4])


def test_only_base_rules_apply_without_labels(spark):
    docs_df = build_documents_df(
        spark, [(1, make_low_quality_text(0, 50)), (2, "short")]
    )
    rules = train_quality_rules(docs_df, build_labels_df(spark, []))
    assert [row.doc_id for row in drop_low_quality(docs_df, rules).collect()] == [1]
    assert judge_quality(build_documents_df(spark, []), rules).collect() == []


def test_sampling_caps_size_and_handles_conflicting_or_invalid_labels(spark):
    def extract_length_features(texts):
        return np.array([[len(text)] for text in texts.to_pylist()], np.float32)

    docs_df = build_documents_df(
        spark, [(n, "x" * n) for n in range(1, 60)] * 2 + [(None, "")]
    )
    noisy_labels_df = build_labels_df(
        spark,
        [(1, 1), (1, 1), (1, 0), (2, 1), (2, 0), (3, None), (4, 7), (5, 0), (None, 1)],
    )
    features, targets = collect_labelled_features(
        docs_df, noisy_labels_df, "quality", extract_length_features, 10
    )
    assert (features.tolist(), targets.tolist()) == ([[1], [5]], [1, 0])
    large_labels_df = build_labels_df(spark, [(n, 1) for n in range(1000)])
    assert (
        len(
            collect_labelled_features(
                docs_df, large_labels_df, "quality", extract_length_features, 10
            )[1]
        )
        == 10
    )


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = train_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        judge_quality(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.98
    )


def test_job_computes_statistics_for_every_document(spark, sample_dir):
    result = sorted(
        judge_document_quality(spark, sample_dir)
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in result] == [
        (row["doc_id"], *plain_counts(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]

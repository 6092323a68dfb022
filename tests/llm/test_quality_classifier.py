"""Tests for the quality classifier's word vectors, calibration and scores on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    make_low_quality_text,
    prose,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm.jobs import score_document_quality
from wardledger.llm.learning import sigmoid
from wardledger.llm.network import fit_network, fit_temperature
from wardledger.llm.quality_classifier import score_quality, train_quality_classifier
from wardledger.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_texts


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return {
        row.doc_id: row for row in score_document_quality(spark, sample_dir).collect()
    }


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    rows = [(0, "the cat sleeps"), (1, "the dog sleeps"), (2, "we run home")] * 100
    word_vectors = learn_word_vectors(build_documents_df(spark, rows))
    assert np.array_equal(
        word_vectors, learn_word_vectors(build_documents_df(spark, rows).repartition(7))
    )
    cat, dog, run = pool_texts(pa.array(["cat", "dog", "run"]), word_vectors)
    assert np.linalg.norm(cat - dog) < 0.01 and np.linalg.norm(cat - run) > 1

    long_text_vector = pool_texts(
        pa.array(["cat " * 6000 + "run " * 6000]), word_vectors
    )[0]
    assert np.allclose(
        long_text_vector[:DIMENSIONS], (cat + run)[:DIMENSIONS] / 2, atol=1e-3
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    network = fit_network(features[:2000], targets[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.9
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.05)


def test_scores_all_rows_including_edge_cases(spark):
    rows = [
        (n, make_low_quality_text(n, 60) if n % 3 == 0 else prose(n, 90))
        for n in range(100, 400)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(100, 340)] + [(None, 1), (1, None)]
    docs_df = with_conflicting_columns(build_documents_df(spark, EDGE_CASE_ROWS + rows))
    classifier = train_quality_classifier(
        docs_df, spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    result = score_quality(docs_df, classifier).collect()
    assert [(row.doc_id, row.text) for row in result] == EDGE_CASE_ROWS + rows
    assert all(0 <= row.score <= 1 for row in result)
    assert [row.score for row in result[:3]] == pytest.approx([result[0].score] * 3)
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in result[-60:])


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = build_documents_df(spark, rows)
    classifier = train_quality_classifier(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert [row.score for row in score_quality(docs_df, classifier).collect()] == [
        0.5
    ] * len(rows)


def test_held_out_accuracy_for_both_labels(scored, sample_dir):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scored.items()
    )
    held_out_rows = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert np.mean(np.equal(predictions, label)) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, scored, sample_dir, tmp_path):
    flipped_labels = [
        row | {"quality": row["quality"] ^ scored[row["doc_id"]].held_out}
        for row in read_rows(sample_dir, "labels")
    ]
    for name, rows in [
        ("labels", flipped_labels),
        ("documents", read_rows(sample_dir, "documents")),
    ]:
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    rescored_rows = score_document_quality(spark, str(tmp_path)).collect()
    assert [row.score for row in rescored_rows] == pytest.approx(
        [scored[row.doc_id].score for row in rescored_rows]
    )

"""Tests for ProbMinHash signatures and near-duplicate clustering against brute-force references."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    apply_random_edits,
    prose,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm import near_duplicates
from wardledger.llm.jobs import classify_near_duplicates
from wardledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardledger.llm.probminhash import Shingles

TEXTS = st.lists(st.sampled_from("abcdE"), max_size=40).map(" ".join)


def reference_shingles(text, width=5):
    words = [word.decode().lower() for word in (text or "").encode().split()]
    return Counter(
        " ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        n_shingles
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), n_shingles in weight_pair_counts.items()
        if xi and yi
    )


def reference_clusters(rows):
    shingles, labels = [reference_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    shingle_sets = list(map(set, shingles))
    for i, j in combinations(range(len(rows)), 2):
        x, y, old_label, new_label = shingles[i], shingles[j], labels[i], labels[j]
        shared_weight = sum(x[shingle] for shingle in shingle_sets[i] & shingle_sets[j])
        if (
            old_label != new_label
            and 2 * shared_weight > len(x)
            and reference_similarity(x, y) > 0.8 - 1e-9
        ):
            labels = [new_label if label == old_label else label for label in labels]
    assignments = list(zip([doc_id for doc_id, _ in rows], labels, strict=True))
    return Counter(
        (
            doc_id,
            min(
                (
                    n
                    for n, other_label in assignments
                    if other_label == doc_label and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, doc_label in assignments
    )


@pytest.fixture(scope="module")
def crowd():
    """Return test documents and their expected cluster assignments.

    Covers copies at varying edit distances, a chain of overlapping texts, two templates,
    shared boilerplate and the edge-case rows.
    """
    base_text = prose(50, 120)
    boilerplate = prose(51, 150)
    chain_words = prose(52, 400).split()
    texts = [apply_random_edits(base_text, n % 7, seed=n) for n in range(140)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [
        apply_random_edits(f"{base_text} {prose(53, 35)}", n % 3, seed=n)
        for n in range(30)
    ]
    texts += [f"{prose(n // 2, 40 + n % 2)} {boilerplate}" for n in range(200, 280)]
    rows = EDGE_CASE_ROWS + list(enumerate(reversed(texts), 100))
    return rows, reference_clusters(rows)


@given(TEXTS, TEXTS, st.sampled_from([1, 2, 5]))
@settings(deadline=None)
def test_similarity_matches_reference_and_respects_upper_bound(text_a, text_b, width):
    shingles = Shingles.of(pa.array([text_a, text_b]), width)
    expected = reference_similarity(
        reference_shingles(text_a, width), reference_shingles(text_b, width)
    )
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 1] >= expected - 1e-9


@pytest.mark.parametrize(
    "pair",
    [
        ("a a a a b c", "a b b b c d"),
        ("a b", "a a b b"),
        (prose(1, 900), prose(1, 400)),
    ],
)
def test_signature_collision_rate_approximates_similarity(pair):
    signature_a, signature_b = Shingles.of(pa.array(pair), 1).signatures(4096)
    expected = reference_similarity(*(reference_shingles(text, 1) for text in pair))
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        signature_b, Shingles.of(pa.array(pair[1:]), 1).signatures(4096)[0]
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 20_000])
def test_clusters_match_reference_regardless_of_tile_size(spark, crowd, tile_bytes):
    rows, expected = crowd
    docs_df = with_conflicting_columns(build_documents_df(spark, rows))
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(tile_bytes=tile_bytes)
    )
    assert Counter(map(tuple, clusters_df.collect())) == expected


@pytest.mark.parametrize("bare_templates", [0, 1])
def test_shared_template_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, bare_templates
):
    template = prose(60, 150)
    original_verify = near_duplicates._verify
    tile_row_counts = []
    templated_texts = [
        f"{template} own{n} {prose(n, 21 + n % 20)}" for n in range(100, 300)
    ]
    rows = list(enumerate(templated_texts + [template] * bare_templates))

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    clusters_df = cluster_near_duplicates(
        build_documents_df(spark, rows), SimilarityConfig(tile_bytes=20_000)
    )
    assert Counter(map(tuple, clusters_df.collect())) == reference_clusters(rows)
    first_pass_count, *cross_cluster_counts = tile_row_counts
    assert sum(cross_cluster_counts) <= first_pass_count * bare_templates


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(54)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:44])), (3, " ".join(words[11:]))]
    assert sorted(
        cluster_near_duplicates(build_documents_df(spark, rows)).collect()
    ) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark, crowd):
    rows, expected = crowd
    docs_df = with_conflicting_columns(build_documents_df(spark, rows * 2))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {cluster_id for _, cluster_id in expected}
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(build_documents_df(spark, [])).collect() == []


def test_job_assigns_every_document_to_expected_cluster(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    result = classify_near_duplicates(spark, sample_dir).collect()
    assert Counter((row.doc_id, row.class_id) for row in result) == reference_clusters(
        rows
    )

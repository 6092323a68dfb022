"""Tests for bin packing against exhaustive search and naive best-fit, plus sequence round trips."""

import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from wardledger.llm.jobs import TOKENIZER_FILE, pack_documents
from wardledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wardledger.llm.tokenizer import resolve_tokenizer_path

CAPACITY = 30


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(remaining)))
        for remaining in candidates
        if min(remaining) >= 0
    )


def expand_bins(plan):
    bins = [
        ([size for size, repeats in group.runs for _ in range(repeats)], group.count)
        for group in plan
    ]
    return [sizes for sizes, count in bins for _ in range(count)]


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def assert_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return sequences


@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=9))
@settings(max_examples=400, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount(sizes, minlength=CAPACITY + 1)
    )
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_bins(fixed_bins), remaining_sizes)) == sorted(sizes)
    assert all(sum(bin_items) <= CAPACITY for bin_items in expand_bins(fixed_bins))
    optimum = fewest_bins(tuple(sorted(sizes, reverse=True)))
    assert (
        len(expand_bins(fixed_bins)) + fewest_bins(tuple(remaining_sizes[::-1]))
        == optimum
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + size <= CAPACITY))
        ] += size
    plan = best_fit_decreasing(np.bincount(sizes, minlength=CAPACITY + 1))
    assert sorted(map(sum, expand_bins(plan))) == sorted(filter(None, loads))


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_bins, remaining_counts = reduce_by_dominance(
        np.bincount([99, 60, 40, 41, 31, 28], minlength=101)
    )
    assert (
        expand_bins(fixed_bins) == [[99], [60, 40], [41, 31, 28]]
        and not remaining_counts.any()
    )


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    histogram = {size: int(1e10 * np.exp(-size / 500)) for size in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    lower_bound = sum(size * count for size, count in histogram.items()) / 2048
    assert (
        len(plan) < 4 * 2048
        and sum(group.count for group in plan) < 1.001 * lower_bound
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = EDGE_CASE_ROWS + [(6, "the same row")] * 3500
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(build_documents_df(spark, rows)),
        resolve_tokenizer_path(TOKENIZER_FILE),
        64,
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 64)
    packed_rows = packed_df.collect()
    assert Counter(tuple(row[:5]) for row in packed_rows) == Counter(
        reference_chunks(rows, 64)
    )
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in assert_contiguous_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_layout_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 29 + 1 AS length"
    )
    layouts = [
        sorted(pack_chunks(chunks_df.repartition(n_partitions), 30).collect())
        for n_partitions in (1, 7)
    ]
    assert layouts[0] == layouts[1]


@pytest.mark.parametrize("length", [None, 0, 31])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 30"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            30,
        )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                build_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILE)
            )
        ).collect()
        == []
    )


def test_job_packs_every_document_with_low_padding(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    packed_rows = pack_documents(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in packed_rows) == expected
    assert (
        len(assert_contiguous_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )

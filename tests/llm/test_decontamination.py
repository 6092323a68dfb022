"""Tests for benchmark decontamination, using dynamic-programming edit distance as a reference."""

import re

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
from wardledger.llm.decontamination import drop_contaminated, find_leaks
from wardledger.llm.edit_matching import PassageIndex, find_closest_span
from wardledger.llm.jobs import flag_benchmark_leaks

BENCHMARK_ITEMS = [
    (1, prose(901, 40)),
    (2, prose(902, 100)),
    (3, "東京は日本の首都であり最大の都市です"),
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (0, BENCHMARK_ITEMS[0][1]),
    (4, None),
    (5, " ?! "),
    (None, prose(903, 12)),
]


def word_list_strategy(max_size):
    return st.lists(st.sampled_from("abc"), max_size=max_size)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def build_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(word_list_strategy(90), word_list_strategy(120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, end = find_closest_span(pattern, text)
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[:end])
    )
    assert end == 0 or reference_edit_distance(pattern, text[: end - 1]) > distance


@given(
    st.lists(word_list_strategy(16), min_size=1, max_size=4),
    st.lists(word_list_strategy(40), min_size=1, max_size=4),
    st.sampled_from([0, 0.125, 0.25, 0.5]),
)
@settings(max_examples=300, deadline=None)
def test_passage_index_finds_all_matches_within_max_edit_rate(
    passages, texts, max_edit_rate
):
    index = PassageIndex(pa.array(map(" ".join, passages)), max_edit_rate)
    for text, matches in zip(
        texts, index.search(pa.array(map(" ".join, texts))), strict=True
    ):
        distances = [
            (reference_edit_distance(words, text), n)
            for n, words in enumerate(passages)
            if words
        ]
        assert [match[:2] for match in matches] == sorted(
            pair
            for pair in distances
            if pair[0] <= max_edit_rate * len(passages[pair[1]])
        )
        for match in matches:
            passage = passages[match.passage]
            span_words = " ".join(text)[match.start : match.end].split()
            assert reference_edit_distance(passage, span_words) == match.distance
            assert reference_edit_distance(passage, span_words[1:]) > match.distance
            assert reference_edit_distance(passage, span_words[:-1]) > match.distance


def test_leak_offsets_refer_to_original_text(spark):
    reformatted_item = f"({BENCHMARK_ITEMS[0][1].upper().replace(' ', ' -- ')})"
    text = f"😀 well-known ﬁ 日本語 ... \n\t{reformatted_item}  {prose(5, 30)} {BENCHMARK_ITEMS[0][1]}"
    (row,) = find_leaks(
        build_documents_df(spark, [(1, text)]),
        build_benchmark_df(spark, BENCHMARK_ITEMS),
    ).collect()
    assert [text[leak.start : leak.end] for leak in row.leaks] == [reformatted_item]


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_detects_injected_items_regardless_of_block_size(spark, block_chars):
    first, second, third = (text for _, text in BENCHMARK_ITEMS)
    first_with_ten_edits = " ".join(
        "x" if n % 4 == 2 else word for n, word in enumerate(first.split())
    )
    injected_rows = [
        (20, f"{prose(20, 40_000)} {first.upper().replace(' ', ' -- ')}"),
        (
            21,
            f"{prose(21, 50)} {apply_random_edits(second, 20, seed=1)} {EDGE_CASE_ITEMS[-1][1]}",
        ),
        (22, f"はい、{third.replace('最大', '最高')}。"),
        (23, first_with_ten_edits),
        (24, second[:200]),
        (25, second[200:]),
    ]
    docs_df = with_conflicting_columns(
        build_documents_df(spark, EDGE_CASE_ROWS + injected_rows)
    )
    benchmark_df = with_conflicting_columns(
        build_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    rows = find_leaks(docs_df, benchmark_df, block_chars=block_chars).collect()
    item_ids_by_doc = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in rows if row.leaks
    }
    assert item_ids_by_doc == {20: [0, 1], 21: [None, 2], 22: [3]}
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.text) for row in clean_df.collect()
    ] == EDGE_CASE_ROWS + injected_rows[3:]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            build_documents_df(spark, []), build_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        build_documents_df(spark, EDGE_CASE_ROWS), build_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_job_flags_all_verbatim_leaks_and_no_unrelated_documents(spark, sample_dir):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].casefold()))} "

    items = list(map(normalize_text, read_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(sample_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    prefixes_and_suffixes = [part for item in items for part in (item[:30], item[-30:])]
    related_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(part in text for part in prefixes_and_suffixes)
    }
    rows = flag_benchmark_leaks(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert (
        set()
        < verbatim_ids
        <= {row.doc_id for row in rows if row.contaminated}
        <= related_ids
    )

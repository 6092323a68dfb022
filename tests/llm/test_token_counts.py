"""Tests for token IDs and counts against reference tokenizers run on unchunked text."""

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm.jobs import TOKENIZER_FILE, count_document_tokens
from wardledger.llm.token_counts import count_tokens
from wardledger.llm.tokenizer import (
    JsonTokenizer,
    SentencePieceTokenizer,
    resolve_tokenizer_path,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\u0301",
    "\u0338",
    "'s",
    "'",
    ".",
    "=",
    "İ",
    "Σ",
    "▁",
    "<s>",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "word", "Été", "12", "<|endoftext|>", "<|"])
    | st.text(max_size=3)
).map("".join)


@cache
def both(name: str) -> tuple[Tokenizer, JsonTokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), JsonTokenizer(tokenizer_json)


@cache
def both_of_model() -> tuple[SentencePieceProcessor, SentencePieceTokenizer]:
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    return SentencePieceProcessor(model_file=path), SentencePieceTokenizer(
        Path(path).read_bytes()
    )


def reference_token_count(doc_id, text):
    token_ids = both(TOKENIZER_FILE)[0].encode(text or "", add_special_tokens=False).ids
    return doc_id, len((text or "").encode()), len(token_ids)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_chunked_json_tokenizer_matches_reference(name, texts):
    reference_tokenizer, chunked_tokenizer = both(name)
    token_ids = [
        np.frombuffer(buffer, "<u4").tolist()
        for buffer in chunked_tokenizer.ids(pa.array(texts)).to_pylist()
    ]
    assert token_ids == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_chunked_sentencepiece_tokenizer_matches_reference(texts):
    reference_tokenizer, chunked_tokenizer = both_of_model()
    token_ids = [
        np.frombuffer(buffer, "<u4").tolist()
        for buffer in chunked_tokenizer.ids(pa.array(texts)).to_pylist()
    ]
    assert token_ids == list(map(reference_tokenizer.encode, texts))


def test_sentencepiece_counts_match_reference_on_edge_case_rows(spark):
    reference_tokenizer, _ = both_of_model()
    counts_df = count_tokens(
        build_documents_df(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
        50,
    )
    assert Counter(
        (row.doc_id, row.n_tokens) for row in counts_df.collect()
    ) == Counter(
        (doc_id, len(reference_tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_rejects_pre_tokenizer_that_crosses_word_boundaries():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    with pytest.raises(ValueError, match="word ends"):
        JsonTokenizer(tokenizer.to_str()).check_supported()


@pytest.mark.parametrize("broadcast", [0, 50, 10**6])
def test_counts_match_reference_regardless_of_broadcast_size(spark, broadcast):
    rows = EDGE_CASE_ROWS + [(doc_id, prose(doc_id, 3)) for doc_id in range(4000)]
    counts_df = count_tokens(
        with_conflicting_columns(build_documents_df(spark, rows)),
        resolve_tokenizer_path(TOKENIZER_FILE),
        broadcast,
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        reference_token_count(*row) for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_null_or_blank_text(spark, rows):
    counts_df = count_tokens(
        build_documents_df(spark, rows), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        reference_token_count(*row) for row in rows
    ]


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    expected_counts = [
        reference_token_count(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    result = sorted(map(tuple, count_document_tokens(spark, sample_dir).collect()))
    assert result == [
        (*doc_counts, doc_counts[2] > 2048) for doc_counts in expected_counts
    ]

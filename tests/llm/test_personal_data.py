"""Tests for PII detection and redaction.

Unobfuscated PII is checked against reference regexes, and obfuscated PII by its offsets in the
original text. All addresses and numbers here are fictitious.
"""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_documents_df,
    read_rows,
    with_conflicting_columns,
)
from wardledger.llm.disguises import OBFUSCATION_HINT_PATTERN
from wardledger.llm.jobs import report_personal_data
from wardledger.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_spans,
    redact_personal_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "1.2",
    "256",
    "007",
    "4111 1111 ",
    "11111111",
    "+1 (555) ",
    "-",
    " ",
    "😀",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    "one",
    "zéro",
    "ｏ",
    "\u200b",
    "plus ",
    "ann",
    " . ",
    " AT ",
]

OBFUSCATED_CASES = [
    ("email", "ann [at] mail [dot] example [dot] org"),
    ("email", "ann(at)example.org"),
    ("email", "ann dot lee at example dot org"),
    ("email", "ann AT example DOT org"),
    ("email", "ann.lee at example.org"),
    ("email", "ann @ example . org"),
    ("email", "ann_at_example_dot_org"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "\u0430nn\u0430@\u0435x\u0430mple.org"),
    ("email", "ann\u200b@\u200bexample.o\u00adrg"),
    ("ip", "192[.]168[.]0[.]1"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "10 dot 0 dot 0 dot one"),
    ("ip", "١٩٢.١٦٨.٠.١"),
    ("card", "four " + "one " * 14 + "one"),
    ("card", "4111 one-one-one-one 1111 1111"),
    ("card", "𝟒𝟏𝟏𝟏 １１１１ 1111\u00a01111"),
    ("card", "4lll 1111 1I11 1111"),
    ("phone", "plus four nine, drei null, 1234 5678"),
    ("phone", "＋1 (five five five) 010\u20134477"),
]


def reference_spans(text):
    def is_valid(pii_type, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        if pii_type == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        valid_lengths = {
            "card": range(14, 20) if luhn_sum % 10 == 0 else (),
            "phone": range(10, 16),
        }
        return pii_type == "email" or len(digits) in valid_lengths[pii_type]

    matches = [
        (pii_type, match)
        for pii_type in PII_TYPES
        for match in re.finditer(PATTERNS[pii_type], text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + OBFUSCATION_FRAGMENTS), max_size=25).map(
        "".join
    )
)
@settings(max_examples=500, deadline=None)
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@given(
    st.lists(
        st.sampled_from([*OBFUSCATION_FRAGMENTS, "a.b", ".", " ", "_", "_dot_"]),
        max_size=9,
    ).map("".join)
)
@settings(max_examples=1000, deadline=None)
def test_prefilter_has_no_false_negatives(text):
    assert pc.match_substring_regex(
        pa.scalar(text), OBFUSCATION_HINT_PATTERN
    ).as_py() or not find_spans(text)


def test_obfuscated_span_offsets_refer_to_original_text(spark):
    prefix = "ﬁrst\u200b 😀 [dot] one two, then: "
    docs_df = build_documents_df(
        spark,
        [(0, f"{prefix}{obfuscated}; thanks") for _, obfuscated in OBFUSCATED_CASES],
    )
    spans = [
        [tuple(span) for span in row.spans]
        for row in find_personal_data(docs_df).collect()
    ]
    assert spans == [
        [(pii_type, len(prefix), len(prefix + text), True)]
        for pii_type, text in OBFUSCATED_CASES
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org for one or two more.",
        "They laughed at the dot com bubble.",
        "We met at five. One of us left at that point in time.",
        "We aim at selling point of sale systems.",
        "Version 1.2.3 of 2024-01-15 costs +5 dollars.",
        "Это обычный русский текст.",
    ],
)
def test_no_false_positives_on_ordinary_prose(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", " ", "one ", "a.", "a at ", "+1", "O", "a@"]
)
def test_detects_pii_after_long_repetitive_prefix(unit):
    text = unit * 60_000 + "; ann@example.org"
    assert find_spans(text)[-1] == ("email", len(text) - 15, len(text), False)


def test_redaction_replaces_only_pii(spark):
    pii_rows = [
        (n, f"é{n}: ann [at] example.org, +1.20.30.40 555 010 or 10.0.0.1")
        for n in range(4000)
    ]
    docs_df = with_conflicting_columns(
        build_documents_df(spark, EDGE_CASE_ROWS + pii_rows)
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.text) for row in redacted_df.collect()
    ] == EDGE_CASE_ROWS + [(n, f"é{n}: <EMAIL>, <PHONE> or <IP>") for n in range(4000)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_and_empty_input_have_no_spans(spark, rows):
    result = find_personal_data(
        with_conflicting_columns(build_documents_df(spark, rows))
    ).collect()
    assert [row.spans for row in result] == [[]] * len(rows)


def test_job_reports_pii_for_every_document(spark, sample_dir):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    result = sorted(map(tuple, report_personal_data(spark, sample_dir).collect()))
    assert result == list(map(build_expected_row, read_rows(sample_dir, "documents")))

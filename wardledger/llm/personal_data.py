"""Detect and redact PII (email and IP addresses, card and phone numbers), even when obfuscated."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardledger.llm.disguises import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from wardledger.llm.executors import map_texts

PII_TYPES = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers avoid rescanning long runs without changing the matches.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match at `text[start:end]`, with offsets in code points."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the PII that `find_spans` detects in each row's full `text`.

    Null or empty text has no spans. Duplicate rows are preserved, and an existing `spans` column is
    overwritten. Requires no shuffle.
    """

    def find_batch_spans(texts: pa.Array) -> list[list[Span]]:
        return [find_spans(text) if text else [] for text in _prefilter_texts(texts)]

    return docs.withColumn(
        "spans", map_texts(docs, "text", find_batch_spans, _SPANS_TYPE)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its type, such as `<EMAIL>`.

    Overlapping matches are merged and use the first match's placeholder. Null text remains null,
    and all rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [text and _redact_text(text) for text in _prefilter_texts(texts)]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    redacted = map_texts(docs, "text", redact_batch, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by start, type (in `PII_TYPES` order) and end.

    Matches in the original text are always included. The deobfuscated text is then searched, and
    any additional matches are marked as `disguised` and mapped back to their source offsets.
    """
    plain_matches = set(_iter_pii_matches(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_matches = {
        (pii_type, *deobfuscated.source_span(start, end))
        for pii_type, start, end in (
            _iter_pii_matches(deobfuscated.text) if deobfuscated.text != text else ()
        )
    }
    spans = [
        Span(*match, match not in plain_matches)
        for match in plain_matches | deobfuscated_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, substituting None where a fast regex scan rules out PII."""
    return pc.if_else(
        pc.match_substring_regex(texts, OBFUSCATION_HINT_PATTERN), texts, None
    ).to_pylist()


def _iter_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per PII type, skipping any that fail validation."""
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL_PATTERN.match(text, pos) or _NEXT_EMAIL_PATTERN.search(
        text, pos
    ):
        pos = match.end()
        yield "email", *match.span()
    for pii_type, pattern, is_valid in _NUMERIC_DETECTORS:
        yield from (
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = found.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


_NUMERIC_DETECTORS = [
    ("ip", _IP_PATTERN, _is_ip_address),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
]


def _redact_text(text: str) -> str:
    parts, last_end = [], 0
    for span in find_spans(text):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]

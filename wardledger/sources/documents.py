"""Decode export files and parse them into JSON records.

A valid file is UTF-16 with a byte-order mark (BOM) and contains a JSON array of objects, with or
without its enclosing brackets. Invalid files get a `reason` instead of raising an error. Each file
is processed by a single task, so parallelism scales with the number of files.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    expr,
    forall,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    try_validate_utf8,
    when,
)

from wardledger.functions.json_values import marked

ENCODINGS = ("UTF-16", "UTF-8", "auto")
JSON_WHITE_SPACE = " \t\r\n"

# Match valid UTF-16 bytes in either byte order: a BOM, then code units or surrogate pairs.
_UTF16_LE_PATTERN = r"\xFF\xFE(?:(?:.[^\xD8-\xDF])++|.[\xD8-\xDB].[\xDC-\xDF])*+"
_UTF16_BE_PATTERN = r"\xFE\xFF(?:(?:[^\xD8-\xDF].)++|[\xD8-\xDB].[\xDC-\xDF].)*+"
_UTF16_WITH_BOM_PATTERN = rf"(?s)\A(?:{_UTF16_LE_PATTERN}|{_UTF16_BE_PATTERN})\z"

_NESTED_SCHEMA = "parts array<array<map<string, string>>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^\[\]{}"]++'


def decode_text(
    df: DataFrame, column: str, alias: str, encoding: str = "UTF-16"
) -> DataFrame:
    """Replace a binary column with its decoded text, or null if it is invalid in `encoding`.

    `encoding` is "UTF-16" (BOM required), "UTF-8" (BOM optional) or "auto" for either. Detection
    is unambiguous because a UTF-16 BOM is never valid UTF-8.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"the encoding must be one of {ENCODINGS}")
    utf8 = regexp_replace(
        try_validate_utf8(col(column).cast("string")), "\\A\ufeff", ""
    )
    # `decode` fails the job on malformed input, so validate first, using one character per byte.
    utf16 = when(
        decode(column, "ISO-8859-1").rlike(_UTF16_WITH_BOM_PATTERN),
        decode(column, "UTF-16"),
    )
    text = {"UTF-16": utf16, "UTF-8": utf8, "auto": coalesce(utf16, utf8)}[encoding]
    return df.withColumn(alias, text).drop(column)


def repair_json_array(df: DataFrame, column: str) -> DataFrame:
    """Trim each document and restore its enclosing brackets if both are missing.

    Adds a `status`: `intact`, `wrapped`, `unbalanced` (only one bracket, which suggests a truncated
    file) or `undecodable` (null text). The document is null for the last two.
    """
    text = col(column)
    has_opening = text.startswith("[")
    has_closing = text.endswith("]")
    status = (
        when(text.isNull(), "undecodable")
        .when(has_opening & has_closing, "intact")
        .when(has_opening | has_closing, "unbalanced")
        .otherwise("wrapped")
    )
    document = when(has_opening & has_closing, text).when(
        ~has_opening & ~has_closing, concat(lit("["), text, lit("]"))
    )
    trimmed_df = df.withColumn(column, btrim(column, lit(JSON_WHITE_SPACE)))
    return trimmed_df.withColumns({"status": status, column: document})


def parse_json_array(df: DataFrame, column: str) -> DataFrame:
    """Add `records` in `json_values` format; null unless `column` is a strict array of objects."""
    # Spark's parser ignores anything after the first value, so nest the document before an unmarked
    # sentinel key that it cannot contain. The sentinel is second only if the document is one value.
    nested = concat(lit('{"parts": ['), expr(marked(column)), lit(', [{"end": ""}]]}'))
    parsed_df = df.withColumn(
        "_parsed", from_json(nested, _NESTED_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_fully_parsed = expr(
        "_parsed.corrupt IS NULL AND get(get(_parsed.parts, 1), 0)['end'] IS NOT NULL"
    )
    records = get("_parsed.parts", 0)
    has_only_objects = forall(records, lambda record: record.isNotNull())
    parsed_df = parsed_df.withColumn(
        "records", when(is_fully_parsed & has_only_objects, records)
    ).drop("_parsed")
    unparsed_document = when(isnull("records"), expr(marked(column)))
    return parsed_df.withColumn(
        "records", coalesce("records", _parse_without_limits(unparsed_document))
    )


def _parse_without_limits(document: Column) -> Column:
    """Parse a marked document that Spark may have rejected only because of its parser limits.

    Spark's parser fails on deep nesting and on very long keys or strings. This fallback avoids
    recursion by validating each nested value as it closes and keeping only its brackets.
    """

    def parse_strict(tokens: list[str]) -> list | dict:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        return json.loads("".join(tokens), parse_constant=int)

    def to_text(value: object) -> str | None:
        if isinstance(value, str):
            return value.encode(errors="replace").decode()
        return None if value is None else json.dumps(value)

    def parse_document(text: str) -> list | None:
        stack: list[list[str]] = [[]]
        try:
            for token in re.findall(_JSON_TOKEN_PATTERN, text):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 1:
                    value_tokens = stack.pop()
                    stack[-1] += (
                        [str(type(parse_strict(value_tokens))())]
                        if len(stack) > 2
                        else value_tokens
                    )
            records = parse_strict(stack[0] if len(stack) == 1 else [])
        except ValueError:
            return None
        if not all(isinstance(record, dict) for record in records):
            return None
        return [
            [tuple(map(to_text, entry)) for entry in record.items()]
            for record in records
        ]

    @arrow_udf("array<map<string, string>>")
    def parse(documents: pa.Array) -> pa.Array:
        parsed = [text and parse_document(text) for text in documents.to_pylist()]
        return pa.array(parsed, pa.list_(pa.map_(pa.string(), pa.string())))

    return parse(document)


def read_documents(files_df: DataFrame, encoding: str = "UTF-16") -> DataFrame:
    """Replace each file's `content` with its repaired `document`, `status` and `records`.

    A file that cannot be parsed gets a `reason`: `undecodable`, `unbalanced` or `malformed_json`.
    """
    documents_df = repair_json_array(
        decode_text(files_df, "content", "document", encoding), "document"
    )
    reason = when(isnull("document"), col("status")).when(
        isnull("records"), "malformed_json"
    )
    return parse_json_array(documents_df, "document").withColumn("reason", reason)


def explode_json_records(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per `record` with its 1-based `record_no`, preserving duplicates.

    A file without records yields one row with both columns null. Filtering these rows out after
    the explode also stops Spark from parsing every file twice just to check that it has records.
    """
    exploded_df = documents_df.select(
        *keep_cols, posexplode_outer("records").alias("record_no", "record")
    )
    return exploded_df.withColumn("record_no", col("record_no").cast("bigint") + 1)

"""Pure-Python reference implementation for parsing export files one at a time."""

import json
import math
import re
from decimal import Decimal

from tests.support.plain_values import serial_to_timestamp
from wardledger.hospital import EXPORT_FIELDS, SERIAL_DATE_COLUMNS
from wardledger.model import Field

_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_MAGNITUDE_BITS = {"int": 31, "bigint": 63}


def repair_export(content: bytes) -> tuple[str, str | None]:
    """Return the file's repair status and repaired text (None if it cannot be repaired)."""
    try:
        text = content.decode("utf-16").strip(" \t\r\n")
    except UnicodeDecodeError:
        return "undecodable", None
    if content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        return "undecodable", None
    bracket_count = text.startswith("[") + text.endswith("]")
    return [("wrapped", f"[{text}]"), ("unbalanced", None), ("intact", text)][
        bracket_count
    ]


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_records(content: bytes) -> list[dict] | None:
    """Return the file's records, or None if its repaired text is not a JSON array of objects."""
    text = repair_export(content)[1] or ""
    try:
        parsed = json.loads(
            text,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return parsed if all(isinstance(record, dict) for record in parsed) else None


def json_type(value: object) -> str:
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def parse_value(value: object, field: Field) -> tuple[object, str | None]:
    """Return the value cast to the field's type and an error code (None if valid)."""
    if isinstance(value, list | dict):
        return None, "not_scalar"
    if value is None:
        return None, None
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if field.is_text:
        too_long = len(text.rstrip(" ")) > field.max_length
        return text[: field.max_length], "too_long" if too_long else None
    text = text.strip(" ")
    if not _NUMBER_PATTERN.fullmatch(text):
        return None, "bad_number" if text else None
    if field.data_type == "double":
        return (
            (float(text), None) if math.isfinite(float(text)) else (None, "bad_number")
        )
    number = Decimal(text)
    limit = 2 ** _MAGNITUDE_BITS[field.data_type]
    is_valid_integer = -limit <= number < limit and number == int(number)
    return (int(number), None) if is_valid_integer else (None, "bad_number")


def staged_line(record: dict) -> dict | None:
    """Return the record's typed fields, or None if it contains an invalid number."""
    parsed_fields = {
        field.name: parse_value(record.get(field.json_key), field)
        for field in EXPORT_FIELDS
    }
    if any(error == "bad_number" for _, error in parsed_fields.values()):
        return None
    line = {name: value for name, (value, _) in parsed_fields.items()}
    return line | {
        name: serial_to_timestamp(line[name]) for name in SERIAL_DATE_COLUMNS
    }


def enumerate_records(files: list[dict]) -> list[tuple[int, int, dict]]:
    """Return (file ID, 1-based position, record) for every record in the parseable files."""
    return [
        (file["file_id"], position, record)
        for file in files
        for position, record in enumerate(parse_records(file["content"]) or [], start=1)
    ]

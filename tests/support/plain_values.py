"""Pure-Python reference implementations of text normalization and timestamp parsing."""

import re
import unicodedata
from datetime import datetime, timedelta
from functools import cache

_ISO_TIME_PATTERN = r"(?P<h>\d\d):(?P<n>\d\d):(?P<s>\d\d)(\.(?P<f>\d{3}))?"
_ISO_PATTERN = rf"(?P<y>\d{{4}})-(?P<m>\d\d)-(?P<d>\d\d)([T ]{_ISO_TIME_PATTERN})?"
_DAY_FIRST_PATTERN = (
    r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})( (?P<h>\d\d?):(?P<n>\d\d)(:(?P<s>\d\d))?)?"
)


def fold(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def normalize_values(values) -> tuple:
    return tuple(map(fold, values))


def normalize_spelling(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return " ".join(unaccented.replace("đ", "d").split())


def char_trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def _build_rounded_timestamp(
    start: datetime, days: int, millis: int
) -> datetime | None:
    try:
        timestamp = start + timedelta(
            days=days, milliseconds=(10 * ((3 * millis + 5) // 10) + 1) // 3
        )
    except OverflowError:
        return None
    return timestamp if timestamp.year >= 1753 else None


def serial_to_timestamp(serial: float | datetime | None) -> datetime | None:
    if not isinstance(serial, float):
        return serial
    days = int(serial)
    return _build_rounded_timestamp(
        datetime(1899, 12, 30), days, int((serial - days) * 1000 * 60 * 60 * 24)
    )


@cache
def written_time(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    match = re.fullmatch(_ISO_PATTERN, text, re.ASCII) or re.fullmatch(
        _DAY_FIRST_PATTERN, text, re.ASCII
    )
    if not match or int(match["y"]) < 1753:
        return None
    *parts, millis = (int(match.groupdict().get(name) or 0) for name in "ymdhnsf")
    try:
        return _build_rounded_timestamp(datetime(*parts), 0, millis)
    except ValueError:
        return None

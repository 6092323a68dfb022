"""Deobfuscate addresses and numbers while tracking character offsets.

A chain of small transducers rewrites the text, so that "ann [at] mail [dot] org" becomes
"ann@mail.org". Each transducer records its length-changing edits, so any span of the output can be
mapped back through the chain to its source span.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

# Map Cyrillic and Greek letters and other symbols to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "асԁеһіјкорԛѕԝхуАВСЕНІЈКМОРЅТХҮ" "αικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ɑɡ。｡·•∙−➕",
        "acdehijkopqswxyABCEHIJKMOPSTXY" "aikvopuxABEZHIKMNOPTYX" "ag.....-+",
        strict=True,
    )
)
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")

# The names of the digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = [
    "zero oh null zéro cero",
    "one eins un uno",
    "two zwei zwo deux dos",
    "three drei trois tres",
    "four vier quatre cuatro",
    "five fünf cinq cinco",
    "six sechs seis",
    "seven sieben sept siete",
    "eight acht huit ocho",
    "nine neun neuf nueve",
]
_DIGIT_BY_NAME = {
    name: str(digit)
    for digit, names in enumerate(_DIGIT_NAMES)
    for name in names.split()
}

_DIGIT_NAME_PATTERN = f"(?:{'|'.join(sorted(_DIGIT_BY_NAME, key=len, reverse=True))})"
_AT_PATTERN = "(?:at|arobase|arroba)"
_DOT_PATTERN = "(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_NON_LATIN_PATTERN = r"[^\x00-\x7fÀ-ɏ]"
_LETTER_PATTERN = r"[^\W\d_]"

# Prefilter: if this does not match, no transducer can reveal an identifier. Also valid in RE2.
OBFUSCATION_HINT_PATTERN = (
    rf"(?i)[0-9@]|{_NON_LATIN_PATTERN}|{_OPEN}(?:{_AT_PATTERN}|{_DOT_PATTERN}|\.){_CLOSE}|_{_AT_PATTERN}_|[ _]{_DOT_PATTERN}[ _]"
    rf"| {_AT_PATTERN} [a-z-]+(?:\.| \. )[a-z-]|\b{_DIGIT_NAME_PATTERN}\W{{1,3}}(?:dash )?{_DIGIT_NAME_PATTERN}\b"
)


class Edit(NamedTuple):
    """An output span and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Rewrites every match of a pattern."""

    def __init__(self, pattern: str, rewrite: str | Callable[[re.Match], str]) -> None:
        self._pattern = re.compile(pattern)
        self._rewrite = rewrite

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[Edit] = []

        def replace_match(found: re.Match) -> str:
            replacement = (
                self._rewrite(found) if callable(self._rewrite) else self._rewrite
            )
            if len(replacement) != len(found[0]):
                start = found.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *found.span()))
            return replacement

        return self._pattern.sub(replace_match, text), edits


class DeobfuscatedText:
    """Applies all transducers to a source string and exposes the result as `text`."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._layers: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced `text[start:end]`, which must not be empty."""
        for edits in reversed(self._layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at `position`."""
    index = bisect_right(edits, position, key=itemgetter(0))
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


@lru_cache(maxsize=1 << 14)
def _to_ascii(character: str) -> str:
    """Map a character to ASCII where possible, dropping format characters and combining marks."""
    replacement_by_category = {"Cf": "", "Mn": "", "Me": "", "Zs": " ", "Pd": "-"}
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalized = unicodedata.normalize("NFKC", character)
    replacement = _HOMOGLYPHS.get(
        character, normalized if normalized.isascii() else character
    )
    return replacement_by_category.get(category, replacement)


def _words_to_digits(run: re.Match) -> str:
    """Convert number words to digits, unless they look like prose ("one more", French "un")."""
    tokens = re.findall(r"\w+|\.", run[0].lower())
    if len(tokens) == 1 or set(tokens) <= {"un", "."}:
        prefix = run.string[max(run.start() - 3, 0) : run.start()]
        context = f"{prefix}\0{run.string[run.end() : run.end() + 3]}"
        if not re.search(r"[0-9+][ ()-]*\0[ ()-]*[0-9]|[0-9]\.?\0|\0\.?[0-9]", context):
            return run[0]
    return "".join(_DIGIT_BY_NAME.get(token, token) for token in tokens)


def _deobfuscate_email(found: re.Match) -> str:
    """Rewrite "name at domain" as an email address if it looks like one.

    A plain "at" is treated as prose unless there is another signal, such as a spelled-out dot or a
    local part that looks like a username.
    """
    local_part, separator, domain = found.groups()
    is_address = (
        separator.lower() != "at"
        or (separator.isupper() and local_part.islower())
        or " dot " in domain.lower()
        or re.search(rf"{_LETTER_PATTERN}(?:[._]\w|\d)", local_part)
    )
    return f"{local_part}@{domain}" if is_address else found[0]


TRANSDUCERS = [
    Transducer(_NON_LATIN_PATTERN, lambda found: _to_ascii(found[0])),
    Transducer(
        rf"(?i) {{0,2}}{_OPEN}(?:{_AT_PATTERN}|@){_CLOSE} {{0,2}}|_{_AT_PATTERN}_| @ ",
        "@",
    ),
    Transducer(
        rf"(?i) {{0,2}}{_OPEN}(?:{_DOT_PATTERN}|\.){_CLOSE} {{0,2}}|_{_DOT_PATTERN}_",
        " dot ",
    ),
    Transducer(
        rf"(?i)(?<![\w.%+-])([\w.%+-]++) ({_AT_PATTERN}) (?!(?:the|an?|this|that|some|one) )"
        rf"((?:[a-z0-9-]++(?:\.| (?:{_DOT_PATTERN}|\.) ))+[a-z]{{2,}}+)(?![\w@])",
        _deobfuscate_email,
    ),
    Transducer(rf"(?i) (?<=\w )(?:{_DOT_PATTERN}|\.) (?=\w)", "."),
    Transducer(r"(?i) (?<=\w )dash (?=\w)", "-"),
    Transducer(rf"(?i)\bplus (?=[0-9]|{_DIGIT_NAME_PATTERN}\b)", "+"),
    Transducer(
        rf"(?i)(?<!{_LETTER_PATTERN}){_DIGIT_NAME_PATTERN}(?!{_LETTER_PATTERN})(?:(?:, |[ .-]){_DIGIT_NAME_PATTERN}(?!{_LETTER_PATTERN}))*+"
        r"(?:,(?= [0-9]))?",
        _words_to_digits,
    ),
    Transducer(
        r"\b[OoIl]*+[0-9][0-9OoIl]*+\b",
        lambda found: found[0].translate(_LETTERS_AS_DIGITS),
    ),
]

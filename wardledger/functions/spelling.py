"""Text normalization, n-grams and blocking keys for fuzzy matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrow_udf,
    concat,
    greatest,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    substring,
    transform,
    translate,
    trim,
    unhex,
)


def simplify(column: Column | str) -> Column:
    """Lowercase text, strip accents, replace đ with d, and trim and collapse whitespace."""

    # Spark has no Unicode normalization. The UDF is nested so it is serialized by value.
    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = translate(
        regexp_replace(normalize_nfd(lower(column)), r"\p{M}", ""), "đ", "d"
    )
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))


def _positions(count: Column) -> Column:
    """Return the integers from 1 to `count`, or an empty array if `count` is less than 1."""
    return array_remove(sequence(lit(0), greatest(count, lit(0))), 0)


def char_ngrams(column: Column | str, size: int = 3) -> Column:
    """Return the distinct n-grams of `size` characters, or an empty array for shorter text."""
    starts = _positions(F.length(column) - size + 1)
    return array_distinct(
        transform(starts, lambda start: substring(column, start, size))
    )


def one_edit_patterns(column: Column | str) -> Column:
    """Return patterns that overlap for two texts if and only if their edit distance is at most 1.

    Each pattern is a hash of the text with one wildcard. The wildcard either replaces a character,
    to match a substitution, or sits between two characters, to match an insertion.
    """
    length = F.length(column)

    def hash_pattern(pos: Column, width: int) -> Column:
        remainder = overlay(column, lit(""), pos, width)
        return unhex(sha2(concat(pos.cast("string"), lit(":"), remainder), 256))

    def build_patterns(width: int) -> Column:
        return transform(
            _positions(length + 1 - width), lambda pos: hash_pattern(pos, width)
        )

    return concat(build_patterns(1), build_patterns(0))


def word_ngrams(column: Column | str) -> Column:
    """Return the distinct word unigrams and bigrams of a text."""
    words = regexp_extract_all(column, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    bigrams = regexp_extract_all(
        array_join(words, " "), lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1
    )
    return array_union(words, bigrams)

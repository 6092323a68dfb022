"""Text comparison and length semantics for the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    nullif,
    rtrim,
    sha2,
    struct,
    to_json,
    unhex,
)


def normalize_text_sql(expression: str) -> str:
    """Return SQL that lowercases text and trims trailing spaces. Accents are preserved."""
    return f"lower(rtrim({expression}))"


def normalize_text(column: str) -> Column:
    """Lowercase a column and trim its trailing spaces for comparison."""
    return expr(normalize_text_sql(f"`{column}`"))


def normalize_text_or_null(column: str) -> Column:
    """Normalize a text column and convert blank values to null."""
    return nullif(normalize_text(column), lit(""))


def text_length(column: Column | str) -> Column:
    """Return the length used for limit checks: code points, excluding trailing spaces."""
    return length(rtrim(column))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def normalize_for_comparison(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the columns in canonical form, with text normalized and -0.0 converted to 0.0."""
    dtypes = dict(df.dtypes)

    def to_canonical_sql(name: str) -> str:
        quoted = f"`{name}`"
        return {"string": normalize_text_sql(quoted), "double": f"{quoted} + 0"}.get(
            dtypes[name], quoted
        )

    return [expr(f"{to_canonical_sql(name)} AS `{name}`") for name in columns]


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte hash of the normalized columns for null-safe equality checks.

    Shuffling this SHA-256 digest instead of a wide row moves a fraction of the bytes.
    """
    return unhex(sha2(to_json(struct(*normalize_for_comparison(df, columns))), 256))

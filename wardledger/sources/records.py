"""Convert JSON records to typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardledger.functions.json_values import (
    is_bad_number,
    json_type,
    scalar_text,
    cast_to_field_type,
    conversion_issue,
)
from wardledger.model import Field


def _value_column_name(field: Field) -> str:
    return f"_value_{field.name}"


def _text_column_name(field: Field) -> str:
    return f"_text_{field.name}"


def _with_field_columns(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add marked, text and typed columns per `record` field. The typed one takes the field name."""
    return (
        records_df.selectExpr(
            "*",
            *[
                f"record[{'|' + f.json_key!r}] AS {_value_column_name(f)}"
                for f in fields
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{scalar_text(_value_column_name(f))} AS {_text_column_name(f)}"
                for f in fields
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{cast_to_field_type(_text_column_name(f), f)} AS {f.name}"
                for f in fields
            ],
        )
    )


def extract_typed_fields(records_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the fields of each `record` as typed columns, plus a `bad_numbers` map keyed by field.

    Keys must match exactly. Missing keys, nulls, arrays and objects become null. Numeric fields
    accept quoted numbers and treat blanks as null; other values that cannot be cast losslessly go
    in `bad_numbers`. Text fields keep numbers and booleans verbatim and are truncated to fit.
    """
    bad_number_entries = ", ".join(
        f"'{field.name}', if({is_bad_number(_text_column_name(field), field.name)}, {_text_column_name(field)}, NULL)"
        for field in fields
        if not field.is_text
    )
    return _with_field_columns(records_df, fields).selectExpr(
        *records_df.columns,
        *[field.name for field in fields],
        f"map_filter(map({bad_number_entries}), (name, text) -> text IS NOT NULL) AS bad_numbers",
    )


def find_value_problems(
    records_df: DataFrame, fields: Sequence[Field], *keep_cols: str
) -> DataFrame:
    """Return `column_name` and `problem` for each value a cast would lose, reject or truncate."""
    checks = ", ".join(
        f"struct('{field.name}' AS column_name, "
        f"{conversion_issue(_value_column_name(field), _text_column_name(field), field.name, field)} AS problem)"
        for field in fields
    )
    problems_expr = (
        f"inline(filter(array({checks}), finding -> finding.problem IS NOT NULL))"
    )
    return _with_field_columns(records_df, fields).selectExpr(*keep_cols, problems_expr)


def list_keys(records_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per distinct `json_key` in each record, with its value's `json_type`."""
    return (
        records_df.selectExpr("*", "explode(array_distinct(map_keys(record))) AS _key")
        .selectExpr(
            *keep_cols, f"{scalar_text('_key')} AS json_key", "record[_key] AS _value"
        )
        .selectExpr(*keep_cols, "json_key", f"{json_type('_value')} AS json_type")
    )

"""Audit of the warehouse tables against all declared constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardledger.functions.amounts import total
from wardledger.hospital import TABLE_BY_LABEL, TABLES
from wardledger.model import Table, length_limits
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.constraints import (
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_primary_key,
    check_unique,
)
from wardledger.operators.sets import union_all
from wardledger.sources.tables import read_table


def check_warehouse_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `broken_rows` count for each declared constraint that stored rows violate.

    Loads validate the rows they insert, but imported or manually edited tables bypass validation.
    `rule` is `primary_key`, `unique`, `required`, `max_length` or `foreign_key`. The result is
    empty if there are no violations.
    """
    tables = {table.label: read_table(spark, data_dir, table) for table in TABLES}
    all_violations = union_all(
        violations.toDF("column_name", "rows").selectExpr(
            f"'{table.label}' AS table_name", f"'{rule}' AS rule", "*"
        )
        for table in TABLES
        for rule, violations in _find_violations(table, tables)
    )
    return (
        all_violations.groupBy("table_name", "column_name", "rule")
        .agg(total("rows").alias("broken_rows"))
        .filter("broken_rows > 0")
    )


def _find_violations(
    table: Table, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each constraint type with a DataFrame of column names and violating row counts."""
    df = tables[table.label]
    required_columns = [field.name for field in table.fields[1:] if field.required]
    yield "primary_key", check_primary_key(df, [table.key]).select(
        lit(table.key), "rows"
    )
    yield "required", check_not_null(df, required_columns).select(
        "column_name", "missing_rows"
    )
    if limits := length_limits(table.fields):
        yield "max_length", check_max_length(df, limits).select(
            "column_name", "too_long"
        )
    for field in table.fields:
        if field.unique:
            duplicates = check_unique(filter_not_null(df, [field.name]), [field.name])
            yield "unique", duplicates.select(lit(field.name), "rows")
        if field.refers_to:
            join_keys = (field.name, TABLE_BY_LABEL[field.refers_to].key)
            orphans = check_foreign_key(df, tables[field.refers_to], join_keys)
            yield "foreign_key", orphans.select(lit(field.name), "rows")

"""Validate candidate rows for an insert-only table.

Candidates that already exist are skipped. The rest are rejected if they violate a constraint:

- `key_stored`, `key_repeated`: the key would be duplicated. All conflicting candidates fail.
- `missing:<column>`: a required value is null.
- `too_long:<column>`: a string exceeds its maximum length.
- `no_parent:<column>`: a foreign key references a row that does not exist.

Candidates may have a `batch_date`. They are then validated as if each batch were inserted
separately in date order, but in a single pass: a batch sees the existing rows plus those first
accepted in an earlier batch, which is computed as a minimum per key instead of in a loop.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from wardledger.functions.text import normalize_for_comparison, text_length
from wardledger.model import Table, length_limits
from wardledger.operators.constraints import check_unique
from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import except_existing, merge_insert_only
from wardledger.workspace import checkpoint

BATCH_COLUMN = "batch_date"
REASON_COLUMN = "reason"
# The batch that inserted a parent row, or null if the row predates all the candidates.
SINCE_COLUMN = "since"


def batch_columns(df: DataFrame) -> list[str]:
    """Return `[BATCH_COLUMN]` if `df` has that column, or an empty list for a single batch."""
    return [BATCH_COLUMN] if BATCH_COLUMN in df.columns else []


def parent_has_arrived(since_col: str = SINCE_COLUMN) -> Column:
    """Return whether the joined parent row exists as of the child row's batch."""
    return coalesce(col(since_col) <= col(BATCH_COLUMN), lit(True))


def validate_candidates(
    candidates_df: DataFrame,
    table: Table,
    existing_df: DataFrame,
    parents: Mapping[str, DataFrame],
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Return the new candidates with a rejection `reason`, which is null for rows to insert.

    `candidates_df` holds distinct rows of the table's content columns. `parents` maps labels to
    the tables to check foreign keys against, each with its key as the first column; other foreign
    keys are assumed valid. `materialize` persists the rows that are read more than once.
    """
    batch_cols = batch_columns(candidates_df)
    if table.stored_key_wins:
        df = merge_insert_only(candidates_df, existing_df, [table.key])
    else:
        df = except_existing(candidates_df, existing_df, table.content)

    violations: dict[str, Column] = {}
    if not table.assigned_key:
        df = materialize(df)
        duplicate_keys_df = check_unique(df, [table.key, *batch_cols]).drop("rows")
        df, violations = _check_key(df, table, existing_df, duplicate_keys_df)
    violations |= value_rules(table)
    for field in table.foreign_keys:
        if field.refers_to in parents:
            df, is_orphan = _check_parent_exists(
                df, field.name, parents[field.refers_to]
            )
            violations[f"no_parent:{field.name}"] = is_orphan

    if batch_cols and not table.assigned_key:
        return _resolve_key_conflicts(df, table, violations, duplicate_keys_df)
    validated_df = df.select(
        *table.content,
        *batch_cols,
        format_rejection_reasons(violations).alias(REASON_COLUMN),
    )
    return _skip_resent_rows(validated_df, table) if batch_cols else validated_df


def value_rules(table: Table) -> dict[str, Column]:
    """Return the violation condition of each not-null and length constraint, keyed by name."""
    fields = [field for field in table.fields if field.name in table.content]
    null_checks = {f"missing:{f.name}": isnull(f.name) for f in fields if f.required}
    limits = length_limits(fields)
    return null_checks | {
        f"too_long:{name}": text_length(name) > limits[name] for name in limits
    }


def format_rejection_reasons(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated constraints, or null if there are none."""
    reasons = [when(condition, name) for name, condition in violations.items()]
    return nullif(concat_ws(",", *reasons), lit(""))


def _check_key(
    df: DataFrame, table: Table, existing_df: DataFrame, duplicate_keys_df: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag primary key violations. Batched rows get `key_repeated` in `_resolve_key_conflicts`."""
    if not batch_columns(df):
        flagged_keys_df = duplicate_keys_df.withColumn("key_repeated", lit(True))
        df = join_skewed(df, flagged_keys_df, [table.key], "left", folded=True)
    if table.stored_key_wins:
        return df, {"key_repeated": col("key_repeated")}
    existing_keys_df = existing_df.select(table.key, lit(True).alias("key_stored"))
    df = join_skewed(df, existing_keys_df, [table.key], "left", folded=True)
    return df, {name: col(name) for name in ("key_stored", "key_repeated")}


def _check_parent_exists(
    df: DataFrame, column: str, parent_df: DataFrame
) -> tuple[DataFrame, Column]:
    found_col = f"_found_{column}"
    since_col = f"_since_{column}"
    has_batch_dates = BATCH_COLUMN in df.columns and SINCE_COLUMN in parent_df.columns
    keys_df = parent_df.select(
        col(parent_df.columns[0]).alias(column),
        lit(True).alias(found_col),
        *([col(SINCE_COLUMN).alias(since_col)] if has_batch_dates else []),
    )
    is_missing = (
        isnull(found_col) | ~parent_has_arrived(since_col)
        if has_batch_dates
        else isnull(found_col)
    )
    return (
        join_skewed(df, keys_df, [column], "left", folded=True),
        isnotnull(column) & is_missing,
    )


def _skip_resent_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Drop duplicates of rows that were accepted in an earlier batch."""
    # Candidates are distinct within a batch, so a window holds at most one row per batch.
    window = Window.partitionBy(*normalize_for_comparison(validated_df, table.content))
    accepted_batch = F.min(when(isnull(REASON_COLUMN), col(BATCH_COLUMN))).over(window)
    is_resent = coalesce(col(BATCH_COLUMN) > accepted_batch, lit(False))
    return (
        validated_df.withColumn("_resent", is_resent)
        .filter("NOT _resent")
        .drop("_resent")
    )


def _resolve_key_conflicts(
    df: DataFrame,
    table: Table,
    violations: Mapping[str, Column],
    duplicate_keys_df: DataFrame,
) -> DataFrame:
    """Assign rejection reasons, treating a key as existing after the first batch that accepts it.

    Each key's history is aggregated separately, so attaching it to the rows takes a single join.
    """
    version = struct(*normalize_for_comparison(df, table.content))
    other_violations = {
        name: cond for name, cond in violations.items() if name != "key_repeated"
    }
    valid_df = df.filter(isnull(format_rejection_reasons(other_violations)))
    history_df = (
        join_skewed(
            valid_df,
            duplicate_keys_df,
            [table.key, BATCH_COLUMN],
            "left_anti",
            folded=True,
        )
        .select(
            *normalize_for_comparison(df, [table.key]),
            BATCH_COLUMN,
            version.alias("_version"),
        )
        .unionByName(
            duplicate_keys_df.withColumnRenamed(BATCH_COLUMN, "_repeated_in"),
            allowMissingColumns=True,
        )
        .groupBy(table.key)
        .agg(
            F.min(BATCH_COLUMN).alias("_accepted_in"),
            min_by("_version", BATCH_COLUMN).alias("_accepted"),
            collect_list("_repeated_in").alias("_repeated_in"),
        )
    )
    df = join_skewed(df, history_df, [table.key], "left", folded=True)
    df = df.withColumn(
        "key_repeated", array_contains("_repeated_in", col(BATCH_COLUMN))
    )
    key_exists = coalesce(col(BATCH_COLUMN) > col("_accepted_in"), lit(False))
    reason = format_rejection_reasons(violations)
    if table.stored_key_wins:
        df = df.filter(~key_exists)
    else:
        df = df.filter(~key_exists | (version != col("_accepted")))
        reason = when(key_exists, concat_ws(",", lit("key_stored"), reason)).otherwise(
            reason
        )
    return df.select(*table.content, BATCH_COLUMN, reason.alias(REASON_COLUMN))

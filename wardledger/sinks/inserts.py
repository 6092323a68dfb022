"""Validated inserts into a single warehouse table."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull

from wardledger.folders import Scratch
from wardledger.model import Table
from wardledger.operators.admission import (
    BATCH_COLUMN,
    REASON_COLUMN,
    batch_columns,
    validate_candidates,
)
from wardledger.operators.cleaning import fill_defaults
from wardledger.operators.ordered import number_rows, number_rows_by
from wardledger.session import run_concurrently
from wardledger.sinks.parts import AppendTable
from wardledger.sinks.warehouse import Warehouse, record_last_id
from wardledger.workspace import temporary_checkpoints

_log = logging.getLogger(__name__)

# Rejection reason for valid rows that a strict insert quarantined because other rows failed.
HELD_BACK = "held_back"


@dataclass(frozen=True)
class InsertOptions:
    """Options for inserting candidate rows.

    With `strict`, any invalid row causes the whole insert to be rejected. With `repeatable_ids`,
    ids are assigned in order of column values, which costs a sort but makes them deterministic
    regardless of input order or partitioning. `before_publish` is called after a table's rows are
    written but before they become visible; it can abort the load by raising.
    """

    strict: bool = False
    repeatable_ids: bool = False
    before_publish: Callable[[Table], None] | None = None


def insert_candidates(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    load_name: str,
    *,
    parents: Mapping[str, DataFrame] | None = None,
    scope: Column | None = None,
    options: InsertOptions = InsertOptions(),
    explain: Callable[[DataFrame], DataFrame] = lambda rejected_df: rejected_df,
) -> None:
    """Write each candidate not already stored to the table or its quarantine, as part `load_name`.

    See `validate_candidates` for the validation rules and `parents`. `scope` is a filter that must
    retain all stored rows the candidates could conflict with. Assigned ids continue from the stored
    maximum, and later batches get higher ids. `explain` may add a `detail` column to rejected rows.
    """
    spark = warehouse.spark
    batch_cols = batch_columns(candidates)
    target = warehouse.rows(table)
    quarantine = warehouse.quarantine(table)
    stored_df = warehouse.read(table)
    scoped_df = stored_df if scope is None else stored_df.filter(scope)
    with temporary_checkpoints() as checkpoint:
        validated_df = validate_candidates(
            candidates, table, scoped_df, parents or {}, checkpoint
        )
        if table.assigned_key and options.repeatable_ids:
            validated_df = validated_df.orderBy(*batch_cols, *table.content)
        elif table.assigned_key and batch_cols:
            validated_df = validated_df.sortWithinPartitions(*batch_cols)
        validated_df, last_id = run_concurrently(
            spark, lambda: checkpoint(validated_df), lambda: warehouse.last_id(table)
        )

        if (
            options.strict
            and not validated_df.filter(isnotnull(REASON_COLUMN)).isEmpty()
        ):
            _log.warning(
                "Load %s: %s is refused; see its quarantine", load_name, table.label
            )
            validated_df = fill_defaults(validated_df, {REASON_COLUMN: HELD_BACK})
        accepted_draft, rejected_draft = run_concurrently(
            spark,
            lambda: _write_draft(
                target,
                table,
                validated_df.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN),
                last_id,
            ),
            lambda: quarantine.draft(
                explain(validated_df.filter(isnotnull(REASON_COLUMN)))
            ),
        )
    if options.before_publish:
        options.before_publish(table)
    # Publish the table's part last, because it acts as the commit marker for the insert.
    quarantine.publish(rejected_draft, load_name)
    target.publish(accepted_draft, load_name)
    _log.info("Load %s: %s is done", load_name, table.label)


def _write_draft(
    target: AppendTable, table: Table, accepted_df: DataFrame, last_id: int
) -> Scratch:
    """Write a draft sorted by lookup column, so later loads can skip pages outside their key ranges."""
    if not table.assigned_key:
        return target.draft(accepted_df.sortWithinPartitions(table.lookup))
    if batch_columns(accepted_df):
        numbered_df = number_rows_by(accepted_df, table.key, BATCH_COLUMN, last_id + 1)
    else:
        numbered_df = number_rows(accepted_df, table.key, last_id + 1)
    sorted_df = numbered_df.sortWithinPartitions(table.lookup)
    draft, row_count = run_concurrently(
        accepted_df.sparkSession, lambda: target.draft(sorted_df), accepted_df.count
    )
    record_last_id(draft, last_id + row_count)
    return draft

"""Rollback of an incorrectly loaded batch, leaving the warehouse as if it had never been loaded."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from wardledger.hospital import DIAGNOSIS, RECEIPTS, SERVICE_DETAILS, VISITS
from wardledger.model import Table
from wardledger.operators.admission import BATCH_COLUMN
from wardledger.operators.flags import flag_rows
from wardledger.operators.joins import join_skewed
from wardledger.operators.ordered import number_rows
from wardledger.operators.sets import except_existing, values_to_df, union_all
from wardledger.plans.loading.load import (
    LoadOptions,
    matches_single_load,
    load_lines,
    load_tables,
    new_load_name,
)
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.plans.upkeep.reach import SHARED_DIMENSIONS, reached_receipts
from wardledger.plans.upkeep.references import translate_references
from wardledger.session import map_concurrently
from wardledger.sinks.warehouse import (
    Warehouse,
    create_warehouse,
    publish_next_generation,
)
from wardledger.sources.tables import read_lines
from wardledger.workspace import create_scratch_folder, stage, temporary_checkpoints

BY_BATCH_OPTIONS = LoadOptions(by_batch=True)

# Flags stored rows that the rollback may change.
_AFFECTED_COLUMN = "reached"


def roll_back_batch(
    warehouse: Warehouse,
    lines: DataFrame,
    batch: date,
    options: LoadOptions = BY_BATCH_OPTIONS,
    lines_fingerprint: str | None = None,
) -> DataFrame:
    """Publish a new generation equivalent to loading `lines` without `batch`.

    `lines` and `options` must be the full input and the options the warehouse was loaded with.
    The batch may have blocked later rows, and later batches may have resent its rows, so all
    potentially affected rows are recomputed and matched to the stored rows by content. Matched
    rows keep their ids and spelling; unmatched rows get ids above all previously assigned ones.

    A caller that has just loaded these lines can avoid a scan by passing the `lines_fingerprint`
    returned by `load_lines`.

    Returns each table's `rows_before`, `removed`, `added` and `rows_after`. Removed rows are
    saved in the previous generation's `withdrawn_<table>` reports.
    """
    spark = warehouse.spark
    load_name = f"withdrawal-{new_load_name()}"
    id_mappings, reconciled = {}, {}
    parent_labels = {
        field.refers_to for table in warehouse.tables for field in table.foreign_keys
    }

    def record_removed(table: Table) -> DataFrame:
        removed_df = except_existing(affected[table], reconciled[table], table.columns)
        return warehouse.record(f"withdrawn_{table.name}", removed_df, load_name)

    with create_scratch_folder(
        spark, "rebuilt"
    ) as scratch, temporary_checkpoints() as checkpoint:
        rebuilt = create_warehouse(spark, warehouse.tables, scratch.path)
        affected, unaffected = _rebuild_affected_rows(
            warehouse,
            rebuilt,
            lines,
            batch,
            load_name,
            options,
            lines_fingerprint,
            checkpoint,
        )
        for table in warehouse.tables:
            rebuilt_df = translate_references(
                rebuilt.rows(table).read_part(load_name), table, id_mappings
            )
            df = _resolve_row_ids(
                checkpoint(_match_stored_rows(rebuilt_df, affected[table], table)),
                warehouse,
                table,
            )
            reconciled[table] = df.select(*table.columns, BATCH_COLUMN)
            if table.assigned_key and table.label in parent_labels:
                id_mappings[table.label] = checkpoint(
                    df.select("rebuilt_key", table.key)
                )
        removed_dfs = map_concurrently(spark, record_removed, warehouse.tables)
        combined = {
            table: df.unionByName(reconciled[table]) for table, df in unaffected.items()
        }
        after = publish_next_generation(
            warehouse, reconciled | combined, load_name, changed=reconciled
        )
    return _count_changes(warehouse, after, removed_dfs)


def withdraw_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str = "2023-04-01",
) -> DataFrame:
    """Load all batches, roll back the one that arrived on the date `batch`, and count the changes."""
    warehouse = open_warehouse(spark, output)
    lines = read_lines(spark, data_dir)
    lines_fingerprint = load_lines(warehouse, lines, "billing_lines", BY_BATCH_OPTIONS)
    return roll_back_batch(
        warehouse, lines, date.fromisoformat(batch), BY_BATCH_OPTIONS, lines_fingerprint
    )


def _rebuild_affected_rows(
    warehouse: Warehouse,
    rebuilt: Warehouse,
    lines: DataFrame,
    batch: date,
    load_name: str,
    options: LoadOptions,
    lines_fingerprint: str | None,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> tuple[dict[Table, DataFrame], dict[Table, DataFrame]]:
    """Load replacements for the affected rows into `rebuilt`.

    Returns the affected stored rows by table, and the unaffected rows of partially rebuilt tables.

    Unaffected receipts are only known to be correct if a single, non-strict, by-batch load wrote
    them (in strict mode, any row can block all others). Otherwise every row is treated as affected.
    """
    remaining_lines = lines.filter(~col(BATCH_COLUMN).eqNullSafe(batch))
    affected = {table: warehouse.read(table) for table in warehouse.tables}
    unaffected = {}
    allows_partial_rebuild = options.by_batch and not options.strict
    if not (
        allows_partial_rebuild
        and matches_single_load(warehouse, lines, options, lines_fingerprint)
    ):
        load_lines(rebuilt, remaining_lines, load_name, options)
        return affected, unaffected

    def split_affected_rows(
        table: Table, join_key: str, affected_keys: DataFrame
    ) -> None:
        flagged_df = flag_rows(
            warehouse.rows(table).read(), [join_key], {_AFFECTED_COLUMN: affected_keys}
        )
        # Checkpoint the affected rows: they are reused, and finding them takes a full table scan.
        affected[table] = checkpoint(
            flagged_df.filter(_AFFECTED_COLUMN).select(*table.columns)
        )
        unaffected[table] = flagged_df.filter(~col(_AFFECTED_COLUMN)).select(
            *table.columns, BATCH_COLUMN
        )

    load_tables(rebuilt, SHARED_DIMENSIONS, remaining_lines, load_name, options)
    with reached_receipts(warehouse, rebuilt, lines, batch) as receipts:
        affected_lines = flag_rows(
            remaining_lines, ["so_bien_lai"], {_AFFECTED_COLUMN: receipts}
        ).filter(_AFFECTED_COLUMN)
        for table in (RECEIPTS, VISITS, SERVICE_DETAILS):
            split_affected_rows(table, "so_bien_lai", receipts)
    split_affected_rows(DIAGNOSIS, "visit_id", affected[VISITS])
    with stage(affected_lines) as staged_lines:
        load_tables(rebuilt, unaffected.keys(), staged_lines, load_name, options)
    return affected, unaffected


def _match_stored_rows(
    rebuilt_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Left join rebuilt rows to stored rows by content, adding any match as the `stored` struct."""
    stored_df = stored_df.select(*table.content, struct(*table.columns).alias("stored"))
    rebuilt_df = rebuilt_df.withColumn("rebuilt_key", col(table.key))
    return join_skewed(
        rebuilt_df, stored_df, table.content, "left", folded=True, nulls_equal=True
    )


def _resolve_row_ids(
    matched_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Union retained stored rows with new rows, assigning ids to the new rows where needed."""
    retained_df = matched_df.filter("stored IS NOT NULL").select(
        "stored.*", BATCH_COLUMN, "rebuilt_key"
    )
    added_df = matched_df.filter("stored IS NULL").select(
        *table.content, BATCH_COLUMN, "rebuilt_key"
    )
    if table.assigned_key:
        added_df = number_rows(added_df, table.key, warehouse.last_id(table) + 1)
    return added_df.unionByName(retained_df)


def _count_changes(
    before: Warehouse, after: Warehouse, removed_dfs: list[DataFrame]
) -> DataFrame:
    tagged_df = union_all(
        df.select(lit(table.label).alias("table_name"), lit(kind).alias("kind"))
        for table, removed_df in zip(before.tables, removed_dfs)
        for kind, df in [
            ("old", before.read(table)),
            ("gone", removed_df),
            ("new", after.read(table)),
        ]
    )
    table_names_df = values_to_df(
        before.spark, "table_name", [table.label for table in before.tables]
    )
    before_count, removed_count, after_count = (
        count_if(col("kind") == kind) for kind in ("old", "gone", "new")
    )
    return (
        tagged_df.unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            before_count.alias("rows_before"),
            removed_count.alias("removed"),
            (after_count - before_count + removed_count).alias("added"),
            after_count.alias("rows_after"),
        )
    )

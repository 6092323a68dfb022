"""Merging of unvalidated tables from another warehouse, such as a branch's, into this one."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, nvl, struct, when

from wardledger.functions.text import normalize_for_comparison
from wardledger.hospital import TABLES
from wardledger.model import Table
from wardledger.operators.admission import REASON_COLUMN, format_rejection_reasons
from wardledger.operators.constraints import check_unique
from wardledger.operators.joins import join_skewed
from wardledger.operators.profiling import fingerprint
from wardledger.operators.sets import deduplicate_entities, union_all
from wardledger.plans.loading.load import new_load_name
from wardledger.plans.loading.provisioning import create_writable_copy
from wardledger.plans.upkeep.references import translate_references
from wardledger.sinks.inserts import insert_candidates
from wardledger.sinks.parts import PART_COLUMN
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import read_table
from wardledger.workspace import temporary_checkpoints


def merge_tables(
    warehouse: Warehouse, incoming: Mapping[Table, DataFrame], load_name: str
) -> DataFrame:
    """Insert new, valid rows from the `incoming` tables, parents first, remapping their ids.

    A row is rejected if its key is null or shared with a different row, or if it references a
    missing or rejected staff member or visit. The rest go through standard load validation.
    Rejected rows are saved unmodified, with a reason, in the `rejected_<table>` reports.

    Returns the `merged_ids` report: each key's `outcome`, and its `stored_id` if it was skipped or
    its `new_id` if it was inserted. To resume an interrupted merge, rerun with the same `load_name`.
    """
    id_mappings, reports = {}, []
    with temporary_checkpoints() as checkpoint:
        for table in warehouse.tables:
            warehouse.claim(load_name, table.label, fingerprint(incoming[table]))
            df = _validate_incoming_rows(
                checkpoint(deduplicate_entities(incoming[table], table.columns)),
                table,
                id_mappings,
            )
            df = _merge_rows(warehouse, table, checkpoint(df), load_name, checkpoint)
            rejected_df = df.filter("outcome = 'rejected'").select(
                "as_it_came.*", REASON_COLUMN
            )
            warehouse.record(f"rejected_{table.name}", rejected_df, load_name)
            if table.assigned_key:
                id_mapping = df.selectExpr(table.key, "nvl(stored_id, new_id) AS id")
                id_mappings[table.label] = id_mapping.dropna()
            (key,) = normalize_for_comparison(df, [table.key])
            outcomes = df.filter(isnotnull(table.key)).select(
                lit(table.label).alias("table_name"),
                key.cast("string").alias("key_value"),
                "outcome",
                "stored_id",
                "new_id",
            )
            reports.append(outcomes)
        return warehouse.record("merged_ids", union_all(reports).distinct(), load_name)


def merge_warehouses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a branch's `imported_*` tables into a copy of the stored tables; return the key mapping."""
    imported_tables = [
        replace(table, name=table.name.replace("stored", "imported"))
        for table in TABLES
    ]
    incoming = {
        table: read_table(spark, data_dir, source)
        for table, source in zip(TABLES, imported_tables)
    }
    return merge_tables(
        create_writable_copy(spark, data_dir, output), incoming, new_load_name()
    )


def _validate_incoming_rows(
    df: DataFrame, table: Table, id_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap foreign keys in deduplicated rows and add a `reason` for primary or foreign key violations."""
    duplicate_keys = check_unique(df, [table.key]).select(
        table.key, lit(True).alias("disputed")
    )
    df = df.withColumn("as_it_came", struct(*table.columns))
    df = join_skewed(df, duplicate_keys, [table.key], "left", folded=True)
    violations = {
        f"missing:{table.key}": isnull(table.key),
        "key_repeated": col("disputed"),
    }
    for column in (field.name for field in table.foreign_keys):
        violations[f"no_parent:{column}"] = isnull(column) & isnotnull(
            f"as_it_came.{column}"
        )
    return translate_references(df, table, id_mappings).withColumn(
        REASON_COLUMN, format_rejection_reasons(violations)
    )


def _merge_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_name: str,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Insert the rows that passed key validation, then look up each row's outcome in the table."""
    if not warehouse.rows(table).has(load_name):
        candidates = deduplicate_entities(
            df.filter(isnull(REASON_COLUMN)), table.content
        )
        parents = {
            t.label: warehouse.read(t) for t in warehouse.tables if not t.assigned_key
        }
        insert_candidates(warehouse, table, candidates, load_name, parents=parents)

    target_df = warehouse.rows(table).read()
    is_new = col(PART_COLUMN) == load_name
    join_keys = [table.key] if table.stored_key_wins else table.content
    surrogate_key = col(table.key) if table.assigned_key else lit(None).cast("bigint")
    matches = target_df.groupBy(*normalize_for_comparison(target_df, join_keys)).agg(
        when(F.max(is_new), "inserted").otherwise("skipped").alias("outcome"),
        F.min(when(~is_new, surrogate_key)).alias("stored_id"),
        F.min(when(is_new, surrogate_key)).alias("new_id"),
    )
    # Join on a null reason so that only rows that passed key validation can match.
    matches = matches.withColumn(REASON_COLUMN, lit(None).cast("string"))
    df = join_skewed(
        df, matches, [*join_keys, REASON_COLUMN], "left", folded=True, nulls_equal=True
    )
    quarantined_df = warehouse.quarantine(table).read_part(load_name)
    quarantined_df = quarantined_df.select(
        *table.content, col(REASON_COLUMN).alias("refusal")
    )
    df = join_skewed(
        df, quarantined_df, table.content, "left", folded=True, nulls_equal=True
    )
    return checkpoint(
        df.fillna({"outcome": "rejected"}).withColumn(
            REASON_COLUMN, nvl(REASON_COLUMN, "refusal")
        )
    )

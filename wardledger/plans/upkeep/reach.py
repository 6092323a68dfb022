"""Impact analysis to find the receipts affected by a batch.

A receipt's row, visits, diagnoses and charges depend on its own billing lines, and on whether the
staff, services and patients they reference were stored when each line arrived.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from wardledger.functions.text import normalize_for_comparison
from wardledger.hospital import PATIENTS, SERVICES, STAFF_ROLES, STAFFS
from wardledger.model import Table
from wardledger.operators.admission import BATCH_COLUMN, parent_has_arrived
from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import union_all
from wardledger.sinks.warehouse import Warehouse
from wardledger.workspace import stage

# Dimension tables shared across receipts, mapped to the billing line fields that reference them.
SHARED_DIMENSIONS = {STAFFS: STAFF_ROLES, SERVICES: ["ma_dv"], PATIENTS: ["ma_bn"]}


@contextmanager
def reached_receipts(
    before: Warehouse, after: Warehouse, lines: DataFrame, batch: date
) -> Iterator[DataFrame]:
    """Yield the receipt numbers whose rows may change if `batch` is removed.

    `before` holds the `SHARED_DIMENSIONS` tables loaded from all `lines`, and `after` holds them
    loaded without the batch. The result is only valid inside the `with` block.
    """
    flagged_lines = lines.withColumn("reached", col(BATCH_COLUMN).eqNullSafe(batch))
    with ExitStack() as stack:
        # Text keys share one join. Patients may be too large to broadcast, so they are joined last,
        # when the lines no longer carry any text columns.
        for tables in ([STAFFS, SERVICES], [PATIENTS]):
            changed_keys = union_all(
                _find_changed_keys(before, after, table).withColumn(
                    "table_no", lit(table_no)
                )
                for table_no, table in enumerate(tables)
            )
            flagged_lines = _flag_affected_lines(
                flagged_lines, tables, stack.enter_context(stage(changed_keys))
            )
        # Deduplicate after staging so that no task holds aggregation state as well as both lookups.
        receipt_numbers = stack.enter_context(
            stage(flagged_lines.filter("reached").select("so_bien_lai"))
        )
        yield stack.enter_context(stage(receipt_numbers.distinct()))


def _flag_affected_lines(
    lines: DataFrame, tables: Sequence[Table], changed_keys: DataFrame
) -> DataFrame:
    """Also set `reached` on lines referencing a key that only one warehouse had when they arrived.

    Every line is retained, and is duplicated for each field after the first that references such
    a key.
    """
    fields = [
        (table_no, field)
        for table_no, table in enumerate(tables)
        for field in SHARED_DIMENSIONS[table]
    ]
    stack_args = ", ".join(
        f"{position}, {table_no}, {field}"
        for position, (table_no, field) in enumerate(fields)
    )
    unpivoted_df = lines.selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (place, table_no, key)"
    )
    is_affected = (col("had") & parent_has_arrived("had_since")) != (
        col("has") & parent_has_arrived("has_since")
    )
    return (
        join_skewed(
            unpivoted_df, changed_keys, ["table_no", "key"], "left", folded=True
        )
        .filter((col("place") == 0) | is_affected)
        .withColumn("reached", col("reached") | is_affected)
        .select(*lines.columns)
    )


def _find_changed_keys(before: Warehouse, after: Warehouse, table: Table) -> DataFrame:
    """Return keys that exist in only one warehouse, or whose first batch differs between the two."""
    key = col(table.content[0]).alias("key")
    is_before = col("old")
    combined_df = union_all(
        warehouse.rows(table)
        .read()
        .select(key, BATCH_COLUMN, lit(warehouse is before).alias("old"))
        for warehouse in (before, after)
    )
    return (
        combined_df.groupBy(*normalize_for_comparison(combined_df, ["key"]))
        .agg(
            bool_or(is_before).alias("had"),
            bool_or(~is_before).alias("has"),
            F.min(when(is_before, col(BATCH_COLUMN))).alias("had_since"),
            F.min(when(~is_before, col(BATCH_COLUMN))).alias("has_since"),
        )
        .filter("had != has OR had_since IS DISTINCT FROM has_since")
    )

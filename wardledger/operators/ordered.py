"""Row numbers and running values without sorting a whole table or a whole group in one task.

Rows are range-partitioned into blocks. Each block is processed independently, and state from the
preceding blocks comes from a summary with one row per block. The blocks are checkpointed because
their boundaries are sampled and would change on recomputation.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from wardledger.operators.joins import join_skewed
from wardledger.workspace import checkpoint

_BLOCK = "_block"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def assign_surrogate_keys(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Assign consecutive ids from `start`, ordered by `order_by`.

    The ids are deterministic if `order_by` uniquely identifies each row.
    """
    blocks = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_rows(checkpoint(blocks), id_column, start)


def number_rows(df: DataFrame, id_column: str, start: int = 1) -> DataFrame:
    """Number the rows from `start` in their physical order, without a shuffle.

    `df` is read twice, so its partitioning and row order must be stable: pass a checkpointed
    DataFrame, optionally filtered.
    """
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    ordered_sizes = [
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    ]
    first_ids = json.dumps(list(accumulate(ordered_sizes, initial=start)))
    first_id = get(from_json(lit(first_ids), "array<bigint>"), spark_partition_id())
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.select((first_id + position).alias(id_column), "*")


def number_rows_by(
    df: DataFrame, id_column: str, group_column: str, start: int = 1
) -> DataFrame:
    """Like `number_rows`, but number the rows in ascending order of `group_column` first.

    `group_column` must have low cardinality, and each partition of `df` must be sorted by it.
    """
    # Each partition's offsets are keyed by the group as a string, with an empty string for null.
    group_key = concat_ws("", group_column)
    group_counts = (
        df.groupBy(
            isnotnull(group_column), group_column, spark_partition_id(), group_key
        )
        .count()
        .collect()
    )
    offsets = [{} for _ in range(max((row[2] for row in group_counts), default=0) + 1)]
    rows_numbered = [0] * len(offsets)
    for _, _, partition, key, row_count in sorted(group_counts):
        offsets[partition][key] = start - rows_numbered[partition]
        start += row_count
        rows_numbered[partition] += row_count
    offset_lookup = from_json(lit(json.dumps(offsets)), "array<map<string, bigint>>")
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.select(
        (get(offset_lookup, spark_partition_id())[group_key] + position).alias(
            id_column
        ),
        "*",
    )


def add_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running values within each group of `keys`, supporting arbitrarily large groups.

    `totals` and `previous` map output columns to source columns. `totals` adds the cumulative sum
    through the current row; `previous` adds the last non-null value before the current row.
    """
    totals, previous = totals or {}, previous or {}
    order = [desc(name) if descending else asc(name) for name in order_by]
    blocks = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(_BLOCK, spark_partition_id())
    )
    carryover = _compute_block_carryover(
        blocks, keys, order_by, totals, previous, descending
    )

    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(*order)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # Safe to broadcast: at most one carryover row per shuffle partition, regardless of data size.
    joined = join_skewed(
        blocks, broadcast(carryover), [_BLOCK, *keys], "left", nulls_equal=True
    )
    return joined.select(
        *df.columns,
        *[
            (
                zeroifnull(F.sum(source).over(cumulative_window)) + zeroifnull(name)
            ).alias(name)
            for name, source in totals.items()
        ],
        *[
            coalesce(last(source, ignorenulls=True).over(preceding_window), name).alias(
                name
            )
            for name, source in previous.items()
        ],
    )


def _compute_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
    descending: bool,
) -> DataFrame:
    """Compute each block's initial running values for the group continued from an earlier block."""
    last_by = min_by if descending else max_by
    block_summaries = blocks.groupBy(_BLOCK, *keys).agg(
        *[F.sum(source).alias(name) for name, source in totals.items()],
        *[
            last_by(source, when(col(source).isNotNull(), struct(*order_by))).alias(
                name
            )
            for name, source in previous.items()
        ],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_summaries.select(
        _BLOCK,
        *keys,
        count("*").over(preceding_window).alias("_earlier_blocks"),
        *[F.sum(name).over(preceding_window).alias(name) for name in totals],
        *[
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ],
    ).filter("_earlier_blocks > 0")

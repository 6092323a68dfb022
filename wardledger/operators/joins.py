"""Skew-tolerant equi-joins with optional text normalization of the join keys.

No broadcast hints are used: Spark broadcasts a side that is below the session's size threshold, and
otherwise splits skewed partitions across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log2,
    percentile_approx,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from wardledger.functions.text import normalize_text_sql, text_columns
from wardledger.operators.cleaning import filter_not_null, project_rename
from wardledger.session import FORCE_SKEW_SPLIT

# Target rows per salt bucket in a many-to-many join; roughly caps each shuffled row's fan-out.
ROWS_PER_TILE = 200
# Maximum number of ranges used to cover a batch's values.
MAX_SPANS = 8


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join with `df` so neither side is broadcast, whatever its estimated size.

    Spark's size estimates ignore the rows that an `explode` adds, even after a checkpoint.
    """
    return df.hint("merge")


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    folded: bool = False,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join `left`, which may be heavily skewed on the join keys, to `right`.

    The result has the columns of `left`, then the non-key columns of `right`. `how` must be a join
    type whose left side Spark can split: inner, left, left_semi or left_anti.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. A side that was just grouped by the keys needs no shuffle, which would prevent the
    split, so its keys are wrapped in `greatest(key, key)` to hide the partitioning without changing
    the values. A downstream operator that relies on the join's partitioning also prevents the
    split, so the keys of `left` are wrapped too, unless the session forces skew splits.
    """
    force_skew_split = left.sparkSession.conf.get(FORCE_SKEW_SPLIT) == "true"
    columns_to_normalize = text_columns(left) if folded else []

    def build_key_expr(name: str, hide_partitioning: bool) -> str:
        expr = f"greatest(`{name}`, `{name}`)" if hide_partitioning else f"`{name}`"
        return normalize_text_sql(expr) if name in columns_to_normalize else expr

    right_keys = [
        build_key_expr(name, hide_partitioning=True) + f" AS `_key_{name}`"
        for name in on
    ]
    right = right.selectExpr(
        *right_keys, *[f"`{name}`" for name in right.columns if name not in on]
    )
    equality_op = "<=>" if nulls_equal else "="
    condition = " AND ".join(
        build_key_expr(name, not force_skew_split) + f" {equality_op} `_key_{name}`"
        for name in on
    )
    return left.join(right, F.expr(condition), how).drop(
        *[f"_key_{name}" for name in on]
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Spark sizes tasks by their input, so a single task would produce a key's entire cross product.
    Instead, hot keys in `right` are salted and the matching rows of `left` are replicated for every
    salt value. This keeps each task's output proportional to its input.
    """
    hot_keys = (
        right.groupBy(*on)
        .agg(ceil(count("*") / ROWS_PER_TILE).alias("_tiles"))
        .filter("_tiles > 1")
    )
    if hot_keys.isEmpty():
        return join_skewed(left, right, on)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_skewed(df, hot_keys, on, "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )

    num_salts = coalesce("_tiles", lit(1))
    replicated_left = add_salt(left, explode(sequence(lit(0), num_salts - 1)))
    salted_right = add_salt(right, pmod(xxhash64(*right.columns), num_salts))
    return join_skewed(
        replicated_left, prevent_broadcast(salted_right), [*on, "_tile"]
    ).drop("_tile")


def _lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: tuple[str, str],
    id_column: str,
    alias: str,
    how: str,
) -> DataFrame:
    column, name_column = on
    ids = project_rename(dimension, {name_column: column, id_column: alias})
    return join_skewed(df, ids, [column], how, folded=True)


def lookup_required(
    df: DataFrame, dimension: DataFrame, on: tuple[str, str], id_column: str, alias: str
) -> DataFrame:
    """Add the dimension's id as `alias`, dropping unmatched rows.

    `on` pairs the join column of `df` with the dimension's name column.
    """
    return _lookup(df, dimension, on, id_column, alias, "inner")


def lookup_optional(
    df: DataFrame, dimension: DataFrame, on: tuple[str, str], id_column: str, alias: str
) -> DataFrame:
    """Like `lookup_required`, but keep unmatched rows with a null id."""
    return _lookup(df, dimension, on, id_column, alias, "left")


def lookup_roles(
    df: DataFrame,
    dimension: DataFrame,
    roles: Mapping[str, bool],
    name_column: str,
    id_column: str,
) -> DataFrame:
    """Replace each role column with `<role>_id`. `roles` maps a role to whether it is required."""
    for role, required in roles.items():
        lookup = lookup_required if required else lookup_optional
        df = lookup(df, dimension, (role, name_column), id_column, f"{role}_id")
    return df.drop(*roles)


def attach_parent_key(
    df: DataFrame, parent: DataFrame, keys: Sequence[str], *parent_columns: str
) -> DataFrame:
    """Add the parent's id by joining on `keys`, producing one row per matching parent."""
    return join_many_to_many(df, parent.select(*keys, *parent_columns), keys)


def scope_to_batch(
    child: DataFrame,
    parent: DataFrame,
    batch: DataFrame,
    id_column: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return the `child` rows whose parent matches `batch` on `keys`, without duplicating them."""
    batch_keys = filter_not_null(batch, keys).select(*keys).distinct()
    matched_parent_ids = join_skewed(parent, batch_keys, keys, "left_semi").select(
        id_column
    )
    return join_skewed(child, matched_parent_ids, [id_column], "left_semi")


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a range predicate that tightly covers all values of an integer `column` in `batch`.

    Receipt numbers and assigned ids increase over time, so on a stored table Parquet predicate
    pushdown can skip historical data that the batch cannot match, before any join.
    """
    return overlaps_spans(compute_value_spans(batch, column), column, column)


def overlaps_spans(
    spans: Sequence[tuple[int, int]], start_column: str, end_column: str
) -> Column:
    """Check whether the inclusive range from `start_column` to `end_column` overlaps any span."""
    conditions = [
        (col(end_column) >= low) & (col(start_column) <= high) for low, high in spans
    ]
    return reduce(or_, conditions, lit(False))


def compute_value_spans(batch: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to `MAX_SPANS` ranges covering an integer `column`, split at its largest gaps.

    This gives an outlier its own range instead of stretching one range across the entire history.
    """
    values = batch.select(col(column).alias("value")).dropna()
    median = values.agg(percentile_approx("value", 0.5, 100)).first()[0] or 0
    # Bins are log-scaled around the median, so about 2,000 cover all 64-bit integers.
    distance = col("value").cast("double") - median
    bin_index = F.round(16 * signum(distance) * log2(1 + F.abs(distance)))
    bins = [
        row[1:]
        for row in values.groupBy(bin_index)
        .agg(F.min("value"), F.max("value"))
        .collect()
    ]
    bins.sort()
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_SPANS - 1], len(bins)})
    return [(bins[start][0], bins[end - 1][1]) for start, end in pairwise(boundaries)]

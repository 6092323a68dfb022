"""Infer a normalized schema from a denormalized table.

Spark measures functional dependencies and value overlap for every pair of columns. The
decomposition is then chosen from those statistics, whose size depends only on the number of
column pairs and not on the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    isnotnull,
    size,
    substring,
    when,
    xxhash64,
)

from wardledger.functions.amounts import total, total_if
from wardledger.functions.text import normalize_for_comparison, text_columns
from wardledger.session import run_concurrently
from wardledger.workspace import stage

# A table is split off only if it has at most this fraction of its source table's rows.
LARGEST_SPLIT = 0.5
# A functional dependency needs at least this many repeated key values that could have violated it.
MIN_EVIDENCE = 3

_LANES_PER_WORD = 4
_LANE_BITS = 16
_LANE_MASK = 2**_LANE_BITS - 1


@dataclass(frozen=True)
class KeyEvidence:
    """Statistics for evaluating a column as a candidate key.

    `values` is its distinct count, `rows` its non-null count and `width` its mean character length.
    `agreement` maps each other column to the fraction of repeated key values whose rows agree on
    it. `found_in` maps other string columns to the fraction of key values that also occur in them.
    """

    values: int
    rows: int
    width: float
    agreement: dict[str, float]
    found_in: dict[str, float]


class ColumnPlacement(NamedTuple):
    """A column of a proposed table."""

    table_name: str
    column_name: str
    role: str
    refers_to: str | None
    agreement: float | None
    table_rows: int


def collect_key_evidence(df: DataFrame) -> tuple[int, dict[str, KeyEvidence]]:
    """Return the distinct row count and the key statistics of each non-double column.

    Duplicate rows count once, since they trivially satisfy every dependency. Nulls count as neither
    matches nor mismatches. Values are normalized and compared by hash, so ratios are approximate.
    """
    hashes = [
        when(isnotnull(name), xxhash64(value)).alias(name)
        for name, value in zip(df.columns, normalize_for_comparison(df, df.columns))
    ]
    keys = [name for name, data_type in df.dtypes if data_type != "double"]
    with stage(df.select(*hashes)) as hashed_df:
        avg_lengths, (row_count, *non_null_counts), agreements, overlaps = (
            run_concurrently(
                df.sparkSession,
                df.selectExpr(
                    *[f"avg(length(`{key}`)) AS `{key}`" for key in keys]
                ).first,
                _count_distinct_rows(hashed_df, keys).first,
                _measure_agreement(hashed_df, keys).collect,
                _count_shared_values(hashed_df, text_columns(df)).collect,
            )
        )
    return row_count, {
        key: KeyEvidence(
            cardinality,
            non_null_counts[keys.index(key)],
            avg_lengths[key],
            {
                name: ratio
                for name, ratio in zip(df.columns, ratios)
                if ratio and name != key
            },
            {
                other: overlap / cardinality
                for column, other, overlap in overlaps
                if column == key
            },
        )
        for key, cardinality, *ratios in agreements
    }


def _row_hash(columns: list[str], seed: int = 0) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return f"xxhash64({seed}, {hash_args})"


def _count_distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count distinct rows by 128-bit hash, both in total and where each key is non-null."""
    null_flags = ", ".join(f"if(isnull(`{key}`), '-', 'x')" for key in keys)
    not_null_checks = [
        substring("_filled", index + 1, 1) == "x" for index in range(len(keys))
    ]
    hashes = [f"{_row_hash(df.columns, seed)} AS _hash{seed}" for seed in range(2)]
    return (
        df.selectExpr(*hashes, f"concat({null_flags}) AS _filled")
        .distinct()
        .groupBy("_filled")
        .count()
        .agg(
            total("count"),
            *[total_if(has_key, F.col("count")) for has_key in not_null_checks],
        )
    )


def _unpivot_expr(columns: list[str]) -> str:
    structs = [f"struct('{name}' AS _column, `{name}` AS _value)" for name in columns]
    return f"inline(array({', '.join(structs)})::array<struct<_column: string, _value: bigint>>)"


def _measure_agreement(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each key's distinct count and its agreement ratio for every column.

    Rows agree on a column when the bitwise AND and OR of their hashes are equal. Packing four
    columns per word, 16 bits each, cuts the shuffle to a quarter. Nulls are encoded as all ones for
    AND and all zeros for OR, so they affect neither. Duplicate rows have no effect either and are
    kept: shuffling to deduplicate would scatter the adjacent rows that are aggregated map-side.
    """
    lanes = {
        name: divmod(index, _LANES_PER_WORD) for index, name in enumerate(df.columns)
    }
    packed_words = {
        (operation, word_idx): " | ".join(
            f"shiftleft(coalesce(`{name}` & {_LANE_MASK}, {identity}), {lane * _LANE_BITS})"
            for name, (word, lane) in lanes.items()
            if word == word_idx
        )
        for operation, identity in (("and", _LANE_MASK), ("or", 0))
        for word_idx, _ in lanes.values()
    }

    def build_agreement_expr(word: int, lane: int) -> str:
        and_bits, or_bits = (
            f"(shiftright(_{operation}{word}, {lane * _LANE_BITS}) & {_LANE_MASK})"
            for operation in ("and", "or")
        )
        tested, passed = (
            f"count_if(_repeats AND {and_bits} {op} {or_bits})" for op in ("<=", "=")
        )
        return f"if({tested} >= {MIN_EVIDENCE}, {passed} / {tested}, NULL)"

    return (
        df.selectExpr(
            "*", *[f"{expr} AS _{op}{n}" for (op, n), expr in packed_words.items()]
        )
        .withColumn("_row", F.expr(_row_hash(df.columns)))
        .selectExpr("*", _unpivot_expr(keys))
        .filter("_value IS NOT NULL")
        .groupBy("_column", "_value")
        .agg(
            (F.min("_row") != F.max("_row")).alias("_repeats"),
            *[F.expr(f"bit_{op}(_{op}{n}) AS _{op}{n}") for op, n in packed_words],
        )
        .groupBy("_column")
        .agg(
            count("*"),
            *[F.expr(build_agreement_expr(*lane)) for lane in lanes.values()],
        )
    )


def _count_shared_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count the distinct values that each pair of columns has in common."""
    shared_values_df = (
        df.selectExpr(_unpivot_expr(columns))
        .filter("_value IS NOT NULL")
        .distinct()
        .groupBy("_value")
        .agg(collect_list("_column").alias("columns"))
        .filter(size("columns") > 1)
    )
    return (
        shared_values_df.select(explode("columns").alias("column"), "columns")
        .select("column", explode("columns").alias("other"))
        .filter("column != other")
        .groupBy("column", "other")
        .count()
    )


def split_table(
    name: str,
    columns: list[str],
    total_rows: int,
    stats: dict[str, KeyEvidence],
    threshold: float,
) -> list[ColumnPlacement]:
    """Decompose a table until no non-unique column functionally determines another.

    As in Boyce-Codd normal form decomposition, the column with the most dependents becomes the key
    of a new table that holds them, and remains in the source table as a foreign key. Ties, such as
    between a code and its name, go to the column with shorter values. A column is also a foreign
    key if its values are contained in a table's key. `threshold` is the minimum ratio for both
    dependency and containment.
    """

    def find_dependents(key: str, attributes: list[str], row_count: int) -> list[str]:
        # Adjust for nulls: a sparse column can have low cardinality without any duplicates.
        if (
            key not in stats
            or stats[key].values / stats[key].rows * total_rows
            > LARGEST_SPLIT * row_count
        ):
            return []
        return [
            other
            for other in attributes
            if stats[key].agreement.get(other, 0) >= threshold
        ]

    def decompose(
        key: str | None, remaining: list[str]
    ) -> Iterator[tuple[str | None, list[str]]]:
        row_count = stats[key].values if key else total_rows
        while dependents := {
            c: deps
            for c in remaining
            if (deps := find_dependents(c, remaining, row_count))
        }:
            best_key = max(
                dependents, key=lambda col: (len(dependents[col]), -stats[col].width)
            )
            yield from decompose(best_key, dependents[best_key])
            remaining = [
                column for column in remaining if column not in dependents[best_key]
            ]
        yield key, remaining

    attributes_by_key = dict(decompose(None, columns))
    table_names = {key: f"by_{key}" if key else name for key in attributes_by_key}

    def find_parent_table(column: str) -> str | None:
        ratios = stats[column].found_in if column in stats else {}
        candidate_keys = [
            column,
            *sorted(other for other in ratios if ratios[other] >= threshold),
        ]
        return next(
            (table_names[col] for col in candidate_keys if col in table_names), None
        )

    placements = []
    for key, attributes in attributes_by_key.items():
        row_count, ratios = (
            (stats[key].values, stats[key].agreement) if key else (total_rows, {})
        )
        if key:
            placements.append(
                ColumnPlacement(table_names[key], key, "key", None, None, row_count)
            )
        for column in attributes:
            role = "reference" if find_parent_table(column) else "attribute"
            placements.append(
                ColumnPlacement(
                    table_names[key],
                    column,
                    role,
                    find_parent_table(column),
                    ratios.get(column),
                    row_count,
                )
            )
    return placements

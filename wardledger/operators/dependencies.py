"""Functional dependency profiling and candidate key discovery."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, get, lit

from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_for_comparison
from wardledger.operators.sets import values_to_df

# Pickle this module by value, since the package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ColumnSet = frozenset[str]

# Bytes of input that a task buffers before counting value pairs.
COUNT_BUFFER_BYTES = 64 << 20
# Target number of rows in each of a determinant's hash buckets.
ROWS_PER_BUCKET = 500_000
# A key is hot if it exceeds both this share of the rows and this row count.
HOT_KEY_MIN_SHARE = 1 / 5000
HOT_KEY_MIN_ROWS = 100

# Number of pair counts equivalent to one full row when sizing buckets.
_PAIRS_PER_ROW = 4
# Sentinel determinant for pair buckets, which hold the hot keys of all determinants.
_ANY = -1
_LOW_BITS_MASK = 2**32 - 1


class _BucketLayout(NamedTuple):
    """The hot (determinant, key) pairs in `common`, and the bucket counts for rows and pairs."""

    common: list[tuple[int, str]]
    row_buckets: dict[int, int]
    pair_buckets: int


def measure_dependencies(
    df: DataFrame, determinants: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Compute exact functional dependency metrics from each determinant to every other column.

    Rows with a null determinant are ignored; a null dependent counts as a value. `key_values` is
    the number of distinct determinant values, `violating_keys` the number with multiple dependent
    values, and `rows_to_change` the minimum number of rows to change for the dependency to hold.

    Rows with rare keys are shuffled once, in compressed blocks, and all their dependents are
    evaluated together. The few hot keys are pre-aggregated by value in each task, and the partial
    counts are bucketed by dependent value, which spreads a hot key across the buckets.
    """
    columns = df.columns
    normalized_df = df.select(*normalize_for_comparison(df, columns)).select(
        *[col(c).cast("string") for c in columns]
    )
    determinant_indices = [columns.index(name) for name in determinants]
    layout = _plan_buckets(normalized_df, determinant_indices, rows_per_bucket)
    bucket_stats = _aggregate_buckets(
        _partition_into_buckets(normalized_df, layout), layout, rows_per_bucket
    )
    # A hot key has partial results in many buckets; a determinant's rare keys share the null key.
    violating_rows = F.sum("rows") - coalesce(F.max("most_agreeing"), F.sum("agreeing"))
    key_stats = bucket_stats.groupBy("determinant", "dependent", "key").agg(
        coalesce(F.sum("keys"), lit(1)).alias("keys"),
        coalesce(F.sum("violating"), (violating_rows > 0).cast("bigint")).alias(
            "violating"
        ),
        violating_rows.alias("strays"),
    )
    dependents = values_to_df(df.sparkSession, "dependent", range(len(columns)))
    all_pairs = dependents.withColumn("determinant", explode(lit(determinant_indices)))
    column_names = lit(columns)
    return (
        key_stats.unionByName(all_pairs, allowMissingColumns=True)
        .where("determinant != dependent")
        .groupBy("determinant", "dependent")
        .agg(
            total("keys").alias("key_values"),
            total("violating").alias("violating_keys"),
            total("strays").alias("rows_to_change"),
        )
        .withColumns(
            {
                side: get(column_names, col(side))
                for side in ("determinant", "dependent")
            }
        )
        .withColumn("holds", col("violating_keys") == 0)
    )


def _plan_buckets(
    df: DataFrame, determinants: Sequence[int], rows_per_bucket: int
) -> _BucketLayout:
    """Find the hot keys and compute the bucket counts.

    Each determinant has fewer than 1 / `HOT_KEY_MIN_SHARE` hot keys.
    """
    names = [df.columns[index] for index in determinants]
    total_rows, *non_null_counts = df.agg(F.count("*"), *map(F.count, names)).first()
    rare_row_counts = dict(zip(determinants, non_null_counts))
    map_args = [
        arg for index in rare_row_counts for arg in (lit(index), df.columns[index])
    ]
    hot_keys = (
        df.select(explode(create_map(*map_args)).alias("determinant", "key"))
        .dropna()
        .groupBy("determinant", "key")
        .count()
        .where(col("count") > max(total_rows * HOT_KEY_MIN_SHARE, HOT_KEY_MIN_ROWS))
        .collect()
    )
    hot_keys.sort(key=lambda row: -row["count"])
    for determinant, _, row_count in hot_keys:
        rare_row_counts[determinant] -= row_count
    return _BucketLayout(
        [(determinant, key) for determinant, key, _ in hot_keys],
        {
            determinant: row_count // rows_per_bucket + 1
            for determinant, row_count in rare_row_counts.items()
        },
        sum(row["count"] for row in hot_keys) // (rows_per_bucket * _PAIRS_PER_ROW) + 1,
    )


def _partition_into_buckets(df: DataFrame, layout: _BucketLayout) -> DataFrame:
    """Serialize rare-key rows and hot-key pair counts into blocks, partitioned by bucket.

    `bucket` is derived from the hash of the values in `column`: the determinant for rows, and the
    dependent for pairs. Each output partition holds a few complete buckets.
    """

    def build_blocks(
        batches: list[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, bytes]]:
        columns = [
            _get_codes_and_values(column)
            for column in pa.Table.from_batches(batches).columns
        ]
        hot_key_matches = []
        for determinant, num_buckets in layout.row_buckets.items():
            codes, keys = columns[determinant]
            hot_keys = [
                key if index == determinant else None for index, key in layout.common
            ]
            hot_key_lookup = pc.index_in(
                keys, pa.array(hot_keys, keys.type), skip_nulls=True
            )
            hot_key_ids = hot_key_lookup.fill_null(-1).to_numpy()[codes]
            hot_key_matches.append((hot_key_ids >= 0, hot_key_ids[hot_key_ids >= 0]))
            rare_rows = np.flatnonzero((hot_key_ids < 0) & (codes < len(keys) - 1))
            rare_rows = rare_rows[np.argsort(codes[rare_rows], kind="stable")]
            for bucket, positions in _group_by_bucket(
                keys, codes[rare_rows], num_buckets
            ):
                rows = rare_rows[positions]
                block = [values.take(indices[rows]) for indices, values in columns]
                yield determinant, determinant, bucket, _pack(block)
        for dependent, (codes, values) in enumerate(columns):
            packed_pairs = np.concatenate(
                [
                    _pack_code_pairs(codes[mask], key_ids)
                    for mask, key_ids in hot_key_matches
                ]
            )
            pairs, counts = np.unique(packed_pairs, return_counts=True)
            for bucket, positions in _group_by_bucket(
                values, pairs >> 32, layout.pair_buckets
            ):
                block = [
                    values.take(pairs[positions] >> 32),
                    pairs[positions] & _LOW_BITS_MASK,
                    counts[positions],
                ]
                yield _ANY, dependent, bucket, _pack(block)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = ["determinant", "column", "bucket", "block"]
        for buffered in _buffer_batches(batches):
            for block in build_blocks(buffered):
                yield pa.record_batch([[field] for field in block], names=names)

    num_partitions = sum(layout.row_buckets.values()) + layout.pair_buckets
    return df.mapInArrow(
        serialize_partition,
        "determinant bigint, column bigint, bucket bigint, block binary",
    ).repartition(num_partitions, "determinant", "column", "bucket")


def _aggregate_buckets(
    blocks: DataFrame, layout: _BucketLayout, rows_per_bucket: int
) -> DataFrame:
    """Compute per-bucket statistics for each (determinant, dependent) pair.

    `rows` is the number of input rows covered. Rare keys are aggregated together: `keys` counts
    them, `violating` counts those with multiple values, and `agreeing` counts the rows with their
    key's most frequent value. Each hot `key` gets its own row, where `most_agreeing` is the count
    of its most frequent value in the bucket.
    """
    names = (
        "determinant dependent key rows most_agreeing keys violating agreeing".split()
    )
    schema = pa.schema([(name, pa.int64()) for name in names])

    def aggregate_rows(determinant: int, tables: Iterator[pa.Table]) -> Iterator[tuple]:
        table = pa.concat_tables(tables)
        keys, _ = _get_codes_and_values(table[determinant])
        for dependent, column in enumerate(table.columns):
            pairs, counts = np.unique(
                _pack_code_pairs(keys, _get_codes_and_values(column)[0]),
                return_counts=True,
            )
            _, row_counts, max_counts = _aggregate_by_key(pairs >> 32, counts)
            metrics = (
                len(row_counts),
                np.count_nonzero(max_counts < row_counts),
                max_counts.sum(),
            )
            yield determinant, dependent, None, len(table), None, *metrics

    def aggregate_pairs(dependent: int, tables: Iterator[pa.Table]) -> Iterator[tuple]:
        buffered, num_new_pairs = [], 0
        for table in tables:
            # Every task emits pairs for a hot value, so merge the partial counts incrementally.
            if num_new_pairs >= rows_per_bucket * _PAIRS_PER_ROW:
                buffered = [_merge_partial_counts(buffered)]
                num_new_pairs = 0
            buffered.append(table)
            num_new_pairs += len(table)
        _, keys, counts = _merge_partial_counts(buffered).columns
        for key, row_count, max_count in zip(
            *_aggregate_by_key(keys.to_numpy(), counts.to_numpy())
        ):
            yield layout.common[key][
                0
            ], dependent, key, row_count, max_count, None, None, None

    def aggregate_bucket(group_key: tuple, bucket: pa.Table) -> pa.Table:
        aggregate = aggregate_pairs if group_key[0].as_py() == _ANY else aggregate_rows
        stats = aggregate(
            group_key[1].as_py(),
            (_unpack(block.as_buffer()) for block in bucket["block"]),
        )
        return pa.table(dict(zip(names, zip(*stats))), schema)

    return blocks.groupBy("determinant", "column", "bucket").applyInArrow(
        aggregate_bucket, ", ".join(f"{name} bigint" for name in names)
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Dictionary-encode the batches and yield them in lists of about `COUNT_BUFFER_BYTES`."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= COUNT_BUFFER_BYTES:
            yield buffered
            buffered, buffered_bytes = [], 0
        encoded = [column.dictionary_encode() for column in batch.columns]
        buffered.append(pa.record_batch(encoded, names=batch.schema.names))
        buffered_bytes += buffered[-1].nbytes
    if buffered:
        yield buffered


def _get_codes_and_values(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the codes and values of a dictionary-encoded column, with null as the last value."""
    combined = column.combine_chunks()
    values = pa.concat_arrays(
        [combined.dictionary, pa.nulls(1, combined.dictionary.type)]
    )
    return combined.indices.fill_null(len(values) - 1).to_numpy(), values


def _pack_code_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _group_by_bucket(
    values: pa.Array, codes: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash the values into buckets and return each non-empty bucket with its indices in `codes`."""
    hashes = pd.util.hash_array(np.asarray(values.fill_null("")), categorize=False)
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )[codes]
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    return zip(unique_buckets.tolist(), np.split(order, starts[1:]))


def _pack(columns: list) -> bytes:
    """Serialize columns to Parquet, which is much smaller to shuffle than individual rows."""
    table = pa.table(columns, list(map(str, range(len(columns)))))
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def _unpack(block: pa.Buffer) -> pa.Table:
    """Deserialize a Parquet block, reading string columns as dictionary-encoded."""
    footer = pq.read_metadata(pa.BufferReader(block))
    dictionary_columns = footer.schema.names
    file = pq.ParquetFile(
        pa.BufferReader(block), metadata=footer, read_dictionary=dictionary_columns
    )
    return file.read(use_threads=False)


def _merge_partial_counts(partial_counts: list[pa.Table]) -> pa.Table:
    """Merge (value, key, count) tables, summing the counts for each (value, key) pair."""
    table = pa.concat_tables(partial_counts)
    codes, values = _get_codes_and_values(table[0])
    pairs, inverse = np.unique(
        _pack_code_pairs(codes, table[1].to_numpy()), return_inverse=True
    )
    counts = np.bincount(inverse, table[2].to_numpy()).astype(np.int64)
    indices = pa.array(pairs >> 32, pa.int32(), mask=pairs >> 32 == len(values) - 1)
    encoded = pa.DictionaryArray.from_arrays(indices, values[:-1])
    return pa.table([encoded, pairs & _LOW_BITS_MASK, counts], schema=table.schema)


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys with the sum and maximum of their counts."""
    row_counts = np.bincount(keys, counts).astype(np.int64)
    max_counts = np.zeros_like(row_counts)
    np.maximum.at(max_counts, keys, counts)
    distinct_keys = np.flatnonzero(row_counts)
    return distinct_keys, row_counts[distinct_keys], max_counts[distinct_keys]


def count_combinations(
    df: DataFrame, column_sets: Iterable[ColumnSet]
) -> dict[ColumnSet, int]:
    """Compute the exact distinct count of each column set in a single scan."""
    column_sets = list(column_sets)
    group_columns = [
        name
        for name in df.columns
        if any(name in column_set for column_set in column_sets)
    ]
    by_grouping_id = {
        sum(
            1 << bit
            for bit, name in enumerate(reversed(group_columns))
            if name not in column_set
        ): column_set
        for column_set in column_sets
    }
    groups = df.select(*normalize_for_comparison(df, group_columns)).groupingSets(
        [sorted(s) for s in column_sets], *group_columns
    )
    counts = dict(
        groups.agg(F.grouping_id().alias("_set")).groupBy("_set").count().collect()
    )
    return {
        column_set: counts.get(grouping_id, 0)
        for grouping_id, column_set in by_grouping_id.items()
    }


def find_minimal_keys(df: DataFrame, min_distinct: int) -> dict[ColumnSet, int]:
    """Return the minimal column sets with at least `min_distinct` combinations, and their counts.

    Most sets are pruned without being counted. A set is a key if any subset is. It cannot be a key
    if a superset is not, or if it splits into two parts whose counts multiply to less than
    `min_distinct`. Each pass counts the minimal and maximal remaining candidates, pruning the
    lattice from both ends.
    """
    lattice = [
        frozenset(names)
        for size in range(1, len(df.columns) + 1)
        for names in combinations(df.columns, size)
    ]
    counts = count_combinations(
        df, [column_set for column_set in lattice if len(column_set) == 1]
    )
    while True:
        keys = [
            column_set for column_set, count in counts.items() if count >= min_distinct
        ]
        upper_bounds = _cardinality_upper_bounds(lattice, counts)
        candidates = [
            column_set
            for column_set in lattice
            if upper_bounds[column_set] >= min_distinct
            and not any(key <= column_set for key in keys)
        ]
        if not candidates:
            return {
                key: counts[key]
                for key in keys
                if not any(other < key for other in keys)
            }
        counts |= count_combinations(
            df,
            [
                column_set
                for column_set in candidates
                if not any(other < column_set for other in candidates)
                or not any(other > column_set for other in candidates)
            ],
        )


def _cardinality_upper_bounds(
    lattice: list[ColumnSet], counts: dict[ColumnSet, int]
) -> dict[ColumnSet, int]:
    """Return an upper bound on each set's cardinality. `lattice` must list smaller sets first."""
    upper_bounds: dict[ColumnSet, int] = {}
    for column_set in lattice:
        superset_counts = [
            count for other, count in counts.items() if other >= column_set
        ]
        products = [
            counts[subset] * upper_bounds[column_set - subset]
            for subset in counts
            if subset < column_set
        ]
        upper_bounds[column_set] = min(superset_counts + products)
    return upper_bounds

"""Test functional dependency statistics against a pure-Python reference."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.reads import ShuffleBytesTracker
from wardledger.operators.dependencies import measure_dependencies

COLUMNS = ["account", "name", "amount", "unfilled"]


def reference_dependency_stats(rows, determinant, dependent):
    counts_by_key = defaultdict(Counter)
    for row in rows:
        if row[determinant] is not None:
            counts_by_key[row[determinant]][row[dependent]] += 1
    violation_counts = [
        counts.total() - max(counts.values()) for counts in counts_by_key.values()
    ]
    violating_key_count = sum(map(bool, violation_counts))
    names = COLUMNS[determinant], COLUMNS[dependent]
    return (
        *names,
        len(counts_by_key),
        violating_key_count,
        sum(violation_counts),
        not violating_key_count,
    )


@pytest.mark.parametrize("rows_per_bucket", [10**6, 20])
def test_stats_are_independent_of_bucket_size(spark, rows_per_bucket):
    rng = random.Random(1)
    accounts = [rng.choice([None, 0, rng.randrange(80)]) for _ in range(900)]
    rows = [
        (n, rng.choice([None, "", "an", f"é{n}"]), rng.randrange(9), None)
        for n in accounts
    ]
    df = spark.createDataFrame(
        rows, "account long, name string, amount int, unfilled string"
    )
    assert_rows_equal(
        measure_dependencies(df, COLUMNS, rows_per_bucket),
        [
            reference_dependency_stats(rows, i, j)
            for i in range(4)
            for j in range(4)
            if i != j
        ],
    )


def test_key_is_not_reshuffled_for_each_dependent_column(spark):
    rng, num_fields = random.Random(1), 12
    rows = [
        (
            f"account {rng.randrange(2000)}",
            *[f"value {rng.randrange(50)}" for _ in range(num_fields)],
        )
        for _ in range(20_000)
    ]
    df = spark.createDataFrame(
        rows, ["account", *[f"field{n}" for n in range(num_fields)]]
    )

    with ShuffleBytesTracker(spark) as shuffle_bytes:
        stats = measure_dependencies(df, ["account"]).collect()

    pairs = {
        f"field{n}": [(row[0], row[n + 1]) for row in rows] for n in range(num_fields)
    }
    assert_rows_equal(
        stats,
        [
            ("account", n, *reference_dependency_stats(pairs[n], 0, 1)[2:])
            for n in pairs
        ],
    )
    assert shuffle_bytes.count < 4 * num_fields * len(rows)

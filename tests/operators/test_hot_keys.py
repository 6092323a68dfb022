"""Test that skew-aware operators split hot keys across tasks without changing results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    median,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.support import plain_values
from tests.support.compare import assert_rows_equal
from wardledger.operators import similarity
from wardledger.operators.components import connected_components, group_by_shared_tokens
from wardledger.operators.joins import join_many_to_many, join_skewed
from wardledger.operators.ordered import assign_surrogate_keys, add_running_values
from wardledger.operators.pagerank import page_rank
from wardledger.operators.statistics import exact_median


@pytest.fixture
def cluster(spark):
    """Return a session configured to use cluster-scale query plans on small inputs."""
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame where two thirds of the rows have key 0 and some have a null key."""
    return cluster.range(6000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 100, 1)) AS key",
        "nullif(id * 7919 % 1009, id % 1009) AS value",
    )


def max_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_skewed_join_splits_hot_key_against_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = join_skewed(skewed, counts_df, ["key"])
    assert_rows_equal(
        joined_df, skewed.join(counts_df, "key").select(*joined_df.columns).collect()
    )
    assert max_task_share(joined_df) < 0.25


def test_many_to_many_join_with_hot_key_matches_builtin_join(spark):
    left_df = spark.range(40).selectExpr("greatest(id - 29, 0) AS key", "id AS a")
    right_df = spark.range(2010).selectExpr("greatest(id - 1999, 0) AS key", "id AS b")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())


def test_many_to_many_join_distributes_hot_key_across_tasks(cluster):
    left_df = cluster.range(9).selectExpr("0 AS key", "id AS a")
    right_df = cluster.range(4000).selectExpr("0 AS key", "id AS b")
    assert max_task_share(join_many_to_many(left_df, right_df, ["key"])) < 0.4


@pytest.mark.parametrize("partitions", [1, 5])
def test_surrogate_keys_equal_row_numbers(skewed, partitions):
    order_by = ["key", "value", "id"]
    numbered_df = assign_surrogate_keys(
        skewed.repartition(partitions), "new", order_by, start=2**40
    )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    assert_rows_equal(numbered_df, skewed.select(row_number + 2**40 - 1, "*").collect())
    assert max_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("descending", [False, True])
def test_running_values_match_window_functions(skewed, descending):
    df = skewed.withColumn("rare", when(col("id") % 2500 == 1, col("id")))
    window = Window.partitionBy("key").orderBy(desc("id") if descending else "id")
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )

    output_specs = {"totals": {"sum": "value"}, "previous": {"seen": "rare"}}
    result_df = add_running_values(
        df, ["key"], ["id"], descending=descending, **output_specs
    )

    assert_rows_equal(result_df, expected_df.collect())


def test_exact_median_matches_builtin_median(skewed):
    expected = skewed.groupBy("key").agg(median("value")).collect()
    assert_rows_equal(exact_median(skewed, ["key"], "value", "median"), expected)


def test_long_randomly_ordered_chain_forms_one_component(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df, [*[(node, 0) for node in range(1, 300)], (501, 500)]
    )


def test_widely_shared_token_forms_one_group(spark):
    tokens_df = spark.range(50_000).selectExpr("id AS node", "'shared' AS token")
    assert_rows_equal(
        group_by_shared_tokens(tokens_df).groupBy("root").count(), [(0, 49_999)]
    )


def test_page_rank_converges_on_a_cycle_with_a_tail(spark):
    edges_df = spark.createDataFrame(
        [(0, 1, 1), (1, 2, 5), (2, 1, 1)], ["source", "target", "weight"]
    )
    assert_rows_equal(
        page_rank(edges_df, damping=0.5), [(0, 1 / 6), (1, 4 / 9), (2, 7 / 18)]
    )
    with pytest.raises(ValueError):
        page_rank(edges_df, damping=1)


def test_splitting_skewed_buckets_preserves_all_similar_pairs(spark, monkeypatch):
    # Synthetic names with a shared address: all texts overlap, but few pairs reach the threshold.
    rng = Random(0)
    names = ["".join(rng.choices("abcdef", k=9)) for _ in range(150)]
    texts = [f"{name} the long road to the home" for name in names]
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "owner bigint, text string"
    )
    trigrams = [plain_values.char_trigrams(text) for text in texts]
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(range(150), 2)
    ]
    monkeypatch.setattr(similarity, "CROWDED_PAIRS", 2)

    result_df = similarity.find_similar_owners(records_df, 0.8, recall=1 - 1e-6)

    expected = [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert expected
    assert_rows_equal(result_df, expected)


def test_returned_pairs_have_exact_similarity_at_low_minhash_recall(spark):
    # Synthetic owners, each with several misspellings of the same address.
    rng = Random(0)
    address = "number twelve of the long and winding road to the home"
    typo_positions = [
        (owner, rng.randrange(len(address))) for owner in range(30) for _ in range(4)
    ]
    records = [
        (owner, f"{address[:pos]}{owner}{address[pos + 1 :]}")
        for owner, pos in typo_positions
    ]
    max_similarity = Counter()
    for (owner_a, text_a), (owner_b, text_b) in combinations(records, 2):
        a = plain_values.char_trigrams(text_a)
        b = plain_values.char_trigrams(text_b)
        max_similarity[owner_a, owner_b] = max(
            max_similarity[owner_a, owner_b], len(a & b) / len(a | b)
        )

    df = spark.createDataFrame(records, "owner bigint, text string")
    similar_pairs = similarity.find_similar_owners(df, 0.75, recall=0.1).collect()

    assert len(similar_pairs) > 100
    assert_rows_equal(
        similar_pairs, [(*row[:2], max_similarity[row[:2]]) for row in similar_pairs]
    )

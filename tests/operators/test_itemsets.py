"""Test the shuffle cost of frequent itemset mining."""

import random

from tests.support.compare import assert_rows_equal
from tests.support.reads import ShuffleBytesTracker
from wardledger.operators.itemsets import find_frequent_itemsets


def test_does_not_shuffle_baskets_for_infrequent_candidates(spark, no_broadcasts):
    rng = random.Random(1)
    rows = [
        (basket, item) for basket in range(2000) for item in rng.sample(range(100), 25)
    ]
    rows += [(basket, item) for basket in range(400) for item in (100, 101, 102)]
    basket_items_df = spark.createDataFrame(rows, "basket long, item int")

    with ShuffleBytesTracker(spark) as shuffle_bytes:
        actual = find_frequent_itemsets(basket_items_df, 300).collect()

    expected_itemsets = [[100, 101], [100, 102], [101, 102], [100, 101, 102]]
    assert_rows_equal(actual, [(items, 400) for items in expected_itemsets])
    assert shuffle_bytes.count < 150 * len(rows)

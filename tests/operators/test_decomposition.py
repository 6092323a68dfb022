"""Test candidate key statistics and the shuffle cost of collecting them."""

from tests.support.reads import ShuffleBytesTracker
from wardledger.operators.decomposition import collect_key_evidence


def test_deduplicates_rows_and_distinguishes_null_positions(spark):
    rows = [(key, 7, 7) for key in range(6)] * 2 + [(None, 7, None), (None, None, 7)]
    rows += [(0, 7, 8), (1, 7, 8), (2, 7, None), (3, 8, 8)]

    row_count, evidence = collect_key_evidence(
        spark.createDataFrame(rows, "key int, left int, right int")
    )

    assert row_count == 12
    assert [
        (evidence[name].values, evidence[name].rows) for name in ("key", "left")
    ] == [(6, 10), (2, 11)]
    assert evidence["key"].agreement == {"left": 0.75, "right": 0.25}


def test_does_not_shuffle_full_rows(spark):
    fields = [f"id DIV 50 + {n} AS field{n}" for n in range(12)]
    df = spark.range(50_000, numPartitions=4).selectExpr(
        *fields, "double(id) AS amount"
    )

    with ShuffleBytesTracker(spark) as shuffle_bytes:
        row_count, evidence = collect_key_evidence(
            df.selectExpr("*", *[f"amount + {n} AS sum{n}" for n in range(12)])
        )

    assert row_count == 50_000
    assert evidence["field0"].agreement == {f"field{n}": 1 for n in range(1, 12)}
    assert shuffle_bytes.count < 80 * row_count

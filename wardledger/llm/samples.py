"""Deterministic, size-limited training samples that are independent of partitioning."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from wardledger.llm.executors import map_texts, matrix_to_list_array

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most `limit` rows by the hash of `keys`.

    The table is first downsampled to a small multiple of `limit`, so the final sort stays small
    regardless of the number of partitions.
    """
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    fraction = min(1.0, 4 * limit / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *keys)
        .limit(limit)
    )


def collect_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    extract_features: Callable[[pa.Array], np.ndarray],
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels for at most `limit` labelled documents.

    Features are computed on the executors; no text is collected to the driver. Null ids and labels
    other than 0 and 1 are ignored. Multiple labels for an id are resolved by majority vote, and
    tied ids are dropped. Documents are deduplicated by id.
    """
    votes = (
        labels.select("doc_id", col(label_col).try_cast("double").alias("vote"))
        .filter("vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("vote").alias("vote"))
        .filter("vote != 0.5")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_votes = broadcast(bounded_sample(votes, limit, "doc_id"))
    sample = docs.select("doc_id", "text").join(sampled_votes, "doc_id")
    features = map_texts(
        sample,
        "text",
        lambda texts: matrix_to_list_array(extract_features(texts)),
        "array<float>",
    )
    table = (
        sample.select("doc_id", "vote", features.alias("features"))
        .groupBy("doc_id", "vote")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = extract_features(pa.array([""])).shape[1]
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return feature_matrix, table["vote"].to_numpy().round()

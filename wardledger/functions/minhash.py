"""Jaccard similarity over character trigrams: exact scores and MinHash LSH band keys.

The Arrow UDF is defined inside its caller, so it is serialized by value and the package does not
need to be installed on the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_union, arrow_udf, size


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two n-gram arrays. At least one must be non-empty."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def band_keys(column: Column | str, bands: int, hashes: int) -> Column:
    """Return one LSH key per band. Texts with similarity s collide with probability s ** hashes."""
    rng = np.random.default_rng(0)
    multipliers, weights = (
        rng.integers(2**64, size=(2, bands, hashes), dtype=np.uint64) | 1
    )
    mix_constants = rng.integers(2**64, size=2, dtype=np.uint64) | 1

    @arrow_udf("array<bigint>")
    def compute_band_keys(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = np.array([len(text) for text in texts])
        ends = lengths.cumsum()
        # Pack each trigram's code points into one integer. Drop trigrams that span two texts.
        trigrams = (
            code_points << 42
            | np.roll(code_points, -1) << 21
            | np.roll(code_points, -2)
        )
        trigrams = np.delete(trigrams, np.concatenate([ends - 2, ends - 1]))
        starts = (lengths - 2).cumsum() - (lengths - 2)
        for mix_constant in mix_constants:
            trigrams *= mix_constant
            trigrams ^= trigrams >> 32

        keys = np.zeros((len(texts), bands), dtype=np.uint64)
        for band, row in np.ndindex(bands, hashes):
            min_hashes = np.minimum.reduceat(trigrams * multipliers[band, row], starts)
            keys[:, band] += min_hashes * weights[band, row]
        offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    return compute_band_keys(column)

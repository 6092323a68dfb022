"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

The probability Jaccard similarity of two weighted sets is the sum, over their common elements i,
of 1 / sum over all j of max(x_j / x_i, y_j / y_i). With equal weights it is the standard Jaccard
similarity. See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the
(probability) Jaccard similarity" (2020).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.words import (
    GOLDEN_RATIO_64,
    mix_hashes,
    split_words,
    sizes_to_offsets,
    window_hashes,
)

# Tolerance for floating-point error when comparing a sum of fractions to a threshold.
ROUNDING_TOLERANCE = 1e-9

_MAX_MATRIX_CELLS = 1 << 21


@dataclass
class Shingles:
    """Weighted shingles for a batch of texts.

    Text `i` has the sorted hashes `keys[offsets[i]:offsets[i + 1]]`, whose `weights` sum to 1.
    """

    offsets: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> "Shingles":
        """Build lowercase shingles of `ngram_size` words, weighted by frequency.

        A shorter text, including an empty one, yields a single shingle of all its words.
        """
        words = split_words(pc.utf8_lower(texts))
        padded_offsets = sizes_to_offsets(np.maximum(words.counts, ngram_size))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        shifts = (padded_offsets - words.offsets)[words.owners]
        padded_hashes[np.arange(len(shifts)) + shifts] = words.hashes()
        ngram_hashes = window_hashes(padded_hashes, ngram_size)
        keys_per_text = [
            np.sort(ngram_hashes[start : end - ngram_size + 1])
            for start, end in pairwise(padded_offsets)
        ]
        keys = np.concatenate(keys_per_text)
        shingle_counts = np.diff(padded_offsets) - ngram_size + 1

        is_run_start = np.append(True, keys[1:] != keys[:-1])
        is_run_start[sizes_to_offsets(shingle_counts)[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(run_starts, sizes_to_offsets(shingle_counts))
        occurrences = np.diff(run_starts, append=len(keys))
        return cls(
            offsets,
            keys[run_starts],
            occurrences / np.repeat(shingle_counts, np.diff(offsets)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of `size` shingle keys for each text.

        Two texts match in a slot with probability equal to their similarity. Each shingle is a
        Poisson process seeded by its key, with its weight as the rate. Each arrival is assigned a
        random slot, and each slot keeps its earliest arrival. A shingle stops once its arrival time
        reaches the maximum over its text's slots, so most shingles need only one draw.
        """
        min_times = np.full(len(self) * size, np.inf)
        signature_keys = np.zeros(len(self) * size, np.uint64)
        keys = self.keys
        text_indices = self.owners
        rates = self.weights
        last_times, num_draws = np.zeros(len(keys)), 0
        while len(keys):
            draw_indices = np.arange(
                num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
            )
            bits = mix_hashes(
                keys + (GOLDEN_RATIO_64 * (draw_indices + np.uint64(1)))[:, None]
            )
            uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
            times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
            slots = text_indices * size + (
                (bits.view(np.int64) & 0xFFFFFF) * size >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            draw, shingle = np.nonzero(times == min_times[slots])
            signature_keys[slots[draw, shingle]] = keys[shingle]

            active = times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
            keys = keys[active]
            text_indices = text_indices[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_draws += len(draw_indices)
        return signature_keys.reshape(-1, size)

    def band_keys(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return an LSH bucket key per text and band, hashing the band index and signature rows."""
        signatures = self.signatures(num_bands * rows_per_band).reshape(
            -1, num_bands, rows_per_band
        )
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix_hashes(keys * GOLDEN_RATIO_64 + signatures[:, :, row])
        return keys.view(np.int64)

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices."""
        left, right = (
            slice(*self.offsets[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.keys[right][:-1], self.keys[left])
        is_shared = self.keys[right][positions] == self.keys[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # When sorted by x / y, the maximum is the y term for j < i and the x term for j >= i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - np.cumsum(x) + x
        y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, which are exact when no shingle repeats.

        If the common shingles have total weight a in one text and b in the other, the bound is
        1 / (1/a + 1/b - 1).
        """
        order = np.argsort(self.keys)
        is_duplicate = np.diff(self.keys[order]) == 0
        equals_previous = np.append(False, is_duplicate)
        equals_next = np.append(is_duplicate, False)
        is_shared = equals_previous | equals_next
        order = order[is_shared]
        columns = np.cumsum(~equals_previous[is_shared]) - 1

        overlap = np.zeros((len(self), len(self)))
        block_size = max(
            1, min(_MAX_MATRIX_CELLS // len(self), int(columns[-1:].sum()) + 1)
        )
        splits = np.flatnonzero(np.diff(columns // block_size)) + 1
        for indices, block_columns in zip(
            np.split(order, splits), np.split(columns % block_size, splits), strict=True
        ):
            weights = np.zeros((len(self), block_size))
            weights[self.owners[indices], block_columns] = self.weights[indices]
            overlap += weights @ np.sign(weights).T
        overlap_product = overlap * overlap.T
        return overlap_product / np.maximum(
            overlap + overlap.T - overlap_product, ROUNDING_TOLERANCE
        )


def merge_clusters(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of all text pairs whose similarity meets `threshold`, keeping the lower id.

    Exact similarity is computed only if a pair's upper bound meets the threshold and its clusters
    still differ, so a group of duplicates needs about one comparison per text.
    """
    cluster_ids = cluster_ids.copy()
    is_candidate = np.triu(
        shingles.similarity_bounds() >= threshold - ROUNDING_TOLERANCE, 1
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            min_id, max_id = sorted(cluster_ids[[i, j]])
            if (
                min_id != max_id
                and shingles.similarity(i, j) >= threshold - ROUNDING_TOLERANCE
            ):
                cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids

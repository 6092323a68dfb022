"""Vectorized tokenization of text batches into flat arrays, with no per-word Python overhead."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def encode(cls, offsets: np.ndarray, words: pa.Array) -> "Words":
        """Dictionary-encode a flat array of words, with `offsets` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across processes."""
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return self.vocabulary_hashes()[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def expand(self, subtokens: pa.ListArray) -> "Words":
        """Replace each word with its `subtokens`, given as one list per vocabulary entry."""
        sizes = pc.list_value_length(subtokens).to_numpy()
        encoded = subtokens.flatten().dictionary_encode()
        code_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), encoded.indices
        ).take(self.codes)
        offsets = code_lists.offsets.to_numpy()[self.offsets]
        return Words(offsets, code_lists.flatten().to_numpy(), encoded.dictionary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def word_lists(texts: pa.Array) -> pa.LargeListArray:
    """Split each text on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return pa.LargeListArray.from_arrays(offsets, tokens.values.filter(non_empty))


def split_words(texts: pa.Array) -> Words:
    """Tokenize `texts` with `word_lists` and dictionary-encode the result."""
    tokens = word_lists(texts)
    return Words.encode(tokens.offsets.to_numpy(), tokens.values)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to decorrelate 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of `width` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return windows


def valid_window_starts(words: Words, width: int) -> np.ndarray:
    """Return the start positions of the `width`-word windows that do not cross a text boundary."""
    num_windows = max(len(words.codes) - width + 1, 0)
    return np.flatnonzero(words.owners[:num_windows] == words.owners[width - 1 :])

"""Train word vectors with random indexing in a single pass over the corpus.

Every word has a fixed, sparse, random index vector. Its learned vector is the sum of the index
vectors of its neighbours across all occurrences, so words in similar contexts get similar vectors.
See Sahlgren, "An introduction to random indexing" (2005).

Word shapes, such as "Aa," or "A!", are embedded the same way. A word's vector is the sum of its
form and shape vectors, so rare and misspelled words still get a useful embedding. Forms and shapes
are hashed into a fixed-size table, so no vocabulary is stored and no word is out of vocabulary.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardledger.llm.executors import prepare_executors, text_or_empty, iter_text_slices
from wardledger.llm.words import Words, mix_hashes, split_words, valid_window_starts

DIMENSIONS = 64
FORM_ROWS = 1 << 16
SHAPE_ROWS = 1 << 10

# Non-zero index vector entries per side. Left and right neighbours use different entries.
_NONZEROS = 3
_BLOCKS = 260
# Fan-in of the first aggregation stage, so that no single task merges every partial sum.
_TASKS_PER_SUM = 1000
_POOLING_CHUNK_WORDS = 4096


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train a table of L2-normalized form and shape embeddings on the `text` column.

    Each task computes partial sums in a local table, and the tables are merged block by block.
    The sums are integers, so the result does not depend on the partitioning.
    """
    prepare_executors(docs.sparkSession)
    schema = "share int, block int, sums binary"
    blocks = docs.select(text_or_empty("text").alias("text")).mapInArrow(
        _compute_partial_sums, schema
    )
    for keys in (["share", "block"], ["block"]):
        blocks = (
            blocks.repartition(*keys)
            .sortWithinPartitions("block")
            .mapInArrow(_merge_block_sums, schema)
        )
    embeddings = np.zeros((FORM_ROWS + SHAPE_ROWS, DIMENSIONS), np.float32)
    for row in blocks.collect():
        embeddings.reshape(_BLOCKS, -1)[row.block] = _unpack_block(row.sums)
    embeddings /= np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1)
    return embeddings


def pool_texts(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector and the RMS difference between consecutive vectors.

    The mean captures the kind of words used, and the differences whether they vary as in prose.
    A text with no words yields zeros.
    """
    words = split_words(texts)
    (form_rows, _), (shape_rows, _) = _hash_forms_and_shapes(words)
    vectors = embeddings[form_rows] + embeddings[shape_rows]
    sums = np.zeros((len(words), DIMENSIONS))
    squared_diff_sums = np.zeros_like(sums)
    for text_idx, (text_start, text_end) in enumerate(pairwise(words.offsets.tolist())):
        for start in range(text_start, text_end, _POOLING_CHUNK_WORDS):
            chunk = vectors[
                words.codes[start : min(start + _POOLING_CHUNK_WORDS + 1, text_end)]
            ]
            sums[text_idx] += chunk[:_POOLING_CHUNK_WORDS].sum(axis=0)
            diffs = chunk[1:] - chunk[:-1]
            squared_diff_sums[text_idx] += np.einsum("ij,ij->j", diffs, diffs)
    counts = words.counts[:, None]
    pooled = [
        sums / np.maximum(counts, 1),
        np.sqrt(squared_diff_sums / np.maximum(counts - 1, 1)),
    ]
    return np.hstack(pooled).astype(np.float32)


def _hash_forms_and_shapes(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the vocabulary's embedding row indices and hashes, first by form and then by shape."""
    vocab = words.vocabulary
    last_chars = pc.utf8_slice_codeunits(vocab, -1)
    suffixes = Words.encode(
        np.array([0, len(last_chars)]),
        pc.if_else(pc.utf8_is_alnum(last_chars), "", last_chars),
    )
    shape_hashes = suffixes.hashes()
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
    ):
        shape_hashes = mix_hashes(
            shape_hashes + predicate(vocab).to_numpy(zero_copy_only=False)
        )
    form_hashes = words.vocabulary_hashes()
    return [
        ((form_hashes % np.uint64(FORM_ROWS)).view(np.int64), form_hashes),
        (
            (shape_hashes % np.uint64(SHAPE_ROWS)).view(np.int64) + FORM_ROWS,
            shape_hashes,
        ),
    ]


def _accumulate_contexts(words: Words, sums: np.ndarray) -> None:
    """Add each word's index vector to its two neighbours' rows of `sums`, in place."""
    bigram_starts = valid_window_starts(words, 2)
    left = words.codes[bigram_starts]
    right = words.codes[bigram_starts + 1]
    for row_indices, hashes in _hash_forms_and_shapes(words):
        # Each byte of a word's hash encodes the dimension and sign of one entry.
        hash_bytes = mix_hashes(hashes).view(np.uint8).reshape(-1, 2, 4)
        for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
            entries = hash_bytes[:, side, :_NONZEROS][neighbour]
            flat_indices = (
                row_indices[word][:, None] * DIMENSIONS + entries % DIMENSIONS
            )
            np.add.at(
                sums, flat_indices.ravel(), np.where(entries < 128, 1, -1).ravel()
            )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((FORM_ROWS + SHAPE_ROWS) * DIMENSIONS, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            _accumulate_contexts(split_words(texts), sums)
    task_group = TaskContext.get().partitionId() // _TASKS_PER_SUM
    for block_id, values in enumerate(sums.reshape(_BLOCKS, -1)):
        if values.any():
            yield _pack_block(task_group, block_id, values)


def _merge_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the consecutive rows of each block, keeping one running sum in memory at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["block"].tolist(), batch["sums"], strict=True)
    )
    for block_id, group in groupby(rows, lambda row: row[0]):
        yield _pack_block(
            0, block_id, sum(_unpack_block(payload.as_py()) for _, payload in group)
        )


def _pack_block(task_group: int, block_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize a block as one row, downcast to the smallest type that fits and compressed."""
    downcast = values.astype(np.min_scalar_type(-1 - np.abs(values).max()))
    payload = bytes([downcast.itemsize]) + zstandard.compress(downcast.tobytes(), 1)
    columns = [
        pa.array([task_group], pa.int32()),
        pa.array([block_id], pa.int32()),
        pa.array([payload]),
    ]
    return pa.record_batch(columns, names=["share", "block", "sums"])


def _unpack_block(payload: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(payload[1:]), f"i{payload[0]}").astype(
        np.int64
    )

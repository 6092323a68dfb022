"""Pack documents into training sequences without splitting any document that fits in one.

Packing is global rather than per partition. Spark counts the chunks of each length, the bin packing
plan is built from that histogram alone, and each chunk is then assigned a slot by its global rank.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from wardledger.llm.bin_packing import BinGroup, plan_bins
from wardledger.llm.executors import prepare_executors, text_or_empty, iter_text_slices
from wardledger.llm.tokenizer import ID_BYTES, load_tokenizer, broadcast_tokenizer
from wardledger.llm.words import sizes_to_offsets
from wardledger.operators.ordered import assign_surrogate_keys
from wardledger.workspace import checkpoint

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split after every `max_length` tokens.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start`, `length` and `ids` (token ids as
    little-endian uint32). A null or empty text yields one chunk containing only `eos_token_id`.
    Rows with duplicate or null ids each produce their own chunks; other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = struct.pack("<I", eos_token_id)
    bytes_per_chunk = max_length * ID_BYTES

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                encoded = (
                    ids + eos_bytes
                    for ids in load_tokenizer(tokenizer.value).ids(texts).tolist()
                )
                chunks = [
                    (row_index, chunk_index, ids[start : start + bytes_per_chunk])
                    for row_index, ids in enumerate(encoded, row_offset)
                    for chunk_index, start in enumerate(
                        range(0, len(ids), bytes_per_chunk)
                    )
                ]
                row_indices, chunk_indices, token_ids = zip(*chunks, strict=True)
                columns = [
                    batch["doc_id"].take(list(row_indices)),
                    pa.array(chunk_indices, pa.int32()),
                    token_ids,
                ]
                yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])
                row_offset += len(texts)

    prepare_executors(docs.sparkSession)
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    schema = f"doc_id {docs.schema[0].dataType.simpleString()}, piece int, ids binary"
    return docs.mapInArrow(chunk_partition, schema).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        expr(f"octet_length(ids) DIV {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, using the fewest sequences the planner finds.

    `chunks` must have `doc_id`, `piece` and a `length` from 1 to `max_length`; any other length
    raises an error. All columns are shuffled once, so drop `ids` first if only the layout is needed.
    Sequences are numbered from 0 and filled contiguously. The layout is independent of partitioning:
    ties are broken by `doc_id` and `piece`, and duplicate rows each get a slot. The two new columns
    overwrite any with the same names. Empty input produces no sequences.
    """
    rows = checkpoint(
        chunks.select(
            F.struct("*").alias("row"),
            monotonically_increasing_id().alias("tie_breaker"),
        )
    )
    # The driver collects at most `max_length` counts, plus one for invalid lengths.
    length = when(col("row.length").between(1, max_length), col("row.length"))
    plan = plan_bins(dict(rows.groupBy(length).count().collect()), max_length)
    prepare_executors(chunks.sparkSession)
    slot_index = chunks.sparkSession.sparkContext.broadcast(_SlotIndex(plan))

    @arrow_udf("sequence_id long, offset long")
    def lookup_slots(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slot_index.value.at(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    sort_columns = ["row.length", "row.doc_id", "row.piece", "tie_breaker"]
    slot = lookup_slots("rank")
    row_with_slot = (
        col("row")
        .withField("sequence_id", slot["sequence_id"])
        .withField("offset", slot["offset"])
    )
    ranked = assign_surrogate_keys(rows, "rank", sort_columns, start=0)
    return ranked.select(row_with_slot.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    # Offsets are unique within a sequence, so each group's row count is bounded by its token count.
    sorted_chunks = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class _SlotIndex:
    """An index of a plan's slots, sorted by length so that the chunk with rank n maps to slot n."""

    def __init__(self, plan: list[BinGroup]) -> None:
        runs, first_sequence = [], 0
        for bin_group in plan:
            offset = 0
            for length, repeats in bin_group.runs:
                runs.append((length, first_sequence, offset, repeats, bin_group.count))
                offset += length * repeats
            first_sequence += bin_group.count
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        (
            self.length,
            self.first_sequence,
            self.first_offset,
            self.repeats,
            bin_counts,
        ) = run_table.T
        self.first_rank = sizes_to_offsets(self.repeats * bin_counts)

    def at(self, ranks: np.ndarray) -> list[np.ndarray]:
        """Return the sequence id and offset for each rank."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_index, repeat_index = np.divmod(
            ranks - self.first_rank[run], self.repeats[run]
        )
        offset = self.first_offset[run] + repeat_index * self.length[run]
        return [self.first_sequence[run] + sequence_index, offset]

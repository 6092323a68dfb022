"""Detect benchmark contamination in documents to keep evaluation data out of the training set.

Benchmark items are indexed and broadcast in blocks of bounded size, and documents are searched
within their partitions, so the corpus is never shuffled. Most benchmarks fit in one block. Each
additional block costs another pass over a checkpoint of the documents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, sort_array, struct

from wardledger.llm.edit_matching import PassageIndex
from wardledger.llm.executors import map_texts, text_or_empty
from wardledger.workspace import checkpoint

MAX_ERROR_RATE = 0.2
BLOCK_CHARS = 16 << 20

# Per-item overhead added to the block size, so the number of items per block is also bounded.
_ITEM_OVERHEAD_CHARS = 32


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a `leaks` column with the `distance` and `item_id` of each item found anywhere in `text`.

    `benchmark_df` has `item_id` and `text` columns. Texts are compared word by word, ignoring case,
    punctuation and whitespace. An item matches if the edit distance to some span of the document is
    at most `error_rate` times the item's word count, rounded down. Leaks are sorted by distance,
    then by id. `text[start:end]`, in code points, is the item's first minimum-distance span,
    expanded to the surrounding whitespace.

    Null and empty texts have no leaks, and items with no words never match. All other items are
    searched, however short. Duplicate items count once, and duplicate documents are preserved. An
    existing `leaks` column is replaced.
    """
    results_df = _search_benchmark(docs_df, benchmark_df, error_rate, block_chars)
    row_with_leaks = col("row").withField("leaks", col("leaks"))
    return results_df.select(row_with_leaks.alias("row")).select("row.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no matches, with only their original columns."""
    results_df = _search_benchmark(docs_df, benchmark_df, error_rate, block_chars)
    return results_df.filter(F.size("leaks") == 0).select("row.*")


def _search_benchmark(
    docs_df: DataFrame, benchmark_df: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    """Return each document as a `row` struct, with its `leaks` from all benchmark blocks."""
    items_df = benchmark_df.select(
        "item_id", text_or_empty("text").alias("text")
    ).distinct()
    id_type = items_df.schema["item_id"].dataType.simpleString()
    leaks_type = (
        f"array<struct<distance: int, item_id: {id_type}, start: long, end: long>>"
    )
    results_df = docs_df.select(
        struct("*").alias("row"), array().cast(leaks_type).alias("leaks")
    )
    for block_index, block in enumerate(_iter_blocks(items_df, block_chars)):
        if block_index:
            results_df = checkpoint(results_df)
        block_leaks = _find_block_leaks(results_df, block, error_rate, leaks_type)
        results_df = results_df.withColumn(
            "leaks", sort_array(concat("leaks", block_leaks))
        )
    return results_df


def _iter_blocks(items_df: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Yield benchmark items in blocks. A block may exceed `block_chars` by less than one item."""
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        block.append((item_id, text))
        size += len(text) + _ITEM_OVERHEAD_CHARS
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_block_leaks(
    df: DataFrame, block: list[tuple], error_rate: float, leaks_type: str
) -> Column:
    item_ids, passages = zip(*block, strict=True)
    index = PassageIndex(pa.array(passages), error_rate)
    broadcast_index = df.sparkSession.sparkContext.broadcast((item_ids, index))

    def search_batch(texts: pa.Array) -> list[list[tuple]]:
        ids, passage_index = broadcast_index.value
        return [
            [
                (match.distance, ids[match.passage], match.start, match.end)
                for match in matches
            ]
            for matches in passage_index.search(texts)
        ]

    return map_texts(df, "row.text", search_batch, leaks_type)

"""Exact per-document token counts, computed without materializing each document's token IDs.

Tokenization splits each pre-token into subword pieces, and a corpus has far fewer distinct
pre-tokens than words. The model therefore runs once per distinct pre-token in the corpus, and the
piece counts are joined to each document's pre-token frequencies. The most frequent pre-tokens,
which would be hot keys and dominate the shuffle, use a map-side join against a size-bounded
broadcast. The rest use a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from wardledger.llm.executors import (
    map_texts,
    prepare_executors,
    text_or_empty,
    iter_text_slices,
    with_text_fields,
)
from wardledger.llm.tokenizer import ID_BYTES, load_tokenizer, broadcast_tokenizer
from wardledger.llm.words import Words, sizes_to_offsets
from wardledger.operators.joins import join_skewed, prevent_broadcast
from wardledger.workspace import checkpoint, stage

# Broadcast size limits: maximum number of pre-tokens and maximum bytes per pre-token.
COMMON_PRE_TOKENS = 250_000
COMMON_BYTES = 48

_COUNTS_SCHEMA = pa.schema({"pre_token": pa.string(), "occurrences": pa.int64()})
_COUNTS_BUFFER_BYTES = 32 << 20
_FREQUENCIES_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_limit: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`.

    `tokenizer_path` is a `.json` file for the `tokenizers` library or a SentencePiece `.model`. No
    special tokens are added; special token strings in the text are counted as the library would
    count them. Null text is treated as empty. Rows with duplicate or null IDs are counted
    independently. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    with stage(_build_vocabulary(docs, tokenizer)) as vocabulary:
        lookup = spark.sparkContext.broadcast(
            _collect_common_pre_tokens(vocabulary, broadcast_limit)
        )
        # Staging keeps the generated row IDs stable; they distinguish duplicate rows.
        with stage(_compute_frequencies(docs, tokenizer, lookup)) as frequencies:
            return checkpoint(_join_rare(frequencies, vocabulary))


def _compute_frequencies(
    docs: DataFrame, tokenizer: Broadcast, lookup: Broadcast
) -> DataFrame:
    """Compute each document's `row` ID, `common_tokens` count and `rare` pre-token frequencies."""

    def count_pre_tokens(texts: pa.Array) -> pa.Array:
        return _join_common(
            load_tokenizer(tokenizer.value).pre_tokens(texts), lookup.value
        )

    return (
        with_text_fields(docs, "text", count_pre_tokens, _FREQUENCIES_SCHEMA)
        .withColumn("n_bytes", octet_length("text").cast("long"))
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )


def _join_rare(frequencies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    rare = frequencies.select("row", inline("rare"))
    rare_token_counts = (
        join_skewed(
            rare,
            prevent_broadcast(vocabulary.select("pre_token", "pieces")),
            ["pre_token"],
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + zeroifnull("rare_tokens")
    return frequencies.join(rare_token_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Count the `occurrences` and subword `pieces` of each distinct `pre_token` in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                words = load_tokenizer(tokenizer.value).pre_tokens(texts)
                occurrences = np.bincount(words.codes)
                partials.append(
                    pa.table([words.vocabulary, occurrences], schema=_COUNTS_SCHEMA)
                )
                if sum(table.nbytes for table in partials) > _COUNTS_BUFFER_BYTES:
                    yield from _merge_counts(partials)
                    partials = []
        yield from _merge_counts(partials)

    def count_pieces(pre_tokens: pa.Array) -> list[int]:
        model = load_tokenizer(tokenizer.value)
        return [
            len(model.piece_ids(word)) // ID_BYTES for word in pre_tokens.to_pylist()
        ]

    prepare_executors(docs.sparkSession)
    totals = (
        docs.select("text")
        .mapInArrow(count_partition, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return totals.withColumn(
        "pieces", map_texts(totals, "pre_token", count_pieces, "long")
    )


def _merge_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
    combined = pa.concat_tables([_COUNTS_SCHEMA.empty_table(), *partials])
    totals = combined.group_by("pre_token", use_threads=False).aggregate(
        [("occurrences", "sum")]
    )
    return totals.rename_columns(_COUNTS_SCHEMA.names).to_batches()


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pd.Series:
    """Collect piece counts for up to `limit` of the most frequent short pre-tokens.

    The frequency cutoff comes from a histogram, which avoids sorting the vocabulary.
    """
    candidates = vocabulary.where(octet_length("pre_token") <= COMMON_BYTES).withColumn(
        "level", floor(4 * log2("occurrences"))
    )
    levels, cumulative_count = [], 0
    for level, count in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            levels.append(level)
    selected = (
        candidates.where(col("level").isin(levels))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return pd.Series(
        selected["pieces"].to_numpy(), index=selected["pre_token"].to_numpy()
    )


def _join_common(words: Words, lookup: pd.Series) -> pa.Array:
    """Return each text's token count for pre-tokens in `lookup`, and frequencies for the rest."""
    vocab_size = max(len(words.vocabulary), 1)
    pair_keys, counts = np.unique(
        words.owners * vocab_size + words.codes, return_counts=True
    )
    text_indices, codes = np.divmod(pair_keys, vocab_size)
    text_offsets = np.searchsorted(text_indices, np.arange(len(words) + 1))

    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    pieces = lookup.reindex(vocabulary, fill_value=-1).to_numpy()[codes]
    is_rare = pieces < 0
    common_tokens = np.diff(
        sizes_to_offsets(np.where(is_rare, 0, pieces * counts))[text_offsets]
    )
    rare_entries = pa.StructArray.from_arrays(
        [words.vocabulary.take(codes[is_rare]), counts[is_rare]],
        ["pre_token", "frequency"],
    )
    rare = pa.LargeListArray.from_arrays(
        sizes_to_offsets(is_rare)[text_offsets], rare_entries
    )
    return pa.StructArray.from_arrays([common_tokens, rare], ["common_tokens", "rare"])

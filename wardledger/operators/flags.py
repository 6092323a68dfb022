"""Join flags computed on a few columns back to wide rows, using bitmaps to avoid a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

from wardledger.operators.sets import union_all
from wardledger.workspace import checkpoint

# Maximum total size of the bitmaps for a broadcast join.
BROADCAST_BYTES = 48 << 20

# Each block covers 1,024 consecutive integers, stored as 16 words of 64 bits.
_BLOCK_SHIFT = 10
_WORD_SHIFT = 6
_WORDS = 2 ** (_BLOCK_SHIFT - _WORD_SHIFT)


def flag_rows(
    df: DataFrame,
    keys: Sequence[str],
    flag_dfs: Mapping[str, DataFrame],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a boolean column per entry in `flag_dfs`, true if that DataFrame has a match on `keys`.

    The last key column must be an integer; keys containing a null never match. The flagged keys
    are packed into one bitmap per block of consecutive integers. If the bitmaps are too large to
    broadcast, `df` is shuffled once by block, without a sort.
    """
    numeric_key = col(keys[-1]).cast("bigint")
    block_keys = [*map(col, keys[:-1]), shiftright(numeric_key, _BLOCK_SHIFT)]
    block_columns = [f"_block{index}" for index in range(len(block_keys))]
    bit_offset = pmod(numeric_key, 2**_WORD_SHIFT).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)

    def get_word_index(flag_index: int) -> Column:
        return (
            flag_index * _WORDS + pmod(shiftright(numeric_key, _WORD_SHIFT), _WORDS)
        ).cast("int")

    bits = union_all(
        flag_df.select(*block_keys, get_word_index(flag_index), bit_mask).toDF(
            *block_columns, "_word", "_bit"
        )
        for flag_index, flag_df in enumerate(flag_dfs.values())
    )
    words = [
        bit_or(when(col("_word") == index, col("_bit")).otherwise(0))
        for index in range(len(flag_dfs) * _WORDS)
    ]
    bitmaps = checkpoint(
        bits.groupBy(*block_columns).agg(array(*words).alias("_words"))
    )
    can_broadcast = bitmaps.count() * len(words) * 8 <= broadcast_bytes
    joined = df.join(
        bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash"),
        [block_key == col(name) for block_key, name in zip(block_keys, block_columns)],
        "left",
    )
    flags = {
        name: zeroifnull(get("_words", get_word_index(flag_index)).bitwiseAND(bit_mask))
        != 0
        for flag_index, name in enumerate(flag_dfs)
    }
    return joined.withColumns(flags).drop(*bitmaps.columns)

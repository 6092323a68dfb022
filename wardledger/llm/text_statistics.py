"""Document-level statistics for quality filtering of text in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.words import (
    Words,
    mix_hashes,
    split_words,
    sizes_to_offsets,
    valid_window_starts,
    window_hashes,
)

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Maps each word count statistic to the regex a word must contain a match for.
WORD_KINDS = {
    "n_letter_words": r"\pL",
    "n_upper_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_digit_words": r"\pN",
    "n_noisy_words": r"[!?#*$%&|<>=~^_+]{2}",
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute integer statistics for each text, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of characters matching `SYMBOLS`
    - `n_lines`, `n_dup_lines`: number of non-blank lines and how many duplicate an earlier line
    - `n_repeat_words`: number of words covered by an 8-gram that occurs more than once
    - `n_echo_words`: number of words identical to the preceding word
    - one word count per entry in `WORD_KINDS`
    """
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    n_lines, n_distinct_lines = _count_lines(texts)
    bigram_starts = valid_window_starts(words, 2)
    repeat_starts = bigram_starts[
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    ]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": np.bincount(words.owners[repeat_starts], minlength=len(words)),
        **{
            name: sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in WORD_KINDS.items()
        },
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.encode(line_lists.offsets.to_numpy(), line_lists.values)
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    is_non_blank = has_word.to_numpy(zero_copy_only=False)[lines.codes]
    vocab_size = len(lines.vocabulary)
    distinct_keys = np.unique((lines.owners * vocab_size + lines.codes)[is_non_blank])
    return lines.total(is_non_blank), np.bincount(
        distinct_keys // vocab_size, minlength=len(lines)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    # Salt each word's hash with its text index so that a single sort can handle all texts.
    hashes = mix_hashes(((words.owners << 32) + words.codes + 1).view(np.uint64))
    starts = valid_window_starts(words, REPEAT_WINDOW)
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeat_start = np.zeros(len(hashes) + REPEAT_WINDOW - 1, bool)
    is_repeat_start[
        starts[order[np.append(duplicates, duplicates + 1)]] + REPEAT_WINDOW - 1
    ] = True
    cumulative_starts = sizes_to_offsets(is_repeat_start)
    return words.total(
        cumulative_starts[REPEAT_WINDOW:] > cumulative_starts[:-REPEAT_WINDOW]
    )

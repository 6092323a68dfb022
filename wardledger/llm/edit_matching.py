"""Approximate passage matching by word-level edit distance.

A passage that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment unchanged. Edit distance is computed only around exact segment hits,
with the bit-parallel algorithm of Myers, "A fast bit-vector algorithm for approximate string
matching based on dynamic programming" (1999). There are no false negatives within k edits.
"""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.words import (
    Words,
    split_words,
    sizes_to_offsets,
    window_hashes,
    word_lists,
)

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_RAW_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_PREFILTER_BITS = 23


class Match(NamedTuple):
    """A span from `start` to `end` that is `distance` edits from the passage at index `passage`."""

    distance: int
    passage: int
    start: int
    end: int


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens, normalizing case, width and accent encoding."""
    words = split_words(texts)
    return words.expand(_normalize_and_split(words.vocabulary))


def _normalize_and_split(raw_words: pa.Array) -> pa.LargeListArray:
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_words, "NFKC"))
    # ß uppercases to SS, so fold it to "ss" for case-insensitive matching.
    normalized = pc.replace_substring(normalized, "ß", "ss")
    delimited = pc.replace_substring_regex(
        normalized, rf"({_UNSPACED_SCRIPT_PATTERN})|[^\pL\pN\pM]+", r" \1 "
    )
    return word_lists(delimited)


def find_closest_span(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = (full_mask + 1) >> 1
    # Vertical deltas: one bit per DP table row, set if it is +1 or -1 relative to the row above.
    vert_pos, vert_neg = full_mask, 0
    best_distance = distance = len(pattern)
    best_end = 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        if distance < best_distance:
            best_distance, best_end = distance, end
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
    return best_distance, best_end


class PassageIndex:
    """Hash index of passage segments. A passage of n words allows n * `error_rate` edits."""

    def __init__(self, passages: pa.Array, error_rate: float) -> None:
        if not 0 <= error_rate < 1:
            raise ValueError("the error rate must be at least 0 and below 1")
        tokens = tokenize_normalized(passages)
        self._words = tokens.hashes()
        self._offsets = tokens.offsets
        self._budgets = (tokens.counts * error_rate + 1e-9).astype(np.int64)

        n_segments = np.minimum(self._budgets + 1, tokens.counts)
        passage_ids = np.repeat(np.arange(len(tokens)), n_segments)
        segment_ids = (
            np.arange(len(passage_ids)) - sizes_to_offsets(n_segments)[passage_ids]
        )
        starts = segment_ids * tokens.counts[passage_ids] // n_segments[passage_ids]
        widths = (segment_ids + 1) * tokens.counts[passage_ids] // n_segments[
            passage_ids
        ] - starts
        self._widths = np.unique(widths).tolist()
        keys = np.zeros(len(passage_ids), np.uint64)
        for width in self._widths:
            positions = (self._offsets[passage_ids] + starts)[widths == width]
            keys[widths == width] = window_hashes(self._words, width)[positions]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._passage = passage_ids[order]
        self._start = starts[order]
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[_prefilter_slots(keys)] = True

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return the first best match of each passage found in each text, sorted by distance.

        Spans are aligned to whitespace boundaries, and offsets are in code points.
        """
        raw_words = split_words(texts)
        vocab_tokens = _normalize_and_split(raw_words.vocabulary)
        tokens = raw_words.expand(vocab_tokens)
        token_counts = pc.list_value_length(vocab_tokens).to_numpy()
        hashes = tokens.hashes()
        results = [[] for _ in range(len(tokens))]
        for text_id, hits in groupby(
            self._hits(hashes), lambda hit: tokens.owners[hit[0]]
        ):
            start, end = tokens.offsets[text_id : text_id + 2].tolist()
            positions_by_range = defaultdict(list)
            for position, lo, hi in hits:
                positions_by_range[lo, hi].append(position - start)
            if matches := sorted(self._verified(positions_by_range, hashes[start:end])):
                codes = raw_words.codes[
                    slice(*raw_words.offsets[text_id : text_id + 2])
                ]
                results[text_id] = _to_code_point_offsets(
                    matches, texts[text_id].as_py(), token_counts[codes]
                )
        return results

    def _hits(self, hashes: np.ndarray) -> list[list[int]]:
        """Return each hit's start position and the index range of the segments that match there."""
        hits = []
        for width in self._widths:
            window_keys = window_hashes(hashes, width)
            positions = np.flatnonzero(self._screen[_prefilter_slots(window_keys)])
            lo = np.searchsorted(self._keys, window_keys[positions], "left")
            hi = np.searchsorted(self._keys, window_keys[positions], "right")
            hits += np.stack([positions, lo, hi], axis=1)[lo < hi].tolist()
        return sorted(hits)

    def _verified(
        self, hits: dict[tuple, list[int]], hashes: np.ndarray
    ) -> Iterator[Match]:
        hits_by_passage = defaultdict(list)
        for (lo, hi), positions in hits.items():
            for segment in range(lo, hi):
                hits_by_passage[int(self._passage[segment])].append(
                    (int(self._start[segment]), positions)
                )
        for passage_id, segment_hits in hits_by_passage.items():
            pattern = self._words[
                self._offsets[passage_id] : self._offsets[passage_id + 1]
            ].tolist()
            max_edits = int(self._budgets[passage_id])
            starts = {
                pos - offset - max_edits
                for offset, positions in segment_hits
                for pos in positions
            }
            candidates = (
                (find_closest_span(pattern, hashes[start:end].tolist()), start)
                for start, end in _merge_windows(
                    sorted(starts), len(pattern) + 2 * max_edits
                )
            )
            distance, end = min(
                (edits, start + end) for (edits, end), start in candidates
            )
            if distance <= max_edits:
                # Repeat the search backwards from the match end to find its start.
                reversed_window = hashes[:end][::-1][: len(pattern) + distance].tolist()
                yield Match(
                    distance,
                    passage_id,
                    end - find_closest_span(pattern[::-1], reversed_window)[1],
                    end,
                )


def _to_code_point_offsets(
    matches: list[Match], text: str, token_counts: np.ndarray
) -> list[Match]:
    """Convert token offsets to code point offsets in `text`, given each raw word's token count."""
    cumulative_counts = np.cumsum(token_counts)
    spans = np.fromiter(
        map(re.Match.span, _RAW_WORD_PATTERN.finditer(text)), (np.int64, 2)
    )

    def get_span(token_index: int) -> list[int]:
        return spans[np.searchsorted(cumulative_counts, token_index, "right")].tolist()

    return [
        m._replace(start=get_span(m.start)[0], end=get_span(m.end - 1)[1])
        for m in matches
    ]


def _prefilter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _merge_windows(starts: list[int], width: int) -> list[list[int]]:
    """Merge overlapping windows of `width` at the sorted `starts` so no word is scanned twice."""
    windows = []
    for start in starts:
        if windows and start <= windows[-1][1]:
            windows[-1][1] = start + width
        else:
            windows.append([max(start, 0), start + width])
    return windows

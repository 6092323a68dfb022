"""Batch tokenization that encodes each distinct word only once.

Texts are split at word boundaries: before a space, or between a letter and a punctuation mark.
Pre-tokens of word-level and byte-level tokenizers never span these boundaries, so tokenizing the
chunks independently gives the same tokens as tokenizing the whole text. SentencePiece models may
merge letters with punctuation, so their input is only split before spaces.
"""

import os
import re
import string
import struct
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardledger.llm.words import Words, sizes_to_offsets

ID_BYTES = 4

# LRU cache limits per Python worker. Only short chunks and pre-tokens are cached.
CHUNK_CACHE_SIZE = 1 << 14
PRE_TOKEN_CACHE_SIZE = 1 << 17
MAX_CACHED_LENGTH = 32

_LATIN_END = 0x180
_PROBE_TEXT = "It's 12.5%  more,\n \tsaid Zoë -- McKay twice.   Yes " + " ".join(
    f"word{mark}s" for mark in string.punctuation
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast the tokenizer file at `path` for use with `load_tokenizer`.

    A `.model` file is read as a SentencePiece model, and any other file as `tokenizers` JSON.
    """
    content = Path(path).read_bytes()
    definition = content if Path(path).suffix == ".model" else content.decode()
    load_tokenizer(definition).check_supported()
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str | bytes) -> "ChunkedTokenizer":
    """Load a tokenizer from JSON or a binary model, caching it across a worker's tasks."""
    return (
        JsonTokenizer(definition)
        if isinstance(definition, str)
        else SentencePieceTokenizer(definition)
    )


class ChunkedTokenizer(ABC):
    """Base class for tokenizers that pre-tokenize texts, then encode each pre-token to IDs."""

    def __init__(self) -> None:
        self._known_ids = _memoize_batched(self.piece_ids, PRE_TOKEN_CACHE_SIZE)

    @abstractmethod
    def check_supported(self) -> None:
        """Raise `ValueError` if splitting at word boundaries could change the tokenization."""

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split `texts` into pre-tokens."""

    @abstractmethod
    def piece_ids(self, pre_token: str) -> bytes:
        """Return the token IDs of one pre-token, packed as little-endian uint32 values."""

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as in `piece_ids`."""
        pre_tokens = self.pre_tokens(texts)
        packed_ids = pa.array(self._known_ids(pre_tokens.vocabulary), pa.large_binary())
        return _concatenate(packed_ids.take(pre_tokens.codes), pre_tokens.offsets)

    def _encode(self, text: str) -> list[int]:
        return np.frombuffer(self.ids(pa.array([text]))[0].as_py(), "<u4").tolist()


class SentencePieceTokenizer(ChunkedTokenizer):
    """Chunked equivalent of `SentencePieceProcessor.encode(text)`.

    A pre-token is a word with its leading spaces. The first word gets the model's dummy prefix.
    """

    _SPACE_MARK = "▁"
    # SentencePiece prepends a space to its input, so encode each pre-token after a dummy word.
    _FIRST_WORD = "a"

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        self._library = SentencePieceProcessor(model_proto=definition)
        self._first_word_ids = len(self._library.encode(self._FIRST_WORD))

    def check_supported(self) -> None:
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        spans_words = any(
            self._SPACE_MARK in piece.lstrip(self._SPACE_MARK) for piece in pieces
        )
        if spans_words or self._encode(_PROBE_TEXT) != self._library.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "the model must split at word ends and put a space before a text"
            )

    def pre_tokens(self, texts: pa.Array) -> Words:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return _split_into_chunks(prefixed, ends_word=np.zeros(256, bool))

    def piece_ids(self, pre_token: str) -> bytes:
        return _pack_ids(
            self._library.encode(self._FIRST_WORD + pre_token)[self._first_word_ids :]
        )


class JsonTokenizer(ChunkedTokenizer):
    """Chunked equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    Truncation is disabled. Each added token is treated as a single pre-token.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._normalizer = self._library.normalizer
        self._splitter = self._library.pre_tokenizer
        if self._splitter is None:
            raise ValueError("the tokenizer has no pre-tokens")
        added_tokens = self._library.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        delimiters = set(string.punctuation) - set("'_").union(*self._special_ids)
        self._ends_word = np.array([chr(byte) in delimiters for byte in range(256)])
        # Precompute how each Latin letter and a leading space are represented in a pre-token.
        by_char = {chr(code): self._split(chr(code)) for code in range(_LATIN_END)}
        self._letters = "".join(
            c for c in by_char if c.isalpha() and len(by_char[c]) == 1
        )
        char_map = ["".join(pre_tokens) for pre_tokens in by_char.values()]
        char_map[ord(" ")] = "".join(self._split(" a")).removesuffix("a")
        self._spelling = pa.array(char_map, pa.large_string())
        self._known_pre_tokens = _memoize_batched(self._split, CHUNK_CACHE_SIZE)

    def check_supported(self) -> None:
        has_unsupported_token = any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.content.isalpha()
            or " " in token.content
            or (token.normalized and self._normalizer is not None)
            for token in self._library.get_added_tokens_decoder().values()
        )
        probe = f"{_PROBE_TEXT} {self._letters}"
        expected_ids = self._library.encode(probe, add_special_tokens=False).ids
        if has_unsupported_token or self._encode(probe) != expected_ids:
            raise ValueError(
                "the tokenizer must split at word ends and have plain added tokens"
            )

    def pre_tokens(self, texts: pa.Array) -> Words:
        chunks = _split_into_chunks(texts, self._ends_word)
        # Fast path: most chunks are a Latin word, which is one pre-token and needs no library call.
        is_word = pc.match_substring_regex(chunks.vocabulary, f"^ ?[{self._letters}]+$")
        words = self._spell(chunks.vocabulary.filter(is_word))
        word_splits = pa.LargeListArray.from_arrays(np.arange(len(words) + 1), words)
        other_splits = self._known_pre_tokens(
            chunks.vocabulary.filter(pc.invert(is_word))
        )
        word_mask = is_word.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                word_mask, np.cumsum(word_mask), len(words) + np.cumsum(~word_mask)
            )
            - 1
        )
        splits = pa.concat_arrays(
            [word_splits, pa.array(other_splits, word_splits.type)]
        )
        return chunks.expand(splits.take(indices))

    def piece_ids(self, pre_token: str) -> bytes:
        if pre_token in self._special_ids:
            return _pack_ids([self._special_ids[pre_token]])
        return _pack_ids([piece.id for piece in self._model.tokenize(pre_token)])

    def _split(self, chunk: str) -> tuple[str, ...]:
        pre_tokens = []
        for part in self._special.split(chunk):
            if part in self._special_ids:
                pre_tokens.append(part)
            elif part:
                text = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    token for token, _ in self._splitter.pre_tokenize_str(text)
                ]
        return tuple(pre_tokens)

    def _spell(self, words: pa.Array) -> pa.Array:
        concatenated = _concatenate(words, np.array([0, len(words)]))[0].as_py()
        mapped_chars = self._spelling.take(
            np.frombuffer(concatenated.encode("utf-16-le"), "<u2")
        )
        return _concatenate(
            mapped_chars, sizes_to_offsets(pc.utf8_length(words).to_numpy())
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _memoize_batched(
    func: Callable[[str], object], cache_size: int
) -> Callable[[pa.Array], list]:
    """Wrap `func` to map over an array of words, with an LRU cache for short words."""
    cached_func = lru_cache(maxsize=cache_size)(func)
    return lambda words: [
        cached_func(word) if len(word) <= MAX_CACHED_LENGTH else func(word)
        for word in words.to_numpy(zero_copy_only=False)
    ]


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the offsets and data buffer of a large string or large binary array."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset), data


def _concatenate(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive `group_offsets` without copying the data."""
    offsets, data = _get_offsets_and_data(values)
    buffers = [None, pa.py_buffer(offsets[group_offsets]), data]
    return pa.Array.from_buffers(values.type, len(group_offsets) - 1, buffers)


def _split_into_chunks(texts: pa.Array, ends_word: np.ndarray) -> Words:
    """Split texts at word boundaries by building new offsets into their UTF-8 buffer."""
    offsets, data = _get_offsets_and_data(texts.cast(pa.large_string()))
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets - offsets[0]] = True

    # Never split a whitespace run. Non-ASCII whitespace is two bytes with lead byte C2, or three
    # bytes with lead byte E1-E3.
    spaces = np.flatnonzero(content[3:] == 0x20) + 3
    lead_bytes = content[spaces - 3]
    follows_non_space = (content[spaces - 1] > 0x20) & (content[spaces - 2] != 0xC2)
    is_boundary[
        spaces[follows_non_space & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))]
    ] = True

    delimiters = np.flatnonzero(ends_word[content[1:]]) + 1
    prev_lower = content[delimiters - 1] | 0x20
    is_boundary[delimiters[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True

    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return Words.encode(np.searchsorted(boundaries, offsets), chunks)

"""Vectorised word tokenization and hashing for text batches, without a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    to_rank_keys,
    remaining_lengths,
    sliding_argmin,
    segment_sums,
)


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables for the two tokenization modes: split on whitespace, or split on non-alphanumeric
# ASCII characters. Both are applied after lowercasing A-Z.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Return UTF-8 bytes and offsets for non-null texts, each padded with `before` and `after`."""
    pad = [pa.scalar(value, pa.large_string()) for value in (before, after, "")]
    padded = pc.binary_join_element_wise(
        pad[0], texts.cast(pa.large_string()), *pad[1:]
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 data and offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def overlapping_int_view(data: bytes, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padded past the end of `data`."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


class RollingHash:
    """64-bit hashes of any range of a hash sequence, computed from polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
        self._inverse = np.cumprod(np.full(len(hashes), _INVERSE_BASE, np.uint64))
        self._prefix = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._prefix[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open, non-empty range."""
        return mix64(
            (self._prefix[ends] - self._prefix[starts]) * self._inverse[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of `length` elements, indexed by start position."""
        window_sums = self._prefix[length:] - self._prefix[:-length]
        return mix64(window_sums * self._inverse[: len(window_sums)])


class Selection(NamedTuple):
    """Selected word positions, each with the `first` and `last` start of a window selecting it."""

    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


class TokenizedTexts:
    """The words in a batch of texts, lowercased (A-Z) and indexed consecutively across texts.

    `offsets` holds the index of each text's first word and `counts` holds its word count.
    `starts` and `ends` are the words' byte offsets in `data`, where a space follows every text.
    """

    def __init__(self, texts: pa.Array, byte_table: bytes):
        self.data, self.byte_offsets = text_bytes(texts, after=" ")
        self._folded = self.data.lower()
        is_word_byte = np.frombuffer(b"\0" + self._folded.translate(byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        chunks = overlapping_int_view(self._folded, "<u8")
        lengths = self.ends - self.starts
        hashes = chunks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = chunks[self.starts[word_idx] + tail_offsets]
        tails &= _BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
        tails += tail_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_words] += segment_sums(
            mix64(tails), lengths_to_offsets(tail_counts)
        )
        return mix64(hashes)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each given word and its position within that row."""
        rows = segment_indices(self.offsets, positions)
        return rows, positions - self.offsets[rows]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all `length`-word windows that fit within one text."""
        return np.flatnonzero(remaining_lengths(self.offsets) >= length)

    def minimisers(
        self, grams: np.ndarray, gram_words: int, window_words: int
    ) -> Selection:
        """Select each window's minimum n-gram. Identical windows always select the same one."""
        starts = self.window_starts(window_words)
        argmins = sliding_argmin(to_rank_keys(grams), window_words - gram_words + 1)[
            starts
        ]
        bounds = np.append(np.flatnonzero(run_start_mask(argmins)), len(argmins))
        return Selection(
            argmins[bounds[:-1]], starts[bounds[:-1]], starts[bounds[1:] - 1]
        )

    def strings(self, first: np.ndarray, last: np.ndarray | None = None) -> pa.Array:
        """Return the lowercased words at `first`, or the text from `first` through `last`."""
        starts = self.starts[first]
        lengths = self.ends[first if last is None else last] - starts
        data = np.frombuffer(self._folded, np.uint8)[concat_ranges(starts, lengths)]
        return string_array(data, lengths_to_offsets(lengths))

    def code_points(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given words within their texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        text_starts = self.byte_offsets[segment_indices(self.offsets, positions)]
        byte_positions = np.stack(
            [text_starts, self.starts[positions], self.ends[positions]]
        )
        origin, start, end = byte_positions - np.searchsorted(
            continuations, byte_positions
        )
        return start - origin, end - origin

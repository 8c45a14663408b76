"""Vectorized 64-bit hashing of words, lines and n-grams for batches of UTF-8 texts."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.kernels import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each output bit depends on all input bits."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` integer starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span by summing position-salted hashes of its 8-byte chunks."""
    n_chunks = (sizes + 7) >> 3
    chunk_bounds = ragged.sizes_to_bounds(n_chunks)
    pos = np.repeat(starts - 8 * chunk_bounds[:-1], n_chunks) + np.arange(
        0, 8 * chunk_bounds[-1], 8
    )
    remaining = np.repeat(starts + sizes, n_chunks) - pos
    chunks = sliding_integers(data, "<u8")[pos] & _LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    return np.add.reduceat(
        mix64(chunks ^ remaining.view(np.uint64) * _GOLDEN_GAMMA), chunk_bounds[:-1]
    )


class Hashes(NamedTuple):
    """A ragged array of hashes (of words, lines, etc.) for each text, in order of occurrence."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def windows(self, width: int) -> "Hashes":
        """Hash every n-gram of ``width`` consecutive items within each text."""
        ngram_hashes = self.values
        for offset in range(1, width):
            ngram_hashes = mix64(ngram_hashes[:-1]) + self.values[offset:]
        counts = np.maximum(self.counts - width + 1, 0)
        return Hashes(
            ngram_hashes[self.window_starts(width)], ragged.sizes_to_bounds(counts)
        )

    def distinct(self) -> "Hashes":
        """Return the sorted, deduplicated hashes of each text."""
        values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, bool)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[self.bounds] = True
        return Hashes(values[is_new[:-1]], ragged.sizes_to_bounds(is_new)[self.bounds])

    def repeated(self) -> np.ndarray:
        """Return a mask of the items that occur more than once in their text."""
        salted = (
            self.values
            + ragged.parent_indices(self.bounds).view(np.uint64) * _GOLDEN_GAMMA
        )
        order = np.argsort(salted)
        dup_positions = np.flatnonzero(np.diff(salted[order]) == 0)
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[dup_positions]] = is_duplicate[order[dup_positions + 1]] = (
            True
        )
        return is_duplicate


class TextBuffer:
    """A batch of texts concatenated into one buffer, each terminated by a newline.

    Whitespace is the space character and ASCII 9 to 13; a word is a run of non-whitespace bytes.
    """

    def __init__(self, column: pa.Array, ascii_lower: bool = False):
        column = pc.ascii_lower(column) if ascii_lower else column
        terminated = pc.binary_join_element_wise(column.cast(pa.string()), "", "\n")
        self.data, self.bounds = ragged.from_binary(terminated)

    @cached_property
    def _in_word(self) -> np.ndarray:
        return (self.data != 32) & (self.data - 9 > 4)

    @cached_property
    def _word_edges(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self._in_word, prepend=False))

    def n_words(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._word_edges, self.bounds)) // 2

    @cached_property
    def words(self) -> Hashes:
        return self._hashed(self._word_edges[::2], self._word_edges[1::2])

    def tokens(self) -> Hashes:
        """Return token hashes, splitting words between alphanumerics and ASCII punctuation."""
        data = self.data
        is_alphanumeric = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data >= 128)
        char_class = self._in_word.view(np.uint8) + is_alphanumeric
        edges = ragged.run_bounds(char_class)
        token_idx = np.flatnonzero(self._in_word[edges[:-1]])
        return self._hashed(edges[token_idx], edges[token_idx + 1])

    def lines(self) -> Hashes:
        """Return the hashes of the non-blank lines."""
        line_bounds = np.concatenate([[0], np.flatnonzero(self.data == 10) + 1])
        nonblank = np.flatnonzero(
            np.diff(np.searchsorted(self._word_edges, line_bounds))
        )
        return self._hashed(line_bounds[nonblank], line_bounds[nonblank + 1] - 1)

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        counts = np.zeros((len(self.bounds) - 1, 256), np.int32)
        for row, start, end in zip(
            counts, self.bounds[:-1].tolist(), self.bounds[1:].tolist()
        ):
            row[:] = np.bincount(self.data[start : end - 1], minlength=256)
        return counts

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        return self._byte_counts[:, list(byte_values)].sum(axis=1, dtype=np.int64)

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> Hashes:
        hashes = span_hashes(self.data, starts, ends - starts)
        return Hashes(hashes, np.searchsorted(starts, self.bounds))

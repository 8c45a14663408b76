"""Wavelet matrix over one shard's token ids, supporting access, rank and select without decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class BitPlane:
    """Bit vector of ``size`` bits packed into 64-bit words, with O(1) rank and O(log n) select."""

    words: np.ndarray
    size: int

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.int64) - popcounts

    @cached_property
    def n_zeros(self) -> int:
        return self.size - int(self.rank(np.array([self.size]))[0])

    def all_bits(self) -> np.ndarray:
        bits = np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        )
        return bits.view(bool)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        remaining_bits = self.words[word_idx] if bit else ~self.words[word_idx]
        positions = 64 * word_idx
        ranks = ranks - prefix_counts[word_idx]
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(remaining_bits & np.uint64((1 << width) - 1))
            in_upper_half = ranks >= lower_count
            positions = positions + in_upper_half * width
            ranks = ranks - in_upper_half * lower_count
            remaining_bits = np.where(
                in_upper_half, remaining_bits >> width, remaining_bits
            )
        return positions

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, where zeros sort before ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)


@dataclass(frozen=True)
class WaveletMatrix:
    """Token id sequence stored as one bit plane per code bit, most significant bit first.

    An id's code is its index in ``alphabet``, which lists the distinct ids by descending frequency.
    This minimises the number of planes and keeps the upper ones sparse, so they compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            packed = np.zeros(8 * (len(ids) // 64 + 1), np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(bits, bitorder="little")
            planes.append(BitPlane(packed.view("<u8"), len(ids)))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    @classmethod
    def from_bytes(
        cls, alphabet: np.ndarray, content: bytes, size: int
    ) -> WaveletMatrix:
        plane_words = np.frombuffer(content, "<u8").reshape(-1, size // 64 + 1)
        return cls(alphabet, [BitPlane(words, size) for words in plane_words])

    def to_bytes(self) -> bytes:
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def decode(self) -> np.ndarray:
        """Decode the full id sequence by inverting each plane's partitioning, last plane first."""
        codes = np.zeros(self.planes[0].size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.all_bits()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            restored_codes[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << shift)
            codes = restored_codes
        return self.alphabet.astype(np.uint32)[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = plane.follow(positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._sink(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._sink(token, np.array([0, self.planes[0].size])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _sink(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.follow(positions, bit)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        return list(zip(self.planes, map(int, f"{code:0{len(self.planes)}b}")))

"""Shingling, MinHash LSH banding, and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from daybook.llm.kernels import ragged
from daybook.llm.kernels.texts import Hashes, TextBuffer, mix64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``min_percent``. The band and sketch filters are each sized for a false negative
    rate below ``miss_rate`` at exactly that threshold. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_rows: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.min_percent < 100
        ):
            raise ValueError(
                "Shingles and bands must not be empty, and min_percent must be 1 to 99"
            )

    @cached_property
    def n_bands(self) -> int:
        p_collision = (self.min_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-p_collision))

    @cached_property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    @cached_property
    def sketch_bits(self) -> int:
        return max(64, 1 << (4 * self.n_samples - 1).bit_length())

    @cached_property
    def max_odd_bits(self) -> int:
        """Maximum Hamming distance expected between the sketches of a pair at the threshold.

        The number of differing MinHash values is binomial. Each flips one bit in each sketch, and
        m flips leave n/2 * (1 - exp(-2m/n)) of n bits odd on average. The square root term adds a
        margin for variance.
        """
        n = self.n_samples
        p_diff = 1 - self.min_percent / 100
        p_tail, k = 0.0, n + 1
        while p_tail < self.miss_rate:
            k -= 1
            log_binom = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            p_tail += math.exp(
                log_binom + k * math.log(p_diff) + (n - k) * math.log1p(-p_diff)
            )
        expected_odd_bits = (
            -self.sketch_bits / 2 * math.expm1(-4 * k / self.sketch_bits)
        )
        return math.ceil(expected_odd_bits + math.sqrt(2 * (2 * k - expected_odd_bits)))

    def shingle_sets(self, texts: pa.Array) -> Hashes:
        """Return the sorted, distinct shingle hashes of each text.

        Texts with at least one word but fewer than ``shingle_words`` are padded to one shingle.
        """
        words = TextBuffer(texts, ascii_lower=True).words
        pad_sizes = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded_values = np.insert(
            words.values, np.repeat(words.bounds[1:], pad_sizes), 0
        )
        padded_words = Hashes(
            padded_values, ragged.sizes_to_bounds(words.counts + pad_sizes)
        )
        return padded_words.windows(self.shingle_words).distinct()

    def samples(self, shingles: Hashes) -> np.ndarray:
        """Compute one MinHash signature row per set, salting each minimum by its permutation."""
        seeds = mix64(np.arange(self.n_samples, dtype=np.uint64))
        elements = shingles.values.astype(np.uint32) | np.uint32(1)
        nonempty = np.flatnonzero(shingles.counts)
        starts = shingles.bounds[nonempty]
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((self.n_samples, len(shingles.counts)), np.uint64)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | np.uint32(1)):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, permuted), starts
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(-1, self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compress each signature to a bitmap with the parity of the number of values per bit."""
        parities = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        rows = np.arange(len(signatures))[:, None]
        np.bitwise_xor.at(
            parities, (rows, (signatures % self.sketch_bits).view(np.int64)), 1
        )
        return np.packbits(parities, axis=1).view(np.uint64)

    def reach_threshold(
        self, sets: Hashes, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to the query meets the threshold."""
        query = sets.values[sets.bounds[query_idx] : sets.bounds[query_idx + 1]]
        sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
        hashes = sets.values[ragged.concat_ranges(sets.bounds[candidates], sizes)]
        in_query = query.take(np.searchsorted(query, hashes), mode="clip") == hashes
        intersection_sizes = ragged.segment_sums(
            in_query, ragged.sizes_to_bounds(sizes)
        )
        return 100 * intersection_sizes >= self.min_percent * (
            len(query) + sizes - intersection_sizes
        )

    def forests(
        self,
        sketches: np.ndarray,
        bounds: np.ndarray,
        verify: Callable[[int, np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Find connected components of similar sketches in each tile and return each row's root.

        The root is the first row of the component. The search only compares against unvisited rows,
        so groups of duplicates take linear time.
        """
        roots = np.arange(len(sketches))
        for start, end in pairwise(bounds.tolist()):
            stack, unvisited = [], np.arange(start, end)
            while len(unvisited):
                if not stack:
                    stack, unvisited = [unvisited[0]], unvisited[1:]
                row = stack.pop()
                hamming_dists = np.bitwise_count(
                    sketches[unvisited] ^ sketches[row]
                ).sum(axis=1)
                is_match = hamming_dists <= self.max_odd_bits
                if is_match.any():
                    if verify:
                        is_match[is_match] = verify(row, unvisited[is_match])
                    roots[unvisited[is_match]] = roots[row]
                    stack += unvisited[is_match].tolist()
                    unvisited = unvisited[~is_match]
        return roots

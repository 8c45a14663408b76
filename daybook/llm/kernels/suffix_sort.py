"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts suffixes to a shallow depth, eight bytes at a time. Groups that are still
tied share a long prefix and are sorted with blind tries, which compare each suffix in full only once
and otherwise inspect just the branching bits. Groups too large for a trie stay in the quicksort
until they are small enough.
"""

import numpy as np

from daybook.llm.kernels import ragged
from daybook.llm.kernels.texts import sliding_integers

_SHALLOW_WORDS = 2
_TRIE_SIZE = 32


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` in each bucket by their first ``depth`` (8 or more) bytes.

    Returns the suffix array as indices into ``starts``, and a mask of the entries that differ from
    their predecessor within that depth. The sort is stable.
    """
    words = sliding_integers(data, ">u8").astype(np.uint64)
    # The last word overlaps the previous one so that it ends exactly at ``depth``.
    offsets = np.minimum(np.arange(0, depth, 8), depth - 8)
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts), bool)
    is_boundary[bounds[:-1]] = True
    tied = _multikey_quicksort(words, offsets, starts, order, is_boundary)
    if len(tied):
        tries = _BlindTries(
            words, offsets[_SHALLOW_WORDS:], starts[order[tied]], is_boundary[tied]
        )
        _reorder_by_rank(order, is_boundary, tied, tries.leaf_ranks())
    return order, is_boundary


def _multikey_quicksort(
    words: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_boundary: np.ndarray,
) -> np.ndarray:
    """Run three-way partitioning passes on all groups; return the positions left for the tries."""
    is_deferred = np.zeros(len(order), bool)
    positions = np.arange(len(order))
    level = np.zeros(len(order), np.int64)
    while True:
        group_starts = np.flatnonzero(is_boundary[positions])
        sizes = np.diff(group_starts, append=len(positions))
        group_levels = level[group_starts]
        is_tied = (sizes > 1) & (group_levels < len(offsets))
        use_trie = is_tied & (group_levels >= _SHALLOW_WORDS) & (sizes <= _TRIE_SIZE)
        is_deferred[positions[np.repeat(use_trie, sizes)]] = True
        is_active = is_tied & ~use_trie
        if not is_active.any():
            return np.flatnonzero(is_deferred)
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        level = np.repeat(group_levels[is_active], sizes)

        keys = words[starts[order[positions]] + offsets[level]]
        pivots = np.repeat(keys[np.cumsum(sizes) - sizes // 2 - 1], sizes)
        ranks = (
            np.repeat(np.arange(0, 3 * len(sizes), 3), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        level += (keys == pivots)[
            _reorder_by_rank(order, is_boundary, positions, ranks)
        ]


def _reorder_by_rank(
    order: np.ndarray, is_boundary: np.ndarray, positions: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at ``positions`` by rank in place and return the permutation applied."""
    permutation = np.argsort(ranks, kind="stable")
    order[positions] = order[positions[permutation]]
    is_boundary[positions[ragged.run_bounds(ranks[permutation])[:-1]]] = True
    return permutation


class _BlindTries:
    """One binary Patricia trie per group, with the n-th suffix of every group inserted as a batch.

    Inserting suffix s creates at most one internal node, with index s. It tests ``bit[s]`` and has
    children ``links[2s]`` and ``links[2s + 1]``; a negative link ~s is the leaf for suffix s. The
    first suffix of a group creates no internal node, so its slot stores the root pointer.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        is_boundary: np.ndarray,
    ):
        self.words = words
        self.offsets = offsets
        self.starts = starts
        group_starts = np.flatnonzero(is_boundary)
        sizes = np.diff(group_starts, append=len(starts))
        self.root_slot = np.repeat(2 * group_starts, sizes)
        self.bit = np.zeros(len(starts), np.int64)
        self.links = np.zeros(2 * len(starts), np.int64)
        self.links[2 * group_starts] = ~group_starts
        for n in range(1, sizes.max()):
            group_starts = group_starts[sizes > n]
            sizes = sizes[sizes > n]
            self._insert(group_starts + n)

    def leaf_ranks(self) -> np.ndarray:
        """Return ranks that order suffixes by group and then leaf. Equal suffixes share a rank."""
        _, paths = self._descend(np.arange(len(self.starts)))
        return self.root_slot << _TRIE_SIZE | paths

    def _insert(self, suffixes: np.ndarray) -> None:
        leaves = ~self.links[self._descend(suffixes)[0]]
        suffix_pos, leaf_pos = (
            self.starts[idx, None] + self.offsets for idx in (suffixes, leaves)
        )
        mismatches = self.words[suffix_pos] ^ self.words[leaf_pos]
        word_idx = np.argmax(mismatches != 0, axis=1)
        mismatch = mismatches[np.arange(len(suffixes)), word_idx]
        is_new = mismatch != 0
        suffixes, word_idx, mismatch = (
            suffixes[is_new],
            word_idx[is_new],
            mismatch[is_new],
        )
        for shift in (1, 2, 4, 8, 16, 32):
            mismatch |= mismatch >> shift
        self.bit[suffixes] = branch_bits = 64 * (word_idx + 1) - np.bitwise_count(
            mismatch
        )

        slots, _ = self._descend(suffixes, branch_bits)
        direction = self._bits(suffixes, branch_bits)
        self.links[2 * suffixes + direction] = ~suffixes
        self.links[2 * suffixes + 1 - direction] = self.links[slots]
        self.links[slots] = suffixes

    def _descend(
        self, suffixes: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse to each suffix's leaf or stop bit; return the slots and bit-encoded paths."""
        slots = self.root_slot[suffixes]
        paths = np.zeros(len(suffixes), np.int64)
        active = np.arange(len(suffixes))
        for height in reversed(range(_TRIE_SIZE)):
            nodes = self.links[slots[active]]
            should_descend = nodes >= 0
            if stop_bits is not None:
                should_descend &= self.bit[nodes] < stop_bits[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            if not len(active):
                break
            direction = self._bits(suffixes[active], self.bit[nodes])
            slots[active] = 2 * nodes + direction
            paths[active] |= direction << height
        return slots, paths

    def _bits(self, suffixes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        words = self.words[self.starts[suffixes] + self.offsets[bit_positions >> 6]]
        return words.view(np.int64) >> (63 - (bit_positions & 63)) & 1

"""Minimum bin slack packing: fill one window at a time, minimizing its unused capacity."""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence

# A slice of an item: (item index, start offset, length).
Part = tuple[int, int, int]


def pack_windows(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items of length 1 to ``capacity`` into windows, yielding each window's item indices.

    Each window starts with the longest remaining item, since long items are the hardest to place,
    and is completed by subset sum. The resulting length pattern is reused while enough items remain.
    """
    by_length = defaultdict(list)
    for item_idx, length in enumerate(lengths):
        by_length[length].append(item_idx)
    remaining_lengths = sorted(by_length)
    while remaining_lengths:
        pattern = _fullest_pattern(by_length, remaining_lengths, capacity)
        for _ in range(
            min(len(by_length[length]) // count for length, count in pattern.items())
        ):
            yield [by_length[length].pop() for length in pattern.elements()]
        for length in pattern:
            if not by_length[length]:
                del remaining_lengths[bisect_right(remaining_lengths, length) - 1]


def fill_underfull_windows(
    windows: list[list[Part]], capacity: int, min_size: int
) -> Iterator[list[Part]]:
    """Fill windows below ``min_size``, fullest first, by splitting items from the emptiest ones."""

    def size(window: list[Part]) -> int:
        return sum(length for _, _, length in window)

    yield from (window for window in windows if size(window) >= min_size)
    underfull = deque(
        sorted((list(w) for w in windows if size(w) < min_size), key=size)
    )
    while underfull:
        window = underfull.pop()
        slack = capacity - size(window)
        while slack and underfull:
            item_idx, start, length = underfull[0].pop()
            moved_length = min(length, slack)
            window.append((item_idx, start, moved_length))
            slack -= moved_length
            if moved_length < length:
                underfull[0].append(
                    (item_idx, start + moved_length, length - moved_length)
                )
            elif not underfull[0]:
                underfull.popleft()
        yield window


def _fullest_pattern(
    by_length: dict[int, list[int]], lengths: list[int], capacity: int
) -> Counter:
    """Return the number of items of each length to pack into the next window.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if the items tried so far
    can sum to s. Items of equal length are tried in batches of 1, 2, 4 and so on (binary
    decomposition), which covers every possible count.
    """
    pattern = Counter(lengths[-1:])
    slack = capacity - lengths[-1]
    reachable = 1
    slack_mask = (2 << slack) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, slack))):
        length, batch_size = lengths[i], 1
        n_available = min(len(by_length[length]) - pattern[length], slack // length)
        while batch_size := min(batch_size, n_available):
            history.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & slack_mask
            n_available = n_available - batch_size
            batch_size = 2 * batch_size
        if reachable >> slack:
            break

    target_sum = reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(history):
        if not prev_reachable >> target_sum & 1:
            pattern[length] += batch_size
            target_sum -= length * batch_size
    return pattern

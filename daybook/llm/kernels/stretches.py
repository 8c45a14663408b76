"""Minimizer-based text segmentation that assigns identical windows to the same bucket.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is its ``anchor``-byte substring
with the smallest hash, taking the leftmost on ties. The anchor depends only on the window's bytes,
and adjacent windows usually share it. A segment is a run of windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm.kernels import ragged
from daybook.llm.kernels.texts import sliding_integers, span_hashes

_MULTIPLIER = np.uint32(0x9E3779B1)


class Runs(NamedTuple):
    """Runs of ``size`` consecutive windows from offset ``first`` in the text at index ``text``."""

    text: np.ndarray
    first: np.ndarray
    size: np.ndarray


def pack_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return starts << 32 | sizes


def unresolved_runs(bounds: np.ndarray, resolved: pa.Array, length: int) -> Runs:
    """Return the windows of each text not covered by its packed, disjoint ``resolved`` runs."""
    packed = resolved.flatten().to_numpy()
    counts = resolved.value_lengths().fill_null(0).to_numpy()
    resolved_starts = np.repeat(bounds[:-1], counts) + (packed >> 32)
    start_limits = np.maximum(bounds[:-1], bounds[1:] - length + 1)
    gap_ends = np.sort(np.concatenate([resolved_starts, start_limits]))
    gap_starts = np.sort(
        np.concatenate([resolved_starts + (packed & 0xFFFFFFFF), bounds])
    )[:-1]
    is_gap = gap_starts < gap_ends
    text_idx = np.searchsorted(bounds, gap_starts[is_gap], side="right") - 1
    return Runs(
        text_idx, gap_starts[is_gap] - bounds[text_idx], (gap_ends - gap_starts)[is_gap]
    )


def split_runs(runs: Runs, max_size: int) -> Runs:
    """Split runs so that each contains at most ``max_size`` windows."""
    n_parts = -(-runs.size // max_size)
    run_idx = np.repeat(np.arange(len(n_parts)), n_parts)
    offsets = max_size * ragged.concat_ranges(np.zeros_like(n_parts), n_parts)
    sizes = np.minimum(runs.size[run_idx] - offsets, max_size)
    return Runs(runs.text[run_idx], runs.first[run_idx] + offsets, sizes)


def find_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, length: int, anchor: int
) -> tuple[Runs, np.ndarray]:
    """Return the segments and their anchor hashes. Each text must contain at least one window."""
    anchors = _anchor_positions(data, length, anchor)
    start_limits = bounds[1:] - length + 1
    is_edge = np.ones(len(anchors) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_edge[1:-1])
    is_edge[bounds[:-1]] = is_edge[start_limits] = True
    edges = np.flatnonzero(is_edge)
    text_idx = np.searchsorted(bounds, edges[:-1], side="right") - 1
    in_bounds = edges[:-1] < start_limits[text_idx]
    text_idx = text_idx[in_bounds]
    starts = edges[:-1][in_bounds]
    sizes = np.diff(edges)[in_bounds]
    buckets = span_hashes(
        data, anchors[starts].astype(np.int64), np.full(len(starts), anchor)
    )
    return Runs(text_idx, starts - bounds[text_idx], sizes), buckets.view(np.int64)


def _anchor_positions(data: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """Return each window's anchor offset, computing the hashes and sliding minima by doubling."""
    hashes = sliding_integers(data, "<u4")[:-3] * _MULTIPLIER
    for step in _doubling_steps(4, anchor):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 15) + hashes[step:]
        hashes *= _MULTIPLIER
    minimizers = hashes.astype(np.uint64) << 32
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in _doubling_steps(1, length - anchor + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.astype(np.uint32)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps

"""Cover trees over unit vectors, with a dual-tree traversal for cosine similarity joins.

Distances are Euclidean: for unit vectors, the squared distance is 2 - 2 * cosine.
"""

from collections.abc import Iterator

import numpy as np

from daybook.llm.kernels import ragged

# Safety margin for distance bounds, well above the floating-point error of a distance.
TOLERANCE = 1e-6
_ROWS_AT_ONCE = 256


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested balls whose radius halves at each level.

    Node n contains the points ``order[first[n]:][:size[n]]``, all within ``radius[n]`` of the first
    point, which is its centre. Its children cover it with balls of half its level's radius, and
    their centres are separated by more than that distance. The first child inherits the parent's
    centre. Levels that would not split a node are skipped, and a leaf is its own only child.
    """

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        nodes = [(0, len(vectors))]
        radii = []
        children = []
        for node, (start, size) in enumerate(nodes):
            if size == 1:
                radii.append(0.0)
                children.append((node, 1))
                continue
            members = self.order[start : start + size]
            points = vectors[members]
            radius = float(cosine_to_distance((points @ points[0]).min()))
            if radius < TOLERANCE:
                labels = np.arange(size)
            else:
                labels = _greedy_net(
                    points, 2 ** np.floor(np.log2(radius - TOLERANCE / 2))
                )
            members[:] = members[np.argsort(labels, kind="stable")]
            bounds = ragged.run_bounds(np.sort(labels))
            radii.append(radius)
            children.append((len(nodes), len(bounds) - 1))
            nodes += zip((start + bounds[:-1]).tolist(), np.diff(bounds).tolist())
        self.first, self.size = np.array(nodes).T
        self.first_child, self.n_children = np.array(children).T
        self.radius, self.centre = np.array(radii), vectors[self.order[self.first]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return ragged.concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def points(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[ragged.concat_ranges(self.first[nodes], self.size[nodes])]


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all (left, right) index pairs with similarity of at least ``min_cosine``.

    A node pair is pruned if its distance lower bound exceeds the threshold, and accepted in full if
    its upper bound is within the threshold. Otherwise, the nodes' children are compared.
    """
    max_dist = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _ROWS_AT_ONCE:
            stack.append((left_nodes[_ROWS_AT_ONCE:], right_nodes))
            left_nodes = left_nodes[:_ROWS_AT_ONCE]
        cosines = left.centre[left_nodes] @ right.centre[right_nodes].T
        cutoff = left.radius[left_nodes, None] + (
            right.radius[right_nodes] + max_dist + TOLERANCE
        )
        rows, columns = np.nonzero(2 - 2 * cosines <= cutoff**2)
        a = left_nodes[rows]
        b = right_nodes[columns]
        cosines = cosines[rows, columns]
        both_leaves = (left.size[a] == 1) & (right.size[b] == 1)
        all_match = (
            cosine_to_distance(cosines) + left.radius[a] + right.radius[b]
            <= max_dist - TOLERANCE
        )
        accepted = np.where(both_leaves, cosines >= min_cosine, all_match)
        if accepted.any():
            matches = np.repeat(b[accepted], left.size[a[accepted]])
            yield np.repeat(
                left.points(a[accepted]), right.size[matches]
            ), right.points(matches)

        should_descend = ~accepted & ~both_leaves
        a, b = a[should_descend], b[should_descend]
        bounds = ragged.run_bounds(a).tolist()
        for start, end in zip(bounds, bounds[1:]):
            stack.append(
                (left.children(a[start : start + 1]), right.children(b[start:end]))
            )


def farthest_first(
    vectors: np.ndarray, n_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``n_centres`` centres farthest-first; return their indices and cluster sizes."""
    centres, cosines = [0], [vectors @ vectors[0]]
    while len(centres) < n_centres:
        max_cosines = np.max(cosines, axis=0)
        if cosine_to_distance(max_cosines.min()) < TOLERANCE:
            break
        centres.append(int(max_cosines.argmin()))
        cosines.append(vectors @ vectors[centres[-1]])
    return np.array(centres), np.bincount(
        np.argmax(cosines, axis=0), minlength=len(centres)
    )


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``; uncovered points become centres."""
    labels = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(labels < 0)):
        candidates = uncovered[:_ROWS_AT_ONCE]
        within_radius = points[candidates] @ points[uncovered].T >= 1 - radius**2 / 2
        for candidate, mask in zip(candidates, within_radius):
            if labels[candidate] < 0:
                neighbours = uncovered[mask]
                labels[neighbours[labels[neighbours] < 0]] = labels[candidate] = (
                    candidate
                )
    return labels

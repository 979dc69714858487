"""Cover trees over integer points, to assign many points to their nearest entries at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 8


class CoverTree(NamedTuple):
    """Points in tree order, and the levels of the tree from its root down.

    ``order`` tells each point's row in the input. A node is a run of points whose first
    is its centre. Each level covers all points: ``starts`` holds where its nodes begin
    and ``radii`` how far their points lie from the centre at most.
    """

    points: np.ndarray
    order: np.ndarray
    starts: list[np.ndarray]
    radii: list[np.ndarray]


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres) ** 2).sum(axis=-1)


def build(points: np.ndarray) -> CoverTree:
    """A tree whose covering distance halves from level to level, down to runs of ``LEAF`` points or equal ones.

    Children of one node are further apart than that distance, and every point lies
    within it of its node's centre.
    """
    size = len(points)
    order, starts = np.arange(size), np.zeros(1, dtype=np.int64)
    radii = np.sqrt(_squares(points, points[:1]).max(keepdims=True))
    levels = [(starts, radii)]
    cover = radii[0] / 2
    while True:
        sizes = np.diff(np.append(starts, size))
        if not ((sizes > LEAF) & (radii > 0)).any():
            return CoverTree(points, order, [s for s, _ in levels], [r for _, r in levels])
        node = np.repeat(np.arange(len(starts)), sizes)
        child = np.zeros(size, dtype=np.int64)
        left = np.flatnonzero(((sizes > LEAF) & (radii > cover))[node])
        number = 0
        while len(left):
            # In every node at once, the first point without a child becomes the centre of the next.
            first = np.flatnonzero(np.diff(node[left], prepend=-1))
            centre = np.repeat(left[first], np.diff(np.append(first, len(left))))
            near = _squares(points[left], points[centre]) <= cover**2
            child[left[near]] = number
            left = left[~near]
            number += 1
        moved = np.lexsort((child, node))
        points, order, child = points[moved], order[moved], child[moved]
        starts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
        centres = np.repeat(points[starts], np.diff(np.append(starts, size)), axis=0)
        radii = np.sqrt(np.maximum.reduceat(_squares(points, centres), starts))
        levels.append((starts, radii))
        cover /= 2


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower index, as runs in tree order: (start, entry).

    A node goes to one entry whole if, by the triangle inequality, no point of it can be
    nearer to another. The others are looked at again one level down, and what is left
    after the last level is compared point by point.
    """
    size = len(tree.points)
    owner = np.full(size, -1)
    for starts, radii in zip(tree.starts, tree.radii):
        is_open = owner[starts] < 0
        if not is_open.any():
            break
        distance = np.sqrt(_squares(tree.points[starts[is_open], None], entries[None]))
        nearest = distance.argmin(axis=1)
        closest = distance[np.arange(len(nearest)), nearest]
        distance[np.arange(len(nearest)), nearest] = np.inf
        # The margin covers rounding; a tie is never decided here.
        margin = 2 * radii[is_open] + 1e-9 * (closest + radii[is_open] + 1)
        decided = np.full(len(starts), -1)
        decided[is_open] = np.where(distance.min(axis=1) - closest > margin, nearest, -1)
        owner = np.where(owner < 0, np.repeat(decided, np.diff(np.append(starts, size))), owner)
    left = np.flatnonzero(owner < 0)
    for part in np.array_split(left, len(left) // 4096 + 1):
        owner[part] = _squares(tree.points[part, None], entries[None]).argmin(axis=1)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return starts, owner[starts]


def totals(tree: CoverTree, starts: np.ndarray, owners: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points of each entry, from the differences of running sums."""
    running = np.concatenate([np.zeros((1, tree.points.shape[1]), dtype=np.int64), np.cumsum(tree.points, axis=0)])
    ends = np.append(starts[1:], len(tree.points))
    sums, counts = np.zeros((entries, tree.points.shape[1]), dtype=np.int64), np.zeros(entries, dtype=np.int64)
    np.add.at(sums, owners, running[ends] - running[starts])
    np.add.at(counts, owners, ends - starts)
    return sums, counts

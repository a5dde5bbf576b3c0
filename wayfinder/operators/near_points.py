"""Points within a distance of one another, found by comparing boxes of points first.

A tree halves its points until a box holds a few.  Two boxes far apart, or so close that all their
points are near one another, are settled at once; only those in between are divided further.
The work for a point grows with the boxes on the rim of its neighbourhood, not with its neighbours.
Box tests and point tests round alike, so they never disagree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

#: Points that a box holds at most when it is not divided further.
LEAF = 16
#: Pairs of boxes that are looked at, and pairs of points that are measured, at once.
BOX_PAIRS = 1 << 15
POINT_PAIRS = 1 << 18


class Tree:
    """``order`` lists the points box by box; the last boxes have ``width`` places each, some empty."""

    def __init__(self, x: np.ndarray) -> None:
        count = len(x)
        self.depth = max(0, math.ceil(math.log2(count / LEAF)))
        self.order = np.arange(count)
        self.low, self.high = [], []
        for level in range(self.depth + 1):
            starts = (np.arange((1 << level) + 1) * count) >> level
            ordered = x[self.order]
            self.low.append(np.minimum.reduceat(ordered, starts[:-1]))
            self.high.append(np.maximum.reduceat(ordered, starts[:-1]))
            if level < self.depth:
                box = np.repeat(np.arange(1 << level), np.diff(starts))
                axis = (self.high[-1] - self.low[-1]).argmax(axis=1)
                self.order = self.order[np.lexsort((ordered[np.arange(count), axis[box]], box))]
        sizes = np.diff(starts)
        self.width = int(sizes.max())
        place = starts[:-1, None] + np.arange(self.width)
        self.empty = np.arange(self.width) >= sizes[:, None]
        self.points = self.order[np.minimum(place, count - 1)]
        self.x = np.where(self.empty, np.nan, x.T[:, self.points])

    def leaves(self, values: np.ndarray, empty: float) -> np.ndarray:
        """``values`` of the points by last box and place."""
        return np.where(self.empty, empty, values[self.points])


def compare(
    a: Tree,
    b: Tree,
    most: float,
    boxes: Callable[[int, int, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    points: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
    still: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> None:
    """Visit the pairs of boxes, then of points, whose squared distance is at most ``most``.

    ``boxes(level of a, level of b, i, j, whole)`` gets pairs of boxes that may hold near points, or
    hold nothing else (``whole``), and tells which to divide.  ``points(i, j, near)`` gets pairs of
    last boxes and which of their places are near; ``still`` may drop such pairs beforehand.
    """
    stack = [(0, np.zeros(1, int), np.zeros(1, int))]
    step = max(1, POINT_PAIRS // (a.width * b.width))
    while stack:
        level, i, j = stack.pop()
        at, bt = min(level, a.depth), min(level, b.depth)
        nearest, farthest = np.zeros(len(i)), np.zeros(len(i))
        for d in range(len(a.x)):
            up, down = b.low[bt][j, d] - a.high[at][i, d], a.low[at][i, d] - b.high[bt][j, d]
            nearest += np.maximum(0, np.maximum(up, down)) ** 2
            farthest += np.maximum(b.high[bt][j, d] - a.low[at][i, d], a.high[at][i, d] - b.low[bt][j, d]) ** 2
        near = nearest <= most
        i, j = i[near], j[near]
        further = boxes(at, bt, i, j, farthest[near] <= most)
        i, j = i[further], j[further]
        if level < max(a.depth, b.depth):
            if level < a.depth:
                i, j = np.concatenate([2 * i, 2 * i + 1]), np.concatenate([j, j])
            if level < b.depth:
                i, j = np.concatenate([i, i]), np.concatenate([2 * j, 2 * j + 1])
            stack += [(level + 1, i[s : s + BOX_PAIRS], j[s : s + BOX_PAIRS]) for s in range(0, len(i), BOX_PAIRS)]
            continue
        for s in range(0, len(i), step):
            left, right = i[s : s + step], j[s : s + step]
            if still is not None:
                kept = still(left, right)
                left, right = left[kept], right[kept]
            square = np.zeros((len(left), a.width, b.width))
            for x, y in zip(a.x, b.x):
                off = x[left][:, :, None] - y[right][:, None, :]
                off *= off
                square += off
            points(left, right, square <= most)


def count_near(a: Tree, a_weight: np.ndarray, b: Tree, b_weight: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """For each point of ``a`` the weight of the points of ``b`` near it, and the reverse."""
    sides = []
    for tree, weight in ((a, a_weight), (b, b_weight)):
        own = tree.leaves(weight.astype(float), 0.0)
        sums = [own.sum(axis=1)]
        for _ in range(tree.depth):
            sums.insert(0, sums[0].reshape(-1, 2).sum(axis=1))
        sides.append((own, sums, [np.zeros(len(s)) for s in sums], np.zeros(own.shape)))
    (a_own, a_sums, a_boxes, a_found), (b_own, b_sums, b_boxes, b_found) = sides

    def boxes(at, bt, i, j, whole):
        np.add.at(a_boxes[at], i[whole], b_sums[bt][j[whole]])
        np.add.at(b_boxes[bt], j[whole], a_sums[at][i[whole]])
        return ~whole

    def points(i, j, near):
        near = near.astype(float)
        for found, own, at, sums in ((a_found, b_own[j], i, "pij,pj->pi"), (b_found, a_own[i], j, "pij,pi->pj")):
            places = at[:, None] * found.shape[1] + np.arange(found.shape[1])
            np.add.at(found.reshape(-1), places.reshape(-1), np.einsum(sums, near, own).reshape(-1))

    compare(a, b, most, boxes, points)
    counts = []
    for tree, (_, _, by_box, found) in zip((a, b), sides):
        total = by_box[0]
        for level in by_box[1:]:
            total = np.repeat(total, 2) + level
        count = np.zeros(len(tree.order), np.int64)
        filled = ~tree.empty
        count[tree.points[filled]] = (found + total[:, None])[filled]
        counts.append(count)
    return counts[0], counts[1]


def least_joined(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` groups the smallest one that it is joined with."""
    root = np.arange(count)
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def join_near(a: Tree, a_group: np.ndarray, b: Tree, b_group: np.ndarray, root: np.ndarray, most: float) -> np.ndarray:
    """``root`` of the groups after joining those that have points near each other.

    Boxes whose points already belong together are not compared.
    """
    groups = [tree.leaves(group, -1).astype(int) for tree, group in ((a, a_group), (b, b_group))]

    def of_boxes(tree: Tree, group: np.ndarray) -> list[np.ndarray]:
        """The one root of each box's points, by level; -1 where there are several."""
        roots = root[group]
        low = np.where(tree.empty, len(root), roots).min(axis=1)
        found = [np.where(low == np.where(tree.empty, -1, roots).max(axis=1), low, -1)]
        for _ in range(tree.depth):
            pair = found[0].reshape(-1, 2)
            found.insert(0, np.where(pair[:, 0] == pair[:, 1], pair[:, 0], -1))
        return found

    known = [of_boxes(a, groups[0]), of_boxes(b, groups[1])]

    def join(left: np.ndarray, right: np.ndarray) -> None:
        nonlocal root
        apart = left != right
        if apart.any():
            root = least_joined(len(root), left[apart], right[apart])[root]
            known[:] = of_boxes(a, groups[0]), of_boxes(b, groups[1])

    def apart(at: int, bt: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        left, right = known[0][at][i], known[1][bt][j]
        return (left != right) | (left < 0)

    def boxes(at, bt, i, j, whole):
        left, right = known[0][at][i], known[1][bt][j]
        sure = whole & (left >= 0) & (right >= 0)
        join(left[sure], right[sure])
        return apart(at, bt, i, j)

    def points(i, j, near):
        pair, x, y = np.nonzero(near)
        join(root[groups[0][i[pair], x]], root[groups[1][j[pair], y]])

    compare(a, b, most, boxes, points, lambda i, j: apart(a.depth, b.depth, i, j))
    return root


def list_near(a: Tree, b: Tree, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The points of ``a`` and ``b`` near each other, pair by pair."""
    lefts, rights = [np.zeros(0, int)], [np.zeros(0, int)]

    def points(i, j, near):
        pair, x, y = np.nonzero(near)
        lefts.append(a.points[i[pair], x])
        rights.append(b.points[j[pair], y])

    compare(a, b, most, lambda at, bt, i, j, whole: np.ones(len(i), bool), points)
    return np.concatenate(lefts), np.concatenate(rights)

"""A cover tree over integer vectors that assigns whole subtrees to their nearest codebook entry.

A node covers its vectors within a radius that halves from level to level. Its vectors are neighbours in storage,
so that cumulative sums give the sum of any subtree at once.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

LEAF = 8  # nodes with fewer vectors are not split further


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start to before its end, one range after another."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left - right) ** 2).sum(axis=-1)


@dataclass
class CoverTree:
    """``order`` has the vectors' numbers in storage order; ``sums`` their cumulative sums. The rest has a row per node."""

    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    center: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray  # the node's first child; its children follow each other
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """The tree of ``points``, one int64 vector in each row."""
        order = np.arange(len(points))
        center, start, end = points[:1], np.zeros(min(1, len(points)), np.int64), np.full(min(1, len(points)), len(points))
        levels, nodes, reach = [], 0, None
        while len(start):
            node = np.repeat(np.arange(len(start)), end - start)  # levels below the first skip finished nodes
            place = _spread(start, end)
            away = np.sqrt(_squares(points[order[place]], center[node]).astype(np.float64))
            radius = np.maximum.reduceat(away, np.cumsum(end - start) - (end - start))
            reach = radius.max() if reach is None else reach
            split = (radius > 0) & (end - start > LEAF)
            reach /= 2
            inside = split[node]
            node, place = node[inside], place[inside]
            child_of, centers, parents = cls._covered(points[order[place]], node, center, reach)
            by_child = np.lexsort((child_of, node))
            order[place] = order[place][by_child]
            # Children are numbered as they were found; in storage they follow their parent's order.
            found, sizes = np.unique(child_of, return_counts=True)
            in_order = np.lexsort((found, parents[found]))
            found, sizes = found[in_order], sizes[in_order]
            number = np.bincount(parents[found], minlength=len(start))
            nodes += len(start)
            levels.append((center, start, end, radius, nodes + np.cumsum(number) - number, number))
            before = np.cumsum(sizes) - sizes
            first = np.repeat((np.cumsum(number) - number)[number > 0], number[number > 0])
            start_next = np.repeat(start[number > 0], number[number > 0]) + before - before[first] if len(found) else found
            center, start, end = centers[found], start_next, start_next + sizes
        width = points.shape[1]
        center, *rest = (np.concatenate(column) for column in zip(*levels)) if levels else (
            np.zeros((0, width), np.int64), *np.zeros((5, 0), np.int64))
        points = points[order]
        return cls(order, points, np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)]), center, *rest)

    @staticmethod
    def _covered(points: np.ndarray, node: np.ndarray, center: np.ndarray, reach: float) -> tuple:
        """Children for the vectors of all nodes: each vector's child, the children's centers and their nodes.

        A node's first child keeps its center. Then its first uncovered vector becomes a center, until all lie
        within ``reach`` of one; all nodes take their steps together.
        """
        child, open_, centers, parents, made = np.full(len(node), -1), np.arange(len(node)), [], [], 0
        while len(open_):
            own, first, which = np.unique(node[open_], return_index=True, return_inverse=True)
            chosen = points[open_[first]] if made else center[own]
            near = _squares(points[open_], chosen[which]) <= reach * reach
            child[open_[near]] = made + which[near]
            centers.append(chosen)
            parents.append(own)
            made += len(own)
            open_ = open_[~near]
        return child, np.concatenate(centers or [center[:0]]), np.concatenate(parents or [node])

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of vectors in storage order, their nearest row of ``book`` and how many nodes stayed ambiguous.

        All vectors of a node are nearest to one entry if its distance plus the radius is less than any other's
        distance minus the radius. Otherwise its children are tried, and last the vectors themselves. Ties go to
        the lower entry.
        """
        starts, ends, codes, at, ambiguous = [], [], [], np.arange(min(1, len(self.start))), 0
        while len(at):
            squares = _squares(self.center[at][:, None], book)
            best = squares.argmin(axis=1)
            away = np.sqrt(squares.astype(np.float64))
            least = away[np.arange(len(at)), best]
            away[np.arange(len(at)), best] = np.inf
            sure = (least + 2 * self.radius[at]) * (1 + 1e-12) < away.min(axis=1) * (1 - 1e-12)
            sure |= self.radius[at] == 0
            starts.append(self.start[at[sure]])
            ends.append(self.end[at[sure]])
            codes.append(best[sure])
            at = at[~sure]
            ambiguous += len(at)
            leaf = at[self.children[at] == 0]
            place = _spread(self.start[leaf], self.end[leaf])
            starts.append(place)
            ends.append(place + 1)
            codes.append(_squares(self.points[place][:, None], book).argmin(axis=1))
            at = at[self.children[at] > 0]
            at = _spread(self.child[at], self.child[at] + self.children[at])
        none = np.zeros(0, np.int64)
        return (*(np.concatenate(column or [none]) for column in (starts, ends, codes)), ambiguous)

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``book`` the sum and the number of the vectors nearest to it."""
        starts, ends, codes, _ = self.nearest(book)
        sums, counts = np.zeros_like(book), np.zeros(len(book), np.int64)
        np.add.at(sums, codes, self.sums[ends] - self.sums[starts])
        np.add.at(counts, codes, ends - starts)
        return sums, counts

    def codes(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, as first given, its nearest row of ``book`` and the squared distance to it."""
        starts, ends, codes, _ = self.nearest(book)
        code = np.zeros(len(self.order), np.int64)
        code[self.order[_spread(starts, ends)]] = np.repeat(codes, ends - starts)
        points = np.empty_like(self.points)
        points[self.order] = self.points
        return code, _squares(points, book[code])

    def pack(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **{f.name: getattr(self, f.name) for f in fields(self) if f.name != "sums"})
        return file.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> CoverTree:
        with np.load(io.BytesIO(packed)) as parts:
            parts = dict(parts)
        points = parts["points"]
        return cls(**parts, sums=np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)]))

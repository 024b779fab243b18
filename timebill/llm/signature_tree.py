"""Signature trees over token sets, and the pairs of similar sets that a traversal of two trees at once finds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from timebill.llm.shingles import TokenSets, places_of

FANOUT = 8
PAIRS = 1 << 14  # node pairs looked at together


@dataclass
class Level:
    """Nodes of one level: bitmaps of all tokens below (combined by OR), the range of set sizes, and where children lie.

    ``slack`` is how many tokens of a set may share a bit with another of its tokens, at most.
    """

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    slack: np.ndarray
    child: np.ndarray
    children: np.ndarray


class SignatureForest:
    """One tree for each group of sets; sets of a group must be neighbours. ``links`` finds the similar ones."""

    def __init__(self, groups: np.ndarray, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        smallest = np.array([s[0] if len(s) else 0 for s in sets], np.int64)
        self.order = np.lexsort((sizes, smallest, groups))  # similar sets often have the same smallest token
        self.sets, groups = TokenSets([sets[i] for i in self.order]), groups[self.order]
        self.sizes = self.sets.sizes
        bits = self._bitmaps(int(min(8192, max(256, 2 * np.median(self.sizes)))) if len(sets) else 256)
        none = np.zeros(len(sets), np.int64)
        self.levels = [Level(bits, self.sizes, self.sizes, self.sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), none, none)]
        while len(groups) > len(np.unique(groups)):
            first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
            start, below = np.flatnonzero(place % FANOUT == 0), self.levels[-1]
            self.levels.append(Level(np.bitwise_or.reduceat(below.bits, start), np.minimum.reduceat(below.least, start),
                                     np.maximum.reduceat(below.most, start), np.maximum.reduceat(below.slack, start),
                                     start, np.diff(np.append(start, len(groups)))))
            groups = groups[start]

    def _bitmaps(self, wanted: int) -> np.ndarray:
        size = 1 << (wanted - 1).bit_length()
        rows, step = [np.zeros((0, size // 64), np.uint64)], max(1, (1 << 24) // size)
        for at in range(0, len(self.sizes), step):
            sizes = self.sizes[at:at + step]
            plain = np.zeros((len(sizes), size), bool)
            start = self.sets.starts[at]
            plain[np.repeat(np.arange(len(sizes)), sizes), self.sets.tokens[start:start + sizes.sum()] & (size - 1)] = True
            rows.append(np.packbits(plain, axis=1).view(np.uint64))
        return np.concatenate(rows)

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of sets (by number) with an intersection of ``percent`` of their union or more.

        Pairs that others already connect are left out. A pair of nodes is followed only if the overlap that their
        bitmaps and sizes allow is enough for some pair of sets below them, and if not all of those are connected.
        """
        self.component, found = np.arange(len(self.sizes)), []
        self.spans = [(self.component, self.component)]
        self._span()
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top].least))
        open_ = [(top, roots[at:at + PAIRS], roots[at:at + PAIRS]) for at in range(0, len(roots), PAIRS)]
        while open_:
            depth, left, right = open_.pop()
            keep = self._possible(depth, left, right, percent)
            left, right = left[keep], right[keep]
            if depth == 0:
                new = self._verified(left, right, percent)
                found += new
                if new:
                    self._span()
                continue
            level = self.levels[depth]
            number = level.children[left] * level.children[right]
            pair = np.repeat(np.arange(len(left)), number)
            place = places_of(np.zeros_like(number), number)
            wide = level.children[right][pair]
            a, b = level.child[left][pair] + place // wide, level.child[right][pair] + place % wide
            own = a < b if depth == 1 else a <= b
            a, b = a[own | (left != right)[pair]], b[own | (left != right)[pair]]
            open_ += [(depth - 1, a[at:at + PAIRS], b[at:at + PAIRS]) for at in range(0, len(a), PAIRS)]
        return found

    def _span(self) -> None:
        """The smallest and the largest component below each node."""
        self.spans = [(self.component, self.component)]
        for level in self.levels[1:]:
            low, high = self.spans[-1]
            self.spans.append((np.minimum.reduceat(low, level.child), np.maximum.reduceat(high, level.child)))

    def _possible(self, depth: int, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
        level, (low, high) = self.levels[depth], self.spans[depth]
        one = (low[left] == high[left]) & (low[right] == high[right]) & (low[left] == low[right])
        if depth:
            one &= left != right
            one |= (left == right) & (low[left] == high[left])
        least, most = level.least, level.most
        keep = ~one & (100 * np.minimum(most[left], most[right]) >= percent * np.maximum(least[left], least[right]))
        at = np.flatnonzero(keep)
        left, right = left[at], right[at]
        shared = np.bitwise_count(level.bits[left] & level.bits[right]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(shared + np.minimum(level.slack[left], level.slack[right]), np.minimum(most[left], most[right]))
        keep[at] = (100 + percent) * overlap >= percent * (least[left] + least[right])
        return keep

    def _verified(self, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
        """Exact comparison of full sets, one left set with all its partners at a time."""
        found, component = [], self.component
        by_left = np.argsort(left, kind="stable")
        left, right = left[by_left], right[by_left]
        each, first = np.unique(left, return_index=True)
        for a, partners in zip(each, np.split(right, first[1:])):
            partners = partners[component[partners] != component[a]]
            similar = self.sets.similar(a, partners, percent)
            joined, which = np.unique(component[similar], return_index=True)
            if len(joined):
                found += [(int(self.order[a]), int(self.order[b])) for b in similar[which]]
                component[np.isin(component, joined)] = component[a]
        return found

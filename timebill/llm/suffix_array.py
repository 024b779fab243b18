"""Suffix arrays by induced sorting, in numpy: whole character buckets are induced at a time."""

from __future__ import annotations

import numpy as np

from timebill.llm.text_arrays import SubstringHashes


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The order of all suffixes that follows from that of ``seeds``, the leftmost smaller suffixes.

    A suffix that is larger than its successor is placed while going through the buckets upwards, one that is
    smaller while going back. What a part of a bucket induces is appended in order, so that all parts that wait
    in a bucket can be handled as one.
    """
    def place(part: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> None:
        before = part[part > 0] - 1
        before = before[smaller[before] == kind]
        if before.size:
            chars = text[before]
            order = np.argsort(chars, kind="stable")
            before, chars = before[order], chars[order]
            borders = np.flatnonzero(chars[1:] != chars[:-1]) + 1
            for char, run in zip(chars[np.append(0, borders)].tolist(), np.split(before, borders)):
                into[char].append(run)

    def drain(parts: list[np.ndarray], kind: bool, into: list[list[np.ndarray]]) -> None:
        done = 0
        while done < len(parts):  # grows while the bucket induces into itself
            waiting, done = np.concatenate(parts[done:]), len(parts)
            place(waiting, kind, into)

    larger_parts: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller_parts: list[list[np.ndarray]] = [[] for _ in range(size)]
    borders = np.searchsorted(text[seeds], np.arange(size + 1))
    for char in range(size):
        drain(larger_parts[char], False, larger_parts)
        place(seeds[borders[char]:borders[char + 1]], False, larger_parts)
    for char in range(size - 1, -1, -1):
        drain(smaller_parts[char], True, smaller_parts)
        drain([part[::-1] for part in reversed(larger_parts[char])], True, smaller_parts)
    parts = [np.array([len(text) - 1])]
    for char in range(1, size):
        parts += larger_parts[char] + [part[::-1] for part in reversed(smaller_parts[char])]
    return np.concatenate(parts)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` ordered by at least their first ``depth`` characters.

    ``text`` holds small integers and ends with its only 0. Suffixes are classified as smaller or larger than
    their successor; the substrings between leftmost smaller suffixes are sorted by induction and named; pairs
    of names are sorted and named again until the names differ or reach over ``depth`` characters; the sorted
    suffixes then induce the order of all others.
    """
    n, size = len(text), int(text.max()) + 1
    # A character equal to its successor has the successor's class.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    smaller = np.repeat(np.append(text[change[:-1]] < text[change[:-1] + 1], True), np.diff(np.append(-1, change)))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not leftmost.size:
        return np.array([0])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], size)
    order = order[is_leftmost[order]]

    rank = np.zeros(n, np.int64)
    following = np.append(leftmost[1:], n - 1)
    ends = np.zeros(n, np.int64)
    ends[leftmost] = np.minimum(following + 1, n)
    names = SubstringHashes(text).of(order, ends[order])
    rank[order] = np.cumsum(np.append(True, names[1:] != names[:-1]))
    rank, reach = rank[leftmost], 1
    while rank.max() < len(rank) and reach * 2 <= 2 * depth:  # every name covers two characters or more
        ahead = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))[:len(rank)]
        pair = rank * (len(rank) + 1) + ahead
        rank, reach = np.unique(pair, return_inverse=True)[1] + 1, reach * 2
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")], size)


def permuted_repeats(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each position whether ``depth`` characters there equal those of the suffix sorted just before it."""
    repeats = np.zeros(len(text), bool)
    hashes = SubstringHashes(text)
    both = np.flatnonzero(np.maximum(order[1:], order[:-1]) + depth <= len(text)) + 1
    left, right = order[both - 1], order[both]
    repeats[right] = hashes.of(left, left + depth) == hashes.of(right, right + depth)
    return repeats

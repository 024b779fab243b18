"""A minimal acyclic transducer: words that share endings share states, and the path of a word adds up to its number.

The arrays of the transducer fit one block of bytes, which tasks write to a file and map into memory.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable

import numpy as np


class _State:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self):
        self.edges: dict[int, _State] = {}
        self.final = False
        self.number = self.words = -1

    def signature(self) -> tuple:
        return (self.final, *((byte, id(state)) for byte, state in self.edges.items()))


def _minimal(words: list[bytes]) -> _State:
    """The smallest automaton of sorted distinct words: a state merges with an equal one once it cannot change."""
    root, register, path = _State(), {}, []  # path: (parent, byte, state) along the latest word

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, byte, state = path.pop()
            parent.edges[byte] = register.setdefault(state.signature(), state)

    previous = b""
    for word in words:
        common = len(os.path.commonprefix([previous, word]))
        settle(common)
        state = path[-1][2] if path else root
        for byte in word[common:]:
            state.edges[byte] = _State()
            path.append((state, byte, state.edges[byte]))
            state = state.edges[byte]
        state.final = True
        previous = word
    settle(0)
    return root


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of words with their token ids, as one block of bytes."""
    words = sorted(entries)
    states: list[_State] = []
    stack = [(_minimal(words), False)]
    while stack:  # number the states, the ends of words first, and count the words that continue from each
        state, done = stack.pop()
        if done:
            state.words = state.final + sum(s.words for s in state.edges.values())
        elif state.number < 0:
            state.number = len(states)
            states.append(state)
            stack.append((state, True))
            stack.extend((s, False) for s in state.edges.values() if s.number < 0)
    keys, targets, outputs = [], [], []
    for state in states:
        before = int(state.final)
        for byte, target in sorted(state.edges.items()):
            keys.append(state.number << 8 | byte)
            targets.append(target.number)
            outputs.append(before)
            before += target.words
    ids = [entries[word] for word in words]
    arrays = [np.array(keys), np.array(targets), np.array(outputs), np.array([s.final for s in states]),
              np.cumsum([0, *map(len, ids)]), np.array([i for word in ids for i in word])]
    return b"".join([np.array([a.size for a in arrays], "<i4").tobytes(), *(a.astype("<i4").tobytes() for a in arrays)])


class Lexicon:
    """Looks up many words at once in a compiled transducer that is mapped into memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:  # the mapping keeps the nameless file alive
            file.write(compiled)
            file.flush()
            block = np.asarray(np.memmap(file, "<i4", "r"))
        ends = np.cumsum([6, *block[:6]])
        self.keys, self.targets, self.outputs, self.final, self.offsets, self.ids = (
            block[a:b] for a, b in zip(ends, ends[1:]))

    def find(self, words: Iterable[bytes]) -> list[list[int] | None]:
        """The token ids of each word, or None for a word that the lexicon does not hold."""
        words = list(words)
        lengths = np.array([len(word) for word in words], np.int64)
        if not len(self.keys) or not words:
            return [None] * len(words)
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = lengths > 0
        for depth in range(int(lengths.max())):
            at = np.flatnonzero(alive & (lengths > depth))
            if not at.size:
                break
            key = state[at] << 8 | data[starts[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            alive[at[~found]] = False
            at, edge = at[found], edge[found]
            state[at] = self.targets[edge]
            number[at] += self.outputs[edge]
        alive &= self.final[state] != 0
        return [self.ids[self.offsets[n]:self.offsets[n + 1]].tolist() if ok else None for ok, n in zip(alive, number)]

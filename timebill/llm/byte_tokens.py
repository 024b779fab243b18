"""Fast exact byte-level BPE: each distinct word is encoded once and remembered."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How this kind of vocabulary cuts a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s\s")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, mapped back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Encodes texts to the ids that the tokenizer of ``definition`` (its JSON) gives, without special tokens added.

    Texts are cut at single white space, which is always a border between merged pieces. The first
    ``remember`` distinct words are kept with their ids, which covers the frequent ones; the others are merged
    each time. A text that names a special token or has longer runs of white space is encoded in one go.
    """

    def __init__(self, definition: str, remember: int = 600_000):
        parsed = json.loads(definition)
        of_char = printable_bytes()
        special = {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(of_char[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in special}
        self._merge = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_str(definition)
        self._special = re.compile("|".join(map(re.escape, sorted(special)))) if special else None
        self._piece = self._merge._core_bpe.encode_single_piece
        self._newline = self._merged("\n")
        self._ends = {end: self._merged(end) for end in ".,"}
        self._known: dict[str, bytes] = {}
        self._remember = remember

    def _merged(self, text: str) -> bytes:
        return array("I", self._merge.encode_ordinary(text)).tobytes()

    def _new_word(self, word: str) -> bytes:
        """The ids of a word with the space before it; a word that begins a line has its line break instead."""
        if word[-1:] in self._ends and word[-2:-1].isalpha():
            stem = word[:-1]
            return (self._known.get(stem) or self._new_word(stem)) + self._ends[word[-1]]
        if word.isalpha():
            ids = array("I", self._piece((" " + word).encode())).tobytes()
        elif word[:1] == "\n":
            ids = self._newline + self._merged(word[1:])
        else:
            ids = self._merged(" " + word)
        if len(self._known) < self._remember:
            self._known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._special and self._special.search(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _LONG_SPACE.search(text):
            return self._merged(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self._known.get
        return self._merged(first) + b"".join([known(word) or self._new_word(word) for word in words])

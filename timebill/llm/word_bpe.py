"""Encodes and decodes texts with a word-end BPE vocabulary: frequent words by a transducer, the rest by merging."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from timebill.llm.byte_tokens import printable_bytes
from timebill.llm.lexicon import Lexicon, compile_lexicon
from timebill.llm.staging import staged
from timebill.llm.text_arrays import bounded_slices

# Unicode's white space, which is narrower than that of str.split.
SPACE = "\t-\r \x85\xa0  -     　"
_NEVER = 1 << 62
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNKS = re.compile(f"[^{SPACE}]+")


class WordBpe:
    """The vocabulary of a tokenizer definition (JSON) whose words end in a marked token."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in self.vocab.items()}
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self._keys, self._ranks, self._merged = keys[order], order, pairs[order, 2]
        split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_of = regex.compile(split).findall
        chars = {byte: char for char, byte in printable_bytes().items()}
        self._first = np.array([[self.vocab.get(chars[byte] + end, -1) for byte in range(256)] for end in ("", self.end)])
        self.whole = Tokenizer.from_str(definition)

    def merge(self, words: list[bytes], longest: int = 48) -> list[list[int]]:
        """Token ids of each word: again and again, merge the first pair of neighbours that was learnt earliest.

        All words take a step at once. The few that are longer than ``longest`` bytes go to the tokenizer itself.
        """
        out: list[list[int]] = [[] for _ in words]
        lengths = np.array([len(word) for word in words], np.int64)
        for i in np.flatnonzero(lengths > longest):
            out[i] = self.whole.encode(words[i].decode(), add_special_tokens=False).ids
        rows = np.flatnonzero((lengths > 0) & (lengths <= longest))
        for low in range(0, longest, 8):  # words of like length together, so that little room stays empty
            part = rows[(lengths[rows] > low) & (lengths[rows] <= low + 8)]
            if part.size:
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], lengths[part])):
                    out[i] = ids
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair was learnt; pairs that never merge come last."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._ranks[at] << 32 | at, _NEVER)

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray) -> list[list[int]]:
        width, lines = int(lengths.max()), np.arange(len(words))
        ids = np.full((len(words), width + 2), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        ids[:, :width][inside] = self._first[0][np.frombuffer(b"".join(words), np.uint8)]
        ids[lines, lengths - 1] = self._first[1][[word[-1] for word in words]]
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        active, sizes = lines, lengths.copy()
        while active.size:
            at = ranks[active].argmin(axis=1)
            best = ranks[active, at]
            merges = best < _NEVER
            active, at, best = active[merges], at[merges], best[merges]
            if not active.size:
                break
            ids[active, at] = self._merged[best & 0xFFFFFFFF]
            # Close the gap, then look up the two pairs that the new token belongs to.
            source = np.arange(width + 1) + (np.arange(width + 1) > at[:, None])
            ids[active, :-1] = ids[active[:, None], source]
            ranks[active, :-1] = ranks[active[:, None], source[:, :-1]]
            ranks[active, at] = self._rank(ids[active, at], ids[active, at + 1])
            left = at > 0
            ranks[active[left], at[left] - 1] = self._rank(ids[active[left], at[left] - 1], ids[active[left], at[left]])
            sizes[active] -= 1
        return [line[:size] for line, size in zip(ids.tolist(), sizes.tolist())]

    def decode(self, ids: list[int]) -> str:
        """The tokens as they stand in the vocabulary, joined by spaces, special ones included."""
        return " ".join(self.tokens[i] for i in ids)


def chunks(text: str) -> list[str]:
    """The normalised, lower-cased text cut at white space."""
    # Python gives a capital sigma at a word's end another form; the vocabulary knows one.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()


def has_unassigned(chunk: str) -> bool:
    """Whether Python's Unicode tables do not know some character of ``chunk``."""
    return not chunk.isascii() and not chunk.isalpha() and any(unicodedata.category(c) == "Cn" for c in chunk)


def frequent_words(docs: DataFrame, tokenizer_json: str, size: int = 100_000) -> list[bytes]:
    """The most frequent words of all texts, ``size`` at most, counted in every partition first.

    Words of about equal frequency are taken together or not at all, so that no task sends words that others outdo.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = WordBpe(tokenizer_json).words_of
        for rows in bounded_slices(batches, "text", 16 << 20):
            found = Counter()
            for text in rows.column("text"):
                found.update(chunks(text.as_py() or ""))
            words = Counter()
            for chunk, n in found.items():
                for word in words_of(chunk):
                    words[word] += n
            yield pa.RecordBatch.from_pydict({"word": list(words), "n": list(words.values())},
                                             pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counts = staged(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word")
                    .agg(F.floor(16 * F.log2(F.sum("n"))).alias("level")), "words")
    levels, total, least = counts.groupBy("level").count().orderBy(F.desc("level")).collect(), 0, None  # 1,024 at most
    for level in levels:
        total += level["count"]
        if total > size:
            break
        least = level.level
    return [row.word.encode() for row in counts.filter(F.col("level") >= F.lit(least)).select("word").collect()]


def word_lexicon(docs: DataFrame, tokenizer_json: str, size: int = 100_000) -> bytes:
    """The compiled transducer of the ``size`` most frequent words of ``docs`` with their token ids."""
    bpe = WordBpe(tokenizer_json)
    words = frequent_words(docs, tokenizer_json, size)
    return compile_lexicon(dict(zip(words, bpe.merge(words))))


class WordEncoder:
    """Encodes slices of texts; remembers at most ``remember`` of the chunks between white space."""

    def __init__(self, tokenizer_json: str, lexicon: bytes, remember: int = 250_000):
        self.bpe, self.lexicon, self.remember = WordBpe(tokenizer_json), Lexicon(lexicon), remember
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}
        names = sorted(self.bpe.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else re.compile("(?!)")

    def _chunks(self, text: str) -> list[str]:
        if not self.special.search(text):
            return chunks(text)
        parts = self.special.split(text)  # every other part is a special token, kept as it is
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else chunks(part))]

    def _learn(self, new: list[str]) -> None:
        """Add the ids and tokens of new chunks to those known."""
        words_of, special = self.bpe.words_of, self.bpe.special
        foreign = {c for c in new if c not in special and has_unassigned(c)}
        for chunk in foreign:  # Python and the tokenizer disagree on what these characters are
            ids = self.bpe.whole.encode(chunk, add_special_tokens=False).ids
            self.ids[chunk], self.tokens[chunk] = " ".join(map(str, ids)), self.bpe.decode(ids)
        new = [c for c in new if c not in foreign]
        split = {c: [c] if c.isalpha() or c in special else words_of(c) for c in new}
        words = list({word for found in split.values() for word in found})
        ids = dict(zip(words, self.lexicon.find(word.encode() for word in words)))
        unseen = [word for word, found in ids.items() if found is None]
        ids.update(zip(unseen, self.bpe.merge([word.encode() for word in unseen])))
        ids.update((name, [i]) for name, i in special.items())
        texts = {word: (" ".join(map(str, found)), self.bpe.decode(found)) for word, found in ids.items()}
        for chunk, found in split.items():
            if len(found) == 1:
                self.ids[chunk], self.tokens[chunk] = texts[found[0]]
            else:
                self.ids[chunk] = " ".join([texts[word][0] for word in found])
                self.tokens[chunk] = " ".join([texts[word][1] for word in found])

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text: the number of tokens, their ids and the decoded text."""
        texts = [self._chunks(text) for text in texts]
        new = list(set().union(*texts) - self.ids.keys())
        self._learn(new)
        out = []
        for pieces in texts:
            ids = " ".join(map(self.ids.__getitem__, pieces))
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join(map(self.tokens.__getitem__, pieces))))
        if len(self.ids) > self.remember:
            for chunk in new:
                del self.ids[chunk], self.tokens[chunk]
        return out


def encode_words(docs: DataFrame, tokenizer_json: str, lexicon: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by spaces) and ``decoded`` for every row of ``docs``.

    The ids are those of the tokenizer's own encoding without added special tokens, and ``decoded`` is what it
    gives back for them. A null or empty text has no tokens. Any lexicon gives the same ids; one made of the
    frequent words (``word_lexicon``) saves merging them. Its size is bounded, so it goes to the tasks with the
    function that uses it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json, lexicon)
        for rows in bounded_slices(batches, "text"):
            counts, ids, decoded = zip(*encoder.encode([text or "" for text in rows.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string"))

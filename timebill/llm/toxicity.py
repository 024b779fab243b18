"""Tags toxic spans with a linear-chain conditional random field and scores documents from its marginals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.labelled import fit_logistic, labelled_sample, sigmoid, text_slices
from timebill.llm.text_arrays import LOWER, SubstringHashes, bounded_slices, mix, runs, text_bytes

WORD = np.zeros(256, dtype=bool)
WORD[128:] = True
WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
FEATURE_BITS = 18
PREFIXES = (5, 7)


@dataclass
class Tokens:
    """The words of a batch of texts: byte positions, their text's number and hashed features, one column each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    features: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def tokenize(column: pa.Array) -> Tokens:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    # The capital accented letters of Latin-1 end in a byte that lies 32 below that of the small letter.
    accent = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1 if data.size else []
    data[accent] += 32
    starts, ends = runs(WORD[data], offsets)
    hashes = SubstringHashes(data)
    parts = [hashes.of(starts, ends)] + [hashes.of(starts, np.minimum(ends, starts + n)) for n in PREFIXES]
    features = np.stack([mix(part + np.uint64(i)) >> np.uint64(64 - FEATURE_BITS) for i, part in enumerate(parts)], 1)
    return Tokens(starts, ends, np.searchsorted(offsets, starts, side="right") - 1, features.astype(np.int64), data, offsets)


@dataclass
class Chain:
    """A two-label chain. All weights are log-odds of "toxic" against "clean".

    ``stay`` is the weight of keeping the label from one word to the next, ``begin`` that of a text's first word.
    """

    words: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS))
    bias: float = -4.0
    stay: float = 0.5
    begin: float = 0.0
    document: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def marginals(self, tokens: Tokens, lanes: int = 1024) -> np.ndarray:
        """The probability that each word is toxic, by the forward-backward recursion on odds.

        The words of all texts are cut into equal lanes that take their steps together. A lane begins with what
        the lane before it ended with in the last pass; passes are repeated until nothing changes.
        """
        n = len(tokens.text)
        if not n:
            return np.zeros(0)
        steps = -(-n // lanes)
        odds = np.exp(np.clip(self.words[tokens.features].sum(axis=1) + self.bias, -30, 30))
        first = np.append(True, tokens.text[1:] != tokens.text[:-1])
        room = steps * lanes - n
        odds = np.append(odds, np.ones(room)).reshape(lanes, steps).T.copy()
        first = np.append(first, np.ones(room, bool)).reshape(lanes, steps).T.copy()
        change, begin = np.exp(-self.stay), np.exp(self.begin)

        forward, carry = np.empty_like(odds), np.ones(lanes)
        while True:
            state = carry
            for i in range(steps):
                state = np.where(first[i], begin, (change + state) / (1 + change * state)) * odds[i]
                forward[i] = state
            onward = np.append(1.0, state[:-1])
            if np.allclose(onward, carry, rtol=1e-9, atol=0):
                break
            carry = onward
        backward, carry = np.empty_like(odds), np.ones(lanes)
        while True:
            state = carry
            for i in range(steps - 1, -1, -1):
                backward[i] = state
                ahead = odds[i] * state
                state = np.where(first[i], 1.0, (change + ahead) / (1 + change * ahead))
            onward = np.append(state[1:], 1.0)
            if np.allclose(onward, carry, rtol=1e-9, atol=0):
                break
            carry = onward
        both = (forward * backward).T.ravel()[:n]
        return both / (1 + both)

    def summary(self, tokens: Tokens, marginals: np.ndarray, n: int) -> np.ndarray:
        """What the document score is made of: expected toxic words, their share, the strongest one."""
        expected = np.bincount(tokens.text, marginals, n)
        words = np.bincount(tokens.text, minlength=n)
        strongest = np.zeros(n)
        np.maximum.at(strongest, tokens.text, marginals)
        return np.stack([np.log1p(expected), expected / np.maximum(words, 1) * 10, strongest, np.ones(n)], 1)

    def scores(self, tokens: Tokens, marginals: np.ndarray, n: int) -> np.ndarray:
        return sigmoid(self.summary(tokens, marginals, n) @ self.document)


def _first_of_copies(tokens: Tokens, n: int) -> np.ndarray:
    """Whether no earlier text shares one of three smallest hashes of word triples: leaves one of near copies."""
    words = tokens.features[:, 0].astype(np.uint64)
    new = np.ones(n, bool)
    if len(words) < 3:
        return new
    triples = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    inside = tokens.text[:-2] == tokens.text[2:]
    for seed in range(3):
        least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, tokens.text[:-2][inside], mix(triples[inside] + np.uint64(seed)))
        first = np.zeros(n, bool)
        first[np.unique(least, return_index=True)[1]] = True
        new &= first | (least == np.iinfo(np.uint64).max)
    return new


def label_tokens(tokens: Tokens, toxic: np.ndarray, least_docs: int = 4, least_odds: float = 25.0) -> np.ndarray:
    """Labels for the words of labelled documents: toxic where the word, or its beginning, marks toxic documents.

    A feature marks them if at least ``least_docs`` of them hold it, ``least_odds`` times as often as the clean
    ones do. Near copies count once, as their words would otherwise look like marks.
    """
    counted = _first_of_copies(tokens, len(toxic))
    marks = np.zeros(len(tokens.text), bool)
    for column in tokens.features.T:
        held = np.unique(np.stack([column, tokens.text], 1)[counted[tokens.text]], axis=0)
        counts = [np.bincount(held[toxic[held[:, 1]] == label, 0], minlength=1 << FEATURE_BITS) for label in (0, 1)]
        shares = [(c + 0.3) / (np.sum(counted & (toxic == label)) + 1) for label, c in enumerate(counts)]
        marks |= ((counts[1] >= least_docs) & (shares[1] > least_odds * shares[0]))[column]
    return marks & (toxic[tokens.text] == 1)


def _sample_tokens(texts: list[str]) -> Tokens:
    """The words and features of all texts, without their places, which learning does not need."""
    parts, numbers, before = [np.zeros((0, 1 + len(PREFIXES)), np.int64)], [np.zeros(0, np.int64)], 0
    for part in text_slices(texts):
        tokens = tokenize(part)
        parts.append(tokens.features)
        numbers.append(tokens.text + before)
        before += len(part)
    none = np.zeros(0, np.int64)
    return Tokens(none, none, np.concatenate(numbers), np.concatenate(parts), none, none)


def fit_chain(texts: list[str], toxic: np.ndarray, steps: int = 25) -> Chain:
    """Learn a chain from documents labelled 0 or 1: first label their words, then fit by gradient steps."""
    tokens, chain = _sample_tokens(texts), Chain()
    labels = label_tokens(tokens, toxic)
    same = tokens.text[1:] == tokens.text[:-1]
    kept = float(np.mean((labels[1:] == labels[:-1])[same])) if same.any() else 0.5
    chain.stay = float(np.clip(np.log(kept / max(1 - kept, 1e-3)) / 4, 0.1, 2.0))
    squares = np.full(1 << FEATURE_BITS, 1e-3)
    for _ in range(steps):
        error = chain.marginals(tokens) - labels
        slope = sum(np.bincount(column, error, 1 << FEATURE_BITS) for column in tokens.features.T) + 1e-3 * chain.words
        squares += slope ** 2
        chain.words -= 0.7 * slope / np.sqrt(squares)
    chain.document = fit_logistic(chain.summary(tokens, chain.marginals(tokens), len(texts)), toxic)
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> Chain:
    """A chain learnt from at most ``max_docs`` documents that ``labels`` marks with ``toxic`` 0 or 1."""
    return fit_chain(*labelled_sample(docs, labels, "toxic", max_docs))


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` for every row of ``docs``.

    Spans are character positions (start, end) of words that are more likely toxic than not; neighbours are
    joined. Texts without words, empty and null ones included, have no spans and the score of no toxic word.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            tokens, n = tokenize(rows.column("text")), rows.num_rows
            marginals = chain.marginals(tokens)
            toxic = marginals > 0.5
            same = np.append(False, (tokens.text[1:] == tokens.text[:-1]) & toxic[:-1])[:len(toxic)]
            begins = np.flatnonzero(toxic & ~same)
            ends = np.flatnonzero(toxic & ~np.append((same & toxic)[1:], False)[:len(toxic)])
            chars = np.append(0, np.cumsum((tokens.data & 0xC0) != 0x80))
            base = chars[tokens.offsets[tokens.text[begins]]]
            spans = pa.StructArray.from_arrays([pa.array(chars[tokens.starts[begins]] - base, pa.int32()),
                                                pa.array(chars[tokens.ends[ends]] - base, pa.int32())], ["start", "end"])
            borders = np.searchsorted(tokens.text[begins], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(chain.scores(tokens, marginals, n)),
                 pa.ListArray.from_arrays(pa.array(borders), spans)], ["doc_id", "score", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double, spans array<struct<start: int, end: int>>"))

"""Scores document quality by attention-based multiple-instance learning over passages.

Every passage is encoded by itself; gated attention, learnt from the labels of whole documents, weighs the
passages, and the weighted mean of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.labelled import labelled_sample, sigmoid, text_slices
from timebill.llm.text_arrays import SPACE, SubstringHashes, bounded_slices, runs, text_bytes

PASSAGE_WORDS = 64
CLASSES = np.zeros((6, 256), np.int64)
CLASSES[0, ord("A"):ord("Z") + 1] = 1
CLASSES[1, ord("a"):ord("z") + 1] = 1
CLASSES[1, 128:] = 1
CLASSES[2, ord("0"):ord("9") + 1] = 1
CLASSES[3, [ord(c) for c in ".,;:?'\"()-"]] = 1
CLASSES[4, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1
CLASSES[5, 0x0A] = 1


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and the number of each text's first one; every text has at least one passage."""
    data, offsets = text_bytes(column)
    starts, ends = runs(~SPACE[data], offsets)
    text = np.searchsorted(offsets, starts, side="right") - 1
    place = np.arange(len(starts)) - np.searchsorted(text, text)
    n = len(column)
    per_text = np.maximum(1, -(-np.bincount(text, minlength=n) // PASSAGE_WORDS))
    first = np.cumsum(per_text) - per_text
    of_word, total = first[text] + place // PASSAGE_WORDS, int(per_text.sum())
    words = np.bincount(of_word, minlength=total)
    most = np.maximum(words, 1)

    def share(values: np.ndarray) -> np.ndarray:
        return np.bincount(of_word, values, total) / most

    length = ends - starts
    chars = np.maximum(np.bincount(of_word, length, total), 1)
    hashes = SubstringHashes(data).of(starts, ends)
    repeats = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[:len(text)]
    pairs = np.unique(np.stack([of_word.astype(np.uint64), hashes], 1), axis=0)[:, 0].astype(np.int64)
    ending = CLASSES[4][data[ends - 1]]
    columns = [share(repeats), np.bincount(pairs, minlength=total) / most, share(ending), share(length) / 10,
               share(length == 1), words / PASSAGE_WORDS, words == 0]
    for row in CLASSES:
        sums = np.append(0, np.cumsum(row[data]))
        columns.append(np.bincount(of_word, sums[ends] - sums[starts], total) / chars)
    return np.stack(columns, 1).astype(np.float64), first


class AttentionModel:
    """Encoder, gated attention and output weights, as numpy arrays."""

    def __init__(self, features: int, width: int = 16, gate: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.center, self.spread = np.zeros(features), np.ones(features)
        self.weights = [draw.normal(0, features ** -0.5, (features, width)), np.zeros(width),
                        draw.normal(0, width ** -0.5, (width, gate)), draw.normal(0, width ** -0.5, (width, gate)),
                        draw.normal(0, gate ** -0.5, gate), np.zeros(width), np.zeros(1)]

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        """Encodings, attention parts and weights of passages, and the representation and score of documents."""
        encode, shift, view, gate, choose, out, bias = self.weights
        h = np.tanh(x @ encode + shift)
        a, g = np.tanh(h @ view), sigmoid(h @ gate)
        weight = np.exp(np.clip((a * g) @ choose, -30, 30))
        document = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        weight /= np.add.reduceat(weight, first)[document]
        z = np.add.reduceat(weight[:, None] * h, first)
        return h, a, g, weight, document, z, sigmoid(z @ out + bias)

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((x - self.center) / self.spread, first)[-1]

    def fit(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.02) -> None:
        """Adam on the cross-entropy of the documents' labels."""
        if not len(y):
            return
        self.center, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.center) / self.spread
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            for w, (mean, square), slope in zip(self.weights, moments, self.slopes(x, first, y)):
                slope = slope + 1e-4 * w
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def slopes(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        encode, shift, view, gate, choose, out, bias = self.weights
        h, a, g, weight, document, z, p = self.forward(x, first)
        error = (p - y) / len(y)
        to_z = np.outer(error, out)[document]
        to_weight = (h * to_z).sum(axis=1)
        to_choice = weight * (to_weight - np.add.reduceat(weight * to_weight, first)[document])
        to_a = np.outer(to_choice, choose) * g * (1 - a ** 2)
        to_g = np.outer(to_choice, choose) * a * g * (1 - g)
        to_h = (weight[:, None] * to_z + to_a @ view.T + to_g @ gate.T) * (1 - h ** 2)
        return [x.T @ to_h, to_h.sum(axis=0), h.T @ to_a, h.T @ to_g, (a * g).T @ to_choice, z.T @ error, error.sum(keepdims=True)]


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> AttentionModel:
    """A model learnt from at most ``max_docs`` documents that ``labels`` marks with ``quality`` 0 or 1."""
    texts, y = labelled_sample(docs, labels, "quality", max_docs)
    parts = [passages(part) for part in text_slices(texts)] or [passages(pa.array([], pa.string()))]
    before = np.cumsum([0, *(len(x) for x, _ in parts)])
    x, first = np.concatenate([x for x, _ in parts]), np.concatenate([first + n for (_, first), n in zip(parts, before)])
    model = AttentionModel(x.shape[1])
    model.fit(x, first, y)
    return model


def score_quality(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 as ``column``; null texts are scored as empty ones."""
    names = [name for name in docs.columns if name != column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            scores = pa.array(model.scores(*passages(rows.column("text"))))
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), scores], [*names, column])

    rows = docs.select(*names)
    return rows.mapInArrow(score, rows.withColumn(column, F.lit(0.0)).schema)

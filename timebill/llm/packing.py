"""Packs tokenized examples into training sequences: vector bin packing by a dot-product heuristic.

A sequence has limits on three things at once: its tokens, its segments (pieces of examples) and the tokens
that bear loss. Of the waiting examples that fit, the open sequence takes the one whose demand points most
in the direction of the room that is left.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.byte_tokens import ByteTokens

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("loss_tokens", pa.int64())])


@dataclass
class Example:
    """Token ids of one example, placed up to ``start``; the first ``prompt`` ids bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    prompt: int = 0
    start: int = 0

    def rest(self) -> int:
        return len(self.ids) - self.start

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.prompt, self.start))

    def fitting(self, room: np.ndarray) -> int:
        """Length of the longest next piece within the room for tokens, segments and loss-bearing tokens."""
        return 0 if room[1] < 1 else int(min(self.rest(), room[0], max(0, self.prompt - self.start) + room[2]))


class Packer:
    """Streams examples into sequences, holding back at most ``window`` examples shorter than a sequence.

    Yields (example, start, length, sequence, offset, loss-bearing tokens) for every piece. An example is cut
    where it is longer than a sequence, and where no waiting example fits a gap of ``least_piece`` tokens.
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int, window: int = 1024, least_piece: int = 16):
        if min(tokens, segments, loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array([tokens, segments, loss_tokens], np.float64)
        self.window, self.least_piece = window, least_piece
        self.waiting: list[Example] = []
        self.demand = np.zeros((window + 2, 3))
        self.numbers = itertools.count()

    def add(self, example: Example) -> Iterator[tuple]:
        while example.rest() >= self.limits[0] or example.fitting(self.limits) < example.rest():
            yield self._place(example, example.fitting(self.limits), next(self.numbers), self.limits.copy())
        if example.rest():
            self._hold(example)
        if len(self.waiting) > self.window:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """Fill one sequence from the waiting examples."""
        number, room = next(self.numbers), self.limits.copy()
        while self.waiting:
            demand = self.demand[:len(self.waiting)]
            fits = (demand <= room).all(axis=1)
            if fits.any():
                likeness = (demand / self.limits) @ (room / self.limits)
                example = self._release(int(np.where(fits, likeness, -1).argmax()))
                yield self._place(example, example.rest(), number, room)
                continue
            example = self._release(int(demand[:, 0].argmax()))
            length = example.fitting(room)
            if length >= self.least_piece:
                yield self._place(example, length, number, room)
            self._hold(example)
            if length < self.least_piece:
                break

    def _place(self, example: Example, length: int, number: int, room: np.ndarray) -> tuple:
        piece = (example, example.start, length, number, int(self.limits[0] - room[0]), example.loss(length))
        room -= (length, 1, piece[-1])
        example.start += length
        return piece

    def _hold(self, example: Example) -> None:
        self.demand[len(self.waiting)] = (example.rest(), 1, example.loss(example.rest()))
        self.waiting.append(example)

    def _release(self, at: int) -> Example:
        example, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at] = last
            self.demand[at] = self.demand[len(self.waiting)]
        return example


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, max_tokens: int = 2048,
                   max_segments: int = 128, max_loss_tokens: int = 2048, prompt_column: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` packed into sequences of at most ``max_tokens`` tokens.

    An example is the ids of ``prompt_column`` (if given), then those of ``text``, then ``end_id``; only the
    latter two bear loss. A null text is empty, so every row has at least one token, and rows that repeat a
    ``doc_id`` are packed separately. Each token lies in exactly one piece. ``offset`` is a piece's place in its
    sequence, ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit integers; ``with_ids``
    adds the ids themselves.

    Every task packs the rows of its own partition, so nothing is shuffled and at most one sequence per
    partition stays underfull at its end. A sequence's number holds the partition's number in its upper bits.
    """
    schema = PIECES.append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else PIECES

    def batch(pieces: list[tuple], base: int) -> pa.RecordBatch:
        rows = {name: [] for name in schema.names}
        for example, start, length, number, offset, loss in pieces:
            ids = example.ids[start:start + length]
            values = (example.doc_id, start, length, zlib.crc32(ids), len(example.ids), base + number, offset, loss)
            for name, value in zip(PIECES.names, values):
                rows[name].append(value)
            if with_ids:
                rows["ids"].append(ids.view("<i4"))
        return pa.RecordBatch.from_pydict(rows, schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(tokenizer_json)
        packer = Packer(max_tokens, max_segments, max_loss_tokens)
        base = TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4").tobytes()
        pieces: list[tuple] = []
        for rows in batches:
            for doc_id, prompt, text in zip(*rows.columns):
                prompt = tokens.encode(prompt.as_py() or "")
                ids = np.frombuffer(prompt + tokens.encode(text.as_py() or "") + end, "<u4")
                pieces.extend(packer.add(Example(doc_id.as_py(), ids, len(prompt) // 4)))
                if len(pieces) >= 2000:
                    yield batch(pieces, base)
                    pieces = []
        yield batch([*pieces, *packer.finish()], base)

    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    fields = ", ".join([f"{name} long" for name in PIECES.names] + ["ids array<int>"] * with_ids)
    return docs.select(F.col("doc_id").cast("long"), prompt.cast("string").alias("prompt"), "text").mapInArrow(pack, fields)

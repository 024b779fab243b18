"""Sets of word shingles, and links between documents whose sets are similar, found within lists that share a value."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.staging import staged
from timebill.llm.text_arrays import LOWER, SPACE, SubstringHashes, bounded_slices, mix, runs, text_bytes

TILE = 1 << 20  # shingles that one call compares with each other; their hashes take 8 bytes each
LINKS = "a long, b long"
MARKS = 1 << 24


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct 63-bit hashes of its shingles of ``size`` lower-cased words.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    steps = [pow(0x9E3779B97F4A7C15, i + 2, 1 << 64) for i in range(size)]
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends = runs(~SPACE[data], offsets)
    words = SubstringHashes(data).of(starts, ends)
    borders = np.searchsorted(starts, offsets)
    whole = max(0, len(words) - size + 1)
    shingles = np.zeros(whole, np.uint64)
    for i, step in enumerate(steps):
        shingles += words[i:i + whole] * np.uint64(step)
    shingles = (mix(shingles) >> np.uint64(1)).astype(np.int64)
    sets = []
    for start, stop in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if stop - start >= size:
            sets.append(np.unique(shingles[start:stop - size + 1]))
        elif stop > start:
            few = sum(int(w) * step for w, step in zip(words[start:stop], steps)) + stop - start
            sets.append((mix(np.array([few % (1 << 64)], np.uint64)) >> np.uint64(1)).astype(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def set_sums(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two independent 64-bit sums over each set: with its size, they tell different sets apart."""
    return [pa.array([int(mix(s.astype(np.uint64) + np.uint64(seed)).sum().astype(np.int64)) for s in sets], pa.int64())
            for seed in (1, 2)]


def places_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class TokenSets:
    """Sets of tokens side by side, with tokens numbered from 0, so that one set is compared with many at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.tokens = np.concatenate([*sets, np.zeros(0, np.int64)])
        different, self.numbers = np.unique(self.tokens, return_inverse=True)
        self.held = np.zeros(len(different), bool)

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of the non-empty ``others`` whose intersection with ``one`` is ``percent`` of the union or more."""
        own = self.numbers[self.starts[one]:self.starts[one] + self.sizes[one]]
        sizes = self.sizes[others]
        self.held[own] = True
        shared = np.add.reduceat(self.held[self.numbers[places_of(self.starts[others], sizes)]], np.cumsum(sizes) - sizes,
                                 dtype=np.int64) if len(others) else sizes
        self.held[own] = False
        return others[(100 + percent) * shared >= percent * (self.sizes[one] + sizes)]


def _marked(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks every node, so that few texts without one are read for nothing."""
    place = F.pmod("node", F.lit(MARKS))
    words = nodes.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, int(pmod(node, {MARKS}) % 64))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most MARKS / 64 rows
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return marks.view(np.uint64)


def links_in_lists(docs: DataFrame, lists: DataFrame, words: int,
                   find: Callable[[np.ndarray, np.ndarray, list[np.ndarray]], list[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) that ``find`` sees between nodes of the same list, enough to connect what is similar.

    ``lists`` has a row (``value``, ``node``, ``n_shingles``) for each place in a list; a node is the id of one of
    ``docs``. Lists with the same nodes count once. Many short lists share a call of ``find``, which gets the list,
    the node and the shingle set of each row. A list of over ``TILE`` shingles is dealt into shards, and every two of
    them meet in a call, so that all its pairs are seen and none of the calls grows with the list.
    """
    lists = staged(lists, "lists")
    held = lists.groupBy("value").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"),
                                      F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
    once = held.filter("n > 1").groupBy("x", "y", "n").agg(F.min("value").alias("value"), F.min("weight").alias("weight"))
    once = staged(once.select("value", "weight"), "lists")
    bins = -(-(once.agg(F.sum("weight")).first()[0] or 1) // (TILE // 4))
    shards = F.when(F.col("weight") <= TILE, 1).otherwise(F.ceil(2 * F.col("weight") / TILE)).cast("int")
    own, pair = F.pmod(F.xxhash64("node"), F.col("shards")), (F.least("own", "other"), F.greatest("own", "other"))
    placed = staged(lists.join(once.withColumn("shards", shards), "value").withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
                    .filter("shards = 1 OR own != other")
                    .select("value", "node", F.when(F.col("shards") == 1, F.pmod(F.xxhash64("value"), F.lit(bins)))
                            .otherwise(F.xxhash64("value", *pair)).alias("bin")), "lists")

    listed = _marked(placed)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("node").fill_null(0).to_numpy(zero_copy_only=False) % MARKS
            rows = batch.filter(pa.array((listed[place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)).astype(bool)))
            for some in bounded_slices(iter([rows]), "text"):
                packed = pa.array([s.tobytes() for s in shingle_sets(some.column("text"), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column("node"), packed], ["node", "full"])

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("value")
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in rows.column("full")]
        found = find(rows.column("value").to_numpy(), rows.column("node").to_numpy(), sets)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return placed.join(texts.mapInArrow(full, "node long, full binary"), "node").groupBy("bin").applyInArrow(link, LINKS)

"""Product quantization of integer vectors: parts of vectors become codebook entries found by Lloyd's rounds.

Every partition keeps cover trees of its vectors' parts. A round sends the small codebooks to the trees, which assign
whole subtrees at once, and only sums and counts for each entry come back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.cover_tree import CoverTree
from timebill.llm.staging import staged

TREE_ROWS = 8192


def _trees(rows: DataFrame, parts: int, width: int) -> DataFrame:
    """One row for up to ``TREE_ROWS`` rows of a partition: the rows without ``vec``, and a packed tree for each part."""
    kept = [name for name in rows.columns if name != "vec"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                some = batch.slice(at, TREE_ROWS)
                vectors, n = some.column("vec"), some.num_rows
                matrix = np.zeros((n, parts * width), np.int64)
                lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
                matrix[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
                trees = [CoverTree.of(part).pack() for part in np.hsplit(matrix, parts)]
                fields = pa.StructArray.from_arrays([some.column(name) for name in kept], kept)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), fields),
                                                  pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    kind = ", ".join(f"`{name}`: {rows.schema[name].dataType.simpleString()}" for name in kept)
    return rows.mapInArrow(build, f"rows array<struct<{kind}>>, trees array<binary>")


def _next_books(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the vector parts nearest to them; unused ones stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(packed):
                    total, count = CoverTree.unpack(tree.as_py()).totals(books[part])
                    sums[part] += total
                    counts[part] += count
        entry = np.arange(parts * entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(entry, width)), pa.array(np.tile(np.arange(width), parts * entries)),
             pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))], ["entry", "place", "total", "count"])

    sums = (trees.select("trees").mapInArrow(add, "entry long, place long, total long, count long")
            .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
            .filter("count > 0").collect())  # as many rows as the codebooks have numbers
    books = books.copy()
    for row in sums:
        books[row.entry // entries, row.entry % entries, row.place] = row.total // row["count"]
    return books


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``codes`` and ``error`` in place of ``vec``, and the codebooks (part, entry, component).

    ``rows`` has ``vec_id`` and an integer array ``vec``; rows in which it is null or holds a null are left out, rows
    that repeat an id all count, and other columns are kept. Vectors are cut into equal consecutive parts, after zeros
    are added to bring all to one length. A part's codebook starts as that part of the vectors with the smallest ids
    (all, if there are fewer than ``entries``). ``codes`` has the nearest entry for each part, ties to the lower one,
    and ``error`` the sum of their squared distances. Components should stay below 2**27, or distances overflow.
    """
    rows = rows.filter(F.forall("vec", lambda x: x.isNotNull())).withColumn("vec", F.col("vec").cast("array<long>"))
    longest = rows.agg(F.max(F.size("vec"))).first()[0] or 0
    width = -(-longest // parts)
    first = [r.vec for r in rows.select("vec_id", "vec").orderBy("vec_id", "vec").limit(entries).collect()]
    books = np.array([v + [0] * (parts * width - len(v)) for v in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    trees = staged(_trees(rows, parts, width), "cover-trees")
    for _ in range(rounds if first else 0):
        books = _next_books(trees, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                kept = batch.column("rows").slice(at, 1).flatten()
                found = [CoverTree.unpack(tree.as_py()).codes(book) for tree, book in zip(batch.column("trees")[at], books)]
                codes = np.stack([code for code, _ in found], 1)
                yield pa.RecordBatch.from_arrays(
                    [*kept.flatten(), pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()),
                                                              pa.array(codes.ravel(), pa.int32())),
                     pa.array(sum(error for _, error in found))], [*(f.name for f in kept.type), "codes", "error"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "vec"]
    return trees.mapInArrow(assign, ", ".join([*kept, "codes array<int>", "error long"])), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(codes: DataFrame, group: str, name: str) -> DataFrame:
    """``codes`` with the error summed over all rows of the same ``group`` as ``name``; nulls form one group."""
    totals = codes.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("_total"))
    return codes.join(totals, codes[group].eqNullSafe(totals["_group"])).select(*codes.columns, F.col("_total").alias(name))

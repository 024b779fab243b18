"""Exact top-k search by inner product: tiled matrix products, a partial selection per tile, merged as a tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_WIDTH = 16
PAIRS = "query_id long, vec_id long, score long"


def floor_scaled(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), or null if the vector or any component is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, shard_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and scores of each query's k best vectors of one tile; ``shard_ids`` ascend.

    Doubles hold the products exactly while they stay small; larger ones use integer arithmetic. The
    column number is part of the sorting key, so that ties go to the smaller id.
    """
    size = len(shard_ids)
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, queries.shape[1])
    small = bound * (size + 1) < 2 ** 62 and bound < 2 ** 53
    if small:
        scores = (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ shard.T
    own = query_ids[:, None] == shard_ids[None, :]
    k = min(k + 1, size)  # one more, as the query itself may be among them
    if small:
        keys = scores * size + np.arange(size - 1, -1, -1)
        columns = np.argpartition(keys, size - k, axis=1)[:, size - k:]
    else:
        columns = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(query_ids)), columns.shape[1])
    columns = columns.ravel()
    keep = ~own[rows, columns]
    rows, columns = rows[keep], columns[keep]
    return rows, shard_ids[columns], scores[rows, columns]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, query_tile: int = 2048,
          shard_tile: int = 4096) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own.

    Both inputs have ``vec_id`` and an integer array ``vec``; rows with a null take no part and of rows
    that repeat an id one counts. Queries and vectors are dealt into tiles by a hash of their id, every
    query tile meets every vector tile in a task of its own, and the short lists that remain are merged
    ``MERGE_WIDTH`` tiles at a time. Ties go to the smaller id; a query gets fewer rows if fewer exist.
    An empty table gives no rows.
    """
    def once(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("vec").cast("array<long>")).dropna()
        return rows.groupBy("vec_id").agg(F.min("vec").alias("vec"))

    vectors, queries = once(vectors), once(queries)
    shards = -(-vectors.count() // shard_tile) or 1
    groups = -(-queries.count() // query_tile) or 1

    def dealt(rows: DataFrame, own: str, tiles: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "tile": pa.array([], pa.int32()),
                             "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        tile = right.column("shard")[0].as_py()
        right = right.sort_by("vec_id")
        width = max(max(len(v) for v in t.column("vec").combine_chunks()) for t in (left, right))
        ids, shard = right.column("vec_id").to_numpy(), _matrix(right.column("vec"), width)
        query_ids, matrix = left.column("vec_id").to_numpy(), _matrix(left.column("vec"), width)
        found = []
        for at in range(0, len(query_ids), 256):
            rows, vec_ids, scores = best_in_tile(matrix[at:at + 256], query_ids[at:at + 256], shard, ids, k)
            found.append((query_ids[at + rows], vec_ids, scores))
        query_id, vec_id, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": query_id, "tile": np.full(len(query_id), tile, np.int32),
                         "vec_id": vec_id, "score": score})

    left = dealt(queries, "part", groups, "shard", shards).groupBy("part", "shard")
    right = dealt(vectors, "shard", shards, "part", groups).groupBy("part", "shard")
    best = left.cogroup(right).applyInArrow(search, "query_id long, tile int, vec_id long, score long")

    def merged(lists: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    while shards > MERGE_WIDTH:
        best = merged(best.withColumn("tile", F.floor(F.col("tile") / MERGE_WIDTH).cast("int")), "query_id", "tile")
        shards = -(-shards // MERGE_WIDTH)
    return merged(best, "query_id").select("query_id", "rank", "vec_id", "score")

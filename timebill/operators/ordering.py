"""Ranks and lags within a key, or over a whole table, without sending a large key to one task.

A window such as ``row_number() OVER (PARTITION BY card_id ORDER BY ...)`` puts all
rows of one key in one task, and a window without a partition key puts the whole
table there. These helpers split the ordering into buckets that are prefixes of
the order (for example the work date, then the first characters of the id):

* rows are numbered inside their finest bucket, which stays small;
* the rows of each bucket are counted, and each bucket's offset is the number of
  rows in earlier buckets, computed level by level over the small count tables;
* a row's position is its bucket offset plus its number inside the bucket.

Buckets are computed from the data, not from sampled range bounds, so the counts
and the numbered rows always agree, also when a stage is recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket is an expression and the direction it sorts in under the order: "asc", "desc",
# "asc_nulls_last", "desc_nulls_first", ... (the names of Column sort methods).
Bucket = tuple[Column, str]


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` treating nulls as equal; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def _tag(df: DataFrame, levels: list[list[Bucket]]) -> tuple[DataFrame, list[list[tuple[str, str]]]]:
    names = []
    for li, level in enumerate(levels):
        level_names = []
        for bi, (expr, direction) in enumerate(level):
            name = f"_b{li}_{bi}"
            df = df.withColumn(name, expr)
            level_names.append((name, direction))
        names.append(level_names)
    return df, names


def rank_within(df: DataFrame, keys: list[str], order: list[Column], levels: list[list[Bucket]],
                name: str = "rank") -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY keys ORDER BY order)`` as ``name``.

    ``order`` must be a total order within the keys, and each level of ``levels``
    must refine the previous one while staying a prefix of ``order``. With no
    keys the rank is global; the coarsest level must then have few distinct values.
    """
    tagged, names = _tag(df, levels)
    bucket_cols = [n for level in names for n, _ in level]
    finest = list(keys) + bucket_cols
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*finest).orderBy(*order)))
    counts = tagged.groupBy(*finest).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.lit(0).cast("bigint"))
    prefix = list(keys)
    for level in names:
        here = [n for n, _ in level]
        sizes = counts.groupBy(*prefix, *here).agg(F.sum("_n").alias("_m"))
        earlier = (Window.partitionBy(*prefix).orderBy(*[getattr(F.col(n), d)() for n, d in level])
                   .rowsBetween(Window.unboundedPreceding, -1))
        level_offsets = sizes.select(*prefix, *here, F.coalesce(F.sum("_m").over(earlier), F.lit(0)).alias("_o"))
        offsets = (_join_on(offsets, level_offsets, prefix + here)
                   .withColumn("_offset", F.col("_offset") + F.col("_o")).drop("_o"))
        prefix = prefix + here
    ranked = _join_on(local, offsets.select(*finest, "_offset"), finest)
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_local", "_offset", *bucket_cols)


def previous_within(df: DataFrame, keys: list[str], order_col: str, value: str, name: str,
                    bucket: Column) -> DataFrame:
    """Add ``lag(value) OVER (PARTITION BY keys ORDER BY order_col)`` as ``name`` and ``_first``.

    ``bucket`` must be non-decreasing in ``order_col`` (for example ``seq div 4096``),
    so each (key, bucket) group is small. The first row of a bucket takes the last
    value of the key's nearest earlier bucket; ``_first`` marks the key's first row.
    """
    tagged = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(order_col)
    local = (tagged.withColumn("_lag", F.lag(value).over(w))
             .withColumn("_head", F.row_number().over(w) == 1))
    last = tagged.groupBy(*keys, "_bk").agg(F.max_by(F.col(value), F.col(order_col)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_bk")
    bounds = last.select(*keys, "_bk", F.lag("_last").over(before).alias("_carry"),
                         (F.row_number().over(before) == 1).alias("_first_bucket"))
    joined = _join_on(local, bounds, list(keys) + ["_bk"])
    return (joined.withColumn(name, F.when(F.col("_head"), F.col("_carry")).otherwise(F.col("_lag")))
            .withColumn("_first", F.col("_head") & F.col("_first_bucket"))
            .drop("_bk", "_lag", "_head", "_carry", "_first_bucket"))

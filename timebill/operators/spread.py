"""Joins that spread heavy keys over several tasks, for keys that hold a large part of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1 << 20
MOST_HEAVY_KEYS = 1000


def spread_join(many: DataFrame, few: DataFrame, key: str, how: str = "inner", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``many`` joined to ``few`` on ``key`` (inner or left), with at most about ``rows_per_task`` rows of a key together.

    The rows of a key with more of them than that are dealt into parts at random, but repeatably, and the key's rows
    of ``few`` are copied to each part. A key is also left whole if it holds under a thousandth of all rows, so there
    are at most ``MOST_HEAVY_KEYS`` heavy keys, few enough to send to every task.
    """
    share = max(rows_per_task, -(-many.count() // MOST_HEAVY_KEYS))
    heavy = (many.groupBy(key).agg(F.ceil(F.count("*") / share).cast("int").alias("_parts"))
             .where((F.col("_parts") > 1) & F.col(key).isNotNull()))
    parts = F.coalesce("_parts", F.lit(1)).cast("long")
    dealt = many.join(F.broadcast(heavy), key, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), parts))
    copied = few.join(F.broadcast(heavy), key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [key, "_part"], how).drop("_part")

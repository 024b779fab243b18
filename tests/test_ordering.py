"""Bucketed ranks and lags equal their single-window versions, also when one key holds most rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from timebill.operators.ordering import previous_within, rank_within


@pytest.fixture()
def skewed(spark):
    # Key 1 holds three quarters of the rows; v repeats and may be null.
    return spark.range(4000).select(
        F.when(F.col("id") % 4 != 0, F.lit(1)).otherwise(F.col("id") % 37).cast("bigint").alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") * 7919 % 401).alias("v"),
        F.col("id").alias("u"))


def pairs(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_rank_within_key_matches_window(skewed):
    order = [F.col("v").desc(), F.col("u").asc()]
    want = skewed.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    levels = [[(F.floor(F.col("v") / 50), "desc")], [(F.col("v"), "desc"), (F.floor(F.col("u") / 100), "asc")]]
    got = rank_within(skewed, ["k"], order, levels)
    assert pairs(got, "u", "rank") == pairs(want, "u", "rank")


def test_global_rank_matches_window(skewed):
    order = [F.col("v").desc_nulls_first(), F.col("u").asc()]
    want = skewed.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    levels = [[(F.floor(F.col("v") / 100), "desc_nulls_first")], [(F.col("v"), "desc_nulls_first")]]
    got = rank_within(skewed, [], order, levels)
    assert pairs(got, "u", "rank") == pairs(want, "u", "rank")


def test_previous_within_matches_lag(skewed):
    w = Window.partitionBy("k").orderBy("u")
    want = skewed.withColumn("p", F.lag("v").over(w)).withColumn("f", F.row_number().over(w) == 1)
    got = previous_within(skewed, ["k"], "u", "v", "p", F.floor(F.col("u") / 64)).withColumnRenamed("_first", "f")
    assert pairs(got, "u", "p", "f") == pairs(want, "u", "p", "f")

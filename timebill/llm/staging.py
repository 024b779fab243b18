"""Tables written in the middle of a job, so that later steps read them instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from timebill.session import new_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``rows`` to a new folder that all executors share, and read them back.

    With ``free_shuffles``, what was shuffled for them leaves the disk as soon as they are written.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name

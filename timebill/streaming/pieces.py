"""A table that a stream keeps current: one folder for each micro-batch, merged into one from time to time."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import folder_names, path_exists

MERGE_EVERY = 16


class Pieces:
    """What each batch adds to a table, so that readers always find the state after the last whole batch.

    A batch that is repeated after a failure finds its piece and adds nothing; a piece that was not finished is
    never read. Every ``MERGE_EVERY`` batches the piece holds the whole table, and older ones are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _finished(self) -> dict[int, str]:
        names = sorted(n for n in folder_names(self.spark, self.path) if path_exists(self.spark, os.path.join(self.path, n, "_SUCCESS")))
        return {int(name.split("-")[0]): name for name in reversed(names)}

    def has(self, batch_id: int) -> bool:
        return batch_id in self._finished()

    def whole(self, batch_id: int) -> bool:
        """Whether the piece of this batch holds the whole table."""
        return batch_id % MERGE_EVERY == MERGE_EVERY - 1

    def add(self, batch_id: int, rows: DataFrame) -> None:
        if not self.has(batch_id):
            name = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
            rows.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(os.path.join(self.path, name))

    def piece(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, self._finished()[batch_id]))

    def read(self) -> DataFrame:
        """All rows from the last whole piece on; ``batch`` tells which piece a row is from."""
        return self._read(max((b for b in self._finished() if self.whole(b)), default=0))

    def read_all(self) -> DataFrame:
        """The rows of all pieces, for a table whose pieces are never merged."""
        return self._read(0)

    def _read(self, first: int) -> DataFrame:
        return self.spark.read.parquet(*[os.path.join(self.path, name) for b, name in self._finished().items() if b >= first])

"""Text files, one for each value of a column."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import local_path

# Characters that Spark writes as %XX in the folder names of a partitioned table.
ESCAPED = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def write_text_files(rows: DataFrame, key: str, order: str, path: str) -> None:
    """Write the ``text`` of ``rows`` to a new folder ``path``: one file per value of ``key``, its lines sorted by ``order``.

    Each file has its own folder ``<key>=<value>``, as in a partitioned table, so Spark reads ``key`` back as a column.
    On a local or mounted disk the tasks create the files themselves, because Hadoop starts processes for each file
    there to set its permissions, which takes far longer than writing it.
    """
    rows = rows.withColumn(key, F.nullif(F.col(key), F.lit(""))).repartition(key).sortWithinPartitions(key, order)
    root = local_path(rows.sparkSession, path)
    if root is None:
        rows.select(key, "text").write.partitionBy(key).text(path)
        return

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for value, own in groupby(lines, itemgetter(0)):
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else re.sub(ESCAPED, lambda found: f"%{ord(found[0]):02X}", value)
            folder = os.path.join(root, f"{key}={name}")
            os.makedirs(folder, exist_ok=True)
            # Readers skip names with a dot, so they never see half a file, and a repeated task replaces whole ones.
            unfinished = os.path.join(folder, f".part-{attempt}")
            with open(unfinished, "wb") as file:
                file.writelines(text for _, text in own)
            os.replace(unfinished, os.path.join(folder, "part-00000.txt"))
        yield from ()

    os.makedirs(root)
    line = F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).cast("binary")
    rows.select(key, line.alias("line")).mapInArrow(write, "written long").write.format("noop").mode("append").save()
    open(os.path.join(root, "_SUCCESS"), "x").close()

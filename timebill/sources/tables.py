"""Readers and writers for the billing tables.

Every read goes through a declared schema (``schemas.TABLES``). Parquet is the
storage format; JSON exports of the tracker (one object per line, or a JSON array
with ``multi_line=True``) read through the same schemas.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``, on whatever file system it names; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return [status.getPath().getName() for status in found]


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it if it lies on a local or mounted disk, else None."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(jpath).toUri().getPath() if files.getUri().getScheme() == "file" else None


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


# ISO-8601 timestamps with microseconds and offset, as the JSON exports carry them.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_json_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read a JSON export of a table with its declared schema.

    Nested fields (assignees, owner, members) keep their struct types; JSON-valued
    fields such as tags stay text, because their elements mix objects and strings.
    """
    return (spark.read.schema(schemas.TABLES[name]).option("multiLine", multi_line)
            .option("mode", "PERMISSIVE").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def write_json_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as JSON lines, keeping microseconds in timestamps."""
    df.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet. Jobs write new paths and never overwrite a path they read."""
    df.write.mode(mode).parquet(path)


class Tables:
    """Lazy access to the tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.base_dir, name), name)

    @cached_property
    def spaces(self) -> DataFrame:
        return self.read("spaces")

    @cached_property
    def boards(self) -> DataFrame:
        return self.read("boards")

    @cached_property
    def cards(self) -> DataFrame:
        return self.read("cards")

    @cached_property
    def time_entries(self) -> DataFrame:
        return self.read("time_entries")

    @cached_property
    def entry_submissions(self) -> DataFrame:
        return self.read("entry_submissions")

    @cached_property
    def entry_changes(self) -> DataFrame:
        return self.read("entry_changes")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @cached_property
    def invoice_cards(self) -> DataFrame:
        return self.read("invoice_cards")

    @cached_property
    def status_changes(self) -> DataFrame:
        return self.read("status_changes")

    @cached_property
    def invoice_deletions(self) -> DataFrame:
        return self.read("invoice_deletions")

    @cached_property
    def invoice_requests(self) -> DataFrame:
        return self.read("invoice_requests")

    @cached_property
    def selection(self) -> DataFrame:
        return self.read("selection")

    @cached_property
    def selection_toggles(self) -> DataFrame:
        return self.read("selection_toggles")

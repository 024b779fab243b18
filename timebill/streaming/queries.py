"""Named streaming queries: each streams one table of a folder to completion and returns the result.

The stream reads the table file with its declared schema; its progress and state
live in a fresh folder under the session's checkpoint folder. Running the same
job again with the same ``state_dir`` resumes from the saved progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans import jobs
from ..session import new_run_dir
from ..sources import Tables, schemas, table_path
from .jobs import CardCommandStream, EntryChangeStream, StatusChangeStream, SubmissionStream


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``: a folder that files land in, or a single file."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not _is_dir(spark, path):
        # A file stream watches a folder; a single file is that folder filtered to its name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_entry_changes(spark: SparkSession, base: str, changes_path: str, state_dir: str,
                      max_files: int | None = None) -> EntryChangeStream:
    job = EntryChangeStream(spark, state_dir)
    job.run(read_stream(spark, table_path(base, "time_entries"), "time_entries"),
            read_stream(spark, changes_path, "entry_changes", max_files))
    return job


def run_status_changes(spark: SparkSession, base: str, changes_path: str, state_dir: str,
                       max_files: int | None = None) -> StatusChangeStream:
    job = StatusChangeStream(spark, state_dir)
    job.run(*(read_stream(spark, table_path(base, name), name) for name in ("invoices", "invoice_cards")),
            read_stream(spark, changes_path, "status_changes", max_files))
    return job


def run_submissions(spark: SparkSession, submissions_path: str, state_dir: str,
                    max_files: int | None = None) -> SubmissionStream:
    job = SubmissionStream(spark, state_dir)
    job.run(read_stream(spark, submissions_path, "entry_submissions", max_files))
    return job


def stream_time_summary(spark: SparkSession, base: str) -> DataFrame:
    """Time per card, kept current while the entry write log streams in."""
    return run_entry_changes(spark, base, table_path(base, "entry_changes"), new_run_dir(spark, "stream-summary")).current_summary()


def stream_board_time_totals(spark: SparkSession, base: str) -> DataFrame:
    """Time per board, kept current while the entry write log streams in."""
    job = run_entry_changes(spark, base, table_path(base, "entry_changes"), new_run_dir(spark, "stream-boards"))
    return job.current_board_totals(Tables(spark, base).cards)


def run_card_commands(spark: SparkSession, base: str, changes_path: str, state_dir: str,
                      max_files: int | None = None) -> CardCommandStream:
    """Stream status changes into an outbox of commands, and that outbox into deliveries."""
    outbox = run_status_changes(spark, base, changes_path, os.path.join(state_dir, "status"), max_files).outbox_path
    job = CardCommandStream(spark, os.path.join(state_dir, "delivery"))
    job.run(read_stream(spark, outbox, "card_commands", max_files))
    return job


def stream_card_commands(spark: SparkSession, base: str) -> DataFrame:
    """The command that each card ends with, delivered while status changes stream in."""
    return run_card_commands(spark, base, table_path(base, "status_changes"), new_run_dir(spark, "stream-commands")).final_commands()


def stream_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Invoice statuses after the streamed changes; card commands go to an outbox, rejected changes to a table."""
    run = new_run_dir(spark, "stream-status")
    job = run_status_changes(spark, base, table_path(base, "status_changes"), run)
    jobs.stage(job.rejected(), os.path.join(run, "rejected_changes"))
    return job.current_invoices(Tables(spark, base).invoices)


def stream_entry_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Streamed submissions, checked; accepted ones are stored as entries and the rest quarantined."""
    run = new_run_dir(spark, "stream-ingest")
    job = run_submissions(spark, table_path(base, "entry_submissions"), run)
    return jobs.ingest_time_entries(spark, job.submissions(), Tables(spark, base).time_entries,
                                    os.path.join(run, "time_entries_added"), os.path.join(run, "quarantine"), run)

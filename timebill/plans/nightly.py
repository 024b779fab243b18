"""One night of billing: five jobs in a row, each on the tables that the earlier ones left."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import entries as entry_ops
from ..operators import entry_log
from ..operators import invoices as inv_ops
from ..sources import Tables, folder_names, path_exists, schemas
from . import jobs


class Night:
    """The steps of one night below ``folder``. A step that failed starts anew, a finished one is not repeated.

    Every attempt writes to a folder of its own and marks it at its end, so what a failed attempt left is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def step(self, name: str, work: Callable[[str], None]) -> str:
        """The folder that ``work`` filled, now or in an earlier run."""
        for attempt in folder_names(self.spark, self.folder):
            path = os.path.join(self.folder, attempt)
            if attempt.startswith(f"{name}-") and path_exists(self.spark, os.path.join(path, "done", "_SUCCESS")):
                return path
        path = os.path.join(self.folder, f"{name}-{uuid.uuid4().hex[:8]}")
        work(path)
        self.spark.range(1).write.parquet(os.path.join(path, "done"))
        return path

    def table(self, step: str, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(step, name))


def run_night(spark: SparkSession, t: Tables, folder: str, now) -> dict[str, str]:
    """Replay the entry log, store submitted time, settle statuses, delete invoices and bill the requests.

    Returns the folders with the next ``time_entries``, ``cards``, ``invoices`` and ``invoice_cards``, and with what was
    refused: ``rejected_changes``, ``quarantine``, ``rejected_statuses`` and ``rejected_requests``.
    """
    night = Night(spark, folder)

    def replay(path: str) -> None:
        rows = entry_log.replay_touched(t.time_entries, t.entry_changes, lambda df, name: jobs.stage(df, os.path.join(path, name)))
        jobs.stage(rows, os.path.join(path, "replay"))
        entry_log.rejected_changes(rows).write.parquet(os.path.join(path, "rejected"))

    replayed = night.step("replay", replay)

    def ingest(path: str) -> None:
        entries = entry_log.next_entries(t.time_entries, t.entry_changes, spark.read.parquet(os.path.join(replayed, "replay")))
        report = jobs.stage(entry_ops.ingest_report(t.entry_submissions, entries), os.path.join(path, "report"))
        report.where("not accepted").write.parquet(os.path.join(path, "quarantine"))
        entries.unionByName(entry_ops.accepted_entries(report)).write.parquet(os.path.join(path, "time_entries"))

    ingested = night.step("ingest", ingest)
    settled = night.step("settle", lambda path: jobs.settle_status_changes(
        spark, t.status_changes, t.invoices, t.invoice_cards, t.cards, path))
    deleted = night.step("delete", lambda path: jobs.settle_invoice_deletions(
        spark, t.invoice_deletions, night.table(settled, "invoices"), t.invoice_cards, path))

    def bill(path: str) -> None:
        invoices, lines = night.table(deleted, "invoices"), night.table(deleted, "invoice_cards")
        store = jobs.InvoiceStore(os.path.join(path, "new_invoices"), os.path.join(path, "new_lines"), invoices)
        out = jobs.create_invoices(spark, t.invoice_requests, t.selection, night.table(settled, "cards"), t.boards, t.spaces,
                                   night.table(ingested, "time_entries"), store, now, path)
        out["rejected"].write.parquet(os.path.join(path, "rejected_requests"))
        invoices.unionByName(spark.read.schema(schemas.INVOICES).parquet(store.invoices_path)).write.parquet(os.path.join(path, "invoices"))
        lines.unionByName(spark.read.schema(schemas.INVOICE_CARDS).parquet(store.lines_path)).write.parquet(os.path.join(path, "invoice_cards"))

    billed = night.step("bill", bill)
    return {"time_entries": f"{ingested}/time_entries", "cards": f"{settled}/cards", "invoices": f"{billed}/invoices",
            "invoice_cards": f"{billed}/invoice_cards", "new_invoices": f"{billed}/new_invoices",
            "rejected_changes": f"{replayed}/rejected", "quarantine": f"{ingested}/quarantine",
            "rejected_statuses": f"{settled}/rejected", "rejected_requests": f"{billed}/rejected_requests"}


def billed_invoices(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Every invoice after a night: whether it is new, and its cards, minutes and rubles from its lines."""
    invoices = spark.read.schema(schemas.INVOICES).parquet(tables["invoices"])
    lines = spark.read.schema(schemas.INVOICE_CARDS).parquet(tables["invoice_cards"])
    new = spark.read.schema(schemas.INVOICES).parquet(tables["new_invoices"]).select("id", F.lit(True).alias("is_new"))
    totals = inv_ops.invoice_summary(invoices, lines).select("id", "board_id", "status", "total_cards", "total_time_spent")
    amounts = inv_ops.invoice_amount(invoices, lines)
    amounts = amounts.select(F.col(amounts.columns[0]).alias("id"), "amount_rub")
    return totals.join(amounts, "id").join(new, "id", "left").select(
        "id", "board_id", "status", F.coalesce("is_new", F.lit(False)).alias("is_new"), "total_cards", "total_time_spent", "amount_rub")

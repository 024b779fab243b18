"""Jobs that change tables. Each writes new paths: it never overwrites a path it reads, and refuses
to write over an existing output path.

Plain Parquet has no transactions spanning two tables, so jobs rely on write order
and stable ids: an invoice's id is its request id and a line's id is
``<request_id>:<card_id>``, so a job that is retried after a failure, or run again,
completes the missing writes and adds nothing twice. Results that two writes share
are written once to a staging path first, which also cuts the lineage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cards as card_ops
from ..operators import entries as entry_ops
from ..operators import entry_log, invoices as inv_ops, posted_rows, reports, status as status_ops, tracker_pages
from ..sources import path_exists, schemas, write_text_files


def read_or_empty(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table at ``path``, or an empty one with the table's schema when nothing is there yet."""
    schema = schemas.TABLES[table]
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new ``path`` and read it back: computed once, lineage cut."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class InvoiceStore:
    """Where invoice headers and lines are appended. ``known_*`` are tables already stored elsewhere."""
    invoices_path: str
    lines_path: str
    known_invoices: DataFrame | None = None


def create_invoices(spark: SparkSession, requests: DataFrame, selection: DataFrame, cards: DataFrame,
                    boards: DataFrame, spaces: DataFrame, entries: DataFrame, store: InvoiceStore, now,
                    work_dir: str) -> dict[str, DataFrame]:
    """Make one draft invoice per request with billable selected cards, and store it.

    Lines are written before headers, so a header never exists without its lines;
    invoice ids already stored are skipped, so a rerun adds nothing. Returns the
    created rows (one per line, with the header repeated) and the requests that
    made no invoice with their reason.
    """
    present = read_or_empty(spark, store.invoices_path, "invoices").select("id")
    if store.known_invoices is not None:
        present = present.unionByName(store.known_invoices.select("id"))
    rows = inv_ops.create_invoice_rows(requests, selection, cards, boards, spaces, entries, now)
    rows = rows.join(present.withColumnRenamed("id", "invoice_id"), "invoice_id", "left_anti")
    staged = stage(rows, os.path.join(work_dir, "new_invoice_rows"))
    # A run that stopped between the two writes left lines without headers: skip those line ids.
    written_lines = read_or_empty(spark, store.lines_path, "invoice_cards").select("id")
    (inv_ops.lines_from_rows(staged).join(written_lines, "id", "left_anti")
     .write.mode("append").parquet(store.lines_path))
    # Headers are made for all stored lines that have none, also those of an earlier run that stopped here, even if
    # their cards cannot be billed any more. Totals come from the stored lines.
    open_lines = read_or_empty(spark, store.lines_path, "invoice_cards").join(
        present.withColumnRenamed("id", "invoice_id"), "invoice_id", "left_anti")
    inv_ops.draft_headers(requests, boards, spaces, open_lines, now).write.mode("append").parquet(store.invoices_path)
    made = staged.select("invoice_id").distinct()
    skipped = present.withColumnRenamed("id", "invoice_id").join(
        requests.select(F.col("request_id").alias("invoice_id")).distinct(), "invoice_id", "left_semi")
    outcomes = inv_ops.request_outcomes(requests, selection, cards, boards, spaces, made.unionByName(skipped))
    existed = skipped.select(F.col("invoice_id").alias("request_id"), F.lit(None).cast("bigint").alias("board_id"),
                             F.lit("exists").alias("reason"))
    return {"rows": staged, "rejected": outcomes.unionByName(existed)}


def ingest_time_entries(spark: SparkSession, submissions: DataFrame, stored: DataFrame, entries_path: str,
                        quarantine_path: str, work_dir: str) -> DataFrame:
    """Validate submissions, append accepted ones to ``entries_path``, quarantine the rest.

    ``stored`` is every entry stored so far (including what ``entries_path`` holds).
    A rerun appends nothing: ids that either table holds already are not quarantined again.
    """
    report = stage(entry_ops.ingest_report(submissions, stored), os.path.join(work_dir, "ingest_report"))
    held = read_or_empty(spark, entries_path, "time_entries").select("id")
    if path_exists(spark, quarantine_path):
        held = held.union(spark.read.schema(report.schema).parquet(quarantine_path).select("id"))
    held = stage(held.distinct().withColumnRenamed("id", "held_id"), os.path.join(work_dir, "held_ids"))
    entry_ops.accepted_entries(report).write.mode("append").parquet(entries_path)
    refused = report.where(~F.col("accepted"))
    (refused.join(held, refused["id"].eqNullSafe(held["held_id"]), "left_anti")
     .write.mode("append").parquet(quarantine_path))
    return report.select("id", "card_id", "hours_value", "minutes_value", "description", "date", "accepted",
                         "errors")


def apply_entry_changes(spark: SparkSession, entries: DataFrame, changes: DataFrame, next_path: str,
                        rejects_path: str, work_dir: str) -> DataFrame:
    """Replay the write log once and write the next entries table and the rejected changes."""
    after, rejected = entry_log.apply_entry_changes(entries, changes, lambda df, name: stage(df, os.path.join(work_dir, name)))
    after.write.mode("errorifexists").parquet(next_path)
    rejected.write.mode("errorifexists").parquet(rejects_path)
    return spark.read.schema(schemas.TIME_ENTRIES).parquet(next_path)


def update_time_entries(spark: SparkSession, entries: DataFrame, changes: DataFrame, next_path: str,
                        work_dir: str) -> DataFrame:
    """Apply patches, write the next entries table, and return the outcome per patch."""
    report, nxt = entry_ops.update_time_entries(entries, changes)
    nxt.write.mode("errorifexists").parquet(next_path)
    return stage(report, os.path.join(work_dir, "patch_outcomes"))


def delete_time_entries(spark: SparkSession, entries: DataFrame, changes: DataFrame, next_path: str,
                        work_dir: str) -> DataFrame:
    """Delete requested entries, write the next entries table, and return the removed rows."""
    removed, nxt = entry_ops.delete_time_entries(entries, changes)
    nxt.write.mode("errorifexists").parquet(next_path)
    return stage(removed, os.path.join(work_dir, "removed_entries"))


def settle_status_changes(spark: SparkSession, changes: DataFrame, invoices: DataFrame, lines: DataFrame,
                          cards: DataFrame, out_dir: str) -> DataFrame:
    """Apply status changes: next invoices, one command per card (outbox), next cards, and the report.

    Statuses are saved after the card commands are written, as the single-invoice
    flow does, so an interrupted run leaves the invoice in its old status.
    """
    commands = stage(status_ops.card_commands(changes, invoices, lines), os.path.join(out_dir, "card_commands"))
    card_ops.apply_card_commands(cards, commands).write.mode("errorifexists").parquet(os.path.join(out_dir, "cards"))
    status_ops.next_invoices(invoices, changes).write.mode("errorifexists").parquet(os.path.join(out_dir, "invoices"))
    report = stage(status_ops.settle_report(changes, invoices, lines), os.path.join(out_dir, "report"))
    report.where(~F.col("accepted")).write.mode("errorifexists").parquet(os.path.join(out_dir, "rejected"))
    return report


def migrate_invoice_cards(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Write the lines in the current layout to a new table and return it."""
    return stage(inv_ops.migrate_invoice_cards(lines), out_path)


def delete_invoices(spark: SparkSession, invoices: DataFrame, lines: DataFrame, ids: DataFrame,
                    out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the remaining headers and lines after deleting the requested invoices."""
    headers, kept = inv_ops.delete_invoices(invoices, lines, ids)
    headers = stage(headers, os.path.join(out_dir, "invoices"))
    kept = stage(kept, os.path.join(out_dir, "invoice_cards"))
    return headers, kept


def settle_invoice_deletions(spark: SparkSession, requests: DataFrame, invoices: DataFrame, lines: DataFrame,
                             out_dir: str) -> DataFrame:
    """Delete the invoices that the requests name, with their lines; what each request removed."""
    report = stage(inv_ops.deletion_report(requests, invoices, lines), os.path.join(out_dir, "report"))
    delete_invoices(spark, invoices, lines, report.where("deleted").select("invoice_id"), out_dir)
    return report


def export_invoice_documents(spark: SparkSession, invoices: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """Write one printable text document per invoice as JSON records (invoice_id, document)."""
    docs = reports.invoice_documents(invoices, lines)
    docs.write.mode("errorifexists").json(out_path)
    return spark.read.schema("invoice_id string, document string").json(out_path)


def store_posted_rows(spark: SparkSession, posts: DataFrame, invoices: DataFrame, store_dir: str, work_dir: str) -> DataFrame:
    """Append accepted posts to the table of ``store_dir`` that they name, and quarantine the rest with the reason.

    Ids follow from ``seq``, and ids or quarantined posts that are there already are skipped, so a rerun adds nothing.
    """
    posts = stage(posts.dropDuplicates(["seq"]), os.path.join(work_dir, "posts"))
    typed = {target: stage(posted_rows.typed_posts(posts, target, invoices), os.path.join(work_dir, f"typed_{target}"))
             for target in posted_rows.TARGETS}
    for target, rows in typed.items():
        path = os.path.join(store_dir, target)
        stored = read_or_empty(spark, path, target).select("id")
        (rows.where("reason is null").join(stored, "id", "left_anti").select(*schemas.TABLES[target].fieldNames())
         .write.mode("append").parquet(path))
    report = stage(posted_rows.posts_report(posts, typed), os.path.join(work_dir, "report"))
    refused, path = report.where("not accepted").select("seq", "target", "body", "posted_at", "reason"), os.path.join(store_dir, "quarantine")
    if path_exists(spark, path):
        refused = refused.join(spark.read.schema(refused.schema).parquet(path).select("seq"), "seq", "left_anti")
    refused.write.mode("append").parquet(path)
    return report


def import_tracker_pages(spark: SparkSession, pages: DataFrame, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the next spaces, boards and cards tables from saved responses; what became of each object's newest version.

    ``stored`` has the tables as they are, with one row for each id. Broken pages and objects go to ``quarantine``.
    """
    elements = stage(tracker_pages.page_elements(pages), os.path.join(out_dir, "elements"))
    broken = elements.where("reason is not null").select("page_id", "kind", "place", "text", "reason")
    newest = {}
    for kind in tracker_pages.KINDS:
        typed = stage(tracker_pages.typed_objects(elements, kind), os.path.join(out_dir, "typed", kind))
        broken = broken.unionByName(typed.where("reason is not null").select(
            "page_id", F.lit(kind).alias("kind"), "place", "text", "reason"))
        newest[kind] = stage(tracker_pages.newest_objects(typed, stored[kind]), os.path.join(out_dir, "newest", kind))
        tracker_pages.next_table(stored[kind], newest[kind]).write.parquet(os.path.join(out_dir, kind))
    broken.write.parquet(os.path.join(out_dir, "quarantine"))
    return tracker_pages.import_report(newest)


def write_invoice_documents(spark: SparkSession, invoices: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one text file per invoice, in a folder named after it, and return all printed lines with their numbers."""
    layout = stage(reports.invoice_document_lines(invoices, lines), os.path.join(out_dir, "lines"))
    write_text_files(layout, "invoice_id", "line_no", os.path.join(out_dir, "documents"))
    return layout

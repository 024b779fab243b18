"""Named queries: each takes a session and a folder of tables and returns a DataFrame.

Queries that change tables run their job first, writing below a fresh folder
under the session's checkpoint folder, and return the job's report read back from
what was written. Parameters that a single request would carry (a card, a space,
a set of statuses) have defaults and can be passed by keyword.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cards as card_ops
from ..operators import billing_trail, checks, reports, selection as sel_ops, status as status_ops
from ..operators import entries as entry_ops
from ..operators import invoices as inv_ops
from ..operators.posted_rows import REPORT
from ..session import new_run_dir
from ..sources import Tables
from ..sources.schemas import CARDS
from . import jobs, nightly

# Clock for jobs that stamp rows, fixed so reruns and checks give the same rows.
DEFAULT_NOW = datetime(2026, 3, 1, 0, 0, 0)
# The support card that collects a large share of all logged time.
DEFAULT_CARD_ID = 20000001
DEFAULT_SPACE_ID = 1008
OPEN_STATUSES = ("draft", "sent")


# --- cards -------------------------------------------------------------------------------

def latest_cards(spark: SparkSession, base: str) -> DataFrame:
    """One current row per card (the greatest updated), all columns as stored."""
    return card_ops.latest_cards(Tables(spark, base).cards).select(*CARDS.fieldNames())


def visible_cards(spark: SparkSession, base: str) -> DataFrame:
    """Live cards that are not archived."""
    return card_ops.visible_cards(Tables(spark, base).cards)


def billable_cards(spark: SparkSession, base: str) -> DataFrame:
    """Visible cards in state Done, whatever time they carry."""
    return card_ops.billable_cards(Tables(spark, base).cards)


def card_total_time(spark: SparkSession, base: str) -> DataFrame:
    """Per card: tracker minutes, logged minutes and their total."""
    t = Tables(spark, base)
    return card_ops.card_total_time(t.cards, t.time_entries)


def card_report(spark: SparkSession, base: str) -> DataFrame:
    """One display row per visible card."""
    t = Tables(spark, base)
    return card_ops.card_report(t.cards, t.time_entries)


def board_time_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per board: minutes over its visible cards, with a label."""
    t = Tables(spark, base)
    return card_ops.board_time_totals(t.cards, t.time_entries)


def scan_live_cards(spark: SparkSession, base: str, board_id: int | None = None) -> DataFrame:
    """Live cards of ``board_id``, or of every board when it is null or 0."""
    return card_ops.live_cards(Tables(spark, base).cards, board_id)


def get_extended_cards(spark: SparkSession, base: str) -> DataFrame:
    """Full current records of the selected cards, live or not."""
    t = Tables(spark, base)
    return card_ops.extended_cards(t.cards, t.selection)


def get_board(spark: SparkSession, base: str, board_ids=None) -> DataFrame:
    """Boards requested by the billing requests (or ``board_ids``), with their cards nested; missing ids are written."""
    t = Tables(spark, base)
    ids = (t.invoice_requests.select("board_id") if board_ids is None
           else spark.createDataFrame([(int(b),) for b in board_ids], "board_id bigint"))
    full, missing = card_ops.boards_with_cards(t.boards, t.cards, ids)
    jobs.stage(missing, os.path.join(new_run_dir(spark, "get-board"), "missing"))
    return full


def scan_spaces(spark: SparkSession, base: str) -> DataFrame:
    """All spaces, read with their declared schema."""
    return Tables(spark, base).spaces


def scan_boards(spark: SparkSession, base: str, space_id: int | None = DEFAULT_SPACE_ID) -> DataFrame:
    """Boards of ``space_id``; null or 0 gives none."""
    cols = ["id", "space_id", "title", "description", "created", "updated"]
    boards = Tables(spark, base).boards.select(*cols)
    if not space_id:
        return boards.limit(0)
    return boards.where(F.col("space_id") == F.lit(space_id))


def scan_billing_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the three billing tables, each read with all columns of its declared schema, and how many values they hold."""
    t = Tables(spark, base)
    parts = []
    for name in ("invoices", "invoice_cards", "time_entries"):
        rows = t.read(name)
        values = sum((F.count(c) for c in rows.columns[1:]), F.count(rows.columns[0]))
        parts.append(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), values.alias("values")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def import_tracker_pages(spark: SparkSession, base: str) -> DataFrame:
    """Import saved tracker responses into the spaces, boards and cards tables."""
    t = Tables(spark, base)
    stored = {"spaces": t.spaces, "boards": t.boards, "cards": card_ops.latest_cards(t.cards)}
    return jobs.import_tracker_pages(spark, t.read("tracker_pages"), stored, new_run_dir(spark, "tracker-pages"))


# --- selections ------------------------------------------------------------------------------

def selected_cards(spark: SparkSession, base: str) -> DataFrame:
    """Each request's selected ids resolved to live cards of its board."""
    t = Tables(spark, base)
    return sel_ops.selected_cards(t.selection, t.cards)


def selection_time_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per request: summed minutes over its selected cards."""
    t = Tables(spark, base)
    return sel_ops.selection_time_totals(t.selection, t.cards, t.time_entries)


def selection_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per request: selected, billable and selected-billable counts."""
    t = Tables(spark, base)
    return sel_ops.selection_coverage(t.selection, t.cards)


def toggle_selection(spark: SparkSession, base: str) -> DataFrame:
    """Selections after applying checkbox toggles of billable cards."""
    t = Tables(spark, base)
    return sel_ops.toggle_selection(t.selection, t.selection_toggles, t.cards)


def toggle_select_all(spark: SparkSession, base: str) -> DataFrame:
    """Selections after select-all (or clear-all when everything is selected)."""
    t = Tables(spark, base)
    return sel_ops.toggle_select_all(t.selection, t.cards)


def summaries_for_cards(spark: SparkSession, base: str) -> DataFrame:
    """Time summaries of the cards picked for billing."""
    t = Tables(spark, base)
    return entry_ops.summaries_for_cards(t.time_entries, t.selection)


# --- time entries ----------------------------------------------------------------------------

def time_tracking_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per card with entries: count, raw sums and the latest work date."""
    return entry_ops.time_tracking_summary(Tables(spark, base).time_entries)


def card_time_summary(spark: SparkSession, base: str, card_id: int = DEFAULT_CARD_ID) -> DataFrame:
    """The time summary of one card (no row when it has no entries)."""
    return entry_ops.card_time_summary(Tables(spark, base).time_entries, card_id)


def card_time_summary_batch(spark: SparkSession, base: str) -> DataFrame:
    """The time summaries that were asked for, one per requested card, also for cards without entries."""
    t = Tables(spark, base)
    return entry_ops.card_time_summary_batch(t.time_entries, t.read("summary_requests"))


def card_entry_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per card: logged minutes carried into hours and minutes, with a label."""
    return entry_ops.card_entry_totals(Tables(spark, base).time_entries)


def time_entry_history(spark: SparkSession, base: str) -> DataFrame:
    """Each card's entries, newest work date first, with labels."""
    return entry_ops.time_entry_history(Tables(spark, base).time_entries)


def entries_with_card_title(spark: SparkSession, base: str) -> DataFrame:
    """Every entry with its live card's title or 'Unknown Card'."""
    t = Tables(spark, base)
    return entry_ops.entries_with_card_title(t.time_entries, t.cards)


def unknown_card_time(spark: SparkSession, base: str) -> DataFrame:
    """Time logged on card ids missing from the export."""
    t = Tables(spark, base)
    return entry_ops.unknown_card_time(t.time_entries, t.cards)


def normalize_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Submitted entries with typed values cleaned."""
    return entry_ops.normalize_submissions(Tables(spark, base).entry_submissions)


def validate_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Submitted entries with every broken rule listed; accepted and rejected ones are written apart."""
    checked = entry_ops.validate_submissions(Tables(spark, base).entry_submissions)
    path = os.path.join(new_run_dir(spark, "validate"), "checked")
    checked.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.drop("description").columns)


def ingest_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Store accepted submissions in a new entries table; the given entries count as already stored."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "ingest")
    added = os.path.join(run, "time_entries_added")
    return jobs.ingest_time_entries(spark, t.entry_submissions, t.time_entries, added,
                                    os.path.join(run, "quarantine"), run)


def update_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Apply field patches to stored entries; outcome per patch."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "update-entries")
    return jobs.update_time_entries(spark, t.time_entries, t.entry_changes, os.path.join(run, "time_entries"), run)


def delete_time_entries(spark: SparkSession, base: str) -> DataFrame:
    """Delete entries by id; the removed rows."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "delete-entries")
    return jobs.delete_time_entries(spark, t.time_entries, t.entry_changes, os.path.join(run, "time_entries"), run)


def apply_entry_changes(spark: SparkSession, base: str) -> DataFrame:
    """Replay the ordered write log; the next entries table."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "entry-log")
    return jobs.apply_entry_changes(spark, t.time_entries, t.entry_changes, os.path.join(run, "time_entries"),
                                    os.path.join(run, "rejected"), run)


# --- invoices --------------------------------------------------------------------------------

def resolve_space_board(spark: SparkSession, base: str) -> DataFrame:
    """Billing requests with their board and space titles."""
    t = Tables(spark, base)
    return inv_ops.resolve_space_board(t.invoice_requests, t.boards, t.spaces).drop("notes")


def invoice_line_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The frozen lines each billing request would make."""
    t = Tables(spark, base)
    return inv_ops.request_lines(t.invoice_requests, t.selection, t.cards, t.boards, t.spaces, t.time_entries)


def invoice_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per billing request: whether it makes an invoice, why not, and why picked cards are left out."""
    t = Tables(spark, base)
    return billing_trail.invoice_request_outcomes(t.invoice_requests, t.selection, t.cards, t.boards, t.spaces)


def rebilled_lines(spark: SparkSession, base: str) -> DataFrame:
    """New invoice lines whose card was invoiced before, with the minutes added since then."""
    t = Tables(spark, base)
    return billing_trail.rebilled_lines(invoice_line_snapshot(spark, base), t.invoices, t.invoice_cards)


def invoice_header_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per request: the card count and minutes its header would store."""
    lines = invoice_line_snapshot(spark, base)
    return inv_ops.header_totals(lines).withColumnRenamed("invoice_id", "request_id")


def board_invoice_preview(spark: SparkSession, base: str) -> DataFrame:
    """Per board: what its billable cards would be invoiced for now."""
    t = Tables(spark, base)
    return reports.board_invoice_preview(t.cards, t.boards, t.spaces, t.time_entries)


def create_invoices(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Create draft invoices for the billing requests; the given invoices count as already stored."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "create-invoices")
    store = jobs.InvoiceStore(os.path.join(run, "invoices"), os.path.join(run, "invoice_cards"), t.invoices)
    out = jobs.create_invoices(spark, t.invoice_requests, t.selection, t.cards, t.boards, t.spaces,
                               t.time_entries, store, now, run)
    out["rejected"].write.parquet(os.path.join(run, "rejected_requests"))
    return out["rows"]


def get_invoice(spark: SparkSession, base: str) -> DataFrame:
    """Headers for the invoice ids named by status changes, missing ids flagged."""
    t = Tables(spark, base)
    return inv_ops.get_invoices(t.invoices, t.status_changes.select(F.col("invoice_id").alias("requested_id")))


def invoices_by_status(spark: SparkSession, base: str, statuses=OPEN_STATUSES) -> DataFrame:
    """Invoices whose status is one of ``statuses``."""
    return inv_ops.invoices_by_status(Tables(spark, base).invoices, statuses)


def list_invoices(spark: SparkSession, base: str) -> DataFrame:
    """All invoices ranked newest first, missing creation times first."""
    return inv_ops.list_invoices(Tables(spark, base).invoices)


def invoice_summary(spark: SparkSession, base: str) -> DataFrame:
    """Headers with totals recomputed from their lines."""
    t = Tables(spark, base)
    return inv_ops.invoice_summary(t.invoices, t.invoice_cards)


def invoice_with_cards(spark: SparkSession, base: str) -> DataFrame:
    """Headers with their lines nested in card id order."""
    t = Tables(spark, base)
    return inv_ops.invoice_with_cards(t.invoices, t.invoice_cards)


def invoice_amount(spark: SparkSession, base: str) -> DataFrame:
    """Per invoice: billed minutes and rubles from its lines."""
    t = Tables(spark, base)
    return inv_ops.invoice_amount(t.invoices, t.invoice_cards)


def invoice_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose stored totals differ from their lines."""
    t = Tables(spark, base)
    return inv_ops.invoice_total_mismatches(t.invoices, t.invoice_cards)


def multiply_billed_cards(spark: SparkSession, base: str) -> DataFrame:
    """Cards billed on two or more invoices."""
    t = Tables(spark, base)
    return inv_ops.multiply_billed_cards(t.invoices, t.invoice_cards)


def card_billing_history(spark: SparkSession, base: str) -> DataFrame:
    """Per billed card: invoice count, minutes, latest invoice and status."""
    t = Tables(spark, base)
    return inv_ops.card_billing_history(t.invoices, t.invoice_cards)


def board_billing_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Per board and status: invoices, minutes and rubles."""
    t = Tables(spark, base)
    return inv_ops.board_billing_by_status(t.invoices, t.invoice_cards)


def uninvoiced_billable_cards(spark: SparkSession, base: str) -> DataFrame:
    """Billable cards on no existing invoice, with their time."""
    t = Tables(spark, base)
    return inv_ops.uninvoiced_billable_cards(t.cards, t.time_entries, t.invoices, t.invoice_cards)


def snapshot_drift(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose frozen logged minutes no longer match the card."""
    t = Tables(spark, base)
    return inv_ops.snapshot_drift(t.invoices, t.invoice_cards, t.time_entries)


def time_entry_billing(spark: SparkSession, base: str) -> DataFrame:
    """Per time entry: how often it was invoiced, on which invoice first, and whether it is paid."""
    t = Tables(spark, base)
    return billing_trail.time_entry_billing(t.time_entries, t.invoices, t.invoice_cards)


def invoice_line_report(spark: SparkSession, base: str) -> DataFrame:
    """One printable row per invoice line."""
    t = Tables(spark, base)
    return reports.invoice_line_report(t.invoices, t.invoice_cards)


def invoice_header_report(spark: SparkSession, base: str) -> DataFrame:
    """One display row per invoice."""
    t = Tables(spark, base)
    return reports.invoice_header_report(t.invoices, t.invoice_cards)


def invoice_tag_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per invoice and tag: occurrences and card ids."""
    t = Tables(spark, base)
    return reports.invoice_tag_groups(t.invoices, t.invoice_cards)


def tag_group_order(spark: SparkSession, base: str) -> DataFrame:
    """Per invoice: tag groups ranked by first appearance."""
    t = Tables(spark, base)
    return reports.tag_group_order(t.invoices, t.invoice_cards)


def billed_minutes_by_tag(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: occurrences and billed minutes across invoices."""
    t = Tables(spark, base)
    return reports.billed_minutes_by_tag(t.invoices, t.invoice_cards)


def export_invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """One printable text document per invoice, written as JSON records."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "invoice-documents")
    return jobs.export_invoice_documents(spark, t.invoices, t.invoice_cards, os.path.join(run, "documents"))


def invoice_documents_layout(spark: SparkSession, base: str) -> DataFrame:
    """Every printed line of the invoice documents, which are written as one text file per invoice."""
    t = Tables(spark, base)
    return jobs.write_invoice_documents(spark, t.invoices, t.invoice_cards, new_run_dir(spark, "invoice-layout"))


def space_month_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per space and month: time worked against what was invoiced and what of that is paid."""
    t = Tables(spark, base)
    return reports.space_month_statement(t.time_entries, t.cards, t.boards, t.invoices, t.invoice_cards)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows that break the stored schema's rules."""
    t = Tables(spark, base)
    return checks.constraint_violations(t.invoices, t.invoice_cards, t.time_entries)


def apply_defaults(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """New invoices, lines and entries with every omitted column defaulted; written as tables, reported as one.

    The new rows say no more than a client has to: a request's board and notes, a picked card and its title, and
    what was typed of a time entry that passes the entry rules.
    """
    t = Tables(spark, base)
    picked = sel_ops.selected_cards(t.selection, t.cards, ["title"])
    new = {
        "invoices": inv_ops.distinct_requests(t.invoice_requests).select(F.col("request_id").alias("id"), "board_id", "notes"),
        "invoice_cards": picked.select(F.concat_ws(":", "request_id", "card_id").alias("id"), F.col("request_id").alias("invoice_id"),
                                       "card_id", F.col("title").alias("card_title")),
        "time_entries": entry_ops.accepted_entries(entry_ops.ingest_report(t.entry_submissions, t.time_entries)).drop(
            "created_at", "updated_at"),
    }
    run = new_run_dir(spark, "defaults")
    filled = {name: jobs.stage(checks.apply_defaults(rows, name, now), os.path.join(run, name)) for name, rows in new.items()}
    return checks.defaults_report(filled)


def store_posted_rows(spark: SparkSession, base: str) -> DataFrame:
    """Store invoices, lines and entries posted as JSON, with defaults filled; what is stored or refused, per post."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "posted-rows")
    report = jobs.store_posted_rows(spark, t.read("posted_rows"), t.invoices, os.path.join(run, "store"), run)
    return report.select("seq", "target", "accepted", *REPORT)


def migrate_invoice_cards(spark: SparkSession, base: str) -> DataFrame:
    """Lines in the current layout, written to a new table."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "migrate-lines")
    out = jobs.migrate_invoice_cards(spark, t.invoice_cards, os.path.join(run, "invoice_cards"))
    return out.select("id", "invoice_id", "card_id", "time_spent", "source_time_spent", "tracked_time_spent")


def delete_invoices(spark: SparkSession, base: str, invoice_ids=None) -> DataFrame:
    """Delete ``invoice_ids``, by default those named in the stored deletion requests."""
    t = Tables(spark, base)
    ids = (t.invoice_deletions.select("invoice_id").dropna() if invoice_ids is None
           else spark.createDataFrame([(str(i),) for i in invoice_ids], "invoice_id string"))
    run = new_run_dir(spark, "delete-invoices")
    _headers, lines = jobs.delete_invoices(spark, t.invoices, t.invoice_cards, ids, run)
    return lines.select("id", "invoice_id")


def settle_invoice_deletions(spark: SparkSession, base: str) -> DataFrame:
    """Delete the invoices that users asked to delete, with their lines; what each request removed."""
    t = Tables(spark, base)
    return jobs.settle_invoice_deletions(spark, t.invoice_deletions, t.invoices, t.invoice_cards, new_run_dir(spark, "deletions"))


def nightly_billing_run(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """One night of billing over all tables; every invoice that there is afterwards."""
    return nightly.billed_invoices(spark, nightly.run_night(spark, Tables(spark, base), new_run_dir(spark, "night"), now))


# --- status changes --------------------------------------------------------------------------

def update_invoice_status(spark: SparkSession, base: str) -> DataFrame:
    """Invoice statuses after the requested changes; the next invoices and the refused changes are written."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "invoice-status")
    refused = status_ops.checked_changes(t.status_changes, t.invoices).where("not accepted")
    jobs.stage(refused.select("seq", "invoice_id", "status", "changed_at", "reason"), os.path.join(run, "rejected"))
    return jobs.stage(status_ops.next_invoices(t.invoices, t.status_changes), os.path.join(run, "invoices")).select(
        "id", "status", "updated_at")


def card_commands(spark: SparkSession, base: str) -> DataFrame:
    """One archive or restore command per invoiced card, written to an outbox table."""
    t = Tables(spark, base)
    return jobs.stage(status_ops.card_commands(t.status_changes, t.invoices, t.invoice_cards),
                      os.path.join(new_run_dir(spark, "card-commands"), "outbox"))


def apply_card_commands(spark: SparkSession, base: str) -> DataFrame:
    """The card table after the winning commands, written as the next cards table."""
    t = Tables(spark, base)
    commands = status_ops.card_commands(t.status_changes, t.invoices, t.invoice_cards)
    after = jobs.stage(card_ops.apply_card_commands(t.cards, commands), os.path.join(new_run_dir(spark, "apply-commands"), "cards"))
    return after.select("id", "condition", "archived")


def card_archive_repairs(spark: SparkSession, base: str) -> DataFrame:
    """Commands for invoiced cards whose archive state does not follow their invoice."""
    t = Tables(spark, base)
    return billing_trail.card_archive_repairs(t.cards, t.invoices, t.invoice_cards)


def preview_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of each accepted status change."""
    t = Tables(spark, base)
    return status_ops.preview_status_changes(t.status_changes, t.invoices)


def settle_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Apply status changes and card commands; outcome per change."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "settle")
    return jobs.settle_status_changes(spark, t.status_changes, t.invoices, t.invoice_cards, t.cards, run)


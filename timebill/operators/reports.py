"""Printable and display reports over invoices, lines, tags and boards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import RATE_RUB_PER_HOUR
from ..functions import (
    DASH, cost_rub, currency_label, duration_label, utc_date_label, group_tags, status_label, tags_label,
    title_fallback,
)
from ..functions.clock import utc_date
from .cards import billable_cards, latest_cards, with_card_time
from .entries import entry_minutes
from .invoices import existing_lines, invoice_amount
from .ordering import rank_within


def invoice_line_report(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """One printable row per line of an existing invoice: tags, time, rate, amount and date labels."""
    amount = cost_rub("time_spent", rate)
    return existing_lines(invoices, lines).select(
        "id", "invoice_id", "card_id", "card_title", "card_description",
        tags_label("tags").alias("tags_label"),
        duration_label("time_spent").alias("time_label"),
        F.lit(rate).cast("bigint").alias("rate"),
        amount.alias("amount_rub"),
        currency_label(amount).alias("amount_label"),
        utc_date_label("created_at", DASH).alias("date_label"),
    )


def invoice_header_report(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """One display row per invoice: title fallbacks, status label, stored totals, amount from lines."""
    amt = invoice_amount(invoices, lines, rate).select(F.col("id").alias("_aid"), "amount_rub")
    j = invoices.join(amt, invoices["id"] == amt["_aid"], "left")
    return j.select(
        "id",
        title_fallback("space_title", "Untitled Space").alias("space_label"),
        title_fallback("board_title", "Untitled Board").alias("board_label"),
        status_label("status").alias("status_label"),
        "total_cards",
        duration_label("total_time_spent").alias("time_label"),
        F.lit(rate).cast("bigint").alias("rate"),
        "amount_rub",
        currency_label("amount_rub").alias("amount_label"),
        utc_date_label("created_at", DASH).alias("created_label"),
        "notes",
    )


def tag_occurrences(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (line, tag occurrence) of existing invoices; untagged lines give 'No Tags'."""
    ln = existing_lines(invoices, lines).select("id", "invoice_id", "card_id", "time_spent",
                                                group_tags("tags").alias("_tags"))
    return ln.select("id", "invoice_id", "card_id", "time_spent",
                     F.posexplode("_tags").alias("tag_pos", "tag"))


def invoice_tag_groups(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (invoice, tag): occurrences and the card id of each occurrence, ascending, repeats kept."""
    occ = tag_occurrences(invoices, lines)
    return occ.groupBy("invoice_id", "tag").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list("card_id")).alias("card_ids"))


def tag_group_order(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank of each invoice's tag groups by first appearance (lines by card id, then line id, tags in order)."""
    occ = tag_occurrences(invoices, lines)
    first = occ.groupBy("invoice_id", "tag").agg(
        F.min(F.struct("card_id", F.col("id").alias("line_id"), "tag_pos")).alias("_first"))
    w = Window.partitionBy("invoice_id").orderBy("_first")
    return first.select("invoice_id", "tag", F.row_number().over(w).alias("group_rank"))


def billed_minutes_by_tag(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per tag across all invoices: occurrences and billed minutes (a line counts once per occurrence)."""
    occ = tag_occurrences(invoices, lines)
    return occ.groupBy("tag").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.coalesce(F.col("time_spent"), F.lit(0))).cast("bigint").alias("billed_minutes"))


def board_invoice_preview(cards: DataFrame, boards: DataFrame, spaces: DataFrame, entries: DataFrame,
                          rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """Per existing board (in an existing space) with billable cards: what invoicing them all would bill now."""
    bill = billable_cards(cards, ["board_id", "time_spent_sum"])
    per_board = with_card_time(bill, entries).groupBy("board_id").agg(
        F.count(F.lit(1)).alias("total_cards"), F.sum("total_minutes").cast("bigint").alias("total_time_spent"))
    b = boards.select(F.col("id").alias("board_id"), F.col("title").alias("board_title"), "space_id")
    s = spaces.select(F.col("id").alias("space_id"), F.col("title").alias("space_title"))
    return per_board.join(b, "board_id").join(s, "space_id").select(
        "board_id", "space_title", "board_title", "total_cards", "total_time_spent",
        cost_rub("total_time_spent", rate).alias("amount_rub"))


def invoice_documents(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """One printable text document per invoice: header, totals, notes and lines grouped by tag.

    Groups appear in order of first appearance and lines by card id. The header
    shows stored card count and time and the amount from the lines; each line shows
    its own rounded amount. Returns (invoice_id, document).
    """
    header = invoice_header_report(invoices, lines, rate)
    occ = tag_occurrences(invoices, lines)
    ranks = tag_group_order(invoices, lines)
    priced = (occ.join(lines.select("id", "card_title", "time_spent", "created_at")
                       .withColumnRenamed("time_spent", "_ts"), "id")
              .join(ranks, ["invoice_id", "tag"]))
    line_text = F.concat_ws(" | ", F.col("card_id").cast("string"), F.col("card_title"),
                            duration_label("_ts"), currency_label(cost_rub("_ts", rate)),
                            utc_date_label("created_at", DASH))
    groups = priced.groupBy("invoice_id", "tag", "group_rank").agg(
        F.array_sort(F.collect_list(F.struct("card_id", "id", line_text.alias("text")))).alias("_lines"))
    group_text = F.concat(F.col("tag"), F.lit(" ("), F.size("_lines").cast("string"), F.lit(")\n  "),
                          F.array_join(F.transform("_lines", lambda x: x["text"]), "\n  "))
    body = groups.groupBy("invoice_id").agg(
        F.array_sort(F.collect_list(F.struct("group_rank", group_text.alias("text")))).alias("_groups"))
    doc = header.join(body, header["id"] == body["invoice_id"], "left")
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Invoice "), F.col("id")),
        F.concat(F.lit("Space: "), F.col("space_label")),
        F.concat(F.lit("Board: "), F.col("board_label")),
        F.concat(F.lit("Status: "), F.coalesce(F.col("status_label"), F.lit(DASH))),
        F.concat(F.lit("Created: "), F.col("created_label")),
        F.concat(F.lit("Cards: "), F.coalesce(F.col("total_cards").cast("string"), F.lit(DASH))),
        F.concat(F.lit("Time: "), F.col("time_label")),
        F.concat(F.lit("Rate: "), currency_label(F.col("rate")), F.lit("/h")),
        F.concat(F.lit("Amount: "), F.col("amount_label")),
        F.concat(F.lit("Notes: "), F.coalesce(F.col("notes"), F.lit(DASH))),
        F.coalesce(F.array_join(F.transform("_groups", lambda g: g["text"]), "\n"), F.lit("Lines: none")),
    )
    return doc.select(F.col("id").alias("invoice_id"), text.alias("document"))


def invoice_document_lines(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """Every printed line of every invoice document (``invoice_id``, ``line_no`` from 1, ``text``).

    A document has a header, the notes if there are any, and a section for each tag with its cards. Lines are numbered
    inside their section and moved by the size of the sections before it, so no invoice has to fit into one task.
    """
    rate_text = F.concat(currency_label(F.lit(rate)), F.lit("/h"))
    updated = invoices.select("id", utc_date_label("updated_at", DASH).alias("updated_label"))
    held = existing_lines(invoices, lines).groupBy("invoice_id").agg(F.count("*").alias("held"))
    header = invoice_header_report(invoices, lines, rate).join(updated, "id").join(held.withColumnRenamed("invoice_id", "id"), "id", "left")

    def labelled(label: str, column: str) -> Column:
        return F.concat(F.lit(f"{label}: "), F.coalesce(F.col(column).cast("string"), F.lit("")))

    top = header.select(F.col("id").alias("invoice_id"), F.array_compact(F.array(
        "board_label", "space_label", labelled("Total Cards", "total_cards"), labelled("Total Time", "time_label"),
        F.concat(F.lit("Hourly Rate: "), rate_text), labelled("Total Amount", "amount_label"), labelled("Created", "created_label"),
        labelled("Updated", "updated_label"), F.when(F.col("notes") != "", labelled("Notes", "notes")),
        F.concat(F.lit("Cards ("), F.coalesce("held", F.lit(0)).cast("string"), F.lit(")")))).alias("texts"))

    printed = invoice_line_report(invoices, lines, rate).select("id", "card_description", F.concat_ws(
        " | ", F.col("card_id").cast("string"), F.coalesce("card_title", F.lit("")), "time_label", rate_text, "amount_label").alias("text"))
    rows = tag_occurrences(invoices, lines).join(printed, "id").select("invoice_id", "tag", "card_id", "id", "tag_pos", F.posexplode(
        F.array_compact(F.array("text", F.when(F.col("card_description") != "", F.col("card_description"))))).alias("part", "text"))
    # Within a section lines are numbered over runs of card ids, so a long one is spread over many tasks.
    rows = rank_within(rows, ["invoice_id", "tag"], [F.col(c).asc() for c in ("card_id", "id", "tag_pos", "part")],
                       [[(F.floor(F.col("card_id") / 1024), "asc")]])
    sizes = rows.groupBy("invoice_id", "tag").agg(F.count("*").alias("size"), F.count_if(F.col("part") == 0).alias("line_count"))
    before = Window.partitionBy("invoice_id").orderBy("group_rank").rowsBetween(Window.unboundedPreceding, -1)
    sections = sizes.join(tag_group_order(invoices, lines), ["invoice_id", "tag"]).join(
        top.select("invoice_id", F.size("texts").alias("top")), "invoice_id").select(
        "invoice_id", "tag", "line_count", (F.col("top") + F.coalesce(F.sum(F.col("size") + 2).over(before), F.lit(0))).alias("offset"))
    heads = sections.select("invoice_id", "offset", F.posexplode(F.array(
        F.concat("tag", F.lit(" ("), F.col("line_count").cast("string"), F.lit(")")),
        F.lit("Card ID | Title | Time Spent | Rate | Amount"))).alias("place", "text"))
    parts = [top.select("invoice_id", F.posexplode("texts").alias("place", "text")).select("invoice_id", F.col("place") + 1, "text"),
             heads.select("invoice_id", F.col("offset") + F.col("place") + 1, "text"),
             rows.join(sections, ["invoice_id", "tag"]).select("invoice_id", F.col("offset") + 2 + F.col("rank"), "text")]
    return parts[0].union(parts[1]).union(parts[2]).toDF("invoice_id", "line_no", "text").withColumn("line_no", F.col("line_no").cast("int"))


def space_month_statement(entries: DataFrame, cards: DataFrame, boards: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per space and month: minutes worked, and the invoices made with what they bill and what of it is paid.

    Work belongs to the space of its card's board, or to none if the card or the board is unknown. Both sides are
    summed first and then added up, so a space or month that only one of them knows, or that neither knows, is kept.
    """
    month = F.trunc("date", "month").alias("month")
    per_card = entries.groupBy("card_id", month).agg(F.sum(entry_minutes()).cast("bigint").alias("worked_minutes"))
    spaces = boards.select(F.col("id").alias("board_id"), "space_id")
    card_spaces = latest_cards(cards, ["board_id"]).join(spaces, "board_id").select(F.col("id").alias("card_id"), "space_id")
    worked = per_card.join(card_spaces, "card_id", "left").select("space_id", "month", "worked_minutes")
    billed = invoices.select("id", "space_id", "status", F.trunc(utc_date(F.col("created_at")), "month").alias("month")).join(
        invoice_amount(invoices, lines), "id").select(
        "space_id", "month", F.lit(1).alias("invoice_count"), F.col("billed_minutes").alias("invoiced_minutes"),
        F.col("amount_rub").alias("invoiced_rub"), F.when(F.col("status") == "paid", F.col("amount_rub")).alias("paid_rub"))
    facts = ["worked_minutes", "invoice_count", "invoiced_minutes", "invoiced_rub", "paid_rub"]
    return worked.unionByName(billed, True).groupBy("space_id", "month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in facts])

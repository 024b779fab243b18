"""Invoice operators: building invoices from requests, totals, amounts, listings and table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import RATE_RUB_PER_HOUR
from ..functions import cost_rub, utc_timestamp
from .cards import billable_cards, on_card_of_board, with_card_time
from .entries import time_tracking_summary
from .ordering import rank_within

STATUSES = ("draft", "sent", "paid")
HEADER_COLUMNS = ["id", "space_id", "space_title", "board_id", "board_title", "total_time_spent", "total_cards",
                  "status", "notes", "created_at", "updated_at"]
LINE_COLUMNS = ["id", "invoice_id", "card_id", "card_title", "card_description", "time_spent",
                "source_time_spent", "tracked_time_spent", "tags", "created_at", "created_at_record"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Invoice requests with repeated rows collapsed to one per request_id."""
    return requests.dropDuplicates(["request_id"])


def resolve_space_board(requests: DataFrame, boards: DataFrame, spaces: DataFrame) -> DataFrame:
    """Requests with their board and space titles; requests whose board or space is missing drop out.

    Spaces and boards are dimensions; the planner broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    b = boards.select(F.col("id").alias("board_id"), F.col("title").alias("board_title"), "space_id")
    s = spaces.select(F.col("id").alias("space_id"), F.col("title").alias("space_title"))
    return (distinct_requests(requests).select("request_id", "board_id", "notes")
            .join(b, "board_id").join(s, "space_id")
            .select("request_id", "board_id", "board_title", "space_id", "space_title", "notes"))


def request_lines(requests: DataFrame, selection: DataFrame, cards: DataFrame, boards: DataFrame,
                  spaces: DataFrame, entries: DataFrame) -> DataFrame:
    """The invoice lines each resolvable request would make, frozen from the cards.

    A request's cards are its selected ids that are billable on the request's board.
    Minutes: tracker (null -> 0) + logged total; tags null -> '[]'.
    """
    resolved = resolve_space_board(requests, boards, spaces)
    picked = selection.select("request_id", "card_id").distinct()
    billable = billable_cards(cards, ["board_id", "title", "time_spent_sum", "tags", "created"])
    cand = on_card_of_board(picked.join(resolved.select("request_id", "board_id"), "request_id"),
                            billable)
    timed = with_card_time(cand.withColumnRenamed("card_id", "id"), entries)
    return timed.select(
        F.concat(F.col("request_id"), F.lit(":"), F.col("id").cast("string")).alias("id"),
        F.col("request_id").alias("invoice_id"),
        F.col("id").alias("card_id"),
        F.col("title").alias("card_title"),
        F.lit(None).cast("string").alias("card_description"),
        F.col("total_minutes").alias("time_spent"),
        F.col("source_minutes").alias("source_time_spent"),
        F.col("tracked_minutes").alias("tracked_time_spent"),
        F.coalesce(F.col("tags"), F.lit("[]")).alias("tags"),
        F.col("created").alias("created_at"),
    )


def header_totals(lines: DataFrame, key: str = "invoice_id") -> DataFrame:
    """Card count and summed minutes per invoice, from its lines."""
    return lines.groupBy(key).agg(F.count(F.lit(1)).alias("total_cards"),
                                  F.sum("time_spent").cast("bigint").alias("total_time_spent"))


def create_invoice_rows(requests: DataFrame, selection: DataFrame, cards: DataFrame, boards: DataFrame,
                        spaces: DataFrame, entries: DataFrame, now) -> DataFrame:
    """One row per new line, repeating its draft header (titles, stored totals, notes, created_at = now)."""
    lines = request_lines(requests, selection, cards, boards, spaces, entries)
    totals = header_totals(lines)
    headers = resolve_space_board(requests, boards, spaces).withColumnRenamed("request_id", "invoice_id")
    return (lines.join(totals, "invoice_id").join(headers, "invoice_id").select(
        "invoice_id", F.col("id").alias("line_id"), "card_id", "card_title", "source_time_spent",
        "tracked_time_spent", "time_spent", "tags", F.col("created_at").alias("card_created"), "space_id",
        "space_title", "board_id", "board_title", F.lit("draft").alias("status"), "total_cards",
        "total_time_spent", "notes", utc_timestamp(now).alias("created_at")))


def request_outcomes(requests: DataFrame, selection: DataFrame, cards: DataFrame, boards: DataFrame,
                     spaces: DataFrame, made: DataFrame) -> DataFrame:
    """Why each request made no invoice: unknown_board, unknown_space or no_billable_cards.

    ``made`` holds the invoice ids (column ``invoice_id``) that got lines.
    """
    reqs = distinct_requests(requests).select("request_id", "board_id")
    b = boards.select(F.col("id").alias("board_id"), "space_id", F.lit(True).alias("_board"))
    s = spaces.select(F.col("id").alias("space_id"), F.lit(True).alias("_space"))
    m = made.select(F.col("invoice_id").alias("request_id"), F.lit(True).alias("_made")).distinct()
    joined = reqs.join(b, "board_id", "left").join(s, "space_id", "left").join(m, "request_id", "left")
    reason = (F.when(F.col("_board").isNull(), F.lit("unknown_board"))
              .when(F.col("_space").isNull(), F.lit("unknown_space"))
              .when(F.col("_made").isNull(), F.lit("no_billable_cards")))
    return joined.select("request_id", "board_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def draft_headers(requests: DataFrame, boards: DataFrame, spaces: DataFrame, lines: DataFrame, now) -> DataFrame:
    """Draft headers for the invoices of ``lines``, with totals over those lines, in the stored layout."""
    made = resolve_space_board(requests, boards, spaces).withColumnRenamed("request_id", "id")
    made = made.join(header_totals(lines).withColumnRenamed("invoice_id", "id"), "id")
    return made.withColumns({"status": F.lit("draft"), "created_at": utc_timestamp(now), "updated_at": utc_timestamp(now)}).select(
        *HEADER_COLUMNS)


def lines_from_rows(rows: DataFrame) -> DataFrame:
    """Invoice lines from ``create_invoice_rows`` output, in the stored layout."""
    return rows.select(
        F.col("line_id").alias("id"), "invoice_id", "card_id", "card_title",
        F.lit(None).cast("string").alias("card_description"), "time_spent", "source_time_spent",
        "tracked_time_spent", "tags", F.col("card_created").alias("created_at"),
        F.col("created_at").alias("created_at_record"))


# ---------------------------------------------------------------------------
# Reading invoices


def existing_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose invoice exists (lines of unknown invoices are left out)."""
    return lines.join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per invoice id: line count and summed time_spent (nulls add nothing)."""
    return lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("line_cards"),
                                           F.sum("time_spent").cast("bigint").alias("line_time_spent"))


def invoice_summary(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers with card count and minutes recomputed from their lines (0 and 0 without lines)."""
    t = line_totals(lines)
    joined = invoices.join(t, invoices["id"] == t["invoice_id"], "left")
    return joined.select(
        "id", "space_id", "space_title", "board_id", "board_title", "status", "notes", "created_at",
        "updated_at", F.coalesce(F.col("line_cards"), F.lit(0)).cast("bigint").alias("total_cards"),
        F.coalesce(F.col("line_time_spent"), F.lit(0)).cast("bigint").alias("total_time_spent"))


def invoice_with_cards(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each header with its lines nested as an array ordered by card id; an invoice without lines gets [].

    One invoice's lines live in one row, so this suits per-invoice delivery; the flat
    line tables remain the main output for whole-table work.
    """
    cols = [c for c in LINE_COLUMNS if c != "invoice_id"]
    keyed = F.struct(F.col("card_id").alias("k1"), F.col("id").alias("k2"), F.struct(*cols).alias("line"))
    nested = lines.groupBy(F.col("invoice_id").alias("_iid")).agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["line"]).alias("cards"))
    empty = F.array().cast(nested.schema["cards"].dataType)
    j = invoices.join(nested, invoices["id"] == nested["_iid"], "left")
    return j.select(*HEADER_COLUMNS, F.coalesce(F.col("cards"), empty).alias("cards"))


def invoice_amount(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """Per invoice: billed minutes from its lines and the amount, rounded once per invoice."""
    t = line_totals(lines)
    joined = invoices.select("id").join(t, invoices["id"] == t["invoice_id"], "left")
    m = F.coalesce(F.col("line_time_spent"), F.lit(0)).cast("bigint")
    return joined.select("id", m.alias("billed_minutes"), cost_rub(m, rate).alias("amount_rub"))


def invoice_total_mismatches(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored card count or minutes are null or differ from their lines."""
    t = line_totals(lines)
    joined = invoices.join(t, invoices["id"] == t["invoice_id"], "left")
    lc = F.coalesce(F.col("line_cards"), F.lit(0)).cast("bigint")
    lt = F.coalesce(F.col("line_time_spent"), F.lit(0)).cast("bigint")
    out = joined.select("id", F.col("total_cards").alias("stored_cards"), lc.alias("line_cards"),
                        F.col("total_time_spent").alias("stored_time_spent"), lt.alias("line_time_spent"))
    return out.where(~F.col("stored_cards").eqNullSafe(F.col("line_cards"))
                     | ~F.col("stored_time_spent").eqNullSafe(F.col("line_time_spent")))


def list_order():
    """Newest first with missing creation times first, ties by id."""
    return [F.col("created_at").desc_nulls_first(), F.col("id").asc()]


def newest_first_key() -> Column:
    """Listing order as an ascending key over ``created_at`` and ``invoice_id``: null times first, then newest, then smallest id."""
    return F.struct(F.col("created_at").isNotNull().alias("k1"), (-F.unix_micros(F.col("created_at"))).alias("k2"),
                    F.col("invoice_id").alias("k3"))


def list_invoices(invoices: DataFrame) -> DataFrame:
    """All invoices with their rank in listing order.

    The global rank is built from day buckets, then (creation time, id prefix)
    buckets within a day, so no task holds more than one small bucket even when
    many invoices share a creation time.
    """
    created = F.col("created_at")
    levels = [[(F.date_trunc("day", created), "desc_nulls_first")],
              [(created, "desc_nulls_first"), (F.substring("id", 1, 2), "asc")]]
    return rank_within(invoices.select("id", "created_at", "status"), [], list_order(), levels).select(
        "id", "rank", "created_at", "status")


def invoices_by_status(invoices: DataFrame, statuses) -> DataFrame:
    """Invoices whose status equals one of ``statuses`` exactly; a null status never matches."""
    return invoices.where(F.col("status").isin(list(statuses))).select("id", "status", "board_id", "created_at")


def get_invoices(invoices: DataFrame, ids: DataFrame) -> DataFrame:
    """Headers for requested ids (column ``requested_id``), with found = false and nulls for missing ids."""
    wanted = ids.select("requested_id").where(F.col("requested_id").isNotNull()).distinct()
    h = invoices.select(F.col("id").alias("requested_id"), F.lit(True).alias("found"), "space_id", "space_title",
                        "board_id", "board_title", "status", "notes", "created_at", "updated_at")
    out = wanted.join(h, "requested_id", "left")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False))).select(
        "requested_id", "found", "space_id", "space_title", "board_id", "board_title", "status", "notes",
        "created_at", "updated_at")


def multiply_billed_cards(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Cards on two or more distinct existing invoices, with billed minutes and paid invoice count."""
    j = lines.join(invoices.select(F.col("id").alias("invoice_id"), "status"), "invoice_id")
    agg = j.groupBy("card_id").agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.sum(F.coalesce(F.col("time_spent"), F.lit(0))).cast("bigint").alias("billed_minutes"),
        F.count_distinct(F.when(F.col("status") == "paid", F.col("invoice_id"))).alias("paid_invoice_count"))
    return agg.where(F.col("invoice_count") >= 2)


def card_billing_history(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per billed card: invoice count, billed minutes, and the first invoice in listing order."""
    inv = invoices.select(F.col("id").alias("invoice_id"), "status", "created_at")
    j = lines.select("invoice_id", "card_id", "time_spent").join(inv, "invoice_id")
    agg = j.groupBy("card_id").agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.sum(F.coalesce(F.col("time_spent"), F.lit(0))).cast("bigint").alias("billed_minutes"),
        F.min_by(F.struct("invoice_id", "status"), newest_first_key()).alias("_last"))
    return agg.select("card_id", "invoice_count", "billed_minutes",
                      F.col("_last.invoice_id").alias("last_invoice_id"), F.col("_last.status").alias("last_status"))


def board_billing_by_status(invoices: DataFrame, lines: DataFrame, rate: int = RATE_RUB_PER_HOUR) -> DataFrame:
    """Per (board, status): invoice count, billed minutes and rubles (each invoice rounded on its own)."""
    amt = invoice_amount(invoices, lines, rate)
    j = invoices.select("id", "board_id", "status").join(amt, "id")
    return j.groupBy("board_id", "status").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("billed_minutes").cast("bigint").alias("billed_minutes"),
        F.sum("amount_rub").cast("bigint").alias("amount_rub"))


def uninvoiced_billable_cards(cards: DataFrame, entries: DataFrame, invoices: DataFrame,
                              lines: DataFrame) -> DataFrame:
    """Billable cards on no line of an existing invoice, with their card time."""
    billed = existing_lines(invoices, lines).select(F.col("card_id").alias("id"))
    todo = billable_cards(cards, ["board_id", "time_spent_sum"]).join(billed, "id", "left_anti")
    return with_card_time(todo, entries).select("id", "board_id", "source_minutes", "tracked_minutes",
                                                "total_minutes")


def snapshot_drift(invoices: DataFrame, lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Lines whose frozen logged minutes differ from the card's current logged total.

    Migrated lines (both breakdown columns exactly 0) are skipped.
    """
    cur = time_tracking_summary(entries).select("card_id", F.col("total_minutes_all").alias("_cur"))
    ln = existing_lines(invoices, lines).where(
        ~((F.col("source_time_spent") == 0) & (F.col("tracked_time_spent") == 0))
        | F.col("source_time_spent").isNull() | F.col("tracked_time_spent").isNull())
    j = ln.join(cur, "card_id", "left").withColumn("current_tracked",
                                                   F.coalesce(F.col("_cur"), F.lit(0)).cast("bigint"))
    return j.where(F.col("tracked_time_spent").isNull()
                   | (F.col("tracked_time_spent") != F.col("current_tracked"))).select(
        "id", "invoice_id", "card_id", "tracked_time_spent", "current_tracked")


# ---------------------------------------------------------------------------
# Table changes


def migrate_invoice_cards(lines: DataFrame) -> DataFrame:
    """Lines in the current layout: breakdown columns 0 where null or absent; time_spent kept."""
    out = lines
    for c in ("source_time_spent", "tracked_time_spent"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("bigint"))
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def deletion_report(requests: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per deletion request (``seq``): whether it deletes its invoice, and how many lines go with it.

    The first request that names a stored invoice deletes it. Requests for other ids, and later ones, delete nothing.
    """
    asked = requests.select("seq", "invoice_id").dropDuplicates(["seq"])
    first = asked.groupBy("invoice_id").agg(F.min("seq").alias("first"))
    counts = lines.join(first.select("invoice_id"), "invoice_id", "left_semi").groupBy("invoice_id").agg(F.count("*").alias("lines"))
    stored = (invoices.select(F.col("id").alias("invoice_id")).distinct().join(first, "invoice_id")
              .join(counts, "invoice_id", "left").select(F.col("first").alias("seq"), "lines", F.lit(True).alias("deleted")))
    return asked.join(stored, "seq", "left").select(
        "seq", "invoice_id", F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines_deleted"))


def delete_invoices(invoices: DataFrame, lines: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove requested invoices (column ``invoice_id``) and their lines; returns (headers, lines) left.

    Cards keep their archive state and time entries are untouched.
    """
    drop = ids.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()
    kept_headers = invoices.join(drop.withColumnRenamed("invoice_id", "id"), "id", "left_anti")
    kept_lines = lines.join(drop, "invoice_id", "left_anti")
    return kept_headers, kept_lines

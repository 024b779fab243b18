"""Follows cards, requests and logged time through billing: what was invoiced, what was not and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cards import is_visible, latest_cards
from .entries import entry_minutes
from .invoices import distinct_requests, existing_lines, newest_first_key
from .spread import spread_join

HOUR_MICROS = 3_600_000_000
EARLIEST, LATEST = -(1 << 62), 1 << 62


def invoice_request_outcomes(requests: DataFrame, selection: DataFrame, cards: DataFrame, boards: DataFrame,
                             spaces: DataFrame) -> DataFrame:
    """Per request: whether it makes an invoice, why not, and why picked cards are left out.

    Every picked card counts once, for the first thing that is wrong with it: it is
    unknown, on another board, not visible or not done; the others are billable.
    """
    asked = distinct_requests(requests).select("request_id", "board_id")
    picked = (selection.select("request_id", "card_id").distinct()
              .join(asked.withColumnRenamed("board_id", "_asked_board"), "request_id"))
    current = latest_cards(cards, ["board_id", "condition", "archived", "state"]).select(
        F.col("id").alias("card_id"), F.col("board_id").alias("_card_board"), is_visible().alias("_visible"), "state")
    fate = (F.when(F.col("_card_board").isNull(), "unknown_cards")
            .when(F.col("_card_board") != F.col("_asked_board"), "other_board_cards")
            .when(~F.col("_visible"), "archived_cards")
            .when(F.col("state") != 3, "unfinished_cards").otherwise("billable_cards"))
    names = ["unknown_cards", "other_board_cards", "archived_cards", "unfinished_cards", "billable_cards"]
    counts = (spread_join(picked, current, "card_id", "left").select("request_id", fate.alias("_fate"))
              .groupBy("request_id").agg(*[F.count_if(F.col("_fate") == name).alias(name) for name in names]))
    places = (boards.select(F.col("id").alias("board_id"), "space_id", F.lit(True).alias("_board"))
              .join(spaces.select(F.col("id").alias("space_id"), F.lit(True).alias("_space")), "space_id", "left"))
    outcome = (F.when(F.col("billable_cards").isNull(), "no_selection").when(F.col("_board").isNull(), "unknown_board")
               .when(F.col("_space").isNull(), "unknown_space").when(F.col("billable_cards") == 0, "no_billable_cards")
               .otherwise("invoice"))
    return asked.join(counts, "request_id", "left").join(places, "board_id", "left").select(
        "request_id", "board_id", outcome.alias("outcome"), *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names])


def last_billed(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per billed card: its most recent invoice, that invoice's status and the minutes it bills for the card."""
    per_invoice = lines.groupBy("card_id", "invoice_id").agg(
        F.sum(F.coalesce("time_spent", F.lit(0))).cast("bigint").alias("time_spent"))
    billed = per_invoice.join(invoices.select(F.col("id").alias("invoice_id"), "status", "created_at"), "invoice_id")
    last = F.min_by(F.struct("invoice_id", "status", "time_spent"), newest_first_key())
    return billed.groupBy("card_id").agg(last.alias("_last")).select(
        "card_id", F.col("_last.invoice_id").alias("last_invoice_id"), F.col("_last.status").alias("last_status"),
        F.col("_last.time_spent").alias("last_time_spent"))


def rebilled_lines(new_lines: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """The new lines whose card was invoiced before, with the minutes added since its most recent invoice.

    A report only: the new line bills the card's whole time again.
    """
    return new_lines.select("id", "invoice_id", "card_id", "time_spent").join(last_billed(invoices, lines), "card_id").select(
        "id", "invoice_id", "card_id", "time_spent", "last_invoice_id", "last_status", "last_time_spent",
        (F.col("time_spent") - F.col("last_time_spent")).alias("added_minutes"))


def card_archive_repairs(cards: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One command per invoiced card whose archive state does not follow the invoice that was changed last.

    A paid invoice archives its cards (condition 2) and any other status restores them (1). The rows serve as
    commands for ``apply_card_commands``, after which there is nothing left to repair.
    """
    changed = F.col("updated_at")
    latest_first = F.struct(changed.isNull().alias("k1"), (-F.unix_micros(changed)).alias("k2"), F.col("invoice_id").alias("k3"))
    ruling = (lines.select("card_id", "invoice_id").join(invoices.select(F.col("id").alias("invoice_id"), "status", "updated_at"), "invoice_id")
              .groupBy("card_id").agg(F.min_by(F.struct("invoice_id", "status"), latest_first).alias("_last")))
    target = F.when(F.col("_last.status") == "paid", 2).otherwise(1)
    current = latest_cards(cards, ["condition"]).withColumnRenamed("id", "card_id")
    return current.join(ruling, "card_id").select(
        "card_id", "_last.invoice_id", "_last.status", "condition", target.alias("target_condition")).where(
        F.col("condition") != F.col("target_condition"))


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(HOUR_MICROS)).cast("bigint")


def time_entry_billing(entries: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per time entry: how many invoices bill it, the first of them and its status, and whether any is paid.

    An invoice bills the time that was logged on its cards until its creation. A missing creation time counts as
    earliest for an entry and as latest for an invoice.

    Entries never meet all invoices of their card. A card's invoices are summed up backwards in time, hour by hour,
    so that an entry needs one row: the invoices within its own hour, and the sum of all later hours. Per card there
    are as many such rows as hours, however much is logged and billed in them.
    """
    made = F.coalesce(F.unix_micros("created_at"), F.lit(LATEST))
    billing = existing_lines(invoices, lines.where("tracked_time_spent > 0")).select("card_id", "invoice_id").distinct()
    moments = (billing.join(invoices.select(F.col("id").alias("invoice_id"), "status", made.alias("at")), "invoice_id")
               .groupBy("card_id", "at").agg(
                   F.count("*").alias("times"), F.min_by(F.struct("invoice_id", "status"), "invoice_id").alias("first"),
                   F.max(F.coalesce(F.col("status") == "paid", F.lit(False))).alias("paid")))
    in_hour = moments.groupBy("card_id", _hour(F.col("at")).alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("at", "times", "first", "paid"))).alias("moments"))

    logged = entries.select("id", "card_id", entry_minutes().alias("logged_minutes"),
                            F.coalesce(F.unix_micros("created_at"), F.lit(EARLIEST)).alias("logged_at"))
    logged = logged.withColumn("hour", _hour(F.col("logged_at")))
    hours = (logged.select("card_id", "hour").distinct().join(in_hour.select("card_id").distinct(), "card_id", "left_semi")
             .join(in_hour, ["card_id", "hour"], "full"))
    later = Window.partitionBy("card_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    times = F.aggregate("moments", F.lit(0).cast("bigint"), lambda total, m: total + m["times"])
    hours = hours.select(
        F.struct("card_id", "hour").alias("key"), F.coalesce("moments", F.array()).alias("moments"),
        F.coalesce(F.sum(times).over(later), F.lit(0)).alias("later_times"),
        F.last(F.get("moments", F.lit(0))["first"], ignorenulls=True).over(later).alias("later_first"),
        F.coalesce(F.max(F.exists("moments", lambda m: m["paid"])).over(later), F.lit(False)).alias("later_paid"))

    joined = spread_join(logged.select("id", "logged_minutes", "logged_at", F.struct("card_id", "hour").alias("key")), hours, "key", "left")
    billed = F.filter("moments", lambda m: m["at"] >= F.col("logged_at"))
    joined = joined.withColumn("billed", F.coalesce(billed, F.array()))
    first = F.coalesce(F.get("billed", F.lit(0))["first"], F.col("later_first"))
    return joined.select(
        "id", "key.card_id", "logged_minutes",
        (F.aggregate("billed", F.coalesce("later_times", F.lit(0)), lambda total, m: total + m["times"])).alias("times_billed"),
        first["invoice_id"].alias("first_invoice_id"), first["status"].alias("first_status"),
        (F.coalesce("later_paid", F.lit(False)) | F.exists("billed", lambda m: m["paid"])).alias("paid"))

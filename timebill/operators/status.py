"""Invoice status changes: acceptance, the next statuses, card archive/restore commands and previews.

Changes apply in ``seq`` order, never ``changed_at`` order, and any status may
follow any status. Moving to 'paid' archives the invoice's cards; moving to any
other status restores them. A card on several invoices follows the change with
the greatest seq among all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .invoices import STATUSES
from .ordering import previous_within


def checked_changes(changes: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per distinct seq with accepted and reason (unknown_invoice checked before bad_status)."""
    ids = invoices.select(F.col("id").alias("invoice_id"), F.lit(True).alias("_known"))
    j = changes.dropDuplicates(["seq"]).join(ids, "invoice_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_invoice"))
              .when(~F.coalesce(F.col("status").isin(list(STATUSES)), F.lit(False)), F.lit("bad_status")))
    return j.select("seq", "invoice_id", "status", "changed_at", reason.isNull().alias("accepted"),
                    reason.alias("reason"))


def accepted_changes(changes: DataFrame, invoices: DataFrame) -> DataFrame:
    return checked_changes(changes, invoices).where(F.col("accepted")).drop("accepted", "reason")


def latest_change_per_invoice(accepted: DataFrame) -> DataFrame:
    """The accepted change with the greatest seq per invoice."""
    return accepted.groupBy("invoice_id").agg(
        F.max_by(F.struct("seq", "status", "changed_at"), "seq").alias("_c")).select(
        "invoice_id", F.col("_c.seq").alias("seq"), F.col("_c.status").alias("status"),
        F.col("_c.changed_at").alias("changed_at"))


def next_invoices(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """The invoices table after the changes: status and updated_at from each invoice's last accepted change."""
    last = latest_change_per_invoice(accepted_changes(changes, invoices)).select(
        F.col("invoice_id").alias("_iid"), F.col("status").alias("_status"), F.col("changed_at").alias("_at"))
    j = invoices.join(last, invoices["id"] == last["_iid"], "left")
    hit = F.col("_iid").isNotNull()
    return (j.withColumn("status", F.when(hit, F.col("_status")).otherwise(F.col("status")))
            .withColumn("updated_at", F.when(hit, F.col("_at")).otherwise(F.col("updated_at")))
            .drop("_iid", "_status", "_at"))


def commands_from_latest(latest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per card, the command of the greatest seq among the latest changes of the invoices holding it.

    Only each invoice's last accepted change can win for any of its cards, so the
    changes are reduced to one per invoice before they meet the lines.
    """
    j = lines.select("invoice_id", "card_id").join(latest.select("invoice_id", "seq", "status"), "invoice_id")
    target = F.when(F.col("status") == "paid", F.lit(2)).otherwise(F.lit(1))
    win = j.groupBy("card_id").agg(F.max_by(F.struct("seq", "invoice_id", target.alias("t")), "seq").alias("_w"))
    return win.select("card_id", F.col("_w.seq").alias("seq"), F.col("_w.invoice_id").alias("invoice_id"),
                      F.col("_w.t").cast("int").alias("target_condition"))


def card_commands(changes: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One archive (2) or restore (1) command per invoiced card; the greatest seq wins across invoices."""
    return commands_from_latest(latest_change_per_invoice(accepted_changes(changes, invoices)), lines)


def preview_status_changes(changes: DataFrame, invoices: DataFrame) -> DataFrame:
    """For each accepted change in seq order: the status before it and what it would do to the cards."""
    acc = accepted_changes(changes, invoices)
    stored = invoices.select(F.col("id").alias("invoice_id"), F.col("status").alias("_stored"))
    # The previous accepted change of the same invoice, without sending a busy invoice to one task.
    prev = previous_within(acc, ["invoice_id"], "seq", "status", "_prev", F.floor(F.col("seq") / F.lit(4096)))
    j = prev.join(stored, "invoice_id").withColumn(
        "old_status", F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev")))
    old, new = F.col("old_status"), F.col("status")
    action = (F.when(old.eqNullSafe(new), F.lit("noop")).when(new == "paid", F.lit("archive"))
              .when(old.eqNullSafe(F.lit("paid")), F.lit("unarchive")).otherwise(F.lit("status_only")))
    return j.select("seq", "invoice_id", "old_status", F.col("status").alias("new_status"),
                    action.alias("action"))


def settle_report(changes: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome of every distinct status change: accepted, reason and the invoice's line count."""
    counts = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_lines"))
    j = checked_changes(changes, invoices).join(counts, "invoice_id", "left")
    return j.select("seq", "invoice_id", "status", "accepted", "reason",
                    F.when(F.col("accepted"), F.coalesce(F.col("_lines"), F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("lines"))

"""What was invoiced, what was not and why: laws that hold between jobs, and cases at the limits of time."""

from datetime import datetime, timedelta

from timebill.operators import billing_trail, cards as card_ops
from timebill.operators.invoices import create_invoice_rows
from timebill.plans import queries as q
from timebill.sources import Tables

from .compare import rows_of

NOON = datetime(2026, 1, 5, 12)
INVOICES = "id string, status string, created_at timestamp, updated_at timestamp"
LINES = "id string, invoice_id string, card_id long, tracked_time_spent long, time_spent long"


def test_outcomes_name_the_invoices_that_are_made(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = create_invoice_rows(t.invoice_requests, t.selection, t.cards, t.boards, t.spaces, t.time_entries, NOON)
    made = {r.invoice_id: r.total_cards for r in rows.select("invoice_id", "total_cards").distinct().collect()}
    outcomes = q.invoice_request_outcomes(spark, odd_dir).where("outcome = 'invoice'").collect()
    assert made and {r.request_id: r.billable_cards for r in outcomes} == made


def test_nothing_is_left_to_repair_after_the_repairs(spark, odd_dir):
    t = Tables(spark, odd_dir)
    repairs = billing_trail.card_archive_repairs(t.cards, t.invoices, t.invoice_cards)
    after = card_ops.apply_card_commands(t.cards, repairs)
    assert repairs.count() > 0
    assert billing_trail.card_archive_repairs(after, t.invoices, t.invoice_cards).count() == 0


def test_time_is_billed_up_to_the_creation_of_an_invoice(spark):
    def at(minutes):
        return NOON + timedelta(minutes=minutes)

    invoices = spark.createDataFrame([("a", "paid", at(0), None), ("b", "sent", at(10), None), ("c", "draft", at(10), None),
                                      ("d", None, at(300), None), ("e", "draft", None, None), ("z", "paid", at(400), None)], INVOICES)
    lines = spark.createDataFrame([(f"{i}{n}", i, 1, 5, 5) for i in "abcde" for n in (1, 2)]
                                  + [("z1", "z", 1, 0, 5), ("x1", "gone", 1, 5, 5), ("b9", "b", 2, 5, 5)], LINES)
    entries = spark.createDataFrame(
        [("never known", 1, 0, 1, None), ("same moment", 1, 1, 0, at(0)), ("just after", 1, 0, 1, at(0) + timedelta(microseconds=1)),
         ("next hour", 1, 0, 1, at(70)), ("after all", 1, 0, 1, at(900)), ("late", 2, 0, 1, at(11)), ("other card", 3, 0, 1, at(0))],
        "id string, card_id long, hours int, minutes int, created_at timestamp")
    billed = {r.id: tuple(r)[2:] for r in billing_trail.time_entry_billing(entries, invoices, lines).collect()}
    assert billed == {
        "never known": (1, 5, "a", "paid", True), "same moment": (60, 5, "a", "paid", True), "just after": (1, 4, "b", "sent", False),
        "next hour": (1, 2, "d", None, False), "after all": (1, 1, "e", "draft", False), "late": (1, 0, None, None, False),
        "other card": (1, 0, None, None, False)}


def test_minutes_added_since_the_latest_invoice(spark):
    invoices = spark.createDataFrame([("old", "paid", NOON, None), ("new", "sent", NOON + timedelta(days=1), None)], INVOICES)
    lines = spark.createDataFrame([("1", "old", 7, 0, 500), ("2", "new", 7, 0, 40), ("3", "new", 7, 0, None), ("4", "gone", 8, 0, 9)], LINES)
    new = spark.createDataFrame([("r:7", "r", 7, 30), ("r:8", "r", 8, 30)], "id string, invoice_id string, card_id long, time_spent long")
    assert rows_of(billing_trail.rebilled_lines(new, invoices, lines)) == {("r:7", "r", 7, 30, "new", "sent", 40, -10): 1}

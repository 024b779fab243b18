"""Hand-written cases for tag groups, status changes, listing order and totals."""

import datetime as dt

from timebill.operators import invoices as inv_ops
from timebill.operators import reports
from timebill.operators import status as status_ops
from timebill.sources import schemas

TS = dt.datetime(2026, 1, 10, 12, 0)


def invoices_df(spark, rows):
    full = [(i, 1, "S", 1, "B", tt, tc, st, None, ca, ca) for (i, st, ca, tt, tc) in rows]
    return spark.createDataFrame(full, schemas.INVOICES)


def lines_df(spark, rows):
    full = [(f"{inv}:{card}", inv, card, f"Card {card}", None, ts, ts, 0, tags, TS, TS) for (inv, card, ts, tags) in rows]
    return spark.createDataFrame(full, schemas.INVOICE_CARDS)


def test_tag_groups_and_their_order(spark):
    inv = invoices_df(spark, [("A", "draft", TS, 0, 0)])
    lines = lines_df(spark, [("A", 1, 3, '[{"name":"b"},"a"]'), ("A", 2, 3, "[]"), ("A", 3, 3, '["a","a"]'),
                             ("A", 4, 3, '["No Tags"]')])
    groups = {r["tag"]: (r["line_count"], r["card_ids"]) for r in reports.invoice_tag_groups(inv, lines).collect()}
    assert groups == {"b": (1, [1]), "a": (3, [1, 3, 3]), "No Tags": (2, [2, 4])}
    order = {r["tag"]: r["group_rank"] for r in reports.tag_group_order(inv, lines).collect()}
    assert order == {"b": 1, "a": 2, "No Tags": 3}
    by_tag = {r["tag"]: (r["line_count"], r["billed_minutes"])
              for r in reports.billed_minutes_by_tag(inv, lines).collect()}
    assert by_tag == {"b": (1, 3), "a": (3, 9), "No Tags": (2, 6)}


def test_amount_rounds_once_per_invoice(spark):
    inv = invoices_df(spark, [("A", "draft", TS, 6, 2), ("E", "draft", TS, 90, 2)])
    lines = lines_df(spark, [("A", 1, 3, "[]"), ("A", 2, 3, "[]")])
    amounts = {r["id"]: r["amount_rub"] for r in inv_ops.invoice_amount(inv, lines).collect()}
    assert amounts == {"A": 85, "E": 0}
    per_line = [r["amount_rub"] for r in reports.invoice_line_report(inv, lines).collect()]
    assert per_line == [43, 43]
    summary = {r["id"]: (r["total_cards"], r["total_time_spent"]) for r in inv_ops.invoice_summary(inv, lines).collect()}
    assert summary == {"A": (2, 6), "E": (0, 0)}
    mismatches = [r["id"] for r in inv_ops.invoice_total_mismatches(inv, lines).collect()]
    assert mismatches == ["E"]


def test_listing_puts_missing_dates_first(spark):
    jan, feb = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    inv = invoices_df(spark, [("c", "draft", None, 0, 0), ("a", "draft", jan, 0, 0), ("b", "draft", feb, 0, 0),
                              ("a2", "draft", jan, 0, 0)])
    ranks = {r["id"]: r["rank"] for r in inv_ops.list_invoices(inv).collect()}
    assert ranks == {"c": 1, "b": 2, "a": 3, "a2": 4}


def test_shared_card_follows_latest_change(spark):
    inv = invoices_df(spark, [("A", "draft", TS, 0, 0), ("B", "draft", TS, 0, 0)])
    lines = lines_df(spark, [("A", 7, 10, "[]"), ("B", 7, 10, "[]")])
    changes = spark.createDataFrame([(1, "A", "paid", TS), (2, "B", "sent", TS), (3, "X", "paid", TS),
                                     (4, "A", "Paid", TS), (2, "B", "sent", TS)], schemas.STATUS_CHANGES)
    cmd = [(r["card_id"], r["seq"], r["target_condition"])
           for r in status_ops.card_commands(changes, inv, lines).collect()]
    assert cmd == [(7, 2, 1)]
    statuses = {r["id"]: r["status"] for r in status_ops.next_invoices(inv, changes).collect()}
    assert statuses == {"A": "paid", "B": "sent"}
    report = {r["seq"]: (r["accepted"], r["reason"], r["lines"])
              for r in status_ops.settle_report(changes, inv, lines).collect()}
    assert report == {1: (True, None, 1), 2: (True, None, 1), 3: (False, "unknown_invoice", 0),
                      4: (False, "bad_status", 0)}
    preview = {r["seq"]: (r["old_status"], r["action"]) for r in status_ops.preview_status_changes(changes, inv).collect()}
    assert preview == {1: ("draft", "archive"), 2: ("draft", "status_only")}


def test_invoice_with_cards_nests_lines(spark):
    inv = invoices_df(spark, [("A", "draft", TS, 6, 2), ("E", "draft", TS, 90, 2)])
    lines = lines_df(spark, [("A", 9, 3, "[]"), ("A", 2, 3, "[]")])
    got = {r["id"]: [c["card_id"] for c in r["cards"]] for r in inv_ops.invoice_with_cards(inv, lines).collect()}
    assert got == {"A": [2, 9], "E": []}

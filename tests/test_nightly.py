"""A night of billing gives the same tables after failures as in one clean run, and those of its jobs run one by one."""

import os
from datetime import datetime

import pytest

from timebill.operators import cards as card_ops
from timebill.operators import entries as entry_ops
from timebill.operators import invoices as inv_ops
from timebill.operators import status as status_ops
from timebill.operators.entry_log import apply_entry_changes
from timebill.plans import jobs, nightly
from timebill.sources import Tables

from .compare import rows_of

NOW = datetime(2026, 3, 1)


def test_night_survives_failures(spark, odd_dir, tmp_path, monkeypatch):
    t, folder = Tables(spark, odd_dir), str(tmp_path / "night")
    calls = []

    def failing(work, fails):
        """``work``, but its first ``fails`` calls stop when it has written everything."""
        def run(*args, **kw):
            out = work(*args, **kw)
            calls.append(work.__name__)
            if calls.count(work.__name__) <= fails:
                raise RuntimeError("stopped")
            return out
        return run

    monkeypatch.setattr(jobs, "settle_status_changes", failing(jobs.settle_status_changes, 1))
    monkeypatch.setattr(jobs, "create_invoices", failing(jobs.create_invoices, 1))
    for _ in range(2):
        with pytest.raises(RuntimeError):
            nightly.run_night(spark, t, folder, NOW)
    tables = nightly.run_night(spark, t, folder, NOW)
    assert calls == ["settle_status_changes"] * 2 + ["create_invoices"] * 2  # finished steps were not repeated

    entries, _ = apply_entry_changes(t.time_entries, t.entry_changes)
    entries = entries.unionByName(entry_ops.accepted_entries(entry_ops.ingest_report(t.entry_submissions, entries)))
    assert rows_of(spark.read.parquet(tables["time_entries"]).select(*entries.columns)) == rows_of(entries)
    cards = card_ops.apply_card_commands(t.cards, status_ops.card_commands(t.status_changes, t.invoices, t.invoice_cards))
    assert rows_of(spark.read.parquet(tables["cards"]).select("id", "condition", "archived")) == rows_of(
        cards.select("id", "condition", "archived"))
    invoices, lines = inv_ops.delete_invoices(status_ops.next_invoices(t.invoices, t.status_changes), t.invoice_cards, t.invoice_deletions)
    new = inv_ops.create_invoice_rows(t.invoice_requests, t.selection, cards, t.boards, t.spaces, entries, NOW)
    got = nightly.billed_invoices(spark, tables)
    old = inv_ops.invoice_summary(invoices, lines)
    assert rows_of(got.where("not is_new").select("id", "status", "total_cards", "total_time_spent")) == rows_of(
        old.select("id", "status", "total_cards", "total_time_spent"))
    assert rows_of(got.where("is_new").selectExpr("id", "status", "total_cards", "total_time_spent", "amount_rub")) == rows_of(
        new.selectExpr("invoice_id", "status", "total_cards", "total_time_spent", "(total_time_spent * 850 + 30) div 60").distinct())
    assert all(os.path.isdir(path) for path in tables.values())


def test_deletions_are_reported_once(spark, tmp_path):
    invoices = spark.createDataFrame([("a",), ("b",)], "id string")
    lines = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "gone")], "id string, invoice_id string")
    at = datetime(2026, 1, 1)
    asked = spark.createDataFrame([(1, "gone", at), (3, "a", at), (2, "a", at), (2, "a", at), (4, "A", at), (5, "b", at)],
                                  "seq long, invoice_id string, requested_at timestamp")
    report = jobs.settle_invoice_deletions(spark, asked, invoices, lines, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [
        (1, "gone", False, 0), (2, "a", True, 2), (3, "a", False, 0), (4, "A", False, 0), (5, "b", True, 0)]
    assert [r.id for r in spark.read.parquet(str(tmp_path / "out" / "invoice_cards")).collect()] == ["3"]

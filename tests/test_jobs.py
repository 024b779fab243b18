"""Jobs that write tables: reruns add nothing, stored totals match lines, and reports cover every request."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from timebill.operators import invoices as inv_ops
from timebill.plans import jobs
from timebill.sources import Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_create_invoices_is_repeatable_and_totals_agree(spark, tables):
    t = tables
    run = tempfile.mkdtemp(prefix="invoices-")
    store = jobs.InvoiceStore(os.path.join(run, "invoices"), os.path.join(run, "invoice_cards"), t.invoices)
    args = (spark, t.invoice_requests, t.selection, t.cards, t.boards, t.spaces, t.time_entries, store,
            "2026-03-01T00:00:00Z")
    first = jobs.create_invoices(*args, os.path.join(run, "w1"))
    made = first["rows"].count()
    assert made > 0
    headers = spark.read.parquet(store.invoices_path)
    lines = spark.read.parquet(store.lines_path)
    assert lines.count() == made
    # Stored header totals equal what the lines add up to.
    assert inv_ops.invoice_total_mismatches(headers, lines).count() == 0
    # Every line splits into tracker and logged minutes.
    assert lines.where(F.col("time_spent") != F.col("source_time_spent") + F.col("tracked_time_spent")).count() == 0
    # Every request either made an invoice or is reported with a reason.
    requests = t.invoice_requests.select("request_id").distinct().count()
    assert headers.count() + first["rejected"].count() == requests
    second = jobs.create_invoices(*args, os.path.join(run, "w2"))
    assert second["rows"].count() == 0
    assert spark.read.parquet(store.lines_path).count() == made
    assert set(r["reason"] for r in second["rejected"].collect()) <= {
        "exists", "unknown_board", "unknown_space", "no_billable_cards"}


def test_create_invoices_completes_a_run_that_stopped_after_the_lines(spark, tables):
    t = tables
    run = tempfile.mkdtemp(prefix="invoices-resume-")
    lines_path = os.path.join(run, "invoice_cards")
    first = jobs.InvoiceStore(os.path.join(run, "invoices-first"), lines_path, t.invoices)
    args = (spark, t.invoice_requests, t.selection, t.cards, t.boards, t.spaces, t.time_entries)
    made = jobs.create_invoices(*args, first, "2026-03-01T00:00:00Z", os.path.join(run, "w1"))["rows"].count()
    # The same lines, but a header table that never got written: as if the first run stopped after the lines.
    resumed = jobs.InvoiceStore(os.path.join(run, "invoices-resumed"), lines_path, t.invoices)
    # Meanwhile the logged time has changed, and half of the cards cannot be billed any more.
    cards = t.cards.withColumn("state", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("state")))
    later = (*args[:3], cards, *args[4:-1], t.time_entries.withColumn("minutes", F.lit(59)))
    jobs.create_invoices(*later, resumed, "2026-03-01T00:00:00Z", os.path.join(run, "w2"))
    lines = spark.read.parquet(lines_path)
    assert lines.count() == made == lines.select("id").distinct().count()
    headers = spark.read.parquet(resumed.invoices_path)
    assert inv_ops.invoice_total_mismatches(headers, lines).count() == 0
    assert lines.join(headers.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti").count() == 0


def test_ingest_rerun_appends_nothing(spark, tables):
    t = tables
    run = tempfile.mkdtemp(prefix="ingest-")
    added, quarantine = os.path.join(run, "added"), os.path.join(run, "quarantine")
    report = jobs.ingest_time_entries(spark, t.entry_submissions, t.time_entries, added, quarantine,
                                      os.path.join(run, "w1"))
    accepted = report.where("accepted").count()
    assert report.count() == t.entry_submissions.select("id").distinct().count()
    assert spark.read.parquet(added).count() == accepted
    refused = spark.read.parquet(quarantine).count()
    assert refused == report.count() - accepted
    stored = t.time_entries.unionByName(spark.read.schema(t.time_entries.schema).parquet(added))
    again = jobs.ingest_time_entries(spark, t.entry_submissions, stored, added, quarantine, os.path.join(run, "w2"))
    assert again.where("accepted").count() == 0
    assert spark.read.parquet(added).count() == accepted
    assert spark.read.parquet(quarantine).count() == refused


def test_migration_is_idempotent(spark, tables):
    run = tempfile.mkdtemp(prefix="migrate-")
    once = jobs.migrate_invoice_cards(spark, tables.invoice_cards, os.path.join(run, "a"))
    twice = jobs.migrate_invoice_cards(spark, once, os.path.join(run, "b"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("source_time_spent").isNull() | F.col("tracked_time_spent").isNull()).count() == 0


def test_migration_of_an_older_layout(spark):
    # An old line made up for the test, written before the breakdown columns existed.
    old = spark.createDataFrame([("l1", "i1", 7, "Card", 90)],
                                "id string, invoice_id string, card_id bigint, card_title string, time_spent bigint")
    out = inv_ops.migrate_invoice_cards(old).collect()[0]
    assert (out["time_spent"], out["source_time_spent"], out["tracked_time_spent"]) == (90, 0, 0)


def test_settle_writes_every_output(spark, tables):
    t = tables
    run = tempfile.mkdtemp(prefix="settle-")
    report = jobs.settle_status_changes(spark, t.status_changes, t.invoices, t.invoice_cards, t.cards, run)
    assert report.count() == t.status_changes.select("seq").distinct().count()
    for name in ("invoices", "cards", "card_commands", "rejected"):
        assert os.path.isdir(os.path.join(run, name))
    cards = spark.read.parquet(os.path.join(run, "cards"))
    assert cards.count() == t.cards.select("id").distinct().count()


def test_delete_invoices_cascades_to_lines_only(spark, tables):
    t = tables
    victim = t.invoice_cards.select("invoice_id").first()["invoice_id"]
    ids = spark.createDataFrame([(victim,), ("no-such-invoice",)], "invoice_id string")
    headers, lines = inv_ops.delete_invoices(t.invoices, t.invoice_cards, ids)
    assert headers.where(F.col("id") == victim).count() == 0
    assert lines.where(F.col("invoice_id") == victim).count() == 0
    assert lines.count() == t.invoice_cards.where(F.col("invoice_id") != victim).count()

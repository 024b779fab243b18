"""Streams equal their batch jobs, over several micro-batches, out-of-order files and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from timebill.operators import cards as card_ops
from timebill.operators import entries as entry_ops
from timebill.operators import status as status_ops
from timebill.operators.entry_log import apply_entry_changes
from timebill.sources import Tables, schemas, table_path
from timebill.streaming import jobs, pieces
from timebill.streaming.queries import run_card_commands, run_entry_changes, run_status_changes, run_submissions

from .compare import rows_of


def split_into_files(spark, base, table, order_col, parts=3, reverse=True):
    """Write the table as ``parts`` interleaved files (later files first when ``reverse``) into a new folder.

    Rows go to files by a hash of their key and position, so copies of a redelivered
    row can land in different files and arrive in different micro-batches.
    """
    df = spark.read.parquet(table_path(base, table)).withColumn("_pos", F.monotonically_increasing_id())
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    chunk = F.pmod(F.hash(F.col(order_col), F.col("_pos")), F.lit(parts))
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    paths = []
    for n, i in enumerate(order):
        path = os.path.join(folder, f"part{n}")
        df.where(chunk == i).drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def slow_clock():
    """The batch time on a machine whose clock is years behind."""
    return F.current_timestamp() - F.expr("interval 9000 days")


def run_in_two_goes(spark, run, base, parts, state, between=lambda job: None, **kw):
    """Stream the first two parts, stop, then add the last part and resume from the saved progress."""
    incoming = tempfile.mkdtemp(prefix="incoming-")
    for i, part in enumerate(parts):
        if i == len(parts) - 1:
            between(run(spark, base, incoming, state, max_files=1, **kw))
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(incoming, f"{i}-{f}"))
    return run(spark, base, incoming, state, max_files=1, **kw)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("merge_every", [2, 16])
def test_time_summary_stream_equals_batch(spark, base, monkeypatch, merge_every):
    monkeypatch.setattr(pieces, "MERGE_EVERY", merge_every)
    t = Tables(spark, base)
    _, parts = split_into_files(spark, base, "entry_changes", "seq")

    def between(job):
        """Readers find the summary of what has arrived so far; the machine that goes on has a slow clock."""
        nxt, _ = apply_entry_changes(t.time_entries, spark.read.schema(schemas.ENTRY_CHANGES).parquet(*parts[:-1]))
        assert rows_of(job.current_summary()) == rows_of(entry_ops.time_tracking_summary(nxt))
        monkeypatch.setattr(jobs, "batch_time", slow_clock)

    job = run_in_two_goes(spark, run_entry_changes, base, parts, tempfile.mkdtemp(prefix="state-"), between)
    nxt, _ = apply_entry_changes(t.time_entries, t.entry_changes)
    assert rows_of(job.current_summary()) == rows_of(entry_ops.time_tracking_summary(nxt))
    want_boards = card_ops.sum_card_time(
        card_ops.with_card_time(card_ops.visible_cards(t.cards, ["board_id", "time_spent_sum"]), nxt), ["board_id"])
    assert rows_of(job.current_board_totals(t.cards)) == rows_of(want_boards)


def test_status_stream_equals_batch(spark, base):
    t = Tables(spark, base)
    _, parts = split_into_files(spark, base, "status_changes", "seq")
    job = run_in_two_goes(spark, run_status_changes, base, parts, tempfile.mkdtemp(prefix="state-"))
    want = status_ops.next_invoices(t.invoices, t.status_changes).select("id", "status", "updated_at")
    assert rows_of(job.current_invoices(t.invoices)) == rows_of(want)
    assert rows_of(job.current_commands()) == rows_of(
        status_ops.card_commands(t.status_changes, t.invoices, t.invoice_cards))
    refused = status_ops.checked_changes(t.status_changes, t.invoices).where("not accepted")
    assert rows_of(job.rejected()) == rows_of(refused.select("seq", "invoice_id", "status", "reason"))


def test_card_commands_are_delivered_in_order(spark, base, monkeypatch):
    t = Tables(spark, base)
    _, parts = split_into_files(spark, base, "status_changes", "seq")
    job = run_in_two_goes(spark, run_card_commands, base, parts, tempfile.mkdtemp(prefix="state-"),
                          lambda job: monkeypatch.setattr(jobs, "batch_time", slow_clock))
    assert rows_of(job.final_commands()) == rows_of(status_ops.card_commands(t.status_changes, t.invoices, t.invoice_cards))
    delivered = {}
    for row in job.deliveries().orderBy("batch").collect():
        assert row.seq > delivered.get(row.card_id, -1)  # only rises, and so none comes twice
        delivered[row.card_id] = row.seq


def test_ingest_stream_equals_batch(spark, base):
    t = Tables(spark, base)
    _, parts = split_into_files(spark, base, "entry_submissions", "submitted_at")
    job = run_in_two_goes(spark, lambda s, _, *args, **kw: run_submissions(s, *args, **kw), base, parts,
                          tempfile.mkdtemp(prefix="state-"))
    assert rows_of(entry_ops.ingest_report(job.submissions(), t.time_entries)) == rows_of(
        entry_ops.ingest_report(t.entry_submissions, t.time_entries))

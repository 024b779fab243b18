"""Invoice documents and table scans, checked against counts taken without Spark."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from timebill.operators import reports
from timebill.plans import queries as q
from timebill.sources import Tables


def test_one_document_per_invoice_with_every_tag_group(spark, sf001):
    t = Tables(spark, sf001)
    docs = {r["invoice_id"]: r["document"] for r in q.export_invoice_documents(spark, sf001).collect()}
    ids = [r["id"] for r in t.invoices.select("id").collect()]
    assert sorted(docs) == sorted(ids)
    groups = reports.invoice_tag_groups(t.invoices, t.invoice_cards).collect()
    for g in groups:
        doc = docs[g["invoice_id"]]
        assert f"{g['tag']} ({g['line_count']})\n" in doc
        for card in set(g["card_ids"]):
            assert f"  {card} | " in doc
    header = reports.invoice_header_report(t.invoices, t.invoice_cards).collect()
    for h in header:
        doc = docs[h["id"]]
        assert doc.startswith(f"Invoice {h['id']}\n")
        assert f"Amount: {h['amount_label']}\n" in doc


def test_document_lines_follow_group_order(spark, sf001):
    t = Tables(spark, sf001)
    order = reports.tag_group_order(t.invoices, t.invoice_cards)
    first = order.where(F.col("group_rank") == 1).collect()[:20]
    docs = {r["invoice_id"]: r["document"] for r in q.export_invoice_documents(spark, sf001).collect()}
    for row in first:
        body = docs[row["invoice_id"]].split("Notes: ", 1)[1].split("\n", 1)[1]
        assert body.startswith(f"{row['tag']} (")


def test_billing_table_scan_counts(spark, sf001):
    got = {r["table_name"]: r["rows"] for r in q.scan_billing_tables(spark, sf001).collect()}
    want = {name: pq.ParquetFile(os.path.join(sf001, f"{name}.parquet")).metadata.num_rows
            for name in ("invoices", "invoice_cards", "time_entries")}
    assert got == want

"""Posted rows against a plain reading of their JSON, and what a rerun stores."""

import json
import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from timebill.plans import jobs, queries
from timebill.sources import Tables

DEFAULTS = {"invoices": {"status": "draft", "total_time_spent": 0, "total_cards": 0},
            "invoice_cards": {"time_spent": 0, "source_time_spent": 0, "tracked_time_spent": 0, "tags": []},
            "time_entries": {"hours": 0, "minutes": 0}}
KINDS = {int: ("space_id", "board_id", "card_id", "total_time_spent", "total_cards", "time_spent", "source_time_spent",
               "tracked_time_spent", "hours", "minutes"),
         str: ("space_title", "board_title", "status", "notes", "invoice_id", "card_title", "card_description", "description")}
COLUMNS = {"invoices": ("space_id", "space_title", "board_id", "board_title", "total_time_spent", "total_cards", "status", "notes"),
           "invoice_cards": ("invoice_id", "card_id", "card_title", "card_description", "time_spent", "source_time_spent",
                             "tracked_time_spent", "tags"),
           "time_entries": ("card_id", "hours", "minutes", "description", "date")}
REQUIRED = {"invoices": ("space_id", "board_id"), "invoice_cards": ("invoice_id", "card_id", "card_title"),
            "time_entries": ("card_id", "hours", "minutes", "date")}
SHOWN = ("status", "total_time_spent", "total_cards", "time_spent", "source_time_spent", "tracked_time_spent", "tags",
         "hours", "minutes", "date")


def expected(post, invoice_ids):
    nothing = (False, *[None] * len(SHOWN))
    if post["target"] not in DEFAULTS:
        return nothing
    try:
        body = json.loads(post["body"])
    except ValueError:
        return nothing
    if not isinstance(body, dict):
        return nothing
    target = post["target"]
    row = DEFAULTS[target] | ({"date": post["posted_at"].date().isoformat()} if target == "time_entries" else {})
    row |= {k: v for k, v in body.items() if k in COLUMNS[target]}
    for kind, names in KINDS.items():
        if any(row.get(name) is not None and type(row[name]) is not kind for name in names):
            return nothing
    good = all(row.get(name) is not None for name in REQUIRED[target])
    if target == "invoices":
        good &= row["status"] in (None, "draft", "sent", "paid")
    if target == "invoice_cards":
        good &= row.get("invoice_id") in invoice_ids
    if target == "time_entries" and good:
        good &= 0 <= row["hours"] <= 23 and 0 <= row["minutes"] <= 59 and (row["hours"], row["minutes"]) != (0, 0)
    if row.get("tags") is not None:
        row["tags"] = json.dumps(row["tags"], ensure_ascii=False, separators=(",", ":"))
    if row.get("date"):
        row["date"] = date.fromisoformat(row["date"])
    return (good, *[row.get(name) for name in SHOWN])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_posts_equal_a_plain_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    invoice_ids = set(pq.read_table(f"{base}/invoices.parquet").column("id").to_pylist())
    posts = {p["seq"]: p for p in pq.read_table(f"{base}/posted_rows.parquet").to_pylist()}
    got = {r.seq: tuple(r[2:]) for r in queries.store_posted_rows(spark, base).collect()}
    assert got == {seq: expected(post, invoice_ids) for seq, post in posts.items()}


def test_value_types_nulls_and_reruns(spark, tmp_path, sf001):
    now = datetime(2026, 1, 5, 23, 30, tzinfo=timezone.utc)
    bodies = [("time_entries", '{"card_id": 7, "minutes": 5}', None),
              ("time_entries", '{"card_id": 7, "minutes": "5"}', "wrong_type:minutes"),
              ("time_entries", '{"card_id": 7, "minutes": 5.5}', "wrong_type:minutes"),
              ("time_entries", '{"card_id": 7, "minutes": 99999999999}', "wrong_type:minutes"),
              ("time_entries", '{"card_id": 7, "minutes": null}', "required_null:minutes"),
              ("time_entries", '{"card_id": 7, "minutes": 5, "date": "5.1.2026"}', "wrong_type:date"),
              ("time_entries", '{"card_id": 7, "minutes": 5} x', "not_an_object"),
              ("time_entries", '[{"card_id": 7}]', "not_an_object"),
              ("time_entries", '{"card_id": 7}', "zero_time"),
              ("invoices", '{"space_id": 1, "board_id": 2, "status": null, "notes": "n"}', None),
              ("invoices", '{"space_id": 1, "board_id": 2, "status": "void"}', "bad_status"),
              ("invoice_cards", '{"invoice_id": "none", "card_id": 1, "card_title": ""}', "orphan_line"),
              ("Invoices", '{}', "unknown_target")]
    rows = [(i, target, body, now) for i, (target, body, _) in enumerate(bodies)]
    posts = spark.createDataFrame(rows + rows[:2], "seq long, target string, body string, posted_at timestamp")
    invoices, store = Tables(spark, sf001).invoices, str(tmp_path / "store")
    for turn in range(2):
        report = jobs.store_posted_rows(spark, posts, invoices, store, str(tmp_path / f"run{turn}"))
        assert {r.seq: r.reason for r in report.collect()} == {i: reason for i, (*_, reason) in enumerate(bodies)}
        refused = spark.read.parquet(os.path.join(store, "quarantine")).collect()
        assert sorted(r.seq for r in refused) == [i for i, (*_, reason) in enumerate(bodies) if reason]
        entry, = spark.read.parquet(os.path.join(store, "time_entries")).selectExpr("*", "cast(created_at as string) at").collect()
        assert (entry.card_id, entry.hours, entry.minutes, entry.date, entry["at"]) == (7, 0, 5, date(2026, 1, 5), "2026-01-05 23:30:00")
        header, = spark.read.parquet(os.path.join(store, "invoices")).collect()
        assert (header.status, header.notes, header.total_cards, len(header.id)) == (None, "n", 0, 36)

"""Replaying the entry write log equals a brute-force replay, and table changes keep their laws."""

import datetime as dt
import os

import pandas as pd
import pytest

from timebill.operators import entries as entry_ops
from timebill.operators.entry_log import apply_entry_changes
from timebill.sources import Tables

from .compare import normalize


def brute_force_replay(entries: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Apply every distinct seq in ascending order to a dict of rows, one change at a time."""
    table = {r["id"]: dict(r) for r in entries.to_dict("records")}

    def val(v):
        return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v

    def ok(h, m, d):
        return h is not None and m is not None and d is not None and 0 <= h <= 23 and 0 <= m <= 59 and (h, m) != (0, 0)

    for ch in changes.drop_duplicates("seq").sort_values("seq").to_dict("records"):
        ch = {k: val(v) for k, v in ch.items()}
        for k in ("hours", "minutes", "card_id"):
            if ch[k] is not None:
                ch[k] = int(ch[k])
        i, op = ch["id"], ch["op"]
        if op == "insert" and i not in table and ch["card_id"] is not None and ok(ch["hours"], ch["minutes"], ch["date"]):
            table[i] = {"id": i, "card_id": ch["card_id"], "hours": ch["hours"], "minutes": ch["minutes"],
                        "description": ch["description"], "date": ch["date"], "created_at": ch["changed_at"],
                        "updated_at": ch["changed_at"]}
        elif op == "update" and i in table:
            merged = dict(table[i])
            for c in ("hours", "minutes", "description", "date"):
                if ch[c] is not None:
                    merged[c] = ch[c]
            if ok(merged["hours"], merged["minutes"], merged["date"]):
                merged["updated_at"] = ch["changed_at"]
                table[i] = merged
        elif op == "delete":
            table.pop(i, None)
    return table


def _as_rows(table: dict):
    cols = ["id", "card_id", "hours", "minutes", "description", "date", "created_at", "updated_at"]
    out = set()
    for r in table.values():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if isinstance(v, float) and v != v:
                v = None
            vals.append(normalize(v))
        out.add(tuple(vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, base)
    nxt, rejected = apply_entry_changes(t.time_entries, t.entry_changes)
    got = {tuple(normalize(v) for v in r) for r in nxt.collect()}
    entries = pd.read_parquet(os.path.join(base, "time_entries.parquet"))
    changes = pd.read_parquet(os.path.join(base, "entry_changes.parquet"))
    for frame in (entries, changes):
        for c in frame.columns:
            if str(frame[c].dtype).startswith("datetime64"):
                frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
    want = _as_rows(brute_force_replay(entries, changes))
    assert got == want
    assert nxt.count() == nxt.select("id").distinct().count()
    assert rejected.where("reason = 'unknown_op'").count() == changes.drop_duplicates("seq")["op"].map(
        lambda o: o not in ("insert", "update", "delete")).sum()


def _made_up_entries(spark):
    # Small entries and changes made up for the test.
    d = dt.date(2026, 1, 5)
    ts = dt.datetime(2026, 1, 6, 9, 0)
    entries = spark.createDataFrame(
        [("a", 1, 1, 0, None, d, ts, ts), ("b", 1, 0, 30, "x", d, ts, ts)],
        "id string, card_id bigint, hours int, minutes int, description string, date date, "
        "created_at timestamp, updated_at timestamp")
    changes = spark.createDataFrame([
        (1, "update", "a", None, 0, None, None, None, ts),       # 1h 0m -> 0h: breaks "not both 0"
        (2, "update", "a", None, None, 30, None, None, ts),      # later patch on the same id
        (3, "update", "zzz", None, 2, None, None, None, ts),     # unknown id
        (4, "update", "b", None, 2, None, "y", None, ts),        # accepted
        (4, "update", "b", None, 2, None, "y", None, ts),        # redelivered
        (5, "delete", "b", None, None, None, None, None, ts),
        (6, "delete", "nope", None, None, None, None, None, ts),
    ], "seq bigint, op string, id string, card_id bigint, hours int, minutes int, description string, "
       "date date, changed_at timestamp")
    return entries, changes


def test_update_rules(spark):
    entries, changes = _made_up_entries(spark)
    report, nxt = entry_ops.update_time_entries(entries, changes)
    got = {r["seq"]: r["reason"] for r in report.collect()}
    assert got == {1: "invalid", 2: "later_patch", 3: "unknown_id", 4: None}
    rows = {r["id"]: (r["hours"], r["minutes"], r["description"]) for r in nxt.collect()}
    assert rows == {"a": (1, 0, None), "b": (2, 30, "y")}


def test_delete_is_idempotent(spark):
    entries, changes = _made_up_entries(spark)
    removed, nxt = entry_ops.delete_time_entries(entries, changes)
    assert [r["id"] for r in removed.collect()] == ["b"]
    removed2, nxt2 = entry_ops.delete_time_entries(nxt, changes)
    assert removed2.count() == 0 and nxt2.count() == 1


def test_replay_reports_only_changes_that_break_a_rule(spark):
    _, rejected = apply_entry_changes(*_made_up_entries(spark))
    assert {(r["seq"], r["reason"]) for r in rejected.collect()} == {(1, "invalid"), (3, "unknown_id")}

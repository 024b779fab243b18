"""Imported tracker pages against a plain reading of their JSON."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from timebill.operators.tracker_pages import REPORT
from timebill.plans import jobs
from timebill.sources import Tables
from timebill.operators.cards import latest_cards

WHOLE = {"spaces": {"id"}, "boards": {"id", "default_card_type_id"},
         "cards": {"id", "board_id", "column_id", "lane_id", "state", "time_spent_sum", "condition", "comments_count"}}
TEXT = {"spaces": {"title"}, "boards": {"title", "description", "external_id"}, "cards": {"title", "description"}}
NEEDED = {"spaces": {"id", "title", "created", "updated"}, "boards": {"id", "title", "created", "updated"},
          "cards": {"id", "title", "board_id", "column_id", "created", "updated", "state", "condition"}}


def when(value):
    return datetime.fromisoformat(value).astimezone(timezone.utc)


def good(kind, item):
    if not isinstance(item, dict):
        return None
    item = ({"condition": 1} if kind == "cards" else {}) | item
    if any(item.get(key) is None for key in NEEDED[kind]):
        return None
    flags = {"archived", "automove_cards"}
    for key, value in item.items():
        if value is not None and (key in WHOLE[kind] and type(value) is not int or key in TEXT[kind] and type(value) is not str
                                  or key in flags and type(value) is not bool):
            return None
    try:
        return item | {"updated": when(item["updated"]), "created": when(item["created"])}
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_import_equals_a_plain_reading(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    best, broken = {}, 0
    for page in pq.read_table(f"{base}/tracker_pages.parquet").to_pylist():
        try:
            items = json.loads(page["body"]) if page["kind"] in NEEDED else None
        except (TypeError, ValueError):
            items = None
        if not isinstance(items, list):
            broken += 1
            continue
        for place, item in enumerate(items):
            item = good(page["kind"], item)
            if item is None or page["kind"] == "boards" and page["space_id"] is None:
                broken += 1
                continue
            if page["kind"] == "boards":
                item["space_id"] = page["space_id"]
            key, order = (page["kind"], item["id"]), (item["updated"], page["page_id"], place)
            if key not in best or order > best[key][0]:
                best[key] = order, item
    stored = {}
    for kind in NEEDED:
        for row in pq.read_table(f"{base}/{kind}.parquet", columns=["id", "updated"]).to_pylist():
            at = row["updated"].replace(tzinfo=timezone.utc)
            stored[kind, row["id"]] = max(at, stored.get((kind, row["id"]), at))
    own = {"spaces": {"title", "updated"}, "boards": {"title", "updated", "space_id"}, "cards": set(REPORT) - {"space_id"}}
    want = {}
    for (kind, i), (_, item) in best.items():
        known = stored.get((kind, i))
        outcome = "new" if known is None else "changed" if item["updated"] > known else "stale"
        want[kind, i] = (outcome, *[item.get(name) if name in own[kind] else None for name in REPORT])

    t, out = Tables(spark, base), str(tmp_path / "out")
    report = jobs.import_tracker_pages(spark, t.read("tracker_pages"),
                                       {"spaces": t.spaces, "boards": t.boards, "cards": latest_cards(t.cards)}, out)
    rows = report.withColumn("updated", report.updated.cast("double") * 1000000).collect()
    want = {key: (*v[:2], round(v[2].timestamp() * 1e6), *v[3:]) for key, v in want.items()}
    assert {(r.kind, r.id): (r.outcome, r.title, round(r.updated), *r[5:]) for r in rows} == want
    assert spark.read.parquet(f"{out}/quarantine").count() == broken
    for kind in NEEDED:
        after = spark.read.parquet(f"{out}/{kind}")
        ids = {i for k, i in [*stored, *best] if k == kind}
        assert after.count() == len(ids) and {r.id for r in after.select("id").collect()} == ids
        assert set(after.columns) == set(getattr(t, kind).columns)

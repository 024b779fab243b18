"""Hand-written card cases: current versions, both archive signals, card time and its labels."""

import datetime as dt

from timebill.operators import cards as card_ops
from timebill.operators import entries as entry_ops
from timebill.sources import schemas

T1, T2 = dt.datetime(2025, 3, 1, 10, 0), dt.datetime(2025, 4, 1, 10, 0)


def cards_df(spark, rows):
    # Cards made up for the test: (id, board, state, minutes, tags, archived, condition, updated, title).
    full = [(i, title, b, 1, None, T1, upd, st, mins, tags, [], arch, cond, None, 0, None, [], None)
            for (i, b, st, mins, tags, arch, cond, upd, title) in rows]
    return spark.createDataFrame(full, schemas.CARDS)


def entries_df(spark, rows):
    d = dt.date(2025, 3, 2)
    return spark.createDataFrame([(f"e{n}", c, h, m, None, d, T1, T1) for n, (c, h, m) in enumerate(rows)],
                                 schemas.TIME_ENTRIES)


def test_card_time_and_labels(spark):
    cards = cards_df(spark, [
        (1, 10, 3, 150, '[{"name":"b"},"a"]', None, 1, T1, "Two sources"),
        (2, 10, 3, None, None, False, 1, T1, "No time"),
        (3, 10, 3, 60, "[]", True, 1, T1, "Archived flag"),
        (4, 10, 2, 30, "[]", False, 2, T1, "Archived condition"),
        (5, 11, 4, 0, "[]", None, 1, T1, ""),
        (5, 11, 4, 0, "[]", None, 1, T1, ""),
        (6, 11, 1, 10, "[]", None, 1, T1, "Old version"),
        (6, 11, 3, 20, "[]", None, 1, T2, "New version"),
    ])
    entries = entries_df(spark, [(1, 1, 15), (2, 0, 0), (99, 2, 0)])
    report = {r["id"]: r for r in card_ops.card_report(cards, entries).collect()}
    assert sorted(report) == [1, 2, 5, 6]
    assert report[1]["time_label"] == "3h 45m" and report[1]["both_sources"]
    assert report[1]["breakdown"] == "Tracker: 2h 30m, Tracked: 1h 15m"
    assert report[1]["tags_label"] == "b, a" and report[1]["has_tracked"]
    assert report[2]["time_label"] == "—" and report[2]["breakdown"] is None and report[2]["selectable"]
    assert report[5]["state_label"] == "Unknown" and not report[5]["selectable"]
    assert report[6]["title"] == "New version" and report[6]["state_label"] == "Done"
    billable = sorted(r["id"] for r in card_ops.billable_cards(cards).collect())
    assert billable == [1, 2, 6]
    boards = {r["board_id"]: (r["total_minutes"], r["total_label"], r["both_sources"])
              for r in card_ops.board_time_totals(cards, entries).collect()}
    assert boards == {10: (225, "3h 45m", True), 11: (20, "20m", False)}
    titles = {r["id"]: r["card_title"] for r in entry_ops.entries_with_card_title(entries, cards).collect()}
    assert titles == {"e0": "Two sources", "e1": "No time", "e2": "Unknown Card"}


def test_board_without_time_shows_zero(spark):
    cards = cards_df(spark, [(1, 10, 3, None, None, None, 1, T1, "Idle")])
    entries = entries_df(spark, [])
    (row,) = card_ops.board_time_totals(cards, entries).collect()
    assert (row["total_minutes"], row["total_label"], row["both_sources"]) == (0, "0m", False)


def test_raw_sums_and_carried_totals(spark):
    entries = entries_df(spark, [(7, 1, 45), (7, 0, 30)])
    (s,) = entry_ops.time_tracking_summary(entries).collect()
    assert (s["entries_count"], s["total_hours"], s["total_minutes"], s["total_minutes_all"]) == (2, 1, 75, 135)
    (c,) = entry_ops.card_entry_totals(entries).collect()
    assert (c["hours"], c["minutes"], c["label"]) == (2, 15, "2h 15m")

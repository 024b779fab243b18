"""Values that must come through unchanged: large ids, timestamps in a repeated hour, whole JSON texts, defaults."""

from datetime import date

from pyspark.sql import functions as F

from timebill.functions.clock import utc_timestamp
from timebill.functions.tags import tag_names
from timebill.operators.checks import column_defaults
from timebill.operators.entry_log import apply_entry_changes

ENTRY = "id string, card_id long, hours int, minutes int, description string, date date, created_at timestamp, updated_at timestamp"
CHANGE = "seq long, op string, id string, card_id long, hours int, minutes int, description string, date date, changed_at timestamp"
LARGE = 2 ** 53 + 1


def test_replay_keeps_large_ids_and_repeated_hours(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_micros(F.lit(1_793_514_600_000_000))  # 06:30 UTC, when 01:30 comes again in New York
        day = date(2026, 11, 1)
        entries = spark.createDataFrame([("a", LARGE, 1, 0, None, day, None, None), ("b", None, 1, 0, None, day, None, None)], ENTRY)
        changes = spark.createDataFrame([(LARGE, "update", "a", None, 2, None, None, None, None),
                                         (LARGE + 2, "insert", "a", LARGE, 1, 1, None, day, None)], CHANGE)
        after, rejected = apply_entry_changes(entries.withColumn("created_at", at), changes.withColumn("changed_at", at))
        row = after.filter("id = 'a'").select("card_id", "hours", F.unix_micros("created_at"), F.unix_micros("updated_at")).first()
        assert tuple(row) == (LARGE, 2, 1_793_514_600_000_000, 1_793_514_600_000_000)
        assert [r.seq for r in rejected.collect()] == [LARGE + 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tags_need_a_whole_value(spark):
    texts = ['["a"] junk', '["a"]]', '["a"],["b"]', ' ["a", {"name": "b"}] ', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(tag_names("t")).collect()] == [[], [], [], ["a", "b"], [], []]


def test_plain_date_as_clock_and_time_defaults(spark):
    row = spark.range(1).select(F.unix_seconds(utc_timestamp("2026-03-01")), column_defaults("time_entries", "2026-03-01")["hours"],
                                column_defaults("time_entries", "2026-03-01")["minutes"]).first()
    assert tuple(row) == (1_772_323_200, 0, 0)

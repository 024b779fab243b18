"""Keys with very many rows: joins spread them over tasks, and long histories are replayed block by block."""

from datetime import date, datetime

from pyspark.sql import functions as F

from timebill.operators.entry_log import apply_entry_changes
from timebill.operators.spread import spread_join

from .compare import rows_of


def test_spread_join_equals_a_plain_join(spark):
    many = spark.range(5000).select(F.when(F.col("id") % 7 == 0, F.col("id")).when(F.col("id") % 11 > 0, 1).alias("k"), "id")
    few = spark.createDataFrame([(1, "one"), (1, "uno"), (7, "seven"), (9, "nine"), (None, "none")], "k long, name string")
    for how in ("inner", "left"):
        assert rows_of(spread_join(many, few, "k", how, rows_per_task=50)) == rows_of(many.join(few, "k", how))


def test_no_task_gets_a_heavy_key_whole(spark):
    few = spark.createDataFrame([(1, "one")], "k long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = spread_join(spark.range(20000).select(F.lit(1).cast("long").alias("k"), "id"), few, "k", rows_per_task=500)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(sizes) == 20000 and max(sizes) < 10000


def test_long_history_in_blocks_equals_one_replay(spark, tmp_path):
    at = datetime(2026, 1, 5)
    entries = spark.createDataFrame([("long", 1, 1, 0, None, date(2026, 1, 5), at, at), ("short", 2, 2, 0, "x", date(2026, 1, 5), at, at)],
                                    "id string, card_id long, hours int, minutes int, description string, date date, "
                                    "created_at timestamp, updated_at timestamp")
    seq = F.col("seq")
    # Made-up log: one entry is patched, deleted and inserted again many times, some changes being invalid.
    op = F.when(seq % 97 == 0, "delete").when(seq % 97 == 1, "insert").when(seq % 89 == 0, "upsert").otherwise("update")
    changes = spark.range(1, 3000).withColumnRenamed("id", "seq").select(
        "seq", op.alias("op"), F.when(seq % 500 == 3, "short").otherwise("long").alias("id"), F.when(op == "insert", 5).cast("long").alias("card_id"),
        (seq % 25).cast("int").alias("hours"), F.when((seq % 3 == 0) | (op == "insert"), seq % 60).cast("int").alias("minutes"),
        F.concat(F.lit("d"), seq).alias("description"), F.lit(date(2026, 1, 6)).alias("date"),
        F.timestamp_seconds(seq).alias("changed_at"))

    def save(rows, name, turn=[0]):
        turn[0] += 1
        rows.write.parquet(str(tmp_path / f"{turn[0]}-{name}"))
        return spark.read.schema(rows.schema).parquet(str(tmp_path / f"{turn[0]}-{name}"))

    whole, blocks = apply_entry_changes(entries, changes, save, 10000), apply_entry_changes(entries, changes, save, 700)
    assert rows_of(blocks[0]) == rows_of(whole[0]) and rows_of(blocks[1]) == rows_of(whole[1])
    assert whole[1].count() > 100 and whole[0].count() == 2

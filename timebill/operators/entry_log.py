"""Replay of the ordered time-entry write log (inserts, updates, deletes) onto stored entries.

Each change sees every earlier change on the same entry, so an entry's history is sorted by ``seq`` and folded
by one Spark expression. Entries are independent of each other: only the change log and the stored rows of the
ids it touches are shuffled, and every untouched entry passes through an anti join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .entries import ENTRY_COLUMNS, distinct_changes, passes_entry_rules
from .ordering import rank_within

BLOCK = 1024  # changes of one entry that are replayed at once

ROW = "struct<card_id: bigint, hours: int, minutes: int, description: string, date: date, created_at: timestamp, updated_at: timestamp>"
REJECTED = "array<struct<seq: bigint, reason: string>>"
PATCHED = ("hours", "minutes", "description", "date")


def log_step() -> Column:
    """A row of the write log, or a stored entry (``seq`` null), as one step of an entry's history."""
    return F.struct("seq", "op", "card_id", *PATCHED, "changed_at", "created_at", "updated_at")


def stored_steps(entries: DataFrame) -> DataFrame:
    """Stored entries with the columns that a history's steps have."""
    return entries.select(*ENTRY_COLUMNS, F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("op"),
                          F.lit(None).cast("timestamp").alias("changed_at"))


def change_steps(changes: DataFrame) -> DataFrame:
    """Logged changes with the columns that a history's steps have."""
    none = F.lit(None).cast("timestamp")
    return changes.select("seq", "op", "id", "card_id", "hours", "minutes", "description", "date", "changed_at",
                          none.alias("created_at"), none.alias("updated_at"))


def replayed(history: Column, before: Column | None = None) -> Column:
    """The entry that a sorted history ends with (``row``, null if there is none) and the changes it ``rejected``.

    ``before`` is the entry that the history begins with, if it is not a step of the history itself.
    """
    def step(state: Column, change: Column) -> Column:
        row, op = state["row"], F.coalesce(change["op"], F.lit(""))
        new = {c: change[c] for c in ("card_id", *PATCHED)} | {"created_at": change["changed_at"]}
        patched = {c: F.coalesce(change[c], row[c]) for c in PATCHED}
        patched = {"card_id": row["card_id"], **patched, "created_at": row["created_at"]}

        def entry(values: dict[str, Column], updated_at: Column) -> Column:
            return F.struct(*[v.alias(c) for c, v in values.items()], updated_at.alias("updated_at")).cast(ROW)

        def broken(values: dict[str, Column]) -> Column:
            return values["date"].isNull() | ~passes_entry_rules(values["hours"], values["minutes"])

        reason = (F.when(change["seq"].isNull() | (op == "delete"), F.lit(None).cast("string"))
                  .when(op == "insert", F.when(row.isNotNull(), "exists").when(change["card_id"].isNull(), "no_card")
                        .when(broken(new), "invalid"))
                  .when(op == "update", F.when(row.isNull(), "unknown_id").when(broken(patched), "invalid"))
                  .otherwise("unknown_op"))
        after = (F.when(change["seq"].isNull(), entry(new | {"created_at": change["created_at"]}, change["updated_at"]))
                 .when(reason.isNotNull(), row)
                 .when(op == "insert", entry(new, change["changed_at"]))
                 .when(op == "update", entry(patched, change["changed_at"])))
        refused = F.when(reason.isNull(), state["rejected"]).otherwise(
            F.concat(state["rejected"], F.array(F.struct(change["seq"].alias("seq"), reason.alias("reason"))).cast(REJECTED)))
        return F.struct(after.alias("row"), refused.alias("rejected"))

    start = F.struct((F.lit(None) if before is None else before).cast(ROW).alias("row"), F.array().cast(REJECTED).alias("rejected"))
    return F.aggregate(history, start, step)


def replay_touched(entries: DataFrame, changes: DataFrame, save: Callable[[DataFrame, str], DataFrame],
                   block: int = BLOCK) -> DataFrame:
    """``id``, final ``row`` and ``rejected`` changes of every id named in ``changes``.

    An id's changes are replayed ``block`` at a time, each block from the row that the last one left, so that no
    history has to fit into one row. An id with several blocks has a row for each; the ``row`` of all but its last
    one is null. ``save`` writes a table under a name and reads it back.
    """
    log = distinct_changes(changes)
    counts = log.groupBy("id").agg(F.count("*").alias("n"))
    rounds = -(-(counts.agg(F.max("n")).first()[0] or 0) // block)
    if rounds > 1:
        ranked = rank_within(log, ["id"], [F.col("seq").asc()], [[(F.floor(F.col("seq") / block), "asc")]])
        log = save(ranked.join(counts, "id").select(*log.columns, F.floor((F.col("rank") - 1) / block).cast("int").alias("turn"),
                                                    (F.ceil(F.col("n") / block) - 1).cast("int").alias("last")), "numbered")
    else:
        log = log.withColumns({"turn": F.lit(0), "last": F.lit(0)})
    row = F.struct(*[c for c in ENTRY_COLUMNS if c != "id"]).cast(ROW)
    left = entries.join(changes.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.max(row).alias("before"))
    ends = []
    for turn in range(max(1, rounds)):
        steps = change_steps(log.where(F.col("turn") == turn)).select("id", log_step().alias("step"))
        histories = steps.groupBy("id").agg(F.sort_array(F.collect_list("step")).alias("history"))
        if rounds > 1:
            histories = histories.join(log.where(F.col("turn") == turn).select("id", "last").distinct(), "id")
        else:
            histories = histories.withColumn("last", F.lit(0))
        end = histories.join(left, "id", "left").select("id", "last", replayed(F.col("history"), F.col("before")).alias("end"))
        end = save(end.select("id", "last", "end.row", "end.rejected"), f"replay{turn}")
        left = end.where(F.col("last") > turn).select("id", F.col("row").alias("before"))
        ends.append(end.select("id", F.when(F.col("last") == turn, F.col("row")).alias("row"), "rejected"))
    return reduce(DataFrame.unionByName, ends)


def next_entries(entries: DataFrame, changes: DataFrame, replay: DataFrame) -> DataFrame:
    """The entries table after a replay: untouched entries and what the touched ones ended as."""
    untouched = entries.join(changes.select("id").distinct(), "id", "left_anti").select(*ENTRY_COLUMNS)
    return untouched.unionByName(replay.where(F.col("row").isNotNull()).select("id", "row.*").select(*ENTRY_COLUMNS))


def rejected_changes(replay: DataFrame) -> DataFrame:
    """``seq``, ``id`` and ``reason`` of every change that a replay rejected."""
    return replay.select("id", F.explode("rejected").alias("r")).select("r.seq", "id", "r.reason")


def apply_entry_changes(entries: DataFrame, changes: DataFrame, save: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows,
                        block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Replay the write log; returns (next entries table, rejected changes with seq and reason)."""
    replay = replay_touched(entries, changes, save, block)
    return next_entries(entries, changes, replay), rejected_changes(replay)

"""Streaming jobs over the entry write log, invoice status changes and entry submissions.

Each stream gathers what is known of a key (an entry, invoice or submission id) in Spark's own state store and
appends what a micro-batch changed to a table; the current result is a view of that table. The starting tables
flow through the same state, so a batch reads only its new rows. Every appended row follows from the state alone
and says how far it reaches, so a replayed batch, a redelivered change or a late one alters nothing.

No watermark is used: every change counts, however late or backdated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import total_label
from ..operators import cards as card_ops
from ..operators import entries as entry_ops
from ..operators.entry_log import change_steps, log_step, replayed, stored_steps
from ..operators.invoices import STATUSES
from ..sources import folder_names
from ..sources.schemas import ENTRY_SUBMISSIONS
from .pieces import Pieces

CELL_SUMS = ("n", "hours", "minutes", "total")


def run_until_caught_up(rows: DataFrame, write, state_dir: str) -> None:
    """Process everything available now and stop; progress and state are kept in ``state_dir``."""
    query = (rows.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", os.path.join(state_dir, "progress")).trigger(availableNow=True).start())
    query.awaitTermination()


def arrival(spark: SparkSession, state_dir: str) -> Column:
    """When a row arrived, in an order that holds across restarts, also on a machine whose clock is behind.

    ``run`` is the number of the first batch since the last start. ``at`` is the batch's time, which Spark keeps with
    its progress.
    """
    committed = [int(name) for name in folder_names(spark, os.path.join(state_dir, "progress", "commits")) if name.isdigit()]
    return F.struct(F.lit(max(committed, default=-1) + 1).cast("long").alias("run"), F.unix_micros(batch_time()).alias("at"))


def batch_time() -> Column:
    return F.current_timestamp()


class EntryChangeStream:
    """Keeps a summary of the time per card current while entries are inserted, updated and deleted.

    The state holds every entry's history. A batch replays the histories it touched with and without its own
    changes and adds the difference per card and work date (``cells``), so a card with very many entries costs a row
    for each work date, and its last work date stays exact when entries are deleted. Then it writes the new summary
    of the cards it touched.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.cells, self.summary = (Pieces(spark, os.path.join(state_dir, name)) for name in ("cells", "summary"))

    def run(self, entries: DataFrame, changes: DataFrame) -> None:
        """Process the streams of stored entries and of their changes up to now."""
        steps = stored_steps(entries).unionByName(change_steps(changes)).withColumn("description", F.lit(None).cast("string"))
        arrived = F.struct(log_step().alias("step"), arrival(self.spark, self.state_dir).alias("arrived"))
        histories = steps.select("id", arrived.alias("known")).groupBy("id").agg(F.collect_set("known").alias("known"))
        run_until_caught_up(histories, self._write, self.state_dir)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        if not self.cells.has(batch_id):
            new = self._differences(batch)
            if self.cells.whole(batch_id):
                new = _summed(new.unionByName(self.cells.read().select(*new.columns)))
            self.cells.add(batch_id, new)
        if not self.summary.has(batch_id):
            cells = self.cells.read()
            if not self.summary.whole(batch_id):
                cells = cells.join(self.cells.piece(batch_id).select("card_id").distinct(), "card_id", "left_semi")
            self.summary.add(batch_id, _summed(cells).groupBy("card_id").agg(
                F.sum("n").alias("entries_count"), F.sum("hours").alias("total_hours"), F.sum("minutes").alias("total_minutes"),
                F.sum("total").alias("total_minutes_all"), F.max(F.when(F.col("n") > 0, F.col("date"))).alias("last_entry_date")))

    def _differences(self, batch: DataFrame) -> DataFrame:
        """What a batch changes, per card and work date."""
        def end(known: Column) -> Column:
            steps = F.sort_array(F.array_distinct(F.transform(known, lambda k: k["step"])))
            return replayed(steps)["row"]

        newest = F.array_max(F.transform("known", lambda k: k["arrived"]))
        ends = batch.withColumn("arrived", newest).select(F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), end(F.col("known")).alias("row")),
            F.struct(F.lit(-1).alias("sign"), end(F.filter("known", lambda k: k["arrived"] < F.col("arrived"))).alias("row"))
        )).alias("end")).select("end.sign", "end.row.*").where(F.col("card_id").isNotNull() | F.col("date").isNotNull())
        sums = {"n": F.lit(1), "hours": F.col("hours"), "minutes": F.col("minutes"), "total": entry_ops.entry_minutes()}
        cells = ends.select("card_id", "date", *[(F.col("sign") * value.cast("bigint")).alias(name) for name, value in sums.items()])
        return _summed(cells).where(" or ".join(f"{c} != 0" for c in CELL_SUMS))

    def current_summary(self) -> DataFrame:
        """Per card that has entries: their count, summed time and latest work date."""
        newest = self.summary.read().groupBy("card_id").agg(F.max_by(F.struct("*"), "batch").alias("row"))
        return newest.select("row.*").drop("batch").where("entries_count > 0")

    def current_board_totals(self, cards: DataFrame) -> DataFrame:
        """Per board with visible cards: tracker minutes and logged minutes of those cards."""
        logged = self.current_summary().select(F.col("card_id").alias("id"), "total_minutes_all")
        sums = (card_ops.visible_cards(cards, ["board_id", "time_spent_sum"]).join(logged, "id", "left").groupBy("board_id")
                .agg(F.sum(F.coalesce("time_spent_sum", F.lit(0))).cast("bigint").alias("source_minutes"),
                     F.sum(F.coalesce("total_minutes_all", F.lit(0))).cast("bigint").alias("tracked_minutes")))
        total = F.col("source_minutes") + F.col("tracked_minutes")
        return sums.select("*", total.alias("total_minutes"), total_label(total).alias("total_label"),
                           ((F.col("source_minutes") > 0) & (F.col("tracked_minutes") > 0)).alias("both_sources"))


def _summed(cells: DataFrame) -> DataFrame:
    return cells.groupBy("card_id", "date").agg(*[F.sum(c).alias(c) for c in CELL_SUMS])


class StatusChangeStream:
    """Keeps invoice statuses current and emits card commands while status changes arrive.

    The state holds, for each invoice, whether it is stored, the cards on it and its status changes.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.invoices_path, self.outbox_path = (os.path.join(state_dir, name) for name in ("invoices", "outbox"))

    def run(self, invoices: DataFrame, lines: DataFrame, changes: DataFrame) -> None:
        """Process the streams of stored invoices, of their lines and of status changes up to now."""
        change = F.struct("seq", "status", "changed_at").alias("change")
        rows = (changes.select("invoice_id", change)
                .unionByName(invoices.select(F.col("id").alias("invoice_id"), F.lit(True).alias("stored")), True)
                .unionByName(lines.select("invoice_id", "card_id"), True))
        known = rows.groupBy("invoice_id").agg(F.max("stored").alias("stored"), F.collect_set("card_id").alias("cards"),
                                               F.collect_set("change").alias("changes"))
        run_until_caught_up(known, self._write, self.state_dir)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.size("changes") > 0)
        changed.select("invoice_id", "stored", "changes").write.mode("append").parquet(self.invoices_path)
        commands = _with_latest(changed).where("latest is not null").select(
            F.explode("cards").alias("card_id"), "latest.seq", "invoice_id",
            F.when(F.col("latest.status") == "paid", 2).otherwise(1).alias("target_condition"))
        commands.write.mode("append").parquet(self.outbox_path)

    def _known(self) -> DataFrame:
        # What is known of an invoice only grows, so the row that knows most is the current one.
        size = F.size("changes") + F.coalesce(F.col("stored").cast("int"), F.lit(0))
        rows = self.spark.read.parquet(self.invoices_path)
        return rows.groupBy("invoice_id").agg(F.max_by(F.struct("stored", "changes"), size).alias("k")).select("invoice_id", "k.*")

    def current_invoices(self, invoices: DataFrame) -> DataFrame:
        """``id``, ``status`` and ``updated_at`` of the stored ``invoices`` after all changes so far."""
        latest = _with_latest(self._known()).where("latest is not null").select(F.col("invoice_id").alias("id"), "latest")
        return invoices.join(latest, "id", "left").select(
            "id", F.when(F.col("latest").isNull(), F.col("status")).otherwise(F.col("latest.status")).alias("status"),
            F.when(F.col("latest").isNull(), F.col("updated_at")).otherwise(F.col("latest.changed_at")).alias("updated_at"))

    def current_commands(self) -> DataFrame:
        """Per card, the emitted command with the greatest seq."""
        newest = F.max(F.struct("seq", "invoice_id", "target_condition")).alias("c")
        return self.spark.read.parquet(self.outbox_path).groupBy("card_id").agg(newest).select("card_id", "c.*")

    def rejected(self) -> DataFrame:
        """Changes of unknown invoices or to unknown statuses, with the reason."""
        changes = self._known().select("invoice_id", "stored", F.explode("changes").alias("c"))
        reason = F.when(F.col("stored").isNull(), "unknown_invoice").when(~_is_status(F.col("c.status")), "bad_status")
        return changes.select("c.seq", "invoice_id", "c.status", reason.alias("reason")).where("reason is not null")


def _is_status(status: Column) -> Column:
    return F.coalesce(status.isin(list(STATUSES)), F.lit(False))


def _with_latest(known: DataFrame) -> DataFrame:
    """Adds the accepted change with the greatest seq; null for an invoice that is not stored."""
    return known.withColumn("latest", F.when(F.col("stored"), F.array_max(F.filter("changes", lambda c: _is_status(c["status"])))))


class CardCommandStream:
    """Delivers card commands while they arrive, and never an older one after a newer one for the same card.

    The state holds, for each card, the command with the greatest seq and when it first arrived. It is delivered by
    the batch it arrived in, so commands that come late or again are left out.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.delivered = Pieces(spark, os.path.join(state_dir, "deliveries"))

    def run(self, commands: DataFrame) -> None:
        """Process the stream of commands up to now."""
        came = commands.withColumn("arrived", arrival(self.spark, self.state_dir))
        earliest_first = F.struct(-F.col("arrived.run"), -F.col("arrived.at"))  # of a repeated command, the first one counts
        newest = came.groupBy("card_id").agg(F.max(F.struct(
            "seq", "invoice_id", "target_condition", earliest_first.alias("order"), "arrived")).alias("command"), F.max("arrived").alias("now"))
        run_until_caught_up(newest, self._write, self.state_dir)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("command.arrived") == F.col("now"))
        self.delivered.add(batch_id, new.select("card_id", "command.seq", "command.invoice_id", "command.target_condition"))

    def deliveries(self) -> DataFrame:
        """Every delivered command, with the number of the ``batch`` that delivered it."""
        return self.delivered.read_all()

    def final_commands(self) -> DataFrame:
        """Per card, the command that was delivered last."""
        last = self.deliveries().groupBy("card_id").agg(F.max_by(F.struct("seq", "invoice_id", "target_condition"), "batch").alias("c"))
        return last.select("card_id", "c.*")


class SubmissionStream:
    """Gathers submissions by id while they arrive.

    The state holds the smallest and the greatest row of each id: if they differ, the id is a duplicate.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir, self.rows_path = spark, state_dir, os.path.join(state_dir, "submissions")

    def run(self, submissions: DataFrame) -> None:
        """Process the stream of submissions up to now."""
        row = F.struct(*ENTRY_SUBMISSIONS.fieldNames())
        ends = submissions.select("id", row.alias("row")).groupBy("id").agg(F.min("row").alias("least"), F.max("row").alias("greatest"))
        run_until_caught_up(ends, lambda batch, _: batch.write.mode("append").parquet(self.rows_path), self.state_dir)

    def submissions(self) -> DataFrame:
        """The submissions so far: one row for each id, or two for an id with rows that differ."""
        ends = self.spark.read.parquet(self.rows_path).groupBy("id").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
        return ends.select(F.explode(F.array_distinct(F.array("least", "greatest"))).alias("row")).select("row.*")

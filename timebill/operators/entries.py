"""Time entry operators: summaries, labels, input cleaning, validation and table changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import date_label, entry_time_label, leading_int, total_label, trim_unicode
from .ordering import rank_within
from .spread import spread_join

SUMMARY_COLUMNS = ["card_id", "entries_count", "total_hours", "total_minutes", "total_minutes_all",
                   "last_entry_date"]
ENTRY_COLUMNS = ["id", "card_id", "hours", "minutes", "description", "date", "created_at", "updated_at"]


def entry_minutes(hours="hours", minutes="minutes") -> Column:
    return F.col(hours).cast("bigint") * F.lit(60) + F.col(minutes).cast("bigint")


def time_tracking_summary(entries: DataFrame) -> DataFrame:
    """Per card with entries: count, raw sums of hours and minutes, total minutes, latest work date.

    Minutes are a raw sum (may exceed 59). Every entry counts, however backdated. The
    aggregate combines map-side, so a card holding a large share of all entries adds
    one partial row per task to the shuffle, not all its entries.
    """
    return entries.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("entries_count"),
        F.sum(F.col("hours").cast("bigint")).alias("total_hours"),
        F.sum(F.col("minutes").cast("bigint")).alias("total_minutes"),
        F.sum(entry_minutes()).alias("total_minutes_all"),
        F.max("date").alias("last_entry_date"),
    )


def card_time_summary(entries: DataFrame, card_id: int) -> DataFrame:
    """The summary of one card; no entries gives no row, which is not an error."""
    return time_tracking_summary(entries.where(F.col("card_id") == F.lit(card_id)))


def card_time_summary_batch(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """The summary of every requested card (column ``card_id``), once; without entries ``found`` is false and the rest null."""
    wanted = requests.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    return wanted.join(time_tracking_summary(entries).withColumn("_found", F.lit(True)), "card_id", "left").select(
        "card_id", F.col("_found").isNotNull().alias("found"), *SUMMARY_COLUMNS[1:])


def summaries_for_cards(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Summaries of the cards in ``ids`` (column ``card_id``). Entries are summed first, so a busy card is one row in the join."""
    wanted = ids.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    return time_tracking_summary(entries).join(wanted, "card_id", "left_semi")


def unknown_card_time(entries: DataFrame, cards: DataFrame) -> DataFrame:
    """Time logged on card ids that match no card row in the export."""
    known = cards.select(F.col("id").alias("card_id"))
    return time_tracking_summary(entries).join(known, "card_id", "left_anti").select("card_id", "entries_count", "total_minutes_all",
                                                 "last_entry_date")


def card_entry_totals(entries: DataFrame) -> DataFrame:
    """Per card: logged minutes carried into whole hours and minutes, with a label ('0m' for zero)."""
    total = entries.groupBy("card_id").agg(F.sum(entry_minutes()).alias("total_minutes_all"))
    t = F.col("total_minutes_all")
    return total.select(
        "card_id", "total_minutes_all",
        F.floor(t / F.lit(60)).cast("bigint").alias("hours"),
        F.pmod(t, F.lit(60)).cast("bigint").alias("minutes"),
        total_label(t).alias("label"),
    )


def time_entry_history(entries: DataFrame) -> DataFrame:
    """Each card's entries, newest work date first (ties by id), with time and date labels.

    Ranked within the card through buckets of work date and id prefix, so a card
    holding a large share of all entries is spread over many small groups.
    """
    ranked = rank_within(entries.select("id", "card_id", "hours", "minutes", "date", "description"), ["card_id"],
                         [F.col("date").desc(), F.col("id").asc()],
                         [[(F.col("date"), "desc")], [(F.substring("id", 1, 2), "asc")]])
    return ranked.select(
        "id", "card_id", F.col("rank").cast("int").alias("rank"), "hours", "minutes",
        entry_time_label("hours", "minutes").alias("time_label"),
        date_label("date").alias("date_label"), "description",
    )


def entries_with_card_title(entries: DataFrame, cards: DataFrame) -> DataFrame:
    """Every entry with its live card's title, or 'Unknown Card' (unknown, not live or empty title)."""
    from .cards import latest_cards

    titles = (latest_cards(cards, ["title", "condition"]).where(F.col("condition") == 1)
              .select(F.col("id").alias("card_id"), F.col("title").alias("_title")))
    joined = spread_join(entries.select("id", "card_id", "date"), titles, "card_id", "left")
    return joined.select("id", "card_id", "date",
                         F.coalesce(F.nullif(F.col("_title"), F.lit("")), F.lit("Unknown Card")).alias("card_title"))


# ---------------------------------------------------------------------------
# Submitted entries: cleaning and validation


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct submission rows with typed hours and minutes cleaned like parseInt and a trimmed description."""
    return submissions.distinct().select(
        "id", "card_id", "hours", "minutes", F.col("description").alias("description_raw"), "date",
        "submitted_at",
        leading_int("hours").alias("hours_value"),
        leading_int("minutes").alias("minutes_value"),
        trim_unicode("description").alias("description"),
    )


def _out_of(value: Column, low: int, high: int) -> Column:
    return value.isNull() | (value < low) | (value > high)


def entry_rule_errors(hours: Column, minutes: Column, date: Column | None = None) -> list[Column]:
    """The entry rules as error codes: hours 0-23, minutes 0-59, not both 0, date present."""
    errors = [
        F.when(_out_of(hours, 0, 23), F.lit("hours")),
        F.when(_out_of(minutes, 0, 59), F.lit("minutes")),
        F.when((hours == 0) & (minutes == 0), F.lit("time")),
    ]
    if date is not None:
        errors.append(F.when(date.isNull(), F.lit("date")))
    return errors


def passes_entry_rules(hours: Column, minutes: Column) -> Column:
    """True when hours are 0-23, minutes 0-59 and not both 0."""
    return (~_out_of(hours, 0, 23) & ~_out_of(minutes, 0, 59) & ~((hours == 0) & (minutes == 0)))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Normalized submissions with every broken rule listed in order and an accepted flag."""
    norm = normalize_submissions(submissions)
    errors = F.array_compact(F.array(*entry_rule_errors(F.col("hours_value"), F.col("minutes_value"),
                                                         F.col("date"))))
    return norm.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0).select(
        "id", "card_id", "hours", "minutes", "description_raw", "date", "submitted_at", "hours_value",
        "minutes_value", "description", "accepted", "errors")


def ingest_report(submissions: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per submission id: cleaned values, errors (rules, then 'exists') and accepted.

    Identical repeated rows count once. An id whose distinct rows differ gets one row
    with errors ['duplicate'] and null values. 'exists' marks ids already stored.
    """
    checked = validate_submissions(submissions)
    per_id = checked.groupBy("id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.first(F.struct("card_id", "hours_value", "minutes_value", "description", "date", "submitted_at",
                         "errors")).alias("_row"))
    # Only stored ids that were submitted matter: filter the (large) stored table by the submitted ids
    # before removing repeats, so it is never deduplicated as a whole.
    submitted = per_id.select(F.col("id").alias("_sid"))
    known = stored.select(F.col("id").alias("_sid")).join(submitted, "_sid", "left_semi").distinct()
    joined = per_id.join(known, per_id["id"] == known["_sid"], "left")
    dup = F.col("_versions") > 1
    errors = F.when(dup, F.array(F.lit("duplicate"))).otherwise(
        F.concat(F.col("_row.errors"), F.when(F.col("_sid").isNotNull(), F.array(F.lit("exists")))
                 .otherwise(F.array().cast("array<string>"))))

    def keep(name):
        return F.when(dup, F.lit(None)).otherwise(F.col(f"_row.{name}")).alias(name)

    return joined.select(
        "id", keep("card_id"), keep("hours_value"), keep("minutes_value"), keep("description"), keep("date"),
        keep("submitted_at"), errors.alias("errors"),
    ).withColumn("accepted", F.size("errors") == 0)


def accepted_entries(report: DataFrame) -> DataFrame:
    """Rows of an ingest report to store, shaped as time entries (created = updated = submitted)."""
    return report.where(F.col("accepted")).select(
        "id", "card_id", F.col("hours_value").cast("int").alias("hours"),
        F.col("minutes_value").cast("int").alias("minutes"), "description", "date",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"))


# ---------------------------------------------------------------------------
# Changes to stored entries


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The write log with redelivered rows (same seq) collapsed to one."""
    return changes.dropDuplicates(["seq"])


def update_time_entries(entries: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply field patches (op 'update'); returns (outcome per patch, next entries table).

    Only the smallest-seq patch per entry id applies in one run ('later_patch' for
    the rest); unknown ids get 'unknown_id'; a patch whose merged row breaks the
    entry rules gets 'invalid' and leaves the row unchanged. An accepted patch
    stamps updated_at with its changed_at even when no value changes.
    """
    patches = distinct_changes(changes).where(F.col("op") == "update")
    # The first patch per id by aggregation (combined map-side), so an id with many patches is no hot task.
    firsts = patches.groupBy(F.col("id").alias("_fid")).agg(F.min("seq").alias("_first_seq"))
    ranked = (patches.join(firsts, patches["id"] == firsts["_fid"])
              .withColumn("_n", F.when(F.col("seq") == F.col("_first_seq"), 1).otherwise(2))
              .drop("_fid", "_first_seq"))
    cur = entries.select(*[F.col(c).alias(f"_o_{c}") for c in ENTRY_COLUMNS])
    joined = ranked.join(cur, ranked["id"] == cur["_o_id"], "left")
    merged = {c: F.coalesce(F.col(c), F.col(f"_o_{c}")) for c in ("hours", "minutes", "description", "date")}
    reason = (F.when(F.col("_o_id").isNull(), F.lit("unknown_id"))
              .when(F.col("_n") > 1, F.lit("later_patch"))
              .when(~passes_entry_rules(merged["hours"], merged["minutes"]), F.lit("invalid")))
    outcome = joined.select("seq", "id", *[merged[c].alias(f"_m_{c}") for c in merged], "changed_at",
                            reason.alias("reason"))
    report = outcome.select("seq", "id", F.col("reason").isNull().alias("accepted"), "reason")
    applied = outcome.where(F.col("reason").isNull()).select(
        F.col("id").alias("_pid"), *[F.col(f"_m_{c}").alias(f"_n_{c}") for c in merged],
        F.col("changed_at").alias("_n_updated_at"))
    nxt = entries.join(applied, entries["id"] == applied["_pid"], "left")
    hit = F.col("_pid").isNotNull()
    nxt = nxt.select(*[
        F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in merged or c == "updated_at"
        else F.col(c) for c in ENTRY_COLUMNS])
    return report, nxt


def delete_time_entries(entries: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete entries named by op 'delete'; returns (removed rows, next entries table)."""
    ids = distinct_changes(changes).where(F.col("op") == "delete").select("id").distinct()
    removed = entries.join(ids, "id", "left_semi").select("id", "card_id")
    return removed, entries.join(ids, "id", "left_anti")

"""Card operators: the current card per id, visibility, billability and card time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    card_state_label, duration_label, utc_date_label, tags_label, time_breakdown, total_label,
)
from .entries import time_tracking_summary


def latest_cards(cards: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One current row per card id: the row with the greatest ``updated``.

    The export's pages overlap and carry later versions of a card; rows equal in id
    and updated are identical, so any one of them is the current row. Pass
    ``columns`` to carry only the columns a job needs through the shuffle on id.
    """
    keep = list(cards.columns) if columns is None else list(dict.fromkeys(["id", "updated", *columns]))
    w = Window.partitionBy("id").orderBy(F.col("updated").desc())
    current = (cards.select(*keep).withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).drop("_rn"))
    if columns is not None and "updated" not in columns:
        current = current.drop("updated")
    return current


def on_card_of_board(left: DataFrame, cards_: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows carrying (card_id, board_id) to current cards carrying (id, board_id) on the card
    and the same board.

    Only the card id is the join key; the board comparison is wrapped so the
    planner keeps it as a condition on matched pairs rather than a second key. The join then reuses the
    partitioning by card id that taking the current card per id already produced,
    instead of shuffling both sides again by (card, board), and a board holding a
    large share of all cards is spread by card id.
    """
    right = cards_.withColumnRenamed("board_id", "_card_board")
    cond = (left["card_id"] == right["id"]) & F.coalesce(left["board_id"] == right["_card_board"], F.lit(False))
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop("id", "_card_board")


def is_live(condition="condition") -> F.Column:
    return F.col(condition) == 1


def is_visible() -> F.Column:
    """Live (condition 1) and not archived; a missing archived flag means not archived."""
    return is_live() & ~F.coalesce(F.col("archived"), F.lit(False))


def visible_cards(cards: DataFrame, columns: Iterable[str] = ("board_id", "state", "archived")) -> DataFrame:
    """Current cards that are live and not archived. Both archive signals apply."""
    cols = list(dict.fromkeys([*columns, "condition", "archived"]))
    out = latest_cards(cards, cols).where(is_visible())
    return out.select("id", *columns)


def billable_cards(cards: DataFrame, columns: Iterable[str] = ("board_id", "title")) -> DataFrame:
    """Visible cards in state Done (3). Zero-minute and already invoiced cards qualify."""
    cols = list(dict.fromkeys([*columns, "state"]))
    return visible_cards(cards, cols).where(F.col("state") == 3).select("id", *columns)


def live_cards(cards: DataFrame, board_id: int | None = None) -> DataFrame:
    """Current cards with condition 1, of one board, or of all boards when the id is null or 0.

    The archived flag does not filter here.
    """
    cols = ["id", "title", "board_id", "column_id", "lane_id", "created", "updated", "state",
            "time_spent_sum", "tags", "assignees", "archived"]
    out = latest_cards(cards, [*cols, "condition"]).where(is_live())
    if board_id:
        out = out.where(F.col("board_id") == F.lit(board_id))
    return out.select(*cols)


def with_card_time(cards_current: DataFrame, entries: DataFrame) -> DataFrame:
    """Add source, tracked and total minutes to one-row-per-card input (must carry time_spent_sum).

    Tracked minutes come from the per-card summary, aggregated before the join so the
    join sees one row per card however many entries a card has.
    """
    tracked = time_tracking_summary(entries).select(
        F.col("card_id").alias("_card_id"), F.col("total_minutes_all").alias("_tracked"))
    return (cards_current.join(tracked, cards_current["id"] == tracked["_card_id"], "left")
            .withColumn("source_minutes", F.coalesce(F.col("time_spent_sum"), F.lit(0)).cast("bigint"))
            .withColumn("tracked_minutes", F.coalesce(F.col("_tracked"), F.lit(0)).cast("bigint"))
            .withColumn("total_minutes", F.col("source_minutes") + F.col("tracked_minutes"))
            .drop("_card_id", "_tracked"))


def card_total_time(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Per current card: tracker minutes + logged minutes, each 0 when missing."""
    current = latest_cards(cards, ["time_spent_sum"])
    return with_card_time(current, entries).select("id", "source_minutes", "tracked_minutes", "total_minutes")


def card_report(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """One display row per visible card: tags, time with breakdown, state label and flags."""
    vis = visible_cards(cards, ["board_id", "title", "tags", "time_spent_sum", "state", "created"])
    timed = with_card_time(vis, entries)
    s, k, t = F.col("source_minutes"), F.col("tracked_minutes"), F.col("total_minutes")
    return timed.select(
        "id", "board_id", "title",
        tags_label("tags").alias("tags_label"),
        duration_label(t).alias("time_label"),
        ((s > 0) & (k > 0)).alias("both_sources"),
        F.when(k == 0, F.lit(None).cast("string")).otherwise(time_breakdown(s, k)).alias("breakdown"),
        card_state_label("state").alias("state_label"),
        utc_date_label("created").alias("created_label"),
        (F.col("state") == 3).alias("selectable"),
        (k > 0).alias("has_tracked"),
    )


def sum_card_time(timed: DataFrame, keys: list[str]) -> DataFrame:
    """Sum source, tracked and total minutes by ``keys``, with the total label and both-sources flag."""
    agg = timed.groupBy(*keys).agg(
        F.sum("source_minutes").cast("bigint").alias("source_minutes"),
        F.sum("tracked_minutes").cast("bigint").alias("tracked_minutes"),
        F.sum("total_minutes").cast("bigint").alias("total_minutes"),
    )
    return agg.select(
        *keys, "source_minutes", "tracked_minutes", "total_minutes",
        total_label("total_minutes").alias("total_label"),
        ((F.col("source_minutes") > 0) & (F.col("tracked_minutes") > 0)).alias("both_sources"),
    )


def board_time_totals(cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Per board with visible cards: tracker, logged and total minutes over them, in any state."""
    vis = visible_cards(cards, ["board_id", "time_spent_sum"])
    return sum_card_time(with_card_time(vis, entries), ["board_id"])


def extended_cards(cards: DataFrame, ids: DataFrame) -> DataFrame:
    """Full current records of the requested card ids (column ``card_id``), live or not."""
    cols = ["id", "title", "board_id", "state", "archived", "condition", "description", "comments_count",
            "owner", "members", "custom_fields"]
    wanted = ids.select(F.col("card_id").alias("id")).distinct()
    return latest_cards(cards.join(wanted, "id", "left_semi"), cols).select(*cols)


def boards_with_cards(boards: DataFrame, cards: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requested boards in full, with their current cards nested; and the requested ids that are missing.

    ``ids`` has a column ``board_id``. Cards are nested as (id, title, state,
    time_spent_sum, archived, condition) ordered by id, any condition or state.
    """
    wanted = ids.select(F.col("board_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    found = boards.join(wanted, "id", "left_semi")
    card_cols = ["id", "title", "state", "time_spent_sum", "archived", "condition"]
    # Current rows first, then the board filter: a card's latest version may sit on another board.
    board_cards = (latest_cards(cards, [*card_cols, "board_id"])
                   .join(wanted.withColumnRenamed("id", "board_id"), "board_id", "left_semi")
                   .groupBy(F.col("board_id").alias("_bid"))
                   .agg(F.array_sort(F.collect_list(F.struct(*card_cols))).alias("cards")))
    full = (found.join(board_cards, found["id"] == board_cards["_bid"], "left").drop("_bid")
            .withColumn("cards", F.coalesce(F.col("cards"), F.array().cast(board_cards.schema["cards"].dataType))))
    missing = wanted.join(boards.select("id"), "id", "left_anti").withColumnRenamed("id", "board_id")
    return full, missing


def apply_card_commands(cards: DataFrame, commands: DataFrame) -> DataFrame:
    """Next card table: cards with a winning command get its condition, archived = (condition == 2).

    Commands for cards that are not in the export are ignored.
    """
    current = latest_cards(cards)
    cmd = commands.select(F.col("card_id").alias("_cid"), F.col("target_condition").alias("_target"))
    joined = current.join(cmd, current["id"] == cmd["_cid"], "left")
    has = F.col("_target").isNotNull()
    return (joined.withColumn("condition", F.when(has, F.col("_target")).otherwise(F.col("condition")))
            .withColumn("archived", F.when(has, F.col("_target") == 2).otherwise(F.col("archived")))
            .drop("_cid", "_target"))

"""Billing selections: which cards each invoice request picks, and checkbox changes to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cards import billable_cards, latest_cards, on_card_of_board, with_card_time
from .spread import spread_join


def distinct_selection(selection: DataFrame) -> DataFrame:
    """Selection rows with repeats collapsed."""
    return selection.select("request_id", "board_id", "card_id").distinct()


def request_boards(selection: DataFrame) -> DataFrame:
    """One row per request of the selection with its board."""
    return selection.groupBy("request_id").agg(F.min("board_id").alias("board_id"))


def selected_cards(selection: DataFrame, cards: DataFrame, columns=("state", "archived")) -> DataFrame:
    """Selected ids resolved to live cards of the selection row's board; others are dropped."""
    live = (latest_cards(cards, ["board_id", "condition", *columns]).where(F.col("condition") == 1)
            .select("id", "board_id", *columns))
    return on_card_of_board(distinct_selection(selection), live).select("request_id", "card_id", "board_id",
                                                                         *columns)


def selection_time_totals(selection: DataFrame, cards: DataFrame, entries: DataFrame) -> DataFrame:
    """Per request with selected cards: card count and summed tracker, logged and total minutes."""
    sel = selected_cards(selection, cards, ["time_spent_sum"]).withColumnRenamed("card_id", "id")
    timed = with_card_time(sel, entries)
    return timed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("source_minutes").cast("bigint").alias("source_minutes"),
        F.sum("tracked_minutes").cast("bigint").alias("tracked_minutes"),
        F.sum("total_minutes").cast("bigint").alias("total_minutes"),
    )


def selection_coverage(selection: DataFrame, cards: DataFrame) -> DataFrame:
    """Per request: selected, billable and selected-billable counts, and whether all billable are selected."""
    reqs = request_boards(selection)
    billable = billable_cards(cards, ["board_id"])
    per_board = billable.groupBy("board_id").agg(F.count(F.lit(1)).alias("billable_count"))
    picked = selection.select("request_id", "card_id").distinct().join(reqs, "request_id")
    flagged = on_card_of_board(picked, billable.select("id", "board_id", F.lit(True).alias("_b")), "left")
    counts = flagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("selected_count"),
        F.count_if(F.col("_b").isNotNull()).alias("selected_billable"))
    out = reqs.join(counts, "request_id", "left").join(per_board, "board_id", "left")
    billable_count = F.coalesce(F.col("billable_count"), F.lit(0)).cast("bigint")
    selected_billable = F.coalesce(F.col("selected_billable"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id", "board_id",
        F.coalesce(F.col("selected_count"), F.lit(0)).cast("bigint").alias("selected_count"),
        billable_count.alias("billable_count"), selected_billable.alias("selected_billable"),
        ((billable_count > 0) & (selected_billable == billable_count)).alias("all_selected"),
    )


def toggle_selection(selection: DataFrame, toggles: DataFrame, cards: DataFrame) -> DataFrame:
    """Flip selection membership for toggles of billable cards on the toggle's board.

    Order does not matter: a card ends selected when its start membership plus its
    number of flips is odd. One aggregation on (request_id, card_id), combined map-side.
    """
    flips = on_card_of_board(toggles, billable_cards(cards, ["board_id"]), "left_semi").select(
        "request_id", "card_id", F.lit(1).alias("_n"))
    start = selection.select("request_id", "card_id").distinct().withColumn("_n", F.lit(1))
    return (start.unionByName(flips).groupBy("request_id", "card_id").agg(F.sum("_n").alias("_n"))
            .where(F.pmod(F.col("_n"), F.lit(2)) == 1).select("request_id", "card_id"))


def toggle_select_all(selection: DataFrame, cards: DataFrame) -> DataFrame:
    """Per request: empty when all billable cards are selected, else exactly the board's billable cards."""
    cov = selection_coverage(selection, cards).where(~F.col("all_selected")).select("request_id", "board_id")
    billable = billable_cards(cards, ["board_id"]).select(F.col("id").alias("card_id"), "board_id")
    # Both sides can be heavy on a busy board: its cards are dealt out, and its requests are copied to each part.
    return spread_join(billable, cov, "board_id").select("request_id", "card_id")



"""Saved tracker responses, raw JSON, as typed spaces, boards and cards: the newest version of each, and what is broken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import is_array, is_object, json_field, whole_json
from ..sources.schemas import JSON_COLUMNS, REQUIRED, TABLES

KINDS = ("spaces", "boards", "cards")
REPORT = {"title": "string", "updated": "timestamp", "space_id": "bigint", "board_id": "bigint", "state": "int",
          "time_spent_sum": "bigint", "archived": "boolean", "condition": "int"}


def page_elements(pages: DataFrame) -> DataFrame:
    """The elements of all pages with their place, as variant and as text; a broken page is one row with a ``reason``."""
    parsed = pages.withColumn("value", whole_json(F.col("body")))
    reason = (F.when(~F.coalesce(F.col("kind").isin(list(KINDS)), F.lit(False)), "unknown_kind")
              .when(~is_array(F.col("value")), "not_an_array"))
    parsed = parsed.select("page_id", "kind", "space_id", "body", "value", reason.alias("reason"))
    pairs = F.arrays_zip(F.try_variant_get("value", "$", "array<variant>").alias("value"), F.from_json("body", "array<string>").alias("text"))
    good = parsed.where("reason is null").select("page_id", "kind", "space_id", F.posexplode(pairs).alias("place", "element")).select(
        "page_id", "kind", "space_id", "place", "element.value", "element.text", F.lit(None).cast("string").alias("reason"))
    none = F.lit(None)
    return good.unionByName(parsed.where("reason is not null").select(
        "page_id", "kind", "space_id", none.cast("int").alias("place"), none.cast("variant").alias("value"), F.col("body").alias("text"), "reason"))


def typed_objects(elements: DataFrame, kind: str) -> DataFrame:
    """The elements of one kind as rows of its table, with ``page_id``, ``place``, ``text`` and a ``reason`` if broken.

    Boards take their page's space, a card that leaves out its condition is live, and other keys left out are null.
    """
    texts, fields = JSON_COLUMNS.get(kind, []), TABLES[kind].fields
    rows = elements.where((F.col("kind") == kind) & F.col("reason").isNull())
    if texts:
        rows = rows.withColumn("texts", F.from_json("text", ", ".join(f"`{name}` string" for name in texts)))
    keys = {f.name: json_field(F.col("value"), f.name, f.dataType, F.col(f"texts.{f.name}") if f.name in texts else None) for f in fields}
    values = {name: key.value for name, key in keys.items()}
    if kind == "boards":
        values["space_id"] = F.col("space_id")
        del keys["space_id"]
    if kind == "cards":
        values["condition"] = F.when(keys["condition"].absent, 1).otherwise(values["condition"])
    wrong = F.coalesce(*[F.when(key.wrong, F.lit(f"wrong_type:{name}")) for name, key in keys.items()])
    rows = rows.select("page_id", "place", "text", F.when(~is_object(F.col("value")), "not_an_object").otherwise(wrong).alias("reason"),
                       *[value.alias(name) for name, value in values.items()])
    missing = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"required_null:{name}")) for name in REQUIRED[kind]])
    return rows.withColumn("reason", F.coalesce("reason", missing))


def newest_objects(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per id the good object with the greatest ``updated`` (then page, then place), and its ``outcome``.

    ``new`` if ``stored``, which has one row for each id, lacks it; ``changed`` if it is newer than the stored row;
    else ``stale``.
    """
    columns = stored.columns
    order = F.struct("updated", "page_id", "place")
    best = typed.where("reason is null").groupBy("id").agg(F.max_by(F.struct(*columns), order).alias("row")).select("row.*")
    known = stored.select("id", F.col("updated").alias("stored_updated"))
    outcome = (F.when(F.col("stored_updated").isNull(), "new").when(F.col("updated") > F.col("stored_updated"), "changed").otherwise("stale"))
    return best.join(known, "id", "left").select(*columns, outcome.alias("outcome"))


def next_table(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """``stored`` with its changed rows replaced and new ones added."""
    taken = newest.where("outcome != 'stale'")
    return stored.join(taken.select("id"), "id", "left_anti").select(*stored.columns).unionByName(taken.drop("outcome"))


def import_report(newest: dict[str, DataFrame]) -> DataFrame:
    """One row per kind and id with the winner's values; columns that a kind lacks are null."""
    return reduce(DataFrame.unionByName, [rows.select(F.lit(kind).alias("kind"), "id", "outcome", *[
        (F.col(name) if name in rows.columns else F.lit(None)).cast(dtype).alias(name) for name, dtype in REPORT.items()])
        for kind, rows in newest.items()])

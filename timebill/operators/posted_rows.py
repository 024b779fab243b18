"""New billing rows posted as JSON: typed, filled with the schema's defaults and checked before they are stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import is_object, json_field, whole_json
from ..sources.schemas import JSON_COLUMNS, TABLES
from .checks import column_defaults, row_rules

TARGETS = ("invoices", "invoice_cards", "time_entries")
REPORT = {"status": "string", "total_time_spent": "bigint", "total_cards": "bigint", "time_spent": "bigint",
          "source_time_spent": "bigint", "tracked_time_spent": "bigint", "tags": "string", "hours": "int",
          "minutes": "int", "date": "date"}


def typed_posts(posts: DataFrame, target: str, invoices: DataFrame) -> DataFrame:
    """The posts for one table as rows of that table, with ``seq``, ``body``, ``posted_at`` and a ``reason`` to refuse them.

    An omitted column gets its default, with ``posted_at`` as the clock; an explicit null stays null. ``id`` follows
    from ``seq``, so that a retried job makes the same ids. A body that is no JSON object and a value of the wrong
    type leave every column null. A line is refused unless its invoice is in ``invoices``.
    """
    fields = [f for f in TABLES[target].fields if f.name != "id"]
    texts = JSON_COLUMNS.get(target, [])
    rows = posts.where(F.col("target") == target).withColumn("object", whole_json(F.col("body")))
    if texts:
        rows = rows.withColumn("texts", F.from_json("body", ", ".join(f"{name} string" for name in texts)))
    keys = {f.name: json_field(F.col("object"), f.name, f.dataType, F.col(f"texts.{f.name}") if f.name in texts else None)
            for f in fields}
    wrong = F.coalesce(*[F.when(key.wrong, F.lit(f"wrong_type:{name}")) for name, key in keys.items()])
    read = F.struct(*[F.struct(key.value.alias("value"), key.absent.alias("absent")).alias(name) for name, key in keys.items()])
    rows = rows.select("seq", "body", "posted_at", F.when(~is_object(F.col("object")), "not_an_object").otherwise(wrong).alias("reason"),
                       read.alias("read"))
    defaults = column_defaults(target, F.col("posted_at"))
    filled = {f.name: F.when(F.col(f"read.{f.name}.absent"), defaults.get(f.name, F.lit(None)).cast(f.dataType))
              .otherwise(F.col(f"read.{f.name}.value")) for f in fields}
    new_id = F.regexp_replace(F.md5(F.concat(F.lit(f"{target}:"), F.col("seq"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    rows = rows.select("seq", "body", "posted_at", "reason", new_id.alias("id"),
                       *[F.when(F.col("reason").isNull(), value).alias(name) for name, value in filled.items()])
    broken = F.coalesce(*[F.when(condition, F.lit(f"{rule}:{column}" if column else rule))
                          for rule, column, condition in row_rules(target)])
    rows = rows.withColumn("reason", F.coalesce("reason", broken))
    if target == "invoice_cards":
        known = invoices.select(F.col("id").alias("invoice_id"), F.lit(True).alias("known"))
        rows = rows.join(known, "invoice_id", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("known").isNull(), "orphan_line"))).drop("known")
    return rows.select("seq", "body", "posted_at", "reason", *TABLES[target].fieldNames())


def posts_report(posts: DataFrame, typed: dict[str, DataFrame]) -> DataFrame:
    """One row per post: whether it is accepted, why not, and the values that it stores."""
    unknown = posts.where(~F.coalesce(F.col("target").isin(list(TARGETS)), F.lit(False)))
    parts = [unknown.select("seq", "target", "body", "posted_at", F.lit("unknown_target").alias("reason"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in REPORT.items()])]
    for target, rows in typed.items():
        parts.append(rows.select("seq", F.lit(target).alias("target"), "body", "posted_at", "reason", *[
            (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in REPORT.items()]))
    return reduce(DataFrame.unionByName, parts).withColumn("accepted", F.col("reason").isNull())

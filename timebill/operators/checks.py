"""Checks that the stored schema would enforce (keys, required columns, checks, references),
and the column defaults it would fill, as table operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_timestamp
from ..functions.clock import utc_date
from ..sources.schemas import REQUIRED, TABLES
from .invoices import STATUSES


def row_rules(table: str) -> list[tuple[str, str | None, Column]]:
    """What each row of a billing table must not be, as (rule, column, condition)."""
    h, m, st = F.col("hours"), F.col("minutes"), F.col("status")
    more = {"invoices": [("bad_status", None, st.isNotNull() & ~st.isin(list(STATUSES)))],
            "time_entries": [("bad_hours", None, (h < 0) | (h > 23)), ("bad_minutes", None, (m < 0) | (m > 59)),
                             ("zero_time", None, (h == 0) & (m == 0))]}
    return [("required_null", c, F.col(c).isNull()) for c in REQUIRED[table]] + more.get(table, [])


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, str | None, Column]]) -> DataFrame:
    """Every (rule, column) whose condition holds on a row, from a single scan of the table."""
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name")))
        for rule, column, cond in rules]))
    return df.select(F.col("id").cast("string").alias("row_id"), F.explode(hits).alias("_v")).select(
        F.lit(table).alias("table_name"), "row_id", "_v.rule", "_v.column_name")


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    dup = df.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1)
    return dup.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                      F.lit("duplicate_id").alias("rule"), F.lit(None).cast("string").alias("column_name"))


def constraint_violations(invoices: DataFrame, lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of the billing tables that breaks a key, required column, check or reference.

    Row-level rules are evaluated together in one pass per table; duplicate keys
    need one aggregation per table and orphan lines one anti join.
    """
    parts = [
        _row_rules(invoices, "invoices", row_rules("invoices")),
        _row_rules(lines, "invoice_cards", row_rules("invoice_cards")),
        _row_rules(entries, "time_entries", row_rules("time_entries")),
        _duplicates(invoices, "invoices"), _duplicates(lines, "invoice_cards"), _duplicates(entries, "time_entries"),
    ]
    orphans = lines.join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti")
    parts.append(orphans.select(F.lit("invoice_cards").alias("table_name"), F.col("id").cast("string").alias("row_id"),
                                F.lit("orphan_line").alias("rule"), F.lit(None).cast("string").alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


def column_defaults(table: str, now) -> dict:
    """Defaults of the stored schema for ``table``, with ``now`` as the clock."""
    ts = utc_timestamp(now)
    common = {
        "invoices": {"total_time_spent": F.lit(0).cast("bigint"), "total_cards": F.lit(0).cast("bigint"),
                     "status": F.lit("draft"), "created_at": ts, "updated_at": ts},
        "invoice_cards": {"time_spent": F.lit(0).cast("bigint"), "source_time_spent": F.lit(0).cast("bigint"),
                          "tracked_time_spent": F.lit(0).cast("bigint"), "tags": F.lit("[]"),
                          "created_at_record": ts},
        "time_entries": {"hours": F.lit(0), "minutes": F.lit(0), "date": utc_date(ts), "created_at": ts, "updated_at": ts},
    }
    return common[table]


def defaults_report(filled: dict[str, DataFrame]) -> DataFrame:
    """One row per new row of any table: its id and the columns that have defaults, null where its table has no such column."""
    columns = {f.name: f.dataType for name in filled for f in TABLES[name].fields if f.name in column_defaults(name, F.current_timestamp())}
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("target"), "id", *[
        (F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()]) for name, rows in filled.items()])


def apply_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Add the columns of ``table`` that ``rows`` omits, with the schema's defaults.

    A column present with an explicit null keeps the null. A missing id becomes a
    deterministic id from the row's content, so a retried job makes the same ids.
    Columns without a default are added as null. The result has the table's layout.
    """
    out = rows
    defaults = column_defaults(table, now)
    if "id" not in out.columns:
        content = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
        out = out.withColumn("id", F.sha2(F.concat(F.lit(table + "|"), content), 256).substr(1, 32))
    for field in TABLES[table].fields:
        if field.name not in out.columns:
            value = defaults.get(field.name, F.lit(None))
            out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[table].fields])

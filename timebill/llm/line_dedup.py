"""Drops lines that many documents share: hash normalised lines, count documents per hash, reassemble by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.staging import free_name

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at either end and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, UPPER.lower())


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with lines dropped from ``text`` that at least ``min_docs`` documents share.

    A line is known by its key (see ``line_key``); keys under ``min_chars`` characters never count as
    shared. A shared line stays only in the document with the largest ``doc_id`` that holds it. All other
    columns are kept, and ``n_lines`` (before dropping) and ``n_dropped`` are added. A null or empty text
    is one empty line and becomes the empty text. Rows that repeat a ``doc_id`` count as one document;
    a row without a ``doc_id`` neither counts nor loses lines.

    Only 128-bit hashes of the lines that can count are shuffled, once for each document and line (the second half
    hashes a constant first: after the line, it would follow from the first half); a line
    that a large share of the documents holds is counted in parts before its counts meet.
    """
    holder, gone, before, after = (free_name(docs, name) for name in ("_holder", "_dropped", "_lines", "_kept"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    long_keys = F.array_distinct(F.filter(F.transform(lines, line_key), lambda key: F.char_length(key) >= min_chars))
    held = (docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.explode(long_keys).alias("key"))
            .select("doc_id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
            .groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one")))
    shared = (held.groupBy("h1", "h2").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
              .filter(F.col("holders") >= min_docs).drop("holders"))
    dropped = (held.join(shared, ["h1", "h2"]).filter(F.col("doc_id") < F.col("keeper"))
               .groupBy(F.col("doc_id").alias(holder))
               .agg(F.collect_list(F.struct("h1", "h2")).alias(gone)))

    def stays(line: Column) -> Column:
        key = line_key(line)
        return (F.char_length(key) < min_chars) | ~F.array_contains(
            F.col(gone), F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))

    kept = F.when(F.col(gone).isNull(), F.col(before)).otherwise(F.filter(before, stays))
    return (docs.join(dropped, docs["doc_id"] == F.col(holder), "left")
            .withColumn(before, lines).withColumn(after, kept)
            .withColumns({"text": F.array_join(after, "\n"), "n_lines": F.size(before).cast("long"),
                          "n_dropped": (F.size(before) - F.size(after)).cast("long")})
            .drop(holder, gone, before, after))

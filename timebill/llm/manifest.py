"""A Merkle manifest of a dataset: every row's digest, one tree for each group of rows, one root over all trees.

A parent's digest comes from a slot pivot: conditional aggregates spread its children into one column for each slot,
and the columns, concatenated, are hashed. The columns without a child's own are its siblings, which are what
somebody who has only that row needs to work out the root.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timebill.llm.staging import staged

BLOCK = 256  # leaves below one row of a staged table; all levels of a block are worked out after one shuffle
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof(path: Column) -> Column:
    """All siblings of a path as one text, level by level from the leaf to the root, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) within ``tree`` and the number ``n`` of rows there.

    Rows are range-partitioned and sorted, so a tree with most of the rows is spread over all tasks. A row's place
    is its place in its own partition and what earlier partitions hold of its tree.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    id_bits = F.monotonically_increasing_id()  # the partition's number, and 33 bits for the place in it
    rows = staged(rows.withColumn("place", id_bits), "manifest-rows").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("place").alias("first"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("held").over(Window.partitionBy("tree")).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _lower(slot: int, digests: list[Column]) -> Column:
    """The members below one slot, with the digests of the other slots added to their paths."""
    step = F.struct(F.concat(F.lit(""), *digests[:slot]).alias("before"), F.concat(F.lit(""), *digests[slot + 1:]).alias("after"))
    return F.transform(f"slot{slot}.members", lambda member: F.struct(
        member["row"].alias("row"),
        F.when(F.col("n") > 1, F.concat(member["path"], F.array(step))).otherwise(member["path"]).alias("path")))


def _raised(nodes: DataFrame, fanout: int, levels: int, with_members: bool) -> DataFrame:
    """The nodes ``levels`` levels higher, if asked with their ``members``: the ``row`` of each node below and its siblings.

    A tree that is down to one node (``n`` = 1) is complete and stays as it is.
    """
    start = F.array(F.struct("row", F.array().cast(_PATH).alias("path"))) if with_members else F.lit(None).cast("int")
    rows = nodes.select("tree", "n", "at", F.floor(F.col("at") / fanout ** levels).alias("block"), "digest", start.alias("members"))
    rows = rows.repartition("tree", "block")
    for _ in range(levels):
        own_slot = F.col("at") % fanout
        rows = rows.groupBy("tree", "n", "block", F.floor(F.col("at") / fanout).alias("at")).agg(
            *[F.first(F.when(own_slot == s, F.struct("digest", "members")), True).alias(f"slot{s}") for s in range(fanout)])
        digests = [F.coalesce(F.col(f"slot{s}.digest"), F.lit("")) for s in range(fanout)]
        members = F.flatten(F.array_compact(F.array(*[_lower(s, digests) for s in range(fanout)]))) if with_members else F.lit(None).cast("int")
        rows = rows.select("tree", "n", "block", "at", members.alias("members"),
                           F.when(F.col("n") > 1, F.sha2(F.concat(*digests), 256)).otherwise(digests[0]).alias("digest"))
        rows = rows.withColumn("n", F.ceil(F.col("n") / fanout))
    return rows


def _trees(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Each tree's root digest (``tree``, ``digest``), and the path of every node to it (``tree``, ``row``, ``path``).

    First the digests are worked out upwards. Then, downwards, each block is worked out again with its members, next
    to the path that its own top has: so the long paths of the many lowest nodes are never shuffled.
    """
    levels, heights = max(1, int(log(BLOCK, fanout))), [nodes]
    while len(heights) == 1 or not heights[-1].filter("n > 1").isEmpty():
        up = _raised(heights[-1], fanout, levels, False).select("tree", "n", "at", "digest")
        heights.append(staged(up, "manifest-nodes").withColumn("row", F.struct("at")))
    rows = None
    for height in reversed(heights[:-1]):
        blocks, path = _raised(height, fanout, levels, True), F.col("m.path")
        if rows is not None:
            above = rows.select("tree", F.col("row.at").alias("block"), F.col("path").alias("onward"))
            blocks, path = blocks.join(above, ["tree", "block"]), F.concat("m.path", "onward")
        columns = ["onward"] if rows is not None else []
        rows = blocks.select("tree", *columns, F.explode("members").alias("m")).select("tree", "m.row", path.alias("path"))
    return heights[-1].select("tree", "digest"), rows


def manifest(rows: DataFrame, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows`` (with a digest ``leaf`` each) and for each row ``subroot``, ``root`` and the ``path`` between them.

    Each value of ``group`` has a tree of its own, over its rows in ascending ``order``; nulls form a group and come
    first, in both columns. Every ``fanout`` consecutive nodes get a parent, the last ones also if they are fewer,
    until one node is left, the subroot. The subroots, ordered by group, get a tree in the same way; its top is the
    root. Rows equal in ``order`` follow each other by ``leaf``. An empty table gives no rows.
    """
    columns = {name: f"c{i}" for i, name in enumerate(rows.columns)}  # so that no name clashes with those used here
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = rows.select(tree.alias("tree"), *[F.col(f"`{name}`").alias(c) for name, c in columns.items()])
    leaves = _numbered(named, [columns[order], columns["leaf"]])
    own = F.struct(*columns.values()).alias("row")
    subroots, paths = _trees(leaves.select("tree", "n", "at", F.col(columns["leaf"]).alias("digest"), own), fanout)
    tops = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    top, onward = _trees(tops.select("tree", "n", "at", "digest", F.struct("group", "digest").alias("row")), fanout)
    root = top.first()
    onward = onward.select(F.col("row.group").alias("tree"), F.col("row.digest").alias("subroot"), F.col("path").alias("onward"))
    return paths.join(onward, "tree").select(
        *[F.col(f"row.{c}").alias(n) for n, c in columns.items()], "subroot", F.lit(root and root["digest"]).alias("root"),
        F.concat("path", "onward").alias("path"))

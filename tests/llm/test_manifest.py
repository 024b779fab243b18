"""Merkle manifests against a plain recursive construction."""

import hashlib

import pytest
from pyspark.sql import functions as F

from timebill.llm import manifest as m
from timebill.llm.manifest import fold, manifest, proof, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes, fanout):
    """The top of a tree over ``nodes`` and each node's siblings on the way there."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
    top, above = tree([digest(*run) for run in runs], fanout)
    return top, ["".join(x for j, x in enumerate(run) if j != i) + above[r] for r, run in enumerate(runs) for i in range(len(run))]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(m, "BLOCK", 8)  # several staged levels with few rows
    langs = ["en"] * 37 + ["de"] * 9 + [None] * 2 + ["", "é", "fr", "z"]
    rows = [(i if i else None, lang, f"text {i % 5}\né" if i % 4 else None, "x") for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3]]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))).withColumn("n", F.lit(4))
    got = manifest(leaves, "lang", "doc_id", fanout).select(
        "*", proof(F.col("path")).alias("siblings"), fold(F.col("leaf"), F.col("path")).alias("folded"),
        fold(F.lit("0" * 64), F.col("path")).alias("forged")).collect()
    want, subroots = {}, []
    order = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        own = sorted(((r[0] is not None, r[0] or 0, digest(field(r[0]), field(r[2]))) for r in rows if r[1] == lang))
        top, siblings = tree([leaf for *_, leaf in own], fanout)
        subroots.append(top)
        want[lang] = [(leaf, s) for (*_, leaf), s in zip(own, siblings)]
    root, above = tree(subroots, fanout)
    expected = sorted((leaf, subroots[i], s + above[i]) for i, lang in enumerate(order) for leaf, s in want[lang])
    assert sorted((r.leaf, r.subroot, r.siblings) for r in got) == expected
    assert all(r.root == root == r.folded != r.forged and (r.tree, r.n) == ("x", 4) for r in got)


def test_small_manifests(spark):
    docs = spark.createDataFrame([(5, "en")], "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id")))
    only = manifest(docs, "lang", "doc_id").first()
    assert only.leaf == only.subroot == only.root == digest("1:5") and only.path == []
    assert manifest(docs.limit(0), "lang", "doc_id").count() == 0

"""Joins documents whose sets of word shingles are nearly equal, by Jaccard similarity, with signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.components import connected_components
from timebill.llm.shingles import links_in_lists, set_sums, shingle_sets
from timebill.llm.signature_tree import SignatureForest
from timebill.llm.staging import staged
from timebill.llm.text_arrays import bounded_slices, mix

WORDS = 4
SIMILARITY = 85  # percent
# Two sets share a tree if all smallest hashes of one band agree. At 85 % similarity each agrees with probability
# 0.85, so one pair in a billion shares none of 28 bands of 4.
BANDS, ROWS = 28, 4
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set one key per band, made of the band's smallest hashes."""
    tokens = np.concatenate(sets).astype(np.uint64)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for band, seeds in enumerate(_SEEDS):
        for seed in seeds:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(tokens * seed, starts) + np.uint64(band))
    return keys.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            sets = shingle_sets(rows.column("text"), WORDS)
            full = [s for s in sets if len(s)]
            keys = band_keys(full).ravel() if full else np.zeros(0, np.int64)
            borders = np.cumsum([0, *(BANDS * bool(len(s)) for s in sets)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *set_sums(sets),
                 pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(keys))],
                ["doc_id", "n_shingles", "h1", "h2", "keys"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>"))


def _similar(lists: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    return [(int(nodes[a]), int(nodes[b])) for a, b in SignatureForest(lists, sets).links(SIMILARITY)]


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked if the intersection of their sets of four-word shingles is 85 % of the union or more;
    ``component_id`` is the smallest id that links reach, its own included. A text of one to three words has one
    shingle of them all; documents without words are linked with nothing. Rows that repeat an id share its
    component; rows without an id get that of an equal set, or null.

    Equal sets are one node from the start. Nodes that share a band get a signature tree, and a traversal of the tree
    against itself finds the links.
    """
    signed = staged(_signed(docs), "signatures")
    classes = (signed.filter("n_shingles > 0").groupBy("h1", "h2", "n_shingles")
               .agg(F.min("doc_id").alias("node"), F.min("keys").alias("keys")).filter(F.col("node").isNotNull()))
    classes = staged(classes, "classes")
    lists = classes.select(F.explode("keys").alias("value"), "node", "n_shingles")
    # Most keys have one holder. Counting the keys alone first keeps the rest of those rows out of all later steps.
    shared = lists.groupBy("value").count().filter("count > 1").select("value")
    lists = lists.join(shared, "value", "left_semi")
    component = connected_components(staged(links_in_lists(docs, lists, WORDS, _similar), "links"))
    placed = (classes.join(component, "node", "left")
              .select("h1", "h2", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    return (signed.drop("keys").join(placed, ["h1", "h2", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

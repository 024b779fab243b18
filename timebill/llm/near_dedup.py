"""Finds near-duplicate documents from bottom-k sketches: the k smallest hashes of a document's word shingles.

Inverted lists of the retained hashes propose pairs, the sketch of a pair's union estimates its similarity, and
the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.components import connected_components
from timebill.llm.shingles import TokenSets, links_in_lists, set_sums, shingle_sets
from timebill.llm.staging import staged
from timebill.llm.text_arrays import bounded_slices

WORDS = 5
SIMILARITY = 75  # percent
_NONE = np.iinfo(np.int64).max
SKETCH = 64
# Of two similar documents' sketches at least half the hashes agree; at 75 % similarity, all but a few pairs in
# a million do. Documents with few shingles are compared exactly, as their sketches hold their whole sets.
AGREE = SKETCH // 2


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit hash of the shingle set (``h1``, ``h2``) and its ``sketch``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            sets = shingle_sets(rows.column("text"), WORDS)
            kept = [s[:SKETCH] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *set_sums(sets),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, kept)]), pa.int32()), pa.array(np.concatenate(kept)))],
                ["doc_id", "n_shingles", "h1", "h2", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sketch, "doc_id long, n_shingles long, h1 long, h2 long, sketch array<long>"))


def inverted_lists(sets: DataFrame) -> DataFrame:
    """Rows (``value``, ``node``, ``n_shingles``): nodes that share a rare retained hash.

    Two sketches that agree in t of their s hashes share one of the s - t + 1 rarest of each, so only those are
    listed. Hashes of passages that many unlike documents quote are common and so are rarely among them.
    """
    values = sets.select("node", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).filter(F.col("holders") > 1)
    agree = F.when(F.col("held") <= SKETCH * SIMILARITY // 100, F.ceil(F.col("held") * SIMILARITY / 100)).otherwise(AGREE)
    rarest = (values.join(shared, "value").groupBy("node", "n_shingles", "held")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("common"))
              # Hashes that no other document holds are the rarest of all and take their places first.
              .withColumn("places", (F.size("common") - agree + 1).cast("int")).filter("places > 0"))
    return (rarest.select("node", "n_shingles", F.explode(F.slice("common", F.lit(1), F.col("places"))).alias("common"))
            .select("common.value", "node", "n_shingles"))


def _estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the sketch of each union allows the similarity: five standard errors below it still do.

    ``others`` has a sketch in each row, filled up with the largest integer.
    """
    real = others < _NONE
    below = np.searchsorted(one, others, side="right")
    shared = real & (one[below - 1] == others) & (below > 0)
    common = np.cumsum(shared, axis=1)
    place = np.arange(1, others.shape[1] + 1) + below - common  # in the sorted union
    union = np.minimum(SKETCH, len(one) + real.sum(axis=1) - common[:, -1])
    share = SIMILARITY / 100
    return (shared & (place <= SKETCH)).sum(axis=1) >= union * share - 5 * np.sqrt(union * share * (1 - share))


def _links(lists: np.ndarray, nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets of the same list; what is connected already is not compared again."""
    full, found = TokenSets(sets), []
    sketches = np.full((len(sets), SKETCH), _NONE)
    for row, s in zip(sketches, sets):
        row[:len(s)] = s[:SKETCH]
    component = np.arange(len(sets))
    borders = np.append(np.unique(lists, return_index=True)[1], len(lists))
    for start, stop in zip(borders[:-1], borders[1:]):
        part = component[start:stop]
        for one in range(start, stop - 1):
            others = one + 1 + np.flatnonzero(part[one + 1 - start:] != component[one])
            others = others[_estimated(sets[one][:SKETCH], sketches[others])]
            others = full.similar(one, others, SIMILARITY)
            joined, which = np.unique(component[others], return_index=True)
            if len(joined):
                found += [(int(nodes[one]), int(nodes[other])) for other in others[which]]
                part[np.isin(part, joined)] = component[one]
    return found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of five-word shingles have a similarity (intersection by union) of 0.75
    or more; ``component_id`` is the smallest id that links reach, and ``kept`` tells that it is the document's
    own. Documents without words are linked with nothing. Rows that repeat an id share its component.

    Documents with equal sets are one node from the start, so large groups of copies cost one comparison.
    """
    marks = staged(sketches(docs), "sketches")
    classes = marks.filter("n_shingles > 0").groupBy("h1", "h2", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.min("sketch").alias("sketch")).filter(F.col("node").isNotNull())
    classes = staged(classes, "classes")
    lists = inverted_lists(classes.select("node", "n_shingles", "sketch"))
    component = connected_components(staged(links_in_lists(docs, lists, WORDS, _links), "links"))
    placed = (classes.join(component, "node", "left")
              .select("h1", "h2", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    return (marks.drop("sketch").join(placed, ["h1", "h2", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of every group of near-duplicates.

    Rows without an id all stay, also copies, as no id tells which of them to keep.
    """
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("NOT kept")
    return docs.join(copies.filter("doc_id IS NOT NULL").select("doc_id"), "doc_id", "left_anti")

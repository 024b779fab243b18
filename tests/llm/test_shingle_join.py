"""Joins of similar documents against comparing every pair, with short lists in one call and long ones in shards."""

import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from timebill.llm import shingles
from timebill.llm.near_dedup import near_duplicates
from timebill.llm.shingle_join import join_similar
from timebill.llm.signature_tree import SignatureForest


def components(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def word_sets(texts, size):
    sets = []
    for text in texts:
        words = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words if w]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return sets


def edited_copies(seed, groups, edits):
    """Made-up texts: copies of a few originals, each with some words changed, and one passage that all share."""
    draw, texts = random.Random(seed), list(ODD_TEXTS)
    passage = " ".join(draw.choices("abcdefghij", k=20))
    for _ in range(groups):
        words = [str(draw.randrange(5000)) for _ in range(draw.choice([3, 9, 60, 150]))]
        for _ in range(draw.randint(1, 25)):
            copy = list(words)
            for _ in range(draw.randint(0, edits)):
                copy[draw.randrange(len(copy))] = str(draw.randrange(5000))
            texts.append(" ".join(copy) + (" " + passage if draw.random() < 0.5 else ""))
    return texts


@pytest.mark.parametrize("operator, size, percent", [(join_similar, 4, 85), (near_duplicates, 5, 75)])
@pytest.mark.parametrize("tile", [1 << 20, 1500])
def test_components_equal_comparing_all_pairs(docs, monkeypatch, operator, size, percent, tile):
    monkeypatch.setattr(shingles, "TILE", tile)
    texts = edited_copies(tile, 12, 5)
    sets = word_sets(texts, size)
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in operator(docs(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == components(len(texts), links)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_joins_of_odd_tables(docs):
    assert join_similar(docs([])).count() == 0
    got = join_similar(docs([(3, "a b c d e"), (None, "A b c d e"), (None, "other"), (4, None), (3, "x"), (7, "x")]))
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == [
        (3, 3), (3, 3), (4, 4), (7, 3), (None, 3), (None, None)]


@pytest.mark.parametrize("changed", [0.02, 0.05, 0.1])
def test_forest_connects_what_all_pairs_connect(changed):
    draw = np.random.default_rng(int(changed * 100))
    groups, sets = [], []
    for group in range(9):
        original = draw.integers(0, 1 << 62, draw.integers(1, 300))
        for _ in range(draw.integers(1, 70)):
            copy = original.copy()
            other = draw.random(len(copy)) < changed
            copy[other] = draw.integers(0, 1 << 62, other.sum())
            sets.append(np.unique(copy[:draw.integers(max(1, len(copy) * 9 // 10), len(copy) + 1)]))
            groups.append(group)
    links = [(a, b) for b in range(len(sets)) for a in range(b) if groups[a] == groups[b]
             and 185 * len(np.intersect1d(sets[a], sets[b])) >= 85 * (len(sets[a]) + len(sets[b]))]
    found = SignatureForest(np.array(groups), sets).links(85)
    assert {tuple(sorted(link)) for link in found} <= set(links)
    assert components(len(sets), found) == components(len(sets), links)

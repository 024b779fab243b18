"""Deduplication of lines, near copies and repeated passages against brute-force versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from timebill.llm import suffix_dedup
from timebill.llm.components import connected_components
from timebill.llm.line_dedup import drop_shared_lines
from timebill.llm.near_dedup import drop_near_duplicates, near_duplicates
from timebill.llm.suffix_array import suffix_array

SPACE = " \t\n\x0b\x0c\r"


def random_text(rng, words=40):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def test_lines(docs):
    shared = "This line is shared by many documents"
    texts = [f"one\n{shared}\nkept", f"{shared.upper()}  \ntwo", f"\t{shared}\n{shared}", "short\nshort", "short", "short", *ODD_TEXTS]
    got = {r.doc_id: r for r in drop_shared_lines(docs(texts)).collect()}
    assert got[0].text == "one\nkept" and (got[0].n_lines, got[0].n_dropped) == (3, 1)
    assert got[1].text == "two"
    assert got[2].text == texts[2]  # the largest id keeps all of its lines
    assert [got[i].text for i in range(3, 6)] == texts[3:6]
    for i, text in enumerate(ODD_TEXTS, 6):
        assert got[i].text == (text or "") and got[i].n_dropped == 0
    assert set(docs([]).columns) < set(drop_shared_lines(docs([])).columns)
    assert drop_shared_lines(docs([])).count() == 0


def same_hash_lines(rng):
    """Two made-up lines of 64 characters with one 64-bit xxHash (seed 42): the second changes in one lane cancel the first."""
    p1, p2, size = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 1 << 64

    def lane(word):
        value = (42 + p1 + p2 + int.from_bytes(word, "little") * p2) % size
        return (value << 31 | value >> 33) * p1 % size

    first, last, rest = b"abcdefgh", b"mnopqrst", b"-" * 24
    while True:
        other = bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz", k=8))
        end = (int.from_bytes(last, "little") + (lane(first) - lane(other)) * pow(p2, -1, size)) % size
        end = end.to_bytes(8, "little")
        if other != first and all(32 < c < 127 and not 65 <= c <= 90 for c in end):
            return [(a + rest + b + rest).decode() for a, b in ((first, last), (other, end))]


def test_lines_with_one_hash_are_not_shared(docs):
    line, other = same_hash_lines(random.Random(3))
    rows = docs([line, line, other])
    assert rows.select(F.xxhash64("text")).distinct().count() == 1
    assert [r.n_dropped for r in drop_shared_lines(rows).collect()] == [0, 0, 0]


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for char in SPACE:
        words = words.replace(char, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = random_text(rng, rng.choice([6, 30, 200])).split()
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = random_text(rng, 1)
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates(docs(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = drop_near_duplicates(docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert near_duplicates(docs([])).count() == 0


def test_near_duplicates_keep_rows_without_id(docs):
    rng = random.Random(9)
    copied, alone, other = (random_text(rng) for _ in range(3))
    rows = [(1, copied), (2, copied), (None, copied), (None, alone), (None, None), (2, other)]
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(docs(rows)).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)  # another text of document 2 is kept, and so all of its rows
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(docs(rows[:5])).collect()]
    assert sorted(got, key=str) == sorted([rows[0], *rows[2:5]], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_suffix_array_orders_by_depth():
    rng = random.Random(5)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 50))] + [0]
        for depth in (4, 60):
            order = suffix_array(np.array(text, np.int16), depth).tolist()
            heads = [text[i:i + depth] for i in order]
            assert sorted(order) == list(range(len(text))) and heads == sorted(heads)


def without_repeats(rows, length):
    rows = sorted((i, (t or "").encode()) for i, t in rows)
    first = {}
    for i, text in rows:
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], i)
    for i, text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        spans = sum(bool(g) and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_repeats(docs, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(7)
    passages = [random_text(rng, 14) for _ in range(5)]
    rows = [(i, " ".join([random_text(rng, 9), rng.choice(passages), random_text(rng, 5), rng.choice(passages)[:rng.randint(20, 80)]]))
            for i in range(40)]
    rows += [(50 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, passages[0]), (70, "a" * 300), (71, rows[5][1]), (72, rows[5][1])]
    got = [tuple(r) for r in suffix_dedup.drop_repeats(docs(rows)).collect()]
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(without_repeats(rows, 50))


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_repeats_at_every_place_of_a_document(docs, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    passage = random_text(random.Random(11), 30)
    rows = [(1, "b " + "the " * 25), (2, "c " + "the " * 382), (3, passage[40:110]),
            (4, f"{passage}\n{passage}\n{passage}"), (4, f"Once more: {passage}")]
    got = [tuple(r) for r in suffix_dedup.drop_repeats(docs(rows)).collect()]
    want = [row for part in (rows[:4], [*rows[:3], rows[4]]) for row in without_repeats(part, 50)]
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(set(want))


def test_segments_are_passed_on_in_blocks(docs):
    rng = random.Random(13)
    rows = docs([random_text(rng, 4000) for _ in range(10)]).withColumn("mark", F.lit(0).cast("long")).coalesce(1)
    blocks = suffix_dedup.segments(rows, 50).collect()
    assert len(blocks) == len({row.bucket for row in blocks}) <= 1 << suffix_dedup.BUCKET_BITS
    assert sum(len(row.block) for row in blocks) > 32 * 3 * len(blocks)  # several segments of four numbers in each


def test_only_pieces_that_agree_beside_their_anchor_are_sorted():
    rng = random.Random(17)
    anchor, (left, right, *others) = b"sixteen letters.", (bytes(rng.choices(b"abcdefgh", k=34)) for _ in range(6))
    pieces = [left + anchor + others[0], left + anchor + right, others[1] + anchor + right, others[2] + anchor + others[3],
              others[3] + anchor + others[2], others[3] + anchor + others[1]]
    name = suffix_dedup.SubstringHashes(np.frombuffer(anchor, np.uint8)).of(np.array([0]), np.array([16])).view(np.int64)
    got = suffix_dedup.likely_repeats(pieces, np.repeat(name, 6), np.array([1, 2, 3, 4, 5, 5]), 50)
    assert got.tolist() == [0, 1, 2]
    found, _ = suffix_dedup.repeats_in_shard(pieces, np.array([1, 2, 3, 4, 5, 5]), 50)
    assert set(found.tolist()) == {1, 2}


def test_repeats_without_ids_or_rows(docs):
    text = "This passage is long enough to count as a repeat of itself elsewhere."
    got = suffix_dedup.drop_repeats(docs([(None, text), (1, text), (None, text)])).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]
    assert suffix_dedup.drop_repeats(docs([])).count() == 0

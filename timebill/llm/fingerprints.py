"""Document fingerprints as Merkle trees: phrases make paragraphs, paragraphs sections, sections the root.

Equal roots mean equal texts. Where roots differ, sections and paragraphs with equal codes can be skipped, so
that the differing branches locate an edit.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.llm.text_arrays import SPACE, SubstringHashes, bounded_slices, runs, text_bytes

# A phrase ends after about every PHRASE-th word and a section after about every SECTION-th paragraph; the
# content decides where, so that an edit moves no other border. Repeated words are phrases of their own.
PHRASE = 2
SECTION = 8
CODE_BYTES = 3


def _phrases(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all phrases in order: their text's number, their hash, and whether they end a paragraph.

    A phrase reaches to the beginning of the next one, so the phrases of a text hold all its characters.
    """
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends = runs(~SPACE[data], offsets)
    hashes = SubstringHashes(data)
    text = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(np.concatenate([[0], data == 0x0A]))
    follows = np.append(starts[1:], data.size)
    last = np.append(text[1:] != text[:-1], True)[:len(starts)]
    closes = last | (breaks[follows] > breaks[ends])
    words = hashes.of(starts, ends)
    repeats = np.append(False, (words[1:] == words[:-1]) & ~closes[:-1])[:len(words)]
    cut = np.flatnonzero(closes | repeats | (words % np.uint64(PHRASE) == 0))
    stop = np.where(last, offsets[text + 1], follows)[cut]
    text = text[cut]
    begin = np.where(np.append(True, text[1:] != text[:-1])[:len(text)], offsets[text], np.append(0, stop[:-1])[:len(text)])
    blank = np.setdiff1d(np.flatnonzero(np.diff(offsets)), text)  # white space only: one phrase
    text, begin, stop, closes = (np.concatenate(pair) for pair in (
        (text, blank), (begin, offsets[blank]), (stop, offsets[blank + 1]), (closes[cut], np.ones(len(blank), bool))))
    order = np.argsort(begin, kind="stable")
    return text[order], hashes.of(begin[order], stop[order]), closes[order]


def fingerprints(texts: list[str]) -> list[str]:
    """``root:section=paragraph,paragraph;section=...`` for each text.

    Root and section codes are hexadecimal; a paragraph is the base64 codes of its phrases, four characters each.
    """
    text, hashes, closes = _phrases(texts)
    codes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    short = base64.b64encode(np.ascontiguousarray(codes[:, :CODE_BYTES]).tobytes()).decode()
    whole = codes.tobytes()
    borders = np.searchsorted(text, np.arange(len(texts) + 1))
    paragraph_ends = np.flatnonzero(closes) + 1
    firsts = np.searchsorted(paragraph_ends, borders, side="right")
    out = []
    for i in range(len(texts)):
        root, parts, section, paragraphs, at = hashlib.blake2b(digest_size=16), [], [], [], borders[i]
        for end in paragraph_ends[firsts[i]:firsts[i + 1]].tolist():
            node = hashlib.blake2b(whole[8 * at:8 * end], digest_size=8).digest()
            section.append(node)
            paragraphs.append(short[4 * at:4 * end])
            at = end
            if node[0] % SECTION == 0 or end == borders[i + 1]:
                node = hashlib.blake2b(b"".join(section), digest_size=8)
                root.update(node.digest())
                parts.append(node.hexdigest()[:8] + "=" + ",".join(paragraphs))
                section, paragraphs = [], []
        out.append(root.hexdigest() + ":" + ";".join(parts))
    return out


def _sections(fingerprint: str) -> list[tuple[str, list[str]]]:
    parts = fingerprint.partition(":")[2]
    return [(code, phrases.split(",")) for code, _, phrases in (p.partition("=") for p in parts.split(";"))] if parts else []


def _phrase_codes(fingerprint: str) -> np.ndarray:
    joined = "".join("".join(paragraphs) for _, paragraphs in _sections(fingerprint))
    return np.sort(np.frombuffer(joined.encode(), "<u4"))


def likeness(left: str, right: str) -> float:
    """The share of phrases that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones."""
    if left.partition(":")[0] == right.partition(":")[0]:
        return 1.0
    a, b = _phrase_codes(left), _phrase_codes(right)
    if not len(a) or not len(b):
        return 0.0
    values, counts = np.unique(a, return_counts=True)
    found = np.searchsorted(b, values, side="right") - np.searchsorted(b, values, side="left")
    return 2.0 * float(np.minimum(counts, found).sum()) / (len(a) + len(b))


def changed_paragraphs(left: str, right: str) -> list[int]:
    """Numbers of the paragraphs of ``left`` that ``right`` does not have, found by descending into changed sections."""
    other = _sections(right)
    same, known, changed, at = {code for code, _ in other}, {p for _, ps in other for p in ps}, [], 0
    for code, paragraphs in _sections(left):
        if code not in same:
            changed += [at + i for i, paragraph in enumerate(paragraphs) if paragraph not in known]
        at += len(paragraphs)
    return changed


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprint_edits(docs: DataFrame, slots: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the same text edited with the beginning of the next document.

    The next document is that with the next smaller ``doc_id``, and the largest after the smallest; rows that
    repeat an id follow one another. Null texts are empty; rows without an id are left out. Returns ``doc_id``,
    ``text``, ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Texts are shuffled once, into ranges of ids. The first text of a range also goes to the range above it,
    whose last text it follows, so only one id for each range is gathered on the driver.
    """
    spark = docs.sparkSession
    slots = slots or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    quantiles = [i / slots for i in range(1, slots)]
    borders = docs.agg(F.percentile_approx("doc_id", quantiles, 100 * slots)).first()[0] if quantiles else []
    borders = np.unique(np.array(borders or [], np.int64))

    def range_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = np.sort(rows.column("doc_id").to_numpy())
            slot = np.searchsorted(borders, ids, side="right")
            last = np.flatnonzero(np.append(slot[1:] != slot[:-1], True)[:len(slot)])
            yield pa.RecordBatch.from_arrays([pa.array(slot[last]), pa.array(ids[last])], ["slot", "head"])

    heads = sorted(docs.select("doc_id").mapInArrow(range_heads, "slot long, head long")
                   .groupBy("slot").agg(F.max("head")).collect())
    goes_to = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    copied = np.array(sorted(goes_to), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("doc_id").to_numpy()
            again = np.flatnonzero(np.isin(ids, copied))
            taken = pa.array(np.concatenate([np.arange(len(ids)), again]))
            slot = np.concatenate([np.searchsorted(borders, ids, side="right"), [goes_to[i] for i in ids[again]]])
            copy = np.arange(len(taken)) >= len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot.astype(np.int64)), pa.array(copy), *(column.take(taken) for column in rows.columns)],
                ["slot", "copy", "doc_id", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous: list[tuple] = []
        for rows in bounded_slices(batches, "text"):
            slot, copy, ids, texts = (column.to_pylist() for column in rows.columns)
            texts = [text or "" for text in texts]
            lines = previous + list(zip(slot, copy, ids, texts, fingerprints(texts)))
            previous = lines[-1:]
            pairs = [(a, b) for a, b in zip(lines, lines[1:]) if a[0] == b[0] and not a[1]]
            changed = [edited(a[3], b[3]) for a, b in pairs]
            prints = fingerprints(changed)
            yield pa.RecordBatch.from_pydict({
                "doc_id": [a[2] for a, _ in pairs], "text": [a[3] for a, _ in pairs], "edited": changed,
                "fingerprint": [a[4] for a, _ in pairs], "edited_fingerprint": prints,
                "near_edited": [likeness(a[4], e) for (a, _), e in zip(pairs, prints)],
                "near_next": [likeness(a[4], b[4]) for a, b in pairs]}, schema=_EDITS)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (docs.mapInArrow(deal, "slot long, copy boolean, doc_id long, text string").repartition(parts, "slot")
            .sortWithinPartitions("slot", "copy", F.desc("doc_id"))
            .mapInArrow(compare, "doc_id long, text string, edited string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


_EDITS = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("edited", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])

"""Removes passages that an earlier document holds, found with suffix arrays over shards of like passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.staging import staged
from timebill.llm.suffix_array import permuted_repeats, suffix_array
from timebill.llm.text_arrays import SubstringHashes, bounded_slices, text_bytes

ANCHOR = 16  # bytes; every passage of the least length holds one anchor, its substring with the smallest hash
LONGEST_RUN = 256
MARK_BITS = 20
# What a task works on at a time: bytes of text, segments before they are passed on, and bytes of like passages.
SLICE_BYTES = 1 << 19
HELD_SEGMENTS = 1 << 19
SHARD_BYTES = 1 << 20
BUCKET_BITS = 11
# Anchors with more unlike surroundings than this are split further, so that no shard outgrows a task.
CROWDED = 20_000


def _passages(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and end of segments in which all passages of ``length`` share an anchor."""
    anchor = min(ANCHOR, length)
    if data.size < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = SubstringHashes(data)
    at = np.arange(data.size - anchor + 1)
    least, width, covered = hashes.of(at, at + anchor), length - anchor + 1, 1
    while covered < width:  # the minimum of windows twice as wide, until they are as wide as needed
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + length <= offsets[text + 1]
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    first = np.maximum.accumulate(np.where(new, np.arange(len(least)), 0))
    new |= (np.arange(len(least)) - first) % LONGEST_RUN == 0
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(least)) - 1
    starts, last = starts[inside[starts]], last[inside[starts]]
    ends = np.minimum(last + length, offsets[text[starts] + 1])
    return least[starts].view(np.int64), hashes.of(starts, ends).view(np.int64), starts, ends


def _packed(columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers byte by byte, so that bytes which all rows share vanish in compression."""
    return columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _columns(block: bytes, n: int) -> np.ndarray:
    """The ``n`` columns that ``_packed`` made into one block."""
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(n, 8, -1).transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def segments(docs: DataFrame, length: int) -> DataFrame:
    """Every document's segments, many to a row: a ``block`` holds anchor, content, doc_id and place of one ``bucket``.

    ``place`` packs the start, the size and the document's mark into one number. All segments of an anchor are in
    the same bucket.
    """
    def blocks(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.argsort(rows[0])]
        bucket = rows[0] >> 64 - BUCKET_BITS
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
        packed = [_packed(np.ascontiguousarray(rows[:, a:b])) for a, b in zip(starts, np.append(starts[1:], len(bucket)))]
        return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())], ["bucket", "block"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for rows in bounded_slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(rows.column("text"))
            anchor, content, starts, ends = _passages(data, offsets, length)
            text = np.searchsorted(offsets, starts, side="right") - 1
            place = (starts - offsets[text]) << 32 | (ends - starts) << MARK_BITS | rows.column("mark").to_numpy()[text]
            parts.append(np.stack([anchor, content, rows.column("doc_id").to_numpy()[text], place]))
            held += len(anchor)
            if held >= HELD_SEGMENTS:
                yield blocks(parts)
                parts, held = [], 0
        if held:
            yield blocks(parts)

    return docs.mapInArrow(cut, "bucket long, block binary")


def compared_segments(rows: pa.Table) -> pa.Table:
    """What the segments of a bucket tell about each other; anchors that only one document holds are left out.

    Equal segments need no comparison: all but those of the smallest document are repeats as a whole, and have no
    ``first``. Of the smallest document's, only the first place is compared, if the anchor has ``rivals``, which are
    its unlike segments. What is found there holds for the document's other places, which name it as their ``first``.
    """
    anchor, content, doc_id, place = np.concatenate([_columns(block, 4) for block in rows.column("block").to_pylist()], axis=1)
    order = np.argsort(anchor)
    groups = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0))
    owner = doc_id[order]
    shared = np.minimum.reduceat(owner, groups) < np.maximum.reduceat(owner, groups)
    order = order[np.repeat(shared, np.diff(np.append(groups, len(order))))]
    order = order[np.lexsort((place[order], doc_id[order], content[order], anchor[order]))]
    anchor, content, doc_id, place = anchor[order], content[order], doc_id[order], place[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])[:len(order)]
    new = new_anchor | np.append(True, content[1:] != content[:-1])[:len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    group = np.cumsum(new_anchor) - 1
    rivals = np.bincount(group[new])[group] if len(order) else group
    copy = doc_id > doc_id[first]
    kept = np.flatnonzero(copy | (rivals > 1) & (new | (place != place[first])))
    return pa.table({"anchor": anchor[kept], "doc_id": doc_id[kept], "place": place[kept],
                     "first": pa.array(place[first[kept]], mask=copy[kept]), "rivals": rivals[kept]})


def _unpacked(place: Column) -> list[Column]:
    """``mark``, ``start`` and ``size`` of a segment."""
    return [place.bitwiseAND((1 << MARK_BITS) - 1).alias("mark"), F.shiftright(place, 32).cast("int").alias("start"),
            F.shiftright(place, MARK_BITS).bitwiseAND((1 << 32 - MARK_BITS) - 1).cast("int").alias("size")]


def _with_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of ``wanted`` segments as ``piece``; for crowded ones a row for each passage, known by its hash.

    ``start`` is where the segment starts, and ``shift`` is where the passage starts in it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            data, offsets = text_bytes(rows.column("text"))
            lists = rows.column("wanted")
            text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            anchor, start, size, crowded = (part.to_numpy(zero_copy_only=False) for part in lists.flatten().flatten())
            begin = offsets[text] + start
            plain, split = np.flatnonzero(~crowded), np.flatnonzero(crowded)
            pieces = [data[a:b].tobytes() for a, b in zip(begin[plain], begin[plain] + size[plain])]
            each = np.repeat(split, size[split] - length + 1)
            shift = np.arange(len(each)) - np.searchsorted(each, each)
            single = SubstringHashes(data).of(begin[each] + shift, begin[each] + shift + length).view(np.int64)
            source = pa.array(np.concatenate([text[plain], text[each]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([anchor[plain], single])), rows.column("doc_id").take(source),
                 rows.column("mark").take(source), pa.array(np.concatenate([start[plain], start[each]]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(plain), np.int32), shift]).astype(np.int32)),
                 pa.array(pieces + [None] * len(each), pa.binary())], ["anchor", "doc_id", "mark", "start", "shift", "piece"])

    lists = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("anchor", "start", "size", "crowded")).alias("wanted"))
    return docs.join(lists, ["doc_id", "mark"]).mapInArrow(read, "anchor long, doc_id long, mark long, start int, shift int, piece binary")


def likely_repeats(pieces: list[bytes], anchors: np.ndarray, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the pieces that agree with a piece of another document beside their common anchor.

    A passage holds at least half of its other bytes on one side of its anchor, so the remaining pieces share none.
    """
    anchor = min(ANCHOR, length)
    side = (length - anchor + 1) // 2
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    ends = np.cumsum(sizes)
    hashes = SubstringHashes(data)
    at = np.arange(data.size - anchor + 1)
    piece = np.repeat(np.arange(len(pieces)), sizes)[:len(at)]
    at = np.flatnonzero(hashes.of(at, at + anchor).view(np.int64) == anchors[piece])
    piece = piece[at]
    left, right = at - side >= (ends - sizes)[piece], at + anchor + side <= ends[piece]
    left &= at + anchor <= ends[piece]
    beside = np.concatenate([hashes.of(at[left] - side, at[left] + anchor), ~hashes.of(at[right], at[right] + anchor + side)])
    piece = np.concatenate([piece[left], piece[right]])
    order = np.argsort(beside)
    beside, piece = beside[order], piece[order]
    if not order.size:
        return order
    groups = np.flatnonzero(np.append(True, beside[1:] != beside[:-1]))
    owner = doc_ids[piece]
    shared = np.minimum.reduceat(owner, groups) < np.maximum.reduceat(owner, groups)
    return np.unique(piece[np.repeat(shared, np.diff(np.append(groups, len(piece))))])


def repeats_in_shard(pieces: list[bytes], doc_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers and positions of all passages that also start in a piece of a smaller document."""
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + 2
    sizes = np.array([len(piece) + 1 for piece in pieces], np.int64)
    ends = np.cumsum(sizes)
    data[ends - 1] = 1
    text = np.append(data, 0)
    order = suffix_array(text, length)
    repeats = permuted_repeats(text, order, length)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.append(np.arange(len(data)) + length < ends[piece], False)
    order = order[whole[order]]  # passages that do not reach over the end of their piece
    if not order.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = doc_ids[piece[order]]
    groups = np.flatnonzero(np.append(True, ~repeats[order[1:]]))
    earliest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.append(groups, len(order))))
    found = np.sort(order[owner > earliest])
    return piece[found], found - (ends - sizes)[piece[found]]


def _repeats(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``mark``, ``start`` and ``size`` of stretches that repeat what a smaller document holds."""
    placed = staged(segments(docs, length).groupBy("bucket").applyInArrow(
        compared_segments, "anchor long, doc_id long, place long, first long, rivals long"), "segments", free_shuffles=True)
    copies = placed.filter("first IS NULL").select("doc_id", *_unpacked(F.col("place")))
    mark, start, _ = _unpacked(F.col("first"))
    again = (placed.filter("place != first").groupBy("doc_id", mark, start)
             .agg(F.collect_set(F.struct(*_unpacked(F.col("place"))[:2])).alias("places")))
    wanted = placed.filter("place = first").select(
        "anchor", "doc_id", *_unpacked(F.col("place")), (F.col("rivals") > CROWDED).alias("crowded"))
    pieces = staged(_with_texts(docs, wanted, length), "pieces", free_shuffles=True)

    total = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(likely_repeats(
            rows.column("piece").to_pylist(), rows.column("anchor").to_numpy(), rows.column("doc_id").to_numpy(), length)))
        piece, at = repeats_in_shard(rows.column("piece").to_pylist(), rows.column("doc_id").to_numpy(), length)
        begins = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)])
        last = np.append(begins[1:], len(at))[:len(begins)] - 1
        rows = rows.select(["doc_id", "mark", "start"]).take(pa.array(piece[begins]))
        return (rows.append_column("shift", pa.array(at[begins].astype(np.int32)))
                .append_column("size", pa.array((at[last] - at[begins] + length).astype(np.int32))))

    in_shards = (pieces.filter("piece IS NOT NULL").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
                 .groupBy("shard").applyInArrow(compare, "doc_id long, mark long, start int, shift int, size int"))
    single = pieces.filter("piece IS NULL").drop("piece")
    earliest = single.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    crowded = (single.join(earliest, "anchor").filter(F.col("doc_id") > F.col("low"))
               .select("doc_id", "mark", "start", "shift", F.lit(length).alias("size")))
    places = F.concat(F.array(F.struct("mark", "start")), F.coalesce("places", F.array()))
    found = (in_shards.union(crowded).join(again, ["doc_id", "mark", "start"], "left")
             .select("doc_id", "shift", "size", F.explode(places).alias("at"))
             .select("doc_id", "at.mark", (F.col("at.start") + F.col("shift")).alias("start"), "size"))
    return copies.union(found)


def _mark(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(text).bitwiseAND((1 << MARK_BITS) - 1)


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the bytes that lie in a passage of ``length`` bytes which a smaller ``doc_id`` also holds.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``, the
    remaining bytes in order, which need not be valid text any more. Overlapping passages count, matches never
    cross documents, and passages are judged on the texts as given. A null text is empty. Rows that repeat an
    id do not repeat each other; a row without an id neither loses bytes nor causes others to.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("mark", _mark(F.col("text")))
    stretches = (_repeats(docs.filter("doc_id IS NOT NULL"), length).groupBy("doc_id", "mark")
                 .agg(F.collect_list(F.struct("start", "size")).alias("repeats")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            data, offsets = text_bytes(rows.column("text"))
            lists = rows.column("repeats")
            text = np.repeat(np.arange(rows.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, size = (part.to_numpy(zero_copy_only=False).astype(np.int64) for part in lists.flatten().flatten())
            begin = offsets[text] + start
            depth = np.bincount(begin, minlength=data.size + 1) - np.bincount(begin + size, minlength=data.size + 1)
            gone = np.cumsum(depth)[:data.size] > 0
            before = np.append(0, np.cumsum(gone))
            first = gone & ~np.append(False, gone[:-1])[:data.size]
            heads = offsets[:-1][offsets[:-1] < data.size]
            first[heads] = gone[heads]
            spans = np.append(0, np.cumsum(first))
            kept = data[~gone].tobytes()
            left = offsets - before[offsets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(before[offsets])), pa.array(np.diff(spans[offsets])),
                 pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(stretches, ["doc_id", "mark"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))

"""Removing passages that occurred before, with suffix arrays over shards of related text.

A byte goes if it lies in a string of 100 bytes that also starts earlier in the corpus. Suffix arrays find such
strings, but only inside one shard, so equal strings must meet in the same shard. The anchor of a 100-byte
string is its 32-byte gram with the smallest hash. Equal strings have equal anchors, so the strings that share
one anchor occurrence form a segment, and segments are sharded by their anchor.

1. Segments are compared whole, by hash. Of equal ones, all but the earliest are repeats.
2. Anchors that occur in different segments, as at the edges of shared passages, are contested. The earliest copy of each of
   their segments is cut from its document and sent to the anchor's shard. Each task joins many segments into one
   text, builds its suffix array and the common prefixes of neighbours in it; suffixes that share 100 bytes form
   a run, of which all but the earliest are repeats.
3. An anchor with more segments than one suffix array covers is split further: its strings are dealt by their own
   hash, so equal ones still meet, and no task holds them all.

Copies are thinned out in every batch before they are shuffled, so a passage in very many
documents arrives once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import documents, stored
from plantline.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 100
GRAM = 32
_GRAMS = LENGTH - GRAM + 1
_TAG_BITS, _OFFSET_BITS, _WIDTH_BITS = 24, 32, 7
_LAST_ID = 2**63 - 1
#: Text that one suffix array covers, give or take one anchor's segments.
SHARD_BYTES = 1 << 20
#: Segments of one anchor that are compared in one suffix array at most.
SHARD_SEGMENTS = SHARD_BYTES // LENGTH


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into segments: anchor, hash of the content, text number, first byte in ``data``, width.

    A segment of width w has ``LENGTH + w`` bytes; a string of ``LENGTH`` bytes starts at each of the first w + 1.
    """
    n = len(data)
    if n < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64,) * 5)
    grams = hashing.hash_windows(data, GRAM)
    bits = np.uint64(max(20, n.bit_length()))
    lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # of equal grams, the first
    width = 1
    while width < _GRAMS:
        step = min(width, _GRAMS - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(lowest)]
    string = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= bounds[text + 1])
    anchor = (lowest[string] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
    start, last = string[new], string[np.append(new[1:], True)[:len(anchor)]]
    content = hashing.hash_symbols(data, start, last + LENGTH)
    return grams[anchor[new]].view(np.int64), content.view(np.int64), text[start], start, last - start


def _segment_rows(batch: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
    """All segments of a batch of documents, and which of them repeat an earlier one of the batch."""
    rows = []
    ids = batch.column("doc_id").fill_null(_LAST_ID).to_numpy()
    tags = batch.column("tag").to_numpy().astype(np.int64)
    for first, data, bounds in hashing.blocks(batch.column("text"), SHARD_BYTES):
        for at in range(0, max(len(data) if len(bounds) == 2 else 1, 1), SHARD_BYTES):
            part, inner = (data, bounds) if len(bounds) > 2 else (data[at:at + SHARD_BYTES + LENGTH - 1], None)
            inner = np.array([0, len(part)]) if inner is None else inner
            anchor, content, text, start, width = segments(part, inner)
            row = first + text
            place = (tags[row] << _OFFSET_BITS | (start - inner[text] + at)) << _WIDTH_BITS | width
            rows.append((anchor, content, ids[row], place))
    anchor, content, doc, place = (np.concatenate([r[i] for r in rows] or [np.zeros(0, np.int64)]) for i in range(4))
    order = np.lexsort((place, doc, content, anchor))
    rows = np.stack([anchor, content, doc, place])[:, order]
    again, same = _later(rows)
    rows, again = rows[:, ~same], again[~same]
    return pa.table(dict(zip(("anchor", "segment", "doc_id", "place"), rows, strict=True))), again


def _later(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which columns of sorted ``rows`` repeat the first with their key elsewhere, and which at the same place.

    The last two rows are document and place, the others the key. A document that is given twice comes to the same place twice.
    """
    key, n = rows[:-2], rows.shape[1]
    first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))[:n])
    sizes = np.diff(np.append(first, n))
    elsewhere = (rows[-2:] != np.repeat(rows[-2:, first], sizes, axis=1)).any(axis=0)
    same = ~elsewhere
    same[first] = False
    return elsewhere, same


def _spans(doc: np.ndarray, place: np.ndarray, start: np.ndarray | int, stop: np.ndarray,
           anchor: np.ndarray | None = None) -> pa.RecordBatch:
    """Stretches of documents, from byte ``start`` of a segment to its byte ``stop``; repeated ones have no ``anchor``."""
    offset = place >> _WIDTH_BITS & (1 << _OFFSET_BITS) - 1
    tag = (place >> _OFFSET_BITS + _WIDTH_BITS).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "doc_id": doc, "tag": tag, "start": offset + start, "stop": offset + stop,
        "anchor": pa.nulls(len(doc), pa.int64()) if anchor is None else anchor})


def _whole_segments(docs: DataFrame) -> DataFrame:
    """Repeated segments, and with their ``anchor`` the earliest copies of all segments of contested anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, 8 * SHARD_BYTES):
            table, again = _segment_rows(batch)
            # What is known to repeat only passes through: a negative place, spread over all tasks.
            place = table["place"].to_numpy()
            anchor = np.where(again, hashing.mix(place.view(np.uint64)).view(np.int64), table["anchor"].to_numpy())
            yield from table.set_column(0, "anchor", pa.array(anchor)).set_column(
                3, "place", pa.array(np.where(again, ~place, place))).to_batches()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last segment seen first: anchor, segment, document, place. It is contested if the next one has its anchor.
        last, sent = np.zeros((4, 0), np.int64), False
        for batch in batches:
            anchor, segment, doc, place = (batch.column(i).to_numpy() for i in range(4))
            known = place < 0
            yield _spans(doc[known], ~place[known], 0, LENGTH + (~place[known] & (1 << _WIDTH_BITS) - 1))
            rows = np.concatenate([last, np.stack([anchor, segment, doc, place])[:, ~known]], axis=1)
            if rows.shape[1] == 0:
                continue
            again, same = _later(rows)
            doc, place = rows[2:, again]
            yield _spans(doc, place, 0, LENGTH + (place & (1 << _WIDTH_BITS) - 1))
            rows = rows[:, ~again & ~same]
            equal = rows[0, 1:] == rows[0, :-1]
            contested = np.append(False, equal) | np.append(equal, False)
            ends_sent = contested[-1] or (sent and len(contested) == 1)
            contested[0] &= not sent
            anchor, _, doc, place = rows[:, contested]
            yield _spans(doc, place, 0, LENGTH + (place & (1 << _WIDTH_BITS) - 1), anchor)
            last, sent = rows[:, -1:], ends_sent

    rows = docs.mapInArrow(cut, "anchor long, segment long, doc_id long, place long")
    return rows.repartition("anchor").sortWithinPartitions("anchor", "segment", "doc_id", "place").mapInArrow(
        match, "doc_id long, tag int, start long, stop long, anchor long")


def repeats_in_shard(texts: list[np.ndarray] | np.ndarray, sizes: np.ndarray, when: np.ndarray) -> np.ndarray:
    """Which positions start a string of ``LENGTH`` bytes that another position starts earlier.

    ``texts`` holds the segments' bytes one after the other, ``sizes`` their lengths, and ``when`` the order of all
    positions in the corpus.
    """
    ends = np.cumsum(sizes)
    symbols = np.ones(len(texts) + len(sizes) + 1, np.int16)
    shift = np.repeat(np.arange(len(sizes)), sizes)
    where = np.arange(len(texts)) + shift
    symbols[where] = texts.astype(np.int16) + 2
    symbols[-1] = 0
    starts = np.zeros(len(symbols), bool)
    starts[where] = np.arange(len(texts)) + LENGTH <= np.repeat(ends, sizes)
    order = suffix_array(symbols)
    run = np.flatnonzero(common_prefixes(symbols, order)[order] < LENGTH)
    position = np.full(len(symbols), np.iinfo(np.int64).max)
    position[where] = when
    out = np.zeros(len(symbols), bool)
    earliest = np.minimum.reduceat(position[order], run)
    out[order] = position[order] > np.repeat(earliest, np.diff(np.append(run, len(order))))
    return (out & starts)[where]


def _cut_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted segments. Those of split anchors become single strings, keyed by their hash instead."""
    data, bounds = hashing.text_bytes(batch.column("text"))
    lists = batch.column("segments")
    row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
    anchor, start, stop, split = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
    doc, tag = batch.column("_id").to_numpy()[row], batch.column("_tag").to_numpy().astype(np.int64)[row]
    part = np.cumsum(stop - start) // SHARD_BYTES
    for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(part)) + 1):
        for one in (own[~split[own]], own[split[own]]):
            if len(one) == 0:
                continue
            sizes = (stop - start)[one]
            ends = np.cumsum(sizes)
            inside = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
            picked = data[np.repeat((bounds[row] + start)[one], sizes) + inside]
            place = (tag[one] << _OFFSET_BITS | start[one]) << _WIDTH_BITS
            if not split[one[0]]:
                content = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(one), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(picked)])
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[one], "doc_id": doc[one], "place": place, "content": content.cast(pa.binary())})
                continue
            at = np.flatnonzero(inside + LENGTH <= np.repeat(sizes, sizes))
            owner = np.searchsorted(ends, at, "right")
            string = hashing.hash_symbols(picked, at, at + LENGTH).view(np.int64)
            place, owner = place[owner] + (inside[at] << _WIDTH_BITS), doc[one][owner]
            rows = np.stack([string, owner, place])[:, np.lexsort((place, owner, string))]
            again, same = _later(rows)
            (string, owner, place), again = rows[:, ~same], again[~same]
            # What is known to repeat only passes through, spread over all tasks.
            yield pa.RecordBatch.from_pydict({
                "anchor": np.where(again, hashing.mix(place.view(np.uint64)).view(np.int64), string), "doc_id": owner,
                "place": np.where(again, ~place, place), "content": pa.nulls(len(place), pa.binary())})


def _compare_segments(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in the segments of one shard, which are in the order of their anchors and places."""
    anchor, doc, place = (table[name].to_numpy() for name in ("anchor", "doc_id", "place"))
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
    table, doc, place = table.filter(pa.array(new)), doc[new], place[new]  # repeated rows sent theirs twice
    texts, bounds = hashing.binary_bytes(table["content"])
    sizes = np.diff(bounds)
    tag, offset = place >> _OFFSET_BITS + _WIDTH_BITS, place >> _WIDTH_BITS & (1 << _OFFSET_BITS) - 1
    order = np.lexsort((tag, doc))
    rank = np.zeros(len(doc), np.int64)
    rank[order] = np.cumsum(np.append(False, (doc[order[1:]] != doc[order[:-1]]) | (tag[order[1:]] != tag[order[:-1]])))
    inside = np.arange(len(texts)) - np.repeat(bounds[:-1], sizes)
    when = np.repeat(rank << _OFFSET_BITS | offset, sizes) + inside
    again = np.flatnonzero(repeats_in_shard(texts, sizes, when))
    if len(again):
        owner = np.searchsorted(bounds, again, "right") - 1
        first = np.append(True, (again[1:] != again[:-1] + 1) | (owner[1:] != owner[:-1]))
        start, stop = again[first], again[np.append(first[1:], True)]
        yield _spans(doc[owner[first]], place[owner[first]], inside[start], inside[stop] + LENGTH)


def _contested_segments(docs: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """Spans of repeated strings in the segments of contested anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, 8 * SHARD_BYTES):
            yield from _cut_segments(batch)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, last = None, np.zeros((3, 0), np.int64)
        for batch in batches:
            single = batch.column("content").is_null()
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])[:, single.to_numpy(zero_copy_only=False)]
            if rows.shape[1]:
                known = rows[2] < 0
                yield _spans(rows[1, known], ~rows[2, known], 0, np.full(known.sum(), LENGTH))
                rows = np.concatenate([last, rows[:, ~known]], axis=1)
                again, same = _later(rows)
                yield _spans(rows[1, again], rows[2, again], 0, np.full(again.sum(), LENGTH))
                last = rows[:, ~again & ~same][:, -1:]
            table = pa.Table.from_batches([batch]).filter(pc.invert(single))
            rest = table if rest is None else pa.concat_tables([rest, table])
            if rest["content"].nbytes >= SHARD_BYTES:
                anchor = rest["anchor"].to_numpy()
                end = int(np.searchsorted(anchor, anchor[-1]))
                if end:
                    yield from _compare_segments(rest[:end])
                    rest = rest[end:]
        if rest is not None and len(rest):
            yield from _compare_segments(rest)

    segments = found.filter("anchor is not null")
    crowded = segments.groupBy("anchor").count().filter(F.col("count") > most).select("anchor", F.lit(True).alias("split"))
    wanted = segments.join(crowded, "anchor", "left").groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(
        F.collect_list(F.struct("anchor", "start", "stop", F.coalesce("split", F.lit(False)).alias("split"))).alias("segments"))
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("_id"), F.col("tag").alias("_tag"), "text")
    rows = texts.join(wanted, ["_id", "_tag"]).mapInArrow(cut, "anchor long, doc_id long, place long, content binary")
    return rows.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(
        compare, "doc_id long, tag int, start long, stop long, anchor long")


def remove_repeats(docs: DataFrame, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Remove every byte inside a string of 100 UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same document. Strings do not
    cross documents and are judged on the input, not on what is left. Returns ``row`` (the document's columns), ``spans``
    (the longest removed stretches, as first byte and the byte after the last) and ``kept`` (the remaining
    bytes, which may cut a character in two).

    Null and empty texts have nothing to remove. A null id comes after all others. Rows that repeat
    both id and text count as one document and are treated alike. An empty table gives an empty result.

    ``shard_segments`` bounds the segments of one anchor that meet in one suffix array; the result doesn't depend on it.
    """
    tag = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << _TAG_BITS) - 1)).cast("int")
    tagged = docs.select("doc_id", "text", tag.alias("tag"))
    found = stored(_whole_segments(tagged), "segments")
    again = _contested_segments(tagged, found, shard_segments)
    spans = found.filter("anchor is null").unionByName(again).groupBy(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, kept, merged = batch.column("row"), [], []
            lists = batch.column("spans")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            starts, stops = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            for i, text in enumerate(row.field("text").cast(pa.binary())):
                data = text.as_py() or b""
                if ends[i] == ends[i + 1]:
                    merged.append([])
                    kept.append(data)
                    continue
                order = np.argsort(starts[ends[i]:ends[i + 1]])
                begin = starts[ends[i]:ends[i + 1]][order]
                reach = np.maximum.accumulate(stops[ends[i]:ends[i + 1]][order])
                gap = np.flatnonzero(begin[1:] > reach[:-1])
                begin, reach = begin[np.append(0, gap + 1)].tolist(), reach[np.append(gap, len(reach) - 1)].tolist()
                merged.append([{"start": a, "stop": b} for a, b in zip(begin, reach, strict=True)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *reach], [*begin, len(data)], strict=True)))
            yield pa.RecordBatch.from_pydict({
                "row": row, "spans": pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("_id"), tag.alias("_tag"))
    return rows.join(spans, ["_id", "_tag"], "left").select("row", "spans").mapInArrow(
        remove, f"row {rows.schema['row'].dataType.simpleString()}, spans array<struct<start:bigint,stop:bigint>>, kept binary")


def repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in ``folder`` occurred before, and the digest of what remains."""
    cut = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return cut.select(
        "row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

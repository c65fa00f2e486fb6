"""Finding benchmark passages in training documents by winnowed fingerprints.

The fingerprint of a 13-word window is its smallest hash of seven consecutive words. Equal windows
have equal fingerprints, so any passage of 13 or more words that a document shares with a benchmark
item shares fingerprints too. Document fingerprints are joined with the benchmark's, whatever the size of either; each hit is
then extended to its window and confirmed on the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import BENCHMARK_COLUMNS, documents, read, stored

WINDOW = 13
GRAM = 7
#: Leading bits by which fingerprints are marked.
MARK_BITS = 22
_SHIFT = np.uint64(64 - MARK_BITS)
_CANDIDATES = pa.list_(pa.struct([("length", pa.int32()), ("print", pa.int64()), ("window", pa.int64()), ("at", pa.list_(pa.int32()))]))


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every run of ``length`` words: the smallest hash of ``GRAM`` words in it.

    Runs shorter than a full window are their own fingerprint.
    """
    if length < WINDOW:
        return hashing.runs(words, length)
    grams = hashing.runs(words, GRAM)
    if len(words) < length:
        return grams[:0]
    return np.lib.stride_tricks.sliding_window_view(grams, length - GRAM + 1).min(axis=1)


def _find(texts: pa.Array, lengths: list[int], marks: np.ndarray | None) -> Iterator[tuple[int, int, int, int, int]]:
    """Windows of the given lengths in a text column: row, length, fingerprint, window hash, first word.

    With ``marks``, only those whose fingerprint is marked.
    """
    for row, data, bounds in hashing.blocks(texts):
        words, ends = hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)
        for length in lengths:
            prints = fingerprints(words, length)
            at = np.arange(len(prints)) if marks is None else np.flatnonzero(marks[prints >> _SHIFT])
            text = np.searchsorted(ends, at, "right") - 1
            whole = at + length <= ends[text + 1]
            at, text = at[whole], text[whole]
            if len(at):
                windows = hashing.runs(words[at[:, None] + np.arange(length)].ravel(), length)[::length]
                yield from zip((text + row).tolist(), [length] * len(at), prints[at].view(np.int64).tolist(),
                               windows.view(np.int64).tolist(), (at - ends[text]).tolist(), strict=True)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """All windows of the benchmark: ``length``, ``print`` (fingerprint), ``window`` (hash of all words) and ``items``.

    A window is 13 consecutive words of an item, or a whole item of fewer words. Items without words or id have none.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("item_id").to_pylist()
            words = np.zeros(len(texts), np.int64)
            for row, data, bounds in hashing.blocks(texts):
                words[row:row + len(bounds) - 1] = np.diff(hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)[1])
            lengths = np.minimum(words, WINDOW)
            found = [(length, mark, window, ids[i]) for i, length, mark, window, _ in
                     _find(texts, sorted(set(lengths.tolist()) - {0}), None) if lengths[i] == length]
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3), strict=True)],
                                             names=["length", "print", "window", "item_id"])

    own = benchmark.filter("item_id is not null").select("item_id", "text")
    return own.mapInArrow(windows, "length int, print long, window long, item_id long").groupBy("length", "print", "window").agg(
        F.collect_set("item_id").alias("items"))


def marked_prints(windows: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the leading bits of all fingerprints, to pass by most document windows unsent."""
    mark = F.shiftrightunsigned("print", int(_SHIFT))
    packed = windows.groupBy(F.shiftright(mark, 5).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {int(_SHIFT)}) & 31 as int))")).alias("bits")).collect()
    marks = np.zeros((1 << MARK_BITS) // 32, np.uint32)
    marks[[r["at"] for r in packed]] = [r.bits for r in packed]
    return np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where each document quotes the benchmark: ``doc_id``, ``digest`` (of the text), ``n_words``, ``hits`` and ``items``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased. ``hits`` lists the first word
    (from 0) and the length of every window found, ``items`` the ids of the items it is from; both are null without a hit.

    Tasks that read documents pass on only windows whose fingerprint may be in the benchmark. These are joined with the
    benchmark's by fingerprint and confirmed by the hash of all words, once for each different text. Null and empty texts have no words and no hits,
    null item ids are skipped, and repeated rows are each reported.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    marks = docs.sparkSession.sparkContext.broadcast(marked_prints(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            words = np.zeros(len(texts), np.int64)
            for row, data, bounds in hashing.blocks(texts):
                words[row:row + len(bounds) - 1] = np.diff(hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)[1])
            found: list[dict[tuple[int, int, int], list[int]]] = [{} for _ in range(len(texts))]
            for i, length, mark, window, at in _find(texts, lengths, marks.value):
                found[i].setdefault((length, mark, window), []).append(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(words), pa.array(
                    [[{"length": n, "print": p, "window": w, "at": at} for (n, p, w), at in own.items()] for own in found], _CANDIDATES)],
                names=["doc_id", "digest", "n_words", "candidates"])

    scanned = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "text").mapInArrow(
        scan, "doc_id long, digest string, n_words long, "
              "candidates array<struct<length: int, print: long, window: long, at: array<int>>>"), "benchmark-candidates")
    texts = scanned.filter(F.size("candidates") > 0).groupBy("digest").agg(F.first("candidates").alias("candidates"))
    confirmed = texts.select("digest", F.inline("candidates")).join(windows, ["print", "window", "length"])
    hits = confirmed.groupBy("digest").agg(
        F.array_sort(F.flatten(F.collect_list(F.transform("at", lambda at: F.struct(at.alias("at"), F.col("length").alias("length")))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return scanned.drop("candidates").join(hits, "digest", "left")


def text_digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``digest``, ``n_words``, ``n_hit`` words inside benchmark windows, ``items`` found, ``contaminated``.

    A document is contaminated if at least a twentieth of its words, and at least one, lie inside
    benchmark windows. See :func:`benchmark_hits` for nulls and empty texts.
    """
    def cover(so_far: Column, hit: Column) -> Column:
        end = hit["at"] + hit["length"]
        new = F.greatest(end - F.greatest(so_far["end"], hit["at"]), F.lit(0))
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["words"] + new).alias("words"))

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    n_hit = F.coalesce(F.aggregate("hits", nothing, cover)["words"], F.lit(0)).cast("long")
    return benchmark_hits(docs, benchmark).withColumn("n_hit", n_hit).select(
        "doc_id", "digest", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<long>")).alias("items"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    quoting = contamination(docs, benchmark).filter("contaminated").select(F.col("digest").alias("__digest")).distinct()
    return docs.join(stored(quoting, "contaminated"), text_digest(docs["text"]) == F.col("__digest"), "left_anti")


def contamination_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents in ``folder``."""
    found = contamination(documents(spark, folder), read(spark, folder, "benchmark", BENCHMARK_COLUMNS))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")

"""Drawing documents that resemble a target corpus, by importance resampling.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of its share in the target over its share in
all documents, and a document's weight is the sum of gains over its runs. Seeded Gumbel noise is added, so that taking the
highest scores draws documents without replacement in proportion to their importance.

Scores are put in order by parallel sorting with regular sampling. Each partition is sorted where it is, evenly spaced
rows of these runs give the splitters, the segments between splitters are exchanged and merged, and the counts of the
segments before a row's own turn its place into an exact rank. Segments beyond the drawn number are never exchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import BENCHMARK_COLUMNS, documents, read, stored

_FULL = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over the bytes ``data[starts[i]:ends[i]]``, for many stretches at once."""
    state, rows, k = crc ^ _FULL, np.arange(len(crc)), 0
    rows = rows[ends > starts]
    while len(rows) > 16:
        now = state[rows]
        state[rows] = _TABLE[(now ^ data[starts[rows] + k]) & 255] ^ (now >> 8)
        k += 1
        rows = rows[ends[rows] - starts[rows] > k]
    for i in rows.tolist():
        state[i] = zlib.crc32(data[starts[i] + k:ends[i]], int(state[i] ^ _FULL)) ^ 0xFFFFFFFF
    return state ^ _FULL


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end. No word crosses the bounds of its text."""
    inside = hashing.ALPHANUMERIC.is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def buckets_of(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1 to ``longest`` words, for some texts at a time.

    Yields the number of the first text, the run length, the bucket of every run, and the bounds of each text's runs. Words are
    lower-cased (A-Z) and joined by one space; a run's bucket is the CRC-32 of its UTF-8 bytes, modulo ``buckets``.
    """
    for row, data, bounds in hashing.blocks(texts):
        data = _LOWER[data]
        starts, ends = word_spans(data, bounds)
        words = np.searchsorted(starts, bounds)
        last = np.repeat(words[1:], np.diff(words))
        crc, first = np.zeros(len(starts), np.uint32), np.arange(len(starts))
        for length in range(1, longest + 1):
            if length > 1:
                whole = first + length <= last[first]
                crc, first = crc[whole], first[whole]
                space = np.zeros(len(first), np.int64)
                crc = extend_crc(crc, np.array([32], np.uint8), space, space + 1)
            at = first + length - 1
            crc = extend_crc(crc, data, starts[at], ends[at])
            yield row, length, crc % np.uint32(buckets), np.searchsorted(first, words)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task sends one sum for a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found, _ in buckets_of(batch.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "runs": pa.array(total[used], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight``, the sum of their gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, weight = np.zeros((3, len(batch)), np.int64)
            for row, length, found, bounds in buckets_of(batch.column("text"), longest, len(gains)):
                texts = slice(row, row + len(bounds) - 1)
                total = np.concatenate([[0], np.cumsum(gains[found])])
                weight[texts] += total[bounds[1:]] - total[bounds[:-1]]
                runs[texts] += np.diff(bounds)
                if length == 1:
                    words[texts] = np.diff(bounds)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(words), "n_features": pa.array(runs), "weight": pa.array(weight)})

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, key: Column) -> Column:
    """Thousandths of a standard Gumbel variable that the seed and the key decide, rounded down."""
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def segments_of(low: np.ndarray, key: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many splitters lie at or before each (low, key) pair; splitters are sorted pairs."""
    start, end = np.zeros(len(low), np.int64), np.full(len(low), len(splitters))
    while (open_ := start < end).any():
        middle = np.where(open_, (start + end) // 2, 0)
        before = (splitters[middle, 0] < low) | ((splitters[middle, 0] == low) & (splitters[middle, 1] <= key))
        start, end = np.where(open_ & before, middle + 1, start), np.where(open_ & ~before, middle, end)
    return start


def first_ranks(rows: DataFrame, order: str, key: str, percent: int, samples: int = 64) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the first ``percent`` of all rows by ``order`` and ``key``, ascending; null for the others.

    Both columns are whole numbers; rows where ``order`` is null don't take part, and a null ``key`` comes last. Each
    sorted partition gives ``samples`` evenly spaced rows to the driver and there are as many segments as partitions.
    """
    pair = [F.col(order), F.coalesce(key, F.lit(2**63 - 1))]
    runs = stored(
        rows.withColumns({"_low": pair[0], "_key": pair[1]}).sortWithinPartitions(F.col("_low").asc_nulls_last(), "_key").withColumn(
            "_run", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id().bitwiseAND(2**33 - 1)), "sorted-runs")
    part = runs.filter("_low is not null")
    sizes = part.groupBy("_run").agg(F.count("*").alias("_size"))
    step = F.ceil(F.col("_size") / samples)
    sampled = sorted((r._low, r._key) for r in part.join(sizes, "_run").filter(F.col("_place") % step == 0).select("_low", "_key").collect())
    splitters = np.array(sampled[samples::samples], np.int64).reshape(-1, 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_low", "_key"))
            yield batch.append_column("_segment", pa.array(segments_of(low, keys, splitters), pa.int64()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in part.schema.fields)
    placed = part.mapInArrow(place, f"{columns}, _segment long")
    counts = sorted((r._segment, r["count"]) for r in placed.groupBy("_segment").count().collect())
    total = sum(n for _, n in counts)
    drawn, before, starts = percent * total // 100, 0, []
    for segment, n in counts:
        starts.append((segment, before))
        before += n
    ahead = [s for s in starts if s[1] < drawn]
    edge = ahead[-1][0] if ahead else -1

    merged = Window.partitionBy("_segment").orderBy("_low", "_key", "_run", "_place")
    offsets = rows.sparkSession.createDataFrame(ahead, "_segment long, _before long")
    exact = placed.filter(F.col("_segment") <= edge).withColumn("_inside", F.row_number().over(merged)).join(
        F.broadcast(offsets), "_segment").withColumn("_rank", F.col("_before") + F.col("_inside"))
    ranked = exact.select(*rows.columns, F.when(F.col("_rank") <= drawn, F.col("_rank")).alias("rank"))
    undrawn = placed.filter(F.col("_segment") > edge).unionByName(runs.filter("_low is null"), allowMissingColumns=True)
    return ranked.unionByName(undrawn.select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, the likelier the more they resemble ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``; those not drawn have no rank. Equal
    scores go by ``doc_id``. Null and empty texts have no words and weight 0. Repeated rows get the same score and ranks of their
    own. Other columns are ignored; without documents the result is empty, and an empty target makes all gains depend
    on the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = weighted(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
    order = F.when(F.col("n_words") >= least_words, -F.col("score"))
    return first_ranks(scored.withColumn("order", order), "order", "doc_id", percent).select(
        "doc_id", "n_features", "weight", "score", "rank")


def importance_at(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents in ``folder``, drawn by their likeness to the benchmark items."""
    return resampled(documents(spark, folder), read(spark, folder, "benchmark", BENCHMARK_COLUMNS))

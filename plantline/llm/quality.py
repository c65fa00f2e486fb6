"""Document quality by nearest-neighbour voting in a latent-semantic space.

Terms describe how a text is written and what it says: runs of three character kinds (capital, small
letter, digit, space, each punctuation mark), words that repeat the word before them, and the words themselves,
hashed. Terms weigh more the fewer of all documents have them. Weighted term counts of a bounded sample of
labelled documents are reduced to a few latent dimensions by a singular value decomposition. Those labelled vectors are broadcast; every document is projected into the same space and
compared with all of them, in blocks, and its nearest neighbours vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import LABEL_COLUMNS, documents, read

TERMS = 2048
WORD_TERMS = 4096
#: Style terms, the share of repeated words, word terms.
ALL_TERMS = TERMS + 1 + WORD_TERMS
DIMENSIONS = 48
NEIGHBOURS = 15
#: Makes a text of nothing but repeated words as long a vector as its other terms do.
REPEAT_WEIGHT = 60


def _kinds() -> np.ndarray:
    kinds = np.arange(256, dtype=np.uint32)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91] = 2
    kinds[48:58] = 3
    return kinds


KINDS = _kinds()


def term_weights(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the weights of its terms: damped frequencies per thousand characters.

    The term after those of style is the share of words that repeat the word before them.
    """
    for _, data, bounds in hashing.blocks(texts, 1 << 18):
        kinds = KINDS[data]
        runs = ((kinds[:-2] << 16 | kinds[1:-1] << 8 | kinds[2:]) * np.uint32(2654435761)) >> np.uint32(21)
        words, ends = hashing.hash_words(data, bounds, hashing.SPACED)
        plain, stops = hashing.hash_words(data, bounds, hashing.ALPHANUMERIC)
        slots = (plain % np.uint64(WORD_TERMS)).astype(np.int64)
        for start, end, first, last, begin, stop in zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:], stops[:-1], stops[1:], strict=True):
            weights = np.zeros(ALL_TERMS, np.float32)
            counts = np.bincount(runs[start:max(start, end - 2)], minlength=TERMS)
            weights[:TERMS] = np.log1p(counts * (1000 / max(end - start, 1)))
            repeats = np.count_nonzero(words[first + 1:last] == words[first:max(first, last - 1)])
            weights[TERMS] = REPEAT_WEIGHT * repeats / max(last - first, 1)
            weights[TERMS + 1:] = np.log1p(np.bincount(slots[begin:stop], minlength=WORD_TERMS) * (1000 / max(end - start, 1)))
            yield weights


@dataclass
class Neighbours:
    """Labelled documents as unit vectors of a latent-semantic space, and the way into that space."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest neighbours."""
        if len(self.labels) == 0:
            return np.full(len(weights), 0.5)
        near = _unit(_balanced(weights, self.rarity) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(float) ** 4
        return np.clip((votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _balanced(weights: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Term weights times their rarity, with style and words counting equally in each document."""
    terms = weights * rarity
    for part in (terms[:, :TERMS + 1], terms[:, TERMS + 1:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-12)
    return terms


def _main_axes(terms: np.ndarray) -> np.ndarray:
    """The strongest right singular vectors, by subspace iteration: no matrix of terms by terms is needed."""
    axes = np.random.default_rng(3).standard_normal((terms.shape[1], 2 * DIMENSIONS)).astype(np.float32)
    for _ in range(12):
        axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
    _, strength, turn = np.linalg.svd(terms @ axes, full_matrices=False)
    return axes @ turn[:DIMENSIONS][strength[:DIMENSIONS] > 1e-4 * strength[0]].T


def fit(weights: np.ndarray, labels: np.ndarray, rarity: np.ndarray) -> Neighbours:
    """Build the latent space from labelled term weights (rows: documents) and the rarity of each term."""
    if len(labels) == 0:
        return Neighbours(rarity, np.zeros((ALL_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    terms = _balanced(weights, rarity)
    projection = _main_axes(terms)
    return Neighbours(rarity, projection, _unit(terms @ projection), labels.astype(float))


def term_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each term over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(ALL_TERMS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for weights in term_weights(batch.column("text")):
                found[:-1] += weights > 0
                found[-1] += 1
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": terms, "documents": found[terms]})

    counted = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    found = np.zeros(ALL_TERMS + 1)
    found[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)


def _label_sample(labels: DataFrame, learn_from: Column | None, size: int) -> DataFrame:
    """At most ``size`` labelled ids in a fixed random order, one label for each."""
    rows = labels.filter("quality in (0, 1)")
    if learn_from is not None:
        rows = rows.filter(learn_from)
    return rows.groupBy("doc_id").agg(F.max("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = 3000) -> Neighbours:
    """Fit the classifier on at most ``sample`` labelled documents, restricted to rows where ``learn_from`` holds.

    Labels other than 0 and 1 are ignored. Without any labelled document every score is 0.5.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Most terms are missing in most documents: only the others are sent, as places and weights.
            terms = [np.flatnonzero(row).astype(np.int32).tobytes() + row[row != 0].tobytes() for row in term_weights(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"), "terms": pa.array(terms, pa.binary())})

    chosen = F.broadcast(_label_sample(labels, learn_from, sample))  # at most ``sample`` rows
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text").mapInArrow(
        weigh, "doc_id long, label int, terms binary").groupBy("doc_id").agg(
        F.first("label").alias("label"), F.min("terms").alias("terms")).orderBy("doc_id").toArrow()
    data, bounds = hashing.binary_bytes(rows["terms"])
    weights = np.zeros((len(rows), ALL_TERMS), np.float32)
    for row, start, end in zip(weights, bounds[:-1], bounds[1:], strict=True):
        half = (start + end) // 2
        row[data[start:half].view(np.int32)] = data[half:end].view(np.float32)
    return fit(weights, rows["label"].to_numpy().astype(float), term_rarity(docs))


def score(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Score the whole text of every document: ``row`` (its columns) and ``score`` (0 to 1, higher is better).

    Only the text is looked at. Null and empty texts have no terms and get the share of good
    documents among arbitrary neighbours; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, scores, block = batch.column("row"), [], []
            for weights in term_weights(row.field("text")):
                block.append(weights)
                if len(block) == 512:
                    scores.append(shared.value.score(np.stack(block)))
                    block = []
            if block:
                scores.append(shared.value.score(np.stack(block)))
            yield pa.RecordBatch.from_pydict({"row": row, "score": np.concatenate([np.zeros(0), *scores])})

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(apply, rows.schema)


def held_out() -> Column:
    """Documents never learned from, so that their labels measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    Without any labelled document nothing is known against a text, so all documents stay.
    """
    model = train(docs, labels, ~held_out())
    if len(model.labels) == 0:
        return docs
    return score(docs, model).filter(F.col("score") >= threshold).select("row.*")


def quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents in ``folder``, learned from three quarters of the labels."""
    docs = documents(spark, folder)
    model = train(docs, read(spark, folder, "labels", LABEL_COLUMNS), ~held_out())
    return score(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

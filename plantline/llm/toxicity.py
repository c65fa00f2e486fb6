"""Toxic spans and document toxicity from a linear-chain conditional random field.

Each word is tagged toxic or clean, by the word itself and by the tags of its neighbours. Labels exist for
whole documents only, so training words are tagged first: toxic are those that occur in
significantly many toxic documents and in hardly any clean one. The field is then fitted to these
tags. For a new text, the forward-backward recursions give every word's probability of being toxic; runs of
probable words are the offending spans, and the most probable word decides the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import LABEL_COLUMNS, documents, read

_AREA = 1 << 20
EVIDENCE = 26.0


@dataclass
class TagField:
    """A two-tag chain. ``features`` are sorted hashes; weights favour the tag toxic."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -8.0
    #: Weight of tag pairs: (clean, toxic), (toxic, clean), (toxic, toxic); (clean, clean) is 0.
    steps: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's position among the features, or their number if it is none."""
        if len(self.features) == 0:
            return np.zeros(hashes.shape, np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, at, len(self.features))

    def odds(self, places: np.ndarray) -> np.ndarray:
        """Each word's own odds of being toxic, before its neighbours count."""
        return np.exp(np.clip(self.bias + np.append(self.weights, 0.0)[places], -30, 30))

    def messages(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds. ``odds`` has a column for each text, longest first, and a row for each word."""
        to_toxic, to_clean, stay = np.exp(self.steps)
        forward, backward = odds.copy(), np.ones_like(odds)
        active = np.searchsorted(-lengths, -np.arange(len(odds)))  # texts longer than each position
        for t in range(1, len(odds)):
            n = active[t]
            last = forward[t - 1, :n]
            forward[t, :n] *= (to_toxic + stay * last) / (1 + to_clean * last)
        for t in range(len(odds) - 2, -1, -1):
            n = active[t + 1]
            ahead = odds[t + 1, :n] * backward[t + 1, :n]
            backward[t, :n] = (to_clean + stay * ahead) / (1 + to_toxic * ahead)
        return forward, backward

    def marginals(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic; ``bounds`` delimit the texts."""
        out = np.zeros(len(places))
        odds = self.odds(places)
        for texts, lengths in groups(bounds):
            grid, inside = lay_out(odds, bounds[texts], lengths)
            forward, backward = self.messages(grid, lengths)
            joint = forward * backward
            where = (bounds[texts] + np.arange(len(grid))[:, None])[inside]
            out[where] = (joint / (1 + joint))[inside]
        return out


def groups(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts with words, longest first, in groups that fit grids of bounded area; and their lengths."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        n = max(1, _AREA // int(lengths[order[0]]))
        yield order[:n], lengths[order[:n]]
        order = order[n:]


def lay_out(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put texts side by side: word t of text i at (t, i). Also says which cells hold words."""
    rows = np.arange(int(lengths[0]))[:, None]
    inside = rows < lengths
    return np.where(inside, values[np.minimum(starts + rows, len(values) - 1)], 1.0), inside


def toxic_words(words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The words that mark a text as toxic, learned from whole texts' labels.

    Rarer ones, of a less frequent language say, only stand out among toxic texts that no known word
    explains, so the search is repeated on those until nothing new turns up.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    marks, left = np.zeros(0, np.uint64), np.ones(len(toxic), bool)
    while (toxic & left).any():
        inside = left[text]
        sizes = np.where(left, np.diff(bounds), 0)[left]
        new = significant_words(words[inside], np.concatenate([[0], np.cumsum(sizes)]), toxic[left])
        if len(new) == 0:
            break
        marks = np.union1d(marks, new)
        left[text[np.isin(words, new)]] = False
    return marks


def significant_words(words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, evidence: float = EVIDENCE) -> np.ndarray:
    """The words tied to toxic texts by a log-likelihood ratio test.

    A word counts once for each text and once for each word it follows; the mean of both is its
    number of places. So neither copies of a text nor one text's favourite word weigh much. One in twenty of a
    word's places at most may be clean.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    bad = toxic[text]
    names = np.unique(words[bad])
    known = names[np.minimum(np.searchsorted(names, words), len(names) - 1)] == words

    def places(where: np.ndarray, least: int) -> np.ndarray:
        counts = []
        for partner in (text.astype(np.uint64), np.append(np.uint64(0), words[:-1])):
            word, other = words[where], partner[where]
            order = np.lexsort((other, word))
            word, other = word[order], other[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (other[1:] != other[:-1])
            counts.append(np.bincount(np.searchsorted(names, word[new]), minlength=len(names)))
        return np.where(np.minimum(*counts) >= least, np.add(*counts) / 2, 0)

    in_toxic, in_clean = places(bad, 3), places(known & ~bad, 0)
    share, base = in_toxic / np.maximum(in_toxic + in_clean, 1), min(max(toxic.mean(), 1e-9), 1 - 1e-9)
    ratio = 2 * (in_toxic * np.log(np.maximum(share, 1e-12) / base) + in_clean * np.log(np.maximum(1 - share, 1e-12) / (1 - base)))
    return names[(share >= 0.95) & (ratio >= evidence)]


def fit(words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, steps: int = 60) -> TagField:
    """Fit a field to labelled texts, given as word hashes and the bounds of each text's words."""
    if len(toxic) == 0 or not toxic.any():
        return TagField()
    marks = toxic_words(words, bounds, toxic)
    model = TagField(marks, np.ones(len(marks)))
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    places = model.places(words)
    tags = ((places < len(marks)) & toxic[text]).astype(float)
    used = np.flatnonzero(np.isin(text, np.unique(text[tags > 0])) | (text % 8 == 0))  # and an eighth of the rest
    places, tags, text = places[used], tags[used], text[used]
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1, [len(text)]])
    rate = np.full(len(marks) + 4, 0.5)
    past, size = np.zeros(len(rate)), np.zeros(len(rate))
    for step in range(steps):
        odds = model.odds(places)
        gap = tags.copy()
        pairs = np.zeros(3)
        for texts, lengths in groups(bounds):
            grid, inside = lay_out(odds, bounds[texts], lengths)
            forward, backward = model.messages(grid, lengths)
            where = bounds[texts] + np.arange(len(grid))[:, None]
            joint = forward * backward
            gap[where[inside]] -= (joint / (1 + joint))[inside]
            both = inside[1:]
            a, b = forward[:-1][both], (grid * backward)[1:][both]
            kinds = np.exp(model.steps)[:, None] * np.stack([b, a, a * b])
            now, then = tags[where[1:][both]], tags[where[:-1][both]]
            pairs += np.array([(1 - then) @ now, then @ (1 - now), then @ now]) - (kinds / (1 + kinds.sum(axis=0))).sum(axis=1)
        slope = np.bincount(places, gap, len(marks) + 1)[:-1]
        slope = np.concatenate([slope - 0.05 * model.weights, [gap.sum()], pairs - 0.5 * model.steps])
        past = 0.9 * past + 0.1 * slope
        size = 0.95 * size + 0.05 * slope**2
        move = rate * past / (1 - 0.9 ** (step + 1)) / (np.sqrt(size / (1 - 0.95 ** (step + 1))) + 1e-6)
        rate *= 0.97
        model = TagField(marks, model.weights + move[:len(marks)], model.bias + move[-4], model.steps + move[-3:])
    return model


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By blocks of texts: first text, word hashes, the byte each word starts at, bounds of texts in words."""
    for first, data, bounds in hashing.blocks(texts, 1 << 20):
        words, where, ends = hashing.locate_words(data, bounds, hashing.ALPHANUMERIC)
        yield first, words, where - np.repeat(bounds[:-1], np.diff(ends)), ends


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = 10_000,
          longest: int = 8000) -> TagField:
    """Fit the field on at most ``sample`` labelled documents of at most ``longest`` characters.

    ``learn_from`` restricts the labels learned from; labels other than 0 and 1 are ignored. Without
    toxic examples, every word counts as clean.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, words, _, ends in _words(batch.column("text")):
                rows += [words[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"), "words": pa.array(rows, pa.binary())})

    rows = labels.filter("toxic in (0, 1)")
    if learn_from is not None:
        rows = rows.filter(learn_from)
    chosen = rows.groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.length("text") <= longest)
    found = texts.select("doc_id", "label", "text").mapInArrow(extract, "doc_id long, label int, words binary").groupBy(
        "doc_id").agg(F.first("label").alias("label"), F.min("words").alias("words")).orderBy("doc_id").toArrow()
    words, bounds = hashing.binary_bytes(found["words"])
    return fit(words.view(np.uint64), bounds // 8, found["label"].to_numpy() == 1)


def tag(docs: DataFrame, model: TagField, span_threshold: float = 0.5) -> DataFrame:
    """Tag the whole text of every document.

    Returns ``row`` (the document's columns), ``score`` (0 to 1: the highest probability of any word
    to be toxic) and ``spans``: for each run of words with a probability of at least
    ``span_threshold`` its first ``word`` (numbered from 0), its number of ``words`` and the ``byte`` of the UTF-8 text at
    which it starts. Only the text is looked at. A text without words, empty or null, scores 0;
    repeated rows are tagged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("byte", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            scores, spans = np.zeros(len(row)), [[] for _ in range(len(row))]
            for first, hashes, where, words in _words(row.field("text")):
                chance = shared.value.marginals(shared.value.places(hashes), words)
                filled = np.flatnonzero(np.diff(words))
                if len(filled):
                    scores[first + filled] = np.maximum.reduceat(chance, words[filled])
                hot = np.flatnonzero(chance >= span_threshold)
                text = np.searchsorted(words, hot, "right") - 1
                for i, t in zip(hot.tolist(), text.tolist(), strict=True):
                    own, word = spans[first + t], i - int(words[t])
                    if own and own[-1]["word"] + own[-1]["words"] == word:
                        own[-1]["words"] += 1
                    else:
                        own.append({"word": word, "words": 1, "byte": int(where[i])})
            yield pa.RecordBatch.from_pydict({
                "row": row, "score": scores, "spans": pa.array(spans, pa.list_(span))})

    empty = F.array().cast("array<struct<word:bigint,words:bigint,byte:bigint>>")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.lit(0.0).alias("score"), empty.alias("spans"))
    return rows.mapInArrow(apply, rows.schema)


def held_out() -> Column:
    """Documents never learned from, so that their labels measure the tagger."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents in ``folder``, learned from two thirds of the labels."""
    docs = documents(spark, folder)
    model = train(docs, read(spark, folder, "labels", LABEL_COLUMNS), ~held_out())
    return tag(docs.select("doc_id", "text"), model).select("row.doc_id", "score", "spans").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")

"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

All ways to write a text as vocabulary pieces form a lattice. A segmentation's probability is
proportional to the product of its pieces' weights. Forward filtering sums the weights of all
paths to each position; backward sampling then walks from the end to the start and draws each
piece in proportion to the paths through it, which samples from the exact distribution over all segmentations.

No piece spans a pair of bytes that no piece contains, so texts fall apart into short independent units
at such pairs. The lattice of each different unit is built once for a block of texts and sampled for each of
its occurrences. Random numbers depend only on the seed, the row's key and the position in the
text, so a row is always segmented alike, wherever and how often it is computed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import documents

#: Log-weight of a byte piece, which only serves characters that the vocabulary lacks.
BYTE_WEIGHT = -25.0


class Vocabulary:
    """A model's pieces as bytes, in a trie. Spaces stand for the word mark."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: list[bytes] = []
        self.weights = np.full(model.get_piece_size(), -np.inf)
        for i in range(model.get_piece_size()):
            piece = b""
            if model.is_byte(i):
                piece = bytes([int(model.id_to_piece(i)[3:5], 16)])
                self.weights[i] = BYTE_WEIGHT
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                # Scores are merge ranks below zero; frequencies fall about as one over the rank.
                self.weights[i] = -sharpness * np.log(2.0 - model.get_score(i))
            self.pieces.append(piece)
        self.sizes = np.array([len(p) for p in self.pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self._build()

    def _build(self) -> None:
        rows: list[dict[int, int]] = [{}, {}]  # 0: no such piece, 1: the root
        ends: dict[int, int] = {}
        self.joined = np.zeros((256, 256), bool)
        self.byte_ids = np.zeros(256, np.int32)
        for i, piece in enumerate(self.pieces):
            if self.weights[i] == BYTE_WEIGHT:
                self.byte_ids[piece[0]] = i
                continue
            node = 1
            for byte in piece:
                if byte not in rows[node]:
                    rows[node][byte] = len(rows)
                    rows.append({})
                node = rows[node][byte]
            if piece:
                ends[node] = i
                own = np.frombuffer(piece, np.uint8)
                self.joined[own[:-1], own[1:]] = True
        self.trie = np.zeros((len(rows), 256), np.int32)
        for node, row in enumerate(rows):
            self.trie[node, list(row)] = list(row.values())
        self.ends = np.full(len(rows), -1, np.int32)
        self.ends[list(ends)] = list(ends.values())


@lru_cache(maxsize=2)
def vocabulary(path: str, sharpness: float) -> Vocabulary:
    return Vocabulary(path, sharpness)


class Lattice:
    """The lattices of many units side by side. Node k is the position before byte k of all units' bytes."""

    def __init__(self, words: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        n = len(data)
        unit_end = np.repeat(bounds[1:], np.diff(bounds)).astype(np.int32)
        at, nodes, starts, pieces, stops = np.arange(n, dtype=np.int32), np.ones(n, np.int32), [], [], []
        depth = 0
        while len(at):
            nodes = words.trie[nodes, data[at + depth]]
            depth += 1
            found = words.ends[nodes]
            hit = found >= 0
            starts.append(at[hit])
            stops.append(at[hit] + depth)
            pieces.append(found[hit])
            more = (nodes > 0) & (at + depth < unit_end[at])
            at, nodes = at[more], nodes[more]
        starts.append(np.arange(n, dtype=np.int32))
        stops.append(np.arange(1, n + 1, dtype=np.int32))
        pieces.append(words.byte_ids[data])
        start, last, piece = (np.concatenate(x) for x in (starts, stops, pieces))
        del starts, stops, pieces
        # A node that ends one unit begins the next, so edges are kept by their last byte instead.
        last -= 1
        depth_of = last - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.int32)[last]
        order = np.lexsort((last, depth_of))
        start, last, piece, depth_of = start[order], last[order], piece[order], depth_of[order]
        first = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
        waves = np.searchsorted(depth_of[first], np.arange(int(depth_of[-1]) + 2)) if len(first) else np.zeros(1, int)
        total = np.zeros(n)  # log of the weights of all paths that end with this byte
        begins = np.zeros(n + 1, bool)
        begins[bounds] = True
        chance = words.weights[piece]
        ends = np.append(first[1:], len(last))
        for a, b in zip(waves[:-1], waves[1:], strict=True):
            lo, hi = first[a], ends[b - 1]
            own = chance[lo:hi]
            own += np.where(begins[start[lo:hi]], 0.0, total[start[lo:hi] - 1])
            groups = first[a:b] - lo
            sizes = ends[a:b] - first[a:b]
            top = np.maximum.reduceat(own, groups)
            own -= np.repeat(top, sizes)
            np.exp(own, out=own)
            mass = np.add.reduceat(own, groups)
            total[last[first[a:b]]] = top + np.log(mass)
            own /= np.repeat(mass, sizes)
        # Cumulated within each node; the last edge always takes what is left.
        running = np.cumsum(chance)
        self.upto = running - np.repeat(running[first] - chance[first], ends - first)
        self.upto[ends - 1] = 2.0
        self.first = np.zeros(n, np.int64)
        self.first[last[first]] = first
        self.start, self.piece, self.begins = start, piece, begins


def encode(words: Vocabulary, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of every text in ``data``; ``keys`` seed the texts.

    Returns the piece ids of all texts and the bounds of each text's pieces.
    """
    filled = np.flatnonzero(np.diff(bounds))
    data = np.insert(data, bounds[filled], 32)  # every text begins with a word mark
    bounds = bounds + np.searchsorted(filled, np.arange(len(bounds)))
    if len(data) == 0:
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    cut = np.append(True, ~words.joined[data[:-1], data[1:]])
    cut[bounds[:-1][filled]] = True
    units = np.append(np.flatnonzero(cut), len(data))
    _, where, kind = np.unique(hashing.hash_pieces(data, units), return_index=True, return_inverse=True)
    sizes = np.diff(units)[where]
    ends = np.cumsum(sizes)
    lattice = Lattice(words, data[np.repeat(units[where] - (ends - sizes), sizes) + np.arange(ends[-1])],
                      np.concatenate([[0], ends]))

    text = np.searchsorted(bounds, units[:-1], "right") - 1
    key, origin = keys[text], bounds[text]
    shift = units[1:] - ends[kind]  # from a position in the lattice to one in the data
    unit, node = np.arange(len(kind)), ends[kind]
    steps = []
    while len(unit):
        place = (node + shift[unit] - origin[unit]).astype(np.uint64)
        draw = (hashing.mix(key[unit] ^ hashing.mix(place)) >> np.uint64(11)) * 2.0**-53
        edge = lattice.first[node - 1]
        late = np.flatnonzero(lattice.upto[edge] < draw)
        while len(late):
            edge[late] += 1
            late = late[lattice.upto[edge[late]] < draw[late]]
        steps.append((unit, lattice.piece[edge]))
        node = lattice.start[edge]
        more = ~lattice.begins[node]
        unit, node = unit[more], node[more]
    counts = np.zeros(len(kind), np.int64)
    for unit, _ in steps:
        counts[unit] += 1
    stops = np.cumsum(counts)
    ids = np.zeros(stops[-1], np.int32)
    for i, (unit, piece) in enumerate(steps):
        ids[stops[unit] - 1 - i] = piece
    return ids, np.concatenate([[0], stops])[np.searchsorted(units, bounds)]


def decode_bytes(words: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The UTF-8 texts that piece ids stand for, without the word mark at their start."""
    sizes = words.sizes[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = words.bytes[np.repeat(words.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
    cuts = ends[bounds].tolist()
    return [data[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 1, sharpness: float = 1.0) -> DataFrame:
    """Sample a segmentation of the whole text of every document.

    Returns ``row`` (its columns), ``ids``, and ``lossless``: whether the ids decode to the same text, which is
    checked on the spot.

    ``sharpness`` raises the pieces' weights to a power: at 0 all segmentations are equally likely, and the larger
    it is, the likelier are few and frequent pieces. Rows with the same ``doc_id`` and text are segmented alike.
    Null and empty texts have no pieces. Characters outside the vocabulary become byte pieces.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_file, sharpness)
        for batch in batches:
            row = batch.column("row")
            keys = hashing.mix(row.field("doc_id").fill_null(-1).to_numpy().view(np.uint64) ^ hashing.mix(np.array([seed], np.uint64)))
            for first, data, bounds in hashing.blocks(row.field("text"), 1 << 21):
                n = len(bounds) - 1
                ids, ends = encode(words, data, bounds, keys[first:first + n])
                texts = decode_bytes(words, ids, ends)
                raw = data.tobytes()
                same = [text == raw[a:b] for text, a, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "row": row.slice(first, n), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    "lossless": pa.array(same)})

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.array().cast("array<int>").alias("ids"), F.lit(True).alias("lossless"))
    return rows.mapInArrow(apply, rows.schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to encoded documents."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model_file, 1.0)
        for batch in batches:
            lists = batch.column("ids")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            for a in range(0, len(batch), 1000):
                b = min(a + 1000, len(batch))
                ids = lists.slice(a, b - a).flatten().to_numpy()
                texts = [text.decode() for text in decode_bytes(words, ids, bounds[a:b + 1] - bounds[a])]
                columns = {name: batch.column(name).slice(a, b - a) for name in batch.schema.names if name != "decoded"}
                yield pa.RecordBatch.from_pydict(columns | {"decoded": pa.array(texts, pa.string())})

    rows = encoded.withColumn("decoded", F.lit("")).select("*")
    return rows.mapInArrow(apply, rows.schema)


def model_path(tokenizers: str | None = None) -> str:
    """The piece model in the folder ``tokenizers``, by default the environment's TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces_at(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of all documents in ``folder``."""
    encoded = encode_pieces(documents(spark, folder).select("doc_id", "text"), model_path())
    return encoded.select("row.doc_id", F.size("ids").alias("n_ids"), "ids", "lossless")

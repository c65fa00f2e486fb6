"""Compressing vectors to short codes with learned codebooks (product quantization).

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in that part's
codebook. All arithmetic is on integers, so codes do not depend on the order in which tasks finish.

Nearest entries are found with a geometric near-neighbour access tree over each codebook. A node holds a few split
points and, for each of them, the range of distances to every subtree. By the triangle inequality, one distance from a
query to a split point rules out all subtrees whose range is too near or too far. Ranges and radii are rounded so that a
subtree goes only if everything in it is strictly farther than the best entry so far; ties are settled on exact
integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.storage import read, stored

EMBEDDING_COLUMNS = "vec_id long, embedding array<float>, label int"
#: Vector components are counted in units of one over this number, rounded down.
UNITS = 4096
#: Split points of a tree node.
SPLITS = 4
#: Relative slack for bounds on distances, wider than the rounding of a conversion, a root and a difference.
SLACK = 2.0**-49


@dataclass
class Node:
    """Split points (entry numbers), least and greatest distances from split i to subtree j, and the subtrees."""

    splits: list[int]
    near: np.ndarray
    far: np.ndarray
    children: list[Node | None]


def squares(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, exact."""
    apart = points - point
    return np.einsum("ij,ij->i", apart, apart)


def build_tree(entries: np.ndarray, members: np.ndarray) -> Node | None:
    """A tree over the entries numbered ``members``; its split points lie far from each other."""
    if len(members) == 0:
        return None
    distances = [squares(entries[members], entries[members[0]])]
    chosen = [0]
    while len(chosen) < min(SPLITS, len(members)):
        nearest = np.min(distances, axis=0)
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
        distances.append(squares(entries[members], entries[members[chosen[-1]]]))
    table = np.sqrt(np.array(distances, np.float64))
    owner = np.argmin(distances, axis=0)
    owner[chosen] = -1
    near, far = np.zeros((len(chosen),) * 2), np.full((len(chosen),) * 2, -np.inf)
    children = []
    for j, split in enumerate(chosen):
        below = np.flatnonzero(owner == j)
        children.append(build_tree(entries, members[below]))
        for i in range(len(chosen)):
            # A split point's own subtree is judged without the point, which has been compared by then.
            held = below if i == j else np.append(below, split)
            if len(held):
                near[i, j] = table[i, held].min() * (1 - SLACK)
                far[i, j] = table[i, held].max() * (1 + SLACK)
    return Node([int(members[c]) for c in chosen], near, far, children)


def nearest_entries(points: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """For every point the number of its nearest entry, the lower one of equals, and the squared distance to it."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    entry = np.full(len(points), len(entries))
    open_nodes = [(tree, np.arange(len(points)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        alive = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            kept = np.flatnonzero(alive[:, i])
            at = rows[kept]
            square = squares(points[at], entries[split])
            closer = (square < best[at]) | ((square == best[at]) & (split < entry[at]))
            best[at[closer]], entry[at[closer]] = square[closer], split
            distance = np.sqrt(square.astype(np.float64))
            radius = np.sqrt(best[at].astype(np.float64)) * (1 + SLACK)
            too_near = (distance * (1 - SLACK))[:, None] - node.far[i] > radius[:, None]
            too_far = node.near[i] - (distance * (1 + SLACK))[:, None] > radius[:, None]
            alive[kept] &= ~(too_near | too_far)
        for j, child in enumerate(node.children):
            left = rows[alive[:, j]]
            if child is not None and len(left):
                open_nodes.append((child, left))
    return entry, best


@dataclass
class Codebooks:
    """The entries of all parts: an integer array of shape (parts, entries, components of a part)."""

    entries: np.ndarray

    def trees(self) -> list[Node | None]:
        return [build_tree(part, np.arange(len(part))) for part in self.entries]

    def sha256(self) -> str:
        """The digest of all components as decimal numbers, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        numbers = bytes.fromhex(code)
        return [x / UNITS for part, i in zip(self.entries, numbers, strict=True) for x in part[i].tolist()]


def _matrix(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` components, and those vectors as rows of a matrix."""
    fits = np.equal(column.value_lengths().to_numpy(zero_copy_only=False), size)
    chosen = column.filter(pa.array(fits))
    return fits, chosen.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(chosen), size)


def counted(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector's components as whole units, without vectors that hold a gap.

    A vector goes if it is null or any component is null, infinite or not a number.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(whole).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * UNITS).cast("long")).alias("units"))


def fit_codebooks(units: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Learn codebooks from all vectors by Lloyd's method, starting from the vectors with the smallest ids.

    Each round assigns every part to its nearest entry and moves the entry to the mean of its parts, rounded down.
    An entry without parts stays. Tasks add up their own parts, so the driver sees one sum for each component of
    a codebook. The vector length is the most common one; with fewer vectors than ``entries``, codebooks are shorter.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells up to 256 entries apart")
    length = units.groupBy(F.size("units").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    size, width = length["size"], length["size"] // parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    fitting = units.filter(F.size("units") == size)
    widest = fitting.select(F.max(F.array_max(F.transform("units", lambda x: F.abs(x))))).first()[0] or 0
    if 4 * widest**2 * size >= 2**63:
        raise ValueError(f"a component of {widest / UNITS} is too large for exact distances")
    first = fitting.orderBy(F.col("vec_id").isNull(), "vec_id", "units").limit(entries).collect()
    books = Codebooks(np.array([row.units for row in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy())

    for _ in range(rounds):
        sums = fitting.select("units").mapInArrow(
            lambda batches, books=books: _sums(batches, books), "part int, entry int, place int, total long, members long")
        found = sums.groupBy("part", "entry", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")).collect()
        moved = books.entries.copy()
        for row in found:
            moved[row.part, row.entry, row.place] = int(row.total) // row.members
        books = Codebooks(moved)
    return books


def _sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Add up the parts assigned to each entry."""
    parts, entries, width = books.entries.shape
    trees = books.trees()
    totals, members = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
    for batch in batches:
        _, points = _matrix(batch.column("units"), parts * width)
        for p in range(parts):
            own = points[:, p * width:(p + 1) * width]
            entry, _ = nearest_entries(own, books.entries[p], trees[p])
            np.add.at(totals[p], entry, own)
            members[p] += np.bincount(entry, minlength=entries)
    part, entry = np.nonzero(members)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(np.repeat(part, width), pa.int32()), "entry": pa.array(np.repeat(entry, width), pa.int32()),
        "place": pa.array(np.tile(np.arange(width), len(part)), pa.int32()),
        "total": pa.array(totals[part, entry].ravel(), pa.int64()), "members": pa.array(np.repeat(members[part, entry], width), pa.int64())})


def encode(units: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance in units.

    Vectors of another length than the codebooks' have no code and no error.
    """
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        trees = books.trees()
        for batch in batches:
            fits, points = _matrix(batch.column("units"), parts * width)
            chosen, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
            for p in range(parts if entries else 0):
                chosen[:, p], square = nearest_entries(points[:, p * width:(p + 1) * width], books.entries[p], trees[p])
                error += square
            digits = iter(zip(chosen, error.tolist(), strict=True))
            rows = [(numbers.tobytes().hex(), square) for numbers, square in digits]
            found = iter(rows)
            code, distance = zip(*[next(found) if ok else (None, None) for ok in fits], strict=True) if len(fits) else ((), ())
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array(code, pa.string()), "error": pa.array(distance, pa.int64())})

    label = units.schema["label"].dataType.simpleString()
    return units.mapInArrow(codes, f"vec_id long, label {label}, code string, error long")


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks on all vectors and encode them: ``vec_id``, ``label``, ``code``, ``error`` and ``label_error``.

    ``label_error`` is the sum of errors over all vectors with the same label; null labels count as one. Vectors with
    gaps are left out (:func:`counted`), repeated rows are each encoded, other columns are ignored, and an
    empty table gives an empty result.
    """
    units = stored(counted(vectors), "vector-units")
    books = fit_codebooks(units, parts, entries, rounds)
    coded = stored(encode(units, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same")), "left").drop("same"), books


def vector_codes_at(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors in ``folder``, eight parts with sixteen entries each."""
    coded, books = compressed(read(spark, folder, "embeddings", EMBEDDING_COLUMNS))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))

"""Vector codes against a plain search over all entries, in exact integers."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from math import floor, isfinite

import numpy as np
import pytest

from plantline.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebook digest without a tree, arrays or Spark. Rows are (id, vector, label)."""
    kept = sorted((i, [floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, v, _ in kept:
                part = v[p * width:(p + 1) * width]
                members[nearest(books[p], part)[1]].append(part)
            for i, own in members.items():
                books[p][i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    out, by_label = {}, Counter()
    for i, v, label in kept:
        found = [nearest(books[p], v[p * width:(p + 1) * width]) for p in range(parts)]
        out[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
        by_label[label] += out[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, by_label[label]) for i, (code, error, label) in out.items()}, digest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_of_a_folder_equal_a_plain_search(spark, data_dir, folder):
    source = spark.read.schema("vec_id long, embedding array<float>, label int").parquet(f"{data_dir}/{folder}/embeddings.parquet")
    expected, digest = plain_codes([tuple(r) for r in source.collect()], 8, 16, 6)
    found = vector_codes.vector_codes_at(spark, f"{data_dir}/{folder}").collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-2, 3) / 4096 for _ in range(4)], rng.choice([1, 2, None])) for i in range(200)]
    rows += [(300, None, 1), (301, [0.0, None, 0.0, 0.0], 1), (302, [float("nan")] * 4, 2), (303, [float("-inf")] * 4, None)]
    df = spark.createDataFrame([(*r, "x", "y") for r in [*rows, (400, [1.0] * 3, None), rows[7]]], COLUMNS)
    coded, books = vector_codes.compressed(df, parts=2, entries=9, rounds=3)
    found = coded.collect()
    assert coded.columns == ["vec_id", "label", "code", "error", "label_error"]
    expected, digest = plain_codes([*rows, rows[7]], 2, 9, 3)
    assert len(found) == 202 and books.sha256() == digest
    for r in found:
        assert (r.code, r.error) == (expected[r.vec_id][:2] if r.vec_id != 400 else (None, None))
    assert len(books.decode(found[0].code)) == 4

    empty, _ = vector_codes.compressed(df.limit(0))
    assert empty.collect() == [] and empty.columns == coded.columns
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compressed(df, parts=3)
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compressed(spark.createDataFrame([(1, [1e30, 1.0], 1, "", "")], COLUMNS), parts=2)


@pytest.mark.parametrize("scale", [2, 1000, 2**27])
def test_tree_search_finds_the_lowest_nearest_entry(scale):
    rng = np.random.default_rng(scale)
    entries, points = rng.integers(-scale, scale, (200, 3)), rng.integers(-scale, scale, (3000, 3))
    entry, square = vector_codes.nearest_entries(points, entries, vector_codes.build_tree(entries, np.arange(200)))
    table = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (entry == table.argmin(axis=1)).all() and (square == table.min(axis=1)).all()

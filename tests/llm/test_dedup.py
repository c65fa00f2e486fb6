"""Exact, near and passage deduplication against brute force on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from plantline.llm import exact_dedup, near_dedup, passage_dedup
from plantline.llm.components import components
from plantline.llm.suffix_array import common_prefixes, suffix_array


def texts_with_edits(seed: int, families: int, copies: int, length: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(families):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(0, length // 8)):
                own[rng.randrange(length)] = f"w{rng.randrange(5000)}"
            out.append(" ".join(own))
    rng.shuffle(out)
    return out


def groups_by_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_exact_groups(docs):
    rows = [(5, "a b"), (3, "ab"), (4, " a  b"), (9, "a b"), (7, None), (6, ""), (8, "\n"), (2, "c")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs(rows)).collect()}
    assert found == {5: (4, 3, False), 3: (4, 3, False), 4: (4, 3, True), 9: (9, 1, True),
                     7: (8, 3, False), 6: (8, 3, False), 8: (8, 3, True), 2: (2, 1, True)}


def test_frequent_texts_are_grouped_like_others(docs):
    rows = [(i, "same text") for i in range(400)] + [(1000 + i, f"text {i // 2}") for i in range(400)]
    by_share = [sorted(exact_dedup.duplicate_groups(docs(rows), share).collect()) for share in (0.01, 0.9)]
    assert by_share[0] == by_share[1]
    assert sum(r.kept for r in by_share[0]) == 201


def test_exact_odd_rows(odd_docs, docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept.collect() if len(r.text or "") < 100) == [
        (3, 3), (4, 3), (5, 3), (6, 13), (10, 16)]
    assert exact_dedup.duplicate_groups(docs([])).count() == 0


@pytest.mark.parametrize(("words", "length"), [(2, 60), (5, 200)])
def test_near_groups_match_brute_force(docs, words, length):
    texts = dict(enumerate(texts_with_edits(words, 12, 14, length)))
    found = near_dedup.near_duplicates(docs(list(texts.items())), words, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_force(texts, words, 80)


def test_family_of_texts_just_below_the_threshold(docs):
    """A large family in which some texts are close to all others, but linked with none."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(330):
        own = list(base)
        for k in rng.sample(range(80), 3 if i % 3 else 7):
            own[k] = f"x{i}_{k}"
        texts[i] = " ".join(own)
    found = near_dedup.near_duplicates(docs(list(texts.items())), 2, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_force(texts, 2, 80)


def test_near_odd_rows(odd_docs, docs):
    rows = near_dedup.near_duplicates(odd_docs, 2).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group == {None: None, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    assert near_dedup.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_dedup.near_duplicates(docs([])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (100, 500, 900):
        both = rng.integers(0, 2**63, 2000 - shared, dtype=np.uint64)
        a, b = near_dedup.sketch(both[:1000]), near_dedup.sketch(both[1000 - shared:])
        assert abs(np.mean(a == b) - shared / (2000 - shared)) < 0.15
    assert (near_dedup.sketch(both[:1]) != near_dedup._EMPTY).all()


def test_components_of_a_long_chain(spark):
    n = 300
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, n + 1)} | {1001: 1000}


@pytest.mark.parametrize("symbols", [2, 4, 30])
def test_suffix_array(symbols):
    rng = np.random.default_rng(symbols)
    for n in (1, 2, 5, 50, 200):
        text = np.append(rng.integers(1, symbols + 1, n), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            assert shared[b] == next(i for i in range(n + 1) if text[a + i] != text[b + i])


def removed_by_force(rows: list[tuple[int, str]]) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda row: row[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        out[i] = (int(np.count_nonzero(gone & ~np.append(False, gone[:-1])[:len(gone)])), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("shard_segments", [0, 3, passage_dedup.SHARD_SEGMENTS])
def test_passages_match_brute_force(docs, shard_segments):
    rng = random.Random(5)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [noise(n) for n in (99, 100, 101, 250, 700)]
    rows = [(i, noise(rng.randrange(0, 300)) + rng.choice(shared) + noise(rng.randrange(0, 80)) + rng.choice(shared))
            for i in range(80)]
    rows += [(100, "ab" * 400), (101, "b" + "ab" * 300), (102, "z" * 99), (103, "z" * 500), (104, None), (105, ""), (106, rows[3][1]), rows[0], rows[9]]
    rng.shuffle(rows)
    found = {r.row.doc_id: (len(r.spans), bytes(r.kept)) for r in passage_dedup.remove_repeats(docs(rows), shard_segments).collect()}
    assert found == removed_by_force(rows)


def test_passage_odd_rows(odd_docs, docs):
    rows = passage_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = {r.row.doc_id: bytes(r.kept) for r in rows}
    assert kept[8] == b" end" or kept[8].endswith(b" end")
    assert kept[9] == b"x" and kept[1] == kept[2] == b""
    assert passage_dedup.remove_repeats(docs([])).count() == 0
    assert hashlib.sha256(kept[4]).hexdigest() == hashlib.sha256(b"one").hexdigest()

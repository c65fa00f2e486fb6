"""Importance resampling against a plain version that sorts all scores at once."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import pytest

from plantline.llm import importance


def plain_ranks(docs, items, percent=10, least=20, longest=1, buckets=10_000, seed=2024):
    """(features, weight, score, rank) of every (id, text), in order of the rows."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *runs(text)) for i, text in docs]
    corpus, target = Counter(b for _, _, own in found for b in own), Counter(b for text in items for b in runs(text)[1])
    s, t = sum(corpus.values()), sum(target.values())
    gains = [floor(1000 * log((target[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, own in found:
        weight = sum(gains[b] for b in own)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    order = sorted((-score, i) for i, words, _, _, score in rows if words >= least)
    ranks = {i: rank for rank, (_, i) in enumerate(order[:percent * len(order) // 100], 1)}
    return {i: (n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_of_a_folder_equal_one_plain_sort(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    items = [r.text for r in spark.read.parquet(f"{data_dir}/{folder}/benchmark.parquet").select("text").collect()]
    found = importance.importance_at(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(docs)
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_ranks(docs, items)


def test_odd_documents_and_longer_runs(spark, docs, odd_docs):
    target = spark.createDataFrame([(1, "word1 word2 word3"), (2, None)], "item_id long, text string")
    named = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    expected = plain_ranks([(r.doc_id, r.text) for r in named.collect()], ["word1 word2 word3"], 60, 1, 3, 97)
    found = importance.resampled(named, target, 60, 1, 3, 97)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    ranks = [r["rank"] for r in importance.resampled(odd_docs, target, 100, 0).collect()]
    assert sorted(ranks) == list(range(1, odd_docs.count() + 1))
    assert importance.resampled(odd_docs.limit(0), target).collect() == []
    assert importance.resampled(odd_docs, target.limit(0)).count() == odd_docs.count()


def test_ranks_are_exact_with_many_runs_and_ties(spark):
    rows = spark.range(5000, numPartitions=13).selectExpr("id", "if(id % 10 = 3, null, (id * 7919) % 23) as low")
    found = importance.first_ranks(rows, "low", "id", 30, samples=8).collect()
    order = sorted((r.low, r.id) for r in rows.collect() if r.low is not None)
    expected = {i: rank for rank, (_, i) in enumerate(order[:30 * len(order) // 100], 1)}
    assert len(found) == 5000 and {r.id: r["rank"] for r in found if r["rank"]} == expected

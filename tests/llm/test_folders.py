"""Reports over a whole folder of documents, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantline.llm import exact_dedup, near_dedup, passage_dedup, token_files


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def texts_of(spark, folder: str) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()}


def test_exact_copies(spark, folder):
    groups, digests = defaultdict(list), {}
    for i, text in texts_of(spark, folder).items():
        digests[i] = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups[digests[i]].append((-len(text or ""), i))
    found = exact_dedup.exact_duplicates_at(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
        i: (min(groups[d])[1], len(groups[d]), min(groups[d])[1] == i, d) for i, d in digests.items()}
    assert len(found) == len(digests)


def test_near_copies(spark, data_dir):
    sets, smallest = {}, {}
    for i, text in texts_of(spark, f"{data_dir}/sf0.001").items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()
        smallest[i] = i
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_dedup.near_duplicates_at(spark, f"{data_dir}/sf0.001").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


def test_repeated_passages(spark, folder):
    seen, expected = set(), {}
    for i, text in texts_of(spark, folder).items():
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 99):
            string = hash(data[k:k + 100])
            if string in seen:
                gone[k:k + 100] = True
            seen.add(string)
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        expected[i] = (len(data), len(data) - len(kept), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(kept).hexdigest())
    found = passage_dedup.repeated_passages_at(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_token_ids(spark, folder, tokenizers):
    plain = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    start, expected = 0, {}
    for i, text in texts_of(spark, folder).items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = token_files.token_files_at(spark, folder).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected

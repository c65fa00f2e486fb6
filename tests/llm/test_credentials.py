"""Credential spans. All credentials here are made up for these tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from plantline.llm import credentials

NAMES = r"(password|passwd|secret|token|api_?key)"


def plain_base(text):
    found = []
    for m in re.finditer(NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, m.end()))
    for number, pattern, least in ((1, r"AKIA[A-Z0-9]+", 16), (2, r"[0-9a-f]+", 32)):
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [f"{('assign', 'access', 'hex')[kind]}:{s}:{e}" for s, kind, e in sorted(found)]


def spans(spark, docs, *texts):
    rows = credentials.credential_spans(docs(list(enumerate(texts)))).orderBy("doc_id").collect()
    return [[(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strong_findings_of_a_folder(spark, data_dir, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    found = credentials.credentials_at(spark, f"{data_dir}/{folder}").collect()
    assert len(found) == len(texts)
    for r in found:
        base = plain_base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base)
        assert set(base) <= set(r.spans.split(","))


def test_strong_findings_follow_their_rules(spark, docs):
    texts = ["é𝄞 Password: 'abcdefgh' token:secret:abcdefghij", "AKIAAKIAAKIAAKI AKIA0123456789AB", "0" * 31 + " " + "a" * 32 + "B",
             "api_key==" + "x" * 300_000, "toKen='' paſſword=abcdefghi ſecret=abcdefghi", "passwd = abcdefg"]
    found = credentials.credential_spans(docs(list(enumerate(texts)))).collect()
    for r in found:
        strong = [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in credentials.KINDS[:3]]
        assert strong == plain_base(r.text)


def test_weak_parts_count_only_together(spark, docs):
    far = " plain words" * 60
    both, alone, apart, distant, address, known = spans(
        spark, docs,
        "host = db.example.org\nuser: mira\npwd: 'tulip7'", "pwd: 'tulip7' and more", "user: mira\n\npwd: tulip7", f"user: mira{far} pwd: tulip7",
        "see postgres://mira:tulip7@db.example.org/stock", "login=mira password=abcdefghijk")
    assert both == [("endpoint", "db.example.org"), ("identifier", "mira"), ("secret", "tulip7")]
    assert alone == apart == distant == []
    assert {("secret", "tulip7"), ("identifier", "mira")} <= set(address)
    assert known == [("identifier", "mira"), ("assign", "password=abcdefghijk")]


def test_weak_parts_equal_a_plain_search_of_pairs(spark, docs):
    lines = [f"{'user' if i % 3 else 'pin'}: value{i}" + " x" * (i * 37 % 190) + ("\n\n" if i % 11 == 5 else "\n") for i in range(400)]
    text = "".join(lines)
    secrets, others = ([m.span(1) for m in re.finditer(rf"{name}: (\S+)", text)] for name in ("pin", "user"))

    def near(secret, other):
        between = text[min(secret[0], other[0]):max(secret[0], other[0])]
        return abs(secret[0] - other[0]) <= 300 and "\n\n" not in between

    pairs = [(s, o) for s in secrets for o in others if near(s, o)]
    row = credentials.credential_spans(docs([(1, text)])).first()
    assert {(s.start, s.end) for s in row.spans} == {span for pair in pairs for span in pair}


def test_odd_documents(spark, odd_docs):
    found = credentials.credential_spans(odd_docs.withColumnRenamed("kept", "spans"))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "spans"]
    assert found.count() == odd_docs.count() and all(r.spans == [] for r in found.collect())
    assert credentials.credential_spans(odd_docs.limit(0)).collect() == []

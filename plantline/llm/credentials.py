"""Finding credentials in documents, also those whose parts only tell together.

Some strings give themselves away: a long value assigned to a secret's name, an access key id, a long run of hex digits. A short
password, a user name or a server address does not; each is harmless alone. Such weak candidates are linked across
the text: every secret opens a scope, the stretch of text around it up to the next blank line, and an interval join
finds the identifiers and endpoints in that scope. Weak candidates are reported only where complementary parts
meet, a secret with an identifier or an endpoint.

A credential never crosses documents, so all joins stay in the task that reads the text and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.storage import documents

#: Kinds of findings, in the order in which equal starts are listed. The first three need no other part.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
STRONG = 3

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Weak parts: a value behind a telling name (group 1), or the parts of an address that holds a login.
SECRET = re.compile(
    r"""(?<![a-z])(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|pin|credentials?|auth_?key|(?:api|access|secret|private)_?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"',;<>]{4,200})""", re.A)
IDENTIFIER = re.compile(
    r"""(?<![a-z])(?i:user(?:_?name|_?id)?|login|account|client_?id|key_?id|e-?mail)["']?\x20*[:=]\x20*["']?([^\s"',;<>]{2,200})""", re.A)
ENDPOINT = re.compile(
    r"""(?<![a-z])(?i:host(?:_?name)?|server|endpoint|url|database|db)["']?\x20*[:=]\x20*["']?([^\s"',;<>]{3,200})"""
    r"""|\b(?:https?|ftps?|sftp|ssh|ldaps?|smtps?|amqps?|redis|mongodb|mysql|postgres(?:ql)?)://[^\s"'<>]+""", re.A)
LOGIN = re.compile(r"://([^\s:/@\"'<>]{1,200}):([^\s/@\"'<>]{1,200})@([^\s/\"'<>]{1,200})")
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

#: Any text with a finding matches this; it is run on whole columns to pass by all others.
HINT = (r"""(?i:pass(word|wd|phrase|code)?|pwd|secret|token|pin|credentials?|key)["']?\x20*[:=]"""
        r"""|AKIA[A-Z0-9]|[0-9a-f]{32}|://[^\s:/@]+:[^\s/@]+@""")


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings that need no other part, each with start, kind number and end in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _covered(starts: np.ndarray, ends: np.ndarray, held: list[tuple[int, int, int]]) -> np.ndarray:
    """Which intervals overlap one in ``held``."""
    opened = np.sort([s for s, _, _ in held])
    closed = np.sort([e for _, _, e in held])
    return np.searchsorted(opened, ends) > np.searchsorted(closed, starts, "right")


def weak_spans(text: str, strong: list[tuple[int, int, int]], reach: int) -> list[tuple[int, int, int]]:
    """Weak candidates that meet a complementary part in a secret's scope, ``reach`` code points to either side."""
    logins = list(LOGIN.finditer(text))
    secrets = [m.span(1) for m in SECRET.finditer(text)] + [m.span(2) for m in logins]
    secrets = sorted({(s, e) for s, e in secrets} | {(s, e) for s, kind, e in strong if kind != 1})
    if not secrets:
        return []
    others = sorted({(*m.span(1), 4) for m in IDENTIFIER.finditer(text)} | {(*m.span(1), 4) for m in logins}
                    | {(s, e, 4) for s, kind, e in strong if kind == 1}
                    | {(*m.span(1 if m[1] else 0), 5) for m in ENDPOINT.finditer(text)} | {(*m.span(3), 5) for m in logins})
    if not others:
        return []
    breaks = np.array([-1, *(m.start() for m in BLANK_LINE.finditer(text)), len(text)])
    secret, other = np.array(secrets), np.array(others)
    block = np.searchsorted(breaks, secret[:, 0], "right")
    opens = np.maximum(secret[:, 0] - reach, breaks[block - 1])
    closes = np.minimum(secret[:, 0] + reach, breaks[np.minimum(block, len(breaks) - 1)])

    # Scopes are in order on both sides, so each holds one run of the other parts, sorted by where they start.
    first, last = np.searchsorted(other[:, 0], opens), np.searchsorted(other[:, 0], closes, "right")
    linked = last > first
    change = np.zeros(len(other) + 1, np.int64)
    np.add.at(change, first[linked], 1)
    np.add.at(change, last[linked], -1)
    reached = np.cumsum(change[:-1]) > 0

    found = [(s, 3, e) for s, e in secret[linked].tolist()] + [(s, kind, e) for s, e, kind in other[reached].tolist()]
    if strong:
        own = _covered(np.array([s for s, _, _ in found]), np.array([e for _, _, e in found]), strong) if found else []
        found = [span for span, known in zip(found, own, strict=True) if not known]
    return found


def credential_spans(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Add ``spans`` to every document: an array of (start, kind, end) in text order.

    Positions are code points, ends exclusive. Kinds are those of :data:`KINDS`. Weak findings that overlap a strong one are
    not repeated. Null and empty texts have no findings. All columns of ``docs`` are kept, but one named ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c != "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, 1 << 23, "_text"):
            texts = batch.column("_text")
            found: list[list[dict[str, object]]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, HINT).fill_null(False).to_numpy(zero_copy_only=False)).tolist():
                text = texts[i].as_py()
                strong = strong_spans(text)
                found[i] = [{"start": s, "kind": KINDS[kind], "end": e} for s, kind, e in sorted(strong + weak_spans(text, strong, reach))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])))],
                names=["_row", "spans"])

    rows = docs.select(F.struct(*kept).alias("_row"), F.col("text").alias("_text"))
    row_type = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(scan, f"_row {row_type}, spans array<struct<start: long, kind: string, end: long>>").select("_row.*", "spans")


def listed(spans: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credentials_at(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents of ``folder``: counts of each strong kind and where all findings lie."""
    found = credential_spans(documents(spark, folder).select("doc_id", "text")).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:STRONG]))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:STRONG]],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

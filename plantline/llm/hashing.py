"""Words of whole text columns as NumPy arrays of 64-bit hashes.

A text column's Arrow buffer already holds every UTF-8 byte in one array, so words are found and
hashed for many texts at once. Work goes in segments of bounded size, cut between words, so a very
long text needs no more memory per step than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18


class WordRule:
    """Which bytes belong to words. A-Z are lower-cased before hashing."""

    def __init__(self, word_bytes: np.ndarray):
        self.is_word = word_bytes
        values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
        values[65:91] = values[97:123]
        self.values = values


def _spaced() -> np.ndarray:
    table = np.ones(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = False
    return table


def _alphanumeric() -> np.ndarray:
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = True
    table[128:] = True
    return table


#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = WordRule(_spaced())
#: Runs of ASCII letters and digits and of any characters beyond ASCII.
ALPHANUMERIC = WordRule(_alphanumeric())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, _SEGMENT + 1)
            inverse = pow(_BASE, -1, 2**64)
            self.up = np.cumprod(np.concatenate([[_U(1)], np.full(size - 1, _BASE, np.uint64)]))
            self.down = np.cumprod(np.concatenate([[_U(1)], np.full(size - 1, inverse, np.uint64)]))
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the bounds of each text in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return binary_bytes(texts.fill_null(""))


def binary_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the bounds of each entry in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _cut(data: np.ndarray, bounds: np.ndarray, start: int, rule: WordRule) -> int:
    """The end of the segment that begins at ``start``: a text's end or a byte outside words."""
    n = len(data)
    end = start + _SEGMENT
    if end >= n:
        return n
    last = int(bounds[np.searchsorted(bounds, end, "right") - 1])
    if last > start:
        return last
    gaps = np.flatnonzero(~rule.is_word[data[start:end]])
    if len(gaps):
        return start + int(gaps[-1]) + 1
    stop = int(bounds[np.searchsorted(bounds, end, "right")])
    for at in range(end, stop, _SEGMENT):
        gaps = np.flatnonzero(~rule.is_word[data[at:min(at + _SEGMENT, stop)]])
        if len(gaps):
            return at + int(gaps[0]) + 1
    return stop


def _segment_words(data: np.ndarray, text_starts: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    inside = rule.is_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[text_starts] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[text_starts[text_starts > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers.upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.values[data] * up[:len(data)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def locate_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, the byte each starts at, and the bounds of each text's words."""
    starts, hashes, at = [], [], 0
    filled = bounds[:-1][np.diff(bounds) > 0]
    while at < len(data):
        end = _cut(data, bounds, at, rule)
        inner = filled[np.searchsorted(filled, at):np.searchsorted(filled, end)] - at
        s, h = _segment_words(data[at:end], inner, rule)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    where = np.concatenate(starts)
    return np.concatenate(hashes), where, np.searchsorted(where, bounds)


def hash_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and the bounds of each text's words."""
    hashes, _, words = locate_words(data, bounds, rule)
    return hashes, words


_EXACT = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)


def hash_pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash of every piece ``data[bounds[i]:bounds[i + 1]]``, capitals told from small letters."""
    out, i = [np.zeros(0, np.uint64)], 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + _SEGMENT, "right")) - 1)
        part, at = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        up, down = _powers.upto(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_EXACT[part] * up[:len(part)], out=total[1:])
        out.append(mix((total[at[1:]] - total[at[:-1]]) * down[at[:-1]]))
        i = j
    return np.concatenate(out)


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes from each position on."""
    n = len(data)
    up, down = _powers.upto(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_EXACT[data] * up[:n], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:n - length + 1])


def hash_symbols(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every stretch ``symbols[starts[i]:ends[i]]``; stretches may overlap."""
    up, down = _powers.upto(len(symbols))
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(mix(symbols.astype(np.uint64) + _U(1)) * up[:len(symbols)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes: first row, bytes, bounds."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def slices(batches: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text, to bound a step's memory."""
    for batch in batches:
        row, ends = 0, np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
            yield batch.slice(row, end - row)
            row = end


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for every run of ``k`` consecutive word hashes."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _U(0xD6E8FEB86659FD93)
        out += hashes[j:j + n]
    return mix(out)

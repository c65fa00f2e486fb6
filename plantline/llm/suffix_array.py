"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

A suffix is smaller or larger than the one after it. Leftmost smaller ones, where the kind changes,
cut the text into substrings. These are sorted and named, their order is settled by doubling the
number of names compared, and from them the order of all other suffixes follows in two linear passes. The
passes go bucket by bucket (suffixes with the same first symbol), so each step handles many
suffixes at once.
"""

from __future__ import annotations

import numpy as np

from plantline.llm import hashing


class _Buckets:
    """Suffixes waiting in each bucket, in the order in which they came."""

    def __init__(self, symbols: np.ndarray, count: int):
        self.symbols = symbols
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(count)]

    def add(self, suffixes: np.ndarray) -> None:
        if len(suffixes) == 0:
            return
        first = self.symbols[suffixes]
        order = np.argsort(first, kind="stable")
        first, suffixes = first[order], suffixes[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for symbol, part in zip(first[np.append(0, cuts)].tolist(), np.split(suffixes, cuts), strict=True):
            self.waiting[symbol].append(part)

    def take(self, symbol: int) -> np.ndarray:
        found, self.waiting[symbol] = self.waiting[symbol], []
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _induce(symbols: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, count: int) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order."""
    seeds = _Buckets(symbols, count)
    seeds.add(leftmost)
    larger_parts, smaller_parts = [], []
    buckets = _Buckets(symbols, count)
    for symbol in range(count):
        parts, now = [], buckets.take(symbol)
        while len(now):
            parts.append(now)
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            same = symbols[before] == symbol
            buckets.add(before[~same])
            now = before[same]
        larger_parts.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        before = seeds.take(symbol)
        before = before[before > 0] - 1
        buckets.add(before[~smaller[before]])
    buckets = _Buckets(symbols, count)
    for symbol in range(count - 1, -1, -1):
        parts, now = [], buckets.take(symbol)
        while len(now):
            parts.append(now)
            before = now[now > 0] - 1
            before = before[smaller[before]]
            same = symbols[before] == symbol
            buckets.add(before[~same])
            now = before[same]
        smaller_parts.append(np.concatenate(parts)[::-1] if parts else np.zeros(0, np.int64))
        before = larger_parts[symbol][::-1]
        before = before[before > 0] - 1
        buckets.add(before[smaller[before]])
    smaller_parts.reverse()
    smaller_parts[0] = np.array([len(symbols) - 1])
    return np.concatenate([part for pair in zip(larger_parts, smaller_parts, strict=True) for part in pair])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of ``symbols`` in order. The last symbol must be 0 and the only one."""
    n, count = len(symbols), int(symbols.max()) + 1
    if n == 1:
        return np.zeros(1, np.int64)
    # Equal neighbours have the kind of the next unequal pair.
    rises = symbols[:-1].astype(np.int32) - symbols[1:]
    known = np.where(rises != 0, np.arange(n - 1), n)
    following = np.minimum.accumulate(known[::-1])[::-1]
    smaller = np.append(rises[np.minimum(following, n - 2)] < 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    rough = _induce(symbols, smaller, leftmost, count)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = rough[is_leftmost[rough]]
    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    pieces = hashing.hash_symbols(symbols, leftmost, np.append(leftmost[1:] + 1, n))[number[order]]
    names = np.zeros(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.append(True, pieces[1:] != pieces[:-1]))
    width = 1
    while names.max() < len(names):
        ahead = np.zeros(len(names), np.int64)
        ahead[:-width] = names[width:]
        _, names = np.unique(names * (len(names) + 1) + ahead, return_inverse=True)
        names += 1
        width *= 2
    return _induce(symbols, smaller, leftmost[np.argsort(names)], count)


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in ``order``, by position in the text.

    Symbols must be below 512. If the symbols ahead of two neighbours are equal too, the suffixes from there on are neighbours
    that share one symbol more. So only the others are compared, and the rest is counted down from them.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[before[1:] - 1])
    padded = np.append(symbols, np.zeros(6, symbols.dtype)).astype(np.int64)
    sevens = sum(padded[i:n + i] << 9 * i for i in range(7))  # seven symbols are compared at once
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~follows & (before >= 0))
    ahead = 0
    while len(open_):
        differ = sevens[open_ + ahead] ^ sevens[before[open_] + ahead]
        done = differ != 0
        lowest = differ[done] & -differ[done]
        shared[open_[done]] = ahead + np.log2(lowest.astype(float)).astype(np.int64) // 9
        open_ = open_[~done]
        ahead += 7
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return shared[source] - (np.arange(n) - source)

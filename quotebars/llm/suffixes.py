"""Suffix arrays and an FM-index over numpy arrays; each works on one shard inside a task."""

from __future__ import annotations

import numpy as np


def suffix_array(first: np.ndarray, step: int, depth: int) -> np.ndarray:
    """Suffixes in order of at least their first ``depth`` symbols, by Larsson-Sadakane refinement.

    ``first`` orders each suffix by its first ``step`` symbols.  Each round
    sorts only the groups that are still tied, by the rank of the suffix
    that begins where the compared part ends, and so doubles that part.
    """
    n = len(first)
    order = np.argsort(first, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = first[order[1:]] != first[order[:-1]]
    heads = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)  # 0: beyond the end
    rank[order] = heads + 1
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(tied) and step < depth:
        suffixes = order[tied]
        group = rank[suffixes]
        key = group * (n + 1) + rank[np.minimum(suffixes + step, n)]
        by = np.argsort(key, kind="stable")
        suffixes, key, group = suffixes[by], key[by], group[by]
        order[tied] = suffixes
        fresh = np.append(True, key[1:] != key[:-1])
        place = np.maximum.accumulate(np.where(fresh, tied, 0))
        rank[suffixes] = place + 1
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return order


class FMIndex:
    """Backward search and location of phrases in a sequence of symbols from 1 on."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text, 1, len(text))
        self.last = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=largest + 1)))
        self.levels: list[tuple[int, int, np.ndarray]] = []
        column = self.last
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (column >> bit) & 1
            ranks = np.append(0, np.cumsum(ones))
            self.levels.append((bit, len(column) - int(ranks[-1]), ranks))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        sampled = order % self.SAMPLE == 0
        self.sampled, self.nth, self.positions = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the first ``end`` places of the last column."""
        start = np.zeros_like(end)
        for bit, zeros, ranks in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            end = np.where(one, zeros + ranks[end], end - ranks[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence of each row of ``phrases``."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1]:
            symbol = symbol[which]
            low, high = self.before[symbol] + self.rank(symbol, low), self.before[symbol] + self.rank(symbol, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        which = np.repeat(which, counts)
        row = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum()) if len(counts) else low
        position, steps, open_ = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            position[open_[done]] = self.positions[self.nth[row[done]]] + steps
            open_, row = open_[~done], row[~done]
            symbol = self.last[row]
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return which, position

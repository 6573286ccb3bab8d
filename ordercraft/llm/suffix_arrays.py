"""Enhanced suffix array of a set of short texts and its maximal repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """All suffixes of at least ``least`` bytes in ``texts``, sorted, with the length of
    the prefix that each shares with the one before it (``lcp``).

    Suffixes are ranked by their first 8 bytes, then by pairs of ranks: 16, 32 and so on
    until the longest text is covered.  The same ranks give the common prefixes."""

    def __init__(self, texts: list[bytes], least: int):
        joined = b"\xff".join(texts) + b"\xff" * 8  # no byte of UTF-8 text
        data = np.frombuffer(joined, np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.firsts = np.cumsum(sizes + 1) - sizes - 1
        n = len(data) - 8
        self.left = np.zeros(n, np.int64)  # bytes left in the suffix's own text
        for_text = np.repeat(np.arange(len(texts)), sizes + 1)[:n]
        self.left = self.firsts[for_text] + sizes[for_text] - np.arange(n)
        first = np.zeros(n, np.uint64)
        for k in range(8):
            first = first << np.uint64(8) | data[k : k + n]
        levels = [self._ranks(first)]
        span = 8
        while span < sizes.max(initial=0):
            ranks = levels[-1].astype(np.uint64)
            after = np.zeros(n, np.uint64)
            after[: max(0, n - span)] = ranks[span:] + np.uint64(1)
            levels.append(self._ranks(ranks << np.uint64(32) | after))
            span *= 2
        starts = np.flatnonzero(self.left >= least)
        self.order = starts[np.argsort(levels[-1][starts], kind="stable")]
        self.text = for_text[self.order]
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.maximum(a, b) < n
            same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
            step = same * (8 << k)
            a, b, shared = a + step, b + step, shared + step
        going = np.ones(len(a), bool)
        for _ in range(7):
            going &= data[np.minimum(a, n)] == data[np.minimum(b, n)]
            a, b, shared = a + going, b + going, shared + going
        limit = np.minimum(self.left[self.order[:-1]], self.left[self.order[1:]]) if len(self.order) > 1 else shared
        self.lcp = np.r_[0, np.minimum(shared, limit)] if len(self.order) else np.array([], np.int64)
        before = data[self.order - 1].astype(np.int64)
        whole = self.order == self.firsts[self.text]
        self.before = np.where(whole, -1 - np.arange(len(self.order)), before)

    @staticmethod
    def _ranks(keys: np.ndarray) -> np.ndarray:
        return np.unique(keys, return_inverse=True)[1].astype(np.uint32)

    def maximal_repeats(self, least: int) -> Iterator[tuple[int, int, int]]:
        """(length, low, high): the suffixes order[low:high] share a prefix of ``length``
        that cannot be extended to either side without losing an occurrence.

        A stack holds the open intervals of the common-prefix tree, longest on top.  An
        interval closes when a shorter common prefix follows; it is reported if the bytes
        before its suffixes differ."""
        if not len(self.order):
            return
        change = np.cumsum(np.r_[0, self.before[1:] != self.before[:-1]]).tolist()
        deep = np.flatnonzero(self.lcp >= least)
        open_intervals: list[tuple[int, int]] = []  # (length, low)
        previous = -2
        for at, length in zip(deep.tolist(), self.lcp[deep].tolist()):
            low = at - 1
            if at != previous + 1:
                yield from self._closed(open_intervals, 0, previous + 1, change)[0]
            found, low = self._closed(open_intervals, length, at, change, low)
            yield from found
            if not open_intervals or open_intervals[-1][0] < length:
                open_intervals.append((length, low))
            previous = at
        yield from self._closed(open_intervals, 0, previous + 1, change)[0]

    @staticmethod
    def _closed(open_intervals: list, length: int, high: int, change: list, low: int = 0) -> tuple[list, int]:
        found = []
        while open_intervals and open_intervals[-1][0] > length:
            size, low = open_intervals.pop()
            if change[high - 1] > change[low]:
                found.append((size, low, high))
        return found, low

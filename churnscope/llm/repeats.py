"""Equal stretches of integer sequences: ranks of all power-of-two factors, a suffix array and a wavelet matrix.

Several sequences lie end to end in one array, so that each step is a few numpy
operations for all of them. Ranks tell sequences apart: stretches of different
sequences are never equal.
"""

from __future__ import annotations

import numpy as np


class Factors:
    """``ranks[k][i] == ranks[k][j]`` tells whether the 2**k values from ``i`` and from ``j`` on are the same.

    A rank is the place of the first such suffix in the suffix array ``order``,
    so equal factors are neighbours there. The last level has no equal factors.
    Memory is 4 bytes a value and level, time O(n log n) a level; levels grow
    with the logarithm of the longest repeat.
    """

    def __init__(self, values: np.ndarray, sequence: np.ndarray):
        n = self.n = len(values)
        key = sequence.astype(np.int64) * (int(values.max(initial=0)) + 1) + values
        order = np.argsort(key, kind="stable").astype(np.int32)
        places, rank = np.arange(n, dtype=np.int32), np.full(n + 1, -1, dtype=np.int32)
        places, rank = self._regroup(key[order], order, places, rank)
        self.ranks, width = [rank], 1
        while len(places):
            start = order[places]
            key = rank[start].astype(np.int64) * (n + 1) + rank[np.minimum(start.astype(np.int64) + width, n)] + 1
            by_key = np.argsort(key)
            order[places] = start = start[by_key]
            places, rank = self._regroup(key[by_key], start, places, rank)
            self.ranks.append(rank)
            width *= 2
        self.order = order

    @staticmethod
    def _regroup(key: np.ndarray, start: np.ndarray, places: np.ndarray, rank: np.ndarray):
        """Ranks with the groups of equal ``key`` told apart, and the places still shared by several suffixes."""
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
        size = np.diff(first, append=len(key))
        rank = rank.copy()
        rank[start] = np.repeat(places[first], size)
        return places[np.repeat(size > 1, size)], rank

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values from ``i`` and from ``j`` on agree (``i`` differs from ``j``)."""
        i, j = i.astype(np.int64), j.astype(np.int64)
        start = i.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            step = (rank[np.minimum(i, self.n)] == rank[np.minimum(j, self.n)]).astype(np.int64) << k
            i, j = i + step, j + step
        return i - start

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values just before ``i`` and before ``j`` agree."""
        i, j = i.astype(np.int64), j.astype(np.int64)
        start = i.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            rank, a, b = self.ranks[k], i - (1 << k), j - (1 << k)
            step = ((a >= 0) & (b >= 0) & (rank[np.maximum(a, 0)] == rank[np.maximum(b, 0)])).astype(np.int64) << k
            i, j = i - step, j - step
        return start - i


class WaveletMatrix:
    """Finds the next larger value within any slice of an array, for many slices at a time."""

    def __init__(self, values: np.ndarray, limit: int):
        self.limit = limit
        self._zeros: list[np.ndarray] = []
        for bit in range(limit.bit_length() - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            self._zeros.append(np.concatenate(([0], np.cumsum(~one))).astype(np.int32))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value of ``[low, high)`` that is at least ``least``; ``limit`` where there is none."""
        least = np.minimum(least, self.limit)
        a, b, smaller = low, high, np.zeros(len(low), dtype=np.int64)
        bits = range(len(self._zeros) - 1, -1, -1)
        for bit, zeros in zip(bits, self._zeros):
            za, zb, one = zeros[a], zeros[b], (least >> bit) & 1 == 1
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = smaller < high - low
        a, b, left, value = low, high, smaller, np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(bits, self._zeros):
            za, zb = zeros[a], zeros[b]
            one = found & (left >= zb - za)
            left = left - np.where(one, zb - za, 0)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, self.limit)


def periodic_runs(values: np.ndarray, sequence: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Every maximal stretch that repeats with a period: rows of (start, end, smallest period), in order.

    A run has at least ``shortest`` (6 or more) values and two full periods.

    A run of period q equals itself q places on, so an aligned block inside its
    first part occurs again at distance q. With blocks of 2**k values, distances
    from 2**(k+1)-1 to 2**(k+2)-2 are searched: a window of twice the block,
    where its occurrences form a few progressions. Their distances are the
    candidate periods, each then extended as far as it holds.
    """
    if shortest < 6:
        raise ValueError("runs of fewer than 6 values need not hold an aligned block of two")
    factors, n = Factors(values, sequence), len(values)
    nothing = np.zeros((0, 3), dtype=np.int64)
    if len(factors.ranks) < 3:
        return nothing
    # Only suffixes whose first two values occur again can begin a block of interest.
    pairs = np.bincount(factors.ranks[1][:n], minlength=n)
    repeated = pairs[factors.ranks[1][factors.order]] > 1
    dense = np.concatenate(([0], np.cumsum(repeated)))
    places = WaveletMatrix(factors.order[repeated].astype(np.int64), n)
    blocks, distances = [], []
    for k in range(1, len(factors.ranks) - 1):
        width = 1 << k
        block = np.arange(0, n - width + 1, width, dtype=np.int64)
        rank = factors.ranks[k][block]
        size = np.bincount(factors.ranks[k][:n], minlength=n)[rank]
        block, low, size = block[size > 1], dense[rank[size > 1]], size[size > 1]
        high, last = low + size, np.full(len(block), -n, dtype=np.int64)
        # Blocks of two serve periods 1 and 2 too.
        least = block + (2 * width - 1 if k > 1 else 1)
        while len(block):
            at = places.successor(low, high, least)
            near = (at <= block + 4 * width - 2) & (at < n)
            block, low, high, last, at = block[near], low[near], high[near], last[near], at[near]
            blocks.append(block)
            distances.append(at - block)
            end = at.copy()
            dense_at = np.flatnonzero(at - last <= width // 2)
            if len(dense_at):
                # Close occurrences: the block itself has this period, and the others follow in equal steps.
                b, a, step = block[dense_at], at[dense_at], (at - last)[dense_at]
                count = (factors.ahead(a, a + step) + step - width) // step
                end[dense_at] = a + count * step
                # In the block's own periodic stretch all distances are multiples of the step.
                other = b + factors.ahead(b, b + step) + step < a + width
                count = np.where(other, np.minimum(count, (b + 4 * width - 2 - a) // step), 0)
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1
                blocks.append(np.repeat(b, count))
                distances.append(np.repeat(a - b, count) + nth * np.repeat(step, count))
            last, least = end, end + 1
    if not blocks:
        return nothing
    block, period = np.concatenate(blocks), np.concatenate(distances)
    start = block - factors.behind(block, block + period)
    end = block + period + factors.ahead(block, block + period)
    good = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[good], end[good], period[good]
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return np.stack((start, end, period), axis=1)[fresh]

"""An R-tree over group counts of token sets, for Jaccard range searches.

Hashing a set's tokens into groups and counting them makes the set a point.
Two sets share at most the sum, over the groups, of the smaller count. A node
keeps the largest count per group and the smallest set size below it, so the
same sum bounds what any of its sets can share with a query: whole branches
fall away before single sets are looked at.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 16
FAN = 8
#: Pairs of queries and nodes compared at a time.
FRONTIER = 200_000


def group_counts(tokens: np.ndarray) -> np.ndarray:
    """Tokens (64-bit hashes) per group."""
    return np.bincount((tokens >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.uint32)


def may_link(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these summed sizes can reach the similarity if they share so many tokens."""
    return 100 * shared >= percent * (sizes - shared)


class CountTree:
    """Packed R-tree of the points ``counts`` with set sizes ``sizes``."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = self._packed(counts, np.arange(len(counts)))
        self.levels = [(counts[self.order], sizes[self.order].astype(np.int64))]
        width = LEAF
        while len(self.levels[-1][0]) > 1:
            top, least = self.levels[-1]
            cut = np.arange(0, len(top), width)
            self.levels.append((np.maximum.reduceat(top, cut, axis=0), np.minimum.reduceat(least, cut)))
            width = FAN

    @staticmethod
    def _packed(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows so that neighbours are alike: halved again and again along the widest group."""
        out, waiting = [], [rows]
        while waiting:
            part = waiting.pop()
            if len(part) <= LEAF:
                out.append(part)
                continue
            own = counts[part]
            widest = int(own.var(axis=0).argmax())
            part = part[np.argsort(own[:, widest], kind="stable")]
            middle = max(LEAF, len(part) // 2 // LEAF * LEAF)
            waiting += [part[middle:], part[:middle]]
        return np.concatenate(out) if out else rows

    def search(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) that the bound cannot rule out."""
        found = []
        if not len(self.order):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        top = len(self.levels) - 1
        step = max(1, FRONTIER // max(1, len(self.levels[top][0])))
        waiting = []
        for first in range(0, len(counts), step):
            q = np.arange(first, min(len(counts), first + step))
            nodes = np.arange(len(self.levels[top][0]))
            waiting.append((top, np.repeat(q, len(nodes)), np.tile(nodes, len(q))))
        while waiting:
            level, q, node = waiting.pop()
            if len(q) > FRONTIER:
                waiting += [(level, q[FRONTIER:], node[FRONTIER:]), (level, q[:FRONTIER], node[:FRONTIER])]
                continue
            most, least = self.levels[level]
            shared = np.minimum(counts[q], most[node]).sum(axis=1, dtype=np.int64)
            good = may_link(shared, sizes[q] + least[node], percent)
            q, node = q[good], node[good]
            if level == 0:
                found.append((q, self.order[node]))
            elif len(q):
                width = LEAF if level == 1 else FAN
                below = node[:, None] * width + np.arange(width)
                inside = below < len(self.levels[level - 1][0])
                waiting.append((level - 1, np.repeat(q, width)[inside.ravel()], below.ravel()[inside.ravel()]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

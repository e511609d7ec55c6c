"""Near duplicates against brute force, on small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from churnscope.llm import near_duplicates as near
from churnscope.llm.count_tree import CountTree, group_counts, may_link


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {k: shingles(t) for k, t in rows}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {k: (len(s), find(k)) for k, s in sets.items()}


def made_up_rows():
    """Families of edited copies, a passage that many share, and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = [None, "", "  \n", "One two", "one TWO", "one two three four five", "x" * 5000]
    for family in range(12):
        base = [word() for _ in range(draw.choice([20, 60, 200]))] + passage * (family % 2)
        for copy in range(8):
            own = list(base)
            for _ in range(copy):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += texts[-3:]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [near.BLOCK, 3])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = made_up_rows()
    df = spark.createDataFrame([(k, t, "extra", 1) for k, t in rows], "doc_id long, text string, print string, size int")
    got = {r[0]: (r[1], r[2]) for r in near.near_duplicates(df).collect()}
    assert got == brute(rows)


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_pair_within_the_bound():
    draw = np.random.default_rng(5)
    sets = [draw.integers(0, 1 << 62, size=n, dtype=np.uint64) for n in draw.integers(1, 90, size=150)]
    sets += [np.concatenate((s[:-2], s[:1])) for s in sets[:60] if len(s) > 5]
    counts, sizes = np.stack([group_counts(s) for s in sets]), np.array([len(s) for s in sets])
    q, p = CountTree(counts, sizes).search(counts, sizes, 75)
    shared = np.minimum(counts[:, None], counts[None]).sum(axis=2, dtype=np.int64)
    want = np.argwhere(may_link(shared, sizes[:, None] + sizes[None], 75))
    assert sorted(zip(q.tolist(), p.tolist())) == sorted(map(tuple, want.tolist()))


def test_bound_holds_for_huge_sets():
    # All in one group, far more than 16 bits can count.
    counts = group_counts(np.arange(200_000, dtype=np.uint64))[None]
    sizes = np.array([200_000])
    query, point = CountTree(counts, sizes).search(counts, sizes, 75)
    assert (query.tolist(), point.tolist()) == ([0], [0])

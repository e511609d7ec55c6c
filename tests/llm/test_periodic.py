"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm.periodic import repeated_passages, run_report
from churnscope.llm.repeats import Factors, periodic_runs


def every_run(values, shortest=12):
    """(start, end, smallest period) of each maximal run, found by comparing with every shift."""
    found = {}
    for period in range(1, len(values) // 2 + 1):
        i = 0
        while i + period < len(values):
            j = i
            while j + period < len(values) and values[j] == values[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((a, b, q) for (a, b), q in found.items())


def fibonacci_word(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def some_sequence(draw):
    letters, n = draw.choice([1, 2, 2, 3, 5]), draw.choice([0, 1, 5, 13, 20, 40, 80, 150])
    values = [draw.randrange(letters) for _ in range(n)]
    if n and draw.random() < 0.7:
        period = draw.randint(1, max(1, n // 2))
        values = [values[i % period] for i in range(n)]
        for _ in range(draw.randint(0, 3)):
            values[draw.randrange(n)] = draw.randrange(letters)
    return fibonacci_word(n) if draw.random() < 0.2 else values


def test_runs_of_several_sequences_equal_a_full_search():
    draw = random.Random(1)
    for _ in range(600):
        sequences = [some_sequence(draw) for _ in range(draw.randint(1, 4))]
        shortest = draw.choice([6, 8, 12])
        sizes = [len(s) for s in sequences]
        expected = [(a + base, b + base, q) for base, s in zip(np.cumsum([0, *sizes]).tolist(), sequences)
                    for a, b, q in every_run(s, shortest)]
        flat = np.array([v for s in sequences for v in s], dtype=np.int64)
        found = periodic_runs(flat, np.repeat(np.arange(len(sizes)), sizes), shortest)
        assert [tuple(r) for r in found.tolist()] == expected


def test_factors_tell_how_far_suffixes_agree():
    values = np.array([1, 2, 1, 2, 1, 3, 1, 2, 1, 2])
    factors = Factors(values, np.zeros(10, dtype=np.int64))
    assert factors.ahead(np.array([0, 0, 5]), np.array([2, 6, 9])).tolist() == [3, 4, 0]
    assert factors.behind(np.array([5, 5]), np.array([10, 9])).tolist() == [0, 3]
    with pytest.raises(ValueError):
        periodic_runs(values, np.zeros(10, dtype=np.int64), 5)


def test_texts_with_and_without_runs(spark):
    # Made-up texts; the last one is long, and rows share ids.
    menu = "home  news\tshop "
    texts = [None, "", "  \n", "one two three", menu * 5 + "end", "la " * 12, "la " * 11, "é ü " * 30, "x y z " * 60_000, menu * 5 + "end"]
    rows = spark.createDataFrame([(i % 9, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_passages(rows).collect())
    assert found == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one two three"), (4, [(0, 15, 3)], "home news shop end"),
        (5, [(0, 12, 1)], "la"), (6, [], " ".join(["la"] * 11)), (7, [(0, 60, 2)], "é ü"),
        (8, [(0, 180_000, 3)], "x y z"), (0, [(0, 15, 3)], "home news shop end")])
    report = {r.doc_id: r for r in run_report(rows.where("doc_id > 2")).collect()}
    assert tuple(report[4])[:6] == (4, 1, 0, 15, 3, 5000)
    assert tuple(report[3])[:6] == (3, 0, None, None, None, None)
    assert run_report(rows.limit(0)).collect() == []
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in run_report(rows.select("doc_id", F.lit(None).alias("text"))).collect())

"""Shapley values from tree paths against all coalitions, and their sums against model outputs."""

import itertools
import math

import numpy as np
import pytest
from churnscope.operators.anomaly import average_path, complete_tree, total_path

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def points(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 4)).round(1)
    label = (x[:, 0] * x[:, 1] + x[:, 2] + draw.normal(size=300) / 3 > 0).astype(float)
    rows = [(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, label double").coalesce(2).cache()


def by_coalitions(output, row, background):
    """Shapley values by definition: every set of features taken from the row, the others from the background."""
    d, phi = len(row), np.zeros(len(row))
    worth = {}
    for n in range(d + 1):
        for chosen in itertools.combinations(range(d), n):
            mixed = background.copy()
            mixed[:, list(chosen)] = row[list(chosen)]
            worth[frozenset(chosen)] = output(mixed).mean()
    for i, (chosen, value) in itertools.product(range(d), list(worth.items())):
        if i not in chosen:
            n = len(chosen)
            phi[i] += (worth[chosen | {i}] - value) * math.factorial(n) * math.factorial(d - n - 1) / math.factorial(d)
    return phi


def test_complete_tree_keeps_path_lengths():
    # Made-up tree: the left way ends at once, the right one after two more splits.
    feature, threshold = np.array([0, -1, 1, -1, 0, -1, -1]), np.array([0.5, 0, 2.0, 0, 3.0, 0, 0])
    left, right, size = np.array([1, -1, 3, -1, 5, -1, -1]), np.array([2, -1, 4, -1, 6, -1, -1]), np.array([9, 4, 5, 1, 4, 3, 1])
    rows = np.array([[0.0, 9.0], [0.5, 1.0], [2.0, 2.0], [3.0, np.inf], [np.nan, np.nan]])
    want = np.array([1, 2, 3, 3, 3]) + average_path(np.array([4, 1, 3, 1, 1]))
    assert total_path([complete_tree(feature, threshold, left, right, size)], rows) == pytest.approx(want)

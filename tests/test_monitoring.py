"""Early warnings, drift and retention lists against brute force and stated laws."""

import datetime as dt

import numpy as np
import pytest

from churnscope.operators import ranking


def test_exact_quantiles_match_numpy(spark):
    # Made-up values: ties, one hot value, a constant, a column of nulls.
    rows = [(float(i * 7919 % 613) / 7, 5.0 if i % 3 else float(i), 2, None) for i in range(900)] + [(None, 1.0, 2, None)]
    df = spark.createDataFrame(rows, "a double, b double, c int, d double")
    probs = [0.0, 0.1, 0.5, 0.93, 1.0]
    got = {r["column_name"]: r for r in ranking.exact_quantiles(df, ["a", "b", "c", "d"], probs, slices=16).collect()}
    assert set(got) == {"a", "b", "c"}
    for i, c in enumerate("abc"):
        values = [r[i] for r in rows if r[i] is not None]
        assert got[c]["distinct_values"] == len(set(values))
        assert got[c]["quantiles"] == pytest.approx(np.quantile(values, probs))

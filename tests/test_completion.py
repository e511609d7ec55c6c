"""Chained imputation and clustering: laws on the customer table and on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnscope.operators.clustering import k_prototypes
from churnscope.operators.completion import fit_completion


def by_key(df):
    return {r.customer_id: r.asDict() for r in df.collect()}


def test_filling_odd_columns(spark):
    # Made-up rows: y is twice x, the word follows x's sign, one column is constant, one never known.
    rows = [(f"{i}", float(i - 20), None if i % 5 == 0 else 2 * (i - 20), None if i % 7 == 0 else "up" if i >= 20 else "down", 3, None)
            for i in range(40)]
    frame = spark.createDataFrame(rows, "customer_id string, x double, y int, word string, same int, never double")
    model = fit_completion(frame, frame.columns[1:])
    filled = by_key(model.transform(frame))
    for key, x, *_ in rows:
        assert abs(filled[key]["y"] - 2 * x) <= 3
        assert filled[key]["word"] == ("up" if x >= 0 else "down") or abs(x) < 6
        assert filled[key]["never"] is None
    # New rows may have gaps where training had none, and texts that it did not know.
    new = spark.createDataFrame([("n", None, 30, "sideways", None, None)], frame.schema)
    row = model.transform(new).first()
    assert 10 <= row.x <= 19 and row.same == 3 and row.word == "sideways"
    assert model.transform(frame.where("x > 99")).count() == 0
    assert fit_completion(frame.where("x > 99"), frame.columns[1:]).transform(new).first() == new.first()


def test_clusters_follow_groups_and_cost_never_rises(spark):
    draw = np.random.default_rng(5)
    # Made-up rows around three centres, told apart by number and by word; one has a gap.
    rows = [(f"{g}-{i}", float(draw.normal(10 * g, 1)), None if i == 0 else "abc"[g]) for g in range(3) for i in range(60)]
    frame = spark.createDataFrame(rows, "customer_id string, x double, word string")
    costs = []
    found = by_key(k_prototypes(frame, ["x"], ["word"], k=3, costs=costs))
    assert len(found) == 180 and all(a >= b for a, b in zip(costs, costs[1:]))
    assert len({(k[0], r["cluster"]) for k, r in found.items()}) == 3
    assert sum(r["cost"] for r in found.values()) == pytest.approx(costs[-1])
    same = k_prototypes(frame.withColumns({"x": F.lit(1.0), "word": F.lit("a")}), ["x"], ["word"], k=3)
    assert {r.cluster for r in same.collect()} == {0}
    assert k_prototypes(frame.where("x > 999"), ["x"], ["word"]).count() == 0

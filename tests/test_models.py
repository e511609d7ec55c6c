"""Preprocessing, parameter search, model choice and publishing."""

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import models
from churnscope.operators.donors import nearest_donors
from churnscope.plans import modelling
from churnscope.session import cut_lineage


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    return cut_lineage(modelling.modelling_frame(spark, small_dir))


def quick_preprocessor(train):
    return models.fit_preprocessor(train, age_trees=5, anomaly_trees=20)


@pytest.fixture(scope="module")
def fitted(customers):
    train = cut_lineage(modelling.with_folds(customers.where("split = 'train'")))
    return train, quick_preprocessor(train)


def test_donors_equal_a_full_search(spark):
    draw = np.random.default_rng(3)
    # Clustered places, some of them shared, and a few far from all others.
    places = np.round(np.concatenate([draw.normal(0, 0.01, (60, 2)), draw.normal(5, 1, (60, 2)), [[40, 40], [40, 41]]]), 2)
    rows = [(f"{i:03d}", float(x), float(y), float(draw.integers(1, 99)) if i % 3 else None) for i, (x, y) in enumerate(places)]
    frame = spark.createDataFrame([*rows, ("a", None, 1.0, None), ("b", None, None, 7.0)], "customer_id string, x double, y double, v double")
    model = nearest_donors(frame, "x", "y", "v", k=5)
    found = {r.customer_id: r.v for r in model.transform(frame).collect()}
    (mx, sx, *_), (my, sy, *_) = model.params["scales"]
    scaled = [(k, (x - mx) / sx, (y - my) / sy, v) for k, x, y, v in rows]
    for key, x, y, v in scaled:
        if v is None:
            near = sorted((round(math.hypot(x - a, y - b), 12), a, b, k, w) for k, a, b, w in scaled if w is not None)[:5]
            at_place = [w for d, *_, w in near if d == 0]
            v = np.mean(at_place) if at_place else sum(w / d for d, *_, w in near) / sum(1 / d for d, *_ in near)
        assert found[key] == pytest.approx(v)
    assert found["a"] == pytest.approx(model.params["mean"]) and found["b"] == 7.0


def test_preprocessing_yields_complete_features_and_reloads(customers, fitted, scratch):
    train, prep = fitted
    assert len(prep.features) == 38
    x = prep.transform(customers, scaled=True)
    rows = {r.customer_id: tuple(r) for r in x.collect()}
    assert len(rows) == customers.count()
    assert all(v is not None and not math.isnan(v) for r in rows.values() for v in r[-38:])
    prep.save(scratch)
    reloaded = models.PreprocessorModel.load(scratch).transform(customers, scaled=True)
    assert {r.customer_id: tuple(r) for r in reloaded.collect()} == rows
    # Other rows have no influence: changed test rows leave those of train as they were.
    changed = customers.withColumn("monthly_charge", F.when(F.col("split") == "test", 1).otherwise(F.col("monthly_charge")))
    again = {r.customer_id: tuple(r) for r in prep.transform(changed, scaled=True).where("split = 'train'").collect()}
    assert again.items() <= rows.items()


def test_training_rows_pass_the_preprocessing_once(fitted):
    train, prep = fitted
    known, afresh = (prep.transform(rows, training=True) for rows in (train, train.select("*")))
    assert "Join" in afresh._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in known._jdf.queryExecution().optimizedPlan().toString()
    want = {r.customer_id: r for r in afresh.collect()}
    for r in known.collect():
        assert r.asDict() == pytest.approx(want.pop(r.customer_id).asDict())
    assert not want


def test_folds_are_fitted_at_the_same_time(spark, small_dir, monkeypatch):
    together = threading.Barrier(3, timeout=120)

    class Guess:
        def score(self, rows):
            return rows.select("customer_id", "target", (F.col("tenure_months") / 100).alias("probability"))

    def fit(rows):
        together.wait()
        return Guess()

    monkeypatch.setattr(models, "train_classifier", fit)
    rows = {r.fold: r for r in modelling.cross_validate_auc(spark, small_dir, k=3).collect()}
    assert sorted(rows) == [-1, 0, 1, 2]
    assert rows[-1].rows == sum(rows[i].rows for i in range(3))
    assert rows[-1].roc_auc == pytest.approx(np.mean([rows[i].roc_auc for i in range(3)]))

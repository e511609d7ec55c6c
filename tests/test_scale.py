"""Operators over dense or wide data: exact results from work that stays bounded for each row."""
from itertools import combinations

from pyspark.sql import functions as F

from churnscope.operators import geo


def test_search_for_neighbours_starts_nearer_in_a_dense_city(spark):
    # Made-up places: a city of 900 within a kilometre, and two villages.
    places = [(f"k{i:04d}", 38.0 + (i // 30) * 0.0003, -121.0 + (i % 30) * 0.0003 + (i // 30) * 0.000001) for i in range(900)]
    places += [("v1", 39.0, -120.0), ("v2", 39.5, -120.0)]
    df = spark.createDataFrame(places, "customer_id string, lat double, lon double")
    radius = geo.uncrowded_radius(df, "lat", "lon", 1.0)
    assert 0 < radius < 1
    cubes = geo._with_cells(df, "lat", "lon", geo.chord(radius)).groupBy("_cx", "_cy", "_cz").count()
    assert cubes.agg(F.max("count")).first()[0] <= geo.FEW_PLACES
    found = {r["customer_id"]: r["neighbor_id"] for r in geo.nearest_other(df, "customer_id", "lat", "lon").collect()}
    assert found["v1"] == "v2" and found["v2"] == "v1" and len(found) == len(places)
    assert all(found[f"k{i:04d}"] in (f"k{i - 1:04d}", f"k{i + 1:04d}") for i in range(900))


def test_exploded_places_are_not_gathered_to_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(geo, "BROADCAST_PLACES", 2)
    places = spark.createDataFrame([(38.0 + i / 1000, -121.0) for i in range(9)], "lat double, lon double").repartition(3)
    near = geo.pairs_within(places.toDF("q_lat", "q_lon"), places.toDF("p_lat", "p_lon"), 0.12)
    assert near.count() == 9 + 2 * 8
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()

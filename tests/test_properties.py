"""Laws and brute-force checks for operators without a SQL statement."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.functions.columns import hash_uniform
from churnscope.operators import evaluation, features, geo, ranking, sampling, smoothing
from churnscope.plans import modelling, splits
from churnscope.streaming.inbox import InboxStream, upsert_latest


def _hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def test_radius_count_matches_brute_force_on_edge_cases(spark):
    # Made-up points: equal coordinates, 9.99 and 10.01 km apart, the
    # antimeridian, a pole and a lone point.
    pts = [("a", 10.0, 20.0), ("b", 10.0, 20.0), ("c", 10.0 + 9.99 / 111.195, 20.0),
           ("d", 10.0 + 10.01 / 111.195, 20.0), ("e", 0.0, 179.99), ("f", 0.0, -179.99),
           ("g", 89.999, 0.0), ("h", 89.999, 180.0), ("i", -45.0, 60.0), ("j", None, 1.0)]
    df = spark.createDataFrame(pts, "customer_id string, lat double, lon double")
    got = {r["customer_id"]: r["n"] for r in geo.count_within(df, "lat", "lon", df, 10.0, "n").collect()}
    for k, la, lo in pts:
        if la is None:
            assert got[k] is None
            continue
        want = sum(1 for _, la2, lo2 in pts if la2 is not None and _hav((la, lo), (la2, lo2)) <= 10.0)
        assert got[k] == want, k


def test_radius_count_in_a_dense_city(spark):
    draw = np.random.default_rng(9)
    # Made-up places: a city of two kilometres, its surroundings, and 500 customers at one address.
    city, around = draw.normal((34.0, -118.0), 0.01, (1500, 2)), draw.normal((34.0, -118.0), 0.15, (1500, 2))
    places = np.vstack([city, around, np.repeat([[34.05, -118.05]], 500, axis=0)]).round(5)
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(places)], "id long, lat double, lon double")
    got = geo.count_within(points, "lat", "lon", points, 10.0).orderBy("id").toPandas()["neighbors"]
    lat, lon = np.radians(places).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    assert (got == (2 * 6371 * np.arcsin(np.sqrt(half)) <= 10).sum(axis=1)).all()


def test_radius_count_is_the_same_without_broadcasts(spark, monkeypatch):
    # Made-up places on a grid, some of them shared.
    points = spark.createDataFrame([(i, 30 + i % 17 / 20, -120 + i % 13 / 20) for i in range(300)], "id int, lat double, lon double")
    count = lambda: geo.count_within(points, "lat", "lon", points, 10.0)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    want, few = sorted(count().collect()), plan(count())
    monkeypatch.setattr(geo, "BROADCAST_PLACES", 10)
    assert sorted(count().collect()) == want
    assert "strategy=broadcast" in few and "strategy=broadcast" not in plan(count())


def test_nearest_other_matches_brute_force(spark):
    rows = [(f"k{i:02d}", 30 + (i * 7919 % 97) / 40.0, -120 + (i * 104729 % 89) / 40.0) for i in range(60)]
    rows += [("k99", rows[0][1], rows[0][2])]  # a second customer at the same place
    df = spark.createDataFrame(rows, "customer_id string, lat double, lon double")
    got = {r["customer_id"]: (r["neighbor_id"], r["distance_km"])
           for r in geo.nearest_other(df, "customer_id", "lat", "lon").collect()}
    for k, la, lo in rows:
        best = min(((round(_hav((la, lo), (la2, lo2)), 9), k2) for k2, la2, lo2 in rows if k2 != k))
        assert got[k][0] == best[1], k
        assert abs(got[k][1] - best[0]) < 1e-6


def test_rank_by_uniform_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 3).alias("cls"))
    df = df.withColumn("u", hash_uniform("t", F.col("key")))
    a = ranking.rank_by_uniform(df.repartition(7), ["cls"], "u", "key", buckets=16).toPandas()
    b = ranking.rank_by_uniform(df.repartition(2), ["cls"], "u", "key", buckets=3).toPandas()
    pdf = df.toPandas().sort_values(["cls", "u", "key"])
    pdf["want"] = pdf.groupby("cls").cumcount()
    merged = pdf.merge(a, on=["key", "cls", "u"]).merge(b, on=["key", "cls", "u"], suffixes=("_a", "_b"))
    assert (merged["want"] == merged["rank_a"]).all() and (merged["want"] == merged["rank_b"]).all()


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(3000).select((F.col("id") * 7 % 3000).cast("string").alias("key"))
    out = ranking.global_row_number(df, ["key"]).toPandas().sort_values("key")
    assert list(out["row_index"]) == list(range(3000))


def test_stratified_sample_keeps_class_mix(spark, small_dir):
    train = splits.train_rows(spark, small_dir)
    got = sampling.stratified_sample(train, n=32).toPandas()
    pdf = train.select("customer_id", "target", hash_uniform("sample", F.col("customer_id")).alias("u")).toPandas()
    counts = pdf["target"].value_counts().to_dict()
    quotas = sampling.class_quotas(counts, 32)
    want = set()
    for cls, q in quotas.items():
        want |= set(pdf[pdf["target"] == cls].sort_values(["u", "customer_id"]).head(q)["customer_id"])
    assert set(got["customer_id"]) == want and len(got) == 32


def test_target_encoding_matches_pandas(spark):
    rows = [(f"c{i}", ["a", "b", "c", None][i % 4], int((i * 31) % 7 < 3), i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, city string, target int, fold int")
    model = features.target_encode(df, ["city"])
    got = model.transform_out_of_fold(df).select("customer_id", "city_te").toPandas().set_index("customer_id")
    pdf = pd.DataFrame(rows, columns=["customer_id", "city", "target", "fold"]).fillna({"city": "<null>"})
    for _, r in pdf.iterrows():
        other = pdf[pdf["fold"] != r["fold"]]
        m, v = other["target"].mean(), other["target"].var(ddof=0)
        grp = other[other["city"] == r["city"]]["target"]
        if len(grp) == 0:
            want = m
        else:
            vc = grp.var(ddof=0)
            lam = 1.0 if len(grp) * v + vc == 0 else len(grp) * v / (len(grp) * v + vc)
            want = lam * grp.mean() + (1 - lam) * m
        assert abs(got.loc[r["customer_id"], "city_te"] - want) < 1e-9


def test_ordinal_encode_rejects_unknown_level(spark):
    df = spark.createDataFrame([("x", "Maybe")], "customer_id string, dependents string")
    with pytest.raises(Exception, match="unknown level in dependents"):
        features.ordinal_encode(df).collect()


def test_roc_auc_equals_pair_counting(spark):
    rows = [(i / 20.0 if i % 3 else 0.5, int(i % 4 == 0)) for i in range(21)] + [(0.5, 1), (0.5, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    auc = evaluation.auc_by_group(df).first()["roc_auc"]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - want) < 1e-12


def test_inbox_stream_survives_restart_and_replay(spark, small_dir):
    inbox_rows = spark.read.parquet(f"{small_dir}/score_inbox.parquet")
    files = sorted(r[0] for r in inbox_rows.select("source_file").distinct().collect())
    # Land the files in two waves, in arrival order, one parquet folder each.
    order = inbox_rows.groupBy("source_file").agg(F.min("arrived_at").alias("t")).orderBy("t").collect()
    names = [r[0] for r in order]
    assert len(names) == len(files)
    schema = inbox_rows.schema
    out = tempfile.mkdtemp(prefix="inbox-")
    src = tempfile.mkdtemp(prefix="src-")
    half = len(names) // 2

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_dir}/score_inbox.parquet")

    def land(lo, hi):
        for i in range(lo, hi):
            pq.write_table(table.filter(pc.equal(table["source_file"], names[i])), f"{src}/wave{i:04d}.parquet")

    land(0, half)
    InboxStream(spark, out).run(src, schema, file_glob="*.parquet", max_files=3)
    land(half, len(names))
    InboxStream(spark, out).run(src, schema, file_glob="*.parquet", max_files=3)
    InboxStream(spark, out).run(src, schema, file_glob="*.parquet", max_files=3)
    streamed = InboxStream(spark, out).read("clean").select("source_file", "customer_id", "arrived_at").toPandas()
    once = tempfile.mkdtemp(prefix="inbox-once-")
    InboxStream(spark, once).run(small_dir, schema, file_glob="score_inbox.parquet")
    batch = InboxStream(spark, once).read("clean").select("source_file", "customer_id", "arrived_at").toPandas()
    key = ["source_file", "customer_id", "arrived_at"]
    assert len(streamed) == len(batch)
    pd.testing.assert_frame_equal(streamed.sort_values(key).reset_index(drop=True),
                                  batch.sort_values(key).reset_index(drop=True))


def test_first_landing_after_a_later_one_wins_whatever_the_batches(spark, scratch):
    # Made-up scoring rows. File f lands at 9:00 and again, with other rows, at 12:00; customer c is in the later landing only.
    row = lambda file, hour, customer, age="30": (file, f"2026-01-05 {hour}:00:00", customer, age, "0")
    early = [row("f", "09", "a"), row("f", "09", "a"), row("f", "09", "b", "n/a")]
    late = [row("f", "12", "a", "31"), row("f", "12", "c"), row("g", "12", None), row("g", "12", "d", None)]
    schema = "source_file string, arrived_at timestamp, customer_id string, age string, churn_label string"

    def land(folder, *parts):
        stream = InboxStream(
            spark, f"{scratch}/{folder}/out", lambda rows: rows.select(
                "source_file", "customer_id", "arrived_at", F.lit(0.9).alias("probability"), F.lit(1).alias("prediction")),
            lambda scores, afresh: upsert_latest(f"{scratch}/{folder}/latest", scores.withColumnRenamed(
                "arrived_at", "scored_at"), afresh=afresh))
        for part in parts:
            rows = spark.createDataFrame(part, schema.replace("timestamp", "string"))
            rows.withColumn("arrived_at", F.to_timestamp("arrived_at")).coalesce(1).write.mode("append").parquet(
                f"{scratch}/{folder}/in")
            stream.run(f"{scratch}/{folder}/in", schema)
        latest = spark.read.parquet(f"{scratch}/{folder}/latest")
        return [sorted(map(str, df.collect())) for df in (
            stream.read("clean"), stream.read("quarantine"), stream.read("scores"),
            latest.select("customer_id", "source_file", "scored_at"))]

    once = land("once", early + late)
    assert [len(t) for t in once] == [2, 2, 2, 2]
    assert once == land("in_order", early, late, early) == land("reversed", late, early)


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [("c1", "f1", "2026-01-01 00:00:00", 0.1, 0), ("c1", "f2", "2026-01-02 00:00:00", 0.9, 1),
            ("c2", "f1", "2026-01-01 00:00:00", 0.4, 0)]
    df = spark.createDataFrame(rows, "customer_id string, source_file string, scored_at string, "
                                     "probability double, prediction int").withColumn("scored_at", F.to_timestamp("scored_at"))
    a, b = tempfile.mkdtemp(prefix="up-a-") + "/t", tempfile.mkdtemp(prefix="up-b-") + "/t"
    upsert_latest(a, df.filter(F.col("source_file") == "f1"))
    upsert_latest(a, df.filter(F.col("source_file") == "f2"))
    upsert_latest(a, df.filter(F.col("source_file") == "f1"))
    upsert_latest(b, df.filter(F.col("source_file") == "f2"))
    upsert_latest(b, df.filter(F.col("source_file") == "f1"))
    ta = sorted(spark.read.parquet(a).select("customer_id", "source_file", "probability").collect())
    tb = sorted(spark.read.parquet(b).select("customer_id", "source_file", "probability").collect())
    assert ta == tb == sorted([("c1", "f2", 0.9), ("c2", "f1", 0.4)])


def test_saved_model_reloads_with_identical_scores(spark, small_dir):
    model = modelling.fit_final_model(spark, small_dir)
    rows = modelling.scoring_rows(modelling.full(spark, small_dir))
    before = model.score(rows).select("customer_id", "probability").toPandas().sort_values("customer_id")
    reloaded = modelling.models.ChurnModel.load(modelling.model_path(spark, small_dir))
    after = reloaded.score(rows).select("customer_id", "probability").toPandas().sort_values("customer_id")
    assert before["customer_id"].tolist() == after["customer_id"].tolist()
    assert (abs(before["probability"].to_numpy() - after["probability"].to_numpy()) < 1e-12).all()


def test_rate_trend_follows_values_whatever_their_number(spark):
    rows = spark.range(20_000).select((F.col("id") % 50).alias("few"), (F.col("id") / 7).alias("many"), F.lit(3).alias("one"),
                                      (F.xxhash64("id") % 50 < F.col("id") % 50).cast("int").alias("target"))
    few = smoothing.rate_trend(rows, "few").orderBy("x").toPandas()
    assert few["x"].tolist() == list(range(50)) and (few["customers"] == 400).all()
    assert np.allclose(few["smoothed"], smoothing.lowess(few["x"].to_numpy(), few["churn_rate"].to_numpy()))
    many = smoothing.rate_trend(rows, "many", points=100).toPandas()
    assert len(many) == 100 and many["customers"].sum() == 20_000
    assert [r.x for r in smoothing.rate_trend(rows, "one").collect()] == [3.0]
    assert smoothing.rate_trend(rows.where("few < 0"), "few").collect() == []


def test_batch_scores_equal_those_of_the_final_model(spark, small_dir):
    final = modelling.train_final_model(spark, small_dir).select("customer_id", F.col("probability").alias("p"))
    both = final.join(modelling.score_batch(spark, small_dir), "customer_id")
    worst, rows = both.agg(F.max(F.abs(F.col("p") - F.col("probability"))), F.count(F.lit(1))).first()
    assert rows > 100 and worst < 1e-9


def test_unreadable_latest_scores_are_not_overwritten(spark, scratch):
    # A made-up damaged table: the file is no Parquet.
    target = f"{scratch}/latest"
    os.makedirs(f"{target}/bucket=1")
    damaged = f"{target}/bucket=1/part-0.parquet"
    with open(damaged, "w") as f:
        f.write("damaged")
    rows = spark.createDataFrame([("a", "f", "2026-01-01", 0.5, 1)],
                                 "customer_id string, source_file string, scored_at string, probability double, prediction int")
    with pytest.raises(Exception):
        upsert_latest(target, rows)
    with open(damaged) as f:
        assert f.read() == "damaged"


def test_donors_of_far_queries(spark):
    donors = spark.createDataFrame([(f"d{i}", float(i % 7), float(i % 5), float(i)) for i in range(35)],
                                   "customer_id string, x double, y double, _value double")
    queries = spark.createDataFrame([("near", 3.2, 2.1), ("far", 300.0, -4.0), ("further", -9000.0, 12.0)],
                                    "customer_id string, x double, y double")
    got = {}
    for r in geo.knn_donors(queries, donors, "customer_id", ["x", "y"], 3, 1.0, 0.5, 9.0).collect():
        got.setdefault(r["_query"], []).append(round(r["_dist"], 9))
    rows = [(r.x, r.y) for r in donors.collect()]
    for q in queries.collect():
        assert sorted(got[q.customer_id]) == sorted(round(math.dist((q.x, q.y), d), 9) for d in rows)[:3]

"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree is grown on at most ``sample_size`` training rows. Membership of
a row in tree t is decided by a hash of (key, t), so sampling is
reproducible and needs one pass; each tree's sample is then capped at the
rows with the smallest hashes. Trees grow in ``applyInPandas`` (one small
group per tree). The fitted forest has at most trees x (2 x sample_size - 1)
nodes, so it is broadcast and rows are scored in Arrow batches with
a pandas function. Score = 2^(-E[h(x)] / c(sample_size)).
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.session import cut_lineage

EULER = 0.5772156649015329


def average_path(n) -> np.ndarray:
    """c(n): average unsuccessful-search path length in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def _grow(features: Sequence[str], depth_limit: int, seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[list(features)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        nodes = []

        def build(idx, depth):
            node = len(nodes)
            nodes.append(None)
            sub = x[idx]
            spread = (sub.max(axis=0) - sub.min(axis=0)) if len(idx) else np.zeros(x.shape[1])
            usable = np.flatnonzero(spread > 0)
            if depth >= depth_limit or len(idx) <= 1 or usable.size == 0:
                nodes[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
                return node
            f = int(rng.choice(usable))
            lo, hi = sub[:, f].min(), sub[:, f].max()
            t = float(rng.uniform(lo, hi))
            go_left = sub[:, f] < t
            left = build(idx[go_left], depth + 1)
            right = build(idx[~go_left], depth + 1)
            nodes[node] = (tree, node, f, t, left, right, len(idx))
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])
    return grow


#: Rows followed down the trees at a time: their values stay in the processor's cache.
ROWS_AT_ONCE = 2048


def complete_tree(feature, threshold, left, right, size) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and threshold of every inner node of a complete tree, level by level, and the path length at each of its leaves.

    The children of node i are 2i + 1 and 2i + 2. A leaf that ends early is continued: every way from there has its path length.
    """
    levels, depth = [np.zeros(1, dtype=int)], 0
    ends, lengths = np.zeros(1, dtype=bool), np.zeros(1)
    features, thresholds = [], []
    while True:
        node = levels[-1]
        leaf = ~ends & (feature[node] < 0)
        lengths = np.where(leaf, depth + average_path(size[node]), lengths)
        ends = ends | leaf
        if ends.all():
            return np.concatenate([*features, []]).astype(np.intp), np.concatenate([*thresholds, []]), lengths
        features.append(np.where(ends, 0, feature[node]))
        thresholds.append(np.where(ends, 0.0, threshold[node]))
        children = np.stack([np.where(ends, node, left[node]), np.where(ends, node, right[node])], axis=1)
        levels.append(children.ravel())
        ends, lengths, depth = np.repeat(ends, 2), np.repeat(lengths, 2), depth + 1


def total_path(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Path lengths of all rows of ``x``, summed over the complete ``trees``."""
    total = np.zeros(len(x))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = np.ascontiguousarray(x[start:start + ROWS_AT_ONCE])
        values, first = part.ravel(), np.arange(len(part)) * part.shape[1]
        for feature, threshold, lengths in trees:
            node = np.zeros(len(part), dtype=np.intp)
            for _ in range(len(lengths).bit_length() - 1):
                below = values.take(first + feature.take(node)) < threshold.take(node)
                node = 2 * node + 2 - below
            total[start:start + len(part)] += lengths.take(node - len(feature))
    return total


class IsolationForestModel:
    def __init__(self, features: Sequence[str], nodes: pd.DataFrame, sample_size: int, cutoff: float | None = None):
        self.features = list(features)
        self.nodes = nodes
        self.sample_size = sample_size
        self.cutoff = cutoff

    @cached_property
    def _arrays(self):
        n = self.nodes.sort_values(["tree", "node"])
        return [complete_tree(*(g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size")))
                for _, g in n.groupby("tree")]

    def score_column(self, df: DataFrame) -> Column:
        """The anomaly score of ``df``'s rows, in (0, 1]; missing inputs count as 0."""
        forest = df.sparkSession.sparkContext.broadcast(self._arrays)
        norm = float(average_path([self.sample_size])[0]) or 1.0

        @F.pandas_udf("double")
        def score(inputs: pd.Series) -> pd.Series:
            trees = forest.value
            x = np.stack(inputs.to_list()) if len(inputs) else np.zeros((0, 1))
            return pd.Series(np.power(2.0, -(total_path(trees, x) / len(trees)) / norm))

        return score(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features]))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame(pa.Table.from_pandas(self.nodes, preserve_index=False)).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
        params = {"features": self.features, "sample_size": self.sample_size, "cutoff": self.cutoff}
        spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "params"))

    @staticmethod
    def load(path: str) -> "IsolationForestModel":
        spark = SparkSession.getActiveSession()
        params = json.loads(spark.read.text(os.path.join(path, "params")).first()[0])
        # As many rows as the forest has nodes: trees x (2 x sample_size - 1) at most.
        return IsolationForestModel(params["features"], spark.read.parquet(os.path.join(path, "nodes")).toArrow().to_pandas(),
                                    params["sample_size"], params["cutoff"])

    def score(self, df: DataFrame, key: str = "customer_id") -> DataFrame:
        """Adds ``anomaly_score`` in (0, 1] (and ``outlier_label`` once a cut-off is set)."""
        scored = df.select(key, self.score_column(df).alias("anomaly_score"))
        if self.cutoff is not None:
            scored = scored.withColumn("outlier_label", (F.col("anomaly_score") > F.lit(self.cutoff)).cast("int"))
        return scored


def grow_isolation_forest(train: DataFrame, features: Sequence[str], key: str = "customer_id", trees: int = 500,
                          sample_size: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grows the forest on training rows; it has no cut-off yet."""
    n = train.count()
    psi = min(sample_size, n)
    keep_p = min(1.0, 1.5 * psi / max(n, 1))
    x = train.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    def u(t):
        return F.pmod(F.xxhash64(F.col(key), t, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    # Only the trees a row belongs to are generated (about trees x keep_p per row).
    member_of = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: u(t) < F.lit(keep_p))
    members = x.withColumn("tree", F.explode(member_of)).withColumn("_u", u(F.col("tree")))
    members = members.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_u", key))) \
        .filter(F.col("_r") <= psi).drop("_u", "_r")
    depth_limit = int(math.ceil(math.log2(max(psi, 2))))
    nodes = members.groupBy("tree").applyInPandas(_grow(list(features), depth_limit, seed), NODE_SCHEMA)
    # The forest is bounded by trees x (2 x sample_size - 1) nodes.
    return IsolationForestModel(features, nodes.toArrow().to_pandas(), psi)


def with_scores(model: IsolationForestModel, train: DataFrame, contamination: float = 0.02) -> DataFrame:
    """``train`` with ``anomaly_score``; their (1 - contamination) quantile becomes the model's cut-off."""
    scored = cut_lineage(train.withColumn("anomaly_score", model.score_column(train)))
    model.cutoff = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, 1_000_000)).first()[0]
    return scored


def fit_isolation_forest(train: DataFrame, features: Sequence[str], key: str = "customer_id", trees: int = 500,
                         sample_size: int = 256, contamination: float = 0.02, seed: int = 42) -> IsolationForestModel:
    """Grows the forest on training rows and sets the cut-off at the
    (1 - contamination) quantile of the training scores."""
    model = grow_isolation_forest(train, features, key, trees, sample_size, seed)
    with_scores(model, train.select(key, *features), contamination)
    return model

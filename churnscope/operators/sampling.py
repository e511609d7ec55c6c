"""Reproducible splits, folds, samples and masks.

Randomness is a hash of (seed, tag, key) — see ``hash_uniform`` — so every
result depends only on the keys, never on partitioning or row order.
Ranks within a class use hash buckets (``rank_by_uniform``), so no class
is ever ranked inside a single task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import hash_uniform
from churnscope.operators.ranking import class_counts, global_row_number, rank_by_uniform


def stratified_split(df: DataFrame, label: str = "target", key: str = "customer_id",
                     cuts=(0.80, 0.95), names=("train", "dev", "test"), tag: str = "split") -> DataFrame:
    """Adds ``split``: within each class, rows ordered by the key hash take
    the first round(0.80 n) as train, up to round(0.95 n) as dev, the rest test.

    Class sizes and cut positions are computed in Spark (one row per class,
    broadcast back), so building the split runs no driver-side action.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    bounds = counts.select(label, *[
        F.floor(F.col("_n") * F.lit(Decimal(str(c))) + F.lit(Decimal("0.5"))).cast("long").alias(f"_cut{i}")
        for i, c in enumerate(cuts)])
    ranked = rank_by_uniform(df.withColumn("_u", hash_uniform(tag, F.col(key))), [label], "_u", key, name="_rank")
    joined = ranked.join(F.broadcast(bounds), label)
    choice = F.lit(names[-1])
    for i in reversed(range(len(cuts))):
        choice = F.when(F.col("_rank") < F.col(f"_cut{i}"), F.lit(names[i])).otherwise(choice)
    return joined.withColumn("split", choice).drop("_u", "_rank", *[f"_cut{i}" for i in range(len(cuts))])


def stratified_folds(df: DataFrame, label: str = "target", key: str = "customer_id", k: int = 5,
                     tag: str = "fold") -> DataFrame:
    """Adds ``fold`` = hash rank within class modulo ``k``; fold sizes within a
    class differ by at most one."""
    ranked = rank_by_uniform(df.withColumn("_u", hash_uniform(tag, F.col(key))), [label], "_u", key, name="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_u", "_rank")


def class_quotas(counts: dict, n: int) -> dict:
    """Largest-remainder quotas of ``n`` by class share; ties favour the
    positive (larger) class value."""
    total = sum(counts.values())
    if total == 0:
        return {c: 0 for c in counts}
    exact = {c: n * v / total for c, v in counts.items()}
    quotas = {c: math.floor(x) for c, x in exact.items()}
    left = min(n, total) - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), -(c if c is not None else -1)))
    for c in order[:max(0, left)]:
        quotas[c] += 1
    return {c: min(q, counts[c]) for c, q in quotas.items()}


def stratified_sample(df: DataFrame, n: int = 32, label: str = "target", key: str = "customer_id",
                      tag: str = "sample") -> DataFrame:
    """Fixed-size sample keeping the class mix: per class, the rows with the
    lowest key hash, quotas by largest remainder."""
    counts = {c[0]: v for c, v in class_counts(df, [label]).items()}
    quotas = class_quotas(counts, n)
    if not counts:
        return df
    ranked = rank_by_uniform(df.withColumn("_u", hash_uniform(tag, F.col(key))), [label], "_u", key, name="_rank")
    quota = None
    for cls, q in quotas.items():
        cond = F.col(label).eqNullSafe(F.lit(cls))
        quota = F.when(cond, F.lit(q)) if quota is None else quota.when(cond, F.lit(q))
    return ranked.filter(F.col("_rank") < quota).drop("_u", "_rank")


def sample_rows(df: DataFrame, n: int = 100, key: str = "customer_id", tag: str = "draw") -> DataFrame:
    """``n`` draws with replacement: draw i takes the row at rank
    floor(u_i x N) in key order. Returns (draw, <df columns>)."""
    total = df.count()
    spark = df.sparkSession
    if total == 0:
        return df.select(F.lit(0).alias("draw"), *df.columns).limit(0)
    draws = spark.range(n).select(
        F.col("id").cast("int").alias("draw"),
        F.floor(hash_uniform(tag, F.col("id")) * F.lit(total)).cast("long").alias("row_index"))
    indexed = global_row_number(df, [key])
    wanted = indexed.join(F.broadcast(draws.select("row_index").distinct()), "row_index", "left_semi")
    return draws.join(wanted, "row_index").select("draw", *df.columns)


def mask_values(df: DataFrame, col: str = "age", rate: float = 0.2, key: str = "customer_id",
                out: str = "age_NA", tag: str = "mask") -> DataFrame:
    """Hides a reproducible share of known values as a holdout for judging
    imputation: ``out`` is ``col`` set to null where the key hash is below
    ``rate``; ``masked`` marks known values that were hidden."""
    hide = hash_uniform(tag, F.col(key)) < F.lit(rate)
    return df.withColumns({
        out: F.when(hide, F.lit(None)).otherwise(F.col(col)).cast("int"),
        "masked": hide & F.col(col).isNotNull(),
    })

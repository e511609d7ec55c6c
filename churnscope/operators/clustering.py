"""k-prototypes clustering (Huang, 1998) of mixed numeric and categorical rows.

Cost of a row to a prototype: squared distance over z-scored numeric
columns plus gamma times the number of mismatching categories.

The first prototype is the row whose values are most common; each further one
is the row that is common and far from all prototypes so far (after Cao, Liang
and Bai, 2009), found in one pass each. A pass then assigns rows to the cheapest
prototype and, in the same aggregation, finds the means and modes that become
the next prototypes. Only the k prototypes reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage

#: Passes end once one lowers the cost by less than this share.
SETTLED = 1e-9


def k_prototypes(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], k: int = 5,
                 max_iter: int = 100, key: str = "customer_id", gamma: float = 0.5,
                 costs: list[float] | None = None) -> DataFrame:
    """Adds ``cluster`` (0..k-1) and ``cost`` to each row of ``df``, whose ``key`` is unique.

    Missing numbers count as the mean, missing categories as one of their own.
    Categorical columns should have few levels. The total cost before each
    pass is appended to ``costs``; it never rises. Fewer than k different rows
    give fewer clusters.
    """
    stats = df.agg(F.count(F.lit(1)), *[x for c in numeric for x in (
        F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double")))]).first()[1:]
    scaled = [F.coalesce((F.col(c).cast("double") - F.lit(stats[2 * i] or 0.0)) / F.lit(stats[2 * i + 1] or 1.0), F.lit(0.0))
              .alias(f"_z_{c}") for i, c in enumerate(numeric)]
    data = cut_lineage(df.select(key, *scaled, *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"_c_{c}")
                                                 for c in categorical]))
    values = [c for c in data.columns if c != key]

    def cost(prototype: dict) -> Column:
        return reduce(Column.__add__, [
            (F.col(c) - F.lit(prototype[c])) ** 2 if c.startswith("_z_") else
            F.when(F.col(c) == F.lit(prototype[c]), 0.0).otherwise(gamma) for c in values])

    prototypes = _starting_prototypes(data, key, values, k, cost)
    if not prototypes:
        return df.withColumns({"cluster": F.lit(None).cast("int"), "cost": F.lit(None).cast("double")})
    history = costs if costs is not None else []
    for turn in range(max_iter + 1):
        nearest = F.array_min(F.array(*[F.struct(cost(p).alias("cost"), F.lit(j).alias("cluster"))
                                        for j, p in enumerate(prototypes)]))
        assigned = data.withColumn("_nearest", nearest)
        if turn == max_iter:
            break
        centres = assigned.groupBy("_nearest.cluster").agg(F.sum("_nearest.cost").alias("_total"), *[
            (F.avg(c) if c.startswith("_z_") else F.mode(c, True)).alias(c) for c in values]).collect()
        history.append(sum(r["_total"] for r in centres))
        if len(history) > 1 and turn and history[-1] >= history[-2] * (1 - SETTLED):
            break
        # A prototype that no row is nearest to stays where it is.
        for r in centres:
            prototypes[r["cluster"]] = {c: r[c] for c in values}
    found = assigned.select(F.col(key).alias("_key"), "_nearest.cluster", "_nearest.cost")
    return df.join(found, F.col(key) == F.col("_key")).drop("_key")


def _starting_prototypes(data: DataFrame, key: str, values: Sequence[str], k: int, cost) -> list[dict]:
    """Up to k different rows that are common and far from each other; ties go to the smallest key."""
    # Numbers are as common as others within half a standard deviation's stretch.
    cells = {c: F.floor(F.col(c) * 2).cast("string") if c.startswith("_z_") else F.col(c) for c in values}
    counts = data.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("cell"))
                                             for c, v in cells.items()])).alias("_")).groupBy("_.column", "_.cell").count()
    long = data.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("cell"))
                                                for c, v in cells.items()])).alias("_")).select(key, "_.*")
    density = long.join(bounded_broadcast(counts), ["column", "cell"]).groupBy(key).agg(F.sum("count").alias("_density"))
    rows = cut_lineage(data.join(density, key))
    prototypes: list[dict] = []
    while len(prototypes) < k:
        apart = F.least(*map(cost, prototypes), F.lit(float("inf"))) if prototypes else F.lit(1.0)
        best = rows.select(*values, key, (apart * F.col("_density")).alias("_merit")).orderBy(
            F.desc("_merit"), key).first()
        if best is None or best["_merit"] <= 0:
            break
        prototypes.append({c: best[c] for c in values})
    return prototypes

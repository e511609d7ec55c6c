"""Fill a missing value from the nearest training rows, found through a saved nested grid.

The training coordinates are stored in square cells of many sizes, each half as
wide as the last. A query takes the smallest cells that hold enough donors
around it; that bounds how far its nearest donors can be, so one join with the
cells in reach finds them all, however dense or empty the surroundings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.features import MODEL_CLASSES, FittedModel
from churnscope.operators.geo import BROADCAST_PLACES, smallest_keys
from churnscope.operators.views import join_exploded
from churnscope.session import cut_lineage

#: Cell sizes: the widest cell spans all donors, the narrowest a 16,384th of that.
LEVELS = 15


class DonorModel(FittedModel):
    """Distance-weighted mean of the ``k`` nearest donors.

    Tables: ``donors`` (level, cell, place, values) and ``cells`` (level, cell,
    donors). Both have at most ``LEVELS`` rows for each distinct coordinate.
    """

    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        """Adds ``out``: the value itself, else that of its donors; rows without coordinates get the training mean.

        Places outside the donors' area are searched from its edge.
        """
        p = self.params
        x, y, value, k = p["x"], p["y"], p["value"], p["k"]
        missing = F.col(value).isNull() & F.col(x).isNotNull() & F.col(y).isNotNull()
        places = cut_lineage(df.where(missing).select(F.col(x).cast("double").alias("_qx"), F.col(y).cast("double").alias("_qy"))
                             .distinct())
        at = [F.least(F.greatest((F.col(c) - m) / s, F.lit(low)), F.lit(high))
              for c, (m, s, low, high) in zip(("_qx", "_qy"), p["scales"])]
        placed = places.select("_qx", "_qy", at[0].alias("_x"), at[1].alias("_y"),
                               F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
        cell = ["level", "cx", "cy"]
        around = join_exploded(_near_cells(placed, p["widest"], 1), self.tables["cells"], cell, BROADCAST_PLACES)
        # Three by three cells with k donors: the k nearest are less than 2 * sqrt(2) cells away.
        enough = around.groupBy("_qx", "_qy", "_x", "_y", "level").agg(F.sum("n").alias("_n")).where(F.col("_n") >= k)
        chosen = enough.groupBy("_qx", "_qy", "_x", "_y").agg(F.max("level").alias("level"))
        # With fewer than k donors in all, everything within reach of the widest cells is taken.
        chosen = places.join(chosen, ["_qx", "_qy"], "left").select(
            "_qx", "_qy", at[0].alias("_x"), at[1].alias("_y"), F.coalesce("level", F.lit(0)).alias("level"))
        found = join_exploded(_near_cells(chosen, p["widest"], 3), self.tables["donors"], cell, BROADCAST_PLACES).select(
            "_qx", "_qy", F.hypot(F.col("_x") - F.col("dx"), F.col("_y") - F.col("dy")).alias("_d"), "dx", "dy",
            F.posexplode("held").alias("_nth", "_v"))
        nearest = Window.partitionBy("_qx", "_qy").orderBy("_d", "dx", "dy", "_nth")
        top = found.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= k)
        touching = F.sum(F.when(F.col("_d") == 0, 1.0).otherwise(0.0))
        estimate = F.when(touching > 0, F.sum(F.when(F.col("_d") == 0, F.col("_v"))) / touching).otherwise(
            F.sum(F.col("_v") / F.nullif(F.col("_d"), F.lit(0.0))) / F.sum(1 / F.nullif(F.col("_d"), F.lit(0.0))))
        filled = top.groupBy("_qx", "_qy").agg(estimate.alias("_estimate"))
        joined = df.join(filled, missing & (F.col(x) == F.col("_qx")) & (F.col(y) == F.col("_qy")), "left")
        return joined.withColumn(out or value, F.coalesce(F.col(value).cast("double"), F.col("_estimate"), F.lit(p["mean"]))
                                 ).drop("_qx", "_qy", "_estimate")


def _cell(place: Column, level: Column, widest: float) -> Column:
    return F.floor(place * F.pow(F.lit(2.0), level) / F.lit(widest)).cast("long")


def _near_cells(rows: DataFrame, widest: float, reach: int) -> DataFrame:
    """One row per cell at most ``reach`` cells from each row's own: columns cx, cy."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    spread = rows.withColumn("_i", F.explode(steps)).withColumn("_j", F.explode(steps))
    return spread.withColumns({"cx": _cell(F.col("_x"), F.col("level"), widest) + F.col("_i"),
                               "cy": _cell(F.col("_y"), F.col("level"), widest) + F.col("_j")}).drop("_i", "_j")


def nearest_donors(train: DataFrame, x: str, y: str, value: str, key: str = "customer_id", k: int = 5) -> DonorModel:
    """Learns from the training rows that hold both coordinates and the value.

    Coordinates are scaled by the training mean and population standard
    deviation. A coordinate shared by many rows keeps the ``k`` of smallest key.
    """
    row = train.agg(*[f(F.col(c).cast("double")) for c in (x, y) for f in (F.avg, F.stddev_pop, F.min, F.max)],
                    F.avg(F.col(value).cast("double"))).first()
    scales = []
    for mean, deviation, low, high in (row[:4], row[4:8]):
        mean, deviation = mean or 0.0, deviation or 1.0
        scales.append((mean, deviation, ((low or 0.0) - mean) / deviation, ((high or 0.0) - mean) / deviation))
    widest = max(scales[0][3] - scales[0][2], scales[1][3] - scales[1][2], 1e-6) * 1.001
    known = train.select(key, F.col(value).cast("double").alias("_v"), *[
        ((F.col(c).cast("double") - m) / s).alias(n) for c, n, (m, s, _, _) in zip((x, y), ("_x", "_y"), scales)]).dropna()
    kept = smallest_keys(known, ["_x", "_y"], key, k, payload=["_v"])
    points = kept.groupBy("_x", "_y").agg(F.transform(F.sort_array(F.collect_list(F.struct("_rank", "_v"))),
                                                      lambda v: v["_v"]).alias("held"))
    donors = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).select(
        "level", _cell(F.col("_x"), F.col("level"), widest).alias("cx"), _cell(F.col("_y"), F.col("level"), widest).alias("cy"),
        F.col("_x").alias("dx"), F.col("_y").alias("dy"), "held")
    cells = donors.groupBy("level", "cx", "cy").agg(F.sum(F.size("held")).alias("n"))
    return DonorModel({"x": x, "y": y, "value": value, "k": k, "scales": scales, "widest": widest, "mean": row[8] or 0.0},
                      {"donors": donors, "cells": cells})


MODEL_CLASSES[DonorModel.__name__] = DonorModel

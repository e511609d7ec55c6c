"""Bounded, reproducible samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import hash_uniform


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, key: str = "doc_id", text: str = "text",
                    label: str = "label", seed: int = 42) -> DataFrame:
    """Whole texts of at most ``per_class`` rows of each label: columns text, label, place.

    ``labels`` holds ``key`` and ``label``; rows where either is null are left
    out. ``place`` orders the sample at random but the same way in each run.
    The number of labels must be small: one count per label is broadcast.
    """
    rows = labels.select(F.col(key).alias("_key"), F.col(label).alias("label")).dropna().dropDuplicates(["_key"])
    rows = rows.withColumn("place", hash_uniform("labelled", "_key", seed))
    counts = rows.groupBy("label").count()
    # About twice the rows needed go on, so that ranking them never meets a whole class.
    near = rows.join(F.broadcast(counts), "label").where(F.col("place") * F.col("count") <= 2 * per_class + 50)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "_key"))
    chosen = near.withColumn("_rank", rank).where(F.col("_rank") <= per_class).select("_key", "label", "place")
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "_key").select("text", "label", "place")

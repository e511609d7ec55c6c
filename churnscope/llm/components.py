"""Connected components of a link table, without gathering links anywhere.

Alternates the large-star and small-star steps: each step hangs neighbours on
the smallest vertex in reach, until every component is a star. Smallest
neighbours are pre-aggregated, so a vertex with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import cut_lineage


def compact(df: DataFrame) -> DataFrame:
    """Materialise a table that is small beside the corpus, in one partition per core."""
    return cut_lineage(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Replace links (a > b) by links to the smallest neighbour of one end."""
    if large:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(vertex, root) for every vertex with a link; the root is its component's smallest vertex."""
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") != F.col("b")).distinct()
    now, before = compact(now), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = compact(_star(_star(now, True), False).distinct())
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionAll(
        now.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())

"""Combinations of traits whose customers leave more often than those of any part of the combination."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.session import cut_lineage


def _larger_sets(sets: Column, traits: Column) -> Column:
    """Each set with one more of the row's traits, of a higher number than its own."""
    return F.flatten(F.transform(sets, lambda s: F.transform(
        F.filter(traits, lambda t: t > F.coalesce(F.array_max(s), F.lit(-1))), lambda t: F.array_append(s, t))))


def churn_patterns(df: DataFrame, columns: Sequence[str], target: str = "target", max_traits: int = 3,
                   min_share: float = 0.05, min_gain: float = 0.05) -> DataFrame:
    """(pattern, traits, customers, churn_rate, gain) of every pattern that is common and telling enough.

    A trait is a column with one of its values; null is none. ``gain`` is the
    pattern's rate minus the highest among its parts with one trait fewer (the
    rate of all rows for a single trait). Both bounds are compared exactly.

    A pattern is at most as common as its rarest trait, so traits below
    ``min_share`` are left out first: at most 1 / ``min_share`` per column
    remain. Customers with the same traits are counted together before their
    combinations are formed.
    """
    share, least = Fraction(str(min_share)), Fraction(str(min_gain))
    columns = sorted(columns)
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    total = df.count()
    counts = df.select(F.explode(cells).alias("_")).where("_.value IS NOT NULL").groupBy("_.column", "_.value").count()
    common = counts.where(F.col("count") * share.denominator >= F.lit(share.numerator * total)).collect()
    # Numbered by column name, so combinations of rising numbers are in order.
    traits = sorted((r["column"], r["value"]) for r in common)
    held = F.array_compact(F.array(F.lit(None).cast("int"), *[
        F.when(F.col(columns[c]) == F.lit(v), F.lit(i)) for i, (c, v) in enumerate(traits)]))
    alike = df.select(held.alias("_held"), F.col(target).cast("long").alias("_left")).groupBy("_held").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_left").alias("_left"))
    # The empty set stands for all customers.
    sets = [F.array(F.array().cast("array<int>"))]
    for _ in range(max_traits):
        sets.append(_larger_sets(sets[-1], F.col("_held")))
    found = alike.select(F.explode(F.concat(*sets)).alias("set"), "_n", "_left").groupBy("set").agg(
        F.sum("_n").alias("n"), F.sum("_left").alias("left"))
    found = cut_lineage(found.where(F.col("n") * share.denominator >= F.lit(share.numerator * total)))

    part = F.explode(F.transform(F.sequence(F.lit(0), F.size("set") - 1),
                                 lambda i: F.filter("set", lambda t, j: j != i)))
    whole = found.where(F.size("set") > 0).select(F.col("set").alias("pattern"), "n", "left", part.alias("set"))
    parts = found.select("set", F.col("n").alias("part_n"), F.col("left").alias("part_left"))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    ahead = (exact("left") * exact("part_n") - exact("part_left") * exact("n")) * F.lit(least.denominator)
    enough = ahead >= exact("n") * exact("part_n") * F.lit(least.numerator)
    judged = whole.join(parts, "set").groupBy("pattern", "n", "left").agg(
        F.max(F.col("part_left") / F.col("part_n")).alias("_best_part"), F.bool_and(enough).alias("_enough"))
    names = F.array(*[F.lit(f"{columns[c]}={v}") for c, v in traits]) if traits else F.array(F.lit(""))
    rate = F.col("left") / F.col("n")
    return judged.where("_enough").select(
        F.array_join(F.transform("pattern", lambda t: F.get(names, t)), " & ").alias("pattern"),
        F.size("pattern").alias("traits"), F.col("n").alias("customers"), rate.alias("churn_rate"),
        (rate - F.col("_best_part")).alias("gain"))

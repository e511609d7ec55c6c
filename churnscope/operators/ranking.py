"""Distributed ranks and running totals.

A window with no partition (or partitioned only by a two-valued label)
runs in one or two tasks. These helpers split the order key into buckets,
total each bucket, turn the bucket totals into offsets (a table of at most
classes x buckets rows, broadcast back) and finish with a window inside
each bucket. Results are exact and do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import cut_lineage

def class_counts(df: DataFrame, class_cols: Sequence[str]) -> dict[tuple, int]:
    """Row count per class; one row per class reaches the driver."""
    return {tuple(r[c] for c in class_cols): r["count"] for r in df.groupBy(*class_cols).count().collect()}


def default_buckets(df: DataFrame) -> int:
    """Bucket count for bucketed ranks: a few per shuffle partition."""
    return max(16, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_by_uniform(df: DataFrame, class_cols: Sequence[str], u: str, tiebreak: str,
                    buckets: int | None = None, name: str = "rank") -> DataFrame:
    """0-based rank within each class ordered by (``u``, ``tiebreak``).

    ``u`` must lie in [0, 1) and be close to uniform (a key hash), so
    ``floor(u * B)`` gives buckets of equal expected size; each bucket is
    ranked by its own window task and offset by the sizes of the buckets
    before it. Nothing is collected to the driver.
    """
    buckets = buckets or default_buckets(df)
    class_cols = list(class_cols)
    b = F.floor(F.col(u) * buckets).cast("int")
    data = df.withColumn("_bucket", b)
    sizes = data.groupBy(*class_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        *class_cols, "_bucket",
        F.coalesce(F.sum("_size").over(
            Window.partitionBy(*class_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
    )
    joined = data.join(F.broadcast(offsets), [*class_cols, "_bucket"])
    local = F.row_number().over(Window.partitionBy(*class_cols, "_bucket").orderBy(u, tiebreak)) - 1
    return joined.withColumn(name, (F.col("_offset") + local).cast("long")).drop("_bucket", "_offset")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   descending: bool = True, buckets: int = 1024, prefix: str = "cum_") -> DataFrame:
    """Running sums of ``sum_cols`` in ``order_col`` order within each group.

    ``df`` should hold one row per distinct (group, order value), e.g. score
    counts; the running sum at a row includes the row itself. Buckets are
    equal-width slices of the order column's range.
    """
    group_cols = list(group_cols)
    lo, hi = df.agg(F.min(order_col).cast("double"), F.max(order_col).cast("double")).first()
    if lo is None:
        return df.select("*", *[F.lit(0).cast("long").alias(f"{prefix}{c}") for c in sum_cols])
    span = (hi - lo) or 1.0
    b = F.least(F.floor((F.col(order_col).cast("double") - F.lit(lo)) / F.lit(span) * buckets), F.lit(buckets - 1))
    b = (F.lit(buckets - 1) - b) if descending else b
    data = df.withColumn("_bucket", b.cast("int"))
    totals = data.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_prev), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    joined = data.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(w_in)).alias(f"{prefix}{c}") for c in sum_cols],
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], slices: int = 1024) -> DataFrame:
    """(column_name, distinct_values, quantiles) of numeric columns, interpolated like ``percentile``.

    Equal values are counted first; the counts are then summed up slice by
    slice of each column's range, so no task holds all values of a column.
    Nulls are skipped, and a column without values has no row.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = cut_lineage(df.select(F.explode(cells).alias("_c")).select("_c.*").where("value is not null")
                         .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    ranges = counts.groupBy("column_name").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.sum("_n").alias("_total"),
        F.count(F.lit(1)).alias("distinct_values"))  # one row per column
    part = F.coalesce(F.try_divide(F.col("value") - F.col("_lo"), F.col("_hi") - F.col("_lo")), F.lit(0.0))
    sliced = counts.join(F.broadcast(ranges), "column_name").withColumn(
        "_slice", F.least(F.floor(part * slices), F.lit(slices - 1)))
    before = Window.partitionBy("column_name").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("column_name", "_slice").agg(F.sum("_n").alias("_size")).select(
        "column_name", "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("column_name", "_slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # At most ``slices`` rows per column.
    placed = sliced.join(F.broadcast(offsets), ["column_name", "_slice"]).withColumn(
        "_reached", F.col("_offset") + F.sum("_n").over(within))

    def at(index: Column) -> Column:
        return F.min(F.when(F.col("_reached") > index, F.col("value")))

    ends = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_total") - 1)
        ends += [at(F.floor(place)).alias(f"_a{i}"), at(F.ceil(place)).alias(f"_b{i}")]
    found = placed.groupBy("column_name", "distinct_values", "_total").agg(*ends)
    between = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_total") - 1)
        share = place - F.floor(place)
        between.append((1 - share) * F.col(f"_a{i}") + share * F.col(f"_b{i}"))
    return found.select("column_name", "distinct_values", F.array(*between).alias("quantiles"))


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], partitions: int | None = None,
                      name: str = "row_index") -> DataFrame:
    """0-based position of every row in a total order, computed in parallel.

    The frame is range-partitioned and sorted on ``order_cols`` (which must
    end in a unique key), materialised in the checkpoint folder so both
    passes see identical partitions, then each partition's rows are offset
    by the sizes of the partitions before it.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long")
    ).drop("_pid", "_mid", "_first", "_offset")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Appends the columns of a one-row frame (global totals) to every row.

    ``one_row`` must be a global aggregate, so the broadcast carries exactly
    one row and the join is a projection of ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))

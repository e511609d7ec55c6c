"""Profiling and descriptive aggregations.

Per-column profiles are computed in one pass: a single ``agg`` holds one
aggregate per column, so the number of scans does not grow with the number
of columns. Group statistics use hash aggregation with map-side partial
aggregates, so a hot group costs one partial row per task rather than a
skewed shuffle. Exact quantiles use Spark's ``percentile``, whose buffer
holds one entry per distinct value of a group (bounded by the value
domain, not the row count); ``approx=True`` switches to the fixed-size
``percentile_approx`` sketch for unbounded domains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import is_blank

NUMERIC_TYPES = ("int", "bigint", "smallint", "tinyint", "double", "float")


def is_numeric_type(dtype: str) -> bool:
    return dtype in NUMERIC_TYPES or dtype.startswith("decimal")


def _explode_stats(one_row: DataFrame, items: list[tuple[Column, ...]], names: list[str]) -> DataFrame:
    """Turns a one-row frame of per-column statistics into one row per item."""
    arr = F.array(*[F.struct(*[v.alias(n) for v, n in zip(item, names)]) for item in items])
    return one_row.select(F.explode(arr).alias("r")).select(*[f"r.{n}" for n in names])


def null_profile(df: DataFrame) -> DataFrame:
    """Type, missing count and missing percentage of every column (one scan)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    items = [
        (F.lit(c), F.lit(t), F.col(f"_m{i}").cast("long"),
         F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(100.0 * F.col(f"_m{i}") / F.col("_rows")))
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return _explode_stats(counts, items, ["column_name", "data_type", "missing", "missing_pct"])


def blank_profile(df: DataFrame) -> DataFrame:
    """Non-null text values that are empty or white space, per string column."""
    cols = [c for c, t in df.dtypes if t == "string"]
    counts = df.agg(*[F.count_if(is_blank(c)).alias(f"_b{i}") for i, c in enumerate(cols)])
    items = [(F.lit(c), F.col(f"_b{i}").cast("long")) for i, c in enumerate(cols)]
    return _explode_stats(counts, items, ["column_name", "blank"])


def negative_profile(df: DataFrame) -> DataFrame:
    """Numeric columns holding negative values: how many and the minimum."""
    cols = [c for c, t in df.dtypes if is_numeric_type(t)]
    stats = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.count_if(F.col(c) < 0).alias(f"_n{i}"), F.min(F.col(c)).cast("double").alias(f"_v{i}"))])
    items = [(F.lit(c), F.col(f"_n{i}").cast("long"), F.col(f"_v{i}")) for i, c in enumerate(cols)]
    return _explode_stats(stats, items, ["column_name", "negatives", "min_value"]).filter(
        F.col("negatives") > 0)


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                as_type: str = "string") -> DataFrame:
    """Unpivots ``cols`` to (``keep``..., column_name, value cast to ``as_type``)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(as_type).alias("value"))
                    for c in cols])
    return df.select(*keep, F.explode(arr).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column, with constant and identifier flags.

    Values are compared exactly through their text form. Two aggregations:
    distinct (column, value) pairs with counts, then per column.
    """
    pairs = long_values(df, df.columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    per_col = pairs.groupBy("column_name").agg(
        F.count("value").cast("long").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("_non_null"),
    )
    return per_col.select(
        "column_name", "distinct_values",
        (F.col("distinct_values") <= 1).alias("is_constant"),
        ((F.col("distinct_values") == F.col("_non_null")) & (F.col("distinct_values") > 1)).alias("is_identifier"),
    )


def approx_cardinality_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct non-null values per column: a HyperLogLog++ estimate (2^14
    registers, one sketch per column group of an unpivoted scan), then an
    exact count for the columns whose estimate is below ``exact_below``.
    Those columns have few values, so the exact pass aggregates to a handful
    of groups per task."""
    long = long_values(df, df.columns).filter(F.col("value").isNotNull())
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    est = est.persist()
    small = [r[0] for r in est.filter(F.col("approx_distinct") < exact_below).select("column_name").collect()]
    spark = df.sparkSession
    everything = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    approx = everything.join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0).cast("long")).alias("approx_distinct"))
    if not small:
        return approx
    exact = (long.filter(F.col("column_name").isin(small)).groupBy("column_name", "value").count()
             .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("approx_distinct")))
    return approx.join(exact.select("column_name"), "column_name", "left_anti").unionByName(exact)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, descending; share of non-null rows.

    Ranking runs over the aggregated distinct values, one row per category.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    w_all = Window.partitionBy()
    return counts.select(
        "value", "rows",
        (F.col("rows") / F.sum("rows").over(w_all)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("value"))).alias("rank"),
    )


def target_rate(df: DataFrame, by: str, target: str = "target") -> DataFrame:
    """Customers, churned and churn rate per value of ``by`` (null is a group)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(target).cast("long").alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def rate_by_value(df: DataFrame, column: str, target: str = "target",
                  mean_of: str = "monthly_charge") -> DataFrame:
    """Churn rate and mean of ``mean_of`` per value (text form) of ``column``."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(F.col(target).cast("double")).alias("churn_rate"),
        F.avg(F.col(mean_of).cast("double")).alias(f"mean_{mean_of}"),
    )


def crosstab_share(df: DataFrame, columns: Sequence[str], hue: str) -> DataFrame:
    """Counts per column, value and ``hue`` as percentages of all rows."""
    long = long_values(df, columns, keep=[hue])
    counts = long.groupBy("column_name", "value", hue).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.select(
        "column_name", "value", hue, "rows",
        (100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy("column_name"))).alias("pct"),
    )


def category_mix(df: DataFrame, by: str, category: str, unknown: str = "unknown") -> DataFrame:
    """Mix of ``category`` within each ``by`` value; blank categories are ``unknown``."""
    cat = F.when(F.col(category).isNull() | is_blank(category), F.lit(unknown)).otherwise(F.trim(category))
    counts = df.groupBy(by, cat.alias(category)).agg(F.count(F.lit(1)).cast("long").alias("churners"))
    return counts.withColumn("share", F.col("churners") / F.sum("churners").over(Window.partitionBy(by)))


def positive_share(df: DataFrame, by: str, target: str = "target") -> DataFrame:
    """Share of all positives falling in each value of ``by``."""
    counts = df.groupBy(F.col(by).cast("string").alias("value")).agg(
        F.sum(target).cast("long").alias("churners"))
    total = F.sum("churners").over(Window.partitionBy())
    return counts.withColumn("share", F.when(total > 0, F.col("churners") / total))


def _quantile_expr(value: Column, probs: Sequence[float], approx: bool, accuracy: int = 100_000) -> Column:
    if approx:
        return F.percentile_approx(value, list(probs), accuracy)
    return F.percentile(value, F.array(*[F.lit(float(p)) for p in probs]))


def numeric_summary(df: DataFrame, group: str | None, columns: Sequence[str], approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per group and column.

    Unpivots to (group, column_name, value) so every statistic of every
    column is one hash aggregation over one shuffle.
    """
    keep = [group] if group else []
    long = long_values(df, columns, keep=keep, as_type="double").filter(F.col("value").isNotNull())
    q = _quantile_expr(F.col("value"), [0.25, 0.5, 0.75], approx)
    agg = long.groupBy(*keep, "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *keep, "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def quantiles(df: DataFrame, column: str, probs: Sequence[float], approx: bool = False) -> DataFrame:
    """Linearly interpolated quantiles at ``probs``, one row per probability."""
    value = F.col(column).cast("double")
    agg = df.agg(_quantile_expr(value, probs, approx).alias("_q"))
    items = [(F.lit(float(p)), F.col("_q")[i]) for i, p in enumerate(probs)]
    return _explode_stats(agg, items, ["probability", "value"])


def segment_profile(df: DataFrame, segment: str, columns: Sequence[str]) -> DataFrame:
    long = long_values(df.withColumn("segment", F.col(segment).cast("string")), columns,
                       keep=["segment"], as_type="double").filter(F.col("value").isNotNull())
    return long.groupBy("segment", "column_name").agg(
        F.avg("value").alias("mean"),
        F.percentile(F.col("value"), F.lit(0.5)).alias("median"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """(min, max) of a column's non-null values; a two-number driver fetch."""
    r = df.agg(F.min(F.col(column).cast("double")), F.max(F.col(column).cast("double"))).first()
    return r[0], r[1]


def equal_width_bin(value: Column, lo: float, hi: float, bins: int) -> Column:
    """0-based bin of ``value`` in ``bins`` equal widths over [lo, hi]; hi joins the last bin."""
    if hi == lo:
        return F.lit(0)
    width = (hi - lo) / bins
    b = F.floor((value - F.lit(lo)) / F.lit(width)).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))


def bin_edges(lo: float, hi: float, bins: int, b: Column) -> tuple[Column, Column]:
    width = (hi - lo) / bins if hi != lo else 0.0
    return F.lit(lo) + b * F.lit(width), F.lit(lo) + (b + 1) * F.lit(width)


def histogram(df: DataFrame, column: str, bins: int = 20, hue: str | None = None) -> DataFrame:
    """Equal-width histogram, optionally split by ``hue``: counts, percentages
    of all non-null rows and shares within each bin."""
    data = df.filter(F.col(column).isNotNull())
    lo, hi = value_range(data, column)
    keep = [hue] if hue else []
    schema_cols = ["bin", *keep, "bin_low", "bin_high", "rows", "pct", "share_in_bin"]
    if lo is None:
        return data.limit(0).select(F.lit(0).alias("bin"), *keep, F.lit(0.0).alias("bin_low"),
                                    F.lit(0.0).alias("bin_high"), F.lit(0).cast("long").alias("rows"),
                                    F.lit(0.0).alias("pct"), F.lit(0.0).alias("share_in_bin"))
    b = equal_width_bin(F.col(column).cast("double"), lo, hi, bins)
    counts = data.groupBy(b.alias("bin"), *keep).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    low, high = bin_edges(lo, hi, bins, F.col("bin"))
    return counts.select(
        "bin", *keep, low.alias("bin_low"), high.alias("bin_high"), "rows",
        (100.0 * F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("pct"),
        (F.col("rows") / F.sum("rows").over(Window.partitionBy("bin"))).alias("share_in_bin"),
    ).select(*schema_cols)


def box_stats(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per group and column.

    Two aggregations: quartiles per (group, column), then the fences joined
    back (a broadcast of one row per group and column) for the whisker ends
    and outlier counts.
    """
    long = long_values(df, columns, keep=[group], as_type="double").filter(F.col("value").isNotNull())
    quart = long.groupBy(group, "column_name").agg(
        F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    fences = quart.select(
        F.col(group).alias("_g"), F.col("column_name").alias("_c"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = long.join(F.broadcast(fences),
                       F.col(group).eqNullSafe(F.col("_g")) & (F.col("column_name") == F.col("_c")))
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    return joined.groupBy(group, "column_name", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("outliers"),
    )


def kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points with Scott's bandwidth.

    Values are first reduced to (value, count); each distinct value then
    contributes to the fixed grid through ``posexplode`` and the
    contributions are summed per grid point, so work is distinct values x
    grid size and no row-level pairing happens.
    """
    data = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    st = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, s = st["n"], st["s"]
    empty = data.limit(0).select(F.lit(0).alias("point"), F.lit(0.0).alias("x"), F.lit(0.0).alias("density"))
    if n is None or n < 2 or s is None or s == 0:
        return empty
    h = s * n ** (-0.2)
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    step = (stop - start) / (points - 1)
    counts = data.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
    contrib = counts.select("x", "c", grid.alias("point", "_i")).select(
        "point",
        (F.col("c") * F.exp(-0.5 * F.pow((F.lit(start) + F.col("point") * F.lit(step) - F.col("x")) / F.lit(h), 2))
         ).alias("k"),
    )
    norm = 1.0 / (n * h * (2 * 3.141592653589793) ** 0.5)
    return contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density")).select(
        F.col("point").cast("int").alias("point"),
        (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
        "density",
    )


def geo_density(df: DataFrame, lat: Column, lon: Column, cell_deg: float = 0.1,
                target: str = "target", income: str = "median_income") -> DataFrame:
    """Customers, churn rate and missing-income share per lat/lon grid cell."""
    data = df.select(lat.alias("_lat"), lon.alias("_lon"), target, income).filter(
        F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    return data.groupBy(
        F.floor(F.col("_lat") / F.lit(cell_deg)).cast("long").alias("cell_lat"),
        F.floor(F.col("_lon") / F.lit(cell_deg)).cast("long").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(F.col(target).cast("double")).alias("churn_rate"),
        F.avg(F.col(income).isNull().cast("double")).alias("missing_income_share"),
    )

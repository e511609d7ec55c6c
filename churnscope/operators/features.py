"""Fitted feature transformers: learn on training rows, apply unchanged.

Each ``fit`` runs aggregations on the cluster and keeps only small state:
a few numbers per column, or a table of one row per category, which is
applied through a broadcast join whose size is bounded by the number of
categories. Every model saves to and loads from a folder (JSON parameters
plus Parquet tables), so a fitted preprocessing can be shipped with a
classifier.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage

YES_NO_COLUMNS = [
    "senior", "married", "dependents", "reffered_friend", "phone_service", "multiple_lines",
    "interntet_service", "online_security", "online_backup", "device_prot_plan", "premium_support",
    "streaming_tv", "streaming_movies", "streaming_music", "unlimited_data", "paperless_billing",
]
CONTRACT_LEVELS = ["Month-to-Month", "One Year", "Two Year"]
ORDINAL_LEVELS = {**{c: ["No", "Yes"] for c in YES_NO_COLUMNS}, "contract": CONTRACT_LEVELS}


class FittedModel:
    """Small fitted state: JSON-able ``params`` and category ``tables``.

    Tables are materialised when the model is built (fitting is an action),
    so applying the model never recomputes the training rows.
    """

    def __init__(self, params: dict, tables: dict[str, DataFrame] | None = None, materialize: bool = True):
        self.params = params
        self.tables = {n: (cut_lineage(t) if materialize else t) for n, t in (tables or {}).items()}

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        meta = {"class": type(self).__name__, "params": self.params, "tables": sorted(self.tables)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(os.path.join(path, name))

    @staticmethod
    def load(path: str) -> "FittedModel":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        cls = MODEL_CLASSES[meta["class"]]
        tables = {n: spark.read.parquet(os.path.join(path, n)) for n in meta["tables"]}
        return cls(meta["params"], tables, materialize=False)


def _null_safe_join(df: DataFrame, table: DataFrame, col: str, key: str = "_value") -> DataFrame:
    return df.join(bounded_broadcast(table), F.col(col).eqNullSafe(F.col(key)), "left").drop(key)


class RareCategoryModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        col, other = self.params["col"], self.params["other"]
        kept = self.tables["kept"].withColumn("_keep", F.lit(True))
        joined = _null_safe_join(df, kept, col)
        return joined.withColumn(out or col, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other))).drop("_keep")


def collapse_rare(train: DataFrame, col: str, threshold: int = 20, other: str = "OTHER") -> RareCategoryModel:
    """Keeps values seen more than ``threshold`` times in training; the rest,
    null and unseen values included, become ``other``."""
    kept = (train.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_value")).count()
            .filter(F.col("count") > threshold).select("_value"))
    return RareCategoryModel({"col": col, "other": other}, {"kept": kept})


class CapModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        col, cap = self.params["col"], self.params["cap"]
        value = F.col(col).cast("double")
        capped = value if cap is None else F.when(value > F.lit(cap), F.lit(cap)).otherwise(value)
        return df.withColumn(out or col, capped)


def cap_frequent(train: DataFrame, col: str, threshold: int = 20) -> CapModel:
    """Caps at the largest value seen more than ``threshold`` times in training."""
    cap = (train.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > threshold)
           .agg(F.max(F.col(col).cast("double"))).first()[0])
    return CapModel({"col": col, "cap": cap})


class TopCategoryModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        col, kept, other = self.params["col"], self.params["kept"], self.params["other"]
        keep = F.col(col).isin(kept) if kept else F.lit(False)
        return df.withColumn(out or col, F.when(keep, F.col(col)).otherwise(F.lit(other)))


def keep_top_categories(train: DataFrame, col: str, k: int = 10, other: str = "Other") -> TopCategoryModel:
    """Keeps the ``k`` most frequent non-null training values (ties by value)."""
    top = (train.filter(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(k).collect())
    return TopCategoryModel({"col": col, "kept": [r[col] for r in top], "other": other})


def ordinal_encode(df: DataFrame, levels_by_col: dict[str, Sequence[str]] = ORDINAL_LEVELS,
                   suffix: str = "") -> DataFrame:
    """Declared level order as integer codes; null stays null and any other
    text fails the job with the column and value in the message."""
    out = {}
    for col, levels in levels_by_col.items():
        if col not in df.columns:
            continue
        pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)).cast("int") - 1
        bad = F.raise_error(F.concat(F.lit(f"unknown level in {col}: "), F.col(col)))
        out[f"{col}{suffix}"] = F.when(F.col(col).isNull(), F.lit(None).cast("int")).when(
            pos >= 0, pos).otherwise(bad.cast("int"))
    return df.withColumns(out)


class IndexModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        col = self.params["col"]
        joined = _null_safe_join(df, self.tables["codes"], col)
        return joined.withColumn(out or f"{col}_code", F.coalesce(F.col("_code"), F.lit(-1))).drop("_code")


def index_categories(train: DataFrame, col: str) -> IndexModel:
    """Codes 0, 1, ... for distinct non-null training values in text order;
    null and unseen values get -1. Codes are ranked over the distinct values."""
    values = train.filter(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("_value")).distinct()
    codes = values.select("_value", (F.row_number().over(Window.orderBy("_value")) - 1).cast("int").alias("_code"))
    return IndexModel({"col": col}, {"codes": codes})


class OneHotModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        """Adds an array of (level, value), one entry per learned level."""
        col = self.params["col"]
        marks = [F.struct(F.lit(v).cast("string").alias("level"),
                          F.col(col).cast("string").eqNullSafe(F.lit(v)).cast("int").alias("value"))
                 for v in self.params["levels"]]
        empty = F.array().cast("array<struct<level:string,value:int>>")
        return df.withColumn(out or f"{col}_levels", F.array(*marks) if marks else empty)


def one_hot(train: DataFrame, col: str) -> OneHotModel:
    """One 0/1 feature per distinct training value, null included; unseen values get 0 throughout.

    Levels become features, so their number must be that of a model's inputs.
    """
    levels = [r[0] for r in train.select(F.col(col).cast("string")).distinct().collect()]
    return OneHotModel({"col": col, "levels": sorted(levels, key=lambda v: (v is None, v))})


class StandardScalerModel(FittedModel):
    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        stats = self.params["stats"]
        return df.withColumns({f"{c}{suffix}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, (m, s) in stats.items()})

    def inverse(self, df: DataFrame, suffix: str = "") -> DataFrame:
        stats = self.params["stats"]
        return df.withColumns({f"{c}{suffix}": F.col(c) * F.lit(s) + F.lit(m) for c, (m, s) in stats.items()})


def standard_scale(train: DataFrame, cols: Sequence[str]) -> StandardScalerModel:
    """Mean and population standard deviation of non-null training values;
    a zero deviation is replaced by 1."""
    aggs = [x for c in cols for x in (F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double")))]
    row = train.agg(*aggs).first()
    stats = {}
    for i, c in enumerate(cols):
        m, s = row[2 * i], row[2 * i + 1]
        stats[c] = (m if m is not None else 0.0, s if s else 1.0)
    return StandardScalerModel({"stats": stats})


class MedianImputer:
    """Fills missing values with the interpolated training median."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)

    def fit(self, train: DataFrame) -> "MedianModel":
        row = train.agg(*[F.percentile(F.col(c).cast("double"), F.lit(0.5)) for c in self.cols]).first()
        return MedianModel({"medians": {c: row[i] for i, c in enumerate(self.cols)}})


class MedianModel(FittedModel):
    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
                               for c, m in self.params["medians"].items()})


class QuantileBinModel(FittedModel):
    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        col, inner = self.params["col"], self.params["inner_edges"]
        x = F.col(col).cast("double")
        b = F.lit(0)
        for e in inner:
            b = b + (x > F.lit(e)).cast("int")
        return df.withColumn(out or f"{col}_bin", F.when(x.isNull(), F.lit(None)).otherwise(b).cast("int"))


def quantile_bin(train: DataFrame, col: str, q: int = 6) -> QuantileBinModel:
    """Equal-frequency right-closed bins from training quantiles at k/q;
    repeated edges are dropped and values beyond the range fall in the
    outer bins."""
    probs = [k / q for k in range(q + 1)]
    edges = train.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]))).first()[0]
    edges = sorted(set(e for e in (edges or []) if e is not None))
    return QuantileBinModel({"col": col, "edges": edges, "inner_edges": edges[1:-1]})


class TargetEncoderModel(FittedModel):
    """Shrunk category means of the label (Micci-Barreca, 2001).

    Tables: ``encoded`` (column_name, _value, encoded) from all training rows,
    ``oof`` (column_name, _value, _fold, encoded) from the other folds, and
    ``__fold_means`` (_fold, _m) for categories unseen in the other folds.
    """

    def _table(self, name: str, col: str) -> DataFrame:
        return self.tables[name].filter(F.col("column_name") == col).drop("column_name")

    def transform(self, df: DataFrame, suffix: str = "_te") -> DataFrame:
        out = df
        for col in self.params["cols"]:
            table = self._table("encoded", col).select("_value", F.col("encoded").alias("_enc"))
            out = out.join(bounded_broadcast(table), F.col(col).cast("string").eqNullSafe(F.col("_value")), "left")
            out = out.withColumn(f"{col}{suffix}", F.coalesce(F.col("_enc"), F.lit(self.params["means"][col]))
                                 ).drop("_value", "_enc")
        return out

    def transform_out_of_fold(self, train: DataFrame, suffix: str = "_te") -> DataFrame:
        """Training rows encoded from the statistics of the other folds."""
        fold = self.params["fold_col"]
        means = self.tables["__fold_means"].select(F.col("_fold").alias("_mf"), F.col("_m").alias("_mm"))
        out = train.join(F.broadcast(means), F.col(fold) == F.col("_mf"), "left")
        for col in self.params["cols"]:
            table = self._table("oof", col).select("_value", "_fold", F.col("encoded").alias("_enc"))
            cond = F.col(col).cast("string").eqNullSafe(F.col("_value")) & (F.col(fold) == F.col("_fold"))
            out = out.join(bounded_broadcast(table), cond, "left").withColumn(
                f"{col}{suffix}", F.coalesce(F.col("_enc"), F.col("_mm"))).drop("_value", "_fold", "_enc")
        return out.drop("_mf", "_mm")


def _shrunk(n_c: Column, s_c: Column, q_c: Column, m: Column, v: Column) -> Column:
    """λ m_c + (1 − λ) m with λ = n_c v / (n_c v + v_c), population variances."""
    m_c = s_c / n_c
    v_c = q_c / n_c - m_c * m_c
    den = n_c * v + v_c
    lam = F.when(den == 0, F.lit(1.0)).otherwise(n_c * v / den)
    return lam * m_c + (1 - lam) * m


def target_encode(train: DataFrame, cols: Sequence[str], label: str = "target", fold_col: str = "fold") -> TargetEncoderModel:
    """Fits per-category label statistics on training rows, overall and per
    fold, so training rows can be encoded out of fold (total minus fold).

    All columns are counted in one aggregation over an unpivot of
    (column, category, fold); the tables kept have one row per category
    (per fold for the out-of-fold table). Null is a category.
    """
    y = F.col(label).cast("double")
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q")).first()
    n, s, q = totals["n"], totals["s"] or 0.0, totals["q"] or 0.0
    m = s / n if n else 0.0
    v = q / n - m * m if n else 0.0
    per_fold = train.groupBy(F.col(fold_col).alias("_fold")).agg(
        F.count(F.lit(1)).alias("_fn"), F.sum(y).alias("_fs"), F.sum(y * y).alias("_fq"))
    fold_means = per_fold.select(
        "_fold", ((F.lit(s) - F.col("_fs")) / (F.lit(n) - F.col("_fn"))).alias("_m"),
        ((F.lit(q) - F.col("_fq")) / (F.lit(n) - F.col("_fn"))
         - F.pow((F.lit(s) - F.col("_fs")) / (F.lit(n) - F.col("_fn")), 2)).alias("_v"))
    fold_means = cut_lineage(fold_means)
    fold_ids = [r[0] for r in fold_means.select("_fold").collect()]  # one row per fold
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_value"))
                                for c in cols]))
    stats = train.select(F.col(fold_col).alias("_fold"), y.alias("_y"), cells.alias("c")).groupBy(
        "c.column_name", "c._value", "_fold").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_s"), F.sum(F.col("_y") * F.col("_y")).alias("_q"))
    stats = cut_lineage(stats)
    overall = stats.groupBy("column_name", "_value").agg(
        F.sum("_n").alias("_tn"), F.sum("_s").alias("_ts"), F.sum("_q").alias("_tq"))
    encoded = overall.select("column_name", "_value",
                             _shrunk(F.col("_tn"), F.col("_ts"), F.col("_tq"), F.lit(m), F.lit(v)).alias("encoded"))
    grid = overall.withColumn("_fold", F.explode(F.array(*[F.lit(f) for f in fold_ids])))
    by_fold = stats.select(F.col("column_name").alias("_bc"), F.col("_value").alias("_bv"),
                           F.col("_fold").alias("_bf"), "_n", "_s", "_q")
    # Null is a category, so every join on the category is null-safe.
    oof = (grid.join(by_fold, (F.col("column_name") == F.col("_bc")) & F.col("_value").eqNullSafe(F.col("_bv"))
                     & (F.col("_fold") == F.col("_bf")), "left")
           .join(F.broadcast(fold_means), "_fold")
           .select("column_name", "_value", "_fold",
                   (F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0))).alias("_on"),
                   (F.col("_ts") - F.coalesce(F.col("_s"), F.lit(0.0))).alias("_os"),
                   (F.col("_tq") - F.coalesce(F.col("_q"), F.lit(0.0))).alias("_oq"), "_m", "_v"))
    oof = oof.filter(F.col("_on") > 0).select(
        "column_name", "_value", "_fold",
        _shrunk(F.col("_on"), F.col("_os"), F.col("_oq"), F.col("_m"), F.col("_v")).alias("encoded"))
    return TargetEncoderModel({"cols": list(cols), "means": {c: m for c in cols}, "fold_col": fold_col},
                              {"__fold_means": fold_means, "encoded": encoded, "oof": oof})


MODEL_CLASSES = {c.__name__: c for c in (
    RareCategoryModel, CapModel, TopCategoryModel, IndexModel, OneHotModel, StandardScalerModel,
    MedianModel, QuantileBinModel, TargetEncoderModel)}

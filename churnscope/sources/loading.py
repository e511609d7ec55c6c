"""Typed loading of the raw sources with repeat removal and quarantine.

Per keyed table: rows identical in every column count once; rows with a
null key, and every distinct row of a key that still has several distinct
rows, go to a quarantine table instead of the typed table. Both are
written with ``overwrite`` so a rerun replaces, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import KEYS, SCHEMAS, SOURCE_TABLES, conform, table_path


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) distinct rows of ``df`` by the uniqueness of ``key``."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"))
    tagged = distinct_rows.join(per_key, key, "left").select(
        *df.columns,
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.col("_versions") > 1, F.lit("conflicting_key"))
        .alias("reason"),
    )
    loaded = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return loaded, quarantined


def load_source_tables(spark: SparkSession, data_dir: str, out_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Writes typed tables under ``out_dir/<table>`` and quarantine under
    ``out_dir/quarantine/<table>``; returns per-table row accounting:
    rows_read = rows_loaded + repeated_rows + quarantined_rows."""
    stats = []
    for name in tables:
        raw = spark.read.parquet(table_path(data_dir, name))
        if name == "zip_population":
            raw = raw.drop("id")
        typed = conform(raw, _schema_without(name, raw.columns)) if name in SCHEMAS else raw
        target = f"{out_dir.rstrip('/')}/{name}"
        if name in KEYS:
            loaded, quarantined = split_by_key(typed, KEYS[name])
            loaded.write.mode("overwrite").parquet(target)
            quarantined.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine/{name}")
            n_quarantined = spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine/{name}").count()
        else:
            typed.write.mode("overwrite").parquet(target)
            n_quarantined = 0
        n_read = raw.count()
        n_loaded = spark.read.parquet(target).count()
        stats.append((name, n_read, n_loaded, n_read - n_loaded - n_quarantined, n_quarantined))
    return spark.createDataFrame(
        stats,
        "table_name string, rows_read bigint, rows_loaded bigint, repeated_rows bigint, "
        "quarantined_rows bigint",
    )


def _schema_without(name: str, present: list[str]):
    from pyspark.sql import types as T

    return T.StructType([f for f in SCHEMAS[name].fields if f.name in present])

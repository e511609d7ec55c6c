"""Reproducible data splits, folds, samples and age masks of the cohort.

Jobs take ``(spark, data_dir)``. The SQL constants state the same results
for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, sampling
from churnscope.plans.views import COHORT_SQL, cohort, full


def split_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with ``target`` and ``split`` (train/dev/test)."""
    return sampling.stratified_split(cohort(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cohort(spark, data_dir).select("customer_id", "target", "split")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cohort(spark, data_dir).filter(F.col("split") == "train")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return sampling.stratified_folds(train_rows(spark, data_dir), k=k).select("customer_id", "target", "fold")


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 32) -> DataFrame:
    return sampling.stratified_sample(train_rows(spark, data_dir), n=n).select("customer_id", "target")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    test = split_cohort(spark, data_dir).filter(F.col("split") == "test").select("customer_id")
    return sampling.sample_rows(test, n=n).select("draw", "customer_id")


def mask_ages(spark: SparkSession, data_dir: str, rate: float = 0.2) -> DataFrame:
    masked = sampling.mask_values(cleaning.filter_cohort(full(spark, data_dir)), "age", rate)
    return masked.select("customer_id", "age", "age_NA", "masked")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n/(2 n_c), initial bias ln(pos/neg) and pos_weight neg/pos."""
    train = train_rows(spark, data_dir)
    counts = train.agg(F.sum("target").cast("long").alias("positives"),
                       F.sum(1 - F.col("target")).cast("long").alias("negatives"))
    pos, neg = F.col("positives"), F.col("negatives")
    n = pos + neg
    return counts.select(
        F.coalesce(pos, F.lit(0).cast("long")).alias("positives"),
        F.coalesce(neg, F.lit(0).cast("long")).alias("negatives"),
        F.when(neg > 0, n / (2 * neg)).alias("weight_negative"),
        F.when(pos > 0, n / (2 * pos)).alias("weight_positive"),
        F.when((pos > 0) & (neg > 0), F.log(pos / neg)).alias("initial_bias"),
        F.when(pos > 0, neg / pos).alias("pos_weight"),
    )


# --- The same results in SQL (checked against DuckDB by the tests) ---


def _u(tag: str, key: str = "customer_id") -> str:
    return f"(('0x' || substr(md5('42:{tag}:' || {key}), 1, 13))::BIGINT / 4503599627370496.0)"


SPLIT_CTES = f"""{COHORT_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY {_u('split')}, customer_id) - 1 AS rk,
         count(*) OVER (PARTITION BY target) AS n
  FROM cohort),
split AS (
  SELECT *, CASE WHEN rk < floor(0.80 * n + 0.5) THEN 'train'
                 WHEN rk < floor(0.95 * n + 0.5) THEN 'dev' ELSE 'test' END AS split
  FROM ranked)"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT customer_id, target, split FROM split"

STRATIFIED_FOLDS_SQL = f"""WITH {SPLIT_CTES}
SELECT customer_id, target,
       CAST((row_number() OVER (PARTITION BY target ORDER BY {_u('fold')}, customer_id) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'"""

SAMPLE_ROWS_SQL = f"""WITH {SPLIT_CTES},
test AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS rk, count(*) OVER () AS n
         FROM split WHERE split = 'test'),
draws AS (SELECT range::INTEGER AS draw, range AS i FROM range(100))
SELECT draw, customer_id FROM draws JOIN test
  ON test.rk = floor({_u('draw', 'CAST(i AS VARCHAR)')} * test.n)"""

MASK_AGES_SQL = f"""WITH {COHORT_SQL}
SELECT customer_id, age, CASE WHEN {_u('mask')} < 0.2 THEN NULL ELSE age END AS age_NA,
       ({_u('mask')} < 0.2 AND age IS NOT NULL) AS masked
FROM cohort"""

CLASS_BALANCE_SQL = f"""WITH {SPLIT_CTES},
c AS (SELECT sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives FROM split WHERE split = 'train')
SELECT positives, negatives,
       CASE WHEN negatives > 0 THEN (positives + negatives) / (2.0 * negatives) END AS weight_negative,
       CASE WHEN positives > 0 THEN (positives + negatives) / (2.0 * positives) END AS weight_positive,
       CASE WHEN positives > 0 AND negatives > 0 THEN ln(positives / negatives) END AS initial_bias,
       CASE WHEN positives > 0 THEN negatives / positives END AS pos_weight
FROM c"""


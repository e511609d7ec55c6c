"""Quality reports of a churn score against the churn label.

The jobs score the cohort with the prior risk score (churn_score / 100),
a formula score that needs no model, so every metric is reproducible in
SQL. The same operators evaluate model probabilities elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import evaluation, sampling
from churnscope.plans.splits import SPLIT_CTES, split_cohort
from churnscope.plans.views import COHORT_SQL, cohort


def scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with a known prior score: score = churn_score / 100, label = target."""
    return cohort(spark, data_dir).filter(F.col("churn_score").isNotNull()).withColumns({
        "score": F.col("churn_score") / F.lit(100.0), "label": F.col("target")})


def confusion_at_thresholds(spark: SparkSession, data_dir: str, thresholds=(0.4, 0.5, 0.6)) -> DataFrame:
    return evaluation.confusion(scored_cohort(spark, data_dir), thresholds)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(scored_cohort(spark, data_dir), 0.5)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_metrics(scored_cohort(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(scored_cohort(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(scored_cohort(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(scored_cohort(spark, data_dir))


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_bands(scored_cohort(spark, data_dir))


def segment_calibration(spark: SparkSession, data_dir: str, segment: str = "contract") -> DataFrame:
    return evaluation.segment_calibration(scored_cohort(spark, data_dir), segment)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior score against a satisfaction-based score, per split."""
    rows = split_cohort(spark, data_dir).filter(F.col("churn_score").isNotNull())
    prior = rows.select(F.lit("prior_score").alias("model"), "split",
                        (F.col("churn_score") / 100.0).alias("score"), F.col("target").alias("label"))
    satisfaction = rows.filter(F.col("satisfaction_score").isNotNull()).select(
        F.lit("satisfaction").alias("model"), "split",
        ((5 - F.col("satisfaction_score")) / 4.0).alias("score"), F.col("target").alias("label"))
    return evaluation.compare_models(prior.unionByName(satisfaction))


def masked_cohort(spark: SparkSession, data_dir: str, rate: float = 0.2) -> DataFrame:
    """Split cohort with ``age_NA`` (age with a fifth hidden) and ``masked``."""
    return sampling.mask_values(split_cohort(spark, data_dir), "age", rate)


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of imputed ages on hidden known ages of training rows."""
    from churnscope.operators.features import MedianImputer

    data = masked_cohort(spark, data_dir)
    train = data.filter(F.col("split") == "train")
    median = MedianImputer(["age_NA"]).fit(train)
    held = median.transform(train.filter(F.col("masked")), suffix="_median")
    bands = [("<=30", F.col("age") <= 30), ("31-60", (F.col("age") > 30) & (F.col("age") <= 60)),
             (">60", F.col("age") > 60)]
    return evaluation.imputation_error(held, "age", {"median": "age_NA_median"}, bands)


def compare_distributions(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Original, median-imputed and imputed-only age distributions on shared bins."""
    from churnscope.operators.features import MedianImputer
    from churnscope.operators.profiling import equal_width_bin, value_range

    data = masked_cohort(spark, data_dir)
    median = MedianImputer(["age_NA"]).fit(data.filter(F.col("split") == "train"))
    filled = median.transform(data, suffix="_filled")
    variants = F.explode(F.array(
        F.struct(F.lit("original").alias("variant"), F.col("age_NA").cast("double").alias("value")),
        F.struct(F.lit("imputed").alias("variant"), F.col("age_NA_filled").cast("double").alias("value")),
        F.struct(F.lit("imputed_only").alias("variant"),
                 F.when(F.col("masked"), F.col("age_NA_filled")).cast("double").alias("value")),
    ))
    long = filled.select(variants.alias("v")).select("v.variant", "v.value").filter(F.col("value").isNotNull())
    lo, hi = value_range(long, "value")
    if lo is None:
        return long.limit(0).select("variant", F.lit(0).alias("bin"), F.lit(0).cast("long").alias("rows"),
                                    F.lit(0.0).alias("share"))
    counts = long.groupBy("variant", equal_width_bin(F.col("value"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    from pyspark.sql import Window

    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("variant")))


# --- The same results in SQL (checked against DuckDB by the tests) ---

_SCORED = f"""{COHORT_SQL},
scored AS (SELECT *, churn_score / 100.0 AS score, target AS label FROM cohort WHERE churn_score IS NOT NULL)"""


def _confusion_row(t: float) -> str:
    return (f"SELECT {t}::DOUBLE AS threshold, count(*) FILTER (WHERE score <= {t} AND label = 0)::BIGINT AS tn, "
            f"count(*) FILTER (WHERE score > {t} AND label = 0)::BIGINT AS fp, "
            f"count(*) FILTER (WHERE score <= {t} AND label = 1)::BIGINT AS fn, "
            f"count(*) FILTER (WHERE score > {t} AND label = 1)::BIGINT AS tp FROM scored")


CONFUSION_AT_THRESHOLDS_SQL = f"WITH {_SCORED}\n" + " UNION ALL ".join(
    _confusion_row(t) for t in (0.4, 0.5, 0.6))

_SAFE = "CASE WHEN ({d}) = 0 THEN 0.0 ELSE ({n})::DOUBLE / ({d}) END"


def _r(n: str, d: str) -> str:
    return _SAFE.format(n=n, d=d)


CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORED},
c AS ({_confusion_row(0.5)}),
m AS (SELECT *, {_r('tn', 'tn + fn')} AS p0, {_r('tn', 'tn + fp')} AS r0,
             {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1,
             (tn + fp)::BIGINT AS s0, (tp + fn)::BIGINT AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, {_r('tp + tn', 's0 + s1')}, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', {_r('p0 * s0 + p1 * s1', 's0 + s1')}, {_r('r0 * s0 + r1 * s1', 's0 + s1')},
                 {_r('f0 * s0 + f1 * s1', 's0 + s1')}, s0 + s1 FROM f"""

_CURVE = f"""{_SCORED},
sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM scored GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
               sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM sc),
auc AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0
                    THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc FROM cum),
ap AS (SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS pr_auc FROM cum)"""

ROC_CURVE_SQL = f"""WITH {_CURVE}
SELECT score::DOUBLE AS score, CASE WHEN P > 0 THEN cum_pos / P END AS tpr,
       CASE WHEN N > 0 THEN cum_neg / N END AS fpr, roc_auc FROM cum, auc
UNION ALL SELECT NULL, 0.0, 0.0, roc_auc FROM auc"""

PR_CURVE_SQL = f"""WITH {_CURVE}
SELECT score::DOUBLE AS score, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN P > 0 THEN cum_pos / P END AS recall, pr_auc FROM cum, ap"""

BINARY_METRICS_SQL = f"""WITH {_CURVE},
c AS ({_confusion_row(0.5)}),
ll AS (SELECT avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
                   + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss,
             avg((score - label) * (score - label)) AS brier FROM scored)
SELECT log_loss, brier, tn, fp, fn, tp, {_r('tp + tn', 'tp + tn + fp + fn')} AS accuracy,
       {_r('tp', 'tp + fp')} AS precision, {_r('tp', 'tp + fn')} AS recall,
       CASE WHEN {_r('tp', 'tp + fp')} + {_r('tp', 'tp + fn')} = 0 THEN 0.0
            ELSE 2 * {_r('tp', 'tp + fp')} * {_r('tp', 'tp + fn')} / ({_r('tp', 'tp + fp')} + {_r('tp', 'tp + fn')}) END
            AS f1,
       roc_auc, pr_auc
FROM ll, c, auc, ap"""

THRESHOLD_SWEEP_SQL = f"""WITH {_SCORED},
t AS (SELECT range AS i, 0.4 + 0.3 * range / 99 AS threshold FROM range(100)),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM scored),
h AS (SELECT threshold, count(*) FILTER (WHERE score > threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score > threshold AND label <> 1) AS fp
      FROM t LEFT JOIN scored ON true GROUP BY threshold),
m AS (SELECT threshold, {_r('tp', 'P')} AS recall, {_r('tp', 'tp + fp')} AS precision, {_r('N - fp', 'N')} AS tnr
      FROM h, tot)
SELECT threshold, (recall + tnr) / 2 AS balanced_accuracy, recall, precision,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(row_number() OVER (ORDER BY (recall + tnr) / 2 DESC, threshold) AS INTEGER) AS rank
FROM m"""

ERROR_BANDS_SQL = f"""WITH {_SCORED}
SELECT CASE WHEN score < 0.4 THEN 'low' WHEN score <= 0.7 THEN 'uncertain' ELSE 'high' END AS band,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE (score > 0.5)::INTEGER <> label)::BIGINT AS missed,
       count(*) FILTER (WHERE (score > 0.5)::INTEGER <> label) / count(*) AS error_rate
FROM scored GROUP BY 1"""

SEGMENT_CALIBRATION_SQL = f"""WITH {_SCORED}
SELECT CAST(contract AS VARCHAR) AS segment, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (score > 0.5)::INTEGER <> label)::BIGINT AS missed,
       avg(score::DOUBLE) AS mean_score, avg(label::DOUBLE) AS churn_rate
FROM scored GROUP BY contract"""

COMPARE_MODELS_SQL = f"""WITH {SPLIT_CTES},
sm AS (SELECT 'prior_score' AS model, split, churn_score / 100.0 AS score, target AS label
      FROM split WHERE churn_score IS NOT NULL
      UNION ALL
      SELECT 'satisfaction', split, (5 - satisfaction_score) / 4.0, target
      FROM split WHERE churn_score IS NOT NULL AND satisfaction_score IS NOT NULL),
sc AS (SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label <> 1) AS neg FROM sm GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY model, split ORDER BY score DESC) AS cum_pos,
               sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM sc),
auc AS (SELECT model, split, CASE WHEN max(P) > 0 AND max(N) > 0
               THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
        FROM cum GROUP BY model, split),
mstat AS (SELECT model, split, count(*)::BIGINT AS rows,
              count(*) FILTER (WHERE (score > 0.5)::INTEGER = label) / count(*) AS accuracy,
              {_r("2 * count(*) FILTER (WHERE score > 0.5 AND label = 1)",
                  "2 * count(*) FILTER (WHERE score > 0.5 AND label = 1) + count(*) FILTER (WHERE score > 0.5 AND label = 0)"
                  " + count(*) FILTER (WHERE score <= 0.5 AND label = 1)")} AS f1,
              avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
                  + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
       FROM sm GROUP BY model, split)
SELECT mstat.model, mstat.split, rows, accuracy, f1, roc_auc, log_loss
FROM mstat LEFT JOIN auc ON mstat.model = auc.model AND mstat.split = auc.split"""

_MASKED = f"""{SPLIT_CTES},
mk AS (SELECT *, (('0x' || substr(md5('42:mask:' || customer_id), 1, 13))::BIGINT / 4503599627370496.0) AS u_mask
       FROM split),
m AS (SELECT *, CASE WHEN u_mask < 0.2 THEN NULL ELSE age END AS age_NA,
             (u_mask < 0.2 AND age IS NOT NULL) AS masked FROM mk),
med AS (SELECT quantile_cont(age_NA::DOUBLE, 0.5) AS med FROM m WHERE split = 'train')"""

IMPUTATION_ERROR_SQL = f"""WITH {_MASKED},
h AS (SELECT age, med - age AS err FROM m, med WHERE split = 'train' AND masked),
b AS (SELECT CASE WHEN age <= 30 THEN '<=30' WHEN age <= 60 THEN '31-60' ELSE '>60' END AS band, err FROM h
      UNION ALL SELECT 'all', err FROM h)
SELECT 'median' AS method, band, count(*)::BIGINT AS rows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM b GROUP BY band"""

COMPARE_DISTRIBUTIONS_SQL = f"""WITH {_MASKED},
v AS (SELECT 'original' AS variant, age_NA::DOUBLE AS value FROM m WHERE age_NA IS NOT NULL
      UNION ALL SELECT 'imputed', coalesce(age_NA::DOUBLE, med) FROM m, med
      UNION ALL SELECT 'imputed_only', med FROM m, med WHERE masked),
r AS (SELECT min(value) AS lo, max(value) AS hi FROM v)
SELECT variant, CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((value - lo) / ((hi - lo) / 20))::INTEGER, 0), 19)
       END AS bin, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER (PARTITION BY variant) AS share
FROM v, r GROUP BY 1, 2"""

"""Descriptive reports over the full customer view and the cohort.

Each job takes ``(spark, data_dir)``, reads the source tables and returns a
lazy DataFrame. The SQL constants state the same results over the raw
tables for DuckDB; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import to_double
from churnscope.operators import cleaning, patterns, profiling
from churnscope.operators.views import FULL_COLUMNS
from churnscope.plans.views import COHORT_SQL, cohort, full
from churnscope.session import cut_lineage
from churnscope.sources.tables import SCHEMAS

CROSSTAB_COLUMNS = ["internet_type", "offer", "payment_method", "contract"]
DESCRIBE_COLUMNS = ["tenure_months", "monthly_charge", "total_charges", "age", "cltv"]
BOX_COLUMNS = ["monthly_charge", "total_charges", "total_revenue", "tenure_months"]
SEGMENT_COLUMNS = ["tenure_months", "monthly_charge", "cltv", "avg_monthly_gb_download"]
QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract type: customers, churned and their ratio."""
    return profiling.target_rate(cohort(spark, data_dir), "contract").select(
        "contract", "customers", "churned", "churn_rate")


def churn_rate_by_value(spark: SparkSession, data_dir: str, column: str = "tenure_months") -> DataFrame:
    """Churn rate and mean monthly charge per value of ``column``."""
    return profiling.rate_by_value(cohort(spark, data_dir), column)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(full(spark, data_dir))


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.blank_profile(full(spark, data_dir))


def negative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.negative_profile(full(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality_profile(full(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "churn_label") -> DataFrame:
    return profiling.value_counts(full(spark, data_dir), column)


def crosstab_share(spark: SparkSession, data_dir: str, columns=CROSSTAB_COLUMNS) -> DataFrame:
    return profiling.crosstab_share(cohort(spark, data_dir), columns, "churn_label")


def churn_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn categories among churners within each contract."""
    churners = cohort(spark, data_dir).filter(F.col("target") == 1)
    return profiling.category_mix(churners, "contract", "churn_category")


def positive_share(spark: SparkSession, data_dir: str, column: str = "contract") -> DataFrame:
    return profiling.positive_share(cohort(spark, data_dir), column)


def describe_by_cohort(spark: SparkSession, data_dir: str, columns=DESCRIBE_COLUMNS) -> DataFrame:
    return profiling.numeric_summary(cohort(spark, data_dir), "churn_label", columns)


def quantiles(spark: SparkSession, data_dir: str, column: str = "monthly_charge",
              probs=QUANTILE_PROBS) -> DataFrame:
    return profiling.quantiles(cohort(spark, data_dir), column, probs)


def histogram(spark: SparkSession, data_dir: str, column: str = "age", bins: int = 20,
              hue: str = "churn_label") -> DataFrame:
    return profiling.histogram(cohort(spark, data_dir), column, bins, hue)


def box_stats(spark: SparkSession, data_dir: str, columns=BOX_COLUMNS) -> DataFrame:
    return profiling.box_stats(cohort(spark, data_dir), columns, "churn_label")


def kde_density(spark: SparkSession, data_dir: str, column: str = "age") -> DataFrame:
    return profiling.kde(cohort(spark, data_dir), column)


def geo_density(spark: SparkSession, data_dir: str, cell_deg: float = 0.1) -> DataFrame:
    return profiling.geo_density(cohort(spark, data_dir), to_double("latitude"), to_double("longitude"),
                                 cell_deg)


def segment_profile(spark: SparkSession, data_dir: str, segment: str = "contract",
                    columns=SEGMENT_COLUMNS) -> DataFrame:
    return profiling.segment_profile(cohort(spark, data_dir), segment, columns)


def lowess_trend(spark: SparkSession, data_dir: str, column: str = "tenure_months") -> DataFrame:
    """Churn rate per value of ``column`` smoothed by robust LOWESS (span 2/3, 3 passes)."""
    from churnscope.operators.smoothing import rate_trend

    return rate_trend(cohort(spark, data_dir), column)


def k_prototypes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five customer segments on mixed numeric and categorical columns."""
    from churnscope.operators.clustering import k_prototypes as cluster

    rows = cohort(spark, data_dir)
    out = cluster(rows, ["tenure_months", "monthly_charge", "cltv", "avg_monthly_gb_download"],
                  ["contract", "internet_type", "payment_method", "offer"], k=k)
    return out.select("customer_id", "cluster", "cost")


def churn_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three customer traits that leave more often than their parts."""
    rows = cleaning.prepare_features(full(spark, data_dir))
    texts = [c for c, t in rows.dtypes if t == "string" and c not in ("customer_id", "city")]
    return patterns.churn_patterns(cut_lineage(rows.select("target", *texts)), texts)


def top_revenue_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers; Spark plans this as a per-task
    top-k followed by one merge of k rows per task."""
    top = (full(spark, data_dir).filter(F.col("total_revenue").isNotNull())
           .orderBy(F.desc("total_revenue"), F.asc("customer_id")).limit(k))
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("customer_id"))).alias("rank"),
        "customer_id", "total_revenue", "contract", "churn_label")


# --- The same results in SQL (checked against DuckDB by the tests) ---

_NUMERIC_FULL = ["age", "number_of_dependents", "zip_population", "median_income", "mean_income",
                 "n_refferals", "tenure_months", "avg_monthly_gb_download", "monthly_charge",
                 "total_charges", "total_refunds", "total_extra_data_charges",
                 "total_long_dist_charges", "total_revenue", "satisfaction_score", "churn_score", "cltv"]


def _full_with(select: str, ctes: str = "") -> str:
    """SQL over the ``full_view`` and ``cohort`` CTEs, plus optional extra CTEs."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {COHORT_SQL}{more}\n{select}"


def _full_types() -> dict[str, str]:
    types = {"zip_population": "int", "latitude": "string", "longitude": "string",
             "median_income": "decimal(10,2)", "mean_income": "decimal(10,2)"}
    for schema in SCHEMAS.values():
        for f in schema.fields:
            types.setdefault(f.name, f.dataType.simpleString())
    return {c: types[c] for c in FULL_COLUMNS}


FULL_TYPES = _full_types()


CHURN_RATE_BY_CONTRACT_SQL = _full_with("""
SELECT contract, count(*)::BIGINT AS customers, sum(target)::BIGINT AS churned,
       sum(target) / count(*) AS churn_rate
FROM cohort GROUP BY contract""")

CHURN_RATE_BY_VALUE_SQL = _full_with("""
SELECT CAST(tenure_months AS VARCHAR) AS value, count(*)::BIGINT AS customers,
       avg(target::DOUBLE) AS churn_rate, avg(monthly_charge::DOUBLE) AS mean_monthly_charge
FROM cohort GROUP BY tenure_months""")

NULL_PROFILE_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{FULL_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS missing_pct "
    f"FROM full_view" for c in FULL_COLUMNS) + ")")

BLANK_PROFILE_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))::BIGINT AS blank "
    f"FROM full_view" for c in FULL_COLUMNS if FULL_TYPES[c] == "string") + ")")
NEGATIVE_PROFILE_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0)::BIGINT AS negatives, "
    f"min({c})::DOUBLE AS min_value FROM full_view" for c in _NUMERIC_FULL) + ") WHERE negatives > 0")

CARDINALITY_PROFILE_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values, "
    f"count(DISTINCT {c}) <= 1 AS is_constant, "
    f"(count(DISTINCT {c}) = count({c}) AND count(DISTINCT {c}) > 1) AS is_identifier FROM full_view"
    for c in FULL_COLUMNS) + ")")

VALUE_COUNTS_SQL = _full_with("""
SELECT value, rows, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, value ASC) AS INTEGER) AS rank
FROM (SELECT churn_label AS value, count(*)::BIGINT AS rows FROM full_view
      WHERE churn_label IS NOT NULL GROUP BY churn_label)""")

CROSSTAB_SHARE_SQL = _full_with("SELECT column_name, value, churn_label, rows, "
    "100.0 * rows / sum(rows) OVER (PARTITION BY column_name) AS pct FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, churn_label, count(*)::BIGINT AS rows "
        f"FROM cohort GROUP BY {c}, churn_label" for c in CROSSTAB_COLUMNS) + ")")

CHURN_REASON_MIX_SQL = _full_with(r"""
SELECT contract, churn_category, churners, churners / sum(churners) OVER (PARTITION BY contract) AS share
FROM (SELECT contract,
             CASE WHEN churn_category IS NULL OR regexp_full_match(churn_category, '\s*') THEN 'unknown'
                  ELSE trim(churn_category) END AS churn_category,
             count(*)::BIGINT AS churners
      FROM cohort WHERE target = 1 GROUP BY ALL)""")

POSITIVE_SHARE_SQL = _full_with("""
SELECT value, churners, CASE WHEN sum(churners) OVER () > 0 THEN churners / sum(churners) OVER () END AS share
FROM (SELECT CAST(contract AS VARCHAR) AS value, sum(target)::BIGINT AS churners FROM cohort GROUP BY contract)""")

DESCRIBE_BY_COHORT_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT churn_label, '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max "
    f"FROM cohort WHERE {c} IS NOT NULL GROUP BY churn_label" for c in DESCRIBE_COLUMNS) + ")")

QUANTILES_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {p} AS probability, quantile_cont(monthly_charge::DOUBLE, {p}) AS value FROM cohort"
    for p in QUANTILE_PROBS) + ")")

HISTOGRAM_SQL = _full_with("""
SELECT bin, churn_label, lo + bin * ((hi - lo) / 20) AS bin_low, lo + (bin + 1) * ((hi - lo) / 20) AS bin_high,
       count(*)::BIGINT AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       count(*) / sum(count(*)) OVER (PARTITION BY bin) AS share_in_bin
FROM b GROUP BY bin, churn_label, lo, hi""", """
r AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM cohort WHERE age IS NOT NULL),
b AS (
  SELECT CASE WHEN hi = lo THEN 0
              ELSE least(greatest(floor((age - lo) / ((hi - lo) / 20))::INTEGER, 0), 19) END AS bin,
         churn_label, lo, hi
  FROM cohort, r WHERE age IS NOT NULL)""")

BOX_STATS_SQL = _full_with("""
SELECT q.churn_label, q.column_name, q1, median, q3,
       min(value) FILTER (WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE NOT value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM long JOIN q ON long.churn_label IS NOT DISTINCT FROM q.churn_label AND long.column_name = q.column_name
GROUP BY q.churn_label, q.column_name, q1, median, q3""", "long AS (" + " UNION ALL ".join(
    f"SELECT churn_label, '{c}' AS column_name, {c}::DOUBLE AS value FROM cohort WHERE {c} IS NOT NULL"
    for c in BOX_COLUMNS) + """),
q AS (SELECT churn_label, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL)""")

GEO_DENSITY_SQL = _full_with("""
SELECT floor(TRY_CAST(trim(latitude) AS DOUBLE) / 0.1)::BIGINT AS cell_lat,
       floor(TRY_CAST(trim(longitude) AS DOUBLE) / 0.1)::BIGINT AS cell_lon,
       count(*)::BIGINT AS customers, avg(target::DOUBLE) AS churn_rate,
       avg((median_income IS NULL)::INTEGER::DOUBLE) AS missing_income_share
FROM cohort
WHERE TRY_CAST(trim(latitude) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(longitude) AS DOUBLE) IS NOT NULL
GROUP BY ALL""")

SEGMENT_PROFILE_SQL = _full_with("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST(contract AS VARCHAR) AS segment, '{c}' AS column_name, avg({c}::DOUBLE) AS mean, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS median, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM cohort WHERE {c} IS NOT NULL GROUP BY contract"
    for c in SEGMENT_COLUMNS) + ")")

TOP_REVENUE_CUSTOMERS_SQL = _full_with("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_revenue, contract, churn_label
FROM full_view WHERE total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_id LIMIT 10""")

"""Feature jobs: fit on the training split, apply to every cohort customer.

Jobs take ``(spark, data_dir)``. Outputs are keyed by ``customer_id``;
multi-column transforms return a long table (customer_id, column_name,
value). SQL constants state the results for DuckDB where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, features, sampling
from churnscope.operators.profiling import long_values
from churnscope.plans.splits import SPLIT_CTES
from churnscope.plans.views import COHORT_SQL, full
from churnscope.session import cut_lineage

SCALE_COLUMNS = ["monthly_charge", "total_charges", "tenure_months", "latitude", "longitude"]
TARGET_ENCODE_COLUMNS = ["city", "offer", "internet_type"]


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """prepare_features rows with their ``split`` and the raw ``age``."""
    # age_NA is a plain copy of the age until a job masks some of it.
    feats = cleaning.prepare_features(full(spark, data_dir)).withColumn("age", F.col("age_NA"))
    # Fits and applications both reread this table, so it is materialised once.
    return cut_lineage(sampling.stratified_split(feats))


def _fit_apply(spark, data_dir, fit, out_cols, mask_age=False):
    data = prepared(spark, data_dir)
    if mask_age:
        data = sampling.mask_values(data, "age", 0.2)
    model = fit(data.filter(F.col("split") == "train"))
    return model.transform(data).select(*out_cols)


def collapse_rare_cities(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.collapse_rare(data.filter(F.col("split") == "train"), "city", threshold)
    return model.transform(data, out="city_grouped").select("customer_id", "city", "city_grouped")


def cap_frequent_values(spark: SparkSession, data_dir: str, column: str = "n_refferals",
                        threshold: int = 20) -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.cap_frequent(data.filter(F.col("split") == "train"), column, threshold)
    return model.transform(data, out="capped").select(
        "customer_id", F.col(column).cast("double").alias("value"), "capped")


def keep_top_categories(spark: SparkSession, data_dir: str, column: str = "city", k: int = 10) -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.keep_top_categories(data.filter(F.col("split") == "train"), column, k)
    return model.transform(data, out="grouped").select("customer_id", F.col(column).alias("value"), "grouped")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    data = cleaning.prepare_features(full(spark, data_dir))
    cols = [c for c in features.ORDINAL_LEVELS if c in data.columns]
    coded = features.ordinal_encode(data.select("customer_id", *cols))
    return long_values(coded, cols, keep=["customer_id"], as_type="int").withColumnRenamed("value", "code")


def index_categories(spark: SparkSession, data_dir: str, column: str = "internet_type") -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.index_categories(data.filter(F.col("split") == "train"), column)
    return model.transform(data, out="code").select("customer_id", F.col(column).alias("value"), "code")


def one_hot_encode(spark: SparkSession, data_dir: str, column: str = "payment_method") -> DataFrame:
    """One row per customer and level of ``column`` that training customers hold; value is 1 at the customer's own."""
    data = prepared(spark, data_dir)
    model = features.one_hot(data.filter(F.col("split") == "train"), column)
    return model.transform(data, out="levels").select("customer_id", F.inline("levels"))


def target_encode(spark: SparkSession, data_dir: str, cols=TARGET_ENCODE_COLUMNS) -> DataFrame:
    """Shrunk churn rates; training rows are encoded out of fold."""
    data = prepared(spark, data_dir)
    train = sampling.stratified_folds(data.filter(F.col("split") == "train"))
    model = features.target_encode(train, cols)
    encoded_train = model.transform_out_of_fold(train)
    encoded_rest = model.transform(data.filter(F.col("split") != "train"))
    keep = ["customer_id", *[f"{c}_te" for c in cols]]
    both = encoded_train.select(*keep).unionByName(encoded_rest.select(*keep))
    out = long_values(both, [f"{c}_te" for c in cols], keep=["customer_id"], as_type="double")
    return out.select("customer_id", F.regexp_replace("column_name", "_te$", "").alias("column_name"),
                      F.col("value").alias("encoded"))


def standard_scale(spark: SparkSession, data_dir: str, cols=SCALE_COLUMNS) -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.standard_scale(data.filter(F.col("split") == "train"), cols)
    scaled = model.transform(data.select("customer_id", *cols))
    return long_values(scaled, cols, keep=["customer_id"], as_type="double").withColumnRenamed("value", "scaled")


def quantile_bin(spark: SparkSession, data_dir: str, column: str = "age", q: int = 6) -> DataFrame:
    data = prepared(spark, data_dir)
    model = features.quantile_bin(data.filter(F.col("split") == "train"), column, q)
    return model.transform(data, out="bin").select("customer_id", F.col(column).cast("double").alias("value"), "bin")


def median_impute(spark: SparkSession, data_dir: str, cols=("age_NA", "median_income")) -> DataFrame:
    data = sampling.mask_values(prepared(spark, data_dir), "age", 0.2)
    model = features.MedianImputer(cols).fit(data.filter(F.col("split") == "train"))
    filled = model.transform(data.select("customer_id", *cols))
    return long_values(filled, list(cols), keep=["customer_id"], as_type="double").withColumnRenamed("value", "filled")


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.feature_flags(cleaning.filter_cohort(full(spark, data_dir)))


def structurize(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.structurize(full(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_features(full(spark, data_dir))


# --- The same results in SQL (checked against DuckDB by the tests) ---

_TRAIN = f"{SPLIT_CTES},\ntrain AS (SELECT * FROM split WHERE split = 'train')"

COLLAPSE_RARE_CITIES_SQL = f"""WITH {_TRAIN},
kept AS (SELECT city FROM train WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 20)
SELECT customer_id, split.city, CASE WHEN kept.city IS NOT NULL THEN split.city ELSE 'OTHER' END AS city_grouped
FROM split LEFT JOIN kept ON split.city = kept.city"""

CAP_FREQUENT_VALUES_SQL = f"""WITH {_TRAIN},
cap AS (SELECT max(n_refferals)::DOUBLE AS cap FROM
        (SELECT n_refferals FROM train WHERE n_refferals IS NOT NULL GROUP BY 1 HAVING count(*) > 20))
SELECT customer_id, n_refferals::DOUBLE AS value,
       CASE WHEN cap IS NOT NULL AND n_refferals > cap THEN cap ELSE n_refferals::DOUBLE END AS capped
FROM split, cap"""

KEEP_TOP_CATEGORIES_SQL = f"""WITH {_TRAIN},
top AS (SELECT city FROM train WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 10)
SELECT customer_id, split.city AS value, CASE WHEN top.city IS NOT NULL THEN split.city ELSE 'Other' END AS grouped
FROM split LEFT JOIN top ON split.city = top.city"""

INDEX_CATEGORIES_SQL = f"""WITH {SPLIT_CTES},
split2 AS (SELECT * REPLACE (CASE WHEN interntet_service = 'No' THEN 'No internet' ELSE internet_type END
                            AS internet_type) FROM split),
train AS (SELECT * FROM split2 WHERE split = 'train'),
codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT internet_type AS v FROM train WHERE internet_type IS NOT NULL))
SELECT customer_id, split2.internet_type AS value, coalesce(codes.code, -1) AS code
FROM split2 LEFT JOIN codes ON split2.internet_type = codes.v"""

ONE_HOT_ENCODE_SQL = f"""WITH {_TRAIN},
levels AS (SELECT DISTINCT payment_method AS level FROM train)
SELECT customer_id, level, (payment_method IS NOT DISTINCT FROM level)::INTEGER AS value FROM split, levels"""

_STRUCT_SELECT = ("CASE WHEN offer IS NULL OR offer = 'None' THEN 'Offer wasn''t made' ELSE offer END AS offer, "
                  "CASE WHEN interntet_service = 'No' THEN 'No internet' ELSE internet_type END AS internet_type, "
                  "round_even(TRY_CAST(trim(latitude) AS DECIMAL(38,18)), 5)::DOUBLE AS latitude, "
                  "round_even(TRY_CAST(trim(longitude) AS DECIMAL(38,18)), 5)::DOUBLE AS longitude")

STANDARD_SCALE_SQL = f"""WITH {_TRAIN},
t AS (SELECT customer_id, split, monthly_charge::DOUBLE AS monthly_charge, total_charges::DOUBLE AS total_charges,
             tenure_months::DOUBLE AS tenure_months,
             round_even(TRY_CAST(trim(latitude) AS DECIMAL(38,18)), 5)::DOUBLE AS latitude,
             round_even(TRY_CAST(trim(longitude) AS DECIMAL(38,18)), 5)::DOUBLE AS longitude FROM split),
long AS (FROM t UNPIVOT INCLUDE NULLS (x FOR column_name IN
          (monthly_charge, total_charges, tenure_months, latitude, longitude))),
scale_stats AS (SELECT column_name, avg(x) AS m, CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1 ELSE stddev_pop(x) END AS s
       FROM long WHERE split = 'train' GROUP BY column_name)
SELECT customer_id, long.column_name, (x - m) / s AS scaled FROM long JOIN scale_stats ON long.column_name = scale_stats.column_name"""

QUANTILE_BIN_SQL = f"""WITH {_TRAIN},
e AS (SELECT list_sort(list_distinct(quantile_cont(age::DOUBLE, [0, 1/6, 2/6, 3/6, 4/6, 5/6, 1]))) AS edges
      FROM train WHERE age IS NOT NULL),
i AS (SELECT list_slice(edges, 2, len(edges) - 1) AS inner_edges FROM e)
SELECT customer_id, age::DOUBLE AS value,
       CASE WHEN age IS NULL THEN NULL ELSE len(list_filter(inner_edges, lambda x: x < age))::INTEGER END AS bin
FROM split, i"""

MEDIAN_IMPUTE_SQL = f"""WITH {_TRAIN},
m AS (SELECT * , CASE WHEN {"(('0x' || substr(md5('42:mask:' || customer_id), 1, 13))::BIGINT / 4503599627370496.0)"} < 0.2
                      THEN NULL ELSE age END AS age_NA FROM split),
med AS (SELECT quantile_cont(age_NA::DOUBLE, 0.5) FILTER (WHERE split = 'train') AS ma,
               quantile_cont(median_income::DOUBLE, 0.5) FILTER (WHERE split = 'train') AS mi FROM m)
SELECT customer_id, 'age_NA' AS column_name, coalesce(age_NA::DOUBLE, ma) AS filled FROM m, med
UNION ALL
SELECT customer_id, 'median_income', coalesce(median_income::DOUBLE, mi) FROM m, med"""

ORDINAL_ENCODE_SQL = f"""WITH {COHORT_SQL},
long AS (FROM (SELECT customer_id, {', '.join(features.ORDINAL_LEVELS)} FROM cohort)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(features.ORDINAL_LEVELS)})))
SELECT customer_id, column_name,
       CAST(CASE WHEN v IS NULL THEN NULL WHEN column_name = 'contract'
                 THEN list_position(['Month-to-Month', 'One Year', 'Two Year'], v) - 1
                 ELSE list_position(['No', 'Yes'], v) - 1 END AS INTEGER) AS code
FROM long"""

FEATURE_FLAGS_SQL = f"""WITH {COHORT_SQL}
SELECT customer_id, (age IS NULL)::INTEGER AS missing_age, (median_income IS NULL)::INTEGER AS missing_median_income,
       CASE WHEN total_refunds > 0 THEN 1 ELSE 0 END AS refund_present,
       CASE WHEN (coalesce(online_security = 'Yes', false)::INTEGER + coalesce(online_backup = 'Yes', false)::INTEGER
                  + coalesce(device_prot_plan = 'Yes', false)::INTEGER
                  + coalesce(premium_support = 'Yes', false)::INTEGER) >= 3 THEN 1 ELSE 0 END AS premium_services,
       CASE WHEN tenure_months <= 6 THEN 1 ELSE 0 END AS is_new_client
FROM cohort"""

STRUCTURIZE_SQL = f"""WITH {COHORT_SQL}
SELECT * EXCLUDE (country, state, quarter, location_id, service_id, status_id, churn_score, customer_status, target)
       REPLACE ({_STRUCT_SELECT},
                CASE WHEN churn_category IS NULL OR regexp_full_match(churn_category, '\\s*') THEN 'did not churn'
                     ELSE churn_category END AS churn_category,
                CASE WHEN churn_reason IS NULL OR regexp_full_match(churn_reason, '\\s*') THEN 'did not churn'
                     ELSE churn_reason END AS churn_reason),
       age AS age_NA
FROM cohort"""

PREPARE_FEATURES_SQL = f"""WITH {COHORT_SQL}
SELECT * EXCLUDE (country, state, quarter, location_id, service_id, status_id, churn_score, customer_status,
                  churn_reason, churn_category, age, mean_income, zip_code, gender, satisfaction_score, churn_label,
                  target)
       REPLACE ({_STRUCT_SELECT}),
       age AS age_NA, target
FROM cohort"""

"""What each customer subscribed to when: a dated history from the landed scoring files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.plans.inbox import FIRST_LANDINGS_SQL, landed_stream
from churnscope.plans.ingest import rejected_row_sql
from churnscope.session import work_dir
from churnscope.streaming.inbox import business_day

TERMS = ["contract", "offer", "internet_type", "payment_method", "monthly_charge"]


def dated_periods(rows: DataFrame, terms: Sequence[str] = TERMS, key: str = "customer_id") -> DataFrame:
    """One row per customer and period of equal ``terms``: valid_from, and valid_to unless it is the latest.

    ``rows`` carry business_day, arrived_at and source_file. A day's terms are
    those that arrived last; ties go to the larger source_file, then the larger
    terms. A missing term keeps its value of the customer's day before. Periods
    hang on the rows alone, so a late file changes the days it belongs to.
    """
    last = F.max(F.struct("arrived_at", "source_file", *terms)).alias("_last")
    days = rows.groupBy(key, "business_day").agg(last)
    in_order = Window.partitionBy(key).orderBy("business_day")
    days = days.select(key, "business_day", *[F.last(f"_last.{t}", ignorenulls=True).over(in_order).alias(t) for t in terms])
    now = F.struct(*terms)
    # A customer's first day has no day before, so it differs from it.
    days = days.withColumn("_new", ~now.eqNullSafe(F.lag(now).over(in_order)))
    return days.where("_new").select(key, F.col("business_day").alias("valid_from"),
                                     F.lead("business_day").over(in_order).alias("valid_to"), *terms)


def service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history of all customers' terms and returns it; a rerun replaces it."""
    landed = landed_stream(spark, data_dir).read("clean").withColumn("business_day", business_day())
    path = work_dir(spark, "service_history", data_dir)
    dated_periods(landed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_TEXTS = ", ".join(f"CASE WHEN trim({t}) <> '' THEN {t} END AS {t}" for t in TERMS[:-1])
_KEPT = ", ".join(f"last_value({t} IGNORE NULLS) OVER w AS {t}" for t in TERMS)
_CHANGED = " OR ".join(f"{t} IS DISTINCT FROM lag({t}) OVER w" for t in TERMS)

SERVICE_HISTORY_SQL = f"""WITH {FIRST_LANDINGS_SQL},
typed AS (
  SELECT customer_id, source_file, arrived_at, {_TEXTS}, TRY_CAST(trim(monthly_charge) AS DECIMAL(10,2)) AS monthly_charge,
         CAST(regexp_extract(source_file, 'landing/scoring/(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS day
  FROM firsts WHERE NOT ({rejected_row_sql()})),
latest AS (
  SELECT * FROM typed QUALIFY row_number() OVER (
    PARTITION BY customer_id, day
    ORDER BY arrived_at DESC, source_file DESC, {", ".join(f"{t} DESC NULLS LAST" for t in TERMS)}) = 1),
kept AS (SELECT customer_id, day, {_KEPT} FROM latest WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
turns AS (SELECT *, lag(day) OVER w IS NULL OR {_CHANGED} AS new FROM kept
          WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to, {", ".join(TERMS)}
FROM turns WHERE new"""

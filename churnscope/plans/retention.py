"""How long customers stay, and what those of today will pay in the months ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import not_equal_keep_null
from churnscope.plans.reports import _full_with
from churnscope.plans.views import full
from churnscope.session import cut_lineage

CURVE_CTES = """months AS (
  SELECT contract, tenure_months, count(*) AS n, count(*) FILTER (WHERE churn_label = 'Yes') AS churned
  FROM full_view WHERE contract IS NOT NULL AND tenure_months IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT contract, tenure_months, churned,
         sum(n) OVER (PARTITION BY contract ORDER BY tenure_months DESC) AS at_risk FROM months),
curve AS (
  SELECT contract, tenure_months, at_risk::BIGINT AS at_risk, churned::BIGINT AS churned,
         product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure_months) AS retained FROM risks)"""

RETENTION_CURVE_SQL = _full_with("SELECT * FROM curve", CURVE_CTES)

REVENUE_FORECAST_SQL = _full_with("""
SELECT contract, months_ahead::INT AS months_ahead, count(*)::BIGINT AS customers,
       sum(later.retained / now.retained) AS expected_customers,
       sum(later.retained / now.retained * coalesce(monthly_charge, 0)::DOUBLE) AS expected_revenue
FROM staying JOIN curve AS now USING (contract, tenure_months), range(1, 13) AS ahead(months_ahead),
     LATERAL (SELECT max_by(retained, c.tenure_months) AS retained FROM curve AS c
              WHERE c.contract = staying.contract AND c.tenure_months <= staying.tenure_months + months_ahead) AS later
GROUP BY contract, months_ahead""", CURVE_CTES + """,
staying AS (
  SELECT contract, tenure_months, monthly_charge FROM full_view
  WHERE customer_status IS DISTINCT FROM 'Churned' AND churn_label IS DISTINCT FROM 'Yes'
    AND contract IS NOT NULL AND tenure_months IS NOT NULL)""")


def survival(customers: DataFrame, group: str, months: str, left: str = "churn_label") -> DataFrame:
    """Kaplan-Meier estimate per group: at_risk, churned and retained after each month.

    Customers whose ``left`` is not 'Yes' count as there up to their last known
    month and as unknown afterwards. The windows run over one row per group and month.
    """
    per_month = customers.where(F.col(group).isNotNull() & F.col(months).isNotNull()).groupBy(group, months).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(left) == "Yes").alias("churned"))
    onwards = Window.partitionBy(group).orderBy(F.desc(months))
    return per_month.withColumn("at_risk", F.sum("_n").over(onwards)).select(
        group, months, "at_risk", "churned",
        F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.partitionBy(group).orderBy(months)).alias("retained"))


def forecast(staying: DataFrame, curve: DataFrame, group: str, months: str, charge: str, horizon: int = 12) -> DataFrame:
    """Expected customers and revenue per group for each of the next ``horizon`` months.

    A customer's chance to be there later is the curve then, by the curve now;
    between and beyond its months the curve keeps its last value. Customers of
    equal tenure are added up first, so the join sees one row per group and month.
    """
    cells = staying.where(F.col(group).isNotNull() & F.col(months).isNotNull()).groupBy(group, months).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(charge), F.lit(0)).cast("double").alias("_charge"))
    until = F.coalesce(F.lead(months).over(Window.partitionBy(group).orderBy(months)), F.lit(2**31 - 1))
    steps = curve.select(group, F.col(months).alias("_from"), until.alias("_until"), F.col("retained").alias("_later"))
    ahead = cells.join(curve.select(group, months, "retained"), [group, months]).withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    then = F.col(months) + F.col("months_ahead")
    placed = ahead.join(steps, group).where((F.col("_from") <= then) & (then < F.col("_until")))
    chance = F.col("_later") / F.col("retained")
    return placed.groupBy(group, "months_ahead").agg(
        F.sum("_n").alias("customers"), F.sum(chance * F.col("_n")).alias("expected_customers"),
        F.sum(chance * F.col("_charge")).alias("expected_revenue"))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each contract's customers still there after each month of tenure."""
    return survival(full(spark, data_dir), "contract", "tenure_months")


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """How many of today's customers remain, and what they pay, in each of the next months, per contract."""
    customers = full(spark, data_dir)
    curve = cut_lineage(survival(customers, "contract", "tenure_months"))
    staying = customers.where(not_equal_keep_null("customer_status", "Churned") & not_equal_keep_null("churn_label", "Yes"))
    return forecast(staying, curve, "contract", "tenure_months", "monthly_charge", horizon)

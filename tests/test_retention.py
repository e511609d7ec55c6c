"""Retention curve and revenue forecast against SQL, and their laws on made-up rows."""

import pytest

from churnscope.plans import retention
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(retention.retention_curve, retention.RETENTION_CURVE_SQL),
                                     (retention.revenue_forecast, retention.REVENUE_FORECAST_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_customers_who_stay_count_until_they_are_last_seen(spark):
    rows = [("a", 1, "Yes", 10.0), ("a", 1, None, None), ("a", 3, "Yes", 10.0), ("a", 5, "No", 20.0), ("b", 2, "No", 5.0),
            (None, 1, "Yes", 1.0), ("a", None, "Yes", 1.0)]
    customers = spark.createDataFrame(rows, "plan string, months int, churn_label string, charge double")
    curve = retention.survival(customers, "plan", "months")
    assert sorted(map(tuple, curve.collect())) == [
        ("a", 1, 4, 1, 0.75), ("a", 3, 2, 1, 0.375), ("a", 5, 1, 0, 0.375), ("b", 2, 1, 0, 1.0)]
    staying = customers.where("churn_label is null or churn_label = 'No'")
    got = sorted(map(tuple, retention.forecast(staying, curve, "plan", "months", "charge", horizon=2).collect()))
    assert got == [("a", 1, 2, 2.0, 20.0), ("a", 2, 2, 1.5, 20.0), ("b", 1, 1, 1.0, 5.0), ("b", 2, 1, 1.0, 5.0)]

"""Reports and views against the same questions asked of DuckDB."""

import pytest

from churnscope.plans import reports, views
from oracle import assert_same, duck

CASES = [
    (views.full_view, views.FULL_VIEW_SQL),
    (views.export_full_view_csv, views.FULL_VIEW_SQL),
    (views.master_view, views.MASTER_VIEW_SQL),
    (views.geo_view, views.GEO_VIEW_SQL),
    (views.census_income, views.CENSUS_INCOME_SQL),
    (views.rekey_population, views.REKEY_POPULATION_SQL),
    (views.split_lat_long, views.SPLIT_LAT_LONG_SQL),
    (reports.churn_rate_by_contract, reports.CHURN_RATE_BY_CONTRACT_SQL),
    (reports.churn_rate_by_value, reports.CHURN_RATE_BY_VALUE_SQL),
    (reports.null_profile, reports.NULL_PROFILE_SQL),
    (reports.blank_profile, reports.BLANK_PROFILE_SQL),
    (reports.negative_profile, reports.NEGATIVE_PROFILE_SQL),
    (reports.cardinality_profile, reports.CARDINALITY_PROFILE_SQL),
    (reports.value_counts, reports.VALUE_COUNTS_SQL),
    (reports.crosstab_share, reports.CROSSTAB_SHARE_SQL),
    (reports.churn_reason_mix, reports.CHURN_REASON_MIX_SQL),
    (reports.positive_share, reports.POSITIVE_SHARE_SQL),
    (reports.describe_by_cohort, reports.DESCRIBE_BY_COHORT_SQL),
    (reports.quantiles, reports.QUANTILES_SQL),
    (reports.histogram, reports.HISTOGRAM_SQL),
    (reports.box_stats, reports.BOX_STATS_SQL),
    (reports.geo_density, reports.GEO_DENSITY_SQL),
    (reports.segment_profile, reports.SEGMENT_PROFILE_SQL),
    (reports.top_revenue_customers, reports.TOP_REVENUE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)

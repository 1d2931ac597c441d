"""Star-schema analyses compared with their SQL statements on DuckDB."""

import pytest

from campaignlens.plans import star
from conftest import assert_same, duck, sf_dir

CASES = [
    (star.users_by_cohort_job, star.USERS_BY_COHORT_SQL),
    (star.purchases_by_cohort_job, star.PURCHASES_BY_COHORT_SQL),
    (star.purchases_by_campaign_month_job, star.PURCHASES_BY_CAMPAIGN_MONTH_SQL),
    (star.daily_campaign_sales_job, star.DAILY_CAMPAIGN_SALES_SQL),
    (star.daily_campaign_leads_job, star.DAILY_CAMPAIGN_LEADS_SQL),
    (star.sales_to_lead_ratio_job, star.SALES_TO_LEAD_RATIO_SQL),
    (star.monthly_new_sales_revenue_job, star.MONTHLY_NEW_SALES_REVENUE_SQL),
    (star.top_new_sales_revenue_job, star.TOP_NEW_SALES_REVENUE_SQL),
    (star.top_new_sales_per_group_job, star.TOP_NEW_SALES_PER_GROUP_SQL),
    (star.renewal_revenue_share_job, star.RENEWAL_REVENUE_SHARE_SQL),
    (star.revenue_by_cohort_job, star.REVENUE_BY_COHORT_SQL),
    (star.registration_to_purchase_conversion_job, star.REGISTRATION_TO_PURCHASE_CONVERSION_SQL),
    (star.cohort_purchase_retention_job, star.COHORT_PURCHASE_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_top_new_sales_order(spark):
    base = sf_dir("sf0.01")
    rows = star.top_new_sales_revenue_job(spark, base).collect()
    got = [tuple(r) for r in rows]
    want = duck(base).execute(star.TOP_NEW_SALES_REVENUE_SQL).fetchall()
    assert [r[:4] for r in got] == [tuple(w[:4]) for w in want]

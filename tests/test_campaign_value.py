"""Cost, revenue and churn by campaign and cohort: against SQL, and small tables with answers written beside them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from campaignlens.plans import campaign_value as V
from campaignlens.sources import tables as T
from conftest import assert_same, duck, sf_dir, spark_rows

CASES = [
    (V.campaign_cost_per_acquisition_job, V.CAMPAIGN_COST_PER_ACQUISITION_SQL),
    (V.campaign_ltv_by_cohort_month_job, V.CAMPAIGN_LTV_BY_COHORT_MONTH_SQL),
    (V.campaign_return_on_spend_job, V.CAMPAIGN_RETURN_ON_SPEND_SQL),
    (V.renewal_churn_by_cohort_job, V.RENEWAL_CHURN_BY_COHORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


@pytest.fixture(scope="module")
def small(spark):
    """Users 1 and 2 come through campaign 7 in January, 3 through an unknown one; 1 and 2 pay."""
    jan, feb, mar, may = (date(2021, m, 10) for m in (1, 2, 3, 5))
    eu = Decimal
    rows = {
        "users": [(1, jan, "AA", 7), (1, feb, "AA", 8), (2, jan, None, 7), (3, feb, "AA", 99), (4, None, "AA", 7)],
        "purchases": [(10, 1, jan, 7), (10, 1, jan, 7), (20, 2, mar, 7), (30, None, jan, 7), (40, 4, jan, None)],
        "payments": [(1, 10, jan, eu(10), "first_sale"), (1, 10, jan, eu(10), "first_sale"),
                     (2, 10, feb, eu(20), " Renewal"), (3, 10, may, None, "renewal"), (4, 20, mar, eu(-5), "renewal"),
                     (5, 20, mar, eu(7), "renewal"), (6, None, mar, eu(99), "renewal")],
        "campaign_spend": [(1, 7, jan, eu(25)), (1, 7, jan, eu(25)), (2, 7, jan, eu(-1)), (3, 8, feb, None),
                           (4, 7, may, eu(3))],
        "campaigns": [(7, "seven", None), (8, "eight", None)],
    }
    return {name: spark.createDataFrame(r, T.SCHEMAS[name]) for name, r in rows.items()}


def test_costs(small):
    found = V.campaign_cost_per_acquisition(*[small[n] for n in ("campaign_spend", "users", "purchases", "campaigns")])
    assert {(r[0], r[1].month, float(r[2]), *r[3:]) for r in found.collect()} == {
        ("seven", 1, 24.0, 2, 1, 12.0, 24.0), ("seven", 3, 0.0, 0, 1, None, 0.0), ("seven", 5, 3.0, 0, 0, None, None),
        ("eight", 2, 0.0, 0, 0, None, None), (None, 2, 0.0, 1, 0, 0.0, None), (None, 1, 0.0, 0, 1, None, 0.0)}


def test_lifetime_value_and_return(small):
    lifetime = V.campaign_ltv_by_cohort_month(*[small[n] for n in ("users", "campaigns", "purchases", "payments")],
                                              last_month=date(2021, 4, 1))
    assert [tuple(map(float, r[2:])) for r in lifetime.where("campaign_name = 'seven'").orderBy("months_since").collect()
            ] == [(0, 2, 10, 5), (1, 2, 30, 15), (2, 2, 32, 16), (3, 2, 32, 16)]
    assert lifetime.where("campaign_name is null").count() == 3
    costs = V.campaign_cost_per_acquisition(*[small[n] for n in ("campaign_spend", "users", "purchases", "campaigns")])
    assert spark_rows(V.campaign_return_on_spend(costs, lifetime).drop("month")) == [
        ("seven", 3.0, 0.0, 0.0, None), ("seven", 24.0, 32.0, 1.333333, 1)]


def test_churn_counts_months_between_renewals(small):
    found = V.renewal_churn_by_cohort(small["payments"], small["purchases"], small["users"], date(2021, 6, 1))
    assert [(r.month.month, r.nr_renewing, r.nr_stopped) for r in found.orderBy("month").collect()] == [
        (2, 1, 0), (3, 2, 1), (4, 1, 0), (5, 1, 1)]


def test_empty_tables(small):
    none = {n: t.limit(0) for n, t in small.items()}
    assert V.renewal_churn_by_cohort(none["payments"], none["purchases"], none["users"]).count() == 0
    assert V.campaign_ltv_by_cohort_month(*[none[n] for n in ("users", "campaigns", "purchases", "payments")]).count() == 0

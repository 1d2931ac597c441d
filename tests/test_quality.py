"""Conforming jobs, quality checks and RFM scores compared with DuckDB."""

import pytest

from campaignlens.plans import quality as Q
from campaignlens.plans import star
from conftest import assert_same, duck, sf_dir

CASES = [
    (Q.clean_users_job, Q.CLEAN_USERS_SQL),
    (Q.clean_purchases_job, Q.CLEAN_PURCHASES_SQL),
    (Q.validate_revenue_job, Q.VALIDATE_REVENUE_SQL),
    (Q.referential_integrity_report_job, Q.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (star.rfm_segments_job, star.RFM_SEGMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same(job(spark, base), duck(base), sql)

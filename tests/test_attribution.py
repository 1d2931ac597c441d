"""Conversion and attribution analyses compared with SQL statements on DuckDB."""

import pytest

from campaignlens.plans import attribution as A
from campaignlens.plans import conversion as C
from conftest import assert_same, duck, sf_dir

CASES = [
    (C.first_purchase_dates_job, C.FIRST_PURCHASE_DATES_SQL),
    (C.first_registration_campaign_job, C.FIRST_REGISTRATION_CAMPAIGN_SQL),
    (C.avg_days_to_purchase_job, C.AVG_DAYS_TO_PURCHASE_SQL),
    (A.sequence_conversions_job, A.SEQUENCE_CONVERSIONS_SQL),
    (A.touchpoint_attribution_job, A.TOUCHPOINT_ATTRIBUTION_SQL),
    (A.sessionize_events_job, A.SESSIONIZE_EVENTS_SQL),
    (A.touchpoint_attribution_timestamp_job, A.TOUCHPOINT_ATTRIBUTION_TIMESTAMP_SQL),
    (A.session_first_last_touch_job, A.SESSION_FIRST_LAST_TOUCH_SQL),
    (A.build_sessions_job, A.BUILD_SESSIONS_SQL),
    (A.conversion_paths_job, A.CONVERSION_PATHS_SQL),
    (A.last_touch_revenue_by_channel_job, A.LAST_TOUCH_REVENUE_BY_CHANNEL_SQL),
    (A.linear_attribution_by_channel_job, A.LINEAR_ATTRIBUTION_BY_CHANNEL_SQL),
    (A.time_decay_attribution_job, A.TIME_DECAY_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same(job(spark, base), duck(base), sql)

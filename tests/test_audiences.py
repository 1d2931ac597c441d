"""Bounces, touches before purchases, shared audiences and alerts: against SQL, and answers written by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from campaignlens.plans import audiences as A
from conftest import assert_same, duck, sf_dir, spark_rows

CASES = [
    (A.session_bounce_rate_job, A.SESSION_BOUNCE_RATE_SQL),
    (A.touches_before_first_purchase_job, A.TOUCHES_BEFORE_FIRST_PURCHASE_SQL),
    (A.campaign_audience_overlap_job, A.CAMPAIGN_AUDIENCE_OVERLAP_SQL),
    (A.campaign_activity_alerts_job, A.CAMPAIGN_ACTIVITY_ALERTS_SQL),
]
EVENT = "uuid bigint, created_at timestamp_ntz, campaign_name string, campaign_channel string, type_of_conversion string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


@pytest.fixture(scope="module")
def events(spark):
    """User 1 has a visit of two events and a bounce; user 2 buys at once; user 3 has no times."""
    def at(hour: int, minute: int) -> datetime:
        return datetime(2021, 5, 1, hour, minute)

    return spark.createDataFrame([
        (1, at(10, 0), "Spring", "mail", None), (1, at(10, 0), "Spring", "mail", None),
        (1, at(10, 30), "fall", "ads", None), (1, at(11, 1), None, "mail", "purchases"),
        (2, at(9, 0), "fall", None, "purchases"), (3, None, "SPRING", "ads", None), (3, None, "fall", "ads", None),
        (4, at(0, 0), "spring", "ads", None), (None, at(1, 0), "fall", "ads", None)], EVENT)


def test_small_answers(events):
    day = date(2021, 5, 1)
    assert set(spark_rows(A.session_bounce_rate(events))) == {
        ("mail", day, 2, 1, 0.5), (None, day, 1, 1, 1.0), ("ads", day, 1, 1, 1.0)}
    assert set(spark_rows(A.touches_before_first_purchase(events))) == {("mail", 2, 1, 2.0), (None, 0, 1, 0.0)}
    assert spark_rows(A.campaign_audience_overlap(events)) == [("fall", "spring", 2, 3, 2, 0.666667)]


def test_a_silent_day_is_reported_above_nine_users_a_day(spark):
    first = date(2021, 1, 1)
    rows = [(name, first + timedelta(k), n, 0, 0) for name, n in [("nine", 9), ("ten", 10), (None, 50)] for k in range(28)]
    funnel = spark.createDataFrame(rows, "campaign_name string, day date, nr_touch_users bigint, "
                                         "nr_registering_users bigint, nr_purchasing_users bigint")
    found = A.campaign_activity_alerts(funnel, first + timedelta(28))
    assert spark_rows(found) == [("ten", "touch_users", date(2021, 1, 29), 0, 10.0)]
    assert A.campaign_activity_alerts(funnel, date(2020, 1, 1)).count() == 0


def test_no_events(events):
    for query in (A.session_bounce_rate, A.touches_before_first_purchase, A.campaign_audience_overlap):
        assert query(events.limit(0)).count() == 0

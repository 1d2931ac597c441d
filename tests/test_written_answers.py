"""Small tables whose answers were worked out by hand, not by another query."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from campaignlens.plans import attribution, conversion, sessions, star
from campaignlens.sources import tables as T
from conftest import spark_rows

EVENT = ("uuid bigint, created_at timestamp_ntz, name string, type_of_conversion string, country string, "
         "campaign_name string, campaign_channel string")
KINDS = {"touch": ("campaign_touchpoint", None), "registration": ("conversion_event", "registrations"),
         "purchase": ("conversion_event", "purchases")}


def at(day: int, time: str) -> datetime:
    return datetime.fromisoformat(f"2020-01-{day:02} {time}")


def test_days_to_purchase(spark):
    rows = [(1, 1, "registration", "DE", "b"), (1, 1, "touch", "DE", "a"), (1, 3, "purchase", "DE", "x"),
            (1, 4, "purchase", "DE", "y"), (1, 9, "purchase", "DE", "x"), (2, 2, "purchase", "FR", "c"),
            (2, 5, "registration", "FR", "c"), (3, 1, "registration", "ES", "d"), (3, 1, "touch", "IT", "e"),
            (3, 2, "purchase", "ES", "d"), (4, 1, "purchase", "DE", "a")]
    events = spark.createDataFrame([(u, at(d, "10:00"), *KINDS[k], c, n, None) for u, d, k, c, n in rows], EVENT)
    assert set(spark_rows(conversion.avg_days_to_purchase(events))) == {
        ("DE", "a", 3), ("FR", "c", -3), ("ES", "d", 1), ("ES", "e", 1)}


def test_attribution(spark):
    rows = [(1, 1, "09:00", "touch", "social"), (1, 1, "09:10", "touch", "email"), (1, 1, "09:20", "registration", "search"),
            (1, 1, "15:00", "touch", "display"), (1, 2, "10:00", "touch", "video"), (1, 3, "10:00", "purchase", "email"),
            (1, 4, "10:00", "purchase", "social"), (1, 5, "10:00", "purchase", "video"),
            (2, 1, "08:00", "registration", "search")]
    events = spark.createDataFrame([(u, at(d, t), *KINDS[k], None, None, c) for u, d, t, k, c in rows], EVENT)
    found = attribution.touchpoint_attribution(events)
    assert {(r[0], r[1], r[2], *r[-4:]) for r in found.collect()} == {
        (1, 1, 1, "display", "search", None, None), (1, 3, 3, None, None, "email", None),
        (1, 4, 4, None, None, None, "social"), (1, 5, 5, None, None, None, None), (2, 1, 6, None, "search", None, None)}
    assert set(spark_rows(attribution.session_first_last_touch(events))) == {
        (1, 1, "social", "email"), (1, 2, "display", "display"), (1, 3, "video", "video")}


def test_cohorts_campaigns_and_first_sales(spark):
    first, second, autumn = date(2020, 1, 1), date(2020, 1, 2), date(2021, 10, 5)
    country = spark.createDataFrame([("DE", "Germany", "EU")], T.COUNTRY)
    campaigns = spark.createDataFrame([(1, "a", "s1"), (2, "b", "s2")], T.CAMPAIGNS)
    users = spark.createDataFrame([(1, first, "DE", 1), (2, first, "DE", 1), (3, first, "XX", 1), (4, second, "DE", 9)], T.USERS)
    purchases = spark.createDataFrame([(10, 1, first, 1), (11, 2, autumn, 2), (12, 4, second, 9)], T.PURCHASES)
    revenue = spark.createDataFrame([(p, Decimal(eu), kind) for p, eu, kind in [
        (10, 10, "first_sale"), (10, 5, "first_sale"), (11, 7, "renewal"), (12, 9, "first_sale")]], T.REVENUE)
    assert spark_rows(star.users_by_cohort(users, country)) == [(2020, "Germany", "EU", 3)]
    assert spark_rows(star.purchases_by_cohort(purchases, users, country)) == [(2020, "Germany", "EU", 3)]
    assert set(spark_rows(star.sales_to_lead_ratio(purchases, users, campaigns).where("campaign_name = 'a'"))) == {
        ("a", first, 0.3333)}
    top = star.top_new_sales_revenue(purchases, revenue, campaigns).collect()
    assert [(r[0], r[1], r[2], r[3], float(r[4])) for r in top if r[0]] == [("s1", 2020, 1, "2020-1", 15.0)]


def sessions_of(spark, rows):
    return spark.createDataFrame([(u, i, at(1, a), at(1, b)) for u, i, a, b in rows], T.SESSIONS)


def test_session_metrics(spark):
    table = sessions_of(spark, [(1, 1, "10:00:59", "10:01:00"), (1, 2, "12:00:00", "12:00:59"), (2, 6, "09:00", "09:00")])
    later = [(1, 3, at(2, "08:00"), at(2, "08:10")), (1, 4, at(2, "12:00"), at(2, "12:05")), (1, 5, at(2, "23:50"), at(3, "00:10"))]
    table = table.unionByName(spark.createDataFrame(later, T.SESSIONS))
    single = [(sessions.avg_session_duration, 6.0), (sessions.multi_session_user_days, 2),
              (sessions.avg_sessions_on_multi_days, 2.5), (sessions.multi_session_users, 1)]
    assert [float(query(table).first()[0]) for query, _ in single] == [answer for _, answer in single]


@pytest.mark.parametrize("query,kept", [
    (sessions.remove_duplicate_sessions, [1, 2, 3, 4, 5, 10, 10]), (sessions.dedupe_session_ids, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),
    (sessions.drop_contained_sessions, [1, 2, 4, 7, 10])])
def test_duplicate_sessions(spark, query, kept):
    hour = ("10:00", "11:00")
    table = sessions_of(spark, [
        (1, 1, *hour), (1, 1, *hour), (2, 2, "10:00", "12:00"), (2, 3, "10:30", "11:00"), (3, 4, "10:00", "12:00"),
        (3, 5, "10:10", "10:20"), (3, 6, "10:30", "10:40"), (4, 7, *hour), (4, 8, *hour), (4, 9, *hour),
        (5, 10, *hour), (5, 10, "10:00", "11:05")])
    found = query(table).collect()
    assert sorted(r.session_id for r in found) == kept
    if len(set(kept)) == len(kept):
        assert [r.session_end - r.session_start for r in found if r.session_id == 10] == [timedelta(minutes=65)]


@pytest.mark.parametrize("first,second,apart", [
    ("10:00:00", "10:30:59", False), ("10:00:59", "10:31:00", True)])
def test_thirty_minute_gaps(spark, first, second, apart):
    events = spark.createDataFrame([(1, at(1, t), *KINDS["touch"], None, None, t) for t in (first, second)], EVENT)
    assert attribution.session_first_last_touch(events).count() == 1 + apart

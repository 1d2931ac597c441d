"""Profiles and the comparison of tracked and booked conversions against SQL; a second run changes nothing."""

from __future__ import annotations

import pytest

from campaignlens.plans import customers as C
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, write_table
from conftest import assert_same, duck, sf_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(C.customer_profile_job, C.CUSTOMER_PROFILE_SQL),
                                     (C.reconcile_conversion_events_job, C.RECONCILE_CONVERSION_EVENTS_SQL)])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def test_repeated_rows_and_reruns_change_nothing(spark, tmp_path):
    t, out = Tables(spark, sf_dir("sf0.001")), str(tmp_path / "table")
    once = [t.users, ev.typed_events(t.event_log), t.sessions, t.purchases, t.payments]
    first = spark_rows(write_table(C.customer_profile(*once), out))
    assert spark_rows(write_table(C.customer_profile(*[rows.union(rows) for rows in once]), out)) == first


def test_unmatched_entries_are_written_with_their_side(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.001"))
    entries = C.conversion_entries(ev.typed_events(t.event_log), t.users, t.purchases)
    report = C.reconcile_conversion_events(entries).toPandas()
    for _ in range(2):
        sides = C.write_unmatched(entries, str(tmp_path / "unmatched")).groupBy("side").count().collect()
        assert {r.side: r["count"] for r in sides} == {"tracked": report.nr_tracked_only.sum(),
                                                       "booked": report.nr_booked_only.sum()}
    assert C.reconcile_conversion_events(entries.limit(0)).count() == 0

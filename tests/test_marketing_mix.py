"""The response to spend is recovered from registrations made up with a known one."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from campaignlens.plans import marketing_mix as M
from campaignlens.sources.tables import Tables
from conftest import sf_dir


def test_a_known_response_is_found():
    draw = np.random.default_rng(1)
    days = 700
    weekday = np.arange(days) % 7
    spend = draw.gamma(1.0, 200.0, days) * (draw.random(days) < 0.6)
    carried = M.carried_over(spend, 0.6)
    assert np.allclose(carried[:2], [spend[0], spend[1] + 0.6 * spend[0]])
    truth = 20 + 5 * (weekday > 4) + 60 * carried / (carried + 300)
    found = M.fit_response(spend, draw.poisson(truth).astype(float), weekday)
    assert 0.4 <= found["carry_over"] <= 0.8
    assert abs(found["registrations_from_spend_per_day"] - (60 * carried / (carried + 300)).mean()) < 6
    assert found["test_error"] < 0.75 * found["test_error_without_spend"]
    assert 0 < found["next_100_eu_registrations"] < 15


def test_useless_spend_has_no_effect(spark):
    draw = np.random.default_rng(2)
    first = date(2020, 1, 1)
    rows = [(name, first + timedelta(d), float(draw.integers(0, 500)), int(draw.poisson(5)), first, first + timedelta(399))
            for name in ("a", "b") for d in range(400)]
    table = spark.createDataFrame(rows + [("unpaid", first, 0.0, 3, first, first + timedelta(399))],
                                  "campaign_name string, day date, spend double, registrations long, "
                                  "first_day date, last_day date")
    found = M.marketing_mix_model(table).collect()
    assert {r.campaign_name for r in found} == {"a", "b"} and all(r.nr_days == 400 for r in found)
    assert all(r.registrations_from_spend_per_day < 1 for r in found)
    assert M.marketing_mix_model(table.limit(0)).count() == 0


def test_every_campaign_with_spend_gets_a_response(spark):
    found = M.marketing_mix_model_job(spark, sf_dir("sf0.01")).collect()
    t = Tables(spark, sf_dir("sf0.01"))
    paid = t.campaign_spend.where("spend_eu > 0").join(t.campaigns, "campaign_id").select("campaign_name").distinct()
    assert {r.campaign_name for r in found} == {r.campaign_name for r in paid.collect()}

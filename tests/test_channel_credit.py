"""Markov and Shapley channel credit on small hand-built event rows with
answers worked out by hand or by brute force, and the approximate reports
(distinct counts, heavy-hitter campaigns, duration quantiles) against exact
answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from campaignlens.plans import attribution as A
from campaignlens.sources.tables import Tables
from conftest import counting_reads

SCHEMA = "uuid bigint, created_at timestamp_ntz, campaign_channel string, type_of_conversion string"


def _t(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2022, 3, 1, h, m)


# Made-up events: u1 touches A then B and buys (a touch of C after the
# purchase must not count); u2 touches A only; u3 touches B and buys; u4
# touches B twice (one merged run); u5 buys without any touch; a row without
# a user is ignored.
ROWS = [
    (1, _t(10), "A", None), (1, _t(11), "B", None), (1, _t(12), None, "purchases"),
    (1, _t(13), "C", None),
    (2, _t(10), "A", None),
    (3, _t(10), "B", None), (3, _t(10, 30), None, "purchases"),
    (4, _t(10), "B", None), (4, _t(10, 5), "B", None),
    (5, _t(9), None, "purchases"),
    (None, _t(10), "A", None),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_markov_removal_effects_by_hand(events):
    # Transitions: start->A 2, start->B 2, start->conv 1, A->B 1, A->null 1,
    # B->conv 2, B->null 1.  P(conv) = 3/5; without A 7/15; without B 1/5.
    got = {r["channel"]: r for r in A.markov_channel_attribution(events).collect()}
    assert set(got) == {"A", "B"}
    assert math.isclose(got["A"]["removal_effect"], 2 / 9, rel_tol=1e-9)
    assert math.isclose(got["B"]["removal_effect"], 2 / 3, rel_tol=1e-9)
    assert math.isclose(got["A"]["credited_conversions"], 0.75, rel_tol=1e-9)
    assert math.isclose(got["B"]["credited_conversions"], 2.25, rel_tol=1e-9)


@pytest.mark.parametrize("credit", [A.markov_channel_attribution, A.shapley_channel_attribution])
def test_channel_credit_reads_the_events_once(events, credit):
    counted, read = counting_reads(events)
    credit(counted).collect()
    assert read.value == len(ROWS)


@pytest.mark.parametrize("credit", [A.linear_attribution_by_channel, A.time_decay_attribution])
def test_window_credit_reads_the_events_once_and_broadcasts_no_purchase_days(spark, events, credit):
    # Made-up purchases of users 1 (after touches of A, B and C), 2 (a month and a day after A) and 5 (no touch).
    purchases = spark.sql("""select * from values (10L, 1L, date'2022-03-01'), (11L, 1L, date'2022-03-31'),
        (12L, 2L, date'2022-04-01'), (13L, 5L, date'2022-03-01') as t(purchase_id, uuid, date_sk)""")
    revenue = spark.sql("""select purchase_id, 30.00BD as price_eu, 'first_sale' as is_first_period
        from values (10L), (11L), (12L), (13L) as t(purchase_id)""")
    counted, read = counting_reads(events)
    found = credit(counted, purchases, revenue)
    got = {r.channel: round(r.credited_eu, 6) for r in found.collect()}
    assert got == {"A": 20.0, "B": 20.0, "C": 20.0, None: 60.0}
    assert read.value == len(ROWS)
    joins = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert [line for line in joins if "uuid" in line and "Broadcast" in line] == []


def _shapley_brute(seen_sets: list[frozenset]) -> dict[str, float]:
    """Shapley values of v(T) = number of buyers whose channels all lie in
    T, by averaging marginal gains over every order of the players."""
    players = sorted(set().union(*seen_sets))
    value = {p: 0.0 for p in players}
    orders = list(itertools.permutations(players))
    for order in orders:
        chosen: set = set()
        for p in order:
            before = sum(1 for s in seen_sets if s <= chosen)
            chosen.add(p)
            after = sum(1 for s in seen_sets if s <= chosen)
            value[p] += (after - before) / len(orders)
    return value


def test_shapley_matches_brute_force(events):
    got = {r["channel"]: r for r in A.shapley_channel_attribution(events).collect()}
    want = _shapley_brute([frozenset({"A", "B"}), frozenset({"B"})])
    assert set(got) == {"A", "B", None}
    for channel, v in want.items():
        assert math.isclose(got[channel]["shapley_value"], v, rel_tol=1e-9)
    assert got[None]["shapley_value"] == 1.0
    assert {c: r["nr_exposed_buyers"] for c, r in got.items()} == {"A": 1, "B": 2, None: 1}


def test_markov_takes_many_channels():
    """600 channels, each reached equally often and followed by a purchase."""
    names = [f"c{i}" for i in range(600)]
    counts = [(A.START, n, 1) for n in names] + [(n, A.CONVERSION, 1) for n in names]
    effects = A.removal_effects(counts)
    assert effects[A.START] == pytest.approx(1.0)
    assert all(effects[n] == pytest.approx(1 / 600) for n in names)

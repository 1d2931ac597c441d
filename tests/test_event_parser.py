"""Hand-written payloads (made up for the test) with answers written beside them."""

from __future__ import annotations

import datetime as dt

import pytest
from campaignlens.sources import events as ev
from campaignlens.sources.tables import EVENT_LOG

AT = dt.datetime(2021, 3, 1)


def _log(spark, *payloads):
    return spark.createDataFrame([(p, AT) for p in payloads], EVENT_LOG)


def test_numbers_read_as_text_keep_their_digits(spark):
    log = _log(spark, '{"uuid": 1, "meta": {"os_version": 14.10}}', '{"uuid": 2, "meta": {"os_version": 14.1}}',
               '{"uuid": 3, "meta": {"os_version": 1E1}}', '{"uuid": 4, "meta": null}', '{"uuid": 5}')
    found = {r.uuid: r.os_version for r in ev.typed_events(log).collect()}
    assert found == {1: "14.10", 2: "14.1", 3: "1E1", 4: None, 5: None}


def test_fields_of_other_objects_do_not_count(spark):
    log = _log(spark, '{"debug": {"os_version": 11.0, "meta": "x"}, "uuid": 1, "meta": {"os_version": "11"}}',
               '{"debug": "\\"os_version\\":11.0,", "uuid": "2", "meta": {"os_version": 11}}',
               '{"uuid": 3, "meta": "{\\"os_version\\": 11}", "name": {"a": 1}}',
               '{"uuid": 4.0, "created_at": "2021-01-01 00:00:00", "campaign_name": "a 1,2] {3}", "meta": [1, 2]}')
    found = [(r.uuid, r.os_version, r.campaign_name) for r in ev.typed_events(log).collect()]
    assert sorted(found, key=str) == [(1, "11", None), (2, "11", None), (3, None, None), (None, None, "a 1,2] {3}")]


def test_long_texts_are_parsed(spark):
    log = _log(spark, '{"debug": "%s", "uuid": 7}' % ('\\"1, ' * 100_000), '{"debug": [%s 1], "uuid": 8}' % ("1.0, " * 100_000))
    assert sorted(r.uuid for r in ev.typed_events(log).collect()) == [7, 8]

"""The event table with VARIANT documents. Payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from campaignlens.plans import event_documents as D
from campaignlens.sources.tables import EVENT_LOG, Tables
from conftest import assert_same, counting_reads, duck, sf_dir

AT = dt.datetime(2021, 3, 1)
PAYLOADS = [
    '{"uuid": 1, "meta": {"os_version": 14.10, "new_field": {"deep": [1, 2]}}}',
    '{"uuid": 1, "meta": {"os_version": 14.1}}',
    '{"uuid": "2", "meta": {"os_version": 1E1}, "created_at": "2021-01-01 00:00:00.5"}',
    '{"uuid": 3.0, "meta": {"os_version": "14.10"}, "type_of_registration": "purchases"}',
    '{"uuid": 4, "meta": {"os_version": 11, "latitude": 1.50}, "debug": {"os_version": 9}}',
    '{"uuid": 5, "meta": "{\\"os_version\\": 1}"}',
    '{"uuid": 6, "meta": {"os_version": 1.5e-7}}',
    '{"uuid": 1} and more', "[1]", None, "", '{"uuid": 1, "uuid": 2}',
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, folder):
    assert_same(D.ingest_event_documents_job(spark, sf_dir(folder)), duck(sf_dir(folder)), D.INGEST_EVENT_DOCUMENTS_SQL)


def test_the_log_is_read_once(spark, tmp_path):
    log, read = counting_reads(spark.createDataFrame([(p, AT) for p in PAYLOADS], EVENT_LOG).coalesce(1))
    D.write_event_documents(log, str(tmp_path / "good"), str(tmp_path / "refused"))
    assert read.value == len(PAYLOADS)


def test_a_rerun_leaves_the_same_tables(spark, tmp_path):
    log = spark.createDataFrame([(p, AT) for p in PAYLOADS], EVENT_LOG)
    good, refused = str(tmp_path / "good"), str(tmp_path / "refused")
    for _ in range(2):
        D.write_event_documents(log, good, refused)
        table = D.read_event_documents(spark, good)
        assert table.count() == 7
        assert {(r.uuid, r.os_version, r.latitude) for r in D.typed_documents(table).collect()} == {
            (1, "14.1", None), (2, "10", None), (3, "14.10", None), (4, "11", 1.5), (5, None, None),
            (6, "0.00000015", None)}
        deep = table.selectExpr("variant_get(event_payload, '$.meta.new_field.deep[1]', 'int') as deep")
        assert [r.deep for r in deep.where("deep is not null").collect()] == [2]
        assert sorted(r.reason for r in spark.read.parquet(refused).collect()) == [
            "empty", "malformed", "not_object", "null", "repeated_key"]
    assert D.typed_documents(table.limit(0)).count() == 0

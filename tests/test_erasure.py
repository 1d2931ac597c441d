"""Erasure of inactive users: counts against SQL, and what is left in the written tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.plans import erasure as E
from campaignlens.sources.tables import Tables
from conftest import assert_same, duck, sf_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_users_are_in_no_table_and_a_rerun_erases_nothing(spark, folder, tmp_path):
    tables = Tables(spark, sf_dir(folder))
    report = E.erase_inactive_users(tables, str(tmp_path / "kept"))
    assert_same(report, duck(sf_dir(folder)), E.ERASE_INACTIVE_USERS_SQL)
    kept = Tables(spark, str(tmp_path / "kept"))
    gone = E.inactive_users(tables.event_log, tables.users, tables.purchases, tables.sessions)
    for name in ("users", "purchases", "sessions"):
        assert getattr(kept, name).join(gone, "uuid").count() == 0
    assert kept.purchases.drop("uuid").exceptAll(tables.purchases.drop("uuid")).count() == 0
    assert kept.event_log.exceptAll(tables.event_log).count() == 0
    again = E.erase_inactive_users(kept, str(tmp_path / "again"))
    assert again.agg(F.sum("nr_erased")).first()[0] == 0
    assert len(spark_rows(again)) == 4

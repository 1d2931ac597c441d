"""Session analyses compared with their SQL statements on DuckDB."""

import pytest

from campaignlens.plans import sessions as S
from campaignlens.sources.tables import Tables
from conftest import assert_same, duck, sf_dir, spark_rows

CASES = [
    (S.avg_session_duration_job, S.AVG_SESSION_DURATION_SQL),
    (S.sessions_per_user_day_job, S.SESSIONS_PER_USER_DAY_SQL),
    (S.multi_session_user_days_job, S.MULTI_SESSION_USER_DAYS_SQL),
    (S.avg_sessions_on_multi_days_job, S.AVG_SESSIONS_ON_MULTI_DAYS_SQL),
    (S.multi_session_users_job, S.MULTI_SESSION_USERS_SQL),
    (S.session_frequency_histogram_job, S.SESSION_FREQUENCY_HISTOGRAM_SQL),
    (S.find_duplicate_session_ids_job, S.FIND_DUPLICATE_SESSION_IDS_SQL),
    (S.dedupe_session_ids_job, S.DEDUPE_SESSION_IDS_SQL),
    (S.session_containment_pairs_job, S.SESSION_CONTAINMENT_PAIRS_SQL),
    (S.remove_duplicate_sessions_job, S.REMOVE_DUPLICATE_SESSIONS_SQL),
    (S.drop_contained_sessions_job, S.DROP_CONTAINED_SESSIONS_SQL),
    (S.upsert_sessions_job, S.UPSERT_SESSIONS_SQL),
    (S.session_minutes_per_day_job, S.SESSION_MINUTES_PER_DAY_SQL),
    (S.merge_overlapping_sessions_job, S.MERGE_OVERLAPPING_SESSIONS_SQL),
    (S.peak_concurrent_sessions_job, S.PEAK_CONCURRENT_SESSIONS_SQL),
    (S.inter_session_gaps_job, S.INTER_SESSION_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf_dir(folder)
    assert_same(job(spark, base), duck(base), sql)


def test_upsert_keeps_the_rows_of_a_table_given_as_uri(spark, tmp_path):
    rows = Tables(spark, sf_dir("odd")).sessions
    table, merged = (f"file://{tmp_path}/{n}" for n in ("table", "merged"))
    S.upsert_sessions(rows).write.parquet(table)
    got = S.merge_into_session_table(spark, rows.limit(5), table, merged)
    assert spark_rows(got) == spark_rows(spark.read.parquet(table).select(*got.columns))

"""Web-session analyses: durations, frequencies, duplicates and visits.

The ``sessions`` table holds one row per session record and is dirty: exact
copies, restated ids, nested intervals, null ends and ends before starts.
Per-user sweeps use the bucketed operators of
:mod:`campaignlens.operators.intervals`, so a user with a very long history
is spread over its days instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import path_exists
from campaignlens.functions.time import micros_between, minute_boundaries
from campaignlens.operators import intervals
from campaignlens.sources.tables import Tables

SESSION_COLUMNS = ["uuid", "session_id", "session_start", "session_end"]
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _start_day():
    return F.to_date("session_start")


# --------------------------------------------------------------------------
# duration and frequency


def avg_session_duration(sessions: DataFrame) -> DataFrame:
    """Mean session length in minute boundaries over every row (copies and
    zero-length rows included; rows without start or end skipped)."""
    d = minute_boundaries(F.col("session_start"), F.col("session_end"))
    return sessions.agg(F.avg(d).alias("avg_session_duration"))


AVG_SESSION_DURATION_SQL = """
SELECT avg(date_diff('minute', date_trunc('minute', session_start), date_trunc('minute', session_end)))
       AS avg_session_duration
FROM sessions
"""


def sessions_per_user_day(sessions: DataFrame) -> DataFrame:
    """Distinct session ids and non-null id rows per user and start day."""
    return (sessions.groupBy("uuid", _start_day().alias("date"))
            .agg(F.count_distinct("session_id").alias("nr_distinct_sessions"),
                 F.count("session_id").alias("nr_session_rows")))


SESSIONS_PER_USER_DAY_SQL = """
SELECT uuid, CAST(session_start AS DATE) AS date,
       CAST(count(DISTINCT session_id) AS BIGINT) AS nr_distinct_sessions,
       CAST(count(session_id) AS BIGINT) AS nr_session_rows
FROM sessions GROUP BY 1, 2
"""


def multi_session_user_days(sessions: DataFrame) -> DataFrame:
    """Number of user-days with more than one distinct session id."""
    per_day = sessions_per_user_day(sessions)
    return (per_day.where(F.col("nr_distinct_sessions") > 1)
            .agg(F.count(F.lit(1)).alias("nr_user_days")))


MULTI_SESSION_USER_DAYS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS nr_user_days FROM (
  SELECT uuid, CAST(session_start AS DATE) AS d FROM sessions GROUP BY 1, 2
  HAVING count(DISTINCT session_id) > 1)
"""


def avg_sessions_on_multi_days(sessions: DataFrame, threshold: int = 1) -> DataFrame:
    """Mean number of session rows (copies counted) over user-days having
    more than ``threshold`` of them; null if there are none."""
    per_day = sessions_per_user_day(sessions)
    return (per_day.where(F.col("nr_session_rows") > threshold)
            .agg(F.avg("nr_session_rows").alias("avg_nr_sessions")))


AVG_SESSIONS_ON_MULTI_DAYS_SQL = """
SELECT avg(n) AS avg_nr_sessions FROM (
  SELECT uuid, CAST(session_start AS DATE) AS d, count(session_id) AS n FROM sessions GROUP BY 1, 2)
WHERE n > 1
"""


def multi_session_users(sessions: DataFrame) -> DataFrame:
    """Distinct users with at least one day holding several distinct sessions."""
    per_day = sessions_per_user_day(sessions.where(F.col("uuid").isNotNull()))
    return (per_day.where(F.col("nr_distinct_sessions") > 1)
            .agg(F.count_distinct("uuid").alias("nr_users")))


MULTI_SESSION_USERS_SQL = """
SELECT CAST(count(DISTINCT uuid) AS BIGINT) AS nr_users FROM (
  SELECT uuid, CAST(session_start AS DATE) AS d FROM sessions WHERE uuid IS NOT NULL GROUP BY 1, 2
  HAVING count(DISTINCT session_id) > 1)
"""


def session_frequency_histogram(sessions: DataFrame) -> DataFrame:
    """Users and user-days with 1, 2, 3-8 and more than 8 sessions a day."""
    n = F.col("nr_distinct_sessions")
    bucket = (F.when(n == 1, "1").when(n == 2, "2").when(n <= 8, "3-8").otherwise(">8"))
    per_day = sessions_per_user_day(sessions)
    return (per_day.where(n >= 1)
            .groupBy(bucket.alias("nr_sessions_category"))
            .agg(F.count_distinct("uuid").alias("nr_users"),
                 F.count(F.lit(1)).alias("nr_user_days")))


SESSION_FREQUENCY_HISTOGRAM_SQL = """
WITH d AS (SELECT uuid, CAST(session_start AS DATE) AS d, count(DISTINCT session_id) AS n
           FROM sessions GROUP BY 1, 2)
SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 8 THEN '3-8' ELSE '>8' END AS nr_sessions_category,
       CAST(count(DISTINCT uuid) AS BIGINT) AS nr_users, CAST(count(*) AS BIGINT) AS nr_user_days
FROM d WHERE n >= 1 GROUP BY 1
"""


# --------------------------------------------------------------------------
# duplicates


def find_duplicate_session_ids(sessions: DataFrame) -> DataFrame:
    """Ids found in more than one row, with their row and version counts."""
    version = F.struct(*SESSION_COLUMNS)
    return (sessions.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("nr_rows"),
                 F.count_distinct(version).alias("nr_versions"))
            .where(F.col("nr_rows") > 1))


FIND_DUPLICATE_SESSION_IDS_SQL = """
SELECT session_id, CAST(count(*) AS BIGINT) AS nr_rows,
       CAST(count(DISTINCT (uuid, session_id, session_start, session_end)) AS BIGINT) AS nr_versions
FROM sessions GROUP BY session_id HAVING count(*) > 1
"""


def dedupe_session_ids(sessions: DataFrame) -> DataFrame:
    """One row per id: earliest start, then latest end, then least user.

    ``min_by`` over a sort key is an ordinary aggregate, combined map-side.
    """
    end_micros = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                F.col("session_end"))
    order = F.struct(F.col("session_start").isNull(), F.col("session_start"),
                     F.col("session_end").isNull(), -end_micros,
                     F.col("uuid").isNull(), F.col("uuid"))
    row = F.struct(*SESSION_COLUMNS)
    return (sessions.groupBy("session_id")
            .agg(F.min_by(row, order).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in SESSION_COLUMNS]))


DEDUPE_SESSION_IDS_SQL = """
SELECT uuid, session_id, session_start, session_end FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id
              ORDER BY session_start NULLS LAST, session_end DESC NULLS LAST, uuid NULLS LAST) AS rn
  FROM sessions) WHERE rn = 1
"""


def session_containment_pairs(sessions: DataFrame) -> DataFrame:
    """Every (session, different-id container) pair of the same user."""
    return intervals.containment_pairs(sessions)


SESSION_CONTAINMENT_PAIRS_SQL = """
SELECT a.uuid, a.session_id, a.session_start, a.session_end, b.session_id AS container_session_id
FROM sessions a JOIN sessions b ON a.uuid = b.uuid
 AND a.session_start >= b.session_start AND a.session_end <= b.session_end
 AND a.session_id <> b.session_id
"""


def remove_duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Duplicate removal as first specified: distinct rows minus every
    session nested in another of its user, except that one pair per user
    (the first, in order of the nested session's start, end and id) is spared.

    Warning: this loses data.  A lone nested session survives while three
    identical intervals under three ids are all deleted.  Prefer
    :func:`dedupe_session_ids` or :func:`drop_contained_sessions`.

    Pairs are numbered per user by the nested row, so the first pair's
    nested row ``a*`` (the least contained row) is spared only when it
    belongs to exactly one pair; every other contained row is removed.  The
    pair list itself is aggregated, never ranked in one window.
    """
    pairs = intervals.containment_pairs(sessions)
    per_a = pairs.groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("nr_pairs"))
    order = F.struct("session_start", "session_end", "session_id")
    first = (per_a.groupBy("uuid")
             .agg(F.min_by(F.struct(*SESSION_COLUMNS, "nr_pairs"), order).alias("f"))
             .where(F.col("f.nr_pairs") == 1)
             .select(*[F.col("f")[c].alias(c) for c in SESSION_COLUMNS]))
    removed = per_a.select(*SESSION_COLUMNS).subtract(first)
    return sessions.select(*SESSION_COLUMNS).distinct().subtract(removed)


REMOVE_DUPLICATE_SESSIONS_SQL = """
WITH pairs AS (
  SELECT a.uuid, a.session_id, a.session_start, a.session_end,
         row_number() OVER (PARTITION BY a.uuid ORDER BY a.session_start, a.session_end, a.session_id) AS rn
  FROM sessions a JOIN sessions b ON a.uuid = b.uuid
   AND a.session_start >= b.session_start AND a.session_end <= b.session_end
   AND a.session_id <> b.session_id)
SELECT uuid, session_id, session_start, session_end FROM sessions
EXCEPT
SELECT uuid, session_id, session_start, session_end FROM pairs WHERE rn > 1
"""


def drop_contained_sessions(sessions: DataFrame) -> DataFrame:
    """Keep each user's maximal intervals once.

    A row is dropped when another row of its user covers it (starts no
    later, ends no earlier, and either differs or has a smaller id).  In the
    order start ascending, end descending, id ascending that is exactly when
    some earlier row ends at or after it, so one running maximum decides it.
    Rows with a null user, start or end are kept unchanged.
    """
    rows = sessions.select(*SESSION_COLUMNS).distinct()
    complete = (F.col("uuid").isNotNull() & F.col("session_start").isNotNull()
                & F.col("session_end").isNotNull())
    swept = intervals.max_before(
        rows.where(complete), "uuid", _start_day(),
        [F.asc("session_start"), F.desc("session_end"), F.asc("session_id")],
        "session_end", "_prev_end")
    kept = (swept.where(F.col("_prev_end").isNull() | (F.col("_prev_end") < F.col("session_end")))
            .select(*SESSION_COLUMNS))
    return kept.unionByName(rows.where(~complete))


DROP_CONTAINED_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT uuid, session_id, session_start, session_end FROM sessions)
SELECT * FROM d r
WHERE r.uuid IS NULL OR r.session_start IS NULL OR r.session_end IS NULL OR NOT EXISTS (
  SELECT 1 FROM d q WHERE q.uuid = r.uuid AND q.session_start IS NOT NULL AND q.session_end IS NOT NULL
   AND q.session_start <= r.session_start AND q.session_end >= r.session_end
   AND (q.session_start <> r.session_start OR q.session_end <> r.session_end OR q.session_id < r.session_id))
"""


def upsert_sessions(sessions: DataFrame) -> DataFrame:
    """Merge session records by id: least start, greatest non-null end and
    least non-null user.  Order- and batch-independent, and idempotent:
    merging the result with any of its inputs again gives the result."""
    return (sessions.groupBy("session_id")
            .agg(F.min("uuid").alias("uuid"), F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end")))


UPSERT_SESSIONS_SQL = """
SELECT session_id, min(uuid) AS uuid, min(session_start) AS session_start, max(session_end) AS session_end
FROM sessions GROUP BY session_id
"""


def merge_into_session_table(spark: SparkSession, batch: DataFrame, table_dir: str,
                             out_dir: str) -> DataFrame:
    """Upsert ``batch`` into the session table at ``table_dir`` (if any),
    writing the merged table to ``out_dir`` and returning it.

    The merge is the aggregate of :func:`upsert_sessions`, so re-feeding
    records, restating them or merging in another batch order gives the
    same table.
    """
    frames = [batch.select("session_id", "uuid", "session_start", "session_end")]
    if table_dir and path_exists(spark, table_dir):
        frames.append(spark.read.parquet(table_dir)
                      .select("session_id", "uuid", "session_start", "session_end"))
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    upsert_sessions(merged).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# --------------------------------------------------------------------------
# visits, concurrency and gaps


def _valid_intervals(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("uuid").isNotNull() & F.col("session_start").isNotNull()
                          & F.col("session_end").isNotNull()
                          & (F.col("session_end") >= F.col("session_start")))


def session_minutes_per_day(sessions: DataFrame) -> DataFrame:
    """Active seconds and sessions per user and calendar day, cutting
    sessions at midnight."""
    rows = _valid_intervals(sessions.select(*SESSION_COLUMNS).distinct())
    day = F.col("day")
    day_start = day.cast("timestamp_ntz")
    next_day = F.date_add(day, 1).cast("timestamp_ntz")
    piece_start = F.greatest(F.col("session_start"), day_start)
    piece_end = F.least(F.col("session_end"), next_day)
    pieces = (rows.withColumn("day", F.explode(intervals.days_spanned(
        F.col("session_start"), F.col("session_end"))))
        .withColumn("secs", micros_between(piece_start, piece_end) / F.lit(1e6)))
    return (pieces.groupBy("uuid", "day")
            .agg(F.sum("secs").alias("active_seconds"),
                 F.count_distinct("session_id").alias("nr_sessions")))


SESSION_MINUTES_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sessions WHERE uuid IS NOT NULL AND session_start IS NOT NULL
           AND session_end IS NOT NULL AND session_end >= session_start),
p AS (SELECT uuid, session_id, CAST(x.day AS DATE) AS day,
             epoch_us(least(session_end, CAST(x.day AS DATE) + INTERVAL 1 DAY))
               - epoch_us(greatest(session_start, CAST(x.day AS DATE))) AS us
      FROM d, LATERAL (SELECT unnest(generate_series(CAST(session_start AS DATE), CAST(session_end AS DATE),
                                                     INTERVAL 1 DAY)) AS day) x)
SELECT uuid, day, sum(us) / 1e6 AS active_seconds, CAST(count(DISTINCT session_id) AS BIGINT) AS nr_sessions
FROM p GROUP BY 1, 2
"""


def merge_overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's overlapping or touching sessions into visits."""
    rows = _valid_intervals(sessions.select(*SESSION_COLUMNS))
    order = [F.asc("session_start"), F.asc("session_end"), F.asc("session_id")]
    swept = intervals.max_before(rows, "uuid", _start_day(), order, "session_end", "_prev_end")
    flagged = swept.withColumn("_opens", F.when(
        F.col("_prev_end").isNull() | (F.col("session_start") > F.col("_prev_end")), 1).otherwise(0))
    # Of exact copies, the one that opens the visit comes first.
    numbered = intervals.running_sum(flagged, "uuid", _start_day(), [*order, F.desc("_opens")], "_opens", "_visit")
    return (numbered.groupBy("uuid", "_visit")
            .agg(F.min("session_start").alias("visit_start"), F.max("session_end").alias("visit_end"),
                 F.count_distinct("session_id").alias("nr_sessions"),
                 F.count(F.lit(1)).alias("nr_rows"))
            .drop("_visit"))


MERGE_OVERLAPPING_SESSIONS_SQL = """
WITH s AS (SELECT * FROM sessions WHERE uuid IS NOT NULL AND session_start IS NOT NULL
           AND session_end IS NOT NULL AND session_end >= session_start),
f AS (SELECT *, CASE WHEN max(session_end) OVER (PARTITION BY uuid ORDER BY session_start, session_end, session_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= session_start THEN 0 ELSE 1 END AS nv
      FROM s),
g AS (SELECT *, sum(nv) OVER (PARTITION BY uuid ORDER BY session_start, session_end, session_id
                              ROWS UNBOUNDED PRECEDING) AS vid FROM f)
SELECT uuid, min(session_start) AS visit_start, max(session_end) AS visit_end,
       CAST(count(DISTINCT session_id) AS BIGINT) AS nr_sessions, CAST(count(*) AS BIGINT) AS nr_rows
FROM g GROUP BY uuid, vid
"""


def approx_session_duration_quantiles(sessions: DataFrame,
                                      qs: tuple = (0.5, 0.9, 0.99),
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of session length in minute boundaries.

    ``percentile_approx`` keeps a bounded sketch per task (rank error about
    1/accuracy) and merges them, so the whole table is summarised without
    sorting it.
    """
    d = minute_boundaries(F.col("session_start"), F.col("session_end"))
    est = sessions.agg(F.percentile_approx(d, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("d"))
    return (est.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.d").cast("bigint").alias("duration_minutes")))


def _one_interval_per_id(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("session_id")
            .agg(F.min("uuid").alias("uuid"), F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end")))


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Greatest number of sessions open at one instant, per calendar day.

    Each id's interval is cut into its days; every piece adds +1 at its
    start and -1 at its end (after the +1s of that instant, intervals being
    closed).  Pieces that start or end at the same instant are counted first,
    and the running count per day is split by minute.
    """
    iv = (_one_interval_per_id(sessions)
          .where(F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))))
    day = F.col("day")
    last_instant = F.date_add(day, 1).cast("timestamp_ntz") - F.expr("INTERVAL 0.000001 SECOND")
    pieces = (iv.withColumn("day", F.explode(intervals.days_spanned(
        F.col("session_start"), F.col("session_end"))))
        .select("day",
                F.greatest("session_start", day.cast("timestamp_ntz")).alias("ps"),
                F.least("session_end", last_instant).alias("pe")))
    deltas = (pieces.select("day", F.col("ps").alias("t"), F.lit(1).alias("delta"))
              .unionByName(pieces.select("day", F.col("pe").alias("t"), F.lit(-1).alias("delta"))))
    deltas = deltas.groupBy("day", "t", F.col("delta").alias("sign")).agg(F.sum("delta").alias("delta"))
    minute = F.hour("t") * 60 + F.minute("t")
    counted = intervals.running_sum(deltas, "day", minute, [F.asc("t"), F.desc("sign")], "delta", "open")
    return counted.groupBy("day").agg(F.max("open").cast("bigint").alias("peak_sessions"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH iv AS (SELECT session_id, min(session_start) AS s, max(session_end) AS e FROM sessions GROUP BY 1),
v AS (SELECT * FROM iv WHERE e IS NOT NULL AND e >= s),
p AS (SELECT CAST(x.day AS DATE) AS day, greatest(s, CAST(x.day AS DATE)) AS ps,
             least(e, CAST(x.day AS DATE) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND) AS pe
      FROM v, LATERAL (SELECT unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS day) x),
d AS (SELECT day, ps AS t, 1 AS delta FROM p UNION ALL SELECT day, pe AS t, -1 AS delta FROM p),
r AS (SELECT day, sum(delta) OVER (PARTITION BY day ORDER BY t, delta DESC ROWS UNBOUNDED PRECEDING) AS o FROM d)
SELECT day, CAST(max(o) AS BIGINT) AS peak_sessions FROM r GROUP BY day
"""


def inter_session_gaps(sessions: DataFrame) -> DataFrame:
    """Distribution of the time from a session's end to the user's next start."""
    iv = (_one_interval_per_id(sessions)
          .where(F.col("uuid").isNotNull() & F.col("session_end").isNotNull()))
    nxt = intervals.next_row(iv, "uuid", _start_day(), [F.col("session_start"), F.col("session_id")],
                             ["session_start"])
    gap = micros_between(F.col("session_end"), F.col("next_session_start"))
    bucket = (F.when(gap < 0, "overlap").when(gap < HOUR_MICROS, "<1h")
              .when(gap < DAY_MICROS, "1h-1d").when(gap < 7 * DAY_MICROS, "1d-7d")
              .otherwise(">=7d"))
    return (nxt.where(F.col("next_exists"))
            .groupBy(bucket.alias("gap_bucket"))
            .agg(F.count(F.lit(1)).alias("nr_gaps"), F.count_distinct("uuid").alias("nr_users")))


INTER_SESSION_GAPS_SQL = """
WITH iv AS (SELECT session_id, min(uuid) AS uuid, min(session_start) AS s, max(session_end) AS e
            FROM sessions GROUP BY 1),
v AS (SELECT *, lead(s) OVER (PARTITION BY uuid ORDER BY s, session_id) AS ns FROM iv
      WHERE uuid IS NOT NULL AND e IS NOT NULL),
g AS (SELECT uuid, epoch_us(ns) - epoch_us(e) AS us FROM v WHERE ns IS NOT NULL)
SELECT CASE WHEN us < 0 THEN 'overlap' WHEN us < 3600000000 THEN '<1h' WHEN us < 86400000000 THEN '1h-1d'
            WHEN us < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS gap_bucket,
       CAST(count(*) AS BIGINT) AS nr_gaps, CAST(count(DISTINCT uuid) AS BIGINT) AS nr_users
FROM g GROUP BY 1
"""


# --------------------------------------------------------------------------
# jobs over a folder of tables


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).sessions


def avg_session_duration_job(spark, base_dir):
    return avg_session_duration(_sessions(spark, base_dir))


def sessions_per_user_day_job(spark, base_dir):
    return sessions_per_user_day(_sessions(spark, base_dir))


def multi_session_user_days_job(spark, base_dir):
    return multi_session_user_days(_sessions(spark, base_dir))


def avg_sessions_on_multi_days_job(spark, base_dir):
    return avg_sessions_on_multi_days(_sessions(spark, base_dir))


def multi_session_users_job(spark, base_dir):
    return multi_session_users(_sessions(spark, base_dir))


def session_frequency_histogram_job(spark, base_dir):
    return session_frequency_histogram(_sessions(spark, base_dir))


def find_duplicate_session_ids_job(spark, base_dir):
    return find_duplicate_session_ids(_sessions(spark, base_dir))


def dedupe_session_ids_job(spark, base_dir):
    return dedupe_session_ids(_sessions(spark, base_dir))


def session_containment_pairs_job(spark, base_dir):
    return session_containment_pairs(_sessions(spark, base_dir))


def remove_duplicate_sessions_job(spark, base_dir):
    return remove_duplicate_sessions(_sessions(spark, base_dir))


def drop_contained_sessions_job(spark, base_dir):
    return drop_contained_sessions(_sessions(spark, base_dir))


def upsert_sessions_job(spark, base_dir):
    return upsert_sessions(_sessions(spark, base_dir))


def session_minutes_per_day_job(spark, base_dir):
    return session_minutes_per_day(_sessions(spark, base_dir))


def merge_overlapping_sessions_job(spark, base_dir):
    return merge_overlapping_sessions(_sessions(spark, base_dir))


def peak_concurrent_sessions_job(spark, base_dir):
    return peak_concurrent_sessions(_sessions(spark, base_dir))


def approx_session_duration_quantiles_job(spark, base_dir):
    return approx_session_duration_quantiles(_sessions(spark, base_dir))


def inter_session_gaps_job(spark, base_dir):
    return inter_session_gaps(_sessions(spark, base_dir))

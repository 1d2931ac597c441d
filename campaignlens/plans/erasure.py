"""Erase the personal data of users who have been inactive for long, keeping the books complete."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.plans.events import EVENTS_SQL
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged, table_path, write_table

ACTIVE_SINCE = date(2021, 1, 1)
EPOCH = date(1970, 1, 1)


def _utc_day(instant: Column) -> Column:
    """Calendar day in UTC, whatever the session's time zone."""
    return F.date_add(F.lit(EPOCH), F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def _event_owners(event_log: DataFrame) -> DataFrame:
    """``event_log`` with the user of each payload (``_user``) and the event's day (``_day``)."""
    p = F.col("_p")
    day = F.coalesce(F.to_date(ev.to_event_time(p["created_at"])), _utc_day(F.col("received_at")))
    return ev.with_parsed(event_log).select(*event_log.columns, ev.to_user_id(p["uuid"]).alias("_user"), day.alias("_day"))


def inactive_users(event_log: DataFrame, users: DataFrame, purchases: DataFrame, sessions: DataFrame,
                   active_since: date = ACTIVE_SINCE) -> DataFrame:
    """Users (``uuid``) without any dated activity since ``active_since`` in the four tables."""
    seen = (_event_owners(event_log).select(F.col("_user").alias("uuid"), F.col("_day").alias("day"))
            .unionByName(users.select("uuid", F.col("date_sk").alias("day")))
            .unionByName(purchases.select("uuid", F.col("date_sk").alias("day")))
            .unionByName(sessions.select("uuid", F.to_date("session_start").alias("day"))))
    last = seen.where("uuid is not null").groupBy("uuid").agg(F.max("day").alias("last"))
    return last.where(F.col("last").isNull() | (F.col("last") < F.lit(active_since))).select("uuid")


def erase_inactive_users(tables: Tables, target: str, active_since: date = ACTIVE_SINCE) -> DataFrame:
    """Write the four tables to the folder ``target`` without the data of inactive users.

    Their events, sessions and registrations go; their purchases stay without
    a user.  Event rows without a readable user may hold personal data too, and
    go if they were received before ``active_since``.  Returns the rows of each
    table and how many were erased.  The tables read stay as they are; a run on
    the written ones erases nothing.
    """
    erased = staged(inactive_users(tables.event_log, tables.users, tables.purchases, tables.sessions, active_since),
                    "inactive-users")
    nameless_and_old = F.col("_user").isNull() & (_utc_day(F.col("received_at")) < F.lit(active_since))
    events = (_event_owners(tables.event_log).where(~nameless_and_old)
              .join(erased.select(F.col("uuid").alias("_user")), "_user", "left_anti"))
    marked = tables.purchases.join(erased.withColumn("_erased", F.lit(True)), "uuid", "left")
    kept_user = F.when(F.col("_erased").isNull(), F.col("uuid")).alias("uuid")
    kept = {
        "event_log": events.select(*tables.event_log.columns),
        "purchases": marked.select(*[kept_user if c == "uuid" else c for c in tables.purchases.columns]),
        "sessions": tables.sessions.join(erased, "uuid", "left_anti").select(*tables.sessions.columns),
        "users": tables.users.join(erased, "uuid", "left_anti").select(*tables.users.columns),
    }
    report = None
    for name, rows in kept.items():
        written = write_table(rows, table_path(target, name))
        # Purchases lose users, not rows.
        counted = F.count("uuid") if name == "purchases" else F.count("*")
        before = getattr(tables, name).agg(F.count("*").alias("nr_rows"), counted.alias("before"))
        line = before.join(F.broadcast(written.agg(counted.alias("after"))), how="inner").select(
            F.lit(name).alias("table_name"), "nr_rows", (F.col("before") - F.col("after")).alias("nr_erased"))
        report = report.unionByName(line) if report else line
    return report


ERASE_INACTIVE_USERS_SQL = EVENTS_SQL + """
, l AS (SELECT received_at AT TIME ZONE 'UTC' AS received_at, CASE WHEN json_valid(event_payload) THEN event_payload END AS p
        FROM event_log),
e AS (SELECT l.received_at::DATE AS received_day, x.uuid, x.day FROM l LEFT JOIN
        (SELECT DISTINCT p, uuid, created_at::DATE AS day FROM ev) x ON x.p = l.p),
a AS (SELECT uuid, coalesce(day, received_day) AS day FROM e UNION ALL SELECT uuid, date_sk FROM users
      UNION ALL SELECT uuid, date_sk FROM purchases UNION ALL SELECT uuid, session_start::DATE FROM sessions),
g AS (SELECT uuid FROM a WHERE uuid IS NOT NULL GROUP BY 1 HAVING coalesce(max(day), DATE '1970-01-01') < DATE '2021-01-01')
SELECT 'event_log' AS table_name, count(*) AS nr_rows,
       count(*) FILTER (uuid IN (FROM g) OR (uuid IS NULL AND received_day < DATE '2021-01-01')) AS nr_erased FROM e
UNION ALL SELECT 'purchases', count(*), count(*) FILTER (uuid IN (FROM g)) FROM purchases
UNION ALL SELECT 'sessions', count(*), count(*) FILTER (uuid IN (FROM g)) FROM sessions
UNION ALL SELECT 'users', count(*), count(*) FILTER (uuid IN (FROM g)) FROM users
"""


def erase_inactive_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return erase_inactive_users(Tables(spark, base_dir), fresh_output_dir(spark, "without-inactive-users"))

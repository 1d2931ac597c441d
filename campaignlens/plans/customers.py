"""What is known about each user, and whether tracking agrees with the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.plans.events import EVENTS_SQL
from campaignlens.plans.quality import clean_users
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged, write_table

# --------------------------------------------------------------------------
# profiles


def customer_profile(users: DataFrame, events: DataFrame, sessions: DataFrame, purchases: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """One row per user known from registrations, events, web sessions or purchases.

    Each source is first reduced to what a profile needs of it; the stacked
    rows are then summed up once per user, partly before they are shuffled, so
    a very active user is no large group.  Repeated input rows change nothing.
    """
    seen = F.to_date("created_at").alias("seen")
    touch = F.when(F.col("type_of_conversion").isNull() & F.col("campaign_channel").isNotNull(),
                   F.struct("created_at", "campaign_channel")).alias("touch")
    paid = payments.where("price_eu is not null").distinct().groupBy("purchase_id").agg(F.sum("price_eu").alias("paid"))
    bought = (purchases.where("uuid is not null").groupBy("uuid", "purchase_id")
              .agg(F.min("date_sk").alias("bought"), F.max("date_sk").alias("seen"), F.lit(1).alias("purchases"))
              .join(paid, "purchase_id", "left").drop("purchase_id"))
    registered = clean_users(users).select("uuid", F.struct("date_sk", "country_code", "campaign_id").alias("registered"))
    sources = [
        registered,
        users.select("uuid", F.col("date_sk").alias("seen")),
        events.where("created_at is not null").select("uuid", seen, touch),
        sessions.groupBy("uuid", "session_id").agg(F.to_date(F.max("session_start")).alias("seen"),
                                                   F.lit(1).alias("sessions")).drop("session_id"),
        bought,
    ]
    rows = sources[0]
    for more in sources[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return (rows.where("uuid is not null").groupBy("uuid").agg(
        F.max("registered").alias("r"), F.min("touch").alias("t"), F.count("sessions").alias("nr_sessions"),
        F.count("purchases").alias("nr_purchases"), F.min("bought").alias("first_purchase_date"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_eu"),
        F.max("seen").alias("last_seen_date"))
        .select("uuid", F.col("r.date_sk").alias("reg_date"), "r.country_code", "r.campaign_id",
                F.col("t.campaign_channel").alias("first_touch_channel"), "nr_sessions", "nr_purchases",
                "first_purchase_date", "paid_eu", "last_seen_date"))


CUSTOMER_PROFILE_SQL = EVENTS_SQL + """
, e AS (SELECT * FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL),
ids AS (SELECT uuid FROM users UNION SELECT uuid FROM sessions UNION SELECT uuid FROM purchases UNION SELECT uuid FROM e),
u AS (SELECT *, CASE WHEN trim(country_code) <> '' THEN upper(trim(country_code)) END AS code FROM users),
r AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk NULLS LAST, code NULLS LAST,
                                   campaign_id NULLS LAST) AS rn FROM u),
t AS (SELECT uuid, arg_min(campaign_channel, (created_at, campaign_channel)) AS channel FROM e
      WHERE type_of_conversion IS NULL AND campaign_channel IS NOT NULL GROUP BY 1),
s AS (SELECT uuid, count(DISTINCT session_id) AS n FROM sessions GROUP BY 1),
p AS (SELECT uuid, count(DISTINCT purchase_id) AS n, min(date_sk) AS first FROM purchases GROUP BY 1),
m AS (SELECT b.uuid, sum(x.price_eu) AS eu FROM (SELECT DISTINCT uuid, purchase_id FROM purchases) b
      JOIN (SELECT DISTINCT * FROM payments) x USING (purchase_id) GROUP BY 1),
l AS (SELECT uuid, max(day) AS day FROM (
        SELECT uuid, created_at::DATE AS day FROM e UNION ALL SELECT uuid, session_start::DATE FROM sessions
        UNION ALL SELECT uuid, date_sk FROM users UNION ALL SELECT uuid, date_sk FROM purchases) GROUP BY 1)
SELECT ids.uuid, r.date_sk AS reg_date, r.code AS country_code, r.campaign_id, t.channel AS first_touch_channel,
       coalesce(s.n, 0) AS nr_sessions, coalesce(p.n, 0) AS nr_purchases, p.first AS first_purchase_date,
       coalesce(m.eu, 0)::DECIMAL(28,2) AS paid_eu, l.day AS last_seen_date
FROM ids LEFT JOIN r ON r.uuid = ids.uuid AND r.rn = 1 LEFT JOIN t ON t.uuid = ids.uuid LEFT JOIN s ON s.uuid = ids.uuid
LEFT JOIN p ON p.uuid = ids.uuid LEFT JOIN m ON m.uuid = ids.uuid LEFT JOIN l ON l.uuid = ids.uuid
WHERE ids.uuid IS NOT NULL
"""


# --------------------------------------------------------------------------
# tracked and booked conversions


def conversion_entries(events: DataFrame, users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every registration and purchase by user and day, and on which sides it stands.

    ``tracked`` entries come from conversion events, ``booked`` ones from the
    users and purchases tables.  Rows without a user or a day are left out.
    """
    def side(rows: DataFrame, kind, day, name: str) -> DataFrame:
        return rows.select(kind.alias("type_of_conversion"), "uuid", day.alias("day"), F.lit(True).alias(name))

    tracked = side(events.where(F.col("type_of_conversion").isin(*ev.CONVERSION_TYPES)),
                   F.col("type_of_conversion"), F.to_date("created_at"), "tracked")
    booked = (side(users, F.lit("registrations"), F.col("date_sk"), "booked")
              .unionByName(side(purchases, F.lit("purchases"), F.col("date_sk"), "booked")))
    return (tracked.unionByName(booked, allowMissingColumns=True).where("uuid is not null and day is not null")
            .groupBy("type_of_conversion", "uuid", "day")
            .agg(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("tracked", "booked")]))


def write_unmatched(entries: DataFrame, target: str) -> DataFrame:
    """Write the entries that stand on one side only, with that side, as the table ``target``."""
    return write_table(entries.where("tracked != booked").select(
        "type_of_conversion", "uuid", "day", F.when(F.col("tracked"), "tracked").otherwise("booked").alias("side")), target)


def reconcile_conversion_events(entries: DataFrame) -> DataFrame:
    """Entries per conversion type and month that match or stand on one side only."""
    return (entries.groupBy("type_of_conversion", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.when(F.col("tracked") & F.col("booked"), 1)).alias("nr_matched"),
                 F.count(F.when(~F.col("booked"), 1)).alias("nr_tracked_only"),
                 F.count(F.when(~F.col("tracked"), 1)).alias("nr_booked_only")))


RECONCILE_CONVERSION_EVENTS_SQL = EVENTS_SQL + """
, t AS (SELECT DISTINCT type_of_conversion AS k, uuid, created_at::DATE AS day FROM ev
        WHERE uuid IS NOT NULL AND created_at IS NOT NULL AND type_of_conversion IN ('registrations', 'purchases')),
b AS (SELECT 'registrations' AS k, uuid, date_sk AS day FROM users WHERE uuid IS NOT NULL AND date_sk IS NOT NULL
      UNION SELECT 'purchases', uuid, date_sk FROM purchases WHERE uuid IS NOT NULL AND date_sk IS NOT NULL)
SELECT k AS type_of_conversion, date_trunc('month', day)::DATE AS month,
       count(*) FILTER (t.uuid IS NOT NULL AND b.uuid IS NOT NULL) AS nr_matched,
       count(*) FILTER (b.uuid IS NULL) AS nr_tracked_only, count(*) FILTER (t.uuid IS NULL) AS nr_booked_only
FROM (SELECT k, uuid, day FROM t UNION SELECT k, uuid, day FROM b)
LEFT JOIN t USING (k, uuid, day) LEFT JOIN b USING (k, uuid, day) GROUP BY 1, 2
"""


def customer_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return staged(customer_profile(t.users, ev.typed_events(t.event_log), t.sessions, t.purchases, t.payments),
                  "customer-profile")


def reconcile_conversion_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    target = fresh_output_dir(spark, "conversion-entries")
    entries = write_table(conversion_entries(ev.typed_events(t.event_log), t.users, t.purchases), f"{target}/all")
    write_unmatched(entries, f"{target}/unmatched")
    return reconcile_conversion_events(entries)

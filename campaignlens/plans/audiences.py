"""How campaigns reach users: bounces, touches before a purchase, shared audiences, and unusual days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.operators.sequencing import sessionize
from campaignlens.plans.attribution import thirty_minute_rule
from campaignlens.plans.events import CAMPAIGN_FUNNEL_DAILY_SQL, EVENTS_SQL, campaign_funnel_daily
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged

LAST_DAY = date(2021, 12, 31)
USUAL_DAYS = 28
METRICS = {"touch_users": "nr_touch_users", "registering_users": "nr_registering_users",
           "purchasing_users": "nr_purchasing_users"}


# --------------------------------------------------------------------------
# bounces


def session_bounce_rate(events: DataFrame) -> DataFrame:
    """Share of 30-minute sessions with a single event, per channel and day of the session's first event.

    Events that agree in user, time, channel and type are one.  A session's
    channel is that of its first event, the least one if several share its time.
    """
    times = (events.where("uuid is not null and created_at is not null")
             .select("uuid", "created_at", "campaign_channel", "type_of_conversion").distinct()
             .groupBy("uuid", "created_at").agg(F.count("*").alias("n"), F.min("campaign_channel").alias("channel")))
    sessions = (sessionize(staged(times, "event-times"), "uuid", "created_at", thirty_minute_rule)
                .groupBy("uuid", "user_session_id")
                .agg(F.min_by(F.struct("channel", "created_at"), "created_at").alias("first"), F.sum("n").alias("n")))
    return (sessions.groupBy(F.col("first.channel").alias("channel"), F.to_date("first.created_at").alias("day"))
            .agg(F.count("*").alias("nr_sessions"), F.count(F.when(F.col("n") == 1, 1)).alias("nr_bounces"))
            .withColumn("bounce_rate", F.col("nr_bounces") / F.col("nr_sessions")))


SESSION_BOUNCE_RATE_SQL = EVENTS_SQL + """
, e AS (SELECT DISTINCT uuid, created_at, campaign_channel AS channel, type_of_conversion FROM ev
        WHERE uuid IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, lag(created_at) OVER (PARTITION BY uuid ORDER BY created_at) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('minute', prev, created_at) > 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY uuid ORDER BY created_at) AS sid FROM g),
f AS (SELECT *, row_number() OVER (PARTITION BY uuid, sid ORDER BY created_at, channel NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY uuid, sid) AS n FROM s)
SELECT channel, created_at::DATE AS day, count(*) AS nr_sessions, count(*) FILTER (n = 1) AS nr_bounces,
       (count(*) FILTER (n = 1))::DOUBLE / count(*) AS bounce_rate
FROM f WHERE rn = 1 GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# touches before the first purchase


def touches_before_first_purchase(events: DataFrame) -> DataFrame:
    """How many buyers had how many touches before their first purchase event, per channel of the first touch.

    Buyers without touches are counted in the row without a channel.
    """
    kind = F.col("type_of_conversion")
    steps = staged(events.where("uuid is not null and created_at is not null")
                   .where((kind == "purchases") | (kind.isNull() & F.col("campaign_channel").isNotNull()))
                   .select("uuid", "created_at", F.when(kind.isNull(), F.col("campaign_channel")).alias("channel"))
                   .distinct(), "touches-and-purchases")
    buyers = steps.where("channel is null").groupBy("uuid").agg(F.min("created_at").alias("bought_at"))
    # First per user and channel, so that a very active user is summed up before its rows meet.
    per_channel = (steps.where("channel is not null").join(buyers, "uuid").where("created_at < bought_at")
                   .groupBy("uuid", "channel").agg(F.count("*").alias("n"), F.min("created_at").alias("first_at")))
    per_user = (per_channel.groupBy("uuid")
                .agg(F.min(F.struct("first_at", "channel"))["channel"].alias("first_touch_channel"),
                     F.sum("n").alias("n"), F.count("*").alias("channels")))
    return (buyers.join(per_user, "uuid", "left")
            .groupBy("first_touch_channel", F.coalesce("n", F.lit(0)).cast("bigint").alias("nr_touches"))
            .agg(F.count("*").alias("nr_users"), F.avg(F.coalesce("channels", F.lit(0))).alias("avg_nr_channels")))


TOUCHES_BEFORE_FIRST_PURCHASE_SQL = EVENTS_SQL + """
, b AS (SELECT uuid, min(created_at) AS bought_at FROM ev
        WHERE uuid IS NOT NULL AND type_of_conversion = 'purchases' AND created_at IS NOT NULL GROUP BY 1),
t AS (SELECT DISTINCT ev.uuid, created_at, campaign_channel AS ch FROM ev JOIN b USING (uuid)
      WHERE type_of_conversion IS NULL AND campaign_channel IS NOT NULL AND created_at < bought_at),
u AS (SELECT b.uuid, arg_min(ch, (created_at, ch)) AS first_ch, count(ch) AS n, count(DISTINCT ch) AS k
      FROM b LEFT JOIN t USING (uuid) GROUP BY 1)
SELECT first_ch AS first_touch_channel, n AS nr_touches, count(*) AS nr_users, avg(k) AS avg_nr_channels
FROM u GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# shared audiences


def campaign_audience_overlap(events: DataFrame) -> DataFrame:
    """Users whom two campaigns both touched, and their share of the two audiences together.

    Names are compared in lower case.  Users touched by the same campaigns are
    counted first, so pairs are made per combination of campaigns that occurs.
    """
    reached = (events.where("uuid is not null and campaign_name is not null and type_of_conversion is null")
               .groupBy("uuid").agg(F.sort_array(F.collect_set(F.lower("campaign_name"))).alias("names")))
    combinations = staged(reached.groupBy("names").agg(F.count("*").alias("n")), "campaign-combinations")
    audiences = combinations.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("n"))
    later = F.slice(F.col("names"), F.col("at") + 2, F.size("names"))
    shared = (combinations.select("names", "n", F.posexplode("names").alias("at", "campaign_a"))
              .select("campaign_a", F.explode(later).alias("campaign_b"), "n")
              .groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("nr_shared")))
    either = F.col("nr_users_a") + F.col("nr_users_b") - F.col("nr_shared")
    return (shared.join(audiences.select(F.col("name").alias("campaign_a"), F.col("n").alias("nr_users_a")), "campaign_a")
            .join(audiences.select(F.col("name").alias("campaign_b"), F.col("n").alias("nr_users_b")), "campaign_b")
            .select("campaign_a", "campaign_b", "nr_users_a", "nr_users_b", "nr_shared",
                    (F.col("nr_shared") / either).alias("overlap")))


CAMPAIGN_AUDIENCE_OVERLAP_SQL = EVENTS_SQL + """
, t AS (SELECT DISTINCT uuid, lower(campaign_name) AS name FROM ev
        WHERE uuid IS NOT NULL AND campaign_name IS NOT NULL AND type_of_conversion IS NULL),
n AS (SELECT name, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT a.name AS a, b.name AS b, count(*) AS k FROM t a JOIN t b ON a.uuid = b.uuid AND a.name < b.name GROUP BY 1, 2)
SELECT s.a AS campaign_a, s.b AS campaign_b, na.n AS nr_users_a, nb.n AS nr_users_b, k AS nr_shared,
       k::DOUBLE / (na.n + nb.n - k) AS overlap
FROM s JOIN n na ON na.name = s.a JOIN n nb ON nb.name = s.b
"""


# --------------------------------------------------------------------------
# unusual days


def campaign_activity_alerts(funnel: DataFrame, last_day: date = LAST_DAY) -> DataFrame:
    """Days on which a campaign's daily counts leave the range of the 28 days before.

    Takes the result of :func:`campaign_funnel_daily`.  ``expected`` is the mean
    of those days, quiet ones included, and a count may differ from it by three
    times its square root, as chance alone seldom makes it.  Every day up to
    ``last_day`` is checked, so campaigns that fall silent are found too.
    """
    counts = funnel.where(F.col("campaign_name").isNotNull() & (F.col("day") <= F.lit(last_day)))
    values = list(METRICS.values())
    days = (counts.groupBy("campaign_name").agg(F.min("day").alias("first"))
            .select("campaign_name", F.explode(F.sequence("first", F.lit(last_day))).alias("day")))
    daily = (days.join(counts, ["campaign_name", "day"], "left").na.fill(0, values)
             .withColumn("nth", F.row_number().over(Window.partitionBy("campaign_name").orderBy("day"))))
    before = Window.partitionBy("campaign_name").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    metrics = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(value).alias("nr_users"),
                                 F.sum(value).over(before).alias("sum")) for metric, value in METRICS.items()])
    checked = (daily.select("campaign_name", "day", "nth", metrics.alias("metrics")).where(F.col("nth") > USUAL_DAYS)
               .select("campaign_name", "day", F.inline("metrics")))
    # |value - sum/28| > 3 * sqrt(max(sum/28, 1)) in whole numbers, so that limits are met exactly.
    distance = F.col("nr_users") * USUAL_DAYS - F.col("sum")
    allowed = 9 * USUAL_DAYS * F.greatest(F.col("sum"), F.lit(USUAL_DAYS))
    return (checked.where(F.pow(distance, 2) > allowed)
            .select("campaign_name", "metric", "day", "nr_users", (F.col("sum") / USUAL_DAYS).alias("expected")))


CAMPAIGN_ACTIVITY_ALERTS_SQL = f"""
WITH f AS ({CAMPAIGN_FUNNEL_DAILY_SQL}),
c AS (SELECT campaign_name, min(day) AS first FROM f WHERE campaign_name IS NOT NULL GROUP BY 1),
d AS (SELECT campaign_name, first, unnest(generate_series(first::TIMESTAMP, TIMESTAMP '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS day
      FROM c),
v AS (SELECT d.campaign_name, d.first, d.day, m.metric,
             coalesce(CASE m.metric WHEN 'touch_users' THEN nr_touch_users WHEN 'registering_users' THEN nr_registering_users
                      ELSE nr_purchasing_users END, 0) AS n
      FROM d CROSS JOIN (VALUES ('touch_users'), ('registering_users'), ('purchasing_users')) m(metric)
      LEFT JOIN f ON f.campaign_name = d.campaign_name AND f.day = d.day),
w AS (SELECT *, avg(n) OVER (PARTITION BY campaign_name, metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
                AS expected FROM v)
SELECT campaign_name, metric, day, n::BIGINT AS nr_users, expected FROM w
WHERE day >= first + 28 AND abs(n - expected) > 3 * sqrt(greatest(expected, 1))
"""


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.typed_events(Tables(spark, base_dir).event_log, keep_received_at=False)


def session_bounce_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_bounce_rate(_events(spark, base_dir))


def touches_before_first_purchase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return touches_before_first_purchase(_events(spark, base_dir))


def campaign_audience_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_audience_overlap(_events(spark, base_dir))


def campaign_activity_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_activity_alerts(staged(campaign_funnel_daily(_events(spark, base_dir)), "campaign-funnel"))

"""Sessions of app events and attribution of conversions to channels.

Three session definitions are in use:

* calendar days (the daily attribution, as first specified);
* 30-minute sessions: a new session starts when more than 30 minute
  boundaries lie between an event and the previous distinct event time;
* one-hour sessions (the ``sessions`` table): a gap above 3600 seconds.

Per-user sequencing goes through the bucketed operators of
:mod:`campaignlens.operators.sequencing`, so one very active account is cut
into its days instead of being ordered in a single task, and the gap-free
global session number is an exclusive prefix sum over quantile ranges of
users rather than a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaignlens.functions.time import micros_between, minute_boundaries
from campaignlens.operators.sequencing import (GapRule, add_global_session_id,
                                               number_within_key, sessionize)
from campaignlens.plans.events import EVENTS_SQL
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged

FIRST_TOUCH = "first_touchpoint"
LAST_TOUCH = "last_touchpoint"
THIRTY_MINUTES = 30
ONE_HOUR_MICROS = 3_600_000_000


def thirty_minute_rule(prev: Column, cur: Column) -> Column:
    """More than 30 minute boundaries between two times."""
    return minute_boundaries(prev, cur) > THIRTY_MINUTES


def one_hour_rule(prev: Column, cur: Column) -> Column:
    """More than one hour (3600 s) elapsed between two times."""
    return micros_between(prev, cur) > ONE_HOUR_MICROS


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("uuid").isNotNull() & F.col("created_at").isNotNull())


def _is_conversion() -> Column:
    return F.coalesce(F.col("type_of_conversion").isin(*ev.CONVERSION_TYPES), F.lit(False))


def _conversion_order(time_col: str) -> list[Column]:
    """Conversions in time order, registrations first, then channel (nulls last)."""
    return [F.asc(time_col),
            F.asc(F.when(F.col("type_of_conversion") == "registrations", 0).otherwise(1)),
            F.asc_nulls_last("channel")]


# --------------------------------------------------------------------------
# daily sessions (as first specified)


def daily_base(events: DataFrame) -> DataFrame:
    """Distinct (uuid, day, channel, type) rows with a user and a day."""
    return (_timed(events)
            .select("uuid", F.to_date("created_at").alias("day"),
                    F.col("campaign_channel").alias("channel"), "type_of_conversion")
            .distinct())


def _day_sessions(base: DataFrame) -> DataFrame:
    """Number each user's distinct days 1, 2, ... and all (user, day) pairs
    1..N.  The per-user window runs over distinct days only, so even the
    busiest account contributes one row per calendar day."""
    days = base.select("uuid", "day").distinct()
    days = days.withColumn("user_session_id", F.row_number().over(
        Window.partitionBy("uuid").orderBy("day")).cast("bigint"))
    return add_global_session_id(days)


def sequence_conversions(events: DataFrame, with_global: bool = False) -> DataFrame:
    """Label each daily row as first touch or conversion and number each
    user's conversions across sessions (by day, registrations first, then
    channel with nulls last)."""
    base = staged(daily_base(events), "daily-events")
    days = _day_sessions(base)
    if not with_global:
        days = days.drop("global_session_id")
    rows = base.join(days, ["uuid", "day"])
    label = (F.when(_is_conversion(), LAST_TOUCH)
             .when(F.col("user_session_id") == 1, FIRST_TOUCH))
    rows = rows.withColumn("campaign_touchpoint", label)
    conv = number_within_key(rows.where(_is_conversion()), "uuid", _conversion_order("day")[1:],
                             F.col("day"), "conversion_seq")
    other = rows.where(~_is_conversion()).withColumn("conversion_seq", F.lit(None).cast("bigint"))
    return conv.unionByName(other)


SEQUENCE_CONVERSIONS_SQL = EVENTS_SQL + """
, b AS (SELECT DISTINCT uuid, CAST(created_at AS DATE) AS day, campaign_channel AS channel, type_of_conversion
        FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL),
d AS (SELECT uuid, day, dense_rank() OVER (PARTITION BY uuid ORDER BY day) AS user_session_id
      FROM (SELECT DISTINCT uuid, day FROM b)),
l AS (SELECT b.*, d.user_session_id,
             CASE WHEN b.type_of_conversion IN ('registrations', 'purchases') THEN 'last_touchpoint'
                  WHEN d.user_session_id = 1 THEN 'first_touchpoint' END AS campaign_touchpoint
      FROM b JOIN d USING (uuid, day)),
c AS (SELECT uuid, day, channel, type_of_conversion,
             row_number() OVER (PARTITION BY uuid ORDER BY day,
               CASE WHEN type_of_conversion = 'registrations' THEN 0 ELSE 1 END, channel NULLS LAST) AS seq
      FROM l WHERE campaign_touchpoint = 'last_touchpoint')
SELECT l.uuid, l.day, l.channel, l.type_of_conversion, CAST(l.user_session_id AS BIGINT) AS user_session_id,
       l.campaign_touchpoint, CAST(c.seq AS BIGINT) AS conversion_seq
FROM l LEFT JOIN c ON l.uuid = c.uuid AND l.day = c.day AND l.channel IS NOT DISTINCT FROM c.channel
 AND l.type_of_conversion IS NOT DISTINCT FROM c.type_of_conversion
"""


def _pivot_touches(labelled: DataFrame, time_col: str, slots: int) -> DataFrame:
    ch = F.col("channel")
    aggs = [F.min(F.when(F.col("campaign_touchpoint") == FIRST_TOUCH, ch))
            .alias("first_touchpoint_channel")]
    aggs += [F.min(F.when(F.col("conversion_seq") == n, ch)).alias(f"last_touchpoint_channel{n}")
             for n in range(1, slots + 1)]
    return (labelled.where(F.col("campaign_touchpoint").isNotNull())
            .groupBy("uuid", "user_session_id", "global_session_id", time_col)
            .agg(*aggs))


def touchpoint_attribution(events: DataFrame, slots: int = 3) -> DataFrame:
    """First-touch channel and the channels of the user's first ``slots``
    conversions, per user and daily session (calendar day), on the day the
    conversion happened."""
    labelled = sequence_conversions(events, with_global=True)
    out = _pivot_touches(labelled, "day", slots).withColumnRenamed("day", "created_at")
    return out.select("uuid", "user_session_id", "global_session_id", "created_at",
                      "first_touchpoint_channel",
                      *[f"last_touchpoint_channel{n}" for n in range(1, slots + 1)])


TOUCHPOINT_ATTRIBUTION_SQL = EVENTS_SQL + """
, b AS (SELECT DISTINCT uuid, CAST(created_at AS DATE) AS day, campaign_channel AS channel, type_of_conversion
        FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL),
d AS (SELECT uuid, day, dense_rank() OVER (PARTITION BY uuid ORDER BY day) AS user_session_id,
             dense_rank() OVER (ORDER BY uuid, day) AS global_session_id
      FROM (SELECT DISTINCT uuid, day FROM b)),
l AS (SELECT b.*, d.user_session_id, d.global_session_id,
             CASE WHEN b.type_of_conversion IN ('registrations', 'purchases') THEN 'last_touchpoint'
                  WHEN d.user_session_id = 1 THEN 'first_touchpoint' END AS campaign_touchpoint
      FROM b JOIN d USING (uuid, day)),
c AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY day,
               CASE WHEN type_of_conversion = 'registrations' THEN 0 ELSE 1 END, channel NULLS LAST) AS seq
      FROM l WHERE campaign_touchpoint = 'last_touchpoint'),
a AS (SELECT l.*, c.seq FROM l LEFT JOIN c ON l.uuid = c.uuid AND l.day = c.day
       AND l.channel IS NOT DISTINCT FROM c.channel AND l.type_of_conversion IS NOT DISTINCT FROM c.type_of_conversion)
SELECT uuid, CAST(user_session_id AS BIGINT) AS user_session_id, CAST(global_session_id AS BIGINT) AS global_session_id,
       day AS created_at,
       min(CASE WHEN campaign_touchpoint = 'first_touchpoint' THEN channel END) AS first_touchpoint_channel,
       min(CASE WHEN seq = 1 THEN channel END) AS last_touchpoint_channel1,
       min(CASE WHEN seq = 2 THEN channel END) AS last_touchpoint_channel2,
       min(CASE WHEN seq = 3 THEN channel END) AS last_touchpoint_channel3
FROM a WHERE campaign_touchpoint IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------
# 30-minute sessions


def timed_base(events: DataFrame) -> DataFrame:
    """Distinct (uuid, created_at, channel, type) rows with user and time."""
    return (_timed(events)
            .select("uuid", "created_at", F.col("campaign_channel").alias("channel"),
                    "type_of_conversion")
            .distinct())


def sessionize_events(events: DataFrame, gap_minutes: int = THIRTY_MINUTES) -> DataFrame:
    """Tag each distinct event with its user session and a gap-free global
    session number (by user, then session)."""
    rule = (lambda p, c: minute_boundaries(p, c) > gap_minutes)
    tagged = sessionize(staged(timed_base(events), "timed-events"), "uuid", "created_at", rule)
    return add_global_session_id(tagged).select(
        "uuid", "created_at", "channel", "type_of_conversion", "is_new_session",
        "user_session_id", "global_session_id")


SESSIONIZE_SQL = EVENTS_SQL + """
, b AS (SELECT DISTINCT uuid, created_at, campaign_channel AS channel, type_of_conversion
        FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT uuid, created_at, lag(created_at) OVER (PARTITION BY uuid ORDER BY created_at) AS prev
      FROM (SELECT DISTINCT uuid, created_at FROM b)),
f AS (SELECT uuid, created_at,
             CASE WHEN prev IS NULL OR date_diff('minute', date_trunc('minute', prev),
                                                 date_trunc('minute', created_at)) > 30 THEN 1 ELSE 0 END AS is_new
      FROM t),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY uuid ORDER BY created_at ROWS UNBOUNDED PRECEDING)
                AS user_session_id FROM f),
g AS (SELECT uuid, user_session_id, dense_rank() OVER (ORDER BY uuid, user_session_id) AS global_session_id
      FROM (SELECT DISTINCT uuid, user_session_id FROM s))
"""

SESSIONIZE_EVENTS_SQL = SESSIONIZE_SQL + """
SELECT b.uuid, b.created_at, b.channel, b.type_of_conversion, CAST(s.is_new AS INTEGER) AS is_new_session,
       CAST(s.user_session_id AS BIGINT) AS user_session_id, CAST(g.global_session_id AS BIGINT) AS global_session_id
FROM b JOIN s USING (uuid, created_at) JOIN g USING (uuid, user_session_id)
"""


def touchpoint_attribution_timestamp(events: DataFrame, slots: int = 3,
                                     gap_minutes: int = THIRTY_MINUTES) -> DataFrame:
    """The daily attribution on real 30-minute sessions of event times."""
    rule = (lambda p, c: minute_boundaries(p, c) > gap_minutes)
    tagged = add_global_session_id(sessionize(staged(timed_base(events), "timed-events"), "uuid", "created_at", rule))
    label = (F.when(_is_conversion(), LAST_TOUCH)
             .when(F.col("user_session_id") == 1, FIRST_TOUCH))
    rows = tagged.withColumn("campaign_touchpoint", label)
    conv = number_within_key(rows.where(_is_conversion()), "uuid", _conversion_order("created_at"),
                             F.to_date("created_at"), "conversion_seq")
    other = rows.where(~_is_conversion()).withColumn("conversion_seq", F.lit(None).cast("bigint"))
    out = _pivot_touches(conv.unionByName(other), "created_at", slots)
    return out.select("uuid", "user_session_id", "global_session_id", "created_at",
                      "first_touchpoint_channel",
                      *[f"last_touchpoint_channel{n}" for n in range(1, slots + 1)])


TOUCHPOINT_ATTRIBUTION_TIMESTAMP_SQL = SESSIONIZE_SQL + """
, l AS (SELECT b.*, s.user_session_id, g.global_session_id,
             CASE WHEN b.type_of_conversion IN ('registrations', 'purchases') THEN 'last_touchpoint'
                  WHEN s.user_session_id = 1 THEN 'first_touchpoint' END AS campaign_touchpoint
      FROM b JOIN s USING (uuid, created_at) JOIN g USING (uuid, user_session_id)),
c AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY created_at,
               CASE WHEN type_of_conversion = 'registrations' THEN 0 ELSE 1 END, channel NULLS LAST) AS seq
      FROM l WHERE campaign_touchpoint = 'last_touchpoint'),
a AS (SELECT l.*, c.seq FROM l LEFT JOIN c ON l.uuid = c.uuid AND l.created_at = c.created_at
       AND l.channel IS NOT DISTINCT FROM c.channel AND l.type_of_conversion IS NOT DISTINCT FROM c.type_of_conversion)
SELECT uuid, CAST(user_session_id AS BIGINT) AS user_session_id, CAST(global_session_id AS BIGINT) AS global_session_id,
       created_at,
       min(CASE WHEN campaign_touchpoint = 'first_touchpoint' THEN channel END) AS first_touchpoint_channel,
       min(CASE WHEN seq = 1 THEN channel END) AS last_touchpoint_channel1,
       min(CASE WHEN seq = 2 THEN channel END) AS last_touchpoint_channel2,
       min(CASE WHEN seq = 3 THEN channel END) AS last_touchpoint_channel3
FROM a WHERE campaign_touchpoint IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def _is_touch() -> Column:
    return (F.col("type_of_conversion").isNull() & F.col("campaign_channel").isNotNull())


def is_touch_event() -> Column:
    """An event named ``campaign_touchpoint`` with a channel and no conversion type."""
    return F.coalesce((F.col("name") == "campaign_touchpoint") & _is_touch(), F.lit(False))


def session_first_last_touch(events: DataFrame, gap_minutes: int = THIRTY_MINUTES) -> DataFrame:
    """Earliest and latest campaign touch channel of each 30-minute session.

    Sessions are cut over all events; touches are events named
    ``campaign_touchpoint`` without a conversion type.  Ties go to the least
    channel for the first touch and to the greatest for the last.
    """
    rows = (_timed(events)
            .select("uuid", "created_at", "name", "type_of_conversion", "campaign_channel")
            .distinct())
    rule = (lambda p, c: minute_boundaries(p, c) > gap_minutes)
    tagged = sessionize(staged(rows, "timed-events"), "uuid", "created_at", rule)
    touches = tagged.where(is_touch_event())
    order = F.struct("created_at", "campaign_channel")
    return (touches.groupBy("uuid", F.col("user_session_id").alias("session_id"))
            .agg(F.min_by("campaign_channel", order).alias("first_touchpoint_channel"),
                 F.max_by("campaign_channel", order).alias("last_touchpoint_channel")))


SESSION_FIRST_LAST_TOUCH_SQL = EVENTS_SQL + """
, t AS (SELECT uuid, created_at, lag(created_at) OVER (PARTITION BY uuid ORDER BY created_at) AS prev
        FROM (SELECT DISTINCT uuid, created_at FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL)),
s AS (SELECT uuid, created_at, sum(CASE WHEN prev IS NULL OR date_diff('minute', date_trunc('minute', prev),
                      date_trunc('minute', created_at)) > 30 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY uuid ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM t),
x AS (SELECT ev.uuid, s.sid, ev.created_at, ev.campaign_channel AS ch FROM ev JOIN s USING (uuid, created_at)
      WHERE ev.name = 'campaign_touchpoint' AND ev.type_of_conversion IS NULL AND ev.campaign_channel IS NOT NULL)
SELECT uuid, CAST(sid AS BIGINT) AS session_id,
       arg_min(ch, (created_at, ch)) AS first_touchpoint_channel,
       arg_max(ch, (created_at, ch)) AS last_touchpoint_channel
FROM x GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# one-hour sessions


def build_sessions(events: DataFrame, gap: GapRule | None = None) -> DataFrame:
    """The ``sessions`` table from app events: events at most one hour apart
    share a session; ``session_id`` numbers all sessions by user, then start."""
    rule = gap or one_hour_rule
    times = _timed(events).select("uuid", "created_at").distinct()
    tagged = sessionize(staged(times, "event-times"), "uuid", "created_at", rule)
    per_session = (tagged.groupBy("uuid", "user_session_id")
                   .agg(F.min("created_at").alias("session_start"),
                        F.max("created_at").alias("session_end")))
    numbered = add_global_session_id(per_session, name="session_id")
    return numbered.select("uuid", "session_id", "session_start", "session_end")


BUILD_SESSIONS_SQL = EVENTS_SQL + """
, t AS (SELECT uuid, created_at, lag(created_at) OVER (PARTITION BY uuid ORDER BY created_at) AS prev
        FROM (SELECT DISTINCT uuid, created_at FROM ev WHERE uuid IS NOT NULL AND created_at IS NOT NULL)),
s AS (SELECT uuid, created_at, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                 OVER (PARTITION BY uuid ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM t),
g AS (SELECT uuid, sid, min(created_at) AS session_start, max(created_at) AS session_end FROM s GROUP BY 1, 2)
SELECT uuid, CAST(row_number() OVER (ORDER BY uuid, session_start) AS BIGINT) AS session_id,
       session_start, session_end FROM g
"""


# --------------------------------------------------------------------------
# channel paths before purchase


def _first_purchase_times(events: DataFrame) -> DataFrame:
    return (_timed(events).where(F.col("type_of_conversion") == "purchases")
            .groupBy("uuid").agg(F.min("created_at").alias("first_purchase_at")))


def _merged_touch_runs(touches: DataFrame) -> DataFrame:
    """Distinct (uuid, created_at, channel) touches ordered by time then
    channel, keeping the first touch of each run of equal channels; adds
    ``prev_channel`` (the channel of the run before, null for the first)."""
    t = touches.select("uuid", "created_at", F.col("campaign_channel").alias("channel")).distinct()
    day = F.to_date("created_at")
    w = Window.partitionBy("uuid", F.to_date("created_at")).orderBy("created_at", "channel")
    local = t.withColumn("_lag", F.lag("channel").over(w))
    last_of_day = (t.groupBy("uuid", day.alias("_d"))
                   .agg(F.max_by("channel", F.struct("created_at", "channel")).alias("_day_last")))
    wb = Window.partitionBy("uuid").orderBy("_d")
    last_of_day = last_of_day.withColumn("_prev_day_last", F.lag("_day_last").over(wb))
    joined = local.join(last_of_day, (local["uuid"] == last_of_day["uuid"])
                        & (F.to_date(local["created_at"]) == last_of_day["_d"]))
    prev_channel = F.when(F.col("_lag").isNotNull(), F.col("_lag")) \
        .otherwise(F.col("_prev_day_last"))
    has_prev = F.col("_lag").isNotNull() | F.col("_prev_day_last").isNotNull()
    return (joined.select(local["uuid"], "created_at", "channel",
                          prev_channel.alias("prev_channel"), has_prev.alias("_has_prev"))
            .where(~F.col("_has_prev") | (F.col("prev_channel") != F.col("channel")))
            .drop("_has_prev"))


def _paths(runs: DataFrame, sep: str = " > ") -> DataFrame:
    """Join each user's run channels in time order into one path text.

    Pieces are assembled per (user, day) first and then per user from at
    most one piece per day.
    """
    day = F.to_date("created_at")
    pieces = (runs.groupBy("uuid", day.alias("day"))
              .agg(F.array_sort(F.collect_list(F.struct("created_at", "channel"))).alias("r"))
              .select("uuid", "day", F.concat_ws(sep, F.col("r.channel")).alias("piece")))
    return (pieces.groupBy("uuid")
            .agg(F.array_sort(F.collect_list(F.struct("day", "piece"))).alias("p"))
            .select("uuid", F.concat_ws(sep, F.col("p.piece")).alias("path")))


def conversion_paths(events: DataFrame) -> DataFrame:
    """Most common channel paths of users before their first purchase event
    (repeated events removed, consecutive equal channels merged)."""
    timed = staged(_timed(events).select("uuid", "created_at", "campaign_channel", "type_of_conversion")
                   .distinct(), "timed-events")
    first = _first_purchase_times(timed)
    touches = (timed.where(_is_touch())
               .join(first, "uuid")
               .where(F.col("created_at") < F.col("first_purchase_at")))
    paths = _paths(_merged_touch_runs(touches))
    return (first.join(paths, "uuid", "left")
            .groupBy(F.coalesce("path", F.lit("")).alias("path"))
            .agg(F.count(F.lit(1)).alias("nr_users")))


CONVERSION_PATHS_SQL = EVENTS_SQL + """
, f AS (SELECT uuid, min(created_at) AS fp FROM ev
        WHERE uuid IS NOT NULL AND created_at IS NOT NULL AND type_of_conversion = 'purchases' GROUP BY 1),
t AS (SELECT DISTINCT ev.uuid, ev.created_at, ev.campaign_channel AS ch FROM ev JOIN f USING (uuid)
      WHERE ev.created_at IS NOT NULL AND ev.type_of_conversion IS NULL AND ev.campaign_channel IS NOT NULL
        AND ev.created_at < f.fp),
o AS (SELECT *, lag(ch) OVER (PARTITION BY uuid ORDER BY created_at, ch) AS prev FROM t),
r AS (SELECT uuid, string_agg(ch, ' > ' ORDER BY created_at, ch) AS path FROM o
      WHERE prev IS NULL OR prev <> ch GROUP BY uuid)
SELECT coalesce(r.path, '') AS path, CAST(count(*) AS BIGINT) AS nr_users
FROM f LEFT JOIN r USING (uuid) GROUP BY 1
"""


# --------------------------------------------------------------------------
# revenue attribution


def _touch_rows(events: DataFrame) -> DataFrame:
    return (_timed(events).where(_is_touch())
            .select("uuid", "created_at", F.col("campaign_channel").alias("channel"))
            .distinct())


def purchase_amounts(purchases: DataFrame, revenue: DataFrame) -> DataFrame:
    """Distinct (purchase_id, uuid, date_sk) buyer rows with their summed
    ``first_sale`` amount; purchases without such a charge are left out.

    Both tables grow together, so neither is broadcast."""
    amounts = (revenue.where((F.col("is_first_period") == "first_sale")
                             & F.col("price_eu").isNotNull())
               .groupBy("purchase_id").agg(F.sum("price_eu").alias("amount")))
    return (purchases.where(F.col("uuid").isNotNull())
            .select("purchase_id", "uuid", "date_sk").distinct()
            .join(amounts.hint("merge"), "purchase_id"))


PURCHASE_AMOUNTS_SQL = """
, a AS (SELECT purchase_id, sum(price_eu) AS amount FROM revenue
        WHERE is_first_period = 'first_sale' AND price_eu IS NOT NULL GROUP BY 1),
pa AS (SELECT p.*, a.amount FROM (SELECT DISTINCT purchase_id, uuid, date_sk FROM purchases
                                  WHERE uuid IS NOT NULL) p JOIN a USING (purchase_id)),
tc AS (SELECT DISTINCT uuid, created_at, campaign_channel AS channel FROM ev
       WHERE uuid IS NOT NULL AND created_at IS NOT NULL AND type_of_conversion IS NULL
         AND campaign_channel IS NOT NULL)
"""


def last_touch_revenue_by_channel(events: DataFrame, purchases: DataFrame,
                                  revenue: DataFrame) -> DataFrame:
    """Credit each purchase's first-sale revenue to the channel of the
    buyer's last touch on or before the purchase day.

    Touches are reduced to the last one of each (user, day); purchase days
    then look up the latest touch day at or before them in a per-user
    window over days (an as-of join whose per-user size is bounded by the
    calendar, not by the number of events).
    """
    day = F.to_date("created_at")
    t = _touch_rows(events)
    latest_time = (t.groupBy("uuid", day.alias("day"), "created_at")
                   .agg(F.min("channel").alias("channel")))
    touch_days = (latest_time.groupBy("uuid", "day")
                  .agg(F.max_by("channel", "created_at").alias("channel"))
                  .withColumn("kind", F.lit(0)))
    bought = purchase_amounts(purchases, revenue)
    buy_days = (bought.select("uuid", F.col("date_sk").alias("day")).distinct()
                .withColumn("channel", F.lit(None).cast("string")).withColumn("kind", F.lit(1)))
    w = (Window.partitionBy("uuid").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    asof = (touch_days.unionByName(buy_days)
            .withColumn("last_channel", F.last("channel", ignorenulls=True).over(w))
            .where(F.col("kind") == 1)
            .select("uuid", F.col("day").alias("date_sk"), "last_channel"))
    return (bought.join(asof, ["uuid", "date_sk"])
            .groupBy(F.col("last_channel").alias("channel"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("revenue_eu"),
                 F.count_distinct("purchase_id").alias("nr_purchases")))


LAST_TOUCH_REVENUE_BY_CHANNEL_SQL = EVENTS_SQL + PURCHASE_AMOUNTS_SQL + """
, m AS (SELECT pa.purchase_id, pa.uuid, pa.date_sk, pa.amount,
               (SELECT arg_max(tc.channel, (tc.created_at, -rank_ch)) FROM (
                  SELECT *, dense_rank() OVER (ORDER BY channel) AS rank_ch FROM tc WHERE tc.uuid = pa.uuid
                    AND CAST(tc.created_at AS DATE) <= pa.date_sk) tc) AS channel
        FROM pa)
SELECT channel, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue_eu, CAST(count(DISTINCT purchase_id) AS BIGINT)
       AS nr_purchases
FROM m GROUP BY 1
"""


def _credit_in_window(events: DataFrame, purchases: DataFrame, revenue: DataFrame, days: int,
                      weight: Column) -> DataFrame:
    """Credit each purchase's first-sale revenue to the buyer's touches of the
    last ``days`` days, in proportion to ``weight``, which may use ``age``:
    the days from the touch to the purchase.

    A user's purchases of one day share their touches, so they are credited as
    one sum.  The calendar is cut into blocks as long as the look-back: a touch
    can only count for purchases of its own block and the next, so both sides
    meet by user and block.  The merge join keeps either side off the driver.
    """
    def block(day: str) -> Column:
        return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / F.lit(days + 1))

    bought = (purchase_amounts(purchases, revenue).groupBy("uuid", "date_sk")
              .agg(F.sum("amount").cast("double").alias("amount"))
              .withColumn("block", block("date_sk")))
    touches = (_touch_rows(events)
               .groupBy("uuid", F.to_date("created_at").alias("day"), "channel")
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("block", F.explode(F.array(block("day"), block("day") + 1)))
               .withColumnsRenamed({"uuid": "toucher", "block": "near"}))
    age = F.datediff("date_sk", "day")
    met = (bought.join(touches.hint("merge"), (F.col("uuid") == F.col("toucher")) & (F.col("block") == F.col("near"))
                       & age.between(0, days), "left")
           .withColumn("age", age))
    sale = ["uuid", "block", "date_sk"]
    weighted = met.groupBy(*sale, "amount", "channel").agg(F.sum(F.col("n") * weight).alias("w"))
    share = F.coalesce(F.col("w") / F.sum("w").over(Window.partitionBy(*sale)), F.lit(1.0))
    return (weighted.select("channel", (F.col("amount") * share).alias("credit"))
            .groupBy("channel").agg(F.sum("credit").alias("credited_eu")))


def linear_attribution_by_channel(events: DataFrame, purchases: DataFrame, revenue: DataFrame,
                                  days: int = 30) -> DataFrame:
    """Split each purchase's first-sale revenue equally over the buyer's
    touches dated up to ``days`` days before it (purchase day included);
    purchases without such a touch are credited to the null channel."""
    return _credit_in_window(events, purchases, revenue, days, F.lit(1.0))


def time_decay_attribution(events: DataFrame, purchases: DataFrame, revenue: DataFrame,
                           half_life_days: float = 7.0, days: int = 30) -> DataFrame:
    """As :func:`linear_attribution_by_channel`, weighting a touch ``d`` days
    before the purchase by ``2 ** (-d / half_life_days)``."""
    weight = F.pow(F.lit(2.0), -F.col("age") / F.lit(float(half_life_days)))
    return _credit_in_window(events, purchases, revenue, days, weight)


def _window_credit_sql(weight: str) -> str:
    return EVENTS_SQL + PURCHASE_AMOUNTS_SQL + f"""
, h AS (SELECT pa.purchase_id, pa.uuid, pa.date_sk, pa.amount, tc.channel,
               (pa.date_sk - CAST(tc.created_at AS DATE)) AS d
        FROM pa JOIN tc ON tc.uuid = pa.uuid
         AND CAST(tc.created_at AS DATE) BETWEEN pa.date_sk - 30 AND pa.date_sk),
w AS (SELECT *, {weight} AS wt FROM h),
c AS (SELECT channel, CAST(amount AS DOUBLE) * wt / sum(wt) OVER (PARTITION BY purchase_id, uuid, date_sk) AS credit
      FROM w
      UNION ALL
      SELECT NULL, CAST(amount AS DOUBLE) FROM pa
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.purchase_id = pa.purchase_id AND h.uuid = pa.uuid
                        AND h.date_sk = pa.date_sk))
SELECT channel, sum(credit) AS credited_eu FROM c GROUP BY 1
"""


LINEAR_ATTRIBUTION_BY_CHANNEL_SQL = _window_credit_sql("1.0")
TIME_DECAY_ATTRIBUTION_SQL = _window_credit_sql("pow(2.0, -d / 7.0)")


# --------------------------------------------------------------------------
# model-based attribution

START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def channel_transitions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First-order transition counts of users' channel paths, and the
    number of purchasing users.

    A user's path is: start, their touches before their earliest purchase
    (all touches if none) with consecutive equal channels merged, then
    conversion if they purchased, else null.
    """
    timed = staged(_timed(events).select("uuid", "created_at", "campaign_channel", "type_of_conversion"),
                   "timed-events")
    users = timed.select("uuid").distinct()
    first = staged(_first_purchase_times(timed), "first-purchases")
    touches = (timed.where(_is_touch()).join(first, "uuid", "left")
               .where(F.col("first_purchase_at").isNull()
                      | (F.col("created_at") < F.col("first_purchase_at"))))
    runs = staged(_merged_touch_runs(touches), "touch-runs")
    steps = runs.select(F.coalesce("prev_channel", F.lit(START)).alias("src"),
                        F.col("channel").alias("dst"))
    last = (runs.groupBy("uuid")
            .agg(F.max_by("channel", F.struct("created_at", "channel")).alias("last")))
    ends = (users.join(last, "uuid", "left").join(first.withColumn("bought", F.lit(True)), "uuid", "left")
            .select(F.coalesce("last", F.lit(START)).alias("src"),
                    F.when(F.col("bought"), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE))
                    .alias("dst")))
    counts = steps.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return counts, first.select("uuid")


def removal_effects(counts: list[tuple[str, str, int]]) -> dict[str, float]:
    """Removal effect of every channel in an absorbing Markov chain given as
    (from, to, count) transitions, plus the base conversion probability under
    the key ``START``."""
    import numpy as np
    states = sorted({s for s, _, _ in counts} | {d for _, d, _ in counts}
                    - {CONVERSION, NULL_STATE})
    if START not in states:
        states.insert(0, START)
    idx = {s: i for i, s in enumerate(states)}
    k = len(states)
    q = np.zeros((k, k))
    r = np.zeros(k)
    out = np.zeros(k)
    for s, d, n in counts:
        out[idx[s]] += n
        if d == CONVERSION:
            r[idx[s]] += n
        elif d != NULL_STATE:
            q[idx[s], idx[d]] += n
    nz = out > 0
    q[nz] /= out[nz][:, None]
    r[nz] /= out[nz]

    # visits[i, j]: expected visits to j from i.  Removing channel j loses the
    # paths that ever reach it and would have converted from there.
    leave = np.eye(k) - q
    try:
        visits = np.linalg.inv(leave)
    except np.linalg.LinAlgError:
        visits = np.linalg.pinv(leave)
    start = idx[START]
    converts = visits @ r
    base = float(converts[start])
    effects = {START: base}
    for s, j in idx.items():
        if s != START:
            lost = visits[start, j] / visits[j, j] * converts[j]
            effects[s] = float(lost / base) if base > 0 else 0.0
    return effects


def markov_channel_attribution(events: DataFrame) -> DataFrame:
    """Conversions credited to channels by their removal effect.

    The transition counts are aggregated on the cluster; only the count
    matrix (one row per pair of states, bounded by the channel vocabulary)
    reaches the driver, where the absorbing-chain equations are solved.
    """
    spark = events.sparkSession
    counts_df, buyers = channel_transitions(events)
    counts = [(r["src"], r["dst"], int(r["n"])) for r in counts_df.collect()]
    n_buyers = buyers.count()
    effects = removal_effects(counts) if counts else {START: 0.0}
    channel_effects = {c: e for c, e in effects.items() if c != START}
    total = sum(channel_effects.values())
    out = [(c, float(e), float(e / total * n_buyers) if total > 0 else 0.0)
           for c, e in sorted(channel_effects.items())]
    schema = "channel string, removal_effect double, credited_conversions double"
    return spark.createDataFrame(out, schema)


def shapley_channel_attribution(events: DataFrame) -> DataFrame:
    """Shapley credit of each channel for purchasing users.

    The game gives a set of channels T the number of purchasing users whose
    touches before their first purchase all lie in T.  That game is a sum of
    one unanimity game per user, so each channel's Shapley value is the sum,
    over purchasing users exposed to it, of one over the number of channels
    the user saw - exact and computed with one grouped aggregate.  Users who
    saw no channel before buying are credited to the null channel.
    """
    timed = staged(_timed(events).where(_is_touch() | (F.col("type_of_conversion") == "purchases"))
                   .select("uuid", "created_at", "campaign_channel", "type_of_conversion"), "timed-events")
    first = _first_purchase_times(timed)
    seen = (timed.where(_is_touch()).join(first, "uuid")
            .where(F.col("created_at") < F.col("first_purchase_at"))
            .select("uuid", F.col("campaign_channel").alias("channel")).distinct())
    sizes = seen.groupBy("uuid").agg(F.count(F.lit(1)).alias("k"))
    shares = seen.join(sizes, "uuid").select("uuid", "channel", (1.0 / F.col("k")).alias("share"))
    blind = (first.join(sizes, "uuid", "left_anti")
             .select("uuid", F.lit(None).cast("string").alias("channel"), F.lit(1.0).alias("share")))
    return (shares.unionByName(blind).groupBy("channel")
            .agg(F.sum("share").alias("shapley_value"),
                 F.count_distinct("uuid").alias("nr_exposed_buyers")))


# --------------------------------------------------------------------------
# jobs over a folder of tables



def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.typed_events(Tables(spark, base_dir).event_log, keep_received_at=False)


def sequence_conversions_job(spark, base_dir):
    return sequence_conversions(_events(spark, base_dir)).select(
        "uuid", "day", "channel", "type_of_conversion", "user_session_id",
        "campaign_touchpoint", "conversion_seq")


def touchpoint_attribution_job(spark, base_dir):
    return touchpoint_attribution(_events(spark, base_dir))


def sessionize_events_job(spark, base_dir):
    return sessionize_events(_events(spark, base_dir))


def touchpoint_attribution_timestamp_job(spark, base_dir):
    return touchpoint_attribution_timestamp(_events(spark, base_dir))


def session_first_last_touch_job(spark, base_dir):
    return session_first_last_touch(_events(spark, base_dir))


def build_sessions_job(spark, base_dir):
    return staged(build_sessions(_events(spark, base_dir)), "sessions")


def conversion_paths_job(spark, base_dir):
    return conversion_paths(_events(spark, base_dir))


def last_touch_revenue_by_channel_job(spark, base_dir):
    t = Tables(spark, base_dir)
    return last_touch_revenue_by_channel(_events(spark, base_dir), t.purchases, t.revenue)


def linear_attribution_by_channel_job(spark, base_dir):
    t = Tables(spark, base_dir)
    return linear_attribution_by_channel(_events(spark, base_dir), t.purchases, t.revenue)


def time_decay_attribution_job(spark, base_dir):
    t = Tables(spark, base_dir)
    return time_decay_attribution(_events(spark, base_dir), t.purchases, t.revenue)


def markov_channel_attribution_job(spark, base_dir):
    return markov_channel_attribution(_events(spark, base_dir))


def shapley_channel_attribution_job(spark, base_dir):
    return shapley_channel_attribution(_events(spark, base_dir))


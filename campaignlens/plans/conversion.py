"""Time from registration to purchase, from conversion events.

Conversion events carry ``type_of_conversion`` (``registrations`` or
``purchases``; older apps send ``type_of_registration``).  Every step is a
grouped aggregate or an equi-join on user and day, so a user with a huge
history is spread over its (user, day) keys rather than one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.plans.events import EVENTS_SQL
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged


def conversion_base(events: DataFrame) -> DataFrame:
    """Distinct (uuid, day, campaign_name, country, type) rows."""
    return (events.select("uuid", F.to_date("created_at").alias("day"), "campaign_name",
                          "country", F.col("type_of_conversion").alias("type"))
            .distinct())


BASE_SQL = EVENTS_SQL + """
, b AS (SELECT DISTINCT uuid, CAST(created_at AS DATE) AS day, campaign_name, country,
               type_of_conversion AS type FROM ev)
"""


def first_purchase_dates(base: DataFrame) -> DataFrame:
    """Earliest purchase day per user, event country and campaign, over the
    groups holding registrations or purchases (null when only registrations).

    ``base`` is the result of :func:`conversion_base`.
    """
    t = F.col("type")
    return (base.where(t.isin(*ev.CONVERSION_TYPES))
            .groupBy("uuid", "country", "campaign_name")
            .agg(F.min(F.when(t == "purchases", F.col("day"))).alias("pur_date")))


FIRST_PURCHASE_DATES_SQL = BASE_SQL + """
SELECT uuid, country, campaign_name, min(CASE WHEN type = 'purchases' THEN day END) AS pur_date
FROM b WHERE type IN ('registrations', 'purchases') GROUP BY 1, 2, 3
"""


def first_registration_campaign(base: DataFrame) -> DataFrame:
    """Each user's first registration day and, per event country, the least
    campaign among all their events of that day (whatever their type).

    ``base`` is the result of :func:`conversion_base`.
    """
    first_reg = (base.where(F.col("uuid").isNotNull() & (F.col("type") == "registrations"))
                 .groupBy("uuid").agg(F.min("day").alias("min_reg_date"))
                 .where(F.col("min_reg_date").isNotNull()))
    that_day = base.join(first_reg.withColumnRenamed("min_reg_date", "day"), ["uuid", "day"])
    return (that_day.groupBy("uuid", "country", F.col("day").alias("min_reg_date"))
            .agg(F.min("campaign_name").alias("campaign_name_1reg"))
            .select("uuid", "country", "min_reg_date", "campaign_name_1reg"))


FIRST_REGISTRATION_CAMPAIGN_SQL = BASE_SQL + """
, r AS (SELECT uuid, min(day) AS min_reg_date FROM b WHERE uuid IS NOT NULL AND type = 'registrations'
        GROUP BY uuid HAVING min(day) IS NOT NULL)
SELECT r.uuid, b.country, r.min_reg_date, min(b.campaign_name) AS campaign_name_1reg
FROM r JOIN b ON b.uuid = r.uuid AND b.day = r.min_reg_date
GROUP BY 1, 2, 3
"""


def avg_days_to_purchase(events: DataFrame) -> DataFrame:
    """Mean days from a user's first registration to their first purchases,
    per purchase country and first-registration-day campaign, rounded to
    whole days (halves away from zero).

    Every first-purchase group of a user pairs with every first-registration
    row of that user, as the analysis was first defined; purchases before
    registration give negative days.
    """
    base = staged(conversion_base(events), "conversion-base")
    p = first_purchase_dates(base).where(F.col("pur_date").isNotNull())
    r = first_registration_campaign(base).select(
        "uuid", "min_reg_date", "campaign_name_1reg")
    days = F.datediff("pur_date", "min_reg_date")
    return (p.join(r, "uuid")
            .groupBy("country", "campaign_name_1reg")
            .agg(F.round(F.avg(days), 0).cast("double").alias("avg_days_diff")))


AVG_DAYS_TO_PURCHASE_SQL = BASE_SQL + """
, p AS (SELECT uuid, country, campaign_name, min(CASE WHEN type = 'purchases' THEN day END) AS pur_date
        FROM b WHERE type IN ('registrations', 'purchases') GROUP BY 1, 2, 3),
r AS (SELECT uuid, min(day) AS min_reg_date FROM b WHERE uuid IS NOT NULL AND type = 'registrations'
      GROUP BY uuid HAVING min(day) IS NOT NULL),
c AS (SELECT r.uuid, b.country, r.min_reg_date, min(b.campaign_name) AS campaign_name_1reg
      FROM r JOIN b ON b.uuid = r.uuid AND b.day = r.min_reg_date GROUP BY 1, 2, 3)
SELECT p.country, c.campaign_name_1reg, CAST(round(avg(p.pur_date - c.min_reg_date)) AS DOUBLE) AS avg_days_diff
FROM p JOIN c ON p.uuid = c.uuid
WHERE p.pur_date IS NOT NULL
GROUP BY 1, 2
"""


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.typed_events(Tables(spark, base_dir).event_log, keep_received_at=False)


def first_purchase_dates_job(spark, base_dir):
    return first_purchase_dates(conversion_base(_events(spark, base_dir)))


def first_registration_campaign_job(spark, base_dir):
    return first_registration_campaign(staged(conversion_base(_events(spark, base_dir)), "conversion-base"))


def avg_days_to_purchase_job(spark, base_dir):
    return avg_days_to_purchase(_events(spark, base_dir))

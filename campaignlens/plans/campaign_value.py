"""What campaigns cost and what the users they brought have paid since.

Amounts come from ``payments`` (one row per payment collected) and
``campaign_spend`` (one row per line of the advertising bills).  Payments are
summed per user and month before they meet the users, and running totals go
over complete grids of months, so windows hold one row per month.

``last_month`` is the last month whose payments have been collected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.functions.labels import normalised_label
from campaignlens.sources.tables import Tables

LAST_MONTH = date(2022, 3, 1)


def month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def months_between(first: Column, later: Column) -> Column:
    """Calendar months from one day's month to another's."""
    return (F.year(later) - F.year(first)) * 12 + F.month(later) - F.month(first)


def _nulls_last(column: str) -> list[Column]:
    return [F.isnull(column), F.col(column)]


def first_registrations(users: DataFrame) -> DataFrame:
    """Day and campaign of each user's first dated registration (``uuid``, ``date_sk``, ``campaign_id``)."""
    first = F.min_by(F.struct("date_sk", "campaign_id"), F.struct("date_sk", *_nulls_last("campaign_id")))
    return (users.where("uuid is not null and date_sk is not null").groupBy("uuid").agg(first.alias("r"))
            .select("uuid", "r.*"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Day and campaign of each buyer's first purchase."""
    order = F.struct("date_sk", "purchase_id", *_nulls_last("campaign_id"))
    return (purchases.where("uuid is not null").groupBy("uuid")
            .agg(F.min_by(F.struct("date_sk", "campaign_id"), order).alias("p")).select("uuid", "p.*"))


def buyers(purchases: DataFrame) -> DataFrame:
    """Users of each purchase id; restated purchases can have several."""
    return purchases.where("uuid is not null").select("purchase_id", "uuid").distinct()


# --------------------------------------------------------------------------
# cost per acquisition


def campaign_cost_per_acquisition(spend: DataFrame, users: DataFrame, purchases: DataFrame,
                                  campaigns: DataFrame) -> DataFrame:
    """Spend per first registration and per first purchase of each campaign name and month.

    Unknown and missing campaigns form one group without a name.  The three
    facts are stacked and summed once, since a join would lose that group.
    """
    facts = (spend.distinct().select("campaign_id", "date_sk", F.coalesce("spend_eu", F.lit(0)).alias("spend_eu"))
             .unionByName(first_registrations(users).withColumn("registered", F.lit(1)), allowMissingColumns=True)
             .unionByName(first_purchases(purchases).withColumn("bought", F.lit(1)), allowMissingColumns=True))
    per_id = (facts.groupBy("campaign_id", month_of(F.col("date_sk")).alias("month"))
              .agg(F.sum("spend_eu").alias("spend_eu"), F.count("registered").alias("registered"),
                   F.count("bought").alias("bought")))
    totals = (per_id.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
              .groupBy("campaign_name", "month")
              .agg(F.coalesce(F.sum("spend_eu"), F.lit(0)).cast("decimal(28,2)").alias("spend_eu"),
                   F.sum("registered").alias("nr_registrations"), F.sum("bought").alias("nr_first_purchases")))

    def cost(count: str) -> Column:
        return F.when(F.col(count) > 0, F.col("spend_eu").cast("double") / F.col(count))
    return totals.select("*", cost("nr_registrations").alias("cost_per_registration"),
                         cost("nr_first_purchases").alias("cost_per_first_purchase"))


FIRST_REGISTRATIONS_SQL = """
reg AS (SELECT u.uuid, u.date_sk, c.campaign_name FROM
         (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk, campaign_id NULLS LAST) AS rn
          FROM users WHERE uuid IS NOT NULL AND date_sk IS NOT NULL) u
        LEFT JOIN campaigns c USING (campaign_id) WHERE rn = 1)"""

SPEND_SQL = """
spent AS (SELECT c.campaign_name, date_trunc('month', s.date_sk)::DATE AS month, coalesce(sum(s.spend_eu), 0) AS spend_eu
          FROM (SELECT DISTINCT * FROM campaign_spend) s LEFT JOIN campaigns c USING (campaign_id) GROUP BY 1, 2)"""

CAMPAIGN_COST_PER_ACQUISITION_SQL = f"""
WITH {FIRST_REGISTRATIONS_SQL}, {SPEND_SQL},
buy AS (SELECT p.date_sk, c.campaign_name FROM
         (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk, purchase_id, campaign_id NULLS LAST) AS rn
          FROM purchases WHERE uuid IS NOT NULL) p LEFT JOIN campaigns c USING (campaign_id) WHERE rn = 1),
a AS (SELECT campaign_name, month, spend_eu, 0 AS r, 0 AS b FROM spent
      UNION ALL SELECT campaign_name, date_trunc('month', date_sk)::DATE, 0, 1, 0 FROM reg
      UNION ALL SELECT campaign_name, date_trunc('month', date_sk)::DATE, 0, 0, 1 FROM buy)
SELECT campaign_name, month, sum(spend_eu)::DECIMAL(28,2) AS spend_eu, sum(r)::BIGINT AS nr_registrations,
       sum(b)::BIGINT AS nr_first_purchases, sum(spend_eu)::DOUBLE / nullif(sum(r), 0) AS cost_per_registration,
       sum(spend_eu)::DOUBLE / nullif(sum(b), 0) AS cost_per_first_purchase
FROM a GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# lifetime value and return on spend


def campaign_ltv_by_cohort_month(users: DataFrame, campaigns: DataFrame, purchases: DataFrame, payments: DataFrame,
                                 last_month: date = LAST_MONTH) -> DataFrame:
    """Running revenue per registered user of each campaign and registration month.

    There is a row for every month since registration up to ``last_month``,
    also without payments.  Payments before registration count from month 0,
    and each distinct payment with an amount counts for every buyer of its
    purchase.
    """
    paid = (payments.where("price_eu is not null").distinct().join(buyers(purchases), "purchase_id")
            .groupBy("uuid", month_of(F.col("date_sk")).alias("paid_month")).agg(F.sum("price_eu").alias("eu")))
    cohorts = (first_registrations(users).join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
               .select("uuid", "campaign_name", month_of(F.col("date_sk")).alias("cohort_month")))
    group = ["campaign_name", "cohort_month"]
    since = F.greatest(F.lit(0), months_between(F.col("cohort_month"), F.col("paid_month")))
    revenue = cohorts.join(paid, "uuid").groupBy(*group, since.alias("months_since")).agg(F.sum("eu").alias("eu"))
    last = months_between(F.col("cohort_month"), F.lit(last_month))
    months = (cohorts.groupBy(*group).agg(F.count("*").alias("nr_users")).where(last >= 0)
              .withColumn("months_since", F.explode(F.sequence(F.lit(0), last))))
    so_far = Window.partitionBy(*group).orderBy("months_since")
    cumulative = F.coalesce(F.sum("eu").over(so_far), F.lit(0)).cast("decimal(28,2)")
    return (months.unionByName(revenue, allowMissingColumns=True)
            .groupBy(*group, "months_since").agg(F.max("nr_users").alias("nr_users"), F.sum("eu").alias("eu"))
            .withColumn("cumulative_eu", cumulative).where("nr_users is not null")
            .select(*group, "months_since", "nr_users", "cumulative_eu",
                    (F.col("cumulative_eu").cast("double") / F.col("nr_users")).alias("revenue_per_user")))


LTV_SQL = f"""
WITH {FIRST_REGISTRATIONS_SQL},
paid AS (SELECT b.uuid, p.date_sk, p.price_eu FROM (SELECT DISTINCT * FROM payments WHERE price_eu IS NOT NULL) p
         JOIN (SELECT DISTINCT purchase_id, uuid FROM purchases WHERE uuid IS NOT NULL) b USING (purchase_id)),
g AS (SELECT campaign_name, date_trunc('month', date_sk)::DATE AS cohort_month, count(*) AS nr_users FROM reg GROUP BY 1, 2),
m AS (SELECT *, unnest(range(0, 1 + date_diff('month', cohort_month, DATE '{LAST_MONTH}')::BIGINT)) AS months_since
      FROM g),
e AS (SELECT reg.campaign_name, date_trunc('month', reg.date_sk)::DATE AS cohort_month,
             date_trunc('month', paid.date_sk)::DATE AS paid_month, sum(price_eu) AS eu
      FROM reg JOIN paid USING (uuid) GROUP BY 1, 2, 3),
ltv AS (SELECT m.campaign_name, m.cohort_month, m.months_since::INTEGER AS months_since, m.nr_users,
               coalesce(sum(e.eu), 0)::DECIMAL(28,2) AS cumulative_eu,
               coalesce(sum(e.eu), 0)::DOUBLE / m.nr_users AS revenue_per_user
        FROM m LEFT JOIN e ON e.campaign_name IS NOT DISTINCT FROM m.campaign_name AND e.cohort_month = m.cohort_month
         AND date_diff('month', m.cohort_month, e.paid_month) <= m.months_since
        GROUP BY m.campaign_name, m.cohort_month, m.months_since, m.nr_users)"""
CAMPAIGN_LTV_BY_COHORT_MONTH_SQL = LTV_SQL + " SELECT * FROM ltv"


def campaign_return_on_spend(acquisition: DataFrame, lifetime: DataFrame, last_month: date = LAST_MONTH) -> DataFrame:
    """Revenue per euro spent in a month on the users it brought, and the months until they paid it back.

    Takes the results of :func:`campaign_cost_per_acquisition` and
    :func:`campaign_ltv_by_cohort_month`.  Months without spend are left out.
    """
    spent = acquisition.where(F.col("campaign_name").isNotNull() & (F.col("month") <= F.lit(last_month))
                              & (F.col("spend_eu") > 0)).select("campaign_name", "month", "spend_eu")
    earned = lifetime.withColumnRenamed("cohort_month", "month")
    paid_back = F.col("cumulative_eu") >= F.col("spend_eu")
    return (spent.join(earned, ["campaign_name", "month"], "left").groupBy("campaign_name", "month", "spend_eu")
            .agg(F.coalesce(F.max_by("cumulative_eu", "months_since"), F.lit(0)).cast("decimal(28,2)").alias("revenue_eu"),
                 F.min(F.when(paid_back, F.col("months_since"))).alias("payback_months"))
            .select("campaign_name", "month", "spend_eu", "revenue_eu",
                    (F.col("revenue_eu").cast("double") / F.col("spend_eu").cast("double")).alias("return_on_spend"),
                    "payback_months"))


CAMPAIGN_RETURN_ON_SPEND_SQL = LTV_SQL + f""", {SPEND_SQL}
SELECT s.campaign_name, s.month, s.spend_eu::DECIMAL(28,2) AS spend_eu,
       coalesce(arg_max(l.cumulative_eu, l.months_since), 0)::DECIMAL(28,2) AS revenue_eu,
       coalesce(arg_max(l.cumulative_eu, l.months_since), 0)::DOUBLE / s.spend_eu::DOUBLE AS return_on_spend,
       min(CASE WHEN l.cumulative_eu >= s.spend_eu THEN l.months_since END)::INTEGER AS payback_months
FROM spent s LEFT JOIN ltv l ON l.campaign_name = s.campaign_name AND l.cohort_month = s.month
WHERE s.campaign_name IS NOT NULL AND s.spend_eu > 0 AND s.month <= DATE '{LAST_MONTH}'
GROUP BY s.campaign_name, s.month, s.spend_eu
"""


# --------------------------------------------------------------------------
# churn of renewals


def renewal_churn_by_cohort(payments: DataFrame, purchases: DataFrame, users: DataFrame,
                            last_month: date = LAST_MONTH) -> DataFrame:
    """Users renewing and stopping in each month, per registration month.

    A user renews from the month of the first renewal to that of the last.
    Only these two months are counted; running totals of starts and stops over
    the cohort's months give who renews in between.  ``last_month`` and later
    ones have no rows, because stops in them are not known yet.
    """
    renewals = payments.where((normalised_label(F.col("is_first_period")) == "renewal")
                              & (F.col("price_eu").isNull() | (F.col("price_eu") >= 0)))
    month = month_of(F.col("date_sk"))
    spans = (renewals.select("purchase_id", month.alias("month")).distinct().join(buyers(purchases), "purchase_id")
             .groupBy("uuid").agg(F.min("month").alias("first"), F.max("month").alias("last")))
    spans = (first_registrations(users).select("uuid", month.alias("cohort_month")).join(spans, "uuid")
             .groupBy("cohort_month", "first", "last").agg(F.count("*").alias("n")))
    starts = spans.select("cohort_month", F.col("first").alias("month"), F.col("n").alias("started"))
    stops = spans.select("cohort_month", F.col("last").alias("month"), F.col("n").alias("stopped"))
    months = (spans.groupBy("cohort_month").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .select("cohort_month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    changes = (months.unionByName(starts, allowMissingColumns=True).unionByName(stops, allowMissingColumns=True)
               .groupBy("cohort_month", "month")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("started", "stopped")]))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    renewing = F.sum("started").over(so_far) - F.sum("stopped").over(so_far) + F.col("stopped")
    return (changes.withColumn("nr_renewing", renewing)
            .where((F.col("nr_renewing") > 0) & (F.col("month") < F.lit(last_month)))
            .select("cohort_month", "month", "nr_renewing", F.col("stopped").alias("nr_stopped"),
                    (F.col("stopped") / F.col("nr_renewing")).alias("churn_rate")))


RENEWAL_CHURN_BY_COHORT_SQL = f"""
WITH s AS (SELECT b.uuid, min(date_trunc('month', p.date_sk)) AS f, max(date_trunc('month', p.date_sk)) AS l
           FROM payments p JOIN (SELECT DISTINCT purchase_id, uuid FROM purchases WHERE uuid IS NOT NULL) b
             USING (purchase_id)
           WHERE lower(trim(p.is_first_period)) = 'renewal' AND (p.price_eu IS NULL OR p.price_eu >= 0) GROUP BY 1),
c AS (SELECT uuid, date_trunc('month', min(date_sk))::DATE AS cohort_month FROM users GROUP BY 1 HAVING min(date_sk) IS NOT NULL),
m AS (SELECT c.cohort_month, s.l, unnest(generate_series(s.f::TIMESTAMP, s.l::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
      FROM s JOIN c USING (uuid))
SELECT cohort_month, month, count(*) AS nr_renewing, count(*) FILTER (month = l) AS nr_stopped,
       (count(*) FILTER (month = l))::DOUBLE / count(*) AS churn_rate
FROM m WHERE month < DATE '{LAST_MONTH}' GROUP BY 1, 2
"""


def campaign_cost_per_acquisition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_cost_per_acquisition(t.campaign_spend, t.users, t.purchases, t.campaigns)


def campaign_ltv_by_cohort_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_ltv_by_cohort_month(t.users, t.campaigns, t.purchases, t.payments)


def campaign_return_on_spend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_return_on_spend(campaign_cost_per_acquisition_job(spark, base_dir),
                                    campaign_ltv_by_cohort_month_job(spark, base_dir))


def renewal_churn_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return renewal_churn_by_cohort(t.payments, t.purchases, t.users)

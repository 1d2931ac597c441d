"""Star-schema analyses: registration cohorts, campaign sales and revenue.

Inputs are the fact tables ``users`` (leads), ``purchases`` and ``revenue``
and the dimensions ``campaigns`` and ``country``.  Dimensions are joined with
plain equi-joins: they are tiny and Spark broadcasts them from their scan
statistics, falling back to a shuffle join should they ever grow.  Facts are
reduced (distinct keys, per-purchase sums) before any fact-to-fact join so a
shuffle carries one row per key instead of one row per record.

Each analysis has a ``*_SQL`` constant stating the same result in plain SQL
over the raw tables; the test-suite runs it on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaignlens.functions.labels import year_month_label
from campaignlens.operators.sequencing import ntile_of, rank_positions
from campaignlens.sources.tables import Tables

FIRST_SALE = "first_sale"


# --------------------------------------------------------------------------
# cohorts


def users_by_cohort(users: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct users per registration year, country and geographic area.

    Codes match exactly; unknown and null codes drop out.
    """
    return (users.join(country, "country_code")
            .groupBy(F.year("date_sk").alias("year_of_registration"),
                     "country_name", "geo_area")
            .agg(F.count_distinct("uuid").alias("nr_users")))


USERS_BY_COHORT_SQL = """
SELECT CAST(year(u.date_sk) AS INTEGER) AS year_of_registration, c.country_name, c.geo_area,
       CAST(count(DISTINCT u.uuid) AS BIGINT) AS nr_users
FROM users u JOIN country c ON u.country_code = c.country_code
GROUP BY 1, 2, 3
"""


def purchases_by_cohort(purchases: DataFrame, users: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct purchases per buyer's registration year, country and area."""
    cohorts = (users.join(country, "country_code")
               .select("uuid", F.year("date_sk").alias("year_of_registration"),
                       "country_name", "geo_area")
               .distinct())
    sales = purchases.select("purchase_id", "uuid").distinct()
    return (sales.join(cohorts, "uuid")
            .groupBy("year_of_registration", "country_name", "geo_area")
            .agg(F.count_distinct("purchase_id").alias("nr_purchases")))


PURCHASES_BY_COHORT_SQL = """
SELECT CAST(year(u.date_sk) AS INTEGER) AS year_of_registration, c.country_name, c.geo_area,
       CAST(count(DISTINCT s.purchase_id) AS BIGINT) AS nr_purchases
FROM purchases s JOIN users u ON s.uuid = u.uuid
JOIN country c ON u.country_code = c.country_code
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# campaign sales


def _with_campaign(df: DataFrame, campaigns: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join the campaign attributes ``cols`` by ``campaign_id``."""
    return df.join(campaigns.select("campaign_id", *cols), "campaign_id", "left")


def purchases_by_campaign_month(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct purchases per campaign name, sub-channel and purchase month.

    Purchases of unknown campaigns stay under a null campaign.
    """
    return (_with_campaign(purchases, campaigns, ["campaign_name", "sub_channel"])
            .groupBy("campaign_name", "sub_channel",
                     F.year("date_sk").alias("year"), F.month("date_sk").alias("month"),
                     year_month_label(F.col("date_sk")).alias("year_month"))
            .agg(F.count_distinct("purchase_id").alias("nr_purchases")))


PURCHASES_BY_CAMPAIGN_MONTH_SQL = """
SELECT c.campaign_name, c.sub_channel, CAST(year(s.date_sk) AS INTEGER) AS year,
       CAST(month(s.date_sk) AS INTEGER) AS month,
       CAST(year(s.date_sk) AS VARCHAR) || '-' || CAST(month(s.date_sk) AS VARCHAR) AS year_month,
       CAST(count(DISTINCT s.purchase_id) AS BIGINT) AS nr_purchases
FROM purchases s LEFT JOIN campaigns c ON s.campaign_id = c.campaign_id
GROUP BY 1, 2, 3, 4, 5
"""


def daily_campaign_sales(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct purchases per campaign name and purchase day."""
    return (_with_campaign(purchases, campaigns, ["campaign_name"])
            .groupBy("campaign_name", F.col("date_sk").alias("date"))
            .agg(F.count_distinct("purchase_id").alias("nr_sales")))


DAILY_CAMPAIGN_SALES_SQL = """
SELECT c.campaign_name, s.date_sk AS date, CAST(count(DISTINCT s.purchase_id) AS BIGINT) AS nr_sales
FROM purchases s LEFT JOIN campaigns c ON s.campaign_id = c.campaign_id
GROUP BY 1, 2
"""


def daily_campaign_leads(users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct new leads per campaign name and registration day."""
    return (_with_campaign(users, campaigns, ["campaign_name"])
            .groupBy("campaign_name", F.col("date_sk").alias("date"))
            .agg(F.count_distinct("uuid").alias("nr_leads")))


DAILY_CAMPAIGN_LEADS_SQL = """
SELECT c.campaign_name, u.date_sk AS date, CAST(count(DISTINCT u.uuid) AS BIGINT) AS nr_leads
FROM users u LEFT JOIN campaigns c ON u.campaign_id = c.campaign_id
GROUP BY 1, 2
"""


def sales_to_lead_ratio(purchases: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """A day's distinct sales over that day's distinct new leads, per campaign.

    One row per leads group.  The ratio is rounded to 4 places (halves away
    from zero) and is null where no sales group has the same non-null name
    and day.  Both sides are aggregated before the join, so the join moves
    one row per campaign and day.
    """
    sales = daily_campaign_sales(purchases, campaigns)
    leads = daily_campaign_leads(users, campaigns)
    ratio = F.round(F.try_divide(F.col("nr_sales").cast("decimal(20,0)"),
                                 F.col("nr_leads").cast("decimal(20,0)")), 4)
    return (leads.join(sales, ["campaign_name", "date"], "left")
            .select("campaign_name", "date", ratio.cast("double").alias("sales_to_lead_ratio")))


SALES_TO_LEAD_RATIO_SQL = """
WITH sales AS (
  SELECT c.campaign_name, s.date_sk AS date, count(DISTINCT s.purchase_id) AS nr_sales
  FROM purchases s LEFT JOIN campaigns c ON s.campaign_id = c.campaign_id GROUP BY 1, 2),
leads AS (
  SELECT c.campaign_name, u.date_sk AS date, count(DISTINCT u.uuid) AS nr_leads
  FROM users u LEFT JOIN campaigns c ON u.campaign_id = c.campaign_id GROUP BY 1, 2)
SELECT l.campaign_name, l.date,
       CAST((s.nr_sales * 20000 + l.nr_leads) // (2 * l.nr_leads) AS DOUBLE) / 10000 AS sales_to_lead_ratio
FROM leads l LEFT JOIN sales s ON s.campaign_name = l.campaign_name AND s.date = l.date
"""


# --------------------------------------------------------------------------
# revenue


def first_sale_revenue_per_purchase(revenue: DataFrame) -> DataFrame:
    """Summed ``first_sale`` price per purchase id (null if all prices are null).

    The label must be exactly ``first_sale``; this is the map-side reduction
    that keeps the purchase-to-revenue join at one row per purchase.
    """
    return (revenue.where(F.col("is_first_period") == FIRST_SALE)
            .groupBy("purchase_id")
            .agg(F.sum("price_eu").alias("price_eu")))


def _new_sales_rows(purchases: DataFrame, revenue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchases rows (bag) with their first-sale revenue and sub-channel."""
    return (purchases.select("purchase_id", "campaign_id", "date_sk")
            .join(first_sale_revenue_per_purchase(revenue), "purchase_id")
            .join(campaigns.select("campaign_id", "sub_channel"), "campaign_id"))


def monthly_new_sales_revenue(purchases: DataFrame, revenue: DataFrame,
                              campaigns: DataFrame) -> DataFrame:
    """First-sale revenue for every sub-channel and purchase month."""
    return (_new_sales_rows(purchases, revenue, campaigns)
            .groupBy("sub_channel", F.year("date_sk").alias("year"),
                     F.month("date_sk").alias("month"),
                     year_month_label(F.col("date_sk")).alias("year_month"))
            .agg(F.sum("price_eu").cast("decimal(28,2)").alias("sales_revenue")))


MONTHLY_NEW_SALES_REVENUE_SQL = """
SELECT c.sub_channel, CAST(year(s.date_sk) AS INTEGER) AS year, CAST(month(s.date_sk) AS INTEGER) AS month,
       CAST(year(s.date_sk) AS VARCHAR) || '-' || CAST(month(s.date_sk) AS VARCHAR) AS year_month,
       CAST(sum(r.price_eu) AS DECIMAL(28,2)) AS sales_revenue
FROM purchases s JOIN revenue r ON s.purchase_id = r.purchase_id
JOIN campaigns c ON s.campaign_id = c.campaign_id
WHERE r.is_first_period = 'first_sale'
GROUP BY 1, 2, 3, 4
"""


def top_new_sales_revenue(purchases: DataFrame, revenue: DataFrame, campaigns: DataFrame,
                          n: int = 10) -> DataFrame:
    """The ``n`` largest sub-channel and month groups by first-sale revenue.

    Ordered by revenue descending (nulls last), then sub-channel, year and
    month ascending (nulls last); Spark plans this as a per-partition top-k
    followed by one small merge.
    """
    return (monthly_new_sales_revenue(purchases, revenue, campaigns)
            .orderBy(F.desc_nulls_last("sales_revenue"), F.asc_nulls_last("sub_channel"),
                     F.asc_nulls_last("year"), F.asc_nulls_last("month"))
            .limit(n))


TOP_NEW_SALES_REVENUE_SQL = MONTHLY_NEW_SALES_REVENUE_SQL + """
ORDER BY sales_revenue DESC NULLS LAST, sub_channel ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST
LIMIT 10
"""


def top_new_sales_per_group(purchases: DataFrame, revenue: DataFrame, campaigns: DataFrame,
                            n: int = 10) -> DataFrame:
    """The ``n`` largest first-sale purchases within each sub-channel and month.

    Ranked by revenue descending (nulls last), then purchase id.  The rank
    filter is pushed below the window shuffle as a per-partition group limit.
    """
    per_purchase = (_new_sales_rows(purchases, revenue, campaigns)
                    .groupBy("sub_channel", F.year("date_sk").alias("year"),
                             F.month("date_sk").alias("month"), "purchase_id")
                    .agg(F.sum("price_eu").cast("decimal(28,2)").alias("sales_revenue")))
    w = (Window.partitionBy("sub_channel", "year", "month")
         .orderBy(F.desc_nulls_last("sales_revenue"), F.asc("purchase_id")))
    return (per_purchase.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


TOP_NEW_SALES_PER_GROUP_SQL = """
WITH p AS (
  SELECT c.sub_channel, CAST(year(s.date_sk) AS INTEGER) AS year, CAST(month(s.date_sk) AS INTEGER) AS month,
         s.purchase_id, CAST(sum(r.price_eu) AS DECIMAL(28,2)) AS sales_revenue
  FROM purchases s JOIN revenue r ON s.purchase_id = r.purchase_id
  JOIN campaigns c ON s.campaign_id = c.campaign_id
  WHERE r.is_first_period = 'first_sale'
  GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sub_channel, year, month
                                    ORDER BY sales_revenue DESC NULLS LAST, purchase_id) AS INTEGER) AS rank
  FROM p)
SELECT * FROM ranked WHERE rank <= 10
"""


def renewal_revenue_share(purchases: DataFrame, revenue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """First-sale versus renewal revenue per sub-channel and purchase month.

    Labels are trimmed and lower-cased; each distinct (purchase, campaign,
    day) row of purchases counts its charges once.
    """
    label = F.lower(F.trim(F.col("is_first_period")))
    per_purchase = (revenue.where(label.isin("first_sale", "renewal"))
                    .groupBy("purchase_id")
                    .agg(F.sum(F.when(label == "first_sale", F.col("price_eu"))).alias("fs"),
                         F.sum(F.when(label == "renewal", F.col("price_eu"))).alias("rn")))
    rows = (purchases.select("purchase_id", "campaign_id", "date_sk").distinct()
            .join(campaigns.select("campaign_id", "sub_channel"), "campaign_id")
            .join(per_purchase, "purchase_id"))
    agg = (rows.groupBy("sub_channel", F.year("date_sk").alias("year"),
                        F.month("date_sk").alias("month"))
           .agg(F.coalesce(F.sum("fs"), F.lit(0)).cast("decimal(28,2)").alias("first_sale_eu"),
                F.coalesce(F.sum("rn"), F.lit(0)).cast("decimal(28,2)").alias("renewal_eu")))
    total = F.col("first_sale_eu").cast("double") + F.col("renewal_eu").cast("double")
    return agg.withColumn("renewal_share", F.when(
        (F.col("first_sale_eu") + F.col("renewal_eu")) != 0,
        F.col("renewal_eu").cast("double") / total))


RENEWAL_REVENUE_SHARE_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, campaign_id, date_sk FROM purchases),
r AS (SELECT purchase_id, price_eu, lower(trim(is_first_period)) AS label FROM revenue
      WHERE lower(trim(is_first_period)) IN ('first_sale', 'renewal')),
g AS (
  SELECT c.sub_channel, CAST(year(p.date_sk) AS INTEGER) AS year, CAST(month(p.date_sk) AS INTEGER) AS month,
         CAST(coalesce(sum(CASE WHEN r.label = 'first_sale' THEN r.price_eu END), 0) AS DECIMAL(28,2)) AS first_sale_eu,
         CAST(coalesce(sum(CASE WHEN r.label = 'renewal' THEN r.price_eu END), 0) AS DECIMAL(28,2)) AS renewal_eu
  FROM p JOIN campaigns c ON p.campaign_id = c.campaign_id JOIN r ON p.purchase_id = r.purchase_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN first_sale_eu + renewal_eu <> 0
               THEN CAST(renewal_eu AS DOUBLE) / (CAST(first_sale_eu AS DOUBLE) + CAST(renewal_eu AS DOUBLE)) END
          AS renewal_share
FROM g
"""


def first_user_record(users: DataFrame, tie: str) -> DataFrame:
    """Each user's record with the least non-null ``date_sk``, ties broken by
    the least ``tie`` column (nulls last).

    ``min_by`` is a plain aggregate, so it is combined map-side and never
    gathers a user's records in one place.
    """
    order = F.struct(F.col("date_sk"), F.col(tie).isNull(), F.col(tie))
    rec = F.struct("date_sk", "country_code", "campaign_id")
    return (users.where(F.col("date_sk").isNotNull())
            .groupBy("uuid")
            .agg(F.min_by(rec, order).alias("r"))
            .select("uuid", "r.*"))


def revenue_by_cohort(revenue: DataFrame, purchases: DataFrame, users: DataFrame,
                      country: DataFrame) -> DataFrame:
    """Net revenue and buyers per registration year and buyer country.

    Every charge with a price counts once for each distinct buyer listed for
    its purchase, refunds and all labels included.
    """
    charges = (revenue.where(F.col("price_eu").isNotNull())
               .groupBy("purchase_id").agg(F.sum("price_eu").alias("amount")))
    buyers = purchases.where(F.col("uuid").isNotNull()).select("purchase_id", "uuid").distinct()
    records = first_user_record(users, "country_code").join(country, "country_code", "left")
    rows = charges.join(buyers, "purchase_id").join(records, "uuid")
    return (rows.groupBy(F.year("date_sk").alias("year_of_registration"), "country_name", "geo_area")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("revenue_eu"),
                 F.count_distinct("uuid").alias("nr_buyers")))


REVENUE_BY_COHORT_SQL = """
WITH rec AS (
  SELECT uuid, date_sk, country_code FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk, country_code NULLS LAST) AS rn
    FROM users WHERE date_sk IS NOT NULL) WHERE rn = 1),
b AS (SELECT DISTINCT purchase_id, uuid FROM purchases WHERE uuid IS NOT NULL)
SELECT CAST(year(rec.date_sk) AS INTEGER) AS year_of_registration, c.country_name, c.geo_area,
       CAST(sum(r.price_eu) AS DECIMAL(28,2)) AS revenue_eu, CAST(count(DISTINCT b.uuid) AS BIGINT) AS nr_buyers
FROM revenue r JOIN b ON r.purchase_id = b.purchase_id
JOIN rec ON rec.uuid = b.uuid
LEFT JOIN country c ON c.country_code = rec.country_code
WHERE r.price_eu IS NOT NULL
GROUP BY 1, 2, 3
"""


def registration_to_purchase_conversion(users: DataFrame, purchases: DataFrame,
                                        campaigns: DataFrame, days: int = 30) -> DataFrame:
    """Share of leads per acquiring campaign and registration month who buy
    within ``days`` days of registering (0 to ``days`` inclusive)."""
    leads = (first_user_record(users, "campaign_id")
             .join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
             .select("uuid", "campaign_name", F.col("date_sk").alias("reg_date")))
    buy_days = (purchases.where(F.col("uuid").isNotNull())
                .select("uuid", F.col("date_sk").alias("buy_date")).distinct())
    gap = F.datediff("buy_date", "reg_date")
    converted = (buy_days.join(leads.select("uuid", "reg_date"), "uuid")
                 .where((gap >= 0) & (gap <= days))
                 .select("uuid").distinct()
                 .withColumn("converted", F.lit(1)))
    return (leads.join(converted, "uuid", "left")
            .groupBy("campaign_name", F.trunc("reg_date", "month").alias("reg_month"))
            .agg(F.count(F.lit(1)).alias("nr_leads"),
                 F.count("converted").alias("nr_converted"))
            .withColumn("conversion_rate",
                        F.col("nr_converted").cast("double") / F.col("nr_leads")))


REGISTRATION_TO_PURCHASE_CONVERSION_SQL = """
WITH rec AS (
  SELECT uuid, date_sk, campaign_id FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk, campaign_id NULLS LAST) AS rn
    FROM users WHERE date_sk IS NOT NULL) WHERE rn = 1),
l AS (SELECT rec.uuid, c.campaign_name, rec.date_sk AS reg_date,
             EXISTS (SELECT 1 FROM purchases p WHERE p.uuid = rec.uuid
                     AND p.date_sk - rec.date_sk BETWEEN 0 AND 30) AS conv
      FROM rec LEFT JOIN campaigns c ON c.campaign_id = rec.campaign_id)
SELECT campaign_name, CAST(date_trunc('month', reg_date) AS DATE) AS reg_month,
       CAST(count(*) AS BIGINT) AS nr_leads, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS nr_converted,
       CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS conversion_rate
FROM l GROUP BY 1, 2
"""


def cohort_purchase_retention(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers per monthly registration cohort and months since registration."""
    cohorts = (users.where(F.col("date_sk").isNotNull())
               .groupBy("uuid").agg(F.min("date_sk").alias("reg"))
               .select("uuid", F.trunc("reg", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    buy_months = (purchases.where(F.col("uuid").isNotNull())
                  .select("uuid", F.trunc("date_sk", "month").alias("buy_month")).distinct())
    months = (F.year("buy_month") * 12 + F.month("buy_month")
              - F.year("cohort_month") * 12 - F.month("cohort_month"))
    return (buy_months.join(cohorts, "uuid")
            .groupBy("cohort_month", months.cast("int").alias("months_since"))
            .agg(F.count_distinct("uuid").alias("nr_buyers"))
            .join(sizes, "cohort_month"))


COHORT_PURCHASE_RETENTION_SQL = """
WITH c AS (SELECT uuid, CAST(date_trunc('month', min(date_sk)) AS DATE) AS cohort_month
           FROM users WHERE date_sk IS NOT NULL GROUP BY uuid),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(p.date_sk) * 12 + month(p.date_sk)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS months_since,
       CAST(count(DISTINCT p.uuid) AS BIGINT) AS nr_buyers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM purchases p JOIN c ON p.uuid = c.uuid JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""


def rfm_segments(purchases: DataFrame, revenue: DataFrame, as_of: str = "2022-04-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per buyer.

    Scores come from positions in a distributed sort (no single-partition
    window): buyers ordered by the metric, ties by uuid, are cut into five
    groups whose sizes differ by at most one, larger groups first; 5 marks
    the most recent, most frequent and highest-spending group.
    """
    buys = purchases.where(F.col("uuid").isNotNull())
    per_buyer = (buys.groupBy("uuid")
                 .agg(F.datediff(F.lit(as_of).cast("date"), F.max("date_sk")).cast("int")
                      .alias("recency_days"),
                      F.count_distinct("purchase_id").alias("frequency")))
    charges = (revenue.where(F.col("price_eu").isNotNull())
               .groupBy("purchase_id").agg(F.sum("price_eu").alias("amount")))
    spend = (buys.select("uuid", "purchase_id").distinct().join(charges, "purchase_id")
             .groupBy("uuid").agg(F.sum("amount").alias("monetary")))
    base = (per_buyer.join(spend, "uuid", "left")
            .withColumn("monetary", F.coalesce("monetary", F.lit(0)).cast("decimal(28,2)"))
            .withColumn("_neg_recency", -F.col("recency_days")))
    # Each ranking reads its input three times (counts, bounds, numbering);
    # writing every stage to the checkpoint folder keeps the three rankings
    # from recomputing the per-buyer aggregates and each other.
    scored = base.checkpoint()
    for metric, score in (("_neg_recency", "r_score"), ("frequency", "f_score"),
                          ("monetary", "m_score")):
        scored = (rank_positions(scored, metric, "uuid", "_pos", total="_n")
                  .withColumn(score, ntile_of("_pos", "_n", 5))
                  .drop("_pos", "_n")
                  .checkpoint())
    return scored.select("uuid", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


RFM_SEGMENTS_SQL = """
WITH b AS (SELECT uuid, CAST(DATE '2022-04-01' - max(date_sk) AS INTEGER) AS recency_days,
                  CAST(count(DISTINCT purchase_id) AS BIGINT) AS frequency
           FROM purchases WHERE uuid IS NOT NULL GROUP BY uuid),
c AS (SELECT purchase_id, sum(price_eu) AS amount FROM revenue WHERE price_eu IS NOT NULL GROUP BY 1),
m AS (SELECT p.uuid, sum(c.amount) AS monetary
      FROM (SELECT DISTINCT uuid, purchase_id FROM purchases WHERE uuid IS NOT NULL) p
      JOIN c USING (purchase_id) GROUP BY 1),
x AS (SELECT b.*, CAST(coalesce(m.monetary, 0) AS DECIMAL(28,2)) AS monetary FROM b LEFT JOIN m USING (uuid))
SELECT uuid, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, uuid) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, uuid) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, uuid) AS INTEGER) AS m_score
FROM x
"""


# --------------------------------------------------------------------------
# jobs over a folder of tables


def users_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return users_by_cohort(t.users, t.country)


def purchases_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return purchases_by_cohort(t.purchases, t.users, t.country)


def purchases_by_campaign_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return purchases_by_campaign_month(t.purchases, t.campaigns)


def daily_campaign_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_campaign_sales(t.purchases, t.campaigns)


def daily_campaign_leads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_campaign_leads(t.users, t.campaigns)


def sales_to_lead_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sales_to_lead_ratio(t.purchases, t.users, t.campaigns)


def monthly_new_sales_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_new_sales_revenue(t.purchases, t.revenue, t.campaigns)


def top_new_sales_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_new_sales_revenue(t.purchases, t.revenue, t.campaigns)


def top_new_sales_per_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_new_sales_per_group(t.purchases, t.revenue, t.campaigns)


def renewal_revenue_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return renewal_revenue_share(t.purchases, t.revenue, t.campaigns)


def revenue_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_cohort(t.revenue, t.purchases, t.users, t.country)


def registration_to_purchase_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return registration_to_purchase_conversion(t.users, t.purchases, t.campaigns)


def cohort_purchase_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cohort_purchase_retention(t.users, t.purchases)


def rfm_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rfm_segments(t.purchases, t.revenue)

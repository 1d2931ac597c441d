"""Conformed dimensions and data-quality checks for the star tables.

Each conforming job collapses a dirty fact or dimension to one row per key
with plain grouped aggregates (``min_by`` picks the chosen record and is
combined map-side), and records how many records and versions it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.functions.labels import normalised_code, normalised_label
from campaignlens.sources.tables import Tables, staged, write_table

REVENUE_LABELS = ("first_sale", "renewal", "trial")


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user: the record with the least date (nulls last), then
    the least normalised country code, then the least campaign id; the code
    is trimmed and upper-cased (empty becomes null, unknown codes stay)."""
    code = normalised_code(F.col("country_code"))
    rows = users.withColumn("_code", code)
    order = F.struct(F.col("date_sk").isNull(), F.col("date_sk"),
                     F.col("_code").isNull(), F.col("_code"),
                     F.col("campaign_id").isNull(), F.col("campaign_id"))
    chosen = F.struct("date_sk", F.col("_code").alias("country_code"), "campaign_id")
    version = F.struct("uuid", "date_sk", "country_code", "campaign_id")
    return (rows.groupBy("uuid")
            .agg(F.min_by(chosen, order).alias("r"),
                 F.count(F.lit(1)).alias("nr_records"),
                 F.count_distinct(version).alias("nr_versions"))
            .select("uuid", "r.date_sk", "r.country_code", "r.campaign_id",
                    "nr_records", "nr_versions"))


CLEAN_USERS_SQL = """
WITH u AS (SELECT *, CASE WHEN upper(trim(country_code)) = '' THEN NULL ELSE upper(trim(country_code)) END AS code
           FROM users),
r AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY date_sk NULLS LAST, code NULLS LAST,
                                   campaign_id NULLS LAST) AS rn FROM u),
c AS (SELECT uuid, count(*) AS nr_records,
             count(DISTINCT (uuid, date_sk, country_code, campaign_id)) AS nr_versions FROM users GROUP BY uuid)
SELECT r.uuid, r.date_sk, r.code AS country_code, r.campaign_id, CAST(c.nr_records AS BIGINT) AS nr_records,
       CAST(c.nr_versions AS BIGINT) AS nr_versions
FROM r JOIN c USING (uuid) WHERE rn = 1
"""


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase id, taking uuid, day and campaign from one of its
    rows (the earliest day, then least user, then least campaign; nulls
    last), with its record and version counts."""
    order = F.struct(F.col("date_sk").isNull(), F.col("date_sk"),
                     F.col("uuid").isNull(), F.col("uuid"),
                     F.col("campaign_id").isNull(), F.col("campaign_id"))
    chosen = F.struct("uuid", "date_sk", "campaign_id")
    version = F.struct("purchase_id", "uuid", "date_sk", "campaign_id")
    return (purchases.groupBy("purchase_id")
            .agg(F.min_by(chosen, order).alias("r"),
                 F.count(F.lit(1)).alias("nr_records"),
                 F.count_distinct(version).alias("nr_versions"))
            .select("purchase_id", "r.uuid", "r.date_sk", "r.campaign_id",
                    "nr_records", "nr_versions"))


CLEAN_PURCHASES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY date_sk NULLS LAST, uuid NULLS LAST,
                                        campaign_id NULLS LAST) AS rn FROM purchases),
c AS (SELECT purchase_id, count(*) AS nr_records,
             count(DISTINCT (purchase_id, uuid, date_sk, campaign_id)) AS nr_versions FROM purchases GROUP BY 1)
SELECT r.purchase_id, r.uuid, r.date_sk, r.campaign_id, CAST(c.nr_records AS BIGINT) AS nr_records,
       CAST(c.nr_versions AS BIGINT) AS nr_versions
FROM r JOIN c USING (purchase_id) WHERE rn = 1
"""


def validate_revenue(revenue: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every charge with its normalised period and the first failing rule
    (unknown_purchase, null_price, bad_label, negative) or ``ok``."""
    known = purchases.select("purchase_id").distinct().withColumn("_known", F.lit(True))
    label = normalised_label(F.col("is_first_period"))
    period = F.when(label.isin(*REVENUE_LABELS), label)
    rows = revenue.join(known, "purchase_id", "left").withColumn("period", period)
    status = (F.when(F.col("_known").isNull(), "unknown_purchase")
              .when(F.col("price_eu").isNull(), "null_price")
              .when(F.col("period").isNull(), "bad_label")
              .when(F.col("price_eu") < 0, "negative")
              .otherwise("ok"))
    return rows.select("purchase_id", "price_eu", "is_first_period", "period",
                       status.alias("status"))


VALIDATE_REVENUE_SQL = """
WITH r AS (SELECT r.*, CASE WHEN lower(trim(is_first_period)) IN ('first_sale', 'renewal', 'trial')
                            THEN lower(trim(is_first_period)) END AS period,
                  EXISTS (SELECT 1 FROM purchases p WHERE p.purchase_id = r.purchase_id) AS known
           FROM revenue r)
SELECT purchase_id, price_eu, is_first_period, period,
       CASE WHEN NOT known THEN 'unknown_purchase' WHEN price_eu IS NULL THEN 'null_price'
            WHEN period IS NULL THEN 'bad_label' WHEN price_eu < 0 THEN 'negative' ELSE 'ok' END AS status
FROM r
"""


def write_validated_revenue(checked: DataFrame, valid_dir: str, quarantine_dir: str) -> DataFrame:
    """Write ``ok`` charges to the revenue table and the rest, with their
    status, to the quarantine; returns what both tables hold.  Both replace
    their folders on rerun."""
    valid = write_table(checked.where(F.col("status") == "ok").drop("status"), valid_dir)
    quarantined = write_table(checked.where(F.col("status") != "ok"), quarantine_dir)
    return valid.withColumn("status", F.lit("ok")).unionByName(quarantined)


def referential_integrity_report(users: DataFrame, purchases: DataFrame, revenue: DataFrame,
                                 campaigns: DataFrame, country: DataFrame) -> DataFrame:
    """Rows of the star tables whose references find no match: always seven
    checks, counting repeated rows."""
    codes = country.select("country_code").distinct().withColumn("_c", F.lit(1))
    camp = campaigns.select("campaign_id").distinct().withColumn("_k", F.lit(1))
    known_users = users.select("uuid").distinct().withColumn("_u", F.lit(1))
    known_purchases = purchases.select("purchase_id").distinct().withColumn("_p", F.lit(1))

    def n(cond):
        return F.count(F.when(cond, 1))

    u = (users.join(codes, "country_code", "left").join(camp, "campaign_id", "left")
         .agg(n(F.col("country_code").isNotNull() & F.col("_c").isNull()).alias("users_unknown_country"),
              n(F.col("country_code").isNull()).alias("users_null_country"),
              n(F.col("campaign_id").isNotNull() & F.col("_k").isNull()).alias("users_unknown_campaign")))
    p = (purchases.join(known_users, "uuid", "left").join(camp, "campaign_id", "left")
         .agg(n(F.col("uuid").isNotNull() & F.col("_u").isNull()).alias("purchases_unknown_user"),
              n(F.col("uuid").isNull()).alias("purchases_null_user"),
              n(F.col("campaign_id").isNotNull() & F.col("_k").isNull())
              .alias("purchases_unknown_campaign")))
    r = (revenue.join(known_purchases, "purchase_id", "left")
         .agg(n(F.col("_p").isNull()).alias("revenue_unknown_purchase")))

    def rows(df, names):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("nr_rows"))
            for c in names])).alias("x")).select("x.*")

    return (rows(u, ["users_unknown_country", "users_null_country", "users_unknown_campaign"])
            .unionByName(rows(p, ["purchases_unknown_user", "purchases_null_user",
                                  "purchases_unknown_campaign"]))
            .unionByName(rows(r, ["revenue_unknown_purchase"])))


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'users_unknown_country' AS check_name, CAST(count(*) AS BIGINT) AS nr_rows FROM users u
  WHERE u.country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country c WHERE c.country_code = u.country_code)
UNION ALL SELECT 'users_null_country', count(*) FROM users WHERE country_code IS NULL
UNION ALL SELECT 'users_unknown_campaign', count(*) FROM users u
  WHERE u.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = u.campaign_id)
UNION ALL SELECT 'purchases_unknown_user', count(*) FROM purchases p
  WHERE p.uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uuid = p.uuid)
UNION ALL SELECT 'purchases_null_user', count(*) FROM purchases WHERE uuid IS NULL
UNION ALL SELECT 'purchases_unknown_campaign', count(*) FROM purchases p
  WHERE p.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = p.campaign_id)
UNION ALL SELECT 'revenue_unknown_purchase', count(*) FROM revenue r
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.purchase_id = r.purchase_id)
"""


def clean_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(clean_users(Tables(spark, base_dir).users), "clean-users")


def clean_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(clean_purchases(Tables(spark, base_dir).purchases), "clean-purchases")


def validate_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    target = fresh_output_dir(spark, "validated-revenue")
    return write_validated_revenue(validate_revenue(t.revenue, t.purchases), f"{target}/revenue", f"{target}/quarantine")


def referential_integrity_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return referential_integrity_report(t.users, t.purchases, t.revenue, t.campaigns, t.country)

"""How revenue from buyers changes from month to month, and what each buyer is likely to pay next."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.plans.campaign_value import LAST_MONTH, buyers, month_of
from campaignlens.sources.tables import Tables, staged

FORECAST_DAY = date(2022, 1, 1)
FORECAST_MONTHS = 3
HISTORY_MONTHS = 12
# How many earlier quarters the forecast learns from.
LEARNING_SPANS = 3


# --------------------------------------------------------------------------
# movements of monthly revenue


def monthly_revenue_movements(payments: DataFrame, purchases: DataFrame, last_month: date = LAST_MONTH) -> DataFrame:
    """Each month's revenue as that of the month before plus and minus what buyers changed.

    A buyer is new, back after a pause, paying more, paying less or lost.
    Payments are summed per buyer and month first; each such sum then tells
    the change in its own month and, if nothing follows, the loss in the next.
    """
    paid = (payments.where("price_eu > 0").distinct().join(buyers(purchases), "purchase_id")
            .groupBy("uuid", month_of(F.col("date_sk")).alias("month")).agg(F.sum("price_eu").alias("eu")))
    own = Window.partitionBy("uuid").orderBy("month")
    following = F.add_months("month", 1).alias("month")
    paid = paid.select("month", "eu", F.lag("month").over(own).alias("before"), F.lag("eu").over(own).alias("eu_before"),
                       F.lead("month").over(own).alias("next"))
    change = F.col("eu") - F.col("eu_before")
    goes_on = F.coalesce(F.add_months("before", 1) == F.col("month"), F.lit(False))
    in_month = paid.select(
        "month", F.col("eu").alias("closing_eu"), F.lit(1).alias("buyer"),
        F.when(F.col("before").isNull(), F.col("eu")).alias("new_eu"),
        F.when(F.col("before").isNotNull() & ~goes_on, F.col("eu")).alias("returned_eu"),
        F.when(goes_on & (change > 0), change).alias("expansion_eu"),
        F.when(goes_on & (change < 0), -change).alias("contraction_eu"))
    stays = F.coalesce(F.add_months("month", 1) == F.col("next"), F.lit(False))
    next_month = paid.select(following, F.col("eu").alias("opening_eu"), F.when(~stays, F.col("eu")).alias("lost_eu"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)
    columns = ["opening_eu", "new_eu", "returned_eu", "expansion_eu", "contraction_eu", "lost_eu", "closing_eu"]
    return (in_month.unionByName(next_month, allowMissingColumns=True).where(F.col("month") <= F.lit(last_month))
            .groupBy("month").agg(*[total(c) for c in columns], F.count("buyer").alias("nr_buyers")))


MONTHLY_REVENUE_MOVEMENTS_SQL = f"""
WITH a AS (SELECT b.uuid, date_trunc('month', p.date_sk)::DATE AS month, sum(price_eu) AS eu
           FROM (SELECT DISTINCT * FROM payments WHERE price_eu > 0) p
           JOIN (SELECT DISTINCT purchase_id, uuid FROM purchases WHERE uuid IS NOT NULL) b USING (purchase_id) GROUP BY 1, 2),
f AS (SELECT uuid, min(month) AS first FROM a GROUP BY 1),
m AS (SELECT coalesce(n.month, (o.month + INTERVAL 1 MONTH)::DATE) AS month, coalesce(n.uuid, o.uuid) AS uuid,
             coalesce(o.eu, 0) AS o, coalesce(n.eu, 0) AS n
      FROM a n FULL JOIN a o ON o.uuid = n.uuid AND (o.month + INTERVAL 1 MONTH)::DATE = n.month)
SELECT month, sum(o)::DECIMAL(28,2) AS opening_eu,
       coalesce(sum(n) FILTER (month = first), 0)::DECIMAL(28,2) AS new_eu,
       coalesce(sum(n) FILTER (o = 0 AND month > first), 0)::DECIMAL(28,2) AS returned_eu,
       coalesce(sum(n - o) FILTER (o > 0 AND n > o), 0)::DECIMAL(28,2) AS expansion_eu,
       coalesce(sum(o - n) FILTER (n > 0 AND n < o), 0)::DECIMAL(28,2) AS contraction_eu,
       coalesce(sum(o) FILTER (n = 0), 0)::DECIMAL(28,2) AS lost_eu,
       sum(n)::DECIMAL(28,2) AS closing_eu, count(*) FILTER (n > 0) AS nr_buyers
FROM m JOIN f USING (uuid) WHERE month <= DATE '{LAST_MONTH}' GROUP BY 1
"""


# --------------------------------------------------------------------------
# forecast per buyer


def _months_from(day: date, months: int) -> Column:
    return F.add_months(F.lit(day), months)


def _known_buyers(purchases: DataFrame, payments: DataFrame, day: Column) -> DataFrame:
    """Buyers known before ``day`` with what they paid in each of the months before it (``paid_1`` is the last)."""
    earlier = purchases.where(F.col("date_sk") < day)
    since = F.ceil(F.months_between(day, "date_sk")).cast("int")
    paid = (payments.where((F.col("date_sk") < day) & F.col("price_eu").isNotNull()).distinct()
            .join(buyers(earlier), "purchase_id").select("uuid", since.alias("since"), F.col("price_eu").alias("eu")))
    known = earlier.where("uuid is not null").select("uuid").distinct()
    # Known buyers are stacked under the payments, which one aggregation then sums up.
    return (paid.unionByName(known, allowMissingColumns=True).groupBy("uuid")
            .agg(*[F.coalesce(F.sum(F.when(F.col("since") == k, F.col("eu"))), F.lit(0)).cast("double").alias(f"paid_{k}")
                   for k in range(1, HISTORY_MONTHS + 1)]))


def _paid_between(purchases: DataFrame, payments: DataFrame, first: Column, end: Column) -> DataFrame:
    return (payments.where((F.col("date_sk") >= first) & (F.col("date_sk") < end) & F.col("price_eu").isNotNull())
            .distinct().join(buyers(purchases), "purchase_id").groupBy("uuid").agg(F.sum("price_eu").alias("eu")))


def customer_value_forecast(payments: DataFrame, purchases: DataFrame, day: date = FORECAST_DAY) -> DataFrame:
    """What each buyer will pay in the three months from ``day``, beside what they did pay.

    A linear model learns from the quarters before ``day`` how a buyer's
    payments of the last twelve months carry over into the next three: monthly
    plans go on or lapse, yearly ones come round.  Only rows dated before
    ``day`` are used for it.  Without earlier quarters every forecast is 0.
    """
    known_purchases, known_payments = (t.where(F.col("date_sk") < F.lit(day)) for t in (purchases, payments))
    spans = []
    for back in range(1, LEARNING_SPANS + 1):
        start = _months_from(day, -FORECAST_MONTHS * back)
        later = _paid_between(known_purchases, known_payments, start, F.add_months(start, FORECAST_MONTHS))
        spans.append(_known_buyers(known_purchases, known_payments, start).join(later, "uuid", "left")
                     .withColumn("label", F.coalesce("eu", F.lit(0)).cast("double")).drop("eu"))
    examples = spans[0]
    for span in spans[1:]:
        examples = examples.unionByName(span)
    features = VectorAssembler(inputCols=[f"paid_{k}" for k in range(1, HISTORY_MONTHS + 1)], outputCol="features")
    examples = staged(examples, "payment-histories")
    now = _known_buyers(known_purchases, known_payments, F.lit(day))
    if examples.where("label != 0").isEmpty():
        forecast = now.select("uuid", F.lit(0.0).alias("forecast_eu"))
    else:
        model = LinearRegression(solver="normal", regParam=0.01).fit(features.transform(examples))
        expected = F.greatest(F.lit(0.0), F.round("prediction", 2))
        forecast = model.transform(features.transform(now)).select("uuid", expected.alias("forecast_eu"))
    actual = _paid_between(purchases, payments, F.lit(day), _months_from(day, FORECAST_MONTHS))
    return forecast.join(actual, "uuid", "left").select(
        "uuid", "forecast_eu", F.coalesce("eu", F.lit(0)).cast("decimal(28,2)").alias("actual_eu"))


def monthly_revenue_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_revenue_movements(t.payments, t.purchases)


def customer_value_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_value_forecast(t.payments, t.purchases)

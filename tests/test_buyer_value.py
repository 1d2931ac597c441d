"""Revenue movements against SQL and by hand; forecasts against simpler ones on payments not yet seen."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaignlens.plans import buyer_value as B
from campaignlens.sources import tables as T
from conftest import assert_same, duck, duck_rows, sf_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movements_match_sql(spark, folder):
    assert_same(B.monthly_revenue_movements_job(spark, sf_dir(folder)), duck(sf_dir(folder)), B.MONTHLY_REVENUE_MOVEMENTS_SQL)


def test_movements_of_two_buyers(spark):
    paid = [(1, 10, 1, 5), (1, 10, 1, 5), (2, 10, 2, 8), (3, 10, 4, 3), (4, 20, 2, 9), (5, 20, 3, 4), (6, 20, 3, -4)]
    payments = spark.createDataFrame([(i, p, date(2021, m, 7), Decimal(eu), None) for i, p, m, eu in paid], T.PAYMENTS)
    purchases = spark.createDataFrame([(10, 1, date(2021, 1, 7), None), (20, 2, date(2021, 2, 7), None)], T.PURCHASES)
    found = B.monthly_revenue_movements(payments, purchases, date(2021, 4, 1))
    assert [(r[0].month, *map(int, r[1:])) for r in found.orderBy("month").collect()] == [
        # month, opening, new, returned, expansion, contraction, lost, closing, buyers
        (1, 0, 5, 0, 0, 0, 0, 5, 1), (2, 5, 9, 0, 3, 0, 0, 17, 2), (3, 17, 0, 0, 0, 5, 8, 4, 1), (4, 4, 0, 3, 0, 0, 4, 3, 1)]
    assert B.monthly_revenue_movements(payments.limit(0), purchases).count() == 0


def test_forecasts_beat_last_quarter_and_mean(spark):
    found = B.customer_value_forecast_job(spark, sf_dir("sf0.1")).toPandas()
    con = duck(sf_dir("sf0.1"))
    paid = """SELECT b.uuid, coalesce(sum(p.price_eu), 0)::DOUBLE FROM
      (SELECT DISTINCT uuid FROM purchases WHERE uuid IS NOT NULL AND date_sk < '2022-01-01') b
      LEFT JOIN (SELECT DISTINCT purchase_id, uuid FROM purchases) l USING (uuid)
      LEFT JOIN (SELECT DISTINCT * FROM payments WHERE date_sk BETWEEN '{}' AND '{}') p USING (purchase_id) GROUP BY 1"""
    actual = dict(duck_rows(con, paid.format("2022-01-01", "2022-03-31")))
    assert {u: round(float(a), 6) for u, a in zip(found.uuid, found.actual_eu)} == actual
    last_quarter = found.uuid.map(dict(duck_rows(con, paid.format("2021-10-01", "2021-12-31"))))
    truth = found.actual_eu.astype(float)
    error = ((found.forecast_eu - truth) ** 2).sum()
    assert error < 0.9 * ((last_quarter - truth) ** 2).sum()
    assert error < 0.9 * ((truth.mean() - truth) ** 2).sum()


def test_later_rows_change_no_forecast(spark):
    t = T.Tables(spark, sf_dir("sf0.01"))
    before = F.col("date_sk") < "2022-01-01"
    whole = B.customer_value_forecast(t.payments, t.purchases).drop("actual_eu")
    assert spark_rows(whole) == spark_rows(
        B.customer_value_forecast(t.payments.where(before), t.purchases.where(before)).drop("actual_eu"))
    assert B.customer_value_forecast(t.payments.limit(0), t.purchases).where("forecast_eu != 0").count() == 0

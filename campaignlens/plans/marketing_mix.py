"""How a campaign's spend drives its daily registrations.

Spend works on for some days (each day keeps a share of the day before) and
less and less the more is spent.  For each campaign, daily registrations are
fitted as a base per weekday plus an effect of ``carried / (carried + half)``,
where ``carried`` is the spend carried over and ``half`` the level at which half
of the effect is reached.

Spark sums bills and registrations to one row per campaign and day.  A campaign's
fit then sees only its days, so its size is bounded by the calendar.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.plans.campaign_value import first_registrations
from campaignlens.sources.tables import Tables

CARRY_OVER = (0.0, 0.2, 0.4, 0.6, 0.8, 0.9)
HALF_SHARES = (0.25, 0.5, 1.0, 2.0, 4.0, 16.0)
CHOICE_DAYS = 56
TEST_DAYS = 56
# How much lower the error must be with spend than without for spend to have an effect.
LEAST_GAIN = 0.02
RESULT = ("campaign_name string, nr_days int, mean_daily_spend_eu double, carry_over double, half_effect_eu double, "
          "max_registrations_per_day double, base_registrations_per_day double, "
          "registrations_from_spend_per_day double, next_100_eu_registrations double, "
          "test_error double, test_error_without_spend double")


def campaign_days(spend: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend and first registrations per campaign and day, over the days that bills cover.

    Days without either have no row.  Repeated bill lines count once; unknown
    campaigns are left out.
    """
    bills = spend.distinct().select("campaign_id", "date_sk", F.col("spend_eu").cast("double").alias("spend"))
    ends = bills.agg(F.min("date_sk").alias("first_day"), F.max("date_sk").alias("last_day"))  # one row
    registered = first_registrations(users).select("campaign_id", "date_sk", F.lit(1).alias("registered"))
    days = (bills.unionByName(registered, allowMissingColumns=True).groupBy("campaign_id", "date_sk")
            .agg(F.sum("spend").alias("spend"), F.count("registered").alias("registrations")))
    return (days.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id")
            .groupBy("campaign_name", F.col("date_sk").alias("day"))
            .agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"), F.sum("registrations").alias("registrations"))
            .join(F.broadcast(ends), F.col("day").between(F.col("first_day"), F.col("last_day"))))


def carried_over(spend: np.ndarray, share: float) -> np.ndarray:
    """Each day's spend plus ``share`` of what the day before carried."""
    carried, level = np.empty(len(spend)), 0.0
    for day, amount in enumerate(np.maximum(spend, 0)):
        carried[day] = level = amount + share * level
    return carried


def fit_response(spend: np.ndarray, registrations: np.ndarray, weekday: np.ndarray,
                 choice_days: int = CHOICE_DAYS, test_days: int = TEST_DAYS) -> dict:
    """Fit one campaign's consecutive days.

    Carry-over and half-effect level are those that predict the days before the
    last ``test_days`` best when fitted on the days before them.  If they are no
    better than weekdays alone, spend has no effect.  The test days then tell how
    well the response predicts, with and without spend.
    """
    base = np.eye(7)[weekday]
    end = len(spend) - test_days
    typical = max(spend[:end].mean(), 1e-9)

    def fit(rows: slice, response: np.ndarray | None) -> np.ndarray:
        x = base if response is None else np.column_stack([base, response])
        weights = np.linalg.lstsq(x[rows], registrations[rows], rcond=None)[0]
        if response is not None and weights[-1] < 0:  # spend never lowers registrations
            weights = np.append(fit(rows, None), 0.0)
        return weights

    def error(rows: slice, weights: np.ndarray, response: np.ndarray | None) -> float:
        x = base if response is None else np.column_stack([base, response])
        return float(np.abs(x[rows] @ weights - registrations[rows]).mean())

    def response(share: float, half: float) -> np.ndarray:
        carried = carried_over(spend, share)
        return carried / (carried + half)

    options = [(share, factor * typical / (1 - share)) for share, factor in product(CARRY_OVER, HALF_SHARES)]
    train, choice, known, test = (slice(0, end - choice_days), slice(end - choice_days, end), slice(0, end), slice(end, None))
    share, half = min(options, key=lambda o: error(choice, fit(train, response(*o)), response(*o)))
    chosen = response(share, half)
    weights = fit(known, chosen)
    without = error(choice, fit(train, None), None)
    if error(choice, fit(train, chosen), chosen) > (1 - LEAST_GAIN) * without:
        weights = np.append(fit(known, None), 0.0)
    level = typical / (1 - share)
    more = (typical + 100) / (1 - share)
    return {
        "mean_daily_spend_eu": typical, "carry_over": share, "half_effect_eu": half,
        "max_registrations_per_day": weights[-1], "base_registrations_per_day": float((base[known] @ weights[:-1]).mean()),
        "registrations_from_spend_per_day": float(weights[-1] * chosen[known].mean()),
        "next_100_eu_registrations": float(weights[-1] * (more / (more + half) - level / (level + half))),
        "test_error": error(test, weights, chosen), "test_error_without_spend": error(test, fit(known, None), None)}


def marketing_mix_model(days: DataFrame) -> DataFrame:
    """One fitted response per campaign with spend.

    ``next_100_eu_registrations`` is what 100 euros more a day would add to the
    daily registrations.  Errors are mean absolute errors per day on the last
    days, which the fit has not seen.  Campaigns with fewer than half a year of
    days are left out.
    """
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(group["first_day"].iloc[0], group["last_day"].iloc[0])
        daily = group.set_index(pd.to_datetime(group["day"]))[["spend", "registrations"]].reindex(calendar, fill_value=0)
        if len(daily) < 182 or daily["spend"][:-TEST_DAYS].sum() <= 0:
            return pd.DataFrame(columns=names)
        found = fit_response(daily["spend"].to_numpy(float), daily["registrations"].to_numpy(float),
                             calendar.weekday.to_numpy())
        return pd.DataFrame([{"campaign_name": group["campaign_name"].iloc[0], "nr_days": len(daily), **found}])[names]

    names = [c.split()[0] for c in RESULT.split(", ")]
    return days.groupBy("campaign_name").applyInPandas(fit, RESULT)


def marketing_mix_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return marketing_mix_model(campaign_days(t.campaign_spend, t.users, t.campaigns))

"""Forecasts of new vehicles per county in four-week periods.

County-level counts are too noisy to show a trend. A statewide trend is fitted instead, robust to
outliers from bulk loads, and allocated to counties by their recency-weighted share.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from voltledger.functions.columns import sum_where
from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import in_home_state
from voltledger.plans.models.imputation import Predictions
from voltledger.sources.scratch import materialize

PERIOD_DAYS = 28
HORIZON = 3

# Exponential decay over the full history: each period's weight relative to the next period's.
_DECAY = 0.9
_SLOPE_TOLERANCE = 1e-9


def _state_trend(counts: DataFrame, origin: int) -> tuple[float, float]:
    """Fit (intercept, slope) to totals through ``origin``, minimising weighted absolute error."""
    totals = dict(
        counts.where(col("period") <= origin).groupBy("period").sum("n").collect()
    )
    periods = np.arange(min(totals, default=origin), origin + 1)
    series = np.array([totals.get(p, 0) for p in periods])
    weights = _DECAY ** (origin - periods)

    def evaluate_slope(slope: float) -> tuple[float, float]:
        """Return the error and optimal intercept (the weighted median residual) for a slope."""
        residuals = series - slope * periods
        intercept = np.quantile(residuals, 0.5, weights=weights, method="inverted_cdf")
        return weights @ np.abs(residuals - intercept), float(intercept)

    # The error is convex in the slope, so ternary search finds the minimum.
    slope_bound = float(np.ptp(series))
    low, high = -slope_bound, slope_bound
    while (third := (high - low) / 3) > _SLOPE_TOLERANCE * slope_bound:
        if evaluate_slope(low + third) < evaluate_slope(high - third):
            high -= third
        else:
            low += third
    return evaluate_slope(low)[1], low


def _forecast(counts: DataFrame, origin: int) -> DataFrame:
    """Forecast the next ``HORIZON`` periods per county, fitting only on data through ``origin``."""
    period, n = col("period"), col("n")
    intercept, slope = _state_trend(counts, origin)
    weighted_count = sum_where(period <= origin, n * F.pow(_DECAY, origin - period))
    share = weighted_count / (counts.agg(weighted_count).first()[0] or 1.0)

    def forecast_period(period_no: int) -> Column:
        return struct(
            lit(period_no).alias("period_no"),
            when(lit(period_no <= 0), sum_where(period == period_no, n)).alias(
                "actual"
            ),
            (share * max(0.0, intercept + slope * period_no)).alias("forecast"),
        )

    forecasts = array(
        *(forecast_period(origin + step) for step in range(1, HORIZON + 1))
    )
    return (
        counts.groupBy("county")
        .agg(forecasts.alias("ahead"))
        .select("county", inline("ahead"))
    )


def forecast_additions(registrations: DataFrame) -> Predictions:
    """Forecast periods 1 to 3 and backtest on periods -2 to 0. Period 0 ends on the latest date.

    The backtest is compared with a naive baseline that repeats each county's count for period -3.
    """
    daily_counts = materialize(
        registrations.where(in_home_state() & col("created_at").isNotNull())
        .groupBy(or_unknown("county"), unix_date(to_date("created_at")).alias("day"))
        .agg(count("*").alias("n"))
    )
    last_day = daily_counts.agg(F.max("day")).first()[0]
    counts = daily_counts.withColumn(
        "period", ceil((col("day") - last_day) / PERIOD_DAYS)
    )
    backtest = _forecast(counts, -HORIZON)

    baseline = counts.groupBy("county").agg(
        sum_where(col("period") == -HORIZON, "n").alias("baseline")
    )
    accuracy = backtest.join(baseline, "county").agg(
        F.sum(F.abs(col("forecast") - col("actual"))).alias("total_absolute_error"),
        F.sum(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )
    return Predictions(backtest.union(_forecast(counts, 0)), accuracy)

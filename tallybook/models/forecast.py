"""Monthly forecast of invoiced value per client state.

A single state's series is too noisy to estimate trend or seasonality. Both are fitted on the total across states,
and the resulting forecast is scaled to each state's recent level.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import month_start, format_month
from tallybook.functions.values import money_or_zero
from tallybook.operators.accounts import with_client_state
from tallybook.scale.scratch import checkpoint

# Exponential decay half-lives in months: one for trend and seasonality, one for a state's level.
CURVE_HALF_LIFE, LEVEL_HALF_LIFE = 24, 12


def forecast_by_state(
    invoices: DataFrame, clients: DataFrame, first_month: date, horizon: int = 6
) -> DataFrame:
    """Forecast `horizon` months from `first_month` using only earlier invoices, alongside `actual` and `last_year`."""
    dated = invoices.filter(F.isnotnull("date_issued"))
    offset = F.months_between(
        month_start("date_issued"), month_start(F.lit(first_month))
    ).cast("int")
    per_name = dated.groupBy("full_name", offset.alias("offset")).agg(
        F.sum("total").alias("value")
    )
    offset, value = F.col("offset"), F.col("value")
    series = with_client_state(per_name.filter(offset < horizon), clients).groupBy(
        "state", offset
    )
    series = checkpoint(series.agg(money_or_zero(F.sum(value)).alias("value")))

    monthly_totals = dict(
        series.filter(offset < 0).groupBy(offset).agg(F.sum(value)).collect()
    )
    history = np.array(
        [
            float(monthly_totals.get(month, 0))
            for month in range(min(monthly_totals, default=-1), 0)
        ]
    )
    weights = _decay_weights(len(history), LEVEL_HALF_LIFE)
    level = history @ weights
    shares = (
        forecast_series(history, horizon) / level
        if level > 0
        else np.full(horizon, 1 / weights.sum())
    )

    # Sum in chronological order so that floating-point rounding is deterministic.
    state_history = F.sort_array(
        F.collect_list(F.when(offset < 0, F.struct(offset, value)))
    )
    state_level = F.aggregate(
        state_history,
        F.lit(0.0),
        lambda acc, x: acc + x.value * F.pow(2.0, x.offset / LEVEL_HALF_LIFE),
    )
    states = series.groupBy("state").agg(
        F.bool_or(offset < 0).alias("has_history"),
        state_level.alias("recent_value"),
        F.map_from_entries(
            F.collect_list(F.when(offset >= -12, F.struct(offset, value)))
        ).alias("values"),
    )
    future = states.filter("has_history").select(
        "*", F.posexplode(F.lit(shares.tolist())).alias("offset", "share")
    )
    return future.select(
        "state",
        format_month(F.add_months(F.lit(first_month), offset)).alias("month"),
        money_or_zero(F.try_element_at("values", offset)).alias("actual"),
        money_or_zero(F.try_element_at("values", offset - 12)).alias("last_year"),
        (F.col("recent_value") * F.col("share")).alias("forecast"),
    )


def forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a monthly series using a linear trend with multiplicative month-of-year seasonality.

    Separating trend from seasonality takes two years of history, so shorter series fall back to their recent mean.
    """
    baseline = np.full(horizon, max(history[-12:].mean(), 0))
    if len(history) < 24:
        return baseline

    steps = np.arange(len(history) + horizon)
    train_steps = steps[: len(history)]
    month_of_year = steps[: len(history)] % 12
    seasonality = np.ones(12)
    weights = _decay_weights(len(history), CURVE_HALF_LIFE)
    for _ in range(10):
        design = seasonality[month_of_year, None] * np.column_stack(
            [np.ones(len(train_steps)), train_steps]
        )
        intercept, slope = np.linalg.lstsq(
            design * np.sqrt(weights)[:, None], history * np.sqrt(weights), rcond=None
        )[0]
        trend = intercept + slope * train_steps
        denominators = np.bincount(month_of_year, weights * trend**2)
        if not denominators.all():
            return baseline
        seasonality = (
            np.bincount(month_of_year, weights * trend * history) / denominators
        )
    return np.maximum((intercept + slope * steps) * seasonality[steps % 12], 0)[
        len(history) :
    ]


def _decay_weights(num_months: int, half_life: int) -> np.ndarray:
    return 2.0 ** (np.arange(-num_months, 0) / half_life)

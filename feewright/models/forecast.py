"""Forecast each study's monthly fees by exponential smoothing with a damped trend.

Spark smooths each study's full monthly series with an array aggregate. All studies share the smoothing parameters
that minimize forecast error across all studies and months up to the origin. To account for late-arriving entries,
each month's cost is the amount entered so far plus the expected cost of the fraction not yet entered.
"""

import datetime as dt
import functools
import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feewright.functions.dates import (
    entry_date,
    entry_lag_days,
    month_index,
    date_to_month_index,
    format_month_index,
)
from feewright.functions.flags import all_not_null
from feewright.functions.money import sum_amount
from feewright.schema import AMOUNT
from feewright.storage.workspace import pin

HORIZON = 3

# Candidate (level, trend) smoothing rates. The first pair is the naive forecast, which repeats the last month.
_SMOOTHING_RATE_GRID = list(itertools.product((1.0, 0.8, 0.6, 0.4), (0.0, 0.15, 0.3)))
_DAMPING = 0.85
# Cumulative damped trend multiplier for each month of the forecast horizon.
_TREND_STEPS = np.cumsum(_DAMPING ** np.arange(1, HORIZON + 1)).tolist()


def forecast_study_costs(
    ledger: DataFrame, origin: dt.date, backtests: Sequence[dt.date] = ()
) -> DataFrame:
    """Return each study's `forecast` for the months following `origin` and each date in `backtests`.

    A forecast uses only visits performed up to its origin month. Backtests also include the `actual` cost.
    """
    visits = ledger.filter(
        all_not_null("study", "performed_on") & (F.col("fee") > 0)
    ).withColumn("month", month_index())
    monthly_costs = visits.groupBy("study", "month").agg(sum_amount().alias("cost"))
    # One entry per calendar month.
    cost_map = F.map_from_entries(F.collect_list(F.struct("month", "cost"))).alias(
        "costs"
    )
    studies = pin(
        monthly_costs.groupBy("study").agg(
            F.min("month").alias("first_month"), cost_map
        )
    )
    origins = {date_to_month_index(day): day != origin for day in (*backtests, origin)}
    lags = _collect_entry_lags(visits, list(origins))

    forecasts = []
    for month, is_backtest in origins.items():
        completeness = _estimate_completeness(
            [lag for lag in lags if lag.origin == month], month
        )
        series = studies.filter(F.col("first_month") <= month).withColumn(
            "history", _build_monthly_history(month, completeness)
        )
        smoothed = series.withColumn(
            "state",
            _apply_exponential_smoothing(*map(F.lit, _select_smoothing_rates(series))),
        )
        exploded = smoothed.select(
            "*",
            F.posexplode(F.array(*_forecast_from_state(F.col("state")))).alias(
                "step", "forecast"
            ),
        )
        forecasts.append(
            exploded.select(
                "study",
                format_month_index(F.lit(month)).alias("origin_month"),
                format_month_index(F.col("step") + month + 1).alias("target_month"),
                F.expr(
                    f"CAST(IF({is_backtest}, coalesce(costs[step + {month + 1}], 0), NULL) AS {AMOUNT}) AS actual"
                ),
                "forecast",
            )
        )
    return functools.reduce(DataFrame.union, forecasts)


def _build_monthly_history(origin: int, completeness: list[float]) -> Column:
    """Build an array of entered `cost` and completeness (`share`) from the study's first month to the origin."""
    fractions = F.from_json(F.lit(str(completeness)), "array<double>")

    def build_observation(month: Column) -> Column:
        cost = F.coalesce(F.col("costs")[month].cast("double"), F.lit(0.0))
        return F.struct(
            cost.alias("cost"),
            F.coalesce(F.get(fractions, origin - month), F.lit(1.0)).alias("share"),
        )

    return F.transform(F.sequence("first_month", F.lit(origin)), build_observation)


def _apply_exponential_smoothing(level_rate: Column, trend_rate: Column) -> Column:
    """Smooth the full history and return the final `level`, `trend` and cumulative absolute forecast `error`."""

    def build_state(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(("level", "trend", "error", "seen"), values)
            )
        )

    def update_state(state: Column, observation: Column) -> Column:
        error = state["error"]
        for step, forecast in enumerate(_forecast_from_state(state)):
            target = F.get("history", state["seen"] + step)
            error += F.coalesce(
                F.abs(forecast * target["share"] - target["cost"]), F.lit(0.0)
            )
        trend = _DAMPING * state["trend"]
        expected = state["level"] + trend
        correction = level_rate * (
            observation["cost"] - observation["share"] * expected
        )
        return build_state(
            expected + correction,
            trend + trend_rate * correction,
            error,
            state["seen"] + 1,
        )

    return F.aggregate(
        "history",
        build_state(F.col("history")[0]["cost"], F.lit(0.0), F.lit(0.0), F.lit(0)),
        update_state,
    )


def _forecast_from_state(state: Column) -> list[Column]:
    return [
        F.greatest(state["level"] + multiplier * state["trend"], F.lit(0.0))
        for multiplier in _TREND_STEPS
    ]


def _select_smoothing_rates(series: DataFrame) -> tuple[float, float]:
    rates = F.posexplode(F.lit([list(pair) for pair in _SMOOTHING_RATE_GRID])).alias(
        "candidate", "rates"
    )
    error = F.sum(
        F.rint(
            _apply_exponential_smoothing(F.col("rates")[0], F.col("rates")[1])["error"]
        )
    ).alias("error")
    best = (
        series.select("history", rates)
        .groupBy("candidate")
        .agg(error)
        .orderBy("error", "candidate")
        .first()
    )
    return _SMOOTHING_RATE_GRID[best.candidate if best else 0]


def _collect_entry_lags(visits: DataFrame, origins: list[int]) -> list[Row]:
    """Collect visit counts by origin and entry lag in days. The row count is bounded by date range, not ledger size."""
    return (
        visits.filter(F.isnotnull("entered_at"))
        .groupBy("month", F.greatest(entry_lag_days(), F.lit(0)).alias("lag"))
        .agg(
            F.count("*").alias("visits"),
            F.max(F.unix_date(entry_date())).alias("last_entry"),
        )
        .withColumn("origin", F.explode(F.lit(origins)))
        .filter("month <= origin")
        .groupBy("origin", "lag")
        .agg(F.sum("visits").alias("visits"), F.max("last_entry").alias("last_entry"))
        .collect()
    )


def _estimate_completeness(lags: list[Row], origin: int) -> list[float]:
    """Estimate the fraction of visits entered per month, going back from the origin until a month is complete."""
    if not lags:
        return []
    cumulative_visits = np.bincount(
        [row.lag for row in lags], [row.visits for row in lags]
    ).cumsum()
    as_of_day = max(row.last_entry for row in lags)

    def estimate_fraction(months_ago: int) -> float:
        month = np.datetime64("0000-01") + origin - months_ago
        elapsed = as_of_day - np.arange(month, month + 1, dtype="datetime64[D]").astype(
            int
        )
        return float(
            (cumulative_visits.take(elapsed, mode="clip") * (elapsed >= 0)).mean()
            / cumulative_visits[-1]
        )

    return list(
        itertools.takewhile(
            lambda fraction: fraction < 1, map(estimate_fraction, itertools.count())
        )
    )

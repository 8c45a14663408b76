"""Forecast daily session volume per queue for staff planning."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    get,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from daybook.functions.sessions import STARTED_AT
from daybook.sources.parquet import SESSIONS
from daybook.sources.workspace import materialize

# A queue needs about this many sessions on a weekday to outweigh the global seasonality prior.
_PRIOR_SESSIONS = 200
_IRLS_ITERATIONS = 50


def forecast_volumes(
    sessions: DataFrame, as_of: date, horizon_days: int = 14, half_life_days: float = 90
) -> DataFrame:
    """Return forecast and actual daily volumes after ``as_of`` for every queue seen by then.

    Most queues are too small to show a trend, so the total volume is forecast and allocated to
    queues top-down. Each queue's share is adjusted for its weekly seasonality, which is shrunk
    towards the global pattern at low volumes. All days up to ``as_of`` are used, with weights that
    halve every ``half_life_days``.
    """
    valid_sessions = sessions.dropna(subset=["fila", STARTED_AT])
    volumes = materialize(
        valid_sessions.groupBy("fila", to_date(STARTED_AT).alias("day")).count(),
        "queue-volumes",
    )
    history = volumes.filter(col("day") <= lit(as_of))
    weighted = col("count") * F.pow(0.5, datediff(lit(as_of), "day") / half_life_days)
    per_day = history.groupBy("day").agg(F.sum("count"), F.sum(weighted)).collect()
    totals = {day: total for day, total, _ in per_day}
    weighted_totals = {day: total for day, _, total in sorted(per_day)}
    n_total = sum(weighted_totals.values()) or 1

    horizon = [as_of + timedelta(days=offset + 1) for offset in range(horizon_days)]
    forecasts = [
        struct(
            lit(day).alias("day"),
            lit(total).alias("centre_forecast"),
            lit(_weekday_total(day.weekday(), weighted_totals) / n_total).alias(
                "weekday_share"
            ),
        )
        for day, total in zip(
            horizon, forecast_daily_totals(totals, as_of, horizon, half_life_days)
        )
    ]

    by_weekday = [
        F.sum(when(F.weekday("day") == n, weighted).otherwise(0)) for n in range(7)
    ]
    queues = history.groupBy("fila").agg(
        F.sum(weighted).alias("n_recent"), array(*by_weekday).alias("by_weekday")
    )
    grid = queues.select("*", inline(array(*forecasts))).join(
        volumes, ["fila", "day"], "left"
    )
    seasonal_factor = (get("by_weekday", F.weekday("day")) + _PRIOR_SESSIONS) / (
        col("n_recent") * col("weekday_share") + _PRIOR_SESSIONS
    )
    queue_forecast = (
        col("centre_forecast") * col("n_recent") / n_total * seasonal_factor
    )
    return grid.select(
        "fila",
        col("day").alias("forecast_date"),
        zeroifnull("count").alias("n_actual"),
        F.round(queue_forecast, 6).alias("forecast"),
    )


def _weekday_total(weekday: int, totals: Mapping[date, float]) -> float:
    return sum(total for day, total in totals.items() if day.weekday() == weekday)


def forecast_daily_totals(
    totals: Mapping[date, int],
    as_of: date,
    horizon: Sequence[date],
    half_life_days: float = 90,
) -> list[float]:
    """Forecast a daily series as weekly seasonality times a linear trend, weighted by recency.

    Both components minimise absolute error, making them robust to holidays and missing days.
    """
    if not totals:
        return [0.0] * len(horizon)
    offsets = np.arange((min(totals) - as_of).days, 1)
    series = np.array(
        [totals.get(as_of + timedelta(days=int(n)), 0) for n in offsets], dtype=float
    )
    # Skip uninformative weeks with no sessions, such as the gap after an invalid 1970 timestamp.
    in_active_week = np.isin(-offsets // 7, -offsets[series > 0] // 7)
    offsets, series = offsets[in_active_week], series[in_active_week]
    weights = 0.5 ** ((offsets[-1] - offsets) / half_life_days)
    weekday_masks = (
        offsets % 7 == n if n in offsets % 7 else slice(None) for n in range(7)
    )
    profile = np.array(
        [_weighted_median(series[mask], weights[mask]) for mask in weekday_masks]
    )

    baseline = profile[offsets % 7]
    valid = baseline > 0
    level, slope = _fit_robust_line(
        offsets[valid], series[valid] / baseline[valid], weights[valid]
    )
    days_ahead = np.array([(day - as_of).days for day in horizon])
    return np.maximum(
        profile[days_ahead % 7] * (level + slope * days_ahead), 0
    ).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _fit_robust_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope that minimise weighted absolute error, fitted by IRLS."""
    if len(x) < 2:
        return y.sum(), 0.0
    design = np.column_stack([np.ones(len(x)), x])
    residuals = np.ones(len(x))
    for _ in range(_IRLS_ITERATIONS):
        scale = np.sqrt(weights / np.maximum(residuals, 1e-9))
        coefficients = np.linalg.lstsq(design * scale[:, None], y * scale)[0]
        residuals = np.abs(design @ coefficients - y)
    return tuple(coefficients)


def queue_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 12)
) -> DataFrame:
    """Return a two-week forecast for each queue, alongside the actual volumes."""
    return forecast_volumes(SESSIONS.read(spark, data_dir), as_of)

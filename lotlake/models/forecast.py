"""Forecasts of weekly out-of-specification (OOS) events per site, used to plan investigation capacity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import sum_if
from lotlake.scratch import materialize

HALF_LIVES = (4, 2, 8, 16)
_SIMPLE_AVERAGE_WEEKS = 8


def forecast_weekly_oos(
    daily_oos: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual counts for ``horizon`` weeks from ``first_week``, which must be a Monday.

    The forecast is a site's current level: the average of its eight-week mean and an exponentially
    weighted mean of its full history. The half-life is selected from ``HALF_LIVES`` by backtesting on the
    preceding ``horizon`` weeks, minimizing mean absolute error across all sites. Data from ``first_week``
    onward does not affect the forecast, and sites with no earlier events are excluded.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, but {first_week} is not one")
    weekly = materialize(
        daily_oos.filter(F.col("site_id").isNotNull())
        .groupBy(
            "site_id",
            F.floor(F.datediff("event_date", F.lit(first_week)) / 7).alias("week"),
        )
        .agg(F.sum("oos_count").alias("events"))
    )
    sites = _sites_known_before(
        weekly,
        0,
        _estimate_level(0, _select_half_life(weekly, horizon)),
        _counts(0, horizon),
    )
    return sites.select(
        "site_id", F.posexplode("counts").alias("week", "actual_count"), "level"
    ).select(
        "site_id",
        F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"),
        "actual_count",
        F.col("level").alias("forecast_count"),
    )


def _select_half_life(weekly: DataFrame, horizon: int) -> int:
    levels = F.array(
        *(_estimate_level(-horizon, half_life) for half_life in HALF_LIVES)
    )
    backtest = _sites_known_before(weekly, -horizon, levels, _counts(-horizon, horizon))
    mae_exprs = [
        F.avg(F.abs(F.col("level")[index] - F.col("actual")))
        for index in range(len(HALF_LIVES))
    ]
    mae_values = (
        backtest.select("level", F.explode("counts").alias("actual"))
        .agg(*mae_exprs)
        .first()
    )
    return min(
        zip(HALF_LIVES, mae_values), key=lambda candidate: round(candidate[1] or 0.0, 9)
    )[0]


def _sites_known_before(
    weekly: DataFrame, start: int, level: Column, counts: Column
) -> DataFrame:
    sites = weekly.groupBy("site_id").agg(
        F.min("week").alias("since"), level.alias("level"), counts.alias("counts")
    )
    return sites.filter(F.col("since") < start)


def _estimate_level(start: int, half_life: int) -> Column:
    """Build an aggregate that estimates a site's level from the weeks before ``start``. Missing weeks count as zero."""
    age = start - 1 - F.col("week")
    events = F.col("events")
    decay = 0.5 ** (1 / half_life)
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    weighted_mean = F.try_divide(
        sum_if(age >= 0, events * F.pow(decay, age)), total_weight
    )
    simple_mean = (
        sum_if(age.between(0, _SIMPLE_AVERAGE_WEEKS - 1), events)
        / _SIMPLE_AVERAGE_WEEKS
    )
    return (weighted_mean + simple_mean) / 2


def _counts(start: int, horizon: int) -> Column:
    """Build an aggregate that returns an array of a site's event counts for ``horizon`` weeks from ``start``."""
    return F.array(
        *(
            sum_if(F.col("week") == start + step, F.col("events"))
            for step in range(horizon)
        )
    )

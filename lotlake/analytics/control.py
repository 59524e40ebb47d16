"""Statistical process control over QC results, with one time series per product and test."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lotlake.analytics.laboratory import get_product_results
from lotlake.feeds import QC_TESTS
from lotlake.functions.columns import all_of
from lotlake.functions.utc import MICROS_PER_DAY, timestamp_literal, micros_between
from lotlake.operators.joins import join_on
from lotlake.operators.series import Series, apply_per_series
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import snapshot, snapshot_and_measure

SERIES_KEYS = ("product_id", "test_name")
SIGMA_MULTIPLIER = 3


def trend_signals(
    clean: CleanView, baseline: int = 20, run_length: int = 6
) -> DataFrame:
    """Return out-of-trend results, whether or not they are within spec.

    A jump is a result more than three standard deviations from the mean of the preceding ``baseline`` results.
    A run is flagged on the last of ``run_length`` strictly increasing or strictly decreasing results.
    """
    value = F.col("result_value")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline, -1)
        lags = {
            f"back_{offset}": F.lag(value, offset).over(window)
            for offset in (*range(1, run_length), baseline)
        }
        return {
            "mean": F.avg(value).over(baseline_window),
            "spread": F.stddev_samp(value).over(baseline_window),
            **lags,
        }

    def add_window_columns(df: DataFrame, series: Series) -> DataFrame:
        return series.nearby(
            df,
            ["test_time", "batch_id"],
            max(baseline, run_length - 1),
            build_window_columns,
        )

    # Spark's running variance is exactly zero for equal values.
    has_baseline = F.isnotnull(f"back_{baseline}") & (F.col("spread") > 0)
    is_jump = has_baseline & (
        F.abs(value - F.col("mean")) > SIGMA_MULTIPLIER * F.col("spread")
    )
    consecutive_pairs = list(
        pairwise([value, *(F.col(f"back_{offset}") for offset in range(1, run_length))])
    )
    is_run = all_of(curr > prev for curr, prev in consecutive_pairs) | all_of(
        curr < prev for curr, prev in consecutive_pairs
    )
    flagged = apply_per_series(
        get_product_results(clean), SERIES_KEYS, add_window_columns
    ).withColumns({"is_jump": is_jump, "is_run": is_run.eqNullSafe(True)})
    return flagged.filter("is_jump OR is_run").select(
        *QC_TESTS.keys, "product_id", value, "is_jump", "is_run"
    )


def trimmed_control_limits(clean: CleanView, min_results: int = 20) -> DataFrame:
    """Compute three-sigma control limits per product and test, iteratively removing outliers until none remain.

    The retained results of a series always form an interval, so each iteration only needs its bounds.
    Each iteration runs one aggregation over the series that have not yet converged.
    """
    values = snapshot(get_product_results(clean).select(*SERIES_KEYS, "result_value"))
    aggs = _control_limit_aggregates(F.col("result_value"))
    has_outliers = F.expr("lowest < lower_control OR highest > upper_control")

    limits = values.groupBy(*SERIES_KEYS).agg(F.count("*").alias("result_count"), *aggs)
    limits = limits.filter(F.col("result_count") >= min_results)
    converged_dfs = []
    while True:
        limits, unconverged_count = snapshot_and_measure(
            limits, F.count_if(has_outliers)
        )
        converged_dfs.append(limits.filter(~has_outliers))
        if not unconverged_count:
            break
        intervals = limits.filter(has_outliers).select(
            *SERIES_KEYS,
            "result_count",
            F.greatest("lowest", "lower_control").alias("keep_from"),
            F.least("highest", "upper_control").alias("keep_to"),
        )
        inliers = join_on(values, intervals, SERIES_KEYS).filter(
            "result_value BETWEEN keep_from AND keep_to"
        )
        limits = inliers.groupBy(*SERIES_KEYS, "result_count").agg(*aggs)

    dfs_with_rounds = (
        df.withColumn("rounds", F.lit(iteration))
        for iteration, df in enumerate(converged_dfs)
    )
    return union_by_name(dfs_with_rounds).select(
        *SERIES_KEYS,
        "result_count",
        "kept_count",
        "rounds",
        "center",
        "lower_control",
        "upper_control",
    )


def _control_limit_aggregates(value: Column) -> list[Column]:
    is_constant = F.min(value) == F.max(value)
    center = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
    half_width = F.when(is_constant, 0.0).otherwise(
        SIGMA_MULTIPLIER * F.stddev_samp(value)
    )
    return [
        F.count("*").alias("kept_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        center.alias("center"),
        (center - half_width).alias("lower_control"),
        (center + half_width).alias("upper_control"),
    ]


def fit_drift_regression(
    clean: CleanView, origin: datetime, min_results: int = 10
) -> DataFrame:
    """Fit a least-squares linear regression to each series against fractional days since ``origin``.

    For a constant series, the slope is zero and ``r_squared`` is null.
    """
    value, day = F.col("result_value"), F.col("day")
    points = get_product_results(clean).withColumn(
        "day", micros_between(timestamp_literal(origin), "test_time") / MICROS_PER_DAY
    )
    is_constant = F.min(value) == F.max(value)
    covariance = F.covar_pop(day, value)
    slope = F.try_divide(covariance, F.var_pop(day))
    regressions = points.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("result_count"),
        F.when(is_constant, 0.0).otherwise(slope).alias("slope_per_day"),
        F.when(is_constant, F.min(value))
        .otherwise(F.avg(value) - slope * F.avg(day))
        .alias("intercept"),
        F.when(~is_constant, F.try_divide(slope * covariance, F.var_pop(value))).alias(
            "r_squared"
        ),
        (F.min("test_time") < F.max("test_time")).alias("spans_time"),
    )
    return regressions.filter(
        F.col("spans_time") & (F.col("result_count") >= min_results)
    ).drop("spans_time")

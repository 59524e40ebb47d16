"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all of a group's values in one task's memory. This module counts
each distinct value first, then uses the cumulative count to find the value at each requested rank.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import column, columns
from lotlake.operators.series import SUM, Series, apply_per_series

# Maps a group's size to a 1-based rank in ascending order.
Position = Callable[[Column], Column]


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank position of a percentile: ``ceiling(n * percent / 100)``."""
    return lambda size: F.ceil(size * percent / 100)


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    **conditions: Column
) -> DataFrame:
    """Return one row per group, with the value at each of the named ``positions`` among its non-null values.

    Args:
        conditions: Predicates keyed by output column name. Each column counts the group's matching rows.
    """
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    value_counts = rows.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_copies"), *count_exprs
    )
    frequency, last_rank, group_size = columns(["_copies", "_last", "_size"])
    stat_exprs = [
        F.max(
            F.when(
                position(group_size).between(last_rank - frequency + 1, last_rank),
                column(value_col),
            )
        ).alias(name)
        for name, position in positions.items()
    ]

    def compute_stats(df: DataFrame, series: Series) -> DataFrame:
        df = series.running(df, [value_col], "_last", SUM, frequency)
        df = series.total(df, "_size", SUM, frequency)
        return df.groupBy(*series.keys).agg(
            *(F.sum(name).alias(name) for name in conditions), *stat_exprs
        )

    return apply_per_series(value_counts, keys, compute_stats)


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Return each group's ``median`` via :func:`compute_order_statistics`, averaging the middle two for even counts."""
    middle = {
        "_low": lambda size: F.ceil(size / 2),
        "_high": lambda size: F.floor(size / 2) + 1,
    }
    median = F.expr("_low / 2 + _high / 2").alias("median")
    return compute_order_statistics(rows, keys, value_col, middle, **conditions).select(
        *keys, *conditions, median
    )

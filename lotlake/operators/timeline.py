"""Per-key time series operators: sessionization, forward as-of joins and date gap filling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.utc import duration_micros, micros_between
from lotlake.operators.series import MAX, MIN, Series, apply_per_series


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the start time of each row's session.

    A session starts at a key's first row and after each gap longer than ``max_gap``. Timestamps must be
    unique within a key.
    """

    def sessionize(subset_df: DataFrame, series: Series) -> DataFrame:
        subset_df = series.nearby(
            subset_df,
            [time_col],
            1,
            lambda window: {"_previous": F.lag(time_col).over(window)},
        )
        is_same_session = micros_between("_previous", time_col) <= duration_micros(
            max_gap
        )
        session_start = F.when(is_same_session, None).otherwise(F.col(time_col))
        return series.running(
            subset_df, [time_col], output_col, MAX, session_start
        ).drop("_previous")

    return apply_per_series(df, keys, sessionize)


def join_asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """Forward as-of join each left row to the earliest later right row with the same key.

    Right columns are null if there is no match. With ``inclusive``, an equal timestamp also matches.
    Both sides are unioned and scanned in descending time order, which avoids join fan-out. Keys and
    timestamps must be non-null, and the two sides must share no other column names.
    """
    payload_cols = [
        name for name in right.columns if name not in (*keys, right_time_col)
    ]
    candidates = right.select(
        *keys,
        F.col(right_time_col).alias(left_time_col),
        F.struct(right_time_col, *payload_cols).alias("_offer"),
    )
    is_candidate = F.col("_offer").isNotNull()
    tiebreaker_cols = [
        name for name in left.columns if name not in (*keys, left_time_col)
    ]
    order_by = [
        F.desc(left_time_col),
        is_candidate.desc() if inclusive else is_candidate.asc(),
        *tiebreaker_cols,
    ]

    def find_next_match(subset_df: DataFrame, series: Series) -> DataFrame:
        return series.running(
            subset_df, order_by, "_match", MIN, F.col("_offer")
        ).filter(~is_candidate)

    timeline = left.unionByName(candidates, allowMissingColumns=True)
    return apply_per_series(timeline, keys, find_next_match).select(
        *left.columns, "_match.*"
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, count_col: str
) -> DataFrame:
    """Fill in missing dates between each key's first and last date, setting ``count_col`` to 0 on the added rows.

    ``daily_df`` has one row per key and date, so the date range bounds the size of each window partition.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    date_ranges = daily_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), date_col)
    )
    exploded_df = date_ranges.withColumn(
        "_day", F.explode(F.sequence(F.unix_date(date_col), F.unix_date("_until")))
    )
    filled_count = F.when(
        F.col("_day") == F.unix_date(date_col), F.col(count_col)
    ).otherwise(0)
    return exploded_df.select(
        *keys,
        F.date_from_unix_date("_day").alias(date_col),
        filled_count.alias(count_col),
    )

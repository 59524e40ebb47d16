"""Delivery monitoring reports: skipped files, daily load volumes and ingestion lag."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, FACT_FEEDS, FEEDS, HEADERS, INGEST_TS, Feed
from lotlake.functions.columns import any_of, sum_if
from lotlake.functions.csv_fields import is_blank, split_fields
from lotlake.functions.utc import MICROS_PER_SECOND, micros_between, utc_date, utc_month
from lotlake.operators.quantiles import percentile_position, compute_order_statistics
from lotlake.operators.timeline import fill_missing_days
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView
from lotlake.reports.profiles import table_name
from lotlake.sources.landing import HIDDEN_PREFIXES
from lotlake.sources.tables import TableSource

DAILY_FEEDS = (HEADERS, *FACT_FEEDS)

_BASELINE_DAYS = 7


def landing_audit(lines_df: DataFrame) -> DataFrame:
    """List each landing file with its matching feed, or the reason it is skipped.

    Args:
        lines_df: The landing folder's contents as rows of ``file_path``, ``line_no`` and ``line_text``.

    Returns:
        One row per file with its ``status`` (hidden, unmatched, empty or loadable), raw table, data line count
        and ragged line count. A line is ragged if its field count differs from the header's.
    """
    group_cols = F.size(split_fields("line_text")).alias("width"), is_blank(
        "line_text"
    ).alias("is_blank")
    line_stats_df = lines_df.groupBy("file_path", *group_cols).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line")
    )
    field_count = F.col("width")
    # The window sees one row per (width, is_blank) group, regardless of the file's line count.
    file_window = Window.partitionBy("file_path").orderBy("first_line")
    line_stats_df = line_stats_df.withColumns(
        {
            "header_width": F.first(field_count).over(file_window),
            "lines": F.col("lines")
            - (F.row_number().over(file_window) == 1).cast("int"),
        }
    )
    is_data = ~F.col("is_blank")
    files_df = line_stats_df.groupBy("file_path").agg(
        sum_if(is_data, F.col("lines")).alias("data_lines"),
        sum_if(is_data & (field_count != F.col("header_width")), F.col("lines")).alias(
            "ragged_lines"
        ),
    )

    segments = F.split("file_path", "/")
    is_hidden = F.exists(
        segments, lambda segment: any_of(map(segment.startswith, HIDDEN_PREFIXES))
    )
    table = F.when(~is_hidden, _raw_table_for(F.element_at(segments, -1)))
    status = (
        F.when(is_hidden, "hidden")
        .when(F.col("table_name").isNull(), "unmatched")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("loadable")
    )
    ragged_lines = F.when(F.col("table_name").isNotNull(), F.col("ragged_lines"))
    return files_df.withColumn("table_name", table).select(
        "file_path",
        status.alias("status"),
        "table_name",
        "data_lines",
        ragged_lines.alias("ragged_lines"),
    )


def _raw_table_for(file_name: Column) -> Column:
    def matches_feed(feed: Feed) -> Column:
        pattern = ".*".join(map(re.escape, feed.file_pattern.split("*")))
        return file_name.rlike(rf"(?s)^{pattern}\z")

    return F.coalesce(*(F.when(matches_feed(feed), feed.raw_table) for feed in FEEDS))


def volume_monitor(raw: TableSource, feeds: Sequence[Feed] = DAILY_FEEDS) -> DataFrame:
    """Compare each feed's row count per UTC load date with the mean of the previous seven days.

    A day is ``missing`` if it has no rows, ``high`` above twice that mean and ``low`` below half of it.
    """
    load_counts_df = union_by_name(
        raw.read(feed.raw_table)
        .groupBy(table_name(feed), utc_date(INGEST_TS).alias("load_date"))
        .count()
        for feed in feeds
    )
    daily_df = fill_missing_days(
        load_counts_df.withColumnRenamed("count", "row_count"),
        ["table_name"],
        "load_date",
        "row_count",
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    prior_week_rows = F.col("prior_week_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * _BASELINE_DAYS > 2 * prior_week_rows, "high")
        .when(2 * row_count * _BASELINE_DAYS < prior_week_rows, "low")
        .otherwise("ok")
    )
    baseline_total = F.when(
        F.count(row_count).over(baseline_window) == _BASELINE_DAYS,
        F.sum(row_count).over(baseline_window),
    )
    return daily_df.withColumn("prior_week_rows", baseline_total).withColumn(
        "status", status
    )


def arrival_lags(
    clean: CleanView, late_after: timedelta = timedelta(days=2)
) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag in seconds, per source system and ingestion month."""
    lag_micros = micros_between("event_time", INGEST_TS)
    lag_seconds = F.rint(
        (lag_micros - F.pmod(lag_micros, MICROS_PER_SECOND)) / MICROS_PER_SECOND
    ).cast("bigint")
    lags_df = clean.rows(EVENTS, "source_system", INGEST_TS).select(
        "source_system",
        utc_month(INGEST_TS).alias("ingest_month"),
        lag_seconds.alias("lag"),
    )
    percentiles = {"p50_lag_s": 50, "p95_lag_s": 95, "max_lag_s": 100}
    return compute_order_statistics(
        lags_df,
        ["source_system", "ingest_month"],
        "lag",
        {
            name: percentile_position(percentile)
            for name, percentile in percentiles.items()
        },
        event_count=F.lit(True),
        late_count=F.col("lag") > late_after.total_seconds(),
    )

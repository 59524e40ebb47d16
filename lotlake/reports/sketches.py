"""Approximate aggregations over full raw tables. Only fixed-size sketches are shuffled, never the keys themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, HEADERS, INGEST_TS, QC_TESTS, Feed
from lotlake.functions.utc import utc_date
from lotlake.operators.union import union_by_name
from lotlake.reports.profiles import table_name
from lotlake.sources.tables import TableSource

MONITORED_KEYS = (
    (EVENTS, "batch_id"),
    (EVENTS, "equipment_id"),
    (QC_TESTS, "batch_id"),
    (HEADERS, "product_id"),
)

# 2^14 entries: exact up to that many distinct values, with a standard error of 0.8% above that.
_THETA_LOG_ENTRIES = 14
# Counters tracked per top-k candidate. This bounds the count error to a few percent of the threshold.
_COUNTERS_PER_CANDIDATE = 40


def estimate_active_batches(raw: TableSource) -> DataFrame:
    """Estimate the distinct batches with events for each source system, by day, by month and overall.

    Daily sketches are merged for the coarser grains. Theta sketches are used because, unlike Spark's
    HyperLogLog sketches, their estimate depends only on the set of values and not on input order.
    """
    daily_sketches_df = (
        raw.read(EVENTS.raw_table)
        .filter(F.col("batch_id").isNotNull())
        .groupBy("source_system", utc_date(INGEST_TS).alias("day"))
        # Hash the ID first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("batch_id"), _THETA_LOG_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged_sketch = F.theta_union_agg("sketch", _THETA_LOG_ENTRIES)
    return (
        daily_sketches_df.select("*", F.inline(F.array(*periods)))
        .groupBy("source_system", "grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_batches"),
        )
    )


def find_heavy_hitters(raw: TableSource, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent batch, equipment and product IDs per feed, with estimated row counts.

    Reports every value that accounts for at least ``min_share`` of a column, and none below half that share.
    """
    threshold = 0.75 * min_share
    num_candidates = int(2 / min_share)

    def find_frequent_values(feed: Feed, name: str) -> DataFrame:
        values_df = raw.read(feed.raw_table).select(F.col(name).alias("value")).dropna()
        top_k = F.expr(
            f"approx_top_k(value, {num_candidates}, {num_candidates * _COUNTERS_PER_CANDIDATE})"
        )
        return (
            values_df.agg(F.count("*").alias("total"), top_k.alias("top"))
            .select("total", F.inline("top"))
            .filter(F.col("count") >= threshold * F.col("total"))
            .select(
                table_name(feed),
                F.lit(name).alias("column_name"),
                F.col("item").cast("string").alias("key_value"),
                F.col("count").alias("approx_rows"),
            )
        )

    return union_by_name(
        find_frequent_values(feed, name) for feed, name in MONITORED_KEYS
    )

"""Reports on cross-layer reconciliation and star schema referential integrity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import (
    EQUIPMENT,
    EVENTS,
    FEEDS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MASTER,
    SITES,
    Feed,
)
from lotlake.functions.columns import columns, sum_if
from lotlake.functions.utc import timestamp_literal
from lotlake.operators.checks import filter_valid_rows
from lotlake.operators.joins import join_on
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView, identity_checks, standardize_feed
from lotlake.reports.profiles import table_name
from lotlake.scratch import materialize
from lotlake.sources.quarantine import QUARANTINED_AT
from lotlake.sources.tables import TableSource


def reconcile_layers(
    raw: TableSource,
    clean: TableSource,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Check that the run at ``run_time`` stored every raw row exactly once, in a clean or quarantine table.

    Row counts alone would miss a modified row, or a dropped row offset by a duplicate, so ``is_balanced``
    also compares the sums of the row hashes. Each table is scanned once and only totals are shuffled.
    The product feeds have no clean table, so their ``clean_rows`` count the first raw row per key.
    """
    return union_by_name(_reconcile_feed(feed, raw, clean, run_time) for feed in feeds)


def _reconcile_feed(
    feed: Feed, raw: TableSource, clean: TableSource, run_time: datetime
) -> DataFrame:
    typed_df = standardize_feed(feed, raw.read(feed.raw_table))
    valid_df = (
        clean.read(feed.clean_table)
        if feed.keeps_clean_table
        else filter_valid_rows(typed_df, identity_checks(feed))
    )
    dfs_by_metric = {
        "raw_rows": typed_df,
        "clean_rows": valid_df,
        "quarantined_rows": clean.read(feed.quarantine_table).filter(
            F.col(QUARANTINED_AT) == timestamp_literal(run_time)
        ),
    }
    # xxhash64 skips nulls, so include null flags to detect a value shifted into an adjacent null column.
    cols = columns(typed_df.columns)
    row_hash = (
        F.xxhash64(*cols, *(col.isNull() for col in cols))
        .cast("decimal(20, 0)")
        .alias("digest")
    )
    hashes_df = union_by_name(
        df.select(F.lit(name).alias("place"), row_hash)
        for name, df in dfs_by_metric.items()
    )

    metric = F.col("place")
    is_raw = F.col("place") == "raw_rows"
    counts_match = F.count_if(is_raw) == F.count_if(~is_raw)
    checksums_match = sum_if(is_raw, F.col("digest")) == sum_if(
        ~is_raw, F.col("digest")
    )
    counts = [F.count_if(metric == name).alias(name) for name in dfs_by_metric]
    return hashes_df.agg(
        table_name(feed), *counts, (counts_match & checksums_match).alias("is_balanced")
    )


def star_integrity(clean: CleanView) -> DataFrame:
    """Count the event fact rows that a join to each published dimension would drop or duplicate.

    Both sides are pre-aggregated by join key, so the row-level joins being measured are never executed.
    """
    event_counts_df = (
        clean.rows(EVENTS, "equipment_id", allow_orphans=True)
        .groupBy("batch_id", "equipment_id")
        .count()
    )
    fact_counts_df = materialize(
        clean.with_header(event_counts_df, "site_id", "product_id").drop("batch_id")
    )
    return union_by_name(
        [
            _compute_join_coverage(
                "dim_product",
                "product_id",
                fact_counts_df,
                _count_product_matches(clean.raw),
            ),
            _compute_join_coverage(
                "dim_site",
                "site_id",
                fact_counts_df,
                _count_matches(clean.rows(SITES), "site_id"),
            ),
            _compute_join_coverage(
                "dim_equipment",
                "equipment_id",
                fact_counts_df,
                _count_matches(clean.rows(EQUIPMENT), "equipment_id"),
            ),
        ]
    )


def _count_matches(
    dimension_df: DataFrame, join_key: str, output_col: str = "matches"
) -> DataFrame:
    return dimension_df.groupBy(join_key).agg(F.count("*").alias(output_col))


def _count_product_matches(raw: TableSource) -> DataFrame:
    """Count dimension rows per product: one per master-attribute pair, or one per master row without attributes."""
    master_counts_df = _count_matches(
        raw.read(PRODUCT_MASTER.raw_table), "product_id", "masters"
    )
    attribute_counts_df = _count_matches(
        raw.read(PRODUCT_ATTRIBUTES.raw_table), "product_id", "attributes"
    )
    match_count = F.col("masters") * F.coalesce("attributes", F.lit(1))
    return join_on(master_counts_df, attribute_counts_df, "product_id", "left").select(
        "product_id", match_count.alias("matches")
    )


def _compute_join_coverage(
    dimension_name: str,
    join_key: str,
    fact_counts_df: DataFrame,
    match_counts_df: DataFrame,
) -> DataFrame:
    row_count = F.col("rows")
    match_count = F.col("matches")
    key_counts_df = fact_counts_df.groupBy(join_key).agg(F.sum("count").alias("rows"))
    return join_on(key_counts_df, match_counts_df, join_key, "left").agg(
        F.lit(dimension_name).alias("dimension_name"),
        sum_if(F.lit(True), row_count).alias("fact_rows"),
        sum_if(F.col(join_key).isNull(), row_count).alias("null_key_rows"),
        sum_if(F.col(join_key).isNotNull() & match_count.isNull(), row_count).alias(
            "unmatched_rows"
        ),
        sum_if(match_count == 1, row_count).alias("single_match_rows"),
        sum_if(match_count > 1, row_count).alias("multi_match_rows"),
        sum_if(match_count > 0, row_count * match_count).alias("joined_rows"),
    )

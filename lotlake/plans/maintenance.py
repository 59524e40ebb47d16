"""Idempotent jobs that correct stored tables for late-arriving data."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.concurrency import run_concurrently
from lotlake.feeds import HEADERS, INGEST_TS, Feed
from lotlake.functions.utc import assume_utc, timestamp_literal, utc_date, utc_month
from lotlake.operators.checks import REASON, tag_failures
from lotlake.operators.dedup import first_per_key, last_per_key
from lotlake.operators.joins import join_on
from lotlake.plans.cleaning import (
    RETRYABLE_REASONS,
    CleanView,
    filter_non_null_keys,
    readiness_checks,
)
from lotlake.plans.gold import (
    DIMENSIONS,
    FACT_TABLES,
    KPI_KEYS,
    KPI_TABLE,
    MART_TABLES,
    compute_daily_oos_from_clean,
    build_feed_fact,
    publish_dimension,
)
from lotlake.scratch import materialize
from lotlake.sources.quarantine import QUARANTINED_AT
from lotlake.sources.tables import MONTH, Layer, row_counts
from lotlake.sources.upsert import KeyedTable

RELEASED = "released"
BUILT_AT = "built_at"
CURRENT_HEADERS_TABLE = "batch_header_current"
FIRST_INGEST_TS = "first_ingest_ts"


def replay_quarantine(
    feed: Feed, clean: Layer, parents: DataFrame, run_time: datetime
) -> DataFrame:
    """Recheck the rows quarantined as ``future`` or ``fk_missing``, and release those that now pass.

    Released rows are appended to the clean table unless their key already exists. The quarantine table is an
    audit log of past runs and is not modified.

    Returns:
        The rechecked rows, with ``old_reason`` and ``new_status`` (a failure reason or ``released``).
    """
    retryable_df = clean.read(feed.quarantine_table).filter(
        F.col(REASON).isin(*RETRYABLE_REASONS)
    )
    # Deduplicate, because every run quarantines the same row again.
    deduped_df = first_per_key(
        retryable_df.drop(QUARANTINED_AT).withColumnRenamed(REASON, "old_reason"),
        feed.keys,
    )
    tagged_df = tag_failures(deduped_df, readiness_checks(feed, run_time, parents))
    rechecked_df = materialize(
        tagged_df.withColumn("new_status", F.coalesce(REASON, F.lit(RELEASED))).drop(
            REASON
        )
    )

    released_df = rechecked_df.filter(F.col("new_status") == RELEASED).drop(
        "old_reason", "new_status"
    )
    clean.append(
        feed.clean_table,
        join_on(released_df, clean.read(feed.clean_table), feed.keys, "left_anti"),
    )
    return rechecked_df


def daily_oos_table(mart: Layer) -> KeyedTable:
    """Return the daily OOS KPI as a table that supports upserts."""
    return KeyedTable(mart, KPI_TABLE, KPI_KEYS, month=F.trunc("event_date", "month"))


def restate_daily_oos(
    table: KeyedTable, kpi_df: DataFrame, published_at: datetime
) -> DataFrame:
    """Upsert a newer version of the daily OOS KPI and return the groups that changed.

    ``is_restated`` flags days that had already ended at ``published_at``, when the stored version
    was published, and that consumers may therefore have treated as final.
    """
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    new_df = kpi_df.withColumnRenamed("oos_count", "new_count")
    old_df = table.read().withColumnRenamed("oos_count", "old_count")
    joined_df = join_on(new_df, old_df, KPI_KEYS, "left", nulls_match=True)
    changes_df = materialize(joined_df.filter(~old_count.eqNullSafe(new_count)))
    table.upsert(changes_df.select(*KPI_KEYS, new_count.alias("oos_count")))
    return changes_df.select(
        *KPI_KEYS,
        old_count,
        new_count,
        F.when(old_count.isNull(), "insert").otherwise("update").alias("change_type"),
        (F.col("event_date") < utc_date(timestamp_literal(published_at))).alias(
            "is_restated"
        ),
    )


def publish_fact_by_month(feed: Feed, clean: CleanView, mart: Layer) -> None:
    """Replace the feed's mart fact with one that is partitioned by month and stamped with ``built_at``."""
    mart.replace(
        FACT_TABLES[feed],
        _build_timestamped_fact(feed, clean),
        utc_month(feed.time_column),
    )


def publish_marts_by_month(clean: CleanView, mart: Layer) -> DataFrame:
    """Rebuild all mart tables from a stored clean layer, partitioned as backfills and restatements require.

    This costs one more shuffle per fact table than the unpartitioned layout. Returns the tables' row counts.
    """
    steps = {
        feed.name: partial(publish_fact_by_month, feed, clean, mart)
        for feed in FACT_TABLES
    }
    steps |= {
        dimension: partial(publish_dimension, clean.stored, mart, dimension)
        for dimension in DIMENSIONS
    }
    steps[KPI_TABLE] = partial(
        daily_oos_table(mart).replace, compute_daily_oos_from_clean(clean)
    )
    run_concurrently(mart.spark, steps)
    return row_counts(mart, MART_TABLES)


def backfill_month(feed: Feed, clean: CleanView, mart: Layer, month: date) -> None:
    """Rebuild one month of a table written by :func:`publish_fact_by_month`, leaving other partitions untouched.

    The key includes the timestamp, so the month filter runs before deduplication and only its rows are shuffled.
    """
    table = FACT_TABLES[feed]
    first_day = month.replace(day=1)
    mart.require_partitions(table, MONTH)
    timestamp = F.col(feed.time_column)
    start = F.lit(first_day)
    month_df = _build_timestamped_fact(feed, clean).filter(
        (timestamp >= assume_utc(start))
        & (timestamp < assume_utc(F.add_months(start, 1)))
    )
    mart.add_columns(table, month_df.schema)
    mart.replace_partition(table, month_df, MONTH, first_day)


def _build_timestamped_fact(feed: Feed, clean: CleanView) -> DataFrame:
    return build_feed_fact(clean, feed).withColumn(
        BUILT_AT, timestamp_literal(clean.run_time)
    )


def upsert_headers(clean: Layer, raw_headers_df: DataFrame) -> None:
    """Upsert a load of raw headers into the table that holds each batch's latest version.

    The latest row replaces all values, even with nulls; ``first_ingest_ts`` records when the batch was first seen.
    Loads may be applied in any order and more than once.
    """
    versions_df = filter_non_null_keys(HEADERS, raw_headers_df).withColumn(
        FIRST_INGEST_TS, F.col(INGEST_TS)
    )
    table = KeyedTable(
        clean,
        CURRENT_HEADERS_TABLE,
        HEADERS.keys,
        combine=lambda stored_df, changes_df: _get_latest_headers(
            stored_df.unionByName(changes_df, allowMissingColumns=True)
        ),
    )
    table.upsert(_get_latest_headers(versions_df))


def _get_latest_headers(versions_df: DataFrame) -> DataFrame:
    latest_df = last_per_key(
        versions_df, HEADERS.keys, _earliest=F.min(FIRST_INGEST_TS)
    )
    return latest_df.withColumn(FIRST_INGEST_TS, F.col("_earliest")).drop("_earliest")

"""Builds the mart layer: a star schema of three dimensions and two facts, plus the daily OOS KPI."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.concurrency import run_concurrently
from lotlake.feeds import (
    INGEST_METADATA_COLUMNS,
    EQUIPMENT,
    EVENTS,
    HEADERS,
    QC_TESTS,
    SITES,
    Feed,
)
from lotlake.functions.columns import all_of, column
from lotlake.functions.quality import OUT_OF_SPEC, is_event
from lotlake.functions.utc import timestamp_literal, utc_date
from lotlake.operators.dedup import mark_later_copies_and_join
from lotlake.operators.joins import look_up
from lotlake.operators.standardize import prevent_filter_pushdown
from lotlake.plans.cleaning import CleanView, standardize_feed
from lotlake.plans.silver import PRODUCT_TABLE
from lotlake.sources.tables import Layer, TableSource, row_counts

# Maps each mart dimension to the clean table it is copied from.
DIMENSIONS = {
    "dim_product": PRODUCT_TABLE,
    "dim_site": SITES.clean_table,
    "dim_equipment": EQUIPMENT.clean_table,
}
FACT_TABLES = {EVENTS: "fact_batch_quality_events", QC_TESTS: "fact_batch_qc_tests"}
KPI_TABLE = "kpi_daily_oos"
KPI_KEYS = ("event_date", "site_id", "product_id")
MART_TABLES = (*DIMENSIONS, *FACT_TABLES.values(), KPI_TABLE)

_HEADER = "_dq_header"


def build_batch_fact(headers_df: DataFrame, df: DataFrame) -> DataFrame:
    """Join each event or test to its batch header, with all header columns first.

    Ingest metadata comes from the header. Source systems may add columns at any time, so on any other
    name collision the fact's column is published with the prefix ``fact_``.
    """
    return _flatten_header(
        look_up(df.drop(*INGEST_METADATA_COLUMNS), _nest_header(headers_df), "batch_id")
    )


def build_feed_fact(clean: CleanView, feed: Feed) -> DataFrame:
    """Build the feed's fact table. Without a stored clean layer, deduplication and the join share one shuffle."""
    headers_df = clean.whole_rows(HEADERS)
    if clean.is_stored(feed):
        return build_batch_fact(headers_df, clean.whole_rows(feed))
    typed_df = standardize_feed(feed, clean.raw.read(feed.raw_table))
    joined_df = mark_later_copies_and_join(
        typed_df, feed.keys, "_dq_is_copy", _nest_header(headers_df), "batch_id"
    )
    is_complete = all_of(map(F.isnotnull, (*feed.keys, _HEADER)))
    is_clean = (
        is_complete
        & ~F.col("_dq_is_copy")
        & (F.col(feed.time_column) <= timestamp_literal(clean.run_time))
    )
    fact_df = prevent_filter_pushdown(
        joined_df.withColumn("_dq_is_clean", is_clean), ["_dq_is_clean"]
    ).filter("_dq_is_clean")
    return _flatten_header(
        fact_df.drop("_dq_is_copy", "_dq_is_clean", *INGEST_METADATA_COLUMNS)
    )


def count_daily_events(
    events_df: DataFrame, event_type: str, group_by: Sequence[str]
) -> DataFrame:
    """Count events of one type by UTC ``event_date`` and the ``group_by`` columns. Null keys form their own groups."""
    return (
        events_df.filter(is_event(event_type))
        .groupBy(utc_date("event_time").alias("event_date"), *group_by)
        .count()
    )


def compute_daily_oos(events_df: DataFrame) -> DataFrame:
    """Count out-of-specification (OOS) events per day, site and product."""
    return count_daily_events(events_df, OUT_OF_SPEC, HEADERS.attributes).toDF(
        *KPI_KEYS, "oos_count"
    )


def compute_daily_oos_from_clean(clean: CleanView) -> DataFrame:
    """Compute the daily OOS KPI without building the fact table. Only the keys of OOS events are read."""
    return compute_daily_oos(
        clean.with_header(
            clean.rows(EVENTS, allow_orphans=True), "site_id", "product_id"
        )
    )


def publish_dimension(clean: TableSource, mart: Layer, dimension: str) -> None:
    """Overwrite one of ``DIMENSIONS`` with a copy of its clean table."""
    mart.replace(dimension, clean.read(DIMENSIONS[dimension]))


def publish_fact(clean: TableSource, mart: Layer, feed: Feed) -> None:
    """Rebuild the feed's fact table from the stored clean rows and headers."""
    mart.replace(
        FACT_TABLES[feed],
        build_batch_fact(clean.read(HEADERS.clean_table), clean.read(feed.clean_table)),
    )


def publish_daily_oos(mart: Layer) -> None:
    """Rebuild the daily OOS KPI table from the stored event fact table."""
    mart.replace(KPI_TABLE, compute_daily_oos(mart.read(FACT_TABLES[EVENTS])))


def publish_marts(clean: TableSource, mart: Layer) -> DataFrame:
    """Rebuild all six mart tables from the clean layer and return their row counts."""

    def publish_events_and_kpi() -> None:
        publish_fact(clean, mart, EVENTS)
        publish_daily_oos(mart)

    steps = {
        "events": publish_events_and_kpi,
        "tests": partial(publish_fact, clean, mart, QC_TESTS),
    }
    steps |= {
        dimension: partial(publish_dimension, clean, mart, dimension)
        for dimension in DIMENSIONS
    }
    run_concurrently(mart.spark, steps)
    return row_counts(mart, MART_TABLES)


def _nest_header(headers_df: DataFrame) -> DataFrame:
    return headers_df.select("batch_id", F.struct("*").alias(_HEADER))


def _flatten_header(df: DataFrame) -> DataFrame:
    header_names = {name.lower() for name in df.schema[_HEADER].dataType.names}
    fact_names = [name for name in df.columns if name not in (*HEADERS.keys, _HEADER)]
    fact_columns = (
        column(name).alias(f"fact_{name}" if name.lower() in header_names else name)
        for name in fact_names
    )
    return df.select(f"{_HEADER}.*", *fact_columns)

"""Streaming queries that process all available rows of a raw table and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.dataset import YEAR_END
from lotlake.feeds import EVENTS, HEADERS, QC_TESTS, SOURCE_METADATA_COLUMNS
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import KPI_TABLE
from lotlake.plans.incremental import ACCEPTED_AT
from lotlake.scratch import new_scratch_path
from lotlake.sources.tables import Layer, ParquetFolder
from lotlake.streaming import monitors
from lotlake.streaming.cleaning import PendingHeaderCleaner, start_cleaning
from lotlake.streaming.runner import Lookup, StreamRun


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event stream and return the clean events."""
    source, target, run = _setup_stream(spark, data_dir)
    start_cleaning(
        EVENTS, source.stream(EVENTS.raw_table), _headers(source), target, run
    ).awaitTermination()
    return target.read(EVENTS.clean_table).drop(*SOURCE_METADATA_COLUMNS, ACCEPTED_AT)


def stream_events_await_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key and whether it was released or is still waiting for its batch header."""
    source, target, run = _setup_stream(spark, data_dir)
    cleaner = PendingHeaderCleaner(EVENTS, target, run)
    cleaner.start(
        source.stream(EVENTS.raw_table).select(*EVENTS.keys),
        source.stream(HEADERS.raw_table),
    ).awaitTermination()
    return cleaner.status()


def stream_kpi_daily_oos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed out-of-specification events per day, site and product."""
    source, target, run = _setup_stream(spark, data_dir)
    read_headers = _headers(source, *HEADERS.attributes)
    monitors.start_daily_oos(
        source.stream(EVENTS.raw_table), read_headers, target, run
    ).awaitTermination()
    return target.read(KPI_TABLE)


def stream_qc_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each laboratory result outside its specification limits."""
    source, target, run = _setup_stream(spark, data_dir)
    read_headers = _headers(source, *HEADERS.attributes)
    monitors.start_limit_alerts(
        source.stream(QC_TESTS.raw_table), read_headers, target, run
    ).awaitTermination()
    return target.read(monitors.ALERTS_TABLE)


def stream_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's current lifecycle status."""
    source, target, run = _setup_stream(spark, data_dir)
    monitors.start_batch_status(
        source.stream(EVENTS.raw_table), target, run
    ).awaitTermination()
    return target.read(monitors.STATUS_TABLE)


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and post-dated events per source system over a 7-day sliding window."""
    source, target, run = _setup_stream(spark, data_dir)
    monitors.start_completeness_monitor(
        source.stream(EVENTS.raw_table), target, run
    ).awaitTermination()
    return target.read(monitors.COMPLETENESS_TABLE)


def _setup_stream(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetFolder, Layer, StreamRun]:
    target = Layer.scratch(spark, "stream")
    return (
        ParquetFolder(spark, data_dir),
        target,
        StreamRun(new_scratch_path(spark, "progress"), YEAR_END),
    )


def _headers(source: ParquetFolder, *column_names: str) -> Lookup:
    return lambda: CleanView(source, YEAR_END).rows(HEADERS, *column_names)

"""CLI command handlers. Each handler's docstring is used as its help text."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame

from lotlake.cli.reports import REPORTS
from lotlake.feeds import EVENTS, FACT_FEEDS, FEEDS, HEADERS, QC_TESTS, SOURCE_FILE
from lotlake.models.rejection import train_and_score_holdout
from lotlake.plans import maintenance, members, rollback
from lotlake.plans.gold import compute_daily_oos_from_clean, publish_marts
from lotlake.plans.incremental import merge_new_deliveries
from lotlake.plans.nightly import Warehouse, run_nightly
from lotlake.plans.refresh import refresh_events
from lotlake.plans.repair import ParentIdRepair, TimeFormatRepair, repair_quarantine
from lotlake.plans.silver import CleaningRun
from lotlake.reports.deliveries import landing_audit
from lotlake.reports.profiles import preview_tables as preview_rows
from lotlake.reports.rejects import quarantine_changes
from lotlake.sources.landing import LandingFolder
from lotlake.sources.tables import (
    IngestRangeSource,
    Layer,
    ParquetFolder,
    report_counts,
)
from lotlake.streaming import monitors
from lotlake.streaming.cleaning import PendingHeaderCleaner, start_cleaning
from lotlake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

STREAMS = (
    "clean-events",
    "await-headers",
    "daily-oos",
    "limit-alerts",
    "batch-status",
    "completeness",
)


def nightly(warehouse: Warehouse, options: Namespace) -> None:
    """Load, clean and publish in one run."""
    run_nightly(warehouse, options.landing, options.run_time, options.resume)


def load(warehouse: Warehouse, options: Namespace) -> None:
    """Append the landing folder's new files to the raw tables."""
    report_counts(warehouse.loader(options.landing).load_all(options.run_time))


def clean(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the clean tables and quarantine the rejects."""
    report_counts(
        CleaningRun(
            warehouse.raw, warehouse.clean, options.run_time, options.resume
        ).build_all()
    )


def publish(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the star schema and the daily OOS aggregate from the clean tables."""
    if options.by_month:
        report_counts(
            maintenance.publish_marts_by_month(
                warehouse.clean_view(options.run_time), warehouse.mart
            )
        )
    else:
        report_counts(publish_marts(warehouse.clean, warehouse.mart))


def import_history(warehouse: Warehouse, options: Namespace) -> None:
    """Bootstrap the raw tables from existing Parquet tables."""
    warehouse.import_history(ParquetFolder(warehouse.raw.spark, options.folder))


def merge(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally clean the facts ingested since the last merge into a separate schema."""
    target = _get_target_layer(warehouse, options)
    for feed in FACT_FEEDS:
        merge_new_deliveries(feed, warehouse.raw, target, options.run_time)


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Load new event and header files and propagate them to the daily OOS aggregate in a separate schema."""
    report_counts(
        warehouse.loader(options.landing).load_all(options.run_time, [HEADERS, EVENTS])
    )
    target = _get_target_layer(warehouse, options)
    refresh_events(Warehouse(warehouse.raw, target, target), options.run_time)


def upsert_headers(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert the latest header for each batch."""
    headers = IngestRangeSource(
        warehouse.raw, after=options.since, until=options.run_time
    ).read(HEADERS.raw_table)
    maintenance.upsert_headers(warehouse.clean, headers)


def replay(warehouse: Warehouse, options: Namespace) -> None:
    """Release quarantined facts whose header has arrived or whose timestamp is no longer in the future."""
    CleaningRun(warehouse.raw, warehouse.clean, options.run_time).clean_feeds(HEADERS)
    headers = warehouse.clean.read(HEADERS.clean_table)
    for feed in FACT_FEEDS:
        revalidated = maintenance.replay_quarantine(
            feed, warehouse.clean, headers, options.run_time
        )
        _log_outcome_counts(feed.quarantine_table, revalidated, "new_status")


def repair(warehouse: Warehouse, options: Namespace) -> None:
    """Repair the timestamps and batch ids of facts rejected at the given run time, then revalidate them."""
    repairs = [*map(TimeFormatRepair, options.time_format), ParentIdRepair()]
    for feed in FACT_FEEDS:
        repair_log = repair_quarantine(
            feed, warehouse.clean_view(options.run_time), repairs
        )
        _log_outcome_counts(feed.repairs_table, repair_log, "new_status")


def withdraw(warehouse: Warehouse, options: Namespace) -> None:
    """Roll back fact files from the clean and mart tables, and exclude them from later rebuilds."""
    files = warehouse.raw.spark.createDataFrame(
        [(name,) for name in options.files], [SOURCE_FILE]
    )
    for feed in FACT_FEEDS:
        changes = rollback.withdraw_deliveries(
            feed, files, warehouse.clean_view(options.run_time), warehouse.mart
        )
        _log_outcome_counts(feed.clean_table, changes, "change_type")


def publish_keyed(warehouse: Warehouse, options: Namespace) -> None:
    """Publish a star schema with stable surrogate keys, in which every event has one site, product and machine."""
    report_counts(
        members.publish_keyed_star(
            warehouse.clean_view(options.run_time), warehouse.mart
        )
    )


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild one month of both fact tables, which must have been published by month."""
    for feed in FACT_FEEDS:
        maintenance.backfill_month(
            feed, warehouse.clean_view(options.run_time), warehouse.mart, options.month
        )


def restate(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert changes into the daily OOS aggregate, which must have been published by month."""
    table = maintenance.daily_oos_table(warehouse.mart)
    daily_oos = compute_daily_oos_from_clean(warehouse.clean_view(options.run_time))
    _log_outcome_counts(
        table.name,
        maintenance.restate_daily_oos(table, daily_oos, options.run_time),
        "change_type",
    )


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Stream from the raw tables into a target table, resuming from the last checkpoint."""
    target = _get_target_layer(warehouse, options)
    run_time = None if options.every else options.run_time
    run = StreamRun(
        f"{target.location}/_stream-state/{options.name}", run_time, options.every
    )
    stream_df = warehouse.raw.stream(
        (QC_TESTS if options.name == "limit-alerts" else EVENTS).raw_table
    )

    def read_headers() -> DataFrame:
        return warehouse.clean.read(HEADERS.clean_table)

    query_factories = {
        "clean-events": lambda: start_cleaning(
            EVENTS, stream_df, read_headers, target, run
        ),
        "await-headers": lambda: PendingHeaderCleaner(EVENTS, target, run).start(
            stream_df, warehouse.raw.stream(HEADERS.raw_table)
        ),
        "daily-oos": lambda: monitors.start_daily_oos(
            stream_df, read_headers, target, run
        ),
        "limit-alerts": lambda: monitors.start_limit_alerts(
            stream_df, read_headers, target, run
        ),
        "batch-status": lambda: monitors.start_batch_status(stream_df, target, run),
        "completeness": lambda: monitors.start_completeness_monitor(
            stream_df, target, run
        ),
    }
    query_factories[options.name]().awaitTermination()


def report(warehouse: Warehouse, options: Namespace) -> None:
    """Run a report, an analysis or a model on the stored tables."""
    _deliver(
        options.name,
        REPORTS[options.name](warehouse.clean_view(options.run_time)),
        warehouse,
        options,
    )


def preview(warehouse: Warehouse, options: Namespace) -> None:
    """Preview rows from tables in any layer."""
    preview_df = preview_rows(
        getattr(warehouse, options.layer), options.tables, options.rows
    )
    preview_df.select("table_name", "row_no", "row_json").show(
        options.rows * len(options.tables), truncate=False
    )


def audit_landing(warehouse: Warehouse, options: Namespace) -> None:
    """List the landing files and flag those that are empty, have ragged rows or match no feed."""
    lines = LandingFolder(warehouse.raw.spark, options.landing).present_lines()
    _deliver("landing_audit", landing_audit(lines), warehouse, options)


def compare_runs(warehouse: Warehouse, options: Namespace) -> None:
    """Count new and resolved rejects between an earlier run and the run at the given run time."""
    changes = quarantine_changes(
        warehouse.clean, FEEDS, options.earlier, options.run_time
    )
    _deliver("quarantine_changes", changes, warehouse, options)


def reject_risk(warehouse: Warehouse, options: Namespace) -> None:
    """Train and save a batch rejection model, then score the holdout batches with later verdicts."""
    scores = train_and_score_holdout(
        warehouse.clean_view(options.run_time), options.train_before, options.model
    )
    _deliver("reject_risk", scores, warehouse, options)


def _get_target_layer(warehouse: Warehouse, options: Namespace) -> Layer:
    location = options.root and f"{options.root}/{options.into}"
    return Layer(warehouse.raw.spark, options.into, location, options.format)


def _log_outcome_counts(table: str, df: DataFrame, outcome_col: str) -> None:
    log.info("%s: %s", table, dict(df.groupBy(outcome_col).count().collect()))


def _deliver(
    name: str, df: DataFrame, warehouse: Warehouse, options: Namespace
) -> None:
    if options.save:
        warehouse.mart.replace(f"report_{name}", df)
    else:
        df.show(truncate=60)

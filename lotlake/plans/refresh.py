"""Incremental refresh of the clean and mart layers with newly loaded events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, HEADERS
from lotlake.functions.utc import utc_date, utc_month
from lotlake.operators.checks import FK_MISSING
from lotlake.operators.dedup import first_per_key
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import filter_non_null_keys, standardize_feed
from lotlake.plans.gold import (
    FACT_TABLES,
    KPI_TABLE,
    build_batch_fact,
    compute_daily_oos,
)
from lotlake.plans.incremental import (
    ACCEPTED_AT,
    IncrementalFact,
    Reach,
    merge_new_deliveries,
)
from lotlake.plans.maintenance import daily_oos_table
from lotlake.plans.nightly import Warehouse
from lotlake.sources.tables import LOAD, in_months

_RETRY_REASONS = (FK_MISSING,)
_PUBLISH_PROGRESS_TABLE = f"{FACT_TABLES[EVENTS]}_progress"


def refresh_events(warehouse: Warehouse, run_time: datetime) -> None:
    """Refresh the clean, quarantine, fact and daily OOS KPI tables for events from the raw tables.

    Events stay pending until their header is loaded; future-dated events are quarantined. Each layer records its
    progress last, so the job is safe to run at any time, even between a loader crash and retry or after its own crash.
    """
    mart = warehouse.mart
    merge_new_deliveries(
        EVENTS, warehouse.raw, warehouse.clean, run_time, wait_for=_RETRY_REASONS
    )
    events = IncrementalFact(EVENTS, warehouse.clean, _RETRY_REASONS)
    n_published = (
        mart.read(_PUBLISH_PROGRESS_TABLE).count()
        if mart.exists(_PUBLISH_PROGRESS_TABLE)
        else 0
    )
    for load_id in range(n_published, _get_last_merged_load(events) + 1):
        _publish(warehouse, events.accepted_in(load_id).drop(ACCEPTED_AT), load_id)
        mart.append_load(
            _PUBLISH_PROGRESS_TABLE,
            mart.spark.range(load_id, load_id + 1, numPartitions=1).toDF("clean_load"),
            load_id,
        )


def reconcile_event_counts(warehouse: Warehouse) -> DataFrame:
    """Count events per UTC event date in each table used by :func:`refresh_events`.

    ``raw_rows`` equals the sum of ``quarantined_rows``, ``waiting_rows`` and ``fact_rows`` once a refresh has
    caught up. Events without a parseable timestamp have a null ``event_date``.
    """
    events = IncrementalFact(EVENTS, warehouse.clean, _RETRY_REASONS)
    dfs_by_metric = {
        "raw_rows": standardize_feed(EVENTS, warehouse.raw.read(EVENTS.raw_table)),
        "quarantined_rows": warehouse.clean.read(EVENTS.quarantine_table),
        "waiting_rows": events.waiting_rows(_get_last_merged_load(events)),
        "fact_rows": warehouse.mart.read(FACT_TABLES[EVENTS]),
    }
    event_date = utc_date("event_time").alias("event_date")
    count_dfs = [
        df.select(event_date, F.lit(1).alias(name))
        for name, df in dfs_by_metric.items()
    ]
    combined_df = union_by_name([*count_dfs, warehouse.mart.read(KPI_TABLE)])
    return combined_df.groupBy("event_date").agg(
        *map(_sum_or_zero, [*dfs_by_metric, "oos_count"])
    )


def _publish(warehouse: Warehouse, accepted_df: DataFrame, load_id: int) -> None:
    """Publish one load to the mart. The KPI is recomputed for the affected months, so this is idempotent."""
    mart = warehouse.mart
    fact_table = FACT_TABLES[EVENTS]
    scope = Reach.of(EVENTS, accepted_df)
    headers_df = scope.parents_among(
        filter_non_null_keys(HEADERS, warehouse.raw.read(HEADERS.raw_table))
    )
    mart.append_load(
        fact_table,
        build_batch_fact(first_per_key(headers_df, HEADERS.keys), accepted_df),
        load_id,
        utc_month("event_time"),
    )
    daily_oos_table(mart).upsert(
        compute_daily_oos(
            mart.read_partitioned(fact_table).filter(in_months(scope.months))
        )
    )


def _get_last_merged_load(events: IncrementalFact) -> int:
    return (
        events.layer.read_partitioned(events.progress_table).agg(F.max(LOAD)).first()[0]
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)

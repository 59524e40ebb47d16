"""Streaming metrics and alerts computed from the raw fact feeds.

Data can arrive months late and is sometimes redelivered, so none of these streams has a watermark. Their
results do not depend on row order or micro-batch boundaries. Each takes a stream of raw rows; ``headers``
loads a static lookup table with one row per production batch.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlake.feeds import EVENTS, HEADERS, INGEST_TS, QC_TESTS
from lotlake.functions.columns import any_of
from lotlake.functions.quality import (
    END,
    HOLD,
    OUT_OF_SPEC,
    REJECT,
    RELEASE,
    START,
    is_below_limit,
    is_event,
    is_out_of_spec,
)
from lotlake.functions.utc import timestamp_literal, utc_month
from lotlake.operators.joins import join_salted
from lotlake.operators.standardize import prevent_filter_pushdown
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import filter_non_null_keys, standardize_feed
from lotlake.plans.gold import KPI_KEYS, compute_daily_oos
from lotlake.plans.maintenance import daily_oos_table
from lotlake.scratch import snapshot
from lotlake.sources.tables import BUCKET, LOAD, MONTH, Layer
from lotlake.sources.upsert import KeyedTable
from lotlake.streaming.runner import Lookup, StreamRun, deduplicate_stream_keys

PENDING_OOS_TABLE = "kpi_daily_oos_pending"
ALERTS_TABLE = "qc_limit_alerts"
STATUS_TABLE = "batch_status"
PENDING_STATUS_TABLE = "batch_status_pending"
COMPLETENESS_TABLE = "event_completeness"

# Event types that set a batch's status, in ascending precedence for breaking timestamp ties.
LIFECYCLE = (START, END, HOLD, RELEASE, REJECT)

_COUNTED = "is_counted"


def start_daily_oos(
    raw_events: DataFrame, headers: Lookup, mart: Layer, run: StreamRun
) -> StreamingQuery:
    """Maintain the daily OOS counts. Each new OOS event counts toward its event date, however late it arrives.

    An event with no matching header or with a future timestamp stays pending, and is counted in the first
    micro-batch in which neither applies.
    """
    table = replace(daily_oos_table(mart), combine=_add_counts)
    events = filter_non_null_keys(EVENTS, raw_events).filter(is_event(OUT_OF_SPEC))

    def flag_ready(pending: DataFrame) -> DataFrame:
        is_ready = F.isnotnull("has_header") & (
            F.col("event_time") <= timestamp_literal(run.now())
        )
        return (
            _with_header(pending, headers, has_header=F.lit(True))
            .withColumn(_COUNTED, is_ready)
            .drop("has_header")
        )

    def upsert_counts(new_events: DataFrame, epoch_id: int) -> None:
        run.upsert(
            table,
            compute_daily_oos(
                _release_ready_rows(
                    new_events, flag_ready, mart, PENDING_OOS_TABLE, run, epoch_id
                )
            ),
            epoch_id,
        )

    return run.start_stateful(
        deduplicate_stream_keys(events, EVENTS.keys), upsert_counts
    )


def start_limit_alerts(
    raw_tests: DataFrame, headers: Lookup, mart: Layer, run: StreamRun
) -> StreamingQuery:
    """Append one alert per out-of-spec result. Duplicates are ignored; a new failing value triggers a new alert.

    Alerts bypass the other validation checks, so results with future timestamps or unknown batches also alert.
    """
    tests = prevent_filter_pushdown(
        filter_non_null_keys(QC_TESTS, raw_tests),
        ["result_value", "lower_limit", "upper_limit"],
    )
    failures = tests.filter(is_out_of_spec()).withColumn(
        "side", F.when(is_below_limit(), "low").otherwise("high")
    )
    run.claim(mart, ALERTS_TABLE)

    def append_alerts(alerts: DataFrame, epoch_id: int) -> None:
        mart.append_load(
            ALERTS_TABLE, _with_header(alerts, headers), epoch_id, is_final=True
        )

    return run.start_stateful(
        deduplicate_stream_keys(failures, [*QC_TESTS.keys, "result_value", "side"]),
        append_alerts,
    )


def start_batch_status(
    raw_events: DataFrame, mart: Layer, run: StreamRun
) -> StreamingQuery:
    """Maintain one row per batch with its latest lifecycle event and whether it ever had an OOS event.

    A future-dated event stays pending until the first micro-batch at or after its event time. Statuses are merged
    with max aggregations, which duplicates cannot affect, so no state is needed beyond the table itself.
    """
    table = KeyedTable(mart, STATUS_TABLE, ["batch_id"], combine=_update_statuses)
    statuses = filter_non_null_keys(EVENTS, raw_events).select(
        "batch_id",
        F.when(is_event(*LIFECYCLE), F.col("event_type")).alias("status"),
        F.when(is_event(*LIFECYCLE), F.col("event_time")).alias("status_time"),
        is_event(OUT_OF_SPEC).alias("has_oos"),
        F.col("event_time").alias("last_event_time"),
    )

    def flag_ready(pending: DataFrame) -> DataFrame:
        due_at = F.when(
            F.col("last_event_time") > timestamp_literal(run.now()),
            F.col("last_event_time"),
        )
        merged = _merge_statuses(
            pending.withColumn("due_at", due_at), "batch_id", "due_at"
        )
        return merged.withColumn(_COUNTED, F.isnull("due_at")).drop("due_at")

    def upsert_statuses(new_statuses: DataFrame, epoch_id: int) -> None:
        run.upsert(
            table,
            _release_ready_rows(
                new_statuses, flag_ready, mart, PENDING_STATUS_TABLE, run, epoch_id
            ),
            epoch_id,
        )

    return run.start(statuses, upsert_statuses)


def start_completeness_monitor(
    raw_events: DataFrame, mart: Layer, run: StreamRun
) -> StreamingQuery:
    """Count incomplete and postdated events per source system over 7-day ingest-time windows sliding each UTC day."""
    events = prevent_filter_pushdown(
        standardize_feed(EVENTS, raw_events), ["event_time"]
    )
    windowed_counts = (
        events.groupBy(F.window(INGEST_TS, "7 days", "1 day"), "source_system")
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if(any_of(F.col(key).isNull() for key in EVENTS.keys)).alias(
                "incomplete_rows"
            ),
            F.count_if(F.col("event_time") > F.col(INGEST_TS)).alias("postdated_rows"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
        .withColumn("incomplete_share", F.col("incomplete_rows") / F.col("rows_in"))
    )
    keys = ["window_start", "source_system"]
    table = KeyedTable(mart, COMPLETENESS_TABLE, keys, month=utc_month("window_start"))
    return run.start_stateful(windowed_counts, partial(run.upsert, table))


def _release_ready_rows(
    new_rows: DataFrame,
    flag_ready: Callable[[DataFrame], DataFrame],
    mart: Layer,
    table: str,
    run: StreamRun,
    epoch_id: int,
) -> DataFrame:
    """Return the new and pending rows that ``flag_ready`` marks as ready. The rest stay pending in ``table``.

    Micro-batches alternate between two load partitions, so a retry can still read the previously pending rows.
    """

    def read_flagged_rows(epoch: int) -> DataFrame:
        return mart.read_partitioned(table).filter(F.col(LOAD) == epoch % 2)

    # Headers and the current time may change before a retry, which must leave exactly the uncounted rows pending.
    if not run.has_begun_upsert(mart.spark, epoch_id):
        pending = (
            [
                snapshot(
                    read_flagged_rows(epoch_id - 1)
                    .filter(~F.col(_COUNTED))
                    .select(new_rows.columns)
                )
            ]
            if epoch_id
            else []
        )
        mart.append_load(
            table, flag_ready(union_by_name([new_rows, *pending])), epoch_id % 2
        )
    return read_flagged_rows(epoch_id).filter(_COUNTED).drop(_COUNTED, LOAD)


def _merge_statuses(statuses: DataFrame, *keys: str) -> DataFrame:
    precedence = F.array_position(F.lit(list(LIFECYCLE)), F.col("status"))
    sort_key = F.struct("status_time", precedence.alias("precedence"), "status")
    merged = statuses.groupBy(*keys).agg(
        F.max(F.when(F.isnotnull("status"), sort_key)).alias("latest"),
        F.bool_or("has_oos").alias("has_oos"),
        F.max("last_event_time").alias("last_event_time"),
    )
    return merged.select(
        *keys, "latest.status", "latest.status_time", "has_oos", "last_event_time"
    )


def _update_statuses(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _merge_statuses(stored.unionByName(changes), "batch_id", BUCKET)


def _with_header(df: DataFrame, headers: Lookup, **extra_columns: Column) -> DataFrame:
    headers_df = (
        headers().select(*HEADERS.keys, *HEADERS.attributes).withColumns(extra_columns)
    )
    return join_salted(df, headers_df, HEADERS.keys, how="left")


def _add_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*KPI_KEYS, MONTH)
        .agg(F.sum("oos_count").alias("oos_count"))
    )

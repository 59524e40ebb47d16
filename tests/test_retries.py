"""Test jobs that consume the raw tables across loader crashes and retries. All input files are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lotlake.feeds import EVENTS, HEADERS
from lotlake.plans.gold import KPI_TABLE
from lotlake.plans.incremental import IncrementalFact
from lotlake.plans.nightly import Warehouse
from lotlake.plans.refresh import reconcile_event_counts, refresh_events
from lotlake.sources.tables import Layer
from lotlake.streaming import monitors
from lotlake.streaming.runner import StreamRun
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import (
    assert_rows_equal,
    at,
    crash_once_after,
    write_landing_files,
    collect_sorted_rows,
    settings,
    unreadable,
)

RUN_TIME = at("2025-01-10")


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_raw_df(spark, feed, rows):
    return InMemoryTables(spark, {feed: rows}).read(feed.raw_table)


def test_streams_and_merges_process_rows_exactly_once_across_loader_retries(
    spark, tmp_path
):
    warehouse = Warehouse(*(Layer.scratch(spark, name) for name in Warehouse._fields))
    loader = replace(warehouse.loader(str(tmp_path / "landing")), infer_types=False)
    stream_run = StreamRun(str(tmp_path / "progress"), RUN_TIME)

    def write_delivery(subdir, event_lines, batch_ids):
        files = {
            "fact_events_src.csv": [
                "batch_id,event_type,event_time,source_system",
                *event_lines,
            ]
        }
        files["batch_header.csv"] = [
            "batch_id,site_id,product_id",
            *(f"{batch_id},1,P" for batch_id in batch_ids),
        ]
        write_landing_files(
            tmp_path / "landing" / subdir,
            {name: "\n".join(lines) for name, lines in files.items()},
        )

    def run_downstream_jobs():
        refresh_events(warehouse, RUN_TIME)
        event_stream = warehouse.raw.stream(EVENTS.raw_table)
        monitors.start_completeness_monitor(
            event_stream, warehouse.mart, stream_run
        ).awaitTermination()

    write_delivery("1", ["A,OOS,2025-01-02", "LATE,OOS,2025-01-02"], ["A"])
    loader.load(HEADERS, RUN_TIME)
    with crash_once_after(warehouse.raw, "append_load"), pytest.raises(
        StreamingQueryException, match="staged"
    ):
        loader.load(EVENTS, RUN_TIME)
    run_downstream_jobs()

    write_delivery(
        "2",
        ["A,OOS,2025-01-02", "NEVER,OOS,2025-01-02", "A,IPC,2025-01-02", "A,IPC,n/a"],
        ["LATE"],
    )
    loader.load_all(RUN_TIME, [HEADERS, EVENTS])
    with crash_once_after(warehouse.mart, "replace_partitions"), pytest.raises(
        RuntimeError, match="staged"
    ):
        refresh_events(warehouse, RUN_TIME)
    run_downstream_jobs()

    assert_rows_equal(
        reconcile_event_counts(warehouse),
        [(date(2025, 1, 2), 5, 1, 1, 3, 2), (None, 1, 1, 0, 0, 0)],
    )
    assert set(
        collect_sorted_rows(warehouse.mart.read(monitors.COMPLETENESS_TABLE), "rows_in")
    ) == {(6,)}


def test_streaming_kpi_defers_event_until_header_arrives_and_event_time_is_reached(
    spark, layer, tmp_path
):
    def run_kpi_stream(day, batch_ids):
        headers_df = make_raw_df(spark, HEADERS, list(map(header, batch_ids)))
        stream_run = StreamRun(str(tmp_path), at(f"2024-01-0{day}"))
        monitors.start_daily_oos(
            layer.stream("events"), lambda: headers_df, layer, stream_run
        ).awaitTermination()

    deferred_events = [
        make_event("B", "OOS", "2024-01-01"),
        make_event("C", "OOS", "2024-01-01"),
        make_event("A", "OOS", "2024-01-03"),
    ]
    layer.append_load(
        "events",
        make_raw_df(
            spark, EVENTS, [make_event("A", "OOS", "2024-01-01"), *deferred_events]
        ),
        0,
    )
    run_kpi_stream(2, "A")
    assert_rows_equal(layer.read(KPI_TABLE), [(date(2024, 1, 1), 1, "P", 1)])

    layer.append_load("events", make_raw_df(spark, EVENTS, deferred_events), 1)
    with crash_once_after(layer, "replace_partitions"), pytest.raises(
        StreamingQueryException, match="staged"
    ):
        run_kpi_stream(2, "AB")
    layer.append_load("events", make_raw_df(spark, EVENTS, deferred_events), 2)
    run_kpi_stream(3, "ABC")
    assert_rows_equal(
        layer.read(KPI_TABLE),
        [(date(2024, 1, 1), 1, "P", 3), (date(2024, 1, 3), 1, "P", 1)],
    )


def test_future_dated_event_updates_status_when_event_time_is_reached(
    spark, layer, tmp_path
):
    def run_status_stream(day):
        stream_run = StreamRun(str(tmp_path), at(f"2024-01-0{day}"))
        monitors.start_batch_status(
            layer.stream("events"), layer, stream_run
        ).awaitTermination()

    jan_1, jan_3, jan_4 = (at(f"2024-01-0{day}") for day in (1, 3, 4))
    future_events = [
        make_event("A", "RELEASE", "2024-01-03"),
        make_event("B", "OOS", "2024-01-04"),
        make_event("A", "REJECT", "2024-01-09"),
    ]
    layer.append_load(
        "events",
        make_raw_df(
            spark,
            EVENTS,
            [make_event("A", "START", "2024-01-01"), *future_events, *future_events],
        ),
        0,
    )
    run_status_stream(2)
    assert_rows_equal(
        layer.read(monitors.STATUS_TABLE), [("A", "START", jan_1, False, jan_1)]
    )

    layer.append_load(
        "events", make_raw_df(spark, EVENTS, [make_event("A", "HOLD", "2024-01-03")]), 1
    )
    with crash_once_after(layer, "replace_partitions"), pytest.raises(
        StreamingQueryException, match="staged"
    ):
        run_status_stream(3)
    layer.append_load(
        "events", make_raw_df(spark, EVENTS, [make_event("A", "END", "2024-01-02")]), 2
    )
    run_status_stream(4)
    expected = [("A", "RELEASE", jan_3, False, jan_3), ("B", None, None, True, jan_4)]
    assert_rows_equal(layer.read(monitors.STATUS_TABLE), expected)


def test_incremental_load_deduplicates_without_reading_other_month_partitions(
    spark, layer
):
    fact = IncrementalFact(EVENTS, layer)
    headers_df = make_raw_df(spark, HEADERS, [header("A")])
    march_events = [
        make_event(batch_id, "IPC", "2024-03-01") for batch_id in ("A", "UNKNOWN")
    ]
    resent_events = [
        make_event("A", "IPC", "2024-06-01"),
        make_event("UNKNOWN", "IPC", "2024-06-01"),
        make_event("A", "IPC", "2071-06-01"),
    ]
    fact.add_load(
        make_raw_df(spark, EVENTS, march_events + resent_events),
        headers_df,
        RUN_TIME,
        0,
    )

    clean_path, quarantine_path = (
        f"{layer.location}/{table}/_load=0"
        for table in (EVENTS.clean_table, EVENTS.quarantine_table)
    )
    with unreadable(f"{clean_path}/_month=2024-03-01"), unreadable(
        f"{quarantine_path}/_month=2024-03-01"
    ):
        fact.add_load(
            make_raw_df(spark, EVENTS, resent_events), headers_df, RUN_TIME, 1
        )
    reason_counts_df = layer.read(EVENTS.quarantine_table).groupBy("_dq_reason").count()
    assert_rows_equal(
        reason_counts_df, [("fk_missing", 2), ("future", 1), ("duplicate", 3)]
    )

"""Tests for cross-load deduplication and lookup pruning in incremental merges. All rows are synthetic."""

from unittest import mock

import pytest

from lotlake.dataset import END_OF_MARCH, MID_YEAR
from lotlake.feeds import EVENTS, HEADERS
from lotlake.operators import skew
from lotlake.operators.checks import FK_MISSING, REASON
from lotlake.plans import incremental
from lotlake.plans.incremental import ACCEPTED_AT, IncrementalFact, merge_new_deliveries
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import assert_rows_equal, at, settings

MAY_INGEST_METADATA = {"ingest_ts": at("2024-05-20"), "source_file": "may"}


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def test_merge_probes_skew_once_and_looks_up_only_late_rows(spark, layer):
    on_time_events = [
        make_event("A", "IPC", f"2024-05-01 10:{minute:02}:00", **MAY_INGEST_METADATA)
        for minute in range(60)
    ]
    duplicate_events = [
        make_event("A", "IPC", "2024-01-01"),
        make_event("A", "IPC", "2024-01-01", **MAY_INGEST_METADATA),
    ]
    raw = InMemoryTables(
        spark, {HEADERS: [header("A")], EVENTS: on_time_events + duplicate_events}
    )
    merge_new_deliveries(EVENTS, raw, layer, END_OF_MARCH)
    with (
        mock.patch.object(skew, "_probe", wraps=skew._probe) as probe_spy,
        mock.patch.object(
            incremental, "narrow_to_hashes", wraps=incremental.narrow_to_hashes
        ) as hash_filter_spy,
    ):
        merge_new_deliveries(EVENTS, raw, layer, MID_YEAR)

    assert layer.read(EVENTS.clean_table).count() == 61
    assert probe_spy.call_count == 1
    assert {call.args[-1] for call in hash_filter_spy.call_args_list} == {2}


def test_merge_deduplicates_against_accepted_and_pending_rows(
    spark, layer, either_route
):
    initial_events = [
        make_event("A", "EDGE", "2024-04-01"),
        make_event("A", "EARLY", "2024-06-01"),
        make_event("B", "ORPHAN", "2024-01-01"),
    ]
    null_key_events = [
        make_event(None, "IPC", "2024-01-01"),
        make_event("A", None, "2024-05-01"),
        make_event("A", "IPC", None),
    ]
    may_events = [
        row | MAY_INGEST_METADATA
        for row in initial_events * 5
        + null_key_events
        + [make_event("A", "LATE", "2024-02-01")] * 2
    ]
    raw = InMemoryTables(
        spark,
        {
            HEADERS: [header("A"), header("A"), header(None)],
            EVENTS: initial_events + may_events,
        },
    )
    for run_time in (END_OF_MARCH, at("2024-05-31"), MID_YEAR):
        merge_new_deliveries(EVENTS, raw, layer, run_time)

    clean_df = layer.read(EVENTS.clean_table)
    assert clean_df.columns == [*raw.read(EVENTS.raw_table).columns, ACCEPTED_AT]
    expected = [
        ("EDGE", False, END_OF_MARCH),
        ("LATE", True, at("2024-05-31")),
        ("EARLY", False, MID_YEAR),
    ]
    assert_rows_equal(
        clean_df.selectExpr("event_type", "source_file = 'may'", ACCEPTED_AT), expected
    )
    assert_rows_equal(
        IncrementalFact(EVENTS, layer)
        .waiting_rows(2)
        .select("batch_id", "source_file"),
        [("B", "delivery.csv")],
    )
    reason_counts_df = (
        layer.read(EVENTS.quarantine_table).groupBy(REASON, "source_file").count()
    )
    assert_rows_equal(
        reason_counts_df, [("duplicate", "may", 16), ("not_null", "may", 3)]
    )


def test_duplicate_of_quarantined_future_row_is_rejected_after_event_time_passes(
    spark, layer
):
    future_event = make_event("A", "IPC", "2024-06-01")
    raw = InMemoryTables(
        spark,
        {
            HEADERS: [header("A")],
            EVENTS: [future_event, future_event | MAY_INGEST_METADATA],
        },
    )
    for run_time in (END_OF_MARCH, MID_YEAR):
        merge_new_deliveries(EVENTS, raw, layer, run_time, wait_for=[FK_MISSING])
    assert_rows_equal(
        layer.read(EVENTS.quarantine_table).select(REASON),
        [("future",), ("duplicate",)],
    )


def test_pending_row_is_not_replaced_by_older_duplicate_loaded_later(spark, layer):
    fact = IncrementalFact(EVENTS, layer, [FK_MISSING])
    event = make_event("A", "IPC", "2024-01-01")
    for load_id, tables in enumerate(
        [
            {EVENTS: [event | MAY_INGEST_METADATA]},
            {EVENTS: [event], HEADERS: [header("A")]},
        ]
    ):
        raw = InMemoryTables(spark, tables)
        fact.add_load(
            raw.read(EVENTS.raw_table), raw.read(HEADERS.raw_table), MID_YEAR, load_id
        )
    assert_rows_equal(layer.read(EVENTS.clean_table).select("source_file"), [("may",)])

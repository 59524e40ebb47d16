"""Tests for source file rollback, quarantine repair and late-arriving dimensions."""

from datetime import date
from unittest import mock

import pytest

from lotlake.dataset import MID_YEAR, YEAR_END
from lotlake.feeds import EVENTS, HEADERS, SITES
from lotlake.operators.checks import NotSeen
from lotlake.operators.skew import SORTED_ROWS_SETTING
from lotlake.plans import gold, maintenance, members, queries
from lotlake.plans.cleaning import CleanView
from lotlake.plans.repair import DEFAULT_REPAIRS, repair_quarantine
from lotlake.plans.rollback import withdraw_deliveries
from lotlake.plans.silver import CleaningRun
from lotlake.sources.tables import IngestRangeSource
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import (
    assert_rows_equal,
    at,
    run_clean_layer_sql,
    data_dir,
    list_data_files,
    create_df,
    collect_sorted_rows,
    settings,
)


def make_events_view(spark, layer, events):
    raw = InMemoryTables(spark, {HEADERS: [header("A")], EVENTS: events})
    CleaningRun(raw, layer, YEAR_END).clean_feeds(HEADERS, EVENTS)
    return CleanView(raw, YEAR_END, layer)


def make_minutely_events():
    times = [
        f"2024-01-01 {hour:02}:{minute:02}:30"
        for hour in range(24)
        for minute in range(60)
    ]
    return [
        make_event("A", "OOS", time, source_file="a" if time < "2024-01-01 04" else "b")
        for time in times
    ]


@pytest.mark.parametrize("by_month", [False, True])
def test_rollback_promotes_duplicates_from_other_files(spark, layer, by_month):
    source_rows = [
        ("2024-01-01", "1", "a"),
        ("2024-01-01", "2", "b"),
        ("2024-01-02", "3", "b"),
        ("2024-02-01", "4", "a"),
    ]
    events = [
        make_event("A", "OOS", day, event_value=value, source_file=file)
        for day, value, file in source_rows
    ]
    clean_view = make_events_view(spark, layer, events)
    files_df = create_df(spark, "source_file string", [("a",), ("a",), (None,)])
    if by_month:
        maintenance.publish_fact_by_month(EVENTS, clean_view, layer)
        maintenance.daily_oos_table(layer).replace(
            gold.compute_daily_oos_from_clean(clean_view)
        )
    else:
        gold.publish_fact(layer, layer, EVENTS)
        gold.publish_daily_oos(layer)

    changes_df = withdraw_deliveries(EVENTS, files_df, clean_view, layer)
    assert_rows_equal(
        changes_df.select("change_type", "successor.source_file"),
        [("replaced", "b"), ("removed", None)],
    )
    for table in (EVENTS.clean_table, gold.FACT_TABLES[EVENTS]):
        assert collect_sorted_rows(layer.read(table), "event_value") == [(2.0,), (3.0,)]
    assert_rows_equal(
        layer.read(gold.KPI_TABLE), [(date(2024, 1, day), 1, "P", 1) for day in (1, 2)]
    )

    files_before_rerun = list_data_files(layer.location)
    assert_rows_equal(withdraw_deliveries(EVENTS, files_df, clean_view, layer), [])
    assert list_data_files(layer.location) == files_before_rerun
    rebuilt_df = (
        CleaningRun(clean_view.raw, layer, YEAR_END)
        .checked(EVENTS)
        .tagged.select("event_value", "_dq_reason")
    )
    assert_rows_equal(
        rebuilt_df, [(1.0, "withdrawn"), (2.0, None), (3.0, None), (4.0, "withdrawn")]
    )


def test_rollback_too_large_to_broadcast_rewrites_tables_in_small_partitions(
    spark, layer
):
    clean_view = make_events_view(spark, layer, make_minutely_events())
    gold.publish_fact(layer, layer, EVENTS)
    gold.publish_daily_oos(layer)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SORTED_ROWS_SETTING: "60"}
    ):
        changes_df = withdraw_deliveries(
            EVENTS, create_df(spark, "source_file string", [("a",)]), clean_view, layer
        )

    assert changes_df.count() == 4 * 60
    for table in (EVENTS.clean_table, gold.FACT_TABLES[EVENTS]):
        rows_per_file_df = (
            layer.read(table)
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
        )
        row_counts = [
            count for (count,) in collect_sorted_rows(rows_per_file_df, "count")
        ]
        assert sum(row_counts) == 20 * 60 and max(row_counts) <= 2 * 60


def test_repaired_rows_are_revalidated_and_released_once(spark, layer):
    repair_cases = [
        ("A", " 02/01/2024 10:00", "released"),
        ("A", " 02/01/2024 10:00", "duplicate"),
        ("A", "01/01/2024 10:00", "duplicate"),
        (" a", "2024-01-01 10:00:00", "released"),
        ("a", "2024-01-01 10:00:30", "duplicate"),
        ("a", "02/01/2025 10:00", "future"),
        ("B", "03/01/2024 10:00", "fk_missing"),
        (None, "03/01/2024 10:00", "not_null"),
    ]
    unchanged_rows = [
        ("A", "2024-01-01 10:00:30"),
        ("A", "30/02/2024 10:00"),
        ("A", "1/1/2024 10:00"),
        ("B", "2024-01-01"),
    ]
    clean_view = make_events_view(
        spark,
        layer,
        [make_event(row[0], "IPC", row[1]) for row in repair_cases + unchanged_rows],
    )
    for _ in range(2):
        repair_log_df = repair_quarantine(EVENTS, clean_view, DEFAULT_REPAIRS)

    expected = [
        (batch, time if "/" in time else None, status)
        for batch, time, status in repair_cases
    ]
    assert_rows_equal(
        repair_log_df.select("old_batch_id", "old_time_text", "new_status"), expected
    )
    times = ["2024-01-01 10:00:00", "2024-01-01 10:00:30", "2024-01-02 10:00:00"]
    assert_rows_equal(
        clean_view.rows(EVENTS), [("A", "IPC", at(time)) for time in times]
    )


def test_repair_compares_only_candidate_duplicates_not_entire_batch(spark, layer):
    invalid_events = [
        make_event("A", "OOS", "01/01/2024 10:00"),
        make_event("a", "OOS", "2024-01-01 11:00:00"),
    ]
    clean_view = make_events_view(spark, layer, make_minutely_events() + invalid_events)
    with mock.patch("lotlake.plans.repair.NotSeen", wraps=NotSeen) as not_seen_spy:
        repair_log_df = repair_quarantine(EVENTS, clean_view, DEFAULT_REPAIRS)

    assert_rows_equal(
        repair_log_df.select("old_batch_id", "new_status"),
        [("A", "duplicate"), ("a", "released")],
    )
    _, candidates_df = not_seen_spy.call_args.args
    assert_rows_equal(
        candidates_df.select("event_time"),
        [(at("2024-01-01 10:00"),), (at("2024-01-01 11:00"),)],
    )


def test_late_arriving_site_fills_placeholder_and_keeps_surrogate_key(spark, layer):
    august_metadata = {"ingest_ts": at("2024-08-01")}
    sites = [
        {"site_id": 1, "site_name": "early"},
        {"site_id": 2, "site_name": "late", **august_metadata},
    ]
    headers = [header(str(site), site_id=site) for site in (1, 2, 3, None)]
    events = [make_event(row["batch_id"], "IPC", "2024-01-01") for row in headers]
    raw = InMemoryTables(
        spark,
        {
            SITES: [*sites, {"site_id": 4, **august_metadata}],
            HEADERS: headers,
            EVENTS: events,
        },
    )

    keys_by_run = []
    for clean_view in (
        CleanView(IngestRangeSource(raw, until=MID_YEAR), MID_YEAR),
        *[CleanView(raw, YEAR_END)] * 2,
    ):
        members.publish_keyed_star(clean_view, layer)
        keys_by_run.append(
            set(
                collect_sorted_rows(
                    members.read_members(layer),
                    "dimension_name",
                    "member_id",
                    "member_key",
                )
            )
        )
    assert keys_by_run[0] < keys_by_run[1] == keys_by_run[2]
    assert len({(dimension, key) for dimension, _, key in keys_by_run[2]}) == len(
        keys_by_run[2]
    )
    assert_rows_equal(
        members.count_facts_per_member(layer)
        .filter("dimension_name = 'site'")
        .drop("dimension_name", "member_key"),
        [
            (None, None, "unknown", 1),
            ("1", "early", "delivered", 1),
            ("2", "late", "filled", 1),
            ("3", None, "placeholder", 1),
            ("4", None, "delivered", 0),
        ],
    )


def test_star_schema_event_counts_per_natural_key_match_reference_sql(spark):
    sample_dir = data_dir("sf0.001")
    counts_sql = " UNION ALL ".join(
        f"SELECT '{dimension.name}', {dimension.id_column}::VARCHAR, count(*) FROM event_fact GROUP BY ALL"
        for dimension in members.DIMENSIONS
    )
    members_df = queries.late_dimension_members(spark, sample_dir)
    referenced_df = members_df.filter("fact_rows > 0").select(
        "dimension_name", "member_id", "fact_rows"
    )
    assert_rows_equal(referenced_df, run_clean_layer_sql(sample_dir, counts_sql))
    assert members_df.filter("first_run_key != member_key").isEmpty()

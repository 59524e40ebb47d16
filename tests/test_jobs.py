"""Tests for the clean and mart jobs, including idempotency and crash recovery."""

from datetime import date

import pytest

from lotlake.dataset import END_OF_MARCH, MID_YEAR, YEAR_END
from lotlake.feeds import EQUIPMENT, EVENTS, HEADERS, SITES
from lotlake.plans import gold, maintenance
from lotlake.plans.cleaning import CleanView, standardize_feed
from lotlake.plans.incremental import merge_new_deliveries
from lotlake.plans.silver import CleaningRun
from lotlake.sources.tables import IngestRangeSource
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import (
    assert_rows_equal,
    at,
    crash_once_after,
    list_data_files,
    create_df,
)

AUGUST = at("2024-08-01")
EVENT_KEYS = EVENTS.keys


@pytest.fixture
def raw(spark):
    """Return a year of raw data in which a header, a corrected event and a June event arrive late, in August."""
    events = [
        make_event("A", "OOS", "2024-01-01 10:00:00", event_value="1"),
        make_event(
            "A", "OOS", "2024-01-01T12:00:00+02:00", event_value="2", ingest_ts=AUGUST
        ),
        make_event("A", "OOS", "2024-06-30 23:59:59", event_value="#ERR"),
        make_event("A", "OOS", "2024-06-30 08:00:00", ingest_ts=AUGUST),
        make_event("A", "END", "2024-09-01"),
        make_event("A", "END", "9999-12-31T23:59:59-05:00", ingest_ts=at("2024-05-01")),
        make_event("A", "END", "n/a"),
        make_event("LATE", "OOS", "2024-01-01", event_value="3"),
        make_event("LATE", "OOS", "2024-01-01", event_value="4", ingest_ts=AUGUST),
        make_event("NEVER", "OOS", "2024-01-01"),
    ]
    return InMemoryTables(
        spark,
        {HEADERS: [header("A"), header("LATE", ingest_ts=AUGUST)], EVENTS: events},
    )


EXPECTED_YEAR_END_EVENTS = [
    ("A", "OOS", at("2024-01-01 10:00:00"), 1.0),
    ("A", "OOS", at("2024-06-30 23:59:59"), None),
    ("A", "OOS", at("2024-06-30 08:00:00"), None),
    ("A", "END", at("2024-09-01"), None),
    ("LATE", "OOS", at("2024-01-01"), 3.0),
]


def read_clean_events(layer):
    return layer.read(EVENTS.clean_table).select(*EVENT_KEYS, "event_value")


def count_quarantine_reasons(layer):
    return layer.read(EVENTS.quarantine_table).groupBy("_dq_reason").count()


def test_resumed_run_skips_completed_feeds_without_duplicating_quarantine_rows(
    raw, layer
):
    interrupted_run = CleaningRun(raw, layer, YEAR_END)
    interrupted_run.clean_feeds(HEADERS)
    with crash_once_after(layer, "append_load"), pytest.raises(
        RuntimeError, match="staged crash"
    ):
        interrupted_run.clean_feeds(EVENTS)
    header_files = list_data_files(f"{layer.location}/{HEADERS.clean_table}")

    CleaningRun(raw, layer, YEAR_END, resume=True).build_facts([EVENTS])
    assert_rows_equal(read_clean_events(layer), EXPECTED_YEAR_END_EVENTS)
    assert_rows_equal(
        count_quarantine_reasons(layer),
        [("not_null", 1), ("duplicate", 2), ("future", 1), ("fk_missing", 1)],
    )
    assert header_files == list_data_files(f"{layer.location}/{HEADERS.clean_table}")


def test_equipment_is_deduplicated_before_site_foreign_key_check(spark, layer):
    equipment_rows = [
        {"equipment_id": 2**40, "site_id": 9},
        {"equipment_id": 2**40, "site_id": 1, "ingest_ts": AUGUST},
        {"equipment_id": 2, "site_id": 1},
        {"equipment_id": 3, "site_id": None},
    ]
    raw = InMemoryTables(
        spark,
        {
            SITES: [{"site_id": 1}, {"site_id": 1}, {"site_id": None}],
            EQUIPMENT: equipment_rows,
        },
    )
    CleaningRun(raw, layer, YEAR_END).clean_feeds(SITES, EQUIPMENT)
    assert_rows_equal(
        layer.read(EQUIPMENT.clean_table).select("equipment_id", "site_id"),
        [("2", "1"), ("3", None)],
    )


def test_key_columns_are_case_insensitive_and_null_when_missing(spark):
    standardized_df = standardize_feed(
        HEADERS, create_df(spark, "Batch_ID int", [(7,)])
    )
    assert standardized_df.columns == ["batch_id", "site_id", "product_id"]
    assert_rows_equal(standardized_df, [("7", None, None)])


def test_batch_fact_keeps_header_ingest_metadata_and_prefixes_conflicting_columns(
    spark,
):
    schema = "batch_id string, source_file string, remarks string"
    fact_df = gold.build_batch_fact(
        create_df(spark, schema, [("A", "h.csv", "h")]),
        create_df(spark, schema, [("A", "e.csv", "e")]),
    )
    assert fact_df.columns == ["batch_id", "source_file", "remarks", "fact_remarks"]
    assert_rows_equal(fact_df, [("A", "h.csv", "h", "e")])


def test_incremental_merge_matches_full_rebuild_after_crash_and_reruns(raw, layer):
    merge_new_deliveries(EVENTS, raw, layer, END_OF_MARCH)
    with crash_once_after(layer, "append_load", EVENTS.clean_table), pytest.raises(
        ExceptionGroup
    ):
        merge_new_deliveries(EVENTS, raw, layer, MID_YEAR)
    for run_time in (YEAR_END, YEAR_END, MID_YEAR):
        merge_new_deliveries(EVENTS, raw, layer, run_time)

    assert_rows_equal(read_clean_events(layer), EXPECTED_YEAR_END_EVENTS)
    assert_rows_equal(
        layer.read(EVENTS.clean_table).groupBy("accepted_at").count(),
        [(END_OF_MARCH, 1), (YEAR_END, 4)],
    )
    assert_rows_equal(
        count_quarantine_reasons(layer), [("not_null", 1), ("duplicate", 2)]
    )


def test_quarantine_replay_releases_newly_valid_rows_once(raw, layer):
    for run_time in (END_OF_MARCH, MID_YEAR):
        CleaningRun(
            IngestRangeSource(raw, until=run_time), layer, run_time
        ).clean_feeds(HEADERS, EVENTS)
    for _ in range(2):
        revalidated_df = maintenance.replay_quarantine(
            EVENTS, layer, raw.read(HEADERS.raw_table), YEAR_END
        )
    assert_rows_equal(
        revalidated_df.groupBy("new_status").count(),
        [("released", 3), ("future", 1), ("fk_missing", 1)],
    )
    assert_rows_equal(
        read_clean_events(layer),
        [
            row
            for row in EXPECTED_YEAR_END_EVENTS
            if row[2] != at("2024-06-30 08:00:00")
        ],
    )


def test_restatement_reports_each_change_once_and_updates_kpi(raw, layer):
    table = maintenance.daily_oos_table(layer)
    table.replace(
        gold.compute_daily_oos_from_clean(
            CleanView(IngestRangeSource(raw, until=END_OF_MARCH), END_OF_MARCH)
        )
    )
    kpi_df = gold.compute_daily_oos_from_clean(CleanView(raw, YEAR_END))
    assert_rows_equal(
        maintenance.restate_daily_oos(table, kpi_df, END_OF_MARCH),
        [
            (date(2024, 1, 1), 1, "P", 1, 2, "update", True),
            (date(2024, 6, 30), 1, "P", None, 2, "insert", False),
        ],
    )
    assert_rows_equal(maintenance.restate_daily_oos(table, kpi_df, YEAR_END), [])
    assert_rows_equal(table.read(), kpi_df)


def test_backfill_rewrites_only_target_month_and_is_idempotent(raw, layer):
    table = gold.FACT_TABLES[EVENTS]
    maintenance.publish_fact_by_month(
        EVENTS, CleanView(IngestRangeSource(raw, until=MID_YEAR), MID_YEAR), layer
    )
    january_files = list_data_files(f"{layer.location}/{table}/_month=2024-01-01")
    for _ in range(2):
        maintenance.backfill_month(
            EVENTS, CleanView(raw, YEAR_END), layer, date(2024, 6, 15)
        )

    stale_times = ["2024-01-01 10:00:00"]
    rebuilt_times = ["2024-06-30 08:00:00", "2024-06-30 23:59:59"]
    expected = [
        *((at(time), MID_YEAR) for time in stale_times),
        *((at(time), YEAR_END) for time in rebuilt_times),
    ]
    assert_rows_equal(layer.read(table).select("event_time", "built_at"), expected)
    assert january_files and january_files == list_data_files(
        f"{layer.location}/{table}/_month=2024-01-01"
    )


def test_backfill_requires_fact_table_partitioned_by_month(raw, layer):
    clean_view = CleanView(raw, YEAR_END)
    layer.replace(gold.FACT_TABLES[EVENTS], gold.build_feed_fact(clean_view, EVENTS))
    with pytest.raises(ValueError, match="not partitioned by month"):
        maintenance.backfill_month(EVENTS, clean_view, layer, date(2024, 6, 1))


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_header_upserts_are_order_independent(spark, layer, order):
    loads = [
        [header("A"), header(None)],
        [header("A", product_id=None, ingest_ts=AUGUST)],
    ]
    for load_index in order:
        maintenance.upsert_headers(
            layer,
            InMemoryTables(spark, {HEADERS: loads[load_index]}).read(HEADERS.raw_table),
        )
    current_df = layer.read(maintenance.CURRENT_HEADERS_TABLE).select(
        "product_id", "ingest_ts", "first_ingest_ts"
    )
    assert_rows_equal(current_df, [(None, AUGUST, at("2024-01-02"))])

"""Test reports that have no SQL equivalent, and edge cases missing from the sample tables."""

import json
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotlake.dataset import YEAR_END
from lotlake.feeds import EVENTS, FEEDS, HEADERS, PRODUCT_MASTER, SITES
from lotlake.plans.silver import CleaningRun
from lotlake.reports import (
    deliveries,
    integrity,
    profiles,
    queries,
    rejects,
    repeats,
    sketches,
)
from tests.raw_tables import InMemoryTables, make_event, header, make_clean_view
from tests.support import (
    assert_rows_equal,
    at,
    run_clean_layer_sql,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
)


def test_preview_returns_up_to_ten_full_rows_per_table(spark):
    raw = InMemoryTables(
        spark,
        {SITES: [{"site_id": None}], HEADERS: [header(f"B{i}") for i in range(15)]},
    )
    preview_rows = collect_sorted_rows(
        profiles.preview_tables(raw), "table_name", "first_value", "row_json"
    )
    assert Counter(table for table, _, _ in set(preview_rows)) == {
        SITES.raw_table: 1,
        HEADERS.raw_table: 10,
    }
    for table, first_value, row_json in preview_rows:
        row = json.loads(row_json)
        assert list(row) == raw.read(table).columns
        assert next(iter(row.values())) == first_value
    assert queries.table_preview(spark, data_dir("sf0.001")).count() == 10 * len(FEEDS)


def test_preview_accepts_any_table_and_scans_only_required_partitions(spark):
    fail_after_first_partition = F.when(F.col("id") < 25, F.col("id")).otherwise(
        F.raise_error("read too far")
    )
    df = spark.range(100, numPartitions=4).select(
        fail_after_first_partition.alias("id")
    )
    preview_df = profiles.preview_tables(
        SimpleNamespace(spark=spark, read=lambda _: df), ["numbers"], size=2
    )
    assert_rows_equal(
        preview_df,
        [
            ("numbers", 1, "0", None, None, '{"id":0}'),
            ("numbers", 2, "1", None, None, '{"id":1}'),
        ],
    )


def test_clean_layer_preview_returns_twenty_numbered_rows_per_table(spark):
    preview_rows = collect_sorted_rows(
        queries.clean_layer_preview(spark, data_dir("sf0.001"))
    )
    tables = [
        "dim_product_sl",
        "dq_quarantine_fact_qc_tests_src",
        "fact_events_src_sl",
        "fact_qc_tests_src_sl",
    ]
    assert [row[:2] for row in preview_rows] == [
        (table, row_number) for table in tables for row_number in range(1, 21)
    ]
    assert all(
        next(iter(json.loads(row_json).values())) == first_value
        for *_, first_value, row_json in preview_rows
    )


def test_review_sample_covers_every_quarantine_stratum(spark):
    data_path = data_dir("sf0.001")
    columns = ["_dq_reason", "source_system", *EVENTS.keys, "source_file"]
    population = run_clean_layer_sql(
        data_path,
        f"SELECT {', '.join(columns)} FROM events_checked WHERE _dq_reason IS NOT NULL",
    )
    sample_df = queries.quarantine_review_sample(spark, data_path)

    assert Counter(collect_sorted_rows(sample_df, *columns)) <= Counter(population)
    stratum_sizes = Counter(row[:2] for row in population)
    expected = [
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 20))
    ]
    assert_rows_equal(
        sample_df.select(*columns[:2], "sample_no", "stratum_rows"), expected
    )


def test_active_batches_are_estimated_within_five_percent(spark):
    data_path = data_dir("sf0.1")
    exact_counts = connect_duckdb(data_path).sql("""
        SELECT source_system, grain,
            CASE grain WHEN 'day' THEN ingest_ts::DATE WHEN 'month' THEN date_trunc('month', ingest_ts)::DATE END,
            count(*), count(DISTINCT batch_id)
        FROM fact_events_src_raw, unnest(['day', 'month', 'all']) AS grains(grain)
        WHERE batch_id IS NOT NULL
        GROUP BY ALL
    """)
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05))
        for row in exact_counts.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_active_batches(spark, data_path))
    } == expected


def test_active_batch_estimate_counts_empty_ids_and_ignores_duplicates(spark):
    raw = InMemoryTables(
        spark,
        {
            EVENTS: [
                make_event(batch_id, "IPC", None)
                for batch_id in ("", "a", "A", None) * 3
            ]
        },
    )
    periods = [("day", date(2024, 1, 2)), ("month", date(2024, 1, 1)), ("all", None)]
    assert_rows_equal(
        sketches.estimate_active_batches(raw),
        [(None, *period, 9, 3) for period in periods],
    )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark):
    data_path = data_dir("sf0.1")
    heavy_hitters = collect_sorted_rows(queries.approx_dominant_keys(spark, data_path))
    for feed, column in sketches.MONITORED_KEYS:
        counts_sql = f"SELECT {column}::VARCHAR, count(*) FROM {feed.raw_table} WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(connect_duckdb(data_path).sql(counts_sql).fetchall())
        total = sum(exact_counts.values())
        estimates = {
            row[2]: row[3]
            for row in heavy_hitters
            if row[:2] == (feed.raw_table, column)
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= set(estimates)
        assert all(
            abs(count - exact_counts[key]) <= 0.005 * total <= exact_counts[key]
            for key, count in estimates.items()
        )


def test_all_null_columns_have_no_heavy_hitters(spark):
    raw = InMemoryTables(
        spark, {EVENTS: [make_event("", "IPC", None), make_event(None, "IPC", None)]}
    )
    assert_rows_equal(
        sketches.find_heavy_hitters(raw), [(EVENTS.raw_table, "batch_id", "", 1)]
    )


def test_non_object_rescued_data_is_counted_under_null_column_name(spark):
    # The malformed JSON documents are synthetic.
    json_objects = ['{"a":"x","a.b":1}', '{"a":null}', '{"a":{"n":1}}', "{}"]
    non_objects = [
        '{"a":',
        "[1]",
        '[{"a":"x"}]',
        "null",
        "",
        '{"a":"x"} trailing',
        "{'a':'x'}",
    ]
    non_objects += ['{"b":"1"}] junk', '{"b":"1"},{"seal":""}] junk']
    raw = InMemoryTables(
        spark,
        {
            SITES: [
                {"_rescued_data": text} for text in [*json_objects, *non_objects, None]
            ]
        },
    )
    report_df = profiles.rescued_values(raw).select(
        "column_name", "rescued_rows", "distinct_values"
    )
    assert_rows_equal(
        report_df,
        [("a", 3, 2), ("a.b", 1, 1), (None, len(non_objects), len(non_objects))],
    )


def test_delivery_gate_passes_file_with_exactly_twenty_percent_rejected(spark):
    def make_delivery(file_name, n_valid):
        valid_events = [
            make_event("A", file_name, f"2024-01-0{day + 1}", source_file=file_name)
            for day in range(n_valid)
        ]
        return [*valid_events, make_event("A", file_name, None, source_file=file_name)]

    clean_view = make_clean_view(
        spark,
        {
            HEADERS: [header("A")],
            EVENTS: make_delivery("fifth", 4) + make_delivery("quarter", 3),
        },
    )
    assert_rows_equal(
        rejects.delivery_gate(clean_view).select("source_file", "is_flagged"),
        [("fifth", False), ("quarter", True)],
    )


def test_negative_arrival_lag_is_rounded_down(spark):
    early_event = make_event(
        "A", "IPC", "2024-01-02 00:00:00.2", ingest_ts=at("2024-01-02")
    )
    lags_df = deliveries.arrival_lags(
        make_clean_view(spark, {HEADERS: [header("A")], EVENTS: [early_event]})
    )
    assert_rows_equal(lags_df, [(None, date(2024, 1, 1), 1, 0, -1, -1, -1)])


def test_reconciliation_detects_modified_row_when_counts_match(spark, layer):
    raw = InMemoryTables(spark, {HEADERS: [header("A"), header("A"), header(None)]})
    CleaningRun(raw, layer, YEAR_END).clean_feeds(HEADERS)
    assert_rows_equal(
        integrity.reconcile_layers(raw, layer, YEAR_END, [HEADERS]),
        [(HEADERS.raw_table, 3, 1, 2, True)],
    )

    modified_raw = InMemoryTables(
        spark, {HEADERS: [header("A", product_id=None, parent_batch_id="P")]}
    )
    layer.replace(HEADERS.clean_table, modified_raw.read(HEADERS.raw_table))
    assert_rows_equal(
        integrity.reconcile_layers(raw, layer, YEAR_END, [HEADERS]),
        [(HEADERS.raw_table, 3, 1, 2, False)],
    )


def test_reconciliation_detects_row_missing_from_product_quarantine(spark, layer):
    raw = InMemoryTables(
        spark,
        {
            PRODUCT_MASTER: [
                {"product_id": "P"},
                {"product_id": "P"},
                {"product_id": None},
            ]
        },
    )
    CleaningRun(raw, layer, YEAR_END).clean_feeds(PRODUCT_MASTER)

    def reconcile():
        return integrity.reconcile_layers(raw, layer, YEAR_END, [PRODUCT_MASTER]).drop(
            "table_name"
        )

    assert_rows_equal(reconcile(), [(3, 1, 2, True)])
    quarantine_table = PRODUCT_MASTER.quarantine_table
    layer.replace(
        quarantine_table, layer.read(quarantine_table).filter("product_id IS NULL")
    )
    assert_rows_equal(reconcile(), [(3, 1, 1, False)])


def test_header_conflicts_only_when_latest_version_differs(spark):
    feb_ingest = {"ingest_ts": at("2024-02-01")}
    mar_ingest = {"ingest_ts": at("2024-03-01")}
    headers = [
        header("MOVED"),
        header("MOVED", site_id=None, **feb_ingest),
        header("SAME"),
        header("SAME", **feb_ingest),
    ]
    headers += [
        header("UNDONE"),
        header("UNDONE", product_id="Q", **feb_ingest),
        header("UNDONE", **mar_ingest),
    ]
    events = [
        make_event("MOVED", event_type, "2024-01-01")
        for event_type in ("OOS", "OOS", "IPC")
    ]
    conflicts_df = repeats.conflicting_headers(
        make_clean_view(spark, {HEADERS: headers, EVENTS: events})
    )
    assert_rows_equal(conflicts_df, [("MOVED", 1, "P", None, "P", 1)])


def test_resent_rows_are_traced_to_earliest_source_file(spark):
    def make_delivery(file_name, month, *event_times):
        return [
            make_event(
                "A",
                "IPC",
                time,
                source_file=file_name,
                ingest_ts=at(f"2024-0{month}-01"),
            )
            for time in event_times
        ]

    events = make_delivery("z", 2, "2024-01-01", "2024-01-01", "n/a") + make_delivery(
        "b", 3, "2024-01-01T00:00:00Z", "2024-01-02", "n/a"
    )
    events += make_delivery("c", 4, "2024-01-01", "2024-01-01", "2024-01-02")
    resent_df = repeats.resent_files(InMemoryTables(spark, {EVENTS: events})).drop(
        "table_name"
    )
    assert_rows_equal(resent_df, [("b", "z", 1), ("c", "z", 2), ("c", "b", 1)])

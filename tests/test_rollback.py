"""Test that a rollback reuses the stored output of the previous run. All rows are synthetic."""

from unittest import mock

from lotlake.dataset import MID_YEAR, YEAR_END
from lotlake.feeds import EVENTS, HEADERS
from lotlake.operators import checks
from lotlake.plans import gold, queries
from lotlake.plans.cleaning import CleanView
from lotlake.plans.rollback import withdraw_deliveries
from lotlake.plans.silver import CleaningRun
from lotlake.reports.rejects import delivery_gate
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import assert_rows_equal, at, get_executed_plan, create_df, settings

EDGE_CASE_EVENTS = [
    *[make_event("A", "OOS", "2024-01-01", source_file="bad")] * 2,
    make_event("A", "OOS", "2024-02-01", source_file="bad"),
    make_event(None, "OOS", "2024-01-01", source_file="bad"),
    make_event("A", "OOS", "n/a", source_file="unreadable"),
    make_event("A", "OOS", "2071-01-01", source_file="bad"),
    make_event("UNKNOWN", "OOS", "2024-01-01", source_file=None),
    make_event("A", "IPC", "2024-01-01", source_file=None),
    *(
        make_event("A", "OOS", f"2024-01-0{day}", source_file="good", event_value="7")
        for day in (1, 2, 3, 4, 5)
    ),
]


def test_delivery_gate_from_stored_results_matches_recomputed_checks(spark, layer):
    raw = InMemoryTables(
        spark, {HEADERS: [header("A"), header("A")], EVENTS: EDGE_CASE_EVENTS}
    )
    for run_time in (MID_YEAR, YEAR_END):
        CleaningRun(raw, layer, run_time).clean_feeds(HEADERS, EVENTS)
    stored_only_view = CleanView(InMemoryTables(spark, {}), YEAR_END, layer)
    report_df = delivery_gate(stored_only_view, feeds=[EVENTS], just_cleaned=True)
    assert_rows_equal(
        report_df, delivery_gate(CleanView(raw, YEAR_END), feeds=[EVENTS])
    )


def run_delivery_rollback(spark, data_path, events):
    raw = InMemoryTables(spark, {HEADERS: [header("A")], EVENTS: events})
    for table in (HEADERS.raw_table, EVENTS.raw_table):
        raw.read(table).write.parquet(str(data_path / f"{table}.parquet"))
    return queries.delivery_rollback(spark, str(data_path))


def test_publish_and_rollback_validate_events_only_once(spark, tmp_path):
    with mock.patch.object(
        checks, "mark_later_copies_and_join", wraps=checks.mark_later_copies_and_join
    ) as dedup_spy:
        changes_df = run_delivery_rollback(spark, tmp_path, EDGE_CASE_EVENTS)
    replaced_row = ("A", "OOS", at("2024-01-01"), "bad", "replaced", "good", 7.0, 1)
    assert_rows_equal(
        changes_df,
        [replaced_row, ("A", "OOS", at("2024-02-01"), "bad", "removed", None, None, 0)],
    )
    assert dedup_spy.call_count == 1


def test_rollback_is_noop_without_events(spark, tmp_path):
    assert_rows_equal(run_delivery_rollback(spark, tmp_path, []), [])


def test_large_file_rollback_does_not_shuffle_clean_table(spark, layer):
    large_file_events = [
        make_event("A", f"TYPE-{i}", "2024-01-01", source_file="large")
        for i in range(3_000)
    ]
    other_events = [
        make_event("A", "OOS", "2024-01-01", source_file="small"),
        make_event("A", "IPC", "2024-01-01", source_file=None),
    ]
    raw = InMemoryTables(
        spark, {HEADERS: [header("A")], EVENTS: large_file_events + other_events}
    )
    CleaningRun(raw, layer, YEAR_END).clean_feeds(HEADERS, EVENTS)
    gold.publish_fact(layer, layer, EVENTS)
    gold.publish_daily_oos(layer)

    files_df = create_df(spark, "source_file string", [("large",)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        with mock.patch.object(layer, "replace", wraps=layer.replace) as replace_spy:
            withdraw_deliveries(
                EVENTS, files_df, CleanView(raw, YEAR_END, layer), layer
            )
        written_dfs = dict(call.args for call in replace_spy.call_args_list)
        assert_rows_equal(
            layer.read(EVENTS.clean_table).select("source_file"), [("small",), (None,)]
        )
        assert "hashpartitioning" not in get_executed_plan(
            written_dfs[EVENTS.clean_table]
        )

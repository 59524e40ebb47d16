"""Tests for the analytics against hand-computed results, and for approximations with no exact SQL equivalent."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from lotlake.analytics import batches, control, events, laboratory, queries
from lotlake.dataset import YEAR_START
from lotlake.feeds import EQUIPMENT, EVENTS, HEADERS, PRODUCT_MASTER, QC_TESTS, SITES
from tests.raw_tables import make_event, header, make_lab_result, make_clean_view
from tests.support import (
    assert_rows_equal,
    at,
    run_clean_layer_sql,
    data_dir,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


def make_daily_results_view(spark, values):
    lab_results = [
        make_lab_result("A", str(date(2024, 1, 1) + timedelta(days=day)), value)
        for day, value in enumerate(values)
    ]
    return make_clean_view(spark, {HEADERS: [header("A")], QC_TESTS: lab_results})


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    tables_dir = data_dir("sf0.1")
    sql = "SELECT site_id, test_name, list(result_value) FROM test_fact WHERE result_value IS NOT NULL GROUP BY ALL"
    groups = {
        (site, test): sorted(values)
        for site, test, values in run_clean_layer_sql(tables_dir, sql)
    }
    estimates = collect_sorted_rows(queries.approx_qc_quantiles(spark, tables_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for site, test, count, *quantiles in estimates:
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect_left(groups[site, test], estimate) + 1
            max_rank = bisect_right(groups[site, test], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_skip_non_numeric_results_and_keep_null_site(spark):
    lab_results = [
        make_lab_result("A", "2024-01-01", 99),
        make_lab_result("A", "2024-01-01", 99),
        make_lab_result("A", "2024-01-02", "ND"),
    ]
    clean_view = make_clean_view(
        spark, {HEADERS: [header("A", site_id=None)], QC_TESTS: lab_results}
    )
    assert_rows_equal(
        laboratory.result_quantiles(clean_view), [(None, "assay", 1, 99.0, 99.0, 99.0)]
    )


def test_failure_followup_24_hour_window_includes_both_bounds(spark):
    times = ["2024-03-01 09:59:59", "2024-03-01 10:00:00", "2024-03-02 10:00:00"]
    lab_results = [
        *(make_lab_result("A", time, 90) for time in times),
        make_lab_result("A", "2024-04-01", "ND"),
    ]
    clean_view = make_clean_view(
        spark,
        {
            HEADERS: [header("A")],
            QC_TESTS: lab_results,
            EVENTS: [make_event("A", "OOS", times[2])],
        },
    )
    first, second, third = map(at, times)
    assert_rows_equal(
        laboratory.failure_followup(clean_view).select(
            "test_time", "oos_time", "retest_time", "retest_passed"
        ),
        [
            (first, None, second, False),
            (second, third, third, False),
            (third, third, None, None),
        ],
    )


def test_constant_results_have_zero_variance_despite_rounding_error(spark):
    clean_view = make_daily_results_view(spark, [99.1] * 21)
    assert collect_sorted_rows(
        laboratory.process_capability(clean_view), "sd_result", "ppk"
    ) == [(0.0, None)]
    assert collect_sorted_rows(
        control.fit_drift_regression(clean_view, YEAR_START),
        "slope_per_day",
        "intercept",
        "r_squared",
    ) == [(0.0, 99.1, None)]


def test_outlier_masked_by_larger_outlier_is_trimmed_in_next_iteration(spark):
    limits_df = control.trimmed_control_limits(
        make_daily_results_view(spark, [*[100.1] * 20, 110, 5_000])
    )
    assert_rows_equal(limits_df, [("P", "assay", 22, 20, 2, 100.1, 100.1, 100.1)])


def test_rejected_batch_in_cycle_is_not_its_own_ancestor(spark):
    parents = {"A": "B", "B": "A", "C": "B", "SELF": "SELF"}
    dispositions = {"A": "REJECT", "SELF": "REJECT", "C": "RELEASE"}
    event_rows = [
        make_event(batch, disposition, "2024-01-01")
        for batch, disposition in dispositions.items()
    ]
    headers = [
        header(batch, parent_batch_id=parent) for batch, parent in parents.items()
    ]
    scope_df = batches.recall_scope(
        make_clean_view(spark, {HEADERS: headers, EVENTS: event_rows})
    )
    assert_rows_equal(scope_df, [("B", "A", 1, False), ("C", "A", 2, True)])


def test_oos_trend_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.oos_rolling_trend(spark, data_dir("sf0.001")))
    assert "EqualTo(event_type,OOS)" in plan
    assert (
        "ReadSchema: struct<batch_id:string,event_type:string,event_time:string>"
        in plan
    )


@pytest.fixture
def plant(spark):
    """Build a view where batch A has quality issues and is rejected, B is released after two days, and C has no events or tests."""
    event_rows = [
        make_event("A", "START", "2024-01-01", equipment_id=10),
        make_event("A", "OOS", "2024-01-01", equipment_id=10),
        make_event("A", "OOS", "2024-01-03", equipment_id=9),
        *(
            make_event("A", "ALARM", f"2024-01-02 {time}", equipment_id=9)
            for time in ("10:00:00", "10:30:00", "11:00:01")
        ),
        make_event("A", "REJECT", "2024-01-05"),
        make_event("B", "START", "2024-01-01"),
        make_event("B", "RELEASE", "2024-01-03"),
        make_event("B", "DEV", "2024-01-04"),
    ]
    tables = {
        SITES: [
            {"site_id": 1, "site_region": "north"},
            {"site_id": 1, "site_region": "south"},
        ],
        PRODUCT_MASTER: [{"product_id": "P", "dosage_form": "tablet"}],
        EQUIPMENT: [
            {"equipment_id": equipment_id, "site_id": 1, "equipment_type": "mixer"}
            for equipment_id in (9, 10)
        ],
        HEADERS: [
            header("A"),
            header("B", product_id="Q", parent_batch_id="A"),
            header("C", parent_batch_id="C"),
        ],
        EVENTS: event_rows,
        QC_TESTS: [
            make_lab_result("A", f"2024-01-0{day}", value)
            for day, value in enumerate((94, 95, 105, 106, "ND"), 1)
        ],
    }
    return make_clean_view(spark, tables)


def test_duplicate_site_does_not_fan_out_oos_rates(plant):
    rates_df = events.oos_rates(plant).filter("grain IN ('both', 'total')")
    expected_by_form = [
        ("both", "north", "tablet", 7, 2, 1, 1, 1.0),
        ("both", "north", None, 3, 0, 1, 0, 0.0),
    ]
    assert_rows_equal(
        rates_df, [*expected_by_form, ("total", None, None, 10, 2, 2, 1, 0.5)]
    )


def test_oos_trend_fills_date_gaps(plant):
    counts = [(1, 1, 1), (0, 1, 1), (1, 2, 2)]
    assert_rows_equal(
        events.oos_trend(plant),
        [(1, date(2024, 1, day), *row) for day, row in enumerate(counts, 1)],
    )


def test_machine_ranking_breaks_ties_by_numeric_id(plant):
    assert_rows_equal(
        events.worst_machines(plant),
        [("1", 1, "9", "mixer", 1, 4), ("1", 2, "10", "mixer", 1, 2)],
    )


def test_alarm_episode_spans_gap_of_exactly_30_minutes(plant):
    first, second, third = (
        at(f"2024-01-02 {time}") for time in ("10:00:00", "10:30:00", "11:00:01")
    )
    assert_rows_equal(
        events.alarm_episodes(plant),
        [("A", first, second, 2, 1), ("A", third, third, 1, 1)],
    )


def test_batch_without_events_or_tests_has_zero_counts(plant):
    counts_df = batches.quality_summary(plant).drop(
        "site_id", "product_id", "first_event_time", "last_event_time"
    )
    assert_rows_equal(
        counts_df, [("A", 7, 2, 0, 5, 2), ("B", 3, 0, 1, 0, 0), ("C", 0, 0, 0, 0, 0)]
    )


def test_right_first_time_ignores_deviations_after_release(plant):
    assert_rows_equal(
        batches.release_metrics(plant), [(1, date(2024, 1, 1), 2, 1, 1, 0.5, 72.0)]
    )


def test_self_referencing_batch_has_no_root(plant):
    assert_rows_equal(
        batches.genealogy(plant),
        [("A", "A", 0, False), ("B", "A", 1, False), ("C", None, None, True)],
    )


def test_conformance_limits_are_inclusive_and_rate_excludes_non_numeric_results(plant):
    assert_rows_equal(
        laboratory.conformance(plant),
        [(1, "assay", date(2024, 1, 1), 5, 1, 1, 1, 2, 0.5)],
    )


def test_trend_signals_flag_last_point_of_jump_and_run(spark):
    signals_df = control.trend_signals(
        make_daily_results_view(spark, [100, 101, 100, 120, 99, 100, 101]),
        baseline=3,
        run_length=3,
    )
    assert_rows_equal(
        signals_df.select("result_value", "is_jump", "is_run"),
        [(120.0, True, False), (101.0, False, True)],
    )


def test_capability_and_drift_for_linear_trend(spark):
    clean_view = make_daily_results_view(spark, [98, 99, 100])
    assert_rows_equal(
        laboratory.process_capability(clean_view, 3).select(
            "mean_result", "sd_result", "ppk"
        ),
        [(99.0, 1.0, 4 / 3)],
    )
    assert_rows_equal(
        control.fit_drift_regression(clean_view, YEAR_START, 3),
        [("P", "assay", 3, 1.0, 98.0, 1.0)],
    )

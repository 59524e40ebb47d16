"""Tests for compliance audit findings and the quality cost report against hand-computed results."""

from datetime import date

from lotlake.analytics import compliance, events
from lotlake.feeds import EVENTS, HEADERS, PRODUCT_ATTRIBUTES, QC_TESTS
from lotlake.functions.quality import ROUTINE_TESTS
from lotlake.plans.products import attributes_at_manufacture
from tests.raw_tables import make_event, header, make_lab_result, make_clean_view
from tests.support import assert_rows_equal, at


def make_view_with_headers(spark, event_rows, lab_results=()):
    """Build a clean view with a header for every batch referenced by the events or lab results."""
    headers = [
        header(batch)
        for batch in {row["batch_id"] for row in (*event_rows, *lab_results)}
    ]
    return make_clean_view(
        spark, {HEADERS: headers, EVENTS: event_rows, QC_TESTS: lab_results}
    )


def test_carryover_risk_includes_batch_that_reuses_equipment(spark):
    equipment_usage = [
        ("BACK", 1, 7),
        ("BAD", 2, 7),
        ("BAD", 3, 7),
        ("BACK", 4, 7),
        ("NEW", 5, 7),
        ("BAD", 6, 8),
    ]
    event_rows = [
        make_event(batch, "IPC", f"2024-01-0{day}", equipment_id=equipment_id)
        for batch, day, equipment_id in equipment_usage
    ]
    risks_df = compliance.carryover_risks(
        make_view_with_headers(
            spark, [*event_rows, make_event("BAD", "REJECT", "2024-02-01")]
        )
    )
    assert_rows_equal(
        risks_df,
        [
            (7, "BAD", at("2024-01-03"), at("2024-01-04"), "BACK", 24.0),
            (8, "BAD", at("2024-01-06"), None, None, None),
        ],
    )


def test_lifecycle_findings_include_batch_without_milestones(spark):
    event_types_by_batch = {
        "SOUND": "START END RELEASE",
        "YOUNG": "START",
        "SILENT": "IPC",
        "BACKWARDS": "END START",
        "HASTY": "START RELEASE END",
        "TORN": "START RELEASE REJECT",
    }
    event_rows = [
        make_event(batch, event_type, f"2024-01-0{day}")
        for batch, event_types in event_types_by_batch.items()
        for day, event_type in enumerate(event_types.split(), start=1)
    ]
    assert_rows_equal(
        compliance.lifecycle_findings(make_view_with_headers(spark, event_rows)).select(
            "batch_id", "finding"
        ),
        [
            ("SILENT", "no_start"),
            ("BACKWARDS", "end_before_start"),
            ("HASTY", "verdict_before_end"),
            ("TORN", "verdict_without_end"),
            ("TORN", "conflicting_verdicts"),
        ],
    )


def test_retest_clears_failure_only_at_or_before_release(spark):
    def make_results_with_retest(batch, retest_day):
        other_results = [
            make_lab_result(batch, "2024-01-01", 100, test_name=name)
            for name in ROUTINE_TESTS
            if name != "assay"
        ]
        return [
            *other_results,
            make_lab_result(batch, "2024-01-01", 90),
            make_lab_result(batch, f"2024-01-{retest_day}", 100),
        ]

    releases = [
        make_event(batch, "RELEASE", "2024-01-15")
        for batch in ("CLEARED", "TOO_LATE", "UNTESTED")
    ]
    event_rows = [*releases, make_event("REJECTED", "REJECT", "2024-01-15")]
    exceptions_df = compliance.release_exceptions(
        make_view_with_headers(
            spark,
            event_rows,
            make_results_with_retest("CLEARED", 15)
            + make_results_with_retest("TOO_LATE", 16),
        )
    )
    assert_rows_equal(
        exceptions_df.select("batch_id", "open_failures", "missing_tests"),
        [("TOO_LATE", 1, 0), ("UNTESTED", 0, 3)],
    )


def test_failure_is_masked_only_if_reported_result_passes(spark):
    readings = {"MASKED": (94.5, 95), "HONEST": (94.5, 94.5), "SOUND": (95.0, 96)}
    readings |= {"OUTSIDE": (None, 96), "WORD": (1, "ND")}
    lab_results = [
        make_lab_result(batch, "2024-01-01", reported, test_value=measured)
        for batch, (measured, reported) in readings.items()
    ]
    masked_df = compliance.masked_failures(
        make_view_with_headers(spark, [], lab_results)
    )
    assert_rows_equal(masked_df.select("batch_id", "reporting_gap"), [("MASKED", 0.5)])


def test_costs_include_all_finite_amounts_and_round_only_totals(spark):
    amounts_by_event_type = {
        "DEV": [0.004, 0.004, 0.004, -0.001],
        "OOS": [1e16, 2.5, -1e16],
        "HOLD": [1e300, None, float("nan"), float("-inf")],
        "IPC": [5.0],
    }
    event_rows = [
        make_event("A", event_type, f"2024-01-0{day}", amount=amount)
        for event_type, amounts in amounts_by_event_type.items()
        for day, amount in enumerate(amounts, start=1)
    ]
    assert_rows_equal(
        events.quality_costs(make_view_with_headers(spark, event_rows)).drop(
            "site_id", "event_month"
        ),
        [
            ("DEV", 4, 0, 0.01, 0.0, 0.01),
            ("OOS", 3, 0, 1e16 + 2.5, 1e16, 2.5),
            ("HOLD", 4, 3, 1e300, 0.0, 1e300),
        ],
    )


def test_batch_joins_product_version_valid_at_start_of_mfg_date(spark):
    versions = [
        {
            "product_id": "P",
            "strength": strength,
            "container": "vial",
            "ingest_ts": at(time),
        }
        for strength, time in (
            ("5 mg", "2024-02-01"),
            ("5 mg", "2024-02-15"),
            ("10 mg", "2024-03-01 06:00:00"),
        )
    ]
    mfg_dates = {
        "EARLY": date(2024, 1, 31),
        "FIRST": date(2024, 2, 1),
        "SAME_DAY": date(2024, 3, 1),
        "UNDATED": None,
    }
    headers = [
        header(batch, mfg_date=mfg_date)
        for batch, mfg_date in (mfg_dates | {"SECOND": date(2024, 3, 2)}).items()
    ]
    batches_df = attributes_at_manufacture(
        make_clean_view(spark, {HEADERS: headers, PRODUCT_ATTRIBUTES: versions})
    )
    matched_rows = [
        ("FIRST", 1, "5 mg"),
        ("SAME_DAY", 1, "5 mg"),
        ("SECOND", 2, "10 mg"),
    ]
    unmatched_rows = [("EARLY", None, None), ("UNDATED", None, None)]
    assert_rows_equal(
        batches_df.select("batch_id", "version_no", "strength"),
        matched_rows + unmatched_rows,
    )

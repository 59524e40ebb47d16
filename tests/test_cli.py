"""End-to-end CLI tests against a small warehouse, using synthetic landing files."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from lotlake.cli.main import main
from lotlake.cli.reports import REPORTS
from lotlake.feeds import EVENTS
from lotlake.plans.nightly import Warehouse
from lotlake.scratch import unique_name
from lotlake.sources.tables import Layer
from tests.support import (
    assert_rows_equal,
    at,
    write_landing_files,
    collect_sorted_rows,
)

FIRST_NIGHT = "2025-01-03"
SECOND_NIGHT = "2025-01-04"

# On the first night, most feeds have not delivered anything yet.
FIRST_FILES = {
    "1/batch_header.csv": "batch_id,site_id,product_id,parent_batch_id,mfg_date\nA,1,P,,2025-01-01\n",
    "1/fact_events_src.csv": (
        "batch_id,event_type,event_time,amount,equipment_id,source_system\n"
        "A,OOS,2025-01-02 10:00:00,5.5,7,mes\n"
        "A,OOS,2025-01-02T10:00:00Z,5.5,7,mes\n"
        "B,OOS,2025-01-02 11:00:00,,7,mes\n"
    ),
}
SECOND_FILES = {
    "2/batch_header.csv": "product_id,site_id,batch_id,parent_batch_id\nP,1,B,A\n",
    "2/dim_site.csv": "site_id,site_name,site_region\n1,North plant,north\n",
    "2/dim_equipment.csv": "equipment_id,site_id,equipment_type\n7,1,mixer\n",
    "2/dim_product_master.csv": "product_id,product_name,dosage_form\nP,Placebo,tablet\n",
    "2/dim_product_attributes.csv": "product_id,strength,container\nP,50 µg,blister\n",
    "2/fact_qc_tests_src.csv": (
        "batch_id,test_name,test_time,test_value,result_value,upper_limit,lower_limit\n"
        "A,assay,2025-01-02 09:00:00,90,90,105,95\n"
    ),
}


class CliRunner:
    """Run CLI commands against a single test warehouse."""

    def __init__(self, spark, folder):
        self.landing = folder / "landing"
        schemas = {option: unique_name(option) for option in ("raw", "clean", "mart")}
        self._options = [
            f"--root={folder}",
            *(f"--{option}-schema={name}" for option, name in schemas.items()),
        ]
        self.warehouse = Warehouse.open(spark, **schemas, root=str(folder))

    def run(self, *args, run_time=SECOND_NIGHT):
        main([*args, *self._options, f"--run-time={run_time}"])

    def figure(self):
        return self.warehouse.mart.read("kpi_daily_oos")


def expected_metric_rows(oos_count):
    return [(date(2025, 1, 2), 1, "P", oos_count)]


@pytest.fixture(scope="module")
def operator(spark, tmp_path_factory):
    """Return a CLI runner for a warehouse with all files loaded and cleaned."""
    runner = CliRunner(spark, tmp_path_factory.mktemp("warehouse"))
    write_landing_files(runner.landing, FIRST_FILES | SECOND_FILES)
    runner.run("load", f"--landing={runner.landing}")
    runner.run("clean")
    return runner


def test_nightly_counts_event_after_late_header_arrives(spark, tmp_path, caplog):
    runner = CliRunner(spark, tmp_path)
    write_landing_files(runner.landing, FIRST_FILES)
    with caplog.at_level(logging.INFO, "lotlake"):
        runner.run("nightly", f"--landing={runner.landing}", run_time=FIRST_NIGHT)
    assert_rows_equal(runner.figure(), expected_metric_rows(1))
    assert {
        "fact_events_src_raw: 3 rows",
        "dim_site_sl: 0 rows",
        "kpi_daily_oos: 1 rows",
    } <= set(caplog.messages)

    write_landing_files(runner.landing, SECOND_FILES)
    runner.run("nightly", f"--landing={runner.landing}")
    runner.run("nightly", f"--landing={runner.landing}", "--resume")
    assert_rows_equal(runner.figure(), expected_metric_rows(2))
    assert_rows_equal(
        runner.warehouse.clean.read(EVENTS.quarantine_table).select(
            "_dq_ts", "_dq_reason"
        ),
        [
            (at(FIRST_NIGHT), "duplicate"),
            (at(FIRST_NIGHT), "fk_missing"),
            (at(SECOND_NIGHT), "duplicate"),
        ],
    )


def test_correction_commands_leave_up_to_date_warehouse_unchanged(operator):
    for command in (
        ["publish", "--by-month"],
        ["replay"],
        ["backfill", "2025-01"],
        ["restate"],
        ["upsert-headers"],
    ):
        operator.run(*command)
    assert_rows_equal(operator.figure(), expected_metric_rows(2))
    assert collect_sorted_rows(
        operator.warehouse.mart.read("fact_batch_quality_events"), "batch_id"
    ) == [("A",), ("B",)]
    assert collect_sorted_rows(
        operator.warehouse.clean.read("batch_header_current"), "batch_id"
    ) == [("A",), ("B",)]


def test_merge_and_stream_write_to_separate_schema(spark, operator):
    schema = unique_name("live")
    operator.run("merge", f"--into={schema}")
    operator.run("stream", "daily-oos", f"--into={schema}")
    target_layer = Layer(spark, schema)
    assert_rows_equal(
        target_layer.read(EVENTS.clean_table).drop("accepted_at"),
        operator.warehouse.clean.read(EVENTS.clean_table),
    )
    assert_rows_equal(target_layer.read("kpi_daily_oos"), expected_metric_rows(2))
    with pytest.raises(SystemExit):
        operator.run("merge", f"--into={operator.warehouse.clean.name}")


def test_refresh_and_keyed_star_schema_match_full_rebuild(spark, operator, capsys):
    schema = unique_name("fresh")
    operator.run("refresh", f"--landing={operator.landing}", f"--into={schema}")
    assert_rows_equal(
        Layer(spark, schema).read("kpi_daily_oos"), expected_metric_rows(2)
    )
    for command in (["repair"], ["withdraw", "never/delivered.csv"], ["publish-keyed"]):
        operator.run(*command)
    operator.run("preview", "mart", "dim_site_members", "--rows=5")
    assert '"member_label":"North plant"' in capsys.readouterr().out


def test_reports_can_be_printed_or_saved(operator, capsys):
    operator.run("audit-landing", f"--landing={operator.landing}")
    assert "2/dim_site.csv" in capsys.readouterr().out
    operator.run("compare-runs", FIRST_NIGHT, "--save")
    changes_df = operator.warehouse.mart.read("report_quarantine_changes")
    assert_rows_equal(changes_df, [(EVENTS.quarantine_table, "duplicate", 1, 0, 0)])
    operator.run("report", "reconciliation", "--save")
    assert set(
        collect_sorted_rows(
            operator.warehouse.mart.read("report_reconciliation"), "is_balanced"
        )
    ) == {(True,)}


def test_all_reports_run_on_stored_tables(operator):
    clean_view = operator.warehouse.clean_view(at(SECOND_NIGHT))
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(
            zip(
                REPORTS,
                pool.map(
                    lambda report: collect_sorted_rows(report(clean_view)),
                    REPORTS.values(),
                ),
            )
        )
    assert results["genealogy"] == [("A", "A", 0, False), ("B", "A", 1, False)]
    assert results["worst_machines"] == [("1", 1, "7", "mixer", 2, 2)]

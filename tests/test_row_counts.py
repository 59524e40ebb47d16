"""Test row counts collected during table writes. All rows are synthetic."""

from datetime import date
from unittest import mock

from pyspark.sql import functions as F

from lotlake.dataset import MID_YEAR, YEAR_END
from lotlake.feeds import EVENTS, FEEDS, HEADERS
from lotlake.plans import nightly
from lotlake.plans.silver import CleaningRun
from lotlake.sources.tables import CountingLayer, Layer, report_counts, row_counts
from tests.raw_tables import InMemoryTables, make_event, header
from tests.support import assert_rows_equal, create_df, settings, unreadable


def test_replaced_table_is_counted_without_a_scan(spark, layer):
    counting_layer = CountingLayer.of(layer)
    df = create_df(
        spark, "a int, fault string", [(1, None), (1, None), (None, None), (2, "odd")]
    )
    counting_layer.replace("whole", df)
    counting_layer.replace("empty", df.limit(0))
    with counting_layer.replacing("passed", df, unless="fault") as rejected_df:
        assert_rows_equal(rejected_df, [(2, "odd")])
    with unreadable(layer.location):
        assert_rows_equal(
            row_counts(counting_layer, ["whole", "empty", "passed"]),
            [("whole", 4), ("empty", 0), ("passed", 3)],
        )


def test_table_is_scanned_when_cached_count_is_stale(spark, layer):
    counting_layer = CountingLayer.of(layer)
    df = create_df(spark, "month date", [(date(2024, 1, 1),)])
    for table in ("appended", "by_month"):
        counting_layer.replace(table, df)
    counting_layer.append("appended", df)
    counting_layer.replace("by_month", df.union(df), F.col("month"))
    assert_rows_equal(
        row_counts(counting_layer, ["appended", "by_month"]),
        [("appended", 2), ("by_month", 2)],
    )


def test_nightly_run_reports_all_counts_without_scanning_replaced_tables(
    spark, tmp_path
):
    warehouse = nightly.Warehouse(
        *(Layer.scratch(spark, name) for name in nightly.Warehouse._fields)
    )
    events = [
        make_event(batch_id, "OOS", "2024-01-01")
        for batch_id in ("A", "A", "UNKNOWN", None)
    ]
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "2"}),
        mock.patch.object(nightly, "report_counts", wraps=report_counts) as report_spy,
    ):
        warehouse.import_history(
            InMemoryTables(
                spark, {HEADERS: [header("A"), header(None)], EVENTS: events}
            )
        )
        CleaningRun(warehouse.raw, warehouse.clean, MID_YEAR).clean_feeds(HEADERS)
        counts = nightly.run_nightly(warehouse, str(tmp_path), YEAR_END).row_counts

    stored_counts = {}
    for layer in warehouse:
        stored_counts |= report_counts(
            row_counts(layer, [table for table in counts if layer.exists(table)])
        )
    assert counts == stored_counts and len(counts) == 26
    assert (
        counts[EVENTS.clean_table],
        counts[EVENTS.quarantine_table],
        counts[HEADERS.quarantine_table],
    ) == (1, 3, 2)

    appended_tables = {
        table for feed in FEEDS for table in (feed.raw_table, feed.quarantine_table)
    }
    scanned_files = [
        path for call in report_spy.call_args_list for path in call.args[0].inputFiles()
    ]
    assert all(appended_tables.intersection(path.split("/")) for path in scanned_files)

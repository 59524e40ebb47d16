"""Streams match the reference SQL when input arrives out of order in three deliveries, with a crash in the second."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotlake.dataset import YEAR_END, clean_view
from lotlake.feeds import EVENTS, HEADERS, QC_TESTS
from lotlake.plans.gold import KPI_TABLE
from lotlake.sources.tables import ParquetFolder
from lotlake.sql_specs import get_query_sql
from lotlake.streaming import monitors, queries
from lotlake.streaming.cleaning import PendingHeaderCleaner, start_cleaning
from lotlake.streaming.runner import StreamRun
from tests.support import (
    assert_rows_equal,
    run_clean_layer_sql,
    connect_duckdb,
    crash_once_after,
    data_dir,
    settings,
)

N_DELIVERIES = 3


class StreamHarness:
    """Expose the sample tables as streams and run a streaming query over all of their deliveries."""

    def __init__(self, spark, layer, folder):
        self.layer = layer
        self.sample = data_dir("sf0.001")
        self.run = StreamRun(str(folder / "progress"), YEAR_END)
        self._folder = folder
        self._deliver(0)
        raw_source = ParquetFolder(spark, str(folder))
        self.streams = {
            feed: raw_source.stream(feed.raw_table)
            for feed in (EVENTS, QC_TESTS, HEADERS)
        }

    def headers(self) -> DataFrame:
        return clean_view(self.layer.spark, self.sample).rows(
            HEADERS, *HEADERS.attributes
        )

    def see_through(
        self, start_query: Callable[[], StreamingQuery], crash_after: str, table: str
    ) -> None:
        start_query().awaitTermination()
        self._deliver(1)
        with crash_once_after(self.layer, crash_after, table), pytest.raises(
            StreamingQueryException, match="staged"
        ):
            start_query().awaitTermination()
        self._deliver(2)
        start_query().awaitTermination()

    def expected(self, query: Callable) -> list[tuple]:
        return connect_duckdb(self.sample).sql(get_query_sql(query)).fetchall()

    def _deliver(self, delivery_index: int) -> None:
        for feed in (EVENTS, QC_TESTS, HEADERS):
            table_dir = self._folder / f"{feed.raw_table}.parquet"
            table_dir.mkdir(exist_ok=True)
            delivery_sql = f"FROM {feed.raw_table} QUALIFY hash(row_number() OVER ()) % {N_DELIVERIES} = {delivery_index}"
            connect_duckdb(self.sample).sql(delivery_sql).write_parquet(
                str(table_dir / f"{delivery_index}.parquet")
            )


@pytest.fixture
def trial(spark, layer, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, layer, tmp_path)


def test_streaming_cleaning_writes_each_row_exactly_once(trial):
    layer = trial.layer
    trial.see_through(
        lambda: start_cleaning(
            EVENTS, trial.streams[EVENTS], trial.headers, layer, trial.run
        ),
        "append_load",
        EVENTS.clean_table,
    )
    clean_df = layer.read(EVENTS.clean_table).drop("accepted_at")
    rejected_df = layer.read(EVENTS.quarantine_table).select(clean_df.columns)
    expected_keys = run_clean_layer_sql(
        trial.sample, "SELECT batch_id, event_type, event_time FROM clean_events"
    )
    assert_rows_equal(clean_df.select(*EVENTS.keys), expected_keys)
    assert_rows_equal(
        clean_df.union(rejected_df),
        run_clean_layer_sql(trial.sample, "FROM events_typed"),
    )


def test_events_stay_pending_until_header_arrives(trial):
    cleaner = PendingHeaderCleaner(EVENTS, trial.layer, trial.run)
    streams = trial.streams[EVENTS], trial.streams[HEADERS]
    trial.see_through(
        lambda: cleaner.start(*streams), "append_load", EVENTS.clean_table
    )
    assert_rows_equal(
        cleaner.status(), trial.expected(queries.stream_events_await_header)
    )


def test_each_failing_qc_result_alerts_exactly_once(trial):
    trial.see_through(
        lambda: monitors.start_limit_alerts(
            trial.streams[QC_TESTS], trial.headers, trial.layer, trial.run
        ),
        "append_load",
        monitors.ALERTS_TABLE,
    )
    assert_rows_equal(
        trial.layer.read(monitors.ALERTS_TABLE),
        trial.expected(queries.stream_qc_limit_alerts),
    )


@pytest.mark.parametrize(
    ("start", "table", "query"),
    [
        (
            monitors.start_batch_status,
            monitors.STATUS_TABLE,
            queries.stream_batch_status,
        ),
        (
            monitors.start_completeness_monitor,
            monitors.COMPLETENESS_TABLE,
            queries.stream_dq_monitor,
        ),
    ],
)
def test_running_aggregates_recover_after_crash(trial, start, table, query):
    trial.see_through(
        lambda: start(trial.streams[EVENTS], trial.layer, trial.run),
        "replace_partitions",
        table,
    )
    assert_rows_equal(trial.layer.read(table), trial.expected(query))

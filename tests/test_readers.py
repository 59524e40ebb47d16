"""Test that read parallelism scales with table size, since a task buffers all of its input for a wide shuffle."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlake.dataset import MID_YEAR, YEAR_END, YEAR_START
from lotlake.feeds import EVENTS, FEEDS, HEADERS, QC_TESTS
from lotlake.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    SORTED_ROWS_SETTING,
    repartition_by_keys,
)
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import FACT_TABLES, publish_fact
from lotlake.plans.silver import CleaningRun
from lotlake.reports.integrity import reconcile_layers
from lotlake.reports.profiles import preview_tables
from lotlake.reports.rejects import delivery_gate
from lotlake.sources.tables import IngestRangeSource, ParquetFolder
from tests.support import collect_sorted_rows, settings

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
ROWS_PER_TASK = 50
N_ROWS = 210 * ROWS_PER_TASK
MAX_ROWS_PER_READ_TASK = 8 * ROWS_PER_TASK
N_BATCHES = 700


@pytest.fixture(autouse=True)
def small_tasks(spark):
    conf_overrides = {
        SORTED_ROWS_SETTING: str(ROWS_PER_TASK),
        HOT_KEY_ROWS_SETTING: "200",
        MIN_PARTITIONS_SETTING: "4",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


class TaskTrackingTables(ParquetFolder):
    """Parquet source that adds a column with the ID of the input partition each row was read from."""

    def __init__(self, spark, path, name="reader"):
        super().__init__(spark, str(path))
        self._name = name

    def read(self, table):
        return super().read(table).withColumn(self._name, F.spark_partition_id())


def generate_synthetic_rows(feed, n_rows, ingest_ts=YEAR_START):
    """Generate synthetic rows for a feed, each with a unique key."""

    def make_key_value(key, index):
        if key == feed.time_column:
            return YEAR_START + timedelta(seconds=index)
        return str(index % N_BATCHES)

    ingest_metadata = {"ingest_ts": ingest_ts, "source_file": "delivery.csv"}
    return [
        {key: make_key_value(key, index) for key in feed.keys} | ingest_metadata
        for index in range(n_rows)
    ]


def write_splittable_tables(output_dir, tables):
    """Write each table as one Parquet file with small row groups so it splits finely. Add headers for all batches."""
    header_tables = dict.fromkeys(
        [HEADERS.raw_table, HEADERS.clean_table],
        generate_synthetic_rows(HEADERS, N_BATCHES),
    )
    for table, rows in (tables | header_tables).items():
        pq.write_table(
            pa.Table.from_pylist(rows),
            output_dir / f"{table}.parquet",
            row_group_size=ROWS_PER_TASK // 2,
        )


def assert_read_partitions_bounded(df, n_rows):
    partition_sizes = [
        size for _, size in collect_sorted_rows(df.groupBy("reader").count())
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) <= MAX_ROWS_PER_READ_TASK


def test_min_read_partitions_increase_only_for_wide_shuffles_and_never_decrease(spark):
    def get_min_partitions_after_shuffle(n_tasks):
        repartition_by_keys(spark.range(1), [F.col("id")], n_tasks)
        return spark.conf.get(MIN_PARTITIONS_SETTING)

    assert [
        get_min_partitions_after_shuffle(n_tasks)
        for n_tasks in (None, 200, 400, 800, 400)
    ] == ["4", "4", "200", "400", "400"]
    spark.conf.unset(MIN_PARTITIONS_SETTING)
    assert get_min_partitions_after_shuffle(8_000) == "4000"


def test_previewed_table_is_fully_written_with_bounded_read_partitions(
    spark, layer, tmp_path
):
    write_splittable_tables(
        tmp_path, {QC_TESTS.raw_table: generate_synthetic_rows(QC_TESTS, N_ROWS)}
    )
    CleaningRun(TaskTrackingTables(spark, tmp_path), layer, YEAR_END).build_facts(
        [QC_TESTS]
    )
    assert (
        preview_tables(layer, [QC_TESTS.clean_table], size=20)
        .select("row_json")
        .distinct()
        .count()
        == 20
    )
    assert_read_partitions_bounded(layer.read(QC_TESTS.clean_table), N_ROWS)


def test_publish_fact_uses_bounded_read_partitions(spark, layer, tmp_path):
    write_splittable_tables(
        tmp_path, {EVENTS.clean_table: generate_synthetic_rows(EVENTS, N_ROWS)}
    )
    publish_fact(TaskTrackingTables(spark, tmp_path), layer, EVENTS)
    assert_read_partitions_bounded(
        layer.read(FACT_TABLES[EVENTS]).selectExpr("fact_reader AS reader"), N_ROWS
    )


def test_layer_built_with_bounded_read_partitions_reconciles_with_raw(
    spark, layer, tmp_path
):
    events = generate_synthetic_rows(EVENTS, N_ROWS)
    write_splittable_tables(
        tmp_path,
        {feed.raw_table: generate_synthetic_rows(feed, 3) for feed in FEEDS}
        | {EVENTS.raw_table: events + events[:9]},
    )
    CleaningRun(TaskTrackingTables(spark, tmp_path), layer, YEAR_END).build_all()
    reconciliation_df = reconcile_layers(
        ParquetFolder(spark, str(tmp_path)), layer, YEAR_END
    )
    assert collect_sorted_rows(reconciliation_df, "is_balanced") == [(True,)] * len(
        FEEDS
    )
    assert_read_partitions_bounded(layer.read(EVENTS.clean_table), N_ROWS)


def test_read_partitions_stay_bounded_on_larger_second_run(spark, layer, tmp_path):
    write_splittable_tables(
        tmp_path,
        {
            EVENTS.raw_table: generate_synthetic_rows(EVENTS, 10) * 2
            + generate_synthetic_rows(EVENTS, N_ROWS, YEAR_END)
        },
    )
    raw = TaskTrackingTables(spark, tmp_path)
    for run_time in (MID_YEAR, YEAR_END):
        CleaningRun(
            IngestRangeSource(raw, until=run_time), layer, run_time
        ).clean_feeds(HEADERS, EVENTS)
    assert collect_sorted_rows(
        layer.read(EVENTS.quarantine_table).groupBy("_dq_ts").count()
    ) == [(MID_YEAR, 10), (YEAR_END, 20)]
    assert_read_partitions_bounded(layer.read(EVENTS.clean_table), N_ROWS)


def test_read_partitions_stay_bounded_with_hot_key(spark, layer, tmp_path):
    events = generate_synthetic_rows(EVENTS, N_ROWS // 2)
    write_splittable_tables(
        tmp_path, {EVENTS.raw_table: events + events[:1] * len(events)}
    )
    CleaningRun(TaskTrackingTables(spark, tmp_path), layer, YEAR_END).build_facts(
        [EVENTS]
    )
    for table in (EVENTS.clean_table, EVENTS.quarantine_table):
        assert_read_partitions_bounded(layer.read(table), len(events))


def test_read_partitions_stay_bounded_for_concurrent_facts_of_different_sizes(
    spark, layer, tmp_path
):
    row_counts = {EVENTS: 2 * N_ROWS, QC_TESTS: N_ROWS}
    write_splittable_tables(
        tmp_path,
        {
            feed.raw_table: generate_synthetic_rows(feed, n_rows)
            for feed, n_rows in row_counts.items()
        },
    )
    CleaningRun(TaskTrackingTables(spark, tmp_path), layer, YEAR_END).build_facts()
    for feed, n_rows in row_counts.items():
        assert_read_partitions_bounded(layer.read(feed.clean_table), n_rows)


def test_delivery_gate_uses_bounded_read_partitions_without_writing_tables(
    spark, tmp_path
):
    write_splittable_tables(
        tmp_path,
        {
            feed.raw_table: generate_synthetic_rows(feed, N_ROWS // 2) * 2
            for feed in (EVENTS, QC_TESTS)
        },
    )
    # Overwrite source_file with the partition ID so the report counts rows per input partition.
    report_df = delivery_gate(
        CleanView(TaskTrackingTables(spark, tmp_path, "source_file"), YEAR_END)
    )
    partition_sizes, duplicate_counts = zip(
        *collect_sorted_rows(report_df, "rows_in", "duplicate_rows")
    )
    assert (sum(partition_sizes), sum(duplicate_counts)) == (2 * N_ROWS, N_ROWS)
    assert max(partition_sizes) <= MAX_ROWS_PER_READ_TASK

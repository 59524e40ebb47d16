from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lotlake.concurrency import run_concurrently
from lotlake.scratch import discarding_snapshots, get_shared_root, snapshot, unique_name
from lotlake.sources.files import Location
from lotlake.sources.quarantine import ensure_timestamp_column, quarantine
from lotlake.sources.tables import Layer, row_counts
from lotlake.sources.upsert import KeyedTable
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    create_df,
    settings,
    unreadable,
)

FIRST_RUN = at("2024-07-01")
SECOND_RUN = at("2025-01-01")
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_replace_overwrites_rows_and_schema(spark, layer):
    layer.replace("things", create_df(spark, "a int", [(1,), (2,)]))
    layer.replace("things", create_df(spark, "b string", []))
    assert layer.read("things").columns == ["b"]
    assert_rows_equal(row_counts(layer, ["things"]), [("things", 0)])


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(spark, layer):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for month in (JANUARY, FEBRUARY):
            layer.replace(
                "months", create_df(spark, "month date", [(month,)]), F.col("month")
            )
    assert_rows_equal(layer.read("months"), [(FEBRUARY,)])


def test_quarantine_is_idempotent_per_run_and_evolves_schema(spark, layer):
    quarantine(layer, "rejects", create_df(spark, "a int", [(1,), (1,)]), FIRST_RUN)
    for _ in range(2):
        quarantine(
            layer,
            "rejects",
            create_df(spark, "b string, a int", [("new", 1)]),
            SECOND_RUN,
        )
    assert_rows_equal(
        layer.read("rejects"),
        [(1, FIRST_RUN, None), (1, FIRST_RUN, None), (1, SECOND_RUN, "new")],
    )


def test_rerun_without_rejects_clears_its_quarantined_rows(spark, layer):
    quarantine(layer, "rejects", create_df(spark, "a int", [(1,)]), FIRST_RUN)
    quarantine(layer, "rejects", create_df(spark, "a int", []), FIRST_RUN)
    assert_rows_equal(layer.read("rejects"), [])


def test_quarantine_without_timestamp_column_is_migrated_in_place(spark, layer):
    ensure_timestamp_column(layer, "rejects")
    layer.replace("rejects", create_df(spark, "a int", [(1,)]))
    old_files = list_data_files(f"{layer.location}/rejects")
    for _ in range(2):
        ensure_timestamp_column(layer, "rejects")
        quarantine(layer, "rejects", create_df(spark, "a int", [(2,)]), FIRST_RUN)
    assert_rows_equal(layer.read("rejects"), [(1, None), (2, FIRST_RUN)])
    assert old_files < list_data_files(f"{layer.location}/rejects")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_missing_from_catalog_are_recovered_from_storage(
    spark, tmp_path, file_format
):
    layer_path = str(tmp_path / "with space")
    original_layer = Layer(spark, unique_name("before"), layer_path, file_format)
    original_layer.append_load("loads", create_df(spark, "a int", [(1,)]), 0)
    original_layer.append_load(
        "loads", create_df(spark, "a int, b string", [(2, "x")]), 1
    )
    original_layer.append_load("no_rows", create_df(spark, "a int", []), 0)
    original_layer.replace("no_months", create_df(spark, "day date", []), F.col("day"))

    reopened_layer = Layer(spark, unique_name("after"), layer_path, file_format)
    assert (
        reopened_layer.read("no_rows").columns,
        reopened_layer.read("no_months").columns,
    ) == (["a"], ["day"])
    assert reopened_layer.last_load("loads") == 1
    reopened_layer.append_load("loads", create_df(spark, "b string", [("y",)]), 2)
    assert_rows_equal(
        reopened_layer.read("loads").select("a", "b"),
        [(1, None), (2, "x"), (None, "y")],
    )


@pytest.mark.parametrize("month", [None, "month"])
def test_failed_replace_preserves_published_rows_across_sessions(
    spark, tmp_path, month
):
    layer = Layer(spark, unique_name("before"), str(tmp_path))
    month = month and F.col(month)
    for published_month in (JANUARY, FEBRUARY):
        df = create_df(spark, "month date", [(published_month,)])
        layer.replace("things", df, month)
        failing_df = df.repartition(2).select(
            F.concat("month", F.lit("?")).cast("date").alias("month")
        )
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            layer.replace("things", failing_df, month)
        assert_rows_equal(layer.read("things"), [(published_month,)])
        assert_rows_equal(
            Layer(spark, unique_name("after"), str(tmp_path)).read("things"),
            [(published_month,)],
        )


def test_replace_can_read_from_its_target_table(spark, layer):
    layer.replace("things", create_df(spark, "a int", [(1,)]))
    for _ in range(2):
        layer.replace("things", layer.read("things").withColumn("a", F.col("a") + 1))
    assert_rows_equal(layer.read("things"), [(3,)])


def test_rejected_rows_are_never_published(spark, tmp_path):
    layer = Layer(spark, unique_name("before"), str(tmp_path))
    schema = "a int, why string"
    for input_rows, expected_rows in (
        ([(1, None), (2, "odd")], [(1,)]),
        ([(2, "odd")], []),
    ):
        with layer.replacing(
            "things", create_df(spark, schema, input_rows), unless="why"
        ) as rejected_df:
            assert_rows_equal(rejected_df, [(2, "odd")])
        with pytest.raises(ZeroDivisionError), layer.replacing(
            "things", create_df(spark, schema, [(9, None)]), "why"
        ):
            raise ZeroDivisionError
        assert_rows_equal(layer.read("things"), expected_rows)
        assert_rows_equal(
            Layer(spark, unique_name("after"), str(tmp_path)).read("things"),
            expected_rows,
        )


def test_upsert_reads_and_rewrites_only_affected_month_partitions(spark, layer):
    schema = "key int, month date, value string"
    table = KeyedTable(layer, "keyed", ["key", "month"], F.col("month"))
    table.upsert(
        create_df(
            spark,
            schema,
            [(1, JANUARY, "kept"), (None, FEBRUARY, "old"), (2, FEBRUARY, "kept")],
        )
    )
    january_files = list_data_files(f"{layer.location}/keyed/_month={JANUARY}")

    changes = [(None, FEBRUARY, "changed"), (3, MARCH, "new")]
    with unreadable(f"{layer.location}/keyed/_month={JANUARY}"):
        for _ in range(2):
            table.upsert(create_df(spark, schema, changes))
    assert_rows_equal(
        table.read(), [(1, JANUARY, "kept"), (2, FEBRUARY, "kept"), *changes]
    )
    assert january_files and january_files == list_data_files(
        f"{layer.location}/keyed/_month={JANUARY}"
    )


def test_upsert_without_month_rewrites_only_affected_bucket(spark, layer):
    table = KeyedTable(layer, "keyed", ["key"], buckets=4)
    schema = "key int, value string"
    table.upsert(create_df(spark, schema, [(key, "old") for key in (None, *range(20))]))
    old_files = list_data_files(f"{layer.location}/keyed")
    table.upsert(create_df(spark, schema, [(None, "changed")]))
    assert_rows_equal(
        table.read(), [(None, "changed"), *((key, "old") for key in range(20))]
    )
    assert (
        len(old_files),
        len(old_files & list_data_files(f"{layer.location}/keyed")),
    ) == (4, 3)


def test_upsert_requires_partitioning_derived_from_key(spark, layer):
    df = create_df(spark, "key int, month date", [(1, JANUARY)])
    layer.replace("plain", df)
    with pytest.raises(ValueError, match="not partitioned"):
        KeyedTable(layer, "plain", ["key", "month"], F.col("month")).upsert(df)
    with pytest.raises(AnalysisException, match="month"):
        KeyedTable(layer, "keyed", ["key"], F.col("month")).upsert(df)


def test_create_text_never_overwrites_existing_file(spark, tmp_path):
    text_file = Location(spark, str(tmp_path)) / "note"
    text_file.create_text("50 µg")
    with pytest.raises(FileExistsError):
        text_file.create_text("other")
    assert text_file.read_text() == "50 µg"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_snapshots_created_in_context_are_deleted_on_exit(spark):
    outer_snapshot = snapshot(spark.range(1))
    with discarding_snapshots(spark):
        snapshot_file, *_ = run_concurrently(
            spark, {"step": lambda: snapshot(outer_snapshot)}
        )["step"].inputFiles()
        assert Location(spark, snapshot_file).exists()
    assert not Location(spark, snapshot_file).exists()
    assert_rows_equal(outer_snapshot, [(0,)])


def test_all_steps_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ExceptionGroup, match="broken"):
        run_concurrently(
            spark, {"broken": lambda: 1 / 0, "sound": lambda: finished.append(True)}
        )
    assert finished

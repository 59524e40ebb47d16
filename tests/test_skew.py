"""Skew handling with one key in a third of the rows: results are unchanged and the hot key is split across tasks."""

import pytest
from pyspark.sql import functions as F

from lotlake.dataset import YEAR_END
from lotlake.feeds import EVENTS
from lotlake.operators import joins
from lotlake.operators.checks import ForeignKey, Unique, run_checks
from lotlake.operators.dedup import flag_duplicates
from lotlake.operators.joins import (
    join_many_to_many,
    join_on,
    look_up,
    flag_matches,
    narrow_to_hashes,
)
from lotlake.operators.series import SUM, apply_per_series
from lotlake.operators.skew import (
    SORTED_BYTES_SETTING,
    SORTED_ROWS_SETTING,
    plan_salting,
    split_hot_keys,
)
from lotlake.plans.cleaning import feed_checks
from lotlake.plans.gold import build_batch_fact
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    get_max_and_median_task_rows,
    collect_sorted_rows,
    settings,
)

N_ROWS = 240_000
HOT_KEY_ROWS = N_ROWS // 3
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROWS_PER_TASK = 5_000
SORT_ROW_LIMIT_CONF = NO_BROADCAST_CONF | {SORTED_ROWS_SETTING: str(ROWS_PER_TASK)}
NOTE_BYTES = 400
SORT_BYTE_LIMIT_CONF = NO_BROADCAST_CONF | {
    SORTED_BYTES_SETTING: str(ROWS_PER_TASK * NOTE_BYTES)
}


@pytest.fixture
def skewed(spark):
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def get_max_task_rows(df):
    return max(count for _, count in collect_sorted_rows(df.groupBy("task").count()))


def with_partition_id(df):
    return df.withColumn("task", F.spark_partition_id())


def events_with_notes(skewed, note_template):
    events = skewed.selectExpr(
        "string(key) AS batch_id",
        "if(id % 60 = 0, 'OOS', 'IPC') AS event_type",
        "timestamp_seconds(id) AS event_time",
    )
    return events.withColumn(
        "event_note", F.expr(note_template.format(f"rpad(batch_id, {NOTE_BYTES}, '.')"))
    )


def test_only_the_dominant_key_is_hot(skewed):
    non_hot_df, hot_df, _ = split_hot_keys(skewed, ["key"])
    assert_rows_equal(hot_df.groupBy("key").count(), [(0, HOT_KEY_ROWS)])
    assert non_hot_df.count() == N_ROWS - HOT_KEY_ROWS
    assert split_hot_keys(skewed, ["id"]).hot is None


def test_flag_duplicates_distributes_hot_key_across_tasks(skewed):
    flagged_df = with_partition_id(flag_duplicates(skewed, ["key"], "is_later")).filter(
        "key = 0"
    )
    assert collect_sorted_rows(flagged_df.filter("NOT is_later"), "id") == [(0,)]
    assert get_max_task_rows(flagged_df.filter("is_later")) <= HOT_KEY_ROWS / 4


def test_running_total_distributes_hot_key_across_tasks(skewed):
    def add_running_count(df, series):
        return series.running(df, ["id"], "place", SUM, F.lit(1))

    numbered_df = with_partition_id(
        apply_per_series(skewed, ["key"], add_running_count)
    ).filter("key = 0 AND place = id / 3 + 1")
    assert numbered_df.count() == HOT_KEY_ROWS
    assert get_max_task_rows(numbered_df) <= HOT_KEY_ROWS / 3


def test_lookup_never_broadcasts_fact_table(spark):
    facts = create_df(spark, "id bigint", [(1,), (1,), (-1,), (None,)])
    matched_df = look_up(
        facts, spark.range(1_000).withColumn("double", F.col("id") * 2), "id"
    )
    assert_rows_equal(matched_df, [(1, 2), (1, 2)])
    assert "LeftOuter, BuildRight" in get_executed_plan(matched_df)


def test_aqe_skew_join_splits_unsalted_hot_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    df = skewed.withColumn("payload", F.sha2(F.col("id").cast("string"), 256))
    with settings(spark, skew_join_conf | NO_BROADCAST_CONF):
        assert "skew=true" in get_executed_plan(
            flag_matches(df, spark.range(1, 100).toDF("key"), ["key"], "is_known")
        )


def test_foreign_key_check_distributes_valid_hot_key_rows(spark, skewed):
    with settings(spark, MANY_PARTITIONS_CONF):
        tagged_df = (
            ForeignKey("key", spark.range(N_ROWS), key="id").split(skewed).tagged
        )
        max_rows, median_rows = get_max_and_median_task_rows(
            tagged_df.filter("_dq_reason IS NULL")
        )
    assert max_rows <= 2 * median_rows


def test_skewed_fact_table_is_shuffled_once_and_evenly(spark, skewed):
    event_time = F.timestamp_seconds("id").alias("event_time")
    events = skewed.select(
        F.col("key").cast("string").alias("batch_id"),
        F.lit("IPC").alias("event_type"),
        event_time,
    )
    headers = spark.range(N_ROWS).select(
        F.col("id").cast("string").alias("batch_id"), F.col("id").alias("site_id")
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        valid_df = run_checks(events, feed_checks(EVENTS, YEAR_END, headers)).good
        fact_plan = get_executed_plan(valid_df).split("Range (")[0]
        assert fact_plan.count("Exchange") == fact_plan.count("Sort [") == 1
        for df in (valid_df, build_batch_fact(headers, events)):
            max_rows, median_rows = get_max_and_median_task_rows(df)
            assert max_rows <= 2 * median_rows


@pytest.mark.parametrize("n_rows", [N_ROWS // 2, N_ROWS])
def test_task_size_stays_bounded_as_fact_table_grows(spark, skewed, n_rows):
    events = skewed.filter(F.col("id") < n_rows).selectExpr(
        "string(key) AS batch_id",
        "'IPC' AS event_type",
        "timestamp_seconds(id) AS event_time",
    )
    headers = spark.range(n_rows).selectExpr("string(id) AS batch_id", "id AS site_id")
    with settings(spark, SORT_ROW_LIMIT_CONF):
        valid_df = run_checks(events, feed_checks(EVENTS, YEAR_END, headers)).good
        for df in (
            valid_df,
            build_batch_fact(headers, events),
            Unique(["batch_id"]).split(headers).good,
        ):
            assert df.count() == n_rows
            assert get_max_task_rows(with_partition_id(df)) <= 2 * ROWS_PER_TASK


def test_checks_on_large_fact_table_do_not_broadcast_header_keys(spark, skewed):
    events = skewed.selectExpr(
        "string(key) AS batch_id",
        "'IPC' AS event_type",
        "timestamp_seconds(id) AS event_time",
    )
    headers = spark.range(N_ROWS).filter("id != 1").selectExpr("string(id) AS batch_id")
    with settings(spark, {SORTED_ROWS_SETTING: str(ROWS_PER_TASK)}):
        rejected_df = run_checks(
            events, feed_checks(EVENTS, YEAR_END, headers)
        ).bad_with_reason
        assert collect_sorted_rows(rejected_df, "batch_id", "_dq_reason") == [
            ("1", "fk_missing")
        ]
        plan = get_executed_plan(rejected_df)
    fact_plan = plan.split("Range (")[0]
    assert "Broadcast" not in plan
    assert fact_plan.count("Exchange") == fact_plan.count("Sort [") == 1


@pytest.mark.parametrize("note", ["{}", "array({}, null)"])
def test_checks_bound_task_size_for_wide_rows(spark, skewed, note):
    events = events_with_notes(skewed, note)
    headers = spark.range(N_ROWS).selectExpr("string(id) AS batch_id")
    with settings(spark, SORT_BYTE_LIMIT_CONF):
        for checks in (feed_checks(EVENTS, YEAR_END, headers), [Unique(EVENTS.keys)]):
            task_sizes = [
                size
                for _, size in collect_sorted_rows(
                    with_partition_id(run_checks(events, checks).good)
                    .groupBy("task")
                    .count()
                )
            ]
            assert sum(task_sizes) == N_ROWS and max(task_sizes) <= 2 * ROWS_PER_TASK


def test_header_join_bounds_task_size_for_wide_rows(spark, skewed):
    headers = spark.range(N_ROWS).selectExpr("string(id) AS batch_id", "id AS site_id")
    with settings(spark, SORT_BYTE_LIMIT_CONF):
        fact_df = build_batch_fact(headers, events_with_notes(skewed, "{}"))
        assert fact_df.count() == N_ROWS
        assert get_max_task_rows(with_partition_id(fact_df)) <= 2 * ROWS_PER_TASK


def test_salts_every_key_exceeding_task_row_limit(spark):
    df = spark.range(N_ROWS, numPartitions=8).selectExpr("id % 30 AS key")
    with settings(spark, SORT_ROW_LIMIT_CONF):
        assert len(plan_salting(df, F.col("key")).salts) == 30


def test_small_change_set_does_not_shuffle_history(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        filtered_df = narrow_to_hashes(
            skewed,
            F.xxhash64("id"),
            spark.range(7, 9).select(F.xxhash64("id")),
            n_wanted=2,
        )
        assert_rows_equal(filtered_df, [(7, 7), (8, 8)])
        assert "hashpartitioning" not in get_executed_plan(filtered_df)


def test_large_change_set_bounds_history_rows_sorted_per_task(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_HASHES", 0)
    history = spark.range(N_ROWS, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    changed_hashes = spark.range(N_ROWS).filter("id != 1").select(F.xxhash64("id"))
    with settings(spark, SORT_ROW_LIMIT_CONF):
        filtered_df = narrow_to_hashes(
            history, F.xxhash64("key"), changed_hashes, n_wanted=N_ROWS - 1
        )
        assert filtered_df.columns == ["key"] and filtered_df.count() == N_ROWS - 1
        assert get_max_task_rows(with_partition_id(filtered_df)) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_use_requested_task_count(spark, how):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = with_partition_id(
            join_on(spark.range(2_000), spark.range(1_000), "id", how, tasks=20)
        )
        assert (
            joined_df.count() == 1_000
            and joined_df.select("task").distinct().count() == 20
        )
        plan = get_executed_plan(joined_df)
        assert plan.index("SortMergeJoin") < plan.index("Exchange")


def test_rejected_duplicates_stay_distributed_after_foreign_key_check(spark, skewed):
    checks = [Unique(["key"]), ForeignKey("key", spark.range(N_ROWS), key="id")]
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        duplicates = with_partition_id(run_checks(skewed, checks).bad)
        assert duplicates.count() == HOT_KEY_ROWS - 1
        assert get_max_task_rows(duplicates) <= HOT_KEY_ROWS / 2


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left = create_df(
        spark,
        "key string, a int",
        [*(("hot", n) for n in range(60)), ("one", 1), ("none", 2), (None, 3)],
    )
    right = create_df(
        spark,
        "key string, b int",
        [*(("hot", n) for n in range(50)), ("one", 1), (None, 3)],
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_many_to_many(left, right, "key", pairs_per_task=100)
        assert_rows_equal(joined_df, left.join(right, "key", "left"))
        assert get_max_task_rows(with_partition_id(joined_df)) <= 60 * 50 / 2


def test_null_safe_join_is_opt_in(spark):
    left = create_df(spark, "key int, a int", [(None, 1), (1, 2)])
    right = create_df(spark, "key bigint, b int", [(None, 3)])
    assert_rows_equal(join_on(left, right, "key"), [])
    assert_rows_equal(
        join_on(left, right, "key", "left", nulls_match=True),
        [(None, 1, 3), (1, 2, None)],
    )


def test_join_error_lists_conflicting_columns(spark):
    df = create_df(spark, "key int, site_id int", [])
    with pytest.raises(ValueError, match="site_id"):
        join_on(df, df, "key")

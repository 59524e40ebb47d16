from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotlake.operators.checks import (
    ForeignKey,
    NotFuture,
    NotSeen,
    NotNull,
    Unique,
    filter_valid_rows,
    run_checks,
)
from lotlake.operators.dedup import get_required_columns, last_per_key
from lotlake.operators.union import union_by_name
from tests.support import (
    assert_rows_equal,
    at,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)

RUN_TIME = at("2025-01-01")


def test_not_null_rejects_nulls_but_not_blanks(spark):
    df = create_df(
        spark,
        "a string, b int, c int",
        [("", 1, None), ("n/a", 2, 2), (None, 3, 3), ("x", None, 4)],
    )
    valid_df, invalid_df = NotNull(["a", "b"]).split(df)
    assert_rows_equal(valid_df, [("", 1, None), ("n/a", 2, 2)])
    assert_rows_equal(invalid_df, [(None, 3, 3), ("x", None, 4)])


def test_not_null_without_columns_accepts_all_rows(spark):
    assert_rows_equal(
        NotNull([]).split(create_df(spark, "a int", [(None,)])).good, [(None,)]
    )


def test_unique_keeps_first_row_by_ingest_ts_then_source_file_then_other_columns(
    spark, either_route
):
    early, late = at("2024-01-01"), at("2024-01-02")
    first_rows = [("k", None, early, "a"), ("K", 1, late, "z"), (None, 5, early, "a")]
    duplicates = [
        ("k", None, early, "a"),
        ("k", 1, early, "a"),
        ("k", None, early, "b"),
        ("k", None, late, "A"),
    ]
    duplicates.append((None, 6, early, "a"))
    df = create_df(
        spark,
        "key string, value int, ingest_ts timestamp, source_file string",
        duplicates + first_rows,
    )
    valid_df, invalid_df = Unique(["key"]).split(df)
    assert_rows_equal(valid_df, first_rows)
    assert_rows_equal(invalid_df, duplicates)
    assert_rows_equal(Unique(["key"]).keep(df), first_rows)


def test_unique_supports_map_columns_and_dotted_names(spark):
    df = create_df(
        spark, "`the.key` int, tags map<string,int>", [(1, {"a": 2}), (1, {"a": 1})]
    )
    check = Unique(["the.key"])
    assert (
        collect_sorted_rows(check.split(df).good)
        == collect_sorted_rows(check.keep(df))
        == [(1, [("a", 1)])]
    )


def test_last_per_key_keeps_latest_row_including_nulls(spark):
    df = create_df(
        spark, "key int, value string, version int", [(1, "old", 1), (1, None, 2)]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["version"], since=F.min("version")),
        [(1, None, 2, 1)],
    )


def test_required_columns_exclude_tiebreakers_after_requested_columns():
    columns = ["key", "a", "b", "c", "ingest_ts", "source_file"]
    assert get_required_columns(columns, ["key"], []) == ["key"]
    assert get_required_columns(columns, ["key"], ["b"]) == [
        "key",
        "a",
        "b",
        "ingest_ts",
        "source_file",
    ]


def test_not_future_rejects_only_parseable_timestamps_after_run_time(spark):
    valid_rows = [
        ("2025-01-01 00:00:00",),
        ("2025-01-01T05:00:00+05:30",),
        ("soon",),
        (None,),
    ]
    future_rows = [("2025-01-01 00:00:00.000001",), ("2024-12-31T23:00:00-02:00",)]
    valid_df, invalid_df = NotFuture("time", RUN_TIME).split(
        create_df(spark, "time string", valid_rows + future_rows)
    )
    assert_rows_equal(valid_df, valid_rows)
    assert_rows_equal(invalid_df, future_rows)


def test_foreign_key_ignores_duplicate_and_null_dimension_keys(spark):
    dim_df = create_df(
        spark,
        "id string, ref string",
        [("1", "x"), ("1", "y"), (None, "z"), ("two", "z")],
    )
    df = create_df(spark, "ref bigint", [(1,), (1,), (2,), (None,)])
    valid_df, invalid_df = ForeignKey("ref", dim_df, key="id").split(df)
    assert_rows_equal(valid_df, [(1,), (1,), (None,)])
    assert_rows_equal(invalid_df, [(2,)])


@pytest.mark.parametrize("decimal", ["decimal(20,0)", "decimal(38,21)"])
def test_bigint_and_decimal_keep_precision_in_foreign_key_and_union(spark, decimal):
    dim_df = create_df(spark, f"id {decimal}", [(Decimal(2**53),)])
    df = create_df(spark, "id bigint", [(2**53 + 1,)])
    assert_rows_equal(ForeignKey("id", dim_df).split(df).bad, [(2**53 + 1,)])
    assert_rows_equal(
        ForeignKey("id", dim_df).keep(df.selectExpr("id - 1 AS id")), [(2**53,)]
    )
    assert [
        int(value) for (value,) in collect_sorted_rows(union_by_name([df, dim_df]))
    ] == [2**53, 2**53 + 1]


def test_date_matches_utc_midnight_regardless_of_session_time_zone(spark):
    kolkata_session = spark.newSession()
    kolkata_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    dates_df = create_df(
        kolkata_session, "day date", [(date(2024, 1, 1),), (date(2024, 1, 2),)]
    )
    timestamps_df = create_df(
        kolkata_session,
        "day timestamp",
        [(at("2024-01-01"),), (at("2024-01-02 00:00:01"),)],
    )
    assert_rows_equal(
        ForeignKey("day", timestamps_df).split(dates_df).good, [(date(2024, 1, 1),)]
    )
    expected = [(at("2024-01-01"),), (at("2024-01-02"),), (at("2024-01-02 00:00:01"),)]
    assert_rows_equal(union_by_name([dates_df, timestamps_df]).distinct(), expected)


def test_order_by_is_case_insensitive_and_rejects_unknown_columns(spark):
    df = create_df(
        spark, "key int, value string, version int", [(1, "a", 2), (1, "z", 1)]
    )
    assert_rows_equal(
        Unique(["key"], order_by=["VERSION"]).split(df).good, [(1, "z", 1)]
    )
    for apply_check in (
        Unique(["key"], order_by=["revision"]).split,
        Unique(["key"], order_by=["revision"]).keep,
    ):
        with pytest.raises(ValueError, match="revision"):
            apply_check(df)


def test_stored_check_result_is_read_with_partition_pruning(spark):
    result = (
        NotNull(["a"])
        .split(create_df(spark, "a int, b int", [(1, 1), (None, 2)]))
        .stored()
    )
    assert (
        collect_sorted_rows(result.good),
        collect_sorted_rows(result.bad_with_reason),
    ) == ([(1, 1)], [(None, 2, "not_null")])
    assert "PartitionFilters: [isnull(_dq_reason" in get_executed_plan(result.good)


def test_not_seen_flags_previously_loaded_keys_as_duplicates(spark):
    result = NotSeen(["key"], create_df(spark, "key int", [(1,), (1,)])).split(
        create_df(spark, "key int", [(1,), (2,)])
    )
    assert_rows_equal(result.tagged, [(1, "duplicate"), (2, None)])


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="reserved"):
        NotNull(["a"]).split(create_df(spark, "a int, _DQ_flag int", []))
    with pytest.raises(ValueError, match="at least one key"):
        Unique([])
    with pytest.raises(ValueError, match="at least one DataFrame"):
        union_by_name([])


def test_chained_checks_use_one_scan_and_one_window(spark, tmp_path):
    create_df(spark, "key int, day date", [(1, date(2024, 1, 1))]).write.parquet(
        str(tmp_path / "rows")
    )
    dim_df = create_df(spark, "key int", [(1,)])
    checks = [
        NotNull(["key"]),
        Unique(["key"]),
        NotFuture("day", RUN_TIME),
        ForeignKey("key", dim_df),
    ]
    plan = get_executed_plan(
        run_checks(spark.read.parquet(str(tmp_path / "rows")), checks).tagged
    )
    assert (plan.count("FileScan"), plan.count("Window ")) == (1, 1)


def compute_expected_tags(rows, reasons):
    """Tag each (key, day, ref) row with its first failing check in ``reasons`` order, or None if all pass."""
    seen = set()

    def is_duplicate(key):
        was_seen = key in seen
        seen.add(key)
        return was_seen

    fails_check = {
        "not_null": lambda key, day, ref: day is None,
        "duplicate": lambda key, day, ref: is_duplicate(key),
        "future": lambda key, day, ref: day is not None and day > RUN_TIME.date(),
        "fk_missing": lambda key, day, ref: ref not in (None, 2),
    }
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [
        (*row, next((reason for reason in reasons if fails_check[reason](*row)), None))
        for row in sorted_rows
    ]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([None, "a", "A", "a "]),
            st.sampled_from(
                [None, date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
            ),
            st.sampled_from([None, 1, 2]),
        ),
        min_size=20,
    ),
    reasons=st.permutations(["not_null", "duplicate", "future", "fk_missing"]),
)
def test_chained_checks_match_reference_implementation_in_any_order(
    spark, either_route, rows, reasons
):
    dim_df = create_df(spark, "ref int", [(2,), (2,), (None,)])
    checks = [
        NotNull(["day"]),
        Unique(["key"]),
        NotFuture("day", RUN_TIME),
        ForeignKey("ref", dim_df),
    ]
    checks.sort(key=lambda check: reasons.index(check.reason))
    df = create_df(spark, "key string, day date, ref int", rows)
    expected = compute_expected_tags(rows, reasons)
    assert_rows_equal(run_checks(df, checks).tagged, expected)
    assert_rows_equal(
        filter_valid_rows(df, checks), [row[:-1] for row in expected if row[-1] is None]
    )


def test_foreign_key_within_dedup_key_respects_check_order(spark, either_route):
    hot_key_rows = [("hot", 0, "duplicate")] * 30
    tagged = [
        ("hot", 0, None),
        ("hot", 1, None),
        (None, 1, None),
        ("lost", 1, "fk_missing"),
        ("lost", 1, "duplicate"),
    ]
    df = create_df(
        spark,
        "ref string, number int",
        [row[:2] for row in [*hot_key_rows, *tagged, ("lost", None)]],
    )
    dim_df = create_df(spark, "ref string", [("hot",), ("hot",), (None,)])
    checks = [Unique(["ref", "number"]), NotNull(["number"]), ForeignKey("ref", dim_df)]
    assert_rows_equal(
        run_checks(df, checks).tagged,
        [*hot_key_rows, *tagged, ("lost", None, "not_null")],
    )


def test_union_by_name_fills_missing_columns_and_widens_conflicting_types(spark):
    first_df = create_df(spark, "id bigint, size int, only_first string", [(1, 2, "x")])
    second_df = create_df(spark, "size double, id string", [(0.5, "LOT-1")])
    assert_rows_equal(
        union_by_name([first_df, second_df, first_df]),
        [("1", 2.0, "x"), ("1", 2.0, "x"), ("LOT-1", 0.5, None)],
    )

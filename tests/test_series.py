"""Test the time series, quantile, ancestry and sampling operators against brute-force results."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lotlake.operators.ancestry import find_nearest_marked_ancestor
from lotlake.operators.quantiles import (
    compute_medians,
    percentile_position,
    compute_order_statistics,
)
from lotlake.operators.sampling import sample_per_stratum
from lotlake.operators.timeline import (
    fill_missing_days,
    join_asof_forward,
    with_session_start,
)
from tests.support import assert_rows_equal, at, create_df, collect_sorted_rows


def at_minute(minute):
    return at("2024-01-01") + timedelta(minutes=minute)


def test_sessions_split_only_when_gap_is_exceeded(spark, either_route):
    start_by_minute = {
        0: 0,
        30: 0,
        60: 0,
        91: 91,
        92: 91,
        100: 91,
        110: 91,
        140: 91,
        500: 500,
    }
    expected = [
        (key, at_minute(minute), at_minute(start))
        for key in ("a", None)
        for minute, start in start_by_minute.items()
    ]
    expected.append(("b", at_minute(45), at_minute(45)))
    df = create_df(spark, "key string, time timestamp", [row[:2] for row in expected])
    assert_rows_equal(
        with_session_start(df, ["key"], "time", timedelta(minutes=30), "start"),
        expected,
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_forward_asof_join_matches_earliest_following_row(
    spark, either_route, inclusive
):
    rng = random.Random(2)
    left_rows = [(rng.choice("aaabc"), rng.randrange(30), i) for i in range(50)]
    right_rows = sorted({(rng.choice("aaab"), rng.randrange(25)) for _ in range(25)})

    def find_next_match(key, time):
        candidate_times = [
            t
            for k, t in right_rows
            if k == key and (t >= time if inclusive else t > time)
        ]
        return (
            (min(candidate_times), f"{key}{min(candidate_times)}")
            if candidate_times
            else (None, None)
        )

    right_df = create_df(
        spark,
        "key string, offered int, label string",
        [(k, t, f"{k}{t}") for k, t in right_rows],
    )
    left_df = create_df(spark, "key string, time int, number int", left_rows)
    joined_df = join_asof_forward(
        left_df, right_df, ["key"], "time", "offered", inclusive=inclusive
    )
    assert_rows_equal(
        joined_df, [(*row, *find_next_match(*row[:2])) for row in left_rows]
    )


def test_missing_days_are_filled_with_zero(spark):
    input_rows = [
        (None, date(2024, 2, 28), 3),
        (None, date(2024, 3, 1), 1),
        (7, date(2024, 5, 5), 2),
    ]
    filled_df = fill_missing_days(
        create_df(spark, "site int, day date, n int", input_rows), ["site"], "day", "n"
    )
    assert_rows_equal(filled_df, [*input_rows, (None, date(2024, 2, 29), 0)])


def test_quantiles_are_exact(spark, either_route):
    rng = random.Random(3)
    group_sizes = {"a": 100, None: 7, "c": 2}
    groups = {
        key: sorted(rng.randrange(40) for _ in range(size))
        for key, size in group_sizes.items()
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_df(
        spark, "key string, value int", [*rows, ("a", None), ("no values", None)]
    )

    expected_p95 = [
        (key, group[math.ceil(len(group) * 95 / 100) - 1])
        for key, group in groups.items()
    ]
    assert_rows_equal(
        compute_order_statistics(
            df, ["key"], "value", {"p95": percentile_position(95)}
        ),
        [*expected_p95, ("no values", None)],
    )
    expected_medians = [
        (key, int(key == "a"), float(statistics.median(group)))
        for key, group in groups.items()
    ]
    assert_rows_equal(
        compute_medians(df, ["key"], "value", nulls=F.isnull("value")),
        [*expected_medians, ("no values", 1, None)],
    )


def test_ancestor_search_handles_any_depth_and_terminates_on_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        0: None,
        100: 101,
        101: 100,
        102: 100,
        103: 103,
        104: 999,
    }
    parents |= {200: 201, 201: 202, 202: 200, 203: 200}
    marked = {0, 3, 202}

    def find_expected_ancestor(start):
        node, depth = start, 0
        while node in parents and node not in marked and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (start, node, depth) if node in marked else None

    nodes_df = create_df(
        spark,
        "node int, parent int, marked boolean",
        [(n, p, n in marked) for n, p in parents.items()],
    )
    assert_rows_equal(
        find_nearest_marked_ancestor(nodes_df),
        filter(None, map(find_expected_ancestor, parents)),
    )


def test_sample_is_deterministic_per_seed_regardless_of_row_order(spark):
    population = [*(("large", i) for i in range(200)), (None, 1), (None, 1)]

    def draw_sample(rows, seed):
        return collect_sorted_rows(
            sample_per_stratum(
                create_df(spark, "stratum string, value int", rows),
                ["stratum"],
                5,
                seed,
            )
        )

    sample = draw_sample(population, seed=1)
    assert sample[:2] == [(None, 1, 2, 1), (None, 2, 2, 1)]
    assert [row[:3] for row in sample[2:]] == [
        ("large", sample_no, 200) for sample_no in range(1, 6)
    ]
    assert len({row[3] for row in sample[2:]}) == 5
    assert (
        sample
        == draw_sample(population[::-1], seed=1)
        != draw_sample(population, seed=2)
    )


def test_duplicate_and_distinct_rows_have_equal_sampling_probability(spark):
    n_strata = 500
    values = [0] * 10 + list(range(1, 11))
    df = create_df(
        spark,
        "stratum int, value int",
        [(stratum, value) for stratum in range(n_strata) for value in values],
    )
    sampled_counts = Counter(
        value
        for (value,) in collect_sorted_rows(
            sample_per_stratum(df, ["stratum"], 4, seed=0), "value"
        )
    )
    assert sampled_counts[0] == pytest.approx(n_strata * 4 / 2, rel=0.08)
    assert all(
        sampled_counts[value] == pytest.approx(n_strata * 4 / 20, rel=0.35)
        for value in range(1, 11)
    )

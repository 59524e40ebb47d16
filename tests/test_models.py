"""Test the models against brute-force results, holdout accuracy and injected effects."""

import random
from collections import Counter
from datetime import date, timedelta
from unittest import mock

import numpy as np
import pytest

from lotlake.dataset import END_OF_SEPTEMBER
from lotlake.feeds import EVENTS, HEADERS, QC_TESTS
from lotlake.models import forecast, lab_profiles, queries, rejection, root_causes
from lotlake.models.queries import FIRST_DECEMBER_WEEK
from tests.raw_tables import make_event, header, make_lab_result, make_clean_view
from tests.support import (
    assert_rows_equal,
    at,
    run_clean_layer_sql,
    data_dir,
    create_df,
    collect_sorted_rows,
)

CELL_COUNTS_SCHEMA = "site_id int, product_id int, equipment_id int, event_count bigint, oos_count bigint"
PROFILE_SCHEMA = (
    "batch_id string, assay double, total_impurities double, water_content double"
)


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def true_profiles(sample):
    medians = ", ".join(
        f"median(result_value) FILTER (test_name = '{name}')"
        for name in lab_profiles.ROUTINE_TESTS
    )
    rows = run_clean_layer_sql(
        sample, f"SELECT batch_id, {medians} FROM clean_tests GROUP BY batch_id"
    )
    return [row for row in rows if None not in row]


def test_anomaly_scores_are_mahalanobis_distances(spark, sample, true_profiles):
    points = np.array([row[1:] for row in true_profiles])
    centered = points - points.mean(axis=0)
    distances = (
        (centered @ np.linalg.inv(np.cov(points.T)) * centered).sum(axis=1).tolist()
    )
    expected = [
        (row[0], distance, distance > 16.27)
        for row, distance in zip(true_profiles, distances)
    ]
    assert_rows_equal(queries.batch_anomaly_scores(spark, sample), expected)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1.0, 2.0, 4.0), (2.0, 1.0, 0.0), (5.0, 5.0, 1.0)],
        [(float(n), float(n * n), 0.1) for n in range(6)],
        [(float(n), float(n * n), 0.1 * n + 0.3 * n * n) for n in range(6)],
    ],
    ids=["none", "too few", "constant", "collinear"],
)
def test_degenerate_profiles_get_null_scores(spark, points):
    profiles_df = create_df(
        spark, PROFILE_SCHEMA, [(str(i), *point) for i, point in enumerate(points)]
    )
    assert_rows_equal(
        lab_profiles.compute_anomaly_scores(profiles_df).drop("batch_id"),
        [(None, False)] * len(points),
    )


def test_clusters_converge_and_match_or_beat_quadrant_baseline(
    spark, sample, true_profiles
):
    clustered_df = queries.batch_qc_clusters(spark, sample)
    assert_rows_equal(clustered_df.drop("cluster_id"), true_profiles)
    matrix = np.array([row[1:] for row in collect_sorted_rows(clustered_df)])
    points = (matrix[:, :3] - matrix[:, :3].mean(axis=0)) / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3]

    def compute_squared_distances(assignments):
        return np.array(
            [
                ((points - points[assignments == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(4)
            ]
        )

    def compute_inertia(assignments):
        return compute_squared_distances(assignments)[
            assignments.astype(int), np.arange(len(points))
        ].sum()

    assert compute_inertia(labels) <= compute_inertia(
        2 * (points[:, 0] > 0) + (points[:, 2] > 0)
    )
    assert np.mean(compute_squared_distances(labels).argmin(axis=0) == labels) >= 0.99


@pytest.mark.parametrize("size", [0, 3])
def test_identical_profiles_share_a_cluster(spark, size):
    profiles_df = create_df(
        spark, PROFILE_SCHEMA, [(str(i), 0.1, 0.2, 0.3) for i in range(size)]
    )
    assert (
        collect_sorted_rows(lab_profiles.cluster_profiles(profiles_df), "cluster_id")
        == [(0,)] * size
    )


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def test_rejection_model_holdout_auc_is_comparable_to_failed_test_baseline(spark):
    data_path = data_dir("sf0.1")
    failed_tests_sql = """
        SELECT batch_id, label, (
            SELECT count(*) FROM clean_tests t
            WHERE t.batch_id = v.batch_id AND test_time < decided
                AND (result_value < lower_limit OR result_value > upper_limit)
        )
        FROM (
            SELECT batch_id, min(event_time) AS decided,
                (first(event_type ORDER BY event_time, event_type) = 'REJECT')::INT AS label
            FROM clean_events WHERE event_type IN ('RELEASE', 'REJECT') GROUP BY batch_id
        ) v
        WHERE decided >= TIMESTAMP '2024-10-01'
    """
    batch_ids, labels, baseline = zip(*run_clean_layer_sql(data_path, failed_tests_sql))
    scored_ids, scored_labels, scores = zip(
        *collect_sorted_rows(queries.batch_reject_model(spark, data_path))
    )
    assert (scored_ids, scored_labels) == (batch_ids, labels)
    assert 0 <= min(scores) and max(scores) <= 1
    assert compute_roc_auc(labels, scores) >= compute_roc_auc(labels, baseline) - 0.05


def test_features_precede_disposition_and_single_class_training_gives_constant_scores(
    spark, tmp_path
):
    decided_at = "2024-11-01"
    events = [
        make_event("A", event_type, decided_at)
        for event_type in ("RELEASE", "REJECT", "OOS")
    ]
    events += [
        make_event("A", "DEV", "2024-10-31"),
        make_event("B", "RELEASE", decided_at),
        make_event("OLD", "RELEASE", "2024-01-01"),
    ]
    qc_tests = [
        make_lab_result("A", "2024-10-31", 90),
        make_lab_result("A", decided_at, 90),
    ]
    clean_view = make_clean_view(
        spark,
        {
            HEADERS: [*map(header, ["A", "B", "OLD"])],
            EVENTS: events,
            QC_TESTS: qc_tests,
        },
    )

    assert_rows_equal(
        rejection.build_labelled_batches(clean_view).filter("batch_id = 'A'"),
        [("A", at(decided_at), 1, 1, 0, 1, 0, 0)],
    )
    scores_df = rejection.train_and_score_holdout(
        clean_view, END_OF_SEPTEMBER, str(tmp_path / "model")
    )
    assert_rows_equal(scores_df, [("A", 1, 0.0), ("B", 0, 0.0)])


def test_forecast_mae_is_comparable_to_eight_week_mean_baseline(spark, sample):
    weekly_counts = Counter()
    for day, site, _, count in run_clean_layer_sql(
        sample, "FROM daily_oos WHERE site_id IS NOT NULL"
    ):
        weekly_counts[site, (day - FIRST_DECEMBER_WEEK).days // 7] += count
    sites = sorted({site for site, week in weekly_counts if week < 0})
    actuals = [
        (site, FIRST_DECEMBER_WEEK + timedelta(weeks=n), weekly_counts[site, n])
        for site in sites
        for n in range(4)
    ]

    forecasts = collect_sorted_rows(queries.oos_weekly_forecast(spark, sample))
    assert [row[:3] for row in forecasts] == actuals
    baseline_mae = np.mean(
        [
            abs(count - np.mean([weekly_counts[site, n] for n in range(-8, 0)]))
            for site, _, count in actuals
        ]
    )
    assert (
        np.mean([abs(count - predicted) for _, _, count, predicted in forecasts])
        <= 1.25 * baseline_mae
    )


def test_holdout_weeks_do_not_leak_into_forecast(spark):
    history_rows = [
        (FIRST_DECEMBER_WEEK - timedelta(weeks=lag), 1, 5) for lag in range(1, 13)
    ]
    holdout_rows = [(FIRST_DECEMBER_WEEK, site, 1_000) for site in (1, 2)]
    null_site_rows = [(date(1970, 1, 1), None, 1)]
    daily_df = create_df(
        spark,
        "event_date date, site_id int, oos_count bigint",
        history_rows + holdout_rows + null_site_rows,
    )
    forecast_df = forecast.forecast_weekly_oos(daily_df, FIRST_DECEMBER_WEEK, horizon=1)
    assert_rows_equal(forecast_df, [(1, FIRST_DECEMBER_WEEK, 1_000, 5.0)])
    with pytest.raises(ValueError, match="Monday"):
        forecast.forecast_weekly_oos(daily_df, date(2024, 12, 3))


def test_fit_separates_machine_effect_from_confounding_product(spark):
    rng, cells = random.Random(4), []
    for machine in range(20):
        for product in ("difficult", *"abcdefgh", None):
            event_count = 20_000 if (machine, product) == (0, "difficult") else 1_000
            oos_rate = (
                0.02 * (4 if product == "difficult" else 1) * (3 if machine == 7 else 1)
            )
            cells.append(
                (
                    machine % 2,
                    product,
                    machine,
                    event_count,
                    sum(rng.random() < oos_rate for _ in range(event_count)),
                )
            )
    schema = "site_id int, product_id string, equipment_id int, event_count bigint, oos_count bigint"
    fitted_rows = collect_sorted_rows(
        root_causes.fit_factors(create_df(spark, schema, cells)),
        "factor",
        "factor_id",
        "rate_ratio",
    )

    def compute_ratio_to_median(factor, factor_id):
        ratios = {
            level: ratio
            for row_factor, level, ratio in fitted_rows
            if row_factor == factor
        }
        return ratios[factor_id] / np.median(list(ratios.values()))

    assert compute_ratio_to_median("product", "difficult") == pytest.approx(4, rel=0.15)
    assert compute_ratio_to_median("machine", "7") == pytest.approx(3, rel=0.25)
    assert compute_ratio_to_median("machine", "0") == pytest.approx(1, rel=0.25)


@pytest.fixture
def confounded_cells():
    """Return cell counts where machine 0, the only faulty one, has most of the events of site 0 and product 0."""
    healthy_cells = [
        (1 + machine % 3, 1 + machine % 5, machine, 100_000, 2_000)
        for machine in range(2, 40)
    ]
    return [
        (0, 0, 0, 5_000, 400),
        (0, 1, 1, 1_000, 20),
        (1, 0, 2, 1_000, 20),
        *healthy_cells,
    ]


def test_confounded_machine_ratio_matches_converged_reference_fit(
    spark, confounded_cells
):
    *factor_ids, event_counts, oos_counts = np.array(confounded_cells).T
    ratios = [np.ones(ids.max() + 1) for ids in factor_ids]
    for factor in [0, 1, 2] * 5_000:
        other_effects = np.prod(
            [ratios[other][factor_ids[other]] for other in range(3) if other != factor],
            axis=0,
        )
        expected_oos = np.bincount(
            factor_ids[factor],
            event_counts * other_effects * oos_counts.sum() / event_counts.sum(),
        )
        ratios[factor] = (np.bincount(factor_ids[factor], oos_counts) + 200) / (
            expected_oos + 200
        )

    fitted_df = root_causes.fit_factors(
        create_df(spark, CELL_COUNTS_SCHEMA, confounded_cells), prior_events=200
    )
    machine_ratios = dict(
        collect_sorted_rows(
            fitted_df.filter("factor = 'machine'"), "factor_id", "rate_ratio"
        )
    )
    assert [machine_ratios[str(machine)] for machine in range(40)] == pytest.approx(
        ratios[2], rel=1e-3
    )
    assert max(machine_ratios, key=machine_ratios.get) == "0"


def test_sweep_bounds_join_input_size_and_preserves_totals(spark):
    cells_df = spark.range(50_000).selectExpr(
        "nullif(id % 2, 0) AS site_id",
        "nullif(id % 40, 0) AS product_id",
        "nullif(id DIV 40, 0) AS equipment_id",
        "3L AS event_count",
        "1L AS oos_count",
    )
    fitter = root_causes._FactorFitter(cells_df, prior_events=10)
    join_spies = {
        name: mock.Mock(wraps=getattr(root_causes, name))
        for name in ("join_on", "join_salted")
    }
    with mock.patch.multiple(root_causes, **join_spies):
        fitter.sweep()
    assert (
        max(
            call.args[0].count()
            for spy in join_spies.values()
            for call in spy.call_args_list
        )
        <= 2_500
    )

    total_cols = ("event_count", "oos_count", "expected_oos")
    assert_rows_equal(
        fitter.best_ratios("product").select(*total_cols),
        [(3_750, 1_250, 1_250.0)] * 39,
    )
    assert_rows_equal(
        fitter.best_ratios("machine").select(*total_cols), [(120, 40, 40.0)] * 1_249
    )


def test_fit_raises_when_not_converged(spark, confounded_cells):
    with pytest.raises(RuntimeError, match="not settled"):
        root_causes.fit_factors(
            create_df(spark, CELL_COUNTS_SCHEMA, confounded_cells), max_sweeps=1
        )


def test_root_causes_cover_all_events_and_are_ranked_by_excess_oos(spark):
    data_path = data_dir("sf0.001")
    causes_df = queries.oos_root_causes(spark, data_path)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{factor}', {key}::VARCHAR, count(*), count(*) FILTER (event_type = 'OOS') "
        f"FROM event_fact WHERE {key} IS NOT NULL GROUP BY ALL"
        for factor, key in root_causes.FACTORS.items()
    )
    assert_rows_equal(
        causes_df.select("factor", "factor_id", "event_count", "oos_count"),
        run_clean_layer_sql(data_path, counts_sql),
    )
    ranks, excess_oos = zip(
        *collect_sorted_rows(
            causes_df.filter("factor = 'machine'"), "factor_rank", "excess_oos"
        )
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(excess_oos) == pytest.approx(sorted(excess_oos, reverse=True), abs=1e-6)


def test_root_causes_are_empty_without_events(spark):
    assert_rows_equal(
        root_causes.rank_root_causes(make_clean_view(spark, {HEADERS: [header("A")]})),
        [],
    )

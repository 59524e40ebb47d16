"""Clustering and anomaly scoring of batch lab profiles (the median result of each routine test).

Only means, covariances and centroids are collected to the driver, so driver memory does not grow with the data.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.analytics.laboratory import get_test_results
from lotlake.functions.columns import all_of
from lotlake.functions.quality import ROUTINE_TESTS
from lotlake.operators.quantiles import compute_medians
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULAR_EIGENVALUE = 1e-12
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in ROUTINE_TESTS)


def build_batch_profiles(clean: CleanView) -> DataFrame:
    """Return ``batch_id`` and one median per routine test, dropping batches that are missing any test."""
    routine_df = get_test_results(clean).filter(F.col("test_name").isin(*ROUTINE_TESTS))
    medians_df = compute_medians(routine_df, ["batch_id", "test_name"], "result_value")
    pivot_exprs = [
        F.max(F.when(F.col("test_name") == name, F.col("median"))).alias(name)
        for name in ROUTINE_TESTS
    ]
    return materialize(medians_df.groupBy("batch_id").agg(*pivot_exprs).dropna())


def cluster_profiles(
    profiles_df: DataFrame, convergence_threshold: float = 0.99
) -> DataFrame:
    """Add ``cluster_id`` (0 to 3) using k-means on features standardized to mean 0 and variance 1.

    Clusters are initialized as the four combinations of low/high assay and low/high water content. The result
    is deterministic and never worse than that split, which MLlib's random initialization cannot guarantee.
    Iteration stops once the fraction of unchanged assignments reaches ``convergence_threshold``.
    """
    scaled_df = profiles_df.withColumns(
        dict(zip(_SCALED_COLUMNS, _standardize_features(profiles_df)))
    )
    assignment = F.expr("2 * int(scaled_assay > 0) + int(scaled_water_content > 0)")
    centroids, _ = _compute_centroids(scaled_df, assignment, assignment)
    while centroids:
        new_assignment = _nearest_centroid(centroids)
        centroids, unchanged_fraction = _compute_centroids(
            scaled_df, new_assignment, assignment
        )
        if unchanged_fraction >= convergence_threshold:
            break
        assignment = new_assignment
    return scaled_df.withColumn("cluster_id", assignment).drop(*_SCALED_COLUMNS)


def _standardize_features(profiles_df: DataFrame) -> list[Column]:
    moments = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in ROUTINE_TESTS
    ]
    return [
        (
            (F.col(name) - mean) / stddev
            if has_variance and 0 < stddev < math.inf
            else F.lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(
            ROUTINE_TESTS, profiles_df.agg(*moments).first()
        )
    ]


def _compute_centroids(
    scaled_df: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return each cluster's centroid and the fraction of batches whose assignment is unchanged."""
    cluster_stats = (
        scaled_df.groupBy(assignment.alias("id"))
        .agg(
            F.array(*map(F.avg, _SCALED_COLUMNS)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(assignment == prev_assignment).alias("stayed"),
        )
        .collect()
    )
    unchanged_count = sum(row.stayed for row in cluster_stats)
    total_count = sum(row.size for row in cluster_stats)
    return {row.id: row.centre for row in cluster_stats}, unchanged_count / max(
        total_count, 1
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - double('{coord}'), 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster_id} AS id)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).id")


def compute_anomaly_scores(profiles_df: DataFrame) -> DataFrame:
    """Compute Hotelling's ``t_squared`` for each batch, a scale-invariant distance from the mean profile.

    If the covariance matrix is not invertible, the score is null and no batch is flagged as an anomaly.
    """
    count, means, covariance, all_have_variance = profiles_df.agg(
        F.count("*"),
        F.array(*map(F.avg, ROUTINE_TESTS)),
        F.array(
            *(
                F.array(*(F.covar_samp(a, b) for b in ROUTINE_TESTS))
                for a in ROUTINE_TESTS
            )
        ),
        all_of(F.min(name) < F.max(name) for name in ROUTINE_TESTS),
    ).first()
    whitening_matrix = (
        _compute_whitening_matrix(np.array(covariance))
        if count > len(ROUTINE_TESTS) and all_have_variance
        else None
    )
    t_squared = F.lit(None).cast("double")
    if whitening_matrix is not None:
        centred = [F.col(name) - mean for name, mean in zip(ROUTINE_TESTS, means)]
        whitened = [_dot(centred, component) for component in whitening_matrix.tolist()]
        t_squared = _dot(whitened, whitened)
    is_anomaly = (F.col("t_squared") > ANOMALY_THRESHOLD).eqNullSafe(True)
    return profiles_df.select("batch_id", t_squared.alias("t_squared")).withColumn(
        "is_anomaly", is_anomaly
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return ``W`` such that ``W.T @ W`` is the inverse of ``covariance``, or None if it is singular.

    Decomposing the correlation matrix keeps the singularity check independent of the features' units.
    """
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues[0] < _SINGULAR_EIGENVALUE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs


def _dot(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    return reduce(operator.add, map(operator.mul, left, right))

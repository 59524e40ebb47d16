"""Query entry points that fit each model to a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotlake.dataset import END_OF_SEPTEMBER, clean_view
from lotlake.models import forecast, lab_profiles, rejection, root_causes
from lotlake.plans.gold import compute_daily_oos_from_clean
from lotlake.scratch import new_scratch_path

FIRST_DECEMBER_WEEK = date(2024, 12, 2)


def batch_reject_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last quarter's batches with a saved model trained on earlier verdicts."""
    return rejection.train_and_score_holdout(
        clean_view(spark, data_dir), END_OF_SEPTEMBER, new_scratch_path(spark, "model")
    )


def batch_qc_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's lab profile, assigned to one of four clusters."""
    return lab_profiles.cluster_profiles(
        lab_profiles.build_batch_profiles(clean_view(spark, data_dir))
    )


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multivariate anomaly score for each batch's lab results."""
    return lab_profiles.compute_anomaly_scores(
        lab_profiles.build_batch_profiles(clean_view(spark, data_dir))
    )


def oos_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual OOS event counts per site for the four full weeks of December."""
    return forecast.forecast_weekly_oos(
        compute_daily_oos_from_clean(clean_view(spark, data_dir)), FIRST_DECEMBER_WEEK
    )


def oos_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites, products and machines by excess OOS events, controlling for the other factors."""
    return root_causes.rank_root_causes(clean_view(spark, data_dir))

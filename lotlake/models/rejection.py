"""Batch rejection risk model, trained on features available before each historical batch's verdict."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.analytics.batches import get_batch_verdicts
from lotlake.analytics.laboratory import LIMIT_COLUMNS
from lotlake.feeds import EVENTS, QC_TESTS
from lotlake.functions.quality import (
    ALARM,
    DEVIATION,
    HOLD,
    OUT_OF_SPEC,
    REJECT,
    RELEASE,
    is_event,
    is_out_of_spec,
)
from lotlake.functions.utc import timestamp_literal
from lotlake.operators.joins import join_on
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import materialize

_FAILED_TEST = "failed test"
_WARNING_EVENTS = (OUT_OF_SPEC, DEVIATION, HOLD, ALARM)
# Maps each warning type to the feature column that counts it.
FEATURES = {
    _FAILED_TEST: "failed_tests",
    OUT_OF_SPEC: "oos_events",
    DEVIATION: "deviations",
    HOLD: "holds",
    ALARM: "alarms",
}


def build_labelled_batches(clean: CleanView) -> DataFrame:
    """Return each released or rejected batch with its ``verdict_time``, ``label`` and pre-verdict warning counts."""
    verdicts_df = get_batch_verdicts(
        clean.rows(EVENTS).filter(is_event(RELEASE, REJECT))
    )
    events_df = clean.rows(EVENTS, allow_orphans=True).filter(
        is_event(*_WARNING_EVENTS)
    )
    failed_tests_df = clean.rows(QC_TESTS, *LIMIT_COLUMNS, allow_orphans=True).filter(
        is_out_of_spec()
    )
    warnings_df = events_df.union(
        failed_tests_df.select("batch_id", F.lit(_FAILED_TEST), "test_time")
    )
    counts_df = (
        join_on(warnings_df, verdicts_df, "batch_id")
        .filter(F.col("event_time") < F.col("verdict_time"))
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(is_event(warning_type)).alias(name)
                for warning_type, name in FEATURES.items()
            )
        )
    )
    labels_df = verdicts_df.select(
        "batch_id", "verdict_time", F.col("is_rejected").cast("int").alias("label")
    )
    return labels_df.join(counts_df, "batch_id", "left").fillna(
        0, list(FEATURES.values())
    )


def train(batches_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled batches and save it to ``model_path``, which must not exist yet."""
    LogisticRegression(regParam=0.001, tol=1e-4).fit(
        _with_feature_vector(batches_df)
    ).save(model_path)


def score(batches_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``reject_score``, the rejection probability predicted by the saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(batches_df)
    )
    return scored_df.select(
        *batches_df.columns, vector_to_array("probability")[1].alias("reject_score")
    )


def train_and_score_holdout(
    clean: CleanView, train_cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on verdicts before ``train_cutoff`` and return scores and true labels for the holdout set.

    If the training set has fewer than two classes, training is skipped and every batch gets the same score.
    """
    batches_df = materialize(build_labelled_batches(clean))
    is_train = F.col("verdict_time") < timestamp_literal(train_cutoff)
    train_df = batches_df.filter(is_train)
    holdout_df = batches_df.filter(~is_train)
    rejection_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < rejection_rate < 1:
        train(train_df, model_path)
        scored_df = score(holdout_df, model_path)
    else:
        scored_df = holdout_df.withColumn("reject_score", F.lit(rejection_rate))
    return scored_df.select("batch_id", "label", "reject_score")


def _with_feature_vector(batches_df: DataFrame) -> DataFrame:
    """Assemble ``features``, log-scaling counts so a continuous batch with a million alarms cannot dominate."""
    log_features = {f"log_{name}": F.log1p(name) for name in FEATURES.values()}
    return VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(batches_df.withColumns(log_features))

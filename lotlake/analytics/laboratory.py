"""Laboratory analytics: conformance to specification limits and follow-up of failed tests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, HEADERS, QC_TESTS
from lotlake.functions.quality import (
    OUT_OF_SPEC,
    has_result_and_limit,
    is_above_limit,
    is_below_limit,
    is_event,
    is_out_of_spec,
)
from lotlake.functions.utc import duration_micros, micros_between, utc_month
from lotlake.operators.timeline import join_asof_forward
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import materialize

LIMIT_COLUMNS = ("result_value", "upper_limit", "lower_limit")

# The rank error of percentile_approx is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def get_test_results(
    clean: CleanView, *columns: str, allow_orphans: bool = False
) -> DataFrame:
    """Return clean tests with a non-null ``result_value``, including that column and the requested ``columns``."""
    tests = clean.rows(QC_TESTS, "result_value", *columns, allow_orphans=allow_orphans)
    return tests.filter(F.col("result_value").isNotNull())


def get_product_results(clean: CleanView, *columns: str) -> DataFrame:
    """Join :func:`get_test_results` to each batch's ``product_id``, excluding batches without one."""
    products = clean.rows(HEADERS, "product_id").filter(F.isnotnull("product_id"))
    return clean.with_batch(
        get_test_results(clean, *columns, allow_orphans=True), products
    )


def conformance(clean: CleanView) -> DataFrame:
    """Count results below, within and above their specification limits per site, test and month."""
    tests = clean.with_header(
        clean.rows(QC_TESTS, *LIMIT_COLUMNS, allow_orphans=True), "site_id"
    )
    is_comparable = has_result_and_limit()
    return tests.groupBy(
        "site_id", "test_name", utc_month("test_time").alias("test_month")
    ).agg(
        F.count("*").alias("test_count"),
        F.count_if(~is_comparable).alias("unjudged_count"),
        F.count_if(is_below_limit()).alias("below_count"),
        F.count_if(is_above_limit() & ~is_below_limit()).alias("above_count"),
        F.count_if(is_comparable & ~is_out_of_spec()).alias("within_count"),
        F.try_divide(F.count_if(is_out_of_spec()), F.count_if(is_comparable)).alias(
            "fail_share"
        ),
    )


def process_capability(clean: CleanView, min_results: int = 10) -> DataFrame:
    """Compute the process performance index (Ppk) per product, test and pair of specification limits.

    Ppk is the distance from the mean to the nearer limit, in units of three standard deviations. It is null
    if all results are equal.
    """
    value = F.col("result_value")
    stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value))
    stats = (
        get_product_results(clean, "upper_limit", "lower_limit")
        .filter(has_result_and_limit())
        .groupBy("product_id", "test_name", "lower_limit", "upper_limit")
        .agg(
            F.count("*").alias("result_count"),
            F.avg(value).alias("mean_result"),
            stddev.alias("sd_result"),
        )
        .filter(F.col("result_count") >= min_results)
    )
    mean = F.col("mean_result")
    margin = F.least(F.col("upper_limit") - mean, mean - F.col("lower_limit"))
    return stats.withColumn("ppk", F.try_divide(margin, 3 * F.col("sd_result")))


def result_quantiles(clean: CleanView) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of results per site and test."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx(
        "result_value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        clean.with_header(get_test_results(clean, allow_orphans=True), "site_id")
        .groupBy("site_id", "test_name")
        .agg(
            F.count("*").alias("result_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def failure_followup(
    clean: CleanView, max_report_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Join each failed test to the batch's next OOS event within ``max_report_delay`` and to its retest.

    A null ``oos_time`` means the failure was not reported in time. The retest is the batch's next result for
    the same test, with no time limit.
    """
    tests = get_test_results(clean, "upper_limit", "lower_limit")
    tests = materialize(
        tests.select(*QC_TESTS.keys, "result_value", is_out_of_spec().alias("fails"))
    )
    failures = tests.filter("fails").drop("fails")
    oos_events = clean.rows(EVENTS, allow_orphans=True).filter(is_event(OUT_OF_SPEC))
    oos_events = oos_events.select("batch_id", F.col("event_time").alias("oos_time"))
    retests = tests.select(
        "batch_id",
        "test_name",
        F.col("test_time").alias("retest_time"),
        (~F.col("fails")).alias("retest_passed"),
    )

    failures_with_oos = join_asof_forward(
        failures, oos_events, ["batch_id"], "test_time", "oos_time", inclusive=True
    )
    is_on_time = micros_between("test_time", "oos_time") <= duration_micros(
        max_report_delay
    )
    failures_with_oos = failures_with_oos.withColumn(
        "oos_time", F.when(is_on_time, F.col("oos_time"))
    )
    return join_asof_forward(
        failures_with_oos,
        retests,
        ["batch_id", "test_name"],
        "test_time",
        "retest_time",
        inclusive=False,
    )

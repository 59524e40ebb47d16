"""Entry points for running the quality analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.analytics import batches, compliance, control, events, laboratory
from lotlake.dataset import YEAR_START, clean_view


def oos_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OOS rates by site region and dosage form, with subtotals."""
    return events.oos_rates(clean_view(spark, data_dir))


def oos_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OOS counts per site with rolling 7-day and 28-day totals."""
    return events.oos_trend(clean_view(spark, data_dir))


def equipment_oos_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top five machines by OOS count."""
    return events.worst_machines(clean_view(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each batch's alarms into episodes, splitting on gaps longer than 30 minutes."""
    return events.alarm_episodes(clean_view(spark, data_dir))


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events and tests per batch."""
    return batches.quality_summary(clean_view(spark, data_dir))


def site_release_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rejections, right-first-time rate and median lead time per site."""
    return batches.release_metrics(clean_view(spark, data_dir))


def batch_genealogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's root ancestor and flag cycles in the parent links."""
    return batches.genealogy(clean_view(spark, data_dir))


def rejected_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and indirect descendants of rejected batches."""
    return batches.recall_scope(clean_view(spark, data_dir))


def qc_spec_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results below, within and above their specification limits per site, test and month."""
    return laboratory.conformance(clean_view(spark, data_dir))


def qc_process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process performance index (Ppk) per product, test and pair of specification limits."""
    return laboratory.process_capability(clean_view(spark, data_dir))


def qc_failure_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed test with its subsequent OOS event and retest."""
    return laboratory.failure_followup(clean_view(spark, data_dir))


def approx_qc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 1st, 50th and 99th percentiles of results per site and test."""
    return laboratory.result_quantiles(clean_view(spark, data_dir))


def qc_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results that are outliers against their rolling baseline or end a strictly monotonic run."""
    return control.trend_signals(clean_view(spark, data_dir))


def qc_trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control limits per product and test, with outliers removed."""
    return control.trimmed_control_limits(clean_view(spark, data_dir))


def qc_drift_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per product and test against days since the start of the year."""
    return control.fit_drift_regression(clean_view(spark, data_dir), YEAR_START)


def quality_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality incident costs per site, month and event type."""
    return events.quality_costs(clean_view(spark, data_dir))


def batch_release_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches released with an unresolved test failure or a missing routine test."""
    return compliance.release_exceptions(clean_view(spark, data_dir))


def batch_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for batches whose milestones are missing, out of order or contradictory."""
    return compliance.lifecycle_findings(clean_view(spark, data_dir))


def qc_masked_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tests reported as within spec despite an out-of-spec instrument reading."""
    return compliance.masked_failures(clean_view(spark, data_dir))


def equipment_carryover_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch on each machine that a rejected batch used."""
    return compliance.carryover_risks(clean_view(spark, data_dir))

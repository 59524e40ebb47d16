"""Entry points for running reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lotlake.concurrency import run_concurrently
from lotlake.dataset import MID_YEAR, YEAR_END, clean_view
from lotlake.feeds import EVENTS, HEADERS, QC_TESTS
from lotlake.plans.silver import PRODUCT_TABLE, CleaningRun
from lotlake.reports import deliveries, integrity, profiles, rejects, repeats, sketches
from lotlake.sources.tables import IngestRangeSource, Layer, ParquetFolder, row_counts


def raw_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return row_counts(ParquetFolder(spark, data_dir), profiles.RAW_TABLES)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 10 rows of each raw table."""
    return profiles.preview_tables(ParquetFolder(spark, data_dir)).drop("row_no")


def clean_layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean product and fact tables, then preview up to 20 rows of each and of the QC test quarantine."""
    run = CleaningRun(
        ParquetFolder(spark, data_dir), Layer.scratch(spark, "silver"), YEAR_END
    )
    run_concurrently(spark, {"products": run.build_products, "facts": run.build_facts})
    tables = [
        PRODUCT_TABLE,
        EVENTS.clean_table,
        QC_TESTS.clean_table,
        QC_TESTS.quarantine_table,
    ]
    return profiles.preview_tables(run.clean, tables, size=20).select(
        "table_name", "row_no", "first_value", "row_json"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, blanks and lengths of every raw column."""
    return profiles.column_profile(ParquetFolder(spark, data_dir))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patterns of values that become null when cast."""
    return profiles.cast_losses(ParquetFolder(spark, data_dir))


def rescued_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the values rescued during ingestion, by table and column."""
    return profiles.rescued_values(ParquetFolder(spark, data_dir))


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's input rows, rejected rows per check, and valid rows."""
    return rejects.scorecard(clean_view(spark, data_dir))


def dq_violation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by combination of failed checks."""
    return rejects.violation_overlap(clean_view(spark, data_dir))


def dq_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact file's reject rate and flag files above 20%."""
    return rejects.delivery_gate(clean_view(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 rejected events per reason and source system."""
    return rejects.review_sample(clean_view(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate QC tests with conflicting values."""
    return repeats.conflicting_results(ParquetFolder(spark, data_dir))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose header was corrected to another site or product, and count the affected OOS events."""
    return repeats.conflicting_headers(clean_view(spark, data_dir))


def resent_file_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each fact file duplicates from each earlier file."""
    return repeats.resent_files(ParquetFolder(spark, data_dir))


def quarantine_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine headers and events at mid-year and at year end, and compare the two runs' rejects."""
    raw = ParquetFolder(spark, data_dir)
    clean = Layer.scratch(spark, "silver")
    for run in (
        CleaningRun(IngestRangeSource(raw, until=MID_YEAR), clean, MID_YEAR),
        CleaningRun(raw, clean, YEAR_END),
    ):
        run.clean_feeds(HEADERS)
        run.quarantine_rejects(EVENTS)
    return rejects.quarantine_changes(clean, [HEADERS, EVENTS], MID_YEAR, YEAR_END)


def orphan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch IDs without a header and suggest a likely match."""
    return rejects.orphan_batches(ParquetFolder(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how ingestion handles each file in the ``landing_lines`` table."""
    return deliveries.landing_audit(
        ParquetFolder(spark, data_dir).read("landing_lines")
    )


def feed_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day for the daily feeds, flagging missing, low-volume and high-volume loads."""
    return deliveries.volume_monitor(ParquetFolder(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag by source system and month."""
    return deliveries.arrival_lags(clean_view(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event facts that each dimension join would drop or fan out."""
    return integrity.star_integrity(clean_view(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer and verify that its clean and quarantine tables contain exactly the raw rows."""
    run = CleaningRun(
        ParquetFolder(spark, data_dir), Layer.scratch(spark, "silver"), YEAR_END
    )
    run.build_all()
    return integrity.reconcile_layers(run.raw, run.clean, run.run_time)


def approx_active_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batches per source system by day, by month and overall."""
    return sketches.estimate_active_batches(ParquetFolder(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for roughly 1% or more of a feed."""
    return sketches.find_heavy_hitters(ParquetFolder(spark, data_dir))

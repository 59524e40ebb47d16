"""Reports on duplicate rows: their source files and the conflicting values that deduplication drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, FACT_FEEDS, HEADERS, QC_TESTS, SOURCE_FILE, Feed
from lotlake.functions.quality import OUT_OF_SPEC, is_event
from lotlake.operators.dedup import ARRIVAL_ORDER, first_per_key
from lotlake.operators.joins import join_on
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView, filter_non_null_keys
from lotlake.reports.profiles import table_name
from lotlake.scratch import snapshot
from lotlake.sources.tables import TableSource


def conflicting_results(raw: TableSource) -> DataFrame:
    """Find duplicate QC tests with conflicting values, where keeping only the first row loses information."""
    tests_df = filter_non_null_keys(QC_TESTS, raw.read(QC_TESTS.raw_table))
    value_columns = [
        name for name in QC_TESTS.number_columns if name in tests_df.columns
    ]
    return (
        tests_df.groupBy(*QC_TESTS.keys, *value_columns)
        .count()
        .groupBy(*QC_TESTS.keys)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.min("result_value").alias("min_result"),
            F.max("result_value").alias("max_result"),
        )
        .filter(F.col("variants") > 1)
    )


def conflicting_headers(clean: CleanView) -> DataFrame:
    """Find batches whose first and latest headers differ in site or product.

    The marts use the first header, so ``oos_count`` is the number of events the daily metric may misattribute.
    """
    version = F.struct(*ARRIVAL_ORDER, *HEADERS.attributes)
    versions = {"first": F.min(version), "latest": F.max(version)}
    conflicts_df = (
        filter_non_null_keys(HEADERS, clean.raw.read(HEADERS.raw_table))
        .groupBy("batch_id")
        .agg(
            *(
                header[name].alias(f"{label}_{name}")
                for label, header in versions.items()
                for name in HEADERS.attributes
            )
        )
        .filter(
            "first_site_id IS DISTINCT FROM latest_site_id OR first_product_id IS DISTINCT FROM latest_product_id"
        )
    )
    oos_events_df = clean.rows(EVENTS, allow_orphans=True).filter(is_event(OUT_OF_SPEC))
    oos_counts_df = oos_events_df.groupBy("batch_id").agg(
        F.count("*").alias("oos_count")
    )
    return conflicts_df.join(oos_counts_df, "batch_id", "left").fillna(0, "oos_count")


def resent_files(raw: TableSource) -> DataFrame:
    """Count the rows in each fact file whose key first arrived in a different file, the ``original_file``."""

    def count_resent_rows(feed: Feed) -> DataFrame:
        counts_df = snapshot(
            filter_non_null_keys(feed, raw.read(feed.raw_table))
            .groupBy(*feed.keys, *ARRIVAL_ORDER)
            .count()
        )
        deduplicated_df = first_per_key(
            counts_df,
            feed.keys,
            in_several_files=F.min(SOURCE_FILE) < F.max(SOURCE_FILE),
        )
        originals_df = deduplicated_df.filter("in_several_files").select(
            *feed.keys, F.col(SOURCE_FILE).alias("original_file")
        )
        return (
            join_on(counts_df, originals_df, feed.keys)
            .filter(F.col(SOURCE_FILE) != F.col("original_file"))
            .groupBy(table_name(feed), SOURCE_FILE, "original_file")
            .agg(F.sum("count").alias("repeated_rows"))
        )

    return union_by_name(map(count_resent_rows, FACT_FEEDS))

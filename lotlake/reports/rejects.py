"""Reports on rejected rows: counts by feed, failed checks and file, changes between runs, and review samples."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import (
    EVENTS,
    FACT_FEEDS,
    FEEDS,
    HEADERS,
    INGEST_TS,
    SOURCE_FILE,
    Feed,
)
from lotlake.functions.columns import any_of, columns, sum_if
from lotlake.functions.quality import normalize_id
from lotlake.functions.utc import timestamp_literal
from lotlake.operators.checks import (
    DUPLICATE,
    FK_MISSING,
    FUTURE,
    NOT_NULL,
    REASON,
    NotNull,
    Split,
    tag_failures,
)
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_on, flag_matches
from lotlake.operators.sampling import sample_per_stratum
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import (
    CleanView,
    feed_checks,
    readiness_checks,
    standardize_feed,
)
from lotlake.reports.profiles import table_name
from lotlake.sources.quarantine import QUARANTINED_AT
from lotlake.sources.tables import TableSource


def scorecard(clean: CleanView) -> DataFrame:
    """Count each raw table's input rows, rejected rows per check, and valid rows."""
    counts_df = union_by_name(_build_feed_scorecard(clean, feed) for feed in FEEDS)
    return counts_df.withColumn("good_share", F.try_divide("good_rows", "rows_in"))


def _build_feed_scorecard(clean: CleanView, feed: Feed) -> DataFrame:
    checks = [
        NotNull(feed.keys),
        *readiness_checks(feed, clean.run_time, clean.parents(feed)),
    ]
    row_count, reason = F.col("copies"), F.col(REASON)
    retained_count = F.lit(1) if feed.unique else row_count
    return tag_failures(_deduplicate_with_counts(clean, feed), checks).agg(
        table_name(feed),
        sum_if(F.lit(True), row_count).alias("rows_in"),
        sum_if(reason == NOT_NULL, row_count).alias("not_null_rows"),
        sum_if(~reason.eqNullSafe(NOT_NULL), row_count - retained_count).alias(
            "duplicate_rows"
        ),
        sum_if(reason == FUTURE, retained_count).alias("future_rows"),
        sum_if(reason == FK_MISSING, retained_count).alias("fk_missing_rows"),
        sum_if(reason.isNull(), retained_count).alias("good_rows"),
    )


def _deduplicate_with_counts(clean: CleanView, feed: Feed) -> DataFrame:
    """Return the first row per key with the key's row count in ``copies``, without ranking the duplicates."""
    standardized_df = clean.narrowed(
        feed, standardize_feed(feed, clean.raw.read(feed.raw_table))
    )
    return first_per_key(standardized_df, feed.keys, copies=F.count("*"))


def violation_overlap(clean: CleanView, feed: Feed = EVENTS) -> DataFrame:
    """Count a fact feed's rows by combination of failed checks, applying every check to every row."""
    flagged_df = flag_matches(
        _deduplicate_with_counts(clean, feed),
        clean.parents(feed),
        [feed.parent_key],
        "has_parent",
    )
    totals_df = flagged_df.groupBy(
        any_of(F.col(key).isNull() for key in feed.keys).alias("has_null"),
        (F.col(feed.time_column) > timestamp_literal(clean.run_time))
        .eqNullSafe(True)
        .alias("is_future"),
        (F.col(feed.parent_key).isNotNull() & ~F.col("has_parent")).alias("is_orphan"),
    ).agg(F.sum("copies").alias("rows"), F.count("*").alias("keys"))
    duplicate_count = F.when(F.col("has_null"), 0).otherwise(
        F.col("rows") - F.col("keys")
    )
    stacked_counts = F.stack(
        F.lit(2),
        F.lit(False),
        F.col("rows") - duplicate_count,
        F.lit(True),
        duplicate_count,
    )
    return (
        totals_df.select("*", stacked_counts.alias("is_duplicate", "row_count"))
        .filter(F.col("row_count") > 0)
        .select("has_null", "is_duplicate", "is_future", "is_orphan", "row_count")
    )


def delivery_gate(
    clean: CleanView,
    max_reject_percent: int = 20,
    feeds: Sequence[Feed] = FACT_FEEDS,
    just_cleaned: bool = False,
) -> DataFrame:
    """Compute each fact file's reject rate and flag files above the threshold as corrupt or re-sent.

    Args:
        just_cleaned: Read check outcomes from the clean layer instead of rerunning the checks. Only valid if the run
            at ``clean.run_time`` wrote that layer, no table has changed since, and no file has been withdrawn.
    """
    file_counts_df = union_by_name(
        (
            _read_check_outcomes(clean, feed)
            if just_cleaned
            else _tagged(clean, feed, SOURCE_FILE)
        )
        .groupBy(table_name(feed), SOURCE_FILE)
        .agg(
            F.count("*").alias("rows_in"),
            F.count(REASON).alias("rejected_rows"),
            F.count_if(F.col(REASON) == DUPLICATE).alias("duplicate_rows"),
        )
        for feed in feeds
    )
    rejected_rows = F.col("rejected_rows")
    rows_in = F.col("rows_in")
    return file_counts_df.withColumns(
        {
            "reject_share": rejected_rows / rows_in,
            "is_flagged": rejected_rows * 100 > rows_in * max_reject_percent,
        }
    )


def review_sample(
    clean: CleanView, feed: Feed = EVENTS, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of a feed's rejected rows, stratified by reason and source system."""
    strata = [REASON, "source_system"]
    rejected_df = Split(
        _tagged(clean, feed, "source_system", SOURCE_FILE)
    ).bad_with_reason
    return sample_per_stratum(
        rejected_df.select(*strata, *feed.keys, SOURCE_FILE), strata, size, seed
    )


def _tagged(clean: CleanView, feed: Feed, *extra_columns: str) -> DataFrame:
    standardized_df = clean.narrowed(
        feed, standardize_feed(feed, clean.raw.read(feed.raw_table)), *extra_columns
    )
    return tag_failures(
        standardized_df, feed_checks(feed, clean.run_time, clean.parents(feed))
    )


def _read_check_outcomes(clean: CleanView, feed: Feed) -> DataFrame:
    rejected_df = clean.stored.read(feed.quarantine_table).filter(
        F.col(QUARANTINED_AT) == timestamp_literal(clean.run_time)
    )
    return union_by_name(
        [
            clean.whole_rows(feed).select(SOURCE_FILE),
            rejected_df.select(SOURCE_FILE, REASON),
        ]
    )


def quarantine_changes(
    clean: TableSource, feeds: Sequence[Feed], earlier: datetime, later: datetime
) -> DataFrame:
    """Count the rows newly rejected, still rejected and no longer rejected between two runs, by table and reason.

    Every run quarantines all of its rejects again, so totals alone would not show whether a source is improving.
    """
    return union_by_name(
        _diff_quarantine_runs(clean, feed.quarantine_table, earlier, later)
        for feed in feeds
    )


def _diff_quarantine_runs(
    clean: TableSource, table: str, earlier: datetime, later: datetime
) -> DataFrame:
    rejected_df = clean.read(table)
    earlier_count = F.col("_dq_before")
    later_count = F.col("_dq_after")
    in_earlier, in_later = (
        F.col(QUARANTINED_AT) == timestamp_literal(run_time)
        for run_time in (earlier, later)
    )
    overlap_count = F.least(earlier_count, later_count)
    return (
        rejected_df.filter(in_earlier | in_later)
        .groupBy(
            *columns(name for name in rejected_df.columns if name != QUARANTINED_AT)
        )
        .agg(
            F.count_if(in_earlier).alias("_dq_before"),
            F.count_if(in_later).alias("_dq_after"),
        )
        .groupBy(F.lit(table).alias("table_name"), REASON)
        .agg(
            F.sum(later_count - overlap_count).alias("new_rows"),
            F.sum(overlap_count).alias("remaining_rows"),
            F.sum(earlier_count - overlap_count).alias("gone_rows"),
        )
    )


def orphan_batches(raw: TableSource) -> DataFrame:
    """Find fact batch IDs with no header, and suggest a header ID that differs only in case or padding."""
    references_df = union_by_name(
        raw.read(feed.raw_table).select(
            "batch_id", INGEST_TS, F.lit(feed is EVENTS).alias("is_event")
        )
        for feed in FACT_FEEDS
    )
    fact_batches_df = (
        references_df.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count_if("is_event").alias("event_rows"),
            F.count_if(~F.col("is_event")).alias("test_rows"),
            F.min(INGEST_TS).alias("first_ingest_ts"),
        )
    )
    header_ids_df = raw.read(HEADERS.raw_table).select("batch_id").distinct()
    normalized_id = normalize_id("batch_id").alias("spelling")
    suggestions_df = header_ids_df.groupBy(normalized_id).agg(
        F.min("batch_id").alias("likely_batch_id")
    )
    orphans_df = join_on(
        fact_batches_df, header_ids_df, "batch_id", "left_anti"
    ).select("*", normalized_id)
    return join_on(orphans_df, suggestions_df, "spelling", "left").drop("spelling")

"""Batch analytics: quality summaries, site release metrics and batch genealogy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.analytics.laboratory import LIMIT_COLUMNS
from lotlake.feeds import EVENTS, HEADERS, QC_TESTS
from lotlake.functions.quality import (
    DEVIATION,
    OUT_OF_SPEC,
    REJECT,
    RELEASE,
    START,
    is_event,
    is_out_of_spec,
)
from lotlake.functions.utc import MICROS_PER_HOUR, micros_between, utc_month
from lotlake.operators.ancestry import find_nearest_marked_ancestor
from lotlake.operators.joins import join_on, flag_matches
from lotlake.operators.quantiles import compute_medians
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import snapshot


def quality_summary(clean: CleanView) -> DataFrame:
    """Return one row per batch with its event and test counts, defaulting to zero."""
    event_stats = (
        clean.rows(EVENTS, allow_orphans=True)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_event(OUT_OF_SPEC)).alias("oos_count"),
            F.count_if(is_event(DEVIATION)).alias("deviation_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    test_stats = (
        clean.rows(QC_TESTS, *LIMIT_COLUMNS, allow_orphans=True)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("test_count"),
            F.count_if(is_out_of_spec()).alias("failed_test_count"),
        )
    )
    # All three inputs are unique on batch_id, so these joins have no key skew.
    headers = clean.rows(HEADERS, "site_id", "product_id")
    summary = headers.join(event_stats, "batch_id", "left").join(
        test_stats, "batch_id", "left"
    )
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_count")]
    )


def first_event_time(*event_types: str) -> Column:
    """Return an aggregate expression for the earliest ``event_time`` among the given event types."""
    return F.min(F.when(is_event(*event_types), F.col("event_time")))


def get_batch_verdicts(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return ``verdict_time``, ``is_rejected`` and the named ``extra_aggs`` for each batch that has a verdict.

    The verdict is the batch's earliest RELEASE or REJECT event; REJECT takes precedence on ties.
    """
    verdict_time = first_event_time(RELEASE, REJECT)
    aggs = {
        "verdict_time": verdict_time,
        "is_rejected": first_event_time(REJECT).eqNullSafe(verdict_time),
        **extra_aggs,
    }
    batches = events.groupBy("batch_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return batches.filter(F.col("verdict_time").isNotNull())


def release_metrics(clean: CleanView) -> DataFrame:
    """Compute rejections, right-first-time rate and median start-to-verdict hours per site and verdict month.

    A batch is right first time if it was released with no OOS event, deviation or failed test at or before release.
    """
    events = clean.rows(EVENTS, allow_orphans=True).filter(
        is_event(START, OUT_OF_SPEC, DEVIATION, RELEASE, REJECT)
    )
    verdicts = get_batch_verdicts(
        events,
        started=first_event_time(START),
        first_incident=first_event_time(OUT_OF_SPEC, DEVIATION),
    )
    failures = (
        clean.rows(QC_TESTS, *LIMIT_COLUMNS, allow_orphans=True)
        .filter(is_out_of_spec())
        .groupBy("batch_id")
        .agg(F.min("test_time").alias("first_failure"))
    )
    lead_time = micros_between("started", "verdict_time")
    batches = clean.with_header(
        verdicts.join(failures, "batch_id", "left"), "site_id"
    ).withColumns(
        {
            "verdict_month": utc_month("verdict_time"),
            "lead_time": F.when(lead_time >= 0, lead_time),
        }
    )
    keys = ["site_id", "verdict_month"]
    is_rejected = F.col("is_rejected")
    has_quality_issue = (
        F.least("first_incident", "first_failure") <= F.col("verdict_time")
    ).eqNullSafe(True)
    count_conditions = {
        "batch_count": F.lit(True),
        "rejected_count": is_rejected,
        "right_first_count": ~is_rejected & ~has_quality_issue,
    }
    return compute_medians(batches, keys, "lead_time", **count_conditions).select(
        *keys,
        *count_conditions,
        (F.col("right_first_count") / F.col("batch_count")).alias("right_first_share"),
        (F.col("median") / MICROS_PER_HOUR).alias("median_lead_hours"),
    )


def genealogy(clean: CleanView) -> DataFrame:
    """Return each batch's root (the ancestor with no known parent) and its depth from that root.

    Both are null, and ``reaches_loop`` is true, if the batch is in a parent cycle or descends from one.
    """
    edges = snapshot(_get_parent_edges(clean))
    nodes = flag_matches(
        edges, edges.select(F.col("node").alias("parent")), ["parent"], "has_parent"
    )
    roots = find_nearest_marked_ancestor(
        nodes.withColumn("marked", ~F.col("has_parent"))
    )
    return join_on(edges, roots, "node", "left").select(
        F.col("node").alias("batch_id"),
        F.col("ancestor").alias("root_batch_id"),
        F.col("steps").cast("int").alias("depth"),
        F.col("ancestor").isNull().alias("reaches_loop"),
    )


def recall_scope(clean: CleanView) -> DataFrame:
    """Return all direct and indirect descendants of rejected batches, and whether each was released."""
    outcomes = (
        clean.rows(EVENTS, allow_orphans=True)
        .filter(is_event(RELEASE, REJECT))
        .groupBy(F.col("batch_id").alias("node"))
        .agg(
            F.bool_or(is_event(REJECT)).alias("marked"),
            F.bool_or(is_event(RELEASE)).alias("was_released"),
        )
    )
    nodes = snapshot(
        _get_parent_edges(clean).join(outcomes, "node", "left").fillna(False)
    )
    rejected_ancestors = find_nearest_marked_ancestor(nodes).withColumnRenamed(
        "node", "parent"
    )
    return (
        join_on(nodes, rejected_ancestors, "parent")
        .filter(F.col("ancestor") != F.col("node"))
        .select(
            F.col("node").alias("batch_id"),
            F.col("ancestor").alias("rejected_ancestor_id"),
            (F.col("steps") + 1).cast("int").alias("hops"),
            "was_released",
        )
    )


def _get_parent_edges(clean: CleanView) -> DataFrame:
    return clean.rows(HEADERS, "parent_batch_id").toDF("node", "parent")

"""Audit findings: records that pass data validation but indicate a compliance issue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.analytics.batches import first_event_time, get_batch_verdicts
from lotlake.analytics.laboratory import LIMIT_COLUMNS, get_test_results
from lotlake.feeds import EVENTS, QC_TESTS
from lotlake.functions.quality import (
    END,
    REJECT,
    RELEASE,
    ROUTINE_TESTS,
    START,
    is_event,
    is_out_of_spec,
)
from lotlake.functions.utc import MICROS_PER_HOUR, micros_between, utc_date
from lotlake.operators.joins import join_on
from lotlake.operators.timeline import join_asof_forward
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import materialize, snapshot


def release_exceptions(clean: CleanView) -> DataFrame:
    """Return released batches that had failing or missing QC tests as of their release time.

    ``open_failures`` counts tests whose latest result as of release was out of spec, so a passing
    retest clears a failure. ``missing_tests`` counts routine tests that had no result yet.
    """
    verdicts = get_batch_verdicts(
        clean.rows(EVENTS, allow_orphans=True).filter(is_event(RELEASE, REJECT))
    )
    releases = verdicts.filter(~F.col("is_rejected")).select(
        "batch_id", F.col("verdict_time").alias("release_time")
    )
    releases = materialize(clean.with_header(releases, "site_id", "product_id"))

    tests = get_test_results(clean, "upper_limit", "lower_limit", allow_orphans=True)
    status_at_release = (
        join_on(tests, releases.select("batch_id", "release_time"), "batch_id")
        .filter(F.col("test_time") <= F.col("release_time"))
        .groupBy("batch_id", "test_name")
        .agg(F.max_by(is_out_of_spec(), "test_time").alias("fails"))
        .groupBy("batch_id")
        .agg(
            F.count_if("fails").alias("open_failures"),
            (
                len(ROUTINE_TESTS) - F.count_if(F.col("test_name").isin(*ROUTINE_TESTS))
            ).alias("missing_tests"),
        )
    )
    untested_defaults = {"open_failures": 0, "missing_tests": len(ROUTINE_TESTS)}
    return (
        releases.join(status_at_release, "batch_id", "left")
        .fillna(untested_defaults)
        .filter("open_failures + missing_tests > 0")
    )


def lifecycle_findings(clean: CleanView) -> DataFrame:
    """Return one row per batch and ``finding`` for violations of the start, end, verdict sequence.

    Each milestone uses its earliest event time. A batch with any event must have a start event,
    but an in-progress batch is not flagged for milestones it has not reached yet.
    """
    start_time, end_time, release_time, reject_time = map(
        F.col, ("started", "ended", "released", "rejected")
    )
    verdict_time = F.least(release_time, reject_time)
    finding_conditions: dict[str, Column] = {
        "no_start": start_time.isNull(),
        "started_before_mfg_date": utc_date(start_time) < F.col("mfg_date"),
        "end_before_start": end_time < start_time,
        "verdict_without_end": verdict_time.isNotNull() & end_time.isNull(),
        "verdict_before_end": verdict_time < end_time,
        "conflicting_verdicts": release_time.isNotNull() & reject_time.isNotNull(),
    }
    milestones = {
        "started": START,
        "ended": END,
        "released": RELEASE,
        "rejected": REJECT,
    }
    batches = (
        clean.rows(EVENTS, allow_orphans=True)
        .groupBy("batch_id")
        .agg(
            *(
                first_event_time(event_type).alias(name)
                for name, event_type in milestones.items()
            )
        )
    )
    findings = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in finding_conditions.items())
        )
    )
    return clean.with_header(batches, "site_id", "mfg_date").select(
        "batch_id",
        "site_id",
        F.explode(findings).alias("finding"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        verdict_time.alias("verdict_time"),
    )


def masked_failures(clean: CleanView) -> DataFrame:
    """Return tests whose reported result is within spec but whose instrument reading is out of spec.

    ``reporting_gap`` is the absolute difference between the two. A small gap indicates rounding; a large
    one indicates a transcription error or a result that was adjusted to pass.
    """
    tests = get_test_results(
        clean, "test_value", "upper_limit", "lower_limit", allow_orphans=True
    )
    masked = tests.filter(is_out_of_spec("test_value") & ~is_out_of_spec())
    gap = F.abs(F.col("test_value") - F.col("result_value")).alias("reporting_gap")
    return clean.with_header(masked, "site_id").select(
        *QC_TESTS.keys, "site_id", "test_value", *LIMIT_COLUMNS, gap
    )


def carryover_risks(clean: CleanView) -> DataFrame:
    """Return the next batch on each machine that a rejected batch used.

    That batch is the first exposed to residue, regardless of genealogy. It comes from the machine's first event
    after the rejected batch's last one, even if it used the machine before, and is null if there is no later event.
    """
    events = snapshot(clean.rows(EVENTS, "equipment_id"))
    last_uses = events.groupBy("batch_id", "equipment_id").agg(
        F.max("event_time").alias("last_use")
    )
    rejected_batches = events.filter(is_event(REJECT)).select("batch_id").distinct()
    equipment_last_uses = last_uses.filter(F.col("equipment_id").isNotNull())
    rejected_last_uses = join_on(
        equipment_last_uses, rejected_batches, "batch_id", "left_semi"
    ).select(
        "equipment_id",
        F.col("batch_id").alias("rejected_batch_id"),
        F.col("last_use").alias("vacated_at"),
    )
    equipment_events = events.filter(F.col("equipment_id").isNotNull()).select(
        "equipment_id",
        F.col("event_time").alias("next_use_at"),
        F.col("batch_id").alias("next_batch_id"),
    )
    joined = join_asof_forward(
        rejected_last_uses,
        equipment_events,
        ["equipment_id"],
        "vacated_at",
        "next_use_at",
        inclusive=False,
    )
    return joined.withColumn(
        "idle_hours", micros_between("vacated_at", "next_use_at") / MICROS_PER_HOUR
    )

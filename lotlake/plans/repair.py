"""Recover quarantined fact rows by correcting known source data errors."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import Feed
from lotlake.functions.columns import any_of
from lotlake.functions.quality import normalize_id
from lotlake.functions.utc import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_literal,
)
from lotlake.operators.checks import (
    FK_MISSING,
    NOT_NULL,
    REASON,
    NotSeen,
    NotNull,
    Unique,
    tag_failures,
)
from lotlake.operators.dedup import ARRIVAL_ORDER
from lotlake.operators.joins import join_on, join_salted
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView, readiness_checks, standardize_feed
from lotlake.plans.incremental import Reach
from lotlake.plans.maintenance import RELEASED
from lotlake.scratch import snapshot, snapshot_and_measure
from lotlake.sources.quarantine import QUARANTINED_AT
from lotlake.sources.tables import LOAD

# Columns for the raw text of an unparseable timestamp and the row's timestamp precision in microseconds.
TIME_TEXT = "old_time_text"
TIME_PRECISION = "time_precision"

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"

# Precision in microseconds, keyed by the pattern letter of the timestamp's smallest unit.
_PRECISIONS = {
    "S": 1,
    "s": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "H": MICROS_PER_HOUR,
}


class Repair(Protocol):
    """A rule that corrects key values in rejected rows."""

    def apply(
        self, feed: Feed, rejected_df: DataFrame, parent_df: DataFrame
    ) -> DataFrame:
        """Return all rows of ``rejected_df``, with corrected values where the repair applies."""


@dataclass(frozen=True)
class TimeFormatRepair:
    """Reparse invalid timestamps as UTC with an all-numeric Spark ``pattern``, ignoring surrounding spaces."""

    pattern: str

    def apply(
        self, feed: Feed, rejected_df: DataFrame, parent_df: DataFrame
    ) -> DataFrame:
        time_text = F.trim(TIME_TEXT)
        regex = re.sub("[a-zA-Z]", r"\\d", re.escape(self.pattern))
        should_parse = F.isnull(feed.time_column) & time_text.rlike(rf"^{regex}\z")
        parsed_ts = F.when(
            should_parse,
            F.try_to_timestamp(
                F.concat(time_text, F.lit("Z")), F.lit(f"{self.pattern}X")
            ),
        )
        precision = next(
            (
                micros
                for letter, micros in _PRECISIONS.items()
                if letter in self.pattern
            ),
            MICROS_PER_DAY,
        )
        return rejected_df.withColumns(
            {
                feed.time_column: F.coalesce(feed.time_column, parsed_ts),
                TIME_PRECISION: F.when(parsed_ts.isNotNull(), precision).otherwise(
                    F.col(TIME_PRECISION)
                ),
            }
        )


@dataclass(frozen=True)
class ParentIdRepair:
    """Replace an unmatched parent ID with the smallest known ID that differs only in case or surrounding spaces."""

    def apply(
        self, feed: Feed, rejected_df: DataFrame, parent_df: DataFrame
    ) -> DataFrame:
        key = feed.parent_key
        normalized_id = normalize_id(feed.parent_key).alias("spelling")
        unmatched_df = join_on(
            rejected_df.select(key).distinct(), parent_df, key, "left_anti"
        ).select(key, normalized_id)
        id_mapping_df = join_on(
            unmatched_df,
            parent_df.groupBy(normalized_id).agg(F.min(key).alias("_meant")),
            "spelling",
        ).drop("spelling")
        return (
            join_salted(rejected_df, id_mapping_df, key, how="left")
            .withColumn(key, F.coalesce("_meant", key))
            .drop("_meant")
        )


DEFAULT_REPAIRS = (TimeFormatRepair(DAY_FIRST_FORMAT), ParentIdRepair())


def repair_quarantine(
    feed: Feed, clean: CleanView, repairs: Sequence[Repair]
) -> DataFrame:
    """Repair rows that failed the not-null or foreign key check in the run at ``clean.run_time``.

    Changed rows are revalidated and logged in the feed's repairs table, and those that now pass are appended
    to the stored clean table. Duplicate detection compares a repaired timestamp with clean timestamps truncated
    to the same precision. Each run is repaired once; calling this again only completes an interrupted repair.

    Returns:
        The repair log for this run: the repaired rows with their ``old_`` key values, timestamp text and reason,
        and their ``new_status``, which is either a rejection reason or ``released``.
    """
    layer = clean.stored
    load_id = epoch_micros(clean.run_time)
    layer.append_load(
        feed.repairs_table,
        _repair_and_revalidate(feed, clean, repairs),
        load_id,
        is_final=True,
    )
    repair_log_df = (
        layer.read_partitioned(feed.repairs_table)
        .filter(F.col(LOAD) == load_id)
        .drop(LOAD)
    )

    clean_df = layer.read(feed.clean_table)
    released_df = repair_log_df.filter(F.col("new_status") == RELEASED).select(
        clean_df.columns
    )
    existing_keys_df = Reach.of(feed, released_df).keys_among(clean_df)
    layer.append(
        feed.clean_table, join_on(released_df, existing_keys_df, feed.keys, "left_anti")
    )
    return repair_log_df


def _repair_and_revalidate(
    feed: Feed, clean: CleanView, repairs: Sequence[Repair]
) -> DataFrame:
    parent_df = clean.parents(feed)
    old_keys = {f"old_{key}": F.col(key) for key in feed.keys}
    df = _read_rejects(feed, clean).withColumns(
        {**old_keys, TIME_PRECISION: F.lit(1).cast("bigint")}
    )
    for repair in repairs:
        df = repair.apply(feed, df, parent_df)
    is_changed = any_of(
        ~new_value.eqNullSafe(F.col(old_name))
        for old_name, new_value in old_keys.items()
    )
    repaired_df, precisions = snapshot_and_measure(
        df.filter(is_changed), F.collect_set(TIME_PRECISION)
    )

    micros = F.unix_micros(feed.time_column)
    truncated_df = (
        clean.rows(feed)
        .withColumn(
            TIME_PRECISION, F.explode(F.lit(list(precisions)).cast("array<bigint>"))
        )
        .withColumn(
            feed.time_column,
            F.timestamp_micros(micros - F.pmod(micros, TIME_PRECISION)),
        )
    )
    # Filter on the full key, since the repaired rows' batches may cover most of the clean table.
    existing_df = Reach.of(feed, repaired_df).rows_among(truncated_df)
    checks = [
        NotNull(feed.keys),
        Unique(feed.keys, order_by=[*ARRIVAL_ORDER, *old_keys]),
        NotSeen([*feed.keys, TIME_PRECISION], existing_df),
        *readiness_checks(feed, clean.run_time, parent_df),
    ]
    return (
        tag_failures(repaired_df, checks)
        .withColumn("new_status", F.coalesce(REASON, F.lit(RELEASED)))
        .drop(REASON)
    )


def _read_rejects(feed: Feed, clean: CleanView) -> DataFrame:
    """Read repair candidates. Unparseable timestamps are null in quarantine, so those rows come from the raw table."""
    is_current_run = F.col(QUARANTINED_AT) == timestamp_literal(clean.run_time)
    quarantined_df = clean.stored.read(feed.quarantine_table).filter(
        is_current_run & F.col(REASON).isin(NOT_NULL, FK_MISSING)
    )
    quarantined_df = quarantined_df.drop(QUARANTINED_AT).withColumnRenamed(
        REASON, "old_reason"
    )
    is_time_null = F.isnull(feed.time_column)

    raw_df = clean.raw.read(feed.raw_table)
    time_text = (
        F.col(feed.time_column) if feed.time_column in raw_df.columns else F.lit(None)
    )
    unparsed_df = standardize_feed(
        feed, raw_df.withColumn(TIME_TEXT, time_text.cast("string"))
    ).filter(is_time_null)
    deliveries_df = (
        quarantined_df.filter(is_time_null)
        .select(*ARRIVAL_ORDER, "old_reason")
        .distinct()
    )
    return snapshot(
        union_by_name(
            [
                quarantined_df.filter(~is_time_null),
                join_on(unparsed_df, deliveries_df, ARRIVAL_ORDER),
            ]
        )
    )

"""Incremental cleaning of a fact feed, with the same result as a full rebuild from the raw table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.concurrency import run_concurrently
from lotlake.feeds import INGEST_TS, Feed
from lotlake.functions.columns import key_hash
from lotlake.functions.utc import (
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
    utc_month,
)
from lotlake.operators.checks import (
    FUTURE,
    REASON,
    NotSeen,
    apply_additional_checks,
    tag_failures,
)
from lotlake.operators.dedup import get_tie_breakers
from lotlake.operators.joins import narrow_to_hashes
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import (
    RETRYABLE_REASONS,
    feed_checks,
    identity_checks,
    filter_non_null_keys,
    readiness_checks,
    standardize_feed,
)
from lotlake.scratch import materialize, snapshot_and_measure
from lotlake.sources.quarantine import with_quarantine_timestamp
from lotlake.sources.tables import (
    LOAD,
    MONTH,
    Layer,
    TableSource,
    in_months,
    collect_month_numbers,
)

ACCEPTED_AT = "accepted_at"

_IS_NEW = "_dq_is_new"
_REASON_IN_LOAD = "_dq_reason_in_load"


@dataclass(frozen=True)
class IncrementalFact:
    """Manages the tables of a fact feed that is cleaned in incremental loads, numbered from 0.

    Loads are idempotent: each reads only the output of earlier loads and overwrites its own, so it can be
    retried after a failure at any point. Use a dedicated schema, not the one that full rebuilds write to.

    Attributes:
        wait_for: The failure reasons, ``future`` or ``fk_missing``, for which a row stays pending and is
            revalidated on every load. Rows that fail for any other reason are quarantined.
    """

    feed: Feed
    layer: Layer
    wait_for: Sequence[str] = ()

    @property
    def waiting_table(self) -> str:
        return f"{self.feed.name}_waiting"

    @property
    def progress_table(self) -> str:
        return f"{self.feed.name}_progress"

    def clean_rows(self, as_of_load: int) -> DataFrame:
        """Return the rows accepted up to and including the given load."""
        accepted_df = self.layer.read_partitioned(self.feed.clean_table)
        return accepted_df.filter(F.col(LOAD) <= as_of_load).drop(LOAD, MONTH)

    def accepted_in(self, load_id: int) -> DataFrame:
        """Return the rows accepted by a single load."""
        return (
            self.layer.read_partitioned(self.feed.clean_table)
            .filter(F.col(LOAD) == load_id)
            .drop(LOAD, MONTH)
        )

    def waiting_rows(self, as_of_load: int) -> DataFrame:
        """Return the rows pending at the end of the given load, which must be one of the last two."""
        pending_df = self.layer.read_partitioned(self.waiting_table)
        return pending_df.filter(F.col(LOAD) == _pending_partition(as_of_load)).drop(
            LOAD
        )

    def known_parents(self, new_parents_df: DataFrame, load_id: int) -> DataFrame:
        """Record the keys of this load's raw parent rows, and return all keys recorded so far."""
        table = f"{self.feed.name}_known_parents"
        keys_df = (
            filter_non_null_keys(self.feed.parent, new_parents_df)
            .select(self.feed.parent_key)
            .distinct()
        )
        self.layer.append_load(table, keys_df, load_id)
        return (
            self.layer.read_partitioned(table).filter(F.col(LOAD) <= load_id).drop(LOAD)
        )

    def add_load(
        self,
        new_raw_df: DataFrame,
        parents: DataFrame,
        run_time: datetime,
        load_id: int,
        last_run_time: datetime | None = None,
    ) -> None:
        """Validate the new and pending rows, and write each to exactly one table.

        Args:
            last_run_time: The latest run time of all earlier loads, if known. They accepted nothing dated after it,
                so such rows can skip the duplicate lookup against stored rows.
        """
        feed, layer = self.feed, self.layer
        tagged_df = self._tagged(
            standardize_feed(feed, new_raw_df),
            parents,
            run_time,
            load_id,
            last_run_time,
        )
        is_valid = F.col(REASON).isNull()
        is_pending = F.col(REASON).isin(*self.wait_for)
        accepted_df = (
            tagged_df.filter(is_valid)
            .drop(REASON)
            .withColumn(ACCEPTED_AT, timestamp_literal(run_time))
        )
        rejected_df = with_quarantine_timestamp(
            tagged_df.filter(~is_valid & ~is_pending), run_time
        )
        writes = {
            "clean": partial(
                layer.append_load, feed.clean_table, accepted_df, load_id, self._month()
            ),
            "quarantine": partial(
                layer.append_load,
                feed.quarantine_table,
                rejected_df,
                load_id,
                self._reject_month(),
            ),
        }
        if self.wait_for:
            pending_df = tagged_df.filter(is_pending).drop(REASON)
            writes["waiting"] = partial(
                layer.append_load,
                self.waiting_table,
                pending_df,
                _pending_partition(load_id),
            )
        run_concurrently(layer.spark, writes)

    def _tagged(
        self,
        new_df: DataFrame,
        parents: DataFrame,
        run_time: datetime,
        load_id: int,
        last_run_time: datetime | None,
    ) -> DataFrame:
        """Tag each new and pending row with the first check it fails. The checks are evaluated eagerly."""
        feed = self.feed
        if load_id == 0:
            return materialize(
                tag_failures(new_df, feed_checks(feed, run_time, parents))
            )
        not_null_check, unique_check = identity_checks(feed)
        incoming_df = tag_failures(new_df, [not_null_check]).withColumn(
            _IS_NEW, F.lit(True)
        )
        pending_dfs = [self.waiting_rows(load_id - 1)] if self.wait_for else []

        # Every row needs a parent lookup, but only some need a duplicate lookup on their own key.
        may_be_stored = self._may_be_stored(last_run_time)
        masked_keys = (
            F.when(may_be_stored, F.col(key)).alias(key)
            for key in feed.keys
            if key != feed.parent_key
        )
        lookup_keys_df = incoming_df.select(feed.parent_key, *masked_keys)
        scope = Reach.of(
            feed,
            union_by_name(
                [lookup_keys_df, *(df.select(feed.parent_key) for df in pending_dfs)]
            ),
        )

        # Pending rows have a null _IS_NEW, so they sort before new duplicates. The parent lookup shares this shuffle.
        unique_pending_first = replace(
            unique_check,
            order_by=[_IS_NEW, *get_tie_breakers(new_df.columns, feed.keys)],
        )
        checks = [
            unique_pending_first,
            *readiness_checks(feed, run_time, scope.parents_among(parents)),
        ]
        tagged_df = materialize(
            apply_additional_checks(union_by_name([incoming_df, *pending_dfs]), checks)
        )
        rechecked_df = materialize(
            self._reject_stored_keys(tagged_df.filter(may_be_stored), scope, load_id)
        )
        return tagged_df.filter(~may_be_stored).unionByName(rechecked_df).drop(_IS_NEW)

    def _may_be_stored(self, last_run_time: datetime | None) -> Column:
        """Match rows whose key may be in :meth:`_stored_firsts`. Quarantined future rows can have any timestamp."""
        if last_run_time is None or FUTURE in self._given_up:
            return F.lit(True)
        return (
            F.col(_IS_NEW)
            & (F.col(self.feed.time_column) <= timestamp_literal(last_run_time))
        ).eqNullSafe(True)

    def _reject_stored_keys(
        self, tagged_df: DataFrame, scope: "Reach", load_id: int
    ) -> DataFrame:
        """Tag rows whose key is already stored as duplicates, even if they are also future-dated or orphaned."""
        stored_keys_df = union_by_name(
            scope.keys_among(df) for df in self._stored_firsts(scope, load_id)
        )
        reason = F.col(REASON)
        reset_df = tagged_df.withColumns(
            {
                _REASON_IN_LOAD: reason,
                REASON: F.when(~reason.isin(*RETRYABLE_REASONS), reason),
            }
        )
        rechecked_df = apply_additional_checks(
            reset_df, [NotSeen(self.feed.keys, stored_keys_df)]
        )
        return rechecked_df.withColumn(
            REASON, F.coalesce(REASON, _REASON_IN_LOAD)
        ).drop(_REASON_IN_LOAD)

    def _stored_firsts(self, scope: "Reach", load_id: int) -> list[DataFrame]:
        """Read each key's first row from earlier loads. The key includes the timestamp, so other months are pruned."""
        is_earlier_load = F.col(LOAD) < load_id
        history_dfs = [
            self.layer.read_partitioned(self.feed.clean_table).filter(
                is_earlier_load & in_months(scope.months)
            )
        ]
        if self._given_up:
            quarantine_df = self.layer.read_partitioned(self.feed.quarantine_table)
            in_scope = in_months({*scope.months, *scope.years})
            history_dfs.append(
                quarantine_df.filter(
                    is_earlier_load & in_scope & F.col(REASON).isin(self._given_up)
                )
            )
        return history_dfs

    @property
    def _given_up(self) -> list[str]:
        return [reason for reason in RETRYABLE_REASONS if reason not in self.wait_for]

    def _month(self) -> Column:
        return utc_month(self.feed.time_column)

    def _reject_month(self) -> Column | None:
        """Return the partition value for quarantined rows that later loads deduplicate against.

        Future timestamps are widely spread, so those rows are partitioned by year instead of month.
        """
        if not self._given_up:
            return None
        month = F.when(
            F.col(REASON) == FUTURE, F.trunc(self._month(), "year")
        ).otherwise(self._month())
        return F.when(F.col(REASON).isin(self._given_up), month)


class Reach(NamedTuple):
    """The keys, parent keys and months covered by a set of fact rows, used to prune history before a join."""

    feed: Feed
    hashes: DataFrame
    n_hashes: int
    months: list[int]
    years: list[int]

    @classmethod
    def of(cls, feed: Feed, rows: DataFrame) -> "Reach":
        """Build the lookup scope of the standardized ``rows``, eagerly materializing their hashes."""
        hashes_df = rows.select(
            key_hash(feed.keys), _parent_hash(feed), utc_month(feed.time_column)
        ).distinct()
        summary = F.struct(
            F.count("*"),
            collect_month_numbers(F.col("month")),
            collect_month_numbers(F.trunc("month", "year")),
        )
        snapshot_df, metrics = snapshot_and_measure(
            hashes_df.toDF("key", "parent", "month"), summary
        )
        return cls(feed, snapshot_df, *metrics)

    def rows_among(self, history_df: DataFrame) -> DataFrame:
        """Filter the standardized ``history_df`` to rows that may match one of the keys."""
        return narrow_to_hashes(
            history_df,
            key_hash(self.feed.keys),
            self.hashes.select("key"),
            self.n_hashes,
        )

    def keys_among(self, history_df: DataFrame) -> DataFrame:
        """Return only the key columns of :meth:`rows_among`."""
        return self.rows_among(history_df).select(*self.feed.keys)

    def parents_among(self, parents: DataFrame) -> DataFrame:
        """Filter ``parents`` to those that the fact rows may reference."""
        parent_hashes_df = self.hashes.select("parent").distinct()
        return narrow_to_hashes(
            parents, _parent_hash(self.feed), parent_hashes_df, self.n_hashes
        )


def _parent_hash(feed: Feed) -> Column:
    return F.xxhash64(F.col(feed.parent_key).cast("string"))


def _pending_partition(load_id: int) -> int:
    """Alternate pending rows between two partitions, so a load never overwrites the one it reads."""
    return load_id % 2


def merge_new_deliveries(
    feed: Feed,
    raw: TableSource,
    clean: Layer,
    run_time: datetime,
    take_all: bool = False,
    wait_for: Sequence[str] = RETRYABLE_REASONS,
) -> None:
    """Merge the raw rows that earlier runs have not processed into a clean fact table.

    A key's first row stays pending while it is future-dated or lacks a header; later duplicates never replace it.
    Progress is committed last, so the next run retries an interrupted one. It tracks the raw load ids as well
    as the time, so a load is still picked up if it finishes after a merge with a later run time.
    A run with neither a new load nor a later time is a no-op.

    Args:
        take_all: Also process rows whose ``ingest_ts`` is after ``run_time``.
        wait_for: See :class:`IncrementalFact`. It must be the same in every run.
    """
    fact = IncrementalFact(feed, clean, wait_for)
    last_load_id, before = _read_last_progress(fact)
    after = _compute_next_progress(before, raw, feed, epoch_micros(run_time), take_all)
    if after == before:
        return
    load_id = last_load_id + 1
    parents = fact.known_parents(
        _read_new_rows(raw, feed.parent, before and before.of_parent, after.of_parent),
        load_id,
    )
    new_df = _read_new_rows(raw, feed, before and before.own, after.own)
    last_run_time = before and from_epoch_micros(before.run_time)
    fact.add_load(
        new_df, parents, from_epoch_micros(after.run_time), load_id, last_run_time
    )
    clean.append_load(
        fact.progress_table,
        clean.spark.range(1, numPartitions=1).select(after.as_columns()),
        load_id,
    )


class _IngestOffset(NamedTuple):
    """A raw table offset: rows ingested up to ``until`` (epoch microseconds) and, if set, within ``loads``."""

    until: int
    loads: range | None

    def in_time(self) -> Column:
        return F.col(INGEST_TS) <= F.timestamp_micros(F.lit(self.until))

    def in_loads(self) -> Column:
        return (
            F.lit(True)
            if self.loads is None
            else F.col(LOAD).between(self.loads.start, self.loads.stop - 1)
        )


class _Progress(NamedTuple):
    run_time: int
    own: _IngestOffset
    of_parent: _IngestOffset

    def as_columns(self) -> list[Column]:
        timestamps = {"run_time": self.run_time, "taken_until": self.own.until}
        load_ranges = {
            "raw_loads": self.own.loads,
            "parent_loads": self.of_parent.loads,
        }
        load_bounds = {
            name: None if loads is None else [loads.start, loads.stop]
            for name, loads in load_ranges.items()
        }
        return [
            *(
                F.timestamp_micros(F.lit(micros)).alias(name)
                for name, micros in timestamps.items()
            ),
            *(
                F.lit(bounds).cast("array<bigint>").alias(name)
                for name, bounds in load_bounds.items()
            ),
        ]


def _read_last_progress(fact: IncrementalFact) -> tuple[int, _Progress | None]:
    if fact.layer.exists(fact.progress_table):
        timestamps = map(F.unix_micros, ("run_time", "taken_until"))
        progress_df = fact.layer.read_partitioned(fact.progress_table).select(
            LOAD, *timestamps, "raw_loads", "parent_loads"
        )
        for load_id, run_time, watermark, *load_bounds in progress_df.orderBy(
            F.desc(LOAD)
        ).take(1):
            return load_id, _Progress(
                run_time,
                *(
                    _IngestOffset(watermark, bounds and range(*bounds))
                    for bounds in load_bounds
                ),
            )
    return -1, None


def _compute_next_progress(
    before: _Progress | None,
    raw: TableSource,
    feed: Feed,
    run_time: int,
    take_all: bool,
) -> _Progress:
    tables = (feed.raw_table, feed.parent.raw_table)
    load_ranges = [_get_raw_loads(raw, table) for table in tables]
    run_time = max(run_time, before.run_time) if before else run_time
    watermark = max(run_time, before.own.until) if before else run_time
    if take_all:
        ingest_ts_df = union_by_name(
            raw.read(table).select(INGEST_TS) for table in tables
        )
        watermark = (
            ingest_ts_df.filter(~_IngestOffset(watermark, None).in_time())
            .agg(F.unix_micros(F.max(INGEST_TS)))
            .first()[0]
            or watermark
        )
    return _Progress(
        run_time, *(_IngestOffset(watermark, loads) for loads in load_ranges)
    )


def _get_raw_loads(raw: TableSource, table: str) -> range | None:
    return (
        raw.loads(table)
        if isinstance(raw, Layer) and raw.is_partitioned_by(table, LOAD)
        else None
    )


def _read_new_rows(
    raw: TableSource, feed: Feed, before: _IngestOffset | None, after: _IngestOffset
) -> DataFrame:
    df = (
        raw.read(feed.raw_table)
        if after.loads is None
        else raw.read_partitioned(feed.raw_table)
    )
    df = df.filter(after.in_loads() & after.in_time())
    if before:
        # A single combined predicate would prevent both partition pruning and row group skipping.
        df = df.filter(~before.in_loads()).union(
            df.filter(before.in_loads() & ~before.in_time())
        )
    return df.drop(LOAD)

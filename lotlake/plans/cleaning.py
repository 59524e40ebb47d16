"""Standardization and data quality checks for each feed, shared by all jobs and reports."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import FACT_FEEDS, HEADERS, Feed
from lotlake.functions.columns import column
from lotlake.operators.checks import (
    FK_MISSING,
    FUTURE,
    Check,
    ForeignKey,
    NotFuture,
    NotNull,
    Unique,
    filter_valid_rows,
)
from lotlake.operators.dedup import get_required_columns
from lotlake.operators.joins import look_up
from lotlake.operators.skew import Salting, plan_salting
from lotlake.operators.standardize import prevent_filter_pushdown, standardize
from lotlake.sources.tables import TableSource

# Failure reasons produced by the readiness checks.
RETRYABLE_REASONS = (FUTURE, FK_MISSING)


def standardize_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Cast the feed's raw rows, batch or streaming, to their standard types.

    Required columns that have not appeared in any file yet are added as nulls, so a feed with no data
    does not block the others.
    """
    required_columns = (*feed.keys, *feed.text_columns, *feed.attributes)
    if missing_columns := [
        name for name in required_columns if name not in raw_df.columns
    ]:
        columns_by_lower_name = {name.lower(): column(name) for name in raw_df.columns}
        null_string = F.lit(None).cast("string")
        raw_df = raw_df.withColumns(
            {
                name: columns_by_lower_name.get(name, null_string)
                for name in missing_columns
            }
        )
    return standardize(
        raw_df,
        text=feed.text_columns,
        time=feed.time_column,
        numbers=feed.number_columns,
    )


def filter_non_null_keys(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Standardize the rows and drop those with a null in any key column. Duplicates are kept."""
    typed_df = prevent_filter_pushdown(
        standardize_feed(feed, raw_df), [feed.time_column] if feed.time_column else []
    )
    return NotNull(feed.keys).keep(typed_df)


def identity_checks(feed: Feed) -> list[Check]:
    """Return the key checks, which run first and whose failures are permanent."""
    return (
        [NotNull(feed.keys), Unique(feed.keys)] if feed.unique else [NotNull(feed.keys)]
    )


def readiness_checks(
    feed: Feed,
    run_time: datetime,
    parents: DataFrame | None,
    salting: Salting | None = None,
) -> list[Check]:
    """Return the retryable checks, which run last. A row may pass at a later run time or once its parent arrives."""
    checks: list[Check] = []
    if feed.time_column:
        checks.append(NotFuture(feed.time_column, run_time))
    if parents is not None:
        checks.append(ForeignKey(feed.parent_key, parents, salting=salting))
    return checks


def feed_checks(
    feed: Feed, run_time: datetime, parents: DataFrame | None
) -> list[Check]:
    """Return all of the feed's checks in order. ``parents`` holds the clean rows of its parent feed."""
    return [*identity_checks(feed), *readiness_checks(feed, run_time, parents)]


@dataclass(frozen=True)
class CleanView:
    """Reads clean rows from the ``stored`` clean layer if given, otherwise computes them from ``raw``.

    Callers specify the columns they need. Spark cannot prune the others from a raw table, because every
    column is a tie-breaker during deduplication.
    """

    raw: TableSource
    run_time: datetime
    stored: TableSource | None = None
    _saltings: dict[Feed, Salting] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rows(self, feed: Feed, *columns: str, allow_orphans: bool = False) -> DataFrame:
        """Return the feed's clean rows, with the key columns and the requested ``columns``.

        Args:
            allow_orphans: Skip the foreign key check, for callers whose own inner join to the parent
                drops orphan rows anyway.
        """
        if self.is_stored(feed):
            return self.stored.read(feed.clean_table).select(*feed.keys, *columns)
        df = self.narrowed(
            feed, filter_non_null_keys(feed, self.raw.read(feed.raw_table)), *columns
        )
        parents = None if allow_orphans else self.parents(feed)
        readiness = readiness_checks(
            feed,
            self.run_time,
            parents,
            None if parents is None else self._salting(feed),
        )
        return filter_valid_rows(df, [*identity_checks(feed), *readiness]).select(
            *feed.keys, *columns
        )

    def whole_rows(self, feed: Feed) -> DataFrame:
        """Like :meth:`rows`, with all columns in table order."""
        if self.is_stored(feed):
            return self.stored.read(feed.clean_table)
        all_columns = self.raw.read(feed.raw_table).columns
        non_key_columns = [name for name in all_columns if name not in feed.keys]
        return self.rows(feed, *non_key_columns).select(*all_columns)

    def with_header(self, df: DataFrame, *columns: str) -> DataFrame:
        """Inner join ``df`` to the clean batch headers, adding the requested header ``columns``."""
        return self.with_batch(df, self.rows(HEADERS, *columns))

    def with_batch(self, df: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Inner join ``df`` to ``batches_df`` on ``batch_id``.

        Event- and test-level rows use the salting plan of their full feed, whose batch ids are cheap to check for skew.
        Other inputs are assumed to be per-batch aggregates, which cannot be skewed and are already partitioned to join.
        """
        feed = next(
            (feed for feed in FACT_FEEDS if set(feed.keys) <= set(df.columns)), None
        )
        return (
            look_up(df, batches_df, "batch_id", self._salting(feed))
            if feed
            else df.join(batches_df, "batch_id")
        )

    def parents(self, feed: Feed) -> DataFrame | None:
        """Return the clean keys of the parent feed, or None if the feed has no parent."""
        return self.rows(feed.parent) if feed.parent else None

    def is_stored(self, feed: Feed) -> bool:
        """Return whether the feed's clean rows are read from a table rather than computed from raw data."""
        return self.stored is not None and feed.keeps_clean_table

    @staticmethod
    def narrowed(feed: Feed, typed_df: DataFrame, *columns: str) -> DataFrame:
        """Prune columns that affect neither the check results nor the values of the requested ``columns``."""
        fk_columns = [feed.parent_key] if feed.parent else []
        return typed_df.select(
            *get_required_columns(typed_df.columns, feed.keys, [*columns, *fk_columns])
        )

    def _salting(self, feed: Feed) -> Salting:
        if feed not in self._saltings:
            df = (
                self.whole_rows(feed)
                if self.is_stored(feed)
                else standardize_feed(feed, self.raw.read(feed.raw_table))
            )
            self._saltings[feed] = plan_salting(df, column(feed.parent_key))
        return self._saltings[feed]

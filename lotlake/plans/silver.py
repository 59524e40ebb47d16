"""Clean (silver) layer jobs: rebuild each clean table from its raw table and quarantine rejected rows."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lotlake.concurrency import run_concurrently
from lotlake.feeds import (
    EQUIPMENT,
    FACT_FEEDS,
    HEADERS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MASTER,
    SITES,
    SOURCE_FILE,
    Feed,
)
from lotlake.operators.checks import REASON, NotSeen, Split, run_checks
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import feed_checks, standardize_feed
from lotlake.plans.products import build_product_dimension
from lotlake.sources.quarantine import ensure_timestamp_column, quarantine
from lotlake.sources.tables import Layer, TableSource, row_counts

PRODUCT_TABLE = "dim_product_sl"

# Rejection reason for rows from a rolled-back delivery.
WITHDRAWN = "withdrawn"


class CleaningRun:
    """One run over the raw tables. ``run_time`` is the cutoff for future-dated rows and the quarantine timestamp.

    Clean tables are overwritten, while quarantine tables retain rows from other runs. An interrupted run
    can be restarted with the same run time; with ``resume`` it skips completed feeds.
    """

    def __init__(
        self, raw: TableSource, clean: Layer, run_time: datetime, resume: bool = False
    ):
        self.raw = raw
        self.clean = clean
        self.run_time = run_time
        self.resume = resume

    def build_all(self) -> DataFrame:
        """Run the dimension and fact jobs concurrently, and return all row counts."""
        jobs = {"dimensions": self.build_dimensions, "facts": self.build_facts}
        return union_by_name(run_concurrently(self.clean.spark, jobs).values())

    def build_dimensions(self) -> DataFrame:
        """Write the three clean dimensions and four quarantine tables, and return their row counts."""
        ensure_timestamp_column(self.clean, SITES.quarantine_table)
        steps = {
            "product dimension": self.build_products,
            "product master": partial(self.clean_feeds, PRODUCT_MASTER),
            "product attributes": partial(self.clean_feeds, PRODUCT_ATTRIBUTES),
            "sites, then equipment": partial(self.clean_feeds, SITES, EQUIPMENT),
        }
        run_concurrently(self.clean.spark, steps)
        feeds = (SITES, EQUIPMENT, PRODUCT_MASTER, PRODUCT_ATTRIBUTES)
        return row_counts(self.clean, [PRODUCT_TABLE, *_written_tables(feeds)])

    def build_facts(self, feeds: Sequence[Feed] = FACT_FEEDS) -> DataFrame:
        """Clean the batch headers and then the fact ``feeds``, and return row counts for all their tables."""
        self.clean_feeds(HEADERS)
        run_concurrently(
            self.clean.spark,
            {feed.name: partial(self.clean_feeds, feed) for feed in feeds},
        )
        return row_counts(self.clean, _written_tables([HEADERS, *feeds]))

    def build_products(self) -> None:
        """Rebuild the product dimension by joining the unvalidated raw tables."""
        self.clean.replace(
            PRODUCT_TABLE, build_product_dimension(self.raw, self.run_time)
        )

    def clean_feeds(self, *feeds: Feed) -> None:
        """Write each feed's tables in order. A feed's parent must be cleaned first."""
        for feed in feeds:
            if not feed.keeps_clean_table:
                self.quarantine_rejects(feed)
            elif not (
                self.resume and self.clean.was_built(feed.clean_table, self.run_time)
            ):
                self._write_both_sides(feed)

    def quarantine_rejects(self, feed: Feed) -> None:
        """Validate the feed and write only the rejected rows."""
        quarantine(
            self.clean,
            feed.quarantine_table,
            self.checked(feed).bad_with_reason,
            self.run_time,
        )

    def checked(self, feed: Feed) -> Split:
        """Return the feed's typed rows, each tagged with its first failed check. Nothing is written."""
        parent_df = self.clean.read(feed.parent.clean_table) if feed.parent else None
        checks = feed_checks(feed, self.run_time, parent_df)
        if self.clean.exists(feed.withdrawals_table):
            checks.insert(
                0,
                NotSeen(
                    [SOURCE_FILE],
                    self.clean.read(feed.withdrawals_table),
                    reason=WITHDRAWN,
                ),
            )
        return run_checks(standardize_feed(feed, self.raw.read(feed.raw_table)), checks)

    def _write_both_sides(self, feed: Feed) -> None:
        with self.clean.replacing(
            feed.clean_table, self.checked(feed).tagged, unless=REASON
        ) as rejected_df:
            quarantine(self.clean, feed.quarantine_table, rejected_df, self.run_time)
        self.clean.mark_built(feed.clean_table, self.run_time)


def _written_tables(feeds: Sequence[Feed]) -> list[str]:
    clean_tables = [feed.clean_table for feed in feeds if feed.keeps_clean_table]
    return clean_tables + [feed.quarantine_table for feed in feeds]

"""The nightly pipeline: load new landing files, then rebuild the clean layer and the marts."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotlake.concurrency import run_concurrently
from lotlake.feeds import FEEDS, Feed
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import KPI_TABLE, publish_marts
from lotlake.plans.silver import CleaningRun
from lotlake.sources.landing import LandingFolder
from lotlake.sources.tables import CountingLayer, Layer, TableSource, report_counts
from lotlake.streaming.ingest import Loader

# The loader's load ids start at 0, so this one cannot collide with them.
_HISTORY_LOAD = -1


class Warehouse(NamedTuple):
    """The three layers: raw ingested data, validated rows with their quarantine tables, and the star schema."""

    raw: Layer
    clean: Layer
    mart: Layer

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        raw: str = "bronze",
        clean: str = "silver",
        mart: str = "gold",
        root: str | None = None,
        file_format: str = "parquet",
    ) -> "Warehouse":
        """Open the named schemas. Missing ones are created under ``root``, or in the catalog's default location."""
        return cls(
            *(
                Layer(spark, name, root and f"{root}/{name}", file_format)
                for name in (raw, clean, mart)
            )
        )

    def import_history(self, source: TableSource) -> None:
        """Seed the raw layer with tables loaded elsewhere, so that new landing files are appended to them.

        Their column types become the feeds' schemas. Importing again overwrites the previous import.
        """

        def import_feed(feed: Feed) -> None:
            self.raw.append_load(
                feed.raw_table, source.read(feed.raw_table), _HISTORY_LOAD
            )

        run_concurrently(
            self.raw.spark, {feed.name: partial(import_feed, feed) for feed in FEEDS}
        )

    def clean_view(self, run_time: datetime) -> CleanView:
        """Return a view of the stored clean layer for reports, analyses and models."""
        return CleanView(self.raw, run_time, stored=self.clean)

    def loader(self, landing: str) -> Loader:
        """Create this warehouse's loader. Its state is stored alongside the raw tables, so they move together."""
        return Loader(
            LandingFolder(self.raw.spark, landing),
            self.raw,
            f"{self.raw.location}/_loader-state",
        )


class NightlyResult(NamedTuple):
    """The published daily OOS KPI and the row count of every table after the run."""

    daily_oos: DataFrame
    row_counts: dict[str, int]


def run_nightly(
    warehouse: Warehouse, landing: str, run_time: datetime, resume: bool = False
) -> NightlyResult:
    """Refresh all three layers from the landing folder, logging row counts after each.

    Each layer completes before the next one starts. The job is idempotent: rerunning with the same run time,
    whether or not it failed, leaves the tables as one successful run would.
    """
    clean = CountingLayer.of(warehouse.clean)
    mart = CountingLayer.of(warehouse.mart)
    counts = report_counts(warehouse.loader(landing).load_all(run_time))
    counts |= report_counts(
        CleaningRun(warehouse.raw, clean, run_time, resume).build_all()
    )
    counts |= report_counts(publish_marts(clean, mart))
    return NightlyResult(mart.read(KPI_TABLE), counts)

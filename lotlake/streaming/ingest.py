"""Raw layer ingestion: stream each new landing file into its raw table exactly once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlake.concurrency import run_concurrently
from lotlake.feeds import FEEDS, Feed
from lotlake.functions.utc import timestamp_literal
from lotlake.scratch import new_scratch_path
from lotlake.sources.feed_schema import (
    FeedColumn,
    SchemaStore,
    TypeCounter,
    to_feed_columns,
    to_raw_rows,
    raw_table_schema,
    find_unknown_headers,
)
from lotlake.sources.landing import Delivery, LandingFolder
from lotlake.sources.tables import Layer, row_counts
from lotlake.streaming.runner import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """Loads feeds from one landing folder, with one stream, checkpoint and stored schema per feed.

    A feed's schema is read from its schema store, falling back to the existing raw table. New columns are
    added to both, with types inferred from all pending files, even if those span multiple micro-batches.
    Column types never change once set.

    Attributes:
        state_dir: A shared folder for checkpoints and schemas. It must persist across runs.
        infer_types: If false, new columns are loaded as strings.
    """

    landing: LandingFolder
    raw: Layer
    state_dir: str
    infer_types: bool = True

    def load_all(self, run_time: datetime, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Load the feeds concurrently, wait for all to finish, and return the raw tables' row counts.

        One feed's failure does not stop the others. Failures are raised before rows are counted.
        """
        run_concurrently(
            self.raw.spark,
            {feed.name: partial(self.load, feed, run_time) for feed in feeds},
        )
        return row_counts(self.raw, [feed.raw_table for feed in feeds])

    def load(self, feed: Feed, run_time: datetime) -> None:
        """Ingest the feed's unprocessed files with ``run_time`` as the ingestion timestamp, then stop."""
        run = StreamRun(f"{self.state_dir}/checkpoints/{feed.name}")
        run.claim(self.raw, feed.raw_table)

        def append_micro_batch(lines_df: DataFrame, micro_batch_id: int) -> None:
            delivery = self.landing.delivery(lines_df)
            schema = self._schema_covering(feed, delivery, run_time)
            self.raw.append_load(
                feed.raw_table,
                to_raw_rows(delivery, schema, run_time),
                micro_batch_id,
                is_final=True,
            )

        run.start(self.landing.lines(feed), append_micro_batch).awaitTermination()
        if not self.raw.exists(feed.raw_table):
            self.raw.create_for_loads(
                feed.raw_table, raw_table_schema(self.stored_schema(feed))
            )

    def stored_schema(self, feed: Feed) -> list[FeedColumn]:
        """Return the feed's current columns, empty until a schema is declared or inferred from a file with data."""
        return self._store(feed).read()

    def declare_schema(self, feed: Feed, schema_ddl: str) -> None:
        """Set column types from a DDL string (``"name type, ..."``) before the feed's first load."""
        if self.stored_schema(feed):
            raise ValueError(f"feed {feed.name} already has a stored schema")
        self._store(feed).write(to_feed_columns(StructType.fromDDL(schema_ddl)))

    def infer_schemas(self, run_time: datetime, feeds: Sequence[Feed] = FEEDS) -> None:
        """Concurrently infer and store missing schemas for feeds that have data, without ingesting any rows."""
        run_concurrently(
            self.raw.spark,
            {feed.name: partial(self.infer_schema, feed, run_time) for feed in feeds},
        )

    def infer_schema(self, feed: Feed, run_time: datetime) -> list[FeedColumn]:
        """Return the feed's stored schema. If there is none, infer it from all the feed's files and store it."""
        schema = self.stored_schema(feed)
        if not schema:
            schema = self._census_of(self.landing.lines(feed), []).extend([], run_time)
            if schema:
                self._store(feed).write(schema)
        return schema

    def _store(self, feed: Feed) -> SchemaStore:
        return SchemaStore(self.raw.spark, f"{self.state_dir}/schemas/{feed.name}")

    def _census_of(
        self, lines_df: DataFrame, known_cols: Sequence[FeedColumn]
    ) -> TypeCounter:
        """Count value types for new columns in a separate stream with a scratch checkpoint, ingesting no rows."""
        type_counter = TypeCounter(self.infer_types)
        run = StreamRun(new_scratch_path(self.raw.spark, "inference"))
        run.start(
            lines_df,
            lambda df, _: type_counter.add(self.landing.delivery(df), known_cols),
        ).awaitTermination()
        return type_counter

    def _schema_covering(
        self, feed: Feed, delivery: Delivery, run_time: datetime
    ) -> list[FeedColumn]:
        stored_schema = schema = self.stored_schema(feed)
        if not stored_schema and self.raw.exists(feed.raw_table):
            schema = to_feed_columns(self.raw.read(feed.raw_table).schema)
        if self.infer_types and find_unknown_headers(delivery, schema):
            pending_df = self.landing.lines(feed).filter(
                F.col("modified_at") >= timestamp_literal(delivery.oldest_file_time)
            )
            type_counter = self._census_of(pending_df, schema)
        else:
            type_counter = TypeCounter(self.infer_types)
            type_counter.add(delivery, schema)
        schema = type_counter.extend(schema, run_time)
        if schema != stored_schema:
            self._store(feed).write(schema)
            log.info(
                "%s: new columns %s",
                feed.raw_table,
                [col.name for col in schema[len(stored_schema) :]],
            )
        return schema

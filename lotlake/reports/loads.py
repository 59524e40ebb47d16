"""Ingestion reports: file-level lineage and schema evolution for each feed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import FEEDS, INGEST_TS, RESCUED_DATA, SOURCE_FILE, Feed
from lotlake.functions.columns import column
from lotlake.operators.union import union_by_name
from lotlake.reports.profiles import table_name
from lotlake.sources.feed_schema import FeedColumn
from lotlake.sources.tables import TableSource
from lotlake.streaming.ingest import Loader

_STORED_COLUMN_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "inferred_type": pa.string(),
        "filled_rows": pa.int64(),
    }
)
_COLUMN_HISTORY_SCHEMA = (
    "struct<table_name string, column_name string, added_at timestamp, "
    "filled_rows bigint, null_rows bigint, min_value string, max_value string>"
)


def rows_per_file(raw: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return raw table lineage: each source file's ingestion time, target table and row count."""
    lineage_df = union_by_name(
        raw.read(feed.raw_table).select(SOURCE_FILE, INGEST_TS, table_name(feed))
        for feed in feeds
    )
    return lineage_df.groupBy(*lineage_df.columns).agg(F.count("*").alias("row_count"))


def stored_schemas(loader: Loader, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """List each stored CSV column with its type and the number of values used to infer it."""
    records = [
        dict(
            zip(
                _STORED_COLUMN_SCHEMA.names,
                (feed.raw_table, field.header, field.type, field.filled_rows),
            )
        )
        for feed in feeds
        for field in loader.stored_schema(feed)
    ]
    return loader.raw.spark.createDataFrame(
        pa.Table.from_pylist(records, _STORED_COLUMN_SCHEMA)
    )


def column_history(loader: Loader, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Profile each raw CSV column: when it was added, its non-null and null counts, and its min and max as strings."""

    def profile_column(feed: Feed, field: FeedColumn) -> Column:
        col = column(field.name)
        metadata = map(F.lit, (feed.raw_table, field.header, field.added_at))
        stats = F.count(col), F.count_if(F.isnull(col)), F.min(col), F.max(col)
        return F.struct(*metadata, *stats).cast(_COLUMN_HISTORY_SCHEMA)

    def profile_feed(feed: Feed) -> DataFrame:
        profiles = F.array(
            *(profile_column(feed, field) for field in loader.stored_schema(feed))
        )
        profiles_df = loader.raw.read(feed.raw_table).agg(
            profiles.cast(f"array<{_COLUMN_HISTORY_SCHEMA}>").alias("entries")
        )
        return profiles_df.select(F.inline("entries"))

    return union_by_name(map(profile_feed, feeds))


def rescued_columns() -> Column:
    """Return the sorted, comma-separated names of a raw row's columns with type mismatches, or null if none."""
    return F.array_join(F.sort_array(F.json_object_keys(RESCUED_DATA)), ",").alias(
        "rescued_columns"
    )

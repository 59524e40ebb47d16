"""Data profiling reports: table previews, column statistics, cast failures and rescued data."""

from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from lotlake.feeds import FACT_FEEDS, FEEDS, INGEST_TS, RESCUED_DATA, SOURCE_FILE, Feed
from lotlake.functions.columns import column, sum_if
from lotlake.functions.parsing import parse_double, parse_timestamp
from lotlake.operators.union import union_by_name
from lotlake.sources.tables import TableSource

RAW_TABLES = tuple(feed.raw_table for feed in FEEDS)

_LINEAGE_FIELDS = {SOURCE_FILE: pa.string(), INGEST_TS: pa.timestamp("us", "UTC")}
_PREVIEW_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "row_no": pa.int32(),
        "first_value": pa.string(),
        **_LINEAGE_FIELDS,
        "row_json": pa.string(),
    }
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def table_name(feed: Feed) -> Column:
    """Return the feed's raw table name as a literal ``table_name`` column."""
    return F.lit(feed.raw_table).alias("table_name")


def preview_tables(
    source: TableSource, tables: Iterable[str] = RAW_TABLES, size: int = 10
) -> DataFrame:
    """Return up to ``size`` arbitrary rows per table as JSON, with row numbers and any lineage columns.

    Works on any layer. Rows are collected eagerly: Spark scans one split per table, and more only if needed.
    """

    def collect_preview_rows(table: str) -> list[dict]:
        df = source.read(table)
        source_file, ingest_ts = (
            column(name) if name in df.columns else F.lit(None)
            for name in _LINEAGE_FIELDS
        )
        preview_df = df.select(
            column(df.columns[0]).cast("string"),
            source_file.cast("string"),
            F.unix_micros(ingest_ts.cast("timestamp")),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}),
        )
        return [
            dict(zip(_PREVIEW_SCHEMA.names, (table, row_no, *row)))
            for row_no, row in enumerate(preview_df.take(size), 1)
        ]

    return source.spark.createDataFrame(
        pa.Table.from_pylist(
            [*chain(*map(collect_preview_rows, tables))], _PREVIEW_SCHEMA
        )
    )


def column_profile(raw: TableSource) -> DataFrame:
    """Compute null and exact distinct counts per raw column, plus blank count and max length for string columns.

    Pre-aggregating by value distributes each column across all tasks and collapses duplicate values.
    """
    fields = [
        (feed, field) for feed in FEEDS for field in raw.read(feed.raw_table).schema
    ]
    column_index = F.col("number")
    value = F.col("value")
    value_count = F.col("count")

    def unpivot_feed(feed: Feed) -> DataFrame:
        indexed_values = [
            F.struct(
                F.lit(index).alias("number"), _to_lossless_string(field).alias("value")
            )
            for index, (field_feed, field) in enumerate(fields)
            if field_feed is feed
        ]
        return raw.read(feed.raw_table).select(F.inline(F.array(*indexed_values)))

    value_counts_df = (
        union_by_name(map(unpivot_feed, FEEDS)).groupBy(column_index, value).count()
    )
    # Add a zero count per column so that empty tables still appear in the report.
    zeros_df = raw.spark.range(len(fields), numPartitions=1).select(
        F.col("id").alias("number"), F.lit(0).alias("count")
    )
    is_string = F.lit([isinstance(field.dataType, StringType) for _, field in fields])[
        column_index
    ]
    stats_df = (
        union_by_name([value_counts_df, zeros_df])
        .groupBy(column_index)
        .agg(
            F.lit([feed.raw_table for feed, _ in fields])[column_index].alias(
                "table_name"
            ),
            F.lit([field.name for _, field in fields])[column_index].alias(
                "column_name"
            ),
            F.sum(value_count).alias("row_count"),
            sum_if(value.isNull(), value_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(is_string, sum_if(F.trim(value) == "", value_count)).alias(
                "blank_count"
            ),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )
    return stats_df.drop("number")


def _to_lossless_string(field: StructField) -> Column:
    """Cast a field to string so that two strings are equal if and only if the original values are."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.cast("string")


def cast_losses(raw: TableSource) -> DataFrame:
    """Count fact values that standardization casts to null, grouped by pattern (digit sequences become ``9``)."""

    def find_cast_failures(feed: Feed) -> DataFrame:
        df = raw.read(feed.raw_table)
        parsers = {feed.time_column: parse_timestamp} | dict.fromkeys(
            feed.number_columns, parse_double
        )
        failed_values = {
            name: (
                F.when(parsers[name](name).isNull(), F.col(name))
                if dtype == "string"
                else F.lit(None)
            )
            for name, dtype in df.dtypes
            if name in parsers
        }
        structs = [
            F.struct(F.lit(name).alias("column_name"), text.alias("text"))
            for name, text in failed_values.items()
        ]
        return df.select(table_name(feed), F.inline(F.array(*structs))).filter(
            F.col("text").isNotNull()
        )

    return (
        union_by_name(map(find_cast_failures, FACT_FEEDS))
        .groupBy(
            "table_name",
            "column_name",
            F.regexp_replace("text", "[0-9]+", "9").alias("shape"),
        )
        .agg(F.count("*").alias("lost_rows"), F.min("text").alias("example_value"))
    )


def rescued_values(raw: TableSource) -> DataFrame:
    """Summarize the values that ingestion stored in ``_rescued_data``, per raw table and column.

    Text that is not a valid JSON object is counted under a null column name.
    """
    rescued_json = F.col(RESCUED_DATA)
    rescued_df = union_by_name(
        raw.read(feed.raw_table)
        .filter(rescued_json.isNotNull())
        .select(table_name(feed), rescued_json, SOURCE_FILE, INGEST_TS)
        for feed in FEEDS
    )
    # Spark ignores trailing content after a complete JSON value. To detect it, wrap the text in an array and append
    # a sentinel that the text cannot contain. The parser only reaches the sentinel if it consumed the whole text.
    sentinel = F.sha2(rescued_json, 256)
    wrapped_json = F.concat(
        F.lit("["), rescued_json, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    objects = F.from_json(
        wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    parsed_map = F.when(
        (F.size("objects") == 2) & (F.get("objects", 1)["seal"] == sentinel),
        F.get("objects", 0),
    )
    fallback_entries = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), rescued_json.alias("value"))
    )
    entries_df = (
        rescued_df.withColumn("objects", objects)
        .withColumn("members", F.coalesce(F.map_entries(parsed_map), fallback_entries))
        .select("*", F.posexplode("members").alias("position", "member"))
    )
    key = F.col("member.key")
    is_duplicate_key = F.array_position("members.key", key) <= F.col("position")
    return entries_df.groupBy("table_name", key.alias("column_name")).agg(
        F.count_if(key.isNull() | ~is_duplicate_key).alias("rescued_rows"),
        F.count_distinct("member.value").alias("distinct_values"),
        F.count_distinct(SOURCE_FILE).alias("file_count"),
        F.max(INGEST_TS).alias("last_ingest_ts"),
    )

"""Queries that apply the generic operators to the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.dataset import YEAR_END
from lotlake.feeds import (
    INGEST_METADATA_COLUMNS,
    EQUIPMENT,
    EVENTS,
    HEADERS,
    INGEST_TS,
    PRODUCT_MASTER,
    QC_TESTS,
    SITES,
    SOURCE_FILE,
    Feed,
)
from lotlake.operators.checks import (
    REASON,
    ForeignKey,
    NotFuture,
    NotNull,
    Split,
    Unique,
    run_checks,
)
from lotlake.operators.standardize import standardize
from lotlake.operators.union import union_by_name
from lotlake.sources.tables import ParquetFolder


def standardize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events with parsed timestamp and numeric columns alongside the raw time and value."""
    events = ParquetFolder(spark, data_dir).read(EVENTS.raw_table)
    events = events.withColumns(
        {"raw_time": F.col("event_time"), "raw_value": F.col("event_value")}
    )
    numeric_cols = ["event_value", "qty", "amount", "test_value"]
    typed_df = standardize(events, time="event_time", numbers=numeric_cols)
    present_cols = [name for name in numeric_cols if name in typed_df.columns]
    return typed_df.select(
        "batch_id",
        "event_type",
        "raw_time",
        "event_time",
        "raw_value",
        *present_cols,
        SOURCE_FILE
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw QC test as valid if its batch, test name and time are all non-null."""
    result = NotNull(QC_TESTS.keys).split(
        ParquetFolder(spark, data_dir).read(QC_TESTS.raw_table)
    )
    return _select_with_valid_flag(result, *QC_TESTS.keys, "result_value", SOURCE_FILE)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw event as valid if it is the first occurrence of its batch, type and raw timestamp."""
    result = Unique(EVENTS.keys).split(
        ParquetFolder(spark, data_dir).read(EVENTS.raw_table)
    )
    return _select_with_valid_flag(
        result, *EVENTS.keys, "event_value", INGEST_TS, SOURCE_FILE
    )


def check_no_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw QC test as valid if its raw timestamp is not after the end of the year."""
    result = NotFuture("test_time", YEAR_END).split(
        ParquetFolder(spark, data_dir).read(QC_TESTS.raw_table)
    )
    return _select_with_valid_flag(result, *QC_TESTS.keys, SOURCE_FILE)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw event as valid if its ``equipment_id`` is null or exists in the raw equipment table."""
    raw = ParquetFolder(spark, data_dir)
    result = ForeignKey("equipment_id", raw.read(EQUIPMENT.raw_table)).split(
        raw.read(EVENTS.raw_table)
    )
    return _select_with_valid_flag(result, *EVENTS.keys, "equipment_id", SOURCE_FILE)


def check_chain_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw headers with a stricter check chain that deduplicates last, so a valid resend can be kept."""
    raw = ParquetFolder(spark, data_dir)
    checks = [
        NotNull(["batch_id", "mfg_date"]),
        NotFuture("mfg_date", YEAR_END),
        ForeignKey("site_id", raw.read(SITES.raw_table), reason="site_missing"),
        ForeignKey(
            "product_id", raw.read(PRODUCT_MASTER.raw_table), reason="product_missing"
        ),
        Unique(["batch_id"]),
    ]
    result = run_checks(raw.read(HEADERS.raw_table), checks)
    output_cols = [
        "batch_id",
        "site_id",
        "product_id",
        "parent_batch_id",
        "mfg_date",
        "batch_size",
    ]
    status = F.coalesce(REASON, F.lit("good")).alias("dq_status")
    return result.tagged.select(*output_cols, INGEST_TS, SOURCE_FILE, status)


def quarantine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw equipment, header, event and QC test rows that have a null key column."""
    raw = ParquetFolder(spark, data_dir)

    def get_null_key_rows(feed: Feed) -> DataFrame:
        invalid_df = NotNull(feed.keys).split(raw.read(feed.raw_table)).bad
        return invalid_df.select(F.lit(feed.raw_table).alias("table_name"), "*")

    quarantine_df = union_by_name(
        map(get_null_key_rows, (HEADERS, EQUIPMENT, EVENTS, QC_TESTS))
    )
    return quarantine_df.select(
        *sorted(quarantine_df.columns, key=lambda name: name in INGEST_METADATA_COLUMNS)
    )


def _select_with_valid_flag(result: Split, *cols: str) -> DataFrame:
    return result.tagged.select(*cols, F.isnull(REASON).alias("is_good"))

"""Warehouse job entry points. Each job starts from empty target tables and reads its result back from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.dataset import (
    END_OF_MARCH,
    END_OF_SEPTEMBER,
    MID_YEAR,
    YEAR_END,
    clean_view,
)
from lotlake.feeds import (
    EQUIPMENT,
    EVENTS,
    HEADERS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MASTER,
    QC_TESTS,
    SOURCE_METADATA_COLUMNS,
    SITES,
    SOURCE_FILE,
    Feed,
)
from lotlake.functions.quality import OUT_OF_SPEC, is_event
from lotlake.functions.utc import timestamp_literal, utc_date, utc_month
from lotlake.operators.checks import REASON
from lotlake.operators.joins import join_on
from lotlake.operators.union import union_by_name
from lotlake.plans import gold, maintenance, members, products, repair, rollback
from lotlake.plans.cleaning import CleanView
from lotlake.plans.incremental import merge_new_deliveries
from lotlake.plans.silver import PRODUCT_TABLE, CleaningRun
from lotlake.reports.rejects import delivery_gate
from lotlake.scratch import snapshot
from lotlake.sources.quarantine import QUARANTINED_AT
from lotlake.sources.tables import (
    CountingLayer,
    IngestRangeSource,
    Layer,
    ParquetFolder,
    report_counts,
    row_counts,
)


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension by joining the raw master and attribute tables."""
    run = _new_run(spark, data_dir)
    run.build_products()
    return run.clean.read(PRODUCT_TABLE)


def silver_dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site rows with a non-null key, without deduplicating."""
    return _build_clean_layer(spark, data_dir, SITES).read(SITES.clean_table)


def silver_dim_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per equipment key, excluding those that reference an unknown site."""
    return _build_clean_layer(spark, data_dir, SITES, EQUIPMENT).read(
        EQUIPMENT.clean_table
    )


def silver_batch_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first header for each batch."""
    return _build_clean_facts(spark, data_dir).read(HEADERS.clean_table)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events that pass the not-null, duplicate, future timestamp and batch foreign key checks."""
    return _build_clean_facts(spark, data_dir, EVENTS).read(EVENTS.clean_table)


def silver_qc_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed QC tests that pass the not-null, duplicate, future timestamp and batch foreign key checks."""
    return _build_clean_facts(spark, data_dir, QC_TESTS).read(QC_TESTS.clean_table)


def quarantine_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product master rows with a null or duplicate key."""
    return (
        _build_clean_layer(spark, data_dir, PRODUCT_MASTER)
        .read(PRODUCT_MASTER.quarantine_table)
        .drop(REASON)
    )


def quarantine_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product attribute rows with a null or duplicate key."""
    return (
        _build_clean_layer(spark, data_dir, PRODUCT_ATTRIBUTES)
        .read(PRODUCT_ATTRIBUTES.quarantine_table)
        .drop(REASON)
    )


def quarantine_dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site rows with a null key."""
    return _build_clean_layer(spark, data_dir, SITES).read(SITES.quarantine_table)


def quarantine_dim_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected equipment rows, each with its first failed check."""
    return _build_clean_layer(spark, data_dir, SITES, EQUIPMENT).read(
        EQUIPMENT.quarantine_table
    )


def quarantine_batch_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected headers, each with its first failed check."""
    return _build_clean_layer(spark, data_dir, HEADERS).read(HEADERS.quarantine_table)


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected events, each with its first failed check."""
    return _build_fact_quarantine(spark, data_dir, EVENTS)


def quarantine_qc_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected QC tests, each with its first failed check."""
    return _build_fact_quarantine(spark, data_dir, QC_TESTS)


def silver_dimensions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension job and return row counts for its seven tables."""
    return _new_run(spark, data_dir).build_dimensions()


def silver_facts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the header and fact job and return row counts for its six tables."""
    return _new_run(spark, data_dir).build_facts()


def gold_fact_quality_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events joined to their batch headers."""
    return _publish_and_read_fact(spark, data_dir, EVENTS)


def gold_fact_qc_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean QC tests joined to their batch headers."""
    return _publish_and_read_fact(spark, data_dir, QC_TESTS)


def kpi_daily_oos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-specification (OOS) events per day, site and product from the stored event fact table."""
    mart = Layer.scratch(spark, "gold")
    mart.replace(
        gold.FACT_TABLES[EVENTS],
        gold.build_feed_fact(clean_view(spark, data_dir), EVENTS),
    )
    gold.publish_daily_oos(mart)
    return mart.read(gold.KPI_TABLE)


def gold_star_schema_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer, run the mart job and return row counts for its six tables."""
    run = _new_run(spark, data_dir)
    run.build_all()
    return gold.publish_marts(run.clean, Layer.scratch(spark, "gold"))


def rerun_appends_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean headers and events at mid-year and year end, then count the stored rows per table and run."""
    raw = ParquetFolder(spark, data_dir)
    clean = Layer.scratch(spark, "silver")
    CleaningRun(IngestRangeSource(raw, until=MID_YEAR), clean, MID_YEAR).clean_feeds(
        HEADERS, EVENTS
    )
    CleaningRun(raw, clean, YEAR_END).clean_feeds(HEADERS, EVENTS)

    def count_rows_per_run(table: str, run_ts: Column) -> DataFrame:
        grouped = clean.read(table).groupBy(
            F.lit(table).alias("table_name"), run_ts.alias("run_ts")
        )
        return grouped.agg(F.count("*").alias("row_count"))

    clean_counts = [
        count_rows_per_run(feed.clean_table, timestamp_literal(YEAR_END))
        for feed in (HEADERS, EVENTS)
    ]
    quarantine_counts = [
        count_rows_per_run(feed.quarantine_table, F.col(QUARANTINED_AT))
        for feed in (HEADERS, EVENTS)
    ]
    return union_by_name(clean_counts + quarantine_counts)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after quarantining rejected QC tests, resume it, and return row counts for its tables."""
    interrupted_run = _new_run(spark, data_dir)
    interrupted_run.clean_feeds(HEADERS)
    interrupted_run.quarantine_rejects(QC_TESTS)

    clean = Layer(spark, interrupted_run.clean.name)
    mart = Layer.scratch(spark, "gold")
    counts_df = CleaningRun(
        ParquetFolder(spark, data_dir), clean, YEAR_END, resume=True
    ).build_facts([QC_TESTS])
    gold.publish_fact(clean, mart, QC_TESTS)
    return counts_df.union(row_counts(mart, [gold.FACT_TABLES[QC_TESTS]]))


def silver_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events after four quarterly merges, each with the timestamp of the run that accepted it."""
    raw = ParquetFolder(spark, data_dir)
    clean = Layer.scratch(spark, "silver")
    for run_time in (END_OF_MARCH, MID_YEAR, END_OF_SEPTEMBER, YEAR_END):
        merge_new_deliveries(
            EVENTS, raw, clean, run_time, take_all=run_time == YEAR_END
        )
    return clean.read(EVENTS.clean_table).drop(*SOURCE_METADATA_COLUMNS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """At year end, revalidate QC tests that were future-dated or missing a header at mid-year."""
    raw = ParquetFolder(spark, data_dir)
    clean = Layer.scratch(spark, "silver")
    CleaningRun(IngestRangeSource(raw, until=MID_YEAR), clean, MID_YEAR).clean_feeds(
        HEADERS, QC_TESTS
    )
    revalidated_df = maintenance.replay_quarantine(
        QC_TESTS, clean, raw.read(HEADERS.raw_table), YEAR_END
    )
    return revalidated_df.select(
        *QC_TESTS.keys, "result_value", "old_reason", "new_status"
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair day-first timestamps and mistyped batch IDs in rejected events, then revalidate those events."""
    clean = CleanView(
        ParquetFolder(spark, data_dir),
        YEAR_END,
        _build_clean_layer(spark, data_dir, HEADERS, EVENTS),
    )
    repair_log_df = repair.repair_quarantine(EVENTS, clean, repair.DEFAULT_REPAIRS)
    return repair_log_df.select(
        "old_batch_id",
        *EVENTS.keys,
        "event_value",
        SOURCE_FILE,
        "old_reason",
        "new_status",
    )


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events, roll back files with a rejection rate above 20%, and return the changes."""
    clean = CleanView(
        ParquetFolder(spark, data_dir),
        YEAR_END,
        _build_clean_layer(spark, data_dir, HEADERS, EVENTS),
    )
    mart = CountingLayer.scratch(spark, "gold")
    gold.publish_fact(clean.stored, mart, EVENTS)
    gold.publish_daily_oos(mart)

    flagged_files_df = delivery_gate(clean, feeds=[EVENTS], just_cleaned=True).filter(
        "is_flagged"
    )
    changes_df = rollback.withdraw_deliveries(EVENTS, flagged_files_df, clean, mart)
    enriched_df = clean.with_header(changes_df, *HEADERS.attributes).withColumn(
        "event_date", utc_date("event_time")
    )
    return join_on(
        enriched_df, mart.read(gold.KPI_TABLE), gold.KPI_KEYS, "left", nulls_match=True
    ).select(
        *EVENTS.keys,
        "old_source_file",
        "change_type",
        F.col("successor.source_file").alias("new_source_file"),
        F.col("successor.event_value").alias("new_event_value"),
        F.coalesce("oos_count", F.lit(0)).alias("oos_count_after"),
    )


def late_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed star schema at mid-year and year end; return each dimension member's keys and fact count."""
    raw = ParquetFolder(spark, data_dir)
    mart = Layer.scratch(spark, "gold")
    members.publish_keyed_star(
        CleanView(IngestRangeSource(raw, until=MID_YEAR), MID_YEAR), mart
    )
    join_keys = ["dimension_name", "member_id"]
    first_run_df = snapshot(
        members.read_members(mart).select(
            *join_keys, F.col("member_key").alias("first_run_key")
        )
    )
    members.publish_keyed_star(CleanView(raw, YEAR_END), mart)
    return join_on(
        members.count_facts_per_member(mart),
        first_run_df,
        join_keys,
        "left",
        nulls_match=True,
    ).select(
        *join_keys, "member_key", "first_run_key", "member_label", "status", "fact_rows"
    )


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily OOS KPI at mid-year, upsert the year-end version and return the changes."""
    raw = ParquetFolder(spark, data_dir)
    table = maintenance.daily_oos_table(Layer.scratch(spark, "gold"))
    table.replace(
        gold.compute_daily_oos_from_clean(
            CleanView(IngestRangeSource(raw, until=MID_YEAR), MID_YEAR)
        )
    )
    return maintenance.restate_daily_oos(
        table, gold.compute_daily_oos_from_clean(CleanView(raw, YEAR_END)), MID_YEAR
    )


def fact_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event fact table at mid-year, backfill June at year end and summarise each month."""
    raw = ParquetFolder(spark, data_dir)
    mart = Layer.scratch(spark, "gold")
    maintenance.publish_fact_by_month(
        EVENTS, CleanView(IngestRangeSource(raw, until=MID_YEAR), MID_YEAR), mart
    )
    maintenance.backfill_month(EVENTS, CleanView(raw, YEAR_END), mart, date(2024, 6, 1))
    fact_df = mart.read(gold.FACT_TABLES[EVENTS])
    return fact_df.groupBy(utc_month("event_time").alias("event_month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_if(is_event(OUT_OF_SPEC)).alias("oos_count"),
        F.max(maintenance.BUILT_AT).alias("built_at"),
    )


def batch_header_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the two half-year loads in order and return the latest header for each batch."""
    raw = ParquetFolder(spark, data_dir)
    clean = Layer.scratch(spark, "silver")
    for source in (
        IngestRangeSource(raw, until=MID_YEAR),
        IngestRangeSource(raw, after=MID_YEAR),
    ):
        maintenance.upsert_headers(clean, source.read(HEADERS.raw_table))
    return clean.read(maintenance.CURRENT_HEADERS_TABLE).drop(*SOURCE_METADATA_COLUMNS)


def dim_product_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension with exactly one row per product."""
    clean = Layer.scratch(spark, "silver")
    clean.replace(
        "dim_product_checked",
        products.checked_product_dimension(clean_view(spark, data_dir)),
    )
    return clean.read("dim_product_checked")


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each product's strength and container."""
    return products.build_attribute_history(ParquetFolder(spark, data_dir))


def batch_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch with its product attributes as of the time of manufacture."""
    return products.attributes_at_manufacture(clean_view(spark, data_dir))


def _new_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    return CleaningRun(
        ParquetFolder(spark, data_dir), Layer.scratch(spark, "silver"), YEAR_END
    )


def _build_clean_layer(spark: SparkSession, data_dir: str, *feeds: Feed) -> Layer:
    run = _new_run(spark, data_dir)
    run.clean_feeds(*feeds)
    return run.clean


def _build_clean_facts(spark: SparkSession, data_dir: str, *feeds: Feed) -> Layer:
    run = _new_run(spark, data_dir)
    report_counts(run.build_facts(feeds))
    return run.clean


def _build_fact_quarantine(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    run = _new_run(spark, data_dir)
    run.clean_feeds(HEADERS)
    run.quarantine_rejects(feed)
    return run.clean.read(feed.quarantine_table)


def _publish_and_read_fact(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    mart = Layer.scratch(spark, "gold")
    gold.publish_fact(_build_clean_layer(spark, data_dir, HEADERS, feed), mart, feed)
    return mart.read(gold.FACT_TABLES[feed])

"""Roll back bad deliveries from the clean and mart tables, leaving the raw table unchanged."""

from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import EVENTS, HEADERS, SOURCE_FILE, Feed
from lotlake.functions.utc import timestamp_literal, utc_month
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_on, join_salted
from lotlake.operators.skew import estimate_sort_tasks
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView, filter_non_null_keys
from lotlake.plans.gold import (
    FACT_TABLES,
    KPI_TABLE,
    build_batch_fact,
    compute_daily_oos,
)
from lotlake.plans.incremental import Reach
from lotlake.plans.maintenance import BUILT_AT
from lotlake.scratch import snapshot, snapshot_and_measure
from lotlake.sources.tables import (
    MONTH,
    Layer,
    in_months,
    get_known_row_count,
    collect_month_numbers,
)


def withdraw_deliveries(
    feed: Feed, files_df: DataFrame, clean: CleanView, mart: Layer
) -> DataFrame:
    """Roll back a fact feed's tables as if the ``source_file`` values in ``files_df`` had never been loaded.

    A withdrawn row is replaced by its first duplicate from another file, if any. The files are recorded in the clean
    layer, so later rebuilds quarantine their rows. The clean table is updated last because it determines the
    remaining work: a retry completes an interrupted rollback, and repeating a completed one writes nothing.
    For tables partitioned by month, only the affected partitions are rewritten.

    Returns:
        The key and ``old_source_file`` of each withdrawn clean row, its ``change_type`` (``replaced`` or
        ``removed``), and the replacement row as the ``successor`` struct.
    """
    withdrawn_files_df = _record_withdrawals(feed, files_df, clean.stored)
    accepted_df = clean.rows(feed, SOURCE_FILE)
    withdrawn_rows_df = snapshot(
        join_salted(
            accepted_df,
            withdrawn_files_df,
            SOURCE_FILE,
            how="left_semi",
            size_tasks=True,
        )
    )
    scope = Reach.of(feed, withdrawn_rows_df)
    candidates_df = join_on(
        scope.rows_among(filter_non_null_keys(feed, clean.raw.read(feed.raw_table))),
        withdrawn_rows_df,
        feed.keys,
        "left_semi",
    )
    replacements_df = snapshot(
        first_per_key(
            join_on(candidates_df, withdrawn_files_df, SOURCE_FILE, "left_anti"),
            feed.keys,
        )
    )

    def exclude_withdrawn_files(df: DataFrame) -> DataFrame:
        return join_salted(
            df, withdrawn_files_df, SOURCE_FILE, feed.keys, "left_anti", size_tasks=True
        )

    def exclude_withdrawn_keys(fact_df: DataFrame) -> DataFrame:
        """Anti-join on the key, because a mart fact row carries its header's source file rather than its own."""
        n_rows = get_known_row_count(mart, FACT_TABLES[feed]) or fact_df.count()
        return join_on(
            fact_df,
            withdrawn_rows_df,
            feed.keys,
            "left_anti",
            tasks=estimate_sort_tasks(mart.spark, n_rows),
        )

    def replace_rows(
        layer: Layer,
        table: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
    ) -> None:
        def apply_changes(df: DataFrame) -> DataFrame:
            return union_by_name([filter_fn(df), new_df]).select(df.columns)

        _rewrite_months(
            layer, table, utc_month(feed.time_column), scope.months, apply_changes
        )

    if scope.months:
        new_facts_df = build_batch_fact(
            clean.whole_rows(HEADERS), replacements_df
        ).withColumn(BUILT_AT, timestamp_literal(clean.run_time))
        replace_rows(mart, FACT_TABLES[feed], exclude_withdrawn_keys, new_facts_df)
        if feed is EVENTS:
            _recount_daily_oos(mart, scope.months)
        replace_rows(
            clean.stored, feed.clean_table, exclude_withdrawn_files, replacements_df
        )

    changes_df = join_on(
        withdrawn_rows_df,
        replacements_df.select(*feed.keys, F.struct("*").alias("successor")),
        feed.keys,
        "left",
    )
    change_type = F.when(F.isnull("successor"), "removed").otherwise("replaced")
    return changes_df.withColumnRenamed(SOURCE_FILE, "old_source_file").withColumn(
        "change_type", change_type
    )


def _record_withdrawals(feed: Feed, files_df: DataFrame, layer: Layer) -> DataFrame:
    """Record the given files as withdrawn and return all files withdrawn so far."""
    table = feed.withdrawals_table
    requested_df = files_df.select(SOURCE_FILE).dropna().distinct()
    if not layer.exists(table):
        layer.replace(table, requested_df)
    elif not (
        new_files_df := snapshot(requested_df.subtract(layer.read(table)))
    ).isEmpty():
        layer.append(table, new_files_df)
    return layer.read(table)


def _recount_daily_oos(mart: Layer, months: Collection[int]) -> None:
    fact_df = mart.read_partitioned(FACT_TABLES[EVENTS])
    month = F.trunc("event_date", "month")
    is_affected = F.unix_date(month).isin(list(months))
    recomputed_df = compute_daily_oos(
        fact_df.filter(in_months(months)) if MONTH in fact_df.columns else fact_df
    ).filter(is_affected)
    _rewrite_months(
        mart,
        KPI_TABLE,
        month,
        months,
        lambda kpi_df: kpi_df.filter(~is_affected).unionByName(recomputed_df),
    )


def _rewrite_months(
    layer: Layer,
    table: str,
    month: Column,
    months: Collection[int],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite a table with ``transform``, which must affect only ``months`` and may leave some of them empty."""
    if not layer.is_partitioned_by(table, MONTH):
        layer.replace(table, transform(layer.read(table)))
        return
    updated_df = transform(
        layer.read_partitioned(table).filter(in_months(months)).drop(MONTH)
    )
    snapshot_df, remaining_months = snapshot_and_measure(
        updated_df, collect_month_numbers(month)
    )
    layer.replace_partitions(table, snapshot_df.withColumn(MONTH, month))
    for empty_month in set(months).difference(remaining_months):
        layer.replace_partition(
            table,
            snapshot_df.limit(0),
            MONTH,
            date(1970, 1, 1) + timedelta(days=empty_month),
        )

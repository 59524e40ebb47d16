"""Event analytics: out-of-specification (OOS) rates and trends, alarm episodes and quality costs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.feeds import EQUIPMENT, EVENTS, PRODUCT_MASTER, SITES
from lotlake.functions.columns import sum_if
from lotlake.functions.quality import (
    ALARM,
    DEVIATION,
    HOLD,
    OUT_OF_SPEC,
    REJECT,
    is_event,
)
from lotlake.functions.utc import utc_month
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_on
from lotlake.operators.timeline import fill_missing_days, with_session_start
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import compute_daily_oos_from_clean

# Indexed by the grouping id of a cube over region and dosage form.
_GRAINS = ["both", "region", "form", "total"]
_MONEY_TYPE = "decimal(38, 10)"
# At or above this magnitude, a double cannot represent cents.
_LARGE_AMOUNT_THRESHOLD = 1e15


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return ``event_count`` and ``oos_count`` grouped by ``keys``."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_event(OUT_OF_SPEC)).alias("oos_count"),
    )


def get_distinct_sites(clean: CleanView, *columns: str) -> DataFrame:
    """Return the first row per site. The clean table retains duplicates, which would fan out fact joins."""
    return first_per_key(clean.whole_rows(SITES), SITES.keys).select(
        "site_id", *columns
    )


def oos_rates(clean: CleanView) -> DataFrame:
    """Count OOS events and affected batches by site region and dosage form, with subtotals and a grand total."""
    batches = count_events(clean.rows(EVENTS, allow_orphans=True), "batch_id")
    batches = clean.with_header(batches, "site_id", "product_id")
    batches = join_on(
        batches, get_distinct_sites(clean, "site_region"), "site_id", "left"
    )
    batches = join_on(
        batches, clean.rows(PRODUCT_MASTER, "dosage_form"), "product_id", "left"
    )
    cube = batches.cube("site_region", "dosage_form").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("oos_count").alias("oos_count"),
        F.count("*").alias("batch_count"),
        F.count_if(F.col("oos_count") > 0).alias("oos_batch_count"),
        F.grouping_id().alias("level"),
    )
    oos_batch_share = F.col("oos_batch_count") / F.col("batch_count")
    return cube.select(
        F.lit(_GRAINS)[F.col("level")].alias("grain"),
        "*",
        oos_batch_share.alias("oos_batch_share"),
    ).drop("level")


def oos_trend(clean: CleanView) -> DataFrame:
    """Return daily OOS counts, gap-filled over each site's date range, with rolling 7-day and 28-day totals."""
    daily = (
        compute_daily_oos_from_clean(clean)
        .groupBy("site_id", "event_date")
        .agg(F.sum("oos_count").alias("oos_count"))
    )
    site_window = Window.partitionBy("site_id").orderBy("event_date")
    rolling_totals = {
        f"oos_{days}d": F.sum("oos_count").over(site_window.rowsBetween(1 - days, 0))
        for days in (7, 28)
    }
    return fill_missing_days(daily, ["site_id"], "event_date", "oos_count").withColumns(
        rolling_totals
    )


def worst_machines(clean: CleanView, top_n: int = 5) -> DataFrame:
    """Return each site's ``top_n`` machines by OOS count, breaking ties by the numerically smaller id."""
    counts = count_events(clean.rows(EVENTS, "equipment_id"), "equipment_id").filter(
        F.col("oos_count") > 0
    )
    machines = join_on(
        clean.rows(EQUIPMENT, "site_id", "equipment_type"), counts, "equipment_id"
    )
    sort_keys = [
        F.desc("oos_count"),
        F.col("equipment_id").try_cast("bigint"),
        "equipment_id",
    ]
    return (
        machines.withColumn(
            "oos_rank",
            F.row_number().over(Window.partitionBy("site_id").orderBy(*sort_keys)),
        )
        .filter(F.col("oos_rank") <= top_n)
        .select(
            "site_id",
            "oos_rank",
            "equipment_id",
            "equipment_type",
            "oos_count",
            "event_count",
        )
    )


def alarm_episodes(
    clean: CleanView, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each batch's alarms into episodes so that a single incident is counted once."""
    alarms = (
        clean.rows(EVENTS, "equipment_id").filter(is_event(ALARM)).drop("event_type")
    )
    return (
        with_session_start(alarms, ["batch_id"], "event_time", max_gap, "start_time")
        .groupBy("batch_id", "start_time")
        .agg(
            F.max("event_time").alias("end_time"),
            F.count("*").alias("alarm_count"),
            F.count_distinct("equipment_id").alias("machine_count"),
        )
    )


def quality_costs(clean: CleanView) -> DataFrame:
    """Sum the charges and credits for deviations, OOS events, holds and rejections per site and month.

    Amounts are summed as high-precision decimals and only the totals are rounded to cents, so row order does not
    affect them. All finite amounts are included. Null and non-finite amounts are counted in ``unpriced_count``.
    """
    incidents = clean.rows(EVENTS, "amount", allow_orphans=True).filter(
        is_event(DEVIATION, OUT_OF_SPEC, HOLD, REJECT)
    )
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    return (
        clean.with_header(incidents, "site_id")
        .groupBy("site_id", utc_month("event_time").alias("event_month"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(amount.isNull()).alias("unpriced_count"),
            _sum_amounts(F.when(amount > 0, amount)).alias("charged"),
            _sum_amounts(F.when(amount < 0, -amount)).alias("credited"),
            _sum_amounts(amount).alias("net_cost"),
        )
    )


def _sum_amounts(amount: Column) -> Column:
    """Sum amounts as decimals, adding very large ones separately as doubles to avoid decimal overflow."""
    is_large = F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD
    decimal_sum = F.try_sum(F.when(~is_large, amount).otherwise(0).cast(_MONEY_TYPE))
    rounded = F.coalesce(
        F.round(decimal_sum, 2), F.raise_error("a cost total does not fit 28 digits")
    )
    return rounded.cast("double") + sum_if(is_large, amount)

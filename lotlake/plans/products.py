"""The product dimension in three forms: unvalidated, deduplicated, and with SCD Type 2 history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.feeds import (
    HEADERS,
    INGEST_TS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MASTER,
    SOURCE_FILE,
)
from lotlake.functions.parsing import as_timestamp
from lotlake.functions.utc import timestamp_literal
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_many_to_many, join_on
from lotlake.operators.series import SUM, Series, apply_per_series
from lotlake.operators.standardize import standardize
from lotlake.operators.timeline import join_asof_forward
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView, filter_non_null_keys, standardize_feed
from lotlake.sources.tables import TableSource

MASTER_COLUMNS = PRODUCT_MASTER.attributes
ATTRIBUTE_COLUMNS = PRODUCT_ATTRIBUTES.attributes


def build_product_dimension(raw: TableSource, run_time: datetime) -> DataFrame:
    """Left join the raw product master rows to the raw attribute rows on ``product_id``.

    Neither side is validated or deduplicated, so a product that was ingested several times has several rows.
    """
    master_df = standardize_feed(
        PRODUCT_MASTER, raw.read(PRODUCT_MASTER.raw_table)
    ).select("product_id", *MASTER_COLUMNS)
    attributes_df = standardize_feed(
        PRODUCT_ATTRIBUTES, raw.read(PRODUCT_ATTRIBUTES.raw_table)
    )
    products_df = join_many_to_many(
        master_df, attributes_df.select("product_id", *ATTRIBUTE_COLUMNS), "product_id"
    )
    return products_df.withColumn("dim_load_ts", timestamp_literal(run_time))


def checked_product_dimension(clean: CleanView) -> DataFrame:
    """Build one row per product from its first master and attribute rows, so joins to facts never fan out."""
    attributes_df = clean.rows(PRODUCT_ATTRIBUTES, *ATTRIBUTE_COLUMNS).withColumn(
        "has_attributes", F.lit(True)
    )
    products_df = join_on(
        clean.rows(PRODUCT_MASTER, *MASTER_COLUMNS), attributes_df, "product_id", "left"
    )
    return products_df.fillna({"has_attributes": False})


def build_attribute_history(raw: TableSource) -> DataFrame:
    """Build the SCD Type 2 history of each product's strength and container.

    A record starts a new version if it differs from the previous one. ``valid_to`` is exclusive, and null for
    the current version. If a load has several rows for a product, the first is used.
    """
    attributes_df = filter_non_null_keys(
        PRODUCT_ATTRIBUTES, raw.read(PRODUCT_ATTRIBUTES.raw_table)
    )
    attributes_df = attributes_df.select(
        "product_id", INGEST_TS, SOURCE_FILE, *ATTRIBUTE_COLUMNS
    )
    deduped_df = first_per_key(attributes_df, ["product_id", INGEST_TS]).drop(
        SOURCE_FILE
    )
    tracked_values = F.struct(*ATTRIBUTE_COLUMNS)

    def build_versions(df: DataFrame, series: Series) -> DataFrame:
        df = series.nearby(
            df,
            [INGEST_TS],
            1,
            lambda window: {"before": F.lag(tracked_values).over(window)},
        )
        changes_df = df.filter(~tracked_values.eqNullSafe(F.col("before"))).drop(
            "before"
        )
        numbered_df = series.running(
            changes_df, [INGEST_TS], "version_no", SUM, F.lit(1)
        )
        return series.nearby(
            numbered_df,
            [F.desc(INGEST_TS)],
            1,
            lambda window: {"valid_to": F.lag(INGEST_TS).over(window)},
        )

    return apply_per_series(deduped_df, ["product_id"], build_versions).select(
        "product_id",
        F.col("version_no").cast("int"),
        *ATTRIBUTE_COLUMNS,
        F.col(INGEST_TS).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def attributes_at_manufacture(clean: CleanView) -> DataFrame:
    """Join each batch to its product's strength and container as of the start of the manufacturing date.

    Joining the product dimension would return every version, or only the first. The version columns are null if the
    batch has no product or date, or if no version had been ingested by then.
    """
    # The version valid at a given time is the first one that ends after it.
    versions_df = build_attribute_history(clean.raw).withColumn(
        "valid_to", F.coalesce("valid_to", timestamp_literal(datetime.max))
    )
    batches_df = standardize(
        clean.rows(HEADERS, "product_id", "mfg_date"), text=["product_id"]
    )
    timestamped_df = batches_df.withColumn(
        "made_at", as_timestamp(batches_df.schema["mfg_date"])
    )
    has_join_keys = F.isnotnull("product_id") & F.isnotnull("made_at")
    joined_df = join_asof_forward(
        timestamped_df.filter(has_join_keys),
        versions_df,
        ["product_id"],
        "made_at",
        "valid_to",
        inclusive=False,
    )
    is_effective = F.col("valid_from") <= F.col("made_at")
    version_columns = [
        F.when(is_effective, F.col(name)).alias(name)
        for name in ("version_no", *ATTRIBUTE_COLUMNS)
    ]
    return union_by_name([joined_df, timestamped_df.filter(~has_join_keys)]).select(
        *batches_df.columns, *version_columns
    )

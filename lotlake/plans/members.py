"""A star schema in which every event joins exactly one site, product and equipment row on stable surrogate keys.

Late-arriving dimensions get a placeholder member, which is updated under the same key once the dimension
row arrives. Null ids map to the unknown member, with key 0.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.concurrency import run_concurrently
from lotlake.feeds import EQUIPMENT, EVENTS, PRODUCT_MASTER, SITES, Feed
from lotlake.operators.dedup import first_per_key
from lotlake.operators.joins import join_on, join_salted
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView
from lotlake.plans.gold import build_feed_fact
from lotlake.scratch import snapshot
from lotlake.sources.tables import Layer, TableSource, row_counts

KEYED_FACT_TABLE = "fact_batch_quality_events_keyed"
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension's name, source feed and label column."""

    name: str
    feed: Feed
    label: str

    @property
    def id_column(self) -> str:
        return self.feed.keys[0]

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}_members"


DIMENSIONS = (
    Dimension("site", SITES, "site_name"),
    Dimension("product", PRODUCT_MASTER, "product_name"),
    Dimension("equipment", EQUIPMENT, "equipment_type"),
)


def publish_keyed_star(clean: CleanView, mart: Layer) -> DataFrame:
    """Add new members to the three dimensions, rebuild the keyed event fact table and return the row counts.

    Members are written before any fact references them and are never deleted, so rerunning is always safe.
    """
    fact_df = snapshot(build_feed_fact(clean, EVENTS))
    run_concurrently(
        mart.spark,
        {
            dim.name: partial(_update_members, dim, clean.raw, fact_df, mart)
            for dim in DIMENSIONS
        },
    )
    keyed_df = fact_df
    for dimension in DIMENSIONS:
        keys_df = mart.read(dimension.table).select(
            F.col("member_id").alias("_id"), F.col("member_key").alias("_key")
        )
        joined_df = join_salted(
            keyed_df.withColumn("_id", _string_or_null(fact_df, dimension.id_column)),
            keys_df,
            "_id",
            EVENTS.keys,
            "left",
        )
        keyed_df = joined_df.withColumn(
            dimension.key_column, F.coalesce("_key", F.lit(UNKNOWN_KEY))
        ).drop("_id", "_key")
    mart.replace(KEYED_FACT_TABLE, keyed_df)
    return row_counts(
        mart, [*(dimension.table for dimension in DIMENSIONS), KEYED_FACT_TABLE]
    )


def read_members(mart: TableSource) -> DataFrame:
    """Read the stored members of all dimensions, tagged with their ``dimension_name``."""
    return union_by_name(
        mart.read(dim.table).select(F.lit(dim.name).alias("dimension_name"), "*")
        for dim in DIMENSIONS
    )


def count_facts_per_member(mart: TableSource) -> DataFrame:
    """Return :func:`read_members` with ``fact_rows``, the number of stored fact rows referencing each member."""
    foreign_keys = F.array(
        *(
            F.struct(F.lit(dim.name), F.col(dim.key_column).alias("key"))
            for dim in DIMENSIONS
        )
    )
    join_keys = ["dimension_name", "member_key"]
    references_df = mart.read(KEYED_FACT_TABLE).select(
        F.inline(foreign_keys).alias(*join_keys)
    )
    counts_df = references_df.groupBy(join_keys).agg(F.count("*").alias("fact_rows"))
    return join_on(read_members(mart), counts_df, join_keys, "left").fillna(
        0, "fact_rows"
    )


def _update_members(
    dimension: Dimension, raw: TableSource, fact_df: DataFrame, mart: Layer
) -> None:
    raw_df = raw.read(dimension.feed.raw_table)
    raw_df = raw_df.withColumn(
        "member_id", _string_or_null(raw_df, dimension.id_column)
    ).filter(F.isnotnull("member_id"))
    source_df = first_per_key(raw_df, ["member_id"]).select(
        "member_id",
        _string_or_null(raw_df, dimension.label).alias("member_label"),
        F.lit(True).alias("is_delivered"),
    )
    if mart.exists(dimension.table):
        stored_df = mart.read(dimension.table).drop("member_label")
    else:
        stored_df = mart.spark.sql(
            f"SELECT string(NULL) AS member_id, {UNKNOWN_KEY}L AS member_key, 'unknown' AS status"
        )
    max_key = stored_df.agg(F.max("member_key")).first()[0]

    referenced_ids_df = fact_df.select(
        _string_or_null(fact_df, dimension.id_column).alias("member_id")
    ).distinct()
    aggregations = (
        F.max(name).alias(name)
        for name in ("member_key", "member_label", "status", "is_delivered")
    )
    members_df = (
        union_by_name([stored_df, source_df, referenced_ids_df])
        .groupBy("member_id")
        .agg(*aggregations)
    )
    status = (
        F.when(F.isnull("member_id"), "unknown")
        .when(F.isnull("is_delivered"), "placeholder")
        .when(F.col("status").isin("placeholder", "filled"), "filled")
        .otherwise("delivered")
    )
    # Surrogate keys may have gaps, which lets each task assign them independently.
    surrogate_key = F.coalesce(
        "member_key", F.monotonically_increasing_id() + max_key + 1
    )
    mart.replace(
        dimension.table,
        members_df.withColumns({"member_key": surrogate_key, "status": status}).drop(
            "is_delivered"
        ),
    )


def _string_or_null(df: DataFrame, name: str) -> Column:
    """Cast the column to string, or return null if it has not appeared in any file yet."""
    return (F.col(name) if name in df.columns else F.lit(None)).cast("string")

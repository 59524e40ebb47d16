"""Upserts into plain Parquet tables, reading and rewriting only the partitions that contain changed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import columns
from lotlake.operators.joins import join_on
from lotlake.scratch import snapshot_and_measure
from lotlake.sources.tables import (
    BUCKET,
    MONTH,
    Layer,
    in_months,
    collect_month_numbers,
)

# Merge function: (existing rows, updates) -> merged rows. All three include the partition column.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by a value derived from the key. Key matching is null-safe.

    Attributes:
        month: The partition expression. It must depend only on the keys and never be null.
        combine: Merges updates with existing rows. By default, an update replaces the row with the same key.
        buckets: The number of hash partitions used when ``month`` is not set. It must not change
            for the lifetime of the table.
    """

    layer: Layer
    name: str
    keys: Sequence[str]
    month: Column | None = None
    combine: Combine | None = None
    buckets: int = 32

    def read(self) -> DataFrame:
        return self.layer.read(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.layer.replace(self.name, self._placed(df))

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or update one row per key in ``updates_df``, creating the table if needed."""
        if self.layer.exists(self.name):
            self.write_partitions(self.merged_partitions(updates_df))
        else:
            self.replace(updates_df)

    def merged_partitions(self, updates_df: DataFrame) -> DataFrame:
        """Return the full merged contents of each partition affected by ``updates_df``, without modifying the table."""
        if self.month is None:
            self.layer.require_partitions(self.name, BUCKET)
            staged_df, buckets = snapshot_and_measure(
                self._placed(updates_df), F.collect_set(BUCKET)
            )
            partition_filter = F.col(BUCKET).isin(list(buckets))
        else:
            self.layer.require_partitions(self.name, MONTH)
            staged_df, months = snapshot_and_measure(
                self._placed(updates_df), collect_month_numbers(F.col(MONTH))
            )
            partition_filter = in_months(months)
        existing_df = self.layer.read_partitioned(self.name).filter(partition_filter)
        if self.combine:
            return self.combine(existing_df, staged_df)
        return join_on(
            existing_df, staged_df, self.keys, "left_anti", nulls_match=True
        ).unionByName(staged_df)

    def write_partitions(self, merged_df: DataFrame) -> None:
        """Overwrite the affected partitions with the result of :meth:`merged_partitions`."""
        self.layer.replace_partitions(self.name, merged_df)

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.month is None:
            string_keys = (key.cast("string") for key in columns(self.keys))
            return df.withColumn(
                BUCKET, F.pmod(F.hash(*string_keys), F.lit(self.buckets))
            )
        # Validate the month expression: this select fails if it references a non-key column.
        df.select(columns(self.keys)).select(self.month)
        return df.withColumn(MONTH, self.month)

"""Per-key window calculations for skewed tables, where one key may hold a large share of the rows.

Write a calculation once against :class:`Series` and run it with :func:`apply_per_series`. Ordinary keys use
plain windows that share one shuffle. Hot keys are range-partitioned into chunks that are processed in
parallel, each combined with an aggregate of the preceding chunks. Both paths give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotlake.functions.columns import key_hash
from lotlake.operators.joins import join_on
from lotlake.operators.skew import get_hot_key_threshold, split_hot_keys
from lotlake.scratch import materialize

Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


class Series:
    """Window operations partitioned by key. ``order_by`` must have no ties within a key."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def total(
        self, df: DataFrame, output_col: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        """Add ``output_col`` with the aggregate of ``value`` over all rows of the key."""
        return df.withColumn(
            output_col, agg.aggregate(value).over(Window.partitionBy(*self.keys))
        )

    def running(
        self,
        df: DataFrame,
        order_by: Order,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
    ) -> DataFrame:
        """Add ``output_col`` with the cumulative aggregate of ``value``, including the current row."""
        cumulative_window = self._window(order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, agg.aggregate(value).over(cumulative_window))

    def nearby(
        self, df: DataFrame, order_by: Order, lookback: int, build_exprs: WindowColumns
    ) -> DataFrame:
        """Add the window expressions from ``build_exprs``, which may read at most ``lookback`` preceding rows."""
        return df.withColumns(dict(build_exprs(self._window(order_by))))

    def _window(self, order_by: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


class ChunkedSeries(Series):
    """A :class:`Series` for hot keys that avoids processing an entire key in one task.

    Broadcast tables have one row per hot key or per chunk, so their size is bounded by the shuffle task count.
    """

    def __init__(self, keys: Sequence[str], n_chunks: int):
        super().__init__(keys)
        self._chunks = n_chunks

    def total(
        self, df: DataFrame, output_col: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(agg.aggregate(value).alias(output_col))
        return join_on(df, F.broadcast(totals), self.keys, nulls_match=True)

    def running(
        self,
        df: DataFrame,
        order_by: Order,
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
    ) -> DataFrame:
        # Range boundaries vary between evaluations, so materialize the chunk IDs before using them.
        range_partitioned_df = df.repartitionByRange(
            self._chunks, *self.keys, *order_by
        )
        chunked_df = materialize(
            range_partitioned_df.withColumn("_chunk", F.spark_partition_id())
        )
        chunk_keys = [*self.keys, "_chunk"]

        preceding_window = self._window(["_chunk"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = (
            chunked_df.groupBy(*chunk_keys)
            .agg(agg.aggregate(value).alias("_carried"))
            .withColumn(
                "_carried", agg.aggregate(F.col("_carried")).over(preceding_window)
            )
        )
        repartitioned_df = chunked_df.repartitionById(self._chunks, "_chunk")
        partial_results = Series(chunk_keys).running(
            repartitioned_df, order_by, output_col, agg, value
        )
        return (
            join_on(
                partial_results,
                F.broadcast(prefix_aggregates),
                chunk_keys,
                nulls_match=True,
            )
            .withColumn(output_col, agg.combine(F.col("_carried"), F.col(output_col)))
            .drop("_chunk", "_carried")
        )

    def nearby(
        self, df: DataFrame, order_by: Order, lookback: int, build_exprs: WindowColumns
    ) -> DataFrame:
        # Split into fixed-size blocks and replicate each block's last rows into the next to cover the lookback.
        block_size = max(get_hot_key_threshold(df.sparkSession), lookback)
        row_number = F.col("_position")
        primary_block, last_block = (
            F.floor(n / block_size).cast("int")
            for n in (row_number, row_number + lookback)
        )
        blocks_df = (
            self.running(df, order_by, "_position", SUM, F.lit(1))
            .withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
            .repartition(self._chunks, *self.keys, "_block")
        )
        windowed_df = Series([*self.keys, "_block"]).nearby(
            blocks_df, [row_number], lookback, build_exprs
        )
        return windowed_df.filter(F.col("_block") == primary_block).drop(
            "_position", "_block"
        )


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``df``, using :class:`Series` for ordinary keys and :class:`ChunkedSeries` for hot keys.

    The input is materialized first so that hot key detection does not compute it twice. Pass only the
    columns that ``transform`` needs. To aggregate per key without another shuffle, group by ``series.keys``.
    """
    ordinary_df, hot_df, hot_tasks = split_hot_keys(
        materialize(df).withColumn("_key_hash", key_hash(keys)), keys
    )
    # Sorting by hash first resolves most comparisons on the 8-byte sort prefix, which sequential IDs would all share.
    series_keys = ["_key_hash", *keys]
    result = transform(ordinary_df, Series(series_keys))
    if hot_df is not None:
        result = result.unionByName(
            transform(hot_df, ChunkedSeries(series_keys, hot_tasks))
        )
    return result.drop("_key_hash")

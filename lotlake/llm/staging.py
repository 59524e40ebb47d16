"""Staging tables for the corpus operators, and helpers for joining their results back to the documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.operators.joins import join_on, join_salted
from lotlake.scratch import snapshot_and_measure

_MOST_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagedTable(NamedTuple):
    """A table materialized in the shared checkpoint directory, with the metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the 32 MB broadcast threshold."""
        return self.n_bytes <= _MOST_BROADCAST_BYTES

    def as_join_side(self) -> DataFrame:
        """Return the rows, with a broadcast hint if the table is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, left: DataFrame, key: str, salt_cols: Sequence[str], how: str
    ) -> DataFrame:
        """Join to a possibly skewed ``left``, using a broadcast join if this table is small, else a salted join."""
        if self.is_small:
            return join_on(left, self.as_join_side(), key, how)
        return join_salted(left, self.rows, key, salt_cols, how)


def stage(
    rows: DataFrame, variable_bytes: Column | None = None, **metrics: Column
) -> StagedTable:
    """Eagerly materialize ``rows`` to storage that survives executor loss.

    Args:
        variable_bytes: The per-row size of string and array columns, if there are any and the table may be broadcast.
        metrics: Additional aggregates to collect during the write.
    """
    row_bytes = (
        F.coalesce(F.lit(0) if variable_bytes is None else variable_bytes, F.lit(0))
        + _ROW_OVERHEAD_BYTES
    )
    aggs = {
        "n_rows": F.count("*"),
        "n_bytes": F.coalesce(F.sum(row_bytes), F.lit(0)),
        **metrics,
    }
    with releasing_shuffles(rows.sparkSession):
        staged, stats = snapshot_and_measure(
            rows, F.struct(*(expr.alias(name) for name, expr in aggs.items()))
        )
    return StagedTable(
        staged, stats.n_rows, stats.n_bytes, {name: stats[name] for name in metrics}
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def document_key() -> Column:
    """Return a join key of ``doc_id`` and a ``text`` hash, which identifies documents despite null or duplicate ids."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def join_document_results(
    docs: DataFrame,
    results: StagedTable,
    func: Callable[[DataFrame, Column], DataFrame],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``docs``, then call ``func`` with the joined rows and the result struct (or null).

    ``results`` must have a ``key`` column with at most one row per value. The join key defaults to
    :func:`document_key`. Temporary columns never shadow or overwrite a column of ``docs``.
    """
    key_name, result_name = (
        unique_column_name(docs, base_name) for base_name in ("_key", "_finding")
    )
    lookup = results.as_join_side().select(
        F.col("key").alias(key_name), F.struct("*").alias(result_name)
    )
    keyed_docs = docs.withColumn(key_name, document_key() if key is None else key)
    return func(
        join_on(keyed_docs, lookup, key_name, "left").drop(key_name), F.col(result_name)
    ).drop(result_name)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a name that no existing column equals or ends with, so it stays unique if a join adds a prefix."""
    while any(existing.lower().endswith(name) for existing in rows.columns):
        name += "_"
    return name

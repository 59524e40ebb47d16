"""Hot key detection for windows and joins, which shuffle all rows of a key to one task.

A key is hot if it would fill more than half of an average shuffle task, so there are fewer than two hot keys
per task regardless of table size. Sizes are estimated from a 1% sample by default. Estimates only affect a
key's execution path and the task count, never the result.
"""

import math
import threading
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lotlake.functions.columns import column, key_hash

HOT_KEY_ROWS_SETTING = "spark.lotlake.hotKeyRows"
SORTED_ROWS_SETTING = "spark.lotlake.sortedRowsPerTask"
SORTED_BYTES_SETTING = "spark.lotlake.sortedBytesPerTask"

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"

_DEFAULT_HOT_KEY_ROWS = 20_000
_DEFAULT_SORTED_ROWS = 300_000
# A task that exceeds this by 50% still fits in one of Spark's 64 MB memory pages.
_DEFAULT_SORTED_BYTES = 40 << 20
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200
# Files are split by compressed size, so a scan partition can hold several times the average row count.
_TASKS_PER_SCAN_PARTITION = 2
_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALTING_THRESHOLD_RATIO = 1 / 20
_SALTS_PER_TASK = 16
_MIN_TASKS = 8
_FIELD_BYTES = 8
_PADDING_BYTES = 4
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)
_scan_partitions_lock = threading.Lock()


class KeySplit(NamedTuple):
    """The rows of ordinary keys, those of hot keys (None if no key is hot), and how many tasks the latter fill."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_tasks: int = 0


class _HotKeyStats(NamedTuple):
    """Estimated row count by hot key hash, average rows per task, and the :func:`estimate_sort_tasks` result."""

    sizes: dict[int, float]
    task_rows: float
    tasks: int | None


class Salting:
    """A plan that salts each hot key into buckets of 1/16 of an average task. Other keys always get salt 0.

    Hot keys are detected lazily, on first use.
    """

    def __init__(self, find_hot_keys: Callable[[], _HotKeyStats]):
        self._find_hot_keys = find_hot_keys

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salts for each hot key, keyed by its ``xxhash64``."""
        sizes, rows_per_task, _ = self._hot_keys
        return {
            hash_value: math.ceil(_SALTS_PER_TASK * size / rows_per_task)
            for hash_value, size in sizes.items()
        }

    @property
    def tasks(self) -> int | None:
        """The :func:`estimate_sort_tasks` result for the DataFrame that was sampled."""
        return self._hot_keys.tasks

    def one_salt(self, key: Column, salt_cols: Sequence[Column]) -> Column:
        """Return a row's salt. Rows with the same ``key`` and ``salt_cols`` values get the same salt."""
        return self._if_hot(
            key, lambda n_salts: F.pmod(F.hash(key, *salt_cols), n_salts)
        )

    def every_salt(self, key: Column) -> Column:
        """Return a generator column with one row per salt of the key, for the replicated side of a join."""
        return F.explode(
            F.sequence(F.lit(0), self._if_hot(key, lambda n_salts: n_salts - 1))
        )

    @cached_property
    def _hot_keys(self) -> _HotKeyStats:
        return self._find_hot_keys()

    def _if_hot(self, key: Column, build_expr: Callable[[Column], Column]) -> Column:
        if not self.salts:
            return F.lit(0)
        salt_counts = F.expr(
            f"map({', '.join(f'{hash_value}L, {count}' for hash_value, count in self.salts.items())})"
        )
        return F.when(
            F.xxhash64(key).isin(list(self.salts)),
            build_expr(salt_counts[F.xxhash64(key)]),
        ).otherwise(0)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be processed separately. Salting starts at 1/20 of this."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS)


def estimate_sort_tasks(
    spark: SparkSession, n_rows: float, n_bytes: float = 0
) -> int | None:
    """Return the task count needed to bound the rows and bytes each task sorts, or None if one per core is enough.

    By default, Spark never exceeds the configured partition count and coalesces partitions by compressed size,
    which can be as little as 1/15 of the memory needed to sort them.
    """
    max_rows = int(spark.conf.get(SORTED_ROWS_SETTING, str(_DEFAULT_SORTED_ROWS)))
    max_bytes = int(spark.conf.get(SORTED_BYTES_SETTING, str(_DEFAULT_SORTED_BYTES)))
    min_tasks = math.ceil(max(n_rows / max_rows, n_bytes / max_bytes))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        None
        if min_tasks <= min(partitions, spark.sparkContext.defaultParallelism)
        else max(min_tasks, partitions)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[Column], tasks: int | None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into exactly ``tasks`` partitions, or let Spark choose if it is None.

    A map task that writes more than 200 shuffle partitions buffers its rows in memory, uncompressed. For such
    a shuffle, this raises the session's ``spark.sql.files.minPartitionNum`` to keep scan partitions small.
    The setting is not restored, because Spark does not split the files until the result is evaluated.
    """
    if not tasks:
        return rows.repartition(*keys)
    spark = rows.sparkSession
    if tasks > int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    ):
        _ensure_min_scan_partitions(spark, math.ceil(tasks / _TASKS_PER_SCAN_PARTITION))
    return rows.repartition(tasks, *keys)


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Divide ``rows`` into those of ordinary keys and those of hot keys, which are looked for right away.

    Every row is on exactly one side, together with all other rows of its key.
    """
    return _build_key_split(rows, keys, _probe(rows, key_hash(keys))[0])


def plan_tasks_and_split(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int | None, KeySplit]:
    """Compute :func:`estimate_sort_tasks` and :func:`split_hot_keys` for ``rows`` from a single sample."""
    stats = _probe(rows, key_hash(keys), weigh=True)[0]
    return stats.tasks, _build_key_split(rows, keys, stats)


def plan_salting(rows: DataFrame, key: Column, weigh: bool = False) -> Salting:
    """Return a salting plan for ``key`` in ``rows``. With ``weigh``, the task count also accounts for row size."""
    return Salting(lambda: _probe(rows, F.xxhash64(key), weigh=weigh)[0])


def plan_salting_and_split(
    rows: DataFrame, key: str, keys: Sequence[str]
) -> tuple[Salting, KeySplit]:
    """Compute :func:`plan_salting` for one ``key`` in ``keys`` and :func:`split_hot_keys` for all, from one sample."""
    key_stats, composite_key_stats = _probe(
        rows, key_hash([key]), key_hash(keys), weigh=True
    )
    return Salting(lambda: key_stats), _build_key_split(rows, keys, composite_key_stats)


def _ensure_min_scan_partitions(spark: SparkSession, minimum: int) -> None:
    """Raise the minimum scan partition count, never lowering it: the session may have a larger scan pending."""
    with _scan_partitions_lock:
        if minimum > int(
            spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(_MIN_SCAN_PARTITIONS_SETTING, minimum)


def _build_key_split(
    rows: DataFrame, keys: Sequence[str], stats: _HotKeyStats
) -> KeySplit:
    threshold = get_hot_key_threshold(rows.sparkSession)
    sizes = {
        hash_value: size
        for hash_value, size in stats.sizes.items()
        if size >= threshold
    }
    if not sizes:
        return KeySplit(rows)
    is_hot = key_hash(keys).isin(list(sizes))
    hot_tasks = min(
        math.ceil(sum(sizes.values()) / threshold),
        get_shuffle_task_count(rows.sparkSession),
    )
    return KeySplit(rows.filter(~is_hot), rows.filter(is_hot), hot_tasks)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes. Nested values are measured by their string representation."""
    var_length_cols = (
        column(field.name)
        for field in schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    lengths = (
        F.coalesce(F.octet_length(value.cast("string")) + _PADDING_BYTES, F.lit(0))
        for value in var_length_cols
    )
    return sum(lengths, F.lit(_FIELD_BYTES * (len(schema) + 1)).cast("bigint"))


def _probe(
    rows: DataFrame, *hashed_keys: Column, weigh: bool = False
) -> list[_HotKeyStats]:
    """Sample ``rows`` and return hot key statistics for each key. Each key must subdivide the previous one.

    Args:
        weigh: Whether the task count also accounts for row size, which requires reading non-key columns.
    """
    threshold, tasks = get_hot_key_threshold(rows.sparkSession), get_shuffle_task_count(
        rows.sparkSession
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_cols = [f"key_{level}" for level in range(len(hashed_keys))]
    sampled = rows.sample(fraction, seed=0).select(
        *hashed_keys, _estimate_row_bytes(rows.schema) if weigh else F.lit(0)
    )
    agg_exprs = F.count("*").alias("count"), F.sum("bytes").alias("bytes")
    groups = sampled.toDF(*key_cols, "bytes").rollup(*key_cols).agg(*agg_exprs)
    large_groups = groups.filter(
        F.col("count") >= max(threshold * _SALTING_THRESHOLD_RATIO * fraction, 2)
    )

    def collect_top_groups(n_tasks: int) -> list[Row]:
        return large_groups.orderBy(F.desc("count")).take(
            2 * n_tasks * len(key_cols) + 1
        )

    top_groups = collect_top_groups(tasks)
    is_truncated = len(top_groups) > 2 * tasks * len(key_cols)
    n_rows, n_bytes = (
        top_groups[0][name] / fraction if top_groups else 0.0
        for name in ("count", "bytes")
    )
    sort_tasks = estimate_sort_tasks(rows.sparkSession, n_rows, n_bytes)
    tasks = max(tasks, sort_tasks or 0)
    # More tasks lower the size at which a key is hot, so a truncated result may be missing hot keys.
    if is_truncated and top_groups[-1]["count"] / fraction > n_rows / tasks / 2:
        top_groups = collect_top_groups(tasks)

    sizes_by_level = [{} for _ in key_cols]
    for *hashes, sample_count, _ in top_groups:
        if non_null_hashes := [h for h in hashes if h is not None]:
            sizes_by_level[len(non_null_hashes) - 1][non_null_hashes[-1]] = (
                sample_count / fraction
            )
    return [
        _HotKeyStats(
            {h: size for h, size in sizes.items() if size > n_rows / tasks / 2},
            n_rows / tasks,
            sort_tasks,
        )
        for sizes in sizes_by_level
    ]

"""Deterministic deduplication by key.

Rows within a key are sorted by the ``order_by`` columns, then by all other columns in schema order, nulls
first. Only identical rows tie, so results do not depend on input order. ``order_by`` defaults to whichever
of ``ingest_ts`` and ``source_file`` the table has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lotlake.feeds import INGEST_TS, SOURCE_FILE
from lotlake.functions.columns import column, columns, is_comparable, key_hash
from lotlake.operators.joins import join_on
from lotlake.operators.skew import (
    repartition_by_keys,
    plan_salting_and_split,
    plan_tasks_and_split,
)
from lotlake.scratch import materialize

ARRIVAL_ORDER = (INGEST_TS, SOURCE_FILE)

_SLOT = "_dq_slot"


def get_tie_breakers(
    column_names: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> list[str]:
    """Return the non-key columns in the order used to rank rows within a key.

    As in Spark, ``order_by`` is resolved case-insensitively. An unknown column raises ``ValueError``.
    """
    names_by_lower = {name.lower(): name for name in column_names}
    if unknown_cols := [
        name for name in order_by or () if name.lower() not in names_by_lower
    ]:
        raise ValueError(
            f"cannot order by {unknown_cols}: the columns are {list(column_names)}"
        )
    requested_cols = ARRIVAL_ORDER if order_by is None else order_by
    leading_cols = [
        name if name in column_names else names_by_lower[name.lower()]
        for name in requested_cols
        if name.lower() in names_by_lower
    ]
    return [
        name
        for name in dict.fromkeys([*leading_cols, *column_names])
        if name not in keys
    ]


def get_required_columns(
    column_names: Sequence[str], keys: Sequence[str], output_cols: Sequence[str]
) -> list[str]:
    """Return the minimal set of columns needed to determine ``output_cols`` for each key's first row.

    Tie breakers after the last output column can be pruned, as they only order rows with equal output values.
    """
    tie_breakers = get_tie_breakers(column_names, keys)
    last_index = max(
        (tie_breakers.index(name) for name in output_cols if name in tie_breakers),
        default=-1,
    )
    required_cols = {*keys, *tie_breakers[: last_index + 1]}
    return [name for name in column_names if name in required_cols]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key, plus the named ``extra_aggs`` computed over all rows of that key.

    Partial aggregation shuffles one row per key from each input partition, regardless of the number of duplicates.
    """
    return _first_or_last_per_key(rows, keys, order_by, extra_aggs, last=False)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key."""
    return _first_or_last_per_key(rows, keys, order_by, extra_aggs, last=True)


def flag_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    order_by: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep every row and add ``flag_col``, which is false for the first row per key and true for the rest.

    Non-skewed keys need one shuffle. Hot-key rows are not shuffled: they are assigned row IDs and materialized
    in place, and an aggregation finds the ID of the first row. Only those IDs are broadcast, one per hot key
    and value of ``within``.

    Args:
        within: Additional low-cardinality columns that must match for rows to be duplicates. Hot-key
            detection does not evaluate them.
    """
    num_tasks, split = plan_tasks_and_split(rows, keys)
    partition_cols = [*_sort_optimized_keys(rows, keys), *columns(within)]
    partitioned_df = (
        repartition_by_keys(split.ordinary, columns(keys), num_tasks)
        if num_tasks
        else split.ordinary
    )
    flagged_df = partitioned_df.withColumn(
        flag_col, _is_duplicate(rows, [*keys, *within], order_by, partition_cols)
    )
    return (
        flagged_df
        if split.hot is None
        else flagged_df.unionByName(
            _flag_hot_key_duplicates(split.hot, [*keys, *within], flag_col, order_by)
        )
    )


def mark_later_copies_and_join(
    rows: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    dimension_df: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Combine :func:`flag_duplicates` and a left join on ``key`` (one of ``keys``) in a single shuffle and sort.

    Duplicates share the join key and its salt, which is derived from the other keys. Partitioning by key and salt
    therefore serves both the window and the join, while spreading a hot join key across many tasks. The task
    count scales with row count and row size, so per-task memory does not grow with the table.

    Args:
        dimension_df: At most one row per ``key``, which must have the same type as in ``rows``.
    """
    dedup_keys = [*keys, *within]
    join_col = column(key)
    salting, split = plan_salting_and_split(rows, key, keys)
    # Put the hash first because Spark sorts fastest on a column whose first eight bytes differ.
    salted_hash = F.xxhash64(join_col, salting.one_salt(join_col, columns(keys)))
    partitioned_df = repartition_by_keys(
        split.ordinary.withColumn(_SLOT, salted_hash),
        columns([_SLOT, key]),
        salting.tasks,
    )
    partition_cols = columns(
        [_SLOT, key, *(name for name in dedup_keys if name != key)]
    )
    flagged_df = partitioned_df.withColumn(
        flag_col, _is_duplicate(rows, dedup_keys, order_by, partition_cols)
    )

    salted_dimension_df = dimension_df.withColumn(
        _SLOT, salting.every_salt(join_col)
    ).withColumn(_SLOT, F.xxhash64(join_col, _SLOT))
    if salting.tasks:
        # Force a sort-merge join: the rows are already sorted, and each task holds only its share of the dimension.
        # Based on compressed size, Spark would otherwise broadcast a dimension with millions of keys.
        salted_dimension_df = salted_dimension_df.hint("merge")
    right_aliases = {_SLOT: "_dq_their_slot", key: "_dq_their_key"}
    join_conditions = [
        column(left) == column(right) for left, right in right_aliases.items()
    ]
    joined_df = flagged_df.join(
        salted_dimension_df.withColumnsRenamed(right_aliases), join_conditions, "left"
    ).drop(_SLOT, *right_aliases.values())
    if split.hot is None:
        return joined_df
    # There are fewer than two hot keys per task, so the keys and their dimension rows are safe to broadcast.
    hot_flagged_df = _flag_hot_key_duplicates(split.hot, dedup_keys, flag_col, order_by)
    hot_dimension_df = join_on(
        dimension_df,
        F.broadcast(hot_flagged_df.select(join_col).distinct()),
        key,
        "left_semi",
    )
    return joined_df.unionByName(
        join_on(hot_flagged_df, F.broadcast(hot_dimension_df), key, "left")
    )


def _is_duplicate(
    rows: DataFrame,
    dedup_keys: Sequence[str],
    order_by: Sequence[str] | None,
    partition_cols: Sequence[Column],
) -> Column:
    sort_cols = _sort_keys(
        rows, get_tie_breakers(rows.columns, dedup_keys, order_by)
    ) or columns(dedup_keys)
    return (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols)) > 1
    )


def _flag_hot_key_duplicates(
    hot_df: DataFrame,
    dedup_keys: Sequence[str],
    flag_col: str,
    order_by: Sequence[str] | None,
) -> DataFrame:
    indexed_df = materialize(
        hot_df.withColumn("_dq_row", F.monotonically_increasing_id())
    )
    first_ids_df = first_per_key(indexed_df, dedup_keys, order_by).select(
        "_dq_row", F.lit(False).alias(flag_col)
    )
    flagged_df = indexed_df.join(
        F.broadcast(first_ids_df), "_dq_row", "left"
    ).withColumn(flag_col, F.isnull(column(flag_col)))
    return flagged_df.drop("_dq_row")


def _first_or_last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None,
    extra_aggs: Mapping[str, Column],
    last: bool,
) -> DataFrame:
    tie_breakers = get_tie_breakers(rows.columns, keys, order_by)
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    if not tie_breakers:
        return (
            rows.groupBy(*columns(rows.columns)).agg(*aggregates)
            if extra_aggs
            else rows.distinct()
        )
    row_struct = F.struct(*columns(tie_breakers))
    if all(is_comparable(rows.schema[name]) for name in tie_breakers):
        selected_row = F.max(row_struct) if last else F.min(row_struct)
    else:
        sort_key = F.struct(*_sort_keys(rows, tie_breakers))
        selected_row = (
            F.max_by(row_struct, sort_key) if last else F.min_by(row_struct, sort_key)
        )
    deduplicated_df = rows.groupBy(*_sort_optimized_keys(rows, keys)).agg(
        selected_row.alias("_dq_winner"), *aggregates
    )
    return deduplicated_df.select("*", "_dq_winner.*").select(
        *columns([*rows.columns, *extra_aggs])
    )


def _sort_optimized_keys(rows: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return grouping columns equivalent to ``keys``, starting with a timestamp key or, failing that, a key hash.

    Spark's sort falls back to full row comparison when eight-byte prefixes tie, as they usually do for serial IDs.
    """
    timestamp_keys = [
        key for key in keys if isinstance(rows.schema[key].dataType, TimestampType)
    ]
    other_keys = [key for key in keys if key not in timestamp_keys]
    return (
        columns(timestamp_keys + other_keys)
        if timestamp_keys
        else [key_hash(keys), *columns(keys)]
    )


def _sort_keys(rows: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Return sort expressions, serializing maps and variants to JSON because Spark cannot order them."""
    return [
        column(name) if is_comparable(rows.schema[name]) else F.to_json(column(name))
        for name in column_names
    ]

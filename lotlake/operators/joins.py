"""Skew-resistant equi-joins, for when one key accounts for a large share of the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import all_of, column, columns, is_comparable
from lotlake.operators.skew import (
    Salting,
    repartition_by_keys,
    plan_salting,
    get_shuffle_task_count,
)
from lotlake.operators.standardize import prevent_filter_pushdown
from lotlake.operators.union import widen_type
from lotlake.scratch import materialize

_SALT = "_dq_salt"
_PAIRS_PER_TASK = 1_000_000
_MOST_BROADCAST_HASHES = 2_000_000
_MAX_SALT_COLUMNS = 3


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join on the shared ``keys``, returning the left columns followed by the non-key right columns.

    Spark still chooses the join strategy by size and only broadcasts a small side. In a shuffle join,
    adaptive query execution (AQE) splits skewed partitions, but only if no adjacent aggregate or window
    shares the join's partitioning, which a deduplicated dimension always would. Adding a hash of the keys
    to the join condition gives the join its own partitioning, so AQE can always split it.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether to compare keys with null-safe equality, as ``groupBy`` does.
        tasks: Fixed task count for a shuffle join. Spark then neither coalesces nor splits partitions, so the
            keys must be evenly distributed. Ignored when ``nulls_match`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    ambiguous_cols = sorted(
        set(left.columns).intersection(right.columns).difference(keys)
    )
    if ambiguous_cols and how in ("inner", "left"):
        raise ValueError(
            f"both sides of the join have the columns {ambiguous_cols}; drop or rename them on one"
        )

    aliases = {key: f"_right_{key}" for key in keys}
    left_keys, right_keys = [], []
    for key in keys:
        dtypes = left.schema[key].dataType, right.schema[key].dataType
        key_pair = widen_type(column(key), dtypes[0], dtypes), widen_type(
            column(aliases[key]), dtypes[1], dtypes
        )
        if dtypes[0] != dtypes[1]:
            # Hashes depend on the data type, so cast both keys to the common type that Spark resolves.
            coerced_df = left.select(key_pair[0]).union(
                right.withColumnsRenamed(aliases).select(key_pair[1])
            )
            key_pair = tuple(
                key_col.cast(coerced_df.schema[0].dataType) for key_col in key_pair
            )
        left_keys.append(key_pair[0])
        right_keys.append(key_pair[1])
    keys_equal = all_of(
        a.eqNullSafe(b) if nulls_match else a == b
        for a, b in zip(left_keys, right_keys)
    )
    condition = (F.xxhash64(*left_keys) == F.xxhash64(*right_keys)) & keys_equal
    aliased_right = right.withColumnsRenamed(aliases)
    if tasks and not nulls_match and not _is_broadcastable(right):
        if how in ("inner", "left"):
            left = repartition_by_keys(
                left, [F.xxhash64(*left_keys), *left_keys], tasks
            )
        else:
            # Spark would push a semi or anti join below a repartition of its left side, as it does a filter.
            aliased_right = repartition_by_keys(
                aliased_right, [F.xxhash64(*right_keys), *right_keys], tasks
            )
    return left.join(aliased_right, condition, how).drop(*aliases.values())


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    salt_cols: Sequence[str] | None = None,
    how: str = "inner",
    salting: Salting | None = None,
    *,
    size_tasks: bool = False,
) -> DataFrame:
    """Run :func:`join_on`, salting left rows whose first key is hot and replicating the right rows for each salt.

    Sampling and salting are skipped if the right side is small enough for Spark to broadcast.

    Args:
        salt_cols: Left columns that vary within a key. Defaults to the first three comparable non-key columns.
        salting: Salting plan for ``left``, for callers that can sample a cheaper DataFrame with the same keys.
        size_tasks: Whether to derive the task count from the estimated rows and bytes, bounding each task's sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key = column(keys[0])
    dtypes = (left.schema[keys[0]].dataType, right.schema[keys[0]].dataType)
    left_key, right_key = (widen_type(key, dtype, dtypes) for dtype in dtypes)
    if salting is None or dtypes[0] != dtypes[1]:
        salting = plan_salting(left, left_key, weigh=size_tasks)
    types_match = (
        dtypes[0] == dtypes[1]
        or left.select(left_key).dtypes[0][1] == right.select(right_key).dtypes[0][1]
    )
    if left.isStreaming or not types_match or _is_broadcastable(right):
        return join_on(left, right, keys, how)
    tasks = salting.tasks if size_tasks else None
    if not salting.salts:
        return join_on(left, right, keys, how, tasks=tasks)
    if salt_cols is None:
        salt_cols = _get_salt_columns(left, keys)
    salted_left = left.withColumn(_SALT, salting.one_salt(left_key, columns(salt_cols)))
    replicated_right = right.withColumn(_SALT, salting.every_salt(right_key))
    return join_on(
        salted_left, replicated_right, [*keys, _SALT], how, tasks=tasks
    ).drop(_SALT)


def look_up(
    facts: DataFrame, dimension: DataFrame, key: str, salting: Salting | None = None
) -> DataFrame:
    """Run an inner :func:`join_salted` in which only ``dimension`` can be broadcast.

    Spark badly underestimates the size of a narrow projection of a compressed table and may broadcast the
    fact table. A left join rules that out, so this uses one and then filters out the unmatched rows.
    """
    flagged_dimension = dimension.withColumn("_found", F.lit(True))
    # A caller's salting plan may come from a much larger table, so it is not a reliable estimate of the fact count.
    joined_df = join_salted(
        facts,
        flagged_dimension,
        key,
        how="left",
        salting=salting,
        size_tasks=salting is None,
    )
    return (
        prevent_filter_pushdown(joined_df, ["_found"]).filter("_found").drop("_found")
    )


def narrow_to_hashes(
    history: DataFrame, hashed_key: Column, target_hashes: DataFrame, n_wanted: int
) -> DataFrame:
    """Filter ``history`` to rows whose ``hashed_key`` is in ``target_hashes``, a single column of ``n_wanted`` values.

    Up to two million hashes are broadcast, so a small change does not shuffle a large table. Larger sets use
    a shuffle join, with enough tasks to bound how much of ``history`` each one sorts.
    """
    hashes = target_hashes.toDF("_dq_hash")
    if n_wanted <= _MOST_BROADCAST_HASHES:
        return history.join(
            F.broadcast(hashes), hashed_key == F.col("_dq_hash"), "left_semi"
        )
    # Include the input partition ID in the salt, since nothing else distinguishes exact duplicates.
    hashed_df = history.withColumns(
        {"_dq_hash": hashed_key, "_dq_split": F.spark_partition_id()}
    )
    salt_cols = ["_dq_split", *_get_salt_columns(history, [])]
    matched_df = join_salted(
        hashed_df, hashes, "_dq_hash", salt_cols, "left_semi", size_tasks=True
    )
    return matched_df.drop("_dq_hash", "_dq_split")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = _PAIRS_PER_TASK
) -> DataFrame:
    """Left join on a ``key`` that repeats on both sides, where a small input can fan out to a huge result.

    AQE detects skew by input size and would leave a key's entire output to one task. Instead, the left
    rows of a key with more than ``pairs_per_task`` matches are salted, and that key's right rows are
    replicated for each salt.
    """
    tasks = get_shuffle_task_count(left.sparkSession)
    left_counts, right_counts = (
        df.groupBy(column(key)).count() for df in (left, right)
    )
    key_counts = join_on(
        left_counts.toDF(key, "_lefts"), right_counts.toDF(key, "_rights"), key
    )
    salt_count = F.expr(
        f"least(ceil(_lefts / {pairs_per_task} * _rights), _lefts, {tasks})"
    )
    hot_keys = key_counts.select(column(key), salt_count.alias("_slices")).filter(
        "_slices > 1"
    )
    if hot_keys.isEmpty():
        return join_on(left, right, key, "left")

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = (
            join_on(df, hot_keys, key, "left")
            .fillna(1, "_slices")
            .withColumn("_slice", F.expr(salt_expr))
        )
        return salted_df.drop("_slices").repartition(tasks, column(key), "_slice")

    has_key = column(key).isNotNull()
    # Materialize the row IDs so that a retried task assigns each row the same salt.
    left_with_ids = materialize(
        left.filter(has_key).withColumn("_slice", F.monotonically_increasing_id())
    )
    salted_left = salt_and_repartition(left_with_ids, "_slice % _slices")
    replicated_right = salt_and_repartition(
        right.filter(has_key), "explode(sequence(0, _slices - 1))"
    )
    joined_df = salted_left.join(replicated_right, [key, "_slice"], "left").drop(
        "_slice"
    )
    return left.filter(~has_key).unionByName(joined_df, allowMissingColumns=True)


def flag_matches(
    rows: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    only: Column | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where ``reference_df`` has a row with the same non-null keys. Never duplicates rows.

    Args:
        only: Condition selecting the rows to check. Other rows get false and stay distributed across tasks,
            even if they include a large number of exact duplicates.
        salting: Salting plan for the first key, if the checked rows may be skewed on it.
    """
    lookup = (
        reference_df.select(*columns(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    if only is not None:
        rows = rows.withColumn(
            "_dq_aside", F.when(only, -1).otherwise(F.spark_partition_id())
        )
        lookup = lookup.withColumn("_dq_aside", F.lit(-1))
        keys = [*keys, "_dq_aside"]
    joined = (
        join_salted(rows, lookup, keys, None, "left", salting)
        if salting
        else join_on(rows, lookup, keys, "left")
    )
    return joined.withColumn(flag_col, F.isnotnull(column(flag_col))).drop("_dq_aside")


def _get_salt_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if field.name not in keys and is_comparable(field)
    ][:_MAX_SALT_COLUMNS]


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

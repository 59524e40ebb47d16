"""Data-quality checks that split a table into valid and invalid rows without dropping or duplicating any.

A check runs standalone (:meth:`Check.split`) or in a chain, where it applies only to rows that passed the
preceding checks. A chain builds a single query plan that tags each row with the first check it failed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import any_of, column, columns
from lotlake.functions.parsing import as_timestamp
from lotlake.functions.utc import timestamp_literal
from lotlake.operators.dedup import (
    first_per_key,
    flag_duplicates,
    mark_later_copies_and_join,
)
from lotlake.operators.joins import flag_matches
from lotlake.operators.skew import Salting, plan_salting
from lotlake.scratch import snapshot

REASON = "_dq_reason"

NOT_NULL = "not_null"
DUPLICATE = "duplicate"
FUTURE = "future"
FK_MISSING = "fk_missing"

_RESERVED_PREFIX = "_dq_"
_FLAG = "_dq_flag"
_FOUND = "_dq_found"


@dataclass(frozen=True)
class Split:
    """The valid and invalid rows of a check, which together equal the input. Unpacks as ``good, bad``.

    Attributes:
        tagged: Every input row plus ``_dq_reason``, which is null for valid rows.
    """

    tagged: DataFrame

    @property
    def good(self) -> DataFrame:
        """The rows that passed, with the input schema."""
        return self.tagged.filter(F.isnull(REASON)).drop(REASON)

    @property
    def bad(self) -> DataFrame:
        """The rows that failed, with the input schema."""
        return self.bad_with_reason.drop(REASON)

    @property
    def bad_with_reason(self) -> DataFrame:
        """The rows that failed, each with the ``_dq_reason`` of its first failed check."""
        return self.tagged.filter(F.isnotnull(REASON))

    def stored(self) -> "Split":
        """Materialize the results, partitioned by reason so valid and invalid rows can be read independently."""
        return Split(snapshot(self.tagged, partition_by=[REASON]))

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.good, self.bad))


class Check(ABC):
    """Base class for row-level checks. Subclasses tag failing rows by calling :meth:`reject` in :meth:`mark`."""

    reason: str

    @abstractmethod
    def mark(self, tagged_df: DataFrame) -> DataFrame:
        """Set ``_dq_reason`` on failing rows that have not already been rejected."""

    def reject(self, tagged_df: DataFrame, is_invalid: Column) -> DataFrame:
        """Set this check's reason where ``is_invalid`` is true, preserving any existing reason."""
        return tagged_df.withColumn(
            REASON, F.coalesce(REASON, F.when(is_invalid, self.reason))
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return only the valid rows. Subclasses may override this with a cheaper plan than a full split."""
        return self.split(rows).good

    def split(self, rows: DataFrame) -> Split:
        """Split the input into valid and invalid rows, preserving all columns."""
        return run_checks(rows, [self])


@dataclass(frozen=True)
class NotNull(Check):
    """Reject rows with a null in any of ``columns``. Empty and blank strings pass."""

    columns: Sequence[str]
    reason: str = NOT_NULL

    def mark(self, tagged_df: DataFrame) -> DataFrame:
        return self.reject(tagged_df, self._lacks_value())

    def keep(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~self._lacks_value())

    def _lacks_value(self) -> Column:
        return any_of(map(F.isnull, columns(self.columns)))


@dataclass(frozen=True)
class Unique(Check):
    """Reject all but the first row per key, by ``order_by`` (default: arrival order). Key matching is null-safe."""

    keys: Sequence[str]
    order_by: Sequence[str] | None = None
    reason: str = DUPLICATE

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("Unique needs at least one key column")

    def mark(self, tagged_df: DataFrame) -> DataFrame:
        # Rank already rejected rows separately so that they cannot displace a valid row.
        flagged_df = flag_duplicates(
            tagged_df, self.keys, _FLAG, self.order_by, within=[REASON]
        )
        return self.reject(flagged_df, F.col(_FLAG)).drop(_FLAG)

    def mark_ahead_of(self, tagged_df: DataFrame, fk_check: "ForeignKey") -> DataFrame:
        """Like :meth:`mark`, but also perform the lookup for a later ``fk_check`` in the same shuffle."""
        dimension_keys_df = fk_check.known().distinct().withColumn(_FOUND, F.lit(True))
        flagged_df = mark_later_copies_and_join(
            tagged_df,
            self.keys,
            _FLAG,
            dimension_keys_df,
            fk_check.column,
            self.order_by,
            [REASON],
        )
        return self.reject(flagged_df, F.col(_FLAG)).drop(_FLAG)

    def keep(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, self.order_by)


@dataclass(frozen=True)
class NotSeen(Check):
    """Reject rows whose key already exists in ``earlier``. This extends :class:`Unique` across loads."""

    keys: Sequence[str]
    earlier: DataFrame
    reason: str = DUPLICATE

    def mark(self, tagged_df: DataFrame) -> DataFrame:
        flagged_df = flag_matches(
            tagged_df, self.earlier, self.keys, _FLAG, only=F.isnull(REASON)
        )
        return self.reject(flagged_df, F.col(_FLAG)).drop(_FLAG)


@dataclass(frozen=True)
class NotFuture(Check):
    """Reject rows where ``column`` is after ``run_time``. Null and unparseable timestamps pass unchanged."""

    column: str
    run_time: datetime
    reason: str = FUTURE

    def mark(self, tagged_df: DataFrame) -> DataFrame:
        return self.reject(
            tagged_df,
            as_timestamp(tagged_df.schema[self.column])
            > timestamp_literal(self.run_time),
        )


@dataclass(frozen=True)
class ForeignKey(Check):
    """Reject rows whose non-null ``column`` has no match in the ``key`` column of ``dimension``.

    ``key`` defaults to the same name as ``column``. Dimension keys may contain duplicates and nulls.

    Attributes:
        salting: Precomputed salting for ``column``, for when that is cheaper than probing the input rows.
    """

    column: str
    dimension: DataFrame
    key: str | None = None
    reason: str = FK_MISSING
    salting: Salting | None = None

    def mark(self, tagged_df: DataFrame) -> DataFrame:
        needs_lookup = F.isnotnull(column(self.column)) & F.isnull(REASON)
        return self.mark_unless(self._looked_up(tagged_df, needs_lookup), _FLAG)

    def mark_unless(self, tagged_df: DataFrame, match_col: str) -> DataFrame:
        """Like :meth:`mark`, but use the precomputed lookup result in ``match_col``, then drop that column."""
        return self.reject(
            tagged_df,
            F.isnotnull(column(self.column)) & ~F.col(match_col).eqNullSafe(True),
        ).drop(match_col)

    def keep(self, rows: DataFrame) -> DataFrame:
        return (
            self._looked_up(rows)
            .filter(F.isnull(column(self.column)) | F.col(_FLAG))
            .drop(_FLAG)
        )

    def known(self) -> DataFrame:
        """Return the dimension keys, aliased to the foreign key column name."""
        return self.dimension.select(column(self.key or self.column).alias(self.column))

    def _looked_up(self, rows: DataFrame, only: Column | None = None) -> DataFrame:
        salting = self.salting or plan_salting(rows, column(self.column))
        return flag_matches(rows, self.known(), [self.column], _FLAG, only, salting)


def tag_failures(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``_dq_reason`` to every row: the reason of the first failed check, or null if all pass."""
    reserved_cols = [
        name for name in rows.columns if name.lower().startswith(_RESERVED_PREFIX)
    ]
    if reserved_cols:
        raise ValueError(
            f"column names starting with {_RESERVED_PREFIX} are reserved: {reserved_cols}"
        )
    return apply_additional_checks(
        rows.withColumn(REASON, F.lit(None).cast("string")), checks
    )


def apply_additional_checks(tagged_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Apply further checks to the result of :func:`tag_failures`.

    A :class:`Unique` and a later :class:`ForeignKey` on one of its keys share a single shuffle.
    """
    unique_index, fk_index = _find_shared_shuffle_checks(tagged_df, checks)
    for index, check in enumerate(checks):
        if index == unique_index:
            tagged_df = check.mark_ahead_of(tagged_df, checks[fk_index])
        elif index == fk_index:
            tagged_df = check.mark_unless(tagged_df, _FOUND)
        else:
            tagged_df = check.mark(tagged_df)
    return tagged_df


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> Split:
    """Apply ``checks`` in order and split the input into valid and invalid rows."""
    return Split(tag_failures(rows, checks))


def filter_valid_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the valid rows of :func:`run_checks` using a cheaper plan, for callers that do not need rejects."""
    for check in checks:
        rows = check.keep(rows)
    return rows


def _find_shared_shuffle_checks(
    rows: DataFrame, checks: Sequence[Check]
) -> tuple[int, int] | tuple[None, None]:
    for (unique_index, unique_check), (fk_index, fk_check) in combinations(
        enumerate(checks), 2
    ):
        if (
            isinstance(unique_check, Unique)
            and isinstance(fk_check, ForeignKey)
            and fk_check.column in unique_check.keys
        ):
            if rows.select(column(fk_check.column)).dtypes == fk_check.known().dtypes:
                return unique_index, fk_index
    return None, None

"""Helpers for building expressions from caller-supplied column names."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.expr(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def key_hash(keys: Iterable[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns."""
    return F.xxhash64(*columns(keys))


def is_comparable(field: StructField) -> bool:
    """Return whether Spark can sort and hash the field's type. Maps and variants are not supported."""
    type_name = field.dataType.simpleString()
    return "map<" not in type_name and "variant" not in type_name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

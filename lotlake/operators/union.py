"""Unions and type widening for DataFrames with different schemas."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lotlake.functions.columns import column
from lotlake.functions.utc import assume_utc

_MAX_DECIMAL_PRECISION = 38
_INTEGRAL_DECIMAL_TYPE = DecimalType(19, 0)


def widen_type(
    value: Column, source_type: DataType, all_types: Collection[DataType]
) -> Column:
    """Cast ``value`` from ``source_type`` to a common type that can represent ``all_types``.

    Integers and decimals keep full precision, and dates and timezone-naive timestamps are interpreted as UTC.
    If any type is a string, so is the result: Spark would coerce it to a number and fail on non-numeric values.
    Other combinations are left to Spark's implicit coercion.
    """
    dtypes = list(
        {
            dtype.simpleString(): dtype
            for dtype in all_types
            if not isinstance(dtype, NullType)
        }.values()
    )

    def all_types_are(*classes: type) -> bool:
        return all(isinstance(dtype, classes) for dtype in dtypes)

    if len(dtypes) <= 1:
        return (
            value.cast(dtypes[0])
            if dtypes and isinstance(source_type, NullType)
            else value
        )
    if any(isinstance(dtype, StringType) for dtype in dtypes):
        return value.cast("string")
    if all_types_are(IntegralType):
        return value.cast("bigint")
    if all_types_are(IntegralType, DecimalType):
        return _cast_exact_numeric(
            value,
            [
                t if isinstance(t, DecimalType) else _INTEGRAL_DECIMAL_TYPE
                for t in dtypes
            ],
        )
    if all_types_are(NumericType):
        return value.cast("double")
    if all_types_are(DateType, TimestampNTZType, TimestampType) and not isinstance(
        source_type, TimestampType
    ):
        return assume_utc(value)
    return value


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, widening mismatched types and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    col_types: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            col_types.setdefault(field.name, set()).add(field.dataType)
    widened_dfs = (_widen_columns(df, col_types) for df in dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), widened_dfs
    )


def _cast_exact_numeric(value: Column, dtypes: Collection[DecimalType]) -> Column:
    """Cast to a common decimal type, or to a string without trailing zeros if no decimal type is wide enough."""
    scale = max(dtype.scale for dtype in dtypes)
    precision = scale + max(dtype.precision - dtype.scale for dtype in dtypes)
    if precision <= _MAX_DECIMAL_PRECISION:
        return value.cast(DecimalType(precision, scale))
    return F.regexp_replace(value.cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")


def _widen_columns(df: DataFrame, col_types: dict[str, set[DataType]]) -> DataFrame:
    mismatched = (field for field in df.schema if len(col_types[field.name]) > 1)
    casts = {
        field.name: widen_type(
            column(field.name), field.dataType, col_types[field.name]
        )
        for field in mismatched
    }
    return df.withColumns(casts) if casts else df

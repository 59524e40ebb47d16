"""Cast raw columns to the types that the data quality checks and marts expect."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotlake.functions.columns import column
from lotlake.functions.parsing import as_double, as_timestamp


def standardize(
    df: DataFrame,
    *,
    text: Iterable[str] = (),
    time: str | None = None,
    numbers: Iterable[str] = ()
) -> DataFrame:
    """Cast columns to their standard types. Unparseable values become null and no rows are dropped.

    Args:
        text: Columns to cast to strings.
        time: Column to parse as a timestamp.
        numbers: Optional columns to parse as doubles. Columns missing from ``df`` are skipped.
    """
    schema = df.schema
    casts = {
        name: column(name).cast("string")
        for name in text
        if schema[name].dataType != StringType()
    }
    if time:
        casts[time] = as_timestamp(schema[time])
    casts |= {name: as_double(schema[name]) for name in numbers if name in schema.names}
    return df.withColumns(casts) if casts else df


def prevent_filter_pushdown(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Block predicate pushdown on the computed columns ``cols``, leaving the data unchanged.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed column
    is parsed again for every predicate on it. A generator acts as an optimization barrier, while
    filters on the other columns are still pushed down to the scan.
    """
    cols = list(cols)
    if not cols:
        return df
    other_cols = [column(name) for name in df.columns if name not in cols]
    barrier_df = df.select(*other_cols, F.inline(F.array(F.struct(*map(column, cols)))))
    return barrier_df.select(*map(column, df.columns))

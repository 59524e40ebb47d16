"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlake.functions.columns import columns
from lotlake.operators.joins import join_on

_MANTISSA_BITS = 53
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each stratum without replacement, or all rows if it has fewer.

    Each row gets an exponentially distributed sort key from its content hash, and the smallest keys are selected,
    so the sample depends only on the data and ``seed``. Exact duplicates would share a hash, so they are counted
    and the smallest order statistics of ``n`` duplicates are generated directly: their spacings are exponential
    with rates ``n``, ``n - 1`` and so on. Every row in a stratum remains equally likely to be selected.

    Returns:
        The strata columns, a 1-based ``sample_no``, the exact ``stratum_rows``, and the other columns of ``df``.
    """
    frequency = F.col("_copies")
    copy_index = F.col("_copy")
    row_counts = df.groupBy(*columns(df.columns)).agg(F.count("*").alias("_copies"))
    # Hash the JSON form because hashing the columns directly loses track of which ones are null.
    content_hash = F.xxhash64(
        F.lit(seed), F.to_json(F.struct(*columns(df.columns)), _TIMESTAMP_OPTIONS)
    )

    def draw_spacing(index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("_content", index), 64 - _MANTISSA_BITS)
        return -F.log((bits + 1) / 2**_MANTISSA_BITS) / (frequency - index + 1)

    candidates = (
        row_counts.withColumn("_content", content_hash)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(frequency, F.lit(sample_size)))),
        )
        .withColumn(
            "_wait",
            F.aggregate(
                F.sequence(F.lit(1), copy_index),
                F.lit(0.0),
                lambda acc, i: acc + draw_spacing(i),
            ),
        )
    )
    # Spark applies a limit on row_number within each partition before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_wait", "_content"))
    sampled = candidates.withColumn("sample_no", rank).filter(
        F.col("sample_no") <= sample_size
    )
    sizes = row_counts.groupBy(*strata).agg(F.sum(frequency).alias("stratum_rows"))
    other_cols = [name for name in df.columns if name not in strata]
    return join_on(sampled, sizes, strata, nulls_match=True).select(
        *strata, "sample_no", "stratum_rows", *other_cols
    )

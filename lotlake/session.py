"""Recommended Spark configuration for the jobs.

These settings only affect performance and disk usage, so any session produces the same results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle: one batch can dominate a fact table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checked rows are written to one file per outcome. Concurrent writers avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loops and micro-batches reuse generated code, but one iteration needs more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lotlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )

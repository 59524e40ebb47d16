"""Quarantine tables that store each run's rejected rows with the run timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from lotlake.functions.utc import epoch_micros, timestamp_literal
from lotlake.sources.tables import LOAD, Layer

QUARANTINED_AT = "_dq_ts"


def with_quarantine_timestamp(rejected_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time to the rejected rows as ``_dq_ts``."""
    return rejected_df.withColumn(QUARANTINED_AT, timestamp_literal(run_time))


def ensure_timestamp_column(layer: Layer, table: str) -> None:
    """Add ``_dq_ts`` to a legacy quarantine table. No-op if the table is missing or already has the column."""
    if layer.exists(table):
        layer.add_columns(table, [StructField(QUARANTINED_AT, TimestampType())])


def quarantine(
    layer: Layer, table: str, rejected_df: DataFrame, run_time: datetime
) -> None:
    """Append a run's rejected rows, creating the table or adding missing columns as needed.

    The write is idempotent per ``run_time``: rows from other runs are unchanged, and retrying a run
    does not create duplicates.
    """
    if not layer.exists(table) or LOAD in layer.read_partitioned(table).columns:
        layer.append_load(
            table,
            with_quarantine_timestamp(rejected_df, run_time),
            epoch_micros(run_time),
        )
        return
    # Externally created tables are not partitioned by run, so use the timestamp to detect an earlier write.
    ensure_timestamp_column(layer, table)
    if (
        layer.read(table)
        .filter(F.col(QUARANTINED_AT) == timestamp_literal(run_time))
        .isEmpty()
    ):
        layer.append(table, with_quarantine_timestamp(rejected_df, run_time))

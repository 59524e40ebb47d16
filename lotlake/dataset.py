"""Shared constants and helpers for the predefined queries in each package's ``queries`` module.

Each query takes a session and a directory of raw Parquet tables, and evaluates them as of the end of 2024.
Any output is written to a new schema in the shared checkpoint directory. For other run times or persistent
tables, call the underlying jobs directly.
"""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lotlake.plans.cleaning import CleanView
from lotlake.sources.tables import ParquetFolder

YEAR_START = datetime(2024, 1, 1, tzinfo=UTC)
END_OF_MARCH = datetime(2024, 4, 1, tzinfo=UTC)
MID_YEAR = datetime(2024, 7, 1, tzinfo=UTC)
END_OF_SEPTEMBER = datetime(2024, 10, 1, tzinfo=UTC)
YEAR_END = datetime(2025, 1, 1, tzinfo=UTC)


def clean_view(spark: SparkSession, data_dir: str) -> CleanView:
    """Return a cleaned view of the raw tables in ``data_dir`` as of ``YEAR_END``."""
    return CleanView(ParquetFolder(spark, data_dir), YEAR_END)

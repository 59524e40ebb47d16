"""Quality control definitions: event types and out-of-specification checks for laboratory results."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlake.functions.columns import column, quote_identifier

START = "START"
END = "END"
HOLD = "HOLD"
RELEASE = "RELEASE"
REJECT = "REJECT"
ALARM = "ALARM"
DEVIATION = "DEV"
OUT_OF_SPEC = "OOS"

# Laboratory tests expected for every batch.
ROUTINE_TESTS = ("assay", "total_impurities", "water_content")


def is_event(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches one of the given types."""
    return column("event_type").isin(*event_types)


def normalize_id(name: str) -> Column:
    """Trim spaces and uppercase ASCII letters in an ID to correct common data entry errors."""
    return F.translate(F.trim(column(name)), ascii_lowercase, ascii_uppercase)


def is_below_limit(value_column: str = "result_value") -> Column:
    """Return whether a parsed test result is below its lower limit. Limits are inclusive; null means unbounded."""
    return F.expr(f"({quote_identifier(value_column)} < lower_limit) IS TRUE")


def is_above_limit(value_column: str = "result_value") -> Column:
    """Return whether a parsed test result is above its upper limit."""
    return F.expr(f"({quote_identifier(value_column)} > upper_limit) IS TRUE")


def is_out_of_spec(value_column: str = "result_value") -> Column:
    """Return whether a parsed test result is outside its specification limits. Never null."""
    return is_below_limit(value_column) | is_above_limit(value_column)


def has_result_and_limit() -> Column:
    """Return whether a parsed test has a result and at least one specification limit."""
    return (
        F.col("result_value").isNotNull()
        & F.coalesce("lower_limit", "upper_limit").isNotNull()
    )

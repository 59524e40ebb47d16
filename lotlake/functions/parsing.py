"""Parse typed values from a named string column. Malformed input yields null and never raises an error.

Spark's casts are too permissive: ``2024`` is a timestamp, ``1d`` and ``NaN`` are doubles and ``y`` is a
boolean. Each parser therefore validates the format before casting, which also avoids the cost of a JVM
exception for every invalid value. All parsers ignore leading and trailing spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lotlake.functions.columns import column, quote_identifier
from lotlake.functions.utc import assume_utc

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
# Fast path for plain decimals that are too short to overflow a double.
_SHORT_DECIMAL_PATTERN = r"-?\d{1,300}+(?:\.\d++)?"

# Constant-folded during query planning, not evaluated per row.
_SESSION_IS_UTC = "current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')"


def _regex_match_sql(name: str, pattern: str) -> str:
    return rf"string({quote_identifier(name)}) RLIKE r'^ *+{pattern} *+\z'"


def _try_cast_sql(name: str, type_name: str) -> str:
    return f"try_cast(string({quote_identifier(name)}) AS {type_name})"


def _cast_if(condition: str, name: str, type_name: str) -> Column:
    return F.expr(f"CASE WHEN {condition} THEN {_try_cast_sql(name, type_name)} END")


def parse_timestamp(name: str) -> Column:
    """Parse an ISO date with an optional time and offset, defaulting to UTC."""
    # Casts default to the session time zone, so append an explicit UTC offset where needed in non-UTC sessions.
    text_sql = f"string({quote_identifier(name)})"
    normalized_sql = f"""
        CASE
            WHEN {_SESSION_IS_UTC} OR {_regex_match_sql(name, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN)} THEN {text_sql}
            WHEN contains({text_sql}, ':') THEN trim({text_sql}) || 'Z'
            ELSE trim({text_sql}) || ' 00:00:00Z'
        END
    """
    is_iso = _regex_match_sql(
        name, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?"
    )
    return F.expr(
        f"CASE WHEN {is_iso} THEN try_cast({normalized_sql} AS timestamp) END"
    )


def parse_double(name: str) -> Column:
    """Parse a finite decimal with an optional sign and exponent."""
    is_finite = f"{_regex_match_sql(name, _DECIMAL_PATTERN)} AND abs({_try_cast_sql(name, 'double')}) < double('inf')"
    return _cast_if(
        f"{_regex_match_sql(name, _SHORT_DECIMAL_PATTERN)} OR ({is_finite})",
        name,
        "double",
    )


def parse_bigint(name: str) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return _cast_if(_regex_match_sql(name, _INTEGER_PATTERN), name, "bigint")


def parse_date(name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return _cast_if(_regex_match_sql(name, _DATE_PATTERN), name, "date")


def parse_boolean(name: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if(_regex_match_sql(name, "(?i:true|false)"), name, "boolean")


# Keyed by SQL type name. Type inference tries these in order, narrowest type first.
PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "boolean": parse_boolean,
}


def parse_as(name: str, type_name: str) -> Column:
    """Parse a column as the given SQL type, falling back to ``try_cast`` if there is no strict parser."""
    return (
        PARSERS[type_name](name)
        if type_name in PARSERS
        else F.expr(_try_cast_sql(name, type_name))
    )


def as_timestamp(field: StructField) -> Column:
    """Convert a column of any source type to a timestamp."""
    if isinstance(field.dataType, TimestampType):
        return column(field.name)
    if isinstance(field.dataType, DateType | TimestampNTZType):
        return assume_utc(column(field.name))
    return parse_timestamp(field.name)


def as_double(field: StructField) -> Column:
    """Convert a column of any source type to a double. Numeric columns are cast directly."""
    return (
        column(field.name).cast("double")
        if isinstance(field.dataType, NumericType)
        else parse_double(field.name)
    )

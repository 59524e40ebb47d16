"""Parse CSV lines without knowing the field count in advance, which ``from_csv`` requires."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlake.functions.columns import quote_identifier

# Matches a field and its trailing comma. Possessive quantifiers avoid a stack overflow on long quoted fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UNQUOTE_SQL = """
    CASE WHEN startswith(field, '"') AND endswith(field, '"') AND field != '"'
        THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        ELSE field
    END
"""


def is_blank(name: str) -> Column:
    """Return whether the line in the named column is empty or contains only whitespace."""
    return F.expr(rf"{quote_identifier(name)} RLIKE r'^\s*+\z'")


def split_fields(name: str) -> Column:
    """Split the CSV line in the named column into unquoted, untrimmed fields, preserving quoted commas."""
    line_sql = quote_identifier(name)
    regex_split_sql = f"transform(regexp_extract_all({line_sql} || ',', r'{_FIELD_PATTERN}', 1), field -> {_UNQUOTE_SQL})"
    return F.expr(
        f"""if(contains({line_sql}, '"'), {regex_split_sql}, split({line_sql}, ','))"""
    )

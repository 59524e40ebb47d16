"""Column expressions for text processing, all evaluated in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Cast ``text`` to string, replacing null with the empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element when it is referenced inside a lambda.
    """
    return F.get(F.transform(F.array(value), lambda bound_value: body(bound_value)), 0)


def between(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or an empty array if ``last < first``."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``func(start, window)`` to each sliding window of ``width`` items. ``start`` is zero-based."""

    def map_windows(array: Column) -> Column:
        def apply_to_window(start: Column) -> Column:
            return func(
                start,
                [
                    F.get(array, start + offset if offset else start)
                    for offset in range(width)
                ],
            )

        return F.transform(between(F.lit(0), F.size(array) - width), apply_to_window)

    return let(items, map_windows)

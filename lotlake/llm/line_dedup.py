"""Remove boilerplate: lines that occur on many distinct sites.

Raw line frequency is a poor signal, since a single site can repeat a line any number of times. Instead, the
distinct site count is estimated with one HyperLogLog sketch per line hash. Sketches are merged before the
shuffle, so neither a line on every page nor a site that holds most pages causes task skew. Only lines whose
estimate is near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import column
from lotlake.llm.expressions import WORD, between, let
from lotlake.llm.staging import StagedTable, document_key, stage, join_document_results

_PADDING = " \t\v\f\r"
_STANDARD_ERROR_MARGIN = 6


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = 5, site_col: str = "source", sketch_bits: int = 12
) -> DataFrame:
    """Find the lines of ``text`` that occur with at least ``min_sites`` distinct values of ``site_col``.

    Lines are split on line feeds and trimmed before comparison. Blank lines and null texts are ignored, and all
    rows with a null site count as one site.

    Args:
        sketch_bits: Each sketch has ``2 ** sketch_bits`` registers. With fewer, more lines are counted exactly.

    Returns:
        ``line_hash``, ``n_sites``, and ``is_exact``, which is false when ``n_sites`` is an estimate.
    """
    if min_sites < 2:
        raise ValueError(
            "min_sites must be at least 2, or every line would be boilerplate"
        )
    occurrences = _lines(
        docs,
        F.xxhash64(column(site_col)).alias("site"),
        F.xxhash64("text").alias("text_hash"),
    )
    error_margin = _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = math.floor(min_sites * (1 - error_margin))
    upper_bound = math.ceil(min_sites * (1 + error_margin))

    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line_hash").agg(approx_site_count.alias("n_sites"))
    candidates = stage(estimates.filter(F.col("n_sites") >= lower_bound))
    is_borderline = F.col("n_sites") <= upper_bound

    borderline_lines = candidates._replace(rows=candidates.rows.filter(is_borderline))
    borderline_occurrences = borderline_lines.join_to(
        occurrences, "line_hash", ["site", "text_hash"], "left_semi"
    )
    exact_counts = borderline_occurrences.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        candidates.rows.filter(~is_borderline)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    sketch_bits: int = 12,
    count_as: str = "n_removed_lines",
    min_article_words: int | None = None,
) -> DataFrame:
    """Remove every occurrence of the lines found by :func:`find_boilerplate_lines` from ``text``.

    All rows and columns are preserved, and the remaining lines keep their order and content. Null text stays null,
    text that is entirely boilerplate becomes empty, and rows with null or duplicate ids are processed independently.

    Args:
        count_as: The output column for the number of lines removed. Replaces any existing column with that name.
        min_article_words: If set, a text with at least this many words is left unchanged if it is entirely
            boilerplate. It is treated as a syndicated article, and later document deduplication keeps one copy.
    """
    boilerplate = stage(
        find_boilerplate_lines(docs, min_sites, site_col, sketch_bits).select(
            "line_hash"
        )
    )

    def remove_lines(df: DataFrame, matches: Column) -> DataFrame:
        lines = F.split("text", "\n")
        line_numbers = matches["numbers"]
        if min_article_words is not None:
            line_numbers = F.when(
                line_numbers.isNotNull()
                & ~_is_copied_article(lines, line_numbers, min_article_words),
                line_numbers,
            )
        cleaned = F.when(line_numbers.isNull(), F.col("text")).otherwise(
            F.concat_ws("\n", _remove_at_positions(lines, line_numbers))
        )
        return df.withColumns(
            {
                "text": cleaned,
                count_as: F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
                    "bigint"
                ),
            }
        )

    return join_document_results(
        docs, _find_boilerplate_line_numbers(docs, boilerplate), remove_lines
    )


def _lines(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with ``passthrough_cols``, ``number`` and ``line_hash``."""
    lines = docs.select(*passthrough_cols, "text").select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(_PADDING))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", F.xxhash64(trimmed))
        .drop("text", "line")
    )


def _find_boilerplate_line_numbers(
    docs: DataFrame, boilerplate: StagedTable
) -> StagedTable:
    matches = boilerplate.join_to(
        _lines(docs, document_key().alias("key")), "line_hash", ["key"], "left_semi"
    )
    return stage(
        matches.groupBy("key").agg(F.collect_set("number").alias("numbers")),
        4 * F.size("numbers"),
    )


def _is_copied_article(lines: Column, line_numbers: Column, min_words: int) -> Column:
    is_all_boilerplate = F.size(line_numbers) == F.size(
        F.filter(lines, lambda line: line.rlike(WORD))
    )
    return is_all_boilerplate & (F.regexp_count("text", F.lit(WORD)) >= min_words)


def _remove_at_positions(items: Column, positions: Column) -> Column:
    def select_remaining(array: Column) -> Column:
        remaining_positions = F.array_except(
            between(F.lit(0), F.size(array) - 1), positions
        )
        return F.transform(remaining_positions, lambda position: F.get(array, position))

    return let(items, select_remaining)

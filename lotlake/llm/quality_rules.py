"""Rule-based quality filtering using a per-document bitmask of failed rules.

Scanning the text is the expensive part, so it happens once: :func:`compute_quality_metrics` computes metrics for
every document and sets one bit per failed rule. Policy evaluation, comparisons and ablations are then bitwise
operations on the stored metrics. Everything runs in the JVM, and only the reports shuffle, one row per bit pattern.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import columns, sum_if
from lotlake.llm.expressions import (
    WHITE_SPACE,
    WORD,
    let,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)
from lotlake.operators.standardize import prevent_filter_pushdown

FAILURE_BITS = "failure_bits"

_REPEAT_WIDTH = 3
_USABLE_BITS = range(63)


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails`` is a SQL predicate on the metrics. Never reuse a persisted rule's ``bit``."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of ``vetoes`` and at most ``tolerated`` of ``warnings``."""

    version: int
    vetoes: Sequence[Rule]
    warnings: Sequence[Rule] = ()
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        n_warnings = F.bit_count(bits.bitwiseAND(rule_bitmask(self.warnings)))
        return ~fails_any(bits, self.vetoes) & (n_warnings <= self.tolerated)


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words")
EXCESSIVE_CAPS = Rule(3, "shouting", "100 * n_capital_runs > 50 * n_words")
DUPLICATE_LINES = Rule(4, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = Rule(
    5, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
FEW_LETTERS = Rule(6, "few_letters", "100 * n_letterless_words > 20 * n_words")

BASE_RULES = (TOO_SHORT, REPETITIVE)
RULES = (
    *BASE_RULES,
    SYMBOL_HEAVY,
    EXCESSIVE_CAPS,
    DUPLICATE_LINES,
    ODD_WORD_LENGTH,
    FEW_LETTERS,
)

BASE_POLICY = Policy(1, vetoes=BASE_RULES)
CURRENT_POLICY = Policy(
    2,
    vetoes=(*BASE_RULES, SYMBOL_HEAVY, EXCESSIVE_CAPS),
    warnings=(DUPLICATE_LINES, ODD_WORD_LENGTH, FEW_LETTERS),
    tolerated=1,
)


def rule_bitmask(rules: Iterable[Rule]) -> int:
    """Return the combined bitmask of the given rules."""
    return sum({1 << rule.bit for rule in rules})


def fails_any(bits: Column, rules: Iterable[Rule]) -> Column:
    """Return whether the failure bit of any of the given rules is set."""
    return bits.bitwiseAND(rule_bitmask(rules)) != 0


def compute_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, the quality metrics of ``text``, and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace. Null text is treated as empty, so all its metrics are zero. A rule whose
    predicate is null counts as passed. Duplicate rows are preserved. Other columns are dropped, as is any
    passthrough column whose name collides with a computed column.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(bit in _USABLE_BITS for bit in bits):
        raise ValueError(f"every rule needs a bit of its own from 0 to 62, not {bits}")
    text = null_to_empty("text")
    metrics = let(extract_words(text), lambda words: _compute_text_metrics(text, words))
    reserved_names = [*docs.select(metrics).schema[0].dataType.names, FAILURE_BITS]
    selected_cols = columns(
        name for name in passthrough_cols if name.lower() not in reserved_names
    )
    # Emit the metrics through a generator so they are not recomputed for each rule or downstream filter.
    metrics_df = docs.select(*selected_cols, F.inline(F.array(metrics)))
    failures = (
        F.when(F.expr(rule.fails), rule_bitmask([rule])).otherwise(0) for rule in rules
    )
    return prevent_filter_pushdown(
        metrics_df.withColumn(FAILURE_BITS, sum(failures, F.lit(0).cast("bigint"))),
        [FAILURE_BITS],
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` and ``policy_version`` columns, overwriting those from any earlier policy."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col(FAILURE_BITS)),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_ablations(
    metrics_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of each of the policy's rules on the corpus. Empty input yields no rows.

    Returns:
        One row per ``rule``, with ``n_failed`` (documents that fail it), ``n_regained`` and ``words_regained``
        (documents and words recovered by dropping it), and ``always_with`` and ``ever_with`` (bitmasks of the
        other rules failed by all and by any of its failing documents, respectively).
    """
    rules = (*policy.vetoes, *policy.warnings)
    rule_structs = F.array(
        *(
            F.struct(F.lit(rule.name), F.lit(rule_bitmask([rule])).cast("bigint"))
            for rule in rules
        )
    )
    bits = F.col(FAILURE_BITS)
    rule_bit = F.col("rule_bit")
    failed = bits.bitwiseAND(rule_bit) != 0
    other_bits = bits.bitwiseAND(F.bitwise_not(rule_bit))
    regained = policy.keeps(other_bits) & ~policy.keeps(bits)
    per_rule = (
        _count_failure_patterns(metrics_df)
        .select("*", F.inline(rule_structs).alias("rule", "rule_bit"))
        .groupBy("rule")
    )
    return per_rule.agg(
        sum_if(failed, F.col("n_docs")).alias("n_failed"),
        sum_if(regained, F.col("n_docs")).alias("n_regained"),
        sum_if(regained, F.col("n_words")).alias("words_regained"),
        F.bit_and(F.when(failed, other_bits)).alias("always_with"),
        F.bit_or(F.when(failed, other_bits)).alias("ever_with"),
    )


def compare_policies(metrics_df: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return ``n_docs`` and ``n_words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    bits = F.col(FAILURE_BITS)
    per_outcome = _count_failure_patterns(metrics_df).groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    )
    return per_outcome.agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _count_failure_patterns(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy(FAILURE_BITS).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    def build_metrics(lines: Column) -> Column:
        letterless_word_pattern = (
            rf"(?<![^{WHITE_SPACE}])[^{WHITE_SPACE}\p{{L}}]++(?![^{WHITE_SPACE}])"
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_letterless_words": F.regexp_count(text, F.lit(letterless_word_pattern)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return ngram["words"].eqNullSafe(prev_words) | ngram["words"].eqNullSafe(
                next_words
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _REPEAT_WIDTH - 1)
            )
        )
        return F.size(F.array_distinct(positions))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed), count_covered_words)
        )

    return let(
        map_sliding_windows(
            words, _REPEAT_WIDTH, lambda _, window: F.concat_ws(" ", *window)
        ),
        count_from_ngrams,
    )

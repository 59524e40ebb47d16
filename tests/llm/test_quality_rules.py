from collections import Counter

import pytest

from lotlake.llm import quality_rules as rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    split_words,
    table,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)

BASE_MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_measurements(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d a b c",
        "A b c a b c",
        "x\n\nx\n x\n \n \nx\r\nx",
        "<#> 5$",
        generate_text(0, 60_000, 40),
    ]
    metrics_df = rules.compute_quality_metrics(make_documents(spark, texts)).select(
        "doc_id", *BASE_MEASUREMENTS
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_base_measurements(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_failed_rule_sets_its_bit_and_one_warning_is_tolerated(spark):
    valid_text = generate_text(1, 50)
    cases = [
        (valid_text, [], True),
        (generate_text(1, 49), [rules.TOO_SHORT], False),
        (f"{valid_text} {valid_text}", [rules.REPETITIVE], False),
        (valid_text.replace("x", "x#"), [rules.SYMBOL_HEAVY], False),
        (valid_text.replace("x", "XY"), [rules.EXCESSIVE_CAPS], False),
        (f"home\n{valid_text}\nhome", [rules.DUPLICATE_LINES], True),
        (
            f"home\n{valid_text.replace('x', 'x' * 9)}\nhome",
            [rules.DUPLICATE_LINES, rules.ODD_WORD_LENGTH],
            False,
        ),
        (valid_text.replace("w", "1").replace("x", "0"), [rules.FEW_LETTERS], True),
    ]
    decisions_df = rules.apply_policy(
        rules.compute_quality_metrics(
            make_documents(spark, [text for text, _, _ in cases])
        )
    )
    expected = [
        (doc_id, rules.rule_bitmask(failed_rules), is_kept)
        for doc_id, (_, failed_rules, is_kept) in enumerate(cases)
    ]
    assert_rows_equal(decisions_df.select("doc_id", "failure_bits", "kept"), expected)
    base_rejected_df = rules.apply_policy(decisions_df, rules.BASE_POLICY).filter(
        "NOT kept"
    )
    assert_rows_equal(
        base_rejected_df.select("doc_id", "policy_version"), [(1, 1), (2, 1)]
    )


def test_ablations_and_policy_comparison_require_only_metrics(spark):
    hard_rule, soft_rule_1, soft_rule_2 = (
        rules.Rule(bit, name, "false")
        for bit, name in ((0, "veto"), (1, "first"), (62, "second"))
    )
    policy = rules.Policy(2, [hard_rule], [soft_rule_1, soft_rule_2], tolerated=1)
    high_bit = 1 << 62
    rows = [
        (0, 1),
        (1, 10),
        (1, 10),
        (2, 100),
        (2 + high_bit, 1_000),
        (3 + high_bit, 10_000),
    ]
    metrics_df = create_df(spark, "failure_bits bigint, n_words bigint", rows)
    assert_rows_equal(
        rules.compute_ablations(metrics_df, policy),
        [
            ("veto", 3, 2, 20, 0, 2 + high_bit),
            ("first", 3, 1, 1_000, 0, 1 + high_bit),
            ("second", 2, 1, 1_000, 2, 3),
        ],
    )
    comparison_df = rules.compare_policies(
        metrics_df, rules.Policy(1, [hard_rule]), policy
    )
    assert_rows_equal(
        comparison_df,
        [(True, True, 2, 101), (True, False, 1, 1_000), (False, False, 3, 10_020)],
    )


def test_preserves_null_ids_and_duplicates_and_overwrites_conflicting_columns(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string, n_words string",
        [(None, "a b", "stale")] * 2,
    )
    metrics_df = rules.compute_quality_metrics(
        docs_df,
        [rules.Rule(3, "undecided", "boolean(NULL)")],
        ["doc_id", "a.b", "n_words"],
    )
    assert (
        collect_sorted_rows(metrics_df, "doc_id", "`a.b`", "n_words", "failure_bits")
        == [(None, "a.b", 2, 0)] * 2
    )


def test_empty_input_returns_no_ablations(spark):
    assert_rows_equal(
        rules.compute_ablations(
            rules.compute_quality_metrics(make_documents(spark, []))
        ),
        [],
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.compute_quality_metrics(
            make_documents(spark, []), [rules.TOO_SHORT, rules.Rule(0, "other", "true")]
        )


def test_policy_filter_computes_metrics_once_in_jvm_without_shuffle(spark):
    plan = get_executed_plan(
        rules.apply_policy(
            rules.compute_quality_metrics(make_documents(spark, ["a"]))
        ).filter("kept")
    )
    assert plan.count("sort_array") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

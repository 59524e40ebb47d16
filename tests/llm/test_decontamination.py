"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from lotlake.llm import decontamination, staging
from lotlake.llm.decontamination import Winnowing, drop_contaminated, find_contamination
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_extra_columns,
    generate_text,
    table,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

BENCHMARK_TEXT = generate_text(0, 30)


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def words_in(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark_texts):
    words = words_in(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_in, benchmark_texts)):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_item_ids), bool(hit_positions)


@pytest.mark.parametrize("most_broadcast_bytes", [-1, 1 << 20])
def test_contamination_matches_brute_force(spark, monkeypatch, most_broadcast_bytes):
    monkeypatch.setattr(staging, "_MOST_BROADCAST_BYTES", most_broadcast_bytes)
    words = BENCHMARK_TEXT.split()
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(21)
        for length in (9, 10)
    ]
    short_items = [generate_text(length, length, vocabulary=3) for length in (3, 7, 9)]
    benchmark_texts = [
        BENCHMARK_TEXT,
        BENCHMARK_TEXT.upper(),
        generate_text(1, 300, vocabulary=3),
        *short_items,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *excerpts,
        *(
            f"{generate_text(2, 7)} {excerpt}, {generate_text(3, 7)}"
            for excerpt in excerpts
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        BENCHMARK_TEXT.replace(" ", "_-\n"),
        "école école\u00a0x \U0001f600 İ",
        f"{generate_text(4, 30_000)} {BENCHMARK_TEXT}",
    ]
    texts += [generate_text(seed, 200, vocabulary=3) for seed in range(10, 30)]

    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = find_contamination(
            make_documents(spark, texts),
            make_benchmark_df(spark, enumerate(benchmark_texts)),
        )
        rows = collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
    assert rows == [
        (doc_id, *brute_force_contamination(text, benchmark_texts))
        for doc_id, text in enumerate(texts)
    ]


def test_extends_matches_to_full_spans_without_python_udfs(spark):
    text = f"two words {BENCHMARK_TEXT} and {' '.join(BENCHMARK_TEXT.split()[5:17])}"
    result_df = find_contamination(
        make_documents(spark, [text, "clean"]),
        make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    )
    assert [row.spans for row in result_df.orderBy("doc_id").collect()] == [
        [(2, 32), (33, 45)],
        [],
    ]
    assert "Python" not in get_executed_plan(result_df)


def test_word_pattern_splits_on_all_separators_without_slow_regex_ranges(spark):
    texts = [
        f"Ab{chr(code_point)}cD"
        for code_point in (*range(0x180), 0x2003, 0x212A, 0x1F600)
    ]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark_df(spark, [(0, "ab cd")])
    )
    rows = collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert rows == [
        (doc_id, *brute_force_contamination(text, ["ab cd"]))
        for doc_id, text in enumerate(texts)
    ]
    assert "-" not in decontamination._WORD_PATTERN


def test_winnowing_density_is_about_two_sevenths(spark):
    fingerprints = Winnowing(guarantee=10, gram=5).fingerprints(F.split("text", " "))
    ((n_fingerprints,),) = collect_sorted_rows(
        make_documents(spark, [generate_text(0, 7_000)]).select(F.size(fingerprints))
    )
    assert n_fingerprints == pytest.approx(2_000, rel=0.1)


def test_detects_contamination_by_text_despite_null_or_duplicate_ids(spark):
    clean_rows = [(1, "clean"), (None, "clean"), (None, "clean"), (2, None)]
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [*clean_rows, (1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, BENCHMARK_TEXT)],
    )
    benchmark_df = make_benchmark_df(
        spark, [(None, BENCHMARK_TEXT), (5, BENCHMARK_TEXT), (5, BENCHMARK_TEXT)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)
    assert clean_df.columns == docs_df.columns and keeps_extra_columns(clean_df)
    contaminated_df = find_contamination(docs_df, benchmark_df).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "n_hit", "item_ids") == [
        (None, 30, [5]),
        (1, 30, [5]),
        (1, 30, [5]),
    ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, [BENCHMARK_TEXT]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(
        result_df.select("n_words", "n_hit", "contaminated"), [(30, 0, False)]
    )
    assert_rows_equal(
        find_contamination(
            make_documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
        ),
        [],
    )

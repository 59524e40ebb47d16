import itertools
import random

import numpy as np
import pytest

from lotlake.llm import jaccard_join
from lotlake.llm.components import connected_components
from lotlake.llm.count_rtree import RTreeForest, Points
from lotlake.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from lotlake.llm.shingles import Similarity
from tests.llm.corpora import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_extra_columns,
    generate_text,
    split_words,
    table,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width, threshold_percent):
    shingle_sets = [shingles(text, width) for text in texts]
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap, len(left_set) + len(right_set) - overlap


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right, *_ in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold clusters (one without its source text), an edit chain, shared passages and edge cases."""
    rng = random.Random(0)
    edit_chain = [generate_text(0, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 1))
    clusters = [
        apply_random_edits(generate_text(seed, 90), rng, rng.randrange(4))
        for seed in range(1, 8)
        for _ in range(8)
    ]
    variants_without_source = [
        apply_random_edits(generate_text(8, 150), rng, rng.randrange(1, 4))
        for _ in range(150)
    ]
    shared_passages = [
        f"{generate_text(9, 60)} {generate_text(100 + n_extra, n_extra)}"
        for n_extra in range(0, 60, 2)
    ]
    repetitive = [generate_text(seed, 60, vocabulary=2) for seed in range(40)]
    at_threshold = [
        generate_text(10, 20),
        generate_text(10, 23),
        generate_text(11, 19),
        generate_text(11, 23),
    ]
    long_texts = [
        generate_text(12, 30_000),
        apply_random_edits(generate_text(12, 30_000), rng, 100),
    ]
    texts = [
        *edit_chain,
        *clusters,
        *variants_without_source,
        *shared_passages,
        *repetitive,
        *at_threshold,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        " ONE",
    ]
    return rng.sample(texts, len(texts))


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    labels = label_connected_components(
        len(corpus), brute_force_similar_pairs(corpus, 4, 85)
    )
    expected = [
        (doc_id, len(shingles(text, 4)), labels[doc_id], labels.count(labels[doc_id]))
        for doc_id, text in enumerate(corpus)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_rows_equal(
            find_near_duplicate_groups(
                make_documents(spark, corpus), Similarity(4, 0.85)
            ),
            expected,
        )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_similar_pairs_match_brute_force_with_small_tiles(
    spark, corpus, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_PROBES_PER_TILE", 40)
    texts = list(dict.fromkeys(corpus))
    pairs_df = find_similar_pairs(
        make_documents(spark, texts + texts[:50]), Similarity(width, percent / 100)
    )
    assert_rows_equal(pairs_df, brute_force_similar_pairs(texts, width, percent))


def test_counts_similar_rows_rather_than_distinct_texts(spark):
    short_text, medium_text, long_text = (
        generate_text(0, n_words) for n_words in (84, 104, 129)
    )
    counts_df = count_similar_documents(
        make_documents(
            spark, [short_text, medium_text, short_text, long_text, None, None]
        )
    )
    assert_rows_equal(
        counts_df, [(0, 0, 2), (1, 1, 3), (2, 0, 2), (3, 3, 1), (4, 4, 0), (5, 4, 0)]
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third, singleton = (generate_text(seed, 80) for seed in range(4))
    expected_rows = [
        (1, first),
        (2, second),
        (None, third),
        (5, singleton),
        (6, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [(None, first), (5, f"{first} more"), (2, second), (None, third)]
    docs_df = table(spark, "doc_id bigint, text string", duplicate_rows + expected_rows)
    result_df = drop_near_duplicates(docs_df)
    assert_rows_equal(result_df.select("doc_id", "text"), expected_rows)
    assert result_df.columns == docs_df.columns and keeps_extra_columns(result_df)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents(spark, [])), [])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)


def test_rtree_search_returns_exactly_the_points_within_count_bound():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 12, (6, 16))[rng.integers(6, size=500)] + rng.integers(
        0, 3, (500, 16)
    )
    points = Points(rng.choice([-7, 3, 3, 3, 90], 500), vectors, vectors.sum(axis=1))
    pairs = [
        pair
        for hits in RTreeForest(points).search(points, Similarity(threshold=0.9))
        for pair in zip(*hits)
    ]

    overlap, union = (
        ufunc(vectors[:, None], vectors).sum(axis=2)
        for ufunc in (np.minimum, np.maximum)
    )
    within_bound = (10 * overlap >= 9 * union) & (points.tree[:, None] == points.tree)
    assert (
        sorted(pairs) == sorted(zip(*np.nonzero(within_bound)))
        and 500 < len(pairs) < 20_000
    )


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((70, leaf) for leaf in range(40, 140)),
        (140, 141),
        (141, 140),
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        components = collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    assert components == [
        (node, label)
        for node, label in enumerate(label_connected_components(142, edges))
        if node != label
    ]

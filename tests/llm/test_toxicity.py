"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotlake.llm import queries
from lotlake.llm.ordinal_regression import SparseRows, fit_cumulative_link
from lotlake.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    score_toxicity,
    train_severity_model,
)
from lotlake.sources.tables import ParquetFolder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_extra_columns,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows

INSULT_TEMPLATES = ["", "Snarf!", "(grumbl{ending})", "ÜBELWICHT"]


def graded_text(number):
    suffix = "".join(random.Random(number).choices("aeiou", k=4))
    return f"{generate_text(number, 30)} {INSULT_TEMPLATES[number % 4].format(ending=suffix)}"


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(400)),
        (3, 0),
        (None, 3),
        (400, None),
        (401, 0),
        (999, 3),
    ]
    return train_severity_model(
        make_documents(spark, [*map(graded_text, range(400)), "x", None]),
        make_labels_df(spark, labels),
    )


def test_predicts_severity_of_held_out_texts_with_unseen_suffixes(spark, model):
    texts = [graded_text(seed) for seed in range(1_000, 1_100)]
    scores = collect_sorted_rows(
        score_toxicity(make_documents(spark, texts), model),
        "doc_id",
        "expected_severity",
        "toxic",
    )
    assert scores == [
        (doc_id, pytest.approx(doc_id % 4, abs=0.2), doc_id % 4 > 0)
        for doc_id in range(100)
    ]
    probabilities = model.grade_probabilities(pa.array(texts))
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_fit_recovers_weights_and_thresholds_from_noisy_labels():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.7, 0.0])
    thresholds = [0.5, 1.0, 3.0]
    features = rng.poisson(0.4, (20_000, 3)).astype(float)
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseRows(*features.nonzero(), features[features.nonzero()]),
        3,
        labels,
        penalty=0.25,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_preserves_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    non_toxic_rows = [
        (None, text, "stale")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    ]
    rows = [*non_toxic_rows, (1, f"{generate_text(0, 100_000)} übelwicht", "stale")]
    docs_df = table(spark, "doc_id bigint, text string, toxic string", rows)
    filtered_df = drop_toxic(docs_df, model)
    assert_rows_equal(filtered_df.select("doc_id", "text", "toxic"), non_toxic_rows)
    assert keeps_extra_columns(filtered_df)
    assert collect_sorted_rows(
        score_toxicity(docs_df, model).filter("toxic"), "doc_id"
    ) == [(1,)]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("grades", "severity"), [([], 0.0), ([2, 2], 2.0), ([0, 1], 0.5)]
)
def test_predicts_mean_severity_without_training_signal(spark, grades, severity):
    docs_df = make_documents(spark, ["one", "two"])
    model = train_severity_model(docs_df, make_labels_df(spark, enumerate(grades)))
    assert_rows_equal(
        score_toxicity(docs_df, model).select("expected_severity", "toxic"),
        [(severity, severity > 0.5)] * 2,
    )


def test_training_respects_max_examples(spark):
    model = train_severity_model(
        make_documents(spark, ["one", "two"]),
        make_labels_df(spark, [(0, 0), (1, 1)]),
        max_examples=1,
    )
    assert model in (SeverityModel({}, [], [0]), SeverityModel({}, [], [1]))


def test_classifies_held_out_english_samples(spark):
    tables = ParquetFolder(spark, data_dir("sf0.1"))
    docs_df = tables.read("documents")
    labels_df = tables.read("labels")
    scores_df = score_toxicity(
        docs_df.filter("lang = 'en'"),
        train_severity_model(docs_df, labels_df.filter("doc_id % 3 > 0")),
    )
    held_out_df = scores_df.join(
        labels_df.filter("doc_id % 3 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    recall_by_class = collect_sorted_rows(
        held_out_df.selectExpr("truth", "int(truth = toxic) AS hit")
        .groupBy("truth")
        .avg("hit")
    )
    # Seven of the 86 held-out texts labelled toxic contain no insult, which caps recall at 92%.
    assert recall_by_class == [
        (False, pytest.approx(1, abs=0.005)),
        (True, pytest.approx(79 / 86, abs=0.02)),
    ]


def test_scores_every_sample_document(spark):
    scores_df = queries.toxicity_scores(spark, data_dir("sf0.001"))
    assert (
        scores_df.filter("expected_severity BETWEEN 0 AND 1")
        .select("doc_id")
        .distinct()
        .count()
        == 200
    )

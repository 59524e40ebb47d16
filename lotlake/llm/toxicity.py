"""Toxicity scoring: predict a text's expected severity grade with ordinal regression.

Features are words and their four- to six-character prefixes (stems), which generalize across word forms.
Spark selects the features associated with higher grades, and the model is fitted on a bounded sample of examples.
Scoring the corpus takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.functions.columns import column, sum_if
from lotlake.llm.expressions import null_to_empty
from lotlake.llm.ordinal_regression import SparseRows, fit_cumulative_link, sigmoid
from lotlake.llm.staging import stage
from lotlake.llm.word_arrays import list_array, concat_ranges, split_words
from lotlake.llm.workers import apply_batch_udf, map_batches
from lotlake.operators.joins import join_on

_STEM_LENGTHS = (4, 5, 6)
# A feature is considered only if its association with higher grades has a p-value of at most exp(-9).
_MIN_FEATURE_SCORE = 9.0


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model: nonzero feature ``weights`` and one threshold per pair of adjacent ``grades``."""

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each grade for each text."""
        features, _ = extract_features(texts, pa.array(self.weights, pa.string()))
        scores = features.times(np.array(list(self.weights.values())), len(texts))
        return np.diff(
            sigmoid(np.array([-np.inf, *self.thresholds, np.inf]) - scores[:, None])
        )

    def severities(self, texts: pa.Array) -> pa.Array:
        """Predict the expected grade of each text."""
        return pa.array(self.grade_probabilities(texts) @ self.grades)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 8_192,
    penalty: float = 0.25,
) -> SeverityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has an integer grade in ``labels[label_col]``.

    Null ids and grades are dropped, null text is treated as empty, and texts are deduplicated to their highest grade.
    If only one grade is present, the model always predicts it. With no examples, it predicts 0.

    Args:
        max_examples: The maximum number of labels to use, sampled by a hash of their id.
        max_features: The maximum number of features to fit. The two limits bound the data collected to the driver.
        penalty: The L1 regularization strength, in nats of loss per unit of weight.
    """
    examples = _build_training_examples(docs, labels, label_col, max_examples)
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = sorted(grade_counts)
    if len(grades) < 2:
        return SeverityModel({}, [], grades or [0])
    vocabulary = pa.array(
        _select_features(examples, grade_counts, max_features), pa.string()
    )
    schema = "example bigint, grade bigint, columns array<int>, values array<float>"
    sample = (
        map_batches(examples, partial(_featurize, vocabulary), schema)
        .toArrow()
        .sort_by("example")
    )

    columns, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        pc.list_parent_indices(columns),
        columns.flatten(),
        values.flatten().cast(pa.float64()),
    )
    ranks = np.searchsorted(grades, sample["grade"].to_numpy())
    features = SparseRows(*(array.to_numpy() for array in coo_arrays))
    weights, thresholds = fit_cumulative_link(features, len(vocabulary), ranks, penalty)
    positive_weights = {
        name: weight
        for name, weight in zip(vocabulary.to_pylist(), weights.tolist())
        if weight > 0
    }
    return SeverityModel(positive_weights, thresholds.tolist(), grades)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Add the ``expected_severity`` of the full ``text`` and a ``toxic`` flag to each row.

    Existing columns with these names are overwritten. A text is toxic if its severity exceeds ``max_severity``.
    Null and empty texts have no features, so they get the model's minimum severity.
    """
    severity = _predict_severity(docs, model)
    return docs.withColumns(
        {"expected_severity": severity, "toxic": severity > max_severity}
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag as toxic, leaving the schema unchanged."""
    return docs.filter(_predict_severity(docs, model) <= max_severity)


def extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse ``log(1 + count)`` document-term matrix and its ``vocabulary`` (by default, all features seen).

    Words are lowercased runs of letters and digits. Stems are marked with a trailing hyphen.
    """
    tokens = split_words(texts)
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.distinct.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words = parts.flatten()
    lengths = pc.utf8_length(parts.flatten()).to_numpy()
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "", "-")
        for size in _STEM_LENGTHS
    ]
    is_long_enough = np.concatenate([lengths >= size for size in (1, *_STEM_LENGTHS)])
    names = pa.concat_arrays([words, *stems]).filter(is_long_enough)
    codes = np.tile(pc.list_parent_indices(parts).to_numpy(), 1 + len(stems))[
        is_long_enough
    ]

    vocabulary = names.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
    codes = codes[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(codes, kind="stable")]
    n_terms = np.bincount(codes, minlength=len(tokens.distinct))

    repeats = n_terms[tokens.codes]
    col_idx = term_ids[
        concat_ranges((np.cumsum(n_terms) - n_terms)[tokens.codes], repeats)
    ]
    flat_idx, counts = np.unique(
        np.repeat(tokens.rows, repeats) * len(vocabulary) + col_idx, return_counts=True
    )
    return (
        SparseRows(*np.divmod(flat_idx, max(len(vocabulary), 1)), np.log1p(counts)),
        vocabulary,
    )


def _predict_severity(docs: DataFrame, model: SeverityModel) -> Column:
    return apply_batch_udf(
        docs.sparkSession, model.severities, null_to_empty("text"), "double"
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", column(label_col).cast("bigint").alias("grade")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = join_on(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        F.broadcast(doc_labels),
        "doc_id",
    )
    one_per_id = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    deduped = (
        one_per_id.groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .withColumn("example", F.xxhash64("text"))
    )
    return stage(deduped).rows


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> list[str]:
    """Select the features most significantly associated with higher grades by the Chernoff bound, strongest first."""

    def chernoff_score(cutoff: int) -> Column:
        prior = sum(
            count for grade, count in grade_counts.items() if grade > cutoff
        ) / sum(grade_counts.values())
        rate = sum_if(F.col("grade") > cutoff, F.col("n_examples")) / F.sum(
            "n_examples"
        )
        kl_divergence = rate * F.log(rate / prior) + F.coalesce(
            (1 - rate) * F.log((1 - rate) / (1 - prior)), F.lit(0)
        )
        return F.when(rate > prior, F.sum("n_examples") * kl_divergence)

    feature_counts = map_batches(
        examples, _count_features, "feature string, grade bigint, n_examples bigint"
    )
    max_score = F.array_max(
        F.array(*map(chernoff_score, sorted(grade_counts)[:-1]))
    ).alias("evidence")
    significant = (
        feature_counts.groupBy("feature")
        .agg(max_score)
        .filter(F.col("evidence") >= _MIN_FEATURE_SCORE)
    )
    return [
        row.feature
        for row in significant.orderBy(F.desc("evidence"), "feature").take(max_features)
    ]


def _count_features(examples: pa.RecordBatch) -> list[pa.RecordBatch]:
    features, names = extract_features(examples["text"])
    occurrences = pa.table(
        {"feature": features.columns, "grade": examples["grade"].take(features.rows)}
    )
    counts = occurrences.group_by(["feature", "grade"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = {
        "feature": names.take(counts["feature"]),
        "grade": counts["grade"],
        "n_examples": counts["count_all"],
    }
    return pa.table(columns).to_batches()


def _featurize(
    vocabulary: pa.Array, examples: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    features, _ = extract_features(examples["text"], vocabulary)
    sizes = np.bincount(features.rows, minlength=len(examples))
    columns = features.columns.astype(np.int32)
    values = features.values.astype(np.float32)
    labels = examples.select(["example", "grade"])
    yield labels.append_column("columns", list_array(columns, sizes)).append_column(
        "values", list_array(values, sizes)
    )

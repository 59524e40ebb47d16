"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, so the article is the token span with the most text and the
least markup, found in a single linear scan. Weights are estimated from labelled pages: a word scores the
probability that its feature is main text, and a tag scores the corresponding log probability.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.llm import html_tokens
from lotlake.llm.expressions import null_to_empty
from lotlake.llm.html_tokens import (
    INSIDE,
    OUTSIDE,
    UNMARKED,
    Token,
    extract_block_texts,
    normalize_whitespace,
    tokenize,
    assign_zones,
)
from lotlake.llm.staging import stage
from lotlake.llm.workers import apply_batch_udf, map_batches

# A token's (zone, name, is_word). Names come from fixed lists, so feature cardinality is low.
Feature = tuple[str, str, bool]

_PRIOR_STRENGTH = 20
_MAX_ALIGNMENTS = 16
_FEATURE_COUNT_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "name": pa.string(),
        "is_word": pa.bool_(),
        "n_main": pa.int64(),
        "n_seen": pa.int64(),
    }
)


@dataclass(frozen=True)
class Weights:
    """Main-text and total occurrence counts per feature. Rare features are smoothed towards a prior."""

    tallies: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token, zone: str) -> float:
        """Score a token: positive per word for text, negative for a tag."""
        feature = (zone, token.name, token.text is not None)
        n_main, n_seen = self.tallies.get(feature, (0, 0))
        probability = (n_main + _PRIOR_STRENGTH * _prior_probability(*feature)) / (
            n_seen + _PRIOR_STRENGTH
        )
        return (
            math.log(probability)
            if token.text is None
            else probability * len(token.text.split())
        )

    def main_text(self, page: str) -> str:
        """Return the text of all blocks that overlap the highest-scoring token span, joined by spaces."""
        tokens = tokenize(page)
        span = tokens[find_max_subarray(map(self.score, tokens, assign_zones(tokens)))]
        if not span:
            return ""
        return " ".join(
            text
            for block, text in extract_block_texts(tokens).items()
            if span[0].block <= block <= span[-1].block
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_slice


def label_by_markup(pages: DataFrame, sample_size: int = 2_000) -> DataFrame:
    """Auto-label sampled pages whose markup identifies the article, returning ``html`` and ``main_text``.

    Args:
        sample_size: Expected number of pages to inspect. Pages are sampled by a hash of their ``html``.
    """
    n_buckets = max(math.ceil(pages.count() / sample_size), 1)
    sample = pages.select("html").filter(
        F.isnotnull("html") & (F.pmod(F.xxhash64("html"), F.lit(n_buckets)) == 0)
    )
    return stage(
        map_batches(
            sample.distinct(), _extract_marked_articles, "html string, main_text string"
        )
    ).rows


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit weights by counting features over pages with ``html`` and a ``main_text`` label.

    A page is skipped if either column is null, or if its label is not a subsequence of its blocks.
    With no usable pages, the weights fall back to the priors.
    """
    schema = "zone string, name string, is_word boolean, n_main bigint, n_seen bigint"
    partial_counts = map_batches(
        labelled_pages.select("html", "main_text").dropna(), _count_features, schema
    )
    totals = (
        partial_counts.groupBy("zone", "name", "is_word")
        .sum("n_main", "n_seen")
        .collect()
    )
    return Weights(
        {
            (zone, name, is_word): (n_main, n_seen)
            for zone, name, is_word, n_main, n_seen in totals
        }
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the main text of the full ``html``, preserving all rows and other columns.

    The text is empty if the page is null, empty or only markup and boilerplate. No shuffle is required.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [weights.main_text(page) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text",
        apply_batch_udf(pages.sparkSession, extract, null_to_empty("html"), "string"),
    )


def _prior_probability(zone: str, name: str, is_word: bool) -> float:
    if zone != UNMARKED:
        return {INSIDE: 0.99, OUTSIDE: 0.01}[zone]
    if name in html_tokens.PROSE_TAGS or name == "inline":
        return 0.9
    if name in html_tokens.ITEM_TAGS:
        return 0.5
    return 0.5 if is_word and name != "link" else 0.05


def _extract_marked_articles(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    articles = []
    for page in pages["html"].to_pylist():
        tokens = tokenize(page)
        article_tokens = [
            token for token, zone in zip(tokens, assign_zones(tokens)) if zone == INSIDE
        ]
        articles.append(" ".join(extract_block_texts(article_tokens).values()) or None)
    yield pages.append_column("main_text", pa.array(articles, pa.string())).drop_null()


def _count_features(labelled_pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count each token under both its own zone and ``UNMARKED``, so the weights generalize to unmarked pages."""
    n_main, n_seen = Counter(), Counter()
    for page, label in zip(
        labelled_pages["html"].to_pylist(), labelled_pages["main_text"].to_pylist()
    ):
        tokens = tokenize(page)
        if (
            region := _find_labelled_region(tokens, normalize_whitespace(label))
        ) is None:
            continue
        for index, (token, zone) in enumerate(zip(tokens, assign_zones(tokens))):
            count = 1 if token.text is None else len(token.text.split())
            for feature_zone in {zone, UNMARKED}:
                feature = (feature_zone, token.name, token.text is not None)
                n_seen[feature] += count
                n_main[feature] += count * (index in region)
    rows = [
        dict(
            zip(
                _FEATURE_COUNT_SCHEMA.names,
                (*feature, n_main[feature], n_seen[feature]),
            )
        )
        for feature in n_seen
    ]
    yield pa.RecordBatch.from_pylist(rows, _FEATURE_COUNT_SCHEMA)


def _find_labelled_region(tokens: list[Token], label: str) -> range | None:
    """Return the token range spanning the blocks that concatenate to ``label``, or None if there is no match."""
    if not label:
        return range(0)
    label += " "
    # Maps the length of each matched label prefix to the latest block at which that match can start.
    alignments: dict[int, int] = {}
    for block, text in extract_block_texts(tokens).items():
        for prefix_length, start_block in [(0, block), *alignments.items()]:
            if label.startswith(f"{text} ", prefix_length):
                new_length = prefix_length + len(text) + 1
                alignments[new_length] = max(
                    start_block, alignments.get(new_length, start_block)
                )
        if (start_block := alignments.get(len(label))) is not None:
            indices = [
                index
                for index, token in enumerate(tokens)
                if token.text and start_block <= token.block <= block
            ]
            return range(indices[0], indices[-1] + 1)
        alignments = dict(sorted(alignments.items())[-_MAX_ALIGNMENTS:])
    return None

"""Interpolated modified Kneser-Ney n-gram model for scoring documents by perplexity.

Each order is stored in one :mod:`~lotlake.llm.hash_arrays` table, built with one pass over the corpus and one
shuffle of counts pre-aggregated by hash. No n-grams are pruned. Scoring memory-maps the tables on the workers
and needs no shuffle.

Lower orders need continuation counts (numbers of distinct longer n-grams), which cannot be derived from hashes
alone. Orders are therefore counted from highest to lowest, and each occurrence of a longer n-gram with count
``c`` gets weight ``1 / c``. Summed over the corpus, these weights count every distinct n-gram once.
"""

import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotlake.functions.columns import sum_if
from lotlake.llm.expressions import null_to_empty
from lotlake.llm.hash_arrays import BLOCK_SCHEMA, HashArrays
from lotlake.llm.word_arrays import extend_hashes, hash_words, concat_ranges
from lotlake.llm.workers import apply_batch_udf, map_batches
from lotlake.scratch import new_scratch_path, unique_name
from lotlake.sources.files import Location

# Values stored per n-gram. The highest order stores only the raw count, which is also its adjusted count.
_RAW_COUNT_ROW = 0
_ADJUSTED_COUNT_ROW = 1
# Context statistics: the sum of the n-gram's successors' adjusted counts, and how many of those are 1, 2 and 3+.
_SUCCESSOR_TOTAL_ROW = 2
_SUCCESSOR_CLASS_ROWS = slice(3, 6)
_LOWER_ORDER_WIDTH = 6

# Sentinel hashes for the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_BOS_HASH = np.uint64(0x5555555555555555)
_EOS_HASH = np.uint64(0xAAAAAAAAAAAAAAAA)

_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_METADATA_FILE = "model.json"
_SCORE_SCHEMA = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double, perplexity: double>"


@dataclass(frozen=True)
class NgramOrder:
    """The count table for one n-gram order, with its discounts for adjusted counts of 1, 2 and 3+."""

    table: HashArrays
    discounts: list[float]

    def adjusted(self, counts: np.ndarray) -> np.ndarray:
        """Return the adjusted counts from a ``table`` lookup result."""
        return counts[_get_adjusted_count_row(self.table)]


@dataclass(frozen=True)
class KneserNeyModel:
    """Lightweight metadata for a saved model. The counts stay on disk.

    Attributes:
        orders: The n-gram orders, ascending from unigrams.
        n_tokens: The number of training tokens, including one EOS token per document.
        n_types: The number of distinct training tokens.
        empty_context: The successor total and successor count classes of the empty context, used for unigrams.
    """

    orders: list[NgramOrder]
    n_tokens: int
    n_types: int
    empty_context: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load a model saved by :func:`train` from ``folder``, even if it was moved or copied there."""
        model_dir = Location(spark, folder)
        metadata = json.loads((model_dir / _METADATA_FILE).read_text())
        orders = [
            NgramOrder(
                HashArrays(**order["table"]).under(str(model_dir)), order["discounts"]
            )
            for order in metadata.pop("orders")
        ]
        return cls(orders, **metadata)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :func:`score_documents` columns for a batch of texts."""
        tokens = _TokenBatch(texts)
        probabilities = np.full(len(tokens.predicted), 1 / (self.n_types + 1))
        totals = np.array(self.empty_context[:1])
        class_counts = np.array(self.empty_context[1:]).reshape(-1, 1)
        contexts = np.zeros(len(tokens.predicted), np.intp)
        for order, hashes in zip(self.orders, tokens.ngrams()):
            keys, key_indices = np.unique(hashes, return_inverse=True)
            counts = order.table.look_up(keys)
            ngrams = key_indices[tokens.predicted]
            if order is self.orders[0]:
                unigram_counts = counts[_RAW_COUNT_ROW][ngrams]
            adjusted = order.adjusted(counts)
            discounted = (
                adjusted
                - np.array([0, *order.discounts])[
                    np.minimum(adjusted, 3).astype(np.intp)
                ]
            )
            backoff_mass = np.dot(order.discounts, class_counts)[contexts]
            total = totals[contexts]
            # For an unseen context, back off to the lower-order probability.
            np.divide(
                discounted[ngrams] + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
            if order is not self.orders[-1]:
                totals = counts[_SUCCESSOR_TOTAL_ROW]
                class_counts = counts[_SUCCESSOR_CLASS_ROWS]
                contexts = key_indices[tokens.predicted - 1]

        score = tokens.sum_by_text(np.log10(probabilities))
        columns = {
            "n_tokens": tokens.lengths,
            "n_known": tokens.sum_by_text((unigram_counts > 0).astype(np.int64)),
            "base_score": tokens.sum_by_text(
                np.log10((unigram_counts + 1) / (self.n_tokens + self.n_types + 1))
            ),
            "score": score,
            "perplexity": 10 ** (-score / tokens.lengths),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 8 << 20,
) -> KneserNeyModel:
    """Train and save a model on all n-grams of up to ``order`` tokens in ``text``, including duplicate rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one EOS token is appended. Null text is treated
    as empty. With no input rows, the vocabulary holds only the unknown token, which gets probability 1.

    Args:
        folder: A shared directory with no existing model. Defaults to a new one under the checkpoint directory.
        shard_bytes: The maximum bytes of text per shard, which bounds the memory of the task that builds it.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(null_to_empty("text").alias("text"))
    model_dir = Location(spark, folder or new_scratch_path(spark, "language_model"))
    if (model_dir / _METADATA_FILE).exists():
        raise FileExistsError(f"{model_dir} already holds a model")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shard_bits = max((corpus_bytes // shard_bytes).bit_length(), 1)

    orders: list[NgramOrder] = []
    for length in range(order, 0, -1):
        width = _LOWER_ORDER_WIDTH if orders else 1
        table = HashArrays(
            str(model_dir / unique_name(f"order{length}")),
            shard_bits,
            width,
            whole_keys=length == 1,
        )
        count_ngrams = partial(
            _count_batch, length, table, orders[0] if orders else None
        )
        summary = _build_ngram_table(
            table, map_batches(texts, count_ngrams, BLOCK_SCHEMA)
        )
        orders.insert(0, NgramOrder(table, estimate_discounts(summary.with_count)))

    n_singletons, n_doubletons = summary.with_count[:2]
    empty_context = [
        summary.adjusted_total,
        n_singletons,
        n_doubletons,
        summary.n_ngrams - n_singletons - n_doubletons,
    ]
    model = KneserNeyModel(
        orders, summary.n_occurrences, summary.n_ngrams, empty_context
    )
    (model_dir / _METADATA_FILE).create_text(json.dumps(asdict(model)))
    return model


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add language model scores for each row's full ``text``, replacing any columns with the same names.

    Null or empty text is scored as a single EOS token.

    Returns:
        All input rows and columns, plus ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability under the model), ``base_score`` (log10 probability under an add-one smoothed unigram model)
        and ``perplexity``.
    """
    for order in model.orders:
        order.table.distribute(docs.sparkSession)
    scores = apply_batch_udf(
        docs.sparkSession, model.score, null_to_empty("text"), _SCORE_SCHEMA
    )
    return docs.withColumns(
        {name: scores[name] for name in docs.select(scores).schema[0].dataType.names}
    )


def estimate_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate Chen and Goodman's three discounts from the numbers of n-grams with adjusted counts of 1 to 4.

    Falls back to 0.5, 1 and 1.5 if the corpus is too small or too uniform to give positive discounts.
    """
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class _TokenBatch:
    """A batch flattened into one token sequence, with each text wrapped in BOS and EOS tokens."""

    def __init__(self, texts: pa.Array):
        word_hashes, n_words = hash_words(texts)
        self.lengths = n_words + 1
        self.starts = np.cumsum(n_words + 2) - (n_words + 2)
        self.predicted = concat_ranges(self.starts + 1, self.lengths)
        self._hashes = np.full(len(word_hashes) + 2 * len(texts), _EOS_HASH)
        self._hashes[self.starts] = _BOS_HASH
        self._hashes[concat_ranges(self.starts + 1, n_words)] = word_hashes

    def ngrams(self) -> Iterator[np.ndarray]:
        """For n = 1, 2, ..., yield the hashes of the n-grams ending at each position, left-padded with BOS."""
        hashes = self._hashes
        while True:
            yield hashes
            hashes = extend_hashes(np.roll(hashes, 1), self._hashes)
            hashes[self.starts] = _BOS_HASH

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value per predicted token."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _count_batch(
    length: int,
    table: HashArrays,
    higher_order: NgramOrder | None,
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    tokens = _TokenBatch(batch["text"])
    hashes, higher_order_hashes = itertools.islice(
        tokens.ngrams(), length - 1, length + 1
    )
    keys, key_indices = np.unique(hashes, return_inverse=True)
    ngrams = key_indices[tokens.predicted]
    contexts = key_indices[tokens.predicted - 1]
    sum_by_key = partial(np.bincount, minlength=len(keys))

    counts = np.empty((table.width, len(keys)))
    counts[_RAW_COUNT_ROW] = sum_by_key(ngrams)
    if higher_order:
        weights, adjusted = _lookup_shares_and_counts(
            higher_order, higher_order_hashes[tokens.predicted]
        )
        counts[_ADJUSTED_COUNT_ROW] = sum_by_key(ngrams, weights)
        counts[_SUCCESSOR_TOTAL_ROW] = sum_by_key(contexts, weights * adjusted)
        for row, in_class in zip(
            counts[_SUCCESSOR_CLASS_ROWS], (adjusted == 1, adjusted == 2, adjusted > 2)
        ):
            row[:] = sum_by_key(contexts[in_class], weights[in_class])
    yield table.blocks(keys, counts)


def _lookup_shares_and_counts(
    order: NgramOrder, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight (1 / raw count) and the adjusted count for each n-gram occurrence."""
    keys, key_indices = np.unique(hashes, return_inverse=True)
    counts = order.table.look_up(keys)
    if not counts[_RAW_COUNT_ROW].all():
        raise ValueError(
            "the training texts changed between two passes; store them first"
        )
    return (1 / counts[_RAW_COUNT_ROW])[key_indices], order.adjusted(counts)[
        key_indices
    ]


def _get_adjusted_count_row(table: HashArrays) -> int:
    return _ADJUSTED_COUNT_ROW if table.width > _ADJUSTED_COUNT_ROW else _RAW_COUNT_ROW


def _build_ngram_table(table: HashArrays, blocks: DataFrame) -> Row:
    raw_count = F.get("counts", _RAW_COUNT_ROW)
    adjusted = F.get("counts", _get_adjusted_count_row(table))
    n_keys = F.col("n_keys")
    is_observed = raw_count > 0
    return table.build(
        blocks,
        sum_if(is_observed, n_keys).alias("n_ngrams"),
        sum_if(is_observed, n_keys * raw_count).alias("n_occurrences"),
        sum_if(is_observed, n_keys * adjusted).alias("adjusted_total"),
        F.array(*(sum_if(adjusted == count, n_keys) for count in (1, 2, 3, 4))).alias(
            "with_count"
        ),
    )

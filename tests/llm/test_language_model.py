import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotlake.llm import queries
from lotlake.llm.hash_arrays import HashArrays
from lotlake.llm.language_model import (
    KneserNeyModel,
    estimate_discounts,
    score_documents,
    train,
)
from lotlake.llm.workers import prepare_workers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_extra_columns,
    split_words,
    table,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
)

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using dictionaries keyed by n-gram."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.discounted = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text, lower=True), END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.discounted.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        ngrams = self.ngrams(text)
        denominator = self.tokens.total() + len(self.tokens) + 1
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / denominator) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def generate_markov_text(seed, n_words):
    """Generate synthetic text in which each word depends on the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(1))) % 900)
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [
        *(generate_markov_text(seed, 40) for seed in range(30)),
        generate_markov_text(0, 40),
        generate_markov_text(99, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = [
        *train_texts,
        generate_markov_text(100, 200),
        "never seen w1",
        "école ÉCOLE ONE",
    ]
    model = train(make_documents(spark, train_texts), order, shard_bytes=20_000)
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    scores_df = score_documents(make_documents(spark, eval_texts), model)
    expected = [
        (doc_id, *reference_model.scores(text))
        for doc_id, text in enumerate(eval_texts)
    ]
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        expected,
    )
    assert model.n_tokens == reference_model.tokens.total()

    context = reference_model.ngrams(train_texts[0])[5][:-1]
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.tokens, "unknown"]
    ) == pytest.approx(1)


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([100, 1, 90, 1])
        == [0.5, 1.0, 1.5]
    )


def test_saved_model_has_lower_perplexity_on_held_out_than_shuffled_text(
    spark, tmp_path
):
    model_dir = str(tmp_path / "my model")
    held_out_text = generate_markov_text(1, 300)
    docs_df = table(
        spark,
        "doc_id bigint, text string, score string",
        [(None, generate_markov_text(0, 20_000), "stale")] * 2,
    )
    train(docs_df, folder=model_dir)
    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 301))
    scores_df = score_documents(
        make_documents(spark, [held_out_text, shuffled_text]),
        KneserNeyModel.load(spark, model_dir),
    )
    (_, held_out_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        scores_df, "doc_id", "perplexity"
    )
    assert 20 * held_out_perplexity < shuffled_perplexity and keeps_extra_columns(
        scores_df
    )
    with pytest.raises(FileExistsError):
        train(docs_df, folder=model_dir)


def test_scores_are_unchanged_after_moving_model_directory(spark, tmp_path):
    docs_df = make_documents(
        spark, [generate_markov_text(0, 200), generate_markov_text(1, 50)]
    )
    model = train(docs_df, order=2, folder=str(tmp_path / "draft"))
    expected = collect_sorted_rows(score_documents(docs_df, model), "doc_id", "score")
    moved_model = KneserNeyModel.load(
        spark, str((tmp_path / "draft").rename(tmp_path / "released"))
    )
    assert_rows_equal(
        score_documents(docs_df, moved_model).select("doc_id", "score"), expected
    )
    assert all("/released/" in order.table.folder for order in moved_model.orders)


def test_model_trained_on_empty_corpus_has_only_unknown_token(spark):
    model = train(make_documents(spark, []), order=2)
    assert_rows_equal(
        score_documents(make_documents(spark, ["a b"]), model).select(
            "n_tokens", "n_known", "score"
        ),
        [(3, 0, 0.0)],
    )
    assert score_documents(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("whole_keys", [False, True])
def test_hash_arrays_sum_blocks_and_return_zero_for_missing_keys(
    spark, tmp_path, whole_keys
):
    keys = np.unique(
        np.append(
            np.random.default_rng(0).integers(2**64, size=6_000, dtype=np.uint64),
            np.uint64(0),
        )
    )
    stored_keys = keys[::2]
    values = np.arange(2.0 * len(keys[::2])).reshape(2, -1)
    arrays = HashArrays(str(tmp_path), shard_bits=2, width=2, whole_keys=whole_keys)
    prepare_workers(spark)
    arrays.build(
        spark.createDataFrame(
            pa.Table.from_batches([arrays.blocks(stored_keys, values / 3)] * 3)
        ),
        F.count("*"),
    )
    actual = arrays.look_up(keys)
    assert (actual[:, ::2] == values).all() and not actual[:, 1::2].any()


def test_sample_scoring_excludes_held_out_documents_from_training(spark):
    sample_dir = data_dir("sf0.001")
    docs = (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs
    }
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in docs if not is_held_out[doc_id]], 3
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            reference_model.tokens.total(),
            *reference_model.scores(text),
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.language_model_scores(spark, sample_dir).select(columns), expected
    )

import gc
import hashlib
import itertools
import json
import os
import random
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotlake.llm import queries
from lotlake.llm.bpe import Vocabulary, decode_ids, encode_and_decode, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    keeps_extra_columns,
    generate_text,
    table,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library):
    special_cases = [
        "a<|endoftext|><|endoftext|> b",
        " <|endoftext",
        "it's I'LL  \n\n x ",
    ]
    recent_unicode = ["a\u0558b 1\ua7ce2", "\U00010d40x\U000323b0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_cases,
        *recent_unicode,
        "a" * 50_001,
        " " * 999,
        "=-" * 9_000,
        generate_text(0, 40_000),
    ]
    result_df = decode_ids(
        encode_texts(make_documents(spark, texts), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode_with_reference(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text("aeinst '.\n0é", max_size=80))
def test_token_ids_match_reference_for_arbitrary_text(vocabulary, library, text):
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        encode_with_reference(library, text)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_ties_and_unreachable_tokens_match_reference(
    tokenizer_file, tmp_path, seed
):
    spec = json.loads(tokenizer_file.read_text())
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append([left, right])
    vocab_tokens = [
        *(token for token in spec["model"]["vocab"] if len(token) == 1),
        *tokens[2:],
    ]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab_tokens)},
        "merges": merges,
    }
    (tmp_path / "small.json").write_text(json.dumps(spec | {"added_tokens": []}))

    reference_tokenizer = Tokenizer.from_file(str(tmp_path / "small.json"))
    texts = [
        "".join(letters)
        for length in (6, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    encoded = Vocabulary.from_file("small.json", str(tmp_path)).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encode_with_reference(reference_tokenizer, text) for text in texts
    ]


def test_decoding_malformed_token_ids_matches_reference(spark, vocabulary, library):
    truncated_ids = encode_with_reference(library, "a\U0001f600")[:-1]
    rows = [(0, None), (1, []), (2, truncated_ids), (3, [64, None, -1, 10**6, 50256])]
    decoded_df = decode_ids(
        table(spark, "doc_id bigint, token_ids array<int>", rows), vocabulary
    )
    expected = [
        (0, ""),
        (1, ""),
        (2, library.decode(truncated_ids)),
        (3, "a<|endoftext|>"),
    ]
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), expected)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, vocabulary
):
    docs_df = table(
        spark, "doc_id bigint, text string, decoded int", [(None, "a", 7)] * 2
    )
    result_df = encode_and_decode(docs_df, vocabulary)
    assert (
        collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded")
        == [(None, [64], "a")] * 2
    )
    assert keeps_extra_columns(result_df)
    assert encode_and_decode(make_documents(spark, []), vocabulary).collect() == []


def test_texts_and_token_ids_stay_aligned_across_batch_slices(
    spark, vocabulary, library
):
    texts = [generate_text(seed, 1_500) for seed in range(100)]
    result_df = encode_and_decode(make_documents(spark, texts).coalesce(1), vocabulary)
    expected = [
        (doc_id, encode_with_reference(library, text), text)
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected


def test_deleting_vocabulary_frees_caches_without_gc():
    vocabulary = Vocabulary.from_file()
    vocabulary.encode(pa.array(["some words to remember"]))
    encoder_ref = weakref.ref(vocabulary._encoder)
    gc.disable()
    try:
        del vocabulary
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.from_file("word_bpe_49k.json")


def test_sample_data_digests_match_reference(spark, library):
    def compute_count_and_digests(text):
        token_ids = encode_with_reference(library, text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )

    docs = (
        connect_duckdb(data_dir("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    result_df = queries.token_round_trips(spark, data_dir("sf0.001"))
    assert_rows_equal(
        result_df, [(doc_id, *compute_count_and_digests(text)) for doc_id, text in docs]
    )

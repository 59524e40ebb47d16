"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
BPE encodes the pair's bytes as that same pair. Each prefix therefore has a unique last token: the only token
ending there that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds
the tokens ending at each byte, and backtracking from the end recovers the token IDs in linear time.
"""

import json
import math
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lotlake.llm.expressions import null_to_empty
from lotlake.llm.word_arrays import list_array
from lotlake.llm.workers import apply_batch_udf

# Byte-level pre-tokenization pattern. Splits text into pieces that are encoded independently.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that vocabulary files store unchanged. The rest are mapped to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_POSSIBLY_UNASSIGNED = re.compile(r"[^\x00-\u0377]")
_CACHE_SIZE = 1 << 18
# Process batches in slices, since token IDs, token bytes and their copies use far more memory than the text.
_SLICE_BYTES = 256 << 10
# A prime, so that pairs hash evenly across slots regardless of vocabulary size.
_PAIR_CACHE_SLOTS = (1 << 19) - 1
_SINGLE_BYTE = (-1, None, None)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: Token bytes, indexed by token ID.
        merges: ``(left, right, merged)`` token IDs for each merge, in rank order.
        special: Mapping of special tokens to IDs. Each is always encoded as a single token.
    """

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def from_file(
        cls, filename: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Truncation, padding and post-processing are ignored. Other options that affect token IDs are rejected.
        """
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        _validate_byte_level_bpe(config)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        ids = config["model"]["vocab"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {token_id: text.encode() for text, token_id in special.items()}
        id_to_bytes |= {
            ids[text]: text.translate(byte_decoder).encode("latin-1")
            for text in ids.keys() - special.keys()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        if sum(len(token) == 1 for token in set(id_to_bytes.values())) < 256:
            raise ValueError(f"{filename} lacks a token for some single bytes")
        if len({merged for _, _, merged in merges}) < len(merges):
            raise ValueError(f"{filename} has several merges that make the same token")
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        packed = [
            b"".join(self._encoder.packed_ids(text)) for text in texts.to_pylist()
        ]
        return list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        )
        joined = pc.binary_join(
            list_array(token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning structs of ``token_ids`` and ``decoded``."""
        id_lists = self.encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, self.decode(id_lists)], ["token_ids", "decoded"]
        )

    @cached_property
    def _encoder(self) -> "PrefixEncoder":
        return PrefixEncoder(self)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""])

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary data, so that each worker builds its own automaton and caches."""
        return Vocabulary, (self.tokens, self.merges, self.special)


class PrefixEncoder:
    """Pre-tokenizes text and encodes each piece, caching token IDs in a bounded LRU cache.

    The caches create no reference cycles, so they are freed as soon as a worker releases the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._encode_piece = _PieceEncoder(vocabulary).encode
        self._piece_ids = lru_cache(_CACHE_SIZE)(self._encode_piece)

    def packed_ids(self, text: str) -> Iterator[bytes]:
        """Yield the token IDs of ``text`` as chunks of packed 32-bit integers."""
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                yield array("i", [self._special[part]]).tobytes()
            else:
                pieces = _pretokenize(part)
                # The cache retains pieces as keys, so bypass it for texts with unusually long pieces.
                encode = (
                    self._piece_ids
                    if max(map(len, pieces), default=0) <= 128
                    else self._encode_piece
                )
                yield b"".join(map(encode, pieces))


class _PieceEncoder:
    """Encodes pieces using an Aho-Corasick automaton and a direct-mapped cache of token pair compatibility.

    Each cache slot stores the key of one pair, negated if the tokens are incompatible.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._origins = {
            token: _SINGLE_BYTE
            for token, token_bytes in enumerate(vocabulary.tokens)
            if len(token_bytes) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            # Skip unreachable tokens: if BPE does not produce a token from its own bytes, no encoding contains it.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[merged] = (rank, left, right)
        self._suffixes = ahocorasick.Automaton()
        for token in self._origins:
            self._suffixes.add_word(
                vocabulary.tokens[token].decode("latin-1"),
                (token, len(vocabulary.tokens[token])),
            )
        self._suffixes.make_automaton()
        self._n_tokens = len(vocabulary.tokens)
        self._verdicts = array("q", [0]) * _PAIR_CACHE_SLOTS

    def encode(self, piece: str) -> bytes:
        """Encode one piece as packed 32-bit token IDs."""
        pair_cache = self._verdicts
        n_tokens = self._n_tokens
        last_tokens = []
        prefix_length = 0
        for end, match in self._suffixes.iter(piece.encode().decode("latin-1")):
            if end == prefix_length:
                token, length = match
                if length <= end:
                    left = last_tokens[end - length][0]
                    key = left * n_tokens + token + 1
                    signed_key = pair_cache[key % _PAIR_CACHE_SLOTS]
                    if abs(signed_key) != key:
                        signed_key = pair_cache[key % _PAIR_CACHE_SLOTS] = (
                            key if self._stay_apart(left, token) else -key
                        )
                    if signed_key < 0:
                        continue
                last_tokens.append(match)
                prefix_length += 1
        ids = array("i")
        while prefix_length:
            token, length = last_tokens[prefix_length - 1]
            ids.append(token)
            prefix_length -= length
        ids.reverse()
        return ids.tobytes()

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens in reverse order. At each step, the pair exposed at the
        boundary must not take priority over the merge just undone. Rank ties are resolved left to right.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_head is not None:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a ``token_ids`` column by encoding ``text`` without truncation.

    IDs match the ``tokenizers`` library without added special tokens. Null or empty text yields an empty array.
    """
    ids = _apply_tokenizer_udf(
        docs_df.sparkSession,
        vocabulary,
        Vocabulary.encode,
        null_to_empty("text"),
        "array<int>",
    )
    return docs_df.withColumn("token_ids", ids)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace a ``decoded`` column by decoding ``token_ids``.

    Special tokens are included in the text, null and unknown IDs are skipped, invalid UTF-8 is replaced with
    U+FFFD, and a null array yields an empty string.
    """
    ids = F.col("token_ids").cast("array<bigint>")
    decoded = _apply_tokenizer_udf(
        encoded_df.sparkSession, vocabulary, Vocabulary.decode, ids, "string"
    )
    return encoded_df.withColumn("decoded", decoded)


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""
    return_type = "struct<token_ids: array<int>, decoded: string>"
    result = _apply_tokenizer_udf(
        docs_df.sparkSession,
        vocabulary,
        Vocabulary.round_trip,
        null_to_empty("text"),
        return_type,
    )
    return docs_df.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")}
    )


def _apply_tokenizer_udf(
    spark: SparkSession,
    vocabulary: Vocabulary,
    method: Callable[..., pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return apply_batch_udf(
        spark,
        lambda batch: _apply_in_slices(partial(method, broadcast_vocab.value), batch),
        values,
        return_type,
    )


def _apply_in_slices(func: Callable[[pa.Array], pa.Array], batch: pa.Array) -> pa.Array:
    step = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
    return pa.concat_arrays(
        [
            func(batch[start : start + step])
            for start in range(0, max(len(batch), 1), step)
        ]
    )


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces, deferring to ``tokenizers`` if it contains unassigned code points.

    Whether a recently added character counts as a letter depends on the Unicode version.
    """
    if text.isascii() or all(
        unicodedata.category(char) != "Cn"
        for char in set(_POSSIBLY_UNASSIGNED.findall(text))
    ):
        return _PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_options = [
        *(
            (model, name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            (token, name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        (config, "normalizer"),
        (pre_tokenizer, "add_prefix_space"),
    ]
    if enabled_options := sorted(
        {name for section, name in unsupported_options if section.get(name)}
    ):
        raise ValueError(f"unsupported tokenizer options: {enabled_options}")

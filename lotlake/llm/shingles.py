"""Word shingling and the compact text profiles used to find candidate pairs in a similarity join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.expressions import null_to_empty
from lotlake.llm.staging import stage
from lotlake.llm.word_arrays import extend_hashes, hash_words, list_array
from lotlake.llm.workers import map_batches, prepare_workers

# The number of groups that shingles are hashed into, which is the dimension of a count vector.
GROUPS = 128

_HASH_BUCKET_BITS = 20
_STRIPES = 1_024
_PROFILE_SCHEMA = "doc_id bigint, digest binary, size bigint, vector binary, prefix array<bigint>, typicality float"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``threshold`` over ``shingle_words``-word shingles.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size counts
    as a single shingle. A null or blank text has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        ratio = self.ratio
        return overlap * ratio.denominator >= union * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words, lengths = hash_words(texts)
        shingles = words
        for offset in range(1, self.shingle_words):
            shingles = extend_hashes(shingles[:-1], words[offset:])
        for end, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
            if length >= self.shingle_words:
                text_shingles = np.sort(
                    shingles[end - length : end - self.shingle_words + 1]
                )
                yield text_shingles[
                    np.concatenate([[True], text_shingles[1:] != text_shingles[:-1]])
                ]
            else:
                yield np.array(
                    [xxhash.xxh3_64_intdigest(words[end - length : end].tobytes())][
                        :length
                    ],
                    np.uint64,
                )


def text_digest() -> Column:
    """Return the key for exact deduplication: the first 128 bits of the SHA-256 of ``text``."""
    return F.unhex(F.substring(F.sha2(null_to_empty("text"), 256), 1, 32)).alias(
        "digest"
    )


def profile_distinct_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Build and materialize one profile row per distinct text.

    Returns:
        Each text's ``node`` id, ``digest``, smallest ``doc_id`` and ``n_copies``; the ``size`` and count ``vector``
        of its shingle set; a ``prefix`` of its rarest shingles, just long enough that the prefixes of similar
        sets always overlap; and its ``typicality``, the mean estimated corpus frequency of the prefix shingles.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_digest(),
        null_to_empty("text").alias("text"),
    )
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _count_bucket_frequencies(texts.select("text"), similarity)
    )
    profiles = map_batches(
        texts, partial(_profile_batch, similarity, frequencies), _PROFILE_SCHEMA
    )
    aggs = (
        F.any_value(name).alias(name)
        for name in ("size", "vector", "prefix", "typicality")
    )
    distinct = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), *aggs
    )
    return stage(distinct.withColumn("node", F.monotonically_increasing_id())).rows


def _count_bucket_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count the corpus's shingles in each of about one million hash buckets.

    The bucket count is independent of corpus size. Shingle order does not affect which pairs match, so the counts
    only need to be accurate enough to rank boilerplate after a text's distinctive shingles.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
        for batch in batches:
            shingles = np.concatenate(list(similarity.shingle_sets(batch["text"])))
            counts += np.bincount(_hash_buckets(shingles), minlength=len(counts))
        stripes = list_array(counts, [len(counts) // _STRIPES] * _STRIPES)
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = batch["counts"].flatten().to_numpy().reshape(len(batch), -1)
            for stripe, stripe_counts in zip(batch["stripe"].to_pylist(), counts):
                totals[stripe] = totals.get(stripe, 0) + stripe_counts
        if totals:
            yield pa.record_batch(
                {"stripe": list(totals), "counts": list(totals.values())}
            )

    prepare_workers(texts.sparkSession)
    schema = "stripe bigint, counts array<bigint>"
    stripes = (
        texts.mapInArrow(count_buckets, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    )
    return (
        stripes.sort_by("stripe")["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float32)
    )


def _hash_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _HASH_BUCKET_BITS)).astype(np.intp)


def _profile_batch(
    similarity: Similarity, frequencies: Broadcast, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ratio = similarity.ratio
    sizes = []
    vectors = []
    prefixes = []
    typicalities = []
    for shingles in similarity.shingle_sets(batch["text"]):
        shingle_freqs = frequencies.value[_hash_buckets(shingles)]
        prefix_idx = np.argsort(shingle_freqs, kind="stable")[
            : len(shingles) - math.ceil(ratio * len(shingles)) + 1
        ]
        signed_hashes = shingles.view(np.int64)
        sizes.append(len(shingles))
        vectors.append(
            np.bincount(signed_hashes & (GROUPS - 1), minlength=GROUPS)
            .astype(np.int32)
            .tobytes()
        )
        prefixes.append(signed_hashes[prefix_idx])
        typicalities.append(shingle_freqs[prefix_idx].sum() / max(len(prefix_idx), 1))
    profile = {
        "size": sizes,
        "vector": vectors,
        "prefix": list_array(np.concatenate(prefixes), list(map(len, prefixes))),
        "typicality": np.array(typicalities, np.float32),
    }
    yield pa.record_batch(
        {"doc_id": batch["doc_id"], "digest": batch["digest"], **profile}
    )

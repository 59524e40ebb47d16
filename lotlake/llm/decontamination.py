"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are reduced to fingerprints: the minimum k-gram hash of each sliding window. Two
texts that share a window also share its minimum hash, so joining on fingerprints has no false negatives while
processing only about two hashes per seven words. Each hit is then expanded to the windows that contain it,
which are verified by exact match. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.llm.expressions import (
    ascii_lower,
    between,
    let,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)
from lotlake.llm.staging import StagedTable, document_key, stage, join_document_results
from lotlake.operators.joins import join_on
from lotlake.operators.union import union_by_name

# A word is a run of digits, letters and non-ASCII characters. Separators are listed individually because Java regex
# matches single characters with one table lookup, but tests ranges through a chain of calls per input character.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The k-gram's position is packed into these low bits of the hash, enough to index the words of any string.
_POSITION_MASK = (1 << 30) - 1


@dataclass(frozen=True)
class Winnowing:
    """A scheme that hashes ``gram``-word k-grams to detect every match of at least ``guarantee`` consecutive words."""

    guarantee: int
    gram: int

    def fingerprints(self, words: Column) -> Column:
        """Return the ``fingerprint`` and ``position`` of each window's minimum k-gram hash (leftmost on ties)."""

        def hash_and_pack(start: Column, kgram: list[Column]) -> Column:
            return (
                F.xxhash64(F.lit(self.guarantee), *kgram)
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(start)
            )

        def unpack(packed: Column) -> Column:
            position = packed.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(
                packed.bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
                position.alias("position"),
            )

        hashes = map_sliding_windows(words, self.gram, hash_and_pack)
        grams_per_window = self.guarantee - self.gram + 1
        if grams_per_window > 1:
            hashes = F.array_distinct(
                map_sliding_windows(
                    hashes, grams_per_window, lambda _, window: F.least(*window)
                )
            )
        return F.transform(hashes, unpack)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report where each document's ``text`` matches ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is treated as a single window. Text that is null or has no words never matches, on either side.
    Each document row produces one output row, even if its ID is null or duplicated. Duplicate items count once,
    and an item with a null ID flags words but is omitted from ``item_ids``. Other columns are ignored, and an
    empty benchmark flags no documents.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (words inside a matching window), the maximal ``spans`` of those words
        (zero-based word positions, ``end`` exclusive), the sorted ``item_ids`` and a ``contaminated`` flag.
    """

    def build_report(df: DataFrame, overlap: Column) -> DataFrame:
        hit_words = F.coalesce(overlap["hit_words"], F.array())
        return df.select(
            "doc_id",
            F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("n_words"),
            F.size(hit_words).cast("bigint").alias("n_hit"),
            let(hit_words, _positions_to_spans).alias("spans"),
            F.coalesce(overlap["item_ids"], F.array()).alias("item_ids"),
            overlap.isNotNull().alias("contaminated"),
        )

    return join_document_results(
        docs, _find_overlapping_words(docs, benchmark, window, gram), build_report
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    overlaps = _find_overlapping_words(docs, benchmark, window, gram)
    return join_document_results(
        docs, overlaps, lambda df, overlap: df.filter(overlap.isNull())
    )


def _find_overlapping_words(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> StagedTable:
    """Return the sorted word positions (``hit_words``) and matching ``item_ids`` for each contaminated document."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be at least one word")
    items = benchmark.select(
        "item_id", _extract_normalized_words().alias("words")
    ).filter(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(
        length for (length,) in items.select("length").distinct().collect()
    ) or [window]
    schemes = {
        length: _select_winnowing_scheme(length, window, gram) for length in lengths
    }

    candidates = _extract_candidate_windows(
        docs, _find_fingerprint_hits(docs, items, schemes), schemes
    )
    matches = _stage_benchmark_windows(items, lengths).join_to(
        candidates, "window", ["key"], "inner"
    )
    positions = F.transform(
        F.collect_set(F.struct("first", "last")),
        lambda span: F.sequence(span["first"], span["last"]),
    )
    overlaps = matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return stage(overlaps, 4 * F.size("hit_words") + 32 * F.size("item_ids"))


def _select_winnowing_scheme(length: int, window: int, gram: int) -> Winnowing:
    """Use denser fingerprints for short items, rounding lengths down to a power of two to limit the scheme count."""
    guarantee = window if length == window else 1 << (length.bit_length() - 1)
    return Winnowing(guarantee, min(gram, guarantee))


def _find_fingerprint_hits(
    docs: DataFrame, items: DataFrame, schemes: dict[int, Winnowing]
) -> StagedTable:
    """Return the ``positions`` of benchmark fingerprints in each document, omitting documents with no hits."""
    item_fingerprints = union_by_name(
        items.filter(F.col("length") == length).select(
            F.inline(scheme.fingerprints(F.col("words")))
        )
        for length, scheme in schemes.items()
    )
    lookup = stage(item_fingerprints.select("fingerprint").distinct())
    unique_schemes = dict.fromkeys(schemes.values())
    fingerprints = let(
        _extract_normalized_words(),
        lambda words: F.concat(
            *(scheme.fingerprints(words) for scheme in unique_schemes)
        ),
    )
    # Compute the key before exploding, otherwise the text would be hashed once per fingerprint.
    keyed_docs = docs.select(document_key().alias("key"), "text")
    hits = lookup.join_to(
        keyed_docs.select("key", F.inline(fingerprints)),
        "fingerprint",
        ["key"],
        "left_semi",
    )
    return stage(
        hits.groupBy("key").agg(F.collect_set("position").alias("positions")),
        4 * F.size("positions"),
    )


def _extract_candidate_windows(
    docs: DataFrame, hits: StagedTable, schemes: dict[int, Winnowing]
) -> DataFrame:
    """Return each document ``window`` containing a matched k-gram, with its ``first`` and ``last`` word positions."""

    def build_windows(words: Column, length: int) -> Column:
        def get_window_starts(position: Column) -> Column:
            min_start = F.greatest(position + schemes[length].gram - length, F.lit(0))
            return between(min_start, F.least(position, F.size(words) - length))

        def extract_window(start: Column) -> Column:
            text = F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(length))
            )
            return F.struct(
                text.alias("window"),
                start.alias("first"),
                (start + length - 1).alias("last"),
            )

        return F.transform(
            F.array_distinct(F.flatten(F.transform("positions", get_window_starts))),
            extract_window,
        )

    candidate_docs = join_on(
        docs.select(document_key().alias("key"), "text"), hits.as_join_side(), "key"
    )
    windows = let(
        _extract_normalized_words(),
        lambda words: F.concat(*(build_windows(words, length) for length in schemes)),
    )
    return candidate_docs.select("key", F.inline(windows))


def _stage_benchmark_windows(items: DataFrame, lengths: Sequence[int]) -> StagedTable:
    def explode_windows(length: int) -> DataFrame:
        windows = F.array_distinct(
            map_sliding_windows(
                F.col("words"), length, lambda _, words: F.concat_ws(" ", *words)
            )
        )
        return items.filter(F.col("length") == length).select(
            "item_id", F.explode(windows).alias("window")
        )

    return stage(
        union_by_name(map(explode_windows, lengths)), 2 * F.octet_length("window")
    )


def _extract_normalized_words() -> Column:
    return extract_words(ascii_lower(null_to_empty("text")), _WORD_PATTERN)


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive values in sorted ``positions`` into half-open spans."""
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    inclusive_ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )

"""Queries that run each corpus operator over its full input table in a Parquet directory.

Large outputs, such as token ids, are reported as SHA-256 digests so that runs are cheap to compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.llm import (
    bpe,
    html_extraction,
    language_model,
    quality_rules,
    toxicity,
    warc,
)
from lotlake.llm.decontamination import find_contamination
from lotlake.llm.jaccard_join import find_near_duplicate_groups
from lotlake.llm.line_dedup import remove_boilerplate
from lotlake.llm.shingles import Similarity
from lotlake.scratch import new_scratch_path
from lotlake.sources.tables import ParquetFolder


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether the current policy keeps it."""
    metrics = quality_rules.compute_quality_metrics(
        _read_table(spark, data_dir, "documents")
    )
    base_failed = quality_rules.fails_any(
        F.col(quality_rules.FAILURE_BITS), quality_rules.BASE_RULES
    )
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        quality_rules.FAILURE_BITS,
        "policy_version",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 of the documents held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)
    )
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = language_model.train(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.encode_and_decode(
        _read_table(spark, data_dir, "documents"), bpe.Vocabulary.from_file()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        _read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=4, threshold=0.85),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back, and return each record's metadata."""
    folder = new_scratch_path(spark, "archives")
    warc.write_archives(
        _read_table(spark, data_dir, "pages"), folder, captured_at=datetime.now(UTC)
    )
    records = warc.resolve_revisits(warc.read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = _read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    return find_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources from each document."""
    return remove_boilerplate(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    docs = _read_table(spark, data_dir, "documents")
    model = toxicity.train_severity_model(docs, _read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "expected_severity", "toxic"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(name)


def _list_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)

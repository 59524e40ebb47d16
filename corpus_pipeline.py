"""Corpus preprocessing: remove toxic text, boilerplate, near duplicates and benchmark contamination, then tokenize.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Null and empty texts pass every
filter and produce no tokens, rows with null or duplicate ids are evaluated on their text, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.llm import bpe, decontamination, jaccard_join, line_dedup, toxicity
from lotlake.llm.expressions import WORD, null_to_empty
from lotlake.llm.staging import releasing_shuffles, unique_column_name
from lotlake.scratch import discarding_snapshots, new_scratch_path
from lotlake.sources.tables import ParquetFolder

# Shorter texts shared by many sources are treated as notices or error pages rather than articles.
_MIN_ARTICLE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a severity model on the labelled documents and drop the documents it classifies as toxic."""
    tables = ParquetFolder(spark, sf_dir)
    return toxicity.drop_toxic(
        docs,
        toxicity.train_severity_model(tables.read("documents"), tables.read("labels")),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop short documents that contain only such lines.

    An article of 50 or more words duplicated in full across that many sources passes unchanged, so the next
    stage can deduplicate it to one copy. ``n_chars`` is recomputed for every shortened text.
    """
    removed_count_col = unique_column_name(docs, "n_removed_lines")
    cleaned = line_dedup.remove_boilerplate(
        docs, count_as=removed_count_col, min_article_words=_MIN_ARTICLE_WORDS
    )
    has_removed_lines = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(has_removed_lines, length).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~has_removed_lines | F.col("text").rlike(WORD)).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates (80% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, ParquetFolder(spark, sf_dir).read("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode back to the original text."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.from_file()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == null_to_empty("text")).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared scratch storage and reading it back."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with discarding_snapshots(spark), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs

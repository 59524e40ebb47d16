"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÉCOLE École\u00a0x \U0001f600 İ",
    "a\x00b \x1c c\u2028d",
    "same " * 12,
]

# Force the query plans of a large corpus by disabling auto-broadcast joins and lowering the hot-key threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}

# Names that collide with the operators' intermediate columns, plus some that require quoting in Spark.
CONFLICTING_COLUMN_NAMES = """key _key _finding _right__key line number site line_hash words window fingerprint digest node
    size component prefix payload original grade segment content a.b a`b""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test operators for name collisions."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, schema, rows).coalesce(3).select("*", *extra_columns)


def keeps_extra_columns(df: DataFrame) -> bool:
    return all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words. Uses bytes so that splitting and lowercasing apply to ASCII characters only."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]

"""Streaming data quality checks for fact feeds.

Deduplication state would grow as large as the fact table itself, so keys are looked up in the stored tables
rather than kept in the state store. Late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlake.feeds import Feed
from lotlake.operators.checks import FK_MISSING
from lotlake.plans.incremental import IncrementalFact
from lotlake.sources.tables import Layer
from lotlake.streaming.runner import Lookup, StreamRun


def start_cleaning(
    feed: Feed, raw_df: DataFrame, read_headers: Lookup, clean: Layer, run: StreamRun
) -> StreamingQuery:
    """Start a query that appends each row of ``raw_df`` to the feed's clean or quarantine table.

    Deduplication keeps the first row to arrive for each key. ``read_headers`` returns the known batch headers.
    """
    fact = IncrementalFact(feed, clean)
    run.claim(clean, feed.clean_table)
    return run.start(
        raw_df,
        lambda df, micro_batch_id: fact.add_load(
            df, read_headers(), run.now(), micro_batch_id
        ),
    )


class PendingHeaderCleaner:
    """Cleans feeds whose rows can arrive before their header, buffering those rows instead of rejecting them.

    Header delay is unbounded, so a stream-stream join would keep every row in state indefinitely.
    This class buffers only the rows that are still pending.
    """

    def __init__(self, feed: Feed, clean: Layer, run: StreamRun):
        self._fact = IncrementalFact(feed, clean, wait_for=(FK_MISSING,))
        self._run = run

    def start(self, raw_df: DataFrame, raw_headers_df: DataFrame) -> StreamingQuery:
        """Consume both streams and append each row to the clean table once its batch header has arrived."""
        fact, run = self._fact, self._run
        run.claim(fact.layer, fact.feed.clean_table)
        combined_df = raw_df.withColumn("_is_header", F.lit(False)).unionByName(
            raw_headers_df.select(
                F.col(fact.feed.parent_key).alias("_header_key"),
                F.lit(True).alias("_is_header"),
            ),
            allowMissingColumns=True,
        )

        def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            headers_df = df.filter("_is_header").select(
                F.col("_header_key").alias(fact.feed.parent_key)
            )
            fact_df = df.filter(~F.col("_is_header")).drop("_is_header", "_header_key")
            fact.add_load(
                fact_df,
                fact.known_parents(headers_df, micro_batch_id),
                run.now(),
                micro_batch_id,
            )

        return run.start(combined_df, process_micro_batch)

    def status(self) -> DataFrame:
        """Return the keys of accepted and pending rows, with a ``status`` of ``released`` or ``waiting``."""
        fact = self._fact
        micro_batch_id = self._run.last_finished_batch(fact.layer.spark)
        released_df = fact.clean_rows(micro_batch_id).select(
            *fact.feed.keys, F.lit("released").alias("status")
        )
        return released_df.union(
            fact.waiting_rows(micro_batch_id).select(*fact.feed.keys, F.lit("waiting"))
        )

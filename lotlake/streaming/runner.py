"""Run streaming queries that can be stopped at any time and resumed without losing or duplicating rows.

Spark replays the last micro-batch after a failure, so every write here is keyed by batch ID.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlake.scratch import discarding_snapshots, materialize
from lotlake.sources.files import Location
from lotlake.sources.tables import Layer
from lotlake.sources.upsert import KeyedTable

BatchWriter = Callable[[DataFrame, int], None]
# Reads a static lookup table. Called for every micro-batch, because a rebuild replaces the table's files.
Lookup = Callable[[], DataFrame]

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Restart with the same directory to resume.
        run_time: Reference time for row validation. Defaults to the current time of each micro-batch.
        interval: Processing-time trigger interval, e.g. ``"1 minute"``. By default the query processes
            all available data and stops.
    """

    checkpoint: str
    run_time: datetime | None = None
    interval: str | None = None

    def now(self) -> datetime:
        """Return the reference time for validating the current micro-batch."""
        return self.run_time or datetime.now(UTC)

    def start(
        self,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream_df`` and its batch ID to ``batch_writer``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with discarding_snapshots(batch_df.sparkSession):
                batch_writer(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_stateful(
        self, aggregated_df: DataFrame, batch_writer: BatchWriter
    ) -> StreamingQuery:
        """Start an aggregation in update mode, passing each micro-batch's updated groups to ``batch_writer``."""

        def write_changes(changes_df: DataFrame, batch_id: int) -> None:
            # Materialize the micro-batch once; otherwise every action on it would update the state again.
            changes_df = materialize(changes_df)
            with _adaptive_execution(changes_df.sparkSession):
                batch_writer(changes_df, batch_id)

        return self.start(aggregated_df, write_changes, "update")

    def last_finished_batch(self, spark: SparkSession) -> int:
        """Return the last batch ID committed to the checkpoint, or -1 if there is none."""
        commits = Location(spark, f"{self.checkpoint}/commits").child_names()
        return max((int(name) for name in commits if name.isdigit()), default=-1)

    def claim(self, layer: Layer, table: str) -> None:
        """Reject a new checkpoint for a table loaded under another one, since batch 0 would overwrite its rows."""
        is_new_checkpoint = not Location(
            layer.spark, f"{self.checkpoint}/offsets"
        ).child_names()
        last_load = layer.last_load(table) if is_new_checkpoint else None
        if last_load is not None and last_load >= 0:
            raise ValueError(
                f"{layer.full_name(table)} was not filled under {self.checkpoint}; "
                "restore its checkpoint or load into a new table"
            )

    def upsert(self, table: KeyedTable, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's ``changes_df`` exactly once, even if the merge is additive.

        The merged partitions are staged in the checkpoint directory before the table is modified. A replayed
        batch republishes the staged data instead of merging into a table that may be partially written. The
        stream owns the table and overwrites it in the first batch.
        """
        if batch_id == 0:
            table.replace(changes_df)
            return
        spark = table.layer.spark
        upserts_dir = self._upserts(spark)
        staged_marker = upserts_dir / f"{batch_id}.staged"
        published_marker = upserts_dir / f"{batch_id}.published"
        if published_marker.exists():
            return
        with upserts_dir.work_folder() as staging_dir:
            if not staged_marker.exists():
                table.merged_partitions(changes_df).write.parquet(str(staging_dir))
                staged_marker.create_text(staging_dir.name)
            table.write_partitions(
                spark.read.parquet(str(upserts_dir / staged_marker.read_text()))
            )
            published_marker.create_text("")

    def has_begun_upsert(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether an earlier attempt at this micro-batch already staged the data for :meth:`upsert`."""
        return (self._upserts(spark) / f"{batch_id}.staged").exists()

    def _upserts(self, spark: SparkSession) -> Location:
        return Location(spark, f"{self.checkpoint}/upserts")


def deduplicate_stream_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first occurs. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key
    does not overload one task. There is no watermark, so duplicates are detected however late they arrive.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(*keys)
    seen_times_df = grouped.agg(
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")
    )
    return seen_times_df.filter(F.col("_first_seen") == F.col("_last_seen")).select(
        *keys
    )


@contextmanager
def _adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful streams disable it, but downstream batch joins need its skew handling."""
    previous_value = spark.conf.get(_AQE_SETTING)
    spark.conf.set(_AQE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_AQE_SETTING, previous_value)

"""Helpers for persisting intermediate results to shared storage that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotlake.sources.files import Location

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_snapshot_root: ContextVar[str | None] = ContextVar("snapshot_root", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session falls back on a temporary folder; a cluster has to name a shared one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lotlake-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{unique_name(label)}"


def unique_name(label: str) -> str:
    """Generate a unique identifier that is valid as both a schema name and a directory name."""
    return f"lotlake_{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so Spark has accurate size statistics.

    Prefer this to :func:`materialize` in loops. A checkpoint inherits its plan's size estimate, which every
    join multiplies, so a join side that has become small would still be shuffled.
    """
    spark = df.sparkSession
    path = f"{_snapshot_root.get() or get_shared_root(spark)}/{unique_name('snapshot')}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def snapshot_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Return a :func:`snapshot` of ``df`` and the value of ``aggregate``, computed in the same pass."""
    observation = Observation()
    snapshot_df = snapshot(df.observe(observation, aggregate.alias("measure")))
    return snapshot_df, observation.get["measure"]


@contextmanager
def discarding_snapshots(spark: SparkSession) -> Iterator[None]:
    """Write snapshots taken in this context to a temporary directory that is deleted on success."""
    with Location(spark, get_shared_root(spark)).work_folder() as temp_dir:
        token = _snapshot_root.set(str(temp_dir))
        try:
            yield
        finally:
            _snapshot_root.reset(token)

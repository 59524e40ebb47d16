"""Helpers for running this package's batch functions in Spark's Python workers."""

import io
import posixpath
import re
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lotlake
from lotlake.scratch import new_scratch_path

# Word-level processing can increase a text batch's memory footprint tenfold or more.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_applications: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap Arrow batches at 4 MB unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _prepare_lock:
        if sc.applicationId not in _prepared_applications:
            archive = f"{new_scratch_path(spark, 'code')}.zip"
            with writing(archive) as stream:
                stream.write(_zip_package())
            sc.addPyFile(archive)
            _prepared_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the output batches as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
        release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    col: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to ``col`` as a batched Arrow UDF, returning a column of type ``return_type``."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        release_memory()

    prepare_workers(spark)
    return F.arrow_udf(process_partition, return_type)(col)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses workers, which would otherwise stay at their peak memory usage.

    Arrow has its own allocator. The system pool covers the allocator that NumPy and Python use.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if is_mounted(path):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def is_mounted(path: str) -> bool:
    """Return whether the path is on a local or mounted filesystem."""
    return path.startswith(("file:", "/"))


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Open a stream that writes to ``path`` atomically, so that tasks are safe to retry."""
    filesystem, target = resolve_filesystem(path)
    folder, name = posixpath.split(target)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)


def _zip_package() -> bytes:
    package_dir = Path(lotlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()

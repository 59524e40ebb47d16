"""Deduplicated WARC archives: each payload is stored once, and duplicates are written as revisit records.

Only headers are shuffled by payload digest, both to choose the originals before writing and to resolve
revisits after reading. Skewed digests are handled with map-side aggregation and salted joins.
"""

import io
import itertools
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlake.functions.utc import ensure_timezone
from lotlake.llm.expressions import null_to_empty
from lotlake.llm.staging import StagedTable, stage
from lotlake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    read_records,
    build_response_record,
    build_revisit_record,
)
from lotlake.llm.workers import (
    BATCH_BYTES,
    resolve_filesystem,
    map_batches,
    prepare_workers,
    writing,
)
from lotlake.operators.joins import join_on, join_salted
from lotlake.sources.files import Location

_HEADER_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload_bytes bigint"
)
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to an empty ``folder`` on shared storage.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response and the
    rest as revisits. Smaller payloads, rows with a null id and rows tied for the smallest id are all responses.
    Null ``html`` becomes an empty payload, a missing ``url`` becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no files.

    Each task writes one ``.warc.gz`` file, which is overwritten if the task is retried.

    Returns:
        The ``archive`` path, ``n_records`` and ``n_revisits`` of each file.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.child_names():
        raise FileExistsError(f"{target} is not empty")
    filesystem, path = resolve_filesystem(str(target))
    filesystem.create_dir(path)

    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    revisits = _choose_revisits(captures.drop("payload"), min_revisit_bytes)
    records = join_on(
        captures, revisits.as_join_side(), ["page_id", "payload_digest"], "left"
    )
    date = f"{ensure_timezone(captured_at).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    prepare_workers(spark)
    write_partition = partial(_write_archive, str(target), date)
    return stage(
        records.mapInArrow(
            write_partition, "archive string, n_records bigint, n_revisits bigint"
        )
    ).rows


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read responses and revisits from a folder's ``.warc`` and ``.warc.gz`` files, streaming each in one task.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, ``payload_digest``,
        ``payload_bytes`` and, if ``with_payloads`` is set, ``payload``. The last two are null for revisits.
    """
    schema = f"{_HEADER_SCHEMA}, payload binary" if with_payloads else _HEADER_SCHEMA
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return map_batches(
        files, partial(_read_files, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit in the output of :func:`read_archives` from a response with the same digest.

    A revisit gets the response's ``payload_bytes``, its ``payload`` if payloads were read, and its page id as
    ``refers_to``. If several responses match, the smallest id is used. If none match, all three stay null.
    """
    records = stage(records).rows
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        *(F.any_value(name).alias(name) for name in payload_cols),
    )
    resolved = join_salted(
        revisits.drop(*payload_cols), originals, "payload_digest", ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _choose_revisits(headers: DataFrame, min_revisit_bytes: int) -> StagedTable:
    """Map the ``page_id`` and ``payload_digest`` of each duplicate payload to its ``original`` page."""
    eligible = stage(
        headers.where(
            (F.col("payload_bytes") >= min_revisit_bytes) & F.isnotnull("page_id")
        )
    ).rows
    originals = eligible.groupBy("payload_digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    joined = join_salted(
        eligible,
        originals.where("last_id > original.page_id"),
        "payload_digest",
        ["page_id"],
    )
    duplicates = (
        joined.where("page_id > original.page_id")
        .select("page_id", "payload_digest", "original")
        .distinct()
    )
    return stage(
        duplicates,
        2 * F.length("payload_digest") + F.octet_length(null_to_empty("original.url")),
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    n_records = 0
    n_revisits = 0
    with writing(archive) as stream:
        for page in itertools.chain([first_page], pages):
            payload, original = page.pop("payload"), page.pop("original")
            capture = Capture(date=date, **page)
            if original:
                stream.write(
                    build_revisit_record(capture, capture._replace(**original))
                )
                n_revisits += 1
            else:
                stream.write(build_response_record(capture, payload))
            n_records += 1
    yield pa.record_batch(
        {"archive": [archive], "n_records": [n_records], "n_revisits": [n_revisits]}
    )


def _read_files(schema: pa.Schema, files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for archive in files["path"].to_pylist():
        filesystem, path = resolve_filesystem(archive)
        with filesystem.open_input_stream(path) as stream:
            for record in read_records(io.BufferedReader(stream, 1 << 20)):
                buffer.append(record._asdict())
                buffered_bytes += _HEADER_BYTES + (record.payload_bytes or 0)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)

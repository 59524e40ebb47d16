"""Read CSV deliveries from the landing folder, resolving columns by header name.

Spark's streaming CSV reader resolves columns by position against a fixed schema, so a source that reorders
or adds a column would silently corrupt the table. Files are therefore streamed as text lines, which keeps
large files splittable, and each line is parsed using its own file's header.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlake.feeds import SOURCE_FILE, Feed
from lotlake.functions.columns import quote_identifier
from lotlake.functions.csv_fields import is_blank, split_fields
from lotlake.functions.utc import from_epoch_micros
from lotlake.sources.files import Location
from lotlake.sources.tables import FILES_PER_BATCH

# A file is ignored if its name or any parent directory's name starts with one of these prefixes.
HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class LandingFolder:
    """The directory where source systems deliver files, scanned recursively.

    Files must appear atomically, for example through a rename, and contain one record per line.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def lines(self, feed: Feed) -> DataFrame:
        """Return a streaming DataFrame of the lines in the feed's files, including existing files."""
        reader = self.spark.readStream.options(
            pathGlobFilter=feed.file_pattern,
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            # By default Spark skips a file that is copied in with a modification time over a week old.
            maxFileAge="36500d",
        )
        return _with_file_metadata(reader.text(self.path, lineSep="\n"))

    def present_lines(self) -> DataFrame:
        """Return ``file_path``, ``line_no`` and ``line_text`` for all current files, even those matching no feed.

        Spark does not list hidden files. ``line_no`` is only meaningful for identifying a file's first line.
        """
        lines = _with_file_metadata(
            self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        )
        # Escape plus signs: they are literal in a URI path, but form decoding would turn them into spaces.
        path = F.url_decode(
            F.replace(F.parse_url("file_uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        relative_path = F.get(F.split(path, "/", self._depth + 2), self._depth + 1)
        line_no = F.when(
            F.col("in_first_split"), F.monotonically_increasing_id()
        ).otherwise(sys.maxsize)
        return lines.select(relative_path, line_no, "line").toDF(
            "file_path", "line_no", "line_text"
        )

    def delivery(self, lines: DataFrame) -> "Delivery":
        """Create a :class:`Delivery` from one micro-batch of :meth:`lines`, collecting its file headers."""
        return Delivery(lines, self._depth)

    @cached_property
    def _depth(self) -> int:
        return Location(self.spark, self.path).depth


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.expr("_metadata.file_path AS file_uri"),
        F.expr("_metadata.file_block_start = 0 AS in_first_split"),
        F.expr("_metadata.file_modification_time AS modified_at"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    )


class _Header(NamedTuple):
    source_file: str
    file_uri: str
    line_id: int
    names: list[str | None]
    modified_micros: int


class Delivery:
    """The CSV files in one micro-batch.

    Only the headers are collected and broadcast, at most ``files_per_batch`` lines. A micro-batch has fixed
    input partitions that are read in file order, so line IDs are deterministic across jobs and retries.
    """

    def __init__(self, lines: DataFrame, root_depth: int):
        self._lines = lines.withColumn("line_id", F.monotonically_increasing_id())
        headers_df = (
            self._lines.filter("in_first_split")
            .groupBy("file_uri")
            .agg(F.min(F.struct("line_id", "line", "modified_at")).alias("first"))
            .select("file_uri", "first.*")
            .select(
                "file_uri",
                "line_id",
                split_fields("line"),
                F.unix_micros("modified_at"),
            )
        )
        self._headers = []
        for file_uri, *header_fields in sorted(headers_df.collect()):
            segments = unquote(urlsplit(file_uri).path).split("/")[root_depth + 1 :]
            if not any(segment.startswith(HIDDEN_PREFIXES) for segment in segments):
                self._headers.append(
                    _Header("/".join(segments), file_uri, *header_fields)
                )

    @cached_property
    def header_names(self) -> dict[str, tuple[str, int]]:
        """A mapping from each header name to the file URI and column position of its first occurrence."""
        first_occurrences: dict[str, tuple[str, int]] = {}
        for header in self._headers:
            for position, name in enumerate(header.names):
                if name:
                    first_occurrences.setdefault(name, (header.file_uri, position))
        return first_occurrences

    @property
    def oldest_file_time(self) -> datetime:
        """The oldest file's modification time. Streams process older files first, so all pending files are newer."""
        return from_epoch_micros(
            min(header.modified_micros for header in self._headers)
        )

    def records(self, column_map: Mapping[str, str]) -> DataFrame:
        """Return one row per data line, with ``source_file`` and a string column per entry in ``column_map``.

        Args:
            column_map: Maps output column names to header names. Fields that are empty, or missing from the
                line or the whole file, are null. If a header has duplicate names, the first is used.
        """
        exprs = [
            f"nullif(get(fields, positions[{i}]), '') AS {quote_identifier(name)}"
            for i, name in enumerate(column_map)
        ]
        return self._data_lines(list(column_map.values())).selectExpr(
            SOURCE_FILE, *exprs
        )

    def cells(self, names: Sequence[str]) -> DataFrame:
        """Unpivot data lines to ``index`` (into ``names``) and ``value``, skipping names not in the file's header."""
        return (
            self._data_lines(names)
            .select("fields", F.posexplode("positions").alias("index", "position"))
            .filter("position >= 0")
            .selectExpr("index", "nullif(get(fields, position), '') AS value")
        )

    def _data_lines(self, names: Sequence[str]) -> DataFrame:
        layouts_df = self._lines.sparkSession.createDataFrame(self._layouts(names))
        return (
            self._lines.filter(~is_blank("line"))
            .join(F.broadcast(layouts_df), "file_uri")
            .filter("line_id != header_id")
            .select(SOURCE_FILE, "positions", split_fields("line").alias("fields"))
        )

    def _layouts(self, names: Sequence[str]) -> pa.Table:
        """Return each file's header line ID and the column position of each of ``names`` (-1 if missing)."""
        headers = self._headers
        positions = [
            [h.names.index(name) if name in h.names else -1 for name in names]
            for h in headers
        ]
        return pa.table(
            {
                "file_uri": pa.array([h.file_uri for h in headers], pa.string()),
                SOURCE_FILE: pa.array([h.source_file for h in headers], pa.string()),
                "header_id": pa.array([h.line_id for h in headers], pa.int64()),
                "positions": pa.array(positions, pa.list_(pa.int32())),
            }
        )

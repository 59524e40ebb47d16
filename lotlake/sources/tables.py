"""Table access by name: reads, overwrites and idempotent appends."""

import json
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple, Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from lotlake.feeds import INGEST_TS
from lotlake.functions.columns import column, quote_identifier
from lotlake.functions.utc import epoch_micros, timestamp_literal
from lotlake.operators.union import union_by_name
from lotlake.scratch import get_shared_root, unique_name
from lotlake.sources.files import Location

log = logging.getLogger(__name__)

# Partition columns. They only control the storage layout and are hidden from regular reads.
LOAD = "_load"
MONTH = "_month"
BUCKET = "_bucket"

FILES_PER_BATCH = 1_000

_PARTITION_TYPES = {LOAD: LongType(), MONTH: DateType(), BUCKET: IntegerType()}
_INITIAL_COLUMNS_FILE = "_first_columns.json"
_VERSION_FILE = "_version.json"
_ALTERNATE_FOLDER = ".alternate"
_PASSED = "passed"


class TableSource(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...


class ParquetFolder:
    """Read-only tables stored as ``<path>/<table>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.spark.read.parquet(
                f"{self.path}/{table}.parquet"
            )
        return self._opened[table]

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table's existing and new files as a stream."""
        reader = self.spark.readStream.schema(self.read(table).schema)
        # The braces make the path a glob, which is the only way to stream from a single file.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{self.path}/{{{table}}}.parquet"
        )


class IngestRangeSource:
    """A source that filters raw tables by ingestion time, from ``after`` (exclusive) to ``until`` (inclusive)."""

    def __init__(
        self,
        source: TableSource,
        *,
        after: datetime | None = None,
        until: datetime | None = None,
    ):
        self.spark = source.spark
        self._source = source
        self._after = after
        self._until = until

    def read(self, table: str) -> DataFrame:
        df = self._source.read(table)
        if self._after:
            df = df.filter(F.col(INGEST_TS) > timestamp_literal(self._after))
        if self._until:
            df = df.filter(F.col(INGEST_TS) <= timestamp_literal(self._until))
        return df


class _TableVersion(NamedTuple):
    """A table version: its sequence ``number`` and the ``folder`` and optional ``subfolder`` storing its data."""

    number: int
    folder: str
    subfolder: str = ""

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.subfolder}".rstrip("/")


class Layer:
    """A warehouse layer backed by a catalog schema, which is created if it does not exist.

    Each table is stored in a folder of the same name under the schema's location. Full overwrites alternate
    between that folder and a second one, so published data is never overwritten in place. Tables found in
    storage but missing from the catalog are re-registered, so the warehouse persists across sessions even
    without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.name = name
        self.file_format = file_format
        create_sql = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)}"
        if location:
            spark.sql(
                f"{create_sql} LOCATION :location",
                args={"location": str(Location(spark, location))},
            )
        else:
            spark.sql(create_sql)
        self.location = unquote(
            spark.catalog.getDatabase(quote_identifier(name)).locationUri
        )
        self._root = Location(spark, self.location)
        for table in sorted(
            {
                folder.removesuffix(_ALTERNATE_FOLDER)
                for folder in self._root.child_names()
            }
        ):
            if (
                table.isidentifier()
                and not self.exists(table)
                and (schema := self._schema_on_storage(table))
            ):
                self._register(table, schema)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Layer":
        """Create an empty scratch schema in the shared checkpoint folder."""
        name = unique_name(label)
        return cls(spark, name, f"{get_shared_root(spark)}/{name}")

    def full_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        return self.read_partitioned(table).drop(*_PARTITION_TYPES)

    def read_partitioned(self, table: str) -> DataFrame:
        """Read the table with its partition columns so callers can prune partitions."""
        # Streaming queries write through a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the existing and new rows of an append-only table as a stream."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.table(self.full_name(table)).drop(*_PARTITION_TYPES)

    def replace(self, table: str, df: DataFrame, month: Column | None = None) -> None:
        """Overwrite the table with ``df``, partitioned by ``month`` if given. A failed write leaves it unchanged."""
        df = _rebalance_for_write(df, month)
        version = self._next_version(table)
        self._write_folder(version.folder, df, _partition_columns(df.schema))
        self._publish(table, version, df.schema)

    @contextmanager
    def replacing(self, table: str, df: DataFrame, unless: str) -> Iterator[DataFrame]:
        """Stage ``df`` partitioned by the string column ``unless``, and yield the rows where it is not null.

        If the block succeeds, the remaining rows replace the table, without that column and without a second write.
        """
        version = self._next_version(table)._replace(subfolder=f"{unless}={_PASSED}")
        self._write_folder(
            version.folder,
            df.withColumn(unless, F.coalesce(unless, F.lit(_PASSED))),
            [unless],
        )
        staged_df = self.spark.read.load(
            f"{self.location}/{version.folder}", self.file_format, df.schema
        )
        yield staged_df.filter(F.col(unless) != _PASSED)
        self._publish(table, version, df.drop(unless).schema)

    def is_partitioned_by(self, table: str, partition_col: str) -> bool:
        return partition_col in self.read_partitioned(table).columns

    def require_partitions(self, table: str, partition_col: str = MONTH) -> None:
        """Raise ``ValueError`` unless the table is partitioned by ``partition_col``, as partition overwrites require."""
        if not self.is_partitioned_by(table, partition_col):
            raise ValueError(
                f"{self.full_name(table)} is not partitioned by {partition_col.lstrip('_')}"
            )

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched."""
        self.add_columns(table, df.schema)
        self._insert(
            "OVERWRITE",
            table,
            _rebalance_for_write(df),
            "WITH (partitionOverwriteMode = 'dynamic')",
        )

    def replace_partition(
        self, table: str, df: DataFrame, partition_col: str, value: object
    ) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        subpartition_spec = f", {MONTH}" if MONTH in df.columns else ""
        clause = f"WITH (partitionOverwriteMode = 'static') PARTITION ({partition_col} = '{value}'{subpartition_spec})"
        self._insert("OVERWRITE", table, df, clause, fixed=partition_col)

    def append_load(
        self,
        table: str,
        df: DataFrame,
        load_id: int,
        month: Column | None = None,
        is_final: bool = False,
    ) -> None:
        """Append ``df`` under ``load_id``, creating the table or adding missing columns as needed.

        Reusing a load ID overwrites that load, so a retried or resumed run never duplicates rows.

        Args:
            is_final: Commit the load atomically and never overwrite it. Use this for tables consumed by
                file-based streams, which would treat rewritten files as new rows.
        """
        df = _rebalance_for_write(df, month)
        if self.exists(table):
            self.add_columns(table, df.schema)
        else:
            self.create_for_loads(table, df.schema)
        if is_final:
            self._add_final_load(table, df, load_id)
        else:
            self.replace_partition(table, df, LOAD, load_id)

    def create_for_loads(self, table: str, schema: StructType) -> None:
        """Create an empty table partitioned by load ID, for use with :meth:`append_load`."""
        table_schema = StructType([*schema, StructField(LOAD, LongType())])
        self._create(table, table_schema)
        self._note_first_columns(self._version(table), table_schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to an existing unpartitioned table. The caller is responsible for avoiding duplicates."""
        self.add_columns(table, df.schema)
        self._insert("INTO", table, df)

    def loads(self, table: str) -> range:
        """Return the range from the lowest to the highest load ID, empty if the table is missing or has no loads."""
        if not self.exists(table):
            return range(0)
        load_id = F.regexp_extract("partition", rf"{LOAD}=(-?\d+)", 1).cast("bigint")
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.full_name(table)}")
        min_load_id, max_load_id = partitions_df.agg(
            F.min(load_id), F.max(load_id)
        ).first()
        return range(0) if max_load_id is None else range(min_load_id, max_load_id + 1)

    def last_load(self, table: str) -> int | None:
        """Return the highest load ID, or None if the table is missing or has no loads."""
        load_ids = self.loads(table)
        return load_ids[-1] if load_ids else None

    def add_columns(self, table: str, fields: Iterable[StructField]) -> None:
        """Add any missing ``fields`` to the table without rewriting files. They are null for existing rows."""
        existing_cols = {name.lower() for name in self.read_partitioned(table).columns}
        missing_fields = [
            field for field in fields if field.name.lower() not in existing_cols
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({_ddl(missing_fields)})"
            )

    def mark_built(self, table: str, run_time: datetime) -> None:
        """Write a completion marker for the run at ``run_time``. Replacing the table clears the marker."""
        self._built_marker(table, run_time).create_text("")

    def was_built(self, table: str, run_time: datetime) -> bool:
        """Return whether the current table version has a completion marker for the run at ``run_time``."""
        return self.exists(table) and self._built_marker(table, run_time).exists()

    def _built_marker(self, table: str, run_time: datetime) -> Location:
        return (
            self._root
            / self._version(table).folder
            / f"_built_{epoch_micros(run_time)}"
        )

    def _folder(self, table: str) -> str:
        return f"{self.location}/{self._version(table).path}"

    def _version(self, table: str) -> _TableVersion:
        """Return the latest committed version. A table that was never replaced is at version 0."""
        paths = {
            folder: self._root / folder / _VERSION_FILE
            for folder in (table, table + _ALTERNATE_FOLDER)
        }
        commits = {
            folder: json.loads(path.read_text())
            for folder, path in paths.items()
            if path.exists()
        }
        return max(
            (_TableVersion(folder=folder, **meta) for folder, meta in commits.items()),
            default=_TableVersion(0, table),
        )

    def _next_version(self, table: str) -> _TableVersion:
        current = self._version(table)
        is_primary_in_use = current.folder == table and (
            current.number > 0 or self.exists(table)
        )
        return _TableVersion(
            current.number + 1,
            table + _ALTERNATE_FOLDER if is_primary_in_use else table,
        )

    def _write_folder(
        self, folder: str, df: DataFrame, partition_cols: list[str]
    ) -> None:
        # Dynamic overwrite mode would leave stale partitions in the folder.
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_cols
        )
        writer.save(f"{self.location}/{folder}", self.file_format, mode="overwrite")

    def _publish(self, table: str, version: _TableVersion, schema: StructType) -> None:
        """Commit ``version``, dropping the catalog entry first so crash recovery registers the correct folder."""
        self._note_first_columns(version, schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        meta = {"number": version.number, "subfolder": version.subfolder}
        (self._root / version.folder / _VERSION_FILE).create_text(json.dumps(meta))
        self._register(table, schema)

    def _add_final_load(self, table: str, df: DataFrame, load_id: int) -> None:
        folder = self._version(table).path
        target_dir = self._root / folder / f"{LOAD}={load_id}"
        staging_dir = f"{folder}/.{unique_name('draft')}"
        if not target_dir.exists():
            source_cols = {name.lower(): column(name) for name in df.columns}
            fields = [
                field
                for field in self.read_partitioned(table).schema
                if field.name.lower() in source_cols
            ]
            aligned_df = df.select(
                *(
                    source_cols[field.name.lower()].cast(field.dataType)
                    for field in fields
                )
            )
            self._write_folder(
                staging_dir,
                aligned_df.toDF(*(field.name for field in fields)),
                _partition_columns(df.schema),
            )
            (self._root / staging_dir).move_to(target_dir)
        if _partition_columns(df.schema):
            self.spark.catalog.recoverPartitions(self.full_name(table))
        else:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS PARTITION ({LOAD} = '{load_id}')"
            )

    def _create(self, table: str, schema: StructType) -> None:
        partition_cols = _partition_columns(schema)
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name(table)} ({_ddl(schema)}) USING {self.file_format} {partitioning} LOCATION :folder",
            args={"folder": self._folder(table)},
        )

    def _insert(
        self, mode: str, table: str, df: DataFrame, clause: str = "", fixed: str = ""
    ) -> None:
        """Insert by column name, filling target columns missing from ``df`` with null."""
        session = df.sparkSession
        full_name = self.full_name(table)
        session.catalog.refreshTable(full_name)
        target_cols = [
            name.lower() for name in session.table(full_name).columns if name != fixed
        ]
        source_cols = {name.lower(): column(name) for name in df.columns}
        if unknown_cols := sorted(source_cols.keys() - target_cols):
            raise ValueError(f"table {full_name} has no columns {unknown_cols}")
        aligned_df = df.select(
            *(source_cols[c] if c in source_cols else F.lit(None) for c in target_cols)
        ).toDF(*target_cols)
        session.sql(
            f"INSERT {mode} {full_name} {clause} SELECT * FROM {{rows}}",
            rows=aligned_df,
        )

    def _note_first_columns(self, version: _TableVersion, schema: StructType) -> None:
        """Save the initial schema for later sessions, since an empty table may have no files to infer it from."""
        schema_file = self._root / version.path / _INITIAL_COLUMNS_FILE
        if not schema_file.exists():
            schema_file.create_text(schema.json())

    def _register(self, table: str, schema: StructType) -> None:
        self._create(table, schema)
        if _partition_columns(schema):
            self.spark.catalog.recoverPartitions(self.full_name(table))

    def _schema_on_storage(self, table: str) -> StructType | None:
        try:
            schema = self.spark.read.load(
                self._folder(table), self.file_format, mergeSchema=True
            ).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            schema_file = self._root / self._version(table).path / _INITIAL_COLUMNS_FILE
            return (
                StructType.fromJson(json.loads(schema_file.read_text()))
                if schema_file.exists()
                else None
            )
        return StructType(
            [
                StructField(
                    field.name, _PARTITION_TYPES.get(field.name, field.dataType)
                )
                for field in schema
            ]
        )


class CountingLayer(Layer):
    """A layer that records row counts during table overwrites, avoiding a separate scan to count them.

    Changes made by other writers are not tracked, so create a new instance for each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, name, location, file_format)
        self.sizes: dict[str, int] = {}

    @classmethod
    def of(cls, layer: Layer) -> "CountingLayer":
        """Create a counting layer over the same tables as ``layer``, with no cached row counts."""
        return cls(layer.spark, layer.name, file_format=layer.file_format)

    def replace(self, table: str, df: DataFrame, month: Column | None = None) -> None:
        if month is not None or _partition_columns(df.schema):
            # Partitioned writes shuffle after the observation, so a stage retry would double-count rows.
            super().replace(table, df, month)
            return
        observation = Observation()
        super().replace(table, df.observe(observation, F.count("*").alias("rows")))
        self.sizes[table] = observation.get["rows"]

    @contextmanager
    def replacing(self, table: str, df: DataFrame, unless: str) -> Iterator[DataFrame]:
        observation = Observation()
        observed_df = df.observe(
            observation, F.count_if(F.isnull(unless)).alias("rows")
        )
        with super().replacing(table, observed_df, unless) as rejected_df:
            yield rejected_df
        self.sizes[table] = observation.get["rows"]

    def _publish(self, table: str, version: _TableVersion, schema: StructType) -> None:
        self.sizes.pop(table, None)
        super()._publish(table, version, schema)

    def _insert(
        self, mode: str, table: str, df: DataFrame, clause: str = "", fixed: str = ""
    ) -> None:
        self.sizes.pop(table, None)
        super()._insert(mode, table, df, clause, fixed)


def get_known_row_count(source: TableSource, table: str) -> int | None:
    """Return the table's row count if ``source`` recorded it on write, otherwise None."""
    return source.sizes.get(table) if isinstance(source, CountingLayer) else None


def row_counts(source: TableSource, tables: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, including empty ones. Cached counts avoid a scan."""

    def count_rows(table: str) -> DataFrame:
        if (row_count := get_known_row_count(source, table)) is not None:
            return source.spark.createDataFrame(
                pa.table({"table_name": [table], "row_count": [row_count]})
            )
        return source.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_by_name(map(count_rows, tables))


def collect_month_numbers(month: Column) -> Column:
    """Aggregate distinct months as epoch days for :func:`in_months`. The date range bounds the result size."""
    return F.collect_set(F.unix_date(month))


def in_months(month_numbers: Iterable[int]) -> Column:
    """Build a partition filter for the months returned by :func:`collect_month_numbers`."""
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})" for epoch_day in month_numbers
    )
    return F.expr(f"{MONTH} IN ({dates_sql})") if dates_sql else F.lit(False)


def report_counts(counts: DataFrame) -> dict[str, int]:
    """Log the result of :func:`row_counts` and return it as a dict keyed by table name."""
    counts_by_table = dict(counts.collect())
    for table, row_count in counts_by_table.items():
        log.info("%s: %d rows", table, row_count)
    return counts_by_table


def _rebalance_for_write(df: DataFrame, month: Column | None = None) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions across tasks."""
    df = df if month is None else df.withColumn(MONTH, month)
    partition_cols = _partition_columns(df.schema)
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def _partition_columns(schema: StructType) -> list[str]:
    return [name for name in _PARTITION_TYPES if name in schema.names]


def _ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )

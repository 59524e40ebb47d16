"""Schema inference and additive evolution for CSV feeds. Column types are inferred once, stored and never changed."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlake.feeds import INGEST_TS, RESCUED_DATA, SOURCE_FILE
from lotlake.functions.columns import any_of, column, quote_identifier
from lotlake.functions.parsing import PARSERS, parse_as
from lotlake.functions.utc import timestamp_literal
from lotlake.sources.files import Location
from lotlake.sources.landing import Delivery

_INGEST_METADATA_COLUMNS = {
    RESCUED_DATA: "string",
    INGEST_TS: "timestamp",
    SOURCE_FILE: "string",
}
# Maps each type to the narrower type that can be widened to it.
_NARROWER_TYPES = {"double": "bigint", "timestamp": "date"}


@dataclass(frozen=True)
class FeedColumn:
    """A column in a CSV feed's schema.

    Attributes:
        header: Name in the CSV header, matched case-sensitively.
        name: Name in the raw table. Same as ``header``, unless that is not a plain identifier or is already in use.
        type: SQL data type.
        added_at: ISO timestamp of the run that discovered the column, or None if it was declared.
        filled_rows: Number of non-null values the type was inferred from.
    """

    header: str
    name: str
    type: str
    added_at: str | None = None
    filled_rows: int = 0


def to_feed_columns(schema: StructType) -> list[FeedColumn]:
    """Convert a Spark schema, such as an existing raw table's, to feed columns, excluding ingest metadata."""
    return [
        FeedColumn(field.name, field.name, field.dataType.simpleString())
        for field in schema
        if field.name not in _INGEST_METADATA_COLUMNS
    ]


def raw_table_schema(schema: Sequence[FeedColumn]) -> StructType:
    """Build the raw table's Spark schema from the feed columns and the ingest metadata columns."""
    data_fields = [f"{quote_identifier(field.name)} {field.type}" for field in schema]
    metadata_fields = [
        f"{name} {type_name}" for name, type_name in _INGEST_METADATA_COLUMNS.items()
    ]
    return StructType.fromDDL(", ".join(data_fields + metadata_fields))


class SchemaStore:
    """Stores a feed's schema versions as numbered JSON files. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def read(self) -> list[FeedColumn]:
        """Return the current schema, or an empty list if none is stored."""
        versions = self._versions()
        if not versions:
            return []
        return [
            FeedColumn(**entry)
            for entry in json.loads((self._folder / versions[-1]).read_text())
        ]

    def write(self, schema: Sequence[FeedColumn]) -> None:
        """Store ``schema`` as the next version."""
        schema_json = json.dumps([asdict(field) for field in schema], indent=2)
        (self._folder / f"{len(self._versions()):06}.json").create_text(schema_json)

    def _versions(self) -> list[str]:
        return [name for name in self._folder.child_names() if name.endswith(".json")]


def find_unknown_headers(delivery: Delivery, schema: Sequence[FeedColumn]) -> list[str]:
    """Return the delivery's header names that are not in ``schema``."""
    known_headers = {field.header for field in schema}
    return [name for name in delivery.header_names if name not in known_headers]


class TypeCounter:
    """Counts each column's values by narrowest compatible type, accumulating across deliveries."""

    def __init__(self, infer_types: bool = True):
        self._parsers = PARSERS if infer_types else {}
        self._counts: dict[str, Counter] = defaultdict(Counter)
        self._first_places: dict[str, tuple[str, int]] = {}

    def add(self, delivery: Delivery, schema: Sequence[FeedColumn]) -> None:
        """Count all values by type for columns not in ``schema``. A column is ignored until a file with data has it."""
        if not (headers := find_unknown_headers(delivery, schema)):
            return
        for header in headers:
            occurrence = delivery.header_names[header]
            self._first_places[header] = min(
                occurrence, self._first_places.get(header, occurrence)
            )
        type_counts_df = (
            delivery.cells(headers).groupBy("index", self._narrowest("value")).count()
        )
        for index, type_name, value_count in type_counts_df.collect():
            self._counts[headers[index]][type_name] += value_count

    def extend(
        self, schema: Sequence[FeedColumn], run_time: datetime
    ) -> list[FeedColumn]:
        """Return ``schema`` plus the new columns, each with the narrowest type that fits all its values."""
        extended_schema = list(schema)
        for header in sorted(self._counts, key=self._first_places.get):
            type_counts = {
                type_name: value_count
                for type_name, value_count in self._counts[header].items()
                if type_name
            }
            name = _unique_column_name(
                header,
                [*_INGEST_METADATA_COLUMNS, *(field.name for field in extended_schema)],
            )
            extended_schema.append(
                FeedColumn(
                    header,
                    name,
                    _infer_type(type_counts),
                    run_time.isoformat(),
                    sum(type_counts.values()),
                )
            )
        return extended_schema

    def _narrowest(self, name: str) -> Column:
        inferred_type = F.when(F.isnull(name), None)
        for type_name, parse in self._parsers.items():
            inferred_type = inferred_type.when(F.isnotnull(parse(name)), type_name)
        return inferred_type.otherwise("string")


def to_raw_rows(
    delivery: Delivery, schema: Sequence[FeedColumn], run_time: datetime
) -> DataFrame:
    """Parse a delivery into raw table rows.

    A value that cannot be parsed as its column's type becomes null, and its text is kept in ``_rescued_data``.
    """
    typed_fields = {
        f"_typed_{index}": field
        for index, field in enumerate(schema)
        if field.type != "string"
    }
    records_df = delivery.records(
        {field.name: field.header for field in schema}
    ).withColumns(
        {
            alias: parse_as(field.name, field.type)
            for alias, field in typed_fields.items()
        }
    )
    failed_values = {
        field.header: F.when(F.isnull(alias), column(field.name))
        for alias, field in typed_fields.items()
    }
    originals = F.struct(
        *(text.alias(header) for header, text in failed_values.items())
    )
    rescued_json = F.when(
        any_of(map(F.isnotnull, failed_values.values())),
        F.to_json(originals, {"ignoreNullFields": "true"}),
    )
    typed_aliases = {field.name: alias for alias, field in typed_fields.items()}
    return records_df.select(
        *(
            column(typed_aliases.get(field.name, field.name)).alias(field.name)
            for field in schema
        ),
        rescued_json.alias(RESCUED_DATA),
        timestamp_literal(run_time).alias(INGEST_TS),
        SOURCE_FILE,
    )


def _infer_type(value_types: Collection[str]) -> str:
    compatible_types = (
        name
        for name in PARSERS
        if value_types and set(value_types) <= {name, _NARROWER_TYPES.get(name)}
    )
    return next(compatible_types, "string")


def _unique_column_name(header: str, existing_names: Sequence[str]) -> str:
    """Sanitize ``header`` into a unique name. Columns are case-insensitive: given ``qty``, ``Qty`` becomes ``Qty_2``."""
    base_name = re.sub(r"\W", "_", header)
    used_names = {name.lower() for name in existing_names}
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name.lower() not in used_names)

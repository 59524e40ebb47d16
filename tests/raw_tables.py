"""Builders for raw test tables. All rows generated or corrupted here are synthetic."""

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotlake.dataset import YEAR_END
from lotlake.feeds import (
    EQUIPMENT,
    EVENTS,
    HEADERS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MASTER,
    QC_TESTS,
    SITES,
    Feed,
)
from lotlake.plans.cleaning import CleanView
from tests.support import TABLES, at, connect_duckdb, create_df

_INGEST_METADATA_SCHEMA = "ingest_file_date date, source_system string, _rescued_data string, ingest_ts timestamp, source_file string"
_FEED_SCHEMAS = {
    PRODUCT_MASTER: "product_id string, product_name string, dosage_form string",
    PRODUCT_ATTRIBUTES: "product_id string, strength string, container string",
    SITES: "site_id bigint, site_name string, site_region string",
    EQUIPMENT: "equipment_id bigint, site_id bigint, equipment_type string",
    HEADERS: "batch_id string, site_id bigint, product_id string, parent_batch_id string, mfg_date date",
    EVENTS: (
        "batch_id string, event_type string, event_time string, event_value string, amount double, equipment_id bigint"
    ),
    QC_TESTS: (
        "batch_id string, test_name string, test_time string, test_value double, result_value string, "
        "upper_limit string, lower_limit string"
    ),
}
_INGEST_DEFAULTS = {"ingest_ts": at("2024-01-02"), "source_file": "delivery.csv"}

# Hot key values assigned to a third of each table's rows in the skewed copy.
_HOT_KEY_VALUES = {
    EVENTS.raw_table: {
        "batch_id": "'LOT-00000001'",
        "event_type": "'OOS'",
        "event_time": "'2024-06-05 10:00:00'",
    },
    QC_TESTS.raw_table: {"batch_id": "'LOT-00000001'", "test_name": "'assay'"},
    HEADERS.raw_table: {
        "product_id": "'PRD-0000001'",
        "parent_batch_id": "'LOT-00000001'",
    },
    PRODUCT_ATTRIBUTES.raw_table: {"product_id": "'PRD-0000001'"},
}


class InMemoryTables:
    """Raw tables built from row dicts per feed. Omitted columns are null unless they have an ingest default."""

    def __init__(self, spark: SparkSession, rows: Mapping[Feed, Sequence[dict]]):
        self.spark = spark
        self._rows = rows

    def read(self, table: str) -> DataFrame:
        (feed,) = (feed for feed in _FEED_SCHEMAS if feed.raw_table == table)
        schema = f"{_FEED_SCHEMAS[feed]}, {_INGEST_METADATA_SCHEMA}"
        columns = [field.split()[0] for field in schema.split(", ")]
        return create_df(
            self.spark,
            schema,
            [
                tuple(map((_INGEST_DEFAULTS | row).get, columns))
                for row in self._rows.get(feed, ())
            ],
        )


def make_clean_view(
    spark: SparkSession, rows: Mapping[Feed, Sequence[dict]]
) -> CleanView:
    return CleanView(InMemoryTables(spark, rows), YEAR_END)


def header(batch: str | None, **overrides: object) -> dict:
    return {"batch_id": batch, "site_id": 1, "product_id": "P", **overrides}


def make_event(
    batch: str | None, kind: str | None, time: str | None, **overrides: object
) -> dict:
    return {"batch_id": batch, "event_type": kind, "event_time": time, **overrides}


def make_lab_result(batch: str, time: str, value: object, **overrides: object) -> dict:
    """Build a QC test row, by default an assay with specification limits of 95 and 105."""
    row = {
        "batch_id": batch,
        "test_name": "assay",
        "test_time": time,
        "result_value": str(value),
    }
    return {**row, "lower_limit": "95", "upper_limit": "105", **overrides}


def write_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting nulls and duplicates and assigning a third of the rows to one hot key."""
    conn = connect_duckdb(source_dir)
    for table in TABLES:
        if table == "landing_lines":
            conn.table(table).write_parquet(str(target_dir / f"{table}.parquet"))
            continue
        hot_keys = _HOT_KEY_VALUES.get(table, {})
        select_exprs = []
        for column in conn.table(table).columns:
            value_expr = (
                column
                if column in _INGEST_DEFAULTS
                else f"if(hash(n, '{column}') % 40 = 0, NULL, {column})"
            )
            select_exprs.append(
                f"if(n % 3 = 0, {hot_keys.get(column, value_expr)}, {value_expr}) AS {column}"
            )
        numbered_sql = f"SELECT *, row_number() OVER () AS n FROM {table}"
        skewed_sql = f"SELECT {', '.join(select_exprs)} FROM ({numbered_sql}), unnest(range(if(n % 17 = 0, 2, 1)))"
        conn.sql(skewed_sql).write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    conn = connect_duckdb(source_dir)
    for table in TABLES:
        conn.table(table).limit(0).write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)

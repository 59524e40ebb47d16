"""Definitions of the seven source feeds: file patterns, column types and keys."""

from dataclasses import dataclass

INGEST_TS = "ingest_ts"
SOURCE_FILE = "source_file"
RESCUED_DATA = "_rescued_data"

# Ingestion metadata, as opposed to business data. These are the last columns of every raw table.
SOURCE_METADATA_COLUMNS = ("ingest_file_date", "source_system", RESCUED_DATA)
INGEST_METADATA_COLUMNS = (*SOURCE_METADATA_COLUMNS, INGEST_TS, SOURCE_FILE)


@dataclass(frozen=True)
class Feed:
    """A CSV source feed and its validation rules.

    Attributes:
        name: Base name of the feed's tables.
        file_pattern: Case-sensitive glob matched against file names in any landing subdirectory.
        keys: Business key columns. All must be non-null.
        text_columns: Columns stored as strings regardless of the type inferred at load time.
        time_column: Column parsed as a timestamp. Values must not be later than the run time.
        number_columns: Columns cast to double if present.
        attributes: Additional columns used to build the marts.
        unique: Whether to deduplicate by key, accepting only the first row.
        parent: Feed referenced by a foreign key column with the same name as that feed's key.
        keeps_clean_table: Whether valid rows are stored. Rejected rows are always stored.
    """

    name: str
    file_pattern: str
    keys: tuple[str, ...]
    text_columns: tuple[str, ...]
    time_column: str | None = None
    number_columns: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()
    unique: bool = True
    parent: "Feed | None" = None
    keeps_clean_table: bool = True

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_sl"

    @property
    def quarantine_table(self) -> str:
        return f"dq_quarantine_{self.name}"

    @property
    def withdrawals_table(self) -> str:
        return f"{self.name}_withdrawn_files"

    @property
    def repairs_table(self) -> str:
        return f"{self.name}_repairs"

    @property
    def parent_key(self) -> str | None:
        return self.parent.keys[0] if self.parent else None


PRODUCT_MASTER = Feed(
    name="dim_product_master",
    file_pattern="dim_product_master*.csv",
    keys=("product_id",),
    text_columns=("product_id",),
    attributes=("product_name", "dosage_form"),
    keeps_clean_table=False,
)
PRODUCT_ATTRIBUTES = Feed(
    name="dim_product_attributes",
    file_pattern="dim_product_attributes*.csv",
    keys=("product_id",),
    text_columns=("product_id",),
    attributes=("strength", "container"),
    keeps_clean_table=False,
)
SITES = Feed(
    name="dim_site",
    file_pattern="dim_site*.csv",
    keys=("site_id",),
    text_columns=("site_id",),
    unique=False,
)
EQUIPMENT = Feed(
    name="dim_equipment",
    file_pattern="dim_equipment*.csv",
    keys=("equipment_id",),
    text_columns=("equipment_id", "site_id"),
    parent=SITES,
)
HEADERS = Feed(
    name="batch_header",
    file_pattern="batch_header*.csv",
    keys=("batch_id",),
    text_columns=("batch_id",),
    attributes=("site_id", "product_id"),
)
EVENTS = Feed(
    name="fact_events_src",
    file_pattern="fact_events_src.csv",
    keys=("batch_id", "event_type", "event_time"),
    text_columns=("batch_id", "event_type"),
    time_column="event_time",
    number_columns=("event_value", "qty", "amount"),
    parent=HEADERS,
)
QC_TESTS = Feed(
    name="fact_qc_tests_src",
    file_pattern="fact_qc_tests_src.csv",
    keys=("batch_id", "test_name", "test_time"),
    text_columns=("batch_id", "test_name"),
    time_column="test_time",
    number_columns=("test_value", "result_value", "upper_limit", "lower_limit"),
    parent=HEADERS,
)

FACT_FEEDS = (EVENTS, QC_TESTS)
FEEDS = (PRODUCT_MASTER, PRODUCT_ATTRIBUTES, SITES, EQUIPMENT, HEADERS, *FACT_FEEDS)

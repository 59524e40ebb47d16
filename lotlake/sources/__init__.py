"""Data sources and sinks: catalog tables, Parquet directories and the CSV landing folder."""

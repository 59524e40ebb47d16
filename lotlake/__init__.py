"""A layered batch-quality warehouse for drug manufacturing, built on Apache Spark."""

__version__ = "0.1.0"

"""Ingest JSON message streams into keyed, versioned Parquet tables, and query them with Spark."""

__version__ = "0.1.0"

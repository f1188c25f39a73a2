"""Ingest, store, audit and analyse daily price bars in a Parquet data lake with Apache Spark."""

__version__ = "0.1.0"

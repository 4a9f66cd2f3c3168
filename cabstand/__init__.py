"""Cab trip ingestion, storage, rollups and exports on Apache Spark."""

__version__ = "0.1.0"
